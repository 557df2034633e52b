"""Passenger demographics: column profiles, counts and age distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.counting import class_count_aggregates, crosstabs, value_counts
from tallymill.operators.densities import estimate_density_1d
from tallymill.operators.histograms import (
    HistogramSpec,
    compute_edge_aligned_histograms,
)
from tallymill.operators.profiles import normalize_missing, profile_text_fields
from tallymill.operators.reshaping import stack
from tallymill.plans.studies.passenger_lists import (
    CLASSES,
    DECKS,
    HEADERS,
    PORTS,
    with_derived_columns,
)
from tallymill.session import new_scratch_path
from tallymill.sources.delimited import read_string_columns, write_delimited
from tallymill.sources.tables import read_table


def _read_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_derived_columns(read_table(spark, data_dir, "passengers"))


def passenger_csv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and the non-missing and missing counts for each CSV column."""
    path = new_scratch_path(spark, "passenger-csv")
    passengers = normalize_missing(read_table(spark, data_dir, "passengers"))
    write_delimited(passengers.select(*HEADERS), path, headers=HEADERS)
    return profile_text_fields(read_string_columns(spark, path)).drop("spark_type")


def passenger_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of passengers and known survivors, with the mean and maximum age."""
    return _read_passengers(spark, data_dir).agg(
        F.count("*").alias("passengers"),
        *class_count_aggregates(F.col("survived") == 1, "survivors", "others"),
        F.avg("age").alias("mean_age"),
        F.max("age").alias("oldest"),
    )


def passenger_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's person type, company, survivor label, deck and age group."""
    return _read_passengers(spark, data_dir).select(
        "passenger_id", "person", "company", "survivor", "deck", "age_group"
    )


def passenger_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passengers by sex, person type, company and deck, in chart order."""
    variables = ["sex", "person", "company", "deck"]
    counts = value_counts(_read_passengers(spark, data_dir), variables, {"deck": DECKS})
    return counts.withColumnRenamed("num", "passengers")


def passenger_class_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate sex, person type and port of embarkation against passenger class."""
    classes = {f"class_{pclass}": pclass for pclass in CLASSES}
    variables = ["sex", "person", "embarked"]
    levels = {"embarked": PORTS}
    return crosstabs(
        _read_passengers(spark, data_dir), variables, "pclass", classes, levels
    )


def passenger_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an age histogram with 70 equal-width bins."""
    bins = compute_edge_aligned_histograms(
        read_table(spark, data_dir, "passengers"), [HistogramSpec("age", 70)]
    )
    return bins.select(
        F.col("bin").cast("int"),
        "bin_start",
        "bin_end",
        F.col("num").alias("passengers"),
    )


def passenger_age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age densities by sex, person type and class, from 0 to the maximum age."""
    passengers = _read_passengers(spark, data_dir)
    max_age = passengers.agg(F.zeroifnull(F.max("age"))).first()[0]
    variables = {
        name: F.col(name).cast("string") for name in ("sex", "person", "pclass")
    }
    ages = stack(passengers, ["age"], variables, "variable").dropna()
    return estimate_density_1d(ages, ["variable", "value"], "age", 0.0, max_age)
