"""Passenger survival rates, trends, confidence intervals and chart data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.categories import (
    bin_label,
    bin_lower_bound,
    look_up,
    format_percent,
)
from tallymill.functions.parsing import non_empty, to_integer
from tallymill.operators.counting import compute_outcome_rates, with_group_shares
from tallymill.operators.inference import fit_linear_trends, with_bootstrap_intervals
from tallymill.operators.profiles import is_complete
from tallymill.operators.reshaping import explode_variants, stack
from tallymill.plans.studies.passenger_lists import (
    HEADERS,
    SCHEMA,
    with_derived_columns,
)
from tallymill.session import cached, materialize, new_scratch_path
from tallymill.sources import releases
from tallymill.sources.delimited import (
    read_delimited,
    read_string_columns,
    write_delimited,
    write_delimited_tables,
)
from tallymill.sources.tables import read_table

PREVIEW_ROWS = 10
CHARTS = ("outcome", "gender", "age_class", "pclass")
STATUSES = {0: "Not survived", 1: "Survived"}
NO_CATEGORY = "N/A"
AGE_BAND_YEARS = 5
OLDEST_BAND_MIN_AGE = 60


def survival_rates(passengers: DataFrame) -> DataFrame:
    """Compute survival rates by class, person type and age group, for all and complete records.

    Passengers are aggregated once at the finest grain, then rolled up into all ten breakdowns.
    """
    base_counts = compute_outcome_rates(
        passengers.withColumn("complete", is_complete(list(HEADERS))),
        ["complete", "pclass", "person", "age_group"],
        "survived",
        drop_null_keys=False,
    )
    pclass = F.col("pclass").cast("string")
    separator = F.lit("/")
    breakdowns = {
        "total": F.lit("all"),
        "pclass": pclass,
        "pclass_person": F.concat(pclass, separator, "person"),
        "age_group": F.col("age_group"),
        "age_group_pclass": F.concat("age_group", separator, pclass),
    }
    populations = F.array(F.lit("all"), F.when(F.col("complete"), "complete"))
    return (
        stack(
            base_counts,
            ["n", "hits", "complete"],
            breakdowns,
            "breakdown",
            "group_label",
        )
        .withColumn("population", F.explode(populations))
        .dropna()
        .groupBy("population", "breakdown", "group_label")
        .agg(F.sum("n").alias("passengers"), F.sum("hits").alias("survivors"))
        .withColumn("survival_rate", F.col("survivors") / F.col("passengers"))
    )


def compute_chart_counts(raw_df: DataFrame, charts: Sequence[str]) -> DataFrame:
    """Aggregate raw passenger string columns into ``chart, category, order, survived, passengers``.

    ``order`` is the sort key for numeric categories. This is a simple aggregation, so it also
    supports streaming DataFrames.
    """
    age_bin_args = F.col("Age").try_cast("double"), AGE_BAND_YEARS, OLDEST_BAND_MIN_AGE
    sex_spec = non_empty("Sex"), F.lit(None)
    chart_specs = {
        "outcome": (F.lit("all"), F.lit(None)),
        "gender": sex_spec,
        "sex": sex_spec,
        "age_class": (bin_label(*age_bin_args), bin_lower_bound(*age_bin_args)),
        "pclass": (non_empty("Pclass"), to_integer("Pclass")),
    }

    def build_variant(
        chart: str, category: Column, sort_key: Column
    ) -> dict[str, Column]:
        category = F.coalesce(category, F.lit(NO_CATEGORY))
        return {
            "chart": F.lit(chart),
            "category": category,
            "order": sort_key.cast("long"),
        }

    valid_df = raw_df.where(F.col("Survived").isin(*map(str, STATUSES)))
    survived = F.col("Survived").try_cast("int").alias("survived")
    return (
        explode_variants(
            valid_df,
            [survived],
            [build_variant(chart, *chart_specs[chart]) for chart in charts],
        )
        .groupBy("chart", "category", "order", "survived")
        .agg(F.count("*").alias("passengers"))
    )


def run_survival_study(
    spark: SparkSession, passenger_file: str, output_folder: str
) -> DataFrame:
    """Publish a preview, the passengers with their derived columns, and the survival rates."""
    with cached(
        read_delimited(spark, passenger_file, SCHEMA, headers=HEADERS)
    ) as input_df:
        passengers = with_derived_columns(input_df)
        outputs = {
            "preview": input_df.orderBy("passenger_id").limit(PREVIEW_ROWS),
            "passengers": passengers,
            "survival_rates": materialize(survival_rates(passengers)),
        }
        with releases.publishing(spark, output_folder) as release_dir:
            write_delimited_tables(spark, outputs, release_dir)
    return outputs["survival_rates"]


def run_survival_story(
    spark: SparkSession, passenger_tsv: str, output_folder: str
) -> DataFrame:
    """Publish sorted counts, shares and labels for each of the four stacked bar charts."""
    counts = compute_chart_counts(
        read_string_columns(spark, passenger_tsv, "\t"), CHARTS
    )
    category = F.col("category")
    chart_window = Window.partitionBy("chart").orderBy(
        category == NO_CATEGORY, "order", category
    )
    chart_df = materialize(
        with_group_shares(counts, ["chart", "category"], "passengers").select(
            "chart",
            "category",
            look_up("survived", STATUSES).alias("status"),
            "passengers",
            "share",
            format_percent("passengers", "group_size").alias("label"),
            F.dense_rank().over(chart_window).alias("ordinal"),
        )
    )
    tables = {
        chart: chart_df.where(F.col("chart") == chart).orderBy("ordinal", "status")
        for chart in CHARTS
    }
    with releases.publishing(spark, output_folder) as release_dir:
        write_delimited_tables(spark, tables, release_dir)
    return chart_df


def passenger_survival_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survival rates by class, person type and age group, for all and complete records."""
    scratch_dir = new_scratch_path(spark, "survival-study")
    write_delimited(
        read_table(spark, data_dir, "passengers"),
        f"{scratch_dir}/list",
        headers=HEADERS,
    )
    return run_survival_study(spark, f"{scratch_dir}/list", f"{scratch_dir}/report")


def survival_story_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, shares and labels for the charts of survival by gender, age and class."""
    scratch_dir = new_scratch_path(spark, "survival-story")
    write_delimited(
        read_table(spark, data_dir, "passengers"), f"{scratch_dir}/list", "\t", HEADERS
    )
    return run_survival_story(spark, f"{scratch_dir}/list", f"{scratch_dir}/charts")


def passenger_survival_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear regressions of survival on age, overall and by sex, with 95% confidence bands."""
    groups = {"all": F.lit("all"), "sex": "sex"}
    stacked_df = stack(
        _read_passengers_with_outcome(spark, data_dir),
        ["age", "survived"],
        groups,
        "variable",
    )
    return fit_linear_trends(
        stacked_df.dropna(), ["variable", "value"], "age", "survived"
    )


def passenger_survival_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survival rates by class and by class and person type, with 95% bootstrap intervals."""
    breakdowns = {"pclass": F.lit("all"), "pclass_person": "person"}
    passengers = _read_passengers_with_outcome(spark, data_dir)
    stacked_df = stack(
        passengers, ["pclass", "survived"], breakdowns, "breakdown", "person"
    )
    group_cols = ["breakdown", "pclass", "person"]
    return with_bootstrap_intervals(
        compute_outcome_rates(stacked_df, group_cols, "survived").drop("hits"),
        group_cols,
    )


def _read_passengers_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    passengers = read_table(spark, data_dir, "passengers")
    return with_derived_columns(passengers.where(F.col("survived").isin(*STATUSES)))
