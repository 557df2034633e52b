"""Exploratory analysis and regression of red wine quality from laboratory measurements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.categories import cut
from tallymill.functions.parsing import finite
from tallymill.models.least_squares import fit_least_squares, evaluate_regression
from tallymill.models.storage import as_stored
from tallymill.operators import quantiles
from tallymill.operators.bootstrap import bootstrap_means
from tallymill.operators.counting import compute_group_means
from tallymill.operators.densities import estimate_density_2d, with_density_levels
from tallymill.operators.histograms import HistogramSpec, compute_centered_histograms
from tallymill.operators.inference import pearson_tests
from tallymill.operators.profiles import drop_missing
from tallymill.operators.reshaping import explode_variants, unpivot_finite_values
from tallymill.operators.scatter import downsample_points
from tallymill.operators.splits import make_stratified_splits
from tallymill.session import cached, materialize, run_concurrently, new_scratch_path
from tallymill.sources import releases
from tallymill.sources.delimited import read_delimited, write_delimited
from tallymill.sources.tables import read_table, table_path, write_table

MEASUREMENTS = (
    "fixed_acidity",
    "volatile_acidity",
    "citric_acid",
    "residual_sugar",
    "chlorides",
    "free_sulfur_dioxide",
    "total_sulfur_dioxide",
    "density",
    "ph",
    "sulphates",
    "alcohol",
)
HEADERS = {name: name.replace("_", ".") for name in MEASUREMENTS} | {
    "sample_id": "X",
    "ph": "pH",
}
SCHEMA = ", ".join([*(f"{name} double" for name in MEASUREMENTS), "quality int"])

QUALITY_EDGES = (3, 4, 6, 9)
PH_OUTLIER_THRESHOLD = 4
POINTS_PER_QUALITY = 500

# Columns and column pairs covered by the exploratory report.
SUMMARY_COLUMNS = ("ph", "alcohol", "density", "volatile_acidity")
SCATTER_AXES = ("density", "alcohol", "volatile_acidity", "sulphates")
CORRELATION_PAIRS = (
    *((name, "quality") for name in SUMMARY_COLUMNS),
    ("ph", "alcohol"),
    ("density", "alcohol"),
    ("fixed_acidity", "ph"),
    ("ph", "citric_acid"),
)
_SKEWED_COLUMNS = (
    "fixed_acidity",
    "volatile_acidity",
    "sulphates",
    "total_sulfur_dioxide",
    "chlorides",
)
_COLUMNS_BY_SCALE = {
    "plain": ("alcohol", "ph", "density", "citric_acid", *_SKEWED_COLUMNS),
    "log10": _SKEWED_COLUMNS,
    "sqrt": ("residual_sugar", "citric_acid"),
}
_DEFAULT_BINS = 80
_BIN_OVERRIDES = {"alcohol": 50, "ph": 100, "density": 70, "fixed_acidity": 70}
HISTOGRAMS = tuple(
    HistogramSpec(name, _BIN_OVERRIDES.get(name, _DEFAULT_BINS), scale)
    for scale, columns in _COLUMNS_BY_SCALE.items()
    for name in columns
)
# Each entry is (y column, x column, whether to split the line by quality group).
SUMMARY_LINES = (
    ("alcohol", "quality", False),
    ("density", "quality", False),
    ("volatile_acidity", "quality", False),
    ("fixed_acidity", "ph", False),
    ("density", "alcohol", True),
)


def quality_group() -> Column:
    """Return a sample's right-closed quality bin, or ``NA`` if it falls outside all bins."""
    return F.coalesce(cut("quality", QUALITY_EDGES), F.lit("NA"))


def summarize_quality_groups(samples: DataFrame) -> DataFrame:
    """Return the sample count and the means of five measurements per quality group."""
    binned_df = samples.withColumn("quality_group", quality_group())
    value_cols = ["alcohol", "ph", "fixed_acidity", "volatile_acidity", "density"]
    return compute_group_means(binned_df, ["quality_group"], value_cols)


def run_wine_study(
    spark: SparkSession, wine_file: str, output_folder: str
) -> DataFrame:
    """Publish the exploratory report tables and return the quality group summary."""
    samples = read_delimited(
        spark, wine_file, SCHEMA, headers=HEADERS, line_breaks=False
    )
    with cached(samples), releases.publishing(spark, output_folder) as release_dir:
        group_summary = materialize(summarize_quality_groups(samples))
        # Exact quantiles trigger jobs at planning time, so build the plans concurrently too.
        builders = {
            "quality_groups": lambda: group_summary.orderBy("quality_group"),
            "quality_counts": lambda: samples.groupBy("quality")
            .count()
            .orderBy("quality"),
            "column_summary": lambda: quantiles.summarize_columns(
                samples, samples.columns
            ),
            "correlation_tests": lambda: pearson_tests(samples, CORRELATION_PAIRS),
            "by_quality": lambda: quantiles.describe_by(
                _filter_rated(samples), SUMMARY_COLUMNS, ["quality"]
            ),
        }
        run_concurrently(
            spark,
            lambda name: write_delimited(builders[name](), f"{release_dir}/{name}"),
            builders,
        )
    return group_summary


def run_quality_model(
    spark: SparkSession,
    samples_path: str,
    output_folder: str,
    test_fraction: float = 0.3,
) -> DataFrame:
    """Publish a least-squares quality model, predictions for all samples, and test metrics.

    Returns the predictions, which are computed from the saved ``model``. ``metrics`` holds the
    RMSE and R squared on the held-out rated samples.
    """
    samples = spark.read.parquet(samples_path)
    (split,) = make_stratified_splits(
        _filter_rated(samples), "sample_id", None, 1, test_fraction
    )
    split_df = samples.withColumn(
        "is_test", F.isnotnull("quality") & split.is_test("sample_id")
    )
    model = fit_least_squares(
        split_df.where(~F.col("is_test")), "quality", MEASUREMENTS
    )
    with releases.publishing(spark, output_folder) as release_dir:
        predicted = (
            as_stored(spark, model, f"{release_dir}/model")
            .prediction()
            .alias("predicted")
        )
        scored_df = split_df.select("sample_id", "quality", "is_test", predicted)
        predictions = write_table(scored_df, release_dir, "predictions")
        test_df = predictions.where("is_test")
        write_table(
            evaluate_regression(test_df, "quality", "predicted"), release_dir, "metrics"
        )
    return predictions


def wine_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict quality from the eleven measurements for all samples, including unrated ones."""
    scratch_dir = new_scratch_path(spark, "wine-model")
    return run_quality_model(spark, table_path(data_dir, "wine_samples"), scratch_dir)


def wine_quality_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full report and return mean measurements for poor, average and good wines."""
    scratch_dir = new_scratch_path(spark, "wine-study")
    write_delimited(
        _read_samples(spark, data_dir), f"{scratch_dir}/samples", headers=HEADERS
    )
    return run_wine_study(spark, f"{scratch_dir}/samples", f"{scratch_dir}/report")


def wine_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max, exact quartiles and mean of quality and of each measurement."""
    return quantiles.summarize_columns(
        _read_samples(spark, data_dir), [*MEASUREMENTS, "quality"]
    )


def wine_high_ph_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return samples with an implausibly high pH, for inspection."""
    outliers = _read_samples(spark, data_dir).where(F.col("ph") > PH_OUTLIER_THRESHOLD)
    return drop_missing(outliers, ["ph"]).select("sample_id", *MEASUREMENTS, "quality")


def wine_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sixteen histograms on linear, logarithmic and square-root scales."""
    bins = compute_centered_histograms(_read_samples(spark, data_dir), HISTOGRAMS)
    return bins.withColumnRenamed("num", "samples")


def wine_ph_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of pH for each quality score."""
    samples = _complete(spark, data_dir, ["quality", "ph"])
    return quantiles.compute_box_plot_stats(samples, ["quality"], "ph").drop(
        "fence_low", "fence_high"
    )


def wine_correlation_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson's r for eight column pairs, with p-values and 95% confidence intervals."""
    return pearson_tests(_read_samples(spark, data_dir), CORRELATION_PAIRS)


def wine_describe_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classical, robust and shape statistics of four measurements per quality score."""
    return quantiles.describe_by(
        _filter_rated(_read_samples(spark, data_dir)), SUMMARY_COLUMNS, ["quality"]
    )


def wine_mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means of four measurements per quality score, with 95% bootstrap intervals."""
    values = unpivot_finite_values(
        _filter_rated(_read_samples(spark, data_dir)), SUMMARY_COLUMNS, ["quality"]
    )
    return bootstrap_means(values, "value", ["column_name", "quality"])


def wine_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, median and 0.9 quantile of y per x value for each of ``SUMMARY_LINES``."""
    line_variants = [
        {
            "y_column": F.lit(y),
            "x_column": F.lit(x),
            "quality_group": quality_group() if by_quality else F.lit("all"),
            "x": finite(F.col(x).cast("double")),
            "value": finite(y),
        }
        for y, x, by_quality in SUMMARY_LINES
    ]
    group_cols = ["y_column", "x_column", "quality_group", "x"]
    points = explode_variants(
        _read_samples(spark, data_dir), [], line_variants
    ).dropna()
    return (
        quantiles.compute_cumulative_weights(points, group_cols)
        .groupBy(*group_cols)
        .agg(
            quantiles.size().alias("n"),
            quantiles.mean().alias("mean"),
            quantiles.quantile(0.5).alias("median"),
            quantiles.quantile(0.9).alias("q90"),
        )
    )


def wine_density_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint density of sulphates and alcohol per quality score on a contour grid."""
    return estimate_density_2d(
        _filter_rated(_read_samples(spark, data_dir)),
        ["quality"],
        "sulphates",
        "alcohol",
    )


def wine_density_levels(
    spark: SparkSession, data_dir: str, num_levels: int = 2
) -> DataFrame:
    """Return the contour level and its mass for each point of the sulphates-alcohol grid.

    ``threshold`` is the level's lower bound, or the upper bound for the lowest level.
    """
    contours = with_density_levels(
        wine_density_2d(spark, data_dir), ["quality"], num_levels
    )
    threshold = F.get("thresholds", F.greatest(F.col("level") - 1, F.lit(0))).alias(
        "threshold"
    )
    return contours.select("quality", "i", "j", threshold, "level", "level_mass")


def wine_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample for scatter plots, preserving rare quality scores and each axis's extremes."""
    points = _complete(spark, data_dir, ["sample_id", "quality", *SCATTER_AXES])
    return downsample_points(
        points, "sample_id", "quality", SCATTER_AXES, POINTS_PER_QUALITY
    )


def approx_wine_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate quartiles and 0.9 quantile of each measurement per quality score."""
    values = unpivot_finite_values(
        _filter_rated(_read_samples(spark, data_dir)), MEASUREMENTS, ["quality"]
    )
    return quantiles.approximate_quantiles(
        values, ["column_name", "quality"], [25, 50, 75, 90]
    )


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_samples")


def _filter_rated(samples: DataFrame) -> DataFrame:
    return samples.where(F.col("quality").isNotNull())


def _complete(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    return drop_missing(_read_samples(spark, data_dir).select(*columns))
