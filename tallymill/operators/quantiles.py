"""Exact order statistics for groups of any size, and the summaries built on them.

Spark's exact ``percentile`` collects a group's distinct values in one task. This module counts
values first and ranks them across range partitions, so any quantile becomes a plain aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import join_group_stats
from tallymill.operators.ranking import with_running_total
from tallymill.operators.reshaping import unpivot_finite_values
from tallymill.session import materialize, small_table

# Scales the median absolute deviation to estimate the standard deviation of normal data.
MAD_SCALE = 1.4826
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_DECIMALS = 9


def compute_cumulative_weights(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "value",
    weight_col: str | None = None,
) -> DataFrame:
    """Compute the ``weight`` and cumulative weight of each distinct value per group.

    ``before`` is the weight of all smaller values and ``total`` is the weight of the group.
    Values must be finite. Group the result by ``group_cols`` and aggregate it with ``size``,
    ``mean``, ``quantile`` or ``trimmed_mean``.
    """
    value_weights = df.groupBy(*group_cols, F.col(value_col).alias("value")).agg(
        (F.sum(weight_col) if weight_col else F.count("*")).alias("weight")
    )
    return with_running_total(value_weights, group_cols, ["value"], "weight")


def size() -> Column:
    """Aggregate ranked values into their weighted count."""
    return F.sum("weight")


def mean() -> Column:
    """Aggregate ranked values into their mean, which is exact if all values are equal."""
    weighted_mean = F.sum(F.col("value") * F.col("weight")) / size()
    return F.when(F.count("*") == 1, F.min("value")).otherwise(weighted_mean)


def quantile(share: float) -> Column:
    """Aggregate ranked values by linear interpolation at 0-based position ``share * (n - 1)``."""
    position = (F.col("total") - 1) * share
    cumulative_weight = F.col("before") + F.col("weight")
    lower = F.min(F.when(cumulative_weight > F.floor(position), F.col("value")))
    upper = F.min(F.when(cumulative_weight > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def trimmed_mean(percent: int) -> Column:
    """Aggregate ranked values into their mean after trimming ``percent`` from each tail."""
    trim_count = F.call_function("div", F.col("total") * percent, F.lit(100))
    end = F.least(F.col("before") + F.col("weight"), F.col("total") - trim_count)
    retained_weight = F.greatest(end - F.greatest("before", trim_count), F.lit(0))
    return F.try_divide(F.sum(F.col("value") * retained_weight), F.sum(retained_weight))


def summarize_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return finite and missing counts, min, max, exact quartiles and mean for each column."""
    summary = (
        compute_cumulative_weights(unpivot_finite_values(df, columns), ["column_name"])
        .groupBy("column_name")
        .agg(
            size().alias("n"),
            F.min("value").alias("minimum"),
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            mean().alias("mean"),
            quantile(0.75).alias("q3"),
            F.max("value").alias("maximum"),
        )
    )
    column_names = small_table(df.sparkSession, zip(columns), "column_name string")
    return column_names.join(summary, "column_name", "left").select(
        "column_name",
        F.zeroifnull("n").alias("n"),
        (df.agg(F.count("*")).scalar() - F.zeroifnull("n")).alias("missing"),
        *summary.columns[2:],
    )


def compute_center_and_spread(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the mean, exact median and sample standard deviation of columns with finite values."""
    values = unpivot_finite_values(df, columns)
    ranked_by_column = compute_cumulative_weights(values, ["column_name"]).groupBy(
        "column_name"
    )
    return (
        values.groupBy("column_name")
        .agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"))
        .join(ranked_by_column.agg(quantile(0.5).alias("median")), "column_name")
        .select("column_name", "mean", "median", "sd")
    )


def describe_by(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Compute classical and robust descriptive statistics for each column and group.

    The trimmed mean excludes 10% from each tail. Skew and kurtosis are scaled by the sample
    standard deviation, and are null if all values are equal.
    """
    group_cols = ["column_name", *by]
    ranked = compute_cumulative_weights(
        unpivot_finite_values(df, columns, by), group_cols
    )
    location_stats = materialize(
        ranked.groupBy(*group_cols).agg(
            size().alias("n"),
            mean().alias("mean"),
            quantile(0.5).alias("median"),
            trimmed_mean(10).alias("trimmed_mean"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
        )
    )
    deviations = join_group_stats(ranked, location_stats, group_cols).select(
        *group_cols,
        "weight",
        (F.col("value") - F.col("mean")).alias("from_mean"),
        F.abs(F.col("value") - F.col("median")).alias("value"),
    )
    moments = [
        F.sum(F.pow("from_mean", power) * F.col("weight")).alias(f"m{power}")
        for power in (2, 3, 4)
    ]
    spread_stats = (
        with_running_total(deviations, group_cols, ["value"], "weight")
        .groupBy(*group_cols)
        .agg((quantile(0.5) * MAD_SCALE).alias("mad"), *moments)
        .withColumn("_group", F.struct(*group_cols))
        .drop(*group_cols)
    )
    n = F.col("n")
    sd = F.sqrt(F.try_divide("m2", n - 1))
    stats = location_stats.withColumn("_group", F.struct(*group_cols)).join(
        spread_stats, "_group"
    )
    return stats.select(
        *group_cols,
        "n",
        "mean",
        sd.alias("sd"),
        "median",
        "trimmed_mean",
        "mad",
        "minimum",
        "maximum",
        (F.col("maximum") - F.col("minimum")).alias("value_range"),
        F.try_divide("m3", n * sd**3).alias("skew"),
        (F.try_divide("m4", n * sd**4) - 3).alias("kurtosis"),
        (sd / F.sqrt(n)).alias("se"),
    )


def compute_box_plot_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Compute quartiles, Tukey's fences, whiskers and outlier counts per group of finite values.

    Fences are rounded to nine decimals so that floating-point error does not turn a value
    exactly on a fence into an outlier.
    """
    ranked = compute_cumulative_weights(df, group_cols, value_col)
    q1, q3 = F.col("q1"), F.col("q3")
    fence_offset = (q3 - q1) * WHISKER_IQR_MULTIPLIER
    box_stats = (
        ranked.groupBy(*group_cols)
        .agg(
            size().alias("n"),
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("q3"),
        )
        .withColumn(
            "fence_low", F.least(F.round(q1 - fence_offset, FENCE_DECIMALS), q1)
        )
        .withColumn(
            "fence_high", F.greatest(F.round(q3 + fence_offset, FENCE_DECIMALS), q3)
        )
    )
    is_low = F.col("value") < F.col("fence_low")
    is_high = F.col("value") > F.col("fence_high")
    inlier_value = F.when(~is_low & ~is_high, F.col("value"))
    return (
        join_group_stats(ranked, box_stats, group_cols)
        .groupBy(*box_stats.columns)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(F.col("weight") * is_low.cast("int")).alias("outliers_low"),
            F.sum(F.col("weight") * is_high.cast("int")).alias("outliers_high"),
        )
    )


def find_box_plot_outliers(
    df: DataFrame, group_cols: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Return rows outside their group's fences, with their ``side``, ``fence`` and ``whisker``."""
    is_low = F.col(value_col) < F.col("fence_low")
    is_high = F.col(value_col) > F.col("fence_high")
    return (
        join_group_stats(
            df, compute_box_plot_stats(df, group_cols, value_col), group_cols
        )
        .where(is_low | is_high)
        .select(
            *df.columns,
            F.when(is_low, "low").otherwise("high").alias("side"),
            F.when(is_low, F.col("fence_low"))
            .otherwise(F.col("fence_high"))
            .alias("fence"),
            F.when(is_low, F.col("whisker_low"))
            .otherwise(F.col("whisker_high"))
            .alias("whisker"),
        )
    )


def approximate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int],
    value_col: str = "value",
    accuracy: int = 10_000,
) -> DataFrame:
    """Return an ``estimate`` per group and percentile, with rank error at most ``n / accuracy``.

    Only one sketch per task and group is shuffled; the exact version shuffles distinct values.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = df.groupBy(*group_cols).agg(
        F.count(value_col).alias("n"),
        F.percentile_approx(value_col, probabilities, accuracy).alias("estimates"),
    )
    return estimates.select(
        "*", F.posexplode("estimates").alias("index", "estimate")
    ).select(
        *group_cols,
        F.get(F.lit(list(percentiles)), "index").alias("percent"),
        "n",
        "estimate",
    )
