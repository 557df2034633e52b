"""Downsample points and flag extreme values for scatter plots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.hashing import draw
from tallymill.operators.joins import join_group_stats
from tallymill.operators.ranking import top_n_per_group
from tallymill.operators.splits import DEFAULT_SEED


def downsample_points(
    points: DataFrame,
    key: str,
    group_col: str,
    axes: Sequence[str],
    samples_per_group: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a uniform sample of each group, plus the minimum and maximum point on every axis.

    ``drawn`` flags sampled points and ``extreme`` flags minima and maxima. Ties between extremes
    go to the smallest key. Axis values must be finite.
    """
    columns = points.columns
    sampled = top_n_per_group(
        points, [group_col], [draw(key, F.lit(seed)), key], samples_per_group
    )
    extreme_exprs = [
        F.min_by(F.struct(*columns), F.struct(F.col(axis) * direction, key))
        for axis in axes
        for direction in (1, -1)
    ]
    extremes = points.agg(
        F.array_compact(F.array(*extreme_exprs)).alias("ends")
    ).select(F.inline("ends"))
    return (
        sampled.select(*columns, F.lit(True).alias("by_draw"))
        .unionByName(extremes.withColumn("by_draw", F.lit(False)))
        .groupBy(*columns)
        .agg(
            F.bool_or("by_draw").alias("drawn"),
            F.bool_or(~F.col("by_draw")).alias("extreme"),
        )
    )


def mark_extremes(
    points: DataFrame, group_cols: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Add ``is_extreme``, flagging points at their group's minimum or maximum on any axis."""
    axis_bounds = points.groupBy(*group_cols).agg(
        *[F.array(F.min(axis), F.max(axis)).alias(f"_{axis}_ends") for axis in axes]
    )
    extreme_flags = F.array(
        *[F.array_contains(f"_{axis}_ends", F.col(axis)) for axis in axes]
    )
    is_extreme = (
        F.array_contains(extreme_flags, True).eqNullSafe(True).alias("is_extreme")
    )
    return join_group_stats(points, axis_bounds, group_cols).select(
        *points.columns, is_extreme
    )
