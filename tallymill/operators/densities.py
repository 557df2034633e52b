"""Exact Gaussian kernel density estimates on a grid, normalised per group.

Duplicate values are pre-aggregated. Each task then sums its kernels over the whole grid, which
avoids cross-joining rows with grid points and shuffles only partial grids.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.parsing import finite
from tallymill.operators.joins import join_group_stats
from tallymill.operators.quantiles import quantile, compute_cumulative_weights
from tallymill.operators.reshaping import unpivot_finite_values
from tallymill.session import ship_package

_NEGLIGIBLE_DENSITY = 1e-12
_UNDERFLOW_DENSITY = 1e-300
# Normal reference bandwidth rule: the scale factor and the IQR of a standard normal distribution.
_BANDWIDTH_FACTOR = 1.06
_NORMAL_IQR = 1.34


class _GridAxis(NamedTuple):
    """An evenly spaced grid axis. ``bandwidth`` names the kernel standard deviation column."""

    column: str
    bandwidth: str
    start: float
    stop: float
    points: int

    def at(self, index: Column | np.ndarray) -> Column | np.ndarray:
        return index / (self.points - 1) * (self.stop - self.start) + self.start

    def kernels(self, batch: pa.RecordBatch) -> np.ndarray:
        """Evaluate one group's Gaussian kernels as a matrix of shape ``(points, rows)``."""
        sigma = batch[self.bandwidth][0].as_py()
        z = (
            self.at(np.arange(self.points))[:, None] - batch[self.column].to_numpy()
        ) / sigma
        return np.exp(z * z / -2) / (sigma * math.sqrt(2 * math.pi))


def estimate_density_1d(
    df: DataFrame,
    groups: Sequence[str],
    x: str,
    start: float,
    stop: float,
    points: int = 100,
) -> DataFrame:
    """Estimate the density of ``x`` per group at evenly spaced points, using Scott's bandwidth.

    Returns ``groups..., point, x, bandwidth, density``. A group needs two distinct finite values.
    """
    finite_df = _select_finite_rows(df, groups, [x])
    axis = _GridAxis(x, "bandwidth", start, stop, points)
    n, density = F.count("*"), F.col("density")
    bandwidths = (
        finite_df.groupBy(*groups)
        .agg(n.alias("n"), (F.stddev_samp(x) * n**-0.2).alias("bandwidth"))
        .where(F.col("bandwidth") > 0)
    )
    return _sum_kernels(finite_df, bandwidths, groups, [axis]).select(
        *groups,
        F.col("cell").alias("point"),
        axis.at(F.col("cell")).alias(x),
        "bandwidth",
        F.when(density < _NEGLIGIBLE_DENSITY, 0.0).otherwise(density).alias("density"),
    )


def estimate_density_2d(
    df: DataFrame, groups: Sequence[str], x: str, y: str, points: int = 100
) -> DataFrame:
    """Estimate the joint density of ``x`` and ``y`` per group on a shared square grid.

    Returns ``groups..., i, j, x, y, density``. Groups with no spread on either axis are dropped.
    """
    finite_df = _select_finite_rows(df, groups, [x, y])
    ranges = finite_df.agg(
        *[F.array(F.min(name), F.max(name)) for name in (x, y)]
    ).first()
    axes = [
        _GridAxis(name, f"_{name}_bandwidth", min_val or 0.0, max_val or 0.0, points)
        for name, (min_val, max_val) in zip((x, y), ranges)
    ]
    i = F.floor(F.col("cell") / points).cast("int")
    j = F.col("cell") % points
    return _sum_kernels(
        finite_df, _compute_robust_bandwidths(finite_df, groups, axes), groups, axes
    ).select(
        *groups,
        i.alias("i"),
        j.alias("j"),
        *[axis.at(index).alias(axis.column) for axis, index in zip(axes, (i, j))],
        "density",
    )


def with_density_levels(
    grids: DataFrame, groups: Sequence[str], levels: int = 2
) -> DataFrame:
    """Bin each group's densities into equal-width contour levels between their min and max.

    Adds the ``thresholds`` between levels, each point's ``level`` (the number of thresholds its
    density exceeds) and ``level_mass`` (that level's share of the group's total density). If a
    group's density underflows across the grid, its thresholds and levels are 0 and its mass is
    null. Each window partition holds one grid, whose size is independent of the source row count.
    """
    if levels < 1:
        raise ValueError("There must be at least one level")
    density = F.col("density")
    window = Window.partitionBy(F.lit(0), *groups)
    min_val = F.col("_least")
    max_val = F.col("_greatest")
    has_mass = max_val >= _UNDERFLOW_DENSITY
    cut_points = (
        min_val + (max_val - min_val) * (level / levels) for level in range(1, levels)
    )
    thresholds = F.array(*(F.when(has_mass, cut).otherwise(0.0) for cut in cut_points))
    level_total = F.sum(density).over(window.orderBy("level").rangeBetween(0, 0))
    return (
        grids.withColumns(
            {
                "_least": F.min(density).over(window),
                "_greatest": F.max(density).over(window),
            }
        )
        .withColumn("thresholds", thresholds.cast("array<double>"))
        .withColumn(
            "level",
            F.size(F.filter("thresholds", lambda cut: has_mass & (density > cut))),
        )
        .withColumn(
            "level_mass", F.when(has_mass, level_total / F.sum(density).over(window))
        )
        .drop("_least", "_greatest")
    )


def _select_finite_rows(
    df: DataFrame, groups: Sequence[str], columns: list[str]
) -> DataFrame:
    finite_cols = [finite(name).cast("double").alias(name) for name in columns]
    return df.select(*groups, *finite_cols).dropna(subset=columns)


def _compute_robust_bandwidths(
    df: DataFrame, groups: Sequence[str], axes: Sequence[_GridAxis]
) -> DataFrame:
    """Apply the normal reference rule to the smaller of the standard deviation and scaled IQR."""
    keys = [*groups, "column_name"]
    values = unpivot_finite_values(df, [axis.column for axis in axes], groups)
    stddev_df = values.groupBy(*keys).agg(
        F.count("*").alias("n"), F.stddev_samp("value").alias("spread")
    )
    scaled_iqr_df = (
        compute_cumulative_weights(values, keys)
        .groupBy(*keys)
        .agg(((quantile(0.75) - quantile(0.25)) / _NORMAL_IQR).alias("spread"))
    )

    def compute_bandwidth(axis: _GridAxis) -> Column:
        spread = F.min(F.when(F.col("column_name") == axis.column, F.col("spread")))
        return (_BANDWIDTH_FACTOR * spread * F.max("n") ** -0.2).alias(axis.bandwidth)

    return (
        stddev_df.unionByName(scaled_iqr_df, allowMissingColumns=True)
        .groupBy(*groups)
        .agg(F.max("n").alias("n"), *map(compute_bandwidth, axes))
        .where(F.least(*[axis.bandwidth for axis in axes]) > 0)
    )


def _sum_kernels(
    df: DataFrame,
    bandwidths: DataFrame,
    groups: Sequence[str],
    axes: Sequence[_GridAxis],
) -> DataFrame:
    """Return the mean kernel value as ``density``, per group and ``cell`` of a 1D or 2D grid."""
    keys = [*groups, *[axis.bandwidth for axis in axes]]

    def compute_partial_grids(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = batch["_number"].to_numpy()
            _, starts, sizes = np.unique(
                group_ids, return_index=True, return_counts=True
            )
            for group in map(batch.slice, starts, sizes):
                x_kernels, *y_kernels = (axis.kernels(group) for axis in axes)
                x_kernels *= group["count"].to_numpy() / group["n"].to_numpy()
                cells = (
                    (x_kernels @ y_kernels[0].T).ravel()
                    if y_kernels
                    else x_kernels.sum(axis=1)
                )
                yield group.select(keys).slice(0, 1).append_column(
                    "cells", pa.array([cells])
                )

    ship_package(df.sparkSession)
    bandwidths_with_id = bandwidths.withColumn(
        "_number", F.monotonically_increasing_id()
    )
    schema = bandwidths.select(
        *keys, F.lit(None).cast("array<double>").alias("cells")
    ).schema
    return (
        join_group_stats(df.groupBy(*df.columns).count(), bandwidths_with_id, groups)
        .sortWithinPartitions("_number")
        .mapInArrow(compute_partial_grids, schema.toNullable())
        .select(*keys, F.posexplode("cells").alias("cell", "density"))
        .groupBy(*keys, "cell")
        .agg(F.sum("density").alias("density"))
    )
