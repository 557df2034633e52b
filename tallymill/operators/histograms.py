"""Compute any number of histograms, including empty bins, in two scans of the input."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import finite, named
from tallymill.session import small_table

SCALES = {
    "plain": lambda value: value,
    "log10": lambda value: F.when(value > 0, F.log10(value)),
    "sqrt": lambda value: F.when(value >= 0, F.sqrt(value)),
}
# Fallback padding and bin width for constant columns, whose range is zero.
_PADDING = 0.5
_FALLBACK_WIDTH = 0.1


class HistogramSpec(NamedTuple):
    """A column, bin count and scale transform. Values outside the scale's domain are excluded."""

    column: str
    bins: int
    scale: str = "plain"

    def values(self) -> Column:
        """Return the scaled values, with null for non-finite or out-of-domain inputs."""
        return SCALES[self.scale](finite(named(self.column).cast("double")))


def compute_edge_aligned_histograms(
    df: DataFrame, specs: Sequence[HistogramSpec]
) -> DataFrame:
    """Count values in equal-width, left-closed bins from min to max; the last includes the max.

    Returns ``column_name, scale, bin, bin_start, bin_end, num``.
    """
    layouts = []
    for spec, min_val, max_val in _compute_ranges(df, specs):
        if min_val == max_val:
            min_val = min_val - _PADDING
            max_val = max_val + _PADDING
        position = _round_bin_position(
            (spec.values() - min_val) * spec.bins / (max_val - min_val)
        )
        bin_index = F.when(position >= spec.bins, spec.bins - 1).otherwise(
            F.floor(position)
        )
        width = (max_val - min_val) / spec.bins
        layouts.append(
            _BinLayout(spec, bin_index, min_val, width, ends=(0, spec.bins - 1))
        )
    return _count_bins(df, layouts).select(
        "column_name",
        "scale",
        "bin",
        (F.col("origin") + F.col("bin") * F.col("width")).alias("bin_start"),
        (F.col("origin") + (F.col("bin") + 1) * F.col("width")).alias("bin_end"),
        "num",
    )


def compute_centered_histograms(
    df: DataFrame, specs: Sequence[HistogramSpec]
) -> DataFrame:
    """Count values in right-closed bins centred on multiples of the bin width.

    The width is the range divided by ``bins - 1``. Returns ``column_name, scale, bin, center,
    width, num``, from the lowest non-empty bin to the highest.
    """
    layouts = []
    for spec, min_val, max_val in _compute_ranges(df, specs):
        width = (max_val - min_val) / (spec.bins - 1) or _FALLBACK_WIDTH
        bin_index = F.ceil(_round_bin_position(spec.values() / width) - 0.5)
        layouts.append(_BinLayout(spec, bin_index, 0.0, width))
    center = (F.col("bin") * F.col("width")).alias("center")
    return _count_bins(df, layouts).select(
        "column_name", "scale", "bin", center, "width", "num"
    )


class _BinLayout(NamedTuple):
    histogram: HistogramSpec
    bin_of: Column
    origin: float
    width: float
    ends: tuple[int, ...] = ()


def _round_bin_position(position: Column) -> Column:
    """Round to nine decimals so floating-point error cannot move a value across a bin edge."""
    return F.rint(position * 1e9) / 1e9


def _compute_ranges(
    df: DataFrame, specs: Sequence[HistogramSpec]
) -> list[tuple[HistogramSpec, float, float]]:
    values = [spec.values() for spec in specs]
    ranges = df.agg(*[F.array(F.min(value), F.max(value)) for value in values]).first()
    return [
        (spec, *bounds) for spec, bounds in zip(specs, ranges) if bounds[0] is not None
    ]


def _count_bins(df: DataFrame, layouts: Sequence[_BinLayout]) -> DataFrame:
    layouts_df = small_table(
        df.sparkSession,
        [
            (index, spec.column, spec.scale, origin, width, boundary_bins)
            for index, (spec, _, origin, width, boundary_bins) in enumerate(layouts)
        ],
        """index int, column_name string, scale string,
        origin double, width double, ends array<long>""",
    )
    bin_indices = F.array(*[layout.bin_of for layout in layouts]).cast("array<long>")
    counts = (
        df.select(F.posexplode(bin_indices).alias("index", "bin"))
        .dropna()
        .groupBy("index", "bin")
        .count()
        .groupBy("index")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("counts")
        )
    )
    required_bins = F.concat(F.map_keys("counts"), "ends")
    return (
        counts.join(F.broadcast(layouts_df), "index")
        .withColumn(
            "bin",
            F.explode(
                F.sequence(F.array_min(required_bins), F.array_max(required_bins))
            ),
        )
        .withColumn("num", F.zeroifnull(F.try_element_at("counts", F.col("bin"))))
    )
