"""Percentile intervals for means, using the Poisson bootstrap (Hanley and MacGibbon, 2006).

Each row gets a Poisson weight in each resample, so partitions can be processed independently.
Duplicate values are pre-aggregated, since a sum of Poisson weights is also Poisson. Weights are
seeded by a hash of the value and its group, so they do not depend on row order or partitioning.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import finite, named
from tallymill.operators.splits import DEFAULT_SEED
from tallymill.session import ship_package


def bootstrap_means(
    df: DataFrame,
    column: str,
    groups: Sequence[str] = (),
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return ``n``, the exact ``mean``, ``ci_low`` and ``ci_high`` per group with finite values.

    Null keys form their own group. Empty resamples, which occur only in very small groups, have
    no mean and are skipped. The confidence bounds are clamped to the range of the values.
    """
    if resamples < 1 or not 0 < confidence < 1:
        raise ValueError(
            "There must be a resample, and the confidence must lie between 0 and 1"
        )
    group_key = F.struct(F.lit(0).alias("_all"), *map(named, groups)).alias("group")
    values = df.select(
        group_key, finite(named(column).cast("double")).alias("value")
    ).dropna()
    counts = values.groupBy("group", "value").count()
    tail_prob = (1 - confidence) / 2
    ci_bounds = (
        _compute_resample_means(counts, resamples, seed)
        .groupBy("group")
        .agg(F.percentile("mean", [tail_prob, 1 - tail_prob]).alias("limits"))
    )
    exact_stats = counts.groupBy("group").agg(
        F.sum("count").alias("n"),
        (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias("mean"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    estimates = {
        "mean": F.col("mean"),
        "ci_low": F.col("limits")[0],
        "ci_high": F.col("limits")[1],
    }
    return exact_stats.join(ci_bounds, "group").select(
        *(F.col("group")[name].alias(name) for name in groups),
        "n",
        *(
            F.least(F.greatest(x, "least"), "greatest").alias(name)
            for name, x in estimates.items()
        ),
    )


def _compute_resample_means(counts: DataFrame, resamples: int, seed: int) -> DataFrame:
    """Return ``group, resample, mean`` by merging partial weighted sums from each partition."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group_ids = batch["name"].dictionary_encode().indices
            for start, end in pairwise(
                np.flatnonzero(np.diff(group_ids, prepend=-1, append=-1))
            ):
                rows, sizes, sums = (
                    batch[start:end],
                    np.zeros(resamples),
                    np.zeros(resamples),
                )
                columns = (
                    rows[name].to_pylist() for name in ("value", "count", "stream")
                )
                for value, count, value_seed in zip(*columns):
                    weights = np.random.default_rng(value_seed).poisson(
                        count, resamples
                    )
                    sizes += weights
                    sums += weights * value
                yield pa.record_batch(
                    {"group": rows["group"][:1], "size": [sizes], "sum": [sums]}
                )

    ship_package(counts.sparkSession)
    seed_expr = F.shiftrightunsigned(F.xxhash64("name", "value", F.lit(seed)), 1)
    array_cols = (
        F.lit(None).cast("array<double>").alias(name) for name in ("size", "sum")
    )
    return (
        counts.withColumn("name", F.to_json("group"))
        .withColumn("stream", seed_expr)
        .sortWithinPartitions("name")
        .mapInArrow(
            compute_partial_sums,
            counts.select("group", *array_cols).schema.toNullable(),
        )
        .select(
            "group", F.posexplode(F.arrays_zip("size", "sum")).alias("resample", "part")
        )
        .groupBy("group", "resample")
        .agg(F.try_divide(F.sum("part.sum"), F.sum("part.size")).alias("mean"))
    )
