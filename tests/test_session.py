"""Tests for lineage truncation in materialized DataFrames and for Arrow batch size limits."""

import pyarrow as pa
from pyspark.sql import functions as F

from tallymill.session import (
    UNKNOWN_SIZE_BYTES,
    estimate_size_bytes,
    materialize,
    small_batches,
)


def get_active_shuffle_ids(spark) -> set[str]:
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    return set(tracker.shuffleStatuses().keys().mkString(" ").split())


def test_materialized_and_source_dataframes_are_readable_after_shuffle_cleanup(spark):
    counts_df = spark.range(100).groupBy((F.col("id") % 7).alias("key")).count()
    sizes_df = counts_df.groupBy(F.col("count").alias("size")).count()
    initial_shuffle_ids = get_active_shuffle_ids(spark)
    materialized_df = materialize(sizes_df, free_shuffles=True)
    assert get_active_shuffle_ids(spark) <= initial_shuffle_ids
    assert (
        sorted(materialized_df.collect())
        == sorted(sizes_df.collect())
        == [(14, 5), (15, 2)]
    )
    assert len(get_active_shuffle_ids(spark) - initial_shuffle_ids) == 2


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = materialize(spark.range(10))
    assert estimate_size_bytes(df) == 80
    for _ in range(7):
        df = materialize(df.join(df, "id"))
        assert estimate_size_bytes(df) <= UNKNOWN_SIZE_BYTES
    assert sorted(row.id for row in df.collect()) == list(range(10))


def test_small_batches_limits_batch_size_and_restores_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [len(batch)]}) for batch in batches)

    df = spark.range(200, numPartitions=1).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with small_batches(spark):
        with small_batches(spark):
            pass
        batch_sizes = [
            row.size for row in df.mapInArrow(get_batch_sizes, "size long").collect()
        ]
    assert sum(batch_sizes) == 200 and max(batch_sizes) < 30
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )
