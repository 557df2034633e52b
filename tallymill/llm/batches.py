"""Utilities for splitting rows into size-bounded shards across tasks and chunks within a task."""

import ctypes
import math
import platform
import statistics
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.session import ship_package

Result = TypeVar("Result")

CHUNK_BYTES = 4 << 20
_HISTOGRAM_BINS = 16_384
_SHARDS_PER_TASK = 16
_TASKS_PER_CORE = 32


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each exceeding ``max_bytes`` by at most its last text's size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def release_unused_memory(result: Result) -> Result:
    """Release freed memory to the operating system and return ``result`` unchanged.

    Spark keeps several Python workers alive per core, each otherwise holding its peak memory.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
    return result


def annotate(
    docs: DataFrame,
    text_col: str,
    annotate_chunk: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, computed by calling ``annotate_chunk`` on each chunk of texts.

    Only the text column is sent to Python workers, and only the new columns are sent back. Rows
    are not shuffled or merged. Existing columns with the same names are replaced.
    """
    ship_package(docs.sparkSession)
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    @F.arrow_udf(struct_type)
    def annotate_batch(texts: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in iter_chunk_slices(texts):
            columns = zip(annotate_chunk(texts[row_slice]), fields, strict=True)
            arrays = [pa.array(values, field.type) for values, field in columns]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return release_unused_memory(
            pa.chunked_array(chunks, pa.struct(fields)).combine_chunks()
        )

    # Mark the UDF nondeterministic so Spark does not duplicate it in every filter on its result.
    temp_col = f"_{uuid.uuid4().hex}"
    return (
        docs.withColumn(
            temp_col, annotate_batch.asNondeterministic()(sanitize_text(text_col))
        )
        .withColumns({name: F.col(temp_col)[name] for name in struct_type.names})
        .drop(temp_col)
    )


def assign_balanced_shards(
    df: DataFrame,
    key_hash: Column,
    row_size: Column,
    shard_size: int,
    salt_cols: Sequence[str] = (),
) -> tuple[Column, int]:
    """Return a shard ID column and the shard count, targeting ``shard_size`` per shard.

    Rows with the same ``key_hash`` share a shard, except for hot keys that would overflow it. These
    are detected with a histogram over all rows and salted with ``salt_cols`` and the source
    partition ID to avoid skew.
    """
    bin_expr = F.pmod(F.shiftright(key_hash, 32), F.lit(_HISTOGRAM_BINS))
    bin_sizes = dict(df.groupBy(bin_expr).agg(F.sum(row_size)).collect())
    n_shards = max(1, math.ceil(sum(bin_sizes.values()) / shard_size))
    median_size = statistics.median(
        bin_sizes.get(bin_id, 0) for bin_id in range(_HISTOGRAM_BINS)
    )
    if hot_bins := [
        bin_id
        for bin_id, size in bin_sizes.items()
        if size > 1.01 * median_size + shard_size
    ]:
        salted_hash = F.xxhash64(key_hash, F.spark_partition_id(), *salt_cols)
        key_hash = F.when(bin_expr.isin(hot_bins), salted_hash).otherwise(key_hash)
    return F.pmod(key_hash, F.lit(n_shards)).cast("int"), n_shards


def group_by_shard(df: DataFrame, shard_col: str, n_shards: int) -> GroupedData:
    """Group rows by a shard ID below ``n_shards``, assigning shards to tasks round-robin.

    Unlike hash partitioning, this balances load evenly. The task count scales with the data size.
    """
    return df.repartitionById(
        get_task_count(df.sparkSession, n_shards), shard_col
    ).groupBy(shard_col)


def get_task_count(spark: SparkSession, n_shards: int) -> int:
    """Return the task count: one shard per task until the cluster is saturated, then several."""
    target_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(min(n_shards, target_tasks), math.ceil(n_shards / _SHARDS_PER_TASK))
