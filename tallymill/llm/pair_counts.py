"""Corpus-wide token pair counts, stored as dense vectors indexed by minimal perfect hashes.

Distinct pairs are partitioned into slices by their second token id, and each slice's hash function
is built in a task. Per-partition counts are then converted to vectors with one element per slot
and summed by tree aggregation.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.perfect_hash import PerfectHash
from tallymill.session import materialize

SLICE_PAIRS = 1 << 18
FAN_IN = 16

_HASH_SCHEMA = "slice int, level_words binary, bits binary, keys binary"
_VECTOR_SCHEMA = "slice int, branch long, counts binary"


def encode_pair_key(first_ids: np.ndarray, second_ids: np.ndarray) -> np.ndarray:
    """Pack each pair of token ids into one 64-bit key."""
    return first_ids.astype(np.int64) << 32 | second_ids


def decode_pair_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack keys from ``encode_pair_key`` into their first and second token ids."""
    return (keys >> 32).astype(np.int32), (keys & 0xFFFFFFFF).astype(np.int32)


@dataclass(frozen=True)
class CountSlice:
    """Pair counts by hash slot. ``is_best`` flags the most frequent pairs for each second id."""

    function: PerfectHash
    counts: np.ndarray
    is_best: np.ndarray

    @classmethod
    def from_row(cls, row: Mapping[str, bytes]) -> "CountSlice":
        """Deserialize a slice from a row of ``PairCounts.slices``."""
        perfect_hash = _deserialize_perfect_hash(row)
        counts = np.frombuffer(row["counts"], np.int64)
        second_ids, group_indices = np.unique(
            decode_pair_keys(perfect_hash.keys)[1], return_inverse=True
        )
        max_counts = np.zeros(len(second_ids), np.int64)
        np.maximum.at(max_counts, group_indices, counts)
        return cls(perfect_hash, counts, counts == max_counts[group_indices])


@dataclass(frozen=True)
class CountTable:
    """Some or all of the ``n_slices`` slices, keyed by slice id for lookups inside a task."""

    slices: Mapping[int, CountSlice]
    n_slices: int

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's count and ``is_best`` flag, or 0 and False if not in this table."""
        counts = np.zeros(len(keys), np.int64)
        is_best = np.zeros(len(keys), bool)
        slice_ids = decode_pair_keys(keys)[1] % self.n_slices
        for slice_id, count_slice in self.slices.items():
            indices = np.flatnonzero(slice_ids == slice_id)
            slots = count_slice.function.slots(keys[indices])
            indices = indices[slots >= 0]
            slots = slots[slots >= 0]
            counts[indices], is_best[indices] = (
                count_slice.counts[slots],
                count_slice.is_best[slots],
            )
        return counts, is_best


@dataclass(frozen=True)
class PairCounts:
    """A materialized table of hash functions and count vectors, one row per non-empty slice."""

    slices: DataFrame
    n_slices: int

    def pairs(self) -> DataFrame:
        """Return ``a_id, b_id, count, is_best`` for every distinct pair."""

        def unpack_slices(batches):
            for row in (row for batch in batches for row in batch.to_pylist()):
                count_slice = CountSlice.from_row(row)
                columns = [
                    *decode_pair_keys(count_slice.function.keys),
                    count_slice.counts,
                    count_slice.is_best,
                ]
                yield pa.record_batch(columns, ["a_id", "b_id", "count", "is_best"])

        return self.slices.mapInArrow(
            unpack_slices, "a_id int, b_id int, count long, is_best boolean"
        )

    def portions(self, max_pairs: int) -> list[list[int]]:
        """Group slice ids so that each group has at most ``max_pairs`` pairs or a single slice."""
        groups, group_size = [[]], 0
        sizes_df = self.slices.select("slice", F.octet_length("counts") / 8)
        for slice_id, size in sorted(sizes_df.collect()):
            if group_size and group_size + size > max_pairs:
                groups, group_size = [*groups, []], 0
            groups[-1].append(slice_id)
            group_size += size
        return groups

    def table(self, slice_ids: list[int]) -> CountTable:
        """Collect the given slices to the driver as a lookup table."""
        rows = self.slices.where(F.col("slice").isin(slice_ids)).collect()
        return CountTable(
            {row.slice: CountSlice.from_row(row) for row in rows}, self.n_slices
        )


def count_pairs(
    partials: DataFrame, pairs_per_slice: int = SLICE_PAIRS, fan_in: int = FAN_IN
) -> PairCounts:
    """Sum partial counts given as ``part, pair, count``, with about one row per part id and pair.

    No task sums more than ``fan_in`` parts or vectors, however skewed the pair frequencies are.
    """
    if fan_in < 2:
        raise ValueError("A level of the tree must join at least two vectors")
    partials = materialize(partials)
    distinct_df = materialize(partials.groupBy("pair").agg(F.max("part").alias("part")))
    n_pairs, max_part_id = distinct_df.agg(F.count("*"), F.max("part")).first()
    parallelism = partials.sparkSession.sparkContext.defaultParallelism
    n_slices = max(math.ceil(n_pairs / pairs_per_slice), parallelism)
    slice_col = (
        (F.col("pair").bitwiseAND(0xFFFFFFFF) % n_slices).cast("int").alias("slice")
    )
    by_slice = distinct_df.select(slice_col, "pair").groupBy("slice")
    hashes_df = materialize(by_slice.applyInArrow(_build_hash_row, _HASH_SCHEMA))

    def get_parent_branch(child_col: str) -> Column:
        return F.expr(f"{child_col} div {fan_in}").alias("branch")

    max_branch_id = (max_part_id or 0) // fan_in
    branch_col = F.explode(
        F.sequence(F.lit(0), F.lit(max_branch_id)).cast("array<long>")
    )
    vectors_df = (
        partials.select(slice_col, get_parent_branch("part"), "pair", "count")
        .groupBy("slice", "branch")
        .cogroup(hashes_df.withColumn("branch", branch_col).groupBy("slice", "branch"))
        .applyInArrow(_build_dense_vector, _VECTOR_SCHEMA)
    )
    while max_branch_id:
        by_parent = vectors_df.withColumn(
            "branch", get_parent_branch("branch")
        ).groupBy("slice", "branch")
        vectors_df = by_parent.applyInArrow(_sum_vectors, _VECTOR_SCHEMA)
        max_branch_id //= fan_in
    return PairCounts(
        materialize(hashes_df.join(vectors_df.drop("branch"), "slice")), n_slices
    )


def _deserialize_perfect_hash(row: Mapping[str, bytes]) -> PerfectHash:
    dtypes = {"level_words": np.int64, "bits": np.uint64, "keys": np.int64}
    return PerfectHash(
        **{name: np.frombuffer(row[name], dtype) for name, dtype in dtypes.items()}
    )


def _build_hash_row(pairs: pa.Table) -> pa.Table:
    perfect_hash = PerfectHash.of(pairs["pair"].to_numpy())
    columns = {name: [values.tobytes()] for name, values in vars(perfect_hash).items()}
    return pa.table({"slice": pairs["slice"][:1], **columns})


def _build_vector_row(table: pa.Table, counts: np.ndarray) -> pa.Table:
    return table.select(["slice", "branch"])[:1].append_column(
        "counts", [[counts.tobytes()]]
    )


def _build_dense_vector(partials: pa.Table, functions: pa.Table) -> pa.Table:
    perfect_hash = _deserialize_perfect_hash(functions.to_pylist()[0])
    slots = perfect_hash.slots(partials["pair"].to_numpy())
    if (slots < 0).any():
        raise LookupError("A counted pair is not among the keys of its hash function")
    counts = np.zeros(len(perfect_hash.keys), np.int64)
    np.add.at(counts, slots, partials["count"].to_numpy())
    return _build_vector_row(functions, counts)


def _sum_vectors(vectors: pa.Table) -> pa.Table:
    count_arrays = (
        np.frombuffer(vector.as_buffer(), np.int64) for vector in vectors["counts"]
    )
    return _build_vector_row(vectors, sum(count_arrays))
