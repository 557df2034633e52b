"""Labeled feature rows and the two operations all learners use: aggregation and weighted sampling."""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.hashing import SALTED_HASH_RANGE, salted_hashes
from tallymill.operators.features import require_columns
from tallymill.operators.ranking import top_n_per_group
from tallymill.operators.splits import Split
from tallymill.session import (
    materialize,
    run_concurrently,
    ship_package,
    get_shuffle_partitions,
    small_batches,
    spread,
)

Result = TypeVar("Result")

# Each Spark task processes one partition, one block of rows at a time.
MIN_PART_ROWS = 2500
BLOCK_ROWS = 4096
SAMPLED_PER_CLASS = 2048
# Maximum fits per job, which bounds the parameters broadcast and the aggregates collected.
MAX_BATCH_FITS = 250

# Pack adjacent sums into one row to reduce the number of groups Spark has to aggregate.
_VALUE_COLUMNS = [f"value_{i}" for i in range(16)]
_SUMS_SCHEMA = (
    f"fit int, slot int, {', '.join(f'{name} double' for name in _VALUE_COLUMNS)}"
)
_PACKED_SCHEMA = "key binary, y binary, x binary"


class Block(NamedTuple):
    """A batch of rows as arrays of key hashes, labels and features.

    ``x`` has one row per example and is stored in column-major order for faster NumPy operations.
    """

    key: np.ndarray
    y: np.ndarray
    x: np.ndarray

    def where(self, mask: np.ndarray) -> "Block":
        """Return the rows where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return Block(
            self.key[indices],
            self.y[indices],
            self.x.T.take(indices, axis=1, mode="clip").T,
        )

    def tested_by(self, split: Split) -> np.ndarray:
        """Return a boolean mask of the rows in the test set of ``split``."""
        return split.test_mask(self.key, self.y)


class Sum(NamedTuple):
    """Request for the element-wise sum (max if ``greatest``) of a fixed-size array over all blocks."""

    measure: Callable[[Block], np.ndarray]
    shape: tuple[int, ...]
    greatest: bool = False


class Guess(Sum):
    """Request to evaluate ``measure`` on one bounded sample, to warm-start the full passes."""


class Draw(NamedTuple):
    """Request to sample ``size`` rows without replacement per weight vector that ``measure`` returns.

    A row's priority is an exponential variate divided by its weight, and the lowest values are
    selected (Efraimidis and Spirakis, 2006). Variates are derived from the row keys, so the sample
    is independent of partitioning.
    """

    measure: Callable[[Block], tuple[Block, np.ndarray]]
    size: int
    salt: int


class Examples:
    """A dataset with a unique key, a boolean label and finite features, prepared for repeated passes.

    Rows are checkpointed unless ``stored`` is false. The input partitioning is kept, except that
    ``many_models`` first repartitions an input with few partitions across the cores. The first pass
    serializes the rows into blocks, so later passes avoid per-row conversion.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        label: str,
        features: Sequence[str],
        many_models: bool = False,
        stored: bool = True,
        block_rows: int = BLOCK_ROWS,
        sampled_per_class: int = SAMPLED_PER_CLASS,
    ):
        require_columns(df, [key, label, *features])
        self.spark = df.sparkSession
        self.features = tuple(features)
        self.block_rows = block_rows
        self.sampled_per_class = sampled_per_class
        ship_package(self.spark)
        x = F.array(*features).cast("array<double>")
        rows = df.select(F.col(key).alias("key"), F.col(label).alias("y"), x.alias("x"))
        rows = spread(rows, "key") if many_models else rows
        self.rows = materialize(rows) if stored else rows
        self._stored = stored
        self._packed = None
        self._packing = threading.Lock()
        medians = ", ".join(
            f"percentile_approx(x[{i}], 0.5, 10)" for i in range(len(features))
        )
        stats = self.rows.selectExpr(
            "count(*)", "count_if(y)", f"array({medians})"
        ).first()
        self.size, self.positives = stats[:2]
        self.rough_medians = np.nan_to_num(np.array(stats[2], float))

        max_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(self.spark),
        )
        self.parts = max(
            1, min(self.size // min(MIN_PART_ROWS, block_rows), max_partitions)
        )

    def in_batches(
        self, action: Callable[[list[int]], Result], count: int
    ) -> list[Result]:
        """Run ``action`` on random batches of fit indices, with enough jobs to use all cores."""
        min_jobs = math.ceil(self.spark.sparkContext.defaultParallelism / self.parts)
        num_batches = min(max(min_jobs, math.ceil(count / MAX_BATCH_FITS)), count)
        fit_ids = np.random.default_rng(0).permutation(count).tolist()
        return run_concurrently(
            self.spark, action, [fit_ids[i::num_batches] for i in range(num_batches)]
        )

    def map_blocks(
        self,
        function: Callable[[Iterator[Block]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Apply ``function`` to the blocks of each partition and return the resulting DataFrame."""
        return _map_blocks(_hash_keys(self.rows), self.block_rows, function, schema)

    def totals(self, requests: Sequence[Sum]) -> list[np.ndarray]:
        """Compute all requested aggregates in one pass. Each task emits one set of partial sums."""
        return _collect_aggregates(self._parts, requests)

    def guesses(self, requests: Sequence[Guess]) -> list[np.ndarray]:
        """Evaluate each request on a random sample of up to ``sampled_per_class`` rows per class."""
        return _collect_aggregates(self._sample, requests)

    def winners(self, requests: Sequence[Draw]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the keys and features of the rows sampled for each request, in one pass."""
        broadcast_requests = self.spark.sparkContext.broadcast(list(requests))

        def generate_candidates(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
            for block in blocks:
                candidates = [
                    _select_sample_candidates(block, *item)
                    for item in enumerate(broadcast_requests.value)
                ]
                yield pa.concat_batches(candidates)

        schema = (
            "fit long, draw long, wanted long, lot double, key long, x array<double>"
        )
        candidates_df = _map_serialized_blocks(self._parts, generate_candidates, schema)
        max_sample_size = max(request.size for request in requests)
        ranked_df = top_n_per_group(
            candidates_df, ["fit", "draw"], ["lot", "key"], max_sample_size
        )
        with small_batches(self.spark):
            sampled = ranked_df.where("place <= wanted").toArrow()
        broadcast_requests.destroy()
        sampled = sampled.sort_by(
            [(name, "ascending") for name in ("fit", "draw", "place")]
        )
        offsets = sampled["fit"].to_numpy().searchsorted(np.arange(1, len(requests)))
        keys, points = (
            np.split(sampled[name].to_numpy(), offsets) for name in ("key", "x")
        )
        return list(zip(keys, map(np.vstack, points)))

    @property
    def _parts(self) -> DataFrame:
        with self._packing:
            if self._packed is None:
                serialized_df = self.map_blocks(
                    _serialize_blocks, _PACKED_SCHEMA
                ).coalesce(self.parts)
                self._packed = (
                    materialize(serialized_df) if self._stored else serialized_df
                )
        return self._packed

    @cached_property
    def _sample(self) -> DataFrame:
        sorted_df = _hash_keys(self.rows).orderBy("key")
        class_samples = (
            sorted_df.where(predicate).limit(self.sampled_per_class)
            for predicate in ("y", "NOT y")
        )
        sample_df = DataFrame.union(*class_samples).repartition(1)
        return materialize(
            _map_blocks(sample_df, None, _serialize_blocks, _PACKED_SCHEMA)
        )


def compute_partial_sums(
    blocks: Iterator[Block], requests: Sequence[Sum]
) -> pa.RecordBatch:
    """Compute one task's partial aggregates for all requests, as rows of ``fit, slot`` and values."""
    slot_counts = _count_slots(requests)
    values = np.zeros((slot_counts.sum(), len(_VALUE_COLUMNS)))
    totals = _split_by_request(values, requests)
    for request, total in zip(requests, totals):
        total.fill(-np.inf if request.greatest else 0)
    for block in blocks:
        for request, total in zip(requests, totals):
            (np.maximum if request.greatest else np.add)(
                total, request.measure(block), out=total
            )
    fit_ids = np.repeat(np.arange(len(requests), dtype=np.int32), slot_counts)
    slots = (
        np.arange(len(fit_ids)) - (np.cumsum(slot_counts) - slot_counts)[fit_ids]
    ).astype(np.int32)
    return pa.record_batch(
        [fit_ids, slots, *values.T], ["fit", "slot", *_VALUE_COLUMNS]
    )


def _collect_aggregates(
    serialized_df: DataFrame, requests: Sequence[Sum]
) -> list[np.ndarray]:
    broadcast_requests = serialized_df.sparkSession.sparkContext.broadcast(
        list(requests)
    )
    partials_df = _map_serialized_blocks(
        serialized_df,
        lambda blocks: [compute_partial_sums(blocks, broadcast_requests.value)],
        _SUMS_SCHEMA,
    )
    grouped = partials_df.groupBy("fit", "slot")
    if fits_using_max := ", ".join(
        str(fit) for fit, request in enumerate(requests) if request.greatest
    ):
        agg_exprs = (
            f"IF(fit IN ({fits_using_max}), max({name}), sum({name}))"
            for name in _VALUE_COLUMNS
        )
        aggregated_df = grouped.agg(*map(F.expr, agg_exprs))
    else:
        aggregated_df = grouped.sum(*_VALUE_COLUMNS)
    with small_batches(serialized_df.sparkSession):
        table = aggregated_df.toArrow().sort_by(
            [("fit", "ascending"), ("slot", "ascending")]
        )
    broadcast_requests.destroy()
    columns = (
        table if len(table) else compute_partial_sums(iter(()), requests)
    ).columns[2:]
    return _split_by_request(np.column_stack(columns), requests)


def _count_slots(requests: Sequence[Sum]) -> np.ndarray:
    return np.array(
        [
            math.ceil(math.prod(request.shape) / len(_VALUE_COLUMNS))
            for request in requests
        ]
    )


def _split_by_request(values: np.ndarray, requests: Sequence[Sum]) -> list[np.ndarray]:
    """Split the slot rows into one view per request, each with the requested shape."""
    chunks = zip(np.split(values, np.cumsum(_count_slots(requests))[:-1]), requests)
    return [
        chunk.ravel()[: math.prod(request.shape)].reshape(request.shape)
        for chunk, request in chunks
    ]


def _select_sample_candidates(block: Block, fit: int, request: Draw) -> pa.RecordBatch:
    rows, weights = request.measure(block)
    uniform = (
        salted_hashes(rows.key, request.salt + np.arange(len(weights))[:, None])
        / SALTED_HASH_RANGE
    )
    priorities = np.full(weights.shape, np.inf)
    np.divide(-np.log1p(-uniform), weights, out=priorities, where=weights > 0)
    selected = priorities.argsort(axis=1, kind="stable")[:, : request.size]
    draw_indices = np.indices(selected.shape)[0].ravel()
    row_indices = selected.ravel()
    offsets = np.arange(len(row_indices) + 1) * rows.x.shape[1]
    return pa.record_batch(
        {
            "fit": np.full(len(row_indices), fit),
            "draw": draw_indices,
            "wanted": np.full(len(row_indices), request.size),
            "lot": priorities[draw_indices, row_indices],
            "key": rows.key[row_indices],
            "x": pa.ListArray.from_arrays(offsets, rows.x[row_indices].ravel()),
        }
    )


def _hash_keys(rows: DataFrame) -> DataFrame:
    return rows.withColumn("key", F.xxhash64("key"))


def _map_blocks(
    rows: DataFrame, size: int | None, function: Callable, schema: str
) -> DataFrame:
    """Apply ``function`` to blocks of up to ``size`` rows, or whole partitions if ``size`` is None."""

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        if size is None and (batches := list(batches)):
            batches = [pa.concat_batches(batches)]
        for batch in filter(len, batches):
            step = math.ceil(len(batch) / math.ceil(len(batch) / (size or len(batch))))
            yield from (
                _batch_to_block(batch.slice(start, step))
                for start in range(0, len(batch), step)
            )

    return rows.mapInArrow(lambda batches: iter(function(iter_blocks(batches))), schema)


def _serialize_blocks(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
    for block in blocks:
        yield pa.record_batch(
            [[array.tobytes("F")] for array in block], list(Block._fields)
        )


def _map_serialized_blocks(
    serialized_df: DataFrame, function: Callable, schema: str
) -> DataFrame:
    """Deserialize the blocks produced by ``_serialize_blocks`` and apply ``function`` to them."""

    def deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            for row in zip(*batch.columns):
                buffers = (scalar.as_py() for scalar in row)
                key, y, x = map(np.frombuffer, buffers, (np.int64, bool, float))
                yield Block(key, y, x.reshape(-1, len(key)).T)

    return serialized_df.mapInArrow(
        lambda batches: iter(function(deserialize_blocks(batches))), schema
    )


def _batch_to_block(batch: pa.RecordBatch) -> Block:
    batch = batch.sort_by("key")
    x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
    if batch["y"].null_count or not np.isfinite(x).all():
        raise ValueError("Every example needs a label and finite features")
    y = batch["y"].to_numpy(zero_copy_only=False)
    return Block(batch["key"].to_numpy(), y, np.asfortranarray(x))
