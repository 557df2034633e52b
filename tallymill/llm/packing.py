"""Pack documents into training sequences of several context sizes.

Short documents do not need a long window, and attention cost is quadratic in piece length. Each
piece is therefore routed to the shortest tier that fits it. Each tier is packed with best-fit
decreasing, gaps in long windows are backfilled from shorter tiers, and windows of similar cost are
grouped into training steps.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    group_by_shard,
    iter_chunk_slices,
    assign_balanced_shards,
    get_task_count,
    sanitize_text,
    release_unused_memory,
)
from tallymill.llm.tokenizer import BpeTokenizer
from tallymill.llm.words import binaries_from_buffers, lengths_to_offsets
from tallymill.session import ship_package

TIERS = (128, 512, 2048)
SHARD_BYTES = 8 << 20
PLANNING_INTERVAL_STEPS = 8
_ROW_BYTES = 64
_COLUMNS = "start length doc_tokens sequence_id offset context step_id worker".split()


class Piece(NamedTuple):
    """A contiguous span of one document's token ids. Pieces sort by length."""

    length: int
    document: int
    start: int


def pack_documents(
    docs_df: DataFrame,
    tokenizer: BpeTokenizer,
    eos_id: int,
    tiers: Sequence[int] = TIERS,
    workers: int = 8,
    doc_id: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    seed: int = 0,
    order: Sequence[str | Column] = (),
    stretch_steps: int = PLANNING_INTERVAL_STEPS,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece.

    ``eos_id`` is appended to each document, and every token belongs to exactly one piece. A row
    has the ``doc_id``, the piece's ``start`` and ``length`` within the ``doc_tokens``, and its
    ``ids`` as little-endian 32-bit integers. The piece is placed at ``offset`` in sequence
    ``sequence_id``, which has window size ``context`` and is assigned to ``worker`` (one of
    ``workers``) in training step ``step_id``.

    Documents are shuffled once into random shards of about ``shard_bytes`` of text, then tokenized
    and packed per shard. Every sequence fills its window, except at most one in the shortest tier
    of each shard.

    If ``order`` is given (e.g. from a data mix), the data is range-partitioned by it instead and
    packed in planning intervals of about ``stretch_steps`` steps. Sequence and step ids then
    increase with that order: any prefix of the steps covers a prefix of the documents, to within
    one interval, its last document and one step per tier. Spark samples the range boundaries, so
    they may differ between runs.

    Null or empty text yields only ``eos_id``. Long text is split into full windows and a
    remainder. Rows with null or duplicate ids are packed normally. Other columns are ignored.
    """
    tiers = sorted(set(tiers))
    if not tiers or min(tiers[0], workers, stretch_steps) < 1:
        raise ValueError(
            "Context sizes and the numbers of workers and steps must be positive"
        )
    ship_package(docs_df.sparkSession)
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)
    interval_tokens = stretch_steps * workers * tiers[-1] if order else math.inf

    def pack_shard(table: pa.Table, first_id: int) -> pa.Table:
        texts = table["text"].combine_chunks()
        encoded = [
            broadcast_tokenizer.value.encode(texts[chunk])
            for chunk in iter_chunk_slices(texts, 2 * shard_bytes)
        ]
        token_ids = np.concatenate(
            [np.insert(ids, offsets[1:], eos_id) for ids, offsets in encoded]
        )
        lengths = np.concatenate([np.diff(offsets) + 1 for _, offsets in encoded])
        assignments = sorted(
            _assign_pieces_to_steps(
                lengths.tolist(), tiers, workers, first_id, interval_tokens
            )
        )
        doc_indices, *values = np.array(assignments, np.int64).T
        columns = dict(zip(_COLUMNS, values))
        pieces = binaries_from_buffers(
            token_ids.astype("<u4"), lengths_to_offsets(columns["length"])
        ).cast(pa.binary())
        return pa.table(
            {"doc_id": table["doc_id"].take(doc_indices), **columns, "ids": pieces}
        )

    def pack_group(key: tuple, table: pa.Table) -> pa.Table:
        return release_unused_memory(
            pack_shard(table.sort_by("draw"), key[0].as_py() << 32)
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = 0
        for table in _iter_consecutive_shards(batches, shard_bytes):
            pieces = release_unused_memory(
                pack_shard(table, max(next_id, table["range"][0].as_py() << 32))
            )
            next_id = int(pieces["sequence_id"].to_numpy().max()) + 1
            yield from pieces.to_batches()

    df = docs_df.select(
        F.col(doc_id).cast("long"), sanitize_text(text), F.struct(*order)
    )
    df = df.toDF("doc_id", "text", "place")
    df = df.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
    row_bytes = F.octet_length("text") + _ROW_BYTES
    schema = ", ".join(
        [f"{name} long" for name in ["doc_id", *_COLUMNS]] + ["ids binary"]
    )
    if order:
        n_shards = math.ceil((df.agg(F.sum(row_bytes)).first()[0] or 1) / shard_bytes)
        return (
            df.repartitionByRange(
                get_task_count(docs_df.sparkSession, n_shards), "place", "draw"
            )
            .sortWithinPartitions("place", "draw")
            .select("doc_id", "text", F.spark_partition_id().alias("range"))
            .mapInArrow(pack_partition, schema)
        )
    shard_col, n_shards = assign_balanced_shards(
        df, F.col("draw"), row_bytes, shard_bytes
    )
    by_shard = group_by_shard(
        df.drop("place").withColumn("shard", shard_col), "shard", n_shards
    )
    return by_shard.applyInArrow(pack_group, schema)


def get_storage_order(docs_df: DataFrame) -> list[Column]:
    """Return sort columns for a Parquet table's write order, which a scan does not preserve.

    Return an empty list if the DataFrame is not read directly from such a table.
    """
    try:
        metadata = docs_df.metadataColumn("_metadata")
        order = [metadata["file_path"], metadata["row_index"]]
        docs_df.select(*order)
    except AnalysisException:
        return []
    return order


def plan_windows(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Return windows by context size for the document lengths. ``tiers`` must be ascending."""
    return next(_iter_window_plans(lengths, tiers, math.inf))


def _iter_consecutive_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch consecutive rows into tables with about ``shard_bytes`` of text each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], max(1, shard_bytes // 8)):
            buffer.append(batch[chunk])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes > shard_bytes:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_window_plans(
    lengths: Sequence[int], tiers: Sequence[int], interval_tokens: float
) -> Iterator[dict[int, list[list[Piece]]]]:
    """Yield a window plan per interval, carrying any partial window over to the next interval."""
    pieces, n_tokens = [], 0
    for doc_index, length in enumerate(lengths):
        if n_tokens >= interval_tokens:
            plan = _pack_pieces(pieces, tiers)
            shortest_windows = plan[tiers[0]]
            pieces = (
                shortest_windows.pop()
                if shortest_windows
                and _count_window_tokens(shortest_windows[-1]) < tiers[0]
                else []
            )
            n_tokens = 0
            yield plan
        pieces.append(Piece(length, doc_index, 0))
        n_tokens += length
    yield _pack_pieces(pieces, tiers)


def _pack_pieces(
    pieces: Iterable[Piece], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    tier_queues: dict[int, list[Piece]] = {context: [] for context in tiers}
    for piece in pieces:
        _enqueue_piece(piece, tier_queues)
    plan = {}
    for context in reversed(tiers):
        plan[context] = windows = _pack_best_fit_decreasing(
            tier_queues.pop(context), context
        )
        _fill_from_shorter_tiers(windows, context, tier_queues)
        remainder = _close_gaps(windows, context)
        if tier_queues:
            for piece in remainder:
                _enqueue_piece(piece, tier_queues)
        elif remainder:
            windows.append(remainder)
    return plan


def _enqueue_piece(piece: Piece, tier_queues: dict[int, list[Piece]]) -> None:
    """Split a piece at the longest tier size and queue each part in the shortest tier it fits."""
    max_context = max(tier_queues)
    end = piece.start + piece.length
    for start in range(piece.start, end, max_context):
        length = min(max_context, end - start)
        context = next(context for context in tier_queues if context >= length)
        tier_queues[context].append(Piece(length, piece.document, start))


def _pack_best_fit_decreasing(pieces: list[Piece], context: int) -> list[list[Piece]]:
    """Place each piece, longest first, in the window with the smallest gap that fits it."""
    windows: list[list[Piece]] = []
    gaps: list[tuple[int, int]] = []
    for piece in sorted(pieces, reverse=True):
        gap_index = bisect_left(gaps, (piece.length,))
        if gap_index == len(gaps):
            gaps.append((context, len(windows)))
            windows.append([])
        gap, window_index = gaps.pop(gap_index)
        windows[window_index].append(piece)
        if gap > piece.length:
            insort(gaps, (gap - piece.length, window_index))
    return windows


def _fill_from_shorter_tiers(
    windows: list[list[Piece]], context: int, tier_queues: dict[int, list[Piece]]
) -> None:
    """Backfill gaps, smallest first, with the longest queued pieces that fit without splitting."""
    for pieces in reversed(tier_queues.values()):
        pieces.sort()
        for window in sorted(windows, key=_count_window_tokens, reverse=True):
            gap = context - _count_window_tokens(window)
            while n_candidates := bisect_right(
                pieces, gap, key=lambda piece: piece.length
            ):
                window.append(pieces.pop(n_candidates - 1))
                gap -= window[-1].length


def _close_gaps(windows: list[list[Piece]], context: int) -> list[Piece]:
    """Split the least-filled windows to fill the others exactly, and return the leftover pieces."""
    unfilled = sorted(
        (window for window in windows if _count_window_tokens(window) < context),
        key=_count_window_tokens,
    )
    windows[:] = [
        window for window in windows if _count_window_tokens(window) == context
    ]
    while len(unfilled) > 1:
        source, target = unfilled[0], unfilled[-1]
        piece = source.pop()
        overflow = max(0, piece.length - (context - _count_window_tokens(target)))
        target.append(
            Piece(piece.length - overflow, piece.document, piece.start + overflow)
        )
        if overflow:
            source.append(piece._replace(length=overflow))
        if _count_window_tokens(target) == context:
            windows.append(unfilled.pop())
        if not source:
            del unfilled[0]
    return unfilled[0] if unfilled else []


def _steps(
    plans: Iterable[dict[int, list[list[Piece]]]], tiers: Sequence[int], workers: int
) -> Iterator[tuple[int, list[list[Piece]]]]:
    """Yield the context size and windows of each training step.

    A step takes windows of similar attention cost from one tier, enough to give each worker the
    token count of one longest-tier window. Windows that do not fill a step carry over to the next
    plan.
    """
    pending: dict[int, list[list[Piece]]] = {context: [] for context in tiers}
    plans = list(plans)
    for plan in plans:
        for context, windows in plan.items():
            queue = pending[context] + windows
            batch_size = workers * (tiers[-1] // context)
            n_ready = (
                len(queue)
                if plan is plans[-1]
                else len(queue) // batch_size * batch_size
            )
            windows, pending[context] = queue[:n_ready], queue[n_ready:]
            windows.sort(key=lambda window: -sum(piece.length**2 for piece in window))
            for start in range(0, n_ready, batch_size):
                yield context, windows[start : start + batch_size]


def _assign_pieces_to_steps(
    lengths: list[int],
    tiers: Sequence[int],
    workers: int,
    first_id: int,
    interval_tokens: float,
) -> Iterator[tuple]:
    """Yield each piece's document index and output column values.

    A step's windows are assigned to workers in snake order to balance tokens and attention cost.
    """
    sequence_id = first_id
    steps = _steps(_iter_window_plans(lengths, tiers, interval_tokens), tiers, workers)
    for step_id, (context, windows) in enumerate(steps, first_id):
        for window_index, window in enumerate(windows):
            round_index, rank = divmod(window_index, workers)
            assignment = (
                context,
                step_id,
                workers - 1 - rank if round_index % 2 else rank,
            )
            offset = 0
            for length, doc_index, start in window:
                yield doc_index, start, length, lengths[
                    doc_index
                ], sequence_id, offset, *assignment
                offset += length
            sequence_id += 1


def _count_window_tokens(window: list[Piece]) -> int:
    return sum(piece.length for piece in window)
