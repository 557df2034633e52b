"""Alignment of two tokenizations of a corpus, for transferring embeddings or logits between them.

The first pass counts the links (token overlaps) for each pair of token IDs. Tokens are never stored
or shuffled: the second pass realigns the texts within each partition and looks up their links in
the aggregated counts.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    iter_chunk_slices,
    sanitize_text,
    release_unused_memory,
)
from tallymill.llm.pair_counts import (
    FAN_IN,
    SLICE_PAIRS,
    PairCounts,
    count_pairs,
    encode_pair_key,
)
from tallymill.llm.tokenizer_pair import Alignment, TokenizerPair
from tallymill.llm.words import lengths_to_offsets
from tallymill.session import materialize, ship_package, spread

# Each pair takes under 18 bytes, which keeps a broadcast below 75 MB.
MAX_BROADCAST_PAIRS = 1 << 22
_CHUNK_BYTES = 6 << 20
# A task flushes its partial counts once it has buffered more than this many pairs.
_MAX_BUFFERED_PAIRS = 1 << 21

# Optional output columns, mapped to their Spark type and the function that computes them.
DETAIL_COLUMNS: dict[str, tuple[str, Callable[[Alignment], pa.Array]]] = {
    "groups": ("string", Alignment.groups),
    "a_ids": (
        "array<int>",
        lambda alignment: alignment.lists(alignment.a.ids, alignment.a.offsets),
    ),
    "b_ids": (
        "array<int>",
        lambda alignment: alignment.lists(alignment.b.ids, alignment.b.offsets),
    ),
}
_METRIC_COLUMNS = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"


def count_links(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    text: str = "text",
    slice_pairs: int = SLICE_PAIRS,
    fan_in: int = FAN_IN,
) -> PairCounts:
    """Count overlaps for each (A, B) token ID pair over all texts in full, including duplicates.

    Texts that are null, empty or not reproduced exactly by both tokenizers are ignored.
    ``slice_pairs`` and ``fan_in`` control how the work is partitioned and do not affect the result.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = counts = np.empty(0, np.int64)
        for batch in _split_batches(batches):
            pairs, counts = _accumulate_link_counts(
                pairs, counts, tokenizers.align(batch["text"])
            )
            if len(pairs) > _MAX_BUFFERED_PAIRS:
                yield pa.record_batch([pairs, counts], ["pair", "count"])
                pairs, counts = pairs[:0], counts[:0]
        yield release_unused_memory(pa.record_batch([pairs, counts], ["pair", "count"]))

    ship_package(docs.sparkSession)
    texts_df = spread(docs.select(sanitize_text(text).alias("text")), "text")
    partial_counts_df = texts_df.mapInArrow(count_partition, "pair long, count long")
    return count_pairs(
        partial_counts_df.withColumn("part", F.spark_partition_id()),
        slice_pairs,
        fan_in,
    )


def align_documents(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    counts: PairCounts,
    key: str = "doc_id",
    text: str = "text",
    details: Sequence[str] = ("groups",),
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return each row's key as ``doc_id``, six alignment metrics and the chosen ``DETAIL_COLUMNS``.

    ``n_a`` and ``n_b`` are token counts, ``n_groups`` counts the spans between shared token
    boundaries, and ``n_links`` counts overlapping token pairs. ``count_sum`` sums ``counts`` over
    the links. ``n_best`` counts the links whose pair has the highest count for its B ID, including
    ties. Pairs missing from ``counts``, e.g. on a different corpus, contribute to neither metric.

    Texts that are null, empty or not reproduced exactly by both tokenizers get zero metrics and
    empty details. Texts are never truncated. All rows are kept, including duplicates and null keys,
    and no other columns are read. If ``counts`` has more than ``max_broadcast_pairs`` pairs, it is
    broadcast in chunks, which costs one pass per chunk and gives the same result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    initial_metrics = [
        F.lit(0).cast("long").alias(name) for name in ("n_best", "count_sum")
    ]
    df = docs.select(
        F.col(key).alias("doc_id"), sanitize_text(text).alias("text"), *initial_metrics
    )
    df = spread(df, "doc_id")
    count_chunks = counts.portions(max_broadcast_pairs)
    fields = [
        f"doc_id {df.dtypes[0][1]}",
        *(f"{name} long" for name in _METRIC_COLUMNS),
    ]
    for chunk in count_chunks:
        broadcast_counts = spark.sparkContext.broadcast(counts.table(chunk))
        align = partial(_align_partition, tokenizers, broadcast_counts)
        if chunk is not count_chunks[-1]:
            schema = ", ".join([*fields, "text string"])
            df = materialize(df.mapInArrow(partial(align, ["text"]), schema))
            broadcast_counts.destroy()
    schema = ", ".join(
        [*fields, *(f"{name} {DETAIL_COLUMNS[name][0]}" for name in details)]
    )
    return df.mapInArrow(partial(align, details), schema)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
    )


def _get_link_pair_keys(alignment: Alignment) -> np.ndarray:
    return encode_pair_key(
        alignment.a.ids[alignment.link_a], alignment.b.ids[alignment.link_b]
    )


def _accumulate_link_counts(
    pairs: np.ndarray, counts: np.ndarray, alignment: Alignment
) -> tuple[np.ndarray, np.ndarray]:
    """Add each phrase's links, weighted by its frequency, and return unique pairs and counts."""
    phrase_counts = np.bincount(
        alignment.phrases.codes, minlength=len(alignment.phrases.vocabulary)
    )
    codes, unique_pairs = pd.factorize(np.append(pairs, _get_link_pair_keys(alignment)))
    totals = np.zeros(len(unique_pairs), np.int64)
    np.add.at(
        totals,
        codes,
        np.append(counts, np.repeat(phrase_counts, np.diff(alignment.link_offsets))),
    )
    return unique_pairs[totals > 0], totals[totals > 0]


def _align_partition(
    tokenizers: TokenizerPair,
    table: Broadcast,
    extras: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def align_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        alignment = tokenizers.align(batch["text"])
        codes, unique_pairs = pd.factorize(_get_link_pair_keys(alignment))
        count_sum, n_best = (
            alignment.per_text(
                lengths_to_offsets(pair_values[codes])[alignment.link_offsets]
            )
            for pair_values in table.value.look_up(unique_pairs)
        )
        offsets = (
            alignment.a.offsets,
            alignment.b.offsets,
            alignment.group_offsets,
            alignment.link_offsets,
        )
        columns = [
            batch["doc_id"],
            *map(alignment.per_text, offsets),
            n_best + batch["n_best"].to_numpy(),
            count_sum + batch["count_sum"].to_numpy(),
            *(
                (
                    DETAIL_COLUMNS[name][1](alignment)
                    if name in DETAIL_COLUMNS
                    else batch[name]
                )
                for name in extras
            ),
        ]
        return pa.record_batch(columns, ["doc_id", *_METRIC_COLUMNS, *extras])

    return (
        release_unused_memory(align_batch(batch)) for batch in _split_batches(batches)
    )
