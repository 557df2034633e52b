"""Remove passages that also occur in an earlier document, with a count-min sketch as prefilter.

Texts are sharded once, and each shard then makes two rounds of requests to the sketch's stripes:

1. It sends a sketch of all its windows, at four bytes each. Each stripe merges the entries from all
   shards and returns one bit per entry: whether its estimated count is greater than one.
2. For those candidate windows only, it sends a fingerprint and its minimum document id. Each stripe
   groups by fingerprint and returns one bit per candidate: whether another shard has a smaller id.

Each shard deduplicates its windows before sending them, which limits skew: even a passage in a
third of all documents adds only one entry per shard to its stripe. Nothing is broadcast or
collected, and the sketch scales with the corpus. Requests are sorted, so a recomputed shard
produces the same requests in the same order.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    group_by_shard,
    assign_balanced_shards,
    sanitize_text,
    release_unused_memory,
)
from tallymill.llm.count_min import MAX_BLOCKS, CountMinSketch
from tallymill.llm.words import (
    Words,
    binaries_from_buffers,
    lengths_to_offsets,
    mix_bits,
    strings_from_buffers,
    utf8_bytes,
)
from tallymill.session import ship_package

WINDOW_WORDS = 50
SHARD_BYTES = 6 << 20

_RESULT_SCHEMA = """doc_id long, n_words long, n_removed long,
    removed array<struct<first_word: long, n_words: long>>, text string"""
_SKETCH_SCHEMA = "stripe int, shard int, entries binary"
_ESTIMATE_SCHEMA = "stripe int, shard int, repeated binary"
_CANDIDATE_SCHEMA = (
    f"{_ESTIMATE_SCHEMA}, addresses binary, checks binary, doc_ids binary"
)
_DUPLICATE_FLAGS_SCHEMA = f"{_ESTIMATE_SCHEMA}, beaten binary"
# Two odd multipliers, which make a window's two hashes independent.
_ADDRESS_LANE = np.uint64(0xD6E8FEB86659FD93)
_CHECK_LANE = np.uint64(0xA0761D6478BD642F)
_ROW_BYTES = 32
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def remove_repeated_passages(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    sketch_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Remove each span of ``window_words`` words that also occurs in a document with a smaller key.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, using fingerprints of at least 95 bits. Returns one row per input
    row with ``doc_id, n_words, n_removed``, the ``removed`` spans (zero-based word positions) and
    the remaining ``text``. Removing a word also removes its trailing whitespace.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Rows with equal
    keys, such as duplicate rows, are not deduplicated against each other, and null keys sort last.
    Texts are processed in full regardless of length. No other column is read or returned.
    ``shard_bytes`` and ``sketch_blocks`` affect performance and the prefilter's false positive
    rate, never the result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word")
    ship_package(docs.sparkSession)
    keyed_docs = docs.select(
        F.col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    row_bytes = F.octet_length("text") + _ROW_BYTES
    shard_id, num_shards = assign_balanced_shards(
        keyed_docs, F.xxhash64("doc_id"), row_bytes, shard_bytes, ["text"]
    )
    shards = group_by_shard(
        keyed_docs.withColumn("shard", shard_id), "shard", num_shards
    )
    sketch = CountMinSketch(num_shards, sketch_blocks)

    def build_sketches(table: pa.Table) -> pa.Table:
        return release_unused_memory(_Shard(table, window_words, sketch).sketches())

    def flag_repeated_entries(stripe: pa.Table) -> pa.Table:
        entries, offsets = _decode_binary_arrays(stripe["entries"], np.uint32)
        repeated = _pack_bitmaps(sketch.estimates(entries) > 1, offsets)
        return release_unused_memory(
            stripe.drop_columns("entries").append_column("repeated", repeated)
        )

    def build_candidates(table: pa.Table, responses: pa.Table) -> pa.Table:
        return release_unused_memory(
            _Shard(table, window_words, sketch, responses).questions()
        )

    def remove_duplicates(table: pa.Table, responses: pa.Table) -> pa.Table:
        return release_unused_memory(
            _Shard(table, window_words, sketch, responses).cleaned()
        )

    requests = shards.applyInArrow(build_sketches, _SKETCH_SCHEMA)
    responses = group_by_shard(requests, "stripe", num_shards).applyInArrow(
        flag_repeated_entries, _ESTIMATE_SCHEMA
    )
    requests = shards.cogroup(
        group_by_shard(responses, "shard", num_shards)
    ).applyInArrow(build_candidates, _CANDIDATE_SCHEMA)
    responses = group_by_shard(requests, "stripe", num_shards).applyInArrow(
        _flag_duplicates, _DUPLICATE_FLAGS_SCHEMA
    )
    return shards.cogroup(group_by_shard(responses, "shard", num_shards)).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


class _Groups(NamedTuple):
    """Windows grouped by fingerprint.

    Holds each group's representative window and minimum document id, and each window's group index.
    """

    members: np.ndarray
    least_ids: np.ndarray
    group_of: np.ndarray

    @classmethod
    def of(
        cls, addresses: np.ndarray, check_hashes: np.ndarray, doc_ids: np.ndarray
    ) -> "_Groups":
        order = np.lexsort((check_hashes, addresses))
        is_group_start = np.ones(len(order), bool)
        is_group_start[1:] = (np.diff(addresses[order]) != 0) | (
            np.diff(check_hashes[order]) != 0
        )
        group_ids = np.empty(len(order), np.int64)
        group_ids[order] = np.cumsum(is_group_start) - 1
        return cls(
            order[is_group_start],
            np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_group_start)),
            group_ids,
        )


class _Shard:
    """The sliding windows over one shard's texts, with any stripe responses received so far."""

    def __init__(
        self,
        rows: pa.Table,
        width: int,
        sketch: CountMinSketch,
        responses: pa.Table | None = None,
    ):
        self.rows = rows
        self.width = width
        self.sketch = sketch
        self.answers = None if responses is None else responses.sort_by("stripe")
        self.texts = rows["text"].combine_chunks()
        self.words = words = Words.split(self.texts)
        start_text_indices = words.owners[: max(0, len(words.owners) - width + 1)]
        self.starts = np.flatnonzero(start_text_indices == words.owners[width - 1 :])
        self.addresses = sketch.addresses(self._hashes(_ADDRESS_LANE)[self.starts])

    def sketches(self) -> pa.Table:
        """Build the shard's sketch, with one row per non-empty stripe."""
        distinct, counts = np.unique(self.addresses, return_counts=True)
        stripes, sizes = np.unique(distinct >> 32, return_counts=True)
        return pa.table(
            {
                "stripe": stripes.astype(np.int32),
                "shard": pa.repeat(self.rows["shard"][0], len(stripes)),
                "entries": _encode_binary_arrays(
                    self.sketch.entries(distinct, counts), lengths_to_offsets(sizes)
                ),
            }
        )

    def questions(self) -> pa.Table:
        """Append each stripe's distinct candidates and minimum ids to the first-round responses."""
        windows, check_hashes, _, groups = self._suspects
        addresses = self.addresses[windows[groups.members]]
        columns = (
            addresses.astype(np.uint32),
            check_hashes[groups.members],
            groups.least_ids,
        )
        table = self.answers
        offsets = self._offsets_by_stripe(addresses)
        for name, values in zip(("addresses", "checks", "doc_ids"), columns):
            table = table.append_column(name, _encode_binary_arrays(values, offsets))
        return table

    def cleaned(self) -> pa.Table:
        """Return the rows with duplicate passages removed. Requires the second-round responses."""
        (windows, _, doc_ids, groups), words = self._suspects, self.words
        offsets = self._offsets_by_stripe(self.addresses[windows[groups.members]])
        is_remote_duplicate = _unpack_bitmaps(self.answers["beaten"], offsets)[
            groups.group_of
        ]
        is_local_duplicate = doc_ids > groups.least_ids[groups.group_of]
        duplicate_starts = self.starts[
            windows[is_remote_duplicate | is_local_duplicate]
        ]
        is_span_start = np.ones(len(duplicate_starts), bool)
        is_span_start[1:] = (np.diff(duplicate_starts) > self.width) | (
            np.diff(words.owners[duplicate_starts]) > 0
        )
        starts = duplicate_starts[is_span_start]
        ends = duplicate_starts[np.roll(is_span_start, -1)] + self.width
        text_indices = words.owners[starts]
        span_offsets = starts.searchsorted(words.offsets)
        spans = pa.StructArray.from_arrays(
            [starts - words.offsets[text_indices], ends - starts],
            ["first_word", "n_words"],
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "text": _remove_word_spans(self.texts, text_indices, starts, ends),
            }
        )

    @cached_property
    def _suspects(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, _Groups]:
        """Candidate duplicate windows, with their check hashes, document ids and groups."""
        distinct, entry_indices = np.unique(self.addresses, return_inverse=True)
        repeated = _unpack_bitmaps(
            self.answers["repeated"], self._offsets_by_stripe(distinct)
        )
        windows = np.flatnonzero(repeated[entry_indices])
        starts = self.starts[windows]
        check_hashes = self._hashes(_CHECK_LANE)[starts]
        ids = self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        doc_ids = ids[self.words.owners[starts]]
        return (
            windows,
            check_hashes,
            doc_ids,
            _Groups.of(self.addresses[windows], check_hashes, doc_ids),
        )

    def _offsets_by_stripe(self, sorted_addresses: np.ndarray) -> np.ndarray:
        stripes = np.append(self.answers["stripe"].to_numpy(), self.sketch.stripes)
        return sorted_addresses.searchsorted(stripes.astype(np.int64) << 32)

    def _hashes(self, multiplier: np.uint64) -> np.ndarray:
        """Hash the window starting at each word by combining spans that double in length."""
        hashes = mix_bits(self.words.vocabulary_hashes * multiplier)[self.words.codes]
        for step in _doubling_steps(self.width):
            hashes = mix_bits(hashes[:-step] * multiplier + hashes[step:])
        return hashes


def _flag_duplicates(stripe: pa.Table) -> pa.Table:
    addresses, offsets = _decode_binary_arrays(stripe["addresses"], np.uint32)
    check_hashes, doc_ids = (
        _decode_binary_arrays(stripe[name], np.int64)[0]
        for name in ("checks", "doc_ids")
    )
    groups = _Groups.of(addresses, check_hashes, doc_ids)
    duplicate_flags = _pack_bitmaps(
        doc_ids > groups.least_ids[groups.group_of], offsets
    )
    return release_unused_memory(
        stripe.select(["stripe", "shard", "repeated"]).append_column(
            "beaten", duplicate_flags
        )
    )


def _remove_word_spans(
    texts: pa.Array, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the given word spans. Word positions are global across all the texts."""
    data, offsets = utf8_bytes(texts)
    is_whitespace = _IS_WHITESPACE[data]
    follows_boundary = np.append(True, is_whitespace)
    follows_boundary[offsets] = True
    word_starts = np.append(
        np.flatnonzero(follows_boundary[:-1] & ~is_whitespace), len(data)
    )
    byte_starts = word_starts[starts]
    byte_ends = np.minimum(word_starts[ends], offsets[text_indices + 1])
    retained_chunks = np.split(data, np.column_stack([byte_starts, byte_ends]).ravel())[
        ::2
    ]
    new_offsets = (
        offsets
        - lengths_to_offsets(byte_ends - byte_starts)[byte_starts.searchsorted(offsets)]
    )
    return strings_from_buffers(np.concatenate(retained_chunks), new_offsets).cast(
        pa.string()
    )


def _doubling_steps(width: int) -> Iterator[int]:
    covered = 1
    while step := min(covered, width - covered):
        yield step
        covered += step


def _decode_binary_arrays(
    binaries: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(binaries.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _encode_binary_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binaries_from_buffers(values, offsets).cast(pa.binary())


def _get_bit_positions(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flag's bit position and each row's byte offset, with rows byte-aligned."""
    sizes = np.diff(offsets)
    byte_offsets = lengths_to_offsets((sizes + 7) // 8)
    padding = np.repeat(8 * byte_offsets[:-1] - offsets[:-1], sizes)
    return padding + np.arange(offsets[-1]), byte_offsets


def _pack_bitmaps(flags: np.ndarray, offsets: np.ndarray) -> pa.Array:
    bit_positions, byte_offsets = _get_bit_positions(offsets)
    padded = np.zeros(8 * byte_offsets[-1], bool)
    padded[bit_positions] = flags
    return _encode_binary_arrays(np.packbits(padded), byte_offsets)


def _unpack_bitmaps(bitmaps: pa.ChunkedArray, offsets: np.ndarray) -> np.ndarray:
    return np.unpackbits(_decode_binary_arrays(bitmaps, np.uint8)[0]).view(bool)[
        _get_bit_positions(offsets)[0]
    ]
