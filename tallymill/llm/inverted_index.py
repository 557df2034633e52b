"""An inverted index with block-compressed posting lists, built locally in each partition.

Each task builds one segment per few dozen megabytes of text, so no text is shuffled. A segment
assigns local document IDs in descending order of length and has one row per term:

- ``postings``: a delta-encoded local ID and a term frequency per document, stored as varints in
  independently decodable blocks.
- ``blocks``: the first and last local ID of each block, and its size in bytes.
- ``peaks``: each block's Pareto-optimal postings (high frequency, short document). One of them has
  the block's maximum score, regardless of BM25 parameters and corpus size.

The row for the empty term lists the segment's documents.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    iter_chunk_slices,
    sanitize_text,
    release_unused_memory,
)
from tallymill.llm.words import (
    Words,
    binaries_from_buffers,
    lengths_to_offsets,
    ranges,
    strings_from_buffers,
    utf8_bytes,
)
from tallymill.session import new_scratch_path, ship_package, spread
from tallymill.sources.tables import write_table

SEGMENT_BYTES = 16 << 20
BLOCK_POSTINGS = 64
ALL_DOCUMENTS_TERM = ""

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<i4")])
BLOCK_DTYPE = np.dtype([("first", "<i4"), ("last", "<i4"), ("size", "<i4")])
PEAK_DTYPE = np.dtype([("number", "<i4"), ("frequency", "<i4")])

_SCHEMA = """segment long, term string, n_docs long, occurrences long,
    postings binary, blocks binary, peaks binary"""
_COLUMNS = "segment", "term", "n_docs", "occurrences", "postings", "blocks", "peaks"
# A prime, so segment IDs are evenly distributed when bucketed by modulo.
_SEGMENTS_PER_PARTITION = 1_000_003
_ROWS_PER_BATCH = 50_000
# Lowercases ASCII letters and keeps digits and non-ASCII bytes. All other bytes become separators.
_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
    ).lower(),
    np.uint8,
)


class _TermCounts(NamedTuple):
    """Term frequencies for each document in a chunk."""

    documents: np.ndarray
    vocabulary: pa.Array
    terms: np.ndarray
    owners: np.ndarray
    frequencies: np.ndarray


def build_index(
    docs: DataFrame,
    output_dir: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    segment_bytes: int = SEGMENT_BYTES,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Index every term of every text, writing table ``index`` to ``output_dir`` or a scratch path.

    Texts are never truncated. Rows with a null key, a null text or no terms are skipped. Duplicate
    rows are indexed as separate documents. Only the key and text columns are read.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() * _SEGMENTS_PER_PARTITION
        for segment_id, chunks in enumerate(
            _iter_segment_counts(batches, segment_bytes), first_segment_id
        ):
            yield from release_unused_memory(
                _build_segment(segment_id, chunks, block_postings)
            ).to_batches(_ROWS_PER_BATCH)

    spark = docs.sparkSession
    ship_package(spark)
    texts_df = docs.select(
        F.col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    index_df = spread(texts_df.dropna(), "doc_id").mapInArrow(index_partition, _SCHEMA)
    return write_table(
        index_df, output_dir or new_scratch_path(spark, "index"), "index"
    )


def extract_terms(texts: pa.Array) -> Words:
    """Tokenize texts into runs of ASCII alphanumeric or non-ASCII characters, lowercasing A-Z."""
    data, offsets = utf8_bytes(texts)
    return Words.split(strings_from_buffers(_NORMALIZATION_TABLE[data], offsets))


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers below 2^31 as varints, returning the bytes and each value's offset.

    Each byte holds seven data bits. The continuation bit is cleared on a value's last byte.
    """
    widths = np.ones(len(values), np.int8)
    for bits in range(7, 31, 7):
        widths += values >= 1 << bits
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    for byte_index in range(widths.max(initial=0)):
        value_indices = (
            np.flatnonzero(widths > byte_index) if byte_index else slice(None)
        )
        data[offsets[:-1][value_indices] + byte_index] = (
            values[value_indices] >> 7 * byte_index & 127 | 128
        )
    data[offsets[1:] - 1] &= 127
    return data, offsets


def decompress(data: np.ndarray) -> np.ndarray:
    """Decode the integers written by ``encode_varints``."""
    widths = np.diff(np.flatnonzero(data < 128), prepend=-1)
    shifted_bits = (data & 127).astype(np.int64) << 7 * ranges(0, widths)
    return np.add.reduceat(shifted_bits, lengths_to_offsets(widths)[:-1])


def _iter_segment_counts(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[list[_TermCounts]]:
    """Yield a list of per-chunk term counts for each segment in a partition."""
    chunks, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in iter_chunk_slices(batch["text"], max(1, segment_bytes // 4)):
            words = extract_terms(batch["text"][row_slice])
            if len(words.codes):
                chunks.append(
                    _count_terms(batch["doc_id"][row_slice].to_numpy(), words)
                )
                buffered_bytes += batch["text"][row_slice].nbytes
            if buffered_bytes >= segment_bytes:
                yield chunks
                chunks, buffered_bytes = [], 0
    if chunks:
        yield chunks


def _count_terms(doc_ids: np.ndarray, words: Words) -> _TermCounts:
    documents = np.rec.fromarrays([doc_ids, words.counts], DOCUMENT_DTYPE)[
        words.counts > 0
    ]
    local_doc_ids = np.repeat(np.arange(len(documents)), documents["length"])
    doc_term_keys, frequencies = np.unique(
        local_doc_ids << 32 | words.codes, return_counts=True
    )
    columns = doc_term_keys & 0xFFFFFFFF, doc_term_keys >> 32, frequencies
    return _TermCounts(
        documents, words.vocabulary, *(column.astype(np.int32) for column in columns)
    )


def _merge_term_counts(chunks: list[_TermCounts]) -> _TermCounts:
    """Merge per-chunk term counts, sorting by term ID and then by descending document length."""
    documents = np.concatenate([chunk.documents for chunk in chunks])
    longest_first = np.argsort(-documents["length"], kind="stable")
    doc_id_map = np.argsort(longest_first).astype(np.int32)
    merged_vocabulary = pa.concat_arrays(
        [chunk.vocabulary for chunk in chunks]
    ).dictionary_encode()
    term_id_map = merged_vocabulary.indices.to_numpy()
    term_offsets = lengths_to_offsets([len(chunk.vocabulary) for chunk in chunks])
    doc_offsets = lengths_to_offsets([len(chunk.documents) for chunk in chunks])
    term_ids = np.concatenate(
        [
            term_id_map[offset + chunk.terms]
            for offset, chunk in zip(term_offsets, chunks)
        ]
    )
    local_doc_ids = np.concatenate(
        [
            doc_id_map[offset + chunk.owners]
            for offset, chunk in zip(doc_offsets, chunks)
        ]
    )
    frequencies = np.concatenate([chunk.frequencies for chunk in chunks])
    order = np.argsort(term_ids.astype(np.int64) << 32 | local_doc_ids)
    columns = (column[order] for column in (term_ids, local_doc_ids, frequencies))
    return _TermCounts(documents[longest_first], merged_vocabulary.dictionary, *columns)


def _build_segment(
    segment_id: int, chunks: list[_TermCounts], block_postings: int
) -> pa.Table:
    documents, vocabulary, term_ids, local_doc_ids, frequencies = _merge_term_counts(
        chunks
    )
    term_offsets = np.flatnonzero(np.diff(term_ids, prepend=-1, append=-1))
    n_docs = np.diff(term_offsets)
    is_block_start = ranges(0, n_docs) % block_postings == 0
    block_offsets = np.append(np.flatnonzero(is_block_start), len(term_ids))

    deltas = np.where(is_block_start, 0, local_doc_ids - np.roll(local_doc_ids, 1))
    data, byte_offsets = encode_varints(np.column_stack([deltas, frequencies]).ravel())
    block_fields = (
        local_doc_ids[block_offsets[:-1]],
        local_doc_ids[block_offsets[1:] - 1],
        np.diff(byte_offsets[2 * block_offsets]),
    )
    blocks = np.rec.fromarrays(block_fields, BLOCK_DTYPE)
    # Scan each block from shortest to longest document. Each new maximum frequency is a peak.
    block_frequency_keys = (-np.cumsum(is_block_start) << 32 | frequencies)[::-1]
    is_new_max = (
        np.diff(
            np.maximum.accumulate(block_frequency_keys),
            prepend=block_frequency_keys[0] - 1,
        )
        > 0
    )
    peak_indices = np.flatnonzero(is_new_max[::-1])
    peaks = np.rec.fromarrays(
        [local_doc_ids[peak_indices], frequencies[peak_indices]], PEAK_DTYPE
    )

    make_table = partial(pa.table, names=_COLUMNS)
    posting_lists = make_table(
        [
            np.full(len(n_docs), segment_id),
            vocabulary.take(term_ids[term_offsets[:-1]]).cast(pa.string()),
            n_docs,
            np.add.reduceat(frequencies, term_offsets[:-1], dtype=np.int64),
            binaries_from_buffers(data, byte_offsets[2 * term_offsets]).cast(
                pa.binary()
            ),
            binaries_from_buffers(
                blocks, block_offsets.searchsorted(term_offsets)
            ).cast(pa.binary()),
            binaries_from_buffers(peaks, peak_indices.searchsorted(term_offsets)).cast(
                pa.binary()
            ),
        ]
    )
    totals = len(documents), int(documents["length"].sum())
    all_documents_row = (
        segment_id,
        ALL_DOCUMENTS_TERM,
        *totals,
        documents.tobytes(),
        b"",
        b"",
    )
    return pa.concat_tables(
        [make_table([[value] for value in all_documents_row]), posting_lists]
    )
