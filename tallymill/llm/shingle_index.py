"""Build a shingle index with prefix signatures, ordering shingles by corpus-wide frequency.

Texts are shuffled once, into shards that co-locate and deduplicate exact copies. Each shard looks
up the frequencies of its distinct shingles with one packed row per hash range. Each shingle thus
shuffles about five bytes, and even one that occurs in every text is requested only once per shard.
Most texts have too many unique shingles to match any other text, so they get no signatures.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.llm.batches import (
    group_by_shard,
    assign_balanced_shards,
    sanitize_text,
    release_unused_memory,
)
from tallymill.llm.signatures import Similarity, bucketize_frequencies
from tallymill.llm.words import (
    Words,
    binaries_from_buffers,
    lengths_to_offsets,
    utf8_bytes,
)
from tallymill.session import materialize, ship_package

SHARD_BYTES = 4 << 20
# Sentinel for null ids, chosen to sort after every real id.
NO_ID = 2**63 - 1
_ROW_BYTES = 64
_INDEX_BYTES_PER_TASK = 32 << 20
_DOCUMENT_KEY_TYPE = pa.struct({"id": pa.int64(), "text_hash": pa.int64()})
_INDEX_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "member": _DOCUMENT_KEY_TYPE,
        "vertex": _DOCUMENT_KEY_TYPE,
        "size": pa.int64(),
    }
    | dict.fromkeys(["shared", "signature", "largest_partner"], pa.list_(pa.int64()))
)


def document_key(doc_id: str, text: str) -> Column:
    """Build a composite document key that sorts by id and tolerates null or duplicate ids."""
    non_null_id = F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID))
    return F.struct(
        non_null_id.alias("id"), F.xxhash64(sanitize_text(text)).alias("text_hash")
    )


def index_shingles(
    docs: DataFrame, similarity: Similarity, doc_id: str, text: str, shard_bytes: int
) -> DataFrame:
    """Materialize one row per document: ``doc_id``, its key ``member`` and shingle set ``size``.

    ``vertex`` is the smallest key among the document's exact duplicates. If that representative
    could match another text, its row also has the 64-bit hashes of its ``shared`` shingles, and
    each ``signature`` with its ``largest_partner``. These columns are null in all other rows.
    """
    ship_package(docs.sparkSession)
    keyed_docs = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        document_key(doc_id, text).alias("member"),
        sanitize_text(text).alias("text"),
    )
    row_bytes = F.octet_length("text") + _ROW_BYTES
    shard_id, num_shards = assign_balanced_shards(
        keyed_docs, F.col("member.text_hash"), row_bytes, shard_bytes, ["doc_id"]
    )
    num_hash_ranges = math.ceil(num_shards / 2)

    def build_frequency_requests(key: tuple, table: pa.Table) -> pa.Table:
        shingles, _ = _build_shingle_sets(
            _dictionary_encode_texts(table).dictionary, similarity.width
        )
        distinct, counts = np.unique(shingles, return_counts=True)
        hash_range = (distinct >> np.uint64(32)) * np.uint64(
            num_hash_ranges
        ) >> np.uint64(32)
        range_ids, lengths = np.unique(hash_range.astype(np.int32), return_counts=True)
        packed = [
            binaries_from_buffers(
                values.astype(np.uint32), lengths_to_offsets(lengths)
            ).cast(pa.binary())
            for values in (distinct, counts)
        ]
        names = ["shard", "hash_range", "tails", "counts"]
        return pa.table([pa.repeat(key[0], len(range_ids)), range_ids, *packed], names)

    # Both consumers read every column, so Spark reuses the exchange and shuffles the texts once.
    sharded = group_by_shard(
        keyed_docs.withColumn("shard", shard_id), "shard", num_shards
    )
    requests = sharded.applyInArrow(
        lambda key, table: release_unused_memory(build_frequency_requests(key, table)),
        "shard int, hash_range int, tails binary, counts binary",
    )
    responses = group_by_shard(requests, "hash_range", num_hash_ranges).applyInArrow(
        lambda table: release_unused_memory(_lookup_frequency_buckets(table)),
        "shard int, hash_range int, grades binary",
    )
    index = sharded.cogroup(
        group_by_shard(responses, "shard", num_shards)
    ).applyInArrow(
        lambda table, shard_responses: release_unused_memory(
            _compute_signatures(table, shard_responses, similarity)
        ),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    return _resize_index_partitions(materialize(index, free_shuffles=True))


def _resize_index_partitions(index: DataFrame) -> DataFrame:
    """Coalesce the materialized index based on its own size rather than that of the input texts.

    A join scans the index many times, and Spark retains metadata for every task it has run.
    """
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    num_elements = F.zeroifnull(
        F.array_size("shared") + 2 * F.array_size("signature")
    ).cast("long")
    index_bytes = (
        index.coalesce(parallelism).agg(F.sum(8 * num_elements + _ROW_BYTES)).first()[0]
        or 0
    )
    return index.coalesce(
        max(parallelism, math.ceil(index_bytes / _INDEX_BYTES_PER_TASK))
    )


def _dictionary_encode_texts(table: pa.Table) -> pa.DictionaryArray:
    return pc.ascii_lower(table["text"].combine_chunks()).dictionary_encode()


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as one flat array, with per-text offsets."""
    words = Words.split(texts)
    starts, hashes = words.windows(width)
    text_indices = words.owners[starts]
    for length in np.unique(
        words.counts[(words.counts > 0) & (words.counts < width)]
    ).tolist():
        short_indices = np.flatnonzero(words.counts == length)
        _, short_hashes = Words.split(texts.take(short_indices)).windows(length)
        positions = text_indices.searchsorted(short_indices)
        hashes = np.insert(hashes, positions, short_hashes)
        text_indices = np.insert(text_indices, positions, short_indices)
    for text_shingles in np.split(
        hashes, text_indices.searchsorted(np.arange(1, len(texts)))
    ):
        text_shingles.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    return hashes[is_first], text_indices[is_first].searchsorted(
        np.arange(len(texts) + 1)
    )


def _lookup_frequency_buckets(requests: pa.Table) -> pa.Table:
    """Return the frequency bucket of each requested shingle, in request order.

    Within a hash range, shingles are identified by their low 32 bits. A rare collision inflates
    both frequencies consistently across shards, which adds work but never drops a match.
    """
    low_bits, offsets = utf8_bytes(requests["tails"].combine_chunks())
    counts, _ = utf8_bytes(requests["counts"].combine_chunks())
    shingle_codes, _ = pd.factorize(low_bits.view(np.uint32))
    buckets = bucketize_frequencies(np.bincount(shingle_codes, counts.view(np.uint32)))[
        shingle_codes
    ]
    packed = binaries_from_buffers(buckets, offsets // 4).cast(pa.binary())
    return requests.select(["shard", "hash_range"]).append_column("grades", packed)


def _compute_signatures(
    table: pa.Table, responses: pa.Table, similarity: Similarity
) -> pa.Table:
    table = table.take(np.lexsort(table["member"].combine_chunks().flatten()[::-1]))
    texts = _dictionary_encode_texts(table)
    text_indices = texts.indices.to_numpy()
    _, first_row = np.unique(text_indices, return_index=True)
    shingles, offsets = _build_shingle_sets(texts.dictionary, similarity.width)
    distinct, _ = np.unique(shingles, return_counts=True)
    buckets, _ = utf8_bytes(responses.sort_by("hash_range")["grades"].combine_chunks())
    positions = pd.Index(distinct[buckets > 0]).get_indexer(shingles)
    buckets = np.append(buckets[buckets > 0], np.uint8(0))[positions]

    sizes = np.diff(offsets)
    shared_counts = np.diff(lengths_to_offsets(buckets > 0)[offsets])
    list_columns = [[None] * len(table) for _ in range(3)]
    for text_idx in np.flatnonzero(
        (sizes > 0) & (100 * shared_counts >= similarity.percent * sizes)
    ):
        shared_indices = offsets[text_idx] + np.flatnonzero(
            buckets[offsets[text_idx] : offsets[text_idx + 1]]
        )
        signature_arrays = similarity.signatures(
            shingles[shared_indices], buckets[shared_indices], int(sizes[text_idx])
        )
        for column, values in zip(
            list_columns, (shingles[shared_indices].view(np.int64), *signature_arrays)
        ):
            column[first_row[text_idx]] = values
    size = sizes[text_indices]
    vertex = table["member"].take(
        np.where(size > 0, first_row[text_indices], np.arange(len(table)))
    )
    arrays = [pa.array(column, pa.list_(pa.int64())) for column in list_columns]
    return pa.table(
        [table["doc_id"], table["member"], vertex, size, *arrays], schema=_INDEX_SCHEMA
    )
