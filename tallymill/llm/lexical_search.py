"""Exact BM25 ranking of a full corpus for a table of queries.

Only the compressed posting lists of query terms are fetched from the index. Segments are assigned
to shards round-robin, and each task searches one shard for one batch of queries. A task keeps one
top-k heap per query, so the score threshold from one segment prunes the next. Spark then merges
the per-shard results.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import annotate
from tallymill.llm.inverted_index import (
    ALL_DOCUMENTS_TERM,
    DOCUMENT_DTYPE,
    extract_terms,
)
from tallymill.llm.max_score import Bm25, TopKHeap, Segment
from tallymill.operators.joins import salted_join
from tallymill.operators.ranking import top_n_per_group
from tallymill.session import materialize

SHARD_DOCUMENTS = 200_000
BATCH_QUERIES = 2_000
MAX_BROADCAST_BYTES = 32 << 20
# Maximum number of heaps that a single task merges per query.
_FAN_IN = 256


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "query_id",
    text: str = "text",
    k1_tenths: int = 12,
    b_percent: int = 75,
    shard_documents: int = SHARD_DOCUMENTS,
    batch_queries: int = BATCH_QUERIES,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``query_id, rank, doc_id, score`` for each query's top ``k`` hits with score above 0.

    For a corpus of N documents and L total terms, a term with document frequency df has weight
    ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``. A document of n terms has length normalization
    ``m = 100 - b_percent + b_percent * n * N div L``. Each distinct query term with term frequency
    tf in the document contributes ``w * (10^9 * tf div (1000 * tf + k1_tenths * m))``. Ties are
    broken by ascending ``doc_id``.

    Queries with a null key, null text or no terms return no results. Rows with the same key form
    one query, and texts are never truncated. No other columns are read. The last three parameters
    only control how the work is distributed and do not affect results.
    """
    if k < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k must be positive, k1 must not be negative, and b must be a share"
        )
    doc_lists = index.where(F.col("term") == ALL_DOCUMENTS_TERM)
    n_segments, *totals = doc_lists.agg(
        F.count("*"), F.sum("n_docs"), F.sum("occurrences")
    ).first()
    scorer = Bm25(*(total or 0 for total in totals), k1_tenths, b_percent)
    query_terms, n_batches, estimated_bytes = _build_query_terms(
        queries, key, text, batch_queries
    )

    def join_index(terms: DataFrame, how: str) -> DataFrame:
        if estimated_bytes <= max_broadcast_bytes:
            return index.join(F.broadcast(terms), "term", how)
        return salted_join(index, terms, "term", ["segment"], how)

    idf_ratio = (2.0 * scorer.n_docs + 2) / (2.0 * F.sum("n_docs") + 1)
    term_groups = join_index(query_terms.select("term"), "left_semi").groupBy("term")
    weighted_terms = query_terms.join(
        term_groups.agg(F.floor(1000 * F.ln(idf_ratio)).alias("weight")), "term"
    )

    parallelism = index.sparkSession.sparkContext.defaultParallelism
    target_shards = max(
        math.ceil(scorer.n_docs / shard_documents), math.ceil(parallelism / n_batches)
    )
    n_shards = max(1, min(target_shards, n_segments))
    partition_id = (F.col("batch") * n_shards + F.col("segment") % n_shards).cast("int")

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = defaultdict(lambda: TopKHeap(k))
        for segment_rows in _group_by_segment(batches):
            _search_segment(segment_rows, scorer, heaps)
        for query_id, heap in heaps.items():
            columns = np.full(len(heap.scores), query_id), heap.doc_ids, heap.scores
            yield pa.record_batch(list(columns), ["query_id", "doc_id", "score"])

    hits = (
        join_index(materialize(weighted_terms), "inner")
        .drop("n_docs", "occurrences")
        .repartitionById(n_batches * n_shards, partition_id)
        .sortWithinPartitions("segment")
        .mapInArrow(search_shard, "query_id long, doc_id long, score long")
    )
    return _merged(
        hits.withColumn("shard", F.spark_partition_id() % n_shards), n_shards, k
    )


def _build_query_terms(
    queries: DataFrame, key: str, text: str, batch_queries: int
) -> tuple[DataFrame, int, int]:
    """Return a ``batch, term, queries`` table, the batch count, and an upper bound on its bytes.

    ``ALL_DOCUMENTS_TERM`` is added to every query to fetch each segment's document list.
    """

    def tokenize(texts: pa.Array) -> list[pa.Array]:
        words = extract_terms(texts)
        terms = words.vocabulary.take(words.codes).cast(pa.string())
        return [pa.ListArray.from_arrays(words.offsets, terms)]

    rows = queries.select(
        F.col(key).cast("long").alias("query_id"), F.col(text).alias("text")
    )
    tokenized = annotate(rows.dropna(), "text", tokenize, "terms array<string>")
    term = F.explode(F.array_union("terms", F.lit([ALL_DOCUMENTS_TERM]))).alias("term")
    pairs = materialize(tokenized.select("query_id", term).distinct())
    n_queries, estimated_bytes = pairs.agg(
        F.count_if(F.col("term") == ALL_DOCUMENTS_TERM),
        F.sum(F.octet_length("term") + 64),
    ).first()
    n_batches = max(1, math.ceil(n_queries / batch_queries))
    batch = F.pmod(F.xxhash64("query_id"), F.lit(n_batches)).alias("batch")
    query_terms = pairs.groupBy(batch, "term").agg(
        F.collect_list("query_id").alias("queries")
    )
    return query_terms, n_batches, estimated_bytes or 0


def _group_by_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_segment_chunks() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = np.flatnonzero(
                np.diff(batch["segment"], prepend=-1, append=-1)
            )
            yield from (batch[start:end] for start, end in pairwise(boundaries))

    for _, chunks in groupby(iter_segment_chunks(), lambda chunk: chunk["segment"][0]):
        yield pa.concat_batches(list(chunks))


def _search_segment(
    rows: pa.RecordBatch, scorer: Bm25, heaps: dict[int, TopKHeap]
) -> None:
    rows = rows.sort_by("term")
    documents = np.frombuffer(rows["postings"][0].as_py(), DOCUMENT_DTYPE)
    posting_lists = rows[1:]
    segment = Segment(documents, posting_lists, scorer)
    query_ids = posting_lists["queries"].flatten().to_numpy()
    order = np.argsort(query_ids)
    unique_query_ids, starts = np.unique(query_ids[order], return_index=True)
    term_idx = posting_lists["queries"].value_parent_indices().to_numpy()[order]
    for query_id, query_term_idx in zip(
        unique_query_ids.tolist(), np.split(term_idx, starts[1:])
    ):
        segment.search(query_term_idx, heaps[query_id])


def _merged(hits: DataFrame, n_shards: int, k: int) -> DataFrame:
    order_by = [F.desc("score"), "doc_id"]
    while n_shards > _FAN_IN:
        n_shards = math.ceil(n_shards / _FAN_IN)
        grouped = hits.withColumn("shard", F.col("shard") % n_shards)
        hits = top_n_per_group(grouped, ["query_id", "shard"], order_by, k).drop(
            "place"
        )
    ranked = top_n_per_group(hits, ["query_id"], order_by, k, "rank")
    return ranked.select("query_id", "rank", "doc_id", "score")
