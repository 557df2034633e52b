"""Test BM25 search against brute-force scoring, and the effectiveness of MaxScore pruning."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymill.llm import lexical_search
from tallymill.llm.inverted_index import (
    DOCUMENT_DTYPE,
    build_index,
    encode_varints,
    decompress,
)
from tallymill.llm.lexical_search import search_index
from tallymill.llm.max_score import Bm25, TopKHeap, Segment
from tests.llm.samples import EDGE_CASE_TEXTS, ASCII_LOWERCASE_TABLE

DOCS = "doc_id long, text string"
QUERIES = "query_id long, text string"


def terms(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )


def rank_brute_force(docs, queries, k, k1_tenths=12, b_percent=75):
    doc_tfs = [
        (key, Counter(terms(text)))
        for key, text in docs
        if key is not None and terms(text)
    ]
    n_docs = len(doc_tfs)
    n_terms = sum(counts.total() for _, counts in doc_tfs)
    doc_freqs = Counter(term for _, counts in doc_tfs for term in counts)
    terms_by_query = defaultdict(set)
    for query_id, text in queries:
        terms_by_query[query_id].update(terms(text) if query_id is not None else [])

    def score(query_terms, counts):
        length_norm = 100 - b_percent + b_percent * counts.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1_tenths * length_norm))
            for term in query_terms & counts.keys()
        )

    return sorted(
        (query_id, rank, key, -neg_score)
        for query_id, query_terms in terms_by_query.items()
        for rank, (neg_score, key) in enumerate(
            sorted((-score(query_terms, c), d) for d, c in doc_tfs), 1
        )
        if rank <= k and neg_score
    )


def make_skewed_texts(n_texts, max_words, seed):
    """Generate texts with a few frequent words and a long tail of rare ones."""
    rng = random.Random(seed)
    lengths = [rng.randint(1, max_words) for _ in range(n_texts)]
    return [
        " ".join(f"w{int(rng.paretovariate(0.3))}" for _ in range(n)) for n in lengths
    ]


@given(st.lists(st.integers(0, 2**31 - 1)))
def test_varint_encoding_round_trips(numbers):
    assert (
        decompress(encode_varints(np.array(numbers, np.int32))[0]).tolist() == numbers
    )


@pytest.mark.parametrize(
    "layout, division",
    [
        ({}, {}),
        (
            {"segment_bytes": 4000, "block_postings": 3},
            {"shard_documents": 90, "batch_queries": 9},
        ),
        ({"block_postings": 1}, {"max_broadcast_bytes": 0}),
    ],
    ids=["default", "small parts", "joined by shuffle"],
)
def test_rankings_match_brute_force_regardless_of_partitioning(
    table, monkeypatch, layout, division
):
    monkeypatch.setattr(lexical_search, "_FAN_IN", 3)
    texts = make_skewed_texts(700, 80, seed=1)
    docs = list(
        zip(random.Random(2).sample(range(-500, 5000), 1000), texts + texts[:3] * 100)
    )
    queries = list(enumerate(make_skewed_texts(25, 20, seed=3) + texts[:3]))
    actual = search_index(
        build_index(table(DOCS, docs), **layout), table(QUERIES, queries), 7, **division
    )
    assert sorted(actual.collect()) == rank_brute_force(docs, queries, 7)


def test_persisted_index_supports_different_bm25_parameters(spark, table, tmp_path):
    docs, queries = (
        list(enumerate(make_skewed_texts(n, 60, seed=n))) for n in (900, 10)
    )
    build_index(table(DOCS, docs), str(tmp_path), block_postings=8)
    index = spark.read.parquet(f"{tmp_path}/index.parquet")
    for bm25_params in (
        {"k1_tenths": 0, "b_percent": 0},
        {"k1_tenths": 90, "b_percent": 100},
    ):
        actual = search_index(index, table(QUERIES, queries), 2, **bm25_params)
        assert sorted(actual.collect()) == rank_brute_force(
            docs, queries, 2, **bm25_params
        )
    with pytest.raises(ValueError, match="k must be positive"):
        search_index(index, table(QUERIES, queries), 0)


def test_handles_nulls_long_texts_duplicates_and_column_collisions(table):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "two"), (5, "Two Words"), (6, "line")]
    extra = "term int, score int, segment int"
    docs, queries = (
        table(f"{schema}, {extra}", [(*row, 1, 2, 3) for row in rows])
        for schema in (DOCS, QUERIES)
    )
    actual = search_index(build_index(docs), queries, 3)
    assert sorted(actual.collect()) == rank_brute_force(rows, rows, 3)


def test_empty_inputs_or_unmatched_terms_return_no_results(table):
    rows = [(1, "some words")]
    for docs, queries in ((rows, []), ([], rows), (rows, [(1, "other terms")])):
        assert search_index(
            build_index(table(DOCS, docs)), table(QUERIES, queries), 5
        ).isEmpty()


def test_most_blocks_are_never_decompressed(table, monkeypatch):
    texts = make_skewed_texts(24_000, 40, seed=4)
    index = build_index(table(DOCS, enumerate(texts)), block_postings=16).where(
        "segment = 0"
    )
    lookup_terms = sorted({"", *(f"w{n}" for n in (1, 2, 3, 4, 5, 150, 170, 190))})
    rows = (
        index.where(index.term.isin(lookup_terms))
        .toArrow()
        .sort_by("term")
        .combine_chunks()
    )
    (doc_list,), posting_lists = rows[:1].to_pylist(), rows[1:].to_batches()[0]
    weights = (
        1000 * np.log(doc_list["n_docs"] / posting_lists["n_docs"].to_numpy())
    ).astype(int)
    scorer = Bm25(doc_list["n_docs"], doc_list["occurrences"], 12, 75)
    documents = np.frombuffer(doc_list["postings"], DOCUMENT_DTYPE)
    segment = Segment(documents, posting_lists.append_column("weight", weights), scorer)
    all_scores = np.bincount(*segment.decode(np.arange(len(segment.blocks))))

    decoded = set()
    decode = segment.decode
    heap = TopKHeap(3)
    monkeypatch.setattr(
        segment, "decode", lambda blocks: decoded.update(blocks) or decode(blocks)
    )
    segment.search(np.arange(len(posting_lists)), heap)
    assert heap.scores.tolist() == sorted(all_scores, reverse=True)[:3]
    assert len(decoded) < len(segment.blocks) / 2
