"""Test cross-tokenizer alignment against both libraries on full texts, and its perfect hash."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallymill.llm import reports
from tallymill.llm.alignment import align_documents, count_links
from tallymill.llm.perfect_hash import PerfectHash
from tallymill.llm.tokenizer_pair import load_tokenizer_pair
from tests.llm.samples import EDGE_CASE_TEXTS, prose

SCHEMA = "doc_id long, text string"
TEXT_FRAGMENTS = [*" \t\n\r\x0b\x1c\x85\xa0 　ae1.'\0é́中😀▁", "  ", "'s", "the", "<s>"]
TEXT_FRAGMENTS += ["<|endoftext|>", "<0x41>", "<unk>", "…", "Р"]


@pytest.fixture(scope="module")
def tokenizers(spark):
    return load_tokenizer_pair(spark, *reports.ALIGNED_TOKENIZERS)


@pytest.fixture(scope="module")
def align_plainly():
    """Return a reference aligner that maps a text to (a_ids, b_ids, groups, links)."""
    paths = [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in reports.ALIGNED_TOKENIZERS
    ]
    a = Tokenizer.from_file(paths[0])
    b = SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True

    def get_piece_bytes(token_id):
        piece = b.id_to_piece(token_id)
        if b.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def align(text):
        b_ids = b.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return [], [], [], []
        encoded = a.encode(f" {text}", add_special_tokens=False)
        a_ids = encoded.ids
        byte_to_a = [n for n, token in enumerate(encoded.tokens) for _ in token]
        byte_to_b = [
            n for n, token_id in enumerate(b_ids) for _ in get_piece_bytes(token_id)
        ]
        links = sorted(set(zip(byte_to_a, byte_to_b, strict=True)))
        groups = []
        for i, j in links:
            if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
                groups.append(({}, {}))
            groups[-1][0][i], groups[-1][1][j] = str(a_ids[i]), str(b_ids[j])
        serialized = [
            "|".join(",".join(side.values()) for side in group) for group in groups
        ]
        return a_ids, b_ids, serialized, [(a_ids[i], b_ids[j]) for i, j in links]

    return align


def align_brute_force(align, docs, corpus=None):
    """Return the expected token pair counts and per-document alignment rows."""
    aligned = [(doc_id, *align(text)) for doc_id, text in docs]
    links = (
        [align(text)[-1] for _, text in corpus]
        if corpus
        else [row[-1] for row in aligned]
    )
    counts = Counter(link for doc_links in links for link in doc_links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    best = {pair for pair, count in counts.items() if count == max_counts[pair[1]]}
    rows = [
        (
            doc_id,
            *map(len, (a, b, groups, doc_links)),
            sum(link in best for link in doc_links),
        )
        + (sum(counts[link] for link in doc_links), ";".join(groups), a, b)
        for doc_id, a, b, groups, doc_links in aligned
    ]
    return sorted((*pair, count, pair in best) for pair, count in counts.items()), rows


@given(st.sets(st.integers(0, 2**62)), st.sets(st.integers(0, 2**62)))
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(keys, other_keys):
    perfect_hash = PerfectHash.of(np.array(list(keys), np.int64))
    assert sorted(perfect_hash.slots(np.array(list(keys), np.int64))) == list(
        range(len(keys))
    )
    assert (perfect_hash.slots(np.array(list(other_keys - keys), np.int64)) == -1).all()


def test_hash_uses_under_four_bits_per_key_for_structured_keys():
    keys = (np.arange(500)[:, None] << 32 | np.arange(400)).ravel()
    perfect_hash = PerfectHash.of(keys)
    assert (perfect_hash.keys[perfect_hash.slots(keys)] == keys).all()
    assert 8 * perfect_hash.bits.nbytes < 4 * len(keys)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=10
    )
)
def test_phrase_alignment_matches_full_text_alignment(tokenizers, align_plainly, texts):
    actual = tokenizers.align(pa.array(texts, pa.string())).groups().to_pylist()
    assert actual == [";".join(align_plainly(text)[2]) for text in texts]


@pytest.mark.parametrize(
    "counting, lookup",
    [({}, {}), ({"slice_pairs": 200, "fan_in": 2}, {"max_broadcast_pairs": 1500})],
    ids=["default", "deep tree and several passes"],
)
def test_handles_nulls_long_texts_ties_duplicates_and_column_collisions(
    table, tokenizers, align_plainly, counting, lookup
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(200)),
    ]
    docs = [
        *enumerate(texts),
        (5, texts[5]),
        (None, "no key"),
        (-1, "only ▁ here: xylophone"),
    ]
    docs_df = table(
        f"{SCHEMA}, n_best string, pair int", [(*row, "x", None) for row in docs]
    )
    expected_pairs, expected = align_brute_force(align_plainly, docs)
    counts = count_links(docs_df, tokenizers, **counting)
    assert sorted(counts.pairs().collect()) == expected_pairs
    assert (len(counts.portions(1500)) > 1) or not lookup
    details = "groups", "a_ids", "b_ids"
    actual = align_documents(docs_df, tokenizers, counts, details=details, **lookup)
    assert sorted(map(tuple, actual.collect()), key=str) == sorted(expected, key=str)


def test_pairs_missing_from_corpus_have_zero_count(table, tokenizers, align_plainly):
    docs = [(1, f"{prose(1, 30)} {prose(2, 300)}")]
    for corpus in ([(1, prose(1, 200))], [(1, None)]):
        counts = count_links(table(SCHEMA, corpus), tokenizers)
        (actual,) = align_documents(table(SCHEMA, docs), tokenizers, counts).collect()
        assert actual == align_brute_force(align_plainly, docs, corpus)[1][0][:-2]


def test_report_matches_brute_force(spark, corpus_dir, documents, align_plainly):
    _, rows = align_brute_force(
        align_plainly, [(doc_id, row["text"]) for doc_id, row in documents.items()]
    )
    expected = [
        (*row[:7], row[7] and hashlib.sha256(row[7].encode()).hexdigest())
        for row in rows
    ]
    assert sorted(reports.token_alignments(spark, corpus_dir).collect()) == sorted(
        expected
    )
