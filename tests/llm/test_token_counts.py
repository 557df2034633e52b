"""Test prefix token counts against encoding every prefix with the tokenizer library."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.llm import prefix_tables, reports, token_counts
from tallymill.llm.tokenizer import BpeTokenizer, load_tokenizer
from tests.llm.samples import prose
from tests.support import plan_of

TEXT_FRAGMENTS = [
    *"a the ing ' s re ll 're 1 23 ! !! . | > = </w> <|endoftext|> <|start <|ENDOFTEXT|>".split(),
    *" \n\t\x00\x1c\x85  éİΣß中。😀”½̸̖́각가क़;",
    *(char * 22 for char in "a! 7é"),
]


def count(tokenizer: BpeTokenizer, text: str | None) -> int:
    return len(tokenizer.library.encode(text or "", add_special_tokens=False).ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_prefix_counts_and_token_ids_match_library(spark, name):
    tokenizer = load_tokenizer(spark, name)
    counter = token_counts.PrefixCounter(tokenizer)
    text_strategy = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map(
        "".join
    ) | st.text(max_size=12)

    @settings(max_examples=100, deadline=None, derandomize=True, database=None)
    @given(st.lists(text_strategy, min_size=1, max_size=12))
    def assert_matches_library(texts):
        prefix_counts, offsets = counter.tables(pa.array(texts))
        ids, id_offsets = tokenizer.encode(pa.array(texts))
        for row, text in enumerate(texts):
            expected = [count(tokenizer, text[: end + 1]) for end in range(len(text))]
            assert prefix_counts[offsets[row] : offsets[row + 1]].tolist() == expected
            encoded = tokenizer.library.encode(text, add_special_tokens=False)
            assert ids[id_offsets[row] : id_offsets[row + 1]].tolist() == encoded.ids

    assert_matches_library()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_library_for_basic_multilingual_plane_characters(spark, name):
    tokenizer = load_tokenizer(spark, name)
    chars = [
        chr(code)
        for code in (*range(0x3400), *range(0xA000, 0xAC80), *range(0xF900, 0x10000))
    ]
    texts = [f"a{char}{char}b {char}!{char}1{char}'s{char} {char}" for char in chars]
    ids, offsets = tokenizer.encode(pa.array(texts))
    for row, text in enumerate(texts):
        assert (
            ids[offsets[row] : offsets[row + 1]].tolist()
            == tokenizer.library.encode(text).ids
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize(
    "alphabet",
    [
        "กขคงนมรสอาเแั่้ิีุู",
        "कनरसमाि्ीें़ ।",
        "ae s'!1\u0e38\u0316\u0301\u0323ก",
        "etaoinshr",
    ],
)
def test_prefix_counts_match_library_for_combining_marks_and_long_words(
    spark, name, alphabet
):
    tokenizer = load_tokenizer(spark, name)
    rng = random.Random(0)
    texts = ["".join(rng.choices(alphabet, k=100 + 3 * n)) for n in range(30)]
    prefix_counts, _ = token_counts.PrefixCounter(tokenizer).tables(pa.array(texts))
    prefixes = (text[: end + 1] for text in texts for end in range(len(text)))
    assert prefix_counts.tolist() == [count(tokenizer, prefix) for prefix in prefixes]
    ids = [n for text in texts for n in tokenizer.library.encode(text).ids]
    assert tokenizer.encode(pa.array(texts))[0].tolist() == ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_long_word_counts_are_exact_regardless_of_window_overlap(
    spark, monkeypatch, name
):
    tokenizer = load_tokenizer(spark, name)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("acgt", k=700)),
        "so "
        + "".join(rng.choices(["inter", "nation", "al", "é", "中文"], k=150))
        + " on",
        "x" + "a" * 900,
        "bw" + "ha" * 300 + "lol" * 100,
        "".join(char * rng.randrange(1, 150) for char in "aeozxmh"),
        *("o" * length for length in (127, 128, 129, 256, 257)),
    ]
    expected = [
        count(tokenizer, text[: end + 1]) for text in texts for end in range(len(text))
    ]
    monkeypatch.setattr(prefix_tables, "_WINDOWS_AT_ONCE", 7)
    for overlap in (prefix_tables.RUN_UP, 3, 0):
        monkeypatch.setattr(prefix_tables, "RUN_UP", overlap)
        assert (
            token_counts.PrefixCounter(tokenizer).tables(pa.array(texts))[0].tolist()
            == expected
        )


def test_counts_all_tokens_in_million_character_words(table, tokenizer):
    texts = [
        "".join(random.Random(0).choices("etaoinshr", k=1_000_000)),
        "x" + "ha" * 500_000,
    ]
    docs = table("text string", [(text,) for text in texts])
    for row, text in zip(
        token_counts.count_tokens(docs, tokenizer).collect(), texts, strict=True
    ):
        assert row.n_tokens == count(tokenizer, text)
        assert row.fit_tokens == count(tokenizer, text[: row.fit_chars]) <= 2048
        assert count(tokenizer, text[: row.fit_chars + 1]) > 2048


def test_text_without_spaces_is_split_at_combining_marks(tokenizer):
    segments = tokenizer.segments(pa.array(["ที่นี่ที่"]))
    assert segments.vocabulary.to_pylist() == ["ท", "\u0e35\u0e48", "น"]


def test_report_counts_whole_texts_without_a_shuffle(
    spark, corpus_dir, documents, tokenizer
):
    result = reports.token_counts(spark, corpus_dir)
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for row in rows:
        text = documents[row.doc_id]["text"] or ""
        assert (row.n_bytes, row.n_tokens) == (
            len(text.encode()),
            count(tokenizer, text),
        )
        assert row.over_limit == (row.n_tokens > 2048) == (row.fit_chars < len(text))
        if row.over_limit:
            assert row.fit_tokens == count(tokenizer, text[: row.fit_chars]) <= 2048
    assert "Exchange" not in plan_of(result)


def test_stored_prefix_counts_support_token_budget_queries(table, tokenizer):
    texts = [None, "", "internationalization matters", prose(1, 30)]
    docs = table("text string", [(text,) for text in texts])
    counted = token_counts.count_tokens(docs, tokenizer, 2, keep_prefixes=True)
    prefix_counts = F.col("prefix_tokens")
    result = counted.select(
        "fit_chars",
        token_counts.longest_prefix_within(prefix_counts, F.lit(2)),
        token_counts.tokens_in_prefix(prefix_counts, F.lit(40)),
    )
    for text, row in zip(texts, result.collect(), strict=True):
        text = text or ""
        longest = max(
            end for end in range(len(text) + 1) if count(tokenizer, text[:end]) <= 2
        )
        assert row == (longest, longest, count(tokenizer, text[:40]))


def test_truncation_preserves_duplicate_rows_and_overwrites_colliding_columns(
    table, tokenizer
):
    rows = [(None, "one two three", "old")] * 2 + [(1, None, None)]
    docs = table("doc_id long, text string, N_TOKENS string", rows)
    truncated = token_counts.truncate_texts(docs, tokenizer, 2).select(
        "doc_id", "text", "n_tokens"
    )
    assert truncated.collect() == [(None, "one two ", 3)] * 2 + [(1, None, 0)]


def test_rejects_unsupported_pre_tokenizer(tokenizer):
    definition = json.loads(tokenizer.definition) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    with pytest.raises(ValueError, match="usual split"):
        BpeTokenizer(json.dumps(definition))
