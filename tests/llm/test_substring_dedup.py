"""Test substring deduplication against a brute-force comparison of all word windows."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from tallymill.llm.count_min import CountMinSketch
from tallymill.llm.substring_dedup import remove_repeated_passages
from tests.llm.samples import EDGE_CASE_TEXTS, WORD_PATTERN, prose
from tests.support import plan_of

SCHEMA = "doc_id long, text string"


def deduplicate_brute_force(docs, width):
    def extract_windows(text):
        words = WORD_PATTERN.findall(text or "")
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    first_doc_by_window = {}
    for doc_id, text in sorted(
        (row for row in docs if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_by_window.update(dict.fromkeys(extract_windows(text), doc_id))
    for doc_id, text in docs:
        leading_space, *words = re.split(
            r"(?<![^\x20\t-\r])(?=[^\x20\t-\r])", text or ""
        )
        removal_mask = [False] * len(words)
        for start, window in enumerate(extract_windows(text)):
            if first_doc_by_window.get(window, doc_id) != doc_id:
                removal_mask[start : start + width] = [True] * width
        spans = [
            list(span)
            for removed, span in groupby(range(len(words)), removal_mask.__getitem__)
            if removed
        ]
        deduplicated = leading_space + "".join(
            word for word, removed in zip(words, removal_mask) if not removed
        )
        yield doc_id, len(words), sum(removal_mask), tuple(
            (span[0], len(span)) for span in spans
        ), deduplicated


def collect_row_counts(df):
    return Counter(
        (*row[:3], tuple(map(tuple, row.removed)), row.text) for row in df.collect()
    )


@pytest.mark.parametrize(
    "width, division",
    [
        (1, {}),
        (5, {"shard_bytes": 3000}),
        (7, {"shard_bytes": 9000, "sketch_blocks": 1}),
    ],
    ids=["single words", "many shards", "saturated sketch"],
)
def test_removed_words_match_brute_force(table, width, division):
    rng = random.Random(width)
    passages = [prose(seed, rng.randint(1, 12)) for seed in range(150)]
    texts = [
        rng.choice([" ", "\n", " \t "]).join(rng.choices(passages, k=4))
        for _ in range(300)
    ]
    docs = list(zip(rng.sample(range(-999, 999), 450), texts + texts[:1] * 150))
    result = remove_repeated_passages(
        table(SCHEMA, docs), window_words=width, **division
    )
    assert collect_row_counts(result) == Counter(deduplicate_brute_force(docs, width))


def test_removal_requires_fifty_word_match_in_another_document(table):
    passage, other = prose(1, 50), prose(2, 9)
    docs = [
        (1, f"{passage} {passage}"),
        (2, f"Before.\n{passage}\n\nAfter."),
        (3, passage.split(" ", 1)[1]),
        (4, f"{other} {passage.capitalize()}"),
    ]
    result = remove_repeated_passages(table(SCHEMA, docs)).select("doc_id", "text")
    assert dict(result.collect()) == dict(docs) | {2: "Before.\nAfter."}


def test_handles_nulls_long_texts_duplicates_and_column_name_collisions(table):
    docs = [*enumerate(EDGE_CASE_TEXTS * 2), *[(-1, "one two three")] * 2]
    docs += [(None, "one two three four five"), (None, "three four five")]
    df = table(
        f"{SCHEMA}, shard string, removed int", [(*row, None, 1) for row in docs]
    )
    result = remove_repeated_passages(df, window_words=2, shard_bytes=50_000)
    assert collect_row_counts(result) == Counter(deduplicate_brute_force(docs, 2))
    assert remove_repeated_passages(df.limit(0)).isEmpty()


def test_handles_skewed_key_and_shuffles_texts_once(table):
    docs = [
        (7 if n % 3 == 0 else n, f"{prose(n, 20)} {prose(n // 5, 9)}")
        for n in range(600)
    ]
    result = remove_repeated_passages(
        table(SCHEMA, docs), window_words=4, shard_bytes=9000
    )
    assert collect_row_counts(result) == Counter(deduplicate_brute_force(docs, 4))
    assert plan_of(result).split("Initial Plan")[0].count("ReusedExchange") == 2


def test_merged_sketch_has_no_false_negatives_and_few_false_positives():
    hashes = np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    partitions = [np.append(hashes[:60_000], hashes[:100]), hashes[59_000:]]
    sketch = CountMinSketch(stripes=1, blocks=1 << 15)
    sparse_counts = [
        np.unique(sketch.addresses(part), return_counts=True) for part in partitions
    ]
    estimates = sketch.estimates(
        np.concatenate([sketch.entries(*counts) for counts in sparse_counts])
    )
    candidates = np.concatenate([addresses for addresses, _ in sparse_counts])[
        estimates > 1
    ]
    is_candidate = np.isin(sketch.addresses(hashes), candidates)
    assert is_candidate[:100].all() and is_candidate[59_000:60_000].all()
    assert 0 < is_candidate[100:59_000].mean() < 0.02
