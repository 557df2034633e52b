"""Test that Pfair scheduling keeps every source within one block of its target."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import reports
from tallymill.llm.mixing import (
    earliest_deadline_first,
    mix_sources,
    mix_documents,
    tempered_weights,
)
from tests.support import assert_same_rows

SCHEMA = "doc_id long, text string, source string"
ROWS = [
    (n, "x" * (n * 37 % 90), ["hot", "hot", "hot", "b", None, "unlisted"][n % 6])
    for n in range(900)
]


def assert_within_one_block(sources_by_slot: list, weights: dict) -> None:
    counts, total = Counter(), sum(weights.values())
    for elapsed, source in enumerate(sources_by_slot, 1):
        counts[source] += 1
        assert all(
            abs(counts[s] - Fraction(w * elapsed, total)) < 1
            for s, w in weights.items()
        )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_lag_stays_under_one_block_throughout_period(shares):
    schedule = earliest_deadline_first(shares)
    sources = {slot: source for source, slots in enumerate(schedule) for slot in slots}
    assert_within_one_block(
        [sources[slot] for slot in range(sum(shares))], dict(enumerate(shares))
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_schedule_matches_naive_earliest_deadline_first(shares):
    period = sum(shares)
    expected = [[] for _ in shares]
    for slot in range(period):
        released = [
            (math.ceil(Fraction((len(assigned_slots) + 1) * period, share)), source)
            for source, (share, assigned_slots) in enumerate(zip(shares, expected))
            if len(assigned_slots) * period // share <= slot
        ]
        expected[min(released)[1]].append(slot)
    assert earliest_deadline_first(shares) == expected


def test_mix_is_contiguous_fair_and_independent_of_partitioning(table, scattered):
    weights = {"hot": 0.2, "b": 0.5, None: 0.3, "absent": 9}
    spans = mix_sources(table(SCHEMA, ROWS), weights, block_size=50).collect()
    blocks = defaultdict(list)
    for span in spans:
        if span.source == "unlisted":
            assert span.slot is None and not span.in_mix
        else:
            assert span.release <= span.slot < span.deadline
        if span.in_mix:
            blocks[span.slot].append(span)
    sources_by_slot = [blocks[slot][0].source for slot in range(len(blocks))]
    assert_within_one_block(sources_by_slot, {"hot": 2, "b": 5, None: 3})
    assert all(
        len({(s.source, s.block) for s in block}) == 1 for block in blocks.values()
    )
    assert (
        sum(sum(s.span_length for s in block) != 50 for block in blocks.values()) <= 1
    )
    assert all(span.in_mix for span in spans if span.source == "b")
    repartitioned = scattered.createDataFrame(ROWS[::-1], SCHEMA).repartition(7)
    assert_same_rows(
        mix_sources(repartitioned, weights, block_size=50).collect(), spans
    )


def test_report_covers_each_document_once(spark, corpus_dir, documents):
    covered = Counter()
    for span in reports.source_mix(spark, corpus_dir).orderBy("span_start").collect():
        assert span.span_start == covered[span.doc_id]
        covered[span.doc_id] += span.span_length
    assert covered == {
        doc_id: len(row["text"] or " ") for doc_id, row in documents.items()
    }


def test_downsamples_only_oversized_source_and_preserves_columns(table):
    rows = [(*row, "kept") for row in ROWS] + [(None, None, "b", None)] * 3
    mixed = mix_documents(
        table(f"{SCHEMA}, slot string", rows), block_size=50
    ).collect()
    assert_same_rows(
        (r for r in mixed if r.source != "hot"), (r for r in rows if r[2] != "hot")
    )
    assert 280 < sum(row.source == "hot" for row in mixed) < 360


def make_single_block_documents(sizes: dict) -> list[tuple]:
    return [(n, "x", source) for source, size in sizes.items() for n in range(size)]


def test_small_sources_are_fully_retained_across_periods(table):
    sizes = {"hot": 400, "a": 61, "b": 47, "c": 47, "d": 19, "e": 1}
    docs = table(SCHEMA, make_single_block_documents(sizes))
    weights = tempered_weights(sizes)
    spans = mix_sources(docs, block_size=1, max_period=40).orderBy("slot").collect()
    assert all(span.in_mix for span in spans if span.source != "hot")
    mixed = [span for span in spans if span.in_mix]
    assert [span.slot for span in mixed] == list(range(len(mixed)))
    assert_within_one_block([span.source for span in mixed], weights)
    assert_same_rows(mix_sources(docs, tempered_weights, block_size=1).collect(), spans)


@pytest.mark.parametrize("tiny", [1e-9, 1e-30])
def test_tiny_weight_is_not_rounded_up_and_does_not_truncate_mix(table, tiny):
    docs = table(SCHEMA, make_single_block_documents({"hot": 40, "tiny": 1}))
    spans = (
        mix_sources(docs, {"hot": 1, "tiny": tiny}, 1, max_period=10)
        .orderBy("slot")
        .collect()
    )
    assert [(s.source, s.slot) for s in spans if s.in_mix] == [
        ("hot", n) for n in range(40)
    ]
    assert len(spans) == 41 and all(s.release <= s.slot < s.deadline for s in spans)


def test_supports_more_sources_than_slots_per_period(table):
    sizes = {f"host{n}": 1 + n % 3 for n in range(90)} | {None: 30}
    docs = table(SCHEMA, make_single_block_documents(sizes))
    mixed = [
        row.source for row in mix_documents(docs, block_size=1, max_period=25).collect()
    ]
    assert all(mixed.count(source) == size for source, size in sizes.items() if source)
    assert_within_one_block(mixed, tempered_weights(sizes))


def test_empty_input_produces_no_spans(table):
    assert mix_sources(table(SCHEMA, [])).collect() == []


def test_tempered_weights_downweight_only_large_sources():
    assert tempered_weights({"a": 64, "b": 0, "c": 0, "d": 0}) == {
        "a": 32,
        "b": 0,
        "c": 0,
        "d": 0,
    }
    assert tempered_weights({"a": 5, "b": 5}) == {"a": 5, "b": 5}
