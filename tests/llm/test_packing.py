"""Test that packing includes every token once, leaves no gaps and balances steps."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import reports
from tallymill.llm.mixing import mix_documents
from tallymill.llm.packing import pack_documents, plan_windows, get_storage_order
from tallymill.sources.tables import write_table
from tests.llm.samples import prose
from tests.support import assert_same_rows


def encode_token_bytes(tokenizer, text: str | None) -> bytes:
    ids = tokenizer.library.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 1], "<u4").tobytes()


def pack_brute_force(lengths: list[int], tiers: tuple[int, ...]) -> dict[int, list]:
    """Plan windows by brute force, modeling each piece as a list of (document, position) tokens."""

    def window_size(window: list) -> int:
        return sum(map(len, window))

    def piece_key(piece: list) -> tuple:
        return len(piece), *piece[0]

    pending = [[(n, pos) for pos in range(length)] for n, length in enumerate(lengths)]
    tier_bounds = list(pairwise([0, *tiers]))
    plan = {}
    while tier_bounds:
        (lower_bound, context), windows = tier_bounds.pop(), []
        pieces = [
            p[n : n + context] for p in pending for n in range(0, len(p), context)
        ]
        pending = [piece for piece in pieces if len(piece) <= lower_bound]
        for piece in sorted(
            (p for p in pieces if len(p) > lower_bound), key=piece_key, reverse=True
        ):
            if candidates := [
                window
                for window in windows
                if window_size(window) + len(piece) <= context
            ]:
                max(candidates, key=window_size).append(piece)
            else:
                windows.append([piece])
        for low, high in reversed(tier_bounds):
            for window in sorted(windows, key=window_size, reverse=True):
                for piece in sorted(pending, key=piece_key, reverse=True):
                    if low < len(piece) <= min(high, context - window_size(window)):
                        window.append(piece)
                        pending.remove(piece)
        windows.sort(key=window_size)
        while (
            len(
                unfilled := [
                    window for window in windows if 0 < window_size(window) < context
                ]
            )
            > 1
        ):
            source, target = unfilled[0], unfilled[-1]
            target.append([])
            while source[-1] and window_size(target) < context:
                target[-1].insert(0, source[-1].pop())
            source[:] = filter(None, source)
        packed = [
            window for window in windows if window_size(window) == context
        ] + unfilled * (not tier_bounds)
        plan[context] = sorted(list(map(piece_key, window)) for window in packed)
        pending += sum(unfilled, [])
    return plan


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 20) | st.integers(1, 150), min_size=15)
    | st.lists(st.integers(1, 150)),
    st.sampled_from([(64,), (4, 16, 64), (5, 48)]),
)
def test_plan_matches_brute_force(lengths, tiers):
    plan = plan_windows(lengths, tiers)
    assert {context: sorted(plan[context]) for context in plan} == pack_brute_force(
        lengths, tiers
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 150)), st.sampled_from([(64,), (4, 16, 64), (5, 48)]))
def test_plan_covers_every_token_once_with_at_most_one_partial_window(lengths, tiers):
    plan = plan_windows(lengths, tiers)
    pieces = [
        piece for windows in plan.values() for window in windows for piece in window
    ]
    covered = [
        (p.document, p.start + offset) for p in pieces for offset in range(p.length)
    ]
    assert sorted(covered) == [
        (n, offset) for n, length in enumerate(lengths) for offset in range(length)
    ]
    gaps = [
        size - sum(p.length for p in window) for size in plan for window in plan[size]
    ]
    assert (
        not any(gaps[:-1])
        and 0 <= sum(gaps) < tiers[0]
        and all(p.length for p in pieces)
    )


def test_long_windows_are_filled_with_whole_documents_from_shorter_tiers():
    plan = plan_windows([50, 14, 10, 6], (16, 64))
    lengths = {
        size: [[piece.length for piece in window] for window in plan[size]]
        for size in plan
    }
    assert lengths == {64: [[50, 14]], 16: [[10, 6]]}


def test_report_packs_every_document_tightly_into_balanced_steps(
    spark, corpus_dir, documents, tokenizer
):
    pieces = reports.packed_pieces(spark, corpus_dir).collect()
    encoded = {
        doc_id: encode_token_bytes(tokenizer, row["text"])
        for doc_id, row in documents.items()
    }
    doc_lengths = Counter()
    sequence_lengths = Counter()
    costs = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        doc_bytes = encoded[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(doc_bytes) // 4,
        )
        assert piece.ids_crc32 == zlib.crc32(
            doc_bytes[4 * piece.start :][: 4 * piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == {
        doc_id: len(doc_bytes) // 4 for doc_id, doc_bytes in encoded.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sequence_lengths[piece.sequence_id]
            <= piece.context - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
        costs[piece.step_id][piece.worker] += piece.length**2
    assert (
        sum(length not in (128, 512, 2048) for length in sequence_lengths.values()) <= 1
    )
    synchronized_cost = sum(8 * max(step.values()) for step in costs.values())
    assert sum(step.total() for step in costs.values()) > 0.97 * synchronized_cost


def test_edge_case_rows_round_trip_across_shards_regardless_of_partitioning(
    table, tokenizer
):
    texts = [prose(n, n % 40) for n in range(300)]
    rows = [*enumerate(texts), (0, texts[9]), (9, texts[9]), (None, None), (None, "x")]
    docs = table(
        "doc_id long, text string, shard string", [(*row, "x") for row in rows]
    )
    first, second = (
        pack_documents(df, tokenizer, 1, (8, 32), shard_bytes=8000).collect()
        for df in (docs, docs.repartition(5))
    )
    assert_same_rows(first, second)
    assert len({piece.sequence_id >> 32 for piece in first}) > 3

    def index_tokens(doc_id: int | None, ids: bytes, start: int = 0) -> list[tuple]:
        return [
            (doc_id, *entry)
            for entry in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
        ]

    actual = Counter(
        entry for p in first for entry in index_tokens(p.doc_id, p.ids, p.start)
    )
    assert actual == Counter(
        entry
        for n, text in rows
        for entry in index_tokens(n, encode_token_bytes(tokenizer, text))
    )


def test_every_step_prefix_preserves_source_ratios_of_stored_mix(
    table, tokenizer, tmp_path
):
    # Including the end-of-text token, each text has one token per two characters.
    rows = [
        (n, "a " * (n % 23) + "  ", "books" if n % 4 else "web") for n in range(6000)
    ]
    docs = table("doc_id long, text string, source string", rows)
    mixed = mix_documents(docs, weights={"web": 1, "books": 3}, block_size=32)
    stored = write_table(mixed, str(tmp_path), "mixed")
    options = {"workers": 2, "shard_bytes": 100_000, "stretch_steps": 2}
    pieces = pack_documents(
        stored, tokenizer, 1, (8, 32), order=get_storage_order(stored), **options
    )
    steps = defaultdict(Counter)
    sequence_lengths = Counter()
    ids = defaultdict(bytes)
    for piece in sorted(pieces.collect(), key=lambda piece: piece.start):
        steps[piece.step_id][rows[piece.doc_id][2]] += piece.length
        sequence_lengths[piece.sequence_id, piece.context] += piece.length
        ids[piece.doc_id] += piece.ids
    assert ids == {
        row.doc_id: encode_token_bytes(tokenizer, row.text) for row in stored.collect()
    }
    shards = {step >> 32 for step in steps}
    assert (
        sum(length != context for (_, context), length in sequence_lengths.items())
        <= len(shards)
        > 3
    )
    cumulative_tokens = Counter()
    for step in sorted(steps):
        cumulative_tokens += steps[step]
        assert abs(cumulative_tokens["web"] - cumulative_tokens.total() / 4) <= 128
