"""Test threshold-based top-k search against brute-force scoring of every pair."""

import random
from operator import mul

import pytest

from tallymill.llm.top_k import top_k_search
from tests.support import assert_same_rows

SCHEMA = "vec_id long, vector array<long>"


def find_top_k_brute_force(
    rows: list[tuple], queries: list[tuple], k: int
) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        scores = [
            (sum(map(mul, query, vector)), n) for n, vector in rows if n != query_id
        ]
        top_k = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), n) for score, n in scores
        )[:k]
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(top_k, 1)
        ]
    return expected


@pytest.mark.parametrize(
    "low, high, slices", [(-2, 2, 2), (-9000, -1, 3), (-(2**31), 2**31, 9)]
)
def test_ranking_is_exact_across_multiple_blocks(table, low, high, slices):
    rng = random.Random(slices)
    rows = [(n, [rng.randint(low, high) for _ in range(7)]) for n in range(200)]
    rows += [(n, rows[0][1]) for n in range(200, 300)]
    queries = [
        (n, [abs(x) for x in vector] if n % 2 else vector) for n, vector in rows[::5]
    ]
    result = top_k_search(
        table(SCHEMA, rows),
        table(SCHEMA, queries),
        6,
        slices=slices,
        block_components=400,
    )
    assert_same_rows(result.collect(), find_top_k_brute_force(rows, queries, 6))


@pytest.mark.parametrize("k, block_components", [(1, 60), (25, 60), (4, 10**6)])
def test_ranking_is_exact_with_or_without_threshold_from_initial_blocks(
    table, k, block_components
):
    rng = random.Random(k)
    rows = [(n, [rng.randint(-9, 9) for _ in range(4)]) for n in range(60)]
    queries, rows = rows[::10], rows + [rows[0]] * 40
    result = top_k_search(
        table(SCHEMA, rows),
        table(SCHEMA, queries),
        k,
        block_components=block_components,
    )
    assert_same_rows(result.collect(), find_top_k_brute_force(rows, queries, k))


def test_handles_small_input_with_ragged_vectors_nulls_duplicates_and_column_name_collisions(
    table,
):
    valid_rows = [(1, [1, 2, 3]), (2, [-4]), (3, []), (4, [2, 2]), (4, [0, 5])]
    rows = [*valid_rows, valid_rows[0], (None, [9, 9]), (5, None), (6, [1, None])]
    df = table(f"{SCHEMA}, score string, id int", [(*row, "x", 0) for row in rows])
    expected = find_top_k_brute_force([*valid_rows, valid_rows[0]], valid_rows, 20)
    assert_same_rows(top_k_search(df, df, 20).collect(), expected)
