"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm.batches import assign_balanced_shards
from tallymill.llm.components import connected_components
from tallymill.llm.jaccard_join import JaccardJoin
from tallymill.llm.signatures import Similarity, bucketize_frequencies
from tallymill.session import (
    UNKNOWN_SIZE_BYTES,
    estimate_size_bytes,
    materialize,
    get_shuffle_partitions,
    small_table,
)
from tests.llm.samples import ASCII_LOWERCASE_TABLE, WORD_PATTERN, prose
from tests.support import assert_same_rows
from tests.test_session import get_active_shuffle_ids

SCHEMA = "doc_id long, text string"


def shingles(text: str, width: int) -> set:
    words = WORD_PATTERN.findall(text.translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[n : n + width]) for n in range(max(1, len(words) - width + 1))
    } - {()}


def find_connected_components(vertices, edges) -> dict:
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(component) for vertex, component in components.items()}


def make_near_duplicates() -> list[tuple[int, str]]:
    """Repeatedly copy and mutate texts so that many pairs are near the similarity threshold."""
    rng = random.Random(5)
    texts = [
        prose(seed, length).split()
        for seed, length in enumerate([1, 4, 9, 22, 37, 66, 130])
    ]
    for _ in range(300):
        words = list(rng.choice(texts))
        position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[position : position + rng.randrange(3)] = rng.choices(
            "abc", k=rng.randrange(4)
        )
        texts.append(words)
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_sets_share_a_signature_that_passes_the_size_filter(percent):
    rng = np.random.default_rng(percent)
    similarity = Similarity(percent, 5, 3, 9)
    for _ in range(600):
        union_size = int(rng.integers(1, 300))
        overlap = -(-union_size * percent // 100)
        overlap_start = int(rng.integers(0, union_size - overlap + 1))
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        counts = rng.integers(2, rng.choice([3, 12, 90]), union_size)
        counts[overlap_start : overlap_start + overlap] += rng.choice([0, 2, 100])
        sides = slice(0, overlap_start + overlap), slice(overlap_start, union_size)
        eligible_signatures = []
        for side, other_side in (sides, sides[::-1]):
            buckets = bucketize_frequencies(counts[side])
            signatures, max_sizes = similarity.signatures(
                tokens[side], buckets, len(buckets)
            )
            eligible_signatures.append(
                set(signatures[max_sizes >= len(tokens[other_side])])
            )
        assert eligible_signatures[0] & eligible_signatures[1]


@pytest.mark.parametrize("similarity", [Similarity(80, 5, 4, 20), Similarity(90, 2)])
def test_links_and_clusters_match_brute_force(table, similarity, monkeypatch):
    monkeypatch.setattr("tallymill.llm.jaccard_join._TOKENS_PER_TILE", 50_000)
    rows = make_near_duplicates()
    sets = {doc_id: shingles(text, similarity.width) for doc_id, text in sorted(rows)}
    links = {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if x and 100 * len(x & y) >= similarity.percent * len(x | y)
    }
    join = JaccardJoin(table(SCHEMA, rows), similarity, shard_bytes=20_000)
    components = find_connected_components(sets, links)
    assert_same_rows(
        join.classes().collect(), [(n, len(sets[n]), components[n]) for n in sets]
    )
    canonical = dict(join.members().collect())
    assert all(sets[doc_id] == sets[canonical[doc_id]] for doc_id in sets)
    expected = [
        (*pair, score)
        for pair, score in links.items()
        if {*pair} <= {*canonical.values()}
    ]
    assert_same_rows(join.links().collect(), expected)


def test_clusters_large_duplicate_groups_without_enumerating_pairs(table, monkeypatch):
    base = prose(1, 150).split()
    edits = [
        " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]])
        for n in range(1000)
    ]
    rows = list(
        enumerate(
            [*edits, *[prose(2, 50)] * 1000, *(prose(n, 20) for n in range(3, 1003))]
        )
    )
    monkeypatch.delattr(JaccardJoin, "_all_pairs")
    clusters = JaccardJoin(table(SCHEMA, rows), shard_bytes=200_000).classes()
    expected = [(n, n if n >= 2000 else n // 1000 * 1000) for n in range(3000)]
    assert_same_rows(clusters.drop("n_shingles").collect(), expected)


def test_clusters_templated_pages_without_enumerating_pairs(table, monkeypatch):
    template = prose(1, 144)
    suffixes = [[f"page{n}word{k}" for k in range(n % 40 + 1)] for n in range(800)]
    rows = [(n, " ".join([template, *suffix])) for n, suffix in enumerate(suffixes)]
    monkeypatch.delattr(JaccardJoin, "_all_pairs")
    # Each page shares 140 shingles with the shortest page, out of a union of 141 + len(suffix).
    expected = [
        (n, 0 if 100 * 140 >= 80 * (141 + len(suffix)) else n)
        for n, suffix in enumerate(suffixes)
    ]
    clusters = JaccardJoin(table(SCHEMA, rows)).classes()
    assert_same_rows(clusters.drop("n_shingles").collect(), expected)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids_and_column_collisions(
    table,
):
    a, b, c, d = (prose(seed, 40) for seed in range(4))
    retained = [(7, a), (7, b), (None, c), (1, d), (2, None), (3, None), (4, " ")]
    dropped = [(7, a), (8, a.upper()), (None, b + " more"), (None, c), (1, d)]
    docs = table(
        f"{SCHEMA}, member string, count int",
        [(*r, "x", 1) for r in dropped + retained],
    )
    deduped = JaccardJoin(docs).deduplicated(max_broadcast=0)
    assert deduped.columns == docs.columns
    assert_same_rows(deduped.collect(), [(*row, "x", 1) for row in retained])


def test_partition_count_is_bounded_with_many_shards_and_tiles(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tallymill.llm.jaccard_join._TOKENS_PER_TILE", 1000)
    rows = [(n, f"{prose(1, 100)} tail{n}") for n in range(40)]
    join = JaccardJoin(table(SCHEMA, rows), shard_bytes=500)
    members, links = join.members(), join.links()
    limit = max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    assert (
        members.rdd.getNumPartitions() <= limit
        and links.rdd.getNumPartitions() <= limit
    )
    assert_same_rows(members.collect(), [(n, n) for n in range(40)])
    assert_same_rows(
        links.drop("similarity").collect(), list(combinations(range(40), 2))
    )


def test_indexing_and_component_iterations_clean_up_shuffles(scattered, monkeypatch):
    leaked_shuffles = []

    def materialize_spy(df, **options):
        before = get_active_shuffle_ids(scattered)
        materialized = materialize(df, **options)
        leaked_shuffles.append(get_active_shuffle_ids(scattered) - before)
        return materialized

    for module in ("shingle_index", "components"):
        monkeypatch.setattr(f"tallymill.llm.{module}.materialize", materialize_spy)
    members = JaccardJoin(
        small_table(scattered, [(1, "a b"), (2, "A b")], SCHEMA)
    ).members()
    components = connected_components(
        small_table(scattered, [(1, 2), (2, 3)], "a int, b int")
    )
    assert len(leaked_shuffles) > 3 and not any(leaked_shuffles)
    assert dict(members.collect()) == {1: 1, 2: 1} and dict(components.collect()) == {
        2: 1,
        3: 1,
    }


def test_connected_components_of_path_and_star_graphs(table):
    edges = [
        *((n, n + 1) for n in range(12)),
        *((70, n) for n in range(50, 90)),
        (95, 95),
    ]
    expected = find_connected_components(
        {vertex for edge in edges for vertex in edge}, edges
    )
    components = connected_components(table("a int, b int", [*edges, (None, 3)]))
    assert dict(components.collect()) == {
        vertex: root for vertex, root in expected.items() if root < vertex
    }


def test_plan_size_estimate_stays_bounded_on_long_path_graph(table):
    components = connected_components(
        table("a int, b int", [(n, n + 1) for n in range(40)])
    )
    assert estimate_size_bytes(components) <= UNKNOWN_SIZE_BYTES
    assert dict(components.collect()) == dict.fromkeys(range(1, 41), 0)


def test_skewed_key_is_distributed_across_shards(spark):
    df = spark.range(30_000).withColumn(
        "key", F.xxhash64(F.greatest("id", F.lit(10_000)))
    )
    shard, n_shards = assign_balanced_shards(df, F.col("key"), F.lit(1), 1000, ["id"])
    assert n_shards == 30
    assert (
        df.withColumn("shard", shard)
        .groupBy("shard")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1200
    )
