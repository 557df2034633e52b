"""Tests for ranks, quantiles and joins on skewed data, where a hot key spans many partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallymill import catalog
from tallymill.operators import joins, quantiles, ranking
from tallymill.operators.maps.audit import estimate_frequent_tags
from tallymill.session import small_table
from tests.support import assert_same_rows, plan_of, run_sql


@pytest.fixture(autouse=True)
def few_rows_make_a_key_hot(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(1)
    groups = rng.choice([None, "hot", "a", "b"], 3000, p=[0.3, 0.6, 0.099, 0.001])
    values = np.where(rng.random(3000) < 0.33, 0.5, rng.normal(size=3000))
    return pd.DataFrame({"id": range(3000), "g": groups, "value": values})


@pytest.fixture(scope="module")
def rows(scattered, frame):
    return small_table(
        scattered, frame.itertuples(index=False), "id long, g string, value double"
    )


def test_row_numbers_are_consecutive_across_partitions(rows, frame):
    numbered_df = ranking.with_row_number(rows, [F.desc("value"), "id"], "place")
    expected = frame.sort_values(["value", "id"], ascending=[False, True])["id"]
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(
        numbered_df.select("place", "id").collect(), enumerate(expected, start=1)
    )


def test_quantiles_are_exact_when_group_spans_partitions(rows, frame):
    ranked_df = quantiles.compute_cumulative_weights(rows, ["g"])
    probabilities = [0, 0.1, 0.25, 0.5, 0.9, 1]
    assert (
        ranked_df.where("g = 'hot'").select(F.spark_partition_id()).distinct().count()
        > 1
    )
    actual_df = ranked_df.groupBy("g").agg(
        quantiles.trimmed_mean(10), *map(quantiles.quantile, probabilities)
    )
    expected = []
    for group in frame["g"].unique():
        values = np.sort(frame["value"][frame["g"].isin([group])])
        trimmed = values[len(values) // 10 : len(values) - len(values) // 10]
        expected.append((group, trimmed.mean(), *np.quantile(values, probabilities)))
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("limit", [5, 1200])
def test_top_rows_per_group(rows, frame, limit):
    top_df = ranking.top_n_per_group(rows, ["g"], ["value", "id"], limit)
    ranks = frame.sort_values(["value", "id"]).groupby("g", dropna=False).cumcount() + 1
    assert ("Partial" in plan_of(top_df)) == (limit == 5)
    assert_same_rows(
        top_df.select("id", "place").collect(), ranks[ranks <= limit].items()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, how):
    lookup_rows = [("hot", 1), ("hot", 2), ("b", 3), (None, 4), ("unused", 5)]
    lookup_df = small_table(rows.sparkSession, lookup_rows, "g string, extra int")
    salted_df = joins.salted_join(rows, lookup_df, "g", ["id"], how)
    assert_same_rows(salted_df.collect(), rows.join(lookup_df, "g", how).collect())


def test_salting_spreads_hot_and_null_keys_across_partitions(rows):
    lookup_df = small_table(rows.sparkSession, [("hot", 1)], "g string, extra int")
    salted_df = joins.salted_join(rows, lookup_df, "g", ["id"], "left")
    partition_counts_df = (
        salted_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(dict(partition_counts_df.collect()).values()) < 3000 / 4


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (1000, False)])
def test_lookup_is_broadcast_only_within_threshold(spark, size, is_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    joined_df = joins.lookup_join(
        session.range(2000), session.range(size), "id", ["id"]
    )
    assert ("Broadcast" in plan_of(joined_df)) == is_broadcast
    assert joined_df.count() == size


@pytest.mark.parametrize(
    "name",
    [
        "account_watchlist_flags",
        "mail_term_selection",
        "map_amenity_tag_rankings",
        "map_way_extents",
        "passenger_age_density",
        "passenger_value_counts",
        "reaction_time_outliers",
        "wine_describe_by_quality",
    ],
)
def test_reports_with_salted_joins_match_equivalent_sql(scattered, data_dir, name):
    report = catalog.discover_reports()[name]
    _, expected = run_sql(catalog.get_equivalent_sql(report), data_dir)
    assert_same_rows(report(scattered, data_dir).collect(), expected)


def test_frequent_tags_are_found_when_the_sketch_overflows(scattered):
    row_id = F.col("id")
    value = (
        F.when(row_id % 3 == 0, "hot")
        .when(row_id % 50 == 1, "warm")
        .otherwise(F.hex(row_id))
    )
    tag = F.struct(F.lit("a:1").alias("k"), value.alias("v"))
    elements_df = (
        scattered.range(60_000).select(F.lit("node"), F.array(tag)).toDF("kind", "tags")
    )
    estimates = {
        row[:2]: row.estimate
        for row in estimate_frequent_tags(elements_df, 100).collect()
    }
    assert estimates == pytest.approx(
        {("a:1", "hot"): 20_075, ("a:1", "warm"): 875}, abs=75
    )


def test_upsert_replaces_entire_records(table):
    target_df = table("k string, v int", [("a", 5), ("c", 7)])
    upserted_df = joins.upsert_records(
        target_df, table("v int, k string", [(None, "a"), (1, "b")]), "k"
    )
    assert_same_rows(upserted_df.collect(), [("a", None), ("b", 1), ("c", 7)])
