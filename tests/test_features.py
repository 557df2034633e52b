"""Tests for feature operators, splits and metrics on small datasets."""

import math

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tallymill.operators import features, splits


@pytest.fixture
def labelled(spark):
    return spark.range(1005).withColumn("y", F.col("id") < 25)


def test_zero_rules_include_label_column(table):
    df = table("k int, y int, x double", [(3, 0, math.nan), (2, 1, None), (1, 0, 5)])
    matrices = [
        features.build_feature_matrix(df, "k", ["y", "x"], rule)
        for rule in features.ZERO_RULES
    ]
    assert [matrix.count() for matrix in matrices] == [3, 2, 0]
    assert sorted(matrices[1].collect()) == [(1, 0, 0, 5), (2, 1, 1, 0)]
    with pytest.raises(ValueError, match="Unknown fields: z"):
        features.build_feature_matrix(df, "k", ["y", "z"])


def test_ratios_are_not_truncated_and_squares_do_not_overflow(table):
    df = table("a long, b long", [(1, 4), (None, 4), (10**17, 0)])
    derived_df = features.add_squares(
        features.add_ratios(df, {"r": ("a", "b")}, 0.0), ["a"]
    )
    assert derived_df.drop("a", "b").collect() == [
        (0.25, 1),
        (0, None),
        (0, approx(1e34)),
    ]


def test_class_weights(table):
    df = table("y boolean", zip([False] * 8 + [True] * 2))

    def collect_weights(input_df, class_weights=None):
        return dict(
            features.with_class_weights(input_df, "y", class_weights)
            .select("y", "weight")
            .collect()
        )

    assert collect_weights(df) == approx({False: 0.4, True: 1.6})
    assert collect_weights(df.where("y")) == {True: 1}
    assert collect_weights(df, {True: 12}) == {False: 1, True: 12}


@pytest.mark.parametrize(
    ("share", "sizes"), [(0.1, [98, 3]), (0.01, [10, 0]), (1, [980, 25])]
)
def test_test_set_sizes_are_exact_and_round_half_up(labelled, share, sizes):
    stratified_splits = splits.make_stratified_splits(labelled, "id", "y", 20, share)
    assigned_df = splits.assign_splits(labelled, stratified_splits, "id", "y")
    test_counts_df = (
        assigned_df.groupBy("y", "split_no").agg(F.count_if("is_test")).drop("split_no")
    )
    assert sorted(set(test_counts_df.collect())) == [
        (False, sizes[0]),
        (True, sizes[1]),
    ]


def test_splits_depend_on_seed_but_not_on_partitioning(labelled):
    baseline = splits.make_stratified_splits(labelled, "id", "y", 3, 0.2)
    assert (
        splits.make_stratified_splits(labelled.repartition(5), "id", "y", 3, 0.2)
        == baseline
    )
    assert not set(
        splits.make_stratified_splits(labelled, "id", "y", 3, 0.2, seed=43)
    ) & set(baseline)


def test_finds_cutoff_outside_initial_search_range(labelled, monkeypatch):
    baseline = splits.make_stratified_splits(labelled, "id", "y", 10, 0.2)
    monkeypatch.setattr(splits, "_FIRST_REACH", 0.1)
    assert splits.make_stratified_splits(labelled, "id", "y", 10, 0.2) == baseline
