"""Tests for statistical operators on worked examples and degenerate input."""

import math

from pytest import approx

from tallymill.operators import counting, inference, quantiles
from tallymill.operators.histograms import (
    HistogramSpec,
    compute_centered_histograms,
    compute_edge_aligned_histograms,
)
from tallymill.operators.profiles import drop_missing
from tests.support import assert_same_rows

PAIRS = [(10, 12), (12, 16), (14, 20), (16, 24), (18, 23), (math.nan, 1), (1, None)]


def test_describe_by_handles_typical_single_row_and_constant_groups(table):
    rows = [*(("four", x) for x in (1, 2, 4, 10)), ("one", 3), *[(None, 0.1)] * 3]
    stats_df = quantiles.describe_by(
        table("g string, `a.b` double", rows), ["a.b"], ["g"]
    )
    typical, single, constant = map(
        {row.g: row for row in stats_df.collect()}.get, ("four", "one", None)
    )
    shape_stats = typical.sd, typical.mad, typical.skew, typical.kurtosis
    assert shape_stats == approx((4.031129, 2.2239, 0.551000, -1.835192), abs=1e-6)
    assert (single.median, single.sd, single.se, single.skew) == (3, None, None, None)
    assert (constant.mean, constant.sd, constant.skew, constant.kurtosis) == (
        0.1,
        0,
        None,
        None,
    )


def test_summary_includes_all_nan_column(table):
    df = table("a double, b double", [(x, math.nan) for x in (1, 2, 4, 10)])
    expected = [("a", 4, 0, 1.0, 1.75, 3.0, 4.25, 5.5, 10.0), ("b", 0, 4, *[None] * 6)]
    assert_same_rows(quantiles.summarize_columns(df, ["a", "b"]).collect(), expected)


def test_value_on_tukey_fence_is_not_an_outlier(table):
    rows = [*((1, x) for x in (-0.1, 0.2, 0.3, 0.4, 10)), (2, 1 / 3)]
    first, single = sorted(
        quantiles.compute_box_plot_stats(
            table("g int, value double", rows), ["g"]
        ).collect()
    )
    assert (first.whisker_low, first.whisker_high) == (-0.1, 0.4)
    assert (first.outliers_low, first.outliers_high) == (0, 1)
    assert single.whisker_low == single.whisker_high == 1 / 3


def test_paired_t_test_uses_complete_pairs(table):
    row = inference.paired_t_test(
        table("a double, b double", PAIRS), "a", "b", 0.1
    ).first()
    assert tuple(row) == approx(
        (5, 5, 2.236068, 5, 4, 0.007490, 2.131847, True), abs=1e-6
    )


def test_paired_t_test_is_undefined_for_single_pair_or_zero_variance(table):
    def run_t_test(rows):
        return inference.paired_t_test(
            table("a double, b double", rows), "a", "b", 0.1
        ).first()

    assert run_t_test([(1, 2)]) == (1, 1, *[None] * 6)
    assert run_t_test([(1, 2), (2, 3)]) == (
        2,
        1,
        0,
        None,
        1,
        None,
        approx(6.313752),
        None,
    )


def test_correlation_edge_cases(table):
    rows = [(a, b, 0.1, -0.1 * a, b if a < 15 else None) for a, b in PAIRS]
    df = table("a double, b double, flat double, line double, few double", rows)
    results = inference.pearson_tests(
        df, [("a", name) for name in df.columns[1:]]
    ).collect()
    typical, constant, collinear, small_sample = (row[2:] for row in results)
    assert typical[:3] == approx((5, 0.948683, 3))
    assert constant == (6, *[None] * 6)
    assert collinear == (6, -1, 4, None, 0, None, None)
    assert (small_sample[0], *small_sample[-2:]) == (3, None, None)


def test_histogram_bin_edges(table):
    df = table("x double, flat double, none double", [(x, 3, None) for x in (0, 5, 10)])
    bins_df = compute_edge_aligned_histograms(
        df, [HistogramSpec(name, 2) for name in df.columns]
    ).drop("scale")
    constant_bins = [("flat", 0, 2.5, 3, 0), ("flat", 1, 3, 3.5, 3)]
    assert sorted(bins_df.collect()) == [
        *constant_bins,
        ("x", 0, 0, 5, 1),
        ("x", 1, 5, 10, 2),
    ]


def test_scaled_histograms_exclude_out_of_domain_values(table):
    df = table("x double", zip([-1, 0, 1, 100]))
    bins_df = compute_centered_histograms(
        df, [HistogramSpec("x", 3, "log10"), HistogramSpec("x", 3, "sqrt")]
    )
    counts = [row.num for row in sorted(bins_df.collect())]
    assert counts == [1, 0, 1, 2, 0, 1]


def test_null_keys_are_dropped_by_outcome_rates_and_kept_by_group_means(table):
    df = table("g string, y int", [("a", 1), ("a", 0), ("a", None), (None, 1)])
    assert counting.compute_outcome_rates(df, ["g"], "y").collect() == [
        ("a", 2, 1, 0.5)
    ]
    means_df = counting.compute_group_means(df, ["g"], ["y"])
    assert_same_rows(means_df.collect(), [("a", 3, 0.5), (None, 1, 1.0)])


def test_drop_missing_handles_null_infinite_and_empty_values(table):
    df = table("x double, s string", [(1, "a"), (math.inf, "a"), (2, ""), (None, None)])
    assert drop_missing(df).collect() == [(1, "a")]
    assert drop_missing(df, ["x"]).collect() == [(1, "a"), (2, None)]
