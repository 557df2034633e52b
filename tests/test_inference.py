"""Tests for bootstrap intervals, density levels, block ANOVA and least squares against NumPy."""

import math

import numpy as np
import pytest
from pytest import approx

from tallymill.models.least_squares import fit_least_squares
from tallymill.operators.bootstrap import bootstrap_means
from tallymill.operators.densities import with_density_levels
from tallymill.operators.inference import block_anova
from tallymill.plans.studies import wine
from tallymill.plans.studies.experiments import CHOPSTICK_LENGTHS
from tallymill.sources.tables import read_table
from tests.support import assert_same_rows, load, parametrize_reports


def assert_close_to_reference_bootstrap(row, values):
    n = len(values)
    means = np.random.default_rng(0).choice(values, (4000, n)).mean(axis=1)
    tolerance = np.ptp(values) / n + 0.5 * np.std(values) / math.sqrt(n) + 1e-12
    assert (row.n, row.mean) == approx((n, np.mean(values)))
    assert [row.ci_low, row.ci_high] == approx(
        np.quantile(means, [0.025, 0.975]), abs=tolerance
    )
    assert min(values) <= row.ci_low <= row.ci_high <= max(values)


def compute_density_levels(densities, levels):
    edges = np.linspace(densities.min(), densities.max(), levels + 1)[1:-1]
    level = np.digitize(densities, edges, right=True)
    return edges, level, np.bincount(level, densities)[level] / densities.sum()


def compute_anova(cells):
    (n, k), grand_mean = cells.shape, cells.mean()
    col_means = cells.mean(axis=0)
    row_means = cells.mean(axis=1, keepdims=True)
    ss_between = n * ((col_means - grand_mean) ** 2).sum()
    ss_blocks = k * ((row_means - grand_mean) ** 2).sum()
    ss_error = ((cells - col_means - row_means + grand_mean) ** 2).sum()
    return (
        ss_between,
        ss_blocks,
        ss_error,
        (k - 1) * (n - 1),
        ss_between / ss_error * (n - 1),
    )


@parametrize_reports("wine_mean_intervals")
def test_wine_intervals_match_reference_bootstrap(result, data_dir):
    by_quality = load(data_dir, "wine_samples").groupby("quality")
    assert (
        len(result.rows)
        == (by_quality[list(wine.SUMMARY_COLUMNS)].count() > 0).sum().sum()
    )
    for row in result.rows:
        values = by_quality.get_group(row.quality)[row.column_name].dropna().to_numpy()
        assert_close_to_reference_bootstrap(row, values)


def test_bootstrap_handles_small_skewed_constant_and_null_groups(table):
    groups = {
        f"outlier in {n}": [0.0] * (n - 1) + [1.0] for n in (1, 2, 3, 4, 5, 8, 30, 900)
    }
    groups |= {
        None: [0.1] * 7,
        "skewed": np.random.default_rng(1).lognormal(size=500).tolist(),
    }
    rows = [
        (name, x) for name, values in groups.items() for x in [*values, None, math.nan]
    ]
    df = table("value string, count double", [*rows, ("no finite value", math.inf)])
    actual = bootstrap_means(df, "count", ["value"]).collect()
    assert {row.value for row in actual} == groups.keys()
    for row in actual:
        assert_close_to_reference_bootstrap(row, groups[row.value])
    assert_same_rows(
        bootstrap_means(df.repartition(5), "count", ["value"]).collect(), actual
    )
    assert bootstrap_means(df, "count").first().n == sum(map(len, groups.values()))
    assert bootstrap_means(df.limit(0), "count").isEmpty()


@parametrize_reports("wine_density_levels")
def test_wine_density_levels_split_each_surface_at_midrange(result, spark, data_dir):
    keys = ["quality", "i", "j"]
    actual = result.frame(*keys)
    surfaces = (
        wine.wine_density_2d(spark, data_dir).toPandas().set_index(keys).sort_index()
    )
    assert actual.index.tolist() == surfaces.index.tolist()
    for quality, surface in surfaces.groupby("quality"):
        expected = np.broadcast_arrays(
            *compute_density_levels(surface["density"].to_numpy(), 2)
        )
        np.testing.assert_allclose(actual.loc[quality], np.column_stack(expected))


@pytest.mark.parametrize("levels", [1, 5])
def test_density_levels_handle_any_level_count_and_near_zero_density(table, levels):
    densities = np.random.default_rng(2).exponential(size=200)
    rows = [(None, *point) for point in enumerate(densities.tolist())]
    rows += [(1, 200, 1e-310), (1, 201, 0)]
    grids_df = table("g int, point int, density double", rows)
    *actual, near_zero_row, _ = (
        with_density_levels(grids_df, ["g"], levels).orderBy("point").collect()
    )
    edges, level, mass = compute_density_levels(densities, levels)
    np.testing.assert_allclose(
        [row[-2:] for row in actual], np.column_stack([level, mass])
    )
    assert actual[0].thresholds == approx(edges.tolist())
    assert near_zero_row[-3:] == ([0] * (levels - 1), 0, None)


@parametrize_reports("pinch_length_significance")
def test_block_anova_uses_only_complete_subjects(result, data_dir):
    trials = load(data_dir, "pinch_trials")
    cells = trials.pivot_table(
        "food_pinching_efficiency", "subject_id", "chopstick_length"
    )
    cells = cells[list(CHOPSTICK_LENGTHS)].dropna().to_numpy()
    num_excluded = trials["subject_id"].nunique() - len(cells)
    assert result.rows[0][:-1] == approx(
        (len(cells), num_excluded, *compute_anova(cells)), rel=1e-9
    )


def test_block_anova_p_value_and_degenerate_designs(table):
    def run_anova(cells):
        rows = [
            (*index, value) for index, value in np.ndenumerate(np.array(cells, float))
        ]
        return block_anova(
            table("b int, t int, y double", rows), "b", "t", "y", range(3)
        ).first()

    row = run_anova([[1, 2, 4], [2, 2, 5], [3, 5, 5], [1, 4, 4]])
    # With two degrees of freedom in the numerator, the upper tail has a closed form.
    assert row.p_value == approx((1 + 2 * row.f / row.df_error) ** (-row.df_error / 2))
    assert run_anova([[0.1, 0.2, 0.4], [1.1, 1.2, 1.4]])[-3:] == (2, None, None)
    assert run_anova([[1, 2, 3], [1, 2, math.nan]]) == (1, 1, *[None] * 6)
    assert run_anova([]) == (0, 0, *[None] * 6)


def test_least_squares_handles_collinear_constant_and_null_features(table):
    rows = [(3 * n + 1, 1e9 + n, -2 * n, 0.1, None) for n in range(9)]
    df = table("y double, a double, twin double, flat double, none double", rows)
    model = fit_least_squares(df, "y", df.columns[1:])
    np.testing.assert_allclose(
        *zip(*df.select("y", model.prediction()).collect()), atol=1e-6
    )
    assert model.weights[2:].tolist() == [0, 0]
    untrained_model = fit_least_squares(df, "none", ["a"])
    assert df.select(untrained_model.prediction()).distinct().collect() == [(None,)]
