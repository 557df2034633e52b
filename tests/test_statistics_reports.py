"""Check hypothesis test, density, sampling and sketch reports against NumPy reference results."""

import math
from collections import Counter

import numpy as np
import pandas as pd
from pytest import approx

from tallymill.plans.studies.wine import CORRELATION_PAIRS, MEASUREMENTS, SCATTER_AXES
from tests.brute_force import integer, two_tailed_t_p_value
from tests.support import load, parametrize_reports


def load_map_tags(data_dir):
    elements = load(data_dir, "map_elements").query("kind in ('node', 'way')")
    tag_rows = elements.explode("tags").dropna(subset="tags").itertuples()
    return pd.DataFrame([{**row.tags, "uid": integer(row.uid)} for row in tag_rows])


@parametrize_reports("reaction_time_study")
def test_paired_t_test_and_summary_match_reference(result, data_dir):
    (row,) = result.rows
    times = load(data_dir, "reaction_times")
    conditions = times["congruent"], times["incongruent"]
    assert row[:6] == approx(
        [x for col in conditions for x in col.agg(["mean", "median", "std"])]
    )
    diffs = (times["incongruent"] - times["congruent"]).dropna()
    t = diffs.mean() / diffs.sem()
    assert row[6:11] == approx(
        (len(diffs), diffs.mean(), diffs.std(), t, len(diffs) - 1)
    )
    assert row.p_value == approx(two_tailed_t_p_value(t, row.df), rel=1e-6, abs=0)
    assert two_tailed_t_p_value(row.t_critical, row.df) == approx(0.1, rel=1e-9)
    assert row.reject_null


@parametrize_reports("wine_correlation_tests")
def test_correlations_match_reference(result, data_dir):
    wines = load(data_dir, "wine_samples")
    assert {row[:2] for row in result.rows} == set(CORRELATION_PAIRS)
    for row in result.rows:
        pairs = wines[list(row[:2])].dropna()
        n, r = len(pairs), pairs.corr().iloc[0, 1]
        t = r * math.sqrt((n - 2) / (1 - r * r))
        ci = np.tanh(
            math.atanh(r) + np.array([-1, 1]) * 1.959963984540054 / math.sqrt(n - 3)
        )
        assert row[2:] == approx(
            (n, r, n - 2, t, two_tailed_t_p_value(t, n - 2), *ci), rel=1e-6, abs=0
        )


@parametrize_reports("passenger_survival_trend")
def test_trend_lines_and_confidence_bands_match_reference(result, data_dir):
    valid = (
        load(data_dir, "passengers").dropna(subset="age").query("survived in (0, 1)")
    )
    groups = {"all": valid, **dict(list(valid[valid["sex"] != ""].groupby("sex")))}
    groups = {
        name: group
        for name, group in groups.items()
        if len(group) > 2 and group["age"].std() > 0
    }
    lines = result.frame("value", "point")
    assert len(lines) == 100 * len(groups)
    for name, group in groups.items():
        line = lines.loc[name]
        ages = np.linspace(group["age"].min(), group["age"].max(), 100)
        coef, covariance = np.polyfit(group["age"], group["survived"], 1, cov=True)
        se = np.sqrt(
            np.einsum("ij,jk,ik->i", np.vander(ages, 2), covariance, np.vander(ages, 2))
        )
        t_critical = (line["band_high"] - line["fitted"]) / se
        assert line["age"].tolist() == approx(ages)
        assert line["fitted"].tolist() == approx(np.polyval(coef, ages))
        assert (line["band_high"] + line["band_low"]).tolist() == approx(
            2 * np.polyval(coef, ages)
        )
        for value in t_critical.min(), t_critical.max():
            assert two_tailed_t_p_value(value, len(group) - 2) == approx(0.05)


@parametrize_reports("passenger_survival_intervals", larger=True)
def test_bootstrap_intervals_match_explicit_resampling(result, larger_dir):
    valid = load(larger_dir, "passengers").query("survived in (0, 1)")
    valid = valid.assign(person=valid["sex"].mask(valid["age"] < 16, "child"))
    with_rollup = pd.concat([valid[valid["person"] != ""], valid.assign(person="all")])
    groups = with_rollup.groupby(["pclass", "person"])["survived"]
    assert len(result.rows) == groups.ngroups
    for row in result.rows:
        outcomes = groups.get_group((row.pclass, row.person)).to_numpy()
        rates = np.random.default_rng(0).choice(outcomes, (4000, row.n)).mean(axis=1)
        atol = 2 / row.n + 0.5 * rates.std()
        assert (row.n, row.rate) == approx((len(outcomes), outcomes.mean()))
        assert (row.ci_low, row.ci_high) == approx(
            np.quantile(rates, [0.025, 0.975]), abs=atol
        )
        assert 0 <= row.ci_low <= row.rate <= row.ci_high <= 1


@parametrize_reports("wine_density_2d")
def test_density_surfaces_match_exact_kde(result, data_dir):
    wines = load(data_dir, "wine_samples")[["quality", "sulphates", "alcohol"]].dropna()
    axes = {
        name: np.linspace(wines[name].min(), wines[name].max(), 100) for name in wines
    }
    surfaces = result.frame("quality", "i", "j")
    for quality, group in wines.groupby("quality"):
        group = group.drop(columns="quality")
        scales = np.minimum(
            group.std(), (group.quantile(0.75) - group.quantile(0.25)) / 1.34
        )
        h = 1.06 * scales * len(group) ** -0.2
        assert (quality in surfaces.index) == (h > 0).all()
        if quality in surfaces.index:
            grid = np.stack(
                np.meshgrid(axes["sulphates"], axes["alcohol"], indexing="ij"), -1
            )
            z = (grid.reshape(-1, 1, 2) - group.to_numpy()) / h.to_numpy()
            density = np.exp(-(z**2).sum(axis=2) / 2).mean(axis=1) / (
                2 * math.pi * h.prod()
            )
            expected = np.column_stack([grid.reshape(-1, 2), density])
            np.testing.assert_allclose(surfaces.loc[quality], expected, atol=1e-12)


@parametrize_reports("wine_scatter_sample", larger=True)
def test_scatter_sample_is_uniform_and_includes_extremes(result, larger_dir):
    wines = load(larger_dir, "wine_samples").set_index("sample_id").sort_index()
    eligible = wines[["quality", *SCATTER_AXES]].dropna()
    points = result.frame("sample_id")
    extreme_ids = eligible[list(SCATTER_AXES)].agg(["idxmin", "idxmax"])
    assert set(points.query("extreme").index) == set(extreme_ids.to_numpy().ravel())
    assert (points[eligible.columns] == eligible.loc[points.index]).all(axis=None)
    for quality, group in eligible.groupby("quality"):
        sample = points[points["drawn"] & (points["quality"] == quality)][group.columns]
        assert len(sample) == min(len(group), 500)
        assert (
            (sample < group.median()).mean() - (group < group.median()).mean()
        ).abs().max() < 0.1


@parametrize_reports("approx_wine_quantiles", larger=True)
def test_approx_quantiles_are_within_rank_error_bound(result, larger_dir):
    groups = load(larger_dir, "wine_samples").groupby("quality")[list(MEASUREMENTS)]
    assert len(result.rows) == 4 * (groups.count() > 0).to_numpy().sum()
    for row in result.rows:
        values = groups.get_group(row.quality)[row.column_name].dropna()
        assert row.n == len(values)
        assert (values < row.estimate).sum() <= (row.percent / 100 + 0.001) * row.n + 1
        assert (values <= row.estimate).sum() >= (row.percent / 100 - 0.001) * row.n - 1


@parametrize_reports("approx_map_key_cardinalities", larger=True)
def test_approx_cardinalities_are_within_tolerance(result, larger_dir):
    by_key = load_map_tags(larger_dir).groupby("k")
    actual = result.frame("k")
    assert actual["tags"].to_dict() == by_key.size().to_dict()
    assert actual["distinct_values"].to_dict() == approx(
        by_key["v"].nunique().to_dict(), rel=0.05
    )
    assert actual["contributors"].to_dict() == approx(
        by_key["uid"].nunique().to_dict(), rel=0.05
    )


@parametrize_reports("approx_map_frequent_tags", larger=True)
def test_approx_frequent_tags_have_no_false_negatives(result, larger_dir):
    counts = Counter(
        load_map_tags(larger_dir)[["k", "v"]]
        .dropna()
        .itertuples(index=False, name=None)
    )
    total = counts.total()
    estimates = {(row.k, row.v): row.estimate for row in result.rows}
    assert {row.total_tags for row in result.rows} == {total}
    assert {pair for pair in counts if counts[pair] >= total / 1000} <= estimates.keys()
    assert all(
        0 <= estimates[pair] - counts[pair] <= total / 4000 for pair in estimates
    )
