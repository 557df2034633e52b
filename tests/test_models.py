"""Tests for model training on synthetic data, and for model tuning and persistence rules."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tallymill.models import examples
from tallymill.models.examples import Block, Draw, Examples, Guess, Sum
from tallymill.models.forest import Forest
from tallymill.models.kernel_machine import sample_landmarks, fit_kernel_machines
from tallymill.models.learning import Recipe, BatchTrainer
from tallymill.models.losses import LOSSES
from tallymill.models.margin import MarginClassifier, fit_newton
from tallymill.models.model import fit_model, fit_models
from tallymill.models.moments import compute_training_moments
from tallymill.models.preparation import (
    Preparation,
    resolve_component_count,
    fit_scalings,
)
from tallymill.models.rules import KernelBasis
from tallymill.operators.splits import NO_TEST_ROWS, make_random_splits
from tallymill.session import small_table
from tallymill.sources import files
from tests import brute_force as plain
from tests.support import plan_of

SCHEMA = "id long, y boolean, a double, b double, c double, d double"
COLUMNS = "id", "y", ["a", "b", "c", "d"]
POINTS = np.random.default_rng(3).normal(size=(1200, 4))
LOGISTIC_RECIPE = Recipe(Preparation("standard"), MarginClassifier())
KERNEL_SVM_RECIPE = LOGISTIC_RECIPE.with_parameters(loss="hinge", gamma="auto")
FOREST_RECIPE = Recipe(Preparation(), Forest(depth=5))


@pytest.fixture(scope="module")
def labelled(spark):
    """Return a factory that builds a DataFrame from labels and features."""

    def build(y, x=POINTS):
        rows = zip(range(len(x)), y.tolist(), *x.T)
        return small_table(spark, rows, SCHEMA)

    return build


@pytest.fixture(scope="module")
def noisy(labelled):
    return labelled(
        POINTS[:, 0] + np.random.default_rng(4).normal(size=len(POINTS)) > 1.5
    )


def run_learner_on_block(learner, block, requests=None):
    """Run a learner on one block and return its result, optionally recording its ``requests``."""
    response, rng = None, np.random.default_rng(0)
    try:
        while True:
            request = learner.send(response)
            response = request.measure(block)
            if requests is not None:
                requests.append(request)
            if isinstance(request, Draw):
                (weights,) = response[1]
                indices = rng.choice(
                    len(weights), request.size, False, weights / weights.sum()
                )
                response = block.key[indices], block.x[indices]
    except StopIteration as stop:
        return stop.value


def test_blockwise_fit_matches_reference_solution(noisy):
    dataset = Examples(noisy.repartition(7), *COLUMNS, block_rows=75)
    (model,) = fit_models(dataset, [LOGISTIC_RECIPE])
    pdf = noisy.toPandas()
    x = pdf[COLUMNS[2]]
    expected = plain.logistic(plain.standardize(x, x), pdf["y"], 1.0)
    np.testing.assert_allclose(
        [*model.rule.weights, model.rule.intercept], expected, atol=1e-7
    )


def test_partial_sums_emit_one_row_per_slot_regardless_of_block_count():
    requests = [
        Sum(lambda block: np.full((3, 7), len(block.y)), (3, 7)),
        Sum(lambda block: -block.key[:1], (1,), greatest=True),
    ]
    blocks = (
        Block(np.arange(n, n + 9), np.ones(9, bool), POINTS[:9]) for n in range(2, 52)
    )
    partials = examples.compute_partial_sums(blocks, requests).select(
        ["fit", "slot", "value_0"]
    )
    assert partials.to_pydict() == {
        "fit": [0, 0, 1],
        "slot": [0, 1, 0],
        "value_0": [450, 450, -2],
    }


def test_partial_sums_are_aggregated_without_shuffling_training_rows(
    noisy, monkeypatch
):
    plans, to_arrow = [], type(noisy).toArrow
    monkeypatch.setattr(
        type(noisy), "toArrow", lambda df: plans.append(plan_of(df)) or to_arrow(df)
    )
    dataset = Examples(noisy.repartition(3), *COLUMNS, block_rows=25)
    assert compute_training_moments(dataset, [NO_TEST_ROWS])[0].pooled.count == len(
        POINTS
    )
    (plan,) = plans
    assert "partial_sum(value_0" in plan and plan.count("Exchange") == 1


def test_blocks_are_built_once_and_reused_across_passes(noisy, monkeypatch):
    calls, map_blocks = [], examples._map_blocks
    monkeypatch.setattr(
        examples, "_map_blocks", lambda *args: calls.append(args) or map_blocks(*args)
    )
    dataset = Examples(noisy, *COLUMNS, block_rows=100)
    for _ in range(3):
        (moments,) = compute_training_moments(dataset, [NO_TEST_ROWS])
        np.testing.assert_allclose(moments.pooled.mean, POINTS.mean(axis=0))
    assert len(calls) == 1


def test_moments_are_stable_with_large_offset_and_test_set_outlier(labelled):
    x = POINTS * [1, 1, 0, 1] + [1e9, 0, 0.1, 0]
    splits = make_random_splits(6, 0.5)
    x[0, 1] = 1e18
    df = labelled(POINTS[:, 3] > 1, x)
    test_masks = (
        df.select(*(split.is_test("id") for split in splits)).toPandas().to_numpy().T
    )
    assert test_masks[:, 0].any()
    for moments, is_test in zip(
        compute_training_moments(Examples(df, *COLUMNS), splits), test_masks
    ):
        pooled, train = moments.pooled, x[~is_test]
        np.testing.assert_allclose(
            pooled.covariance, np.cov(train.T, ddof=0), atol=1e-6
        )
        np.testing.assert_array_equal(
            [pooled.least, pooled.greatest], [train.min(0), train.max(0)]
        )
        assert not pooled.scatter[2].any()


def test_kernel_objective_is_independent_of_warm_start_sample_size(noisy):
    (full_model,), (sampled_model,) = (
        fit_models(Examples(noisy, *COLUMNS, sampled_per_class=n), [KERNEL_SVM_RECIPE])
        for n in (2000, 9)
    )
    assert sampled_model.objective == pytest.approx(full_model.objective, rel=1e-4)


def test_samples_requested_number_of_landmarks(labelled):
    x = np.random.default_rng(7).normal(size=(1600, 4))
    recipe = KERNEL_SVM_RECIPE.with_parameters(landmarks=1500, c=1e-6)
    trainer = BatchTrainer(
        Examples(labelled(x[:, 0] > 1, x), *COLUMNS), [recipe], [NO_TEST_ROWS]
    )
    assert len(np.unique(trainer.fitted(0, 0).rule.landmarks, axis=0)) == 1500


def test_regularized_intercept_still_predicts_minority_class(table):
    df = table("x long, y boolean", [(x, x >= 8) for x in range(10)])
    model = fit_model(df, "x", "y", ["x"], LOGISTIC_RECIPE.with_parameters(c=1e-8))
    assert [row.x for row in model.transform(df).where("predicted").collect()] == [8, 9]


@pytest.mark.parametrize("loss", LOSSES)
@pytest.mark.parametrize("threshold", [1, -99])
def test_newton_converges_on_separable_or_single_class_data_across_c_values(
    loss, threshold
):
    x = POINTS[:200]
    features = KernelBasis(x[:32], 0.25).expand(x).T
    costs = np.geomspace(1e-15, 1e9, 9)
    block = Block(np.arange(len(x)), x[:, 0] > threshold, features)
    rule = run_learner_on_block(
        fit_newton(loss, np.outer(costs, [1, 15]), size=33), block
    )[-1].rule
    assert ((features @ rule.weights + rule.intercept > 0) == block.y).all()


@pytest.mark.parametrize("loss", LOSSES)
@pytest.mark.parametrize("error, mistakes", [(0.01, 0.02), (1e-6, 0)])
def test_landmarks_meet_error_tolerance_and_fits_converge_across_c_values(
    loss, error, mistakes
):
    x, requests = POINTS[:200], []
    block = Block(np.arange(len(x)), x[:, 0] > 1, x)
    costs = np.geomspace(1e-15, 1e9, 9)
    sampler = sample_landmarks(
        KernelBasis(x[:0], 0.25), np.bincount(block.y), error, None, salt=0
    )
    approximation = run_learner_on_block(sampler, block)
    regularization_paths = [(15, c) for c in costs]
    learner = fit_kernel_machines(
        loss, approximation, np.outer(costs, [1, 15]), regularization_paths
    )
    rule = run_learner_on_block(learner, block, requests)[-1].rule
    residuals = 1 - np.square(approximation.basis.expand(x)).sum(axis=0)
    assert (residuals[block.y].mean() + residuals[~block.y].mean()) / 2 <= error
    assert len(rule.landmarks) < len(x) or not mistakes
    predictions = rule.weights @ approximation.basis.kernels(x) + rule.intercept > 0
    assert (predictions != block.y).mean() <= mistakes
    assert isinstance(requests[0], Guess) and len(requests) > 1
    assert all(request.shape[1] <= len(rule.landmarks) + 2 for request in requests)


def test_kernel_fit_on_clustered_data_reaches_same_minimum_in_fewer_passes(monkeypatch):
    rng = np.random.default_rng(0)
    x = rng.lognormal(size=(6000, 2)) / 2
    block = Block(np.arange(len(x)), rng.random(len(x)) < 0.3 * np.tanh(x[:, 0]), x)
    sampler = sample_landmarks(
        KernelBasis(x[:0], 0.5), np.bincount(block.y), 0, 96, salt=0
    )
    approximation = run_learner_on_block(sampler, block)

    def fit_and_count_passes() -> tuple[int, float]:
        learner = fit_kernel_machines(
            "hinge", approximation, np.array([[100.0, 800.0]]), [(8, 100)]
        )
        response = next(learner).measure(block.where(block.key < 1000))
        passes = 0
        try:
            while True:
                response, passes = learner.send(response).measure(block), passes + 1
        except StopIteration as stop:
            return passes, stop.value[0].objective

    passes, minimum = fit_and_count_passes()
    monkeypatch.setattr(
        "tallymill.models.kernel_machine._FEW_LANDMARKS", 96, raising=False
    )
    baseline_passes, baseline_min = fit_and_count_passes()
    assert passes < 0.75 * baseline_passes
    assert (
        minimum == pytest.approx(baseline_min, rel=1e-3)
        and minimum < baseline_min * 1.00001
    )


def test_constant_features_scale_to_zero(table):
    df = table("x double, flat double", [(1, 0.1), (2, 0.1), (3, 0.1)])
    scalers = fit_scalings(df, df.columns).values()
    scaled = df.select(
        [col for scaler in scalers for col in scaler.columns().values()]
    ).collect()
    z = 1.5**0.5
    np.testing.assert_allclose(scaled, [(0, 0, -z, 0), (0.5, 0, 0, 0), (1, 0, z, 0)])


def test_resolve_component_count():
    noise = np.random.default_rng(5).normal(size=(5000, 8))
    spectrum = np.linalg.eigvalsh(np.cov((noise * [5, 3, 2, 1, 1, 1, 1, 1]).T))[::-1]
    assert resolve_component_count(spectrum, 5000, "mle") == 3
    assert [
        resolve_component_count(np.array([2.0, 1, 1]), 9, size)
        for size in (0.5, 0.6, 7)
    ] == [1, 2, 3]
    assert [resolve_component_count(np.zeros(3), 9, size) for size in (0.5, "mle")] == [
        0,
        1,
    ]


@pytest.mark.parametrize("rows", [15, 30, 60, 200])
def test_mle_component_count_maximizes_log_evidence(rows):
    for seed in range(20):
        x = np.random.default_rng(seed).normal(size=(rows, 8)) * np.geomspace(4, 1, 8)
        spectrum = np.linalg.eigvalsh(np.cov(x.T))[::-1]
        evidence = [plain.log_evidence(spectrum, rows, k) for k in range(1, 8)]
        assert resolve_component_count(spectrum, rows, "mle") == 1 + np.argmax(evidence)
