"""Gaussian-kernel classifiers with per-pass time and memory linear in the number of landmarks.

Each pass takes one coefficient per landmark and model, and sums one gradient entry for each. No
Hessian is computed. Initial weights are fitted on a bounded sample, warm-starting each cost from
the solution for the next smaller one. Passes over the full dataset then continue until the same
tolerance is met.
"""

from collections import Counter
from collections.abc import Generator, Hashable, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np

from tallymill.models.examples import SAMPLED_PER_CLASS, Block, Draw, Guess, Sum
from tallymill.models.learning import Fitted, Learner
from tallymill.models.losses import LOSSES, ROUNDING_TOLERANCE
from tallymill.models.quasi_newton import minimise
from tallymill.models.rules import KernelBasis, KernelRule

# Each sampling round grows the landmark count by 50%, and by at least this many.
_LANDMARKS_PER_DRAW = 32
_FEW_LANDMARKS = 64
_KERNELS_AT_ONCE = 100_000
_FEWEST_ROWS_AT_ONCE = 256
_EXPONENTS = np.geomspace(1, 32, 16)


class LandmarkCoverage(NamedTuple):
    """A landmark basis and statistics on how well it approximates the training rows.

    ``sizes`` holds each class's row count and ``energies`` its sums of squared features. A row's
    kernel residual from its nearest landmark, raised to ``exponent``, matches on average the
    residual from the full basis.
    """

    basis: KernelBasis
    sizes: np.ndarray
    energies: np.ndarray
    exponent: float


def sample_landmarks(
    basis: KernelBasis,
    class_sizes: Sequence[int],
    tolerance: float,
    num_landmarks: int | None,
    salt: int,
) -> Generator[Sum | Draw, Any, LandmarkCoverage]:
    """Add ``num_landmarks`` landmarks or, if unset, enough for a mean residual within ``tolerance``.

    Rows are sampled in proportion to their kernel residual, with both classes weighted equally.
    This is randomly pivoted Cholesky (Chen et al., 2022) in batches.
    """
    class_sizes = np.array(class_sizes)
    drawn = np.empty(0, np.int64)
    class_weights = 1 / np.maximum(np.count_nonzero(class_sizes) * class_sizes, 1)
    max_landmarks = min(num_landmarks or np.inf, class_sizes.sum())
    cover = LandmarkCoverage(basis, class_sizes, np.empty((2, 0)), 1.0)
    mean_residual = np.inf
    while len(drawn) < max_landmarks and (num_landmarks or mean_residual > tolerance):
        batch_size = int(
            min(max(len(drawn) // 2, _LANDMARKS_PER_DRAW), max_landmarks - len(drawn))
        )
        keys, points = yield Draw(
            partial(_compute_sampling_weights, basis, class_weights, drawn),
            batch_size,
            salt + len(drawn),
        )
        drawn = np.append(drawn, keys)
        basis = KernelBasis(np.vstack([basis.landmarks, points]), basis.gamma)
        totals = yield Sum(
            partial(_compute_coverage_stats, basis), (2, len(drawn) + len(_EXPONENTS))
        )
        energies, powers = np.split(totals, [len(drawn)], axis=1)
        mean_residual = class_weights @ (class_sizes - energies.sum(axis=1))
        cover = LandmarkCoverage(
            basis,
            class_sizes,
            energies,
            np.interp(-mean_residual, -class_weights @ powers, _EXPONENTS),
        )
    return cover


def fit_kernel_machines(
    loss: str,
    cover: LandmarkCoverage,
    costs: np.ndarray,
    ladders: Sequence[tuple[Hashable, float]],
) -> Learner:
    """Fit one model per row of class ``costs``.

    ``ladders`` holds each model's class weighting and ``c``, which determine its regularization
    path and its warm-start order along that path.
    """
    basis = cover.basis
    num_params = len(cover.basis.landmarks) + 1
    sample_coefficients = yield Guess(
        partial(_fit_regularization_paths, loss, cover, costs, ladders),
        (len(costs), num_params),
    )
    # Landmark coefficients are consistent across machines, unlike eigenvectors.
    whitening = _with_intercept(basis.whitening)
    initial_weights = (
        sample_coefficients @ (whitening / np.vecdot(whitening, whitening)[:, None]).T
    )
    preconditioner = _compute_preconditioner(cover, costs)
    # Rotating to principal axes saves no passes if the sample had every row or landmarks are few.
    if cover.sizes.max() > SAMPLED_PER_CLASS and len(basis.landmarks) > _FEW_LANDMARKS:
        cluster_sizes = yield Sum(
            partial(_count_rows_per_landmark, basis), (2, num_params - 1)
        )
        axes, energies = _compute_principal_axes(basis, cluster_sizes)
        initial_weights, whitening, preconditioner = (
            initial_weights @ axes,
            axes.T @ whitening,
            1 / (1 + costs @ energies / 2),
        )
    optimizer = minimise(initial_weights, preconditioner)
    totals = None
    try:
        while True:
            active, trial_weights = optimizer.send(totals)
            parameters = basis, cover.exponent, trial_weights @ whitening, costs[active]
            totals = yield Sum(
                partial(_compute_block_loss_and_gradient, loss, *parameters),
                (len(active), 1 + num_params),
            )
            totals = np.column_stack([totals[:, 0], totals[:, 1:] @ whitening.T])
    except StopIteration as stop:
        weights, objectives = stop.value
    scorers = (
        KernelRule(
            basis.landmarks, basis.gamma, coefficients[:-1], float(coefficients[-1])
        )
        for coefficients in weights @ whitening
    )
    return list(map(Fitted, scorers, objectives.tolist()))


def _compute_sampling_weights(
    basis: KernelBasis, shares: np.ndarray, drawn: np.ndarray, block: Block
) -> tuple[Block, np.ndarray]:
    residuals = (
        np.maximum(1 - np.square(basis.expand(block.x)).sum(axis=0), 0)
        + ROUNDING_TOLERANCE
    )
    return (
        block,
        (residuals * shares[block.y.astype(np.intp)] * ~np.isin(block.key, drawn))[
            None
        ],
    )


def _nearest_landmark_residuals(kernels: np.ndarray) -> np.ndarray:
    """Return each row's kernel residual when approximated by its nearest landmark alone."""
    return 1 - np.square(kernels.max(axis=0, initial=0))


def _compute_coverage_stats(basis: KernelBasis, block: Block) -> np.ndarray:
    kernels = basis.kernels(block.x)
    stats = (
        np.square(basis.whitening @ kernels),
        _nearest_landmark_residuals(kernels) ** _EXPONENTS[:, None],
    )
    return np.array([~block.y, block.y], float) @ np.vstack(stats).T


def _count_rows_per_landmark(basis: KernelBasis, block: Block) -> np.ndarray:
    """Count rows by class and nearest landmark."""
    num_landmarks = len(basis.landmarks)
    nearest = basis.kernels(block.x).argmax(axis=0)
    return np.bincount(
        nearest + num_landmarks * block.y, minlength=2 * num_landmarks
    ).reshape(2, num_landmarks)


def _compute_principal_axes(
    basis: KernelBasis, cluster_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the principal axes of the features and intercept, and per-class sums of squares on them.

    The features are uncorrelated over the landmarks, but most landmarks are outliers and the rows
    cluster around a few. Weighting each landmark by its cluster size gives a rotation that nearly
    decorrelates them over the rows. The penalty is rotation-invariant, so the minimum is unchanged.
    """
    features = np.vstack([basis.expand(basis.landmarks), np.ones(len(basis.landmarks))])
    landmark_weights = (
        cluster_sizes / np.maximum(cluster_sizes.sum(axis=1, keepdims=True), 1)
    ).sum(axis=0)
    _, axes = np.linalg.eigh((features * landmark_weights) @ features.T)
    return axes, cluster_sizes @ np.square(features.T @ axes)


def _with_intercept(whitening: np.ndarray) -> np.ndarray:
    extended = np.eye(len(whitening) + 1)
    extended[:-1, :-1] = whitening
    return extended


def _compute_preconditioner(cover: LandmarkCoverage, costs: np.ndarray) -> np.ndarray:
    return 1 / (1 + costs @ np.column_stack([cover.energies, cover.sizes]) / 2)


def _signed(
    basis: KernelBasis, exponent: float, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return kernel values and an intercept term times the label sign, and estimated residuals."""
    kernels = basis.kernels(block.x)
    signs = np.where(block.y, 1.0, -1.0)
    return (
        np.vstack([kernels * signs, signs]),
        _nearest_landmark_residuals(kernels) ** exponent,
    )


def _compute_loss_and_gradient(
    loss: str,
    weights: np.ndarray,
    inputs: np.ndarray,
    costs: np.ndarray,
    residuals: np.ndarray,
) -> np.ndarray:
    """Compute the loss and its gradient for each model.

    An exact kernel machine lets a row increase its own margin through its kernel residual, so the
    hinge losses penalize only the remaining violation. Otherwise outliers would skew the decision
    boundary.
    """
    losses, slopes = LOSSES[loss](weights @ inputs, costs * residuals)
    return np.column_stack([np.vecdot(costs, losses), -((costs * slopes) @ inputs.T)])


def _compute_block_loss_and_gradient(
    loss: str,
    basis: KernelBasis,
    exponent: float,
    coefficients: np.ndarray,
    costs: np.ndarray,
    block: Block,
) -> np.ndarray:
    """Compute ``_compute_loss_and_gradient`` for a block, in chunks that fit in the CPU cache."""
    totals = np.zeros((len(costs), 1 + coefficients.shape[1]))
    step = max(_KERNELS_AT_ONCE // coefficients.shape[1], _FEWEST_ROWS_AT_ONCE)
    for start in range(0, len(block.y), step):
        kernels = basis.kernels(block.x[start : start + step])
        y = block.y[start : start + step]
        signs = np.where(y, 1.0, -1.0)
        row_costs = costs.take(y.astype(np.intp), axis=1)
        margins = (coefficients[:, :-1] @ kernels + coefficients[:, -1:]) * signs
        losses, slopes = LOSSES[loss](
            margins, row_costs * _nearest_landmark_residuals(kernels) ** exponent
        )
        weighted_slopes = row_costs * slopes * signs
        totals[:, 0] += np.vecdot(row_costs, losses)
        totals[:, 1:-1] -= weighted_slopes @ kernels.T
        totals[:, -1] -= weighted_slopes.sum(axis=1)
    return totals


def _fit_regularization_paths(
    loss: str,
    cover: LandmarkCoverage,
    costs: np.ndarray,
    ladders: Sequence[tuple],
    sample: Block,
) -> np.ndarray:
    """Fit coefficients on a sample, advancing all regularization paths one step at a time."""
    whitening = _with_intercept(cover.basis.whitening)
    labels = sample.y.astype(np.intp)
    kernels, residuals = _signed(cover.basis, cover.exponent, sample)
    # Reweight both classes to the lower sampling rate to preserve the original class proportions.
    sampling_rates = np.maximum(np.bincount(labels, minlength=2), 1) / np.maximum(
        cover.sizes, 1
    )
    inputs = whitening @ kernels
    row_costs = (costs * sampling_rates.min() / sampling_rates).take(labels, axis=1)
    preconditioner = _compute_preconditioner(cover, costs * sampling_rates.min())
    path_lengths = Counter()
    last_models = {}
    steps = np.zeros(len(costs), int)
    predecessors = np.arange(len(costs))
    for model in sorted(range(len(costs)), key=lambda model: ladders[model][1]):
        path = ladders[model][0]
        steps[model], predecessors[model], last_models[path] = (
            path_lengths[path],
            last_models.get(path, model),
            model,
        )
        path_lengths[path] += 1
    weights = np.zeros((len(costs), len(inputs)))
    for model_indices in (
        np.flatnonzero(steps == step) for step in range(steps.max() + 1)
    ):
        optimizer = minimise(
            weights[predecessors[model_indices]], preconditioner[model_indices]
        )
        totals = None
        try:
            while True:
                active, trial_weights = optimizer.send(totals)
                totals = _compute_loss_and_gradient(
                    loss,
                    trial_weights,
                    inputs,
                    row_costs[model_indices[active]],
                    residuals,
                )
        except StopIteration as stop:
            weights[model_indices] = stop.value[0]
    return weights @ whitening
