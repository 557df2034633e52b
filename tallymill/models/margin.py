"""Logistic regression and support vector machines, fitted from aggregated derivatives.

Each minimises ``(|w|^2 + b^2) / 2 + c * sum(class weight * loss(y * (w . x + b)))``. MLlib is not
used because it supports neither squared hinge loss nor kernels, and it does not regularise the
intercept, so with a small ``c`` it predicts the majority class for every row.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

import numpy as np

from tallymill.models.examples import Block, Sum
from tallymill.models.kernel_machine import sample_landmarks, fit_kernel_machines
from tallymill.models.learning import Fitted, Learner, TrainingSummary
from tallymill.models.losses import LOSSES, ROUNDING_TOLERANCE, compute_curvatures
from tallymill.models.moments import unpack_symmetric, sum_weighted_products
from tallymill.models.rules import KernelBasis, LinearRule

# A fit converges once the Newton step is this small relative to the weights. The remaining error
# is roughly the square of the tolerance.
STEP_TOLERANCES = {"logistic": 1e-4, "squared_hinge": 1e-4, "hinge": 3e-3}
MAX_PASSES = 500
# Hinge loss has almost no curvature away from the hinge point, so an undamped Newton step
# overshoots. Each model's damping adds curvature and is scaled by one of these after every trial.
_DAMPING_DECREASE_FACTOR = 0.4
_DAMPING_INCREASE_FACTOR = 16.0


@dataclass(frozen=True)
class MarginClassifier:
    """Classifier settings: loss, inverse regularisation strength ``c`` and optional RBF kernel.

    ``positive_weight`` is the class weight of positive rows; negative rows have weight 1. With
    ``"auto"``, each row is weighted by twice the other class's fraction of rows. Setting ``gamma``
    enables the kernel, and ``"auto"`` means ``1 / n_features``. The kernel is approximated from
    enough training rows to keep the mean approximation error per row within ``kernel_error``, or
    from exactly ``landmarks`` rows if that is set.
    """

    loss: Literal["logistic", "squared_hinge", "hinge"] = "logistic"
    c: float = 1.0
    positive_weight: float | Literal["auto"] = 1.0
    gamma: float | Literal["auto"] | None = None
    kernel_error: float = 0.01
    landmarks: int | None = None

    def __post_init__(self):
        if self.loss not in LOSSES:
            raise ValueError(
                f"The loss must be one of {sorted(LOSSES)}, not {self.loss!r}"
            )
        if self.c <= 0:
            raise ValueError("c must be positive")

    @property
    def family(self) -> "MarginClassifier":
        """Grouping key: classifiers differing only in costs share inputs and train together."""
        return replace(self, c=1.0, positive_weight=1.0)

    def costs(self, n_negative: int, n_positive: int) -> np.ndarray:
        """Return the loss multipliers for the negative and positive classes."""
        if self.positive_weight == "auto":
            return (
                self.c
                * 2
                * np.array([n_positive, n_negative])
                / max(n_negative + n_positive, 1)
            )
        return self.c * np.array([1.0, self.positive_weight])

    def learn(
        self, members: Sequence["MarginClassifier"], summary: TrainingSummary
    ) -> Learner:
        """Fit ``members`` of this family with Newton's method, or from gradients if kernelised."""
        class_counts = summary.moments.negative.count, summary.moments.positive.count
        n_features = len(summary.center)
        costs = np.array([member.costs(*class_counts) for member in members])
        if self.gamma is None:
            return (yield from fit_newton(self.loss, costs, n_features + 1))
        gamma = 1 / max(n_features, 1) if self.gamma == "auto" else self.gamma
        cost_params = [(member.positive_weight, member.c) for member in members]
        empty_basis = KernelBasis(np.empty((0, n_features)), gamma)
        stop_criteria = self.kernel_error, self.landmarks
        landmark_sample = yield from sample_landmarks(
            empty_basis, class_counts, *stop_criteria, summary.salt
        )
        return (
            yield from fit_kernel_machines(
                self.loss, landmark_sample, costs, cost_params
            )
        )


def fit_newton(loss: str, costs: np.ndarray, size: int) -> Learner:
    """Fit linear models with the given class costs, taking one damped Newton step per pass.

    Each pass evaluates every unconverged model at its trial weights. If the objective decreased,
    the trial is accepted and a new Newton step is computed; otherwise the step is backtracked.
    """
    weights, steps = np.zeros((2, len(costs), size))
    # The predicted decrease is the first-order estimate of the objective's drop along the step.
    objectives = np.full(len(costs), np.inf)
    predicted_decreases = np.zeros(len(costs))
    damping = np.ones(len(costs))
    active = np.arange(len(costs))
    for _ in range(MAX_PASSES):
        trials = weights[active] + steps[active]
        aggregate_fn = partial(
            _compute_loss_derivatives, loss, trials, costs[active], damping[active]
        )
        totals = yield Sum(
            aggregate_fn, (len(active), 1 + size + size * (size + 1) // 2)
        )
        values = totals[:, 0] + np.vecdot(trials, trials) / 2
        gradients = totals[:, 1 : size + 1] + trials
        # With very large sums, the L2 term alone would round away and leave the Hessians singular.
        hessians = unpack_symmetric(totals[:, size + 1 :], size)
        hessians += np.eye(size) * (1 + ROUNDING_TOLERANCE * hessians)
        increases = values - objectives[active]
        if (rejected := increases > ROUNDING_TOLERANCE * values).any():
            indices = active[rejected]
            trial_results = increases[rejected], gradients[rejected], hessians[rejected]
            step_scales = _backtrack_steps(
                steps[indices], predicted_decreases[indices], *trial_results
            )
            steps[indices] *= step_scales[:, None]
            predicted_decreases[indices] *= step_scales
            damping[indices] = np.minimum(
                1, damping[indices] * _DAMPING_INCREASE_FACTOR
            )

        indices = active[~rejected]
        trials = trials[~rejected]
        values = values[~rejected]
        gradients = gradients[~rejected]
        steps[indices] = step = -np.linalg.solve(
            hessians[~rejected], gradients[..., None]
        )[..., 0]
        predicted_decreases[indices] = decrease = -np.vecdot(gradients, step)
        converged = np.vecdot(step, step) <= STEP_TOLERANCES[loss] ** 2 * np.vecdot(
            trials, trials
        )
        # If the minimum is at zero weights, the steps only shrink to the level of rounding noise.
        converged |= decrease <= ROUNDING_TOLERANCE**2 * np.minimum(values, values**2)
        weights[indices], objectives[indices] = (
            trials + step * converged[:, None],
            values - decrease * converged / 2,
        )
        damping[indices] *= _DAMPING_DECREASE_FACTOR
        if not len(active := np.append(active[rejected], indices[~converged])):
            scorers = (LinearRule(w[:-1], float(w[-1])) for w in weights)
            return list(map(Fitted, scorers, objectives.tolist()))
    raise ArithmeticError(f"No convergence within {MAX_PASSES} passes")


def _compute_loss_derivatives(
    loss: str, weights: np.ndarray, costs: np.ndarray, caution: np.ndarray, block: Block
) -> np.ndarray:
    """Return each model's loss, gradient and Hessian upper triangle, damped by ``caution``."""
    signed_features = np.vstack([block.x.T, np.ones(len(block.y))])
    signed_features *= np.where(block.y, 1.0, -1.0)
    margins = weights @ signed_features
    costs = costs.take(block.y.astype(np.intp), axis=1)
    losses, slopes = LOSSES[loss](margins, 0.0)
    curvatures = compute_curvatures(loss, margins, slopes, caution[:, None])
    hessians = sum_weighted_products(costs * curvatures, signed_features)
    return np.column_stack(
        [np.vecdot(costs, losses), -(costs * slopes) @ signed_features.T, hessians]
    )


def _backtrack_steps(
    steps: np.ndarray,
    predicted_decreases: np.ndarray,
    increases: np.ndarray,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Return a scale factor for each rejected step, using a 1-D Newton step from its trial point.

    If the factor is outside (0, 1), fall back to quadratic interpolation between the endpoints.
    """
    newton_scales = 1 - np.vecdot(gradients, steps) / np.einsum(
        "mi,mij,mj->m", steps, hessians, steps
    )
    quadratic_scales = np.maximum(
        predicted_decreases / (predicted_decreases + increases) / 2, 0.1
    )
    return np.where(
        (0 < newton_scales) & (newton_scales < 1), newton_scales, quadratic_scales
    )
