"""Batched L-BFGS (Liu and Nocedal, 1989), with one objective evaluation per model per pass."""

from collections import deque
from collections.abc import Generator

import numpy as np

from tallymill.models.losses import ROUNDING_TOLERANCE

# A model converges once its recent plus predicted improvement is below this relative tolerance.
TOLERANCE = 1e-5
MAX_TRIALS = 20_000
_HISTORY_SIZE = 8


def minimise(
    initial_weights: np.ndarray,
    preconditioner: np.ndarray,
    gradient_tol: float | None = None,
) -> Generator[
    tuple[np.ndarray, np.ndarray], np.ndarray, tuple[np.ndarray, np.ndarray]
]:
    """Minimise ``|w|^2 / 2`` plus a convex loss, returning each model's weights and minimum.

    Yields the indices and trial weights of the unconverged models, and receives one row per model
    holding its loss followed by its gradient. ``preconditioner`` estimates the inverse curvature
    along each weight. A trial that increases the objective is rejected but still updates the
    curvature history. If ``gradient_tol`` is set, the only convergence criterion is a gradient
    norm of at most that value.
    """
    solutions = np.empty_like(initial_weights)
    minima = np.empty(len(initial_weights))
    active = np.arange(len(initial_weights))
    weights = initial_weights
    step_sizes = np.ones(len(initial_weights))
    values, gradients = _add_l2_penalty((yield active, weights), weights)
    history, recent_values = deque(maxlen=_HISTORY_SIZE), np.full(
        (len(initial_weights), _HISTORY_SIZE // 2), np.inf
    )
    for iteration in range(MAX_TRIALS):
        directions = _compute_search_directions(gradients, preconditioner, history)
        squared_norms = np.vecdot(weights, weights)
        # If the loss is nearly constant, measure improvement relative to the squared weight norm.
        threshold = (
            TOLERANCE * np.minimum(values, 10 * squared_norms)
            + ROUNDING_TOLERANCE * values
        )
        converged = (
            recent_values.max(axis=1) - values - np.vecdot(gradients, directions)
            <= threshold
        )
        converged |= np.vecdot(gradients, gradients) <= TOLERANCE**2 * squared_norms
        if gradient_tol is not None:
            converged = np.vecdot(gradients, gradients) <= gradient_tol**2
        if converged.any():
            solutions[active[converged]], minima[active[converged]] = (
                weights[converged],
                values[converged],
            )
            if converged.all():
                return solutions, minima
            state = (
                active,
                weights,
                step_sizes,
                values,
                gradients,
                recent_values,
                directions,
                preconditioner,
            )
            (
                active,
                weights,
                step_sizes,
                values,
                gradients,
                recent_values,
                directions,
                preconditioner,
            ) = (array[~converged] for array in state)
            history = deque(
                ([array[~converged] for array in entry] for entry in history),
                _HISTORY_SIZE,
            )

        steps = directions * step_sizes[:, None]
        trials = weights + steps
        new_values, new_gradients = _add_l2_penalty((yield active, trials), trials)
        gradient_diffs = new_gradients - gradients
        curvatures = np.vecdot(steps, gradient_diffs)
        rho = np.divide(
            1, curvatures, out=np.zeros(len(active)), where=curvatures > 1e-300
        )
        history.append([steps, gradient_diffs, rho])
        accepted = new_values <= values * (1 + ROUNDING_TOLERANCE)
        recent_values[:, iteration % recent_values.shape[1]] = values
        step_sizes = np.where(accepted, np.minimum(2 * step_sizes, 1), step_sizes / 2)
        values = np.where(accepted, new_values, values)
        weights = np.where(accepted[:, None], trials, weights)
        gradients = np.where(accepted[:, None], new_gradients, gradients)
    raise ArithmeticError(f"No convergence within {MAX_TRIALS} trials")


def _add_l2_penalty(
    totals: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return totals[:, 0] + np.vecdot(weights, weights) / 2, totals[:, 1:] + weights


def _compute_search_directions(
    gradients: np.ndarray, preconditioner: np.ndarray, history: deque
) -> np.ndarray:
    directions, alphas = -gradients, []
    for steps, gradient_diffs, rho in reversed(history):
        alphas.append(rho * np.vecdot(steps, directions))
        directions -= alphas[-1][:, None] * gradient_diffs
    directions *= preconditioner
    if history:
        _, gradient_diffs, rho = history[-1]
        hessian_scale = rho * np.vecdot(gradient_diffs, preconditioner * gradient_diffs)
        directions /= np.where(hessian_scale > 0, hessian_scale, np.inf)[:, None]
    for steps, gradient_diffs, rho in history:
        directions += (alphas.pop() - rho * np.vecdot(gradient_diffs, directions))[
            :, None
        ] * steps
    return directions
