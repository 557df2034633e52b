"""Margin-based loss functions for logistic regression and support vector machines."""

import numpy as np

# The hinge loss is smoothed over this range of margins to give it a second derivative.
HINGE_WIDTH = 0.1
# Objective values within this relative tolerance are numerically indistinguishable.
ROUNDING_TOLERANCE = 1e-12

Slack = np.ndarray | float


def _logistic_loss(margins: np.ndarray, _: Slack) -> tuple[np.ndarray, np.ndarray]:
    exp_term = np.exp(-np.abs(margins))
    return np.log1p(exp_term) - np.minimum(margins, 0), np.where(
        margins > 0, exp_term, 1.0
    ) / (1 + exp_term)


def _squared_hinge_loss(
    margins: np.ndarray, leeway: Slack
) -> tuple[np.ndarray, np.ndarray]:
    violation = np.maximum(1 - margins, 0)
    slope = 2 * violation / (1 + 2 * leeway)
    return slope * violation / 2, slope


def _hinge_loss(margins: np.ndarray, leeway: Slack) -> tuple[np.ndarray, np.ndarray]:
    violation = (1 + HINGE_WIDTH / 2) - margins
    width = HINGE_WIDTH + leeway
    clipped_violation = np.minimum(np.maximum(violation, 0), width)
    slope = clipped_violation / width
    return slope * (violation - 0.5 * clipped_violation), slope


# Each maps margins to the loss and its negative derivative. Per-row slack softens both hinge losses.
LOSSES = {
    "logistic": _logistic_loss,
    "squared_hinge": _squared_hinge_loss,
    "hinge": _hinge_loss,
}


def compute_curvatures(
    loss: str, margins: np.ndarray, slopes: np.ndarray, damping: np.ndarray
) -> np.ndarray:
    """Compute the second derivatives of the loss for a Newton step.

    For the hinge loss, ``damping`` 1 gives the curvature of a quadratic upper bound. At 0 the
    curvature is exact within the smoothed region and decays outside it, so that a step accounts
    for the rows it is about to move into that region.
    """
    if loss == "logistic":
        return slopes * (1 - slopes)
    if loss == "squared_hinge":
        return 2.0 * (slopes > 0)
    span = np.maximum(2 * np.abs(1 - margins), HINGE_WIDTH)
    return (damping + (1 - damping) * np.square(HINGE_WIDTH / span)) / span
