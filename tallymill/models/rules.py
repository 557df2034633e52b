"""Fitted decision functions and their Spark scoring expressions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.models.preparation import Affine

# Added to the diagonal of the landmarks' kernel matrix, which may otherwise be singular.
_JITTER = 1e-10
# Smaller kernel values have no effect on the sums but would slow down the arithmetic.
_MIN_EXPONENT = -60.0


@dataclass(frozen=True)
class LinearRule:
    """Scores rows as ``weights . x + intercept``."""

    weights: np.ndarray
    intercept: float

    def score(self, transform: Affine, features: Sequence[str]) -> Column:
        """Return the score as a single arithmetic expression over the raw feature columns."""
        return transform.then(
            self.weights[:, None], np.array([self.intercept])
        ).columns(features)[0]


@dataclass(frozen=True)
class KernelRule:
    """Scores rows as ``sum(weight * exp(-gamma * |x - landmark|^2)) + intercept``."""

    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray
    intercept: float

    def score(self, transform: Affine, features: Sequence[str]) -> Column:
        """Compute the score with a pandas UDF over the raw feature columns.

        Avoids matrix multiplication, whose rounding depends on a row's position in its batch, so
        that identical rows get identical scores.
        """

        @F.pandas_udf("double")
        def kernel_score(pdf: pd.DataFrame) -> pd.Series:
            centered = pdf.to_numpy(dtype=float) - transform.origin
            x = (
                sum(map(np.outer, transform.matrix, centered.T))
                + transform.shift[:, None]
            )
            scores = np.full(len(pdf), self.intercept)
            for landmark, weight in zip(self.landmarks, self.weights):
                scores += weight * np.exp(
                    -self.gamma * sum((x - landmark[:, None]) ** 2)
                )
            return pd.Series(scores)

        return kernel_score(F.struct(*features))


@dataclass(frozen=True)
class CenterRule:
    """Scores rows as the distance to the first centroid minus the distance to the second."""

    centers: np.ndarray

    def score(self, transform: Affine, features: Sequence[str]) -> Column:
        """Return the score as an expression over the raw feature columns."""
        point = F.array(*transform.columns(features))
        return euclidean_distance(point, self.centers[0]) - euclidean_distance(
            point, self.centers[1]
        )

    def bisector(self) -> LinearRule:
        """Return a linear scorer whose scores have the same sign as this scorer's."""
        normal = self.centers[1] - self.centers[0]
        return LinearRule(normal, float(-normal @ self.centers.mean(axis=0)))


@dataclass(frozen=True)
class ForestScorer:
    """Scores rows as their leaf's positive-class fraction, averaged over trees, minus 0.5.

    A leaf is stored as that fraction. An internal node is ``[raw feature index, threshold, left,
    right]``, where values up to and including the threshold go left.
    """

    trees: tuple[list | float, ...]

    def score(self, transform: Affine, features: Sequence[str]) -> Column:
        """Return the score as an expression over the raw features, which need no preprocessing."""

        def to_sql(node: list | float) -> str:
            if isinstance(node, float):
                return f"{node!r}D"
            feature_index, threshold, left, right = node
            name = features[feature_index].replace("`", "``")
            return (
                f"IF(`{name}` > {float(threshold)!r}D, {to_sql(right)}, {to_sql(left)})"
            )

        probabilities = F.array(*(F.expr(to_sql(tree)) for tree in self.trees))
        total = F.aggregate(probabilities, F.lit(0.0), lambda acc, x: acc + x)
        return total / len(self.trees) - 0.5


@dataclass(frozen=True)
class KernelBasis:
    """Nystroem features, whose dot products approximate an RBF (Gaussian) kernel.

    They reduce a kernel machine, whose cost is quadratic in the row count, to a linear model. The
    approximation is exact when either of the two points is a landmark.
    """

    landmarks: np.ndarray
    gamma: float

    def __reduce__(self) -> tuple:
        """Pickle without the large whitening matrix, which is cheaper to recompute than to send."""
        return KernelBasis, (self.landmarks, self.gamma)

    @cached_property
    def whitening(self) -> np.ndarray:
        """The matrix that maps a row's ``kernels`` to nearly uncorrelated features."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernels(self.landmarks))
        return (eigenvectors / np.sqrt(eigenvalues.clip(0) + _JITTER)).T

    def kernels(self, x: np.ndarray) -> np.ndarray:
        """Return the kernel matrix of the landmarks and ``x``, with one column per input row."""
        exponent = (2 * self.gamma * self.landmarks) @ x.T
        exponent -= self.gamma * np.vecdot(self.landmarks, self.landmarks)[:, None]
        exponent -= self.gamma * np.vecdot(x, x)
        return np.exp(exponent.clip(_MIN_EXPONENT, 0, out=exponent), out=exponent)

    def expand(self, x: np.ndarray) -> np.ndarray:
        """Return the Nystroem features of ``x``, with one column per input row."""
        return self.whitening @ self.kernels(x)


def euclidean_distance(point: Column, center: Sequence[float]) -> Column:
    """Return the Euclidean distance from an array column to a fixed point."""
    squared_diffs = F.zip_with(
        point, F.lit(np.array(center, float)), lambda x, mean: (x - mean) ** 2
    )
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
