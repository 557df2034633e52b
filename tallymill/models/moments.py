"""Per-class moments: sufficient statistics for scaling, feature selection and PCA."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np

from tallymill.models.examples import Block, Examples, Sum
from tallymill.operators.splits import Split

_SPLITS_PER_REQUEST = 128


@dataclass(frozen=True)
class Moments:
    """The count, mean, scatter matrix, minimum and maximum of a set of rows. Merge with ``+``."""

    count: int
    mean: np.ndarray
    scatter: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def of(
        cls, products: np.ndarray, extremes: np.ndarray, origin: np.ndarray
    ) -> "Moments":
        """Build from the Gram matrix of ``[1, x - origin]`` and the maxima of ``-x`` and ``x``.

        A constant feature gets exactly zero scatter.
        """
        count = round(products[0, 0])
        sums = products[0, 1:]
        zeros = np.zeros(len(origin))
        if not count:
            return cls(0, zeros, np.diag(zeros), zeros, zeros)
        minima, maxima = 0 - extremes[0], extremes[1]
        non_constant = np.outer(minima < maxima, minima < maxima)
        scatter = np.where(
            non_constant, products[1:, 1:] - np.outer(sums, sums) / count, 0.0
        )
        np.fill_diagonal(scatter, scatter.diagonal().clip(0))
        return cls(
            count, (origin + sums / count).clip(minima, maxima), scatter, minima, maxima
        )

    def __add__(self, other: "Moments") -> "Moments":
        if not self.count or not other.count:
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.count * other.count / count),
            np.minimum(self.least, other.least),
            np.maximum(self.greatest, other.greatest),
        )

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance."""
        return self.scatter / max(self.count, 1)


@dataclass(frozen=True)
class ClassMoments:
    """The moments of the negative and positive classes."""

    negative: Moments
    positive: Moments

    @cached_property
    def pooled(self) -> Moments:
        """The combined moments of both classes."""
        return self.negative + self.positive

    @cached_property
    def f_scores(self) -> np.ndarray:
        """Each feature's one-way ANOVA F-statistic against the label, or NaN if undefined."""
        count_product = self.negative.count * self.positive.count
        n_rows = self.pooled.count
        if not count_product or n_rows < 3:
            return np.full(len(self.pooled.mean), np.nan)
        ss_between = (self.positive.mean - self.negative.mean) ** 2 * (
            count_product / n_rows
        )
        ss_within = np.diag(self.negative.scatter + self.positive.scatter)
        with np.errstate(divide="ignore", invalid="ignore"):
            return ss_between / ss_within * (n_rows - 2)


def compute_training_moments(
    dataset: Examples, splits: Sequence[Split]
) -> list[ClassMoments]:
    """Compute the moments of every split's training rows in a single pass.

    Features are centred on their approximate medians before summing, to avoid precision loss from
    a large offset or an outlier in the test rows.
    """
    origin = dataset.rough_medians
    n_features = len(dataset.features)
    requests = []
    for start in range(0, len(splits), _SPLITS_PER_REQUEST):
        batch = splits[start : start + _SPLITS_PER_REQUEST]
        requests += [
            Sum(
                partial(_compute_class_products, batch, origin),
                (len(batch), 2, (n_features + 1) * (n_features + 2) // 2),
            ),
            Sum(
                partial(_compute_min_max, batch),
                (len(batch), 2, 2, n_features),
                greatest=True,
            ),
        ]
    totals = dataset.totals(requests)
    products = unpack_symmetric(np.vstack(totals[::2]), n_features + 1)
    extremes = np.vstack(totals[1::2])
    return [
        ClassMoments(
            *(Moments.of(*class_stats, origin) for class_stats in zip(*split_stats))
        )
        for split_stats in zip(products, extremes)
    ]


def sum_weighted_products(weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return the upper triangle of the weighted Gram matrix of ``inputs`` per ``weights`` row."""
    size = len(inputs)
    if len(weights) < size / 2:
        return ((weights[:, None] * inputs) @ inputs.T)[
            :, *_upper_triangle_indices(size)
        ]
    # With many weight rows, it is cheaper to compute each pairwise product once and reuse it.
    return np.hstack([weights @ (inputs[i] * inputs[i:]).T for i in range(size)])


def unpack_symmetric(triangles: np.ndarray, size: int) -> np.ndarray:
    """Expand upper triangles packed along the last axis into full symmetric matrices."""
    matrices, (rows, columns) = np.empty(
        (*triangles.shape[:-1], size, size)
    ), _upper_triangle_indices(size)
    matrices[..., rows, columns] = matrices[..., columns, rows] = triangles
    return matrices


@cache
def _upper_triangle_indices(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(size)


def _iter_class_features(
    splits: Sequence[Split], block: Block
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each class's feature matrix and per-split mask of training rows."""
    for class_block in (block.where(~block.y), block.where(block.y)):
        yield class_block.x, ~np.array(
            [class_block.tested_by(split) for split in splits]
        )


def _compute_class_products(
    splits: Sequence[Split], origin: np.ndarray, block: Block
) -> np.ndarray:
    sums = [
        sum_weighted_products(
            train_mask.astype(float), np.vstack([np.ones(len(x)), (x - origin).T])
        )
        for x, train_mask in _iter_class_features(splits, block)
    ]
    return np.stack(sums, axis=1)


def _compute_min_max(splits: Sequence[Split], block: Block) -> np.ndarray:
    """Return the maxima of ``-x`` and ``x`` over the training rows, per split and class.

    Scans values in descending order and stops once a training row is found for every split.
    """
    maxima = np.full((2, len(splits), 2 * block.x.shape[1]), -np.inf)
    for class_maxima, (x, train_mask) in zip(
        maxima, _iter_class_features(splits, block)
    ):
        values = np.hstack([-x, x])
        has_rows = train_mask.any(axis=1)
        for row_indices in np.argsort(-values, axis=0):
            np.maximum(
                class_maxima,
                values[row_indices].diagonal(),
                out=class_maxima,
                where=train_mask[:, row_indices],
            )
            if np.isfinite(class_maxima[has_rows]).all():
                break
    return maxima.swapaxes(0, 1).reshape(len(splits), 2, 2, -1)
