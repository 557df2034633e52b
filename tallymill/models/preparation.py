"""Preprocessing stages: scaling, top-k feature selection and PCA."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.models.moments import ClassMoments, Moments

ScalingMethod = Literal["minmax", "standard"]
Components = int | float | Literal["mle"]

NEGLIGIBLE_VARIANCE = 1e-12


class Affine(NamedTuple):
    """The transform ``(x - origin) @ matrix + shift``, which can represent any chain of stages."""

    origin: np.ndarray
    matrix: np.ndarray
    shift: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Apply the transform to a NumPy array of rows, such as within a Spark task."""
        outputs = (self.matrix.T @ x.T).T
        outputs += self.shift - self.origin @ self.matrix
        return outputs

    def then(self, matrix: np.ndarray, shift: np.ndarray) -> "Affine":
        """Return the composition of this transform followed by ``x @ matrix + shift``."""
        return Affine(self.origin, self.matrix @ matrix, self.shift @ matrix + shift)

    def columns(self, features: Sequence[str]) -> list[Column]:
        """Return the outputs as Spark expressions over the input columns."""
        centered_cols = [
            F.col(name) - origin for name, origin in zip(features, self.origin.tolist())
        ]
        return [
            sum(
                (x * weight for x, weight in zip(centered_cols, weights) if weight),
                F.lit(shift),
            )
            for weights, shift in zip(self.matrix.T.tolist(), self.shift.tolist())
        ]


@dataclass(frozen=True)
class Scaling:
    """Per-feature scaling, ``(x - offset) / spread``. Constant features map to 0."""

    features: tuple[str, ...]
    offset: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(
        cls, features: Sequence[str], moments: Moments, method: ScalingMethod
    ) -> "Scaling":
        """Fit scaling to [0, 1], or to zero mean and unit population variance."""
        if method == "minmax":
            return cls(tuple(features), moments.least, moments.greatest - moments.least)
        return cls(tuple(features), moments.mean, np.sqrt(np.diag(moments.covariance)))

    def columns(self) -> dict[str, Column]:
        """Return the scaled column expressions, keyed by feature name."""
        params = zip(self.features, self.offset.tolist(), self.spread.tolist())
        return {
            name: (F.col(name) - offset) / spread if spread else F.lit(0.0)
            for name, offset, spread in params
        }


def fit_scalings(
    df: DataFrame, features: Sequence[str]
) -> dict[ScalingMethod, Scaling]:
    """Fit min-max and standard scaling in a single aggregation. No label column is required."""
    agg_fns = (F.min, F.max, F.avg, F.stddev_pop)
    row = df.agg(*[F.array(*map(agg_fn, features)) for agg_fn in agg_fns]).first()
    minima, maxima, mean, stddev = np.nan_to_num(np.array(row, dtype=float))
    return {
        "minmax": Scaling(tuple(features), minima, maxima - minima),
        "standard": Scaling(tuple(features), mean, stddev),
    }


@dataclass(frozen=True)
class Selection:
    """The indices of the selected features, in input order, and every feature's F-statistic."""

    kept: np.ndarray
    scores: np.ndarray

    @classmethod
    def best(
        cls, features: Sequence[str], scores: np.ndarray, k: int | None
    ) -> "Selection":
        """Select the top ``k`` features, or all if None. NaNs rank last; ties break by name."""
        rounded_scores = [
            float(f"{score:.11e}") if score >= 0 else -1.0 for score in scores
        ]
        ranking = sorted(
            range(len(features)),
            key=lambda index: (-rounded_scores[index], features[index]),
        )
        return cls(np.sort(ranking[:k]), scores)


@dataclass(frozen=True)
class Projection:
    """A PCA projection: the mean, the leading components (one per column) and all eigenvalues."""

    center: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    whiten: bool

    @classmethod
    def fit(
        cls,
        center: np.ndarray,
        covariance: np.ndarray,
        n_rows: int,
        n_components: Components,
        whiten: bool,
    ) -> "Projection":
        """Fit PCA, choosing each component's sign so its largest-magnitude loading is positive."""
        variances, axes = (array[..., ::-1] for array in np.linalg.eigh(covariance))
        variances = np.where(variances < NEGLIGIBLE_VARIANCE, 0.0, variances)
        max_abs_rows = np.abs(axes).round(12).argmax(axis=0)
        axes = axes * np.sign(axes[max_abs_rows, np.arange(len(axes))])
        return cls(
            center,
            axes[:, : resolve_component_count(variances, n_rows, n_components)],
            variances,
            whiten,
        )

    @property
    def deviations(self) -> np.ndarray:
        """The population standard deviation of each retained component."""
        return np.sqrt(self.variances[: self.axes.shape[1]])


def resolve_component_count(
    variances: np.ndarray, n_rows: int, n_components: Components
) -> int:
    """Resolve a count, explained variance ratio or ``"mle"`` (Minka) to a number of components."""
    if n_components == "mle":
        evidence = [
            _log_evidence(variances, n_rows, rank) for rank in range(1, len(variances))
        ]
        return 1 + int(np.argmax(evidence or [0]))
    if isinstance(n_components, int):
        return min(n_components, len(variances))
    cum_variance = np.cumsum(variances)
    return (
        int(
            np.searchsorted(cum_variance, n_components * cum_variance[-1] * (1 - 1e-12))
        )
        + 1
        if cum_variance[-1]
        else 0
    )


def _log_evidence(variances: np.ndarray, n_rows: int, rank: int) -> float:
    """Return the log evidence for probabilistic PCA, or ``-inf`` if undefined.

    Uses the Laplace approximation (Minka, 2000).
    """
    n_features = len(variances)
    noise_variance = variances[rank:].mean()
    if noise_variance <= 0:
        return -math.inf
    fitted_variances = np.append(
        variances[:rank], np.full(n_features - rank, noise_variance)
    )
    i, j = np.triu_indices(rank, 1, n_features)
    eigengaps = variances[i] - variances[j]
    curvatures = (
        n_rows * eigengaps * (1 / fitted_variances[j] - 1 / fitted_variances[i])
    )
    if (curvatures <= 0).any():
        return -math.inf
    half_dims = (n_features - np.arange(rank)) / 2
    log_prior = sum(
        math.lgamma(half_dim) - half_dim * math.log(math.pi) - math.log(2)
        for half_dim in half_dims
    )
    log_volume = (len(curvatures) + rank) * math.log(2 * math.pi) - np.log(
        curvatures
    ).sum()
    return (
        log_prior
        + (
            log_volume
            - rank * math.log(n_rows)
            - n_rows * np.log(fitted_variances).sum()
        )
        / 2
    )


@dataclass(frozen=True)
class FeatureMap:
    """Fitted preprocessing stages, applicable to any data with the input feature columns."""

    scaling: Scaling
    selection: Selection
    projection: Projection | None = None

    @cached_property
    def affine(self) -> Affine:
        """All stages composed into one affine transform of the raw features."""
        matrix = np.diag(_safe_reciprocal(self.scaling.spread))[:, self.selection.kept]
        transform = Affine(self.scaling.offset, matrix, np.zeros(matrix.shape[1]))
        if self.projection is None:
            return transform
        axes = self.projection.axes
        if self.projection.whiten:
            axes = axes * _safe_reciprocal(self.projection.deviations)
        return transform.then(axes, -self.projection.center @ axes)

    def columns(self) -> list[Column]:
        """Return the outputs of the last stage as Spark expressions."""
        return self.affine.columns(self.scaling.features)


@dataclass(frozen=True)
class Preparation:
    """Preprocessing settings. ``k=None`` keeps every feature and ``components=None`` skips PCA."""

    scaling: ScalingMethod = "minmax"
    k: int | None = None
    components: Components | None = None
    whiten: bool = False

    def __post_init__(self):
        if self.scaling not in ("minmax", "standard"):
            raise ValueError(f"Unknown scaling {self.scaling!r}")
        if self.k is not None and self.k < 1:
            raise ValueError("At least one feature must be kept")
        n_components = self.components
        is_count = isinstance(n_components, int) and n_components > 0
        is_fraction = isinstance(n_components, float) and 0 < n_components < 1
        if not (n_components in (None, "mle") or is_count or is_fraction):
            raise ValueError(
                f"components must be a count, a fraction or 'mle', not {n_components!r}"
            )

    def fit(self, features: Sequence[str], moments: ClassMoments) -> FeatureMap:
        """Fit every stage from the training moments, without another pass over the data."""
        pooled = moments.pooled
        scaling = Scaling.fit(features, pooled, self.scaling)
        feature_map = FeatureMap(
            scaling, Selection.best(features, moments.f_scores, self.k)
        )
        if self.components is None:
            return feature_map
        center = feature_map.affine.apply(pooled.mean)
        matrix = feature_map.affine.matrix
        covariance = matrix.T @ pooled.covariance @ matrix
        projection = Projection.fit(
            center, covariance, pooled.count, self.components, self.whiten
        )
        return FeatureMap(scaling, feature_map.selection, projection)


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1, values, out=np.zeros(len(values)), where=values > 0)
