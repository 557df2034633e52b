"""Random forests on binned features, fitted by MLlib.

The trees regress on the 0/1 label. Its variance is half the Gini impurity, so they split exactly
as Gini trees do, and each leaf predicts its fraction of positive examples.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.models.examples import Examples
from tallymill.models.preparation import FeatureMap
from tallymill.models.rules import ForestScorer
from tallymill.operators.features import to_labeled_vectors
from tallymill.operators.splits import DEFAULT_SEED
from tallymill.session import materialize

# Maximum depth supported by MLlib's node indexing.
MAX_TREE_DEPTH = 30
_ROWS_PER_PARTITION = 200_000
# MLlib samples maxBins squared rows to find thresholds, and that count must fit in 32 bits.
_MAX_BINS = 46_340


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. Trees split by Gini impurity on a random feature subset.

    ``feature_share`` is the fraction of features in the subset; by default, its size is the square
    root of the feature count. A feature's thresholds are its ``bins``-quantiles over all rows, and
    a split must leave at least ``min_leaf`` rows in each child.
    """

    trees: int = 10
    depth: int = MAX_TREE_DEPTH
    bins: int = 32
    bootstrap: bool = True
    feature_share: float | None = None
    min_leaf: int = 1

    def __post_init__(self):
        if self.bins < 2:
            raise ValueError("A feature needs at least 2 bins")

    def features_per_split(self, num_features: int) -> int:
        """Return the number of candidate features to consider at each split."""
        if self.feature_share is None:
            return math.isqrt(num_features)
        return math.ceil(self.feature_share * num_features)


def find_thresholds(dataset: Examples, num_bins: int) -> list[np.ndarray]:
    """Return each feature's distinct approximate quantiles over the full dataset.

    A value that spans several quantiles also gets a threshold just below it, so that even the
    rarest values on either side of it can be split off.
    """
    probabilities = F.lit(np.arange(1, num_bins) / num_bins)
    columns = [
        F.percentile_approx(F.col("x")[i], probabilities)
        for i in range(len(dataset.features))
    ]
    thresholds = []
    for quantiles in dataset.rows.agg(*columns).first():
        values, counts = np.unique(quantiles or [0.0], return_counts=True)
        repeated = values[counts > 1]
        thresholds.append(
            np.union1d(values, repeated - 1e-12 * np.abs(repeated).clip(1e-200))
        )
    return thresholds


def bin_features(
    thresholds: Sequence[np.ndarray], feature_indices: Sequence[int]
) -> list[Column]:
    """Return a bin column per selected feature of ``x``: the number of thresholds it exceeds."""

    def bin_feature(index: int) -> Column:
        literals = ", ".join(f"{value!r}D" for value in thresholds[index].tolist())
        return F.expr(
            f"size(filter(array({literals}), edge -> x[{index}] > edge)) AS bin_{index}"
        )

    return list(map(bin_feature, feature_indices))


def get_selected_feature_indices(feature_map: FeatureMap) -> list[int]:
    """Return the indices of the selected features. Scaling is ignored, as it does not affect trees."""
    if feature_map.projection:
        raise ValueError(
            "A forest takes the features themselves, not principal components"
        )
    return feature_map.selection.kept.tolist()


def fit_forest(
    dataset: Examples,
    feature_map: FeatureMap,
    settings: Forest,
    seed: int = DEFAULT_SEED,
) -> ForestScorer:
    """Fit a random forest on the selected features and return a JSON-serializable scorer."""
    if not dataset.size:
        return ForestScorer((0.0,))
    feature_indices = get_selected_feature_indices(feature_map)
    thresholds = find_thresholds(dataset, settings.bins)
    train_df = _build_binned_rows(dataset, thresholds, feature_indices)
    debug_string = _fit_regressor(
        train_df, dataset.size, len(feature_indices), settings, seed
    ).toDebugString
    nodes = iter(
        re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", debug_string)
    )

    def parse_subtree() -> list | float:
        feature, bin_edge, prediction = next(nodes)
        if prediction:
            return float(prediction)
        index = feature_indices[int(feature)]
        return [
            index,
            float(thresholds[index][int(float(bin_edge))]),
            parse_subtree(),
            parse_subtree(),
        ]

    return ForestScorer(tuple(parse_subtree() for _ in range(settings.trees)))


def _build_binned_rows(
    dataset: Examples, thresholds: Sequence[np.ndarray], feature_indices: Sequence[int]
) -> DataFrame:
    """Bin the rows, partitioning and sorting by key because MLlib's sampling depends on row layout."""
    partitioned_df = dataset.rows.repartition(
        math.ceil(dataset.size / _ROWS_PER_PARTITION), "key"
    )
    binned_df = partitioned_df.sortWithinPartitions("key").select(
        "y", *bin_features(thresholds, feature_indices)
    )
    return materialize(to_labeled_vectors(binned_df, binned_df.columns))


def _fit_regressor(
    train_df: DataFrame, num_rows: int, num_features: int, settings: Forest, seed: int
) -> RandomForestRegressionModel:
    return RandomForestRegressor(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        # The rows are already binned, so this adds no bins. It ensures MLlib sees every existing one.
        maxBins=max(2 * settings.bins, min(math.isqrt(num_rows) + 1, _MAX_BINS)),
        bootstrap=settings.bootstrap,
        featureSubsetStrategy=str(settings.features_per_split(num_features)),
        minInstancesPerNode=settings.min_leaf,
        seed=seed,
    ).fit(train_df)
