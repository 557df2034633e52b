"""Deterministic, hash-based train/test splits that store no per-row assignments.

A row is in the test set if the hash of its key and the split's salt is below the cutoff for its
class. A salt and two cutoffs therefore define a split of any table, regardless of row order or
partitioning, and a retried task reproduces it exactly.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.hashing import SALTED_HASH_RANGE, draw, salted_hashes
from tallymill.functions.parsing import long_array

DEFAULT_SEED = 42
# Initial half-width of the search interval around an expected cutoff, in standard deviations.
_FIRST_REACH = 8.0


class Split(NamedTuple):
    """A train/test split defined by a salt and one hash cutoff per class."""

    salt: int
    negative_cutoff: int
    positive_cutoff: int

    def is_test(self, key: str, label_col: str | None = None) -> Column:
        """Return whether a row is in the test set. Pass ``label_col`` for a stratified split."""
        cutoff = F.when(_class_label(label_col), self.positive_cutoff).otherwise(
            self.negative_cutoff
        )
        return draw(key, F.lit(self.salt)) < cutoff

    def test_mask(self, key_hashes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute ``is_test`` in NumPy within a task, given the ``xxhash64`` of each row's key."""
        hashes = salted_hashes(key_hashes, self.salt)
        return labels & (hashes < self.positive_cutoff) | ~labels & (
            hashes < self.negative_cutoff
        )


NO_TEST_ROWS = Split(0, 0, 0)


def nearest(size: Fraction) -> int:
    """Round half up to the nearest integer."""
    return math.floor(size + Fraction(1, 2))


def make_random_splits(
    num_splits: int, test_share: float, seed: int = DEFAULT_SEED
) -> list[Split]:
    """Create independent splits with per-row test probability ``test_share``. No data is read."""
    cutoff = int(_to_fraction(test_share) * SALTED_HASH_RANGE)
    return [Split(salt, cutoff, cutoff) for salt in _salts(num_splits, seed)]


def make_stratified_splits(
    df: DataFrame,
    key: str,
    label_col: str | None,
    num_splits: int,
    test_share: float,
    seed: int = DEFAULT_SEED,
    round_fn: Callable[[Fraction], int] = nearest,
) -> list[Split]:
    """Create independent splits with exactly ``round_fn(test_share * n)`` test rows per class.

    ``key`` must be unique and ``label_col`` boolean; without a label, all rows form one class. A
    cutoff is an order statistic of uniform hashes, so it lies in a narrow interval around
    ``test_share``. Only the hashes in that interval, O(sqrt(n)) of them, are shuffled and sorted.
    If a cutoff falls outside, the search is retried with a wider interval.
    """
    share = _to_fraction(test_share)
    salts = _salts(num_splits, seed)
    labeled_keys = df.select(
        F.col(key).alias("key"), _class_label(label_col).alias("positive")
    )
    class_sizes = dict(labeled_keys.groupBy("positive").count().collect())
    test_sizes = {label: round_fn(share * size) for label, size in class_sizes.items()}
    test_sizes = {label: size for label, size in test_sizes.items() if size}
    cutoffs, num_stddevs = {}, _FIRST_REACH
    while len(cutoffs) < len(salts) * len(test_sizes):
        bounds = {
            label: _estimate_cutoff_bounds(share, class_sizes[label], num_stddevs)
            for label in test_sizes
        }
        cutoffs = _find_cutoffs(labeled_keys, salts, test_sizes, bounds)
        num_stddevs *= 4
    return [
        Split(salt, cutoffs.get((salt, False), 0), cutoffs.get((salt, True), 0))
        for salt in salts
    ]


def assign_splits(
    df: DataFrame, splits: Sequence[Split], key: str, label_col: str | None
) -> DataFrame:
    """Replicate every row once per split, adding ``split_no`` and ``is_test``."""
    replicated = df.withColumn(
        "split_no", F.explode(F.sequence(F.lit(0), F.lit(len(splits) - 1)))
    )
    return replicated.withColumn("is_test", is_test_row(splits, key, label_col))


def is_test_row(splits: Sequence[Split], key: str, label_col: str | None) -> Column:
    """Return whether a row is in the test set of the split identified by its ``split_no``."""
    salt, negative_cutoff, positive_cutoff = (
        F.get(long_array(values), "split_no") for values in zip(*splits)
    )
    return draw(key, salt) < F.when(_class_label(label_col), positive_cutoff).otherwise(
        negative_cutoff
    )


def assign_holdout_split(
    df: DataFrame,
    key: str,
    label_col: str | None,
    test_share: float,
    seed: int = DEFAULT_SEED,
    round_fn: Callable[[Fraction], int] = nearest,
) -> DataFrame:
    """Add ``is_test`` for a single exact-size split from ``make_stratified_splits``."""
    (split,) = make_stratified_splits(df, key, label_col, 1, test_share, seed, round_fn)
    return df.withColumn("is_test", split.is_test(key, label_col))


def _class_label(label_col: str | None) -> Column:
    return F.col(label_col).eqNullSafe(True) if label_col else F.lit(False)


def _to_fraction(test_share: float) -> Fraction:
    if not 0 <= test_share <= 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not at {test_share}"
        )
    return Fraction(str(test_share))


def _salts(num_splits: int, seed: int) -> list[int]:
    return salted_hashes(np.arange(num_splits), seed).tolist()


def _estimate_cutoff_bounds(
    share: Fraction, size: int, num_stddevs: float
) -> tuple[int, int]:
    margin = num_stddevs * math.sqrt(share * (1 - share) / size) + num_stddevs**2 / size
    return max(int((share - margin) * SALTED_HASH_RANGE), 0), int(
        min(share + margin, 1) * SALTED_HASH_RANGE
    )


def _find_cutoffs(
    labeled_keys: DataFrame,
    salts: Sequence[int],
    wanted: Mapping[bool, int],
    bounds: Mapping[bool, tuple[int, int]],
) -> dict[tuple[int, bool], int]:
    def lookup_by_class(values: Mapping[bool, int]) -> Column:
        return F.when(F.col("positive"), values.get(True)).otherwise(values.get(False))

    lower, upper = (
        lookup_by_class({label: interval[i] for label, interval in bounds.items()})
        for i in (0, 1)
    )
    running_count = F.sum("count").over(
        Window.partitionBy("salt", "positive").orderBy("draw")
    )
    cutoff_rows = (
        labeled_keys.withColumn("salt", F.explode(long_array(salts)))
        .withColumn("draw", draw("key", F.col("salt")))
        .where(F.col("draw") < upper)
        # Hashes below the interval only need counting, so bucket them together at lower - 1.
        .groupBy("salt", "positive", F.greatest("draw", lower - 1).alias("draw"))
        .count()
        .withColumn("so_far", running_count)
        .where(
            lookup_by_class(wanted).between(
                F.col("so_far") - F.col("count") + 1, F.col("so_far")
            )
        )
        .where(F.col("draw") >= lower)
    )
    return {(row.salt, row.positive): row.draw + 1 for row in cutoff_rows.collect()}
