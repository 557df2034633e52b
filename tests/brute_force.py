"""Brute-force reference implementations of the numerical methods, independent of the library."""

import math
import re

import numpy as np
import pandas as pd

from tests.support import load


def integer(text):
    return (
        int(text)
        if isinstance(text, str) and re.fullmatch("-?[0-9]{1,18}", text)
        else None
    )


def two_tailed_t_p_value(t, dof):
    """Integrate both tails of Student's t by Simpson's rule, using t = sqrt(dof) * tan(a)."""

    def integrate_from(start):
        values = np.cos(np.linspace(start, math.pi / 2, 200_001)) ** (dof - 1)
        return (values[:-2:2] + 4 * values[1::2] + values[2::2]).sum() * (
            math.pi / 2 - start
        )

    return integrate_from(math.atan(abs(t) / math.sqrt(dof))) / integrate_from(0)


def parse_account_features(accounts, features):
    """Parse raw account records into zero-filled features and labels, indexed by name."""
    accounts = accounts.set_index("name").sort_index()
    x = accounts[list(features)].map(lambda text: float(integer(text) or 0))
    return x, accounts["poi"]


def load_account_examples(data_dir, features, drop_blank=False):
    x, y = parse_account_features(
        load(data_dir, "accounts").query("name != 'TOTAL'"), features
    )
    mask = y | x.any(axis=1) | (not drop_blank)
    return x[mask], y[mask]


def f_scores(x: pd.DataFrame, y: pd.Series) -> pd.Series:
    values = x.to_numpy()
    labels = y[x.index].to_numpy(bool)
    fitted = np.where(
        labels[:, None], values[labels].mean(axis=0), values[~labels].mean(axis=0)
    )
    ss_between = pd.Series(((fitted - values.mean(axis=0)) ** 2).sum(axis=0), x.columns)
    return ss_between / ((values - fitted) ** 2).sum(axis=0) * (len(x) - 2)


def select_k_best_features(x, y, k):
    scores = f_scores(x, y).fillna(-1).to_dict()
    return sorted(scores, key=lambda name: (-float(f"{scores[name]:.7e}"), name))[:k]


def minmax(x, x_train):
    return (
        (x - x_train.min()) / (x_train.max() - x_train.min()).replace(0, np.nan)
    ).fillna(0)


def standardize(x, x_train):
    std = np.std(x_train, axis=0)
    return (x - np.mean(x_train, axis=0)) / np.where(std > 0, std, np.inf)


def pca_scores(x, x_train, n_components, whiten=False):
    """Project ``x`` onto the leading principal components of ``x_train``, computed by SVD."""
    _, singular_values, axes = np.linalg.svd(
        x_train - x_train.mean(), full_matrices=False
    )
    if n_components < 1:
        n_components = (
            1
            + (
                np.cumsum(singular_values**2)
                < n_components * (singular_values**2).sum()
            ).sum()
        )
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:n_components]]
    )
    scores = (x - x_train.mean()) @ axes.T
    return (
        scores / (singular_values[:n_components] / math.sqrt(len(x_train)))
        if whiten
        else scores
    )


def log_evidence(spectrum, n, k):
    """Compute Minka's approximation to the log evidence for ``k`` components, term by term."""
    d = len(spectrum)
    noise_variance = np.mean(spectrum[k:])
    fitted = [*spectrum[:k], *[noise_variance] * (d - k)]
    total = -k * math.log(2) - n / 2 * sum(map(math.log, fitted)) - k / 2 * math.log(n)
    total += (d * k - k * (k + 1) / 2 + k) / 2 * math.log(2 * math.pi)
    for i in range(k):
        total += math.log(math.gamma((d - i) / 2) * math.pi ** (-(d - i) / 2))
        for j in range(i + 1, d):
            total -= (
                math.log(
                    (1 / fitted[j] - 1 / fitted[i]) * (spectrum[i] - spectrum[j]) * n
                )
                / 2
            )
    return total


def add_intercept(x):
    return np.column_stack([x, np.ones(len(x))])


def logistic(x, y, costs):
    """Fit logistic regression by IRLS. Return the weights, with the penalised intercept last."""
    x = add_intercept(x)
    y = np.asarray(y, float)
    costs = np.asarray(costs)
    weights = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = np.eye(len(weights)) + (x.T * (costs * p * (1 - p))) @ x
        weights -= np.linalg.solve(hessian, weights + x.T @ (costs * (p - y)))
    return weights


def kernel_svm_scores(x, x_train, y, costs):
    """Score ``x`` with an exact RBF-kernel SVM with a penalised intercept, solved in the dual."""
    x, x_train, signs = np.asarray(x), np.asarray(x_train), np.where(y, 1.0, -1.0)

    def kernel(points):
        return np.exp(-((points[:, None] - x_train) ** 2).mean(axis=2)) + 1

    hessian = kernel(x_train) * np.outer(signs, signs)
    duals = 0 * signs
    residuals = signs**2
    while (steps := np.clip(duals + residuals / 2, 0, costs) - duals).any():
        row = np.abs(steps).argmax()
        if abs(steps[row]) < 1e-3:
            break
        duals[row] += steps[row]
        residuals -= steps[row] * hessian[row]
    return kernel(x) @ (duals * signs)


def gini_importances(x, y, n_trees, max_features, min_leaf, min_split):
    """Average normalised Gini importances over fully grown trees, trying every split threshold."""
    x, y, rng = np.asarray(x), np.asarray(y), np.random.default_rng(0)

    def impurity(positives, size):
        return 2 * positives * (size - positives) / size

    def grow_tree(rows, gains):
        size = len(rows)
        positives = y[rows].sum()
        best_split = (0, None, None, None)
        split_points = np.arange(min_leaf, size - min_leaf + 1)
        for feature in (
            rng.choice(x.shape[1], max_features, replace=False)
            if size >= min_split
            else []
        ):
            order = rows[x[rows, feature].argsort()]
            left_positives = y[order].cumsum()[split_points - 1]
            gain = impurity(positives, size) - impurity(left_positives, split_points)
            gain -= impurity(positives - left_positives, size - split_points)
            gain *= (
                x[order[split_points - 1], feature] < x[order[split_points], feature]
            )
            if gain.max() > best_split[0] + 1e-12:
                best_split = (
                    gain.max(),
                    feature,
                    *np.split(order, [split_points[gain.argmax()]]),
                )
        if best_split[0]:
            gains[best_split[1]] += best_split[0]
            grow_tree(best_split[2], gains)
            grow_tree(best_split[3], gains)
        return gains

    tree_gains = [
        grow_tree(np.arange(len(y)), np.zeros(x.shape[1])) for _ in range(n_trees)
    ]
    return np.mean([gains / gains.sum() for gains in tree_gains if gains.any()], axis=0)


def balanced_class_weights(y):
    return np.where(y, 2 * (1 - y.mean()), 2 * y.mean())


def confusion_counts(y_true, y_pred):
    y_true = np.asarray(y_true)
    y_pred = np.asarray(y_pred)
    masks = y_pred & y_true, y_pred & ~y_true, ~y_pred & y_true, ~y_pred & ~y_true
    return np.array([mask.sum() for mask in masks])


def mean_metrics(counts):
    """Return mean accuracy, precision, recall and F1 over rows of confusion counts."""
    tp, fp, fn, tn = np.transpose(counts)
    ratios = (
        (tp + tn, tp + fp + fn + tn),
        (tp, tp + fp),
        (tp, tp + fn),
        (2 * tp, 2 * tp + fp + fn),
    )
    return [
        (numerator / np.maximum(denominator, 1)).mean()
        for numerator, denominator in ratios
    ]


def roc_auc(y_score: pd.Series, y_true: pd.Series) -> float:
    positives = y_true.sum()
    negatives = (~y_true).sum()
    return (y_score.rank()[y_true].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
