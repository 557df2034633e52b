"""Test the account models against NumPy reference fits and for accuracy on held-out accounts."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from tallymill.operators import splits
from tallymill.plans.accounts.fields import FEATURES, KEY
from tallymill.plans.accounts.presets import FINAL_FEATURES
from tests import brute_force as plain
from tests.support import load, parametrize_reports


@pytest.fixture
def masks(table):
    """Return a function that splits labelled names and builds a test-set mask for each split."""

    def make_test_masks(
        y, n_splits, test_fraction, stratified=True, seed=splits.DEFAULT_SEED
    ):
        df = table("name string, poi boolean", y.items())
        if stratified:
            split_specs = splits.make_stratified_splits(
                df, "name", "poi", n_splits, test_fraction, seed
            )
        else:
            split_specs = splits.make_random_splits(n_splits, test_fraction, seed)
        assignments = (
            splits.assign_splits(df, split_specs, "name", "poi").toArrow().to_pandas()
        )
        test_masks = assignments.pivot(
            index="split_no", columns="name", values="is_test"
        )
        return test_masks[y.index].to_numpy()

    return make_test_masks


def compute_final_scores(x, x_train, y_train):
    x, x_train = np.asarray(x), np.asarray(x_train)
    weights = plain.logistic(plain.standardize(x_train, x_train), y_train, 1e-8)
    return plain.add_intercept(plain.standardize(x, x_train)) @ weights


def load_cleaned_accounts(data_dir):
    fixes = load(data_dir, "account_fixes").sort_values(["issued_at", "fix_id"])
    versions = pd.concat(
        [load(data_dir, "accounts"), fixes.query("fix_kind == 'replace'")]
    )
    excluded_names = ["TOTAL", *fixes.query("fix_kind == 'remove'")["name"]]
    latest = versions[~versions["name"].isin(excluded_names)].drop_duplicates(
        "name", keep="last"
    )
    x, y = plain.parse_account_features(latest, FEATURES)
    x["fraction_from_poi"] = x["from_poi_to_this_person"] / x["to_messages"].replace(
        0, math.inf
    )
    x["fraction_to_poi"] = x["from_this_person_to_poi"] / x["from_messages"].replace(
        0, math.inf
    )
    return x, y


def reduce_dimensions(x, y, train_mask, k=17, n_components=0.5, whiten=False):
    scaled = plain.minmax(x, x[train_mask])[
        plain.select_k_best_features(x[train_mask], y[train_mask], k)
    ]
    return plain.pca_scores(scaled, scaled[train_mask], n_components, whiten)


@parametrize_reports("stream_account_scoring")
def test_each_streamed_replacement_is_scored_once(result, data_dir):
    fixes = (
        load(data_dir, "account_fixes")
        .query("fix_kind == 'replace'")
        .drop_duplicates("fix_id")
    )
    x, _ = plain.parse_account_features(
        fixes.assign(name=fixes["fix_id"]), FINAL_FEATURES
    )
    scores = compute_final_scores(
        x, *plain.load_account_examples(data_dir, FINAL_FEATURES, True)
    )
    np.testing.assert_allclose(result.frame("fix_id")["score"], scores, rtol=1e-8)
