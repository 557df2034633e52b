"""Tests for term selection and the author classifier against dense reference implementations."""

import math
import re
from collections import Counter
from functools import partial

import numpy as np
import pandas as pd
import pytest

from tallymill.models import sparse_logistic
from tallymill.operators import text
from tallymill.plans.mail.authorship import run_author_scoring, run_author_training
from tallymill.session import UNKNOWN_SIZE_BYTES, estimate_size_bytes, small_table
from tallymill.sources import releases
from tallymill.sources.tables import read_table
from tests import brute_force as plain
from tests.support import assert_same_rows, load, plan_of, parametrize_reports


def build_tfidf_matrix(data_dir, emails):
    """Return the TF-IDF matrix of the labelled emails, fitted on the training set only."""
    texts = load(data_dir, "mail_texts").merge(load(data_dir, "mail_authors"))
    bodies = (
        texts.query("author in (0, 1)")
        .set_index("doc_id")
        .sort_index()["body"]
        .fillna("")
    )
    assert emails.index.equals(bodies.index)
    assert emails["is_test"].sum() == math.ceil(len(emails) / 10)
    return compute_tfidf_weights(data_dir, bodies, ~emails["is_test"])


def compute_tfidf_weights(data_dir, bodies, is_train):
    counts = pd.DataFrame(
        [Counter(re.findall(r"\w\w+", body.lower())) for body in bodies]
    )
    counts = counts.set_index(bodies.index)
    doc_freq = counts[is_train].count()
    n = is_train.sum()
    doc_freq = doc_freq[
        doc_freq.between(1, n / 2)
        & ~doc_freq.index.isin(load(data_dir, "stop_words")["word"])
    ]
    tfidf = (1 + np.log(counts[doc_freq.index])) * (
        1 + np.log((1 + n) / (1 + doc_freq))
    )
    return tfidf.div(np.sqrt((tfidf**2).sum(axis=1)), axis=0).fillna(0)


@parametrize_reports("mail_text_preprocess")
def test_features_are_fitted_on_training_set_only(result, data_dir):
    emails = result.frame().groupby("doc_id")[["author", "is_test"]].first()
    weights = build_tfidf_matrix(data_dir, emails)
    top_terms = plain.select_k_best_features(
        weights[~emails["is_test"]], emails["author"], weights.shape[1] // 10
    )
    expected = []
    for doc_id, doc_weights in weights[top_terms].iterrows():
        entries = doc_weights[doc_weights > 0].to_dict() or {"": 0.0}
        expected += [
            (doc_id, term, *emails.loc[doc_id], weight)
            for term, weight in entries.items()
        ]
    assert_same_rows(result.rows, expected)


def test_author_model_converges_and_reloads(spark, data_dir, tmp_path):
    emails = run_author_training(spark, data_dir, str(tmp_path)).toPandas()
    emails = emails.set_index("doc_id").sort_index()
    # The optimum lies in the span of the document vectors, so a basis of that span is enough.
    u, singular_values, _ = np.linalg.svd(
        build_tfidf_matrix(data_dir, emails), full_matrices=False
    )
    x = u * singular_values
    is_train = ~emails["is_test"]
    logits = plain.add_intercept(x) @ plain.logistic(
        x[is_train], emails["author"][is_train], 1.0
    )
    np.testing.assert_allclose(
        emails["probability"], 1 / (1 + np.exp(-logits)), atol=0.004
    )

    paths = f"{data_dir}/mail_texts.parquet", str(tmp_path), f"{tmp_path}/scores"
    rescored = (
        run_author_scoring(spark, *paths)
        .toPandas()
        .set_index("doc_id")
        .loc[emails.index]
    )
    np.testing.assert_allclose(rescored["probability"], emails["probability"])
    metrics = read_table(
        spark, releases.get_latest_release_path(spark, str(tmp_path)), "test_metrics"
    ).first()
    assert (
        metrics.accuracy == (emails["predicted"] == emails["author"])[~is_train].mean()
    )


@parametrize_reports("mail_unlabelled_scoring")
def test_unlabelled_scoring_trains_on_all_labelled_emails(result, data_dir):
    emails = load(data_dir, "mail_texts").merge(load(data_dir, "mail_authors"), "left")
    emails = emails.set_index("doc_id").sort_index()
    actual = result.frame("doc_id")
    is_train = emails["author"].isin([0, 1])
    weights = compute_tfidf_weights(data_dir, emails["body"].fillna(""), is_train)
    u, singular_values, _ = np.linalg.svd(weights, full_matrices=False)
    x = u * singular_values
    logits = plain.add_intercept(x[~is_train]) @ plain.logistic(
        x[is_train], emails["author"][is_train], 1.0
    )
    assert actual["known_terms"].equals((weights[~is_train] > 0).sum(axis=1))
    np.testing.assert_allclose(
        actual["probability"], 1 / (1 + np.exp(-logits)), atol=0.004
    )
    assert (actual["predicted"] == (actual["probability"] > 0.5)).all()


def test_fit_converges_without_broadcasts_and_with_restarts(scattered, monkeypatch):
    monkeypatch.setattr(sparse_logistic, "PASSES_PER_START", 3)
    create_df = partial(small_table, scattered)
    x = np.array(
        [[1, 0, 0], [0.6, 0.8, 0], [0, 1, 0], [0, 0.6, 0.8], [0, 0, 0], [0, 0, 1]]
    )
    y = [True, True, False, False, False, False]
    entries = [
        (row, y[row], "abc"[term], x[row, term]) for row, term in zip(*np.nonzero(x))
    ]
    coefficients_df = sparse_logistic.fit_coefficients(
        create_df(enumerate(y), "id long, y boolean"),
        create_df(entries, "id long, y boolean, term string, weight double"),
        "id",
        "y",
    )
    expected = dict(zip(["a", "b", "c", ""], plain.logistic(x, y, 1.0)))
    assert dict(coefficients_df.collect()) == pytest.approx(expected, abs=0.01)


def test_tfidf_weights_match_worked_example(table):
    bodies = [
        "alpha Alpha beta common",
        "beta gamma common",
        "gamma common the",
        "delta",
    ]
    documents_df = text.count_terms(
        table("id int, body string", enumerate(bodies)), "body"
    )
    vocabulary_df = text.learn_vocabulary(
        documents_df, table("word string", [("the",)])
    )
    weights = text.compute_tfidf(documents_df, "id", vocabulary_df).collect()
    assert {row.term for row in weights} == {"alpha", "beta", "gamma", "delta"}
    first_doc_weights = {row.term: row.weight for row in weights if row.id == 0}
    assert first_doc_weights == pytest.approx(
        {"alpha": 0.906537, "beta": 0.422127}, abs=1e-6
    )


def test_fit_on_packed_documents_converges_without_materializing_iterations(
    table, monkeypatch
):
    rng = np.random.default_rng(2)
    materialized_dfs = []
    original_materialize = sparse_logistic.materialize
    x = rng.random((300, 12)) * (rng.random((300, 12)) < 0.25)
    y = (x[:, 0] - x[:, 1] + rng.normal(size=300) / 4 > 0).tolist()
    entries = [
        (row, y[row], f"t{term}", x[row, term]) for row, term in zip(*np.nonzero(x))
    ]

    def spy_materialize(df, **options):
        materialized_dfs.append(df)
        return original_materialize(df, **options)

    monkeypatch.setattr(sparse_logistic, "materialize", spy_materialize)
    coefficients_df = sparse_logistic.fit_coefficients(
        table("id long, y boolean", enumerate(y)),
        table("id long, y boolean, term string, weight double", entries),
        "id",
        "y",
        c=3.0,
    )
    expected = dict(
        zip([*(f"t{term}" for term in range(12)), ""], plain.logistic(x, y, 3.0))
    )
    assert dict(coefficients_df.collect()) == pytest.approx(expected, abs=0.01)
    assert len(materialized_dfs) == 3


def test_size_estimate_stays_bounded_with_distributed_gradients(table, monkeypatch):
    monkeypatch.setattr(sparse_logistic, "MAX_BROADCAST_TERMS", 1)
    documents_df = table("id long, y boolean", [(0, True), (1, False), (2, False)])
    weights_df = documents_df.selectExpr("*", "string(id) AS term", "1D AS weight")
    coefficients_df = sparse_logistic.fit_coefficients(
        documents_df, weights_df, "id", "y"
    )
    assert estimate_size_bytes(coefficients_df) <= UNKNOWN_SIZE_BYTES
    expected = dict(
        zip(["0", "1", "2", ""], plain.logistic(np.eye(3), [True, False, False], 1.0))
    )
    assert dict(coefficients_df.collect()) == pytest.approx(expected, abs=0.01)


def test_vocabulary_above_low_broadcast_threshold_avoids_shuffle_by_term(
    spark, monkeypatch
):
    session = spark.newSession()
    bodies = enumerate(["alpha beta", "beta gamma", "gamma delta", "delta"])
    documents_df = text.count_terms(
        small_table(session, bodies, "id int, body string"), "body"
    )
    vocabulary_df = text.learn_vocabulary(
        documents_df, small_table(session, [], "word string")
    )
    coefficients_df = vocabulary_df.selectExpr("term", "idf AS coefficient")

    def score_documents(broadcast_threshold: int):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        weights_df = text.compute_tfidf(documents_df, "id", vocabulary_df)
        ids_df = documents_df.select("id")
        scores_df = sparse_logistic.predict_probabilities(
            ids_df, weights_df, coefficients_df, "id"
        )
        return "hashpartitioning(term" in plan_of(scores_df), scores_df.collect()

    has_term_shuffle, broadcast_rows = score_documents(10)
    assert not has_term_shuffle and len(broadcast_rows) == 4
    no_broadcast_result = score_documents(-1)
    monkeypatch.setattr(text, "BROADCAST_VOCABULARY_BYTES", 20)
    for has_term_shuffle, rows in no_broadcast_result, score_documents(10):
        assert has_term_shuffle
        assert_same_rows(rows, broadcast_rows)
