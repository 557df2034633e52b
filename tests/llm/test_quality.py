"""Test quality heuristics against a Python reference and the classifier on held-out labels."""

from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymill.llm import quality, reports
from tallymill.llm.words import Words
from tallymill.session import small_table
from tallymill.sources.tables import read_table
from tests.llm.samples import EDGE_CASE_TEXTS, WORD_PATTERN, prose


def compute_reference_counts(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        symbols,
        duplicate_lines,
        len(repeated),
        failed,
    )


def test_report_counts_match_reference_on_full_texts(spark, corpus_dir, documents):
    rows = reports.quality_verdicts(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for row in rows:
        assert row[1:7] == compute_reference_counts(documents[row.doc_id]["text"] or "")
        assert row.kept == (not row.base_failed and row.probability >= 0.5)


@pytest.mark.parametrize("shard_bytes", [10**8, 200_000])
def test_classifier_is_accurate_and_calibrated_on_held_out_labels(
    spark, corpus_dir, shard_bytes
):
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    is_test = F.col("doc_id") % 3 == 0
    model = quality.fit_quality_model(
        docs, labels.where(~is_test), shard_bytes=shard_bytes
    )
    scored = quality.score_quality(
        docs.join(labels.where(is_test).dropna(), "doc_id"), model
    )
    rows = scored.where("NOT base_failed").collect()
    assert fmean(row.kept for row in rows if row.quality == 1) > 0.98
    assert fmean(row.kept for row in rows if row.quality == 0) < 0.5
    assert fmean((row.probability - row.quality) ** 2 for row in rows) < 0.03


def test_weights_match_in_memory_newton_fit_regardless_of_task_count(scattered):
    rows = [
        (n, prose(n, 30) + " buy now" * (n % 4 == 0), int(n % 4 > 0))
        for n in range(120)
    ]
    docs = small_table(scattered, rows, "doc_id long, text string, quality int")
    training = docs.where("pmod(xxhash64(doc_id, 'fold'), 5) != 0").toArrow()
    texts = training["text"].combine_chunks()
    labels = training["quality"].to_numpy()
    sample_weights = len(labels) / 2 / np.bincount(labels)[labels]
    initial = np.zeros(quality._INTERCEPT + 1)
    expected = quality._fit_logistic(
        *quality._extract_sparse_features(texts), labels, initial, 0.01, sample_weights
    )
    unsharded, sharded = (
        quality.fit_quality_model(docs, docs, shard_bytes=n) for n in (10**8, 4000)
    )
    assert np.linalg.norm(unsharded.weights - sharded.weights) < 1e-4 * np.linalg.norm(
        expected
    )
    assert np.linalg.norm(unsharded.weights - expected) < 0.02 * np.linalg.norm(
        expected
    )


@pytest.mark.parametrize("label", [0, 1])
def test_falls_back_to_heuristics_with_single_class_labels(table, label):
    rows = [(n, prose(n, 20), label) for n in range(20)]
    docs = table("doc_id long, text string, quality int", rows)
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, docs))
    assert set(scored.select("kept", "probability").collect()) == {(True, 0.5)}


def test_scoring_uses_same_features_as_training():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])
    rows, feature_indices, values = quality._extract_sparse_features(texts)
    model = quality.QualityModel(
        np.random.default_rng(0).normal(size=feature_indices.max() + 1)
    )
    expected = np.bincount(rows, values * model.weights[feature_indices])
    assert model.margins(Words.split(texts)) == pytest.approx(expected)


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 4, 20_000)
    targets = rng.random(len(margins)) < 1 / (1 + np.exp(1 - 0.5 * margins))
    assert quality._fit_platt_scaling(margins, targets) == pytest.approx(
        [0.5, -1], abs=0.06
    )


def test_falls_back_to_heuristics_without_valid_labels(table):
    rows = [(1, prose(1, 10), "old")] * 2 + [(None, prose(2, 9), None), (2, None, None)]
    docs = table("doc_id long, text string, kept string", rows)
    labels = table(
        "doc_id long, quality int, text string", [(1, None, ""), (2, 0, ""), (2, 1, "")]
    )
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, labels))
    assert (
        scored.select("kept", "probability").collect()
        == [(True, 0.5)] * 2 + [(False, 0.5)] * 2
    )
