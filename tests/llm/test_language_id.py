"""Test language scores against a reference implementation, and accuracy on held-out documents."""

import math
import zlib
from collections import Counter
from statistics import fmean

import pytest
import regex

from tallymill.llm import reports
from tallymill.llm.language_id import (
    MIN_FREQUENCY,
    fit_language_model,
    identify_languages,
)
from tallymill.operators import joins
from tallymill.sources.tables import write_table

TRAINING_TEXTS = {
    "de": "der Hund und die Katze, der Bär",
    "en": "the dog and the cat die; the bear",
}


def features(word: str, width: int) -> list[str]:
    padded = f" {word} " if width > 1 else word
    return (
        [padded[n : n + width] for n in range(len(padded) - width + 1)]
        if width
        else [word]
    )


def predict_language_reference(text: str) -> tuple[str, float]:
    def tokenize(text: str) -> list[str]:
        return regex.findall(r"\p{L}+", text.lower())

    def score_word(word: str, language: str) -> float | None:
        for width in (0, 5, 4, 3, 2, 1):
            counts = {
                lang: Counter(
                    gram
                    for token in tokenize(sample)
                    for gram in features(token, width)
                )
                for lang, sample in TRAINING_TEXTS.items()
            }
            known = [
                gram
                for gram in features(word, width)
                if any(gram in c for c in counts.values())
            ]
            if known:
                frequencies = [
                    counts[language][gram] / counts[language].total() for gram in known
                ]
                return fmean(
                    math.log10(max(freq, MIN_FREQUENCY / 10)) for freq in frequencies
                )
        return None

    scores = {
        lang: [score_word(word, lang) for word in tokenize(text)]
        for lang in TRAINING_TEXTS
    }
    likelihoods = {
        lang: 10 ** fmean(score or 0 for score in scores[lang]) for lang in scores
    }
    best = max(likelihoods, key=likelihoods.get)
    coverage = fmean(score is not None for score in scores[best])
    return best, coverage * likelihoods[best] / sum(likelihoods.values())


def test_scores_match_reference_for_known_words_backoff_and_ties(table):
    model = fit_language_model(
        table(
            "lang string, text string",
            [*TRAINING_TEXTS.items(), (None, "zzz"), ("fr", None)],
        )
    )
    texts = [
        "The dog!",
        "die",
        "Hunde Bären",
        "bearded cathedral",
        "zx",
        "ккк",
        "der ккк the the",
    ]
    rows = identify_languages(
        table("text string", [(text,) for text in texts]), model
    ).collect()
    for row in rows:
        language, score = predict_language_reference(row.text)
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, rel=1e-4))


@pytest.mark.parametrize("min_frequency", [0.05, 0.2, 1.0])
def test_rare_words_and_ngrams_are_scored_like_frequent_ones(table, min_frequency):
    training = table("lang string, text string", TRAINING_TEXTS.items())
    model = fit_language_model(training, min_frequency=min_frequency)
    texts = [
        "The dog!",
        "die",
        "die",
        "Bär Bären Bären",
        "bearded cathedral",
        "zx",
        "der ккк the",
    ]
    docs = table("text string", [(text,) for text in [*texts, "ккк", "12", None]])
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(texts) + 3
    for row in rows:
        language, score = (
            ("und", 0)
            if row.text in ("12", None)
            else predict_language_reference(row.text)
        )
        assert row == (row.text, language, pytest.approx(score, rel=1e-4))


def test_report_is_accurate_on_held_out_documents(spark, corpus_dir, documents):
    rows = reports.language_predictions(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        has_letter = regex.search(r"\p{L}", documents[row.doc_id]["text"] or "")
        assert row.lang_pred in ({"de", "en", "es", "fr"} if has_letter else {"und"})
        assert 0 <= row.score <= 1
    held_out = [
        (row.lang_pred, documents[row.doc_id]["lang"]) for row in rows if row.held_out
    ]
    assert fmean(predicted == label for predicted, label in held_out if label) > 0.97


def test_keeps_all_rows_as_undetermined_when_no_language_labels_exist(table):
    docs = table(
        "lang string, text string, score string", [(None, "the dog", "old")] * 2
    )
    assert (
        identify_languages(docs, fit_language_model(docs)).collect()
        == [(None, "the dog", 0.0, "und")] * 2
    )


@pytest.mark.parametrize("max_entries", [0, 30])
def test_features_over_broadcast_limit_are_joined_without_changing_scores(
    table, max_entries
):
    training = table("lang string, text string", TRAINING_TEXTS.items())
    model = fit_language_model(training, min_frequency=0.025, max_entries=max_entries)
    assert sum(len(lookup.gains) for lookup in model.tables.values()) <= max_entries
    texts = [("The dog die",), ("Hunde Bären",), ("bearded cathedral ккк",)]
    for row in identify_languages(table("text string", texts), model).collect():
        language, score = predict_language_reference(row.text)
        assert row == (row.text, language, pytest.approx(score, rel=1e-4))


def test_hot_unseen_words_and_ngrams_are_salted_without_changing_scores(
    table, monkeypatch, caplog
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)
    training = table("lang string, text string", TRAINING_TEXTS.items())
    model = fit_language_model(training, min_frequency=0.2)
    texts = [(f"bearded hunde{'x' * n}",) for n in range(30)]
    with caplog.at_level("INFO", joins.logger.name):
        rows = identify_languages(table("text string", texts), model).collect()
    salted_keys = {
        key for count, key in (record.args for record in caplog.records) if count
    }
    assert salted_keys == {"word", "feature"} and len(rows) == len(texts)
    for row in rows:
        language, score = predict_language_reference(row.text)
        assert row == (row.text, language, pytest.approx(score, rel=1e-4))


def test_document_with_null_id_is_used_for_training(spark, table, tmp_path):
    docs = table("doc_id long, text string, lang string", [(None, "the dog", "en")])
    write_table(docs, str(tmp_path), "documents")
    assert reports.language_predictions(spark, str(tmp_path)).collect() == [
        (None, False, "en", 1)
    ]
