"""TF-IDF feature extraction, term selection and author classification for emails."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.models.sparse_logistic import fit_coefficients, predict_probabilities
from tallymill.operators.joins import lookup_join
from tallymill.operators.metrics import classification_report
from tallymill.operators.splits import DEFAULT_SEED, assign_holdout_split
from tallymill.operators.text import (
    count_terms,
    learn_vocabulary,
    select_terms,
    compute_tfidf,
)
from tallymill.session import materialize, new_scratch_path, small_table, spread
from tallymill.sources import releases
from tallymill.sources.tables import read_table, table_path, write_table, write_tables

KEY = "doc_id"
AUTHORS = (0, 1)
TEST_SHARE = 0.1


@dataclass(frozen=True)
class TfidfCorpus:
    """Labelled emails and their TF-IDF weights. The vocabulary is fit on the training set only."""

    mails: DataFrame
    training_sizes: dict[int, int]
    vocabulary: DataFrame
    weights: DataFrame


def labelled_mails(texts: DataFrame, authors: DataFrame) -> DataFrame:
    """Return ``doc_id, body, author`` for emails written by one of the two ``AUTHORS``."""
    return texts.join(authors.where(F.col("author").isin(*AUTHORS)), KEY)


def build_tfidf_corpus(mails: DataFrame, stop_words: DataFrame) -> TfidfCorpus:
    """Fit TF-IDF on the training emails (``is_test`` is false) and apply it to all emails."""
    term_counts = count_terms(mails, "body")
    labels = term_counts.drop("terms")
    class_counts = dict(
        _filter_training_rows(labels).groupBy("author").count().collect()
    )
    vocabulary = materialize(
        learn_vocabulary(_filter_training_rows(term_counts), stop_words)
    )
    weights = materialize(
        compute_tfidf(term_counts, KEY, vocabulary, ["author", "is_test"])
    )
    return TfidfCorpus(labels, class_counts, vocabulary, weights)


def run_label_attachment(
    spark: SparkSession, mail_folder: str, output_folder: str
) -> DataFrame:
    """Publish the labelled texts and return each document's join status, matched or not."""
    texts = read_table(spark, mail_folder, "mail_texts")
    authors = read_table(spark, mail_folder, "mail_authors")
    with releases.publishing(spark, output_folder) as release:
        write_table(labelled_mails(texts, authors), release, "labelled_mails")
    lengths = texts.select(
        KEY, F.length("body").alias("characters"), F.lit(True).alias("has_text")
    )
    author = F.when(F.col("author").isin(*AUTHORS), F.col("author"))
    status = F.when(F.isnull("has_text"), "no_text").when(author.isNull(), "unlabelled")
    return lengths.join(authors, KEY, "full").select(
        KEY,
        author.alias("author"),
        status.otherwise("labelled").alias("status"),
        "characters",
    )


def run_text_preprocessing(
    spark: SparkSession, mail_folder: str, output_folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Publish training and test features for the top 10% of the training vocabulary.

    An email with no selected terms keeps its label in a row with an empty term and weight 0.
    """
    corpus = _load_split_corpus(spark, mail_folder, seed)
    class_counts = corpus.training_sizes
    selected_terms = select_terms(
        _filter_training_rows(corpus.weights), "author", class_counts
    )
    weights = corpus.weights.select(KEY, "term", "weight")
    selected_weights = lookup_join(
        weights, selected_terms.select("term"), "term", [KEY], "left_semi"
    )
    features = (
        corpus.mails.join(selected_weights, KEY, "left")
        .fillna({"term": "", "weight": 0.0})
        .select(KEY, "term", "author", "is_test", "weight")
    )
    outputs = {
        "training_features": _filter_training_rows(features),
        "test_features": features.where("is_test"),
        "vocabulary": selected_terms,
        "training_mails": small_table(
            spark, class_counts.items(), "author int, mails long"
        ),
    }
    with releases.publishing(spark, output_folder) as release:
        written_tables = write_tables(spark, outputs, release)
    return written_tables["training_features"].unionByName(
        written_tables["test_features"]
    )


def run_author_training(
    spark: SparkSession,
    mail_folder: str,
    model_folder: str,
    seed: int = DEFAULT_SEED,
    test_share: float = TEST_SHARE,
) -> DataFrame:
    """Train the author classifier and return its predictions.

    The vocabulary, model, predictions and test metrics are published in a single release.
    """
    corpus = _load_split_corpus(spark, mail_folder, seed, test_share)
    training_dfs = (
        _with_label(_filter_training_rows(df)) for df in (corpus.mails, corpus.weights)
    )
    with releases.publishing(spark, model_folder) as release:
        model_tables = {
            "vocabulary": corpus.vocabulary,
            "coefficients": fit_coefficients(*training_dfs, KEY, "by_second"),
        }
        model = write_tables(spark, model_tables, release)
        scores = _predict(corpus.mails, corpus.weights, model["coefficients"])
        predictions = write_table(scores.drop("known_terms"), release, "predictions")
        test_predictions = predictions.where("is_test").withColumn(
            "flagged", F.col("predicted") == 1
        )
        report = classification_report(
            _with_label(test_predictions), "by_second", "flagged"
        )
        write_table(report, release, "test_metrics")
    return predictions


def run_author_scoring(
    spark: SparkSession, texts_path: str, model_folder: str, output_folder: str
) -> DataFrame:
    """Score a Parquet table of texts with the latest published model and publish the results."""
    model_path = releases.get_latest_release_path(spark, model_folder)
    term_counts = count_terms(
        spark.read.parquet(texts_path).select(KEY, "body"), "body"
    )
    weights = compute_tfidf(
        term_counts, KEY, read_table(spark, model_path, "vocabulary")
    )
    scores = _predict(
        term_counts.select(KEY), weights, read_table(spark, model_path, "coefficients")
    )
    with releases.publishing(spark, output_folder) as release:
        return write_table(scores, release, "scores")


def mail_attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author of each document in either table, flagging missing texts and labels."""
    return run_label_attachment(
        spark, data_dir, new_scratch_path(spark, "labelled-mails")
    )


def mail_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sublinear TF-IDF weight of each term in each email."""
    texts, stop_words = (
        read_table(spark, data_dir, name) for name in ("mail_texts", "stop_words")
    )
    term_counts = count_terms(spread(texts.select(KEY, "body"), KEY), "body")
    return compute_tfidf(term_counts, KEY, learn_vocabulary(term_counts, stop_words))


def mail_term_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 10% of vocabulary terms that best discriminate between the two authors."""
    term_counts = count_terms(_read_labelled_mails(spark, data_dir), "body")
    class_counts = dict(term_counts.groupBy("author").count().collect())
    vocabulary = learn_vocabulary(
        term_counts, read_table(spark, data_dir, "stop_words")
    )
    return select_terms(
        compute_tfidf(term_counts, KEY, vocabulary, ["author"]), "author", class_counts
    )


def mail_text_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weights of the selected terms for each training and test email."""
    return run_text_preprocessing(
        spark, data_dir, new_scratch_path(spark, "mail-features")
    )


def mail_author_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 90% of the labelled emails and predict the author of every labelled email."""
    return run_author_training(spark, data_dir, new_scratch_path(spark, "mail-model"))


def mail_unlabelled_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on all labelled emails, then score the unlabelled ones."""
    scratch_folder = new_scratch_path(spark, "mail-attribution")
    run_author_training(spark, data_dir, f"{scratch_folder}/model", test_share=0)
    texts, authors = (
        read_table(spark, data_dir, name) for name in ("mail_texts", "mail_authors")
    )
    unlabelled_df = texts.join(
        authors.where(F.col("author").isin(*AUTHORS)), KEY, "left_anti"
    )
    write_table(unlabelled_df, scratch_folder, "unknown")
    return run_author_scoring(
        spark,
        table_path(scratch_folder, "unknown"),
        f"{scratch_folder}/model",
        f"{scratch_folder}/scores",
    )


def _read_labelled_mails(spark: SparkSession, mail_folder: str) -> DataFrame:
    texts = spread(read_table(spark, mail_folder, "mail_texts"), KEY)
    return labelled_mails(texts, read_table(spark, mail_folder, "mail_authors"))


def _load_split_corpus(
    spark: SparkSession, mail_folder: str, seed: int, test_share: float = TEST_SHARE
) -> TfidfCorpus:
    mails = assign_holdout_split(
        _read_labelled_mails(spark, mail_folder), KEY, None, test_share, seed, math.ceil
    )
    return build_tfidf_corpus(mails, read_table(spark, mail_folder, "stop_words"))


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.where(~F.col("is_test"))


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("by_second", F.col("author") == AUTHORS[1])


def _predict(
    mails: DataFrame, weights: DataFrame, coefficients: DataFrame
) -> DataFrame:
    scores = predict_probabilities(mails, weights, coefficients, KEY)
    return scores.withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
