"""Sublinear TF-IDF in long format: one row per document and term, never a dense matrix."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import with_row_number
from tallymill.operators.selection import comparable, sparse_anova_scores
from tallymill.session import materialize, get_shuffle_partitions

# A term is a run of two or more letters, digits or underscores, in any script.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
SCORE_DIGITS = 8
# Broadcast threshold for term lookup tables, equivalent to about half a million terms.
BROADCAST_VOCABULARY_BYTES = 32 << 20


def tokenize(text: str) -> Column:
    """Split a text column into lowercase terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def count_terms(documents: DataFrame, text: str) -> DataFrame:
    """Replace the text column with a ``terms`` array of distinct ``(term, term_count)`` structs.

    The result is materialized, so this is the only pass over the text. It needs no shuffle, and
    other columns are preserved.
    """
    sorted_terms = F.col("_ordered")
    run_starts = F.col("_starts")
    run_start_markers = F.transform(
        sorted_terms,
        lambda term, i: F.when(~term.eqNullSafe(F.get(sorted_terms, i - 1)), i),
    )

    def build_term_count(start: Column, run_index: Column) -> Column:
        end = F.coalesce(F.get(run_starts, run_index + 1), F.size(sorted_terms))
        return F.struct(
            sorted_terms[start].alias("term"),
            (end - start).cast("long").alias("term_count"),
        )

    return materialize(
        documents.withColumn("_ordered", F.sort_array(tokenize(text)))
        .withColumn("_starts", F.array_compact(run_start_markers))
        .withColumn("terms", F.transform(run_starts, build_term_count))
        .drop(text, "_ordered", "_starts")
    )


def learn_vocabulary(
    term_counts: DataFrame, stop_words: DataFrame, max_doc_share: float = 0.5
) -> DataFrame:
    """Return ``term, df, idf`` for terms found in at most ``max_doc_share`` of the documents.

    ``stop_words`` is a single-column DataFrame of additional terms to exclude.
    """
    num_docs = term_counts.count()
    return (
        term_counts.select(F.explode("terms.term").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("df"))
        .where(F.col("df") <= num_docs * max_doc_share)
        .join(stop_words.toDF("term"), "term", "left_anti")
        .withColumn("idf", 1 + F.log((1 + num_docs) / (1 + F.col("df"))))
    )


def join_terms(doc_terms: DataFrame, term_lookup: DataFrame, key: str) -> DataFrame:
    """Inner-join ``key, term`` rows to ``term_lookup``, dropping unmatched terms.

    Document-term rows far outnumber terms, so they are shuffled only for a very large vocabulary.
    """
    return lookup_join(
        doc_terms,
        term_lookup,
        "term",
        [key],
        broadcast_bytes=BROADCAST_VOCABULARY_BYTES,
    )


def compute_tfidf(
    term_counts: DataFrame, key: str, vocabulary: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute TF-IDF weights for in-vocabulary terms, L2-normalized per document.

    Returns ``key, keep..., term, term_count, df, weight``. Each document is shuffled once, as a
    single row of counts. Normalization needs no further shuffle as long as the vocabulary is
    small enough to broadcast.
    """
    partitioned = term_counts.repartition(
        get_shuffle_partitions(term_counts.sparkSession), key
    )
    doc_terms = partitioned.select(key, *keep, F.inline("terms"))
    tfidf = (1 + F.log("term_count")) * F.col("idf")
    l2_norm = F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(key)))
    matched_terms = join_terms(doc_terms, vocabulary.select("term", "df", "idf"), key)
    return matched_terms.select(
        *doc_terms.columns, "df", (tfidf / l2_norm).alias("weight")
    )


def select_terms(
    weights: DataFrame,
    label_col: str,
    class_sizes: Mapping[object, int],
    percent: int = 10,
) -> DataFrame:
    """Return ``term, df, f_score, place`` for the top ``percent`` of terms by ANOVA F-score.

    ``class_sizes`` is the document count per class, including documents with no terms.
    """
    scores = sparse_anova_scores(weights, "term", "weight", label_col, class_sizes)
    sortable_scores = scores.withColumn("merit", comparable("f_score", SCORE_DIGITS))
    numbered = with_row_number(
        sortable_scores, [F.desc_nulls_last("merit"), "term"], "place"
    )
    ranked = numbered.select("term", F.col("cells").alias("df"), "f_score", "place")
    return ranked.where(
        F.col("place") * 100 <= ranked.agg(F.count("*")).scalar() * percent
    )
