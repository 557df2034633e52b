"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Empty input produces empty output. Texts are
never truncated, and extra columns pass through, regardless of name, until packing drops them.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.jaccard_join import JaccardJoin
from tallymill.llm.language_id import fit_language_model, filter_by_language_score
from tallymill.llm.mixing import mix_documents
from tallymill.llm.packing import get_storage_order
from tallymill.llm.reports import pack_with_production_settings
from tallymill.llm.secret_scans import fit_secret_forest, scan_secrets
from tallymill.llm.starter_findings import generate_synthetic_findings
from tallymill.session import new_scratch_path
from tallymill.sources.tables import read_table, write_table

MIN_LANGUAGE_SCORE = 0.5
# Temporary struct column that preserves the input row in case an operator overwrites its columns.
_ROW_ID_COLUMN = f"_{uuid.uuid4().hex}"

logger = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose top language scores higher than all other languages combined.

    The model is trained on documents with a ``lang`` label. Texts that are null or contain no
    letters are dropped. If there are no labels to train on, a warning is logged and all other
    texts are kept. Duplicate rows are either all kept or all dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        logger.warning(
            "No document has a language, so only texts without a letter are dropped"
        )
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return filter_by_language_score(docs, model, MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per group of exact or near duplicates.

    Fully duplicated rows are also reduced to one. Null and empty texts never match another
    document, so they are kept.
    """
    return JaccardJoin(docs).deduplicated()


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and update ``n_chars``.

    Rows without secrets, including null and empty texts, are unchanged. No rows are dropped.
    """
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    scanned_df = scan_secrets(
        docs.withColumn(_ROW_ID_COLUMN, F.struct("*")), forest, path="source"
    )
    has_secret = F.exists("findings", lambda finding: finding["is_secret"])
    n_chars = F.when(has_secret, F.length("redacted")).otherwise(F.col("n_chars"))
    row = (
        F.col(_ROW_ID_COLUMN)
        .withField("text", F.col("redacted"))
        .withField("n_chars", n_chars)
    )
    return scanned_df.select(row.alias(_ROW_ID_COLUMN)).select(f"{_ROW_ID_COLUMN}.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources and downsample overrepresented ones, treating null as its own source.

    Rows are returned in interleaved order. A null or empty text counts as one character, and
    duplicate rows are scheduled individually.
    """
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks with their IDs and sequence positions.

    Training steps follow the storage order of ``docs``, which preserves source interleaving. Rows
    that were not read from a table are shuffled. A null or empty text produces only the end token,
    and duplicate rows are packed individually.
    """
    return pack_with_production_settings(docs, get_storage_order(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    output_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs
