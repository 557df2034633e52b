"""Streaming jobs for account corrections, which may be late, duplicated or out of order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.models.storage import load_model
from tallymill.operators.ranking import latest_per_key
from tallymill.plans.accounts import fields
from tallymill.plans.accounts.classifiers import final_model_bundle, score_records
from tallymill.plans.accounts.corrections import AccountStore
from tallymill.session import new_scratch_path
from tallymill.sources.merged import MergeOnReadTable
from tallymill.sources.tables import read_table
from tallymill.streaming import running


def start_fix_upsert(
    spark: SparkSession,
    inbox: str,
    store_folder: str,
    files_per_batch: int = running.FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge incoming Parquet files of fixes into an account store.

    The store resolves conflicting fixes itself, so the stream needs no state or watermark, and
    merging a batch is idempotent.
    """

    def merge_batch(fixes: DataFrame, batch_id: int) -> None:
        AccountStore(fixes.sparkSession, store_folder).merge(fixes)

    fixes = _read_fix_stream(spark, inbox, files_per_batch)
    return running.start(fixes, merge_batch, store_folder, interval)


def start_fix_scoring(
    spark: SparkSession,
    inbox: str,
    model_folder: str,
    output_folder: str,
    files_per_batch: int = running.FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each incoming replacement record with a saved model, which is loaded once."""

    def write_scores(scores: DataFrame, batch_id: int) -> None:
        fix_scores(scores.sparkSession, output_folder).apply(
            scores.distinct(), batch_id
        )

    replacements = _read_fix_stream(spark, inbox, files_per_batch).where(
        F.col("fix_kind") == "replace"
    )
    scored = score_records(replacements, load_model(spark, model_folder))
    scores = scored.select("fix_id", fields.KEY, "score", "flagged")
    return running.start(scores, write_scores, output_folder, interval)


def fix_scores(spark: SparkSession, output_folder: str) -> MergeOnReadTable:
    """Return the table maintained by ``start_fix_scoring``, with one row per ``fix_id``."""
    deduplicate = partial(latest_per_key, keys=["fix_id"], recency=["score"])
    return MergeOnReadTable(spark, output_folder, "fix_id", deduplicate)


def stream_account_fix_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all corrections into the store and return the accounts with numeric fields parsed."""
    store_folder = new_scratch_path(spark, "account-store")
    store = AccountStore(spark, store_folder)
    store.load(read_table(spark, data_dir, "accounts"))
    start_stream = partial(start_fix_upsert, spark, store_folder=store_folder)
    running.backfill(_read_fixes(spark, data_dir), running.append_parquet, start_stream)
    return fields.parse_accounts(store.read())


def stream_account_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all replacement records through the final model and return their scores."""
    output_folder = new_scratch_path(spark, "fix-scores")
    model_folder = final_model_bundle(spark, data_dir)
    start_stream = partial(
        start_fix_scoring, spark, model_folder=model_folder, output_folder=output_folder
    )
    running.backfill(_read_fixes(spark, data_dir), running.append_parquet, start_stream)
    return fix_scores(spark, output_folder).read()


def _read_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    fixes = read_table(spark, data_dir, "account_fixes")
    return fixes.withColumn("issued_at", F.col("issued_at").cast("timestamp_ntz"))


def _read_fix_stream(
    spark: SparkSession, inbox: str, files_per_batch: int
) -> DataFrame:
    reader = running.create_isolated_session(spark).readStream.schema(fields.FIX_SCHEMA)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(inbox)
