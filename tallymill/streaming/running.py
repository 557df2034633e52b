"""Helpers for starting checkpointed streaming queries and backfilling them from a table."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.hashing import SALTED_HASH_RANGE, draw
from tallymill.session import new_scratch_path
from tallymill.sources import files

FILES_PER_BATCH = 1000
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def create_isolated_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Create a session for a single stream so that its config does not affect other queries.

    The session inherits the config of ``spark``. Unless overridden there, state is kept on disk
    in RocksDB, and a batch's files are listed with one task per core rather than one per file.
    """
    session = spark.newSession()
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
        **spark.conf.getAll,
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    for name, value in settings.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def start(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    output_folder: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a query, triggered every ``interval`` if given, else by ``availableNow``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{output_folder}/progress")


def list_batch_files(
    spark: SparkSession, output_folder: str, batch_id: int
) -> DataFrame:
    """Read the ``uri`` of each file in a batch from a stateless stream's checkpoint source log."""
    log_path = f"{output_folder}/progress/sources/0/{batch_id}"
    log_path = log_path if files.exists(spark, log_path) else f"{log_path}.compact"
    log_entries = spark.read.json(log_path, "path string, batchId long")
    return log_entries.where(F.col("batchId") == batch_id).select(
        F.col("path").alias("uri")
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row only in the first batch that contains it. Use update output mode.

    A streaming ``dropDuplicates`` would send all duplicates of a row to one task, whereas an
    aggregation combines them before the shuffle. A replayed batch keeps its timestamp and
    therefore emits the same rows.
    """
    return (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def append_parquet(rows: DataFrame, inbox: str) -> None:
    """Append rows to a stream's input directory as Parquet files."""
    rows.write.parquet(inbox, mode="append")


def backfill(
    df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    start_stream: Callable[..., StreamingQuery],
    num_runs: int = 2,
    batches_per_run: int = 2,
) -> None:
    """Replay every row of a table through a stream, in batches and in no particular order.

    ``write_batch`` writes each batch to a scratch input directory. Every ``batches_per_run``
    batches, the stream is started with ``start_stream(inbox=..., files_per_batch=...)`` and runs
    until it has caught up, so each run resumes from the previous run's checkpoint.
    """
    spark = df.sparkSession
    inbox = new_scratch_path(spark, "inbox")
    num_batches = num_runs * batches_per_run
    row_hash = draw(F.struct(*df.columns), F.lit(0))
    for batch_no in range(1, num_batches + 1):
        low, high = (
            SALTED_HASH_RANGE * bound // num_batches
            for bound in (batch_no - 1, batch_no)
        )
        write_batch(df.where(row_hash.between(low, high - 1)), inbox)
        if batch_no % batches_per_run == 0:
            files_per_batch = math.ceil(
                files.count(spark, f"{inbox}/[^_.]*") / batch_no
            )
            start_stream(
                inbox=inbox, files_per_batch=max(files_per_batch, 1)
            ).awaitTermination()
