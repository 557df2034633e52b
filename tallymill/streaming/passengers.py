"""Streaming aggregation of passenger lists for the survival charts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.counting import with_group_shares
from tallymill.plans.studies.passenger_lists import HEADERS
from tallymill.plans.studies.survival import compute_chart_counts
from tallymill.session import new_scratch_path
from tallymill.sources import releases
from tallymill.sources.delimited import build_reader_options, write_delimited
from tallymill.sources.tables import read_table, write_table
from tallymill.streaming import running

_RAW_SCHEMA = ", ".join(f"{header} string" for header in HEADERS.values())
# State holds one count per chart bar, regardless of the number of passengers.
_STATE_PARTITIONS = 2


def start_survival_shares(
    spark: SparkSession,
    inbox: str,
    output_folder: str,
    files_per_batch: int = running.FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish the ``shares`` table, by sex and by class, after each micro-batch of TSV files."""

    def publish_shares(counts: DataFrame, batch_id: int) -> None:
        shares = with_group_shares(counts, ["chart", "category"], "passengers")
        with releases.publishing(
            counts.sparkSession, output_folder, batch_id
        ) as release:
            write_table(shares.drop("order", "group_size"), release, "shares")

    session = running.create_isolated_session(spark, _STATE_PARTITIONS)
    reader = session.readStream.options(
        maxFilesPerTrigger=files_per_batch, **build_reader_options("\t")
    )
    counts = compute_chart_counts(reader.csv(inbox, _RAW_SCHEMA), ["sex", "pclass"])
    return running.start(counts, publish_shares, output_folder, interval, "complete")


def stream_survival_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all passengers and return the survival shares by sex and by class."""
    output_folder = new_scratch_path(spark, "survival-shares")
    append_tsv = partial(write_delimited, sep="\t", headers=HEADERS, append=True)
    start_stream = partial(start_survival_shares, spark, output_folder=output_folder)
    passengers = read_table(spark, data_dir, "passengers").select(*HEADERS)
    running.backfill(passengers, append_tsv, start_stream)
    return read_table(
        spark, releases.get_latest_release_path(spark, output_folder), "shares"
    )
