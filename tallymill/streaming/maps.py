"""Streaming ingestion of map files and map elements."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.operators.maps.contributors import element_count_aggregates
from tallymill.operators.maps.shaping import (
    TABLE_COLUMNS,
    filter_nodes_and_ways,
    build_typed_tables,
    filter_nodes_and_ways_by_integer_attributes,
)
from tallymill.plans.maps.loading import (
    TABLE_KINDS,
    restore_file_id,
    count_rows_per_file,
    export_documents,
)
from tallymill.session import cached, new_scratch_path, small_batches, small_table
from tallymill.sources import releases, xml_files
from tallymill.sources.merged import MergeOnReadTable
from tallymill.sources.tables import read_table, table_path, write_table, write_tables
from tallymill.streaming import running

EDIT_NUMERIC_COLUMNS = ("id", "version", "uid")
_EDIT_SCHEMA = "kind string, id string, version string, uid string"


def start_xml_ingest(
    spark: SparkSession,
    inbox: str,
    output_folder: str,
    files_per_batch: int = running.FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Append cleaned rows from incoming XML files to the five tables, tagged by source file.

    Each micro-batch is published as one release covering all tables, which keeps them consistent.
    Malformed files are quarantined and do not fail the stream.
    """
    num_partitions = spark.sparkContext.defaultParallelism

    def ingest_batch(documents: DataFrame, batch_id: int) -> None:
        session = documents.sparkSession
        file_listing = running.list_batch_files(session, output_folder, batch_id)
        batch_documents = xml_files.repartition_documents(
            documents, file_listing, num_partitions
        )
        parsed = xml_files.parse_map_documents(batch_documents, TABLE_KINDS)
        with cached(parsed), releases.publishing(
            session, output_folder, batch_id
        ) as release:
            tables = _build_ingested_tables(parsed)
            with small_batches(session):
                write_table(tables.pop("files"), release, "files")
            write_tables(session, tables, release)

    documents = xml_files.read_document_stream(
        running.create_isolated_session(spark), inbox, files_per_batch
    )
    return running.start(documents, ingest_batch, output_folder, interval)


def read_ingested(
    spark: SparkSession, output_folder: str, table_name: str
) -> DataFrame:
    """Read one of the five tables, ``files`` or ``ill_formed_files`` from all committed batches."""
    release_paths = releases.list_releases(spark, output_folder)
    paths = [table_path(release, table_name) for release in release_paths.values()]
    if paths:
        return spark.read.parquet(*paths)
    empty_df = small_table(spark, [], xml_files.DOCUMENT_SCHEMA)
    return _build_ingested_tables(xml_files.parse_map_documents(empty_df))[
        table_name
    ].limit(0)


def start_contributor_counts(
    spark: SparkSession,
    inbox: str,
    output_folder: str,
    files_per_batch: int = running.FILES_PER_BATCH,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain node and way edit counts per contributor from incoming Parquet files of elements.

    Edits are deduplicated no matter how late a duplicate arrives, so every edit remains in the
    state store. State is partitioned by all edit columns, not by contributor, and kept on disk.
    """

    def update_counts(new_edits: DataFrame, batch_id: int) -> None:
        counts = new_edits.groupBy("uid").agg(*element_count_aggregates())
        contributor_counts(new_edits.sparkSession, output_folder).apply(
            counts, batch_id
        )

    reader = running.create_isolated_session(spark).readStream.option(
        "maxFilesPerTrigger", files_per_batch
    )
    edits = filter_nodes_and_ways_by_integer_attributes(
        filter_nodes_and_ways(reader.schema(_EDIT_SCHEMA).parquet(inbox)),
        *EDIT_NUMERIC_COLUMNS
    )
    return running.start(
        running.deduplicate_stream(edits),
        update_counts,
        output_folder,
        interval,
        "update",
    )


def contributor_counts(spark: SparkSession, output_folder: str) -> MergeOnReadTable:
    """Return the ``uid, nodes, ways, num`` table maintained by ``start_contributor_counts``."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("uid").agg(
            *[F.sum(name).alias(name) for name in counts.columns[1:]]
        )

    return MergeOnReadTable(spark, output_folder, "uid", sum_counts)


def stream_map_xml_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all XML documents and return per-document row counts for each of the five tables."""
    output_folder = new_scratch_path(spark, "map-ingest")
    start_stream = partial(start_xml_ingest, spark, output_folder=output_folder)
    running.backfill(
        read_table(spark, data_dir, "map_files"), export_documents, start_stream
    )
    tables = {name: read_ingested(spark, output_folder, name) for name in TABLE_COLUMNS}
    return restore_file_id(
        count_rows_per_file(read_ingested(spark, output_folder, "files"), tables)
    )


def stream_map_contributor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all map elements and return distinct node and way edit counts per contributor."""
    output_folder = new_scratch_path(spark, "contributor-counts")
    start_stream = partial(start_contributor_counts, spark, output_folder=output_folder)
    elements = read_table(spark, data_dir, "map_elements").select(
        "kind", *EDIT_NUMERIC_COLUMNS
    )
    running.backfill(elements, running.append_parquet, start_stream)
    return contributor_counts(spark, output_folder).read()


def _build_ingested_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    return build_typed_tables(xml_files.select_elements(parsed), ["source_file"]) | {
        "files": xml_files.select_files(parsed),
        "ill_formed_files": xml_files.select_malformed_files(parsed),
    }
