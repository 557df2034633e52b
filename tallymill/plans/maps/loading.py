"""Jobs that load map XML into tables."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.tags import TagRules
from tallymill.operators.maps.overview import build_overview
from tallymill.operators.maps.shaping import (
    NUMBER_PARSERS,
    TABLE_COLUMNS,
    build_relational_tables,
    build_typed_tables,
    parse_numeric_columns,
)
from tallymill.operators.maps.validation import (
    list_violations,
    require_valid,
    with_violations,
)
from tallymill.session import run_concurrently, new_scratch_path, small_batches
from tallymill.sources import files, releases, xml_files
from tallymill.sources.delimited import read_delimited, write_delimited_tables
from tallymill.sources.map_dumps import read_map_dump, write_map_dump
from tallymill.sources.tables import (
    read_table,
    recreate_catalog_table,
    write_table,
    write_tables,
)
from tallymill.sources.xml_dumps import count_paths, write_merged_dump

TABLE_KINDS = ("node", "way")
DEFAULT_DATABASE = "street_map"


def run_xml_to_csv(
    spark: SparkSession,
    xml_folder: str,
    output_folder: str,
    validate: bool = False,
    drop_duplicate_names: bool = False,
) -> dict[str, DataFrame]:
    """Clean and flatten the nodes and ways in XML files, and publish the five tables as CSV.

    Malformed files are quarantined with the reason. With ``validate``, any schema violation
    fails the job before anything is published. Returns the written tables.
    """
    rules = TagRules(drop_duplicate_names=drop_duplicate_names)
    parsed_df = _parse_to_staging_table(spark, xml_folder, TABLE_KINDS)
    elements = xml_files.select_elements(parsed_df)
    if validate:
        require_valid(with_violations(elements))
    with releases.publishing(spark, output_folder) as release:
        write_table(
            xml_files.select_malformed_files(parsed_df), release, "ill_formed_files"
        )
        write_delimited_tables(
            spark, build_relational_tables(elements, rules=rules), release
        )
    return read_csv_tables(spark, release)


def run_validated_load(
    spark: SparkSession, xml_folder: str, output_folder: str, strict: bool = False
) -> DataFrame:
    """Load valid nodes and ways into five typed tables, and quarantine invalid elements and files.

    With ``strict``, an invalid element fails the job instead. Returns a load summary per file.
    """
    parsed_df = _parse_to_staging_table(
        spark, xml_folder, xml_files.ELEMENT_KINDS, with_violations
    )
    if strict:
        require_valid(parsed_df)
    elements = xml_files.select_elements(parsed_df)
    kind = F.col("kind")
    is_valid = F.size("violations") == 0
    valid_df = elements.where(is_valid)
    rejected_df = elements.where(~is_valid)
    outcomes = {
        "nodes_loaded": valid_df.where(kind == "node"),
        "ways_loaded": valid_df.where(kind == "way"),
        "rejected": rejected_df,
        "relations_skipped": elements.where(kind == "relation"),
    }
    outputs = build_typed_tables(valid_df, ["source_file"]) | {
        "files": count_rows_per_file(xml_files.select_files(parsed_df), outcomes),
        "rejected_elements": rejected_df,
        "violations": list_violations(
            rejected_df, ["source_file", "element_no", "kind", "id"]
        ),
        "ill_formed_files": xml_files.select_malformed_files(parsed_df),
    }
    with releases.publishing(spark, output_folder) as release:
        return write_tables(spark, outputs, release)["files"]


def run_nested_load(
    spark: SparkSession,
    xml_folder: str,
    output_folder: str,
    kinds: Sequence[str] = xml_files.ELEMENT_KINDS,
) -> DataFrame:
    """Parse XML files once, then publish and return a nested table of the given element kinds."""
    parsed_df = _parse_to_staging_table(spark, xml_folder, kinds)
    outputs = {
        "map_elements": xml_files.select_elements(parsed_df),
        "ill_formed_files": xml_files.select_malformed_files(parsed_df),
    }
    with releases.publishing(spark, output_folder) as release:
        return write_tables(spark, outputs, release)["map_elements"]


def run_dump_structure(
    spark: SparkSession, dump_path: str, output_folder: str
) -> DataFrame:
    """Publish element counts by path and by name for any XML dump, and return the counts by path.

    A malformed dump fails the job before anything is published.
    """
    counts = count_paths(spark, dump_path)
    with releases.publishing(spark, output_folder) as release:
        path_counts = write_table(counts, release, "paths")
        name_counts = path_counts.groupBy("element_name").agg(
            F.sum("elements").alias("elements")
        )
        write_table(name_counts, release, "names")
    return path_counts


def run_dump_load(
    spark: SparkSession,
    dump_path: str,
    output_folder: str,
    kinds: Sequence[str] = xml_files.ELEMENT_KINDS,
) -> dict[str, DataFrame]:
    """Publish the nested elements and the five typed tables from a single XML dump of any size.

    A malformed dump fails the job before anything is published.
    """
    elements = read_map_dump(spark, dump_path, kinds)
    with releases.publishing(spark, output_folder) as release:
        written_tables = write_tables(
            spark, build_typed_tables(elements) | {"map_elements": elements}, release
        )
    return {name: written_tables[name] for name in TABLE_COLUMNS}


def run_overview(spark: SparkSession, xml_folder: str, output_folder: str) -> DataFrame:
    """Load XML files into five typed tables and publish the twelve overview query results."""
    parsed_df = _parse_to_staging_table(spark, xml_folder, TABLE_KINDS)
    tables = build_typed_tables(xml_files.select_elements(parsed_df))
    quarantine_tables = {
        "ill_formed_files": xml_files.select_malformed_files(parsed_df)
    }
    with releases.publishing(spark, output_folder) as release:
        written_tables = write_tables(spark, tables | quarantine_tables, release)
        overview = build_overview({name: written_tables[name] for name in tables})
        return write_table(overview, release, "overview")


def run_catalog_load(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Drop and recreate the five catalog tables from CSV, and return their summary statistics.

    ``csv_folder`` is the output folder of ``run_xml_to_csv``. Table data is written to a new
    release in ``output_folder``, so every run is a full refresh.
    """
    tables = read_csv_tables(spark, releases.get_latest_release_path(spark, csv_folder))
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
        {"name": database, "location": files.qualify_path(spark, output_folder)},
    )

    def load_and_summarize(name: str) -> DataFrame:
        qualified_name = f"{database}.{name}"
        recreate_catalog_table(
            parse_numeric_columns(tables[name]), qualified_name, f"{release}/{name}"
        )
        numeric_columns = [
            column for column in TABLE_COLUMNS[name] if column in NUMBER_PARSERS
        ]
        null_count_sql = " + ".join(
            f"count_if({column} IS NULL)" for column in numeric_columns
        )
        return spark.sql(
            f"""
            SELECT :name AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
                   min(id) AS min_id, max(id) AS max_id, {null_count_sql} AS null_numbers
            FROM IDENTIFIER(:table)
            """,
            {"name": name, "table": qualified_name},
        )

    with releases.publishing(spark, output_folder) as release:
        return reduce(
            DataFrame.unionByName, run_concurrently(spark, load_and_summarize, tables)
        )


def read_csv_tables(spark: SparkSession, release: str) -> dict[str, DataFrame]:
    """Read the five CSV tables in a release, with all columns as strings."""

    def read_csv_table(name: str) -> DataFrame:
        schema = ", ".join(f"{column} string" for column in TABLE_COLUMNS[name])
        return read_delimited(spark, f"{release}/{name}", schema)

    return dict(
        zip(TABLE_COLUMNS, run_concurrently(spark, read_csv_table, TABLE_COLUMNS))
    )


def count_rows_per_file(
    documents: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``source_file, well_formed`` for each file, along with its row count in each table."""
    source_dfs = [
        tables[name].select("source_file", F.lit(name).alias("table"))
        for name in tables
    ]
    return (
        reduce(DataFrame.unionByName, source_dfs)
        .unionByName(documents, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            F.bool_and("well_formed").alias("well_formed"),
            *[F.count_if(F.col("table") == name).alias(name) for name in tables],
        )
    )


def export_documents(map_files: DataFrame, xml_folder: str) -> None:
    """Write each ``(file_id, xml_text)`` row to a file named ``<file_id>.xml``."""
    source_file = F.format_string("%d.xml", "file_id").alias("source_file")
    xml_files.write_documents(
        map_files.select(source_file, F.col("xml_text").alias("text")), xml_folder
    )


def restore_file_id(df: DataFrame) -> DataFrame:
    """Replace the ``source_file`` of exported documents with a leading ``file_id`` column."""
    file_id = F.substring_index("source_file", ".", 1).cast("long").alias("file_id")
    return df.select(file_id, "*").drop("source_file")


def map_xml_to_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the map's XML documents to five CSV tables and union them into one wide table."""
    tables = run_xml_to_csv(
        spark, _export_xml(spark, data_dir), new_scratch_path(spark, "map-csv")
    )
    source_dfs = [
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )
    return combined_df.withColumn("position", F.col("position").cast("int"))


def map_xml_validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each XML file's well-formed flag and loaded, rejected and skipped element counts."""
    output_folder = new_scratch_path(spark, "map-validated")
    return restore_file_id(
        run_validated_load(spark, _export_xml(spark, data_dir), output_folder)
    )


def map_xml_to_nested_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each element in the XML documents with its child counts and last tag."""
    output_folder = new_scratch_path(spark, "map-nested")
    last_tag = F.try_element_at("tags", F.lit(-1))
    return restore_file_id(
        run_nested_load(spark, _export_xml(spark, data_dir), output_folder)
    ).select(
        "file_id",
        "kind",
        *[
            F.col(xml_files.ATTRIBUTE_COLUMNS.get(name, name)).alias(name)
            for name in TABLE_COLUMNS["nodes"]
        ],
        F.size("tags").alias("tag_count"),
        F.size("nd_refs").alias("nd_count"),
        F.size("members").alias("member_count"),
        last_tag.k.alias("last_key"),
        last_tag.v.alias("last_value"),
    )


def map_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize table sizes, contributors, amenities, religions, cuisines and banks from XML."""
    return run_overview(
        spark, _export_xml(spark, data_dir), new_scratch_path(spark, "map-overview")
    )


def map_csv_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the map elements into catalog tables via CSV and return per-table statistics."""
    csv_folder = new_scratch_path(spark, "map-csv")
    elements = read_table(spark, data_dir, "map_elements")
    with releases.publishing(spark, csv_folder) as release:
        write_delimited_tables(spark, build_relational_tables(elements), release)
    return run_catalog_load(spark, csv_folder, new_scratch_path(spark, "map-catalog"))


def map_dump_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all map files into one dump and count its elements by XML path."""
    scratch_folder = new_scratch_path(spark, "structure")
    documents = read_table(spark, data_dir, "map_files")
    write_merged_dump(
        documents, "file_id", "xml_text", f"{scratch_folder}/dump.xml", root="dump"
    )
    return run_dump_structure(spark, f"{scratch_folder}/dump.xml", scratch_folder)


def map_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the map from a single dump and count rows in the five tables per node and way ID."""
    return _load_and_summarize_dump(spark, data_dir, "map.xml")


def map_compressed_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``map_dump_load`` summary for a single bzip2 dump written and read in parallel."""
    return _load_and_summarize_dump(spark, data_dir, "map.xml.bz2")


def _load_and_summarize_dump(
    spark: SparkSession, data_dir: str, file_name: str
) -> DataFrame:
    dump_path = f"{new_scratch_path(spark, 'map-dump')}/{file_name}"
    write_map_dump(read_table(spark, data_dir, "map_elements"), dump_path)
    tables = run_dump_load(
        spark, dump_path, new_scratch_path(spark, "map-tables"), TABLE_KINDS
    )
    source_dfs = [df.withColumn("table", F.lit(name)) for name, df in tables.items()]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        source_dfs,
    )
    table = F.col("table")
    kind = F.when(table.startswith("nodes"), "node").otherwise("way").alias("kind")
    return combined_df.groupBy(kind, "id").agg(
        F.count_if(table.isin("nodes", "ways")).alias("element_rows"),
        F.count_if(table.endswith("_tags")).alias("tag_rows"),
        F.count_if(table == "ways_nodes").alias("member_rows"),
        F.zeroifnull(F.sum(F.length("value"))).alias("value_characters"),
    )


def _export_xml(spark: SparkSession, data_dir: str) -> str:
    xml_folder = new_scratch_path(spark, "map-xml")
    export_documents(read_table(spark, data_dir, "map_files"), xml_folder)
    return xml_folder


def _parse_to_staging_table(
    spark: SparkSession,
    xml_folder: str,
    kinds: Collection[str],
    then: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Parse the files once into a staging table so each output reads only the columns it needs."""
    parsed_df = xml_files.parse_map_documents(
        xml_files.read_documents(spark, xml_folder), kinds
    )
    with small_batches(spark):
        return write_table(
            then(parsed_df), new_scratch_path(spark, "map-parsed"), "parsed"
        )
