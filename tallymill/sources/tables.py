"""Helpers for path-based Parquet tables and Spark SQL catalog tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import run_concurrently
from tallymill.sources import files


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``base_dir``."""
    return f"{base_dir}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``, stored as a single Parquet file or a directory."""
    return spark.read.parquet(table_path(base_dir, name))


def write_table(df: DataFrame, base_dir: str, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(table_path(base_dir, name))
    return df.sparkSession.read.schema(df.schema).parquet(table_path(base_dir, name))


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], base_dir: str
) -> dict[str, DataFrame]:
    """Write new tables concurrently and return DataFrames that read them back, keyed by name."""
    written_dfs = run_concurrently(
        spark, lambda name: write_table(tables[name], base_dir, name), tables
    )
    return dict(zip(tables, written_dfs))


def recreate_catalog_table(df: DataFrame, table: str, location: str) -> None:
    """Drop the catalog table ``table``, recreate it at the unused ``location`` and insert ``df``.

    Raises ``ValueError`` for an existing managed table, because dropping it would delete its files.
    """
    spark = df.sparkSession
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType == "MANAGED"
    ):
        raise ValueError(
            f"{table} is a managed table; drop it yourself or use another database"
        )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": table})
    spark.catalog.createTable(
        table, files.qualify_path(spark, location), "parquet", df.schema
    )
    df.write.insertInto(table)
