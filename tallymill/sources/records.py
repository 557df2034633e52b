"""Keyed records as JSON Lines: ``{"<key>": ..., "fields": {"<field>": <value>, ...}}``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def write_keyed_records(df: DataFrame, path: str, key: str) -> None:
    """Write one JSON line per row, nesting non-key columns under ``fields`` in column order."""
    fields = F.struct(*[name for name in df.columns if name != key])
    df.select(key, fields.alias("fields")).write.json(path, ignoreNullFields=False)


def read_keyed_records(
    spark: SparkSession, path: str, schema: str | StructType, key: str
) -> DataFrame:
    """Read keyed records as flat rows with the given ``schema``, failing on malformed lines."""
    flat_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields_schema = StructType([field for field in flat_schema if field.name != key])
    record_schema = StructType([flat_schema[key], StructField("fields", fields_schema)])
    return spark.read.json(path, record_schema, mode="FAILFAST").select(key, "fields.*")
