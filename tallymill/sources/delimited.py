"""Read and write CSV/TSV files with headers. Fields may contain separators, quotes and newlines."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.functions.parsing import named
from tallymill.operators.profiles import profile_text_fields, with_inferred_types
from tallymill.session import run_concurrently
from tallymill.sources.delimited_dumps import is_simple_separator, read_dump_fields
from tallymill.sources.file_ranges import has_large_file

# Keep files small enough for one task to read in a single pass, even with multiline fields.
RECORDS_PER_FILE = 1_000_000
# Escape quotes by doubling. charToEscapeQuoteEscaping defaults to NUL, which would strip NUL
# characters from fields.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}


def build_reader_options(sep: str = ",", line_breaks: bool = True) -> dict[str, str]:
    """Return CSV options that read empty fields as null and quoted ones as empty strings."""
    return {
        "header": "true",
        "sep": sep,
        **_QUOTE_OPTIONS,
        "multiLine": str(line_breaks).lower(),
        "enforceSchema": "false",
        # Spark reads any field equal to this sentinel as null, so it must never occur in the data.
        "nullValue": uuid.uuid4().hex,
    }


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = ",",
    headers: Mapping[str, str] | None = None,
    append: bool = False,
) -> None:
    """Write UTF-8 files in the column order of ``df``. ``headers`` maps columns to file headers."""
    df.withColumnsRenamed(dict(headers or {})).write.options(
        header=True,
        sep=sep,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=RECORDS_PER_FILE,
        **_QUOTE_OPTIONS,
    ).csv(path, mode="append" if append else "errorifexists")


def write_delimited_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write tables concurrently as CSV, each to a subdirectory named after the table."""
    run_concurrently(
        spark, lambda name: write_delimited(tables[name], f"{folder}/{name}"), tables
    )


def read_string_columns(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    line_breaks: bool = True,
    in_ranges: bool = False,
) -> DataFrame:
    """Read all columns as strings, named from the header. All files must have the same header.

    A file is split across tasks if it is too large for one, or if ``in_ranges`` is set. This takes
    two passes, or one if ``line_breaks`` is disabled because there are no multiline fields.
    """
    if (
        line_breaks
        and is_simple_separator(sep)
        and (in_ranges or has_large_file(spark, path))
    ):
        return read_dump_fields(spark, path, sep)
    return spark.read.options(**build_reader_options(sep, line_breaks)).csv(path)


def build_typed_columns(
    schema: str | StructType, headers: Mapping[str, str] | None = None
) -> list[Column]:
    """Build expressions that cast string columns to ``schema``, matching by name, not position.

    ``headers`` maps column names to file headers. Values that fail to cast become null, and a
    column missing from the files is an error.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    headers = headers or {}
    return [
        named(headers.get(field.name, field.name))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in target_schema
    ]


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    sep: str = ",",
    headers: Mapping[str, str] | None = None,
    line_breaks: bool = True,
    in_ranges: bool = False,
) -> DataFrame:
    """Read files with ``read_string_columns`` and apply ``schema`` with ``build_typed_columns``."""
    raw_df = read_string_columns(spark, path, sep, line_breaks, in_ranges)
    return raw_df.select(build_typed_columns(schema, headers))


def read_with_inferred_schema(
    spark: SparkSession, path: str, sep: str = ","
) -> DataFrame:
    """Read files, inferring each column's type (integer, decimal or string) from all its values."""
    raw_df = read_string_columns(spark, path, sep)
    return with_inferred_types(raw_df, profile_text_fields(raw_df))
