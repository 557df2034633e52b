"""Jobs that load delimited files of any size and profile files with an unknown schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.profiles import (
    normalize_missing,
    profile_text_fields,
    with_inferred_types,
)
from tallymill.operators.quantiles import summarize_columns
from tallymill.session import materialize, run_concurrently, new_scratch_path
from tallymill.sources import releases
from tallymill.sources.delimited import read_string_columns, build_typed_columns
from tallymill.sources.delimited_dumps import read_dump_fields, write_dump
from tallymill.sources.tables import read_table, write_table

SUMMARY_STATS = ("minimum", "q1", "median", "mean", "q3", "maximum")
RECORD_NO = "record_no"
# Tables exported as single files, mapped to (separator, free-text column).
DUMPED_TABLES = {"passengers": (",", "full_name"), "mail_texts": ("\t", "body")}


def run_delimited_load(
    spark: SparkSession, path: str, schema: str, output_folder: str, sep: str = ","
) -> DataFrame:
    """Load a single CSV or TSV file of any size and publish it as the typed table ``records``.

    ``schema`` is a DDL string that uses the header names, e.g. "id long, body string".
    ``record_no`` is the 1-based record number in file order. An unterminated quote fails the job.
    """
    raw_df = read_dump_fields(spark, path, sep, number=RECORD_NO)
    with releases.publishing(spark, output_folder) as release_dir:
        return write_table(
            raw_df.select(RECORD_NO, *build_typed_columns(schema)),
            release_dir,
            "records",
        )


def run_file_summary(
    spark: SparkSession, path: str, output_folder: str, sep: str = ","
) -> DataFrame:
    """Publish a file as a typed table, plus each column's type, missing count and quartiles."""
    raw_df = read_string_columns(spark, path, sep, in_ranges=True)
    profile = materialize(profile_text_fields(raw_df))
    with releases.publishing(spark, output_folder) as release_dir:
        typed_df = write_table(
            with_inferred_types(raw_df, profile), release_dir, "typed"
        )
        if numeric_cols := [
            name for name, dtype in typed_df.dtypes if dtype != "string"
        ]:
            stats = summarize_columns(typed_df, numeric_cols).select(
                "column_name", *SUMMARY_STATS
            )
            summary = profile.join(stats, "column_name", "left")
        else:
            summary = profile.withColumns(
                dict.fromkeys(SUMMARY_STATS, F.lit(None).cast("double"))
            )
        return write_table(summary.drop("spark_type"), release_dir, "summary").orderBy(
            "ordinal"
        )


def csv_typed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the passenger and wine CSV files using inferred schemas."""

    def summarize(source: str) -> DataFrame:
        scratch_dir = new_scratch_path(spark, source)
        write_dump(
            normalize_missing(read_table(spark, data_dir, source)),
            f"{scratch_dir}/dump.csv",
        )
        summary = run_file_summary(
            spark, f"{scratch_dir}/dump.csv", f"{scratch_dir}/summary"
        )
        return summary.select(F.lit(source).alias("source"), "*")

    return DataFrame.unionByName(
        *run_concurrently(spark, summarize, ["passengers", "wine_samples"])
    )


def delimited_dump_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger names and email bodies after a round trip through single-file dumps."""

    def dump_and_reload(source: str) -> DataFrame:
        df = read_table(spark, data_dir, source)
        scratch_dir = new_scratch_path(spark, source)
        key_col, (sep, text_col) = df.columns[0], DUMPED_TABLES[source]
        write_dump(df.orderBy(key_col), f"{scratch_dir}/dump", sep)
        records = run_delimited_load(
            spark, f"{scratch_dir}/dump", df.schema.toDDL(), scratch_dir, sep
        )
        return records.select(
            F.lit(source).alias("source"),
            RECORD_NO,
            F.col(key_col).alias("id"),
            F.col(text_col).alias("content"),
            sum(F.col(name).isNull().cast("int") for name in df.columns).alias(
                "null_fields"
            ),
        )

    return DataFrame.unionByName(
        *run_concurrently(spark, dump_and_reload, DUMPED_TABLES)
    )
