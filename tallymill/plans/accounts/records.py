"""Import, export and data quality checks for the raw account records."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.parsing import non_empty
from tallymill.operators.features import drop_zero_rows
from tallymill.operators.joins import flag_matching_keys
from tallymill.operators.metrics import classification_report
from tallymill.operators.profiles import profile_missing
from tallymill.operators.reshaping import explode_variants
from tallymill.operators.scatter import mark_extremes
from tallymill.plans.accounts import fields
from tallymill.plans.accounts.fields import (
    ADDRESS,
    FEATURES,
    KEY,
    LABEL,
    MISSING_MARKER,
)
from tallymill.session import new_scratch_path
from tallymill.sources import releases
from tallymill.sources.delimited import (
    read_delimited,
    read_string_columns,
    write_delimited,
)
from tallymill.sources.delimited_dumps import write_dump
from tallymill.sources.records import read_keyed_records, write_keyed_records
from tallymill.sources.tables import read_table, table_path, write_table

# Each check compares a reported total with the sum of its components.
TOTAL_CHECKS = {
    "payments": ("total_payments", fields.PAYMENT_COMPONENTS),
    "stock": ("total_stock_value", fields.STOCK_COMPONENTS),
}
# The (x, y) columns of the scatter plots used to detect outliers.
OUTLIER_PLOTS = {
    "totals": ("total_payments", "total_stock_value"),
    "messages": ("from_poi_to_this_person", "from_this_person_to_poi"),
    "pay": ("salary", "bonus"),
}


def profile_accounts(accounts: DataFrame) -> DataFrame:
    """Profile missing and malformed values per field, overall and among persons of interest."""
    return profile_missing(accounts, fields.parsed_fields(), MISSING_MARKER, LABEL)


def flag_watchlist_matches(accounts: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Match accounts to the watchlist by email address and return ``name, poi, on_watchlist``.

    Matching ignores leading and trailing spaces and ASCII case.
    """

    def normalize_address(column: str) -> Column:
        lowercased = F.translate(
            F.trim(column), string.ascii_uppercase, string.ascii_lowercase
        )
        return non_empty(lowercased, MISSING_MARKER.lower()).alias("address")

    account_addresses = accounts.select(KEY, LABEL, normalize_address(ADDRESS))
    watchlist_addresses = watchlist.select(normalize_address("address"))
    return flag_matching_keys(
        account_addresses, watchlist_addresses, "address", "on_watchlist", [KEY]
    ).drop("address")


def run_csv_import(spark: SparkSession, csv_path: str, output_folder: str) -> DataFrame:
    """Import an accounts CSV file with columns in any order and publish it as a typed table.

    Missing and malformed values become null. The job fails if a column is missing from the header.
    The unparsed records are also published as ``raw_accounts`` for downstream jobs.
    """
    records = read_delimited(spark, csv_path, fields.RAW_SCHEMA, in_ranges=True)
    with releases.publishing(spark, output_folder) as release:
        raw_df = write_table(records, release, "raw_accounts")
        return write_table(fields.parse_accounts(raw_df), release, "accounts")


def run_csv_export(
    spark: SparkSession, accounts_path: str, output_folder: str
) -> DataFrame:
    """Publish the accounts as CSV with a uniform missing-value marker, and read them back."""
    filled_columns = {
        name: F.when(parsed.isNull(), MISSING_MARKER).otherwise(F.col(name))
        for name, parsed in fields.parsed_fields().items()
    }
    label = F.when(F.col(LABEL), "True").otherwise("False")
    records = spark.read.parquet(accounts_path).select(*fields.COLUMNS)
    with releases.publishing(spark, output_folder) as release:
        write_delimited(
            records.withColumns(filled_columns | {LABEL: label}), f"{release}/accounts"
        )
    return read_string_columns(spark, f"{release}/accounts")


def run_records_export(
    spark: SparkSession, accounts_path: str, output_folder: str
) -> DataFrame:
    """Publish records of doubles (label first, then features) as JSON Lines, and read them back.

    Missing features are filled with 0, and rows whose features are all 0 are dropped.
    """
    persons = fields.parse_and_fill_zeros(
        fields.drop_total_row(spark.read.parquet(accounts_path))
    )
    double_columns = [F.col(name).cast("double") for name in (LABEL, *FEATURES)]
    records = drop_zero_rows(persons, FEATURES).select(KEY, *double_columns)
    with releases.publishing(spark, output_folder) as release:
        write_keyed_records(records, f"{release}/records", KEY)
    return read_keyed_records(spark, f"{release}/records", records.schema, KEY)


def account_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the accounts to CSV with reordered columns, then import them as a typed table."""
    csv_path = new_scratch_path(spark, "account-csv")
    label = F.initcap(F.col(LABEL).cast("string"))
    accounts = read_table(spark, data_dir, "accounts").withColumn(LABEL, label)
    write_dump(accounts.select(KEY, *sorted(fields.COLUMNS[1:])), csv_path)
    return run_csv_import(spark, csv_path, new_scratch_path(spark, "accounts"))


def account_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count present, missing-marker, blank and malformed values per raw account field."""
    return profile_accounts(read_table(spark, data_dir, "accounts"))


def account_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the accounts to CSV and return the exported rows."""
    output_folder = new_scratch_path(spark, "account-csv")
    return run_csv_export(spark, table_path(data_dir, "accounts"), output_folder)


def account_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported feature records in long format, with the label at ordinal 0."""
    output_folder = new_scratch_path(spark, "account-records")
    records = run_records_export(spark, table_path(data_dir, "accounts"), output_folder)
    columns = [LABEL, *FEATURES]
    long_df = records.select(
        KEY, F.posexplode(F.array(*columns)).alias("ordinal", "value")
    )
    return long_df.select(
        KEY, F.get(F.lit(columns), "ordinal").alias("field"), "ordinal", "value"
    )


def account_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose components do not sum to a reported total, and whether a fix exists."""
    checks = [
        {
            "check_name": F.lit(name),
            "reported": F.col(total),
            "computed": sum(map(F.col, components)),
        }
        for name, (total, components) in TOTAL_CHECKS.items()
    ]
    totals = explode_variants(
        fields.parse_and_fill_zeros(fields.read_persons(spark, data_dir)), [KEY], checks
    )
    mismatches = totals.where(F.col("reported") != F.col("computed"))
    fixes = read_table(spark, data_dir, "account_fixes")
    applicable_fixes = fixes.where(F.col("fix_kind").isin("replace", "remove"))
    return flag_matching_keys(
        mismatches, applicable_fixes, KEY, "has_fix", ["check_name"]
    )


def account_watchlist_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each account's email address is on the watchlist."""
    accounts, watchlist = (
        read_table(spark, data_dir, name) for name in ("accounts", "watchlist")
    )
    return flag_watchlist_matches(accounts, watchlist)


def watchlist_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate watchlist membership as a baseline classifier for persons of interest."""
    persons = fields.drop_total_row(account_watchlist_flags(spark, data_dir))
    return classification_report(persons, LABEL, "on_watchlist")


def account_outlier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of the three outlier scatter plots, flagging the extremes of each axis."""
    axis_columns = [column for pair in OUTLIER_PLOTS.values() for column in pair]
    accounts = fields.parse_and_fill_zeros(
        read_table(spark, data_dir, "accounts"), axis_columns
    )
    plots = [
        {"plot": F.lit(name), "x": F.col(x), "y": F.col(y)}
        for name, (x, y) in OUTLIER_PLOTS.items()
    ]
    points = drop_zero_rows(
        explode_variants(accounts, [KEY, LABEL], plots), [LABEL, "x", "y"]
    )
    return mark_extremes(
        points.select("plot", KEY, LABEL, "x", "y"), ["plot"], ["x", "y"]
    )
