"""Column definitions, schemas and parsing helpers for account records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.parsing import non_empty, to_integer
from tallymill.operators.features import drop_zero_rows
from tallymill.session import materialize
from tallymill.sources.tables import read_table

KEY = "name"
LABEL = "poi"
ADDRESS = "email_address"
MISSING_MARKER = "NaN"
# The source spreadsheet's total row, which is stored like a regular person record.
TOTAL_ROW_NAME = "TOTAL"

PAYMENT_COMPONENTS = (
    "salary",
    "deferral_payments",
    "bonus",
    "expenses",
    "loan_advances",
    "other",
    "director_fees",
    "deferred_income",
    "long_term_incentive",
)
STOCK_COMPONENTS = (
    "exercised_stock_options",
    "restricted_stock",
    "restricted_stock_deferred",
)
COMPONENTS = (*PAYMENT_COMPONENTS, *STOCK_COMPONENTS)
REPORTED_TOTALS = ("total_payments", "total_stock_value")
MESSAGE_COUNTS = (
    "from_messages",
    "to_messages",
    "from_poi_to_this_person",
    "from_this_person_to_poi",
    "shared_receipt_with_poi",
)
FEATURES = (*COMPONENTS, *REPORTED_TOTALS, *MESSAGE_COUNTS)
COLUMNS = (KEY, LABEL, *FEATURES, ADDRESS)

RAW_SCHEMA = ", ".join(
    f"{name} {'boolean' if name == LABEL else 'string'}" for name in COLUMNS
)
FIX_SCHEMA = f"fix_id long, issued_at timestamp_ntz, fix_kind string, {RAW_SCHEMA}"


def parsed_fields() -> dict[str, Column]:
    """Return parsing expressions for the integer features and the email address.

    Missing or malformed values become null.
    """
    feature_exprs = {name: to_integer(name) for name in FEATURES}
    return feature_exprs | {ADDRESS: non_empty(ADDRESS, MISSING_MARKER)}


def parse_accounts(raw_df: DataFrame) -> DataFrame:
    """Replace the raw string columns with their ``parsed_fields`` values."""
    return raw_df.withColumns(parsed_fields())


def parse_and_fill_zeros(
    raw_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Parse the given features as integers, filling missing or malformed values with 0."""
    return raw_df.withColumns({name: to_integer(name) for name in features}).fillna(
        0, list(features)
    )


def drop_total_row(accounts: DataFrame) -> DataFrame:
    """Filter out the source spreadsheet's total row."""
    return accounts.where(F.col(KEY) != TOTAL_ROW_NAME)


def read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw accounts table from ``data_dir``, excluding the total row."""
    return drop_total_row(read_table(spark, data_dir, "accounts"))


def prepare_examples(
    persons: DataFrame, features: Sequence[str] = FEATURES, drop_all_zero: bool = False
) -> DataFrame:
    """Return the key, label and zero-filled features, parsed once and checkpointed for reuse.

    ``drop_all_zero`` drops non-POI rows whose features are all 0.
    """
    examples = materialize(
        parse_and_fill_zeros(persons, features).select(KEY, LABEL, *features)
    )
    return drop_zero_rows(examples, [LABEL, *features]) if drop_all_zero else examples


def read_examples(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = FEATURES,
    drop_all_zero: bool = False,
) -> DataFrame:
    """Read the person records from ``data_dir`` and apply ``prepare_examples``."""
    return prepare_examples(read_persons(spark, data_dir), features, drop_all_zero)
