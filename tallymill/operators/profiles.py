"""Column profiling with a single scan and a single aggregation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tallymill.functions.parsing import finite, named, non_empty

DIGITS_TEXT = r"\A-?[0-9]+\z"
NUMBER_TEXT = r"\A-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"
_MAX_DECIMAL_DIGITS = 38


def normalize_missing(df: DataFrame) -> DataFrame:
    """Replace NaN, infinities and empty strings with null in every column."""
    normalizers = {DoubleType: finite, FloatType: finite, StringType: non_empty}
    return df.withColumns(
        {
            field.name: normalizers[type(field.dataType)](named(field.name))
            for field in df.schema
            if type(field.dataType) in normalizers
        }
    )


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where any of ``columns`` (default: all) is null, NaN, infinite or empty."""
    return normalize_missing(df).dropna(subset=columns and list(columns))


def is_complete(columns: Sequence[str]) -> Column:
    """Return whether all of ``columns`` are non-null."""
    return ~F.array_contains(F.array(*[named(name).isNull() for name in columns]), True)


def profile_text_fields(df: DataFrame) -> DataFrame:
    """Return each string column's 1-based ordinal, present and missing counts, and inferred type.

    ``type_class`` is ``integer`` or ``decimal`` if every non-empty value parses as one, and
    ``text`` otherwise or if the column has no values. ``spark_type`` is the type to cast to:
    integers use decimal beyond 64 bits and double beyond 38 digits.
    """
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.count(non_empty(named(name))).alias("present"),
            F.count_if(named(name).rlike(DIGITS_TEXT)).alias("integers"),
            F.count(
                F.when(named(name).rlike(DIGITS_TEXT), named(name).try_cast("long"))
            ).alias("longs"),
            F.max(F.length(F.ltrim(named(name), F.lit("-0")))).alias("digits"),
            F.count_if(named(name).rlike(NUMBER_TEXT)).alias("numbers"),
        )
        for ordinal, name in enumerate(df.columns, start=1)
    ]
    present = F.col("present")
    is_text = (present == 0) | (F.col("numbers") < present)
    is_decimal = F.col("integers") < present
    return (
        df.agg(F.array(*column_stats).alias("columns"), F.count("*").alias("rows"))
        .select(F.inline("columns"), "rows")
        .select(
            "column_name",
            "ordinal",
            "present",
            (F.col("rows") - present).alias("missing"),
            F.when(is_text, "text")
            .when(is_decimal, "decimal")
            .otherwise("integer")
            .alias("type_class"),
            F.when(is_text, "string")
            .when(is_decimal | (F.col("digits") > _MAX_DECIMAL_DIGITS), "double")
            .when(F.col("longs") < present, f"decimal({_MAX_DECIMAL_DIGITS}, 0)")
            .otherwise("long")
            .alias("spark_type"),
        )
    )


def with_inferred_types(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Cast each string column to the type inferred by ``profile_text_fields``."""
    column_types = profile.select("column_name", "spark_type").collect()
    return df.withColumns(
        {name: non_empty(named(name)).cast(dtype) for name, dtype in column_types}
    )


def profile_missing(
    records: DataFrame, parsed: Mapping[str, Column], null_marker: str, label_col: str
) -> DataFrame:
    """Count valid and missing values per raw string field, with missing values split by cause.

    ``parsed`` maps each field to its parsed value, or null if invalid. An invalid value is
    ``marked`` if it equals ``null_marker``, ``blank`` if it is null or empty, and ``garbled``
    otherwise. The output columns named after ``label_col`` count only records where it is true.
    """
    field_stats = [
        F.struct(
            F.lit(name).alias("field"),
            F.count(value).alias("present"),
            F.count_if(named(name) == null_marker).alias("marked"),
            F.count(non_empty(named(name))).alias("filled"),
        )
        for name, value in parsed.items()
    ]
    positive_counts = [
        F.count(F.when(F.col(label_col), value)) for value in parsed.values()
    ]
    totals = records.agg(
        F.array(*field_stats).alias("fields"),
        F.array(*positive_counts).alias("positive_values"),
        F.count("*").alias("records"),
        F.count_if(label_col).alias("positives"),
    )
    fields = totals.select("*", F.posexplode("fields").alias("index", "summary"))
    return fields.select("summary.*", "*").select(
        "field",
        "present",
        "marked",
        (F.col("records") - F.col("filled")).alias("blank"),
        (F.col("filled") - F.col("present") - F.col("marked")).alias("garbled"),
        (F.col("records") - F.col("present")).alias("missing"),
        (F.col("positives") - F.get("positive_values", "index")).alias(
            f"missing_{label_col}"
        ),
        "records",
        F.col("positives").alias(f"{label_col}_records"),
    )
