"""Reshape data to long format so one scan and one aggregation can compute several metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import ColumnOrName, as_column, finite, named


def stack(
    df: DataFrame,
    keep: Sequence[ColumnOrName],
    values: Mapping[str, ColumnOrName],
    name_col: str,
    value_col: str = "value",
) -> DataFrame:
    """Unpivot ``values`` into one ``(keep..., name_col, value_col)`` row per input row and entry."""
    variants = [
        {name_col: F.lit(label), value_col: as_column(column)}
        for label, column in values.items()
    ]
    return explode_variants(df, keep, variants)


def explode_variants(
    df: DataFrame,
    keep: Sequence[ColumnOrName],
    variants: Sequence[Mapping[str, Column]],
) -> DataFrame:
    """Return one row per input row and variant. All variants must define the same columns."""
    structs = [
        F.struct(*[column.alias(name) for name, column in variant.items()])
        for variant in variants
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` as doubles to ``(keep..., column_name, value)``, keeping finite values."""
    numeric_df = df.select(
        *keep, *[named(name).cast("double").alias(name) for name in columns]
    )
    long_df = numeric_df.unpivot(list(keep), None, "column_name", "value")
    return long_df.where(finite("value").isNotNull())
