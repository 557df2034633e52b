"""Build numeric model features from records with missing values."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import add, and_, or_

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import zero_if_missing
from tallymill.operators.joins import join_group_stats
from tallymill.operators.ranking import with_row_number

ZERO_RULES = ("keep_all", "drop_all_zero", "drop_any_zero")
_MAX_FILTERED_COLUMNS = 6


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any ``columns`` missing from ``df``."""
    if missing := sorted(set(columns) - set(df.columns)):
        raise ValueError(f"Unknown fields: {', '.join(missing)}")


def fill_zeros(
    df: DataFrame, columns: Sequence[str], include_infinite: bool = False
) -> DataFrame:
    """Cast ``columns`` to double, replacing null, NaN and optionally infinite values with 0."""
    require_columns(df, columns)
    return df.withColumns(
        {name: zero_if_missing(name, include_infinite) for name in columns}
    )


def drop_zero_rows(
    df: DataFrame, columns: Sequence[str], rule: str = "drop_all_zero"
) -> DataFrame:
    """Drop rows where all or any of ``columns``, depending on ``rule``, are 0, false or null."""
    if rule not in ZERO_RULES:
        raise ValueError(f"The rule must be one of {ZERO_RULES}, not {rule!r}")
    if rule == "keep_all":
        return df
    nonzero_flags = [F.col(name).cast("boolean") for name in columns]
    predicate = reduce(or_ if rule == "drop_all_zero" else and_, nonzero_flags)
    if len(columns) <= _MAX_FILTERED_COLUMNS:
        return df.where(predicate)
    # Filter planning time is exponential in the column count, as constraint propagation infers one
    # constraint per combination of aliases. Exploding null drops the same rows without a filter.
    return df.withColumn(
        "_kept", F.explode(F.when(predicate, F.array(F.lit(True))))
    ).drop("_kept")


def build_feature_matrix(
    df: DataFrame, key: str, fields: Sequence[str], rule: str = "drop_all_zero"
) -> DataFrame:
    """Select ``fields`` as doubles, the first as ``label``, and number the rows from 0 by ``key``.

    Missing values are filled with 0. The zero-row ``rule`` applies to all fields, label included.
    """
    filtered_df = drop_zero_rows(
        fill_zeros(df, fields).select(key, *fields), fields, rule
    )
    return with_row_number(filtered_df, [key], "row_no", start=0).select(
        key, "row_no", F.col(fields[0]).alias("label"), *fields[1:]
    )


def add_totals(df: DataFrame, totals: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add a row-wise sum for each entry in ``totals``. The sum is null if any input is null."""
    return df.withColumns(
        {name: reduce(add, map(F.col, cols)) for name, cols in totals.items()}
    )


def add_ratios(
    df: DataFrame, ratios: Mapping[str, tuple[str, str]], default: float | None = None
) -> DataFrame:
    """Add ``(numerator, denominator)`` ratios, using ``default`` for nulls or division by zero."""
    fallback = F.lit(default)
    return df.withColumns(
        {
            name: F.coalesce(F.try_divide(*operands), fallback)
            for name, operands in ratios.items()
        }
    )


def add_squares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_squared`` as a double to avoid integer overflow on large values."""
    return df.withColumns({f"{name}_squared": F.pow(name, 2) for name in columns})


def with_class_weights(
    df: DataFrame, label: str, weights: Mapping[object, float] | None = None
) -> DataFrame:
    """Add each row's ``class_size`` and training ``weight``.

    ``weights`` maps classes to weights; unlisted classes get 1. By default the weight is the
    inverse class size divided by the mean inverse size, so all classes have the same total weight.
    """
    class_sizes = df.groupBy(label).agg(F.count("*").alias("class_size"))
    if weights is None:
        weight = (
            1
            / F.col("class_size")
            / class_sizes.agg(F.avg(1 / F.col("class_size"))).scalar()
        )
    else:
        weight_cases = [
            F.when(F.col(label) == value, float(weights[value])) for value in weights
        ]
        weight = F.coalesce(*weight_cases, F.lit(1.0))
    return join_group_stats(df, class_sizes.withColumn("weight", weight), [label])


def as_vector(columns: Sequence[str]) -> Column:
    """Assemble ``columns`` into an MLlib vector."""
    return array_to_vector(F.array(*columns).cast("array<double>"))


def to_labeled_vectors(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return MLlib ``label`` and ``features`` columns, using the first field as the label."""
    label, *features = fields
    return df.select(F.col(label).cast("double"), as_vector(features)).toDF(
        "label", "features"
    )
