"""Counts, proportions and means by category."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.categories import position_in
from tallymill.functions.parsing import finite, named
from tallymill.operators.ranking import with_running_total
from tallymill.operators.reshaping import stack
from tallymill.session import small_table

Levels = Mapping[str, Sequence[str]]


def value_counts(
    df: DataFrame, variables: Sequence[str], levels: Levels | None = None
) -> DataFrame:
    """Return the count ``num`` and 1-based display ``ordinal`` per variable and non-null value.

    Values are sorted by descending count, then lexicographically. A variable in ``levels`` instead
    has exactly the listed values, in the listed order, including those that never occur.
    """
    levels = levels or {}
    counts = _count_by_value(df, variables, levels, {"num": F.lit(True)})
    level_positions = [
        F.when(F.col("variable") == variable, position_in("value", values))
        for variable, values in levels.items()
    ]
    order_by = [*level_positions, F.desc("num"), "value"]
    ranked = with_running_total(
        counts.withColumn("one", F.lit(1)), ["variable"], order_by, "one"
    )
    return ranked.select(
        *counts.columns, (F.col("before") + 1).cast("int").alias("ordinal")
    )


def crosstabs(
    df: DataFrame,
    variables: Sequence[str],
    hue: str,
    hue_columns: Mapping[str, object],
    levels: Levels | None = None,
) -> DataFrame:
    """Cross-tabulate each variable's non-null values against ``hue``, with row totals.

    ``hue_columns`` maps each output column to the ``hue`` value it counts. Rows with other ``hue``
    values are excluded. ``levels`` works as in ``value_counts``.
    """
    is_selected_hue = F.col(hue).isin(*hue_columns.values())
    conditions = {name: F.col(hue) == value for name, value in hue_columns.items()}
    conditions["total"] = is_selected_hue
    return _count_by_value(
        df.where(is_selected_hue), variables, levels or {}, conditions
    )


def _count_by_value(
    df: DataFrame,
    variables: Sequence[str],
    levels: Levels,
    conditions: Mapping[str, Column],
) -> DataFrame:
    flags = [
        condition.cast("long").alias(name) for name, condition in conditions.items()
    ]
    long_df = stack(
        df, flags, {name: named(name).cast("string") for name in variables}, "variable"
    )
    is_included = F.col("value").isNotNull()
    for variable, values in levels.items():
        is_included &= (F.col("variable") != variable) | F.col("value").isin(*values)
    level_rows = [
        (variable, value) for variable, values in levels.items() for value in values
    ]
    placeholders = small_table(
        df.sparkSession, level_rows, "variable string, value string"
    )
    return (
        long_df.where(is_included)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("variable", "value")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in conditions])
    )


def with_group_shares(
    counts: DataFrame, groups: Sequence[str], count_col: str
) -> DataFrame:
    """Add ``group_size`` and each count's ``share`` of it, as in a 100% stacked bar chart.

    ``counts`` must already be aggregated to one row per group and outcome.
    """
    with_sizes = counts.withColumn(
        "group_size", F.sum(count_col).over(Window.partitionBy(*groups))
    )
    return with_sizes.withColumn("share", F.try_divide(count_col, "group_size"))


def class_count_aggregates(
    condition: Column, true_col: str, false_col: str
) -> list[Column]:
    """Return two count aggregates: rows where ``condition`` is true, and false or null."""
    return [
        F.count_if(condition).alias(true_col),
        (F.count("*") - F.count_if(condition)).alias(false_col),
    ]


def compute_outcome_rates(
    df: DataFrame, groups: Sequence[str], outcome: str, drop_null_keys: bool = True
) -> DataFrame:
    """Return ``n``, ``hits`` and ``rate`` per group, over the rows whose ``outcome`` is 0 or 1."""
    valid_df = df.where(F.col(outcome).isin(0, 1))
    return (
        _filter_null_keys(valid_df, groups, drop_null_keys)
        .groupBy(*groups)
        .agg(F.count("*").alias("n"), F.count_if(F.col(outcome) == 1).alias("hits"))
        .withColumn("rate", F.try_divide("hits", "n"))
    )


def compute_group_means(
    df: DataFrame,
    groups: Sequence[str],
    columns: Sequence[str],
    drop_null_keys: bool = False,
) -> DataFrame:
    """Return the row count ``n`` and each ``mean_<column>`` over finite values, per group."""
    means = [F.avg(finite(named(name))).alias(f"mean_{name}") for name in columns]
    return (
        _filter_null_keys(df, groups, drop_null_keys)
        .groupBy(*groups)
        .agg(F.count("*").alias("n"), *means)
    )


def _filter_null_keys(
    df: DataFrame, groups: Sequence[str], drop_null_keys: bool
) -> DataFrame:
    return df.dropna(subset=list(groups)) if drop_null_keys and groups else df
