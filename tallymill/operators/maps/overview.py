"""Twelve summary metrics that give an overview of a loaded map dataset."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.reshaping import stack

TOP_USERS = 10
TOP_AMENITIES = 10
# Maps each question to (tag value to filter nodes by, tag key to rank, row limit).
DETAIL_QUESTIONS = {
    "religions": ("place_of_worship", "religion", 20),
    "cuisines": ("restaurant", "cuisine", None),
    "banks": ("bank", "name", 5),
}


def build_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, contributors and amenities in the typed tables as ``question, item, num``."""
    row_count = F.count("*").alias("num")
    edits = tables["nodes"].select("uid").unionByName(tables["ways"].select("uid"))
    contributors = edits.dropna().groupBy("uid").agg(row_count)
    user_totals = contributors.agg(
        F.count("*").alias("users"), F.count_if(F.col("num") == 1).alias("single_users")
    )
    tags = tables["nodes_tags"].where(F.col("value").isNotNull())
    amenities = tags.where(F.col("key") == "amenity").groupBy("value").agg(row_count)

    metrics = [
        _unpivot_totals(table.agg(F.count("*").alias(name)))
        for name, table in tables.items()
    ]
    metrics.append(_unpivot_totals(user_totals))
    metrics.append(_select_top_items("top_users", contributors, "uid", TOP_USERS))
    metrics.append(_select_top_items("amenities", amenities, "value", TOP_AMENITIES))
    for question, (filter_value, key, limit) in DETAIL_QUESTIONS.items():
        node_ids = tags.where(F.col("value") == filter_value).select("id")
        detail_tags = tags.where(F.col("key") == key).join(node_ids, "id", "left_semi")
        metrics.append(
            _select_top_items(
                question, detail_tags.groupBy("value").agg(row_count), "value", limit
            )
        )
    return reduce(DataFrame.unionByName, metrics).select("question", "item", "num")


def _unpivot_totals(totals: DataFrame) -> DataFrame:
    metric_cols = {name: name for name in totals.columns}
    return stack(totals, [F.lit("all").alias("item")], metric_cols, "question", "num")


def _select_top_items(
    question: str, counts: DataFrame, item_col: str, limit: int | None
) -> DataFrame:
    top_items = (
        counts
        if limit is None
        else counts.orderBy(F.desc("num"), item_col).limit(limit)
    )
    return top_items.select(
        F.lit(question).alias("question"),
        F.col(item_col).cast("string").alias("item"),
        "num",
    )
