"""Contributor activity and tag quality metrics. Every step aggregates before it shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.tags import DEFAULT_RULES, TagRules, has_problem_characters
from tallymill.operators.maps.audit import commonest_key
from tallymill.operators.maps.shaping import (
    filter_nodes_and_ways,
    explode_tags,
    filter_nodes_and_ways_by_integer_attributes,
)
from tallymill.operators.ranking import with_row_number


def filter_attributed_elements(elements: DataFrame) -> DataFrame:
    """Return the nodes and ways with a known contributor, with ``uid`` parsed as an integer."""
    return filter_nodes_and_ways_by_integer_attributes(
        filter_nodes_and_ways(elements), "uid"
    )


def element_count_aggregates() -> list[Column]:
    """Return count aggregates over nodes and ways: ``nodes``, ``ways`` and their total ``num``."""
    return [
        F.count_if(F.col("kind") == "node").alias("nodes"),
        F.count_if(F.col("kind") == "way").alias("ways"),
        F.count("*").alias("num"),
    ]


def rank_contributors(elements: DataFrame) -> DataFrame:
    """Return element counts, share of all elements, rank and latest user name per contributor."""
    named_element_no = F.when(F.col("user_name").isNotNull(), F.col("element_no"))
    totals = (
        filter_attributed_elements(elements)
        # Group by name first: aggregating strings would force a sort aggregate on the full input.
        .groupBy("uid", "user_name")
        .agg(*element_count_aggregates(), F.max(named_element_no).alias("named_at"))
        .groupBy("uid")
        .agg(
            *[F.sum(name).alias(name) for name in ("nodes", "ways", "num")],
            F.max_by("user_name", "named_at").alias("user_name"),
        )
    )
    ranked = with_row_number(totals, [F.desc("num"), "uid"], "place")
    share = F.col("num") / ranked.agg(F.sum("num")).scalar()
    return ranked.select(
        "uid", "nodes", "ways", "num", share.alias("share"), "place", "user_name"
    )


def compute_tag_quality(
    elements: DataFrame, rules: TagRules = DEFAULT_RULES
) -> DataFrame:
    """Return key usage and counts of invalid keys and postcodes for each contributor with tags."""
    k, v = F.col("k"), F.col("v")
    key_counts = (
        explode_tags(filter_attributed_elements(elements), "uid")
        .dropna(subset=["k"])
        .groupBy("uid", "k")
        .agg(
            F.count("*").alias("num"),
            F.count_if(rules.is_bad_postcode(k, v)).alias("bad"),
        )
    )
    error_count = F.col("problem_keys") + F.col("bad_postcodes")
    return (
        key_counts.groupBy("uid")
        .agg(
            F.sum("num").alias("tags"),
            F.count("*").alias("distinct_keys"),
            commonest_key("num").alias("commonest_key"),
            F.sum(F.col("num") * has_problem_characters(k).cast("int")).alias(
                "problem_keys"
            ),
            F.sum("bad").alias("bad_postcodes"),
        )
        .withColumn("fault_rate", error_count / F.col("tags"))
    )
