"""Aggregations over map places: amenities, restaurants and way bounding boxes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import ColumnOrName, to_decimal, to_integer
from tallymill.functions.tags import local_key
from tallymill.operators.joins import join_group_stats, lookup_join, salted_join
from tallymill.operators.maps.shaping import (
    explode_tags,
    filter_nodes_and_ways_by_integer_attributes,
)
from tallymill.operators.ranking import latest_per_key, top_n_per_group
from tallymill.session import materialize

AMENITY_DETAILS = ("religion", "cuisine", "name")


def get_latest_elements(
    elements: DataFrame, kind: str, *columns: ColumnOrName
) -> DataFrame:
    """Return ``id`` and ``columns`` for the latest version of each element of the given kind.

    Version ties go to the last record in the input. Rows with a non-integer id are dropped, and
    non-integer versions rank lowest.
    """
    versions = filter_nodes_and_ways_by_integer_attributes(
        elements.where(F.col("kind") == kind), "id"
    ).select("id", to_integer("version").alias("version"), "element_no", *columns)
    recency_cols = ["version", "element_no"]
    return latest_per_key(versions, ["id"], recency_cols).drop(*recency_cols)


def count_amenity_details(
    tags: DataFrame, amenity_ids: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the tag values for ``keys`` per amenity, returning ``amenity, key, value, num``.

    ``tags`` has columns ``id, key, value`` and ``amenity_ids`` has ``id, amenity``. Before the
    join, tags are pre-aggregated and ``amenity_ids`` is deduplicated, so each id counts once per
    amenity.
    """
    tag_counts = (
        tags.where(F.col("key").isin(*keys))
        .groupBy("id", "key", "value")
        .count()
        .dropna()
    )
    return (
        salted_join(
            materialize(tag_counts),
            amenity_ids.dropna().distinct(),
            "id",
            ["key", "value"],
        )
        .groupBy("amenity", "key", "value")
        .agg(F.sum("count").alias("num"))
    )


def rank_amenity_details(
    elements: DataFrame, keys: Sequence[str] = AMENITY_DETAILS, limit: int = 20
) -> DataFrame:
    """Return the most frequent node tag values for each amenity type and each of ``keys``.

    A node matches an amenity if any of its tags has that value, regardless of the tag key.
    """
    nodes = filter_nodes_and_ways_by_integer_attributes(
        elements.where(F.col("kind") == "node"), "id"
    )
    tags = explode_tags(nodes, "id").select(
        "id", local_key(F.col("k")).alias("key"), F.col("v").alias("value")
    )
    tag_values = tags.select("id", "key", F.col("value").alias("amenity"))
    amenities = (
        tag_values.where(F.col("key") == "amenity")
        .dropna()
        .select("amenity")
        .distinct()
    )
    amenity_ids = lookup_join(
        tag_values.drop("key"), amenities, "amenity", ["id"], "left_semi"
    )
    counts = count_amenity_details(tags, amenity_ids, keys)
    return top_n_per_group(counts, ["amenity", "key"], [F.desc("num"), "value"], limit)


def count_cuisines_by_area(
    elements: DataFrame, cells_per_degree: int = 10
) -> DataFrame:
    """Count restaurants per grid cell and cuisine, with their share of the cell's total.

    Only the latest version of each node is used. A restaurant may have several cuisines; one
    with none is counted under ``unknown``.
    """
    lat, lon = to_decimal("lat"), to_decimal("lon")
    cuisines = F.array_distinct(
        F.array_compact(F.filter("tags", lambda tag: tag.k == "cuisine").v)
    )
    restaurant = F.when(
        F.array_contains("tags.v", "restaurant")
        & (F.abs(lat) <= 90)
        & (F.abs(lon) <= 180),
        F.struct(
            F.floor(lat * cells_per_degree).cast("int").alias("cell_lat"),
            F.floor(lon * cells_per_degree).cast("int").alias("cell_lon"),
            cuisines.alias("cuisines"),
        ),
    )
    cell_cols = ["cell_lat", "cell_lon"]
    counts = materialize(
        get_latest_elements(elements, "node", restaurant.alias("restaurant"))
        .dropna()
        .select(
            "restaurant.*",
            F.posexplode_outer("restaurant.cuisines").alias("index", "cuisine"),
        )
        .fillna({"index": 0, "cuisine": "unknown"})
        .groupBy(*cell_cols, "cuisine")
        .agg(
            F.count("*").alias("restaurants"),
            F.count_if(F.col("index") == 0).alias("firsts"),
        )
    )
    cell_totals = counts.groupBy(*cell_cols).agg(
        F.sum("firsts").alias("area_restaurants")
    )
    share = F.col("restaurants") / F.col("area_restaurants")
    return join_group_stats(counts.drop("firsts"), cell_totals, cell_cols).withColumn(
        "share", share
    )


def summarize_ways(elements: DataFrame) -> DataFrame:
    """Return member and unresolved counts, a closed flag and a bounding box per current way."""
    lat, lon = to_decimal("lat"), to_decimal("lon")
    point = F.when(
        (lat + lon).isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon"))
    )
    nodes = get_latest_elements(elements, "node", point.alias("point")).select(
        F.col("id").alias("node_id"), "point", F.lit(True).alias("found")
    )
    node_refs = F.coalesce(F.transform("nd_refs", to_integer), F.array())
    ways = materialize(get_latest_elements(elements, "way", node_refs.alias("refs")))
    member_count = F.size("refs")
    endpoints_match = F.get("refs", 0) == F.get("refs", member_count - 1)
    members = ways.select(
        F.col("id").alias("way_id"),
        member_count.alias("members"),
        ((member_count > 1) & endpoints_match.eqNullSafe(True)).alias("is_closed"),
        F.posexplode_outer("refs").alias("position", "node_id"),
    )
    return (
        salted_join(members, nodes, "node_id", ["way_id", "position"], "left")
        .groupBy("way_id", "members")
        .agg(
            (F.col("members") - F.count("found")).cast("int").alias("unresolved"),
            F.bool_or("is_closed").alias("is_closed"),
            F.min("point.lat").alias("min_lat"),
            F.max("point.lat").alias("max_lat"),
            F.min("point.lon").alias("min_lon"),
            F.max("point.lon").alias("max_lon"),
        )
    )
