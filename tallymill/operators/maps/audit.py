"""Profile raw tags to determine which cleaning rules a map needs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import to_integer
from tallymill.functions.tags import (
    ENGLISH_NAME_KEY,
    NAME_KEY,
    POSTCODE_KEY,
    STREET_KEY,
    key_class,
    local_key,
    street_type,
)
from tallymill.operators.maps.shaping import filter_nodes_and_ways, explode_tags
from tallymill.operators.ranking import top_n_per_group

# A HyperLogLog sketch of 2^14 buckets has a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch's count error is less than 4 * (total tags) / (items tracked).
_SKETCH_CAPACITY_FACTOR = 16
_MERGE_GROUPS = 256


def commonest_key(count_col: str) -> Column:
    """Return an aggregate for the most frequent key ``k``, breaking ties by code point order."""
    return F.min_by("k", F.struct(-F.col(count_col), "k"))


def _is_other_language_name(k: Column) -> Column:
    is_other_language = k.contains(f"{NAME_KEY}:") & ~k.contains(ENGLISH_NAME_KEY)
    return F.col("kind").isin("node", "relation") & is_other_language


def list_name_tags(elements: DataFrame) -> DataFrame:
    """Return all plain and English name tags, plus other-language names of nodes and relations."""
    k = F.col("tag.k")
    name_class = (
        F.when(k == NAME_KEY, "plain")
        .when(k == ENGLISH_NAME_KEY, "english")
        .when(_is_other_language_name(k), "other_language")
        .alias("name_class")
    )
    return (
        elements.select("*", F.posexplode("tags").alias("tag_index", "tag"))
        .select("element_no", "tag_index", "kind", "id", "tag.k", "tag.v", name_class)
        .dropna(subset=["name_class"])
    )


def audit_tags(elements: DataFrame) -> DataFrame:
    """Run three tag audits in a single scan and return ``audit, item, num``.

    ``name_pairs`` counts elements by how their name and English name compare. ``language_keys``
    counts the keys of names in other languages, on nodes and relations. ``postcodes`` counts the
    postcodes on nodes and ways.
    """

    def get_tag_values(key: str) -> Column:
        return F.filter("tags", lambda tag: tag.k == key).v

    def make_finding(audit: str, item: Column) -> Column:
        return F.struct(F.lit(audit).alias("audit"), item.alias("item"))

    def audit_tag(tag: Column) -> Column:
        is_postcode = F.col("kind").isin("node", "way") & (tag.k == POSTCODE_KEY)
        language_case = F.when(
            _is_other_language_name(tag.k), make_finding("language_keys", tag.k)
        )
        return language_case.when(is_postcode, make_finding("postcodes", tag.v))

    names = get_tag_values(NAME_KEY)
    english_names = get_tag_values(ENGLISH_NAME_KEY)
    name_status = (
        F.when(F.size(english_names) == 0, F.when(F.size(names) > 0, "name_only"))
        .when(F.size(names) == 0, "english_only")
        .when(F.arrays_overlap(names, english_names), "equal")
        .otherwise("different")
    )
    findings = F.array_append(
        F.transform("tags", audit_tag), make_finding("name_pairs", name_status)
    )
    return (
        elements.where(F.size("tags") > 0)
        .select(F.inline(findings))
        .dropna()
        .groupBy("audit", "item")
        .agg(F.count("*").alias("num"))
    )


def count_key_classes(elements: DataFrame) -> DataFrame:
    """Return the tag count, distinct key count and most frequent key per kind and key class.

    Keys are pre-aggregated, so the patterns run once per distinct key rather than once per tag.
    """
    keys = elements.select("kind", F.explode("tags.k").alias("k")).dropna(subset=["k"])
    key_counts = keys.groupBy("kind", "k").count()
    return key_counts.groupBy("kind", key_class(F.col("k")).alias("key_class")).agg(
        F.sum("count").alias("tags"),
        F.count("*").alias("distinct_keys"),
        commonest_key("count").alias("commonest_key"),
    )


def count_street_types(elements: DataFrame) -> DataFrame:
    """Count tags and distinct streets per street type (the name's last word), with an example."""
    streets = (
        explode_tags(filter_nodes_and_ways(elements))
        .where(F.col("k") == STREET_KEY)
        .dropna()
    )
    return (
        streets.groupBy("v")
        .count()
        .groupBy(street_type(F.col("v")).alias("street_type"))
        .agg(
            F.sum("count").alias("tags"),
            F.count("*").alias("streets"),
            F.min("v").alias("example"),
        )
    )


def top_values_per_key(elements: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent values per kind (node or way) and key, ignoring key namespaces."""
    counts = (
        explode_tags(filter_nodes_and_ways(elements), "kind")
        .dropna()
        .groupBy("kind", local_key(F.col("k")).alias("key"), F.col("v").alias("value"))
        .agg(F.count("*").alias("num"))
    )
    return top_n_per_group(counts, ["kind", "key"], [F.desc("num"), "value"], limit)


def estimate_key_cardinalities(elements: DataFrame) -> DataFrame:
    """Return each key's exact tag count and approximate distinct value and contributor counts."""

    def estimate_distinct(value: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, _DISTINCT_SKETCH_BITS))

    # Hash the values first: the sketch ignores empty strings, which are valid values here.
    value_hash = F.when(F.col("v").isNotNull(), F.xxhash64("v"))
    return (
        explode_tags(filter_nodes_and_ways(elements), "uid")
        .dropna(subset=["k"])
        .select("k", value_hash.alias("value"), to_integer("uid").alias("uid"))
        .groupBy("k")
        .agg(
            F.count("*").alias("tags"),
            estimate_distinct(F.col("value")).alias("distinct_values"),
            estimate_distinct(F.col("uid")).alias("contributors"),
        )
    )


def estimate_frequent_tags(
    elements: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Estimate the ``(k, v)`` pairs that make up at least ``1 / inverse_support`` of all tags.

    Uses a frequent-items sketch with no false negatives. ``estimate`` never undercounts, and
    overcounts by at most a quarter of the threshold. Only fixed-size sketches are shuffled, and
    they are merged in two stages.
    """
    capacity = F.lit(inverse_support * _SKETCH_CAPACITY_FACTOR)
    encoded_pair = F.concat(F.length("k").cast("string"), F.lit(":"), "k", "v")
    sketches = (
        explode_tags(filter_nodes_and_ways(elements))
        .dropna()
        .select(
            encoded_pair.alias("pair"),
            (F.spark_partition_id() % _MERGE_GROUPS).alias("part"),
        )
        .groupBy("part")
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("pair"), capacity).alias(
                "sketch"
            ),
            F.count("*").alias("tags"),
        )
    )
    # Group by a constant so empty input yields no rows; a global merge of zero sketches would fail.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), capacity).alias(
            "sketch"
        ),
        F.sum("tags").alias("total_tags"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_support)
    )
    key_length = F.substring_index("item", ":", 1).cast("int")
    pair_text = local_key(F.col("item"))
    return (
        merged.select(F.inline(top_k), "total_tags")
        .where(F.col("count") * inverse_support >= F.col("total_tags"))
        .select(
            F.left(pair_text, key_length).alias("k"),
            F.substr(pair_text, key_length + 1).alias("v"),
            F.col("count").alias("estimate"),
            "total_tags",
        )
    )
