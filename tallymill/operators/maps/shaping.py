"""Flatten nested map elements into five relational tables without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.parsing import (
    INTEGER_PATTERN,
    ColumnOrName,
    to_decimal,
    to_integer,
)
from tallymill.functions.tags import (
    DEFAULT_RULES,
    TagRules,
    is_duplicate_name,
    local_key,
    namespace,
)

# Columns of each of the five tables, in file order.
TABLE_COLUMNS = {
    "nodes": ("id", "lat", "lon", "user", "uid", "version", "changeset", "timestamp"),
    "nodes_tags": ("id", "key", "value", "type"),
    "ways": ("id", "user", "uid", "version", "changeset", "timestamp"),
    "ways_tags": ("id", "key", "value", "type"),
    "ways_nodes": ("id", "node_id", "position"),
}
NUMBER_PARSERS = {
    "id": to_integer,
    "lat": to_decimal,
    "lon": to_decimal,
    "uid": to_integer,
    "version": to_integer,
    "node_id": to_integer,
    "position": lambda column: to_integer(column).try_cast("int"),
}


def filter_nodes_and_ways(elements: DataFrame) -> DataFrame:
    """Keep only nodes and ways, the element kinds stored in the relational tables."""
    return elements.where(F.col("kind").isin("node", "way"))


def filter_nodes_and_ways_by_integer_attributes(
    elements: DataFrame, *attributes: str
) -> DataFrame:
    """Keep elements whose ``attributes`` are all integer strings, and cast those to long."""
    for name in attributes:
        elements = elements.where(F.col(name).rlike(INTEGER_PATTERN))
    return elements.withColumns(
        {name: F.col(name).try_cast("long") for name in attributes}
    )


def explode_tags(elements: DataFrame, *keep: ColumnOrName) -> DataFrame:
    """Return one ``(keep..., k, v)`` row per raw tag."""
    return elements.where(F.size("tags") > 0).select(*keep, F.inline("tags"))


def drop_duplicate_names(elements: DataFrame) -> DataFrame:
    """Remove names from ``tags`` that duplicate the element's English name.

    The remaining tags keep their order, and ``tag_indexes`` holds their original 0-based indexes.
    """
    tags = F.col("tags")
    retained_indexes = F.transform(
        tags, lambda tag, i: F.when(~is_duplicate_name(tag.k, tag.v, tags), i)
    )
    indexed = elements.withColumn("tag_indexes", F.array_compact(retained_indexes))
    return indexed.withColumn("tags", F.transform("tag_indexes", lambda i: tags[i]))


def clean_tags(
    elements: DataFrame, keep: Sequence[str], rules: TagRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per tag that passes ``rules``, with its key split into ``type`` and ``key``.

    ``tag_index`` is the tag's index in the original array, and ``correction`` names the rule that
    changed it: ``postcode``, ``language`` or ``none``.
    """
    k, v = F.col("tag.k"), F.col("tag.v")
    should_drop = rules.is_foreign_postcode(k, v)
    if rules.drop_duplicate_names:
        should_drop |= is_duplicate_name(k, v, F.col("tags"))
    key = rules.corrected_key(F.col("kind"), k)
    value = rules.corrected_value(k, v)
    correction = (
        F.when(value != v, "postcode").when(key != k, "language").otherwise("none")
    )
    return (
        elements.select("*", F.posexplode("tags").alias("tag_index", "tag"))
        .where(~should_drop)
        .select(
            *keep,
            "tag_index",
            namespace(key).alias("type"),
            local_key(key).alias("key"),
            value.alias("value"),
            correction.alias("correction"),
        )
    )


def build_relational_tables(
    elements: DataFrame, keep: Sequence[str] = (), rules: TagRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Build the five tables, keyed by name, with cleaned tags and string attributes.

    Relations are skipped. Columns in ``keep``, such as the source file, are added to every table.
    """
    renamed = elements.withColumnsRenamed(
        {"user_name": "user", "edited_at": "timestamp"}
    )
    nodes, ways = (renamed.where(F.col("kind") == kind) for kind in ("node", "way"))
    tables = {
        "nodes": nodes,
        "nodes_tags": clean_tags(nodes, ["id", *keep], rules),
        "ways": ways,
        "ways_tags": clean_tags(ways, ["id", *keep], rules),
        "ways_nodes": ways.select(
            "*", F.posexplode("nd_refs").alias("position", "node_id")
        ),
    }
    return {
        name: table.select(*TABLE_COLUMNS[name], *keep)
        for name, table in tables.items()
    }


def parse_numeric_columns(table: DataFrame) -> DataFrame:
    """Parse the numeric columns of a relational table. Unparseable values become null."""
    return table.withColumns(
        {
            name: NUMBER_PARSERS[name](name)
            for name, dtype in table.dtypes
            if name in NUMBER_PARSERS and dtype == "string"
        }
    )


def build_typed_tables(
    elements: DataFrame, keep: Sequence[str] = (), rules: TagRules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Return the tables from ``build_relational_tables`` with their numeric columns parsed."""
    return {
        name: parse_numeric_columns(table)
        for name, table in build_relational_tables(elements, keep, rules).items()
    }
