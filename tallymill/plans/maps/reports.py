"""Reports on data quality, contributors and places in the stored map tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.tags import ENGLISH_NAME_KEY, NAME_KEY, TagRules
from tallymill.operators.maps import audit, contributors, places, shaping, validation
from tallymill.session import new_scratch_path, spread
from tallymill.sources import releases
from tallymill.sources.tables import read_table, write_table
from tallymill.sources.xml_files import count_element_names


def _read_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_elements")


def map_xml_element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count XML elements by name to profile the structure of unfamiliar files."""
    documents = read_table(spark, data_dir, "map_files").select("file_id", "xml_text")
    content = F.col("xml_text").cast("binary").alias("content")
    return count_element_names(spread(documents, "file_id").select(content))


def map_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw tags for duplicate names, abbreviated language keys and postcodes in use."""
    return audit.audit_tags(_read_elements(spark, data_dir))


def map_name_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the individual name tags counted in the audit, for inspection."""
    return audit.list_name_tags(_read_elements(spark, data_dir))


def map_element_errors(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List schema violations in nodes and ways. With ``strict``, raise an error if any exist."""
    validated_df = validation.with_violations(_read_elements(spark, data_dir))
    if strict:
        validation.require_valid(validated_df)
    return validation.list_violations(validated_df, ["element_no"])


def map_name_tag_dedupe(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Deduplicate name tags, publish the cleaned elements and return the remaining name tags."""
    deduplicated_df = shaping.drop_duplicate_names(_read_elements(spark, data_dir))
    with releases.publishing(
        spark, output_folder or new_scratch_path(spark, "map-names")
    ) as release:
        written_df = write_table(deduplicated_df, release, "map_elements")
    return (
        written_df.select("element_no", F.inline(F.arrays_zip("tag_indexes", "tags")))
        .select(
            "element_no", F.col("tag_indexes").alias("tag_index"), "tags.k", "tags.v"
        )
        .where(F.col("k").isin(NAME_KEY, ENGLISH_NAME_KEY))
    )


def map_clean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three cleaning rules to node and way tags, recording which correction applied."""
    elements = shaping.filter_nodes_and_ways(_read_elements(spark, data_dir))
    rules = TagRules(drop_duplicate_names=True)
    return shaping.clean_tags(elements, ["element_no", "kind", "id"], rules).select(
        "element_no", "tag_index", "kind", "id", "type", "key", "value", "correction"
    )


def map_tag_key_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tag keys by class: plain, namespaced, problematic or other."""
    return audit.count_key_classes(_read_elements(spark, data_dir))


def map_street_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count street names by their last word to reveal abbreviations and misspellings."""
    return audit.count_street_types(_read_elements(spark, data_dir))


def map_top_values_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent values per tag key, for nodes and for ways."""
    return audit.top_values_per_key(_read_elements(spark, data_dir))


def approx_map_key_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values and contributors per tag key."""
    return audit.estimate_key_cardinalities(_read_elements(spark, data_dir))


def approx_map_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of frequent key-value pairs, at a threshold of 0.1% of all tags."""
    return audit.estimate_frequent_tags(_read_elements(spark, data_dir))


def map_contributor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all contributors by the number of nodes and ways they contributed."""
    return contributors.rank_contributors(_read_elements(spark, data_dir))


def map_contributor_tag_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid tag keys and postcodes by contributor."""
    return contributors.compute_tag_quality(_read_elements(spark, data_dir))


def map_amenity_tag_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent religions, cuisines and names per amenity type."""
    return places.rank_amenity_details(_read_elements(spark, data_dir))


def map_cuisine_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count restaurant cuisines per 0.1-degree grid cell."""
    return places.count_cuisines_by_area(_read_elements(spark, data_dir))


def map_way_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each way's broken node references and bounding box."""
    return places.summarize_ways(_read_elements(spark, data_dir))
