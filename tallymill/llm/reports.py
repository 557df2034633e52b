"""Reports that run each corpus operator on a full table with production settings.

``data_dir`` contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url), ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id, text) as
``<name>.parquet``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.alignment import align_documents, count_links
from tallymill.llm.inverted_index import build_index
from tallymill.llm.jaccard_join import JaccardJoin
from tallymill.llm.language_id import fit_language_model, identify_languages
from tallymill.llm.lexical_search import search_index
from tallymill.llm.license_rules import RULES, VERSIONED, parse_rules
from tallymill.llm.licenses import scan_licenses
from tallymill.llm.mixing import mix_sources
from tallymill.llm.packing import pack_documents
from tallymill.llm.quality import fit_quality_model, score_quality
from tallymill.llm.secret_scans import fit_secret_forest, scan_secrets
from tallymill.llm.starter_findings import generate_synthetic_findings
from tallymill.llm.substring_dedup import remove_repeated_passages
from tallymill.llm.token_counts import count_tokens
from tallymill.llm.tokenizer import load_tokenizer
from tallymill.llm.tokenizer_pair import load_tokenizer_pair
from tallymill.llm.top_k import quantize, top_k_search
from tallymill.llm.url_filters import RULE_SCHEMA, apply_url_rules
from tallymill.session import small_table
from tallymill.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
CONTEXT_TOKENS = 2048
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"

# Site-specific rules take precedence over the general patterns below.
SITE_PRIORITY = 1
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Hostname keywords for gambling, pharma spam and adult sites, and paths with no prose content.
SPAM_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "porn",
    "xxx",
    "warez",
)
NON_PROSE_PATHS = (
    "/wp-admin/",
    "/wp-login.php",
    "/cart|",
    "/*.exe|",
    "/*.zip|",
    "/*.jpg|",
)

# License phrases that are always reported, even when they overlap other matches.
BASE_LICENSE_RULES = parse_rules(
    VERSIONED,
    """
    mit       mit     under the mit license
    apache-2  apache  apache license version 2
    cc-by-nc  nc      cc by nc
    """,
)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how much fits in one context window."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer = load_tokenizer(spark, TOKENIZER)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts_df = count_tokens(docs.select("doc_id", "text"), tokenizer, CONTEXT_TOKENS)
    return counts_df.select(
        "doc_id", n_bytes, "n_tokens", over_limit, "fit_chars", "fit_tokens"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document span a slot in a data mix that downweights oversized sources."""
    spans = mix_sources(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    return spans.drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, by site ``rule`` first, then general ``pattern``."""
    rules = [
        *((*rule, SITE_PRIORITY) for rule in SITE_RULES),
        *(("block", f"*^{word}^*", "", 0) for word in SPAM_HOST_WORDS),
        *(("block", "*", path, 0) for path in NON_PROSE_PATHS),
    ]
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages"), small_table(spark, rules, RULE_SCHEMA)
    )
    is_site_rule = F.col("priority") == SITE_PRIORITY
    rule = F.col("rule")
    site_rule = F.when(is_site_rule, rule).alias("rule")
    pattern = F.when(~is_site_rule, rule).alias("pattern")
    return verdicts_df.select("page_id", "host", "path", site_rule, "verdict", pattern)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner-product neighbours of every 20th embedding, quantized to 1/64."""
    vector = quantize(F.col("embedding"), 64).alias("vector")
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k_search(vectors_df, vectors_df.where(F.col("vec_id") % 20 == 0), 20)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% ``held_out`` split.

    Documents with a null id are never held out.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    ).eqNullSafe(0)
    predictions_df = identify_languages(
        docs.drop("lang"), fit_language_model(docs.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base-rule match positions and all detected licenses."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_matches = F.filter(
        "detections", lambda match: match["rule"] < len(BASE_LICENSE_RULES)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(docs, [*BASE_LICENSE_RULES, *RULES]).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(F.concat(base_matches["label"], "labels")).alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality probability and filter decision."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "probability")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding counts, secret spans (``start:length``) and redacted text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    secrets = F.filter("findings", lambda finding: finding["is_secret"])
    spans = F.transform(
        secrets, lambda secret: F.concat_ws(":", secret["start"], secret["length"])
    )
    return scan_secrets(
        docs, fit_secret_forest(generate_synthetic_findings(spark)), path="source"
    ).select(
        "doc_id",
        F.size("findings").cast("long").alias("n_candidates"),
        F.size(secrets).cast("long").alias("n_secrets"),
        F.array_join(spans, ",").alias("secret_spans"),
        F.coalesce(F.array_max("findings.score"), F.lit(0.0)).alias("score"),
        "redacted",
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25 (k1=2, b=0.5)."""
    index = build_index(read_table(spark, data_dir, "documents"))
    items = read_table(spark, data_dir, "benchmark")
    ranked_df = search_index(
        index, items, 50, key="item_id", k1_tenths=20, b_percent=50
    )
    return ranked_df.withColumnRenamed("query_id", "item_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier text, and hash the remainder."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and hash the alignment groups."""
    docs = read_table(spark, data_dir, "documents")
    tokenizers = load_tokenizer_pair(spark, *ALIGNED_TOKENIZERS)
    aligned_df = align_documents(docs, tokenizers, count_links(docs, tokenizers))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned_df.withColumn("groups_sha256", digest).drop("groups")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    return pack_with_production_settings(read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def pack_with_production_settings(
    docs: DataFrame, order: Sequence[str | Column] = ()
) -> DataFrame:
    """Pack documents using production settings, returning pieces with token ids and checksums."""
    pieces = pack_documents(
        docs, load_tokenizer(docs.sparkSession, TOKENIZER), END_ID, order=order
    )
    return pieces.select(
        *pieces.columns[:3], F.crc32("ids").alias("ids_crc32"), *pieces.columns[3:]
    )
