"""Match URLs against pattern rules, each indexed by its rarest literal token.

A token is a run of letters and digits. A rule can only match a URL that contains all of the rule's
whole tokens, so it is enough to index it by one: the token found in the fewest URLs. Joining on a
URL's tokens yields a few candidate rules, and only their regexes run, however many rules there are.

A rule has these columns:

- ``action``: the verdict for a matching URL, such as ``allow`` or ``block``.
- ``host``: matches that host and its subdomains, case-insensitively.
- ``path``: matches paths with this prefix.
- ``priority``: the matching rule with the highest priority wins. Ties go to the longest rule, then
  the action that sorts last (``block`` beats ``allow``), then the rule that sorts last.

In hosts and paths, ``*`` matches any run of characters and ``^`` matches a token boundary. A
trailing ``|`` in a path anchors it to the end of the URL's path.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup_join

RULE_SCHEMA = "action string, host string, path string, priority int"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = "[a-z0-9]+"
_WHOLE_TOKEN = "(?<![a-z0-9*])[a-z0-9]++(?![*])"
_TOKEN_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Added to every URL's tokens, and used as the index key for rules that have no whole token.
_MATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default_action: str = "allow",
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the winning ``rule``, ``priority`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If no rule
    matches, rule and priority are null and the verdict is ``default_action``.

    Each page produces one row, including duplicates and null ids, and other columns are ignored.
    In a rule, a null host or path matches anything and a null priority is 0; rules with a null
    action are ignored. The index is broadcast if small enough, and shuffle-joined otherwise.
    """

    def extract_url_part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url_col, _HOST_AND_PATH, group), F.lit(""))

    urls_df = pages.select(
        F.col(id_col).alias("page_id"),
        _ascii_lower(extract_url_part(1)).alias("host"),
        extract_url_part(2).alias("path"),
    )
    host_path = F.concat("host", "path")
    keys = urls_df.columns
    # A null join key never matches, leaving exactly one row per page for counting duplicates.
    tokens = F.concat(
        _extract_tokens(host_path, _TOKEN),
        F.array(F.lit(_MATCH_ALL_TOKEN), F.lit(None)),
    )
    url_tokens_df = urls_df.withColumn("origin", F.spark_partition_id())
    url_tokens_df = url_tokens_df.withColumn("token", F.explode(tokens))
    index_df = index_rules(rules, url_tokens_df)
    matched_outcome = F.when(
        F.regexp_like(host_path, F.col("expression")), F.col("outcome")
    )
    # Also group by source partition so that heavily duplicated pages do not cause skew.
    evaluated_df = (
        lookup_join(url_tokens_df, index_df, "token", [*keys, "origin"], "left")
        .groupBy("origin", *keys)
        .agg(
            F.max(matched_outcome).alias("best"),
            F.count_if(F.isnull("token")).alias("copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
    verdict = F.coalesce("best.action", F.lit(default_action)).alias("verdict")
    return evaluated_df.select(*keys, "best.rule", "best.priority", verdict)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule's ``expression``, ``outcome`` and rarest ``token`` in ``url_tokens``."""
    host = _ascii_lower(F.coalesce("host", F.lit("*")))
    path = F.coalesce("path", F.lit(""))
    outcome = F.struct(
        F.coalesce("priority", F.lit(0)).alias("priority"),
        F.length(F.concat(host, path)).alias("length"),
        "action",
        F.concat(host, path).alias("rule"),
    )
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _pattern_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        F.regexp_replace(_pattern_to_regex(path, ".*"), r"\\\|\z", r"\\z"),
    )
    literal_tokens = _extract_tokens(
        F.concat(host, F.lit("^"), path, F.lit("*")), _WHOLE_TOKEN
    )
    rule_tokens_df = rules.where(F.col("action").isNotNull()).select(
        regex.alias("expression"),
        outcome.alias("outcome"),
        F.explode_outer(literal_tokens).alias("token"),
    )
    distinct_tokens_df = rule_tokens_df.select("token").distinct()
    token_counts_df = (
        lookup_join(url_tokens, distinct_tokens_df, "token", url_tokens.columns)
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rule_tokens_df.join(token_counts_df, "token", "left")
        .groupBy("expression", "outcome")
        .agg(
            F.coalesce(F.min(sort_key)["token"], F.lit(_MATCH_ALL_TOKEN)).alias("token")
        )
    )


def _pattern_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return F.replace(
        F.replace(escaped, F.lit("^"), F.lit(_TOKEN_BOUNDARY)),
        F.lit("*"),
        F.lit(wildcard_regex),
    )


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(_ascii_lower(text), F.lit(pattern), 0))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
