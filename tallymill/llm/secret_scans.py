"""Detect and redact credentials, using a random forest to filter out false positives.

High-recall regular expressions generate candidates. The forest then scores each one on its length,
character transitions, dictionary word coverage, document path and surrounding context. The trees
are trained with MLlib and compiled to a SQL expression, so a scan is a single projection of
built-in functions, with no shuffle and no Python on the executors.
"""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.secret_candidates import (
    ISSUER_PREFIXES,
    SECRET_NAME,
    find_candidates,
    packed_length,
    merge_spans,
    replace_spans,
)
from tallymill.session import cached

MAX_TRAINING_ROWS = 100_000
REDACTION = "[SECRET]"

# Common words in identifiers, file names and placeholders.
DICTIONARY = tuple("""
    access account address admin api application auth base buffer build cache change check class
    client code config connection content context count create data database default delete demo
    description document dummy element environment error event example factory false field file
    filter format from function get handler header here home host image index info input insert
    instance internal item key length level line list load local main manager max message method
    model module name network none null number object option output package page param pass password
    path placeholder private process product project property provider public read record redacted
    replace request required resource response result sample secret server service session set
    setting size source start state static status storage string system table target test text time
    token true type undefined update user util value version view window with word write your
    """.split())

# MLlib's random sampling depends on partitioning and row order, so fix both for the bounded sample.
_TRAINING_TASKS = 4
# Each pattern yields one feature: its match count divided by the candidate's length.
_RATIO_FEATURE_PATTERNS = (
    "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+",
    "[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])",
    "[a-z](?=[A-Z])",
    "(?i)[b-df-hj-np-tv-z](?=[aeiou])",
    r"(.)(?=\1)",
    "[0-9]",
    "[A-Z]",
    "[0-9a-fA-F]",
    "[_./-]",
    r"[^\w\s./-]",
)
_VALUE_PATTERNS = (
    "^(?:{}|eyJ|-----BEGIN)".format("|".join(ISSUER_PREFIXES)),
    r"""^(?:[$%<{\[]++[\w. -]++[%>}\]]*+$|[a-z_.]{3,}+[(\[](?:["')]|[a-z_]++[)\],]))""",
)
_PRECEDING_TEXT_PATTERNS = (
    SECRET_NAME + r"\W{1,6}$|://[^\s:/@]*:$",
    r"(?i)(?:sha\d*|md5|hash|sum|digest|commit|etag|id|integrity|version|base64|public.key)"
    r"\W{1,6}$",
    r"""[=:]\s*["']?$""",
)
_EXAMPLE_CONTEXT_PATTERN = r"(?i)\b(?:example|sample|dummy|fake|placeholder)\b(?!\.\w)"
_PATH_PATTERNS = (
    r"(?i)test|example|sample|fixture|mock|docs?/|\.md$",
    r"(?i)\.env|config|settings|credential|secret|\.(?:ya?ml|ini|pem|properties)$",
    r"(?i)lock|\.sum$|\.min\.js$|\.svg$",
)


@dataclass(frozen=True)
class SecretForest:
    """Decision trees as SQL over a feature array ``f``, each voting 1 (secret) or 0."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...] = DICTIONARY


def fit_secret_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    n_trees: int = 25,
    max_depth: int = 9,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on a random sample of at most ``max_rows`` reviewed findings.

    Each finding has a ``value``, the text ``before`` and ``after`` it, a document ``path`` and an
    ``is_secret`` label. Candidates are extracted as they are at scan time, and training uses those
    contained in a secret or overlapping a false positive. Null strings are treated as empty, and
    rows missing a value or label are ignored. With no training examples, the model classifies
    every candidate as a secret.
    """
    columns = "value", "before", "after", "path"
    sample_df = (
        findings.select(
            *columns, F.col("is_secret").cast("boolean").cast("double").alias("label")
        )
        .where("value != '' AND label IS NOT NULL")
        .fillna("")
        .withColumn("draw", F.xxhash64(*columns, "label", F.lit(seed)))
        .orderBy("draw")
        .limit(max_rows)
        .repartition(_TRAINING_TASKS, "draw")
        .sortWithinPartitions("draw")
    )
    start = packed_length(F.col("before"))
    end = packed_length(F.concat("before", "value"))
    candidate = F.col("found")
    is_contained = (start <= candidate["start"]) & (candidate["end"] <= end)
    overlaps = (start < candidate["end"]) & (candidate["start"] < end)
    full_text = F.concat("before", "value", "after")
    candidates_df = sample_df.withColumn("found", F.explode(find_candidates(full_text)))
    labelled_df = candidates_df.where(
        F.when(F.col("label") == 1, is_contained).otherwise(overlaps)
    )
    features = array_to_vector(_extract_features(candidate, F.col("path"), dictionary))
    with cached(labelled_df.select(features.alias("features"), "label")) as examples:
        if examples.count() == 0:
            return SecretForest(("1",), tuple(dictionary))
        classifier = RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            minInstancesPerNode=3,
            featureSubsetStrategy="0.4",
            seed=seed,
        )
        model = classifier.fit(examples)
    return SecretForest(
        tuple(_tree_to_sql(tree.toDebugString) for tree in model.trees),
        tuple(dictionary),
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    text_col: str = "text",
    path: str | None = None,
    threshold: float = 0.5,
    redaction: str = REDACTION,
) -> DataFrame:
    """Scan each text in full and add its ``findings`` and a ``redacted`` copy.

    Each finding has a ``start`` (zero-based character offset), ``length``, ``score`` (fraction of
    trees voting secret) and ``is_secret`` (``score >= threshold``). Overlapping secrets are merged
    into one finding. Rejected candidates separate from any secret are also included for review.
    Null text yields no findings and stays null, and a null path is treated as empty. All rows are
    returned, including duplicates, and existing output columns are overwritten.
    """
    temp_cols = features_col, scored_col, secrets_col = [
        f"_{i}_{uuid.uuid4().hex}" for i in range(3)
    ]
    doc_path = F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")

    def featurize_candidate(candidate: Column) -> Column:
        features = F.array(
            _extract_features(candidate, doc_path, forest.dictionary)
        ).alias("features")
        return F.struct(
            candidate["start"].alias("start"), candidate["end"].alias("end"), features
        )

    def build_finding(span: Column) -> Column:
        start, end = (
            F.shiftright(span[field], 32).cast("int") for field in ("start", "end")
        )
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            span["score"].alias("score"),
            (span["score"] >= threshold).alias("is_secret"),
        )

    score_sql = f"transform(c.features, f -> ({' + '.join(forest.trees)}) / {len(forest.trees)})[0]"
    steps = {
        features_col: F.transform(
            find_candidates(F.col(text_col)), featurize_candidate
        ),
        scored_col: F.expr(
            f"transform({features_col}, c -> struct(c.start, c.end, {score_sql} AS score))"
        ),
        secrets_col: merge_spans(
            F.filter(scored_col, lambda span: span["score"] >= threshold)
        ),
    }
    for name, column in steps.items():
        docs = docs.withColumn(name, column)
    rejected = F.filter(
        merge_spans(F.col(scored_col)), lambda span: span["score"] < threshold
    )
    findings = F.transform(F.sort_array(F.concat(secrets_col, rejected)), build_finding)
    redacted = F.when(
        F.size(secrets_col) > 0,
        replace_spans(F.col(text_col), F.col(secrets_col), redaction),
    )
    output_cols = {
        "findings": findings,
        "redacted": redacted.otherwise(F.col(text_col)),
    }
    return docs.withColumns(output_cols).drop(*temp_cols)


def _extract_features(
    candidate: Column, path: Column, dictionary: Sequence[str]
) -> Column:
    """Build the feature array for a candidate struct with ``value``, ``before`` and ``after``."""
    value = candidate["value"]
    length = F.length(candidate["value"])
    before = candidate["before"]
    context = F.concat_ws(" ", candidate["before"], candidate["after"])
    dictionary_regex = "(?i)" + "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    features = [
        length,
        1 - F.length(F.regexp_replace(value, dictionary_regex, "")) / length,
        *(
            F.regexp_count(value, F.lit(pattern)) / length
            for pattern in _RATIO_FEATURE_PATTERNS
        ),
        *map(value.rlike, _VALUE_PATTERNS),
        *map(before.rlike, _PRECEDING_TEXT_PATTERNS),
        context.rlike(_EXAMPLE_CONTEXT_PATTERN),
        *map(path.rlike, _PATH_PATTERNS),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _tree_to_sql(debug_string: str) -> str:
    """Convert an MLlib tree's debug string (nodes in preorder) to nested SQL ``IF`` calls."""
    nodes = iter(
        re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\d)", debug_string)
    )

    def compile_subtree() -> str:
        feature, threshold, prediction = next(nodes)
        return (
            prediction
            or f"IF(f[{feature}] <= {threshold}D, {compile_subtree()}, {compile_subtree()})"
        )

    return compile_subtree()
