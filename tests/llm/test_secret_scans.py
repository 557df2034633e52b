"""Test that secrets are detected and redacted while similar non-secrets are left unchanged."""

import random
import re
import string
from statistics import fmean

import pytest
import regex
from pyspark.sql import functions as F

from tallymill.llm import reports, secret_scans
from tallymill.llm.secret_candidates import CONTEXT_CHARS, CANDIDATE_PATTERNS
from tallymill.llm.secret_scans import REDACTION, fit_secret_forest, scan_secrets
from tallymill.llm.starter_findings import generate_synthetic_findings
from tests.support import plan_of


def make_random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    """Return a random string seeded by its length. All credentials in this file are fake."""
    return "".join(random.Random(length).choices(alphabet, k=length))


SECRETS = {
    "log in with password={} today": make_random_string(18, "0123456789abcdef"),
    'API_TOKEN = "{}"': make_random_string(40, "0123456789abcdef"),
    "AWS_SECRET_ACCESS_KEY={}": make_random_string(40),
    "é😀 then {} opens it": "AKIA" + make_random_string(16, string.ascii_uppercase),
    "use {}.": "ghp_" + make_random_string(36),
    "postgres://admin:{}@db.invalid/main": make_random_string(14),
    "Authorization: Bearer {}": make_random_string(44),
}
NON_SECRETS = [
    f"commit {make_random_string(40, '0123456789abcdef')} fixes it",
    "password=${DATABASE_PASSWORD}",
    'api_key = "your_api_key_here"',
    "see request_handler_factory and src/main/resources/config2",
    "order 4929173650284716, Note: UNGEHEUERLICHKEITEN",
    "id: 3f2b8c1e-9d4a-4e7b-a6c5-0f1e2d3c4b5a",
]
# Templates that nest or quote a secret, mapped to the secret's (prefix, alphabet, length).
ALPHANUMERIC_CHARS = string.ascii_letters + string.digits
CHARS_WITH_PUNCTUATION = ALPHANUMERIC_CHARS + string.punctuation.replace(
    '"', ""
).replace("\\", "")
SECRET_TEMPLATES = {
    "env: AWS_KEY={}": ("AKIA", string.ascii_uppercase + string.digits, 16),
    "DATABASE_URL=postgres://admin:{}@database.invalid/application": (
        "",
        ALPHANUMERIC_CHARS,
        14,
    ),
    "db://admin:{}@db.invalid": ("", ALPHANUMERIC_CHARS, 300),
    "url: https://h.invalid/api/user/list?token={}&page=2": (
        "ghp_",
        ALPHANUMERIC_CHARS,
        36,
    ),
    'password = "{}"': ("", CHARS_WITH_PUNCTUATION, 16),
    'auth: {{"password": "{}", "é": 1}}': ("", CHARS_WITH_PUNCTUATION + " ", 16),
    "<password>{}</password>": ("", ALPHANUMERIC_CHARS, 14),
    "login --password {} --verbose": ("", ALPHANUMERIC_CHARS, 14),
}


def make_fake_secrets(template: str, count: int) -> list[str]:
    rng, (prefix, alphabet, length) = (
        random.Random(template),
        SECRET_TEMPLATES[template],
    )
    return [
        template.format(prefix + "".join(rng.choices(alphabet, k=length)))
        for _ in range(count)
    ]


def scan_secrets_reference(text: str, forest) -> tuple[str, float]:
    """Return the redacted text and highest candidate score, computed in plain Python."""

    def count_matches(pattern: str, substring: str) -> int:
        return len(regex.findall(pattern, substring, regex.ASCII))

    dictionary_pattern = "(?i)" + "|".join(
        sorted(forest.dictionary, key=len, reverse=True)
    )
    trees = compile(f"[{', '.join(forest.trees).replace('D,', ',')}]", "trees", "eval")
    redacted_positions, scores = set(), [0.0]
    for prefix_pattern, value_pattern, _ in CANDIDATE_PATTERNS.values():
        for match in regex.finditer(
            f"{prefix_pattern}({value_pattern})", text, regex.ASCII
        ):
            value, before = match[1], text[: match.start(1)][-CONTEXT_CHARS:]
            features = [
                len(value),
                1 - len(regex.sub(dictionary_pattern, "", value)) / len(value),
                *(
                    count_matches(pattern, value) / len(value)
                    for pattern in secret_scans._RATIO_FEATURE_PATTERNS
                ),
                *(
                    count_matches(pattern, value) > 0
                    for pattern in secret_scans._VALUE_PATTERNS
                ),
                *(
                    count_matches(pattern, before) > 0
                    for pattern in secret_scans._PRECEDING_TEXT_PATTERNS
                ),
                *[0] * (1 + len(secret_scans._PATH_PATTERNS)),
            ]
            votes = eval(
                trees,
                {
                    "f": features,
                    "IF": lambda cond, if_true, if_false: if_true if cond else if_false,
                },
            )
            scores.append(fmean(votes))
            redacted_positions.update(
                range(*match.span(1)) if scores[-1] >= 0.5 else []
            )
    masked = "".join(
        "\0" if pos in redacted_positions else char for pos, char in enumerate(text)
    )
    return re.sub("\0+", REDACTION, masked), max(scores)


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def test_redacts_secrets_and_preserves_non_secrets(table, forest):
    expected = {
        template.format(secret): template.format(REDACTION)
        for template, secret in SECRETS.items()
    }
    expected |= {text: text for text in NON_SECRETS}
    rows = scan_secrets(
        table("text string", [(text,) for text in expected]), forest
    ).collect()
    assert {row.text: row.redacted for row in rows} == expected
    assert all(row.findings for row in rows)
    detected = [
        row.text[f.start :][: f.length]
        for row in rows
        for f in row.findings
        if f.is_secret
    ]
    assert detected == list(SECRETS.values())


def test_fully_redacts_secrets_in_nested_values_quotes_tags_and_cli_flags(
    table, forest
):
    texts = [
        (template, text)
        for template in SECRET_TEMPLATES
        for text in make_fake_secrets(template, 100)
    ]
    rows = scan_secrets(table("frame string, text string", texts), forest).collect()
    recalls = {
        template: fmean(
            row.redacted == template.format(REDACTION)
            for row in rows
            if row.frame == template
        )
        for template in SECRET_TEMPLATES
    }
    assert min(recalls.values()) >= 0.95, recalls
    assert all(row.redacted in (row.text, row.frame.format(REDACTION)) for row in rows)


def test_redactions_and_scores_match_python_reference(table, forest):
    texts = [
        text for template in SECRET_TEMPLATES for text in make_fake_secrets(template, 5)
    ] + NON_SECRETS
    texts += [template.format(secret) for template, secret in SECRETS.items()]
    for row in scan_secrets(table("text string", zip(texts)), forest).collect():
        max_score = max(finding.score for finding in row.findings)
        assert (row.redacted, max_score) == scan_secrets_reference(row.text, forest)


def test_classification_ignores_whitespace_before_value(table, forest):
    # This is a fake password for testing.
    password = "Hunter22!"
    paddings = [" ", "   ", "\t", " \t\t ", " " * 5000]
    lines = (
        "password ={0}%s",
        "password{0}={0}%s",
        "password:{0}%s",
        'password{0}={0}"%s" # db',
    )
    templates = [line.format(padding) for line in lines for padding in paddings]
    texts = [
        (template % value,)
        for value in (password, "${DB_PASSWORD}")
        for template in templates
    ]
    rows = scan_secrets(table("text string", texts), forest).collect()
    for template, row in zip(templates, rows):
        assert row.redacted == template % REDACTION
        assert [(f.start, f.length) for f in row.findings] == [
            (template.index("%"), len(password))
        ]
    assert all(
        row.findings and row.redacted == row.text for row in rows[len(templates) :]
    )


def test_long_private_key_block_is_a_single_finding(table, forest):
    # This is a fake key for testing.
    begin = "-----BEGIN RSA PRIVATE KEY-----"
    end = "-----END RSA PRIVATE KEY-----"
    key = "\n".join([begin, *re.findall(".{64}", make_random_string(256_000)), end])
    templates = [
        "see\n%s\nabove",
        "key:\t\t%s",
        f"a file opens with {begin} like this\n%s",
    ]
    docs = table("text string", [(template % key,) for template in templates])
    rows = scan_secrets(docs, forest).collect()
    assert [row.redacted for row in rows] == [
        template % REDACTION for template in templates
    ]
    assert all(
        [finding.length for finding in row.findings] == [len(key)] for row in rows
    )


def test_forest_is_accurate_on_held_out_findings(spark, forest):
    docs = spark.createDataFrame(
        generate_synthetic_findings(spark, 40, seed=1).toArrow()
    )
    docs = docs.withColumn("text", F.concat("before", "value", "after"))
    rows = scan_secrets(docs, forest, path="path").collect()
    assert fmean(REDACTION in row.redacted for row in rows if row.is_secret) > 0.95
    assert fmean(REDACTION in row.redacted for row in rows if not row.is_secret) < 0.05


def test_handles_null_empty_long_and_duplicate_rows_with_column_name_collisions(
    table, forest
):
    line = f"token={make_random_string(32)} and more\n"
    rows = [
        (None, None, 1),
        ("", None, 1),
        (line * 1500, None, 1),
        (line * 1500, None, 1),
    ]
    docs = table("text string, path string, findings int", rows)
    null, empty, long, duplicate = scan_secrets(docs, forest, path="path").collect()
    assert (null.findings, null.redacted, empty.findings, empty.redacted) == (
        [],
        None,
        [],
        "",
    )
    assert long == duplicate and long.redacted == f"token={REDACTION} and more\n" * 1500
    assert [finding.start for finding in long.findings] == list(
        range(6, len(long.text), len(line))
    )


def test_untrained_forest_treats_every_candidate_as_secret(table):
    schema = "value string, before string, after string, path string, is_secret boolean"
    untrained = fit_secret_forest(
        table(schema, [(None, "", "", "", True), ("x", *[None] * 4)])
    )
    scanned = scan_secrets(table("text string", [("name: anything",)]), untrained)
    assert scanned.first().redacted == f"name: {REDACTION}"


def test_report_detects_corpus_credentials_without_python_udfs(
    spark, corpus_dir, documents
):
    result = reports.secret_findings(spark, corpus_dir)
    secret_pattern = re.compile(
        r'(?i)(?<=password=)\w{18}|(?<=token = ")\w{40}|AKIA\w{16}'
    )
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    for row in rows:
        text = documents[row.doc_id]["text"]
        assert row.n_secrets == len(secret_pattern.findall(text or ""))
        assert (
            not secret_pattern.search(row.redacted)
            if row.n_secrets
            else row.redacted == text
        )
    assert (
        0 < sum(row.n_secrets for row in rows) < sum(row.n_candidates for row in rows)
    )
    assert not re.search("Python|Pandas|Arrow|Exchange|RDD", plan_of(result))
