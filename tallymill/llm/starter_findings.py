"""Synthetic labelled findings to bootstrap the secret classifier until reviewed findings exist.

All values are randomly generated, and none is a real credential. Secrets and common false positives
appear in the same kinds of context, so that no single feature determines the label.
"""

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.secret_candidates import ISSUER_PREFIXES
from tallymill.llm.secret_scans import DICTIONARY

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_PUNCTUATION = "!#$%&()*+,-./:;<=>?@[]^_{|}~"
_SECRET_NAMES = (
    "password passwd pwd db_pass secret client_secret token access_token api_key auth"
)
_HARMLESS_NAMES = (
    "sha256 md5 checksum commit digest etag request_id integrity version public_key"
)
_ASSIGNMENTS = "=", "=", ' = "', " = ", ": ", '": "', "='", ":"
_PLACEHOLDERS = (
    "${%s}",
    "<%s>",
    "{{%s}}",
    "[%s]",
    "your_%s_here",
    "get_%s()",
    "self.%s",
    "%s",
)
_SYLLABLES = "an ar be ble ch con de ea en er ge ing ion la ment nd on ou que re sch st te th ung"
_ORDINARY_PATHS = (
    "",
    "",
    "",
    "web",
    "src/client.py",
    "app/main.js",
    ".env",
    "config/app.yaml",
)
_SAMPLE_PATHS = "tests/test_login.py", "docs/setup.md", "examples/demo.js"
_GENERATED_PATHS = "package-lock.json", "go.sum", "static/logo.svg"

_FINDING_SCHEMA = (
    "struct<value: string, before: string, path: string, is_secret: boolean>"
)
# Each template lists the columns to sample a finding's value, preceding context and path from.
_GENERAL_CONTEXTS = "prose prose secret_name other_name"
_BENIGN_CONTEXTS = "prose prose harmless_name other_name"
_RANDOM_KEY_TYPES = "hexadecimal hexadecimal scrambled random_password"
_SECRET_TEMPLATES = (
    (_RANDOM_KEY_TYPES, "secret_name", "any_path"),
    ("short_hexadecimal", "secret_name", "any_path"),
    ("chosen_password", "secret_name", "any_path"),
    ("plain_password", "secret_name", "any_path"),
    ("punctuated_password", "secret_name", "any_path"),
    (f"{_RANDOM_KEY_TYPES} chosen_password plain_password", "url_user", "any_path"),
    ("scrambled", "prose header", "any_path"),
    ("access_key", _GENERAL_CONTEXTS, "any_path"),
    ("issued_key", _GENERAL_CONTEXTS, "any_path"),
    ("web_token key_block", _GENERAL_CONTEXTS, "any_path"),
)
_FALSE_POSITIVE_TEMPLATES = (
    ("hexadecimal", _BENIGN_CONTEXTS, "any_path"),
    ("scrambled", "harmless_name", "any_path"),
    ("scrambled", _BENIGN_CONTEXTS, "generated_path"),
    ("unique_id number", _BENIGN_CONTEXTS, "any_path"),
    ("long_word", _BENIGN_CONTEXTS, "any_path"),
    ("identifier", _GENERAL_CONTEXTS, "any_path"),
    ("placeholder placeholder masked", "secret_name", "any_path"),
    ("word short_word small_number phrase", "secret_name", "any_path"),
    (_RANDOM_KEY_TYPES, "example_name", "sample_path"),
)


def generate_synthetic_findings(
    spark: SparkSession, rows_per_template: int = 400, seed: int = 0
) -> DataFrame:
    """Generate labelled findings from each template, in the schema ``fit_secret_forest`` takes."""
    rng = _Draws(seed)
    df = spark.range(0, rows_per_template, 1, 1).withColumns(
        _generate_base_columns(rng)
    )
    df = df.withColumns(_generate_values(rng) | _generate_contexts(rng))

    def choose_column(names: str) -> Column:
        return rng.choice(list(map(F.col, names.split())))

    finding_structs = [
        F.struct(*map(choose_column, template), F.lit(label)).cast(_FINDING_SCHEMA)
        for label, templates in (
            (True, _SECRET_TEMPLATES),
            (False, _FALSE_POSITIVE_TEMPLATES),
        )
        for template in templates
    ]
    before = F.col("before")
    suffix = (
        F.when(before.contains("://"), "@host/main")
        .when(before.endswith(">"), "</end>")
        .otherwise(F.regexp_extract(before, "[\"']$", 0))
    )
    findings = df.select(F.inline(F.array(*finding_structs)), "prose")
    return findings.withColumn("after", F.concat_ws(" ", suffix, "prose")).drop("prose")


def _generate_base_columns(rng: "_Draws") -> dict[str, Column]:
    syllables = _SYLLABLES.split()
    return {
        **{name: rng.choice(DICTIONARY) for name in ("word", "second", "third")},
        "short_word": rng.run(syllables, 2, 4),
        "long_word": rng.any_case(rng.run(syllables, 3, 12)),
        "prose": F.format_string(
            "%s %s ", rng.choice(DICTIONARY[:40]), rng.run(syllables, 1, 4)
        ),
        "assignment": rng.choice(_ASSIGNMENTS),
        "hexadecimal": rng.any_case(rng.run(_HEX, 12, 64)),
        "short_hexadecimal": rng.any_case(rng.run(_HEX, 12, 40)),
        "scrambled": rng.choice(
            [rng.run(_BASE62, 20, 64), rng.run(_BASE62 + "+/", 24, 88)]
        ),
        "random_password": rng.run(_BASE62 + "!#%*", 8, 20),
        "plain_password": rng.run(_BASE62, 8, 20),
        "punctuated_password": rng.run(_BASE62 + _PUNCTUATION, 8, 24),
        "small_number": rng.run(string.digits, 1, 3),
        "number": rng.run(string.digits, 6, 24),
    }


def _generate_values(rng: "_Draws") -> dict[str, Column]:
    word = F.col("word")
    digits = rng.run(string.digits, 2, 4)
    name = rng.choice(
        [word, F.concat(word, "second"), F.concat_ws("_", word, "second")]
    )
    key_body = rng.choice([F.col("scrambled"), F.col("hexadecimal")])
    pem_boundary = "-----{} PRIVATE KEY-----".format
    identifiers = [
        rng.any_case(F.concat_ws("_", word, "second", "third")),
        F.concat(
            word, F.initcap("second"), F.initcap("third"), rng.choice(["", "2", "64"])
        ),
        F.concat_ws("/", word, "second", F.concat("third", digits)),
        F.concat_ws("-", word, "short_word", "third"),
    ]
    return {
        "access_key": F.concat(
            rng.choice(ISSUER_PREFIXES[:2]), F.upper(rng.run(_BASE62, 16, 16))
        ),
        "issued_key": F.concat(rng.choice(ISSUER_PREFIXES[2:]), key_body),
        "chosen_password": F.concat(F.initcap("short_word"), digits, rng.choice("!#*")),
        "web_token": F.format_string(
            "eyJ%s.%s.%s",
            *(rng.run(_BASE62, 20, max_length) for max_length in (40, 120, 50)),
        ),
        "key_block": F.format_string(
            f"{pem_boundary('BEGIN')}\n%s\n{pem_boundary('END')}",
            rng.run(_BASE62 + "+/", 20, 300),
        ),
        "phrase": F.concat_ws(" ", F.initcap(word), "short_word", "second", "third"),
        "identifier": rng.choice(identifiers),
        "placeholder": F.replace(
            rng.choice(_PLACEHOLDERS), F.lit("%s"), rng.any_case(name)
        ),
        "masked": F.repeat(rng.choice("xX*0"), rng.below(24) + 6),
        "unique_id": F.concat_ws("-", *(rng.run(_HEX, n, n) for n in (8, 4, 4, 4, 12))),
    }


def _generate_contexts(rng: "_Draws") -> dict[str, Column]:
    secret_name = rng.any_case(rng.choice(_SECRET_NAMES.split()))
    separator = rng.choice([F.col("assignment"), " "])
    alt_prefixes = [
        F.format_string(template, secret_name) for template in ("<%s>", "--%s ")
    ]
    secret_prefix = rng.choice(
        [*[F.concat(secret_name, "assignment")] * 3, rng.choice(alt_prefixes)]
    )
    return {
        "secret_name": F.concat("prose", secret_prefix),
        "example_name": F.concat(F.lit("example "), "prose", secret_name, "assignment"),
        "harmless_name": F.concat(
            "prose", rng.choice(_HARMLESS_NAMES.split()), separator
        ),
        "other_name": F.concat(F.rtrim("prose"), "assignment"),
        "url_user": F.format_string("db://%s:", "word"),
        "header": F.lit("Authorization: Bearer "),
        "any_path": rng.choice([*_ORDINARY_PATHS, rng.choice(_SAMPLE_PATHS)]),
        "sample_path": rng.choice(_SAMPLE_PATHS),
        "generated_path": rng.choice(_GENERATED_PATHS),
    }


class _Draws:
    """Generator of independent random columns, deterministic given the seed and the row ``id``."""

    def __init__(self, seed: int):
        self._streams = count(seed << 16)

    def below(self, bound: int, *salts: Column) -> Column:
        return F.pmod(
            F.xxhash64("id", F.lit(next(self._streams)), *salts), F.lit(bound)
        ).cast("int")

    def choice(self, options: Sequence[Column | str], *salts: Column) -> Column:
        if all(isinstance(option, str) for option in options):
            options_array = F.split(F.lit("\t".join(options)), "\t")
        else:
            options_array = F.array(*map(F.lit, options))
        return F.get(options_array, self.below(len(options), *salts))

    def run(self, parts: Sequence[str], min_parts: int, max_parts: int) -> Column:
        positions = F.sequence(
            F.lit(1), self.below(max_parts - min_parts + 1) + min_parts
        )
        return F.array_join(
            F.transform(positions, lambda pos: self.choice(parts, pos)), ""
        )

    def any_case(self, text: Column) -> Column:
        return F.when(self.below(4) == 0, F.upper(text)).otherwise(text)
