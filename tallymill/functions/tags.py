"""Validation and cleaning rules for the ``(k, v)`` tags of OpenStreetMap elements."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.categories import recode

NAME_KEY = "name"
ENGLISH_NAME_KEY = "name:en"
POSTCODE_KEY = "addr:postcode"
STREET_KEY = "addr:street"
DEFAULT_NAMESPACE = "regular"

# Corrections for mistyped postcodes, and prefixes of postcodes outside the region.
POSTCODE_FIXES = {"10089": "110089"}
FOREIGN_POSTCODE_PREFIXES = ("2",)

# Maps abbreviated language keys to their expanded forms. The mixed case is intentional.
LANGUAGE_KEYS = {
    "name:en": "name:english",
    "name:hi": "name:hindi",
    "name:de": "name:German",
    "name:ja": "name:japanese",
    "name:ko": "name:korean",
    "name:ru": "name:Russian",
    "name:kn": "name:kannada",
}

# Regex patterns for classifying tag keys. The first match takes precedence.
KEY_CLASSES = {
    "lower": r"\A[a-z_]*\z",
    "lower_colon": r"\A[a-z_]*:[a-z_]*\z",
    "problemchars": r"""[ \t\r\n=+/&<>;'"?%#$@,.]""",
}


@dataclass(frozen=True)
class TagRules:
    """Tag cleaning rules for one region. Language keys are expanded on nodes only."""

    postcode_key: str = POSTCODE_KEY
    postcode_fixes: Mapping[str, str] = field(default_factory=POSTCODE_FIXES.copy)
    foreign_prefixes: Sequence[str] = FOREIGN_POSTCODE_PREFIXES
    language_keys: Mapping[str, str] = field(default_factory=LANGUAGE_KEYS.copy)
    drop_duplicate_names: bool = False

    def is_foreign_postcode(self, key: Column, value: Column) -> Column:
        """Check whether the tag is a postcode outside the region. Never returns null."""
        has_foreign_prefix = F.lit(False)
        for prefix in self.foreign_prefixes:
            has_foreign_prefix |= value.startswith(prefix)
        return (
            key.eqNullSafe(self.postcode_key) & value.isNotNull() & has_foreign_prefix
        )

    def is_bad_postcode(self, key: Column, value: Column) -> Column:
        """Check whether the tag is a postcode that is missing, mistyped or outside the region."""
        is_invalid = value.isNull() | value.isin("", *self.postcode_fixes)
        return (
            key.eqNullSafe(self.postcode_key) & is_invalid
        ) | self.is_foreign_postcode(key, value)

    def corrected_value(self, key: Column, value: Column) -> Column:
        """Return the tag value with known postcode typos corrected."""
        return F.when(
            key == self.postcode_key, recode(value, self.postcode_fixes)
        ).otherwise(value)

    def corrected_key(self, element_type: Column, key: Column) -> Column:
        """Return the tag key, expanding its language code if the element is a node."""
        return F.when(
            element_type == "node", recode(key, self.language_keys)
        ).otherwise(key)


DEFAULT_RULES = TagRules()


def is_duplicate_name(key: Column, value: Column, tags: Column) -> Column:
    """Check whether the tag is a name equal to an English name in ``tags``. Never returns null."""
    english_tag = F.struct(F.lit(ENGLISH_NAME_KEY).alias("k"), value.alias("v"))
    return (
        key.eqNullSafe(NAME_KEY)
        & value.isNotNull()
        & F.array_contains(tags, english_tag).eqNullSafe(True)
    )


def namespace(key: Column) -> Column:
    """Return the part of a key before the first colon, or ``regular`` if there is no colon."""
    return F.when(key.contains(":"), F.substring_index(key, ":", 1)).otherwise(
        DEFAULT_NAMESPACE
    )


def local_key(key: Column) -> Column:
    """Return the part of a key after the first colon, or the whole key if there is no colon."""
    return F.substr(key, F.instr(key, ":") + 1)


def has_problem_characters(key: Column) -> Column:
    """Check whether a key contains whitespace or punctuation unsuitable for a column name."""
    return key.rlike(KEY_CLASSES["problemchars"])


def key_class(key: Column) -> Column:
    """Return the first class in ``KEY_CLASSES`` that matches the key, or ``other``."""
    matches = [
        F.when(key.rlike(pattern), name) for name, pattern in KEY_CLASSES.items()
    ]
    return F.coalesce(*matches, F.lit("other"))


def street_type(street: Column) -> Column:
    """Extract the last word of a street name, stripping leading non-word characters."""
    last_word = F.substring_index(F.translate(street, "\t\r\n", "   "), " ", -1)
    return F.regexp_replace(last_word, r"\A[^\p{L}\p{N}_]+", "")
