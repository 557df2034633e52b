"""Proposing the stretches of a text that might be credentials, with built-in functions only.

Every shape is sought on its own, so no match can hide another: a key within a URL within an
assignment is proposed as itself. No shape limits the length of a value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 48
SECRET_NAME = (
    "(?i:pass(?:word|wd|phrase)?|pwd|secret|token|key|auth|bearer|credentials?)"
)
# How the keys of well-known issuers begin.
ISSUER_PREFIXES = tuple("""
    AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- xoxb- xoxp- sk_live_ rk_live_ sk- hf_ npm_
    pypi- shpat_ dop_v1_
    """.split())

_KEY_BLOCK = "-----{} [A-Z ]{{0,20}}PRIVATE KEY(?: BLOCK)?-----".format
# A block ends at the next marker, so one that is never closed cannot swallow the text after it.
_KEY_BODY = rf"(?>[\s\S]*?(?={_KEY_BLOCK('(?:BEGIN|END)')}))"
_KNOWN_SECRET_PATTERNS = (
    _KEY_BLOCK("BEGIN") + _KEY_BODY + _KEY_BLOCK("END"),
    r"eyJ[\w-]++\.[\w-]++\.[\w-]++",
    rf"(?:{'|'.join(ISSUER_PREFIXES)})[\w-]{{16,}}+",
)
# A name gets its value by an assignment, as a command-line flag or as a tag.
_ASSIGNMENT_OPERATOR = (
    r"""(?:["']?[ \t]*+(?:=>|:=|[=:])|(?<=-\w{3,24})[ \t]|>)[ \t]*+["'`]?+"""
)
_QUOTED_VALUE = "|".join(rf"(?<={quote})(?:\\.|[^{quote}\r\n])++" for quote in "\"'`")
# A bare value ends at white space, an end tag, a closing quote or the next parameter.
_UNQUOTED_VALUE_END = r"""</|[&;,][A-Za-z_]{2,}+=|["'`][>)\]},;]|["'`,;]{1,3}+(?!\S)"""
_NESTED_SECRET_NAME = rf"""[\w.{{\["'-]*{SECRET_NAME}["']?[ \t]*+[=:]"""
_UNQUOTED_VALUE = (
    rf"""(?<!["'`])(?!=|{_NESTED_SECRET_NAME})(?:(?!{_UNQUOTED_VALUE_END})\S)++"""
)
# Each shape is what leads up to a value, the value, and literals of which any match holds one.
CANDIDATE_PATTERNS = {
    "key block, web token or issued key": (
        "(?<![A-Za-z0-9])",
        "|".join(_KNOWN_SECRET_PATTERNS),
        ("PRIVATE KEY", "eyJ", *ISSUER_PREFIXES),
    ),
    "password in a URL": (r"://[^\s:/@]*+:", r"[^\s/]+(?=@)", "@"),
    "value of a telling name": (
        SECRET_NAME + _ASSIGNMENT_OPERATOR,
        f"{_QUOTED_VALUE}|{_UNQUOTED_VALUE}",
        "=:>-",
    ),
    "innermost value of any other assignment": (
        r"""[=:][ \t]*+["']?""",
        r"""(?!//|=|[\w.-]++(?:=[^\s=]|://))[^\s"'`,;&@]{6,}+""",
        "=:",
    ),
    "long token that is no plain word, URL or name being assigned": (
        r"(?<![\w+/-])",
        r"(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-])|//)[\w+/-]++(?!=[^\s=]{6})={0,2}",
        ("",),
    ),
}
_ALIGNMENT_PADDING = r"""[ \t](?<![ \t]{2})[ \t]++(?=[=:]*+[ \t]*+["']?\z)"""
_CUMSUM_BLOCK_SIZE = 512


def find_candidates(text: Column) -> Column:
    """A struct of ``start, end, value, before, after`` for every match of every shape.

    A place is the ``extent`` of the text up to it. A null text has no candidates.
    """
    text = F.coalesce(text, F.lit(""))

    def of_shape(lead: str, value: str, literals: Sequence[str]) -> Column:
        possible = F.exists(
            F.lit(list(literals)), lambda literal: text.contains(literal)
        )
        return F.when(possible, _find_matches(text, f"{lead}({value})")).otherwise(
            F.array()
        )

    return F.concat(*(of_shape(*shape) for shape in CANDIDATE_PATTERNS.values()))


def packed_length(text: Column) -> Column:
    """The characters of a text in the upper half of a number, and its bytes in the lower."""
    return F.shiftleft(F.length(text).cast("long"), 32) + F.octet_length(text)


def merge_spans(spans: Column) -> Column:
    """Structs of ``start, end, score`` in order, those that overlap made one with the top score."""

    def of_sorted(own: Column, ends: Column) -> Column:
        def union(first: Column, after: Column) -> Column:
            score = F.array_max(F.slice(own, first + 1, after - first)["score"]).alias(
                "score"
            )
            return F.struct(
                own[first]["start"].alias("start"), ends[after - 1].alias("end"), score
            )

        # A span starts a union if all the spans before it have ended.
        opens = F.transform(
            own, lambda one, n: F.when(F.get(ends, n - 1) <= one["start"], n)
        )
        afters = F.array_compact(F.array_append(opens, F.nullifzero(F.size(own))))
        return let(
            afters, lambda at: F.transform(at, lambda a, n: union(_before(at, n), a))
        )

    return let(
        F.sort_array(spans),
        lambda own: let(F.sort_array(own["end"]), lambda ends: of_sorted(own, ends)),
    )


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """The text with a marker for each of some sorted spans that do not overlap."""

    def kept(data: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first, size = (
                at.bitwiseAND(0xFFFFFFFF).cast("int") for at in (start, end - start)
            )
            return F.substr(data, first + 1, size).cast("string")

        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        return F.zip_with(
            starts, F.array_append(spans["start"], packed_length(text)), between
        )

    return F.array_join(let(text.cast("binary"), kept), marker)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often lambdas within it use it."""
    return F.transform(F.array(value), body)[0]


def _before(values: Column, place: Column) -> Column:
    return F.zeroifnull(F.get(values, place - 1))


def _find_matches(text: Column, pattern: str) -> Column:
    def described(parts: Column) -> Column:
        wholes, gaps = parts["wholes"], parts["gaps"]
        strides = F.transform(
            wholes, lambda whole, n: packed_length(gaps[n]) + packed_length(whole)
        )

        def candidate(end: Column, n: Column) -> Column:
            value = parts["values"][n]
            lead = F.left(wholes[n], F.length(wholes[n]) - F.length(value))
            # With single blanks around an aligned assignment, its name stays near the value.
            before = F.concat_ws("", F.get(wholes, n - 1), gaps[n], lead)
            before = F.right(
                F.regexp_replace(before, _ALIGNMENT_PADDING, " "), F.lit(CONTEXT_CHARS)
            )
            return F.struct(
                (end - packed_length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
                before.alias("before"),
                F.left(gaps[n + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            )

        return F.transform(_cumulative_sums(strides), candidate)

    def if_any(wholes: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(pattern), 1).alias("values")
        parts = F.struct(
            wholes.alias("wholes"), values, F.split(text, pattern).alias("gaps")
        )
        return F.when(F.size(wholes) > 0, let(parts, described)).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), if_any)


def _cumulative_sums(numbers: Column) -> Column:
    """Cumulative sums, in blocks because appending to an array copies it."""
    zero = F.lit(0).cast("long")

    def block_from(first: Column) -> Column:
        earlier = F.aggregate(
            F.slice(numbers, 1, first), zero, lambda total, n: total + n
        )
        sums = F.aggregate(
            F.slice(numbers, first + 1, _CUMSUM_BLOCK_SIZE),
            F.array(earlier),
            lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n),
        )
        return F.slice(sums, 2, _CUMSUM_BLOCK_SIZE)

    return F.flatten(
        F.transform(
            F.sequence(F.lit(0), F.size(numbers), F.lit(_CUMSUM_BLOCK_SIZE)), block_from
        )
    )
