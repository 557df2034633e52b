"""Test token-indexed URL filtering against evaluating every rule on every URL."""

import random
import re

import pytest

from tallymill.llm.url_filters import RULE_SCHEMA, index_rules, apply_url_rules
from tallymill.session import small_table
from tests.support import assert_same_rows


def fits(pattern: str, text: str, pos: int, full_match: bool) -> bool:
    if not pattern or pattern == "|":
        return pos == len(text) or not (full_match or pattern)
    if pattern[0] == "*":
        return any(
            fits(pattern[1:], text, end, full_match)
            for end in range(pos, len(text) + 1)
        )
    if pattern[0] == "^":
        inside_token = 0 < pos < len(text) and text[pos - 1 : pos + 1].isalnum()
        return not inside_token and fits(pattern[1:], text, pos, full_match)
    return text[pos : pos + 1] == pattern[0] and fits(
        pattern[1:], text, pos + 1, full_match
    )


def match_rules_brute_force(host: str, path: str, rules: list[tuple]) -> tuple:
    label_starts = [0, *(dot.end() for dot in re.finditer(r"\.", host))]
    matches = [
        (priority, len(site + prefix), action, site + prefix)
        for action, site, prefix, priority in rules
        if any(fits(site, host, start, True) for start in label_starts)
        and fits(prefix, path, 0, False)
    ]
    priority, _, action, rule = max(matches, default=(None, 0, "review", None))
    return rule, priority, action


@pytest.mark.parametrize("session", ["spark", "scattered"])
def test_indexed_rules_match_brute_force(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(3)

    def join_random_parts(parts: str, max_parts: int) -> str:
        return "".join(rng.choices(parts.split(), k=rng.randint(1, max_parts)))

    rules = [
        (
            rng.choice(["allow", "block"]),
            join_random_parts("a ab b . .com - * ^", 4),
            "/" + join_random_parts("a B / . * ^ +", 3) + end_anchor,
            rng.randrange(2),
        )
        for end_anchor in ["", "", "|"] * 80
    ]
    # Drop catch-all rules so that the default action is exercised.
    rules = [
        rule for rule in rules if not match_rules_brute_force("x", "/x", [rule])[0]
    ]
    pages = [
        (
            n,
            join_random_parts("a ab b . .com -", 4),
            "/" + join_random_parts("a B b / . +", 4),
        )
        for n in range(600)
    ]
    urls = [(n, f"https://{host.upper()}{path}?q=a") for n, host, path in pages]
    result = apply_url_rules(
        small_table(spark, urls, "page_id long, url string"),
        small_table(spark, rules, RULE_SCHEMA),
        "review",
    )
    expected = [
        (n, host, path, *match_rules_brute_force(host, path, rules))
        for n, host, path in pages
    ]
    assert {row[-1] for row in expected} == {"allow", "block", "review"}
    assert_same_rows(result.collect(), expected)


def test_rule_is_indexed_by_its_rarest_complete_token(table):
    rules = table(
        RULE_SCHEMA, [("block", "shop.com", "/en/item", 0), ("block", "*ads*", "/x", 0)]
    )
    tokens = table(
        "token string", [(token,) for token in "com com com shop shop en".split()]
    )
    indexed = index_rules(rules, tokens).select("outcome.rule", "token").collect()
    assert dict(indexed) == {"shop.com/en/item": "en", "*ads*/x": ""}


def test_handles_nulls_duplicates_ties_and_column_name_collisions(table):
    rows = [(None, "http://a.com/x", "h", "t")] * 3 + [(1, None, None, None)]
    pages = table("page_id long, url string, host string, token string", rows)
    rules = [
        ("allow", "A.com", None, None),
        ("block", "a.com", "", 0),
        (None, None, None, 5),
    ] * 2
    assert_same_rows(
        apply_url_rules(pages, table(RULE_SCHEMA, rules)).collect(),
        [(None, "a.com", "/x", "a.com", 0, "block")] * 3
        + [(1, "", "", None, None, "allow")],
    )
