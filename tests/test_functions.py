"""Edge case tests for column expressions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.functions import categories, parsing, tags
from tallymill.functions.distributions import t_critical, t_p_value
from tallymill.functions.hashing import draw, salted_hashes
from tests.brute_force import two_tailed_t_p_value


@pytest.fixture
def check(table):
    """Assert that a function maps each input of the given type to its expected output."""

    def assert_outputs(data_type, function, expected):
        rows = (
            table(f"x {data_type}", zip(expected))
            .select(function(F.col("x")))
            .collect()
        )
        assert [value for (value,) in rows] == list(expected.values())

    return assert_outputs


def test_numeric_parsers_accept_only_plain_decimal_notation(check):
    rejected = dict.fromkeys(
        ["", "-", "+1", " 1", "1\n", "1e3", "١", "9" * 19, "NaN", "1.", None]
    )
    check(
        "string",
        parsing.to_integer,
        {"-007": -7, "9" * 18: 10**18 - 1, "1.5": None, **rejected},
    )
    check(
        "string", parsing.to_decimal, {"-1.50": -1.5, "2": 2.0, ".5": None, **rejected}
    )


def test_handles_null_nan_and_infinity(check):
    check(
        "double",
        parsing.finite,
        {1: 1, math.nan: None, math.inf: None, -math.inf: None},
    )
    check("double", parsing.zero_if_missing, {None: 0, math.nan: 0, math.inf: math.inf})
    check("double", lambda x: parsing.zero_if_missing(x, True), {-math.inf: 0, 2: 2})


def test_intervals_are_closed_on_the_right(check):
    expected = {
        0: None,
        16: "(0,16]",
        16.5: "(16,90]",
        91: None,
        math.nan: None,
        None: None,
    }
    check("double", lambda x: categories.cut(x, [0, 16, 90]), expected)
    check(
        "int",
        lambda x: categories.cut(x, [3, 4], include_lowest=True),
        {2: None, 3: "[3,4]"},
    )
    with pytest.raises(ValueError, match="increasing"):
        categories.cut("x", [1, 1])


def test_bin_labels_use_completed_years(check):
    expected = {
        0: "0-4",
        4.9: "0-4",
        59.9: "55-59",
        60: "60+",
        1e30: "60+",
        -1: None,
        None: None,
    }
    check("double", lambda x: categories.bin_label(x, 5, 60), expected)


def test_unmapped_codes_are_preserved_by_recode_and_null_in_lookups(check):
    check(
        "string",
        lambda x: categories.recode(x, {"a": "A"}),
        {"a": "A", "b": "b", None: None},
    )
    check("string", lambda x: categories.look_up(x, {"a": "A"}), {"a": "A", "b": None})
    check("string", lambda x: categories.position_in(x, "SCQ"), {"C": 2, "X": None})


def test_percentages_round_half_up(check):
    expected = {1: "100.00%", 32: "3.13%", 800: "0.13%", 10**18: "0.00%", 0: None}
    check("long", lambda total: categories.format_percent(F.lit(1), total), expected)


def test_tag_keys_split_on_first_colon(check):
    expected = {
        "amenity": ["regular", "amenity"],
        "a:b:c": ["a", "b:c"],
        None: ["regular", None],
    }
    check("string", lambda k: F.array(tags.namespace(k), tags.local_key(k)), expected)


def test_street_type_is_the_last_word(check):
    expected = {"Elm Rd.": "Rd.", "Road (North)": "North)", "Gap ": "", "a\n-Éa": "Éa"}
    check("string", tags.street_type, expected)


def test_postcode_rules_are_configurable(check):
    rules = tags.TagRules("zip", {"1": "01"}, ("8", "9"))
    key = F.lit("zip")
    check(
        "string", lambda v: rules.corrected_value(key, v), {"1": "01", "10089": "10089"}
    )
    check(
        "string", lambda v: rules.is_foreign_postcode(key, v), {"90": True, "2": False}
    )


def test_student_t_matches_numerical_integration(table):
    cases_df = table(
        "t double, df long", [(5, 4), (-0.3, 1), (0, 7), (12, 300), (2, 10**12)]
    )
    t_col, dof_col = F.col("t"), F.col("df")
    *rows, large_dof_row = cases_df.select(
        "*", t_p_value(t_col, dof_col), t_critical(0.05, dof_col)
    ).collect()
    for t_stat, dof, p_value, critical in rows:
        assert p_value == pytest.approx(
            two_tailed_t_p_value(t_stat, dof), rel=1e-8, abs=0
        )
        assert two_tailed_t_p_value(critical, dof) == pytest.approx(0.05, rel=1e-8)
    assert large_dof_row[2:] == pytest.approx(
        (math.erfc(2 / math.sqrt(2)), 1.959963984540054)
    )


@pytest.mark.parametrize("salt", [0, 42, -7, 2**62 - 1])
def test_salted_hashes_match_in_spark_and_numpy(spark, salt):
    keys_df = spark.range(500).select(F.col("id").cast("string"))
    hashes, expected = np.array(
        keys_df.select(F.xxhash64("id"), draw("id", F.lit(salt))).collect()
    ).T
    assert (salted_hashes(hashes, salt) == expected).all()
