"""Check reports on small synthetic datasets against hand-computed results."""

import math
from statistics import NormalDist

import pytest

from tallymill import catalog
from tallymill.plans.accounts.fields import FEATURES, FIX_SCHEMA, RAW_SCHEMA
from tallymill.session import run_concurrently
from tallymill.sources.tables import read_table, write_tables
from tests.awkward import make_fix
from tests.support import assert_same_rows


def element(
    kind: str, element_id: str, version: str, uid: str | None, *tags: str, **attrs
) -> dict:
    pairs = [tuple(tag.split("=")) for tag in tags]
    return {
        "kind": kind,
        "id": element_id,
        "version": version,
        "uid": uid,
        "tags": pairs,
        **attrs,
    }


ELEMENTS = [
    element(
        "node",
        "1",
        "2",
        "7",
        "amenity=restaurant",
        "cuisine=thai",
        "cuisine=pizza",
        lat="1.25",
        lon="-0.05",
    ),
    element(
        "node", "01", "1", "07", "cuisine=thai", lat="50", lon="50", user_name="old"
    ),
    element(
        "node",
        "2",
        "1",
        "8",
        "Was=restaurant",
        "name=A",
        "name:en=A",
        lat="1.29",
        lon="-0.01",
    ),
    element(
        "node", "3", "1", "x", "name:de=B", "addr:postcode=10089", lat="north", lon="3"
    ),
    element(
        "way",
        "1",
        "1",
        "7",
        "addr:postcode=2000",
        "a b=c",
        nd_refs=["1", "2", "3", "9", None, "01"],
        user_name="new",
    ),
    element("way", "9", "1", "8", "name=C", "name:en=D", "name:fr=E"),
    element("relation", "5", "1", "7", "name=F", "addr:postcode=1"),
]
ACCOUNTS = [
    dict(
        name="A",
        poi=True,
        salary="10",
        bonus="5",
        total_payments="15",
        email_address=" A@x ",
    ),
    dict(
        name="B",
        poi=False,
        salary="20",
        bonus="1,0",
        total_payments="30",
        email_address="NaN",
    ),
    dict(
        name="C",
        poi=True,
        salary="NaN",
        bonus="",
        restricted_stock="4",
        email_address="c@x",
    ),
    dict(name="TOTAL", poi=False, salary="99", bonus="9"),
]
PASSENGERS = [
    dict(
        survived=1,
        pclass=1,
        sex="female",
        age=10.0,
        sibsp=0,
        parch=1,
        cabin="B5",
        embarked="C",
    ),
    dict(
        survived=0,
        pclass=3,
        sex="female",
        age=30.0,
        sibsp=0,
        parch=0,
        cabin="T1",
        embarked="s",
    ),
    dict(
        survived=None,
        pclass=3,
        sex="male",
        age=math.nan,
        sibsp=0,
        parch=0,
        cabin="B7 B9",
    ),
    dict(survived=1, pclass=None, sex="", age=99.0, sibsp=None, parch=2, embarked="Q"),
]
_BANDWIDTH = math.sqrt(200) * 2**-0.2
_POPULATED_COLUMNS = "salary", "bonus", "total_payments", "restricted_stock"

EXPECTED = {
    "map_way_extents": [
        (1, 6, 2, True, 1.25, 1.29, -0.05, -0.01),
        (9, 0, 0, False, *[None] * 4),
    ],
    "map_cuisine_by_area": [
        (12, -1, name, 1, 2, 0.5) for name in ("thai", "pizza", "unknown")
    ],
    "map_amenity_tag_rankings": [
        ("restaurant", "cuisine", "thai", 2, 1),
        ("restaurant", "cuisine", "pizza", 1, 2),
        ("restaurant", "name", "A", 1, 1),
    ],
    "map_audit_report": [
        ("name_pairs", "equal", 1),
        ("name_pairs", "different", 1),
        ("name_pairs", "name_only", 1),
        ("language_keys", "name:de", 1),
        ("postcodes", "10089", 1),
        ("postcodes", "2000", 1),
    ],
    "map_name_tag_audit": [
        (2, 1, "node", "2", "name", "A", "plain"),
        (2, 2, "node", "2", "name:en", "A", "english"),
        (3, 0, "node", "3", "name:de", "B", "other_language"),
        (5, 0, "way", "9", "name", "C", "plain"),
        (5, 1, "way", "9", "name:en", "D", "english"),
        (6, 0, "relation", "5", "name", "F", "plain"),
    ],
    "map_contributor_ranking": [
        (7, 2, 1, 3, 0.6, 1, "new"),
        (8, 1, 1, 2, 0.4, 2, None),
    ],
    "map_contributor_tag_quality": [
        (7, 6, 4, "cuisine", 1, 1, 1 / 3),
        (8, 6, 4, "name", 0, 0, 0.0),
    ],
    "map_tag_key_classes": [
        ("node", "lower", 5, 3, "cuisine"),
        ("node", "lower_colon", 3, 3, "addr:postcode"),
        ("node", "other", 1, 1, "Was"),
        ("way", "lower", 1, 1, "name"),
        ("way", "lower_colon", 3, 3, "addr:postcode"),
        ("way", "problemchars", 1, 1, "a b"),
        ("relation", "lower", 1, 1, "name"),
        ("relation", "lower_colon", 1, 1, "addr:postcode"),
    ],
    "account_missing_profile": [
        ("salary", 3, 1, 0, 0, 1, 1, 4, 2),
        ("bonus", 2, 0, 1, 1, 2, 1, 4, 2),
        ("total_payments", 2, 0, 2, 0, 2, 1, 4, 2),
        ("restricted_stock", 1, 0, 3, 0, 3, 1, 4, 2),
        ("email_address", 2, 1, 1, 0, 2, 0, 4, 2),
        *(
            (name, 0, 0, 4, 0, 4, 2, 4, 2)
            for name in FEATURES
            if name not in _POPULATED_COLUMNS
        ),
    ],
    "account_total_mismatches": [
        ("B", "payments", 30, 20, True),
        ("C", "stock", 0, 4, False),
    ],
    "account_outlier_points": [
        ("totals", "A", True, 15, 0, True),
        ("totals", "B", False, 30, 0, True),
        ("totals", "C", True, 0, 0, True),
        ("messages", "A", True, 0, 0, True),
        ("messages", "C", True, 0, 0, True),
        ("pay", "A", True, 10, 5, False),
        ("pay", "B", False, 20, 0, True),
        ("pay", "C", True, 0, 0, True),
        ("pay", "TOTAL", False, 99, 9, True),
    ],
    "account_watchlist_flags": [
        ("A", True, True),
        ("B", False, False),
        ("C", True, False),
        ("TOTAL", False, False),
    ],
    "passenger_class_crosstabs": [
        ("sex", "female", 1, 0, 1, 2),
        ("sex", "male", 0, 0, 1, 1),
        ("person", "child", 1, 0, 0, 1),
        ("person", "female", 0, 0, 1, 1),
        ("person", "male", 0, 0, 1, 1),
        ("embarked", "C", 1, 0, 0, 1),
        ("embarked", "Q", 0, 0, 0, 0),
        ("embarked", "S", 0, 0, 0, 0),
    ],
    "passenger_value_counts": [
        ("sex", "female", 2, 1),
        ("sex", "male", 1, 2),
        ("person", "child", 1, 1),
        ("person", "female", 1, 2),
        ("person", "male", 1, 3),
        ("company", "Alone", 2, 1),
        ("company", "With Family", 1, 2),
        *(
            ("deck", deck, 2 * (deck == "B"), pos)
            for pos, deck in enumerate("ABCDEFG", 1)
        ),
    ],
    "passenger_age_density": [
        ("sex", "female", age, float(age), _BANDWIDTH, density)
        for age in range(100)
        for density in [
            sum(NormalDist(mean, _BANDWIDTH).pdf(age) for mean in (10, 30)) / 2
        ]
    ],
    "passenger_overview": [(4, 2, 2, 139 / 3, 99.0)],
}


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory):
    tmp_dir = str(tmp_path_factory.mktemp("worked"))
    reports = catalog.discover_reports()
    indexed_elements = [
        dict(row, element_no=index) for index, row in enumerate(ELEMENTS)
    ]
    tables = {
        "map_elements": (
            indexed_elements,
            read_table(spark, data_dir, "map_elements").schema,
        ),
        "accounts": (ACCOUNTS, RAW_SCHEMA),
        "account_fixes": (
            [make_fix(1, 1, "replace", "B"), make_fix(2, 2, "remove", "B")],
            FIX_SCHEMA,
        ),
        "watchlist": ([("a@X",), ("a@x ",), ("nan",), ("c@xd@x",)], "address string"),
        "passengers": (PASSENGERS, read_table(spark, data_dir, "passengers").schema),
    }
    write_tables(
        spark, {name: spark.createDataFrame(*tables[name]) for name in tables}, tmp_dir
    )
    outputs = run_concurrently(
        spark, lambda name: reports[name](spark, tmp_dir).collect(), EXPECTED
    )
    return dict(zip(EXPECTED, outputs))


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_computed_rows(results, name):
    assert_same_rows(results[name], EXPECTED[name])
