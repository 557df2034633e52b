"""Edge-case rows for every table. All names, addresses and malformed strings are synthetic."""

import math
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.plans.studies.wine import MEASUREMENTS

FIRST_ID = 10**9
TRICKY_TEXT = ' "quoted", back\\slash\\\r\nnext\tline \N{GRINNING FACE} '


def element(kind, id, *tags, refs=None, **attributes):
    """Build a map element row with valid defaults that the arguments can override."""
    defaults = {
        "user_name": "ana",
        "uid": "7",
        "version": "1",
        "changeset": "1",
        "edited_at": "2020",
    }
    coordinates = {"lat": "1.05", "lon": "-2.05"} if kind == "node" else {}
    tag_structs = [tag and {"k": tag[0], "v": tag[1]} for tag in tags] or None
    return {
        "kind": kind,
        "id": id,
        "tags": tag_structs,
        "nd_refs": refs,
        **defaults,
        **coordinates,
        **attributes,
    }


def make_fix(fix_id, day, kind, name, **features):
    """Build an account correction issued on the given day of January 2024."""
    metadata = {"fix_id": FIRST_ID + fix_id, "issued_at": datetime(2024, 1, day)}
    return {**metadata, "fix_kind": kind, "name": name, "poi": False, **features}


def assign_unique_keys(key, rows):
    """Return the rows with unique keys that do not collide with the sample tables."""
    return [{key: FIRST_ID + index, **row} for index, row in enumerate(rows)]


ELEMENTS = [
    element(
        "node",
        "1",
        ("name:en", "A"),
        ("name", "A"),
        ("name", "B"),
        None,
        ("name", None),
    ),
    element(
        "node",
        "001",
        ("amenity", "restaurant"),
        ("cuisine", "thai"),
        version="2",
        uid="007",
    ),
    element("node", "1", ("amenity", "restaurant"), ("cuisine", "old"), version="x"),
    element("node", "2", ("was", "restaurant"), *[("cuisine", v) for v in "aba"]),
    element("node", "3", (None, "restaurant"), ("cuisine", None), user_name=None),
    element(
        "node", "4", ("amenity", "restaurant"), ("x:name", TRICKY_TEXT), lat="90.1"
    ),
    element(
        "node", "5", ("name", None), ("name:en", None), lat="1e3", lon="7.", uid="-1"
    ),
    element("node", "6\n", ("amenity", "only_on_a_bad_id"), uid="+7", version=" 1"),
    element("node", "7", ("shop", "only_on_a_bad_id"), ("name", ""), lat="3", lon=None),
    element(
        "node",
        "1234567890123456789",
        ("", ""),
        (":", "x"),
        ("a:b:c", "x"),
        ("ok\n", "x"),
    ),
    element(
        "node", None, *[("addr:postcode", v) for v in ("10089", "2", "", None, " 2")]
    ),
    element(
        "node",
        "8",
        *[("addr:street", v) for v in ("Elm Rd.", "Rd (North)", "Gap ", "a\nÉ")],
    ),
    element(
        "way",
        "1",
        ("name:en", "A"),
        ("name:de", "B"),
        refs=["1", "2", "7", "9", None, "01"],
    ),
    element("way", "2", refs=["x", "x"], changeset=None, edited_at=""),
    element("way", "3", refs=["1"], uid="8", user_name=None),
    element("way", "9", refs=None),
    element("way", "10", refs=[], uid=None),
    element(
        "relation",
        "9",
        ("name:fr", "C"),
        ("name", "C"),
        ("addr:postcode", "2"),
        uid="x",
    ),
    element("area", "11", ("name", "D"), ("name:en", "D")),
]

_VALID_ATTRIBUTES = 'user="" uid="7" version="1" changeset="1" timestamp="t"'
DOCUMENTS = [
    "",
    " \n",
    "<map/>",
    '<map><node id="1"/></map>trailing',
    '<map><node id="1"/></map><map/>',
    '<map><node id="1" id="2"/></map>',
    '<map><node id="1"/><note>this & that</note></map>',
    '<map><node id="1"/><node id="2',
    '<map><Node id="1"/><group><node id="2"/></group><node id="3"><node id="4"/></node></map>',
    '<map><!-- <node id="1"/> --><note><![CDATA[<way id="2"/>]]></note><node kind="way"/></map>',
    f"""<?xml version="1.0" encoding="ISO-8859-1"?>\r
    <other xmlns="urn:made-up"><node id="5" lat="1" lon="-2.5" reason="x" content="y" {_VALID_ATTRIBUTES}>
      <tag k="amenity" v="bank"/><tag k="was" v="bank"/>
      <tag k='name' v=' Café, "A"&#13;&#10;b\\ &lt;way/&gt; '/><tag k="name:en" v=""/>
      <tag k="addr:postcode" v="10089"/><tag k="addr:postcode" v="201"/><nd ref="bad"/></node>
    <node id="05" lat="1" lon="" {_VALID_ATTRIBUTES}><tag k="name" v="Copy"/><tag/>
      <x><tag k="deep"/></x></node>
    <way id="5" {_VALID_ATTRIBUTES}><nd ref="2"/><nd ref="1"/><nd ref="2"/><tag k="name:en" v="W"/></way>
    <way id="6" {_VALID_ATTRIBUTES}><nd/><tag k="addr:postcode" v=""/></way>
    <relation id="7"><member type="way" ref="5" role=""/><tag k="a" v="b"/></relation></other>""",
]

ACCOUNTS = [
    {
        "name": TRICKY_TEXT,
        "poi": True,
        "salary": "007",
        "email_address": " A@Made-Up.Example ",
    },
    {
        "name": "",
        "poi": False,
        "bonus": "5",
        "other": "-5",
        "email_address": "a@made-up.example",
    },
    {"name": "BLANK POI", "poi": True, "email_address": "nan"},
    {
        "name": "BLANK",
        "poi": False,
        "salary": "12,500",
        "bonus": "1\n",
        "email_address": "",
    },
    {
        "name": "total",
        "poi": False,
        "salary": "1" * 19,
        "email_address": "É@made-up.example",
    },
    {
        "name": "ZEROS",
        "poi": False,
        "salary": "1",
        "total_payments": "0",
        "to_messages": "0",
    },
    {"name": "#NaN", "poi": False, "from_poi_to_this_person": "3", "to_messages": "-0"},
    {"name": "\N{GRINNING FACE}", "poi": False, "salary": "2", "bonus": "3"},
    {
        "name": "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "poi": True,
        "salary": "2",
        "bonus": "3",
    },
]
FIXES = [
    make_fix(1, 9, "replace", "ZEROS", salary="01", bonus="4"),
    make_fix(1, 9, "replace", "ZEROS", salary="01", bonus="4"),
    make_fix(0, 9, "replace", "ZEROS", salary="2"),
    make_fix(2, 1, "replace", "ZEROS", salary="3"),
    make_fix(3, 1, "remove", "BLANK"),
    make_fix(4, 9, "replace", "BLANK", salary="9"),
    make_fix(5, 1, "remove", "NOBODY"),
    make_fix(
        6, 1, "replace", "NEWCOMER", from_this_person_to_poi="1", from_messages="4"
    ),
    make_fix(7, 1, "Replace", "UNHEARD OF"),
    make_fix(8, 1, "note", "total"),
    make_fix(9, 1, "replace", "TOTAL", salary="1"),
]

_PASSENGER_DEFAULTS = {
    "pclass": 1,
    "sibsp": 0,
    "parch": 0,
    "cabin": "A1",
    "embarked": "C",
    "sex": "female",
}
PASSENGERS = [
    *[
        {
            **_PASSENGER_DEFAULTS,
            "survived": index % 2,
            "full_name": TRICKY_TEXT,
            "age": age,
        }
        for index, age in enumerate(
            [0, 1e-5, 15.9, 16, 40, 60, 90, 91, -1, math.nan, -math.inf]
        )
    ],
    {},
    {**_PASSENGER_DEFAULTS, "survived": 1, "full_name": "", "age": 30, "pclass": 10},
    {"survived": 2, "pclass": 2, "sex": "other", "age": 20, "sibsp": -2, "parch": 1},
    {
        "survived": 0,
        "sex": "N/A",
        "cabin": "",
        "embarked": "s",
        "sibsp": 2**31 - 1,
        "parch": 1,
    },
    {"survived": 1, "pclass": 0, "sex": "", "age": math.inf, "cabin": "t9"},
]
WINES = [
    *[
        {**dict.fromkeys(MEASUREMENTS, value), "quality": 5}
        for value in (math.nan, math.inf, 0, -1)
    ],
    {},
    {"ph": 4.0, "quality": 9, "alcohol": 10, "sulphates": 1},
    {"ph": 4.5, "alcohol": math.inf, "density": math.nan},
    *[{"quality": 2, "ph": 3.3, "alcohol": 9.1, "density": 0.1, "sulphates": 0.5}] * 3,
]
EMAILS = [
    None,
    "",
    "the of",
    "x y",
    "Ünï ÜNÏ snake_case 42 a1 привет it's",
    "zzz " * 3000 + "last",
]

EDGE_CASE_ROWS = {
    "map_elements": assign_unique_keys("element_no", ELEMENTS),
    "map_files": assign_unique_keys(
        "file_id", [{"xml_text": text} for text in DOCUMENTS]
    ),
    "accounts": ACCOUNTS,
    "account_fixes": FIXES,
    "watchlist": [
        {"address": address}
        for address in (
            "A@MADE-UP.example  ",
            "a@made-up.example",
            "NAN",
            "",
            "é@made-up.example",
        )
    ],
    "mail_texts": assign_unique_keys(
        "doc_id", [{"body": body} for body in [*EMAILS, "one", "two"]]
    ),
    "mail_authors": assign_unique_keys(
        "doc_id", [{"author": a} for a in (0, 1, 0, 1, 0, 1, None, 2, 1)]
    ),
    "stop_words": [],
    "passengers": assign_unique_keys("passenger_id", PASSENGERS),
    "wine_samples": assign_unique_keys("sample_id", WINES),
    "reaction_times": assign_unique_keys(
        "session_id",
        [
            {
                "recorded_at": datetime(2024, 1, 1),
                "congruent": congruent,
                "incongruent": incongruent,
            }
            for congruent, incongruent in [
                (None, 500),
                (math.inf, 20),
                (-9, math.nan),
                (None, None),
            ]
        ],
    ),
    "pinch_trials": [
        {
            "subject_id": 1,
            "chopstick_length": length,
            "food_pinching_efficiency": efficiency,
        }
        for length, efficiency in [
            (None, 999),
            (100, math.inf),
            (100, None),
            (180, math.nan),
        ]
    ],
}


def add_edge_case_rows(source: Path, target: Path) -> None:
    """Copy every table from ``source`` to ``target``, appending its edge-case rows."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(source / f"{name}.parquet")
        extended = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(extended, target / f"{name}.parquet")
