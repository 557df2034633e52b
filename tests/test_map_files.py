"""Tests for the map XML jobs, using DOM traversal as the reference implementation."""

import re
import tracemalloc
from collections import Counter
from unittest.mock import patch
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow as pa
import pytest

from tallymill.operators.maps.validation import InvalidElementError
from tallymill.plans.maps import loading
from tallymill.plans.maps.reports import map_element_errors
from tallymill.session import SMALL_BATCH_BYTES
from tallymill.sources import releases, xml_files
from tallymill.sources.tables import read_table
from tests.awkward import DOCUMENTS
from tests.brute_force import integer
from tests.support import assert_same_rows, load, parametrize_reports

ATTRIBUTES = ("id", "lat", "lon", "user", "uid", "version", "changeset", "timestamp")
LANGUAGES = dict(
    en="english",
    hi="hindi",
    de="German",
    ja="japanese",
    ko="korean",
    ru="Russian",
    kn="kannada",
)


@pytest.fixture(scope="module")
def trees(data_dir):
    """Map each file ID to its DOM tree, or to None if the XML is malformed."""

    def parse(text):
        try:
            return minidom.parseString(text)
        except ExpatError:
            return None

    return {
        row.file_id: parse(row.xml_text)
        for row in load(data_dir, "map_files").itertuples()
    }


@pytest.fixture
def xml_folder(tmp_path):
    folder = tmp_path / "xml files"
    folder.mkdir()
    for name, text in {
        "good.xml": DOCUMENTS[-1],
        "cut.xml": "<map><no",
        "empty.xml": "",
    }.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def children(parent, *names):
    return [child for child in parent.childNodes if child.nodeName in names]


def elements(tree, *kinds):
    return children(tree.documentElement, *kinds) if tree else []


def get(element, name):
    return element.getAttribute(name) if element.hasAttribute(name) else None


def build_table_rows(tree):
    for element in elements(tree, "node", "way"):
        table, base_row = element.nodeName + "s", {"id": get(element, "id")}
        columns = [
            name
            for name in ATTRIBUTES
            if table == "nodes" or name not in ("lat", "lon")
        ]
        yield {"table_name": table, **{name: get(element, name) for name in columns}}
        for position, nd in enumerate(
            children(element, "nd") if table == "ways" else []
        ):
            yield dict(
                base_row,
                table_name="ways_nodes",
                node_id=get(nd, "ref"),
                position=position,
            )
        for tag in children(element, "tag"):
            k, v = get(tag, "k"), get(tag, "v")
            if k == "addr:postcode" and v and v[0] == "2":
                continue
            tag_type, key = k.split(":", 1) if k and ":" in k else ("regular", k)
            if table == "nodes" and tag_type == "name":
                key = LANGUAGES.get(key, key)
            value = "110089" if (k, v) == ("addr:postcode", "10089") else v
            yield dict(
                base_row,
                table_name=f"{table}_tags",
                key=key,
                value=value,
                type=tag_type,
            )


def is_valid(element):
    numbers = [get(element, name) for name in ("id", "uid", "version")]
    if element.nodeName == "way":
        numbers += [get(nd, "ref") for nd in children(element, "nd")]
    else:
        numbers += [
            re.sub(r"\.[0-9]+\Z", "", get(element, name) or "")
            for name in ("lat", "lon")
        ]
    tags = [(get(tag, "k"), get(tag, "v")) for tag in children(element, "tag")]
    strings = [get(element, name) for name in ("user", "changeset", "timestamp")]
    required = [*map(integer, numbers), *strings, *sum(tags, ())]
    return None not in required and ("addr:postcode", "") not in tags


@parametrize_reports("map_xml_to_tables")
def test_csv_round_trip_preserves_all_tables(result, trees):
    rows = [row for tree in trees.values() for row in build_table_rows(tree)]
    assert_same_rows(result.rows, [map(row.get, result.columns) for row in rows])


@parametrize_reports("map_xml_to_nested_table")
def test_nested_table_contains_all_top_level_elements(result, trees):
    expected = []
    for file_id, tree in trees.items():
        for element in elements(tree, "node", "way", "relation"):
            nested = [children(element, name) for name in ("tag", "nd", "member")]
            last_tag = [
                get(nested[0][-1], name) if nested[0] else None for name in "kv"
            ]
            attributes = [get(element, name) for name in ATTRIBUTES]
            expected.append(
                (file_id, element.nodeName, *attributes, *map(len, nested), *last_tag)
            )
    assert_same_rows(result.rows, expected)


@parametrize_reports("map_xml_validated_load")
def test_validated_load_reports_counts_for_every_file(result, trees):
    expected = []
    for file_id, tree in trees.items():
        by_kind = Counter(
            is_valid(el) and el.nodeName for el in elements(tree, "node", "way")
        )
        counts = (
            by_kind["node"],
            by_kind["way"],
            by_kind[False],
            len(elements(tree, "relation")),
        )
        expected.append((file_id, tree is not None, *counts))
    assert_same_rows(result.rows, expected)


@parametrize_reports("stream_map_xml_ingest")
def test_streaming_ingest_row_counts_match_reference(result, trees):
    expected = []
    for file_id, tree in trees.items():
        counts = Counter(row["table_name"] for row in build_table_rows(tree))
        expected.append(
            (file_id, tree is not None, *[counts[name] for name in result.columns[2:]])
        )
    assert_same_rows(result.rows, expected)


@parametrize_reports("map_xml_element_counts")
def test_element_names_are_counted_at_every_depth(result, trees):
    parsed = filter(None, trees.values())
    names = [
        [element.nodeName for element in tree.getElementsByTagName("*")]
        for tree in parsed
    ]
    totals = Counter(sum(names, []))
    expected = [
        (name, totals[name], sum(name in doc for doc in names)) for name in totals
    ]
    assert_same_rows(result.rows, expected)


@parametrize_reports("map_overview_report")
def test_overview_reports_all_twelve_metrics(result, trees):
    rows = [row for tree in trees.values() for row in build_table_rows(tree)]
    user_counts = Counter(
        uid for row in rows if (uid := integer(row.get("uid"))) is not None
    )
    tags = [
        row
        for row in rows
        if row["table_name"] == "nodes_tags" and row["value"] is not None
    ]

    def get_top_n(metric, counts, limit):
        ranked = sorted(counts.items(), key=lambda entry: (-entry[1], entry[0]))
        return [(metric, str(item), count) for item, count in ranked[:limit]]

    def count_tag_values(key, filter_value=None):
        node_ids = {
            integer(tag["id"]) for tag in tags if tag["value"] == filter_value
        } - {None}
        matching_tags = [
            tag for tag in tags if not filter_value or integer(tag["id"]) in node_ids
        ]
        return Counter(tag["value"] for tag in matching_tags if tag["key"] == key)

    totals = Counter(row["table_name"] for row in rows)
    totals.update(
        users=len(user_counts), single_users=list(user_counts.values()).count(1)
    )
    expected = [
        *[(metric, "all", count) for metric, count in totals.items()],
        *get_top_n("top_users", user_counts, 10),
        *get_top_n("amenities", count_tag_values("amenity"), 10),
        *get_top_n("religions", count_tag_values("religion", "place_of_worship"), 20),
        *get_top_n("cuisines", count_tag_values("cuisine", "restaurant"), None),
        *get_top_n("banks", count_tag_values("name", "bank"), 5),
    ]
    assert len({metric for metric, _, _ in expected}) == 12
    assert_same_rows(result.rows, expected)


def test_invalid_input_is_quarantined_and_child_rows_are_excluded(
    spark, xml_folder, tmp_path
):
    loading.run_validated_load(spark, xml_folder, str(tmp_path))
    release_path = releases.get_latest_release_path(spark, str(tmp_path))
    quarantine_df = read_table(spark, release_path, "ill_formed_files")
    malformed_files = {row.source_file: row for row in quarantine_df.collect()}
    assert {name: row.content for name, row in malformed_files.items()} == {
        "cut.xml": b"<map><no",
        "empty.xml": b"",
    }
    assert "unclosed token" in malformed_files["cut.xml"].reason
    violations_df = read_table(spark, release_path, "violations").where("kind = 'way'")
    assert_same_rows(
        violations_df.select("source_file", "id", "field", "error").collect(),
        [
            ("good.xml", "6", "nd_refs", "missing"),
            ("good.xml", "6", "tags.v", "empty_postcode"),
        ],
    )
    ways_nodes_df = read_table(spark, release_path, "ways_nodes").drop("source_file")
    assert_same_rows(ways_nodes_df.collect(), [(5, 2, 0), (5, 1, 1), (5, 2, 2)])


@pytest.mark.parametrize("job", [loading.run_xml_to_csv, loading.run_validated_load])
def test_strict_jobs_raise_on_invalid_field_without_publishing(
    spark, job, xml_folder, tmp_path
):
    with pytest.raises(InvalidElementError, match="node 05: field lon"):
        job(spark, xml_folder, str(tmp_path), True)
    assert not releases.list_releases(spark, str(tmp_path))


def test_error_report_raises_in_strict_mode(spark, data_dir):
    with pytest.raises(InvalidElementError, match="(node|way) .*: field "):
        map_element_errors(spark, data_dir, strict=True)


def test_catalog_load_is_idempotent(spark, xml_folder, tmp_path):
    for _ in range(2):
        loading.run_xml_to_csv(spark, xml_folder, f"{tmp_path}/csv")
        loading.run_catalog_load(
            spark, f"{tmp_path}/csv", f"{tmp_path}/tables", "rerun"
        )
    nodes_df = spark.sql("SELECT id, lon, `user` FROM rerun.nodes")
    assert_same_rows(nodes_df.collect(), [(5, -2.5, ""), (5, None, "")])


def test_single_file_load_can_deduplicate_names(spark, tmp_path):
    tags = '<tag k="name" v="A"/><tag k="name:en" v="A"/>'
    (tmp_path / "one.osm").write_text(f'<osm><node id="1">{tags}</node></osm>')
    paths = f"{tmp_path}/one.osm", f"{tmp_path}/out"
    tables = loading.run_xml_to_csv(spark, *paths, drop_duplicate_names=True)
    assert tables["nodes_tags"].collect() == [("1", "english", "A", "name")]


@pytest.mark.parametrize("small_file_bytes", [0, 1 << 20])
def test_empty_files_are_read_regardless_of_small_file_threshold(
    spark, xml_folder, monkeypatch, small_file_bytes
):
    monkeypatch.setattr(xml_files, "_SMALL_FILE_BYTES", small_file_bytes)
    documents = sorted(xml_files.read_documents(spark, xml_folder).collect())
    assert documents == [
        ("cut.xml", b"<map><no"),
        ("empty.xml", b""),
        ("good.xml", DOCUMENTS[-1].encode()),
    ]


def test_nested_load_filters_by_element_kind(spark, xml_folder, tmp_path):
    (relation,) = loading.run_nested_load(
        spark, xml_folder, str(tmp_path), ["relation"]
    ).collect()
    assert (relation.id, relation.members, relation.tags) == (
        "7",
        [("way", "5", "")],
        [("a", "b")],
    )


def test_dump_reader_matches_document_reader(spark, trees, tmp_path):
    largest_tree = max(
        filter(None, trees.values()), key=lambda tree: len(elements(tree, "node"))
    )
    (tmp_path / "dump.xml").write_bytes(largest_tree.toxml("utf-8"))
    tables = loading.run_dump_load(spark, f"{tmp_path}/dump.xml", f"{tmp_path}/out")
    rows = list(build_table_rows(largest_tree))
    assert {name: df.count() for name, df in tables.items()} == Counter(
        row["table_name"] for row in rows
    )
    tags = [row for row in rows if row["table_name"] == "nodes_tags"]
    expected = [
        (integer(tag["id"]), tag["key"], tag["value"], tag["type"]) for tag in tags
    ]
    assert_same_rows(tables["nodes_tags"].collect(), expected)


def test_validated_load_parses_in_small_batches(spark, table, batch_limits, tmp_path):
    documents_df = table("file_id long, xml_text string", [(1, "<map><node/></map>")])
    loading.export_documents(documents_df, f"{tmp_path}/xml")
    limits = batch_limits(loading, "write_table")
    summary_df = loading.run_validated_load(spark, f"{tmp_path}/xml", f"{tmp_path}/out")
    assert summary_df.first().rejected == 1
    assert str(SMALL_BATCH_BYTES) in limits


def test_overview_parses_in_small_batches(spark, table, batch_limits, tmp_path):
    documents_df = table("file_id long, xml_text string", [(1, "<map><node/></map>")])
    loading.export_documents(documents_df, f"{tmp_path}/xml")
    limits = batch_limits(loading, "write_table")
    overview_df = loading.run_overview(spark, f"{tmp_path}/xml", f"{tmp_path}/out")
    assert ("nodes", "all", 1) in overview_df.collect()
    assert str(SMALL_BATCH_BYTES) in limits


@pytest.mark.parametrize("ending, rows_per_file", [("</way></map>", 2), ("", 1)])
def test_parser_limits_batch_size_for_large_rows(
    table, monkeypatch, ending, rows_per_file
):
    # Synthetic input: one long way. The file is malformed when the closing tags are omitted.
    content = ("<map><way>" + '<nd ref="1234567890"/>' * 5000 + ending).encode()
    documents_df = table(xml_files.DOCUMENT_SCHEMA, [])
    parsers = []
    monkeypatch.setattr(
        type(documents_df), "mapInArrow", lambda df, f, _: parsers.append(f) or df
    )
    xml_files.parse_map_documents(documents_df)
    inputs = (
        pa.record_batch({"source_file": [f"{n}"], "content": [content]})
        for n in range(100)
    )
    batch_sizes = [len(batch) for batch in parsers[0](inputs)]
    assert sum(batch_sizes) == 100 * rows_per_file
    assert (max(batch_sizes) / rows_per_file - 1) * len(content) <= SMALL_BATCH_BYTES


def test_overview_parses_one_large_way_per_batch_and_counts_all_refs(
    spark, table, tmp_path
):
    text = "<map><way>" + '<nd ref="1234567890"/>' * 100_000 + "</way></map>"
    documents_df = table("file_id long, xml_text string", enumerate([text] * 3))
    loading.export_documents(documents_df, f"{tmp_path}/xml")
    df_cls = type(documents_df)
    with patch.object(
        df_cls, "mapInArrow", autospec=True, side_effect=df_cls.mapInArrow
    ) as spy:
        overview_df = loading.run_overview(spark, f"{tmp_path}/xml", f"{tmp_path}/out")
    assert ("ways_nodes", "all", 300_000) in overview_df.collect()
    _, parse, _ = spy.call_args.args
    input_batch = pa.record_batch(
        {"source_file": list("abc"), "content": [text.encode()] * 3}
    )
    assert (
        max(len(batch["nd_refs"].flatten()) for batch in parse([input_batch]))
        == 100_000
    )


def test_overview_parses_large_document_with_bounded_memory(spark, table, tmp_path):
    # Synthetic input: two documents with many nodes, one missing the root's closing tag.
    nodes = "".join(
        f'<node id="{n}"><tag k="amenity" v="café"/></node>' for n in range(100_000)
    )
    texts = [f"<map>{nodes}</map>", f"<map>{nodes}"]
    documents_df = table("file_id long, xml_text string", enumerate(texts))
    loading.export_documents(documents_df, f"{tmp_path}/xml")
    df_cls = type(documents_df)
    with patch.object(
        df_cls, "mapInArrow", autospec=True, side_effect=df_cls.mapInArrow
    ) as spy:
        metrics = loading.run_overview(
            spark, f"{tmp_path}/xml", f"{tmp_path}/out"
        ).collect()
    assert ("nodes", "all", 100_000) in metrics and (
        "amenities",
        "café",
        100_000,
    ) in metrics

    _, parse, _ = spy.call_args.args
    input_batch = pa.record_batch(
        {"source_file": ["a"], "content": [texts[0].encode()]}
    )
    tracemalloc.start()
    try:
        parsed = pa.Table.from_batches(parse([input_batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 25 << 20
    assert parsed["element_no"].to_pylist() == [None, *range(1, 100_001)]
    assert parsed["id"].to_pylist() == [None, *map(str, range(100_000))]
