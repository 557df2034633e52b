"""Tests that XML dumps parse the same at any split size and that malformed dumps are rejected."""

import bz2
import gzip
import random
from collections import Counter
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pyarrow as pa
import pytest

from tallymill.catalog import get_equivalent_sql
from tallymill.plans.maps.loading import map_dump_load, run_dump_structure
from tallymill.session import SMALL_BATCH_BYTES, run_concurrently, new_scratch_path
from tallymill.sources import files, releases, xml_dumps
from tallymill.sources.file_ranges import FileRanges, write_single_file
from tallymill.sources.map_dumps import read_map_dump, write_map_dump
from tallymill.sources.tables import read_table
from tallymill.sources.xml_dumps import (
    MalformedDumpError,
    count_paths,
    write_merged_dump,
)
from tests.support import assert_same_rows, load, parametrize_reports, run_sql

# A synthetic dump with start tags in places where no element begins, such as comments and CDATA.
DUMP = (
    '<?xml version="1.0"?><!DOCTYPE osm [<!ENTITY who "é">]><!-- <node id="90"/> --><osm>'
    + "".join(
        f"<node id='{n}' user='&who;'><tag k='a>' v='{n}'/></node>" for n in range(6)
    )
    + '<!-- <node id="91"/> and <node id="92"/> & <way id="93"> were all withdrawn -->'
    + '<note><![CDATA[<node id="94"/>]]><node id="95"/></note>\r\n'
    + '<way\nid="6"><nd ref="1"/><nd/></way><relation id="7"/></osm><!-- <node id="96"/> -->'
).encode()
# A synthetic document whose comments, CDATA sections and processing instructions contain
# each other's delimiters.
UNKNOWN_SCHEMA_DUMP = (
    "\N{BYTE ORDER MARK}<?xml version='1.0'?>\r\n<?p <x> ?>"
    "<é:R xmlns:é='u' a='/>'><A><a><a\n/></a ></A>"
    "<!--> <b> <![CDATA[ <? </é:R> -<c/> --><![CDATA[ <!-- <b> ?> ]] ><c> ]]><?q <!-- <b> ]]> ?>"
    '<a b="-->" c="x/"><![CDATA[]]>]]<!---->?> --><a></a></a></é:R>\n<!-- <b> --><?r <b/> ?>'
).encode()


def count_element_paths(node, prefix="") -> Counter:
    """Count the descendant elements of a DOM node by path."""
    counts = Counter()
    for child in node.childNodes:
        if child.nodeType == child.ELEMENT_NODE:
            counts[prefix + child.tagName] += 1
            counts.update(count_element_paths(child, f"{prefix}{child.tagName}/"))
    return counts


def path_counts_to_rows(path_counts: Counter) -> list[tuple]:
    return sorted(
        (path, path.split("/")[-1], path.count("/"), n)
        for path, n in path_counts.items()
    )


@pytest.mark.parametrize(
    "suffix, range_bytes",
    [("xml", None), ("xml", 70), ("xml", 1), ("gz", 70), ("zst", 70)],
)
def test_every_element_is_read_once(few_tasks, tmp_path, suffix, range_bytes):
    compressors = {
        "xml": bytes,
        "gz": gzip.compress,
        "zst": lambda raw: pa.compress(raw, "zstd", True),
    }
    (tmp_path / f"a.{suffix}").write_bytes(compressors[suffix](DUMP))
    elements_df = read_map_dump(
        few_tasks, f"{tmp_path}/a.{suffix}", range_bytes=range_bytes
    )
    rows = elements_df.orderBy("element_no").collect()
    assert [row.id for row in rows] == list("01234567")
    assert all(
        DUMP[row.element_no :].startswith(f"<{row.kind}".encode()) for row in rows
    )
    assert (rows[5].user_name, rows[5].tags, rows[6].nd_refs) == (
        "é",
        [("a>", "5")],
        ["1", None],
    )


def test_parallel_concatenation_matches_serial_copy(
    scattered, data_dir, tmp_path, monkeypatch
):
    elements_df = read_table(scattered, data_dir, "map_elements")
    write_map_dump(elements_df, f"{tmp_path}/map.xml")
    monkeypatch.setattr(files, "concatenate", lambda *_: pytest.fail("Copied serially"))
    dump_path = f"{new_scratch_path(scattered, 'dump')}/map.xml"
    write_map_dump(elements_df, dump_path)
    with pytest.raises(FileExistsError):
        write_map_dump(elements_df.limit(1), dump_path)
    assert (
        Path(dump_path.removeprefix("file:")).read_bytes()
        == (tmp_path / "map.xml").read_bytes()
    )


def test_reads_bzip2_dump_split_across_tasks(spark, tmp_path):
    rng = random.Random(0)
    ways = [
        [str(rng.getrandbits(60)) for _ in range(n)] for n in [*[20] * 900, 9000, 3]
    ]
    way_bodies = ("".join(f'<nd ref="{ref}"/>' for ref in refs) for refs in ways)
    content = (
        f"<map>{''.join(f'<way>{body}</way>' for body in way_bodies)}</map>".encode()
    )
    (path := tmp_path / "map.xml.bz2").write_bytes(
        bz2.compress(content, compresslevel=1)
    )
    ranges = FileRanges(spark, str(path), b"<", 30_000)
    sizes = ranges.map(
        lambda _, blocks: [[{"n": sum(map(len, blocks))}]], "n long"
    ).collect()
    assert len(sizes) > 5 and max(sizes).n < len(content) / 4
    actual = (
        read_map_dump(spark, str(path), range_bytes=30_000)
        .orderBy("element_no")
        .collect()
    )
    assert [row.nd_refs for row in actual] == ways
    assert all(content.startswith(b"<way>", row.element_no) for row in actual)


@pytest.mark.parametrize(("extension", "codec"), [("bz2", bz2), ("gz", gzip)])
@pytest.mark.parametrize("size", [0, 3000])
def test_compressed_partitions_concatenate_into_valid_dump(
    few_tasks, tmp_path, extension, codec, size
):
    lines_df = few_tasks.range(0, size, 1, 5).selectExpr(
        """format_string('<way id="%d"/>', id)"""
    )
    path = tmp_path / f"map.xml.{extension}"
    write_single_file(lines_df, str(path), b"<map>\n", b"</map>")
    expected = ["<map>", *(f'<way id="{n}"/>' for n in range(size)), "</map>"]
    assert codec.decompress(path.read_bytes()).decode().split("\n") == expected

    def read_ids(range_bytes: int | None) -> list[str]:
        elements_df = read_map_dump(few_tasks, str(path), range_bytes=range_bytes)
        return [row.id for row in elements_df.orderBy("element_no").collect()]

    assert (
        run_concurrently(few_tasks, read_ids, [47, 700, None])
        == [list(map(str, range(size)))] * 3
    )


@parametrize_reports("map_compressed_dump_load")
def test_compressed_dump_load_matches_uncompressed(result, data_dir):
    columns, rows = run_sql(get_equivalent_sql(map_dump_load), data_dir)
    assert result.columns == columns
    assert_same_rows(result.rows, rows)


@pytest.mark.parametrize(
    "content", [UNKNOWN_SCHEMA_DUMP, DUMP, b"<only/>"], ids=["unknown", "map", "root"]
)
def test_path_counts_match_serial_parse_at_any_split_size(few_tasks, tmp_path, content):
    (path := tmp_path / "dump.xml").write_bytes(content)
    split_sizes = [1, 23, 61, None]
    actual = run_concurrently(
        few_tasks, lambda n: count_paths(few_tasks, str(path), n).collect(), split_sizes
    )
    assert (
        list(map(sorted, actual))
        == [path_counts_to_rows(count_element_paths(minidom.parseString(content)))] * 4
    )


def test_roots_are_merged_verbatim_and_totals_are_published(spark, table, tmp_path):
    roots = ["<a x='>'/>", "<b>é<!-- </b> --><a/></b\n>"]
    texts = [f"<?xml version='1.0'?><!-- <c> -->{roots[0]} <!-- </a> -->", roots[1]]
    texts += ["", None, "<a>", "<!DOCTYPE a><a/>"]
    path = tmp_path / "dump.xml"
    write_merged_dump(
        table("n int, xml string", enumerate(texts)), "n", "xml", str(path), "all"
    )
    assert path.read_text().split("\n", 1)[1] == "\n".join(
        ["<all>", *roots, "</all>\n"]
    )
    run_dump_structure(spark, str(path), f"{tmp_path}/out")
    names_df = read_table(
        spark, releases.get_latest_release_path(spark, f"{tmp_path}/out"), "names"
    )
    assert dict(names_df.collect()) == {"all": 1, "a": 2, "b": 1}


@parametrize_reports("map_dump_structure")
def test_dump_structure_matches_dom_parse_of_map_files(result, data_dir):
    expected = Counter(["dump"])
    for text in load(data_dir, "map_files")["xml_text"]:
        try:
            document = minidom.parseString(text)
        except ExpatError:
            continue
        expected.update(
            {} if document.doctype else count_element_paths(document, "dump/")
        )
    assert sorted(result.rows) == path_counts_to_rows(expected)


def test_rejects_malformed_dumps(spark, tmp_path):
    # Deliberately corrupted for the test.
    malformed_dumps = {
        "empty": b"",
        "cut short": DUMP[:300],
        "cut at a tag": DUMP[: DUMP.index(b"</osm>")],
        "open comment": DUMP.replace(b"withdrawn -->", b"").replace(b'96"/> -->', b""),
        "stray ampersand": DUMP.replace(b"v='3'", b"v='&'"),
        "stray bracket": DUMP + b"<",
        "second root": DUMP + b" " * 200 + b"<node/>",
        "other end tag": DUMP.replace(b"</osm>", b"</map>"),
    }

    def assert_read_fails(name: str) -> None:
        (tmp_path / name).write_bytes(malformed_dumps[name])
        with pytest.raises(MalformedDumpError, match=f"{name}: .* at byte"):
            read_map_dump(spark, f"{tmp_path}/{name}", range_bytes=190)

    run_concurrently(spark, assert_read_fails, malformed_dumps)


def test_documents_are_merged_in_small_batches(table, batch_limits, tmp_path):
    limits = batch_limits(xml_dumps, "materialize")
    path = tmp_path / "dump.xml"
    documents_df = table("id long, text string", [(2, "<b/>"), (1, "<a/>")])
    write_merged_dump(documents_df, "id", "text", str(path), "all")
    assert path.read_text().endswith("<all>\n<a/>\n<b/>\n</all>\n")
    assert set(limits) == {str(SMALL_BATCH_BYTES)}
