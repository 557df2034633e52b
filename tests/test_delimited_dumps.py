"""Tests that a quoted file parses the same as with Python's CSV reader, at any split offset."""

import bz2
import csv
import io
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.plans.studies.files import run_delimited_load
from tallymill.session import run_concurrently
from tallymill.sources import releases
from tallymill.sources.delimited import read_string_columns
from tallymill.sources.delimited_dumps import (
    MalformedFileError,
    read_dump_fields,
    write_dump,
)
from tallymill.sources.file_ranges import FileRanges, has_large_file
from tallymill.sources.quoting import QuotedLines
from tallymill.sources.tables import read_table

TEXT_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\t",
    "\n",
    "\r\n",
    "a",
    "é",
    " ",
    "\\",
    "\0",
    "\N{BYTE ORDER MARK}",
]


def parse_csv_reference(text: str, sep: str = ",") -> list[list]:
    reader = csv.reader(
        io.StringIO(text, newline=""), delimiter=sep, quoting=csv.QUOTE_NOTNULL
    )
    return [record for record in reader if record]


def make_random_rows(count: int) -> list[tuple]:
    rng = random.Random(count)
    fields = [None, "", "a,b\n1,2\n", "\r"] * 9
    fields += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 9))) for _ in range(count)
    ]
    return [tuple(rng.choices(fields, k=2)) for _ in range(count)]


@settings(max_examples=500)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    st.sampled_from(",\t"),
)
def test_fields_and_quote_states_match_serial_reader_at_every_split(text, sep):
    text += '\nx"\n'
    unsplit = QuotedLines(text.encode(), sep)
    records = unsplit.records().cast(pa.list_(pa.string())).tolist()
    assert records == parse_csv_reference(text, sep)
    for offset in unsplit.breaks[:-1] + 1:
        head = QuotedLines(text.encode()[:offset], sep)
        tail = QuotedLines(text.encode()[offset:], sep)
        breaks = [
            *head.record_breaks(False),
            *offset + tail.record_breaks(head.states(False)[-1]),
        ]
        assert breaks == unsplit.record_breaks(False).tolist() and len(breaks) == len(
            records
        )


def test_records_are_read_intact_exactly_once_at_any_split_offset(few_tasks, tmp_path):
    # Deliberately corrupted for the test: stray quotes, ragged records and blank lines.
    text = (
        '\r\n"x\ny",b,c\r\n'
        + "".join(random.Random(1).choices(TEXT_FRAGMENTS, k=1500))
        + '\nx",last'
    )
    (path := tmp_path / "dump.csv").write_bytes(text.encode("utf-8-sig"))
    header, *records = parse_csv_reference(text)
    expected = [(n, *[*record, None, None][:3]) for n, record in enumerate(records, 1)]
    session = few_tasks.newSession()
    session.conf.set("spark.sql.files.maxPartitionNum", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")

    def assert_matches_reference(range_bytes: int | None) -> None:
        fields_df = read_dump_fields(
            session, str(path), range_bytes=range_bytes, number="n"
        )
        assert fields_df.columns == ["n", *header]
        assert fields_df.orderBy("n").collect() == expected

    run_concurrently(session, assert_matches_reference, [1, 37, 400, None])


@pytest.mark.parametrize("sep", ",\t")
def test_reads_same_rows_below_and_above_max_partition_bytes(
    spark, table, tmp_path, sep
):
    rows = [*make_random_rows(400), ("long", '"\n' * 5000)]
    path = f"{tmp_path}/dump"
    write_dump(table("a string, `b,c` string", rows), path, sep)
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    assert has_large_file(small_split_session, path) and not has_large_file(spark, path)
    for session in (spark, small_split_session):
        fields_df = read_string_columns(session, path, sep)
        assert fields_df.columns == ["a", "b,c"] and Counter(
            fields_df.collect()
        ) == Counter(rows)
    sizes_df = FileRanges(small_split_session, path, b"\n").map(
        lambda _, blocks: [[{"n": sum(map(len, blocks))}]], "n long"
    )
    assert max(sizes_df.collect()).n < 3100


def test_reads_bzip2_file_split_across_tasks(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (n, f"{rng.getrandbits(99)}\n{rng.getrandbits(99)}") for n in range(1, 7000)
    ]
    text = "text\n" + "".join(f'"{value}"\n' for _, value in rows)
    (path := tmp_path / "dump.csv.bz2").write_bytes(
        bz2.compress(text.encode(), compresslevel=1)
    )
    assert (
        sorted(read_dump_fields(spark, str(path), ",", 30_000, "n").collect()) == rows
    )


def test_column_names_are_made_unique_and_headers_must_match(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,,A\n1,2,3\n")
    (tmp_path / "two.csv").write_text("a,,A")
    fields_df = read_dump_fields(spark, str(tmp_path))
    assert fields_df.columns == ["a0", "_c1", "A2"] and fields_df.collect() == [
        ("1", "2", "3")
    ]
    (tmp_path / "three.csv").write_text("b\n")
    with pytest.raises(MalformedFileError, match="several headers"):
        read_dump_fields(spark, str(tmp_path))


def test_rerun_replaces_table_unless_file_is_truncated(spark, tmp_path):
    def write_and_load(name: str, text: str) -> None:
        (tmp_path / name).write_text(text)
        run_delimited_load(
            spark, f"{tmp_path}/{name}", "id int", f"{tmp_path}/out", "\t"
        )

    write_and_load("first", "id\n1\n")
    write_and_load("second", 'note\tid\r\n"a\r\n7"\t9\r\n\t3\r\n')
    with pytest.raises(MalformedFileError, match="record 2 is never closed"):
        write_and_load("third", 'id\n4\n"5\n')
    with pytest.raises(MalformedFileError, match="no header"):
        write_and_load("fourth", "")
    published_df = read_table(
        spark, releases.get_latest_release_path(spark, f"{tmp_path}/out"), "records"
    )
    assert sorted(published_df.collect()) == [(1, 9), (2, 3)]
