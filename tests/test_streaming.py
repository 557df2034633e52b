"""Tests for late-arriving data, deduplication, and recovery from a crash before checkpointing."""

from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException
from tallymill.plans.accounts.fields import FIX_SCHEMA, RAW_SCHEMA
from tallymill.plans.studies.passenger_lists import HEADERS
from tallymill.sources import releases
from tallymill.sources.tables import read_table
from tallymill.sources.xml_files import read_documents
from tallymill.streaming import maps, passengers
from tallymill.streaming.running import append_parquet


@pytest.fixture
def folders(tmp_path):
    """Create an empty input directory and return the input and output paths."""
    (tmp_path / "inbox").mkdir()
    return f"{tmp_path}/inbox", f"{tmp_path}/output"


@pytest.fixture
def crash(spark, folders, monkeypatch):
    """Return a stream runner that injects a failure between publishing and checkpointing."""
    original_publishing = releases.publishing

    @contextmanager
    def publish_and_fail(*args):
        with original_publishing(*args) as release:
            yield release
        raise InterruptedError("power cut")

    def run_until_failure(start_stream):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(releases, "publishing", publish_and_fail)
            start_stream(spark, *folders).awaitTermination()

    return run_until_failure


def test_xml_files_are_ingested_exactly_once(spark, folders, tmp_path, crash):
    (tmp_path / "inbox/a.xml").write_text('<map><node id="1"/></map>')
    (tmp_path / "inbox/empty.xml").touch()
    crash(maps.start_xml_ingest)
    (tmp_path / "inbox/b.xml").write_text('<map><node id="2"/></map>')
    (tmp_path / "inbox/late.xml").touch()
    (tmp_path / "inbox/cut.xml").write_text('<map><node id="3"/>')
    maps.start_xml_ingest(spark, *folders).awaitTermination()
    nodes_df = maps.read_ingested(spark, folders[1], "nodes").select(
        "id", "source_file"
    )
    assert sorted(nodes_df.collect()) == [(1, "a.xml"), (2, "b.xml")]
    malformed = maps.read_ingested(spark, folders[1], "ill_formed_files").collect()
    assert sorted(row.source_file for row in malformed) == [
        "cut.xml",
        "empty.xml",
        "late.xml",
    ]


def test_interval_trigger_keeps_ingesting_new_files(spark, folders, tmp_path):
    original_conf = spark.conf.getAll
    query = maps.start_xml_ingest(spark, *folders, interval="200 milliseconds")
    try:
        for name, text in {"a.xml": "<map/>", "empty.xml": ""}.items():
            (tmp_path / name).write_text(text)
            (tmp_path / name).rename(tmp_path / "inbox" / name)
            query.processAllAvailable()
    finally:
        query.stop()
    files_df = maps.read_ingested(spark, folders[1], "files")
    assert sorted(files_df.collect()) == [("a.xml", True), ("empty.xml", False)]
    assert spark.conf.getAll == original_conf


def test_empty_files_are_reported_in_their_own_batch_across_log_compactions(
    spark, folders, tmp_path
):
    session = spark.newSession()
    names = ["a b+%.xml", "c.xml", "é.xml"]
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "2")
    for name in names:
        (tmp_path / "inbox" / name).touch()
    (tmp_path / "inbox/é b+%.xml").write_text("<map/>")
    maps.start_xml_ingest(session, *folders, files_per_batch=2).awaitTermination()
    files = maps.read_ingested(spark, folders[1], "files").collect()
    assert sorted(files) == sorted(
        [*((name, False) for name in names), ("é b+%.xml", True)]
    )
    assert (
        read_table(
            spark, releases.get_latest_release_path(spark, folders[1]), "files"
        ).count()
        == 2
    )
    documents = read_documents(spark, folders[0]).collect()
    assert sorted(row.source_file for row in documents) == sorted(dict(files))


def test_starting_a_stream_does_not_modify_caller_conf(spark, folders, monkeypatch):
    monkeypatch.setattr(spark.conf, "set", pytest.fail)
    passengers.start_survival_shares(spark, *folders).awaitTermination()


def test_edits_are_deduplicated_across_batches_and_restarts(
    spark, table, folders, crash
):
    def append_edits(*edits):
        schema = "kind string, id string, version string, uid string"
        append_parquet(table(schema, edits), folders[0])

    append_edits(("node", "1", "1", "7"), ("way", "1", "1", "7"))
    maps.start_contributor_counts(spark, *folders).awaitTermination()
    append_edits(("node", "01", "1", "007"), ("node", "1", "2", "7"))
    crash(maps.start_contributor_counts)
    append_edits(
        ("node", "1", "2", "7"), ("way", "2", "1", "8"), ("way", "3", "x", "8")
    )
    maps.start_contributor_counts(spark, *folders).awaitTermination()
    counts_df = maps.contributor_counts(spark, folders[1]).read()
    assert sorted(counts_df.collect()) == [(7, 2, 1, 3), (8, 0, 1, 1)]


def test_survival_shares_resume_from_saved_counts(spark, folders, tmp_path, crash):
    def write_passenger_file(filename, survived):
        fields = ["1", survived, "3", "", "male", *[""] * 5]
        lines = map("\t".join, [HEADERS.values(), fields])
        (tmp_path / "inbox" / filename).write_text("\n".join(lines))

    write_passenger_file("first.tsv", "1")
    crash(passengers.start_survival_shares)
    write_passenger_file("second.tsv", "0")
    passengers.start_survival_shares(spark, *folders).awaitTermination()
    shares_df = read_table(
        spark, releases.get_latest_release_path(spark, folders[1]), "shares"
    ).where("chart = 'sex'")
    assert sorted(shares_df.collect()) == [
        ("sex", "male", 0, 1, 0.5),
        ("sex", "male", 1, 1, 0.5),
    ]
