"""Tests for file formats, release publishing and merge-on-read tables."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallymill.plans.accounts import fields
from tallymill.plans.accounts.records import run_csv_export, run_csv_import
from tallymill.plans.studies.files import run_file_summary
from tallymill.session import (
    CHECKPOINT_DIR_KEY,
    new_scratch_path,
    get_shared_dir,
    small_table,
)
from tallymill.sources import delimited, merged, releases
from tallymill.sources.records import read_keyed_records, write_keyed_records
from tallymill.sources.tables import recreate_catalog_table
from tests.awkward import TRICKY_TEXT
from tests.support import load, parametrize_reports

FIELD_STRATEGY = st.none() | st.text(
    ' \0\t\r\n",\\#aé\N{ZERO WIDTH NO-BREAK SPACE}', max_size=5
)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.tuples(FIELD_STRATEGY, FIELD_STRATEGY), min_size=50),
    st.sampled_from(",\t"),
)
@example(
    [(None, None), ("", ""), (TRICKY_TEXT, "NaN"), ('""', "\\N"), ('"\0', "\0,")], "\t"
)
def test_delimited_round_trip_preserves_arbitrary_text(spark, rows, sep):
    path = new_scratch_path(spark, "round-trip")
    delimited.write_delimited(small_table(spark, rows, "a string, b string"), path, sep)
    assert Counter(
        delimited.read_string_columns(spark, path, sep).collect()
    ) == Counter(rows)


def test_reads_csv_with_explicit_or_inferred_schema(spark, tmp_path):
    path = tmp_path / "foreign.csv"
    path.write_bytes(b'note,Fixed.Acidity,n,none\r\n"a\nb",7,1,\r\n5,0.5,,\r\n')
    headers = {"acidity": "Fixed.Acidity"}
    typed_df = delimited.read_delimited(
        spark, str(path), "acidity double, note int", ",", headers
    )
    assert typed_df.collect() == [(7, None), (0.5, 5)]
    inferred_df = delimited.read_with_inferred_schema(spark, str(path))
    assert [dtype for _, dtype in inferred_df.dtypes] == [
        "string",
        "double",
        "bigint",
        "string",
    ]
    assert inferred_df.collect() == [("a\nb", 7, 1, None), ("5", 0.5, None, None)]
    with pytest.raises(AnalysisException, match="absent"):
        delimited.read_delimited(spark, str(path), "absent int")


def test_file_summary_profiles_file_with_unknown_schema(spark, tmp_path):
    (tmp_path / "unknown.csv").write_text("name;net.weight\na;1\nb;4\n;\n")
    name_stats, weight_stats = sorted(
        run_file_summary(
            spark, f"{tmp_path}/unknown.csv", f"{tmp_path}/out", ";"
        ).collect()
    )
    assert name_stats == ("name", 1, 2, 1, "text", *[None] * 6)
    assert weight_stats == (
        "net.weight",
        2,
        2,
        1,
        "integer",
        1,
        1.75,
        2.5,
        2.5,
        3.25,
        4,
    )


def test_accounts_csv_round_trip_preserves_values(spark, data_dir, tmp_path):
    run_csv_export(spark, f"{data_dir}/accounts.parquet", f"{tmp_path}/csv")
    export_path = (
        f"{releases.get_latest_release_path(spark, f'{tmp_path}/csv')}/accounts"
    )
    imported_df = run_csv_import(spark, export_path, f"{tmp_path}/table")
    original_df = spark.read.parquet(f"{data_dir}/accounts.parquet")
    assert set(imported_df.collect()) == set(
        fields.parse_accounts(original_df).collect()
    )


def test_csv_import_error_names_missing_column(spark, tmp_path):
    (tmp_path / "short.csv").write_text(
        ",".join(n for n in fields.COLUMNS if n != "bonus")
    )
    with pytest.raises(AnalysisException, match="name `bonus`"):
        run_csv_import(spark, f"{tmp_path}/short.csv", f"{tmp_path}/table")


def test_large_integers_are_classified_as_integer(spark, tmp_path):
    numbers = 2**62, -(10**37), 10**50
    (tmp_path / "wide.csv").write_text("a,b,c\n" + ",".join(map(str, numbers)))
    summary = run_file_summary(
        spark, f"{tmp_path}/wide.csv", f"{tmp_path}/out"
    ).collect()
    assert [row.type_class for row in summary] == ["integer"] * 3
    assert [row.median for row in summary] == list(map(float, numbers))
    assert delimited.read_with_inferred_schema(
        spark, f"{tmp_path}/wide.csv"
    ).first() == (*numbers[:2], 1e50)


@parametrize_reports("csv_typed_summary")
def test_csv_summaries_match_source_tables(result, data_dir):
    tables = {name: load(data_dir, name) for name in ("passengers", "wine_samples")}
    assert len(result.rows) == sum(len(table.columns) for table in tables.values())
    for row in result.rows:
        column = tables[row.source].iloc[:, row.ordinal - 1]
        present = column[column != ""].dropna()
        assert row[1:5] == (
            column.name,
            row.ordinal,
            len(present),
            len(column) - len(present),
        )
        if column.dtype == object:
            assert row[5:] == ("text", *[None] * 6)
        else:
            expected_stats = present.describe()[
                ["min", "25%", "50%", "mean", "75%", "max"]
            ]
            assert row.type_class != "text" and row[6:] == pytest.approx(
                expected_stats.tolist()
            )


def test_keyed_records_round_trip(spark, table, tmp_path):
    rows = [(TRICKY_TEXT, True, "NaN"), ("", False, None)]
    records_df = table("name string, y boolean, x string", rows)
    write_keyed_records(records_df, f"{tmp_path}/records", "name")
    loaded_df = read_keyed_records(
        spark, f"{tmp_path}/records", records_df.schema, "name"
    )
    assert set(loaded_df.collect()) == set(records_df.collect())


def test_recreate_catalog_table_does_not_drop_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="managed table"):
        recreate_catalog_table(spark.range(1), "managed", f"{tmp_path}/new")
    assert spark.table("managed").count() == 3


def test_only_committed_releases_are_visible(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        releases.get_latest_release_path(spark, str(tmp_path))
    for _ in range(2):
        with releases.publishing(spark, str(tmp_path)) as committed:
            Path(committed).mkdir()
        with pytest.raises(InterruptedError), releases.publishing(
            spark, str(tmp_path)
        ) as aborted:
            Path(aborted).mkdir()
            raise InterruptedError
        assert releases.get_latest_release_path(spark, str(tmp_path)).endswith(
            committed
        )


def test_merge_on_read_defers_compaction_and_is_idempotent(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "MAX_WAITING_BATCHES", 3)
    sums_table = merged.MergeOnReadTable(
        spark,
        str(tmp_path),
        "id",
        lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
    )
    sums_table.apply(spark.range(20_000).withColumn("n", F.col("id")), batch_id=0)
    for batch_id, num_snapshots in [(1, 1), (1, 1), (2, 1), (3, 2), (3, 3), (4, 3)]:
        sums_table.apply(table("id long, n long", [(7, 1), (-1, 1)]), batch_id)
        assert len(list(tmp_path.glob("*/snapshot.parquet"))) == num_snapshots
        actual = dict(sums_table.read().where("id IN (-1, 7, 8)").collect())
        assert actual == {-1: batch_id, 7: 7 + batch_id, 8: 8}


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_shared_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
