"""Test the corpus reports against their equivalent SQL and on empty tables."""

import pyarrow.parquet as pq
import pytest

from tallymill.catalog import get_equivalent_sql
from tallymill.llm import reports
from tallymill.session import run_concurrently
from tests.llm.samples import EDGE_CASE_ROWS
from tests.support import assert_same_rows, plan_of, run_sql

REPORTS_WITH_SQL = (
    reports.url_verdicts,
    reports.nearest_vectors,
    reports.near_duplicate_classes,
    reports.benchmark_matches,
    reports.repeated_passages,
)
REPORTS_WITHOUT_SQL = (
    reports.token_counts,
    reports.source_mix,
    reports.language_predictions,
    reports.license_labels,
    reports.quality_verdicts,
    reports.packed_pieces,
    reports.secret_findings,
    reports.token_alignments,
)


@pytest.mark.parametrize("report", REPORTS_WITH_SQL)
def test_report_matches_equivalent_sql(spark, corpus_dir, report):
    result = report(spark, corpus_dir)
    columns, expected = run_sql(get_equivalent_sql(report), corpus_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)
    assert not any(node in plan_of(result) for node in ("Cartesian", "NestedLoop"))


def test_empty_tables_give_empty_results(spark, corpus_dir, tmp_path):
    for name in EDGE_CASE_ROWS:
        empty = pq.read_schema(f"{corpus_dir}/{name}.parquet").empty_table()
        pq.write_table(empty, tmp_path / f"{name}.parquet")
    all_reports = REPORTS_WITH_SQL + REPORTS_WITHOUT_SQL
    results = run_concurrently(
        spark, lambda report: report(spark, str(tmp_path)).collect(), all_reports
    )
    assert results == [[]] * len(all_reports)
