"""Check each report that has an equivalent SQL query against that query's results in DuckDB."""

from tallymill import catalog
from tests.support import assert_same_rows, parametrize_reports, run_sql

SQL_BY_REPORT = {
    name: catalog.get_equivalent_sql(report)
    for name, report in catalog.discover_reports().items()
}
REPORTS_WITH_SQL = [name for name, sql in SQL_BY_REPORT.items() if sql]


@parametrize_reports(*REPORTS_WITH_SQL)
def test_report_matches_equivalent_sql(result, data_dir):
    expected_columns, expected_rows = run_sql(SQL_BY_REPORT[result.name], data_dir)
    assert result.columns == expected_columns
    assert expected_rows
    assert_same_rows(result.rows, expected_rows)
