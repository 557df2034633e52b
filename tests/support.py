"""Helpers for comparing results with DuckDB and with plain Python."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, Row


class Result(NamedTuple):
    """The collected output and physical plan of a report."""

    name: str
    columns: list[str]
    rows: list[Row]
    plan: str

    def frame(self, *index: str) -> pd.DataFrame:
        """Return the rows as a pandas DataFrame, indexed and sorted by any given columns."""
        pdf = pd.DataFrame(self.rows, columns=self.columns)
        return pdf.set_index(list(index)).sort_index() if index else pdf


def parametrize_reports(*names: str, larger: bool = False):
    """Run a test once per named report, passing its output through the ``result`` fixture."""
    reports = [(name, larger) for name in names]
    return pytest.mark.parametrize("result", reports, indirect=True, ids=names)


def plan_of(df: DataFrame) -> str:
    """Return the physical plan as a string. This function is thread-safe."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.strip()
    return plan


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a directory's Parquet tables and return its column names and rows."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def load(data_dir: str, table: str) -> pd.DataFrame:
    """Read a Parquet table into pandas, replacing infinities with NaN."""
    pdf = pd.read_parquet(f"{data_dir}/{table}.parquet")
    floats = pdf.select_dtypes(float)
    return pdf.assign(**floats.where(np.isfinite(floats)))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        rows_match = len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        )
        assert rows_match, f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float | int):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so rounding errors do not reorder rows."""
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]
