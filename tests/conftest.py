"""Shared fixtures: the Spark session and the sample tables extended with edge-case rows."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallymill import catalog
from tallymill.session import (
    CHECKPOINT_DIR_KEY,
    build_session,
    ship_package,
    small_table,
)
from tests.awkward import add_edge_case_rows
from tests.support import Result, plan_of

MAX_CONCURRENT_REPORTS = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    ship_package(session)
    return session


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session with AQE partition coalescing and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def few_tasks(spark):
    """Return a session that caps file partitions, so even one-byte splits produce few tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionNum", "3")
    return session


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: small_table(spark, rows, schema)


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("tables")
    add_edge_case_rows(Path(os.environ["TEST_DATA_DIR"], "sf0.001"), folder)
    return str(folder)


@pytest.fixture(scope="session")
def larger_dir(tmp_path_factory) -> str:
    """Return a data directory with ten times as many rows, for accuracy checks on held-out data."""
    folder = tmp_path_factory.mktemp("larger-tables")
    add_edge_case_rows(Path(os.environ["TEST_DATA_DIR"], "sf0.01"), folder)
    return str(folder)


@pytest.fixture(scope="session")
def started_reports() -> dict:
    """Cache report futures across test modules so that each report runs only once."""
    return {}


@pytest.fixture(scope="module")
def running_reports(request, spark, data_dir, larger_dir, started_reports):
    """Submit the reports needed by the module's selected tests to a bounded thread pool."""
    reports = catalog.discover_reports()

    def run_report(name: str, use_larger_data: bool) -> Result:
        df = reports[name](spark, larger_dir if use_larger_data else data_dir)
        return Result(name, df.columns, df.collect(), plan_of(df))

    tests = [item for item in request.session.items if item.module is request.module]
    required_reports = [
        item.callspec.params["result"]
        for item in tests
        if "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_REPORTS)
    for report in required_reports:
        if report not in started_reports:
            started_reports[report] = pool.submit(run_report, *report)
    yield started_reports
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_reports) -> Result:
    """Return the result of the report that the test selects with ``parametrize_reports``."""
    return running_reports[request.param].result()


@pytest.fixture
def batch_limits(monkeypatch):
    """Spy on a function that takes a DataFrame first, recording the Arrow batch limit per call."""

    def spy_on(target, name: str) -> list[str]:
        limits, original = [], getattr(target, name)

        def wrapper(df, *args):
            limits.append(
                df.sparkSession.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
            )
            return original(df, *args)

        monkeypatch.setattr(target, name, wrapper)
        return limits

    return spy_on
