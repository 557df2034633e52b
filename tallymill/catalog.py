"""Discovery of reports and jobs, and lookup of each report's equivalent SQL."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

from tallymill import plans, streaming

Report = Callable[[SparkSession, str], DataFrame]


def discover_reports() -> dict[str, Report]:
    """Return public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for name, function in _iter_public_functions()
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_jobs() -> dict[str, Callable]:
    """Return all batch and streaming jobs, keyed by name."""
    return {
        name: job
        for name, job in _iter_public_functions()
        if name.startswith(("run_", "start_"))
    }


def get_equivalent_sql(report: Report) -> str | None:
    """Return the report's DuckDB query, or None. The query reads views named after the tables."""
    package = report.__module__.rpartition(".")[0]
    if not package:
        return None
    path = resources.files(package) / "sql" / f"{report.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None


def _iter_public_functions() -> Iterator[tuple[str, Callable]]:
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    yield name, function
