"""SparkSession setup and cluster utilities used by the operators."""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 10
# Spark's default size estimate for a table of unknown size.
UNKNOWN_SIZE_BYTES = 2**63 - 1
SMALL_BATCH_BYTES = 2 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_package_lock = threading.Lock()
_materialized_dfs: weakref.WeakSet[DataFrame] = weakref.WeakSet()
_batch_size_lock = threading.Lock()
_small_batch_ref_counts: Counter[SparkSession] = Counter()
_original_batch_bytes: dict[SparkSession, str] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The library also works with any user-provided session."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tallymill").config(map=options).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all nodes, as configured by ``spark.checkpoint.dir``.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallymill-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss.

    Calling this again on the result is a no-op. Upstream shuffle files are no longer needed, but
    use executor disk space until a later garbage collection. Set ``free_shuffles`` to delete
    them immediately.
    """
    if df not in _materialized_dfs:
        get_shared_dir(df.sparkSession)
        # Aliasing assigns new expression IDs, so the result can be joined with its source.
        aliased_df = df.toDF(*df.columns)
        df = _with_bounded_size_estimate(aliased_df.checkpoint())
        _materialized_dfs.add(df)
        if free_shuffles:
            aliased_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _with_bounded_size_estimate(df: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate to unknown if it exceeds ``UNKNOWN_SIZE_BYTES``.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs.
    In a loop the digit count doubles on each iteration, until it dominates planning time and heap.
    """
    if estimate_size_bytes(df) <= UNKNOWN_SIZE_BYTES:
        return df
    spark = df.sparkSession
    internal_rdd = df._jdf.queryExecution().toRdd()
    jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, df._jdf.schema(), False
    )
    return DataFrame(jdf, spark)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about ``SMALL_BATCH_BYTES`` for actions run inside the context.

    Rows are never split. A default batch holds thousands of whole documents, and each Python
    worker's memory then stays at several times that size. The session's original setting is
    restored when the last thread exits the context.
    """
    with _batch_size_lock:
        if not _small_batch_ref_counts[spark]:
            _original_batch_bytes[spark] = spark.conf.get(_ARROW_BATCH_BYTES_KEY)
            spark.conf.set(_ARROW_BATCH_BYTES_KEY, SMALL_BATCH_BYTES)
        _small_batch_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _batch_size_lock:
            _small_batch_ref_counts[spark] -= 1
            if not _small_batch_ref_counts[spark]:
                del _small_batch_ref_counts[spark]
                spark.conf.set(_ARROW_BATCH_BYTES_KEY, _original_batch_bytes.pop(spark))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` so that expensive per-row work uses all cores.

    Skips the shuffle if ``df`` already has at least ``defaultParallelism`` partitions.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item in a thread pool so that their stages overlap."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame of parameters or fitted statistics, readable without a Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    with _ship_package_lock:
        if spark.sparkContext in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, module in _iter_module_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, module.read_bytes())
        path = files.qualify_path(spark, f"{new_scratch_path(spark, __package__)}.zip")
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _contexts_with_package.add(spark.sparkContext)


def _iter_module_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
