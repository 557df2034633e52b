"""Parallel reads and writes of large text files by byte range.

Spark's text source computes the splits, so any file system it supports works, and ``.bz2`` files
are split at compression blocks. A ``.gz`` or ``.zst`` file is not splittable and is a single range.
"""

import bz2
import gzip
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.session import new_scratch_path, get_shared_dir, ship_package
from tallymill.sources import files

MIN_RANGE_BYTES = 64 << 10
# File extension -> (Spark codec name, Python compressor), for codecs with concatenable streams.
_CODECS = {"bz2": ("bzip2", bz2.compress), "gz": ("gzip", gzip.compress)}


class FileRange(NamedTuple):
    """A range identifier: the file path's hash and approximate start offset in the stored file."""

    file: int
    start: int


RangeReadFn = Callable[
    [FileRange, Iterator[bytes]], Iterator[pa.RecordBatch | list[dict]]
]


class FileRanges:
    """The files at a path, split on ``delimiter`` into ranges of roughly ``range_bytes``.

    Defaults to one range per core, capped at ``spark.sql.files.maxPartitionBytes``. A dedicated
    session pins the splits so they stay the same across passes as executors are added or removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        delimiter: bytes,
        range_bytes: int | None = None,
    ):
        ship_package(spark)
        self.spark = spark
        self.delimiter = delimiter
        session = spark.newSession()
        for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
            session.conf.set(key, value)
        scan_df = session.read.text(path, lineSep=delimiter.decode())
        _, self.n_files, self.stored_bytes = files.get_file_listing(scan_df)
        bytes_per_core = max(
            self.stored_bytes // spark.sparkContext.defaultParallelism + 1,
            MIN_RANGE_BYTES,
        )
        self.range_bytes = range_bytes or min(
            bytes_per_core, get_max_partition_bytes(spark)
        )
        session.conf.set("spark.sql.files.maxPartitionBytes", self.range_bytes)
        session.conf.set("spark.sql.files.minPartitionNum", 1)
        self._pieces = scan_df.select(
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.col("value").cast("binary").alias("piece"),
        )

    def map(self, read_fn: RangeReadFn, schema: str) -> DataFrame:
        """Apply ``read_fn`` to the ordered blocks of each non-empty range and return its rows.

        Joining a file's blocks with the delimiter reproduces its content, except that a trailing
        delimiter is lost.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        delimiter = self.delimiter

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for file_range, blocks in groupby(
                _iter_blocks(batches, delimiter), itemgetter(0)
            ):
                for rows in read_fn(file_range, map(itemgetter(1), blocks)):
                    is_list = isinstance(rows, list)
                    yield (
                        pa.RecordBatch.from_pylist(rows, arrow_schema)
                        if is_list
                        else rows
                    )

        return self._pieces.mapInArrow(read_partition, schema)

    def store(self, read_fn: RangeReadFn, schema: str) -> DataFrame:
        """Materialize ``map`` to a scratch table and read it back in the caller's session."""
        df = self.map(read_fn, schema)
        scratch_path = new_scratch_path(self.spark, "ranges")
        df.write.parquet(scratch_path)
        return self.spark.read.schema(df.schema).parquet(scratch_path)


def get_max_partition_bytes(spark: SparkSession) -> int:
    """``spark.sql.files.maxPartitionBytes`` in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def has_large_file(spark: SparkSession, path: str) -> bool:
    """Return whether any file at ``path`` exceeds the max partition size, using only metadata."""
    scan_df = spark.read.format("binaryFile").load(path)
    max_bytes = get_max_partition_bytes(spark)
    return (
        files.get_file_listing(scan_df)[2] > max_bytes
        and not scan_df.where(F.col("length") > max_bytes).isEmpty()
    )


def write_single_file(
    lines_df: DataFrame, path: str, header: bytes, footer: bytes = b""
) -> None:
    """Write a sorted string column as the lines of a single new UTF-8 file.

    Tasks format and sort the part files, and also concatenate them if ``path`` is in a mounted
    shared directory. Elsewhere tasks cannot write at offsets, so the parts are copied sequentially.
    For ``.bz2`` or ``.gz`` output, each task compresses its part as a separate stream of the file.
    """
    spark = lines_df.sparkSession
    parts_dir = new_scratch_path(spark, "parts")
    codec, compress = _CODECS.get(path.rpartition(".")[2], ("none", bytes))
    header, footer = (compress(data) if data else b"" for data in (header, footer))
    lines_df.write.text(parts_dir, compression=codec)
    uri = files.qualify_path(spark, path)
    shared_uri = files.qualify_path(spark, get_shared_dir(spark))
    on_shared_mount = uri.startswith("file:") and uri.startswith(f"{shared_uri}/")
    concatenate = files.concatenate_in_tasks if on_shared_mount else files.concatenate
    concatenate(spark, f"{parts_dir}/part-*", path, header, footer)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], delimiter: bytes
) -> Iterator[tuple[FileRange, bytes]]:
    for batch in filter(len, batches):
        range_keys = np.column_stack([batch["file"], batch["start"]])
        boundaries = np.flatnonzero((range_keys[1:] != range_keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            chunks = pa.ListArray.from_arrays([start, end], batch["piece"])
            yield FileRange(*range_keys[start].tolist()), pc.binary_join(
                chunks, delimiter
            )[0].as_py()
