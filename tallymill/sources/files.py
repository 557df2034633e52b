"""Small-file I/O and listing helpers for any file system configured in the Spark session."""

import json
import os
import shutil
from collections.abc import Iterator
from contextlib import closing
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes its file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    fs, hadoop_path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def glob_reversed(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Iterate over paths matching ``pattern`` in reverse, fetching each lazily from the JVM."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return (
        statuses[index].getPath().toString() for index in reversed(range(len(statuses)))
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def get_file_listing(scan_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return a scan's input files as a ``uri`` DataFrame, plus their count and total bytes.

    Reuses Spark's existing file listing and keeps the paths in the JVM.
    """
    spark = scan_df.sparkSession
    uris = scan_df._jdf.inputFiles()
    uri_dataset = spark._jsparkSession.createDataset(
        getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
            uris
        ),
        getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING(),
    )
    total_bytes = scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        DataFrame(uri_dataset.toDF(), spark).toDF("uri"),
        len(uris),
        int(str(total_bytes)),
    )


def count(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match ``pattern``."""
    fs, hadoop_path = _resolve(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def concatenate(
    spark: SparkSession, pattern: str, path: str, header: bytes, footer: bytes
) -> None:
    """Stream the numbered part files that match ``pattern`` into a new file, in order."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as target:
        target.write(header)
        for part in sorted(glob(spark, pattern), key=len):
            part_fs, part_path = _resolve(spark, part)
            with closing(part_fs.open(part_path)) as source:
                source.transferTo(target)
        target.write(footer)


def concatenate_in_tasks(
    spark: SparkSession, pattern: str, path: str, header: bytes, footer: bytes
) -> None:
    """Concatenate part files on a cluster-wide mount, with one task copying each to its offset."""
    parts = [
        part.removeprefix("file:") for part in sorted(glob(spark, pattern), key=len)
    ]
    *offsets, footer_offset = accumulate(
        map(os.path.getsize, parts), initial=len(header)
    )
    output_path = qualify_path(spark, path).removeprefix("file:")
    os.makedirs(os.path.dirname(output_path), exist_ok=True)
    with open(output_path, "xb") as target:
        target.write(header)

    def copy_part(part_and_offset: tuple[str, int]) -> None:
        part, offset = part_and_offset
        with open(part, "rb") as source, open(output_path, "r+b") as target:
            target.seek(offset)
            shutil.copyfileobj(source, target)

    spark.sparkContext.parallelize(
        list(zip(parts, offsets)), max(1, len(parts))
    ).foreach(copy_part)
    with open(output_path, "r+b") as target:
        target.seek(footer_offset)
        target.write(footer)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a JSON file, such as a manifest or a model's parameters."""
    write_bytes(spark, path, json.dumps(value).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_bytes(spark, path))
