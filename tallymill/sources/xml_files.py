"""Read and write directories of XML documents, rejecting any document that is not well-formed.

Spark lists the files and distributes them across tasks, where expat parses them. Spark's own XML
parser is not used here because it accepts text after the root element, ignores the case of
names and does not report why a document is malformed. For dumps too large to fit in a single
column value, see ``tallymill.sources.xml_dumps``.
"""

import uuid
from collections import Counter
from collections.abc import Collection, Iterator
from itertools import count
from urllib.parse import quote
from xml.parsers import expat

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.session import SMALL_BATCH_BYTES, ship_package, small_batches, spread
from tallymill.sources import files

ELEMENT_KINDS = ("node", "way", "relation")
ATTRIBUTE_COLUMNS = {"user": "user_name", "timestamp": "edited_at"}
DOCUMENT_SCHEMA = "source_file string, content binary"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
PARSED_SCHEMA = """
    source_file string, element_no long, kind string,
    id string, lat string, lon string, user string, uid string,
    version string, changeset string, timestamp string,
    tags array<struct<k: string, v: string>>,
    nd_refs array<string>,
    members array<struct<type: string, ref: string, role: string>>,
    reason string, content binary
"""
_ROWS_PER_BATCH = 10_000
_CHUNK_BYTES = 128 << 10
_SMALL_FILE_BYTES = 1 << 20
_BYTES_PER_TASK = 64 << 20


def write_documents(documents: DataFrame, folder: str) -> None:
    """Write each ``(source_file, text)`` row to a UTF-8 file of that name, on the executors.

    Writes are atomic and idempotent, so a stream can safely watch ``folder`` and tasks can
    be retried.
    """
    ship_package(documents.sparkSession)
    target_uri = files.qualify_path(documents.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = resolve_arrow_path(target_uri)
        for batch in batches:
            for name, text in zip(batch["source_file"].to_pylist(), batch["text"]):
                temp_path = f"{path}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(text.as_py().encode())
                file_system.move(temp_path, f"{path}/{quote(name, safe='')}")
            yield pa.record_batch({"files": [batch.num_rows]})

    file_system, path = resolve_arrow_path(target_uri)
    file_system.create_dir(path)
    with small_batches(documents.sparkSession):
        spread(documents, "source_file").mapInArrow(
            write_partition, "files long"
        ).count()


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one ``(source_file, content)`` row per file in ``folder``, including empty files.

    Spark assigns only a few dozen files to each task, however small they are. Small inputs are
    therefore repartitioned to avoid a small-files problem in downstream tables.
    """
    scan = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(folder)
    file_listing, file_count, total_bytes = files.get_file_listing(scan)
    documents = _select_non_empty_documents(scan)
    if total_bytes < _SMALL_FILE_BYTES * file_count:
        num_partitions = max(
            spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
        )
        return repartition_documents(documents, file_listing, num_partitions)
    names = documents.select("source_file")
    return documents.union(
        _to_empty_documents(file_listing).join(names, "source_file", "left_anti")
    )


def read_document_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the non-empty files arriving in ``folder`` as ``(source_file, content)`` rows."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _select_non_empty_documents(
        reader.option("maxFilesPerTrigger", files_per_batch).load(folder)
    )


def repartition_documents(
    documents: DataFrame, file_listing: DataFrame, num_partitions: int
) -> DataFrame:
    """Repartition documents by file, adding an empty one for each listed ``uri`` with no row."""
    combined = documents.union(_to_empty_documents(file_listing)).repartition(
        num_partitions, "source_file"
    )
    return combined.groupBy("source_file").agg(F.max("content").alias("content"))


def parse_map_documents(
    documents: DataFrame, kinds: Collection[str] = ELEMENT_KINDS
) -> DataFrame:
    """Parse each document once into a file row plus one row per child of the root in ``kinds``.

    Split the result with ``select_elements``, ``select_files`` and ``select_malformed_files``.
    Evaluate it within ``small_batches`` so that a worker holds only a few documents at a time.
    """
    ship_package(documents.sparkSession)
    schema = StructType.fromDDL(PARSED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for name, document in zip(batch["source_file"], batch["content"]):
                for chunk_rows, size in _iter_document_rows(
                    name.as_py(), document.as_buffer(), kinds
                ):
                    rows += chunk_rows
                    # Limit bytes too: one row can hold a long way or an entire malformed file.
                    buffered_bytes += size
                    if (
                        len(rows) >= _ROWS_PER_BATCH
                        or buffered_bytes >= SMALL_BATCH_BYTES
                    ):
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return documents.mapInArrow(parse_partition, schema).withColumnsRenamed(
        ATTRIBUTE_COLUMNS
    )


def select_elements(parsed: DataFrame) -> DataFrame:
    """Return the map elements, preserving child order. ``element_no`` is numbered per file."""
    return parsed.where(F.col("kind").isNotNull()).drop("reason", "content")


def select_files(parsed: DataFrame) -> DataFrame:
    """Return one ``(source_file, well_formed)`` row per document."""
    well_formed = F.col("reason").isNull().alias("well_formed")
    return parsed.where(F.col("kind").isNull()).select("source_file", well_formed)


def select_malformed_files(parsed: DataFrame) -> DataFrame:
    """Return the malformed documents with their full content and parse error."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "source_file", "reason", "content"
    )


def count_element_names(documents: DataFrame) -> DataFrame:
    """Count each element name's occurrences at any depth and the well-formed files using it."""
    ship_package(documents.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        element_counts, file_counts = Counter(), Counter()
        for batch in batches:
            for content in batch["content"]:
                names = _extract_element_names(content.as_py())
                element_counts.update(names)
                file_counts.update(set(names))
        if element_counts:
            columns = [
                list(element_counts),
                list(element_counts.values()),
                list(map(file_counts.get, element_counts)),
            ]
            yield pa.record_batch(columns, ["element_name", "elements", "files"])

    return (
        documents.mapInArrow(
            count_partition, "element_name string, elements long, files long"
        )
        .groupBy("element_name")
        .agg(F.sum("elements").alias("elements"), F.sum("files").alias("files"))
    )


class ElementReader:
    """Collects the children of the root element that match ``kinds`` as ``parser`` runs.

    Elements are numbered from 1, or by their starting byte offset if ``start_offset`` is given.
    """

    def __init__(
        self,
        parser: expat.XMLParserType,
        source_file: str,
        kinds: Collection[str],
        start_offset: int | None = None,
    ):
        self.rows, self.parents = rows, parents = [], []
        counter = count(1)

        def handle_start_element(name: str, attributes: dict) -> None:
            if len(parents) == 1 and name in kinds:
                use_offsets = start_offset is not None
                element_no = (
                    start_offset + parser.CurrentByteIndex
                    if use_offsets
                    else next(counter)
                )
                attributes.update(
                    source_file=source_file, element_no=element_no, kind=name
                )
                attributes.update(
                    tags=[], nd_refs=[], members=[], reason=None, content=None
                )
                rows.append(attributes)
            elif len(parents) == 2 and parents[1] in kinds:
                if name == "tag":
                    rows[-1]["tags"].append(attributes)
                elif name == "nd":
                    rows[-1]["nd_refs"].append(attributes.get("ref"))
                elif name == "member":
                    rows[-1]["members"].append(attributes)
            parents.append(name)

        parser.StartElementHandler, parser.EndElementHandler = (
            handle_start_element,
            lambda _: parents.pop(),
        )

    def take_finished(self) -> list[dict]:
        """Remove and return the buffered elements, except one that may still be open."""
        finished = self.rows[: -1 if len(self.parents) > 1 else None]
        del self.rows[: len(finished)]
        return finished


def _to_empty_documents(file_listing: DataFrame) -> DataFrame:
    """Build placeholder rows for zero-byte files, which Spark lists but silently skips in scans."""
    encoded_name = F.replace(
        F.substring_index("uri", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return file_listing.select(
        F.url_decode(encoded_name).alias("source_file"), F.lit(b"").alias("content")
    )


def _select_non_empty_documents(scan: DataFrame) -> DataFrame:
    name = F.substring_index("path", "/", -1).alias("source_file")
    return scan.where(F.col("length") > 0).select(name, "content")


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-qualified URI to a PyArrow file system and path."""
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )


def _try_parse(parser: expat.XMLParserType, content: bytes | pa.Buffer) -> str | None:
    """Parse an entire document and return the error message, or None if it is well-formed."""
    try:
        parser.Parse(content, True)
    except expat.ExpatError as error:
        return str(error)
    return None


def _extract_element_names(content: bytes) -> list[str]:
    parser, names = expat.ParserCreate("utf-8"), []
    parser.StartElementHandler = lambda name, _: names.append(name)
    return [] if _try_parse(parser, content) else names


def _iter_document_rows(
    source_file: str, content: pa.Buffer, kinds: Collection[str]
) -> Iterator[tuple[list[dict], int]]:
    """Yield ``(rows, bytes_read)`` for each chunk of a document.

    Elements take far more memory as Python objects than as XML. A multi-chunk document is
    therefore validated first without retaining any, so they can then be yielded incrementally.
    """
    parser = expat.ParserCreate("utf-8")
    offsets = range(0, len(content), _CHUNK_BYTES)
    reader = ElementReader(parser, source_file, kinds)
    is_multi_chunk = len(offsets) > 1
    if reason := _try_parse(
        expat.ParserCreate("utf-8") if is_multi_chunk else parser, content
    ):
        raw_bytes = content.to_pybytes()
        yield [
            {"source_file": source_file, "reason": reason, "content": raw_bytes}
        ], len(raw_bytes)
    elif is_multi_chunk:
        yield [{"source_file": source_file}], 0
        for offset in offsets:
            chunk = content[offset : offset + _CHUNK_BYTES]
            parser.Parse(chunk, offset == offsets[-1])
            yield reader.take_finished(), len(chunk)
    else:
        yield [{"source_file": source_file}, *reader.take_finished()], len(content)
