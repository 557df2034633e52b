"""Parallel reads and writes of a single large XML map dump."""

from collections.abc import Collection, Mapping
from functools import partial
from xml.parsers import expat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources import xml_files
from tallymill.sources.file_ranges import write_single_file
from tallymill.sources.xml_dumps import XML_DECLARATION, RangeBoundary, parse_dump

_ATTRIBUTES = ("id", "lat", "lon", "user", "uid", "version", "changeset", "timestamp")
_INVALID_XML_CHARS = r"[^\t\n\r\x20-퟿-�\x{10000}-\x{10FFFF}]"
# Escape whitespace too, because XML parsers normalize it to spaces in attribute values.
_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}
_CHILD_ARRAY_COLUMNS = ("tags", "nd_refs", "members")


def read_map_dump(
    spark: SparkSession,
    path: str,
    kinds: Collection[str] = xml_files.ELEMENT_KINDS,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read elements of the given ``kinds`` from a UTF-8 file of any size and line layout.

    ``element_no`` is the element's starting byte offset. Uncompressed and ``.bz2`` files are read
    in parallel, and only fragments of elements that span a range boundary are shuffled for
    reassembly. A ``.gz`` or ``.zst`` file is not splittable and is streamed by a single task.
    """
    reader = partial(_MapRangeReader, path.rpartition("/")[2], kinds)
    parsed_df = parse_dump(
        spark, path, reader, f"{xml_files.PARSED_SCHEMA}, part long", range_bytes
    )
    elements_df = xml_files.select_elements(
        parsed_df.withColumnsRenamed(xml_files.ATTRIBUTE_COLUMNS)
    )

    def merge_column(name: str) -> Column:
        if name in _CHILD_ARRAY_COLUMNS:
            return F.flatten(
                F.sort_array(F.collect_list(F.struct("part", name)))[name]
            ).alias(name)
        return F.min_by(name, "part").alias(name)

    complete_df = elements_df.where("part IS NULL").drop("part")
    by_element = elements_df.where("part IS NOT NULL").groupBy("element_no")
    return complete_df.unionByName(
        by_element.agg(*map(merge_column, complete_df.drop("element_no").columns))
    )


def write_map_dump(elements_df: DataFrame, path: str) -> None:
    """Write elements as a single UTF-8 XML document, ordered by ``element_no``."""

    def format_attributes(attributes: Mapping[str, Column]) -> Column:
        pairs = []
        for name, value in attributes.items():
            value = F.regexp_replace(value, _INVALID_XML_CHARS, "�")
            for char, escape in _ESCAPES.items():
                value = F.replace(value, F.lit(char), F.lit(escape))
            pairs.append(F.concat(F.lit(f' {name}="'), value, F.lit('"')))
        return F.concat_ws("", *pairs)

    def format_child(name: str, **attributes: Column) -> Column:
        return F.concat(F.lit(f"<{name}"), format_attributes(attributes), F.lit("/>"))

    element_attributes = format_attributes(
        {
            name: F.col(xml_files.ATTRIBUTE_COLUMNS.get(name, name))
            for name in _ATTRIBUTES
        }
    )
    children = F.concat_ws(
        "",
        F.transform("nd_refs", lambda ref: format_child("nd", ref=ref)),
        F.transform("tags", lambda tag: format_child("tag", k=tag.k, v=tag.v)),
    )
    line = F.format_string(
        "<%1$s%2$s>%3$s</%1$s>", "kind", element_attributes, children
    )
    supported_df = elements_df.where(F.col("kind").isin(*xml_files.ELEMENT_KINDS))
    lines_df = supported_df.orderBy("element_no").select(line)
    write_single_file(lines_df, path, XML_DECLARATION + b"<map>\n", b"</map>\n")


class _MapRangeReader(xml_files.ElementReader):
    """Reads one range, setting ``part`` to its start offset on elements that span a boundary."""

    def __init__(
        self,
        name: str,
        kinds: Collection[str],
        parser: expat.XMLParserType,
        boundary: RangeBoundary,
        shift: int,
    ):
        super().__init__(parser, name, kinds, shift)
        self.part = boundary.byte
        self.parents.extend(element.name.decode() for element in boundary.elements)
        if len(self.parents) > 1 and self.parents[1] in kinds:
            partial_row = {
                "element_no": boundary.elements[1].byte,
                "kind": self.parents[1],
                "part": self.part,
            }
            self.rows.append(
                partial_row | {column: [] for column in _CHILD_ARRAY_COLUMNS}
            )

    def take(self, is_last: bool) -> list[dict]:
        complete_rows = self.take_finished()
        return complete_rows + [
            row | {"part": self.part} for row in self.rows if is_last
        ]
