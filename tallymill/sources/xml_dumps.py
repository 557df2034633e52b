"""Parallel parsing of a single XML document of any size and layout.

The file is split before a ``<``, which does not start a tag inside a comment, CDATA section or
processing instruction. The first pass summarizes each range for all four possible start states:
its end state, how many earlier elements it closes and which it leaves open. A prefix scan over the
summaries resolves each range's actual context. In the second pass, expat parses each range wrapped
in synthetic markup for that context, so all ranges are well-formed if and only if the document is.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from functools import partial
from itertools import chain
from typing import NamedTuple, Protocol
from xml.parsers import expat

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallymill.session import materialize, ship_package, small_batches, spread
from tallymill.sources.file_ranges import FileRanges, FileRange, write_single_file

XML_DECLARATION = b'<?xml version="1.0" encoding="UTF-8"?>\n'

# Indexed by the state a range can start in: element content, comment, CDATA or processing instruction.
_OPENING_DELIMITERS = b"", b"<!--", b"<![CDATA[", b"<?"
_CLOSING_DELIMITERS = b"", b"-->", b"]]>", b"?>"
_MARKUP_PATTERN = re.compile(
    rb"""<(?:!--|!\[CDATA\[|\?|/|([^\s/<>!]++)(?:[^<>"']++|"[^<"]*+"|'[^<']*+')*+(?<!/)>)"""
)
_RANGE_SUMMARY_SCHEMA = """file long, start long, size long, prolog binary,
    effects array<struct<
        state: int, closed: int, opened: array<struct<name: binary, byte: long>>
    >>"""
_BOM_LENGTH = 3


class MalformedDumpError(ValueError):
    """Raised when the dump is not well-formed XML."""


class OpenElement(NamedTuple):
    """The name and starting byte offset of an element that is open at a range boundary."""

    name: bytes
    byte: int


class RangeBoundary(NamedTuple):
    """A boundary's byte offset, state (an index into ``_OPENING_DELIMITERS``) and open elements."""

    byte: int
    state: int
    elements: tuple[OpenElement, ...]


class _Effect(NamedTuple):
    """A byte span's state transition: its end state and the elements it closes and leaves open."""

    state: int
    closed: int = 0
    opened: tuple[OpenElement, ...] = ()

    def then(self, other: "_Effect") -> "_Effect":
        remaining = len(self.opened) - other.closed
        opened = (*self.opened[: max(remaining, 0)], *other.opened)
        return _Effect(other.state, self.closed + max(-remaining, 0), opened)


class RangeReader(Protocol):
    """Registers handlers on a parser at the start of a range and buffers rows during parsing."""

    def take(self, is_last: bool) -> list[dict]:
        """Drain the rows that are ready. Must return all remaining rows when ``is_last`` is set."""


def parse_dump(
    spark: SparkSession,
    path: str,
    reader: Callable[[expat.XMLParserType, RangeBoundary, int], RangeReader],
    schema: str,
    range_bytes: int | None = None,
) -> DataFrame:
    """Parse each range of a UTF-8 dump and return the rows, materialized as a scratch table.

    ``reader`` is a factory that takes the parser, the range's start boundary, and the shift to add
    to the parser's byte index to get an offset in the uncompressed document.
    """
    ranges = FileRanges(spark, path, b"<", range_bytes)
    if ranges.n_files > 1:
        raise ValueError(f"A dump is a single file, but {path} holds {ranges.n_files}")
    summaries = sorted(ranges.map(_summarize_range, _RANGE_SUMMARY_SCHEMA).collect())
    if len(summaries) > 1 and summaries[0].prolog is None:
        return parse_dump(spark, path, reader, schema, 4 * ranges.range_bytes)
    size = sum(row.size for row in summaries)
    lost_last_byte = ranges.stored_bytes - size in (1, 1 + _BOM_LENGTH)
    if not size or (lost_last_byte and not path.endswith((".bz2", ".gz", ".zst"))):
        raise MalformedDumpError(f"{path}: no element found at byte {size}")

    boundaries = spark.sparkContext.broadcast(dict(_prefix_scan(summaries)))
    read_fn = partial(_parse_range, reader, summaries[0].prolog, boundaries)
    parsed_df = ranges.store(read_fn, f"{schema}, fault_byte long, fault string")
    boundaries.destroy()
    if (
        first_error := parsed_df.where("fault IS NOT NULL")
        .orderBy("fault_byte")
        .first()
    ):
        raise MalformedDumpError(
            f"{path}: {first_error.fault} at byte {first_error.fault_byte}"
        )
    return parsed_df.drop("fault_byte", "fault")


def count_paths(
    spark: SparkSession, path: str, range_bytes: int | None = None
) -> DataFrame:
    """Count elements by path from the root, returning ``path, element_name, depth, elements``."""
    counts_df = parse_dump(
        spark, path, _PathCounter, "path string, elements long", range_bytes
    )
    return (
        counts_df.groupBy("path")
        .agg(F.sum("elements").alias("elements"))
        .select(
            "path",
            F.substring_index("path", "/", -1).alias("element_name"),
            F.regexp_count("path", F.lit("/")).alias("depth"),
            "elements",
        )
    )


def write_merged_dump(
    documents: DataFrame, order: str, text: str, path: str, root: str
) -> None:
    """Write each document's root element, verbatim and in order, under a single new ``root``.

    Skips documents that are null or malformed, or that have a DOCTYPE they may depend on.
    """

    @F.arrow_udf("string")
    def extract_roots(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_extract_root_element(doc.as_py() or b"") for doc in texts), pa.string()
        )

    ship_package(documents.sparkSession)
    element = extract_roots(F.col(text).cast("binary")).alias("element")
    with small_batches(documents.sparkSession):
        roots_df = materialize(
            spread(documents, order).select(F.col(order).alias("place"), element)
        )
    lines_df = roots_df.where("element IS NOT NULL").orderBy("place").select("element")
    write_single_file(
        lines_df,
        path,
        XML_DECLARATION + f"<{root}>\n".encode(),
        f"</{root}>\n".encode(),
    )


class _PathCounter:
    _MAX_HELD = 100_000

    def __init__(
        self, parser: expat.XMLParserType, boundary: RangeBoundary, shift: int
    ):
        self.counts, path_stack = Counter(), [""]
        for name, _ in boundary.elements:
            path_stack.append(f"{path_stack[-1]}/{name.decode()}")

        def handle_start(name: str, _: dict) -> None:
            path_stack.append(f"{path_stack[-1]}/{name}")
            self.counts[path_stack[-1]] += 1

        parser.StartElementHandler, parser.EndElementHandler = (
            handle_start,
            lambda _: path_stack.pop(),
        )

    def take(self, is_last: bool) -> list[dict]:
        if not is_last and len(self.counts) < self._MAX_HELD:
            return []
        counts, self.counts = self.counts, Counter()
        return [{"path": path[1:], "elements": count} for path, count in counts.items()]


def _restore_delimiters(place: FileRange, blocks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield each block, restoring the leading ``<`` removed by splitting."""
    if not place.start:
        yield next(blocks)
    yield from (b"<" + block for block in blocks)


def _summarize_range(place: FileRange, blocks: Iterator[bytes]) -> Iterator[list[dict]]:
    blocks = _restore_delimiters(place, blocks)
    prolog = None
    if not place.start:
        prolog, blocks = _split_prolog(blocks)
    effects, size = list(map(_Effect, range(len(_OPENING_DELIMITERS)))), len(
        prolog or b""
    )
    for block in blocks:
        # The candidate states converge quickly, so scan each block once per distinct state.
        block_effects = {
            state: _compute_block_effect(block, size, state)
            for state in {e.state for e in effects}
        }
        effects, size = [e.then(block_effects[e.state]) for e in effects], size + len(
            block
        )
    yield [place._asdict() | {"size": size, "prolog": prolog, "effects": effects}]


def _compute_block_effect(block: bytes, block_offset: int, state: int) -> _Effect:
    closed_count, open_elements, offset = 0, [], 0
    while (offset := block.find(_CLOSING_DELIMITERS[state], offset)) >= 0:
        for match in _MARKUP_PATTERN.finditer(block, offset):
            if match[1]:
                open_elements.append(
                    OpenElement(match[1], block_offset + match.start())
                )
            elif match[0] != b"</":
                state = _OPENING_DELIMITERS.index(match[0])
                offset = match.end()
                break
            elif open_elements:
                open_elements.pop()
            else:
                closed_count += 1
        else:
            return _Effect(0, closed_count, tuple(open_elements))
    return _Effect(state, closed_count, tuple(open_elements))


def _split_prolog(blocks: Iterator[bytes]) -> tuple[bytes | None, Iterable[bytes]]:
    """Return the XML prolog (None if the root element is not reached) and the remaining blocks."""
    parser = expat.ParserCreate("utf-8")
    start_offsets = []
    buffer = b""
    parser.StartElementHandler = lambda *_: start_offsets.append(
        parser.CurrentByteIndex
    )
    for block in blocks:
        buffer += block
        try:
            parser.Parse(block)
        except expat.ExpatError:
            # The second pass reports the parse error.
            start_offsets.append(0)
        if start_offsets:
            return buffer[: start_offsets[0]], chain(
                [buffer[start_offsets[0] :]], blocks
            )
    return None, [buffer]


def _prefix_scan(
    summaries: Sequence[Row],
) -> Iterator[tuple[FileRange, tuple[RangeBoundary, RangeBoundary]]]:
    """Yield each range's start and end boundaries. Nothing may remain open after the last range."""
    start = RangeBoundary(0, 0, ())
    for row in summaries:
        state, closed, opened = row.effects[start.state]
        rebased = tuple(
            OpenElement(bytes(name), start.byte + offset) for name, offset in opened
        )
        elements = (
            _Effect(0, 0, start.elements).then(_Effect(state, closed, rebased)).opened
        )
        end = RangeBoundary(
            start.byte + row.size,
            *((0, ()) if row is summaries[-1] else (state, elements)),
        )
        yield FileRange(row.file, row.start), (start, end)
        start = end


def _parse_range(
    reader: Callable,
    prolog: bytes,
    cuts: Broadcast,
    place: FileRange,
    blocks: Iterator[bytes],
) -> Iterator[list[dict]]:
    (start, end), prefix, parser = cuts.value[place], b"", expat.ParserCreate("utf-8")
    if start.byte:
        # If no element is open, the root element has already been closed.
        tags = b"".join(b"<%s>" % name for name, _ in start.elements) or b"<root/>"
        prefix = (
            prolog
            + tags
            + (_OPENING_DELIMITERS[start.state] + b"cut " if start.state else b"")
        )
    suffix = b" " + _CLOSING_DELIMITERS[end.state] if end.state else b""
    suffix += b"".join(b"</%s>" % name for name, _ in reversed(end.elements))
    shift = start.byte - len(prefix)
    try:
        parser.Parse(prefix)
        range_reader = reader(parser, start, shift)
        for block in _restore_delimiters(place, blocks):
            parser.Parse(block)
            yield range_reader.take(False)
        _flush_parser(parser)
        yield range_reader.take(True)
        parser.EndElementHandler = None
        parser.Parse(suffix, True)
    except expat.ExpatError as error:
        error_offset = max(shift + parser.ErrorByteIndex, start.byte)
        yield [{"fault_byte": error_offset, "fault": expat.ErrorString(error.code)}]


def _flush_parser(parser: expat.XMLParserType) -> None:
    """Force the parser to process buffered input. Only newer expat versions defer parsing."""
    with suppress(AttributeError):
        parser.SetReparseDeferralEnabled(False)
    parser.Parse(b"")


def _extract_root_element(content: bytes) -> str | None:
    parser, offsets, depth = expat.ParserCreate("utf-8"), [], 0

    def record_offset(*_) -> None:
        offsets.append(parser.CurrentByteIndex)

    def update_depth(delta: int, *_) -> None:
        nonlocal depth
        if not depth:
            record_offset()
        depth += delta
        if not depth:
            parser.DefaultHandler = record_offset

    def reject_doctype(*_) -> None:
        raise expat.ExpatError

    parser.StartElementHandler, parser.EndElementHandler = partial(
        update_depth, 1
    ), partial(update_depth, -1)
    parser.StartDoctypeDeclHandler = reject_doctype
    try:
        parser.Parse(content, True)
    except expat.ExpatError:
        return None
    return content[slice(*[*offsets, None][:2])].decode()
