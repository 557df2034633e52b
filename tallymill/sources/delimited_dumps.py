"""Parallel reads and writes of arbitrarily large CSV or TSV files with multiline fields.

A task cannot tell whether its byte range starts inside a quoted field. The first pass therefore
computes each range's end state and record count for both cases. A prefix scan over these small
summaries resolves each range's actual start state and first record number. The second pass parses
the records, shuffling only the fragments of those that span a range boundary to reassemble them.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.parsing import finite, named
from tallymill.sources.file_ranges import FileRanges, FileRange, write_single_file
from tallymill.sources.quoting import QuotedLines

# Both arrays are indexed by whether the range starts inside quotes.
_RANGE_SUMMARY_SCHEMA = (
    "file long, start long, ends_inside array<boolean>, records array<long>"
)


class MalformedFileError(ValueError):
    """Raised when delimited input has an unclosed quote or a missing or inconsistent header."""


class _RangeStartState(NamedTuple):
    """The quote state and record number at the start of a range. The header is record 0."""

    inside: bool
    record_no: int


def read_dump_fields(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    range_bytes: int | None = None,
    number: str | None = None,
) -> DataFrame:
    """Read UTF-8 delimited files with identical headers into string columns named by the header.

    If set, ``number`` names an extra first column with the 1-based record number within each file.
    Records end in LF or CRLF, and blank lines are skipped. Unquoted empty fields and missing
    trailing fields are null, and extra fields are ignored. A quote opens a quoted field only at the
    start of the field. Empty or duplicate header names are suffixed with their column index.
    """
    _validate_separator(sep)
    ranges = FileRanges(spark, path, b"\n", range_bytes)
    summaries = ranges.map(
        partial(_summarize_range, sep), _RANGE_SUMMARY_SCHEMA
    ).collect()
    start_states = spark.sparkContext.broadcast(dict(_prefix_scan(summaries, path)))
    schema = (
        "file long, start long, record_no long, fields array<binary>, fragment binary"
    )
    parsed_df = ranges.store(partial(_parse_range, sep, start_states), schema)
    start_states.destroy()

    fragments_df = parsed_df.where("fragment IS NOT NULL").drop("fields")

    def reassemble_records(df: DataFrame) -> DataFrame:
        by_record = df.groupBy("file", "record_no")
        return by_record.applyInArrow(
            lambda fragments: _merge_fragments(sep, fragments),
            "record_no long, fields array<binary>",
        )

    headers = reassemble_records(fragments_df.where("record_no = 0")).distinct().take(2)
    if len(headers) != 1:
        raise MalformedFileError(
            f"{path} has {'several headers' if headers else 'no header'}"
        )
    complete_df = parsed_df.where("fragment IS NULL").select("record_no", "fields")
    return complete_df.union(
        reassemble_records(fragments_df.where("record_no > 0"))
    ).select(
        *([F.col("record_no").alias(number)] if number else []),
        *(
            F.make_valid_utf8(F.get("fields", index).cast("string")).alias(name)
            for index, name in enumerate(_normalize_column_names(headers[0].fields))
        ),
    )


def write_dump(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write ``df`` as a single delimited file with a header, preserving its sort order.

    Strings are quoted if they are empty or contain the separator, a quote or a line break. Null,
    NaN and infinite values are written as empty fields.
    """
    _validate_separator(sep)

    def format_field(text: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        needs_quotes = text.rlike(rf'\A\z|["\r\n\x{ord(sep):02x}]')
        return F.coalesce(F.when(needs_quotes, quoted), text, F.lit(""))

    def format_column_name(name: str) -> str:
        return (
            '"{}"'.format(name.replace('"', '""'))
            if {*name} & {*f'"\r\n{sep}'}
            else name
        )

    values = [
        finite(named(name)) if dtype in ("float", "double") else named(name)
        for name, dtype in df.dtypes
    ]
    line = F.concat_ws(sep, *(format_field(value.cast("string")) for value in values))
    write_single_file(
        df.select(line),
        path,
        f"{sep.join(map(format_column_name, df.columns))}\n".encode(),
    )


def is_simple_separator(sep: str) -> bool:
    """Return whether ``sep`` is a single ASCII character other than a quote or line break."""
    return len(sep) == 1 and sep.isascii() and sep not in '"\r\n'


def _validate_separator(sep: str) -> None:
    if not is_simple_separator(sep):
        raise ValueError(
            f"The separator must be one plain ASCII character, not {sep!r}"
        )


def _summarize_range(
    sep: str, place: FileRange, blocks: Iterator[bytes]
) -> Iterator[list[dict]]:
    quote_states, record_counts = [False, True], [0, 0]
    for block in blocks:
        lines = QuotedLines(block + b"\n", sep)
        record_counts = [
            n + len(lines.record_breaks(state))
            for n, state in zip(record_counts, quote_states)
        ]
        quote_states = [bool(lines.states(state)[-1]) for state in quote_states]
    yield [place._asdict() | {"ends_inside": quote_states, "records": record_counts}]


def _prefix_scan(
    summaries: Iterable[Row], path: str
) -> Iterator[tuple[FileRange, _RangeStartState]]:
    for _, file_summaries in groupby(sorted(summaries), itemgetter(0)):
        state = _RangeStartState(False, 0)
        for file, start, ends_inside, record_counts in file_summaries:
            yield FileRange(file, start), state
            state = _RangeStartState(
                ends_inside[state.inside], state.record_no + record_counts[state.inside]
            )
        if state.inside:
            raise MalformedFileError(
                f"{path}: a quote in record {state.record_no} is never closed"
            )


def _parse_range(
    sep: str, entries: Broadcast, place: FileRange, blocks: Iterator[bytes]
) -> Iterator[pa.RecordBatch | list[dict]]:
    """Parse a range's records, emitting the header and boundary-spanning records as fragments."""

    def build_fragment() -> list[dict]:
        return [
            place._asdict() | {"record_no": record_no, "fragment": b"".join(buffer)}
        ]

    (in_quotes, record_no), buffer = entries.value[place], []
    in_fragment = in_quotes or record_no == 0
    for block in blocks:
        block += b"\n"
        lines = QuotedLines(block, sep)
        ends = lines.record_breaks(in_quotes) + 1
        in_quotes = lines.states(in_quotes)[-1]
        offset = 0
        if in_fragment and len(ends):
            buffer.append(block[: ends[0]])
            yield build_fragment()
            in_fragment, record_no, buffer, offset, ends = (
                False,
                record_no + 1,
                [],
                ends[0],
                ends[1:],
            )
        if len(ends):
            fields = QuotedLines(
                b"".join([*buffer, block[offset : ends[-1]]]), sep
            ).records()
            nulls = pa.nulls(len(ends), pa.int64())
            yield pa.record_batch(
                {
                    "file": nulls,
                    "start": nulls,
                    "record_no": record_no + np.arange(len(ends)),
                    "fields": fields,
                    "fragment": pa.nulls(len(ends), pa.binary()),
                }
            )
            record_no, buffer, offset = record_no + len(ends), [], ends[-1]
        buffer.append(block[offset:])
    if in_quotes:
        yield build_fragment()


def _merge_fragments(sep: str, fragments: pa.Table) -> pa.Table:
    lines = QuotedLines(
        b"".join(fragments.sort_by("start")["fragment"].to_pylist()), sep
    )
    return pa.table(
        {"record_no": fragments["record_no"][:1], "fields": lines.records()}
    )


def _normalize_column_names(header: Sequence[bytes | None]) -> list[str]:
    """Return column names, renaming empty and duplicate ones as Spark's CSV source does."""
    names = [(name or b"").decode(errors="replace") for name in header]
    name_counts = Counter(map(str.lower, names))
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(names)
    ]
