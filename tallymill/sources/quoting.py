"""Vectorized quote tracking and field parsing for blocks of CSV lines.

The quote state depends only on runs of consecutive quotes. An even-length run leaves it unchanged.
An odd-length run after a separator or line break toggles it. Any other odd-length run resets it to
unquoted: the run either closes a field or is literal text in an unquoted one, as in ``5" pipe``.
"""

import numpy as np
import pyarrow as pa

_QUOTE, _LF, _CR = b'"\n\r'


class QuotedLines:
    """A block of complete, LF-terminated lines. The first may start inside a quoted field."""

    def __init__(self, lines: bytes, sep: str):
        self.data = np.frombuffer(lines, np.uint8)
        self.sep = ord(sep)
        run_bounds = np.flatnonzero(np.diff(self.data == _QUOTE, prepend=False))
        self.runs = run_bounds[::2]
        self.lengths = run_bounds[1::2] - run_bounds[::2]
        self.may_open = np.isin(self.data[self.runs - 1], (self.sep, _LF))
        self.breaks = np.flatnonzero(self.data == _LF)

    def states(self, starts_in_quotes: bool) -> np.ndarray:
        """Return whether the parser is inside quotes at the start and after each run of quotes."""
        is_odd = self.lengths % 2 == 1
        toggles = np.cumsum(np.append(starts_in_quotes, is_odd & self.may_open))
        toggles_at_reset = np.maximum.accumulate(
            toggles * np.append(False, is_odd & ~self.may_open)
        )
        return (toggles - toggles_at_reset) % 2 == 1

    def record_breaks(self, starts_in_quotes: bool) -> np.ndarray:
        """Return the offsets of unquoted line breaks, excluding blank lines."""
        line_ends = self._unquoted(self.breaks, starts_in_quotes)
        prev_offsets = line_ends - 1 - (self.data[line_ends - 1] == _CR)
        return line_ends[self.data[prev_offsets] != _LF]

    def records(self) -> pa.ListArray:
        """Parse a block of complete records into binary fields. Unquoted empty fields are null."""
        data = self.data
        field_ends = self._unquoted(
            np.flatnonzero((data == self.sep) | (data == _LF)), False
        )
        is_last_field = data[field_ends] == _LF
        has_cr = is_last_field & (data[field_ends - 1] == _CR)
        syntax_offsets = np.sort(
            np.concatenate([field_ends, field_ends[has_cr] - 1, self._syntax_quotes()])
        )
        offsets = np.append(
            0, field_ends - syntax_offsets.searchsorted(field_ends)
        ).astype(np.int32)
        is_not_null = np.diff(field_ends, prepend=-1) - has_cr > 1
        buffers = (
            np.packbits(is_not_null, bitorder="little"),
            offsets,
            np.delete(data, syntax_offsets),
        )
        fields = pa.Array.from_buffers(
            pa.binary(), len(field_ends), list(map(pa.py_buffer, buffers))
        )
        record_offsets = np.append(0, np.flatnonzero(is_last_field) + 1)
        is_blank = (np.diff(record_offsets) == 1) & ~is_not_null[record_offsets[:-1]]
        return pa.ListArray.from_arrays(record_offsets, fields).filter(~is_blank)

    def _unquoted(self, offsets: np.ndarray, starts_in_quotes: bool) -> np.ndarray:
        return offsets[~self.states(starts_in_quotes)[self.runs.searchsorted(offsets)]]

    def _syntax_quotes(self) -> np.ndarray:
        """Return the offsets of quotes that open or close a field, or escape another quote."""
        was_in_quotes = self.states(False)[:-1]
        counts = np.where(was_in_quotes, (self.lengths + 1) // 2, self.lengths // 2 + 1)
        counts *= was_in_quotes | self.may_open
        return np.repeat(self.runs - np.cumsum(counts) + counts, counts) + np.arange(
            counts.sum()
        )
