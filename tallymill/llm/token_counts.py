"""Compute the exact token count of every prefix of a text.

A single dynamic programming pass builds a table of counts (see ``prefix_tables``). Truncation and
token budget queries are then table lookups that need no re-tokenization.
"""

import unicodedata
from collections import deque
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import annotate
from tallymill.llm.prefix_tables import IncrementalPrefixTable
from tallymill.llm.tokenizer import BpeTokenizer, memoize_segments
from tallymill.llm.words import lengths_to_offsets


def count_tokens(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    budget: int = 2048,
    text: str = "text",
    keep_prefixes: bool = False,
) -> DataFrame:
    """Add each text's token count and the length of its longest prefix within ``budget`` tokens.

    The new columns are ``n_tokens``, plus ``fit_chars`` and ``fit_tokens`` for that prefix. With
    ``keep_prefixes``, element ``i`` (one-based) of ``prefix_tokens`` is the token count of the
    first ``i`` characters; see ``tokens_in_prefix`` and ``longest_prefix_within``. Counts are not
    monotonic, because a complete word often has fewer tokens than a partial one.

    Null and empty texts have zero tokens. Texts are counted in full regardless of length. All rows
    are kept, including duplicates, and new columns overwrite existing columns of the same name.
    """
    if budget < 0:
        raise ValueError("A token budget cannot be negative")
    counter = docs.sparkSession.sparkContext.broadcast(PrefixCounter(tokenizer))

    def count_batch(texts: pa.Array) -> list:
        prefix_counts, offsets = counter.value.tables(texts)
        lengths = np.diff(offsets)
        padded = np.concatenate([[0], prefix_counts])
        ends_within_budget = np.flatnonzero(padded <= budget)
        fit_end = ends_within_budget[
            ends_within_budget.searchsorted(offsets[1:], "right") - 1
        ]
        fit_chars = np.maximum(fit_end - offsets[:-1], 0)
        columns = [
            padded[offsets[1:]] * (lengths > 0),
            fit_chars,
            padded[fit_end] * (fit_chars > 0),
        ]
        return (
            [*columns, pa.ListArray.from_arrays(offsets, prefix_counts)]
            if keep_prefixes
            else columns
        )

    schema = "n_tokens long, fit_chars long, fit_tokens long"
    return annotate(
        docs, text, count_batch, schema + ", prefix_tokens array<int>" * keep_prefixes
    )


def truncate_texts(
    docs: DataFrame, tokenizer: BpeTokenizer, budget: int, text: str = "text"
) -> DataFrame:
    """Run ``count_tokens`` and truncate each text to its longest prefix within ``budget``.

    Null texts stay null.
    """
    counted = count_tokens(docs, tokenizer, budget, text)
    return counted.withColumn(text, F.left(text, F.col("fit_chars").cast("int")))


def tokens_in_prefix(prefix_tokens: Column, num_chars: Column) -> Column:
    """Look up the token count of the first ``num_chars`` characters, or of all if fewer exist."""
    prefix_length = F.least(num_chars, F.size(prefix_tokens)).cast("int")
    return F.coalesce(F.get(prefix_tokens, prefix_length - 1), F.lit(0))


def longest_prefix_within(prefix_tokens: Column, budget: Column) -> Column:
    """Look up the character length of the longest prefix with at most ``budget`` tokens."""
    valid_lengths = F.transform(
        prefix_tokens, lambda count, index: F.when(count <= budget, index + 1)
    )
    return F.coalesce(F.array_max(valid_lengths), F.lit(0))


class PrefixCounter:
    """Builds a text's prefix count table from per-segment tables, computed from their pieces."""

    def __init__(self, tokenizer: BpeTokenizer):
        self._tokenizer = tokenizer

    def tables(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of every character prefix of each text, with per-text offsets."""
        deltas, offsets = self._tokenizer.by_segment(
            texts, self._changes_in_words, self._changes_in_other, any_length=True
        )
        cumulative = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, out=cumulative[1:])
        return (
            cumulative[1:] - np.repeat(cumulative[offsets[:-1]], np.diff(offsets)),
            offsets,
        )

    def _changes_in_words(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        widths: np.ndarray,
        char_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-character token count deltas for single-piece segments."""
        counts = self._tokenizer.merges.counts(symbols, offsets)
        token_offsets = lengths_to_offsets(counts[offsets[1:] - 1])[:-1]
        cumulative = np.concatenate(
            [[0], counts + np.repeat(token_offsets, np.diff(offsets))]
        )
        return (
            np.diff(cumulative[lengths_to_offsets(widths)]).astype(np.int32),
            char_offsets,
        )

    @cached_property
    def _changes_in_other(self) -> Callable[[str], bytes]:
        return memoize_segments(self._changes_across_pieces)

    def _changes_across_pieces(self, segment: str) -> list[int]:
        """Compute per-character token count deltas for any segment by splitting it incrementally.

        Only the suffix is re-split. Earlier pieces are committed once no contraction or special
        string can affect them, and a long run of one character class just extends the last piece.
        """
        tokenizer = self._tokenizer
        table = IncrementalPrefixTable(self._tokenizer.merges)
        split = tokenizer.pieces
        lookback = max(map(len, ["'re", *tokenizer.special_strings])) + 1
        counts, candidate_boundaries = [0], deque()
        start = committed_tokens = leading_tokens = run_length = n_pieces = 0
        for pos, char in enumerate(segment):
            char_class = tokenizer.run_kind(char)
            extends_run = (
                char_class
                and pos
                and char_class == tokenizer.run_kind(segment[pos - 1])
            )
            run_length = run_length + 1 if extends_run else 0
            if run_length >= lookback:
                counts.append(leading_tokens + table.extend(tokenizer.symbols(char)))
                continue
            pieces = split(segment[start : pos + 1])
            if (
                len(pieces) > n_pieces
                and pos > start
                and not unicodedata.combining(char)
            ):
                candidate_boundaries.append(pos)
            while candidate_boundaries and candidate_boundaries[0] <= pos - lookback:
                boundary = candidate_boundaries.popleft()
                head = split(segment[start:boundary])
                tail = split(segment[boundary : pos + 1])
                if head + tail == pieces:
                    start = boundary
                    committed_tokens = committed_tokens + sum(map(table.replace, head))
                    pieces = tail
            n_pieces = len(pieces)
            leading_tokens = committed_tokens + sum(map(table.replace, pieces[:-1]))
            counts.append(leading_tokens + table.replace(pieces[-1] if pieces else ""))
        return np.diff(counts).tolist()
