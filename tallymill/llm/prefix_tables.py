"""Compute the BPE encoding of every prefix of a piece of text by dynamic programming.

Removing the last token from an encoding leaves the encoding of a shorter prefix. Of all the tokens
that match the end of a prefix, exactly one is therefore compatible with the last token of the text
before it, and the prefix has one more token than that shorter prefix.

If the vocabulary has an end-of-word suffix, a prefix ends in a *final* token when the piece ends
there, and in an *inner* token when it continues. Otherwise the two are the same.
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd

from tallymill.llm.words import lengths_to_offsets, ranges

_NONE = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max
_CACHED_PAIRS = 1 << 16
# Longer pieces are split into windows of WINDOW symbols, each with RUN_UP symbols of left context.
WINDOW = 128
RUN_UP = 16
_WINDOWS_AT_ONCE = 4096
_CACHED_WINDOWS = 1024


@dataclass(frozen=True)
class PrefixTables:
    """The token count and last token (final and inner) of the prefix ending at each symbol."""

    counts: np.ndarray
    final: np.ndarray
    inner: np.ndarray


class Merges:
    """The tokens a BPE model can produce, and which pairs of them can be adjacent."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        triples = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left_ids, right_ids, merged_ids = np.array(triples, np.int64).reshape(-1, 3).T
        if len(np.unique(merged_ids)) < len(merged_ids):
            raise ValueError("Each token must come from a single merge")
        # Each array has a trailing sentinel element, indexed by _NONE.
        size = max(vocab.values()) + 2
        self._rank, self._first_part, self._second_part, self.length = np.full(
            (4, size), _NONE
        )
        self._rank[merged_ids] = np.arange(len(merged_ids))
        self._first_part[merged_ids], self._second_part[merged_ids] = (
            left_ids,
            right_ids,
        )
        self._pairs = pd.Index(left_ids << 32 | right_ids)
        unreachable = set(
            merged_ids[
                ~self._stay_apart(left_ids, right_ids, self._rank[merged_ids])
            ].tolist()
        )
        usable = {
            text: token for text, token in vocab.items() if token not in unreachable
        }
        usable = {
            s: t
            for s, t in usable.items()
            if self._rank[t] >= 0 or s[1:] in ("", suffix)
        }
        self.inner = {
            text: t for text, t in usable.items() if not suffix or suffix not in text
        }
        self.final = {
            s.removesuffix(suffix): t for s, t in usable.items() if s.endswith(suffix)
        }
        for tokens in (self.inner, self.final):
            self.length[list(tokens.values())] = list(map(len, tokens))
        self.longest = int(self.length.max())

        # Build a token trie, with each transition keyed by its parent node and next symbol.
        prefixes = {
            s[:end] for s in self.inner | self.final for end in range(1, len(s) + 1)
        }
        nodes = {text: node for node, text in enumerate(prefixes)}
        self._steps = pd.Index(
            [nodes.get(s[:-1], _NONE) << 32 | ord(s[-1]) for s in nodes]
        )
        self._inner_at = np.array(
            [self.inner.get(text, _NONE) for text in nodes], np.int32
        )
        self._final_at = np.array(
            [self.final.get(text, _NONE) for text in nodes], np.int32
        )
        self.may_follow = lru_cache(_CACHED_PAIRS)(
            lambda left, right: self.followers(np.array([left]), np.array([right])).size
            > 0
        )

    def counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of every prefix in a batch of pieces of any length."""
        lengths = np.diff(offsets)
        if not (is_long := lengths > WINDOW).any():
            return self.sweep(symbols, offsets).counts
        long_mask = np.repeat(is_long, lengths)
        counts = np.empty(len(symbols), np.int32)
        counts[~long_mask] = self.sweep(
            symbols[~long_mask], lengths_to_offsets(lengths[~is_long])
        ).counts
        counts[long_mask] = _WindowedTables(
            self, symbols[long_mask], lengths[is_long]
        ).counts()
        return counts

    def sweep(self, symbols: np.ndarray, offsets: np.ndarray) -> PrefixTables:
        """Build prefix tables for a batch of short pieces, advancing all one symbol at a time.

        Common prefixes are computed once. A prefix has a *match* for each candidate token in
        progress, which tracks its trie node and the last token and token count before it.
        """
        tables = np.empty((3, len(symbols)), np.int32)
        position, end = offsets[:-1], offsets[1:]
        prefix = np.zeros(len(position), np.int64)
        match_prefix, node, left, count = np.array([[0], [_NONE], [_NONE], [0]])
        while len(position):
            prefix, transitions = pd.factorize(
                prefix << 32 | symbols[position], sort=True
            )
            fan_out = np.bincount(transitions >> 32, minlength=match_prefix.max() + 1)
            match = np.repeat(np.arange(len(match_prefix)), fan_out[match_prefix])
            match_prefix = ranges(
                lengths_to_offsets(fan_out)[match_prefix], fan_out[match_prefix]
            )
            node = self._steps.get_indexer(
                node[match] << 32 | transitions[match_prefix] & 0xFFFFFFFF
            )
            active = np.flatnonzero(node != _NONE)
            match_prefix = match_prefix[active]
            node = node[active]
            match = match[active]
            left, count = left[match], count[match]

            final_matches = self.followers(left, self._final_at[node])
            inner_matches = self.followers(left, self._inner_at[node])
            by_prefix = np.empty((3, len(transitions)), np.int32)
            by_prefix[:2, match_prefix[final_matches]] = (
                count[final_matches] + 1,
                self._final_at[node[final_matches]],
            )
            by_prefix[2, match_prefix[inner_matches]] = last_tokens = self._inner_at[
                node[inner_matches]
            ]
            for table, values in zip(tables, by_prefix):
                table[position] = values[prefix]

            match_prefix = np.append(match_prefix, match_prefix[inner_matches])
            left = np.append(left, last_tokens)
            count = np.append(count, count[inner_matches] + 1)
            node = np.append(node, np.full(len(inner_matches), _NONE))
            unfinished = np.flatnonzero(position + 1 < end)
            position = position[unfinished] + 1
            end = end[unfinished]
            prefix = prefix[unfinished]
        return PrefixTables(*tables)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for short pieces by backtracking through their tables."""
        tables = self.sweep(symbols, offsets)
        start, position = offsets[:-1], offsets[1:] - 1
        id_offsets = lengths_to_offsets(tables.counts[position])
        ids = np.empty(id_offsets[-1], np.int32)
        output_index = id_offsets[1:] - 1
        token = tables.final[position]
        while len(output_index):
            ids[output_index] = token
            position = position - self.length[token]
            active = position >= start
            start = start[active]
            position = position[active]
            output_index = output_index[active] - 1
            token = tables.inner[position]
        return ids, id_offsets

    def ending(
        self, vocab: dict[str, int], suffix: str, inner: list[int], end: int
    ) -> tuple[int, int]:
        """Return the ``vocab`` token that ends the prefix of length ``end``, and its start offset.

        ``suffix`` is the end of that prefix, and ``inner[n]`` is the last token of the prefix of
        length ``n``.
        """
        for length in range(1, len(suffix) + 1):
            token = vocab.get(suffix[-length:])
            if token is not None and self.may_follow(inner[end - length], token):
                return token, end - length
        raise ValueError(f"The vocabulary cannot encode {suffix!r}")

    def followers(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the indices where the right token exists and can follow the left token."""
        present = np.flatnonzero(right_ids != _NONE)
        codes, pairs = pd.factorize(left_ids[present] << 32 | right_ids[present])
        is_compatible = self._stay_apart(
            pairs >> 32, pairs & 0xFFFFFFFF, np.full(len(pairs), _NO_MERGE_RANK)
        )
        return present[is_compatible[codes]]

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, before: np.ndarray
    ) -> np.ndarray:
        """Return a mask of token pairs whose boundary no merge with rank < ``before`` crosses.

        The merges that built each token are undone in reverse order. At each step, the two tokens
        at the boundary must not have a merge that would apply earlier than the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            rank = self._pairs.get_indexer(left << 32 | right)
            would_merge = (rank != _NONE) & (rank < before)
            is_compatible[pair_indices[would_merge]] = False
            undo_left = self._rank[left] > self._rank[right]
            before = np.where(undo_left, self._rank[left], self._rank[right] + 1)
            active = ~would_merge & (undo_left | (self._rank[right] != _NONE))
            left = np.where(undo_left, self._second_part[left], left)[active]
            right = np.where(undo_left, right, self._first_part[right])[active]
            pair_indices = pair_indices[active]
            before = before[active]
        return is_compatible


class IncrementalPrefixTable:
    """The prefix table for a single piece of any length, which can be extended or replaced."""

    def __init__(self, merges: Merges):
        self._merges = merges
        self._symbols: list[str] = []
        self._last, self._counts = [_NONE], [0]

    def replace(self, piece: str) -> int:
        """Replace the current piece, reusing the common prefix, and return the new token count."""
        prefix_len = len(os.path.commonprefix([self._symbols, list(piece)]))
        del (
            self._symbols[prefix_len:],
            self._last[prefix_len + 1 :],
            self._counts[prefix_len + 1 :],
        )
        return self.extend(piece[prefix_len:])

    def extend(self, symbols: str) -> int:
        """Append symbols to the current piece and return the new token count."""
        for symbol in symbols:
            self._symbols.append(symbol)
            token, count = self._ending(self._merges.inner)
            self._last.append(token)
            self._counts.append(count)
        return self._ending(self._merges.final)[1] if self._symbols else 0

    def _ending(self, vocab: dict[str, int]) -> tuple[int, int]:
        suffix = "".join(self._symbols[-self._merges.longest :])
        token, start = self._merges.ending(
            vocab, suffix, self._last, len(self._symbols)
        )
        return token, self._counts[start] + 1


class _WindowedTables:
    """The last tokens of every prefix of long pieces, computed over batches of overlapping windows.

    Encodings from different start offsets converge quickly, so with some left context a window
    nearly always matches the encoding of the whole piece. This is easy to verify because only one
    token is compatible with what precedes it. A window that fails the check, e.g. by starting
    misaligned in a repeating pattern, is recomputed from the verified end of the previous window.
    """

    def __init__(self, merges: Merges, symbols: np.ndarray, lengths: np.ndarray):
        self._merges, self._symbols = merges, symbols
        self._first = np.repeat(
            lengths_to_offsets(lengths)[:-1].astype(np.int32), lengths
        )
        # Include a trailing sentinel element, indexed by _NONE.
        self._final, self._inner = np.full((2, len(symbols) + 1), _NONE, np.int32)
        # No token is longer than a window, so recomputing one directly affects only the next.
        width = max(WINDOW, merges.longest)
        window_starts = np.flatnonzero(
            (np.arange(len(symbols), dtype=np.int32) - self._first) % width == 0
        )
        boundaries = np.append(window_starts, len(symbols))
        recompute_window = lru_cache(_CACHED_WINDOWS)(self._continued)
        for batch_start in range(0, len(window_starts), _WINDOWS_AT_ONCE):
            batch_bounds = boundaries[batch_start : batch_start + _WINDOWS_AT_ONCE + 1]
            changed = False
            for (start, end), failed in zip(
                pairwise(batch_bounds.tolist()), self._sweep(batch_bounds)
            ):
                if failed or changed:
                    self._final[start:end], inner = recompute_window(
                        *self._lead(start, end)
                    )
                    changed = inner != self._inner[start:end].tolist()
                    self._inner[start:end] = inner

    def counts(self) -> np.ndarray:
        """Return the token count of each prefix, computed by pointer doubling."""
        positions = np.arange(len(self._symbols), dtype=np.int32)
        pointers = np.append(self._before(positions, self._inner), np.int32(_NONE))
        counts = (self._inner != _NONE).astype(np.int32)
        while pointers.max() != _NONE:
            counts += counts.take(pointers)
            pointers = pointers.take(pointers)
        return counts[self._before(positions, self._final)] + 1

    def _sweep(self, boundaries: np.ndarray) -> np.ndarray:
        """Fill the windows between ``boundaries``; flag any inconsistent with the previous one."""
        window_starts = boundaries[:-1]
        context_starts = np.maximum(window_starts - RUN_UP, self._first[window_starts])
        sizes = boundaries[1:] - context_starts
        positions = ranges(context_starts, sizes)
        window_ids = np.repeat(np.arange(len(window_starts)), sizes)
        tables = self._merges.sweep(self._symbols[positions], lengths_to_offsets(sizes))
        in_window = positions >= window_starts[window_ids]
        positions = positions[in_window]
        window_ids = window_ids[in_window]
        self._final[positions], self._inner[positions] = (
            tables.final[in_window],
            tables.inner[in_window],
        )
        previous_ends = np.minimum(
            self._before(positions, self._final), self._before(positions, self._inner)
        )
        crosses_boundary = previous_ends < window_starts[window_ids]
        return np.isin(
            np.arange(len(window_starts)),
            window_ids[crosses_boundary][self._misfits(positions[crosses_boundary])],
        )

    def _before(self, positions: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the end position of each prefix's second-to-last token, or ``_NONE`` if absent."""
        previous_ends = positions - self._merges.length[tokens[positions]].astype(
            np.int32
        )
        return np.where(previous_ends < self._first[positions], _NONE, previous_ends)

    def _misfits(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of prefixes whose final or inner token cannot follow the previous token."""
        is_compatible = np.zeros((2, len(positions)), bool)
        for mask, tokens in zip(is_compatible, (self._final, self._inner)):
            left_ids = self._inner[self._before(positions, tokens)].astype(np.int64)
            mask[self._merges.followers(left_ids, tokens[positions])] = True
        return ~is_compatible.all(axis=0)

    def _lead(self, start: int, end: int) -> tuple[str, tuple[int, ...]]:
        """Return a window's text with the left context it depends on, and that context's tokens."""
        context_start = max(start - self._merges.longest, self._first[start])
        previous_token = (
            self._inner[context_start - 1]
            if context_start > self._first[start]
            else _NONE
        )
        symbols = self._symbols[context_start:end].tobytes().decode("utf-32-le")
        return symbols, (
            int(previous_token),
            *self._inner[context_start:start].tolist(),
        )

    def _continued(
        self, symbols: str, context_tokens: tuple[int, ...]
    ) -> tuple[list[int], list[int]]:
        """Sequentially compute the final and inner tokens of each prefix after the left context."""
        merges = self._merges
        final = []
        inner = list(context_tokens)
        for end in range(len(context_tokens), len(symbols) + 1):
            suffix = symbols[max(end - merges.longest, 0) : end]
            final.append(merges.ending(merges.final, suffix, inner, end)[0])
            inner.append(merges.ending(merges.inner, suffix, inner, end)[0])
        return final, inner[len(context_tokens) :]
