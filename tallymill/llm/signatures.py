"""Prefix-filter signatures built from token combinations, for Jaccard similarity joins.

Tokens are sorted by ascending frequency. If a match may lack up to ``m`` of a set's tokens, it must
contain one of the first ``m + 1``. Frequent tokens are unselective join keys, so they are indexed
in pairs, and the most frequent in triples. Combinations are formed within hash groups to keep their
number linear. A group with ``n`` tokens in the prefix and no shared k-combination guarantees only
``n - k + 1`` mismatches, so the prefix is extended until these sum to ``m + 1``. The filter has no
false negatives (Wang et al., 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tallymill.llm.words import ranges, mix_bits


def bucketize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Map counts to one-byte, log-scale buckets. Only a count of 1 maps to bucket 0."""
    return np.minimum(np.ceil(6 * np.log2(counts)), 255).astype(np.uint8)


@dataclass(frozen=True)
class Similarity:
    """Similarity join settings: a Jaccard threshold of ``percent`` and ``width`` words per token.

    Tokens in more than ``pairs_above`` texts are indexed in pairs, and those in more than
    ``triples_above`` in triples. These two settings affect performance only, never the result.
    """

    percent: int = 80
    width: int = 5
    pairs_above: int = 16
    triples_above: int = 4096

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.width, self.pairs_above, self.triples_above) < 1
        ):
            raise ValueError(
                "The percentage must be from 1 to 100, and all counts positive"
            )

    def signatures(
        self, shared_tokens: np.ndarray, frequency_buckets: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's signatures, each with the largest set size it can be the first match for.

        ``shared_tokens`` holds those of the set's ``size`` tokens that also occur in other texts.
        A pair is joined at the size level of its larger set, so signatures are also generated for
        the levels of larger potential matches.
        """
        order = np.lexsort((shared_tokens, frequency_buckets))
        thresholds = bucketize_frequencies(
            np.array([self.pairs_above, self.triples_above])
        )
        tokens = shared_tokens[order]
        arity = 1 + (frequency_buckets[order, None] > thresholds).sum(axis=1)
        levels = range(size.bit_length() - 1, (100 * size // self.percent).bit_length())
        parts = [
            part
            for level in levels
            for part in self._at_level(tokens, arity, size, level)
        ]
        signatures, mismatches = map(np.concatenate, zip(*parts))
        max_match_sizes = (size - mismatches) * (
            100 + self.percent
        ) // self.percent - size
        return signatures.view(np.int64), max_match_sizes

    def _at_level(
        self, tokens: np.ndarray, arity: np.ndarray, size: int, level: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield signatures with their minimum mismatch counts if no earlier signature matched."""
        percent, level_min_size = self.percent, 1 << level
        min_match_size = (
            level_min_size if level_min_size > size else -(-size * percent // 100)
        )
        max_mismatches = size + (size + min_match_size) * percent // -(100 + percent)
        # Cap the group count so a full set's mismatch bound can always exceed max_mismatches.
        num_groups = min(4 * (100 - percent), percent) * level_min_size // 400
        if not num_groups:
            num_groups, arity = 1, np.ones_like(arity)
        group_ids = arity * num_groups + (tokens % np.uint64(num_groups)).view(np.int64)
        order = group_ids.argsort(kind="stable")
        rank_in_group = np.arange(len(group_ids)) - group_ids[order].searchsorted(
            group_ids[order]
        )
        adds_mismatch = np.empty(len(group_ids), bool)
        adds_mismatch[order] = rank_in_group >= arity[order] - 1
        mismatches = (size - len(tokens) + adds_mismatch.cumsum() - adds_mismatch)[
            order
        ]

        tokens, arity = tokens[order], arity[order]
        positions = np.flatnonzero(mismatches <= max_mismatches)
        signatures = mix_bits(tokens[positions] + np.uint64(level))
        mismatches = mismatches[positions]
        length = 1
        while True:
            is_complete = arity[positions] == length
            yield signatures[is_complete], mismatches[is_complete]
            if is_complete.all():
                return
            fanout = rank_in_group[positions] * ~is_complete
            positions = ranges(positions - fanout, fanout)
            mismatches = np.repeat(mismatches, fanout)
            signatures = mix_bits(np.repeat(signatures, fanout) + tokens[positions])
            length = length + 1
