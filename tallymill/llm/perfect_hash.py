"""A minimal perfect hash function using about four bits per key (Limasset et al., 2017)."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tallymill.llm.words import lengths_to_offsets, mix_bits

# Each level allocates one 64-bit word per this many remaining keys.
_KEYS_PER_WORD = 32


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct 64-bit keys to slots 0 to n - 1.

    At each level, a key with no collision sets its bit, and colliding keys move to the next level.
    A key's slot is the rank of its bit: the number of set bits before it. Unknown keys can also
    hash to a set bit, so ``keys`` stores the original keys by slot to reject false positives.
    """

    level_words: np.ndarray
    bits: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for the distinct values of ``keys``, independent of order."""
        pending = np.unique(keys)
        levels = [np.empty(0, np.uint64)]
        keys_by_level = [keys[:0]]
        while len(pending):
            n_words = len(pending) // _KEYS_PER_WORD + 1
            positions = _hash_to_bit_positions(pending, len(levels) - 1, n_words)
            bitmap = np.bincount(positions, minlength=64 * n_words) == 1
            collision_free = bitmap[positions]
            levels.append(np.packbits(bitmap, bitorder="little").view(np.uint64))
            keys_by_level.append(
                pending[collision_free][np.argsort(positions[collision_free])]
            )
            pending = pending[~collision_free]
        level_words = np.array(list(map(len, levels[1:])), np.int64)
        return cls(level_words, np.concatenate(levels), np.concatenate(keys_by_level))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or -1 for an unknown key."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (offset, n_words) in enumerate(
            zip(lengths_to_offsets(self.level_words), self.level_words)
        ):
            positions = _hash_to_bit_positions(keys[pending], level, n_words)
            word_index = offset + (positions >> 6)
            bit_mask = 1 << (positions & 63).view(np.uint64)
            is_hit = self.bits[word_index] & bit_mask > 0
            rank_in_word = np.bitwise_count(
                self.bits[word_index[is_hit]] & bit_mask[is_hit] - 1
            )
            slots[pending[is_hit]] = self._set_before[word_index[is_hit]] + rank_in_word
            pending = pending[~is_hit]
        candidates = np.flatnonzero(slots >= 0)
        slots[candidates[self.keys[slots[candidates]] != keys[candidates]]] = -1
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.bits))


def _hash_to_bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = mix_bits(mix_bits(mix_bits(keys.view(np.uint64)) + level))
    return ((hashes >> 32) * (64 * int(n_words)) >> 32).view(np.int64)
