"""A count-min sketch partitioned into stripes, so no machine has to hold the whole sketch.

A hash selects a stripe, a block within it, and one of 16 counters in each of the block's three rows
(a blocked variant of Cormode and Muthukrishnan, 2005). Each partition updates few counters, so its
sketch is sparse: a sorted list of 32-bit entries. Each entry holds the address of three counters,
and its lowest bit flags whether the count is greater than one.
"""

from dataclasses import dataclass

import numpy as np

DEPTH = 3
MAX_BLOCKS = 1 << 19
_COLUMN_BITS = 4
_BLOCK_SHIFT = DEPTH * _COLUMN_BITS


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch dimensions shared by all partitions."""

    stripes: int
    blocks: int = MAX_BLOCKS

    def __post_init__(self):
        if not 0 < self.blocks <= MAX_BLOCKS:
            raise ValueError(f"A stripe has between 1 and {MAX_BLOCKS} blocks")

    def addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Map uint64 hashes to addresses: stripe ID in the high 32 bits, counter indices below."""
        stripe_ids = (hashes >> 32) * self.stripes >> 32
        counter_addresses = (hashes & 0xFFFFFFFF) * (self.blocks << _BLOCK_SHIFT) >> 32
        return (stripe_ids << 32 | counter_addresses).view(np.int64)

    def entries(self, addresses: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Encode distinct addresses and their counts as sparse entries, capping counts at two."""
        return (addresses << 1 | (counts > 1)).astype(np.uint32)

    def estimates(self, entries: np.ndarray) -> np.ndarray:
        """Merge one stripe's entries from all partitions and return each entry's minimum counter.

        Collisions only increase counters, so a key that occurs twice is never estimated below two.
        """
        increments = 1 + (entries & 1)
        addresses = entries >> 1
        block_offsets = addresses >> _BLOCK_SHIFT << _COLUMN_BITS
        min_counts = np.full(len(entries), np.iinfo(np.uint32).max, np.uint32)
        for row in range(DEPTH):
            indices = (
                block_offsets
                | addresses >> row * _COLUMN_BITS & (1 << _COLUMN_BITS) - 1
            )
            counters = np.zeros(self.blocks << _COLUMN_BITS, np.uint32)
            np.add.at(counters, indices, increments)
            np.minimum(min_counts, counters[indices], out=min_counts)
        return min_counts
