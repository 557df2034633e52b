"""Block-Max MaxScore top-k retrieval over a single inverted index segment.

See Turtle and Flood (1995) for MaxScore, and Ding and Suel (2011) for block maxima.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallymill.llm.inverted_index import BLOCK_DTYPE, PEAK_DTYPE, decompress
from tallymill.llm.words import ranges, utf8_bytes

# Limits the document window so that this many block maxima cover all of its posting lists.
_MAX_BOUNDS = 1 << 21


@dataclass(frozen=True)
class Bm25:
    """BM25 using integer arithmetic, so scores and ties are independent of summation order.

    ``n_docs`` is the number of documents with at least one term, and ``n_terms`` is their total
    number of term occurrences.
    """

    n_docs: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return the length normalization term of the BM25 denominator for each document."""
        scaled_lengths = (
            lengths.astype(object) * (self.b_percent * self.n_docs) // self.n_terms
        )
        return self.k1_tenths * (100 - self.b_percent + scaled_lengths.astype(np.int64))


class TopKHeap:
    """The current top ``k`` documents for a query, with ties broken by lowest document ID."""

    def __init__(self, k: int):
        self.k, self.documents_seen = k, 0
        self.doc_ids = self.scores = np.empty(0, np.int64)

    @property
    def threshold(self) -> int:
        """The minimum score that can still enter the top ``k``."""
        return self.scores[-1] if len(self.scores) == self.k else 1

    def push(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge the scored documents into the heap, keeping the top ``k``."""
        meets_threshold = scores >= self.threshold
        doc_ids = np.append(self.doc_ids, doc_ids[meets_threshold])
        scores = np.append(self.scores, scores[meets_threshold])
        top_indices = np.lexsort((doc_ids, -scores))[: self.k]
        self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]


class Segment:
    """An index segment with a ``weight`` per term. Postings stay compressed until needed."""

    def __init__(
        self, documents: np.ndarray, posting_lists: pa.RecordBatch, bm25: Bm25
    ):
        self.doc_ids = documents["doc_id"]
        self.damping = bm25.damping(documents["length"])
        self.data = utf8_bytes(posting_lists["postings"])[0]
        self.blocks, list_ids = _records(posting_lists["blocks"], BLOCK_DTYPE)
        self.starts = np.cumsum(self.blocks["size"]) - self.blocks["size"]
        self.weights = posting_lists["weight"].to_numpy()[list_ids]
        # Pack the list ID into the upper 32 bits so one binary search covers any number of lists.
        self.firsts, self.lasts = (
            list_ids << 32 | self.blocks[field] for field in ("first", "last")
        )

        peaks, peak_list_ids = _records(posting_lists["peaks"], PEAK_DTYPE)
        block_ids = self.lasts.searchsorted(peak_list_ids << 32 | peaks["number"])
        self.block_max = np.zeros(len(self.blocks), np.int64)
        scores = self._score(
            block_ids, peaks["number"], peaks["frequency"].astype(np.int64)
        )
        np.maximum.at(self.block_max, block_ids, scores)
        self.list_max = np.zeros(len(posting_lists), np.int64)
        np.maximum.at(self.list_max, list_ids, self.block_max)

    def search(self, list_ids: np.ndarray, heap: TopKHeap) -> None:
        """Push documents whose total score over the given posting lists meets the heap threshold.

        The lowest-scoring lists, whose upper bounds sum to less than the threshold, are
        non-essential and generate no candidates. The window grows as the threshold stabilizes.
        """
        list_ids = list_ids[np.argsort(self.list_max[list_ids])].astype(np.int64)
        bounds = np.cumsum(self.list_max[list_ids])
        start = 0
        while start < len(self.doc_ids) and bounds[-1] >= heap.threshold:
            window_size = min(
                4 * max(heap.k, heap.documents_seen), _MAX_BOUNDS // len(list_ids) + 1
            )
            stop = min(start + window_size, len(self.doc_ids))
            non_essential, essential = np.split(
                list_ids, [bounds.searchsorted(heap.threshold)]
            )
            doc_nums, scores = self._propose(essential, start, stop)
            doc_nums, scores = self._complete(
                non_essential, doc_nums, scores, heap.threshold
            )
            heap.push(self.doc_ids[doc_nums], scores)
            heap.documents_seen, start = heap.documents_seen + stop - start, stop

    def decode(self, block_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode the given blocks into each posting's segment-local document number and score."""
        values = decompress(
            self.data[ranges(self.starts[block_ids], self.blocks["size"][block_ids])]
        )
        gaps, term_freqs = values[::2], values[1::2]
        # Only the first posting in each block has a zero gap.
        cumulative_gaps = np.cumsum(gaps)
        is_block_start = gaps == 0
        block_pos = np.cumsum(is_block_start) - 1
        doc_nums = (
            cumulative_gaps
            + (self.blocks["first"][block_ids] - cumulative_gaps[is_block_start])[
                block_pos
            ]
        )
        return doc_nums, self._score(block_ids[block_pos], doc_nums, term_freqs)

    def _score(
        self, block_ids: np.ndarray, doc_nums: np.ndarray, term_freqs: np.ndarray
    ) -> np.ndarray:
        return self.weights[block_ids] * (
            10**9 * term_freqs // (1000 * term_freqs + self.damping[doc_nums])
        )

    def _propose(
        self, list_ids: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a window's candidate documents and partial scores from the essential lists."""
        low = self.lasts.searchsorted(list_ids << 32 | start)
        high = self.firsts.searchsorted(list_ids << 32 | stop)
        doc_nums, scores = self.decode(ranges(low, high - low))
        in_window = (start <= doc_nums) & (doc_nums < stop)
        partial_scores = np.zeros(stop - start, np.int64)
        np.add.at(partial_scores, doc_nums[in_window] - start, scores[in_window])
        candidates = np.flatnonzero(partial_scores)
        return candidates + start, partial_scores[candidates]

    def _complete(
        self,
        list_ids: np.ndarray,
        doc_nums: np.ndarray,
        partial_scores: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the non-essential lists and return qualifying candidates with their full scores.

        Each candidate's upper bound starts as its partial score plus the maximum of every block
        that could contain it. Block maxima are replaced with exact scores, highest-scoring list
        first, and candidates below the threshold are pruned. Only blocks that cover a remaining
        candidate are decoded.
        """
        keys = list_ids[:, None] << 32 | doc_nums
        block_ids = self.lasts.searchsorted(keys).clip(max=len(self.lasts) - 1)
        in_block = (self.firsts[block_ids] <= keys) & (keys <= self.lasts[block_ids])
        block_maxima = self.block_max[block_ids] * in_block
        bounds = partial_scores + block_maxima.sum(axis=0)
        candidates = np.flatnonzero(bounds >= threshold)
        for list_blocks, max_scores in zip(block_ids[::-1], block_maxima[::-1]):
            if len(to_score := candidates[max_scores[candidates] > 0]):
                decoded_docs, scores = self.decode(np.unique(list_blocks[to_score]))
                pos = decoded_docs.searchsorted(doc_nums[to_score])
                bounds[to_score] += (
                    scores[pos] * (decoded_docs[pos] == doc_nums[to_score])
                    - max_scores[to_score]
                )
                candidates = candidates[bounds[candidates] >= threshold]
        return doc_nums[candidates], bounds[candidates]


def _records(binaries: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into fixed-width records, returned with their source row indices."""
    data, offsets = utf8_bytes(binaries)
    counts = np.diff(offsets) // dtype.itemsize
    return data.view(dtype), np.repeat(np.arange(len(binaries)), counts)
