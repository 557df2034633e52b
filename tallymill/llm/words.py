"""Dictionary-encoded words for a batch of texts, so each distinct word is processed only once."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Dictionary-encode one list of words per text, dropping empty strings."""
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        empty_idx = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_idx),
            offsets - empty_idx.searchsorted(offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, stable across machines."""
        return hash_strings(self.vocabulary)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the words of each text."""
        return sum_by_group(self.owners, values[self.codes], len(self.counts))

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram within a single text."""
        return _hash_windows(self.vocabulary_hashes[self.codes], self.owners, n)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the floating-point sum of ``values`` for each of ``num_groups`` group ids."""
    return np.bincount(group_ids, values, num_groups).astype(float, copy=False)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all strings in one flat array, with per-string offsets."""
    joined = "".join(strings.to_numpy(zero_copy_only=False))
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(pc.utf8_length(strings).to_numpy())


def utf8_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all strings in one flat array, with per-string offsets."""
    binary = strings.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets without copying the data."""
    return binaries_from_buffers(data, offsets).view(pa.large_string())


def binaries_from_buffers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from values and element offsets without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def char_ngrams(vocabulary: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every character n-gram in ``vocabulary``.

    For ``n > 1``, each word is padded with a space on both sides to mark its boundaries.
    """
    if n > 1:
        space = pa.scalar(" ", vocabulary.type)
        vocabulary = pc.binary_join_element_wise(space, space, vocabulary)
    points, offsets = code_points(vocabulary)
    word_ids = np.repeat(np.arange(len(vocabulary)), np.diff(offsets))
    starts, hashes = _hash_windows(points.astype(np.uint64), word_ids, n)
    return word_ids[starts], hashes


def _hash_windows(
    values: np.ndarray, group_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    num_windows = max(0, len(values) - width + 1)
    hashes = np.full(num_windows, width, np.uint64)
    for offset in range(width):
        hashes = mix_bits(hashes + values[offset : offset + num_windows])
    starts = np.flatnonzero(group_ids[:num_windows] == group_ids[width - 1 :])
    return starts, hashes[starts]
