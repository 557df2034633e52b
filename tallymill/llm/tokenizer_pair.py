"""Encode the same texts with two tokenizers and align their tokens by byte offset."""

import json
import os
import re
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from tallymill.llm.tokenizer import BpeTokenizer
from tallymill.llm.words import (
    Words,
    lengths_to_offsets,
    strings_from_buffers,
    utf8_bytes,
)
from tallymill.sources import files

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Byte-level BPE maps printable bytes to themselves and all other bytes to code points above 255.
_PRINTABLE = [byte for byte in range(33, 256) if chr(byte).isprintable()]
_BYTE_OF_SYMBOL = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(symbol): byte
    for symbol, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}), 256)
}
_WHITESPACE_BYTES = [
    char.encode() for char in map(chr, range(0x3001)) if char.isspace()
]


def load_tokenizer_pair(
    spark: SparkSession,
    bpe_file: str,
    sentencepiece_file: str,
    folder: str | None = None,
) -> "TokenizerPair":
    """Load a ``.json`` and a ``.model`` file from ``folder`` (default: ``$TOKENIZER_DIR``)."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    a, b = (
        files.read_bytes(spark, f"{folder}/{name}")
        for name in (bpe_file, sentencepiece_file)
    )
    return TokenizerPair(a.decode(), b)


@dataclass(frozen=True)
class Tokens:
    """Flattened token ids, per-phrase offsets into them, and each token's end byte offset."""

    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray


class Alignment:
    """The aligned tokens of both tokenizers for each distinct phrase in a batch of texts.

    Each byte at which either tokenizer ends a token defines a link between the two tokens that
    contain that byte. If both tokens end there, it also ends an alignment group.
    """

    def __init__(self, phrases: Words, a: Tokens, b: Tokens):
        self.phrases, self.a, self.b = phrases, a, b
        is_token_end = np.zeros((2, a.ends.max(initial=0) + 1), bool)
        is_token_end[0, a.ends] = is_token_end[1, b.ends] = True
        link_ends = np.flatnonzero(is_token_end[0] | is_token_end[1])
        ends_at_link = is_token_end[:, link_ends]
        self.link_a, self.link_b = (
            np.cumsum(ends_at_link, axis=1, dtype=np.int32) - ends_at_link
        )
        self.link_offsets = self.link_a.searchsorted(a.offsets)
        self.last_links = np.flatnonzero(ends_at_link[0] & ends_at_link[1])
        self.group_offsets = self.last_links.searchsorted(self.link_offsets)

    def per_text(self, totals: np.ndarray) -> np.ndarray:
        """Sum a quantity per text, given its cumulative totals over the distinct phrases."""
        return np.diff(
            lengths_to_offsets(np.diff(totals)[self.phrases.codes])[
                self.phrases.offsets
            ]
        )

    def lists(self, values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Collect per-phrase ``values``, delimited by ``offsets``, into one list per text."""
        expanded = (
            pa.ListArray.from_arrays(offsets, values).take(self.phrases.codes).flatten()
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(self.per_text(offsets)), expanded
        )

    def groups(self) -> pa.Array:
        """Serialize each text's alignment groups in the format ``a1,a2|b1;a3|b2,b3``."""

        def join_strings(
            parts: pa.Array, offsets: np.ndarray, separator: str
        ) -> pa.Array:
            return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), separator)

        a, b = (
            join_strings(
                pc.cast(side.ids, pa.string()),
                np.append(0, links[self.last_links] + 1),
                ",",
            )
            for side, links in ((self.a, self.link_a), (self.b, self.link_b))
        )
        phrase_groups = join_strings(
            pc.binary_join_element_wise(a, b, "|"), self.group_offsets, ";"
        )
        return join_strings(
            phrase_groups.take(self.phrases.codes), self.phrases.offsets, ";"
        )


class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), both using a prefix space.

    No token spans a space that follows a word, so texts are split into phrases there and each
    distinct phrase is encoded once per batch. A model whose pieces span such a space, or that
    alters whitespace, raises ``ValueError``. Special token strings are treated as plain text.
    """

    def __init__(self, definition: str, model: bytes):
        self.a = BpeTokenizer(json.dumps(json.loads(definition) | {"added_tokens": []}))
        self.model = model
        keeps_spaces = self._b.normalize("x  y ") == " x  y ".replace(" ", _SPACE_MARK)
        if not keeps_spaces or any(
            re.search(b"[^ ] ", piece) for piece in self._b_bytes.tolist()
        ):
            raise ValueError(
                "The SentencePiece model must keep spaces, and begin words with one"
            )

    def __reduce__(self) -> tuple:
        return _get_cached_tokenizer_pair, (self.a.definition, self.model)

    def align(self, texts: pa.Array) -> Alignment:
        """Align both tokenizations. Texts that are empty or fail either round trip get no tokens."""
        phrases = _split_phrases(texts)
        unique_phrases = phrases.vocabulary
        pieces = self._b.encode(
            [phrase[1:] for phrase in unique_phrases.to_pylist()], num_threads=1
        )
        b_ids = np.fromiter(chain.from_iterable(pieces), np.int32)
        sides = [
            (*self.a.encode(unique_phrases), self._a_bytes),
            (b_ids, lengths_to_offsets(list(map(len, pieces))), self._b_bytes),
        ]
        is_valid = np.logical_and(
            *(_matches_source_text(*side, unique_phrases) for side in sides)
        )
        num_invalid = np.diff(
            lengths_to_offsets(~is_valid[phrases.codes])[phrases.offsets]
        )
        codes = phrases.codes[np.repeat(num_invalid == 0, phrases.counts)]
        valid_phrases = Words(
            unique_phrases,
            codes,
            lengths_to_offsets(phrases.counts * (num_invalid == 0)),
        )
        return Alignment(
            valid_phrases, *(_build_tokens(*side, is_valid) for side in sides)
        )

    @cached_property
    def _b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _a_bytes(self) -> pa.Array:
        tokens = map(self.a.library.id_to_token, range(self.a.library.get_vocab_size()))
        return pa.array(
            [bytes(map(_BYTE_OF_SYMBOL.get, token)) for token in tokens], pa.binary()
        )

    @cached_property
    def _b_bytes(self) -> pa.Array:
        def decode_piece(piece_id: int) -> bytes:
            piece = self._b.id_to_piece(piece_id)
            if self._b.is_byte(piece_id):
                return bytes.fromhex(piece[3:5])
            return piece.replace(_SPACE_MARK, " ").encode()

        return pa.array(map(decode_piece, range(self._b.get_piece_size())), pa.binary())


@lru_cache(maxsize=1)
def _get_cached_tokenizer_pair(definition: str, model: bytes) -> TokenizerPair:
    """Share one pair across a worker's tasks; table setup costs as much as aligning megabytes."""
    return TokenizerPair(definition, model)


def _split_phrases(texts: pa.Array) -> Words:
    """Prepend a space to each text and split before non-final spaces not preceded by whitespace."""
    empty, space = (pa.scalar(value, texts.type) for value in ("", " "))
    data, offsets = utf8_bytes(pc.binary_join_element_wise(space, texts, empty))
    is_boundary = np.append(data == ord(" "), True)
    spaces = np.flatnonzero(is_boundary)
    prev_bytes = np.zeros(len(spaces), np.int32)
    for width in (1, 2, 3):
        prev_bytes |= data.take(spaces - width, mode="clip").astype(np.int32) << 8 * (
            width - 1
        )
        whitespace_codes = [
            int.from_bytes(seq) for seq in _WHITESPACE_BYTES if len(seq) == width
        ]
        is_boundary[spaces[np.isin(prev_bytes, whitespace_codes)]] = False
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = strings_from_buffers(data, boundaries).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), boundaries.searchsorted(offsets)
    )


def _matches_source_text(
    ids: np.ndarray, offsets: np.ndarray, token_bytes: pa.Array, phrases: pa.Array
) -> np.ndarray:
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(offsets, token_bytes.take(ids)), b""
    )
    return pc.equal(decoded, phrases.cast(pa.binary())).to_numpy(zero_copy_only=False)


def _build_tokens(
    ids: np.ndarray, offsets: np.ndarray, token_bytes: pa.Array, is_valid: np.ndarray
) -> Tokens:
    counts = np.diff(offsets)
    ids = ids[np.repeat(is_valid, counts)]
    ends = np.cumsum(pc.binary_length(token_bytes).to_numpy()[ids])
    return Tokens(ids, lengths_to_offsets(counts * is_valid), ends)
