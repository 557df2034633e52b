"""A byte-level BPE tokenizer that encodes each distinct word in a batch instead of each text."""

import json
import os
import re
import string
import unicodedata
from collections.abc import Callable
from functools import cache, cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallymill.llm.prefix_tables import Merges
from tallymill.llm.words import (
    Words,
    binaries_from_buffers,
    code_points,
    lengths_to_offsets,
    strings_from_buffers,
    utf8_bytes,
)
from tallymill.sources import files

_CACHED_SEGMENTS = 100_000
_MAX_WORD_LENGTH = 100
# Longer words also use the vectorized sweep, as long as this many can be processed together.
_MIN_SWEEP_BATCH_SIZE = 16

# Split pattern for tokenizers with end-of-word suffixes; ByteLevel has a similar one built in.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_OTHER, _BLANK, _WIDE_BLANK, _LETTER, _DIGIT, _SIGN, _APOSTROPHE, _MARK = _KINDS = (
    range(8)
)
_BASIC_PLANE = 0x10000


def load_tokenizer(
    spark: SparkSession, name: str, folder: str | None = None
) -> "BpeTokenizer":
    """Load a ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return BpeTokenizer(files.read_bytes(spark, f"{folder}/{name}").decode())


class BpeTokenizer:
    """Splits texts at guaranteed token boundaries so that segments can be encoded independently.

    Supports byte-level BPE with standard pre-tokenization into letters, digits and punctuation,
    with or without end-of-word suffixes. Any other definition raises ``ValueError``.
    """

    def __init__(self, definition: str):
        if not _has_standard_pretokenization(json.loads(definition)):
            raise ValueError(
                "Only byte-level BPE tokenizers with the usual split are supported"
            )
        self.definition = definition

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def library(self) -> Tokenizer:
        """The underlying ``tokenizers.Tokenizer``, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def special_strings(self) -> list[str]:
        """The special token strings, which encode to a single token wherever they appear."""
        return [
            token.content for token in self.library.get_added_tokens_decoder().values()
        ]

    def segments(self, texts: pa.Array) -> Words:
        """Split texts into words, numbers and punctuation runs, keeping leading whitespace."""
        points, char_offsets = code_points(texts)
        kinds = self._kinds.take(points, mode="clip")
        if len(marks := np.flatnonzero(kinds == _MARK)):
            # Treat combining marks as punctuation unless a later accent may compose across them.
            run_ends = marks[np.append(np.diff(marks) > 1, True)] + 1
            next_kinds = kinds.take(
                run_ends[run_ends.searchsorted(marks, "right")], mode="clip"
            )
            kinds[marks] = np.where(next_kinds == _OTHER, _OTHER, _SIGN)
        is_boundary = np.ones(len(points) + 1, bool)
        is_boundary[1:-1] = self._cut_between.take(kinds[:-1] * len(_KINDS) + kinds[1:])
        is_boundary[char_offsets] = True
        data, text_offsets = utf8_bytes(texts)
        is_byte_boundary = np.append(data & 0xC0 != 0x80, True)
        is_byte_boundary[is_byte_boundary.copy()] = is_boundary
        offsets = np.flatnonzero(is_byte_boundary)
        encoded = strings_from_buffers(data, offsets).dictionary_encode()
        codes = encoded.indices.to_numpy()
        return Words(encoded.dictionary, codes, offsets.searchsorted(text_offsets))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same token ids as ``library`` in one flat array, with per-text offsets."""
        return self.by_segment(
            texts,
            lambda symbols, offsets, *_: self.merges.encode(symbols, offsets),
            self._ids,
        )

    def by_segment(
        self,
        texts: pa.Array,
        batch_fn: Callable,
        fallback_fn: Callable[[str], bytes],
        any_length: bool = False,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each segment to int32 values and return one flat array with per-text offsets.

        Each run of letters is a single pre-token, and most go to ``batch_fn`` in one call. It takes
        their symbols with offsets and the symbol count per character with offsets, and returns
        integers with offsets. ``fallback_fn`` returns the integers for any other segment, packed as
        bytes. It also handles the few longest runs, unless ``any_length`` is set.
        """
        segments = self.segments(texts)
        points, offsets = code_points(segments.vocabulary)
        codes, unique_points = pd.factorize(points)
        chars = list(map(chr, unique_points))
        lengths = np.diff(offsets)
        is_letter = np.array([self.run_kind(char) == "letter" for char in chars], bool)[
            codes
        ]
        widths = np.array([len(self.symbols(char)) for char in chars], np.int32)[codes]
        non_word = ~is_letter & ((widths > 0) | (points > ord(" ")))
        non_word[offsets[:-1]] &= points[offsets[:-1]] != ord(" ")
        is_word = (np.diff(lengths_to_offsets(non_word)[offsets]) == 0) & is_letter[
            offsets[1:] - 1
        ]
        if not any_length:
            long_lengths = np.sort(lengths[is_word & (lengths > _MAX_WORD_LENGTH)])
            is_word &= lengths <= long_lengths[: 1 - _MIN_SWEEP_BATCH_SIZE].max(
                initial=_MAX_WORD_LENGTH
            )

        in_word = np.repeat(is_word, lengths)
        char_offsets = lengths_to_offsets(lengths[is_word])
        char_symbols = pa.array(
            [self.symbols(char).encode("utf-32-le") for char in chars], pa.binary()
        )
        symbols = utf8_bytes(char_symbols.take(codes[in_word]))[0].view("<u4")
        widths = widths[in_word]
        word_values = binaries_from_buffers(
            *batch_fn(
                symbols, lengths_to_offsets(widths)[char_offsets], widths, char_offsets
            )
        )
        fallback_values = map(
            fallback_fn, segments.vocabulary.filter(~is_word).to_pylist()
        )
        values = pa.concat_arrays(
            [word_values, pa.array(fallback_values, word_values.type)]
        )
        indices = (
            np.where(is_word, is_word.cumsum(), len(word_values) + (~is_word).cumsum())
            - 1
        )
        data, data_offsets = utf8_bytes(values.take(indices[segments.codes]))
        return data.view(np.int32), data_offsets[segments.offsets] // 4

    def pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into BPE input pieces, with one symbol per byte.

        Each special token is represented by a single placeholder symbol.
        """
        normalizer, pre_tokenizer, special_pattern = self._splitting
        pieces = []
        for part in special_pattern.split(text):
            part = normalizer.normalize_str(part) if normalizer else part
            pieces += [piece for piece, _ in pre_tokenizer.pre_tokenize_str(part)] + [
                "!"
            ]
        return pieces[:-1]

    @cached_property
    def merges(self) -> Merges:
        """The model's BPE merges, prepared for building prefix tables."""
        return Merges(json.loads(self.definition)["model"])

    @cached_property
    def symbols(self) -> Callable[[str], str]:
        """A cached function that maps a character to its byte-level symbols."""
        return cache(lambda char: "".join(self.pieces(char)))

    @cached_property
    def run_kind(self) -> Callable[[str], str | None]:
        """A cached lookup of the kind of pre-token a character extends unchanged, if any."""
        sample_chars = {"blank": "\t", "letter": "x", "digit": "0", "sign": "!"}

        def classify_char(char: str) -> str | None:
            is_mark = unicodedata.category(char)[0] == "M"
            is_jamo = "\u1160" <= char <= "\u11ff"
            if is_mark or is_jamo or not unicodedata.is_normalized("NFC", char):
                return None
            for kind, sample in sample_chars.items():
                if (
                    len(
                        {
                            len(self.pieces(text))
                            for text in (char, sample, sample + char * 2)
                        }
                    )
                    == 1
                ):
                    return kind
            return None

        return cache(classify_char)

    @cached_property
    def _splitting(self) -> tuple:
        special_tokens = sorted(self.special_strings, key=len, reverse=True)
        pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        return self.library.normalizer, self.library.pre_tokenizer, pattern

    @cached_property
    def _ids(self) -> Callable[[str], bytes]:
        encode = self.library.encode
        return memoize_segments(
            lambda segment: encode(segment, add_special_tokens=False).ids
        )

    @cached_property
    def _kinds(self) -> np.ndarray:
        """Character kinds for the Basic Multilingual Plane, plus one entry for all other planes."""
        special_token_chars = set().union(*self.special_strings)
        chars = list(map(chr, range(_BASIC_PLANE)))
        nfc_chars = (char for char in chars if unicodedata.is_normalized("NFC", char))
        accents = set().union(
            *(unicodedata.normalize("NFD", char)[1:] for char in nfc_chars)
        )

        def classify_char(char: str) -> int:
            if char.isspace():
                return _BLANK if char in string.whitespace else _WIDE_BLANK
            if unicodedata.normalize("NFC", char).lower().isalpha() and char.isalpha():
                return _LETTER
            if char in special_token_chars:
                return _OTHER
            if char in "'0123456789":
                return _DIGIT if char.isdigit() else _APOSTROPHE
            if unicodedata.category(char)[0] == "M":
                return (
                    _OTHER
                    if char in accents or unicodedata.decomposition(char)
                    else _MARK
                )
            return _SIGN if unicodedata.category(char)[0] in "PS" else _OTHER

        return np.array([*map(classify_char, chars), _OTHER], np.uint8)

    @cached_property
    def _cut_between(self) -> np.ndarray:
        """Whether a pre-token boundary is guaranteed between each pair of character kinds."""
        is_boundary = np.zeros((len(_KINDS), len(_KINDS)), bool)
        is_boundary[[_OTHER, _LETTER, _DIGIT, _SIGN, _APOSTROPHE], _BLANK] = True
        is_boundary[_LETTER, [_DIGIT, _SIGN, _APOSTROPHE]] = True
        is_boundary[_DIGIT, [_LETTER, _SIGN, _APOSTROPHE]] = True
        is_boundary[_SIGN, [_LETTER, _DIGIT]] = True
        is_boundary[_DIGIT, _DIGIT] = len(self.pieces("00")) == 2
        return is_boundary


def memoize_segments(compute: Callable[[str], list[int]]) -> Callable[[str], bytes]:
    """Wrap ``compute`` to return packed int32 bytes, with an LRU cache for short segments."""

    def compute_bytes(segment: str) -> bytes:
        return np.array(compute(segment), np.int32).tobytes()

    cached = lru_cache(_CACHED_SEGMENTS)(compute_bytes)
    return lambda segment: (
        cached(segment) if len(segment) <= _MAX_WORD_LENGTH else compute_bytes(segment)
    )


def _has_standard_pretokenization(definition: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(sequence_key, [step]) if step else []

    model = definition["model"]
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    normalizers = get_steps("normalizer", "normalizers")
    allowed_steps = [{"type": "NFC"}, {"type": "Lowercase"}]
    match pre_tokenizers:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            pass
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ] if (
            pattern == _WORD_PATTERN
        ):
            allowed_steps.append(
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
            )
        case _:
            return False
    unsupported_flags = "single_word", "lstrip", "rstrip", "normalized"
    return (
        model.get("type") == "BPE"
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and all(step in allowed_steps for step in normalizers)
        and not any(
            any(map(token.get, unsupported_flags))
            or any(map(str.isspace, token["content"]))
            for token in definition.get("added_tokens", [])
        )
    )
