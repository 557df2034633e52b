"""License detection using prioritized regex rules.

A keyword prefilter checks each batch's vocabulary so that a rule only runs on texts containing one
of its keywords. Most texts therefore skip regex matching entirely.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import annotate
from tallymill.llm.license_rules import RULES, Rule
from tallymill.llm.words import (
    Words,
    lengths_to_offsets,
    strings_from_buffers,
    utf8_bytes,
)

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(code for code in range(128) if not _WORD_PATTERN.match(chr(code)))
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_DETECTION_SCHEMA = (
    "struct<rule: int, label: string, confidence: double, first_word: long, n_words: long, "
    "start: long, length: long, suppressed: boolean>"
)


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Detect licenses and add ``n_words``, ``detections``, ``labels`` and ``score`` columns.

    Words are runs of ASCII alphanumeric or non-ASCII characters; only A-Z are lowercased. Each
    detection has a ``rule`` index and zero-based word and character offsets. It is marked
    ``suppressed`` if it overlaps an unsuppressed detection of higher priority, or is contained in
    any detection of equal or higher priority. Ties go to the earlier rule. ``labels`` holds the
    sorted, distinct labels of unsuppressed detections, and ``score`` is their maximum confidence,
    or 0 if there are none.

    Texts are scanned in full, and nulls are treated as empty. All rows are preserved, including
    duplicates. Existing columns with the output names are overwritten.
    """
    scanner = _LicenseScanner(rules)
    scanned_df = annotate(
        docs, text, scanner.scan, f"n_words long, detections array<{_DETECTION_SCHEMA}>"
    )
    accepted = F.filter("detections", lambda d: ~d.suppressed & d.label.isNotNull())
    return scanned_df.withColumns(
        {
            "labels": F.sort_array(F.array_distinct(accepted["label"])),
            "score": F.coalesce(F.array_max(accepted["confidence"]), F.lit(0.0)),
        }
    )


class _LicenseScanner:
    def __init__(self, rules: Sequence[Rule]):
        self._rules = list(rules)
        rules_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[keyword].append(rule_id)
        self._keywords = list(rules_by_keyword)
        self._gated = list(rules_by_keyword.values())

    @cached_property
    def _patterns(self) -> list[re.Pattern]:
        return [re.compile(f" (?:{rule.pattern})(?= )") for rule in self._rules]

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return the word count and detections for each text."""
        data, offsets = utf8_bytes(texts)
        normalized = np.frombuffer(
            data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        words = Words.split(strings_from_buffers(normalized, offsets))
        keywords = pa.array(self._keywords, words.vocabulary.type)
        keyword_ids = (
            pc.index_in(words.vocabulary, keywords)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        hits = np.flatnonzero(keyword_ids >= 0)
        candidate_rules = defaultdict(set)
        for packed_key in np.unique(
            words.owners[hits] << 32 | keyword_ids[hits]
        ).tolist():
            candidate_rules[packed_key >> 32].update(
                self._gated[packed_key & 0xFFFFFFFF]
            )
        detections = [[] for _ in range(len(texts))]
        for row, rule_ids in candidate_rules.items():
            tokens = words.vocabulary.take(
                words.codes[words.offsets[row] : words.offsets[row + 1]]
            )
            if matches := self._search(tokens, rule_ids):
                detections[row] = self._resolve(matches, texts[row].as_py())
        return words.counts, detections

    def _search(
        self, words: pa.Array, rule_ids: Iterable[int]
    ) -> list[tuple[int, int, int]]:
        """Return the start word offset, exclusive end word offset and rule index of each match."""
        padded_text = " ".join(["", *words.to_numpy(zero_copy_only=False), ""])
        space_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        return [
            (*space_offsets.searchsorted(match.span()).tolist(), rule_id)
            for rule_id in rule_ids
            for match in self._patterns[rule_id].finditer(padded_text)
        ]

    def _resolve(self, matches: list[tuple[int, int, int]], text: str) -> list[tuple]:
        """Build detections, resolving overlaps by highest priority and then longest match."""

        def sort_key(match: tuple[int, int, int]) -> tuple[int, int, int]:
            start, end, rule_id = match
            return -self._rules[rule_id].priority, start - end, rule_id

        spans = np.fromiter(
            (word.span() for word in _WORD_PATTERN.finditer(text)), (np.int64, 2)
        )
        priorities = np.full(len(spans), -np.inf)
        max_ends = np.zeros(len(spans), np.int64)
        detections = {}
        for start, end, rule_id in sorted(matches, key=sort_key):
            rule = self._rules[rule_id]
            word_slice = slice(start, end)
            suppressed = bool(
                priorities[word_slice].max() > rule.priority or max_ends[start] >= end
            )
            if not suppressed:
                priorities[word_slice] = rule.priority
            max_ends[word_slice] = np.maximum(max_ends[word_slice], end)
            location = (
                start,
                end - start,
                spans[start, 0],
                spans[end - 1, 1] - spans[start, 0],
            )
            detections[start, end, rule_id] = (
                rule_id,
                rule.label,
                rule.confidence,
                *location,
                suppressed,
            )
        return [detections[match] for match in sorted(matches)]
