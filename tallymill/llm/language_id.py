"""Word-based language identification with character n-gram backoff for unseen words.

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
(OOV) word is scored by the mean log frequency of its known n-grams, using the largest n with a
match. A known feature that is missing from a language gets a floor below every observed frequency.
A text's score is the mean over its words. Common features are broadcast, and rare features are
looked up with a join.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    annotate,
    iter_chunk_slices,
    sanitize_text,
    release_unused_memory,
)
from tallymill.llm.words import (
    Words,
    char_ngrams,
    lengths_to_offsets,
    ranges,
    sum_by_group,
)
from tallymill.operators.joins import lookup_join, salted_join
from tallymill.session import materialize, ship_package

UNDETERMINED = "und"
MIN_FREQUENCY = 1e-6
MAX_ENTRIES = 10_000_000
_WHOLE_WORD = 0
# Sentinel language index: every known feature has a gain of 1, so summing gives their count.
_ANY = -1
# Matches the seed of Spark's xxhash64, so words hash identically in Python and Spark.
_SPARK_SEED = 42

# Steps run sequentially, so only one step's shuffle files need to be on disk at a time.
_stored = partial(materialize, free_shuffles=True)


@dataclass(frozen=True)
class _FrequencyTable:
    """Sparse table of gains, ``log10(frequency / floor)``, by feature hash and language."""

    features: pd.Index
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def totals(
        self, word_idx: np.ndarray, hashes: np.ndarray, shape: tuple[int, int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return gains summed by language and word, and the number of known features per word."""
        feature_idx = self.features.get_indexer(hashes)
        word_idx = word_idx[feature_idx >= 0]
        feature_idx = feature_idx[feature_idx >= 0]
        language_counts = self.offsets[feature_idx + 1] - self.offsets[feature_idx]
        entry_idx = ranges(self.offsets[feature_idx], language_counts)
        flat_idx = self.languages[entry_idx].astype(np.int64) * shape[1] + np.repeat(
            word_idx, language_counts
        )
        sums = sum_by_group(flat_idx, self.gains[entry_idx], shape[0] * shape[1])
        return sums.reshape(shape), np.bincount(word_idx, minlength=shape[1])


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language labels, with word and n-gram frequency tables in backoff order.

    If ``tables`` holds only the common features, ``entries`` holds the gains for all features.
    """

    languages: list[str]
    tables: dict[int, _FrequencyTable]
    entries: DataFrame | None = None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and confidence for each text."""
        if self.entries is not None:
            raise ValueError(
                "A model with rare features is applied by identify_languages"
            )
        if not self.languages:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        words = _extract_alphabetic_words(texts)
        gains, is_known = self._word_gains(words.vocabulary)
        counts = np.maximum(words.counts, 1)
        means = np.array([words.totals(lang_gains) for lang_gains in gains]) / counts
        confidence = (
            words.totals(is_known)
            / counts
            / (10 ** (means - means.max(axis=0))).sum(axis=0)
        )
        has_letters = _has_letters(words)
        predictions = np.array(self.languages, object)[means.argmax(axis=0)]
        return (
            np.where(has_letters, predictions, UNDETERMINED),
            confidence * has_letters,
        )

    def _word_gains(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return gains by language and word, and a mask of words with any known feature."""
        gains = np.zeros((len(self.languages), len(vocabulary)), np.float32)
        is_known = np.zeros(len(vocabulary), bool)
        for width, table in self.tables.items():
            pending = np.flatnonzero(~is_known)
            word_idx, hashes = _extract_features(vocabulary.take(pending), width)
            sums, match_counts = table.totals(
                word_idx, hashes, (len(gains), len(pending))
            )
            gains[:, pending] = sums / np.maximum(match_counts, 1)
            is_known[pending] = match_counts > 0
        return gains, is_known


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    max_ngram_width: int = 5,
    min_frequency: float = MIN_FREQUENCY,
    max_entries: int = MAX_ENTRIES,
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of all labeled rows, including duplicates.

    No features are discarded. Those with a relative frequency (within their width) of at least
    ``min_frequency`` in any language are collected to the driver, and the rest stay in a DataFrame.
    The threshold is raised until at most ``max_entries`` entries are collected. It only determines
    where a feature is looked up and never affects scores.
    """
    ship_package(docs.sparkSession)
    widths = [_WHOLE_WORD, *range(max_ngram_width, 0, -1)]

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in widths:
                word_idx, hashes = _extract_features(batch["word"], width)
                occurrences = pa.table(batch.select(["lang", "n"]).take(word_idx))
                occurrences = occurrences.append_column("feature", pa.array(hashes))
                groups = occurrences.group_by(["lang", "feature"], use_threads=False)
                sums = groups.aggregate([("n", "sum")])
                yield from sums.append_column(
                    "width", pa.repeat(width, len(sums))
                ).to_batches()

    counts = _stored(
        docs.select(
            F.col(language).cast("string").alias("lang"),
            sanitize_text(text).alias("text"),
        )
        .dropna()
        .mapInArrow(_count_words, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(count_features, "lang string, feature long, n_sum long, width long")
        .groupBy("lang", "width", "feature")
        .agg(F.sum("n_sum").alias("n"))
    )
    totals = _stored(counts.groupBy("lang", "width").agg(F.sum("n").alias("total")))
    lower_bound = F.least(F.lit(MIN_FREQUENCY), 1 / F.max("total"))
    floors = totals.groupBy("width").agg((lower_bound / 10).alias("floor"))
    frequency = F.col("n") / F.col("total")
    gain = F.log10(frequency / F.col("floor")).cast("float").alias("gain")
    feature_stats = counts.join(
        F.broadcast(totals.join(floors, "width")), ["lang", "width"]
    )
    all_entries = feature_stats.select("width", "feature", "lang", gain)
    while True:
        common_features = _stored(
            feature_stats.where(frequency >= min_frequency).select("width", "feature")
        )
        common_entries = _stored(
            all_entries.join(common_features, ["width", "feature"], "left_semi")
        )
        if common_entries.count() <= max(max_entries, 0):
            break
        min_frequency = max(4 * min_frequency, MIN_FREQUENCY)
    entries = common_entries.toArrow().sort_by("feature")
    languages = sorted({row.lang for row in totals.collect()})

    def build_frequency_table(width: int) -> _FrequencyTable:
        width_entries = entries.filter(pc.equal(entries["width"], width))
        features, language_counts = np.unique(
            width_entries["feature"].to_numpy(), return_counts=True
        )
        language_idx = pc.index_in(
            width_entries["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        return _FrequencyTable(
            pd.Index(features),
            lengths_to_offsets(language_counts),
            language_idx,
            width_entries["gain"].to_numpy(),
        )

    tables = {width: build_frequency_table(width) for width in widths}
    return LanguageModel(
        languages, tables, all_entries if counts.count() > len(entries) else None
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, classifying each full text independently.

    The score is the language's normalized per-word likelihood multiplied by the fraction of words
    with any known feature. Ties go to the language that sorts first. A text that is null or has no
    letters gets ``und`` with score 0, as does every text if the model has no languages. All rows
    are preserved, and existing columns with these names are overwritten. A model with rare
    features scans the texts twice.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(replace(model, entries=None))
    if model.entries is None:
        schema = "lang_pred string, score double"
        return annotate(docs, text, lambda texts: model_bc.value.predict(texts), schema)

    def sum_common_word_gains(texts: pa.Array) -> tuple:
        words = _extract_alphabetic_words(texts)
        word_model = replace(
            model_bc.value, tables={_WHOLE_WORD: model_bc.value.tables[_WHOLE_WORD]}
        )
        gains, is_known = word_model._word_gains(words.vocabulary)
        totals = np.array([words.totals(lang_gains) for lang_gains in gains]).T.tolist()
        return totals, words.counts * _has_letters(words), words.totals(~is_known)

    suffix = uuid.uuid4().hex
    key_col, sums_col, n_words_col, n_rare_col, rare_gains_col, means_col = (
        temp_cols
    ) = [f"_{n}_{suffix}" for n in range(6)]
    schema = f"{sums_col} array<double>, {n_words_col} long, {n_rare_col} double"
    common_gains = annotate(docs, text, sum_common_word_gains, schema).withColumn(
        key_col, F.xxhash64(sanitize_text(text))
    )
    # Materialize the lookup so the join can split a large group of identical texts across tasks.
    texts = docs.select(sanitize_text(text).alias("text"))
    rare_gains = _stored(
        _compute_rare_word_mean_gains(texts, model, model_bc).toDF(
            key_col, rare_gains_col
        )
    )
    word_count = F.greatest(n_words_col, F.lit(1))

    def get_rare_mean_gain(language_idx: Column) -> Column:
        return F.zeroifnull(F.try_element_at(rare_gains_col, language_idx))

    mean_gains = F.transform(
        sums_col,
        lambda common_sum, i: (common_sum + get_rare_mean_gain(i) * F.col(n_rare_col))
        / word_count,
    )
    known_fraction = (
        1 - F.col(n_rare_col) * (1 - get_rare_mean_gain(F.lit(_ANY))) / word_count
    )
    max_gain = F.array_max(means_col)
    has_letters = F.col(n_words_col) > 0
    normalizer = F.aggregate(
        means_col, F.lit(0.0), lambda acc, mean: acc + F.pow(10.0, mean - max_gain)
    )
    prediction = F.element_at(
        F.lit(model.languages), F.array_position(means_col, max_gain).cast("int")
    )
    output_cols = {
        "lang_pred": F.when(has_letters, prediction).otherwise(UNDETERMINED),
        "score": F.when(has_letters, known_fraction / normalizer).otherwise(0.0),
    }
    joined = common_gains.join(rare_gains.hint("merge"), key_col, "left").withColumn(
        means_col, mean_gains
    )
    return joined.withColumns(output_cols).drop(*temp_cols)


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return rows, unchanged, with an identified language and a score of at least ``min_score``.

    Only the digests of rejected texts move between executors, unless there are too many to
    broadcast.
    """
    digest = F.md5(sanitize_text(text)).alias("digest")
    scored = identify_languages(
        docs.select(digest, sanitize_text(text).alias("text")), model
    )
    rejected = scored.where(
        (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score)
    )
    keyed_docs = docs.select(
        digest, F.col(doc_id).alias("id"), F.struct("*").alias("row")
    )
    accepted = lookup_join(
        keyed_docs, rejected.select("digest").distinct(), "digest", ["id"], "left_anti"
    )
    return accepted.select("row.*")


def _compute_rare_word_mean_gains(
    texts: DataFrame, model: LanguageModel, model_bc: Broadcast
) -> DataFrame:
    """Return, per text hash, a map from language index to the mean gain of its rare words."""

    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        common_features = model_bc.value.tables[_WHOLE_WORD].features
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                words = _extract_alphabetic_words(batch["text"][chunk])
                _, hashes = _extract_features(words.vocabulary, _WHOLE_WORD)
                is_rare = (common_features.get_indexer(hashes) < 0)[words.codes]
                keys = batch["key"][chunk].take(words.owners[is_rare])
                rare_words = words.vocabulary.take(words.codes[is_rare])
                yield release_unused_memory(
                    pa.record_batch({"key": keys, "word": rare_words})
                )

    language_idx = (F.array_position(F.lit(model.languages), F.col("lang")) - 1).cast(
        "int"
    )
    gains = F.collect_list(F.struct(language_idx.alias("language"), "gain")).alias(
        "gains"
    )
    feature_gains = model.entries.groupBy("width", "feature").agg(gains)
    is_word = F.col("width") == _WHOLE_WORD
    oov_word = F.when(F.isnull("feature"), F.col("word"))
    # Group OOV words individually for backoff; aggregate the text's other words together.
    word_stats = _stored(
        texts.withColumn("key", F.xxhash64("text"))
        .mapInArrow(extract_rare_words, "key long, word string")
        .join(
            feature_gains.where(is_word).hint("merge"),
            F.xxhash64("word") == F.col("feature"),
            "left",
        )
        .select("key", oov_word.alias("word"), F.posexplode_outer("gains"))
        .groupBy("key", "word", F.col("col.language").alias("language"))
        .agg(
            F.count_if(F.zeroifnull("pos") == 0).alias("n"),
            F.sum("col.gain").alias("gain"),
        )
    )
    oov_counts = word_stats.where("word IS NOT NULL").select("key", "word", "n")
    backoff_gains = _compute_backoff_gains(
        _stored(oov_counts.select("word").distinct()),
        feature_gains.where(~is_word),
        model_bc,
    )
    oov_gains = salted_join(oov_counts, backoff_gains, "word", ["key"])
    sums = (
        word_stats.select("key", "language", "gain", "n")
        .union(
            oov_gains.select("key", "language", F.col("gain") * F.col("n"), F.lit(0))
        )
        .repartition("key")
        .groupBy("key", "language")
        .agg(F.sum("gain").alias("gain"), F.sum("n").alias("n"))
    )
    is_language = F.col("language") != _ANY
    n_known = F.sum(F.when(is_language, F.col("n")).when(~is_language, F.col("gain")))
    totals = F.map_concat(
        F.map_from_entries(
            F.collect_list(F.when(is_language, F.struct("language", "gain")))
        ),
        F.create_map(F.lit(_ANY), n_known),
    )
    text_totals = sums.groupBy("key").agg(totals.alias("totals"), F.sum("n").alias("n"))
    return text_totals.select(
        "key", F.transform_values("totals", lambda _, total: total / F.col("n"))
    )


def _compute_backoff_gains(
    words: DataFrame, ngram_gains: DataFrame, model_bc: Broadcast
) -> DataFrame:
    """Compute ``gain`` per distinct OOV ``word`` and ``language`` from its longest known n-grams.

    Common n-grams are summed map-side, and only the rest are joined to ``ngram_gains``.
    """

    def iter_backoff_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            pending = batch["word"]
            for width, table in list(model_bc.value.tables.items())[1:]:
                word_idx, hashes = _extract_features(pending, width)
                is_common = table.features.get_indexer(hashes) >= 0
                yield width, pending, word_idx, hashes, is_common
                # A word with a common n-gram never backs off to shorter ones.
                pending = pending.filter(
                    np.bincount(word_idx[is_common], minlength=len(pending)) == 0
                )

    def sum_common_ngram_gains(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for width, pending, word_idx, hashes, _ in iter_backoff_steps(batches):
            shape = len(model_bc.value.languages), len(pending)
            sums, match_counts = model_bc.value.tables[width].totals(
                word_idx, hashes, shape
            )
            totals = (
                np.vstack([match_counts, sums]).T[match_counts > 0].astype(np.float32)
            )
            row, column = np.nonzero(totals)
            values = (column + _ANY).astype(np.int32), totals[row, column]
            entries = pa.StructArray.from_arrays(values, ["language", "gain"])
            gains = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(row)), entries
            )
            columns = [
                pending.filter(match_counts > 0),
                pa.repeat(width, len(gains)),
                gains,
            ]
            yield pa.record_batch(columns, ["word", "width", "gains"])

    def extract_rare_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, pending, word_idx, hashes, is_common in iter_backoff_steps(batches):
            yield pa.record_batch(
                {
                    "word": pending.take(word_idx[~is_common]),
                    "feature": hashes[~is_common],
                }
            )

    schema = "word string, width long, gains array<struct<language: int, gain: float>>"
    gains_with_count = F.expr(
        f"array_append(gains, named_struct('language', {_ANY}, 'gain', 1F))"
    )
    rare_ngrams = words.mapInArrow(extract_rare_ngrams, "word string, feature long")
    rare_gains = salted_join(
        rare_ngrams, ngram_gains.hint("merge"), "feature", ["word"]
    )
    longest_match = F.max(F.when(F.col("language") == _ANY, F.struct("width", "gain")))
    return (
        words.mapInArrow(sum_common_ngram_gains, schema)
        .union(rare_gains.select("word", "width", gains_with_count))
        .repartition("word")
        .select("word", "width", F.inline("gains"))
        .groupBy("word", "width", "language")
        .agg(F.sum("gain").alias("gain"))
        .withColumn("found", longest_match.over(Window.partitionBy("word")))
        .where("width = found.width")
        .selectExpr("word", "language", "gain / found.gain AS gain")
        .hint("merge")
    )


def _has_letters(words: Words) -> np.ndarray:
    has_letter = pc.match_substring_regex(words.vocabulary, r"\p{L}")
    return words.totals(has_letter.to_numpy(zero_copy_only=False)) > 0


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    """Extract lowercase letter sequences, scanning only distinct whitespace-delimited tokens."""
    tokens = Words.split(texts)
    letter_runs = pc.split_pattern_regex(
        pc.utf8_lower(tokens.vocabulary), r"[^\p{L}\p{M}]+"
    )
    subtokens = Words.from_lists(letter_runs)
    counts = subtokens.counts[tokens.codes]
    codes = subtokens.codes[ranges(subtokens.offsets[tokens.codes], counts)]
    return Words(
        subtokens.vocabulary, codes, lengths_to_offsets(counts)[tokens.offsets]
    )


def _extract_features(words: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    if width == _WHOLE_WORD:
        encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, encoded, repeat(_SPARK_SEED)), np.uint64
        )
        return np.arange(len(words)), hashes.view(np.int64)
    word_idx, hashes = char_ngrams(words, width)
    return word_idx, hashes.view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            words = _extract_alphabetic_words(batch["text"][chunk])
            labels = batch["lang"][chunk].dictionary_encode()
            language_idx = labels.indices.to_numpy().astype(np.int64)[words.owners]
            pairs, counts = np.unique(
                language_idx << 32 | words.codes, return_counts=True
            )
            columns = labels.dictionary.take(pairs >> 32), words.vocabulary.take(
                pairs & 0xFFFFFFFF
            )
            yield pa.record_batch([*columns, counts], ["lang", "word", "n"])
