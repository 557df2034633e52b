"""Text quality filtering with count-based heuristics and a calibrated classifier.

The classifier is a logistic regression on the relative frequencies of hashed words, word bigrams
and character n-grams. Because the model is linear, scoring looks up weights once per distinct word
in a batch and never builds a feature vector.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    annotate,
    iter_chunk_slices,
    sanitize_text,
    release_unused_memory,
)
from tallymill.llm.words import (
    Words,
    binaries_from_buffers,
    char_ngrams,
    lengths_to_offsets,
    ranges,
    mix_bits,
    sum_by_group,
    utf8_bytes,
)
from tallymill.models.quasi_newton import minimise
from tallymill.session import cached, materialize, ship_package

MAX_TRAINING_ROWS = 20_000
_HASH_BITS = 18
_INTERCEPT = 1 << _HASH_BITS
_INTERCEPT_SCALING = 1e-3
_NGRAM_SIZES = 1, 2, 3
_REPEAT_WINDOW = 5
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SHARD_BYTES = 6 << 20
# Each task in a training pass returns a 1 MB gradient to the driver.
_MAX_SHARDS = 12
_FEATURE_CHUNK_BYTES = 1 << 19
_CALIBRATION_FOLDS = 5
_EXAMPLE_SCHEMA = "target double, good boolean, slots binary, values binary"
_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds a text must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5

    def base_failed(self, n_words, n_repeat_words):
        """Return whether a text fails the count-based heuristics. Accepts arrays or columns."""
        too_repetitive = 100 * n_repeat_words > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | too_repetitive


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature weights (intercept last) and Platt scaling parameters."""

    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, words: Words) -> np.ndarray:
        """Return the uncalibrated log-odds that each text is high quality."""
        word_ids, ngram_slots = _hash_char_ngrams(words)
        ngram_sums = words.totals(
            sum_by_group(word_ids, self.weights[ngram_slots], len(words.vocabulary))
        )
        ngram_counts = words.totals(
            np.bincount(word_ids, minlength=len(words.vocabulary))
        )
        starts, bigrams = words.windows(2)
        bigram_sums = sum_by_group(
            words.owners[starts],
            self.weights[_hash_to_slots(bigrams)],
            len(words.counts),
        )
        word_sums = (
            words.totals(self.weights[_hash_to_slots(words.vocabulary_hashes)])
            + bigram_sums
        )
        word_scores = word_sums / np.maximum(words.counts, 1)
        return (
            word_scores
            + ngram_sums / np.maximum(ngram_counts, 1)
            + self.weights[_INTERCEPT]
        )

    def probabilities(self, words: Words) -> np.ndarray:
        """Return the calibrated probability that each text is high quality."""
        return _sigmoid(self.slope * self.margins(words) + self.shift)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: Thresholds = Thresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add full-text statistics, the model's ``probability``, ``base_failed`` and ``kept``.

    Words are split on ASCII whitespace. The statistics are ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate
    an earlier line) and ``n_repeat_words`` (words covered by a repeated five-word window).

    Null and empty texts have no words and therefore fail. The probability threshold is inclusive.
    All rows are returned, including duplicates, and existing output columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def compute_metrics(texts: pa.Array) -> list:
        words, (data, offsets) = Words.split(texts), utf8_bytes(texts)
        return [
            words.counts,
            words.totals(pc.utf8_length(words.vocabulary).to_numpy()),
            np.diff(np.flatnonzero(_IS_SYMBOL[data]).searchsorted(offsets)),
            _count_duplicate_lines(texts),
            _count_repeated_words(words),
            broadcast_model.value.probabilities(words),
        ]

    fails_heuristics = thresholds.base_failed(F.col("n_words"), F.col("n_repeat_words"))
    passes_filter = ~fails_heuristics & (
        F.col("probability") >= thresholds.min_probability
    )
    metrics_df = annotate(
        docs, text_col, compute_metrics, f"{_COUNTS_SCHEMA}, probability double"
    )
    return metrics_df.withColumns(
        {"base_failed": fails_heuristics, "kept": passes_filter}
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: Thresholds = Thresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    penalty: float = 0.01,
    shard_bytes: int = _SHARD_BYTES,
) -> QualityModel:
    """Train on a random sample of at most ``max_rows`` labelled documents (1 = good, 0 = bad).

    Fits a class-balanced logistic regression with L2 ``penalty`` on 80% of the sample. The gradient
    is aggregated over up to 12 tasks, one per ``shard_bytes`` of text; the task count does not
    affect the objective. Platt scaling on the remaining 20% calibrates margins into probabilities.
    Texts that fail the count-based heuristics are excluded from both splits, so the model is fitted
    only to texts whose outcome it can affect.

    Null ids and labels other than 0 or 1 are ignored. Duplicate ids use the mean label and the
    first text in sort order. If either class is missing from the training rows, the model always
    predicts 0.5, so filtering depends on the heuristics alone.
    """
    ship_package(docs.sparkSession)
    targets_df = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("target")
        )
        .where("id IS NOT NULL AND target IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("target").alias("target"))
    )
    # Prefilter so that only about 2 * max_rows rows need sorting.
    sample_key = F.xxhash64("id", F.lit("sample")) / 2.0**64 + 0.5
    prefiltered_df = targets_df.where(
        sample_key <= 2 * max_rows / max(1, targets_df.count())
    )
    sampled_targets_df = prefiltered_df.orderBy(sample_key, "id").limit(max_rows)
    sample_df = materialize(
        docs.select(F.col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
        .join(F.broadcast(sampled_targets_df), "id")
        .groupBy("id", "target")
        .agg(F.min("text").alias("text"))
    )

    def passes_heuristics(words: Words) -> np.ndarray:
        return ~thresholds.base_failed(words.counts, _count_repeated_words(words))

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], _FEATURE_CHUNK_BYTES):
                chunk = batch[rows].filter(
                    passes_heuristics(Words.split(batch["text"][rows]))
                )
                yield release_unused_memory(
                    _build_sparse_examples(chunk["text"], chunk["target"])
                )

    is_held_out = (
        F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(_CALIBRATION_FOLDS)) == 0
    )
    train_df = sample_df.where(~is_held_out)
    train_bytes = train_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    sharded_df = train_df.coalesce(
        min(math.ceil(train_bytes / shard_bytes), _MAX_SHARDS)
    )
    with cached(sharded_df.mapInArrow(featurize_batches, _EXAMPLE_SCHEMA)) as examples:
        class_counts = np.array(
            examples.selectExpr("count_if(NOT good)", "count_if(good)").first()
        )
        if not class_counts.all():
            return QualityModel(np.zeros(_INTERCEPT + 1))
        model = QualityModel(_fit_weights(examples, class_counts, penalty))

    def score_batch(texts: pa.Array) -> list:
        words = Words.split(texts)
        return [model.margins(words), passes_heuristics(words)]

    scored_df = annotate(
        sample_df.where(is_held_out),
        "text",
        score_batch,
        "margin double, undecided boolean",
    )
    calibration_data = np.array(
        sorted(scored_df.where("undecided").select("margin", "target").collect())
    )
    slope, shift = _fit_platt_scaling(*calibration_data.reshape(-1, 2).T)
    return replace(model, slope=slope, shift=shift)


def _build_sparse_examples(texts: pa.Array, targets: pa.Array) -> pa.RecordBatch:
    """Build one sparse example per text, packing its hash slots and values as 32-bit numbers."""
    rows, slots, values = _extract_sparse_features(texts)
    order = rows.argsort(kind="stable")
    offsets = lengths_to_offsets(np.bincount(rows))
    columns = {"target": targets, "good": pc.greater_equal(targets, 0.5)}
    for name, data in ("slots", slots.astype("<i4")), ("values", values.astype("<f4")):
        columns[name] = binaries_from_buffers(data[order], offsets).cast(pa.binary())
    return pa.record_batch(columns)


def _fit_weights(
    examples: DataFrame, class_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Run L-BFGS with one data pass per evaluation. ``class_counts`` is (negative, positive)."""
    class_weights = class_counts.sum() / 2 / class_counts / penalty
    # Relative frequencies are small, so the loss has much higher curvature along the intercept.
    scaling = np.append(np.ones(_INTERCEPT), _INTERCEPT_SCALING)[None]
    optimizer = minimise(np.zeros_like(scaling), scaling)
    loss_and_grad = None
    try:
        while True:
            _, trial_weights = optimizer.send(loss_and_grad)
            loss_and_grad = release_unused_memory(
                _loss_and_gradient(examples, trial_weights[0], class_weights)[None]
            )
    except StopIteration as stop:
        return stop.value[0][0]


def _loss_and_gradient(
    examples: DataFrame, weights: np.ndarray, class_weights: np.ndarray
) -> np.ndarray:
    """Return one array holding the total weighted log loss followed by its gradient."""
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_INTERCEPT + 2)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["slots"])
        ):
            (slots, offsets), (values, _) = utf8_bytes(chunk["slots"]), utf8_bytes(
                chunk["values"]
            )
            slots = slots.view("<i4")
            values = values.view("<f4")
            offsets = offsets // 4
            margins = np.add.reduceat(
                values * broadcast_weights.value[slots], offsets[:-1]
            )
            targets = chunk["target"].to_numpy()
            sample_weights = class_weights[chunk["good"].cast(pa.int8()).to_numpy()]
            margin_grads = np.repeat(
                sample_weights * (_sigmoid(margins) - targets), np.diff(offsets)
            )
            totals[0] += sample_weights @ (np.logaddexp(0, margins) - targets * margins)
            totals[1:] += sum_by_group(slots, values * margin_grads, _INTERCEPT + 1)
        gradient = totals[1:].astype("<f4").tobytes()
        yield pa.record_batch({"loss": totals[:1], "gradient": [gradient]})

    partial_sums = examples.mapInArrow(
        aggregate_partition, "loss double, gradient binary"
    ).collect()
    broadcast_weights.destroy()
    gradient = sum(
        np.frombuffer(row.gradient, "<f4").astype(float) for row in partial_sums
    )
    return np.append(sum(row.loss for row in partial_sums), gradient)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.from_lists(pc.split_pattern(texts, "\n"))
    is_blank = pc.ascii_is_space(lines.vocabulary).to_numpy(zero_copy_only=False)
    is_duplicate = (
        pd.Index(lines.owners << 32 | lines.codes).duplicated() & ~is_blank[lines.codes]
    )
    return np.bincount(lines.owners[is_duplicate], minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes = words.windows(_REPEAT_WINDOW)
    doc_window_keys = hashes + mix_bits(words.owners[starts].astype(np.uint64))
    repeated_starts = starts[pd.Index(doc_window_keys).duplicated(keep=False)]
    is_repeated = np.zeros(len(words.codes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)


def _hash_char_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the source word's vocabulary index and the hash slot for each character n-gram."""
    word_ids, hashes = zip(
        *(char_ngrams(words.vocabulary, size) for size in _NGRAM_SIZES)
    )
    return np.concatenate(word_ids), _hash_to_slots(np.concatenate(hashes))


def _extract_sparse_features(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the features used by ``QualityModel.margins`` as COO arrays (row, slot, value)."""
    coo_blocks = [
        (np.arange(len(texts)), np.full(len(texts), _INTERCEPT), np.ones(len(texts)))
    ]
    for rows in iter_chunk_slices(texts, _FEATURE_CHUNK_BYTES):
        words = Words.split(texts[rows])
        (word_ids, ngram_slots), (starts, bigrams) = _hash_char_ngrams(
            words
        ), words.windows(2)
        ngram_counts = np.bincount(word_ids, minlength=len(words.vocabulary))
        ngram_indices = ranges(
            lengths_to_offsets(ngram_counts)[words.codes], ngram_counts[words.codes]
        )
        ngram_row_ids = np.repeat(words.owners, ngram_counts[words.codes])
        for row_ids, slots, totals in (
            (
                words.owners,
                _hash_to_slots(words.vocabulary_hashes)[words.codes],
                words.counts,
            ),
            (words.owners[starts], _hash_to_slots(bigrams), words.counts),
            (
                ngram_row_ids,
                ngram_slots[word_ids.argsort(kind="stable")][ngram_indices],
                words.totals(ngram_counts),
            ),
        ):
            keys, counts = np.unique(row_ids << 32 | slots, return_counts=True)
            coo_blocks.append(
                (
                    (keys >> 32) + rows.start,
                    keys & 0xFFFFFFFF,
                    counts / totals[keys >> 32],
                )
            )
    return tuple(map(np.concatenate, zip(*coo_blocks)))


def _fit_platt_scaling(margins: np.ndarray, targets: np.ndarray) -> list[float]:
    """Fit the calibration slope and shift. With few rows, they stay close to the identity."""
    rows, slots = np.divmod(np.arange(2 * len(margins)), 2)
    values = np.column_stack([margins, np.ones(len(margins))]).ravel()
    return _fit_logistic(
        rows, slots, values, targets, np.array([1.0, 0.0]), 1.0
    ).tolist()


def _fit_logistic(
    rows: np.ndarray,
    slots: np.ndarray,
    values: np.ndarray,
    targets: np.ndarray,
    prior: np.ndarray,
    penalty: float,
    sample_weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Minimise weighted log loss, L2-regularised towards ``prior``, with truncated Newton steps."""

    def compute_margins(weights: np.ndarray) -> np.ndarray:
        return sum_by_group(rows, values * weights[slots], len(targets))

    def multiply_transpose(per_row: np.ndarray) -> np.ndarray:
        return sum_by_group(slots, values * per_row[rows], len(prior))

    def compute_loss(weights: np.ndarray, margins: np.ndarray) -> float:
        l2_term = penalty / 2 * np.square(weights - prior).sum()
        return (
            sample_weights * (np.logaddexp(0, margins) - targets * margins)
        ).sum() + l2_term

    weights, margins = prior, compute_margins(prior)
    while True:
        probs = _sigmoid(margins)
        gradient = multiply_transpose(sample_weights * (probs - targets)) + penalty * (
            weights - prior
        )
        curvature = sample_weights * probs * (1 - probs)
        step = _solve_conjugate_gradient(
            lambda v: multiply_transpose(curvature * compute_margins(v)) + penalty * v,
            -gradient,
        )
        current_loss = compute_loss(weights, margins)
        margin_delta = compute_margins(step)
        if -gradient @ step <= 1e-4 * current_loss:
            return weights
        while compute_loss(weights + step, margins + margin_delta) > current_loss:
            step, margin_delta = step / 2, margin_delta / 2
        weights, margins = weights + step, margins + margin_delta


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradients, to a relative residual of 0.1."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while math.sqrt(squared_norm := residual @ residual) > 0.1 * np.linalg.norm(rhs):
        product = matvec(direction)
        step_size = squared_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / squared_norm * direction
    return solution


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
