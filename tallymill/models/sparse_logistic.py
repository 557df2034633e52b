"""Logistic regression on sparse features in long format, for a vocabulary of any size.

It minimises ``(|w|^2 + b^2) / 2 + c * sum(ln(1 + exp(-y * (w . x + b))))``. The intercept is the
coefficient of the empty term, which is added to every document with weight 1. MLlib is not used
because it scales every column by its standard deviation, so rare terms need hundreds of passes.

Documents are packed once into blocks of indexed terms. Each L-BFGS pass then broadcasts one vector
and sums the block gradients without shuffling the document-term entries. For a vocabulary too large
to broadcast, the solver is vector-free BFGS (Chen et al., 2014). Every step is a linear combination
of past gradients, so these stay in a DataFrame with one row per term, and only their dot products
are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.models.losses import LOSSES
from tallymill.models.quasi_newton import minimise
from tallymill.operators.joins import salted_join
from tallymill.operators.ranking import with_row_number
from tallymill.operators.text import join_terms
from tallymill.session import (
    get_broadcast_threshold,
    cached,
    materialize,
    ship_package,
    small_batches,
)

INTERCEPT = ""
# With the L2 penalty, the gradient norm bounds the distance to the optimum. For unit-norm
# documents, this tolerance keeps every probability within 0.004 of its exact value.
GRADIENT_TOLERANCE = 1e-2
# After this many passes, BFGS clears its gradient history and restarts from the current point.
PASSES_PER_START = 40
MAX_STARTS = 25
# A coefficient vector of this size takes 16 MB.
MAX_BROADCAST_TERMS = 2_000_000
_DOCUMENTS_PER_BLOCK = 2048
_CELLS_PER_TASK = 16_000_000
_VALUES_PER_SLICE = 65_536


def fit_coefficients(
    documents: DataFrame, weights: DataFrame, key: str, label: str, c: float = 1.0
) -> DataFrame:
    """Fit on documents and their ``term, weight`` rows, and return ``term, coefficient`` rows.

    Both inputs must have ``key`` and the boolean ``label``. Documents with no terms are included.
    Coefficients are broadcast up to ``MAX_BROADCAST_TERMS``, unless the session disables
    broadcasts. Both solvers use every entry and stop at the same tolerance.
    """
    # After multiplying by y, every row targets a positive score and the label can be dropped.
    signed_weight = (
        F.when(F.col(label), F.col("weight"))
        .otherwise(-F.col("weight"))
        .alias("weight")
    )
    signed_df = _with_intercept(documents, weights, key, label).select(
        key, "term", signed_weight
    )
    # Precondition each term's steps by its initial inverse curvature.
    scale = 1 / (1 + c * F.sum(F.col("weight") ** 2) / 4)
    terms = materialize(
        signed_df.groupBy("term").agg(scale.alias("scale"), F.count("*").alias("df"))
    )
    n_terms, n_entries = terms.agg(F.count("*"), F.sum("df")).first()
    if (
        0 < n_terms <= MAX_BROADCAST_TERMS
        and get_broadcast_threshold(signed_df.sparkSession) >= 0
    ):
        return _fit_on_blocks(signed_df, terms, key, c, n_entries)
    terms = terms.select("term", "scale", F.lit(0.0).alias("coefficient"))
    with cached(signed_df) as entries:
        objective = _Objective(entries, key, c)
        for _ in range(MAX_STARTS):
            terms, converged = _run_bfgs(objective, terms)
            if converged:
                return terms.select("term", "coefficient")
    raise ArithmeticError(
        f"No convergence within {MAX_STARTS * PASSES_PER_START} passes"
    )


def predict_probabilities(
    documents: DataFrame, weights: DataFrame, coefficients: DataFrame, key: str
) -> DataFrame:
    """Add each document's ``known_terms`` count and positive-class ``probability``."""
    entries = join_terms(_with_intercept(documents, weights, key), coefficients, key)
    score = F.sum(F.col("weight") * F.col("coefficient")).alias("score")
    scores = entries.groupBy(key).agg(
        score, F.count_if(F.col("term") != INTERCEPT).alias("known")
    )
    return documents.join(scores, key, "left").select(
        *documents.columns,
        F.zeroifnull("known").alias("known_terms"),
        _sigmoid(F.zeroifnull("score")).alias("probability"),
    )


def _fit_on_blocks(
    entries: DataFrame, terms: DataFrame, key: str, c: float, n_entries: int
) -> DataFrame:
    spark = entries.sparkSession
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    ship_package(spark)
    indexed_df = with_row_number(terms, ["term"], "place")
    terms = materialize(
        indexed_df.selectExpr("term", "scale", "int(place - 1) AS place")
    )
    n_partitions = parallelism * math.ceil(n_entries / (parallelism * _CELLS_PER_TASK))
    blocks = materialize(
        join_terms(entries, terms.select("term", "place"), key)
        .repartition(n_partitions, key)
        .groupBy(key)
        .agg(F.collect_list(F.struct("place", "weight")).alias("cells"))
        .select("cells")
        .mapInArrow(_packed, "lengths binary, places binary, weights binary"),
        free_shuffles=True,
    )
    scales = (
        terms.select("place", "scale")
        .toArrow()
        .sort_by("place")["scale"]
        .to_numpy()[None]
    )
    solver = minimise(np.zeros_like(scales), scales, GRADIENT_TOLERANCE)
    totals = None
    try:
        while True:
            _, (trial,) = solver.send(totals)
            totals = c * _compute_loss_and_gradient(blocks, trial)[None]
    except StopIteration as stop:
        (coefficients,), _ = stop.value
    indices = np.arange(len(coefficients), dtype=np.int32)
    coefficients_df = spark.createDataFrame(
        pa.table({"place": indices, "coefficient": coefficients})
    )
    return terms.join(coefficients_df.hint("merge"), "place").select(
        "term", "coefficient"
    )


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DOCUMENTS_PER_BLOCK):
            documents = batch["cells"].slice(start, _DOCUMENTS_PER_BLOCK)
            arrays = documents.value_lengths(), *documents.flatten().flatten()
            dtypes = np.int32, np.int32, np.float64
            buffers = [
                [np.asarray(array, dtype).tobytes()]
                for array, dtype in zip(arrays, dtypes)
            ]
            yield pa.record_batch(buffers, ["lengths", "places", "weights"])


def _compute_loss_and_gradient(
    blocks: DataFrame, coefficients: np.ndarray
) -> np.ndarray:
    """Return the total loss followed by its gradient, aggregated in Spark by vector slice."""
    broadcast_coefficients = blocks.sparkSession.sparkContext.broadcast(coefficients)
    schema = "first long, sums binary"
    partials = blocks.mapInArrow(
        partial(_compute_partial_sums, broadcast_coefficients), schema
    )
    with small_batches(blocks.sparkSession):
        totals = (
            partials.groupBy("first")
            .applyInArrow(_merge_partial_sums, schema)
            .toArrow()
            .sort_by("first")
        )
    broadcast_coefficients.destroy()
    return np.frombuffer(b"".join(totals["sums"].to_pylist()))


def _compute_partial_sums(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    coefficients = shared.value
    totals = np.zeros(1 + len(coefficients))
    for batch in batches:
        for block in zip(*batch.columns):
            lengths, indices = (
                np.frombuffer(buffer.as_py(), np.int32) for buffer in block[:2]
            )
            indices = indices.astype(np.intp)
            weights = np.frombuffer(block[2].as_py())
            doc_offsets = lengths.cumsum() - lengths
            margins = np.add.reduceat(weights * coefficients.take(indices), doc_offsets)
            losses, slopes = LOSSES["logistic"](margins, 0.0)
            totals[0] += losses.sum()
            np.subtract.at(totals[1:], indices, weights * slopes.repeat(lengths))
    slice_offsets = np.arange(0, len(totals), _VALUES_PER_SLICE)
    slices = [chunk.tobytes() for chunk in np.split(totals, slice_offsets[1:])]
    yield pa.record_batch({"first": slice_offsets, "sums": slices})


def _merge_partial_sums(partials: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(buffer.as_py()) for buffer in partials["sums"])
    return pa.table({"first": partials["first"][:1], "sums": [total.tobytes()]})


@dataclass(frozen=True)
class _Objective:
    cells: DataFrame
    key: str
    c: float

    def measure(self, terms: DataFrame) -> tuple[DataFrame, float, float, np.ndarray]:
        """Evaluate the gradient at ``coefficient`` in one pass and append it to ``gradients``.

        Returns the updated terms, the objective value, the gradient norm, and the new gradient's
        scaled dot products with the stored gradients.
        """
        trial_df = terms.select("term", "coefficient")
        margin, weight = F.col("margin"), F.col("weight")
        joined_df = salted_join(self.cells, trial_df, "term", [self.key])
        loss = F.log1p(F.exp(-F.abs(margin))) - F.least(margin, F.lit(0))
        term_sums = (
            joined_df.withColumn(
                "margin",
                F.sum(weight * F.col("coefficient")).over(Window.partitionBy(self.key)),
            )
            .groupBy("term")
            .agg(
                F.sum(_sigmoid(-margin) * weight).alias("pull"),
                F.sum(F.when(F.col("term") == INTERCEPT, loss).otherwise(0)).alias(
                    "loss"
                ),
            )
        )
        gradient = F.col("coefficient") - self.c * F.col("pull")
        evaluated_df = terms.drop("pull", "loss").join(term_sums, "term")
        evaluated_df = materialize(
            evaluated_df.withColumn("gradients", F.array_append("gradients", gradient))
        )
        dot_exprs = (
            f"sum(scale * gradient * get(gradients, {n}))"
            for n in range(PASSES_PER_START)
        )
        totals = evaluated_df.withColumn("gradient", gradient).selectExpr(
            f"sum({self.c} * loss + coefficient * coefficient / 2)",
            "sqrt(sum(gradient * gradient))",
            *dot_exprs,
        )
        value, gradient_norm, *dot_products = (total or 0.0 for total in totals.first())
        return evaluated_df, value, gradient_norm, np.array(dot_products)


def _run_bfgs(objective: _Objective, terms: DataFrame) -> tuple[DataFrame, bool]:
    """Run one BFGS restart cycle, representing vectors as combinations of the stored gradients."""

    def update_coefficients(position: np.ndarray) -> DataFrame:
        weighted_gradients = F.zip_with(
            "gradients", F.lit(position), lambda a, b: F.zeroifnull(a * b)
        )
        offset = F.col("scale") * F.aggregate(
            weighted_gradients, F.lit(0.0), lambda acc, x: acc + x
        )
        return terms.withColumn("coefficient", F.col("origin") + offset)

    terms = terms.withColumns(
        {"origin": F.col("coefficient"), "gradients": F.array().cast("array<double>")}
    )
    identity = np.eye(PASSES_PER_START)
    gram = 0 * identity
    inverse_hessian = identity
    best_value = np.inf
    position = step = gradient = np.zeros(PASSES_PER_START)
    for iteration, new_gradient in enumerate(identity):
        terms, value, gradient_norm, dot_products = objective.measure(
            update_coefficients(position + step)
        )
        if gradient_norm <= GRADIENT_TOLERANCE:
            return terms, True
        gram[iteration] = gram[:, iteration] = dot_products
        gradient_diff = new_gradient - gradient
        if (curvature := step @ gram @ gradient_diff) > 0:
            left_factor = identity - np.outer(step, gram @ gradient_diff) / curvature
            right_factor = identity - np.outer(gradient_diff, gram @ step) / curvature
            inverse_hessian = left_factor @ inverse_hessian @ right_factor
            inverse_hessian += np.outer(step, gram @ step) / curvature
        overshot = value > best_value and step @ gram @ new_gradient > 0
        if overshot:
            step = step * -(step @ gram @ gradient) / curvature
        else:
            position, gradient, best_value = position + step, new_gradient, value
            step = -inverse_hessian @ gradient
    return update_coefficients(position), False


def _sigmoid(score: Column) -> Column:
    return 1 / (1 + F.exp(-score))


def _with_intercept(documents: DataFrame, weights: DataFrame, *keep: str) -> DataFrame:
    intercept_df = documents.select(
        *keep, F.lit(INTERCEPT).alias("term"), F.lit(1.0).alias("weight")
    )
    return weights.select(intercept_df.columns).unionByName(intercept_df)
