"""Exact top-k search by inner product, with the three-phase uniform threshold algorithm.

An inner product is the sum of its parts over slices of the dimensions, so each block of rows holds
one list of partial scores per slice and query.

1. The first few blocks score the rows at the heads of their lists, and settle their own best k from
   there. The k-th best that is gathered is a safe cutoff, because k rows are known to reach it.
2. The cutoff goes to all other blocks. A row can only reach it if one of its parts reaches an equal
   share of it, so the list entries above that uniform threshold are sufficient.
3. The missing parts of those rows are looked up, and the rows that reach the cutoff are ranked
   together with those of the first phase.

A query meets each block once, so no partial score is computed twice. Of b blocks the first phase
takes the square root, so that about ``2 * k * sqrt(b)`` scores travel per query, not ``k * b``.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallymill.llm.batches import assign_balanced_shards
from tallymill.session import materialize, ship_package

BLOCK_COMPONENTS = 1 << 19
_MAX_SCORES_PER_BATCH = 1 << 20
_ROW_COMPONENTS = 4
_LONG = np.iinfo(np.int64)
_RESULT_COLUMNS = "query_id", "variant", "vec_id", "score"


def quantize(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` for each component; null if any is null or not finite."""
    doubles = vector.cast("array<double>")
    finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k_search(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "vector",
    slices: int = 2,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Each query's ``k`` best rows as ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Vectors are arrays of integers; see ``quantize``. Both sides are divided into blocks of about
    ``block_components`` numbers, and a task pairs one block of each, so neither has to be small.

    A row with the query's id is no candidate, and ties go to the smaller id. A null id, vector or
    component excludes its row, shorter vectors are padded with zeros, and a score beyond 64 bits
    is held at that bound. A repeated row is a candidate each time. A repeated query is answered
    once, and queries that share only their id are each ranked. Other columns are ignored.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and the number of slices must be positive")
    ship_package(rows.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        typed = df.select(F.col(vec_id).cast("long"), F.col(vector).cast("array<long>"))
        complete = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        return typed.toDF("id", "vector").where(complete)

    def in_blocks(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        df = df.withColumn("variant", F.xxhash64("id", "vector"))
        size = F.size("vector")
        block, count = assign_balanced_shards(
            df, F.col("variant"), size + _ROW_COMPONENTS, block_components
        )
        # Stored, so that both phases see a row in the same block.
        return materialize(df.withColumn(name, block)), count

    candidates, row_blocks = in_blocks(usable(rows), "row_block")
    asked, query_blocks = in_blocks(usable(queries).distinct(), "query_block")
    asked = asked.withColumnRenamed("id", "query_id")

    def search(asked: DataFrame, first: int, last: int) -> DataFrame:
        def tiles(df: DataFrame, other: str, first: int, last: int) -> GroupedData:
            copied = df.withColumn(
                other, F.explode(F.sequence(F.lit(first), F.lit(last)))
            )
            return copied.groupBy("query_block", "row_block")

        searched = candidates.where(F.col("row_block").between(first, last)).drop(
            "variant"
        )
        return (
            tiles(asked, "row_block", first, last)
            .cogroup(tiles(searched, "query_block", 0, query_blocks - 1))
            .applyInArrow(
                lambda left, right: _search_tile(left, right, slices, k),
                ", ".join(f"{name} long" for name in _RESULT_COLUMNS),
            )
        )

    def best(entries: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id", "variant").orderBy(
            F.desc("score"), "vec_id"
        )
        return entries.withColumn("rank", F.row_number().over(order)).where(
            F.col("rank") <= k
        )

    no_cutoff = F.lit(int(_LONG.min))
    leading = math.isqrt(row_blocks)
    ranked = best(search(asked.withColumn("cutoff", no_cutoff), 0, leading - 1))
    if leading < row_blocks:
        gathered = materialize(ranked)
        cutoffs = gathered.where(F.col("rank") == k).select(
            "query_id", "variant", "score"
        )
        bounded = asked.join(cutoffs, ["query_id", "variant"], "left")
        bounded = bounded.withColumn("cutoff", F.coalesce("score", no_cutoff)).drop(
            "score"
        )
        ranked = best(
            search(bounded, leading, row_blocks - 1).union(
                gathered.select(*_RESULT_COLUMNS)
            )
        )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _mark_list_heads(lists: np.ndarray, length: int) -> np.ndarray:
    """Marks the rows among the first ``length`` of any list."""
    length = min(length, lists.shape[2])
    return (lists >= np.partition(lists, -length, axis=2)[:, :, -length, None]).any(
        axis=0
    )


def _mark_above_threshold(lists: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    """Marks the rows that reach an equal share of the cutoff in any list."""
    shares = (cutoffs // len(lists)).astype(lists.dtype)
    return (lists >= shares[:, None]).any(axis=0) | (cutoffs == _LONG.min)[:, None]


def _search_tile(queries: pa.Table, rows: pa.Table, slices: int, k: int) -> pa.Table:
    """Per query, the ``k`` best rows that reach its cutoff. The list heads supply a missing one."""
    found = [np.empty((len(_RESULT_COLUMNS), 0), np.int64)]
    if len(queries) and len(rows):
        asked = np.stack(
            [queries[name].to_numpy() for name in (*_RESULT_COLUMNS[:2], "cutoff")]
        )
        row_ids = rows["id"].to_numpy()
        for strip, lists in _iter_partial_scores(
            queries["vector"], rows["vector"], slices
        ):
            query_ids, variants, cutoffs = asked[:, strip]
            if (cutoffs == _LONG.min).any():
                heads = _mark_list_heads(lists, k + 1)
                query, _, score, place = _resolve(
                    lists, heads, cutoffs, query_ids, row_ids
                )
                cutoffs[query[place == k]] = score[place == k]
            sufficient = _mark_above_threshold(lists, cutoffs)
            entries = _resolve(lists, sufficient, cutoffs, query_ids, row_ids)
            query, row_id, score = entries[:3, entries[3] <= k]
            found.append([query_ids[query], variants[query], row_id, score])
    return pa.table(list(np.hstack(found)), list(_RESULT_COLUMNS))


def _resolve(
    lists: np.ndarray,
    marked: np.ndarray,
    cutoffs: np.ndarray,
    query_ids: np.ndarray,
    row_ids: np.ndarray,
) -> np.ndarray:
    """The query, id, exact score and place (from 1) of the marked rows that reach the cutoff."""
    cells = np.flatnonzero(marked)
    query, row = np.divmod(cells, len(row_ids))
    parts = lists.reshape(len(lists), -1).take(cells, axis=1)
    score = parts.sum(axis=0).clip(_LONG.min, _LONG.max).astype(np.int64)
    kept = np.flatnonzero(score >= cutoffs[query])
    kept = kept[row_ids[row[kept]] != query_ids[query[kept]]]
    kept = kept[np.lexsort((row_ids[row[kept]], ~score[kept], query[kept]))]
    place = np.arange(len(kept)) - query[kept].searchsorted(query[kept]) + 1
    return np.stack([query[kept], row_ids[row[kept]], score[kept], place])


def _iter_partial_scores(
    queries: pa.ChunkedArray, rows: pa.ChunkedArray, slices: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Exact partial scores by slice, query and row, for a few queries at a time."""
    left, right = _to_matrix(queries), _to_matrix(rows)
    width = min(left.shape[1], right.shape[1])
    # Floats multiply fastest, and are exact while every sum stays within their whole numbers.
    bound = width * math.prod(
        np.abs(side.astype(float)).max(initial=1) for side in (left, right)
    )
    exact = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else object
    left, right = (
        np.array_split(side[:, :width].astype(exact), slices, 1)
        for side in (left, right)
    )
    step = max(1, _MAX_SCORES_PER_BATCH // len(rows))
    for start in range(0, len(queries), step):
        strip = slice(start, start + step)
        yield strip, np.stack(
            [ours[strip] @ theirs.T for ours, theirs in zip(left, right)]
        )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix
