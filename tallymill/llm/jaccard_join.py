"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Texts that share a prefix signature (see ``signatures``) become candidate pairs, which are verified
by intersecting their shingle sets. A shingle set holds a text's distinct word n-grams (five words
by default) after ASCII lowercasing and splitting on ASCII whitespace. A text shorter than the
shingle width is a single shingle. A text that is null or has no words has no shingles and matches
nothing. Texts are never truncated.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.components import connected_components
from tallymill.llm.shingle_index import NO_ID, SHARD_BYTES, document_key, index_shingles
from tallymill.llm.signatures import Similarity
from tallymill.operators.joins import salted_join
from tallymill.session import materialize, get_shuffle_partitions

# Broadcast up to this many document keys (16 MB); use a shuffle join beyond that.
MAX_BROADCAST_DOCUMENTS = 1_000_000
_MAX_PAIRS_PER_POSTING = 16
_POSTINGS_PER_SALT = 256
_TOKENS_PER_TILE, _TOKENS_PER_PAIR = 1 << 20, 64
_POSTING_COLUMNS = "vertex", "component", "size", "largest_partner", "leading"


class JaccardJoin:
    """Index ``docs`` once and find near-duplicates by Jaccard similarity.

    All rows are included, even those with a null or duplicate id. Only the id and text columns
    are used for matching.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        doc_id: str = "doc_id",
        text: str = "text",
        shard_bytes: int = SHARD_BYTES,
    ):
        self._docs = docs
        self._identity = document_key(doc_id, text)
        self._percent = similarity.percent
        self._index = index_shingles(docs, similarity, doc_id, text, shard_bytes)
        self._signed = self._index.where(F.col("shared").isNotNull())
        self._postings = self._signed.select(
            "vertex",
            F.col("vertex").alias("component"),
            "size",
            F.lit(False).alias("leading"),
            F.inline(F.arrays_zip("signature", "largest_partner")),
        )

    def members(self) -> DataFrame:
        """Map each ``doc_id`` to the ``representative_id`` it shares with its duplicates."""
        return self._index.select(
            "doc_id", _get_doc_id("vertex").alias("representative_id")
        )

    def links(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for all matching representatives.

        A cluster of near-duplicates produces a row for almost every pair. Use ``classes`` to avoid
        enumerating them.
        """
        edges = self._verified(
            self._all_pairs(_get_cross_component_postings(self._postings))
        )
        return edges.select(
            _get_doc_id(F.least("a", "b")).alias("left_id"),
            _get_doc_id(F.greatest("a", "b")).alias("right_id"),
            "similarity",
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

        ``component_id`` is the minimum id in the row's connected component. It is null only if
        every id in the component is null.
        """
        component_id = F.coalesce(_get_doc_id("component"), "doc_id").alias(
            "component_id"
        )
        return self._classified().select(
            "doc_id", F.col("size").alias("n_shingles"), component_id
        )

    def deduplicated(self, max_broadcast: int = MAX_BROADCAST_DOCUMENTS) -> DataFrame:
        """Return one unchanged row of ``docs`` per component, choosing the minimum id."""
        is_retained = (F.col("member") == F.col("component")).alias("stays")
        duplicate_keys = materialize(
            self._classified()
            .groupBy("member", is_retained)
            .count()
            .where("NOT stays OR count > 1")
        )
        n_keys, n_retained_keys = duplicate_keys.agg(
            F.count("*"), F.count_if("stays")
        ).first()

        def join_docs(keys: DataFrame, how: str) -> DataFrame:
            keys = F.broadcast(keys) if n_keys <= max_broadcast else keys
            return self._docs.join(keys, self._identity == keys["_listed"], how)

        duplicate_keys = duplicate_keys.withColumnRenamed("member", "_listed")
        unique_docs = join_docs(duplicate_keys.select("_listed"), "left_anti")
        if not n_retained_keys:
            return unique_docs
        duplicates = join_docs(
            duplicate_keys.where("stays").select("_listed"), "left_semi"
        )
        deduplicated = duplicates.groupBy(self._identity).agg(
            F.first(F.struct("*")).alias("row")
        )
        return unique_docs.union(deduplicated.select("row.*"))

    def _classified(self) -> DataFrame:
        """Return the index with each row labeled by its connected ``component``.

        Pairs that are already connected need no verification, so texts are first compared with one
        pivot per signature, which connects a cluster of near-duplicates in linear time. This
        repeats until few candidates remain or an iteration fails to halve their number. All
        remaining cross-component pairs are then verified.
        """
        postings = self._postings
        labels = None
        prev_n_pairs = math.inf
        for iteration in count():
            labels = self._merged(labels, self._pivot_pairs(postings, iteration))
            postings = _get_cross_component_postings(
                _with_component_labels(postings, labels)
            )
            pairs_per_posting = F.when(~F.col("leading"), F.col("crowd")).otherwise(0)
            n_postings, n_pairs = postings.agg(
                F.count("*"), F.sum(pairs_per_posting)
            ).first()
            if not n_pairs:
                break
            if (
                n_pairs <= _MAX_PAIRS_PER_POSTING * n_postings
                or n_pairs > prev_n_pairs / 2
            ):
                labels = self._merged(labels, self._all_pairs(postings))
                break
            prev_n_pairs = n_pairs
        return _with_component_labels(
            self._index.select("doc_id", "member", "vertex", "size"), labels
        )

    def _merged(self, labels: DataFrame | None, pairs: DataFrame) -> DataFrame:
        edges = self._verified(pairs).select("a", "b")
        if labels is None:
            return connected_components(edges)
        edges = materialize(edges, free_shuffles=True)
        return labels if edges.isEmpty() else connected_components(edges.union(labels))

    def _pivot_pairs(self, postings: DataFrame, iteration: int) -> DataFrame:
        """Pair each posting with the pivot for its signature.

        The first pivot is the most central text, meaning the one with the fewest unshared
        shingles. Later pivots are chosen at random from outside the leading component.
        """
        slack = F.col("largest_partner") - F.col("size")
        sort_key = F.xxhash64("vertex", F.lit(iteration)) if iteration else -slack
        pivot = F.min(
            F.struct(
                "leading",
                slack < 0,
                sort_key,
                F.struct(*_POSTING_COLUMNS).alias("posting"),
            )
        )
        pivots = materialize(
            postings.groupBy("signature")
            .agg(pivot["posting"].alias("a"), F.count("*").alias("crowd"))
            .where("crowd > 1")
            .drop("crowd"),
            free_shuffles=True,
        )
        candidates = postings.select(
            "signature", F.struct(*_POSTING_COLUMNS).alias("b")
        )
        return salted_join(candidates, pivots, "signature", ["b"])

    def _all_pairs(self, postings: DataFrame) -> DataFrame:
        """Generate candidate pairs per signature, skipping those within its leading component.

        The smaller set in a match always satisfies ``largest_partner >= size``, so only those
        postings are replicated. Postings in the leading component join only to postings outside
        it, and frequent signatures are salted to reduce skew.
        """
        n_salts = F.ceil(F.col("crowd") / _POSTINGS_PER_SALT)
        is_leading = F.col("leading")
        smaller = (
            postings.where("largest_partner >= size")
            .withColumn(
                "salt", F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
            )
            .withColumn(
                "lane", F.explode(F.array_distinct(F.array(F.lit(False), ~is_leading)))
            )
            .select("signature", "salt", "lane", F.struct(*_POSTING_COLUMNS).alias("x"))
        )
        larger = postings.select(
            "signature",
            F.pmod(F.xxhash64("vertex"), n_salts).alias("salt"),
            is_leading.alias("lane"),
            F.struct(*_POSTING_COLUMNS).alias("y"),
        )
        pairs = smaller.join(larger, ["signature", "salt", "lane"])
        is_ordered = "x.size < y.size OR x.size = y.size AND x.vertex < y.vertex"
        return pairs.where(is_ordered).select(
            F.col("x").alias("a"), F.col("y").alias("b")
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return vertices ``a`` and ``b`` and their similarity for pairs that meet the threshold.

        Pairs are partitioned into square tiles of bounded cost. Each shingle set is shuffled once
        per tile that needs it, regardless of how many pairs use it there. The tile count can grow
        quadratically with the number of texts, so the task count is capped and each task processes
        its tiles sequentially.
        """
        candidates = materialize(
            pairs.where("a.component != b.component")
            .where("a.size <= b.largest_partner AND b.size <= a.largest_partner")
            .selectExpr("a.vertex AS a", "b.vertex AS b", "a.size + b.size AS sizes")
            .distinct(),
            free_shuffles=True,
        )
        total_cost = (
            candidates.agg(F.sum(F.col("sizes") + _TOKENS_PER_PAIR)).first()[0] or 1
        )
        grid_size = math.ceil(math.sqrt(total_cost / _TOKENS_PER_TILE))
        tile_row, tile_col = (
            F.pmod(F.hash(endpoint), F.lit(grid_size)) for endpoint in "ab"
        )
        tiled = candidates.withColumn("tile", tile_row * grid_size + tile_col)
        tile_vertices = tiled.select("tile", F.explode(F.array("a", "b"))).toDF(
            "tile", "vertex"
        )
        sets = tile_vertices.distinct().join(
            self._signed.select("vertex", "shared"), "vertex"
        )
        spark = pairs.sparkSession
        n_tasks = min(
            grid_size**2,
            max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        )
        overlaps = (
            tiled.repartitionById(n_tasks, "tile")
            .groupBy("tile")
            .cogroup(sets.repartitionById(n_tasks, "tile").groupBy("tile"))
            .applyInArrow(
                _with_overlaps, tiled.withColumn("overlap", F.col("sizes")).schema
            )
        )
        union_size = F.col("sizes") - F.col("overlap")
        matches = overlaps.where(100 * F.col("overlap") >= self._percent * union_size)
        return matches.select(
            "a", "b", (F.col("overlap") / union_size).alias("similarity")
        )


def _with_overlaps(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    def iter_vertex_keys(vertices: pa.ChunkedArray) -> Iterator[tuple[int, int]]:
        return zip(*(field.to_numpy().tolist() for field in vertices.flatten()))

    shingles = dict(zip(iter_vertex_keys(sets["vertex"]), sets["shared"].to_numpy()))
    key_pairs = zip(iter_vertex_keys(pairs["a"]), iter_vertex_keys(pairs["b"]))
    overlaps = [
        len(np.intersect1d(shingles[a], shingles[b], assume_unique=True))
        for a, b in key_pairs
    ]
    return pairs.append_column("overlap", pa.array(overlaps, pa.int64()))


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    joined = df.drop("component").join(labels, "vertex", "left")
    return joined.withColumn("component", F.coalesce("component", "vertex"))


def _get_cross_component_postings(postings: DataFrame) -> DataFrame:
    """Materialize the postings whose signature spans multiple components.

    ``crowd`` is the signature's posting count, and ``leading`` flags the component with the most
    postings for that signature. A size filter drops postings with no compatible partner under the
    signature, which prunes the many texts that share only a long template.
    """
    min_size = F.min("size").alias("size")
    max_partner_size = F.max("largest_partner").alias("largest_partner")
    leading_component = F.max(F.struct("count", "component")).alias("leader")
    signature_stats = materialize(
        postings.groupBy("signature", "component")
        .agg(F.count("*").alias("count"), min_size, max_partner_size)
        .groupBy("signature")
        .agg(
            F.sum("count").alias("crowd"),
            leading_component,
            F.struct(min_size, max_partner_size).alias("best"),
        )
        .where("leader.count < crowd"),
        free_shuffles=True,
    )
    return materialize(
        salted_join(postings.drop("crowd"), signature_stats, "signature", ["vertex"])
        .where("best.size <= largest_partner AND size <= best.largest_partner")
        .withColumn("leading", F.col("component") == F.col("leader.component"))
        .drop("leader", "best"),
        free_shuffles=True,
    )


def _get_doc_id(vertex: Column | str) -> Column:
    return F.nullif(
        (F.col(vertex) if isinstance(vertex, str) else vertex)["id"], F.lit(NO_ID)
    )
