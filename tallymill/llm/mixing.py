"""Proportionate-fair (Pfair) source interleaving that maintains target weights throughout the mix.

Each source is shuffled and split into fixed-size blocks. Block ``i`` of a source with weight ``w``
is released at slot ``floor(i / w)`` and due before slot ``ceil((i + 1) / w)``. Earliest deadline
first (EDF) scheduling meets every deadline, so after ``t`` slots each source deviates from
``w * t`` by less than one block. Weights are never rounded, and scheduling is split across tasks
by slot range.
"""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.pfair import Cohort, Schedule
from tallymill.operators.ranking import with_row_number
from tallymill.session import materialize, get_shuffle_partitions, small_table

Weights = Mapping[str | None, float]

BLOCK_SIZE = 8192
MAX_PERIOD = 100_000
EXPONENT = 0.5


def tempered_weights(
    blocks: Mapping[str | None, int], exponent: float = EXPONENT
) -> Weights:
    """Weight sources by block count, applying temperature scaling to those above the mean."""
    mean_blocks = sum(blocks.values()) / max(1, len(blocks))
    return {
        name: _apply_temperature(n, mean_blocks, exponent) for name, n in blocks.items()
    }


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Mapping[str | None, int]], Weights] | None = None,
    block_size: int = BLOCK_SIZE,
    source: str = "source",
    size: Column | None = None,
    key: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
    max_period: int = MAX_PERIOD,
) -> DataFrame:
    """Return one row per document and overlapping block, with that block's slot in the mix.

    ``weights`` is a mapping of sources to weights, or a callable that computes one from all
    sources' block counts. The default is equivalent to ``tempered_weights`` but avoids collecting
    the sources to the driver. ``size`` is the document size expression and defaults to the
    character length of ``text``. Documents are shuffled by a hash of the ``key`` columns.

    ``span_start`` and ``span_length`` identify the document span located at ``block_offset`` in
    its source's ``block``. Each block has a ``slot`` between its ``release`` and ``deadline``. The
    mix ends when any source is exhausted, and ``in_mix`` flags slots before that point. Existing
    columns with these names are overwritten.

    Weights are exact for any number of blocks and sources. Each task schedules about
    ``max_period`` blocks; this setting does not affect the result.

    Null is treated as a regular source. Sources without a weight get null slots and are excluded
    from the mix, and weights for sources without documents are ignored. A null or zero size counts
    as 1. Duplicate rows are scheduled separately. Deadline ties are broken by source sort order,
    except that sources with the same weight and block count directly follow the first source in
    their cohort.
    """
    if block_size < 1 or max_period < 1:
        raise ValueError("The block size and the period must be positive")
    spark = docs.sparkSession
    suffix = uuid.uuid4().hex
    name_col, hash_col, bucket_col, size_col, offset_col, schedule_col = (
        f"_{prefix}_{suffix}"
        for prefix in "name draw bucket units before calendar".split()
    )
    # Bucket by hash range to spread each source across tasks. The struct makes joins null-safe.
    bucket_bits = (4 * get_shuffle_partitions(spark)).bit_length()
    bucketed_df = docs.withColumns(
        {
            name_col: F.struct(F.col(source).cast("string").alias("source")),
            hash_col: F.xxhash64(F.lit(seed), *key),
            size_col: F.greatest(
                F.length("text") if size is None else size, F.lit(1)
            ).cast("long"),
        }
    ).withColumn(bucket_col, F.shiftright(hash_col, 64 - bucket_bits))
    bucket_sizes_df = materialize(
        bucketed_df.groupBy(name_col, bucket_col).agg(F.sum(size_col).alias(size_col))
    )
    block_count = F.expr(
        f"(sum({size_col}) + {block_size - 1}) div {block_size}"
    ).alias("blocks")
    members_df, cohorts = _build_cohorts(
        bucket_sizes_df.groupBy(F.col(name_col).alias("name")).agg(block_count), weights
    )
    slots_df = materialize(Schedule(cohorts).table(spark, max_period))
    end_slot = slots_df.where("missing").agg(F.min("slot")).first()[0] or 0

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum(size_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(size_col)

    overlapping_blocks = F.explode(
        F.expr(
            f"sequence({offset_col} div {block_size}, ({offset_col} + {size_col} - 1) div {block_size})"
        )
    )
    bucket_offsets_df = bucket_sizes_df.withColumn(
        offset_col,
        exclusive_prefix_sum(Window.partitionBy(name_col).orderBy(bucket_col)),
    )
    doc_offsets_df = bucketed_df.join(
        bucket_offsets_df.drop(size_col), [name_col, bucket_col]
    ).withColumn(
        offset_col,
        F.col(offset_col)
        + exclusive_prefix_sum(
            Window.partitionBy(name_col, bucket_col).orderBy(hash_col, size_col)
        ),
    )
    # Group slots by bucket to avoid reshuffling the document text. Do not broadcast them: they
    # grow with the corpus, which Spark's size estimate does not reflect.
    entries = F.sort_array(
        F.collect_list(F.struct("block", "release", "deadline", "slot"))
    )
    bucket_schedules_df = (
        bucket_offsets_df.join(members_df.withColumnRenamed("name", name_col), name_col)
        .withColumn("block", overlapping_blocks)
        .join(slots_df.hint("merge"), ["member", "block"])
        .groupBy(name_col, bucket_col)
        .agg(entries.alias(schedule_col))
    )
    overlap_start = F.greatest(offset_col, F.col("block") * block_size)
    overlap_end = F.least(
        F.col(offset_col) + F.col(size_col), (F.col("block") + 1) * block_size
    )
    entry = F.expr(f"{schedule_col}[int(block - {schedule_col}[0].block)]")
    return (
        doc_offsets_df.join(
            bucket_schedules_df.hint("merge"), [name_col, bucket_col], "left"
        )
        .withColumn("block", overlapping_blocks)
        .withColumns(
            {
                "span_start": overlap_start - F.col(offset_col),
                "span_length": overlap_end - overlap_start,
                "block_offset": overlap_start % block_size,
                "release": entry["release"],
                "deadline": entry["deadline"],
                "slot": entry["slot"],
                "in_mix": F.coalesce(entry["slot"] < end_slot, F.lit(False)),
            }
        )
        .drop(name_col, hash_col, bucket_col, size_col, offset_col, schedule_col)
    )


def mix_documents(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the original rows that start within the mix, in mix order. See ``mix_sources``."""
    record_col = f"_{uuid.uuid4().hex}"
    spans_df = mix_sources(docs.withColumn(record_col, F.struct("*")), **kwargs)
    first_spans_df = spans_df.where("in_mix AND span_start = 0").select(
        "slot", "block_offset", record_col
    )
    return first_spans_df.orderBy("slot", "block_offset").select(f"{record_col}.*")


def earliest_deadline_first(shares: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source over one period of ``sum(shares)`` slots."""
    period = sum(shares)
    slots: list[list[int]] = [[] for _ in shares]
    schedule = Schedule([Cohort(share, blocks=share) for share in shares])
    for source, _, slot in schedule.serve([0] * len(shares), 0, period):
        slots[source].append(slot)
    return slots


def _apply_temperature(
    blocks: int, mean_blocks: float, exponent: float = EXPONENT
) -> int:
    return min(blocks, math.ceil(mean_blocks * (blocks / mean_blocks) ** exponent))


def _build_cohorts(
    sources_df: DataFrame,
    weights: Weights | Callable[[Mapping[str | None, int]], Weights] | None,
) -> tuple[DataFrame, list[Cohort]]:
    """Group weighted sources into cohorts with the same weight and block count.

    Returns a DataFrame mapping each source ``name`` to its ``member`` index, and the cohorts. One
    row per cohort is collected to the driver. Any number of sources with ``n`` blocks in total
    have fewer than ``sqrt(2 * n)`` distinct block counts.
    """
    if callable(weights):
        weights = weights(
            {name.source: blocks for name, blocks in sources_df.collect()}
        )
    if weights is None:
        sources_df = sources_df.withColumn("weight", F.lit(""))
    else:
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ValueError("Weights must be finite and not negative")
        weight_rows = [
            ((name,), str(Fraction(str(weight))))
            for name, weight in weights.items()
            if weight and isinstance(name, str | None)
        ]
        schema = "name struct<source: string>, weight string"
        sources_df = sources_df.join(
            small_table(sources_df.sparkSession, weight_rows, schema), "name"
        )
    cohorts_df = sources_df.groupBy("weight", "blocks").agg(
        F.count("*").alias("sources"), F.min("name").alias("first")
    )
    cohort_rows = cohorts_df.orderBy("first").collect()
    mean_blocks = sum(c.blocks * c.sources for c in cohort_rows) / max(
        1, sum(c.sources for c in cohort_rows)
    )
    exact_weights = [
        Fraction(c.weight or _apply_temperature(c.blocks, mean_blocks))
        for c in cohort_rows
    ]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    cohorts = [
        Cohort(int(weight * scale), c.blocks, c.sources)
        for weight, c in zip(exact_weights, cohort_rows)
    ]
    members_df = sources_df.join(cohorts_df, ["weight", "blocks"]).select(
        "first", "name"
    )
    return (
        with_row_number(members_df, ["first", "name"], "member", start=0).drop("first"),
        cohorts,
    )
