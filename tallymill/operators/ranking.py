"""Ranks and running totals that never sort a whole table or group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.parsing import ColumnOrName, long_array
from tallymill.session import materialize

# monotonically_increasing_id() stores the row index within a partition in its lowest 33 bits.
_ROW_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive global row numbers in the given order, with a single shuffle.

    Each range partition is numbered independently and offset by the row counts of the preceding
    partitions. Range boundaries are sampled, so the partitions are checkpointed before counting.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(output_col, F.monotonically_increasing_id().bitwiseAND(_ROW_MASK))
    )
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    ordered_sizes = [
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    ]
    offsets = long_array(accumulate(ordered_sizes, initial=start))
    return partitioned.withColumn(
        output_col, F.col(output_col) + F.get(offsets, "_range")
    ).drop("_range")


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight_col: str,
) -> DataFrame:
    """Add ``before``, the weight of preceding rows in the group, and the group's ``total`` weight.

    Rows are range-partitioned by ``(group_cols, order_by)``, so a large group spans many tasks.
    Each group's weight in other partitions is broadcast and added to the local sums.
    """
    repartitioned = df.repartitionByRange(*group_cols, *order_by)
    partitioned = materialize(
        repartitioned.withColumn("_range", F.spark_partition_id())
    )
    keys = ["_range", *group_cols]
    subtotal = F.col("_own")
    group_window = Window.partitionBy(*group_cols)
    # Only a partition's first and last groups can span partitions: at most two rows per partition.
    offsets = (
        partitioned.groupBy(*keys)
        .agg(F.sum(weight_col).alias("_own"))
        .select(
            *[F.col(key).alias(f"_carried_{key}") for key in keys],
            (F.sum(subtotal).over(group_window.orderBy("_range")) - subtotal).alias(
                "_earlier"
            ),
            (F.sum(subtotal).over(group_window) - subtotal).alias("_elsewhere"),
        )
        .where(F.col("_elsewhere") > 0)
    )
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_carried_{key}")) for key in keys]
    local_window = Window.partitionBy(*keys).orderBy(*order_by)
    running_sum, local_total = (
        F.sum(weight_col).over(
            local_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    return (
        partitioned.repartitionById(
            max(partitioned.rdd.getNumPartitions(), 1), "_range"
        )
        .join(F.broadcast(offsets), join_conditions, "left")
        .select(
            *df.columns,
            (running_sum - F.col(weight_col) + F.zeroifnull("_earlier")).alias(
                "before"
            ),
            (local_total + F.zeroifnull("_elsewhere")).alias("total"),
        )
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    For small limits, Spark applies a window group limit in each task before the shuffle. Larger
    limits do not get that optimization, so rows are ranked across range partitions instead.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        rank_input = df
        rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    else:
        rank_input = with_running_total(
            df.withColumn("_one", F.lit(1)), group_cols, order_by, "_one"
        )
        rank = F.col("before") + 1
    top_rows = rank_input.select(*df.columns, rank.alias(rank_col)).where(
        F.col(rank_col) <= limit
    )
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("int"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row for each key according to ``recency``, with nulls ranking lowest.

    Uses an aggregation so that hot keys are partially deduplicated before the shuffle.
    """
    row = F.struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(F.max_by(row, F.struct(*recency)).alias("_row"))
    return latest.select(*keys, "_row.*")
