"""Join helpers for lookups, upserts and skewed join keys."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.session import (
    get_broadcast_threshold,
    materialize,
    get_shuffle_partitions,
    small_table,
)

ROWS_PER_SALT = 100_000
# Keys beyond this limit each hold less than 0.01% of the rows and are joined unsalted.
MAX_SALTED_KEYS = 10_000
_SAMPLED_ROWS_PER_SALT = 100

logger = logging.getLogger(__name__)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Compute ``facts.join(lookup, key, how)``, salting the hot keys of ``facts`` to reduce skew.

    Hot keys, including null, are detected by sampling, which affects only partitioning and never
    the result. Their fact rows are salted by a hash of ``salt_cols``, which should distinguish
    rows that share a key. Only the lookup rows of hot keys are replicated, once per salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be of type {how!r}")
    salt_counts = _compute_hot_key_salts(facts, key)
    if salt_counts is None:
        return facts.join(lookup, key, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(salt_counts), F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    num_salts = F.coalesce("_salts", F.lit(1))
    return (
        add_salt(facts, F.pmod(F.xxhash64(*salt_cols), num_salts))
        .join(
            add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))),
            [key, "_salt"],
            how,
        )
        .drop("_salt")
    )


def _compute_hot_key_salts(facts: DataFrame, key: str) -> DataFrame | None:
    spark = facts.sparkSession
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / ROWS_PER_SALT)
    max_salts = 4 * get_shuffle_partitions(spark)
    num_salts = F.least(
        F.ceil(F.col("count") / math.ceil(fraction * ROWS_PER_SALT)), F.lit(max_salts)
    )
    hot_keys = (
        facts.select(F.col(key).alias("_hot_key"))
        .sample(fraction, seed=0)
        .groupBy("_hot_key")
        .count()
        .where(num_salts > 1)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
        .select("_hot_key", num_salts.alias("_salts"))
    )
    # Collect to the driver so both sides of the join are guaranteed to use the same sample.
    rows = hot_keys.collect()
    logger.info("Salting %d hot values of %s", len(rows), key)
    return small_table(spark, rows, hot_keys.schema) if rows else None


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = 0,
) -> DataFrame:
    """Join a lookup table that is usually small but unbounded in size, such as a vocabulary.

    Spark cannot reliably estimate an aggregate's size, so the table is materialized and measured.
    If it fits the session's broadcast threshold, it is broadcast to avoid shuffling ``facts``;
    otherwise this falls back to ``salted_join``. If ``facts`` is expensive to shuffle, use
    ``broadcast_bytes`` to raise the threshold. It has no effect when broadcasts are disabled.
    """
    lookup = materialize(lookup)
    lookup_bytes = lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[
        0
    ]
    threshold = get_broadcast_threshold(facts.sparkSession)
    if threshold >= 0 and (lookup_bytes or 0) <= max(threshold, broadcast_bytes):
        return facts.join(F.broadcast(lookup), key, how)
    return salted_join(facts, lookup, key, salt_cols, how)


def join_group_stats(
    df: DataFrame, stats: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Join ``stats``, which has one row per group, to ``df`` using null-safe group keys."""
    join_key = F.struct(F.lit(0), *groups)
    lookup = stats.withColumn("_group", join_key).drop(*groups)
    return lookup_join(
        df.withColumn("_group", join_key), lookup, "_group", df.columns
    ).drop("_group")


def flag_matching_keys(
    df: DataFrame, lookup: DataFrame, key: str, name: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Add a boolean column ``name`` for whether ``key`` is in ``lookup``. Null keys never match."""
    key_flags = lookup.select(key).dropna().distinct().withColumn(name, F.lit(True))
    return lookup_join(df, key_flags, key, salt_cols, "left").fillna({name: False})


def exclude_keys(records: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Return the records whose key is not in ``excluded``. Unmatched exclusions are ignored."""
    return records.join(excluded.select(key).distinct(), key, "left_anti")


def upsert_records(records: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert whole records by key. Nulls in ``updates`` overwrite existing values."""
    return exclude_keys(records, updates, key).unionByName(
        updates.select(records.columns)
    )
