"""Salted key hashes for deterministic sampling, with identical results in Spark and NumPy."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.parsing import ColumnOrName

SALTED_HASH_RANGE = 1 << 62

# The five primes of the XXH64 hash function.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5
_SPARK_SEED = 42


def draw(key: ColumnOrName, salt: Column) -> Column:
    """Hash a key to a uniform integer in ``[0, SALTED_HASH_RANGE)``, independent across salts."""
    return F.shiftrightunsigned(F.xxhash64(key, salt.cast("long")), 2)


def salted_hashes(key_hashes: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Compute ``draw`` from ``xxhash64(key)`` values, which seed the salt's hash as in Spark."""
    return (hash_longs(salt, key_hashes).view(np.uint64) >> 2).view(np.int64)


def hash_longs(
    values: int | np.ndarray, seeds: int | np.ndarray = _SPARK_SEED
) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of 64-bit integers in NumPy."""
    lane, seeds = (
        np.array(arg, np.int64, ndmin=1).view(np.uint64) for arg in (values, seeds)
    )
    lane *= _PRIME_2
    state = seeds + (_PRIME_5 + 8) ^ (lane << 31 | lane >> 33) * _PRIME_1
    state = (state << 27 | state >> 37) * _PRIME_1 + _PRIME_4
    for shift, prime in ((33, _PRIME_2), (29, _PRIME_3)):
        state ^= state >> shift
        state *= prime
    return (state ^ state >> 32).view(np.int64)
