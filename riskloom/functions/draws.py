"""Deterministic pseudo-random numbers derived from a seeded hash of the row key.

Unlike ``rand``, the values are stable across repartitioning and task retries. The hash is salted
with ``purpose``, so splits, folds and samples of the same rows are independent.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from riskloom.settings import SEED

_DOUBLE_BITS = 53


def random_long(key: str, purpose: str, seed: int = SEED) -> Column:
    """Return a uniform 64-bit integer. The hash is bijective on bigint keys, so they never collide."""
    return expr(_seeded_hash_sql(key, purpose, seed))


def random_int_below(bound: int, key: str, purpose: str, seed: int = SEED) -> Column:
    """Return a pseudo-random integer in [0, ``bound``)."""
    return expr(f"pmod({_seeded_hash_sql(key, purpose, seed)}, {bound})")


def random_fraction(key: str, purpose: str, seed: int = SEED) -> Column:
    """Return a pseudo-random double in [0, 1)."""
    bits = f"shiftrightunsigned({_seeded_hash_sql(key, purpose, seed)}, {64 - _DOUBLE_BITS})"
    return expr(f"{bits} / {2**_DOUBLE_BITS}")


def _seeded_hash_sql(key: str, purpose: str, seed: int) -> str:
    return f"xxhash64('{purpose}:{seed}', {key})"
