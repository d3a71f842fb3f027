"""Joins that broadcast tables known to be small and salt hot keys otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    octet_length,
    to_json,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from riskloom import limits
from riskloom.operators.skew import SALT_COLUMN, find_hot_keys
from riskloom.settings import KEY

_SLOT_BYTES = 8
_ROW_OVERHEAD_BYTES = 32


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size, reading only its variable-length columns."""
    return df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size: overhead, a slot per column, and string, binary and nested (JSON) bytes."""
    fixed_bytes = lit(_ROW_OVERHEAD_BYTES + _SLOT_BYTES * len(df.columns)).cast(
        "bigint"
    )
    return sum((_variable_length_bytes(field) for field in df.schema), fixed_bytes)


def broadcast_if_fits(df: DataFrame, table_bytes: int | None = None) -> DataFrame:
    """Hint a broadcast join if the DataFrame fits the broadcast limit, else a sort-merge join.

    Without ``table_bytes``, the size is estimated here, so the input should be cheap to read twice.
    """
    size_bytes = estimate_table_bytes(df) if table_bytes is None else table_bytes
    return broadcast(df) if size_bytes <= limits.BROADCAST_BYTES else df.hint("merge")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    table_bytes: int | None = None,
    *,
    condition: Column | None = None,
    spread_by: str = KEY,
    like: DataFrame | None = None,
    how: str = "left",
) -> DataFrame:
    """Join a lookup table to ``df`` on ``keys`` and an optional ``condition``.

    The lookup table is broadcast if ``table_bytes`` is within the broadcast limit. Otherwise both
    sides are shuffled, and hot keys are salted using the ``spread_by`` column. Pass ``like`` to
    detect hot keys on a DataFrame that has roughly the same rows but is cheaper to read. Unmatched
    rows are kept unless ``how`` is "inner".
    """
    can_broadcast = table_bytes is not None and table_bytes <= limits.BROADCAST_BYTES
    if not can_broadcast and not df.isStreaming:
        (hot_keys,) = find_hot_keys(df if like is None else like, keys)
        if hot_keys:
            # Equal join keys have the same hash only if their types match.
            cast_lookup_df = lookup_df.withColumns(
                {k: col(k).cast(df.schema[k].dataType) for k in keys}
            )
            df, lookup_df, keys = (
                hot_keys.spread(df, spread_by),
                hot_keys.replicate(cast_lookup_df),
                [*keys, SALT_COLUMN],
            )
    if table_bytes is not None:
        lookup_df = broadcast_if_fits(lookup_df, table_bytes)

    # Alias the join keys to avoid ambiguous columns when the lookup table is derived from df.
    key_aliases = {key: f"_table_{key}" for key in keys}
    predicates = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        predicates.append(condition)
    return df.join(lookup_df.withColumnsRenamed(key_aliases), predicates, how).drop(
        SALT_COLUMN, *key_aliases.values()
    )


def _variable_length_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return zeroifnull(octet_length(field.name))
    if isinstance(field.dataType, AtomicType):
        return 0
    return octet_length(to_json(array(field.name)))
