"""Shared helpers for corpus operators: building row keys and joining results back to rows.

Ids may be null or duplicated, so rows are identified by ``ROW_KEY_COLUMNS``: a sort key derived
from the id (nulls last) and a hash of the text. Duplicate rows share a key and therefore always get
the same result.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from riskloom.operators.joins import (
    broadcast_if_fits,
    estimate_table_bytes,
    lookup_join,
)
from riskloom.scratch import materialize
from riskloom.session import session_defaults

ROW_KEY_COLUMNS = ("id_order", "text_hash")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_BYTES = 4 * 2**20

_MAX_ID = 2**63 - 1
# Below the library's default broadcast threshold, as tasks holding full texts have less free memory.
_BROADCAST_BYTES = 32 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batches to a few megabytes, since Python workers retain their peak memory."""
    return session_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_key() -> list[Column]:
    """Build the ``ROW_KEY_COLUMNS`` expressions from ``doc_id`` and ``text``."""
    id_order = coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID))
    return [id_order.alias("id_order"), xxhash64(text_or_empty()).alias("text_hash")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``text`` and the row key, to avoid column name collisions."""
    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text"), *row_key()
    )


def join_on_row_key(
    df: DataFrame, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a lookup table with unique row keys, broadcasting it if small to avoid shuffling text."""
    materialized = materialize(lookup_df)
    size_bytes = _size_if_broadcastable(materialized)
    return df.join(
        (
            materialized
            if size_bytes is None
            else broadcast_if_fits(materialized, size_bytes)
        ),
        list(ROW_KEY_COLUMNS),
        how,
    )


def drop_rows_by_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop documents with the given row keys, preserving all columns regardless of name."""
    wrapped = docs.select(struct("*").alias("doc"), *row_key())
    return join_on_row_key(
        wrapped, keys_to_drop.select(*ROW_KEY_COLUMNS), "left_anti"
    ).select("doc.*")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table with one row per key, salting hot keys in ``df`` by ``salt_column``."""
    materialized = materialize(lookup_df)
    return lookup_join(
        df,
        materialized,
        join_keys,
        _size_if_broadcastable(materialized),
        spread_by=salt_column,
        how=how,
    )


def _size_if_broadcastable(df: DataFrame) -> int | None:
    size_bytes = estimate_table_bytes(df)
    return size_bytes if size_bytes <= _BROADCAST_BYTES else None
