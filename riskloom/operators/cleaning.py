"""Parsing and deduplication of raw transactions."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    current_timestamp,
    struct,
)

from riskloom import limits
from riskloom.functions.addresses import parse_ipv4
from riskloom.functions.times import parse_time
from riskloom.operators.joins import estimate_table_bytes, lookup_join
from riskloom.operators.ordering import number_rows
from riskloom.scratch import materialize
from riskloom.settings import KEY, LABEL

TIME_COLUMNS = ("signup_time", "purchase_time")


def replace_nans_with_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *[
            (
                f"nanvl(`{name}`, NULL) AS `{name}`"
                if dtype in ("double", "float")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        ]
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str] = (KEY,), horizon: str | None = None
) -> DataFrame:
    """Keep one row per key, assuming that rows with the same ``keys`` are identical.

    Comparing keys instead of whole rows lets Spark prune unused columns and push down key filters.
    Duplicates are dropped map-side before the shuffle, so heavily duplicated keys do not cause
    skew. A window is up to three times faster than ``dropDuplicates``, which aggregates every
    non-key column.

    Streams keep keys in state indefinitely, or for at least ``horizon`` (e.g. "30 days") if set.
    """
    if df.isStreaming:
        return _deduplicate_stream(df, list(keys), horizon)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return df.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")


def with_surrogate_key(df: DataFrame, order_col: str) -> DataFrame:
    """Add a surrogate key: the row number of each row's first occurrence by ``order_col``."""
    packed_df = materialize(
        df.select(struct(*df.drop(order_col).columns).alias("_row"), order_col)
    )
    numbered_df = number_rows(packed_df, [order_col], "_position")
    keys_df = numbered_df.groupBy("_row").agg(F.min("_position").alias(KEY))
    keyed_df = lookup_join(numbered_df, keys_df, ["_row"], spread_by="_position")
    return materialize(keyed_df.select(KEY, "_row.*"))


def parse_purchases(purchases_df: DataFrame) -> DataFrame:
    """Parse both timestamps and add ``ip_address_int``. Unparseable values become null."""
    parsed_columns = {name: parse_time(name) for name in TIME_COLUMNS}
    parsed_columns["ip_address_int"] = parse_ipv4("ip_address")
    return replace_nans_with_nulls(purchases_df).withColumns(parsed_columns)


def clean_purchases(purchases_df: DataFrame) -> DataFrame:
    """Parse and deduplicate purchases."""
    return deduplicate(parse_purchases(purchases_df))


def clean_card_payments(payments_df: DataFrame) -> DataFrame:
    """Replace NaN with null and deduplicate card payments."""
    return deduplicate(replace_nans_with_nulls(payments_df), [KEY, LABEL])


def repeated_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row once, with its ``surplus_copies`` count.

    Duplicates are detected by key. If their keys are few enough to broadcast, only the duplicated
    rows are shuffled in full.
    """
    duplicate_keys_df = materialize(_find_duplicate_keys(df))
    if estimate_table_bytes(duplicate_keys_df) <= limits.BROADCAST_BYTES:
        return _clean_and_deduplicate(df.join(broadcast(duplicate_keys_df), KEY))
    return _clean_and_deduplicate(df).join(duplicate_keys_df.hint("merge"), KEY)


def get_duplicate_examples(df: DataFrame, limit: int = 5) -> DataFrame:
    """Return the ``repeated_rows`` with the smallest keys."""
    return _clean_and_deduplicate(
        df.join(broadcast(_find_duplicate_keys(df).orderBy(KEY).limit(limit)), KEY)
    )


def first_distinct_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the distinct rows with the smallest keys, shuffling only keys to find them."""
    keys_df = df.select(KEY).distinct().orderBy(KEY).limit(limit)
    return _clean_and_deduplicate(
        df.filter(col(KEY) <= keys_df.agg(F.max(KEY)).first()[0])
    )


def summarise_duplicates(df: DataFrame) -> DataFrame:
    """Count total, distinct and duplicate rows."""
    total = count("*")
    distinct = count_distinct(KEY)
    return df.agg(
        total.alias("row_count"),
        distinct.alias("distinct_rows"),
        (total - distinct).alias("repeated_rows"),
    )


def summarise_duplicates_by_stage(
    raw_df: DataFrame, cleaned_df: DataFrame
) -> DataFrame:
    """Return the ``summarise_duplicates`` counts for the raw and cleaned stages.

    Both stages have the same keys, so the distinct count is computed only once.
    """
    counts_df = summarise_duplicates(cleaned_df).withColumn(
        "raw_rows", raw_df.select(count("*")).scalar()
    )
    stack_expr = "stack(2, 'raw', raw_rows, 'cleaned', row_count) AS (stage, row_count)"
    stages_df = counts_df.selectExpr(stack_expr, "distinct_rows")
    return stages_df.withColumn(
        "repeated_rows", col("row_count") - col("distinct_rows")
    )


def thin_copies(stream_df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch so that duplicates do not skew a stream's shuffle.

    This serialises every row and column to Python, so it only pays off under heavy duplication.
    """
    return stream_df.mapInArrow(partial(_deduplicate_batches, [KEY]), stream_df.schema)


def _find_duplicate_keys(df: DataFrame) -> DataFrame:
    counts_df = df.groupBy(KEY).agg((count("*") - 1).alias("surplus_copies"))
    return counts_df.filter("surplus_copies > 0")


def _clean_and_deduplicate(df: DataFrame) -> DataFrame:
    return deduplicate(replace_nans_with_nulls(df))


def _deduplicate_stream(
    stream_df: DataFrame, keys: list[str], horizon: str | None
) -> DataFrame:
    """Deduplicate a stream, bounding its state with a watermark if ``horizon`` is set.

    The watermark uses the micro-batch timestamp, which is preserved on replay, so no row is late.
    """
    if horizon is None:
        return stream_df.dropDuplicates(keys)
    timestamped_df = stream_df.withColumn("_arrived", current_timestamp())
    watermarked_df = timestamped_df.withWatermark("_arrived", horizon)
    return watermarked_df.dropDuplicatesWithinWatermark(keys).drop("_arrived")


def _deduplicate_batches(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed = pa.table(batch.select(keys)).append_column(
            "row", [np.arange(batch.num_rows)]
        )
        first_rows = indexed.group_by(keys, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_rows["row_min"].to_numpy())
