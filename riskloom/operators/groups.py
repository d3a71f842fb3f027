"""Skew-aware group aggregates (e.g. per user or device) added to each transaction.

Most groups are aggregated with a window function. A hot key would overload a single task, so hot
keys use a ``groupBy`` and a broadcast join instead, and their rows are salted into one window
partition per transaction.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    count_distinct,
    dense_rank,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    when,
)

from riskloom.operators.cleaning import deduplicate
from riskloom.operators.skew import SALT_COLUMN, HotKeys, find_hot_keys
from riskloom.settings import KEY


class GroupMeasure(NamedTuple):
    """A measure over transactions grouped by ``per``, in both aggregate and window form.

    The input to ``aggregate`` may contain duplicates; the input to ``windowed`` is deduplicated.
    """

    per: Sequence[str]
    aggregate: Column
    windowed: Callable[[WindowSpec], Column]


def transaction_count(per: Sequence[str]) -> GroupMeasure:
    """Return a measure that counts the distinct transactions in each group."""
    return GroupMeasure(per, count_distinct(KEY), count("*").over)


def distinct_count(column: str, per: Sequence[str]) -> GroupMeasure:
    """Return a measure for the exact count of a column's distinct non-null values in each group."""

    def max_dense_rank(window: WindowSpec) -> Column:
        rank = dense_rank().over(window.orderBy(asc_nulls_last(column)))
        return (
            F.max(when(isnotnull(column), rank).otherwise(0))
            .over(window)
            .cast("bigint")
        )

    return GroupMeasure(per, count_distinct(column), max_dense_rank)


def least(value: Column, per: Sequence[str]) -> GroupMeasure:
    """Return a measure for the minimum value in each group."""
    return GroupMeasure(per, F.min(value), F.min(value).over)


def deduplicate_with_measures(
    df: DataFrame, measures: Mapping[str, GroupMeasure]
) -> DataFrame:
    """Deduplicate transactions and add a column per measure, null where any grouping key is null.

    Each measure costs one shuffle. Duplicates share their grouping keys, so they are dropped within
    the first shuffle; only heavily duplicated keys need a separate deduplication shuffle up front.
    """
    hot_duplicates, *hot_keys_by_measure = find_hot_keys(
        df, [KEY], *(m.per for m in measures.values())
    )
    result_df = deduplicate(df) if hot_duplicates else df
    for i, ((name, measure), hot_keys) in enumerate(
        zip(measures.items(), hot_keys_by_measure)
    ):
        partial_df = _with_hot_key_aggregates(result_df, df, name, measure, hot_keys)
        result_df = _with_window_aggregates(
            partial_df, name, measure, i == 0 and not hot_duplicates
        )
    return result_df


def _with_hot_key_aggregates(
    df: DataFrame,
    source_df: DataFrame,
    name: str,
    measure: GroupMeasure,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add the measure for hot keys, which are few enough to broadcast, and null for other keys."""
    if not hot_keys:
        return df.withColumn(name, lit(None))
    hot_df, _ = hot_keys.separate(source_df)
    aggregates = hot_df.groupBy(*measure.per).agg(measure.aggregate.alias(name))
    return df.join(broadcast(aggregates), list(measure.per), "left")


def _with_window_aggregates(
    df: DataFrame, name: str, measure: GroupMeasure, drop_duplicates: bool
) -> DataFrame:
    """Fill in the measure over a window, salting rows that already have it or have a null key."""
    has_keys = expr(" AND ".join(f"{key} IS NOT NULL" for key in measure.per))
    df = df.withColumn(SALT_COLUMN, when(isnotnull(name) | ~has_keys, col(KEY)))
    window = Window.partitionBy(*measure.per, SALT_COLUMN)
    if drop_duplicates:
        is_duplicate = lag(KEY).over(window.orderBy(KEY)).eqNullSafe(col(KEY))
        df = (
            df.withColumn("_is_copy", is_duplicate)
            .filter("NOT _is_copy")
            .drop("_is_copy")
        )
    value = when(isnull(SALT_COLUMN), measure.windowed(window)).otherwise(col(name))
    return df.withColumn(name, value).drop(SALT_COLUMN)
