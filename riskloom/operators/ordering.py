"""Ranks, row numbers and running totals over data too large to sort in a single task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom import limits
from riskloom.operators.joins import broadcast_if_fits
from riskloom.scratch import materialize
from riskloom.settings import SEED

_SAMPLES_PER_BUCKET = 1_000


def place(*order_by: Column | str, within: Sequence[str] = ()) -> Column:
    """Return a 1-based row number for a small summary. For large tables use ``number_rows``."""
    return F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows in sort order, with a leading 1-based rank column, ``place``."""
    return df.orderBy(*order_by).limit(n).select(place(*order_by).alias("place"), "*")


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
    many_groups: bool = False,
) -> DataFrame:
    """Add 1-based row numbers within each non-null group; ``order_by`` must be a total order.

    Rows are range-partitioned in one shuffle, then sorted and numbered within each partition.
    Materializing pins the partitioning, so partition row counts can offset the local numbers. With
    ``many_groups``, the offsets table grows with the input and is never broadcast.
    """
    sorted_df = materialize(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _part",
            "monotonically_increasing_id() AS _slot",
        )
    )
    partition_stats = sorted_df.groupBy(*within, "_part").agg(
        F.expr("count(*) AS _rows"), F.expr("max(_slot) AS _last_slot")
    )
    totals = _windowed_totals(
        partition_stats, within, "_part", {"_last_number": "_rows"}
    )
    offsets = (
        totals.hint("merge") if many_groups else broadcast_if_fits(materialize(totals))
    )
    row_number = F.expr(f"_last_number - (_last_slot - _slot) AS {output_col}")
    return sorted_df.join(offsets, [*within, "_part"]).select(*df.columns, row_number)


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    sums: Mapping[str, str],
    max_group_size: int | None = None,
) -> DataFrame:
    """Compute running totals per non-null group, ordered by a numeric key unique within the group.

    For each entry in ``sums``, adds the inclusive running total ``<name>`` and the group total
    ``<name>_overall``. Unless each group is known to fit in one task, rows are split into range
    buckets that are summed independently and then offset by the totals of the preceding buckets.
    """
    if max_group_size is None or max_group_size > limits.TASK_ROWS:
        df = materialize(df)
        if (row_count := df.count()) > limits.TASK_ROWS:
            return _bucketed_totals(
                _with_range_bucket(df, order_by, row_count), by, order_by, sums
            )
    return _windowed_totals(df, by, order_by, sums)


def _windowed_totals(
    df: DataFrame, by: Sequence[str], order_by: str, sums: Mapping[str, str]
) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    window_prefix = (
        f"{partition_clause} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    frame_ends = {"": "CURRENT ROW", "_overall": "UNBOUNDED FOLLOWING"}
    total_exprs = [
        f"sum({expr}) OVER ({window_prefix} {frame_end}) AS {name}{suffix}"
        for name, expr in sums.items()
        for suffix, frame_end in frame_ends.items()
    ]
    return df.selectExpr("*", *total_exprs)


def _with_range_bucket(df: DataFrame, order_by: str, row_count: int) -> DataFrame:
    """Assign rows to task-sized range buckets (``_slice``) using quantiles of a sample."""
    num_buckets = min(math.ceil(row_count / limits.TASK_ROWS), limits.MAX_TASKS)
    keyed_df = df.selectExpr("*", f"double({order_by}) AS _position")
    sample_df = keyed_df.sample(
        min(num_buckets * _SAMPLES_PER_BUCKET / row_count, 1.0), SEED
    )
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    splits = sorted(
        set(sample_df.approxQuantile("_position", probabilities, 0.25 / num_buckets))
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_position", outputCol="_bin"
    )
    return bucketizer.transform(keyed_df).selectExpr(
        "* EXCEPT (_position, _bin)", "int(_bin) _slice"
    )


def _bucketed_totals(
    df: DataFrame, by: Sequence[str], order_by: str, sums: Mapping[str, str]
) -> DataFrame:
    keys = [*by, "_slice"]
    bucket_sums = df.groupBy(*keys).agg(
        *[F.expr(f"sum({sums[name]}) AS _in_{name}") for name in sums]
    )
    cumulative_sums = _windowed_totals(
        bucket_sums, by, "_slice", {f"_to_{name}": f"_in_{name}" for name in sums}
    )
    return (
        _windowed_totals(df, keys, order_by, sums)
        .join(cumulative_sums, keys)
        .selectExpr(
            *df.drop("_slice").columns,
            *[f"{name} + _to_{name} - _in_{name} AS {name}" for name in sums],
            *[f"_to_{name}_overall AS {name}_overall" for name in sums],
        )
    )
