"""Exact and approximate quantiles of long ``value`` tables, without sorting a group in one task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    log,
    percentile_approx,
)

from riskloom.operators.ordering import running_totals
from riskloom.operators.summaries import collect_summary, materialize_summary

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
_DECILES = {f"_decile_{decile}": decile / 10 for decile in range(1, 10)}

# Bin edges grow in magnitude by 2 % per bin, so 150,000 bins cover all doubles.
_BINS_PER_LOG_UNIT = 50

# The sketch's relative rank error is at most 1 / accuracy.
_SKETCH_ACCURACY = 2_000


def exact_quantiles(
    values: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``value_count`` and its linearly interpolated quantiles.

    Spark's ``percentile`` collects all of a group's values in one task. Instead, the first pass
    builds a logarithmic histogram to find the few bins that contain the target ranks, and the
    second ranks only the values in those bins. ``value`` and the group columns must be non-null.
    """
    target_bins = _find_quantile_bins(quantiles.values(), values, group_cols)
    bins_table = collect_summary(target_bins, "groups to take quantiles of")
    bins = values.sparkSession.createDataFrame(bins_table, target_bins.schema)

    bin_keys = [*group_cols, "value_count", "_before"]
    multi_value_df = (
        values.join(broadcast(bins.filter("_low < _high")), list(group_cols))
        .filter("value BETWEEN _low AND _high")
        .groupBy(*bin_keys, "value")
        .agg(count("*").alias("_rows"))
    )
    single_value_df = bins.filter("_low = _high").selectExpr(
        *bin_keys, "_low AS value", "_rows"
    )
    bin_sizes = [
        row["_rows"] for row in bins_table.to_pylist() if row["_low"] < row["_high"]
    ]
    ranked_df = running_totals(
        multi_value_df.union(single_value_df),
        bin_keys,
        "value",
        {"_rank": "_rows"},
        max(bin_sizes, default=1),
    )
    quantile_exprs = [
        _interpolate(share).alias(name) for name, share in quantiles.items()
    ]
    return ranked_df.groupBy(*group_cols, "value_count").agg(*quantile_exprs)


def approximate_quartiles(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the exact count, min and max, and quartiles within 0.05 % rank error, in one pass."""
    sketch = percentile_approx("value", list(QUARTILES.values()), _SKETCH_ACCURACY)
    return values.groupBy(*group_cols).agg(
        count("*").alias("value_count"),
        F.min("value").alias("minimum"),
        *[sketch[index].alias(name) for index, name in enumerate(QUARTILES)],
        F.max("value").alias("maximum"),
    )


def with_decile(
    df: DataFrame, column: str, values: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the ``decile`` (0 to 9) of ``column`` relative to its group's ``values``.

    Ties share a decile, so some deciles may be empty. The result is null if the input is null or
    its group has no values.
    """
    edges = materialize_summary(
        exact_quantiles(values, group_cols, _DECILES).drop("value_count"), "deciles"
    )
    decile = expr(" + ".join(f"int({column} > {edge})" for edge in _DECILES))
    joined_df = df.join(broadcast(edges), list(group_cols), "left")
    return joined_df.withColumn("decile", decile).drop(*_DECILES)


def _find_quantile_bins(
    probabilities: Iterable[float], values: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the bins that bracket each quantile, with the count of lower values in ``_before``."""
    magnitude = floor(log(F.abs("value")) * _BINS_PER_LOG_UNIT)
    bins = values.groupBy(*group_cols, col("value") < 0, magnitude).agg(
        count("*").alias("_rows"),
        F.min("value").alias("_low"),
        F.max("value").alias("_high"),
    )
    window = Window.partitionBy(*group_cols)
    cumulative_df = bins.select(
        *group_cols,
        "_low",
        "_high",
        "_rows",
        F.sum("_rows").over(window).alias("value_count"),
        (F.sum("_rows").over(window.orderBy("_low")) - col("_rows")).alias("_before"),
    )
    conditions = [
        f"(_before - 1 < {pos} AND {pos} < _before + _rows)"
        for pos in map(_quantile_position_expr, probabilities)
    ]
    return cumulative_df.filter(" OR ".join(conditions))


def _quantile_position_expr(share: float) -> str:
    """Return SQL for a quantile's zero-based, possibly fractional position in the sorted values."""
    return f"(value_count - 1) * {share!r}D"


def _interpolate(share: float) -> Column:
    position = _quantile_position_expr(share)
    lower, upper = (
        f"min(IF(_before + _rank > {func}({position}), value, NULL))"
        for func in ("floor", "ceil")
    )
    return expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")
