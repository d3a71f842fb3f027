"""Aggregations for histograms, density curves and box plots.

Each scans its input two or three times: first for a few statistics per feature, which are then
broadcast, and again to aggregate into a bounded number of cells. Raw values are not shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    stddev_samp,
    struct,
    when,
)

from riskloom.operators.quantiles import QUARTILES, exact_quantiles
from riskloom.operators.summaries import materialize_summary
from riskloom.operators.values import FeatureValues

GRID_POINTS = 200
WHISKER_IQR_MULTIPLIER = 1.5

# Number of series terms for a density accurate to double precision and to 0.3%, respectively.
EXACT_TERMS = 18
APPROXIMATE_TERMS = 7

_CELLS_PER_BANDWIDTH = 16
_KERNEL_UNDERFLOW_BANDWIDTHS = 39
_EPSILON = 1e-9
_LAST_GRID_INDEX = GRID_POINTS - 1
_GRID_VALUE_EXPR = f"low + point_no * span / {_LAST_GRID_INDEX}"


def histogram(values: FeatureValues, bins: Mapping[str, int]) -> DataFrame:
    """Count values in equal-width bins over each feature's range, including empty bins.

    All groups of a feature share the same bins.
    """
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges_df = values.rows.groupBy("feature").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
        values.setting(bins).alias("bins"),
    )
    bin_index = expr(
        "int(least(floor(try_divide((value - low) * bins, high - low)), bins - 1))"
    )
    group_cols = [*values.groups, "low", "high", "bins"]
    counts_df = (
        values.rows.join(
            broadcast(materialize_summary(ranges_df, "features")), "feature"
        )
        .groupBy(*group_cols, bin_index.alias("bin_no"))
        .agg(count("*").alias("row_count"))
    )
    filled_df = _fill_with_zeros(
        counts_df, group_cols, "bin_no", col("bins"), "row_count"
    )
    return values.named(filled_df).selectExpr(
        *values.groups,
        "bin_no",
        "low + bin_no * (high - low) / bins AS bin_low",
        "low + (bin_no + 1) * (high - low) / bins AS bin_high",
        "row_count",
    )


def density(values: FeatureValues, num_terms: int = EXACT_TERMS) -> DataFrame:
    """Estimate each group's Gaussian kernel density on its feature's grid, using Scott's rule.

    Groups with fewer than two distinct values are omitted.
    """
    return values.named(_estimate_densities(values, num_terms)).drop(
        "value_count", "span"
    )


def density_as_counts(values: FeatureValues, bins: Mapping[str, int]) -> DataFrame:
    """Scale density curves so that they overlay the histograms with the same bins."""
    scaled = expr("density * value_count * span") / values.setting(bins)
    thresholded = when(scaled < _EPSILON, 0.0).otherwise(scaled)
    curves_df = _estimate_densities(values, EXACT_TERMS).withColumn(
        "scaled_density", thresholded
    )
    return values.named(curves_df).drop("density", "value_count", "span")


def box_statistics(values: FeatureValues) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each group."""
    quartiles_df = materialize_summary(
        exact_quantiles(values.rows, values.groups, QUARTILES), "boxes"
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    is_low_outlier = value < q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1) - _EPSILON
    is_high_outlier = value > q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1) + _EPSILON
    inlier_value = when(~is_low_outlier & ~is_high_outlier, value)
    return values.named(
        values.rows.join(broadcast(quartiles_df), values.groups)
        .groupBy(*values.groups)
        .agg(
            *[first(name).alias(name) for name in ("value_count", *QUARTILES)],
            F.min(least(inlier_value, q1)).alias("whisker_low"),
            F.max(greatest(inlier_value, q3)).alias("whisker_high"),
            count_if(is_low_outlier).alias("low_outliers"),
            count_if(is_high_outlier).alias("high_outliers"),
        )
    )


def _fill_with_zeros(
    sparse_df: DataFrame,
    group_cols: Sequence[str],
    index_col: str,
    length: Column,
    value_col: str,
) -> DataFrame:
    """Zero-fill each group's missing indices below ``length``, which bounds ``collect_list``."""
    entries = map_from_entries(collect_list(struct(index_col, value_col)))
    return (
        sparse_df.groupBy(*group_cols)
        .agg(entries.alias("_entries"))
        .withColumn(index_col, explode(sequence(lit(0), length - 1)))
        .withColumn(value_col, expr(f"coalesce(_entries[{index_col}], 0)"))
        .drop("_entries")
    )


def _estimate_densities(values: FeatureValues, num_terms: int) -> DataFrame:
    """Estimate densities without evaluating every value at every grid point.

    Values are aggregated into power series around the centres of narrow cells, and only the cells
    are evaluated (the fast Gauss transform: Greengard and Strain, 1991).
    """
    group_cols = values.groups
    params_df = broadcast(
        materialize_summary(_compute_kde_parameters(values), "density curves")
    )
    cells_df = _compute_series_coefficients(
        values.rows.join(params_df, group_cols), group_cols, num_terms
    )
    sums_df = _evaluate_series_on_grid(
        cells_df.join(params_df, group_cols), group_cols, num_terms
    )
    filled_df = _fill_with_zeros(
        sums_df, group_cols, "point_no", lit(GRID_POINTS), "kernels"
    )
    return filled_df.join(params_df, group_cols).selectExpr(
        *group_cols,
        "point_no",
        f"{_GRID_VALUE_EXPR} AS grid_value",
        "bandwidth",
        "kernels / (value_count * bandwidth * sqrt(2 * pi())) AS density",
        "value_count",
        "span",
    )


def _compute_kde_parameters(values: FeatureValues) -> DataFrame:
    """Compute each group's bandwidth, and the ``low`` bound and ``span`` of its feature's grid."""
    feature_window = Window.partitionBy("feature")
    low = F.min("least").over(feature_window)
    high = F.max("greatest").over(feature_window)
    return (
        values.rows.groupBy(*values.groups)
        .agg(
            count("*").alias("value_count"),
            (stddev_samp("value") * F.pow(count("*"), -1 / 5)).alias("bandwidth"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
        .withColumns({"low": low, "span": high - low})
        .filter("least < greatest AND bandwidth > 0")
    )


def _compute_series_coefficients(
    df: DataFrame, group_cols: Sequence[str], num_terms: int
) -> DataFrame:
    """Sum ``exp(-u^2/2) * u^k`` per cell, where u is the offset from its centre in bandwidths."""
    step = f"(bandwidth / {_CELLS_PER_BANDWIDTH})"
    moments = [
        f"sum(weight{' * u' * power}) AS moment_{power}" for power in range(num_terms)
    ]
    return (
        df.selectExpr("*", f"least + rint((value - least) / {step}) * {step} AS centre")
        .selectExpr("*", "(value - centre) / bandwidth AS u")
        .selectExpr("*", "exp(-u * u / 2) AS weight")
        .groupBy(*group_cols, "centre")
        .agg(*map(expr, moments))
    )


def _evaluate_series_on_grid(
    cells_df: DataFrame, group_cols: Sequence[str], num_terms: int
) -> DataFrame:
    """Evaluate each cell's series by Horner's rule at grid points within the cutoff radius."""
    centre = f"(centre - low) / span * {_LAST_GRID_INDEX}"
    radius = f"{_KERNEL_UNDERFLOW_BANDWIDTHS} * bandwidth / span * {_LAST_GRID_INDEX}"
    first_index = f"int(greatest(floor({centre} - {radius}), 0))"
    last_index = f"int(least(ceil({centre} + {radius}), {_LAST_GRID_INDEX}))"
    series = "0D"
    for power in reversed(range(num_terms)):
        series = f"(moment_{power} + gap / {power + 1}D * {series})"
    return (
        cells_df.selectExpr(
            "*", f"explode(sequence({first_index}, {last_index})) AS point_no"
        )
        .selectExpr("*", f"({_GRID_VALUE_EXPR} - centre) / bandwidth AS gap")
        .groupBy(*group_cols, "point_no")
        .agg(expr(f"sum(exp(-gap * gap / 2) * {series}) AS kernels"))
    )
