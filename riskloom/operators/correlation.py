"""Pearson correlations over pairwise-complete observations."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    least,
    try_divide,
    when,
)

from riskloom.functions.numbers import pearson, round_half_even
from riskloom.operators.ordering import top_n
from riskloom.operators.summaries import create_small_dataframe
from riskloom.operators.values import unpivot_numeric
from riskloom.settings import LABEL

# Per ordered column pair: the count of rows with both values, their statistics and the co-moment.
_MOMENTS_SCHEMA = (
    "a int, b int, pairs bigint, mean_a double, mean_b double, squares_a double, "
    "products double, least_a double, greatest_a double"
)
_VALUES_PER_CHUNK = 4_000_000


def strongest_correlations(
    df: DataFrame, columns: Sequence[str], limit: int = 10
) -> DataFrame:
    """Rank columns by their absolute correlation with the label, skipping undefined ones."""
    values = unpivot_numeric(df, columns, by=[LABEL])
    correlations_df = values.rows.groupBy("feature").agg(
        pearson("value", LABEL).alias("correlation")
    )
    valid_df = values.named(correlations_df).filter(isnotnull("correlation"))
    top_df = top_n(valid_df, limit, F.abs("correlation").desc(), "feature")
    return top_df.withColumn("abs_correlation", round_half_even("abs(correlation)", 4))


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Correlate every ordered pair of columns in one pass; null where either column is constant.

    Each task computes partial moments with matrix products, which is far cheaper than hundreds of
    SQL aggregates, and Spark merges the results. MLlib's ``Correlation`` does not support pairwise
    deletion of missing values.
    """
    numeric_df = df.selectExpr(*[f"double(`{name}`)" for name in columns])
    moments_df = _merge_moments(
        numeric_df.mapInArrow(_moments_per_chunk, _MOMENTS_SCHEMA)
    )

    pair_window = Window.partitionBy(least("a", "b"), greatest("a", "b"))
    norm_product = F.min("norm_a").over(pair_window) * F.max("norm_a").over(pair_window)
    ratio = try_divide(F.min("products").over(pair_window), norm_product)
    correlations_df = moments_df.withColumn("ratio", ratio).selectExpr(
        "a",
        "b",
        "pair_count",
        "IF(a = b OR abs(ratio) > 1, sign(ratio), ratio) AS correlation",
    )
    column_pairs = [
        (a, b, x, y) for a, x in enumerate(columns) for b, y in enumerate(columns)
    ]
    return (
        create_small_dataframe(
            df.sparkSession,
            column_pairs,
            "a int, b int, column_a string, column_b string",
        )
        .join(correlations_df, ["a", "b"], "left")
        .fillna(0, ["pair_count"])
        .drop("a", "b")
    )


def _merge_moments(moments_df: DataFrame) -> DataFrame:
    """Merge partial moments by adding the between-chunk scatter to the within-chunk scatter."""
    pair_window = Window.partitionBy("a", "b")
    weight = col("pairs")
    offsets = {
        f"offset_{side}": col(f"mean_{side}")
        - F.sum(weight * col(f"mean_{side}")).over(pair_window)
        / F.sum(weight).over(pair_window)
        for side in "ab"
    }
    has_variance = F.min("least_a") < F.max("greatest_a")
    norm = expr("sqrt(sum(squares_a + pairs * offset_a * offset_a))")
    return (
        moments_df.withColumns(offsets)
        .groupBy("a", "b")
        .agg(
            F.sum(weight).alias("pair_count"),
            expr("sum(products + pairs * offset_a * offset_b) AS products"),
            when(has_variance, norm).otherwise(0.0).alias("norm_a"),
        )
    )


def _moments_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(
            np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        )
        if sum(matrix.size for matrix in chunk) >= _VALUES_PER_CHUNK:
            yield _compute_moments(np.vstack(chunk))
            chunk = []
    if chunk:
        yield _compute_moments(np.vstack(chunk))


def _compute_moments(matrix: np.ndarray) -> pa.RecordBatch:
    """Compute pairwise moments, centring on the medians so large offsets do not lose precision."""
    present = ~np.isnan(matrix)
    medians = np.array(
        [np.median(x[p]) if p.any() else 0.0 for x, p in zip(matrix.T, present.T)]
    )
    centred = np.where(present, matrix - medians, 0.0)
    mask = present.astype(float)
    pair_counts = mask.T @ mask
    sums = centred.T @ mask
    means = sums / np.maximum(pair_counts, 1)
    a, b = np.indices(pair_counts.shape, dtype=np.int32)
    moments = {
        "a": a,
        "b": b,
        "pairs": pair_counts.astype(np.int64),
        "mean_a": means + medians[:, None],
        "mean_b": means.T + medians,
        "squares_a": np.maximum((centred**2).T @ mask - sums * means, 0.0),
        "products": centred.T @ centred - sums * means.T,
        "least_a": _pairwise_minimums(matrix, present),
        "greatest_a": -_pairwise_minimums(-matrix, present),
    }
    return pa.record_batch(
        {name: values[pair_counts > 0] for name, values in moments.items()}
    )


def _pairwise_minimums(matrix: np.ndarray, present: np.ndarray) -> np.ndarray:
    """Return the minimum of the first column of each pair, over rows where both are present.

    Complete rows apply to every pair, so only incomplete rows are scanned per column.
    """
    is_complete = present.all(axis=1)
    complete_mins = np.fmin.reduce(matrix[is_complete], initial=np.inf)
    incomplete = matrix[~is_complete]
    incomplete_mins = [
        np.fmin.reduce(incomplete[mask], initial=np.inf)
        for mask in present[~is_complete].T
    ]
    return np.minimum(complete_mins[:, None], np.column_stack(incomplete_mins))
