"""Feature drift between a model's training data and recent transactions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from riskloom.operators.quantiles import with_decile
from riskloom.operators.summaries import union_named_tables
from riskloom.operators.values import unpivot_numeric, unpivot_text
from riskloom.settings import DRIFT_THRESHOLD


def population_stability_index(
    past: DataFrame,
    recent: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute the population ``stability_index`` (PSI) for each feature with non-null values.

    Numeric features are binned by the deciles of ``past`` and categorical features by value, with
    a separate bin for missing values. ``unseen_share`` is the fraction of ``recent`` rows in bins
    that are empty in ``past``. Both inputs are scanned several times; only bin counts are shuffled.
    """
    columns = [*numeric_cols, *categorical_cols]
    period_dfs = {"past": past.select(columns), "recent": recent.select(columns)}
    row_counts = {period: df.count() for period, df in period_dfs.items()}
    combined_df = union_named_tables("period", period_dfs)

    numeric = unpivot_numeric(combined_df, numeric_cols, by=["period"])
    binned_df = with_decile(
        numeric.rows, "value", unpivot_numeric(past, numeric_cols).rows, ["feature"]
    )
    categorical = unpivot_text(combined_df, categorical_cols, by=["period"])
    return (
        numeric.named(_compare_bins(binned_df, "decile", row_counts))
        .unionByName(
            categorical.named(_compare_bins(categorical.rows, "value", row_counts))
        )
        .withColumn(
            "drifted", coalesce(col("stability_index") > DRIFT_THRESHOLD, lit(False))
        )
    )


def _compare_bins(
    df: DataFrame, bin_col: str, row_counts: Mapping[str, int]
) -> DataFrame:
    """Compute each feature's PSI and its missing and unseen shares from bin counts.

    Missing values have no rows in ``df``, so their count is derived from each period's row count.
    """
    null_counts = {
        period: f"({total} - sum({period}))" for period, total in row_counts.items()
    }
    shares = {
        f"{period}_missing_share": (null_counts[period], row_counts[period])
        for period in row_counts
    }
    shares["unseen_share"] = ("sum(IF(past = 0, recent, 0))", row_counts["recent"])
    psi_expr = f"sum({_psi_term_expr(row_counts, 'past', 'recent')}) + {_psi_term_expr(row_counts, **null_counts)}"
    return (
        df.groupBy("feature", bin_col)
        .agg(
            *[count_if(col("period") == period).alias(period) for period in row_counts]
        )
        .groupBy("feature")
        .agg(
            *[
                expr(f"try_divide({count}, {n}) AS {name}")
                for name, (count, n) in shares.items()
            ],
            expr(f"{psi_expr} AS stability_index"),
        )
    )


def _psi_term_expr(row_counts: Mapping[str, int], past: str, recent: str) -> str:
    """Build the SQL for one bin's PSI term. A zero count is smoothed to 0.5 to keep it finite."""
    expected = f"try_divide(greatest({past}, 0.5D), {row_counts['past']})"
    actual = f"try_divide(greatest({recent}, 0.5D), {row_counts['recent']})"
    return f"IF({past} + {recent} = 0, 0D, ({actual} - {expected}) * ln({actual} / {expected}))"
