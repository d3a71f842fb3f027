"""Imputation of missing feature values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit

from riskloom.operators.cleaning import replace_nans_with_nulls
from riskloom.operators.profiling import text_summary
from riskloom.operators.quantiles import exact_quantiles
from riskloom.operators.values import unpivot_numeric
from riskloom.session import run_concurrently


def compute_fill_values(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> dict[str, float | str | None]:
    """Compute the exact median of each numeric column and the mode of each categorical column."""

    def compute_medians() -> dict[str, float]:
        unpivoted = unpivot_numeric(df, numeric_cols)
        quantiles = exact_quantiles(unpivoted.rows, unpivoted.groups, {"median": 0.5})
        return dict(unpivoted.named(quantiles).select("feature", "median").collect())

    def compute_modes() -> dict[str, str | None]:
        return dict(
            text_summary(df, categorical_cols)
            .select("column_name", "top_value")
            .collect()
        )

    results = run_concurrently(
        df.sparkSession, {"medians": compute_medians, "modes": compute_modes}
    )
    return dict.fromkeys(numeric_cols) | results["medians"] | results["modes"]


def impute_missing(
    df: DataFrame, fill_values: Mapping[str, float | str | None]
) -> DataFrame:
    """Fill nulls and NaNs, counting them in ``missing_features``; ``complete`` flags rows with none."""
    missing_count = sum(isnull(name).cast("int") for name in fill_values)
    return (
        replace_nans_with_nulls(df)
        .withColumns(
            {"missing_features": missing_count, "complete": missing_count == 0}
        )
        .withColumns(
            {name: coalesce(name, lit(value)) for name, value in fill_values.items()}
        )
    )
