"""Feature importance for tree models, based on split gain and Shapley contributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from riskloom.functions.numbers import pearson
from riskloom.models.shapley import with_contributions
from riskloom.models.trees import TreeModel
from riskloom.operators.ordering import place, top_n
from riskloom.operators.quantiles import exact_quantiles, with_decile
from riskloom.operators.values import FeatureValues
from riskloom.settings import FRAUD, KEY, LABEL

MARGIN_DECIMALS = 9
TOP_N_BY_GAIN = 10
TOP_N_BY_CONTRIBUTION = 15

_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
_NOISE_TOLERANCE = 1e-9


def split_gains(nodes_df: DataFrame) -> DataFrame:
    """Rank the features of each model in a node table by mean split gain."""
    model_window = Window.partitionBy("model")
    return (
        nodes_df.filter(~col("is_leaf"))
        .groupBy("model", "feature")
        .agg(
            count("*").alias("split_count"),
            avg("gain").alias("mean_gain"),
            F.sum("gain").alias("total_gain"),
        )
        .select(
            "model",
            place(desc("mean_gain"), "feature", within=["model"]).alias("place"),
            "feature",
            "split_count",
            "mean_gain",
            try_divide("mean_gain", F.sum("mean_gain").over(model_window)).alias(
                "gain_share"
            ),
            try_divide("total_gain", F.sum("total_gain").over(model_window)).alias(
                "total_gain_share"
            ),
        )
    )


def unpivot_contributions(
    explained_df: DataFrame, model: TreeModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``contributions`` to rows of ``feature``, ``feature_value`` and ``contribution``."""
    return _to_feature_values(explained_df, model).named(
        _pair_with_feature_values(explained_df, model, keep)
    )


def mean_contributions(explained_df: DataFrame, model: TreeModel) -> DataFrame:
    """Rank features by their mean absolute contribution over ``row_count`` explained rows."""
    contributions = _to_feature_values(explained_df, model)
    means_df = contributions.rows.groupBy("feature").agg(
        count("*").alias("row_count"),
        avg(F.abs("value")).alias("mean_abs_contribution"),
    )
    return contributions.named(means_df).withColumn("place", _rank_by_contribution())


def contribution_spread(explained_df: DataFrame, model: TreeModel) -> DataFrame:
    """Rank features by mean absolute contribution, with percentiles and feature value correlation.

    A positive ``value_correlation`` means that higher feature values increase the fraud score.
    ``explained_df`` is scanned three times.
    """
    contributions = _to_feature_values(explained_df, model)
    pairs_df = _pair_with_feature_values(explained_df, model)
    stats_df = pairs_df.groupBy("feature").agg(
        avg(F.abs("contribution")).alias("mean_abs_contribution"),
        pearson("feature_value", "contribution", _NOISE_TOLERANCE).alias(
            "value_correlation"
        ),
    )
    percentiles_df = exact_quantiles(contributions.rows, ["feature"], _PERCENTILES)
    return contributions.named(stats_df.join(percentiles_df, "feature")).select(
        _rank_by_contribution().alias("place"),
        "feature",
        "mean_abs_contribution",
        *_PERCENTILES,
        "value_correlation",
    )


def contribution_by_decile(df: DataFrame, model: TreeModel) -> DataFrame:
    """Aggregate each feature's contributions by value ``decile`` (null for missing values).

    This reveals threshold effects and U-shaped relationships that a single correlation hides.
    ``df`` is scanned three times, but contributions are computed only once.
    """
    values_df = df.select(
        posexplode(array(*model.arguments())).alias("feature", "value")
    )
    explained_df = with_contributions(df, model)
    pairs_df = _pair_with_feature_values(explained_df, model)
    return _to_feature_values(explained_df, model).named(
        with_decile(pairs_df, "feature_value", values_df.dropna(), ["feature"])
        .groupBy("feature", "decile")
        .agg(
            count("*").alias("row_count"),
            F.min("feature_value").alias("least_value"),
            F.max("feature_value").alias("greatest_value"),
            avg("contribution").alias("mean_contribution"),
            F.min("contribution").alias("least_contribution"),
            F.max("contribution").alias("greatest_contribution"),
        )
    )


def input_contributions(model: TreeModel, columns: Sequence[str]) -> dict[str, Column]:
    """Map each input column to its contribution, summing a categorical's one-hot indicators."""

    def sum_contributions(column: str) -> Column:
        terms = [
            f"contributions[{i}]"
            for i, f in enumerate(model.features)
            if f.column == column
        ]
        return expr(" + ".join(terms) or "0D")

    return {column: sum_contributions(column) for column in columns}


def select_input_contributions(
    explained_df: DataFrame,
    model: TreeModel,
    columns: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns and the ``input_contributions`` of the given columns."""
    contributions = input_contributions(model, columns)
    return explained_df.select(
        *keep,
        *[contribution.alias(name) for name, contribution in contributions.items()],
    )


def reasons(model: TreeModel, columns: Sequence[str], limit: int = 3) -> Column:
    """Return the names of the input columns with the largest positive contributions.

    Names are sorted by descending contribution, with ties broken alphabetically.
    """
    candidates = [
        struct(
            (-F.round(contribution, MARGIN_DECIMALS)).alias("rank"),
            lit(name).alias("name"),
        )
        for name, contribution in input_contributions(model, columns).items()
    ]
    positive_contributors = F.filter(
        array(*candidates), lambda candidate: candidate.rank < 0
    )
    return F.slice(sort_array(positive_contributors)["name"], 1, limit)


def rank_top_inputs(
    explained_df: DataFrame, model: TreeModel, columns: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return the top input columns by mean absolute contribution, combining one-hot indicators."""
    contributions_df = select_input_contributions(explained_df, model, columns)
    means_df = contributions_df.selectExpr(
        *[f"avg(abs(`{name}`)) AS `{name}`" for name in columns]
    )
    importance_df = means_df.unpivot(
        [], list(columns), "driver", "mean_abs_contribution"
    )
    total = F.sum("mean_abs_contribution").over(Window.partitionBy())
    shares_df = importance_df.withColumn(
        "driver_share", try_divide("mean_abs_contribution", total)
    )
    return top_n(shares_df, limit, desc("mean_abs_contribution"), "driver")


def rank_correlation(gains_df: DataFrame, contributions_df: DataFrame) -> DataFrame:
    """Compute Spearman's rho between one model's ``split_gains`` and ``mean_contributions``."""

    def average_rank(metric: str) -> Column:
        rank_window = Window.orderBy(metric)
        return (F.rank().over(rank_window) + count("*").over(rank_window)) / 2

    joined_df = gains_df.withColumnRenamed("place", "gain_place").join(
        contributions_df, "feature", "left"
    )
    return joined_df.select(
        average_rank("mean_gain").alias("by_gain"),
        average_rank("mean_abs_contribution").alias("by_contribution"),
        expr(
            f"gain_place <= {TOP_N_BY_GAIN} AND place <= {TOP_N_BY_GAIN} AS in_both_top_tens"
        ),
    ).agg(
        count("*").cast("int").alias("feature_count"),
        pearson("by_gain", "by_contribution").alias("spearman"),
        count_if("in_both_top_tens").cast("int").alias("shared_top_ten"),
    )


def explain_most_confident_cases(
    df: DataFrame, model: TreeModel, limit: int = 5
) -> DataFrame:
    """Explain the most confident true positive, false positive and false negative.

    Returns the top contributions for each. All rows are scored, but contributions are computed
    only for the three selected rows.
    """
    outcome_expr = f"""CASE
        WHEN margin > 0 THEN IF({LABEL} = {FRAUD}, 'true_positive', 'false_positive')
        WHEN {LABEL} = {FRAUD} THEN 'false_negative'
    END"""
    confidence_order = f"struct(-abs(round(margin, {MARGIN_DECIMALS})), {KEY})"
    columns = ", ".join(
        sorted({feature.column for feature in model.features} | {KEY, LABEL})
    )
    examples_df = (
        model.score(df)
        .groupBy(LABEL, expr("margin > 0"))
        .agg(expr(f"min_by(struct(margin, {columns}), {confidence_order}) AS example"))
        .select("example.*")
        .withColumn("outcome", expr(outcome_expr))
        .filter("outcome IS NOT NULL")
    )
    rank = place(F.abs("contribution").desc(), "feature", within=["outcome"]).alias(
        "place"
    )
    return (
        unpivot_contributions(
            with_contributions(examples_df, model),
            model,
            keep=["outcome", KEY, "margin"],
        )
        .select(
            "outcome", rank, KEY, "margin", "feature", "feature_value", "contribution"
        )
        .filter(col("place") <= limit)
    )


def _to_feature_values(explained_df: DataFrame, model: TreeModel) -> FeatureValues:
    exploded_df = explained_df.select(
        posexplode("contributions").alias("feature", "value")
    )
    return FeatureValues(exploded_df, tuple(feature.name for feature in model.features))


def _pair_with_feature_values(
    explained_df: DataFrame, model: TreeModel, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-null ``contribution``, with its feature index and feature value."""
    pairs = arrays_zip(array(*model.arguments()).alias("features"), "contributions")
    exploded_df = explained_df.select(
        *keep, posexplode(pairs).alias("feature", "pair")
    ).selectExpr(
        *keep,
        "feature",
        "pair.features AS feature_value",
        "pair.contributions AS contribution",
    )
    return exploded_df.filter("contribution IS NOT NULL")


def _rank_by_contribution() -> Column:
    return place(desc("mean_abs_contribution"), "feature")
