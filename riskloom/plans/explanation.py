"""Jobs that score deduplicated transactions with the saved tree models and explain the scores."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.models import importance
from riskloom.models.preparation import PURCHASE_INPUTS
from riskloom.models.shapley import base_value, with_contributions
from riskloom.models.trees import TreeModel
from riskloom.operators import metrics
from riskloom.operators.sampling import sample
from riskloom.operators.summaries import materialize_summary, union_named_tables
from riskloom.plans import datasets
from riskloom.plans.datasets import CARD, ECOMMERCE, load_saved_model
from riskloom.scratch import materialize
from riskloom.session import run_concurrently
from riskloom.settings import CARD_FEATURES, KEY, LABEL, SAMPLE_ROWS
from riskloom.sources.inputs import Inputs, read_input
from riskloom.sources.outputs import OutputFolder


def score_transactions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Score every purchase with the saved purchase model."""
    scored_df = load_saved_model(spark, inputs, ECOMMERCE).score(
        datasets.purchase_features(spark, inputs)
    )
    return scored_df.select(KEY, LABEL, "margin", "probability", "prediction")


def evaluate_card_model(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved card model on all payments: confusion counts, F1 and PR AUC."""
    return _evaluate_saved_model(spark, inputs, output_dir, CARD)


def evaluate_purchase_model(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved purchase model on all purchases to check for degraded performance."""
    return _evaluate_saved_model(spark, inputs, output_dir, ECOMMERCE)


def gain_importance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top ten features by mean split gain for each saved model."""
    gains_df = importance.split_gains(read_input(spark, inputs, "saved_trees"))
    return gains_df.filter(col("place") <= importance.TOP_N_BY_GAIN)


def tree_shap(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute exact SHAP values for the 30 features of every card payment."""
    model = load_saved_model(spark, inputs, CARD, listed=CARD_FEATURES)
    shap_df = with_contributions(datasets.card_payments(spark, inputs), model)
    contributions_df = importance.unpivot_contributions(shap_df, model, keep=[KEY])
    return contributions_df.withColumn("base_value", lit(base_value(model)))


def explain_purchases(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute exact SHAP values for the eleven input columns of every purchase."""
    model = load_saved_model(spark, inputs, ECOMMERCE)
    shap_df = with_contributions(datasets.purchase_features(spark, inputs), model)
    contributions_df = importance.select_input_contributions(
        shap_df, model, PURCHASE_INPUTS.columns, keep=[KEY]
    )
    return contributions_df.withColumn("base_value", lit(base_value(model)))


def shap_global_importance(
    spark: SparkSession, inputs: Inputs, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Estimate the purchase model's SHAP feature ranking from a sample (2,000 rows by default)."""
    # Materialize the sample so Spark cannot push the SHAP computation below the limit.
    sample_df = materialize(
        sample(datasets.load_model_features(spark, inputs, ECOMMERCE), sample_rows)
    )
    ranking_df = _rank_features(sample_df, load_saved_model(spark, inputs, ECOMMERCE))
    return ranking_df.withColumnRenamed("row_count", "sample_rows")


def card_shap_importance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank the card model's features by SHAP importance over all payments."""
    return _rank_features(
        datasets.card_payments(spark, inputs), load_saved_model(spark, inputs, CARD)
    )


def shap_direction(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the SHAP distribution and direction of effect for the top 15 card features."""
    return _compute_contribution_spread(
        spark, inputs, CARD, load_saved_model(spark, inputs, CARD)
    ).filter(_is_shown())


def purchase_shap_direction(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the SHAP distribution and direction of effect for the top purchase features."""
    model = load_saved_model(spark, inputs, ECOMMERCE)
    return _compute_contribution_spread(spark, inputs, ECOMMERCE, model).filter(
        _is_shown()
    )


def shap_dependence(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report each card feature's SHAP contribution by decile of the feature's value."""
    model = load_saved_model(spark, inputs, CARD)
    payments_df = materialize(datasets.card_payments(spark, inputs))
    return importance.contribution_by_decile(payments_df, model)


def local_explanations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Explain the most confident true positive, false positive and false negative purchases."""
    model = load_saved_model(spark, inputs, ECOMMERCE)
    return importance.explain_most_confident_cases(
        datasets.purchase_features(spark, inputs), model
    )


def card_local_explanations(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Explain the most confident true positive, false positive and false negative card payments."""
    model = load_saved_model(spark, inputs, CARD)
    return importance.explain_most_confident_cases(
        datasets.card_payments(spark, inputs), model
    )


def importance_agreement(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the rank correlation between the card model's gain and SHAP importances."""
    model = load_saved_model(spark, inputs, CARD)
    nodes_df = read_input(spark, inputs, "saved_trees").filter(col("model") == CARD)
    shap_df = with_contributions(datasets.card_payments(spark, inputs), model)
    return importance.rank_correlation(
        importance.split_gains(nodes_df), importance.mean_contributions(shap_df, model)
    )


def top_drivers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the purchase model's top five inputs by SHAP, counting each categorical input once."""
    model = load_saved_model(spark, inputs, ECOMMERCE)
    shap_df = with_contributions(datasets.purchase_features(spark, inputs), model)
    return importance.rank_top_inputs(shap_df, model, PURCHASE_INPUTS.columns)


def explain_saved_models(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Rank both saved models' features by split gain and by SHAP importance over all transactions.

    Also writes the top features by each measure, and their SHAP distributions.
    """
    output = OutputFolder(spark, output_dir)
    models = {name: load_saved_model(spark, inputs, name) for name in (ECOMMERCE, CARD)}
    all_gains_df = importance.split_gains(read_input(spark, inputs, "saved_trees"))

    def explain_model(name: str) -> DataFrame:
        gains_df = all_gains_df.filter(col("model") == name)
        distribution_df = materialize_summary(
            _compute_contribution_spread(spark, inputs, name, models[name]), "features"
        )
        top_features_df = distribution_df.filter(_is_shown())
        output.report(
            f"{name}_explanation",
            top_by_gain=gains_df.filter(col("place") <= importance.TOP_N_BY_GAIN),
            top_by_contribution=top_features_df.select(
                "place", "feature", "mean_abs_contribution"
            ),
            contribution_spread=top_features_df,
        )
        gain_ranking_df = gains_df.selectExpr(
            "feature", "gain_share", "place AS gain_place"
        )
        shap_ranking_df = distribution_df.selectExpr(
            "feature", "mean_abs_contribution", "place AS contribution_place"
        )
        return gain_ranking_df.join(shap_ranking_df, "feature", "left")

    return union_named_tables(
        "model",
        run_concurrently(
            spark, {name: partial(explain_model, name) for name in models}
        ),
    )


def _evaluate_saved_model(
    spark: SparkSession, inputs: Inputs, output_dir: str | None, dataset: str
) -> DataFrame:
    model = load_saved_model(spark, inputs, dataset)
    scored_df = model.score(datasets.load_model_features(spark, inputs, dataset))
    # Round so that margins differing only by floating-point error are treated as ties.
    rounded_df = scored_df.withColumn(
        "score", F.round("margin", importance.MARGIN_DECIMALS)
    )
    metrics_df = materialize_summary(metrics.evaluate(rounded_df), "models")
    OutputFolder(spark, output_dir).report(
        f"saved_{dataset}_model",
        classification_report=metrics.per_class_report(metrics_df),
    )
    return metrics_df.select(*metrics.OUTCOMES, "f1", "pr_auc")


def _rank_features(rows: DataFrame, model: TreeModel) -> DataFrame:
    ranking_df = importance.mean_contributions(with_contributions(rows, model), model)
    return ranking_df.withColumn("shown", _is_shown())


def _compute_contribution_spread(
    spark: SparkSession, inputs: Inputs, dataset: str, model: TreeModel
) -> DataFrame:
    shap_df = with_contributions(
        datasets.load_model_features(spark, inputs, dataset), model
    )
    return importance.contribution_spread(materialize(shap_df), model)


def _is_shown() -> Column:
    return col("place") <= importance.TOP_N_BY_CONTRIBUTION
