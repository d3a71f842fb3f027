"""Jobs that evaluate logged scores against ground-truth labels.

Every job covers each logged model of each dataset. Log entries are deduplicated, and entries
without a score are dropped.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import metrics
from riskloom.settings import CALIBRATION_BANDS, ALERTS_PER_THOUSAND
from riskloom.sources.inputs import Inputs, read_input

_MODEL_KEYS = ("dataset", "model")


def confusion_matrix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the confusion matrix of each logged model."""
    counts_df = metrics.confusion_counts(
        _load_logged_scores(spark, inputs), _MODEL_KEYS
    )
    return metrics.unpivot_confusion_counts(counts_df, _MODEL_KEYS)


def classification_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each logged model's per-class precision, recall and F1, accuracy and averages."""
    counts_df = metrics.confusion_counts(
        _load_logged_scores(spark, inputs), _MODEL_KEYS
    )
    return metrics.per_class_report(counts_df, _MODEL_KEYS)


def pr_curve(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each logged model's precision-recall curve, with one point per distinct score."""
    return metrics.precision_recall_curve(
        _load_logged_scores(spark, inputs), _MODEL_KEYS
    )


def pr_areas(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute each logged model's trapezoidal PR AUC and average precision."""
    metrics_df = metrics.evaluate(_load_logged_scores(spark, inputs), _MODEL_KEYS)
    return metrics_df.select(
        *_MODEL_KEYS, "cases", "frauds", "pr_auc", "average_precision"
    )


def model_comparison(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each dataset's logged models by PR AUC and F1, and flag the best on each metric."""
    return metrics.evaluate(_load_logged_scores(spark, inputs), _MODEL_KEYS).select(
        *_MODEL_KEYS,
        "pr_auc",
        "f1",
        metrics.is_best("pr_auc", within=["dataset"]).alias("best_pr_auc"),
        metrics.is_best("f1", within=["dataset"]).alias("best_f1"),
    )


def best_f1_threshold(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find the threshold that maximizes each logged model's F1, and also report the F1 at 0.5."""
    return metrics.best_thresholds(_load_logged_scores(spark, inputs), _MODEL_KEYS)


def alert_capacity(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Measure how much fraud each logged model detects within an alert budget per 1,000 cases."""
    scores_df = _load_logged_scores(spark, inputs)
    return metrics.thresholds_for_capacity(scores_df, ALERTS_PER_THOUSAND, _MODEL_KEYS)


def score_calibration(
    spark: SparkSession, inputs: Inputs, bands: int = CALIBRATION_BANDS
) -> DataFrame:
    """Measure the probability calibration of logged scores, which class weighting inflates."""
    return metrics.calibration(_load_logged_scores(spark, inputs), bands, _MODEL_KEYS)


def _load_logged_scores(spark: SparkSession, inputs: Inputs) -> DataFrame:
    scores_df = (
        read_input(spark, inputs, "score_log").dropna(subset=["score"]).distinct()
    )
    return scores_df.withColumn("prediction", metrics.predicted_class("score"))
