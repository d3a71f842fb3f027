"""Test model training defaults, task counts, label validation and evaluation."""

import inspect

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC

from riskloom.catalogue import discover_jobs
from riskloom.models import classifiers
from riskloom.models.classifiers import Boosting, Logistic
from riskloom.models.preparation import CARD_INPUTS
from riskloom.plans import datasets

# A few trees exercise the same code as the default 200 and must meet the same accuracy threshold.
SMALL_BOOSTING_LEARNER = Boosting(trees=8)


def expected_test_sizes(labels) -> tuple[int, int]:
    test_size = -(-len(labels) // 5)
    return test_size, int(test_size * labels.sum() / len(labels) + 0.5)


def test_boosting_default_hyperparameters(spark):
    estimator = Boosting().estimator()
    assert (
        estimator.getMaxIter(),
        estimator.getMaxDepth(),
        estimator.getStepSize(),
    ) == (200, 6, 0.1)
    assert (estimator.getSubsamplingRate(), estimator.getFeatureSubsetStrategy()) == (
        0.8,
        "0.8",
    )
    for job in discover_jobs().values():
        boosting_param = inspect.signature(job).parameters.get("boosting")
        assert boosting_param is None or boosting_param.default == Boosting()


def test_training_task_count_scales_with_row_count():
    row_counts = [1, 20_000, 120_000, 2_000_000, 12_000_000]
    assert [classifiers.training_task_count(count) for count in row_counts] == [
        1,
        4,
        8,
        80,
        480,
    ]


def test_training_rejects_single_class_data(spark, small):
    non_fraud_df = datasets.card_payments(spark, small).filter("class = 0")
    with pytest.raises(ValueError, match="both classes"):
        classifiers.train(non_fraud_df, CARD_INPUTS, Logistic())


def test_pr_auc_is_null_for_model_without_probabilities(spark, small):
    _, prepared = classifiers.prepare_training(
        datasets.card_payments(spark, small), CARD_INPUTS
    )
    model = LinearSVC(labelCol="class", maxIter=5).fit(prepared.rows)
    metrics = classifiers.evaluate_predictions(
        classifiers.predict(model, prepared.rows)
    ).first()
    assert metrics.pr_auc is None and metrics.cases == prepared.counts.total()
