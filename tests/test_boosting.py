"""Test that sparsity-aware boosting for large tables matches MLlib without scanning zero entries."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier

from riskloom.catalogue import discover_jobs
from riskloom.models import boosting, classifiers
from riskloom.models.classifiers import Boosting, TrainingSet, predict
from riskloom.models.preparation import FeatureSet
from riskloom.models.trees import Branch, Leaf, distinct_routes
from riskloom.operators.summaries import create_small_dataframe
from tests.comparing import collect_as_pandas

FEATURE_SET = FeatureSet(("age", "hour"), ("country", "source"))
SCHEMA = "txn_id bigint, class int, age double, hour int, country string, source string"


@pytest.fixture(scope="module")
def purchases(spark):
    # Synthetic data: fraud depends on both numeric features and one level of each categorical feature.
    rng, num_rows = np.random.default_rng(5), 6_000
    age, hour, country, source = (
        rng.integers(0, high, num_rows) for high in (25, 24, 12, 3)
    )
    fraud_probability = (
        0.01 * age + 0.15 * (hour < 5) + 0.3 * (country == 7) + 0.15 * (source == 2)
    )
    labels = (rng.random(num_rows) < fraud_probability).astype(int)
    ages = np.where(age == 3, np.nan, age)
    sources = np.array(["Ads", "SEO", None])[source]
    rows = zip(range(num_rows), labels, ages, hour, map(str, country), sources)
    return create_small_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def prepared(purchases):
    return classifiers.prepare_training(purchases, FEATURE_SET)


@pytest.fixture
def as_if_large(spark, awkward, monkeypatch):
    """Return a job runner for the edge-case tables that forces the large-table boosting path."""
    monkeypatch.setattr(classifiers, "_FEW_ROWS", 0)
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("Every zero was visited.")
    )
    return lambda job: collect_as_pandas(
        discover_jobs()[job](spark, awkward, boosting=Boosting(trees=2, depth=3))
    )


def predict_probabilities(estimator: Boosting, training_set: TrainingSet) -> pd.Series:
    scored_df = predict(estimator.fit(training_set), training_set.rows).drop("features")
    return collect_as_pandas(scored_df, "txn_id").probability


def test_matches_mllib_without_subsampling(prepared, monkeypatch):
    estimator = Boosting(trees=4, depth=4, row_share=1.0, feature_share=1.0)
    expected = predict_probabilities(estimator, prepared[1])
    monkeypatch.setattr(classifiers, "_FEW_ROWS", 0)
    np.testing.assert_allclose(
        predict_probabilities(estimator, prepared[1]), expected, atol=1e-9
    )


def test_partitioning_does_not_change_the_model(prepared, monkeypatch):
    monkeypatch.setattr(classifiers, "_FEW_ROWS", 0)
    estimator = Boosting(trees=3, depth=3)
    training_set = prepared[1]
    expected = predict_probabilities(estimator, training_set)
    monkeypatch.setattr(boosting, "_MOST_TASK_ROWS", 1_500)
    monkeypatch.setattr(boosting, "_TASKS_PER_MERGE", 2)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    repartitioned = TrainingSet(
        training_set.rows.repartition(7), training_set.counts, training_set.indicators
    )
    assert predict_probabilities(estimator, repartitioned).equals(expected)


def test_large_table_uses_sparsity_aware_boosting(spark, monkeypatch):
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("Every zero was visited.")
    )
    df = spark.range(160_000).selectExpr(
        "id AS txn_id",
        "int(id % 400 = 399) AS class",
        "id % 7 AS age",
        "id % 23 AS hour",
        "string(id % 400) AS country",
        "'Ads' AS source",
    )
    model = classifiers.train(df, FEATURE_SET, Boosting(trees=2, feature_share=1.0))
    assert predict(model, df).where("prediction != class").isEmpty()
    assert model.stages[-1].totalNumNodes == 6


def test_distinct_routes_does_not_copy_unused_features():
    tree = Branch(7, 1.5, True, Leaf(-1.0, 1.0), Leaf(1.0, 1.0), 2.0)
    examples, route_indices = distinct_routes(tree, [np.arange(4.0)] * 200)
    assert len(examples) == 2 and (examples[7][route_indices] < 1.5).tolist() == [
        True,
        True,
        False,
        False,
    ]
