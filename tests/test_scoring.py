"""Test that large boosted models score in batches and match MLlib's probabilities."""

from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from riskloom.models import trees
from riskloom.models.classifiers import predict
from riskloom.models.trees import Branch, Leaf
from riskloom.scratch import get_scratch_dir
from tests.comparing import collect_as_pandas


def make_payments_df(spark, features: np.ndarray, labels: np.ndarray):
    """Build a labelled DataFrame with alternating dense and sparse feature vectors."""
    vectors = [
        (
            Vectors.sparse(len(row), *row.nonzero(), row[row != 0])
            if i % 2
            else Vectors.dense(row)
        )
        for i, row in enumerate(features)
    ]
    rows = list(zip(range(len(features)), labels.tolist(), vectors))
    return spark.createDataFrame(rows, ["txn_id", "label", "features"]).coalesce(2)


def assert_scores_match_mllib(model, df, capsys) -> str:
    """Assert that `predict` matches MLlib's scores and return its physical plan."""
    scored_df = predict(model, df).drop("features")
    mllib_df = model.transform(df)
    probability = vector_to_array(mllib_df.probability)[1].alias("probability")
    expected = collect_as_pandas(
        mllib_df.select("txn_id", "prediction", probability), "txn_id"
    )
    actual = collect_as_pandas(scored_df, "txn_id")
    np.testing.assert_allclose(
        actual.probability, expected.probability, rtol=0, atol=1e-14
    )
    np.testing.assert_array_equal(actual.prediction, expected.prediction)
    scored_df.explain()
    return capsys.readouterr().out


def test_large_model_uses_batch_scoring(spark, capsys):
    # Synthetic data with random labels, so that the trees grow many nodes.
    rng = np.random.default_rng(8)
    train_df = make_payments_df(
        spark, rng.integers(-3, 4, (6_000, 8)) * 1.0, rng.integers(0, 2, 6_000)
    )
    model = GBTClassifier(maxIter=5, maxDepth=13, seed=1).fit(train_df)
    assert model.totalNumNodes > 4_000

    # Split thresholds lie midway between integers, so many of these values equal a threshold.
    features = rng.choice(
        [*np.arange(-4, 4, 0.5), -0.0, np.nan, np.inf, -np.inf], (2_000, 8)
    )
    features[:2] = 0
    test_df = make_payments_df(spark, features, np.zeros(2_000))
    plan = assert_scores_match_mllib(PipelineModel([model]), test_df, capsys)
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan
    assert predict(model, test_df.where("txn_id < 0")).collect() == []
    assert not list(Path(get_scratch_dir(spark)).glob("riskloom/*/trees-*"))


@pytest.mark.parametrize("remembered, comparisons", [(2, 2), (1, 51)])
def test_shared_splits_are_evaluated_once_when_cached(
    monkeypatch, remembered, comparisons
):
    monkeypatch.setattr(trees, "_REMEMBERED_SPLITS", remembered)
    stumps = [
        Branch(0, 1.5, side, Leaf(1.0, 1.0), Leaf(0.0, 1.0), 2.0)
        for side in (True, False)
    ]
    with patch.object(
        Branch, "answers", autospec=True, side_effect=Branch.answers
    ) as split_spy:
        sums = trees.sum_leaf_values(stumps * 50, [np.array([1.0, 1.5, np.nan])], 3)
    assert sums.tolist() == [100, 0, 50] and split_spy.call_count == comparisons
