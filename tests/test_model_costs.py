"""Test that tree fitting, scoring and SHAP avoid overhead that adds up over hundreds of passes."""

import gc
import tracemalloc
from pathlib import Path
from unittest.mock import Mock, patch
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD

from riskloom.catalogue import discover_jobs
from riskloom.models import boosting, classifiers, shapley, trees
from riskloom.models.classifiers import Boosting, TrainingSet, predict
from riskloom.models.preparation import FeatureSet
from riskloom.models.trees import Branch, Feature, Leaf, TreeModel
from riskloom.operators.vectors import numbers_and_ones
from tests.comparing import collect_as_pandas


@pytest.fixture(scope="module")
def purchases(spark):
    # Synthetic data: the fraud rate increases with age and is higher at night and in one country.
    return spark.range(3_000).selectExpr(
        "id AS txn_id",
        "id % 19 AS age",
        "id % 23 AS hour",
        "string(id % 7) AS country",
        "int(pmod(hash(id), 90) < age + IF(hour < 5, 20, 0) + IF(country = '3', 30, 0)) AS class",
    )


@pytest.fixture(scope="module")
def training(purchases):
    _, prepared = classifiers.prepare_training(
        purchases, FeatureSet(("age", "hour"), ("country",))
    )
    return TrainingSet(
        prepared.rows.repartition(3), prepared.counts, prepared.indicators
    )


@pytest.fixture
def in_three_tasks(monkeypatch):
    monkeypatch.setattr(classifiers, "_FEW_ROWS", 0)
    monkeypatch.setattr(boosting, "_MOST_TASK_ROWS", 1_000)


@pytest.fixture
def fits_of(spark, awkward, monkeypatch):
    """Force the large-table path; return a job runner reporting rows and core fraction per fit."""
    monkeypatch.setattr(classifiers, "_FEW_ROWS", 0)
    monkeypatch.setattr(boosting, "_tasks", tasks_spy := Mock(wraps=boosting._tasks))

    def run_job(job: str) -> tuple[np.ndarray, np.ndarray]:
        discover_jobs()[job](spark, awkward, boosting=Boosting(trees=1, depth=1))
        row_counts, cores = np.transpose(
            [call.args for call in tasks_spy.call_args_list]
        )
        return row_counts, cores / spark.sparkContext.defaultParallelism

    return run_job


def predict_probabilities(learner: Boosting, training: TrainingSet) -> np.ndarray:
    scored_df = predict(learner.fit(training), training.rows).drop("features")
    return collect_as_pandas(scored_df, "txn_id").probability.to_numpy()


def test_aggregation_shuffles_only_above_size_threshold(
    training, in_three_tasks, monkeypatch
):
    learner = Boosting(trees=2, depth=2)
    with patch.object(
        RDD, "reduceByKey", autospec=True, side_effect=RDD.reduceByKey
    ) as shuffle_spy:
        expected = predict_probabilities(learner, training)
        assert shuffle_spy.call_count == 0
        monkeypatch.setattr(boosting, "_UNMERGED_BYTES", 0)
        monkeypatch.setattr(boosting, "_TASKS_PER_MERGE", 2)
        np.testing.assert_array_equal(
            predict_probabilities(learner, training), expected
        )
        assert shuffle_spy.call_count == 4


def test_worker_excludes_imported_modules_from_gc(spark):
    freeze_imports = boosting._freeze_imports

    def count_tracked_objects(_: int) -> int:
        freeze_imports()
        return len(gc.get_objects())

    assert (
        spark.sparkContext.parallelize([0], 1).map(count_tracked_objects).first()
        < 11_000
    )


def test_fit_retains_one_checkpoint_and_cleans_up(
    spark, training, in_three_tasks, monkeypatch
):
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    existing_paths = set(checkpoint_dir.iterdir())
    original_grow = boosting._grow
    checkpoint_counts = []

    def grow_spy(*args):
        checkpoint_counts.append(len(set(checkpoint_dir.iterdir()) - existing_paths))
        return original_grow(*args)

    monkeypatch.setattr(boosting, "_grow", grow_spy)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 2)
    assert len(predict_probabilities(Boosting(trees=6, depth=1), training)) == 3_000
    assert (
        checkpoint_counts == [0, 1, 1, 1, 1, 1]
        and set(checkpoint_dir.iterdir()) <= existing_paths
    )


def test_dense_features_are_serialised_as_arrays(purchases, monkeypatch):
    def require_arrays(features: pa.ChunkedArray, num_numeric: int) -> tuple:
        if pa.types.is_struct(features.type):
            raise TypeError("Dense vectors were sent.")
        return numbers_and_ones(features, num_numeric)

    _, dense_training = classifiers.prepare_training(
        purchases, FeatureSet(("age", "hour"))
    )
    learner = Boosting(trees=2, depth=3, row_share=1.0, feature_share=1.0)
    expected = predict_probabilities(learner, dense_training)
    monkeypatch.setattr(classifiers, "_FEW_ROWS", 0)
    monkeypatch.setattr(boosting, "numbers_and_ones", require_arrays)
    np.testing.assert_allclose(
        predict_probabilities(learner, dense_training), expected, atol=1e-9
    )


def test_scoring_does_not_group_rows_by_decision_path(spark, monkeypatch):
    def build_balanced_tree(low: int, high: int) -> Branch | Leaf:
        if (mid := (low + high) // 2) == low:
            return Leaf(float(low), 1.0)
        return Branch(
            0,
            mid,
            False,
            build_balanced_tree(low, mid),
            build_balanced_tree(mid, high),
            high - low,
        )

    monkeypatch.delattr(trees, "distinct_routes")
    model = TreeModel(
        (Feature("age", "age"),), (build_balanced_tree(0, 700), Leaf(0.5, 1.0))
    )
    scored_df = model.score(spark.range(701).selectExpr("id", "nullif(id, 700) AS age"))
    np.testing.assert_array_equal(
        collect_as_pandas(scored_df, "id").margin - 0.5, [*range(700), 699]
    )


def test_tree_shap_does_not_copy_all_contributions_per_leaf():
    def build_full_tree(feature: int, value: float) -> Branch | Leaf:
        if feature == 6:
            return Leaf(value, 1.0)
        yes = build_full_tree(feature + 1, value)
        no = build_full_tree(feature + 1, value + feature)
        return Branch(feature, 0.5, True, yes, no, 2 * yes.cover)

    tree = build_full_tree(0, 0.0)
    columns = np.random.default_rng(4).random((6, 50_000))
    tracemalloc.start()
    try:
        actual = shapley._tree_contributions(tree, columns, {})
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    for feature, values in enumerate(columns):
        np.testing.assert_allclose(
            actual[feature], feature * ((values >= 0.5) - 0.5), atol=1e-12
        )
    assert peak_bytes < 2 * columns.nbytes
