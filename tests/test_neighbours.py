"""Test nearest-neighbour search and SMOTE oversampling against a brute-force pairwise search."""

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext

from riskloom import limits
from riskloom.models.preparation import PURCHASE_INPUTS
from riskloom.operators import neighbours
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.oversampling import oversample
from riskloom.operators.proximity import PointIndex
from riskloom.operators.summaries import create_small_dataframe
from riskloom.plans import resampling
from riskloom.settings import CARD_FEATURES, PURCHASE_NUMERIC_FEATURES
from riskloom.sources.outputs import OutputFolder
from tests import brute_force
from tests.comparing import (
    get_reference_frame,
    collect_as_pandas,
    collect_feature_matrix,
)


def make_points_df(spark, matrix, labels=None):
    rows = [
        (n, labels[n] if labels else 1, list(point)) for n, point in enumerate(matrix)
    ]
    return create_small_dataframe(
        spark, rows, "txn_id bigint, class int, features array<double>"
    )


def synthetic_rows(points_df):
    return oversample(points_df).where("synthetic")


def load_scaled_card_data(input_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    cards = get_reference_frame(input_dir, "card_payments")
    features = cards[list(CARD_FEATURES)]
    return brute_force.standardise(features, features), cards["class"]


def assert_same_neighbours(actual, expected: pd.DataFrame) -> None:
    actual = collect_as_pandas(actual, ["txn_id", "place"])
    assert actual.neighbour_id.to_dict() == expected.neighbour_id.to_dict()
    np.testing.assert_allclose(
        actual.distance, expected.distance.astype(float), atol=1e-9
    )


@pytest.mark.parametrize("many_cells", [False, True])
def test_handles_ties_and_many_duplicate_points(spark, request, many_cells):
    if many_cells:
        request.getfixturevalue("cramped")
    rng = np.random.default_rng(3)
    grid_points = rng.integers(0, 6, (400, 3))
    cauchy_points = rng.standard_cauchy((500, 3))
    matrix = (
        rng.permutation(np.vstack([grid_points, cauchy_points, np.full((450, 3), 2.0)]))
        + 1e4
    )
    actual = nearest_neighbours(make_points_df(spark, matrix))
    assert_same_neighbours(
        actual, brute_force.find_nearest_neighbours(pd.DataFrame(matrix))
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_points_than_neighbours(spark, count):
    matrix = np.arange(2.0 * count).reshape(count, 2)
    actual = nearest_neighbours(make_points_df(spark, matrix))
    assert_same_neighbours(
        actual, brute_force.find_nearest_neighbours(pd.DataFrame(matrix))
    )


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_card_fraud_neighbours_match_brute_force(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    points, labels = load_scaled_card_data(input_dir)
    expected = brute_force.find_nearest_neighbours(points[labels == 1])
    assert_same_neighbours(resampling.minority_neighbours(spark, input_dir), expected)


def test_approximate_neighbours_have_high_recall(spark, medium, cramped):
    frauds = get_reference_frame(medium, "prepare_ecommerce").query("`class` == 1")
    points = frauds[list(PURCHASE_NUMERIC_FEATURES)].fillna(0.0)
    exact = brute_force.find_nearest_neighbours(points)
    actual = collect_as_pandas(
        resampling.approx_minority_neighbours(spark, medium, 0.6), ["txn_id", "place"]
    )
    assert list(actual.index) == list(exact.index)

    txn_ids = actual.index.get_level_values("txn_id")
    assert (actual.groupby(txn_ids).neighbour_id.nunique() == 5).all()
    assert (actual.neighbour_id != txn_ids).all()
    deltas = points.loc[txn_ids].to_numpy() - points.loc[actual.neighbour_id].to_numpy()
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(deltas, axis=1), atol=1e-9
    )
    kth_distance = exact.distance.groupby(txn_ids).transform("max").to_numpy()
    assert (actual.distance <= kth_distance + 1e-9).mean() >= 0.95


@pytest.mark.parametrize("broadcast_bytes", [2**27, 0])
def test_approximate_search_is_independent_of_parallelism(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(limits, "TASK_ROWS", 2_500)
    points_df = make_points_df(spark, np.random.default_rng(4).normal(size=(9_000, 7)))
    results = []
    for cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        results.append(
            collect_as_pandas(
                nearest_neighbours(points_df, reach=0.5), ["txn_id", "place"]
            )
        )
    assert results[0].equals(results[1])


def test_point_index_is_built_once_per_task(spark, monkeypatch):
    build_count = spark.sparkContext.accumulator(0)

    def point_index_spy(points):
        build_count.add(1)
        return PointIndex(points)

    monkeypatch.setattr(neighbours, "PointIndex", point_index_spy)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    points_df = spark.range(0, 25_000, 1, 1).selectExpr(
        "id AS txn_id", "array(double(id)) AS features"
    )
    actual = collect_as_pandas(nearest_neighbours(points_df, count=1), "txn_id")
    assert (
        actual.neighbour_id.tolist() == [1, *range(24_999)] and build_count.value == 1
    )


def make_mixed_feature_matrix(
    num_rows: int, cardinalities: tuple[int, ...]
) -> np.ndarray:
    rng = np.random.default_rng(6)
    indicators = [
        np.eye(size)[rng.zipf(1.5, num_rows) % size, 1:] for size in cardinalities
    ]
    return np.hstack([rng.normal(size=(num_rows, 7)), *indicators])


def test_index_prunes_points_in_other_categories():
    matrix = make_mixed_feature_matrix(30_000, (2, 3, 5, 60))
    index, queries = PointIndex(matrix), matrix[:500]
    candidates = index.boxes.within_reach(queries, np.full(len(queries), 1.3**2))
    comparison_count = sum(
        len(rows) * len(index.members[box]) for box, rows in candidates
    )
    assert comparison_count < 0.15 * len(queries) * len(matrix)


@pytest.mark.parametrize("broadcast_bytes", [2**27, 0])
def test_neighbours_across_rare_categories_are_exact(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(limits, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(limits, "TASK_ROWS", 200)
    monkeypatch.setattr(neighbours, "_SMALLEST_SAMPLE", 0)
    matrix = make_mixed_feature_matrix(1_200, (2, 3, 30))[:, 5:]
    # A feature can look binary in the sample but have other values in the full dataset.
    matrix[:4, 2], matrix[4:6, -1] = [0.49, 0.51, -3.0, 4.0], 9.0
    actual = nearest_neighbours(make_points_df(spark, matrix))
    assert_same_neighbours(
        actual, brute_force.find_nearest_neighbours(pd.DataFrame(matrix))
    )


def test_smote_interpolates_card_payments_between_neighbours(
    spark, awkward, tmp_path, request
):
    points, labels = load_scaled_card_data(awkward)
    actual = collect_as_pandas(
        resampling.smote_oversample(spark, awkward, tmp_path), ["synthetic", "row_no"]
    )
    original = actual.xs(False)
    synthetic = actual.xs(True)
    np.testing.assert_allclose(np.stack(original.features), points, atol=1e-9)
    assert (
        original.base_id.tolist() == list(points.index)
        and original.fraction.isna().all()
    )
    assert list(synthetic.index) == list(range(1, len(labels) - 2 * labels.sum() + 1))
    assert (
        set(synthetic["class"]) == {1}
        and synthetic.fraction.between(0, 1, "left").all()
    )

    knn = brute_force.find_nearest_neighbours(points[labels == 1]).reset_index()
    assert set(zip(synthetic.base_id, synthetic.neighbour_id)) <= set(
        zip(knn.txn_id, knn.neighbour_id)
    )
    base = points.loc[synthetic.base_id].to_numpy()
    neighbour = points.loc[synthetic.neighbour_id].to_numpy()
    interpolated = base + synthetic[["fraction"]].to_numpy() * (neighbour - base)
    np.testing.assert_allclose(np.stack(synthetic.features), interpolated, atol=1e-9)

    balance_df = OutputFolder(spark, tmp_path).read(
        "reports/oversampling/class_balance"
    )
    assert collect_as_pandas(
        balance_df.where("stage = 'after'")
    ).class_percent.tolist() == [50, 50]
    request.getfixturevalue("cramped")
    rerun = collect_as_pandas(
        resampling.smote_oversample(spark, awkward), ["synthetic", "row_no"]
    )
    assert rerun.drop(columns="features").equals(actual.drop(columns="features"))


def test_smote_samples_uniformly_when_class_zero_is_minority(spark):
    points_df = make_points_df(
        spark, np.arange(3_003.0)[:, None], [0] * 3 + [1] * 3_000
    )
    synthetic = collect_as_pandas(synthetic_rows(points_df))
    assert synthetic["class"].tolist() == [0] * 2_997
    fractions_by_pair = synthetic.groupby(["base_id", "neighbour_id"]).fraction
    assert (
        len(fractions_by_pair) == 6 and fractions_by_pair.size().between(420, 580).all()
    )
    assert fractions_by_pair.mean().between(0.45, 0.55).all()


def test_oversampling_requires_two_classes_and_two_minority_rows(spark):
    matrix = np.eye(4)
    assert synthetic_rows(make_points_df(spark, matrix, [0, 0, 1, 1])).isEmpty()
    assert synthetic_rows(make_points_df(spark, matrix, [1, 1, 1, 1])).isEmpty()
    with pytest.raises(ValueError, match="at least two rows of class 1"):
        synthetic_rows(make_points_df(spark, matrix, [0, 0, 0, 1]))


@pytest.mark.parametrize("many_cells", [False, True])
def test_only_training_rows_are_oversampled(
    spark, awkward, tmp_path, request, many_cells
):
    if many_cells:
        request.getfixturevalue("cramped")
    counts = resampling.balanced_training_set(spark, awkward, tmp_path)
    counts = collect_as_pandas(counts, ["split_name", "class"])
    output = OutputFolder(spark, tmp_path)
    features = get_reference_frame(awkward, "engineer_features")
    balanced_df = output.read("balanced_training_set")
    train = collect_feature_matrix(balanced_df.where("NOT synthetic"))
    test = collect_feature_matrix(output.read("test_set"))
    expected = brute_force.build_design_matrix(
        features, features.loc[train.index], PURCHASE_INPUTS
    )
    np.testing.assert_allclose(
        pd.concat([train, test]).sort_index(), expected, atol=1e-9
    )
    assert (
        balanced_df.schema["features"].metadata["ml_attr"]["num_attrs"]
        == train.shape[1]
    )

    synthetic = collect_as_pandas(
        balanced_df.where("synthetic").drop("features"), "row_no"
    )
    base = train.loc[synthetic.base_id].to_numpy()
    neighbour = train.loc[synthetic.neighbour_id].to_numpy()
    interpolated = base + synthetic[["fraction"]].to_numpy() * (neighbour - base)
    np.testing.assert_allclose(
        collect_feature_matrix(balanced_df.where("synthetic"), "row_no"),
        interpolated,
        atol=1e-9,
    )
    knn = brute_force.find_nearest_neighbours(
        train[features["class"][train.index] == 1]
    ).reset_index()
    assert set(zip(synthetic.base_id, synthetic.neighbour_id)) <= set(
        zip(knn.txn_id, knn.neighbour_id)
    )

    assert counts.synthetic_rows.tolist() == [0, 0, 0, len(synthetic)]
    assert counts.written_rows["train"].nunique() == 1
    assert counts.written_rows["test"].sum() == len(test) == len(features) / 5
