"""Test that splits, folds and samples are exactly sized, unbiased and partition-independent."""

import pandas as pd
import pytest

from riskloom.operators import sampling
from riskloom.plans import resampling
from riskloom.sources.outputs import OutputFolder
from tests.comparing import get_reference_frame, collect_as_pandas


def make_labelled_df(spark, row_count: int, fraud_count: int):
    return spark.range(row_count).selectExpr(
        "7 * id - 50 AS txn_id", f"int(id < {fraud_count}) AS class"
    )


@pytest.mark.parametrize(
    "rows, frauds, test_legit, test_frauds",
    [
        (100, 10, 18, 2),
        (20, 7, 3, 1),
        (8, 2, 1, 1),
        (1, 0, 1, 0),
        (6, 6, 0, 2),
        (0, 0, 0, 0),
        (3_000_001, 1_000, 599_801, 200),
    ],
)
def test_split_sizes_are_exact(spark, rows, frauds, test_legit, test_frauds):
    train_df, test_df = sampling.split_train_test(
        sampling.with_split(make_labelled_df(spark, rows, frauds))
    )
    counts = sampling.class_counts(test_df)
    assert (counts[0], counts[1]) == (test_legit, test_frauds)
    assert train_df.count() == rows - counts.total()


@pytest.mark.parametrize("rows, frauds", [(1_006, 103), (9, 4), (3, 1), (12, 0)])
def test_fold_sizes_differ_by_at_most_one(spark, rows, frauds):
    folds = collect_as_pandas(sampling.with_fold(make_labelled_df(spark, rows, frauds)))
    sizes = pd.crosstab(folds.fold, folds["class"]).reindex(range(5), fill_value=0)
    sizes["both"] = sizes.sum(axis=1)
    assert sizes["both"].sum() == rows
    assert (sizes.max() - sizes.min() <= 1).all()


@pytest.mark.parametrize("assign", [sampling.with_split, sampling.with_fold])
def test_assignment_depends_on_seed_not_partitioning(spark, assign):
    df = make_labelled_df(spark, 2_000, 150)
    baseline = collect_as_pandas(assign(df), "txn_id")
    assert baseline.equals(collect_as_pandas(assign(df.repartition(13)), "txn_id"))
    assert not baseline.equals(collect_as_pandas(assign(df, seed=43), "txn_id"))


def test_splits_and_folds_are_uniformly_distributed(spark, medium):
    split = collect_as_pandas(resampling.stratified_split(spark, medium), "txn_id")
    folds = collect_as_pandas(resampling.stratified_kfold(spark, medium), "txn_id")
    labels = get_reference_frame(medium, "purchases")["class"]
    assert split["class"].equals(labels) and folds["class"].equals(labels)
    is_test = split.split_name == "test"
    assert (split.class_test_rows == is_test.groupby(labels).transform("sum")).all()
    id_decile = pd.qcut(split.index, 10, labels=False)
    assert is_test.groupby(id_decile).mean().between(0.16, 0.24).all()
    assert is_test.groupby(folds.fold).mean().between(0.17, 0.23).all()
    assert folds.fold.groupby(id_decile).mean().between(1.85, 2.15).all()


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_samples_are_numbered_without_gaps(spark, request, tables):
    if tables == "awkward":
        request.getfixturevalue("cramped")
    input_dir = request.getfixturevalue(tables)
    samples = collect_as_pandas(
        resampling.sample_n(spark, input_dir), ["dataset", "txn_id"]
    )
    for dataset, table in {"ecommerce": "purchases", "card": "card_payments"}.items():
        labels = get_reference_frame(input_dir, table)["class"]
        sample = samples.loc[dataset]
        assert sorted(sample.draw_no) == list(range(1, min(2_000, len(labels)) + 1))
        assert sample["class"].equals(labels[sample.index])
        assert labels.index.isin(sample.index)[::2].sum() == pytest.approx(
            len(sample) / 2, rel=0.1
        )


def test_undersampling_writes_balanced_classes(spark, awkward, tmp_path):
    flagged = collect_as_pandas(
        resampling.undersample(spark, awkward, tmp_path), "txn_id"
    )
    purchases = get_reference_frame(awkward, "purchases")
    fraud_count = purchases["class"].sum()
    assert flagged.groupby("class").kept.sum().tolist() == [fraud_count, fraud_count]
    assert set(flagged.kept_per_class) == {fraud_count}

    output = OutputFolder(spark, tmp_path)
    assert collect_as_pandas(output.read("undersampled_purchases"), "txn_id").equals(
        purchases[flagged.kept]
    )
    balance = collect_as_pandas(
        output.read("reports/undersampling/class_balance"), ["stage", "class"]
    )
    assert balance.row_count.tolist() == [
        fraud_count,
        fraud_count,
        len(purchases) - fraud_count,
        fraud_count,
    ]


def test_undersampling_single_class_keeps_no_rows(spark):
    flagged = collect_as_pandas(
        sampling.with_undersample_flag(make_labelled_df(spark, 5, 0))
    )
    assert flagged.kept.tolist() == [False] * 5 and set(flagged.kept_per_class) == {0}
