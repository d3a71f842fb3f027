"""Seeded splits, folds and samples of exact sizes, and the weights that offset class imbalance.

Assignments are determined by the row keys and the seed, so they are independent of partitioning and
stable across task retries. Keys must be unique bigints.
"""

import math
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from riskloom import limits
from riskloom.functions.draws import random_long
from riskloom.operators.dealing import SplitSizes, assign_stratified_splits
from riskloom.operators.ordering import number_rows, top_n
from riskloom.settings import NUM_FOLDS, FRAUD, KEY, LABEL, LEGIT, SEED, TEST_FRACTION


def class_counts(rows: DataFrame) -> Counter[int]:
    """Count the rows of each class; an absent class has a count of 0."""
    return Counter(dict(rows.groupBy(LABEL).count().collect()))


def balanced_weight(counts: Counter[int]) -> Column:
    """Return row weights that give each class equal total weight and sum to the row count."""
    weights = {
        label: counts.total() / (len(counts) * size) for label, size in counts.items()
    }
    return _value_by_class(weights).cast("double")


def positive_weight(counts: Counter[int]) -> Column:
    """Weight fraudulent rows by the legitimate-to-fraud ratio, and all other rows by 1."""
    return _value_by_class({LEGIT: 1.0, FRAUD: counts[LEGIT] / max(counts[FRAUD], 1)})


def with_split(
    rows: DataFrame, test_share: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split_name`` ('train' or 'test', stratified by label) and ``class_test_rows``."""

    def compute_sizes(counts: Counter[int]) -> SplitSizes:
        test_rows = math.ceil(counts.total() * test_share)
        fraud_rate = Fraction(counts[FRAUD], max(counts.total(), 1))
        test_frauds = math.floor(test_rows * fraud_rate + Fraction(1, 2))
        test_counts = {LEGIT: test_rows - test_frauds, FRAUD: test_frauds}
        return {
            label: [size, counts[label] - size] for label, size in test_counts.items()
        }

    split_idx, split_sizes = assign_stratified_splits(
        rows, col(LABEL), compute_sizes, random_long(KEY, "split", seed)
    )
    class_test_rows = _value_by_class(
        {label: sizes[0] for label, sizes in split_sizes.items()}
    )
    return rows.withColumns(
        {
            "split_name": when(split_idx == 0, "test").otherwise("train"),
            "class_test_rows": class_test_rows.cast("bigint"),
        }
    )


def split_train_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test DataFrames from the output of ``with_split``."""
    is_test = col("split_name") == "test"
    return split_df.filter(~is_test), split_df.filter(is_test)


def with_fold(rows: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED) -> DataFrame:
    """Add a zero-based stratified ``fold``; sizes differ by at most one, per class and overall."""

    def compute_sizes(counts: Counter[int]) -> SplitSizes:
        fold_sizes, offset = {}, 0
        for label, size in sorted(counts.items()):
            fold_sizes[label] = [
                len(range((fold - offset) % folds, size, folds))
                for fold in range(folds)
            ]
            offset += size
        return fold_sizes

    fold_idx, _ = assign_stratified_splits(
        rows, col(LABEL), compute_sizes, random_long(KEY, "fold", seed)
    )
    return rows.withColumn("fold", fold_idx)


def with_undersample_flag(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Flag as ``kept`` the minority class and equally many majority rows (``kept_per_class``)."""

    def compute_sizes(counts: Counter[int]) -> SplitSizes:
        minority_count = min(counts[LEGIT], counts[FRAUD])
        return {
            label: [minority_count, counts[label] - minority_count]
            for label in (LEGIT, FRAUD)
        }

    split_idx, split_sizes = assign_stratified_splits(
        rows, col(LABEL), compute_sizes, random_long(KEY, "undersample", seed)
    )
    rows_per_class = lit(split_sizes[FRAUD][0]).cast("bigint")
    return rows.withColumns({"kept": split_idx == 0, "kept_per_class": rows_per_class})


def sample(rows: DataFrame, count: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``count`` rows, or all if there are fewer, numbered by ``draw_no`` from 1."""
    sort_key = random_long(KEY, "sample", seed)
    # Top-N sends every task's candidates to a single task, so large samples count rows first.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if count <= limits.TOP_ROWS and count * num_partitions <= limits.SUMMARY_ROWS:
        return top_n(rows, count, sort_key).selectExpr(
            "* EXCEPT (place)", "bigint(place) AS draw_no"
        )

    def compute_sizes(counts: Counter[int]) -> SplitSizes:
        return {0: [min(count, counts[0]), max(counts[0] - count, 0)]}

    split_idx, _ = assign_stratified_splits(rows, lit(0), compute_sizes, sort_key)
    return number_rows(rows.filter(split_idx == 0), [sort_key], "draw_no")


def _value_by_class(values: Mapping[int, float]) -> Column:
    return when(col(LABEL) == FRAUD, values.get(FRAUD)).otherwise(values.get(LEGIT))
