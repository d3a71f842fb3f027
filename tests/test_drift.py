"""Test the population stability index (PSI) against hand-calculated values."""

import math

import pytest

from riskloom.operators.drift import population_stability_index
from riskloom.operators.summaries import create_small_dataframe

BASELINE_ROWS = [(1.0, "Ads"), (1.0, "Ads"), (2.0, ""), (math.nan, None)]


def compute_drift_by_feature(
    spark, baseline: list[tuple], current: list[tuple]
) -> dict[str, tuple]:
    dfs = [
        create_small_dataframe(spark, rows, "age double, source string")
        for rows in (baseline, current)
    ]
    drift_df = population_stability_index(*dfs, ["age"], ["source"])
    return {row.feature: row[1:] for row in drift_df.collect()}


def test_same_distribution_in_larger_table_has_no_drift(spark):
    no_drift = (0.25, 0.25, 0.0, 0.0, False)
    assert compute_drift_by_feature(spark, BASELINE_ROWS, BASELINE_ROWS * 3) == {
        "age": no_drift,
        "source": no_drift,
    }


def test_detects_drift_when_new_category_replaces_nulls(spark):
    actual = compute_drift_by_feature(
        spark, BASELINE_ROWS * 2, [*BASELINE_ROWS[:3], (None, "Mail")] * 2
    )
    psi_per_bin = (2 / 8 - 0.5 / 8) * math.log(2 / 0.5)
    assert actual["source"] == (0.25, 0.0, 0.25, pytest.approx(2 * psi_per_bin), True)
    assert actual["age"] == (0.25, 0.25, 0.0, 0.0, False)


def test_psi_is_null_when_either_input_is_empty(spark):
    assert set(compute_drift_by_feature(spark, BASELINE_ROWS, []).values()) == {
        (0.25, None, None, None, False)
    }
    assert set(compute_drift_by_feature(spark, [], BASELINE_ROWS).values()) == {
        (None, 0.25, 0.75, None, False)
    }
