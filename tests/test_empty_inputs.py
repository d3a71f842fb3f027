"""Test that jobs without a reference SQL query handle empty transaction inputs."""

import pytest

from riskloom.plans import explanation, profiles, resampling


@pytest.mark.parametrize(
    "job",
    [
        profiles.approx_quartiles,
        profiles.approx_density_curves,
        resampling.stratified_kfold,
        resampling.sample_n,
        resampling.undersample,
        resampling.approx_minority_neighbours,
        resampling.smote_oversample,
        explanation.tree_shap,
        explanation.shap_direction,
        explanation.shap_dependence,
        explanation.local_explanations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_empty_training_and_test_sets_report_zero_counts(spark, empty):
    counts = resampling.balanced_training_set(spark, empty).collect()
    assert [row[2:] for row in counts] == [(0, 0, 0)] * 4


def test_saved_model_features_are_ranked_by_gain_on_empty_input(spark, empty):
    ranking = explanation.explain_saved_models(spark, empty).collect()
    assert sum(row.gain_share for row in ranking) == pytest.approx(2)
    assert {row.mean_abs_contribution for row in ranking} == {None}
