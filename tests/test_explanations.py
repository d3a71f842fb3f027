"""Test SHAP contributions and summaries against a brute-force enumeration of all coalitions."""

import random
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.models.preparation import PURCHASE_INPUTS, FeatureSet
from riskloom.models.shapley import base_value, with_contributions
from riskloom.models.trees import TreeModel
from riskloom.plans import explanation
from riskloom.settings import CARD_FEATURES
from riskloom.sources.outputs import OutputFolder
from tests import brute_force, tables
from tests.comparing import defined, get_reference_frame, collect_as_pandas


class ExpectedExplanation(NamedTuple):
    rows: pd.DataFrame
    contributions: pd.DataFrame
    base: float
    gains: pd.Series

    @property
    def ranking(self) -> pd.Series:
        return sort_descending(self.contributions.abs().mean())


def sort_descending(scores: pd.Series) -> pd.Series:
    return scores.sort_index().sort_values(ascending=False, kind="stable")


@pytest.fixture(scope="module")
def truths(awkward) -> dict[str, ExpectedExplanation]:
    def build_reference(model: str, source: str) -> ExpectedExplanation:
        nodes = defined(awkward, "saved_trees").to_pandas().query(f"model == '{model}'")
        rows = get_reference_frame(awkward, source)
        gains = nodes[~nodes.is_leaf].groupby("feature").gain
        return ExpectedExplanation(
            rows,
            *brute_force.compute_shapley_values(nodes, rows),
            sort_descending(gains.mean()),
        )

    sources = {"card": "card_payments", "ecommerce": "engineer_features"}
    return {model: build_reference(model, source) for model, source in sources.items()}


@pytest.mark.parametrize("depth", [0, 1, 9])
def test_contributions_match_brute_force_at_any_depth(spark, depth):
    names = tuple("abcdefg")
    nodes = tables.make_random_trees(
        random.Random(5), "m", dict.fromkeys(names, [1.0, 2.0]), 3, depth
    )
    values = np.random.default_rng(5).choice([0.0, 1.0, 2.0, np.nan], (30, len(names)))
    rows = pd.DataFrame(values, columns=names).assign(txn_id=range(30))
    nodes_df = spark.createDataFrame(pa.Table.from_pylist(nodes))
    model = TreeModel.load(nodes_df, "m", FeatureSet(names))
    actual = collect_as_pandas(
        with_contributions(model.score(spark.createDataFrame(rows)), model), "txn_id"
    )

    expected, base = brute_force.compute_shapley_values(pd.DataFrame(nodes), rows)
    assert base_value(model) == pytest.approx(base)
    np.testing.assert_allclose(np.stack(actual.contributions), expected, atol=1e-12)
    np.testing.assert_allclose(actual.margin, base + expected.sum(axis=1), atol=1e-12)


def test_tree_shap_returns_contributions_for_all_card_features(spark, awkward, truths):
    reference = truths["card"]
    features = list(CARD_FEATURES)
    actual = collect_as_pandas(
        explanation.tree_shap(spark, awkward), ["txn_id", "feature"]
    ).unstack()
    expected = reference.contributions.reindex(columns=features, fill_value=0.0)
    np.testing.assert_allclose(actual.contribution[features], expected, atol=1e-12)
    np.testing.assert_array_equal(
        actual.feature_value[features], reference.rows[features]
    )
    np.testing.assert_allclose(actual.base_value, reference.base)


def test_saved_model_contributions_sum_to_margin(spark, medium):
    by_txn = collect_as_pandas(explanation.tree_shap(spark, medium)).groupby("txn_id")
    margins = get_reference_frame(medium, "stream_score_cards").margin
    totals = by_txn.contribution.sum() + by_txn.base_value.max()
    np.testing.assert_allclose(totals, margins, atol=1e-9)


@pytest.mark.parametrize(
    "model, job",
    [
        ("card", explanation.shap_direction),
        ("ecommerce", explanation.purchase_shap_direction),
    ],
)
def test_contribution_distribution_and_direction(spark, awkward, truths, model, job):
    reference = truths[model]
    actual = collect_as_pandas(job(spark, awkward), "place")
    order = list(reference.ranking.index)
    assert actual.feature.tolist() == order
    np.testing.assert_allclose(actual.mean_abs_contribution, reference.ranking)
    percentiles = reference.contributions[order].quantile([0.05, 0.5, 0.95]).T
    np.testing.assert_allclose(actual[["p05", "p50", "p95"]], percentiles, atol=1e-12)
    values = {
        name: brute_force.get_feature_values(reference.rows, name) for name in order
    }
    correlations = reference.contributions.corrwith(
        pd.DataFrame(values, reference.rows.index)
    )[order]
    np.testing.assert_allclose(actual.value_correlation, correlations, atol=1e-9)


@pytest.mark.parametrize(
    "model, job",
    [
        ("ecommerce", explanation.shap_global_importance),
        ("card", explanation.card_shap_importance),
    ],
)
def test_importance_is_exact_on_all_rows(spark, awkward, truths, model, job):
    reference = truths[model]
    actual = collect_as_pandas(job(spark, awkward), "place")
    assert (
        actual.feature.tolist() == list(reference.ranking.index) and actual.shown.all()
    )
    np.testing.assert_allclose(actual.mean_abs_contribution, reference.ranking)


def test_ranking_uses_all_rows_and_shows_only_top_features(spark, medium):
    ranking = collect_as_pandas(
        explanation.card_shap_importance(spark, medium), "place"
    )
    assert set(ranking.row_count) == {len(get_reference_frame(medium, "card_payments"))}
    assert len(ranking) > 15 and list(ranking.index[ranking.shown]) == list(
        range(1, 16)
    )
    top_features = collect_as_pandas(explanation.shap_direction(spark, medium), "place")
    assert top_features.feature.tolist() == ranking.feature.tolist()[:15]

    by_gain = (
        defined(medium, "gain_importance").to_pandas().query("model == 'card'").feature
    )
    agreement = explanation.importance_agreement(spark, medium).first()
    assert agreement.shared_top_ten == len(
        set(by_gain) & set(ranking.feature.iloc[:10])
    )
    assert agreement.feature_count == len(ranking)


def test_sampled_importance_is_within_sampling_error(spark, awkward, truths):
    reference = truths["ecommerce"]
    sampled = collect_as_pandas(
        explanation.shap_global_importance(spark, awkward, sample_rows=100), "feature"
    )
    assert set(sampled.sample_rows) == {100}
    standard_error = reference.contributions.abs().std() / 10
    assert (
        (sampled.mean_abs_contribution - reference.ranking).abs() < 5 * standard_error
    ).all()


def test_ranking_agreement(spark, awkward, truths):
    reference = truths["card"]
    actual = explanation.importance_agreement(spark, awkward).first()
    assert actual.feature_count == actual.shared_top_ten == len(reference.gains)
    assert actual.spearman == pytest.approx(
        reference.gains.rank().corr(reference.ranking.rank())
    )


def test_one_hot_contributions_are_summed_per_input_column(spark, awkward, truths):
    contributions = truths["ecommerce"].contributions
    input_contributions = pd.DataFrame(
        {
            c: contributions.filter(regex=f"^{c}").sum(axis=1)
            for c in PURCHASE_INPUTS.columns
        }
    )
    explanations = collect_as_pandas(
        explanation.explain_purchases(spark, awkward), "txn_id"
    )
    np.testing.assert_allclose(explanations.pop("base_value"), truths["ecommerce"].base)
    pd.testing.assert_frame_equal(explanations, input_contributions, rtol=0, atol=1e-12)

    expected = sort_descending(input_contributions.abs().mean())
    actual = collect_as_pandas(explanation.top_drivers(spark, awkward), "place")
    assert actual.driver.tolist() == list(expected.index[:5])
    np.testing.assert_allclose(actual.mean_abs_contribution, expected[:5])
    np.testing.assert_allclose(actual.driver_share, expected[:5] / expected.sum())


@pytest.mark.parametrize(
    "model, job",
    [
        ("ecommerce", explanation.local_explanations),
        ("card", explanation.card_local_explanations),
    ],
)
def test_explains_most_confident_prediction_per_outcome(
    spark, awkward, truths, model, job
):
    reference = truths[model]
    margins = (reference.base + reference.contributions.sum(axis=1)).round(9)
    is_flagged = margins > 0
    is_fraud = reference.rows["class"] == 1
    cases = {
        "true_positive": margins[is_flagged & is_fraud].idxmax(),
        "false_positive": margins[is_flagged & ~is_fraud].idxmax(),
        "false_negative": margins[~is_flagged & is_fraud].idxmin(),
    }
    actual = collect_as_pandas(job(spark, awkward), ["outcome", "place"])
    assert len(actual) == 15
    for outcome, txn_id in cases.items():
        outcome_rows = actual.loc[outcome]
        contributions = reference.contributions.loc[txn_id]
        top_features = list(sort_descending(contributions.abs()).index[:5])
        assert (
            set(outcome_rows.txn_id) == {txn_id}
            and outcome_rows.feature.tolist() == top_features
        )
        np.testing.assert_allclose(
            outcome_rows.contribution, contributions[top_features], atol=1e-12
        )
        values = [
            brute_force.get_feature_values(reference.rows.loc[[txn_id]], name)[0]
            for name in top_features
        ]
        np.testing.assert_array_equal(outcome_rows.feature_value, values)


def test_ranks_features_and_writes_reports_for_both_models(
    spark, awkward, truths, tmp_path
):
    actual = collect_as_pandas(
        explanation.explain_saved_models(spark, awkward, tmp_path), ["model", "feature"]
    )
    for model, reference in truths.items():
        by_gain = actual.loc[model].sort_values("gain_place").gain_share
        assert list(by_gain.index) == list(reference.gains.index)
        np.testing.assert_allclose(by_gain, reference.gains / reference.gains.sum())
        by_contribution = (
            actual.loc[model].sort_values("contribution_place").mean_abs_contribution
        )
        assert list(by_contribution.index) == list(reference.ranking.index)
        np.testing.assert_allclose(by_contribution, reference.ranking)
        reports = OutputFolder(spark, tmp_path / "reports" / f"{model}_explanation")
        for report in ("top_by_gain", "top_by_contribution", "contribution_spread"):
            assert reports.read(report).count() == len(reference.gains)


def test_unknown_feature_or_missing_model_raises(spark, tmp_path):
    nodes = tables.make_random_trees(
        random.Random(6), "ecommerce", {"shoe_size": [40.0]}, 2, 1
    )
    input_dir = tables.write_tables(tmp_path, saved_trees=nodes)
    with pytest.raises(ValueError, match="'shoe_size', which the data lacks"):
        explanation.explain_saved_models(spark, input_dir)
    with pytest.raises(ValueError, match="no saved model named 'card'"):
        explanation.tree_shap(spark, input_dir)


def test_shap_dependence_aggregates_by_feature_decile(spark, awkward, truths):
    reference = truths["card"]
    actual = collect_as_pandas(explanation.shap_dependence(spark, awkward))
    assert set(actual.feature) == set(reference.contributions)
    for feature, deciles in (
        actual.fillna({"decile": -1}).sort_values("decile").groupby("feature")
    ):
        values = reference.rows[feature]
        bin_index = sum(values > values.quantile(i / 10) for i in range(1, 10))
        decile = bin_index.where(values.notna(), -1)
        value_stats = values.groupby(decile).agg(["size", "min", "max"])
        contribution_stats = (
            reference.contributions[feature].groupby(decile).agg(["mean", "min", "max"])
        )
        expected = np.column_stack([value_stats.index, value_stats, contribution_stats])
        np.testing.assert_allclose(
            deciles.drop(columns="feature"), expected, atol=1e-12
        )
