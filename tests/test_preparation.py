"""Test the outputs and idempotency of the preparation and exploration jobs."""

import numpy as np
import pyarrow.csv
import pytest

from riskloom import files, limits
from riskloom.models.preparation import PURCHASE_INPUTS
from riskloom.operators.cleaning import get_duplicate_examples
from riskloom.plans import exploration, preparation
from riskloom.sources.inputs import read_input
from riskloom.sources.outputs import OutputFolder
from tests import brute_force
from tests.comparing import (
    assert_same_rows,
    defined,
    get_reference_frame,
    collect_feature_matrix,
)


def test_saved_vectors_contain_all_named_features(spark, awkward, tmp_path):
    preparation.prepare_ecommerce(spark, awkward, tmp_path)
    output = OutputFolder(spark, tmp_path)
    model_input_df = output.read("ecommerce_model_input")
    features = get_reference_frame(awkward, "engineer_features")
    actual = collect_feature_matrix(model_input_df)
    expected = brute_force.build_design_matrix(features, features, PURCHASE_INPUTS)
    np.testing.assert_allclose(actual, expected, atol=1e-12)

    names = [
        row.feature for row in sorted(output.read("ecommerce_feature_names").collect())
    ]
    attributes = model_input_df.schema["features"].metadata["ml_attr"]["attrs"][
        "numeric"
    ]
    assert [attribute["name"] for attribute in attributes] == names
    assert (actual[names.index("source_ads")] == (features.source == "ads")).all()
    assert (actual[names.index("browser")] == features.browser.isna()).all()


def test_encodes_vocabulary_exceeding_summary_row_limit(
    spark, awkward, monkeypatch, cramped
):
    monkeypatch.setattr(limits, "SUMMARY_ROWS", 10)
    for job in (preparation.prepare_ecommerce, preparation.transform_new_purchases):
        assert_same_rows(job(spark, awkward).toArrow(), defined(awkward, job.__name__))


def test_feature_layout_reproduces_design_matrix(spark, awkward):
    features = get_reference_frame(awkward, "engineer_features")
    layout = sorted(preparation.feature_layout(spark, awkward).collect())
    expected = brute_force.build_design_matrix(features, features, PURCHASE_INPUTS)
    assert [slot.position for slot in layout] == list(range(expected.shape[1]))
    for slot in layout:
        column = features[slot.column_name]
        if slot.mean is not None:
            encoded = ((column - slot.mean) / slot.divisor).fillna(0.0)
        else:
            encoded = (
                column.isna() if slot.category is None else column == slot.category
            )
        np.testing.assert_allclose(encoded, expected.iloc[:, slot.position], atol=1e-12)


def test_cleaning_writes_data_quality_reports(spark, awkward, tmp_path):
    preparation.clean_transactions(spark, awkward, tmp_path)
    reports = OutputFolder(spark, tmp_path / "reports" / "ecommerce_cleaning")
    raw = defined(awkward, "purchases").to_pandas()
    typed = defined(awkward, "typed_purchases").to_pandas().query("not is_new")

    missing_counts = (
        reports.read("missing_values").select("column_name", "missing_count").collect()
    )
    assert dict(missing_counts) == {
        name: count for name, count in raw.isna().sum().items() if count
    }
    duplicate_counts = (
        reports.read("repeated_rows").select("stage", "repeated_rows").collect()
    )
    assert dict(duplicate_counts) == {"raw": raw.duplicated().sum(), "cleaned": 0}
    assert dict(reports.read("unreadable_times").collect()) == {
        name: raw[name].count() - typed[name].count()
        for name in ("signup_time", "purchase_time")
    }


def test_duplicate_examples_are_first_duplicates_by_txn_id(spark, awkward):
    examples_df = get_duplicate_examples(read_input(spark, awkward, "purchases"))
    assert_same_rows(
        examples_df.toArrow(), defined(awkward, "duplicate_rows").sort_by("txn_id")[:5]
    )


def test_rerun_from_csv_produces_same_output(spark, small, tmp_path):
    for name in ("purchases", "ip_ranges", "card_payments"):
        pyarrow.csv.write_csv(defined(small, name), tmp_path / f"{name}.csv")
    output = OutputFolder(spark, tmp_path / "output")

    def run_preparation(input_dir: str) -> list:
        summary_df = preparation.prepare_all_datasets(spark, input_dir, output.root)
        purchases_df = output.read("ecommerce_model_input").drop("features")
        return [
            df.toArrow()
            for df in (summary_df, purchases_df, output.read("card_model_input"))
        ]

    for from_tables, from_csv in zip(
        run_preparation(small), run_preparation(str(tmp_path))
    ):
        assert_same_rows(from_csv, from_tables)


def test_feature_table_upsert_is_atomic_and_idempotent(
    spark, awkward, tmp_path, monkeypatch
):
    original_move = files.move

    def fail_before_commit(session, source: str, target: str) -> None:
        if "/_ready/" in target:
            raise InterruptedError
        original_move(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", fail_before_commit)
        preparation.refresh_feature_table(spark, awkward, tmp_path)
    stored_df = OutputFolder(spark, tmp_path).read(preparation.FEATURE_TABLE)
    assert_same_rows(stored_df.toArrow(), defined(awkward, "engineer_features"))

    expected = defined(awkward, "refresh_feature_table")
    merged_df = preparation.refresh_feature_table(spark, awkward, tmp_path)
    assert_same_rows(merged_df.toArrow(), expected)
    rerun_df = preparation.refresh_feature_table(spark, awkward, tmp_path)
    assert_same_rows(
        rerun_df.drop("change_kind").toArrow(), expected.drop_columns("change_kind")
    )


@pytest.mark.parametrize(
    "job, topic, twins",
    [
        (
            exploration.explore_ecommerce,
            "ecommerce_exploration",
            {
                "text_summary": "describe_categorical",
                "value_counts": "value_counts",
                "class_shares": "crosstab_normalized",
                "busiest_countries": "top_countries_by_volume",
            },
        ),
        (
            exploration.explore_card,
            "card_exploration",
            {
                "box_statistics": "card_box_stats",
                "strongest_correlations": "top_correlated_features",
            },
        ),
        (
            exploration.review_features,
            "feature_review",
            {"calendar_counts": "counts_by_class"},
        ),
    ],
)
def test_written_reports_match_standalone_job_references(
    spark, awkward, tmp_path, job, topic, twins
):
    job(spark, awkward, tmp_path)
    reports = OutputFolder(spark, tmp_path / "reports" / topic)
    for report_name, reference_name in twins.items():
        assert_same_rows(
            reports.read(report_name).toArrow(), defined(awkward, reference_name)
        )
