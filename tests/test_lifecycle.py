"""Test boosted model explanation, export, backtesting and retraining, and the review queue."""

import numpy as np
import pandas as pd
import pytest
from riskloom.models.classifiers import Boosting
from riskloom.plans import explanation, screening
from tests import tables
from tests.comparing import get_reference_frame, collect_as_pandas

SMALL_BOOSTING_LEARNER = Boosting(trees=6)


@pytest.mark.parametrize("shuffled", [False, True])
def test_review_queue_matches_individual_checks(
    spark, awkward, tmp_path, request, shuffled
):
    input_tables = tables.make_edge_case_tables()
    new_txn_ids = sorted({row["txn_id"] for row in input_tables["new_purchases"]})
    unchanged_rows = [
        row for row in input_tables["purchases"] if row["txn_id"] not in new_txn_ids
    ]
    input_tables["purchases"] = unchanged_rows + input_tables["new_purchases"]
    merged_dir = tables.write_tables(tmp_path, **input_tables)
    margins = get_reference_frame(merged_dir, "score_transactions").margin
    flags = {
        "model_alert": margins > 0,
        "fast_signup": get_reference_frame(
            merged_dir, "rule_fast_signup"
        ).needs_verification,
        "device_velocity": get_reference_frame(
            merged_dir, "rule_device_velocity"
        ).flagged,
        "geo_risk": get_reference_frame(awkward, "rule_geo_risk").escalate,
    }
    expected = pd.DataFrame({name: flag[new_txn_ids] for name, flag in flags.items()})
    explanations_df = explanation.explain_purchases(spark, merged_dir).drop(
        "base_value"
    )
    contributions = collect_as_pandas(explanations_df, "txn_id").round(9)

    if shuffled:
        request.getfixturevalue("cramped")
    queue = collect_as_pandas(screening.build_review_queue(spark, awkward), "txn_id")
    assert queue[list(flags)].equals(expected[expected.any(axis=1)])
    np.testing.assert_allclose(queue.margin, margins[queue.index])
    assert (
        queue.place == queue.margin.round(9).rank(method="first", ascending=False)
    ).all()
    for txn_id, reasons in queue.reasons.items():
        risk_factors = sorted(
            (-value, name)
            for name, value in contributions.loc[txn_id].items()
            if value > 0
        )
        assert list(reasons) == [name for _, name in risk_factors[:3]]
