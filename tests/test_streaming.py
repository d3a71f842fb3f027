"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from riskloom.models.preparation import PURCHASE_INPUTS
from riskloom.operators.summaries import create_small_dataframe
from riskloom.plans import datasets
from riskloom.sources.outputs import OutputFolder
from riskloom.sources.schemas import INPUT_SCHEMAS
from riskloom.streaming import feed, monitors
from riskloom.streaming.runs import Pace
from riskloom.streaming.tables import UpsertTable
from tests import tables
from tests.comparing import (
    assert_same_rows,
    defined,
    get_reference_frame,
    collect_as_pandas,
)


def delete_last_commit(output_dir) -> None:
    """Simulate a crash after the last batch was written but before its checkpoint commit."""
    commit_file = max(output_dir.glob("streams/*/checkpoint/commits/[0-9]"))
    commit_file.with_name(f".{commit_file.name}.crc").unlink()
    commit_file.unlink()


@pytest.mark.parametrize(
    "job, streamed",
    [
        (monitors.stream_ingest_purchases, "purchases"),
        (monitors.stream_country_risk, "purchases"),
        (monitors.stream_device_velocity, "purchases"),
        (monitors.stream_verification_alerts, "new_purchases"),
        (monitors.stream_score_cards, "card_payments"),
    ],
)
def test_handles_late_rows_late_duplicates_and_batch_replay(
    spark, awkward, tmp_path, job, streamed
):
    source_dir = tmp_path / "arrivals"
    output_dir = tmp_path / "output"
    inputs = {name: f"{awkward}/{name}.parquet" for name in INPUT_SCHEMAS} | {
        streamed: str(source_dir)
    }
    rows = defined(awkward, streamed).to_pylist()
    for part in (0, 1):
        tables.write_parquet_file(
            source_dir / f"{part}.parquet", streamed, rows[part::3]
        )
    job(spark, inputs, output_dir, Pace(files_per_batch=1))
    delete_last_commit(output_dir)

    tables.write_parquet_file(source_dir / "2.parquet", streamed, rows[2::3])
    result_df = job(
        spark, inputs, output_dir, Pace(files_per_batch=1, thin_copies=True)
    )
    assert_same_rows(result_df.toArrow(), defined(awkward, job.__name__))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    "job", [monitors.stream_device_velocity, monitors.stream_ingest_purchases]
)
def test_empty_source_dir_produces_empty_table(spark, awkward, tmp_path, job):
    inputs = {"purchases": str(tmp_path), "ip_ranges": f"{awkward}/ip_ranges.parquet"}
    assert job(spark, inputs).isEmpty()


def test_upsert_rewrites_only_affected_partitions_without_duplicates(spark, tmp_path):
    def make_batch(*rows):
        return create_small_dataframe(spark, rows, "day int, name string, total int")

    output = OutputFolder(spark, tmp_path)
    table = UpsertTable(
        output, "totals", make_batch().schema, ["day", "name"], by="day"
    )
    table.upsert(make_batch((1, "a", 1), (2, "a", 1), (2, "b", 1)))
    unaffected_files = set(tmp_path.glob("totals/day=1/*"))
    for batch_df in (
        make_batch((2, "a", 5)),
        make_batch((2, "a", 5)),
        make_batch(),
        make_batch((3, "c", 1)),
    ):
        table.upsert(batch_df)
    assert sorted(table.read().collect()) == [
        (1, "a", 1),
        (2, "a", 5),
        (2, "b", 1),
        (3, "c", 1),
    ]
    assert set(tmp_path.glob("totals/day=1/*")) == unaffected_files
    assert len(list(tmp_path.rglob("*.parquet"))) == 3


def test_first_batch_is_readable_while_stream_is_running(spark, awkward, tmp_path):
    table_dir = tmp_path / "streams" / "country_risk" / "table"
    options = Pace(interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            monitors.stream_country_risk, spark, awkward, tmp_path, options
        )
        try:
            deadline = time.monotonic() + 120
            while not (table_dir.parent / "checkpoint" / "commits" / "0").exists():
                assert time.monotonic() < deadline and not future.done()
                time.sleep(0.2)
            actual = spark.read.parquet(str(table_dir)).toArrow()
            assert not future.done()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(actual, defined(awkward, "stream_country_risk"))


@pytest.mark.parametrize(
    "job", [monitors.stream_device_velocity, monitors.stream_ingest_purchases]
)
def test_deduplicates_within_horizon_without_data_loss(spark, awkward, tmp_path, job):
    source_dir = tmp_path / "arrivals"
    rows = defined(awkward, "purchases").to_pylist()
    for part in (0, 1):
        tables.write_parquet_file(
            source_dir / f"{part}.parquet", "purchases", rows[part::2]
        )
    inputs = {"purchases": str(source_dir), "ip_ranges": f"{awkward}/ip_ranges.parquet"}
    result_df = job(spark, inputs, pace=Pace(files_per_batch=1, horizon="1 day"))
    assert_same_rows(result_df.toArrow(), defined(awkward, job.__name__))


def test_keys_beyond_horizon_are_evicted_from_state(spark, awkward, tmp_path):
    source_dir = tmp_path / "arrivals"
    options = Pace(horizon="1 millisecond")
    inputs = {
        "card_payments": str(source_dir),
        "saved_trees": f"{awkward}/saved_trees.parquet",
    }
    for part, txn_id in enumerate([1, 2, 1]):
        tables.write_parquet_file(
            source_dir / f"{part}.parquet", "card_payments", [{"txn_id": txn_id}] * 2
        )
        scores_df = monitors.stream_score_cards(
            spark, inputs, tmp_path / "output", options
        )
    assert sorted(row.txn_id for row in scores_df.collect()) == [1, 1, 2]


def test_state_eviction_does_not_double_count_users(spark, tmp_path):
    source_dir = tmp_path / "arrivals"
    options = Pace(horizon="1 millisecond")
    for txn_id, device in enumerate("ABA"):
        purchase = {
            "user_id": 1,
            "device_id": device,
            "purchase_time": "2024-01-01 10:00:00",
        }
        tables.write_parquet_file(
            source_dir / f"{txn_id}.parquet",
            "purchases",
            [purchase | {"txn_id": txn_id}],
        )
        inputs = {"purchases": str(source_dir)}
        assert monitors.stream_device_velocity(
            spark, inputs, tmp_path / "output", options
        ).isEmpty()


def run_with_restart(job, spark, input_dir, work_dir):
    """Run the job on the feed's first days, delete the last commit and restart on the full feed."""
    deliveries = defined(input_dir, feed.FEED_INPUT_NAME).to_pylist()
    inputs = {name: f"{input_dir}/{name}.parquet" for name in INPUT_SCHEMAS} | {
        feed.FEED_INPUT_NAME: f"{work_dir}/feed"
    }
    for after_cutoff in (False, True):
        rows = [
            d
            for d in deliveries
            if (d["arrival_time"] > datetime(2024, 7, 3)) == after_cutoff
        ]
        tables.write_parquet_file(
            work_dir / "feed" / f"{after_cutoff}.parquet", feed.FEED_INPUT_NAME, rows
        )
        result_df = job(spark, inputs, work_dir / "output", pace=Pace(days_per_batch=2))
        delete_last_commit(work_dir / "output")
    return result_df


def test_late_duplicates_are_quarantined_and_expired_state_is_evicted(
    spark, awkward, tmp_path
):
    expected = defined(awkward, "stream_ingest_with_horizon")
    result_df = run_with_restart(
        feed.stream_ingest_with_horizon, spark, awkward, tmp_path
    )
    assert_same_rows(result_df.toArrow(), expected)

    first_arrivals = get_reference_frame(
        awkward, "stream_ingest_with_horizon"
    ).arrival_time
    cutoff = max(
        defined(awkward, feed.FEED_INPUT_NAME)["arrival_time"].to_pylist()
    ) - timedelta(hours=24)
    stream_output = OutputFolder(
        spark, tmp_path / "output" / "streams" / "feed_purchases"
    )
    state = collect_as_pandas(stream_output.read("recent_keys"), "txn_id")
    assert list(state.index) == list(first_arrivals.index[first_arrivals >= cutoff])


def test_purchases_are_scored_with_point_in_time_features(spark, awkward, tmp_path):
    actual = collect_as_pandas(
        run_with_restart(feed.stream_count_and_score, spark, awkward, tmp_path),
        "txn_id",
    )
    history_pdf = get_reference_frame(awkward, "purchases")
    feed_pdf = get_reference_frame(awkward, "stream_ingest_with_horizon")
    sorted_pdf = feed_pdf.sort_values(["arrival_time", "delivery_id"])
    for key in ("user_id", "device_id"):
        count_col = key.replace("id", "transaction_count")
        prior_counts = history_pdf[key].value_counts()
        feed_pdf[count_col] = (
            sorted_pdf.groupby(key).cumcount()
            + 1
            + feed_pdf[key].map(prior_counts).fillna(0)
        )
        np.testing.assert_allclose(actual[count_col], feed_pdf[count_col])
    model = datasets.load_saved_model(spark, awkward, "ecommerce")
    features = pa.Table.from_pandas(
        feed_pdf[list(PURCHASE_INPUTS.columns)].reset_index()
    )
    expected = collect_as_pandas(model.score(spark.createDataFrame(features)), "txn_id")
    assert actual.country.equals(feed_pdf.country)
    np.testing.assert_allclose(actual.margin, expected.margin)


def test_feed_scoring_broadcasts_only_ip_ranges(spark, awkward, monkeypatch):
    original_broadcast = broadcast
    broadcast_columns = []

    def record_broadcast(df):
        broadcast_columns.append(df.columns)
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", record_broadcast)
    scores_df = feed.stream_count_and_score(spark, awkward)
    assert scores_df.count() == defined(awkward, "stream_ingest_with_horizon").num_rows
    assert broadcast_columns and all(
        "_country" in columns for columns in broadcast_columns
    )
