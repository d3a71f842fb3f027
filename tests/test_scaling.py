"""Test query plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from riskloom import limits
from riskloom.operators.cleaning import deduplicate, summarise_duplicates_by_stage
from riskloom.operators.geolocation import CountryLookup
from riskloom.operators.groups import (
    distinct_count,
    deduplicate_with_measures,
    least,
    transaction_count,
)
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import number_rows
from riskloom.operators.refresh import upsert_features
from riskloom.operators.skew import repartition_for_parallelism
from riskloom.operators.summaries import collect_summary
from riskloom.plans import (
    countries,
    datasets,
    explanation,
    preparation,
    profiles,
    resampling,
    screening,
)
from riskloom.scratch import materialize
from riskloom.sources.inputs import read_input

ROW_COUNT = 120_000


@pytest.fixture
def plan_of(spark, small, capsys):
    def explain_job(job) -> str:
        job(spark, small).explain("formatted")
        return capsys.readouterr().out

    return explain_job


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return a DataFrame with one hot key in a third of its rows and null keys in another third."""
    monkeypatch.setattr(limits, "TASK_ROWS", 500)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS device"
    return session.range(ROW_COUNT).selectExpr("id AS txn_id", key_expr)


def assert_balanced_and_correct(counts_df) -> None:
    partition_counts_df = counts_df.groupBy(spark_partition_id()).agg(count("n"))
    sizes = [size for _, size in partition_counts_df.collect()]
    assert len(sizes) == 8 and max(sizes) < 1.5 * sum(sizes) / 8
    expected = {ROW_COUNT // 3: ROW_COUNT // 3, 1: ROW_COUNT // 3, None: ROW_COUNT // 3}
    assert dict(counts_df.groupBy("n").count().collect()) == expected


def test_hot_key_counts_are_balanced_across_partitions(skewed):
    duplicated_df = skewed.union(skewed.filter("txn_id < 1000"))
    measures = {"n": transaction_count(per=["device"])}
    assert_balanced_and_correct(deduplicate_with_measures(duplicated_df, measures))


def test_hot_key_join_is_balanced_across_partitions(skewed):
    counts_df = skewed.groupBy("device").agg(count("*").alias("n"))
    assert_balanced_and_correct(lookup_join(skewed, counts_df, ["device"]))


@pytest.mark.parametrize(
    "job",
    [
        countries.geo_mode_differences,
        preparation.engineer_features,
        explanation.score_transactions,
        screening.rule_backtest,
    ],
)
def test_plan_avoids_nested_loop_joins_and_row_wise_udfs(plan_of, job):
    assert not re.search("NestedLoop|Cartesian|BatchEvalPython", plan_of(job))


def test_ip_ranges_are_broadcast_only_below_threshold(plan_of, spark, monkeypatch):
    assert "SortMergeJoin" not in plan_of(countries.geo_range_join)
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 1_000)
    shuffle_plan = plan_of(countries.geo_range_join)
    assert "SortMergeJoin" in shuffle_plan and "BroadcastHashJoin" not in shuffle_plan


def test_one_long_country_name_does_not_inflate_lookup_size(spark, large):
    ranges_df = read_input(spark, large, "ip_ranges")
    long_name_df = ranges_df.union(spark.sql("SELECT 5L, 9L, repeat('x', 2000)"))
    assert (
        CountryLookup.of(long_name_df).size_bytes
        < 1.01 * CountryLookup.of(ranges_df).size_bytes
    )


def test_preview_pushes_down_key_filter(plan_of):
    assert "LessThanOrEqual(txn_id" in plan_of(profiles.preview_purchases)


def test_only_duplicate_rows_are_shuffled_with_all_columns(plan_of):
    plan_tree = plan_of(profiles.duplicate_rows).partition("\n\n")[0]
    assert re.findall(r"- (Exchange|BroadcastHashJoin)", plan_tree) == [
        "Exchange",
        "BroadcastHashJoin",
    ]


def test_small_batch_upsert_scans_table_twice(spark, small):
    features_df = materialize(preparation.engineer_features(spark, small))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    batch_df = datasets.load_geolocated_purchases(spark, small, "new_purchases")
    upsert_features(
        features_df.mapInArrow(count_rows, features_df.schema), batch_df
    ).collect()
    assert rows_read.value == 2 * features_df.count()


def test_scan_prunes_unused_columns(plan_of):
    scans = re.findall(
        r"ReadSchema: struct<(txn_id.*)>", plan_of(countries.top_risky_countries)
    )
    assert scans == ["txn_id:bigint,ip_address:string,class:int"]


def test_stratified_split_adds_no_shuffle_beyond_deduplication(plan_of):
    assert len(re.findall(r"\) Exchange", plan_of(resampling.stratified_split))) == 1


def test_summary_over_row_limit_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(limits, "SUMMARY_ROWS", 10)
    with pytest.raises(ValueError, match="more than 10 labels"):
        collect_summary(spark.range(11), "labels")


def test_feature_engineering_shuffles_purchases_once_per_count(plan_of):
    shuffle_keys = re.findall(
        r"hashpartitioning\(([a-z_]+)", plan_of(preparation.engineer_features)
    )
    assert sorted(shuffle_keys) == ["device_id", "region", "user_id"]


def test_heavily_duplicated_row_is_deduplicated_before_first_shuffle(skewed, capsys):
    duplicated_df = skewed.union(skewed.selectExpr("1L AS txn_id", "1L AS device"))
    counts_df = deduplicate_with_measures(
        duplicated_df, {"n": transaction_count(per=["device"])}
    )
    assert_balanced_and_correct(counts_df)
    counts_df.explain()
    assert re.search(r"WindowGroupLimit .* Partial", capsys.readouterr().out)


def test_measures_are_correct_for_hot_and_regular_keys(skewed):
    df = skewed.selectExpr("*", "nullif(txn_id % 7, 4) AS user")
    user_col = col("user")
    measures = {
        "users": distinct_count("user", ["device"]),
        "low": least(user_col, ["device"]),
    }
    result_df = deduplicate_with_measures(df.union(df), measures)
    actual = result_df.filter("txn_id < 8").select("txn_id", "users", "low").collect()
    hot_key, null_key = (6, 0), (None, None)
    expected = [
        hot_key,
        (1, 1),
        null_key,
        hot_key,
        (0, None),
        null_key,
        hot_key,
        (1, 0),
    ]
    assert [row[1:] for row in sorted(actual)] == expected


def test_salted_join_matches_int_and_bigint_keys(skewed):
    lookup_df = skewed.sparkSession.sql("SELECT int(0) AS device, 'default' AS name")
    assert (
        lookup_join(skewed, lookup_df, ["device"]).filter("name = 'default'").count()
        == ROW_COUNT // 3
    )


def test_summary_over_byte_limit_is_rejected(spark, monkeypatch):
    monkeypatch.setattr(limits, "SUMMARY_BYTES", 1_000)
    with pytest.raises(ValueError, match="labels take more than 1,000 bytes"):
        collect_summary(
            spark.range(2).selectExpr("repeat('x', 600) AS label"), "labels"
        )


def test_country_risks_are_broadcast_only_below_threshold(plan_of, monkeypatch):
    assert "SortMergeJoin" not in plan_of(screening.rule_geo_risk)
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 1_000)
    assert "BroadcastHashJoin" not in plan_of(screening.rule_geo_risk)


@pytest.mark.parametrize("rows, spread", [(2_000, True), (100, False)])
def test_single_partition_is_repartitioned_only_when_large(
    spark, monkeypatch, rows, spread
):
    monkeypatch.setattr(limits, "TASK_ROWS", 1_000)
    cores = spark.sparkContext.defaultParallelism
    result_df = repartition_for_parallelism(spark.range(rows, numPartitions=1), "id")
    assert result_df.select(spark_partition_id()).distinct().count() == (
        cores if spread else 1
    )


def test_repartition_is_skipped_when_parallelism_is_sufficient(spark):
    df = spark.range(ROW_COUNT)
    assert repartition_for_parallelism(df, "id") is df


def test_duplicate_summary_by_stage_shuffles_keys_once(skewed, capsys):
    raw_df = skewed.union(skewed.filter("txn_id < 10"))
    report_df = summarise_duplicates_by_stage(raw_df, deduplicate(raw_df))
    assert report_df.collect() == [
        ("raw", ROW_COUNT + 10, ROW_COUNT, 10),
        ("cleaned", ROW_COUNT, ROW_COUNT, 0),
    ]
    report_df.explain()
    assert capsys.readouterr().out.count("hashpartitioning") == 1


def test_number_rows_handles_too_many_groups_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(limits, "SUMMARY_ROWS", 10)
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 100)
    df = spark.range(300).selectExpr("id", "IF(id < 100, 0, id - id % 4) AS first_id")
    numbered_df = number_rows(df, ["id"], "number", within=["first_id"])
    assert (
        numbered_df.count()
        == numbered_df.filter("number = id - first_id + 1").count()
        == 300
    )
