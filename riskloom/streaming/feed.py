"""Streaming jobs for the purchase feed, where a purchase may be redelivered with different values.

The first delivery of each purchase, by arrival order, is kept. Duplicates are detected no matter
how late they arrive, so results do not depend on micro-batch boundaries or restarts.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    make_dt_interval,
    row_number,
    struct,
    zeroifnull,
)

from riskloom.functions.times import SECONDS_PER_HOUR
from riskloom.operators.cleaning import parse_purchases
from riskloom.operators.features import COUNT_FEATURE_KEYS, with_time_features
from riskloom.operators.geolocation import CountryLookup
from riskloom.operators.joins import estimate_table_bytes, lookup_join
from riskloom.operators.ordering import number_rows
from riskloom.operators.summaries import create_small_dataframe
from riskloom.plans import datasets
from riskloom.scratch import materialize
from riskloom.settings import KEY
from riskloom.sources import schemas
from riskloom.sources.inputs import Inputs, read_input
from riskloom.streaming.runs import Pace, StreamRun
from riskloom.streaming.tables import BatchPartitionedTable

FEED_INPUT_NAME = "purchase_feed"

_RECENT_KEYS_TABLE = "recent_keys"
_ARRIVAL_COLUMNS = ("arrival_time", "delivery_id")
_SCORES_SCHEMA = f"""{KEY} bigint, country string, user_transaction_count bigint,
    device_transaction_count bigint, margin double, probability double, prediction int,
    user_id bigint, device_id string"""


def stream_ingest_with_horizon(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    horizon_hours: float = 24.0,
    pace: Pace = Pace(),
) -> DataFrame:
    """Ingest each purchase's first delivery and quarantine duplicates arriving after the horizon.

    The ``recent_keys`` state table holds only keys still within the deduplication horizon. All
    other keys are looked up in the output table, so a late duplicate is never ingested.
    """
    run = StreamRun(spark, "feed_purchases", output_dir, pace)
    lookup = datasets.load_country_lookup(spark, inputs).stored()
    feed_ddl = schemas.INPUT_SCHEMAS[FEED_INPUT_NAME].toDDL()
    empty_cleaned_df = _clean_deliveries(
        create_small_dataframe(spark, [], feed_ddl), lookup
    )
    table = BatchPartitionedTable(run.output, "table", empty_cleaned_df.schema.toDDL())
    quarantine = BatchPartitionedTable(run.output, "quarantine", feed_ddl)
    horizon = make_dt_interval(secs=lit(horizon_hours * SECONDS_PER_HOUR))

    def ingest_batch(batch_df: DataFrame, batch_no: int) -> None:
        ingested_keys = table.read(before=batch_no).select(
            KEY, _arrival_order_key().alias("first")
        )
        recent_keys = (
            run.output.read(_RECENT_KEYS_TABLE)
            if run.output.has(_RECENT_KEYS_TABLE)
            else ingested_keys.limit(0)
        )
        batch_keys = materialize(
            batch_df.groupBy(KEY).agg(F.min(_arrival_order_key()).alias("first"))
        )
        unmatched_keys = materialize(batch_keys.join(recent_keys, KEY, "left_anti"))
        candidates_df = batch_keys.union(
            recent_keys.join(batch_keys, KEY, "left_semi")
        ).union(_filter_by_keys(ingested_keys, unmatched_keys))
        first_arrivals = materialize(
            candidates_df.groupBy(KEY).agg(F.min("first").alias("first"))
        )

        size_bytes = estimate_table_bytes(first_arrivals)
        joined_df = lookup_join(
            batch_df, first_arrivals, [KEY], size_bytes, spread_by="delivery_id"
        )
        expires_at = col("first.arrival_time") + horizon
        table.add(
            batch_no,
            lambda: _clean_deliveries(
                joined_df.filter(_arrival_order_key() == col("first")), lookup
            ),
        )
        quarantine.add(
            batch_no, lambda: joined_df.filter(col("arrival_time") > expires_at)
        )
        max_arrival_time = batch_df.agg(F.max("arrival_time")).scalar()
        run.output.write(
            _RECENT_KEYS_TABLE,
            recent_keys.union(first_arrivals)
            .filter(expires_at >= max_arrival_time)
            .distinct(),
        )

    run.follow(inputs, FEED_INPUT_NAME, _ARRIVAL_COLUMNS, ingest_batch)
    late_duplicate_counts = (
        quarantine.read().groupBy(KEY).agg(count("*").alias("overdue_copies"))
    )
    return (
        table.read()
        .join(late_duplicate_counts, KEY, "left")
        .fillna({"overdue_copies": 0})
    )


def stream_count_and_score(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score each incoming purchase using running purchase counts for its user and device.

    Counts are seeded from the labelled purchases and resume from the last scored row for the same
    user or device, so the output table is the only state. A batch's keys and counts grow with the
    feed, so they are shuffled and never broadcast.
    """
    run = StreamRun(spark, "feed_scores", output_dir, pace)
    lookup = datasets.load_country_lookup(spark, inputs).stored()
    model = datasets.load_saved_model(spark, inputs, datasets.ECOMMERCE)
    table = BatchPartitionedTable(run.output, "table", _SCORES_SCHEMA)
    history_df = read_input(spark, inputs, "purchases")
    initial_counts = {
        name: materialize(history_df.groupBy(key).agg(count_distinct(KEY).alias(name)))
        for name, key in COUNT_FEATURE_KEYS.items()
    }

    def score_new_purchases(
        batch_df: DataFrame, previous_scores: DataFrame
    ) -> DataFrame:
        delivery_rank = row_number().over(
            Window.partitionBy(KEY).orderBy(*_ARRIVAL_COLUMNS)
        )
        first_deliveries = batch_df.withColumn("copy_no", delivery_rank).filter(
            "copy_no = 1"
        )
        already_scored_df = _filter_by_keys(previous_scores, batch_df).hint("merge")
        new_purchases = materialize(
            first_deliveries.join(already_scored_df, KEY, "left_anti")
        )
        features = _clean_deliveries(new_purchases, lookup)
        for name, key in COUNT_FEATURE_KEYS.items():
            previous_counts = initial_counts[name].union(
                previous_scores.select(key, name)
            )
            counts = _continue_running_counts(
                new_purchases, previous_counts, key, name
            ).hint("merge")
            features = features.join(counts, KEY, "left")
        return model.score(features)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        table.add(
            batch_no, lambda: score_new_purchases(batch_df, table.read(before=batch_no))
        )

    run.follow(inputs, FEED_INPUT_NAME, _ARRIVAL_COLUMNS, process_batch)
    return table.read().drop(*COUNT_FEATURE_KEYS.values())


def _arrival_order_key() -> Column:
    return struct(*_ARRIVAL_COLUMNS)


def _clean_deliveries(deliveries: DataFrame, lookup: CountryLookup) -> DataFrame:
    value_columns = [
        name.replace("ip_address", "ip_address_int")
        for name in schemas.PURCHASES.names[1:]
    ]
    parsed_df = parse_purchases(deliveries).select(
        KEY, "delivery_id", "arrival_time", *value_columns
    )
    return with_time_features(lookup.locate(parsed_df))


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join on the key. Keys increase over time, so a range filter can skip old files."""
    min_key, max_key = keys_df.agg(F.min(KEY), F.max(KEY)).first()
    distinct_keys = keys_df.select(KEY).distinct().hint("merge")
    return df.filter(col(KEY).between(min_key, max_key)).join(
        distinct_keys, KEY, "left_semi"
    )


def _continue_running_counts(
    new_purchases: DataFrame, previous_counts: DataFrame, key: str, name: str
) -> DataFrame:
    """Compute running counts by adding a distributed row number to each key's previous maximum."""
    keyed_df = new_purchases.select(KEY, key, *_ARRIVAL_COLUMNS).filter(isnotnull(key))
    numbered_df = number_rows(
        keyed_df, _ARRIVAL_COLUMNS, "number", [key], many_groups=True
    )
    max_counts = (
        previous_counts.groupBy(key).agg(F.max(name).alias("earlier")).hint("merge")
    )
    joined_df = lookup_join(numbered_df, max_counts, [key], like=keyed_df)
    return joined_df.select(KEY, (zeroifnull("earlier") + col("number")).alias(name))
