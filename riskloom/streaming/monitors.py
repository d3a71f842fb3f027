"""Streaming jobs that monitor incoming transactions.

Each job deduplicates its input and never drops late rows, so results do not depend on micro-batch
boundaries, arrival order or restarts. This costs one state entry per transaction key. If the source
bounds how late a duplicate can arrive, set ``Pace.horizon`` to evict older keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, to_date, when

from riskloom.operators import rules
from riskloom.operators.cleaning import deduplicate, parse_purchases
from riskloom.operators.features import with_time_features
from riskloom.operators.rates import fraud_rates
from riskloom.plans import datasets
from riskloom.settings import KEY, LABEL, MIN_GROUP_ROWS
from riskloom.sources.inputs import Inputs
from riskloom.streaming.runs import Pace, StreamRun


def stream_ingest_purchases(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Clean and geolocate incoming purchases, appending each to the output table exactly once."""
    run = StreamRun(spark, "purchases", output_dir, pace)
    lookup = datasets.load_country_lookup(spark, inputs).stored()
    purchases = run.read(inputs, "purchases")
    columns = [
        "ip_address_int" if name == "ip_address" else name for name in purchases.columns
    ]
    return run.append(
        with_time_features(
            lookup.locate(_deduplicate_purchases(purchases, columns, pace))
        )
    )


def stream_country_risk(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain counts per country, reporting a fraud rate once a country has 50 purchases."""
    run = StreamRun(spark, "country_risk", output_dir, pace)
    lookup = datasets.load_country_lookup(spark, inputs).stored()
    purchases = _deduplicate_purchases(
        run.read(inputs, "purchases"), [KEY, "ip_address_int", LABEL], pace
    )
    rates = fraud_rates(lookup.locate(purchases), ["country"])
    reportable_rate = when(col("transactions") >= MIN_GROUP_ROWS, col("fraud_rate"))
    return run.upsert(rates.withColumn("fraud_rate", reportable_rate), ["country"])


def stream_device_velocity(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert an alert for each device and day with more than five purchases or multiple users."""
    run = StreamRun(spark, "device_alerts", output_dir, pace)
    daily_activity = _count_daily_device_activity(run.read(inputs, "purchases"), pace)
    alerts = daily_activity.filter(
        rules.is_busy_device(col("transactions"), col("user_count"))
    )
    return run.upsert(alerts, ["device_id", "purchase_day"], by="purchase_day")


def stream_verification_alerts(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Flag new purchases for verification if made soon after signup or from a high-risk country."""
    run = StreamRun(spark, "verification_alerts", output_dir, pace)
    lookup = datasets.load_country_lookup(spark, inputs).stored()
    columns = (KEY, "user_id", "ip_address_int", "time_since_signup_hours")
    purchases = lookup.locate(
        _deduplicate_purchases(run.read(inputs, "new_purchases"), columns, pace)
    )
    screened_df = rules.with_country_risk(
        purchases, lookup.locate(datasets.load_distinct_purchases(spark, inputs))
    )
    reasons = {"fast_signup": rules.is_fast_signup(), "risky_country": col("escalate")}
    alerts = screened_df.withColumns(reasons).filter("fast_signup OR risky_country")
    return run.append(alerts.select(KEY, "user_id", "country", *reasons))


def stream_score_cards(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Score card payments with the saved model as they arrive."""
    run = StreamRun(spark, "card_scores", output_dir, pace)
    model = datasets.load_saved_model(spark, inputs, datasets.CARD)
    scored_df = model.score(
        deduplicate(run.read(inputs, "card_payments"), horizon=pace.horizon)
    )
    return run.append(scored_df.select(KEY, "margin", "probability", "prediction"))


def _deduplicate_purchases(
    purchases: DataFrame, columns: Sequence[str], pace: Pace
) -> DataFrame:
    """Parse and deduplicate purchases, keeping only the requested columns."""
    parsed_df = with_time_features(parse_purchases(purchases))
    return deduplicate(parsed_df.select(*columns), horizon=pace.horizon)


def _count_daily_device_activity(purchases: DataFrame, pace: Pace) -> DataFrame:
    """Count distinct purchases and users per device and day, using fixed-size state per key.

    Each purchase emits two events: one for its transaction key and one for its user. Deduplicating
    them turns both distinct counts into plain counts, so busy devices need no user set in state.
    Only transaction keys may expire: a user returning after the horizon would be counted twice.
    """
    parsed_df = parse_purchases(purchases).withColumn(
        "purchase_day", to_date("purchase_time")
    )

    def get_distinct_events(column: str, horizon: str | None) -> DataFrame:
        dedup_keys = ["device_id", "purchase_day", column]
        events = parsed_df.select(
            *dedup_keys, "purchase_time", lit(column != KEY).alias("of_user")
        )
        return deduplicate(events.dropna(), dedup_keys, horizon).drop(column)

    return (
        get_distinct_events(KEY, pace.horizon)
        .unionByName(get_distinct_events("user_id", None))
        .groupBy("device_id", "purchase_day")
        .agg(
            count_if(~col("of_user")).alias("transactions"),
            count_if("of_user").alias("user_count"),
            F.min("purchase_time").alias("first_time"),
            F.max("purchase_time").alias("last_time"),
        )
    )
