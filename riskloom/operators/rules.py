"""Rule-based fraud screening and rule backtesting."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    to_date,
)

from riskloom.functions.numbers import ratio_or_zero
from riskloom.operators.groups import (
    GroupMeasure,
    distinct_count,
    deduplicate_with_measures,
    transaction_count,
)
from riskloom.operators.joins import estimate_table_bytes, lookup_join
from riskloom.operators.rates import country_risk
from riskloom.scratch import materialize
from riskloom.settings import (
    MAX_DEVICE_DAILY_PURCHASES,
    MAX_DEVICE_USERS,
    FAST_SIGNUP_HOURS,
    FRAUD,
    LABEL,
)


def is_fast_signup(hours: float = FAST_SIGNUP_HOURS) -> Column:
    """Return whether a purchase was made within ``hours`` after signup, or false if unknown."""
    return coalesce(col("time_since_signup_hours").between(0, hours), lit(False))


def is_busy_device(daily_purchases: Column, user_count: Column) -> Column:
    """Return whether a device exceeds the daily purchase limit or the user limit."""
    over_limit = (daily_purchases > MAX_DEVICE_DAILY_PURCHASES) | (
        user_count > MAX_DEVICE_USERS
    )
    return coalesce(over_limit, lit(False))


def with_device_velocity(
    purchases: DataFrame, extra_measures: Mapping[str, GroupMeasure] | None = None
) -> DataFrame:
    """Add the device's daily purchase count, all-time user count and ``flagged`` status.

    ``purchases`` must be typed and may contain duplicates; each purchase is counted and returned
    once. Any ``extra_measures`` are computed alongside the device counts.
    """
    measures = {
        "device_day_count": transaction_count(per=["device_id", "_day"]),
        "device_user_count": distinct_count("user_id", per=["device_id"]),
        **(extra_measures or {}),
    }
    dated_df = purchases.withColumn("_day", to_date("purchase_time"))
    is_flagged = is_busy_device(col("device_day_count"), col("device_user_count"))
    return (
        deduplicate_with_measures(dated_df, measures)
        .withColumn("flagged", is_flagged)
        .drop("_day")
    )


def with_country_risk(purchases: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score geolocated purchases, batch or streaming, by country fraud rates from ``labelled``."""
    risk_df = materialize(country_risk(labelled))
    first_row = risk_df.first()
    overall_rate = lit(first_row.overall_rate if first_row else None)
    return (
        lookup_join(
            purchases,
            risk_df.drop("overall_rate"),
            ["country"],
            estimate_table_bytes(risk_df),
        )
        .withColumn("risk_score", coalesce("risk_score", overall_rate))
        .fillna({"past_transactions": 0, "escalate": False})
    )


def backtest(purchases: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Compute each rule's precision, recall, false positive rate and caught value in one pass."""
    is_fraud = f"{LABEL} = {FRAUD}"

    def build_metrics(rule: str) -> Column:
        flagged = f"count_if({rule})"
        true_positives = f"count_if({rule} AND {is_fraud})"
        false_positive_rate = ratio_or_zero(
            f"{flagged} - {true_positives}", f"count_if(NOT {is_fraud})"
        )
        return struct(
            expr(f"'{rule}' AS rule_name"),
            expr(f"{flagged} AS flagged"),
            expr(f"{true_positives} AS flagged_frauds"),
            ratio_or_zero(true_positives, flagged).alias("precision_value"),
            ratio_or_zero(true_positives, f"count_if({is_fraud})").alias(
                "recall_value"
            ),
            false_positive_rate.alias("legit_flagged_share"),
            expr(
                f"coalesce(sum(IF({rule}, fraud_value, NULL)), 0D) AS fraud_value_caught"
            ),
        )

    fraud_value = expr(f"IF({is_fraud}, purchase_value, NULL)")
    predictions = purchases.withColumns({**rules, "fraud_value": fraud_value})
    return predictions.agg(array(*map(build_metrics, rules)).alias("results")).select(
        inline("results")
    )
