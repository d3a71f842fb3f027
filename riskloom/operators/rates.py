"""Fraud rates per group, and the country rankings built on them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    when,
)

from riskloom.functions.numbers import round_half_even
from riskloom.operators.ordering import place, top_n
from riskloom.settings import FRAUD, LABEL, MIN_GROUP_ROWS, NUM_RISKY_COUNTRIES


def fraud_rates(
    df: DataFrame, group_cols: Sequence[str], min_rows: int = 0
) -> DataFrame:
    """Return transaction count, fraud count and fraud rate for groups of at least ``min_rows``."""
    return (
        df.groupBy(*group_cols)
        .agg(
            F.count("*").alias("transactions"),
            count_if(col(LABEL) == FRAUD).alias("frauds"),
        )
        .filter(col("transactions") >= min_rows)
        .withColumn("fraud_rate", col("frauds") / col("transactions"))
    )


def top_countries_by_fraud_rate(
    purchases: DataFrame,
    count: int = NUM_RISKY_COUNTRIES,
    min_rows: int = MIN_GROUP_ROWS,
) -> DataFrame:
    """Rank countries with at least ``min_rows`` purchases by fraud rate, rounding after ranking."""
    rates = fraud_rates(purchases, ["country"], min_rows)
    ranked_df = top_n(rates, count, desc("fraud_rate"), "country")
    return ranked_df.withColumn("fraud_rate", round_half_even("fraud_rate", 4))


def busiest_countries(purchases: DataFrame, count: int = 10) -> DataFrame:
    """Return the top countries by purchase count, with the total number of distinct countries."""
    volumes = purchases.groupBy("country").agg(F.count("*").alias("transactions"))
    counts = volumes.withColumn(
        "countries_seen", F.count("*").over(Window.partitionBy())
    )
    return top_n(counts, count, desc("transactions"), "country")


def country_risk(purchases: DataFrame) -> DataFrame:
    """Compute each country's ``risk_score`` and flag whether its purchases need escalated checks.

    Countries with too few purchases fall back to the overall fraud rate. A country is escalated if
    it ranks among the riskiest and its rate exceeds the overall rate.
    """
    global_window = Window.partitionBy()
    overall_rate = F.sum("frauds").over(global_window) / F.sum("transactions").over(
        global_window
    )
    reliable_rate = when(col("transactions") >= MIN_GROUP_ROWS, col("fraud_rate"))
    is_top_risk = (
        place(reliable_rate.desc_nulls_last(), "country") <= NUM_RISKY_COUNTRIES
    )
    score = coalesce(reliable_rate, overall_rate)
    return fraud_rates(purchases, ["country"]).select(
        "country",
        col("transactions").alias("past_transactions"),
        score.alias("risk_score"),
        (is_top_risk & (score > overall_rate)).alias("escalate"),
        overall_rate.alias("overall_rate"),
    )


def compare_lookups(purchases: DataFrame) -> DataFrame:
    """Compare each country's volume and fraud rate under ``range_country`` and ``asof_country``."""
    country = col("country")
    range_match = country == col("range_country")
    asof_match = country == col("asof_country")
    countries = array_distinct(array("range_country", "asof_country"))
    return (
        purchases.withColumn("country", explode(countries))
        .groupBy("country")
        .agg(
            count_if(range_match).alias("range_rows"),
            count_if(asof_match).alias("asof_rows"),
            count_if(range_match & asof_match).alias("agreed_rows"),
            avg(when(range_match, col(LABEL))).alias("range_fraud_rate"),
            avg(when(asof_match, col(LABEL))).alias("asof_fraud_rate"),
        )
    )
