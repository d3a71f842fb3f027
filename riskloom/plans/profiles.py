"""Standalone data quality and distribution reports for the input tables.

Unless stated otherwise, reports profile the raw tables, including duplicates.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from riskloom.functions.times import fractional_hour_of_day
from riskloom.operators import cleaning, correlation, distributions, profiling
from riskloom.operators.features import with_time_features
from riskloom.operators.ordering import number_rows
from riskloom.operators.quantiles import approximate_quartiles
from riskloom.operators.summaries import union_named_tables
from riskloom.operators.values import FeatureValues, unpivot_numeric
from riskloom.plans import datasets
from riskloom.plans.datasets import CARD, ECOMMERCE
from riskloom.scratch import materialize
from riskloom.session import run_concurrently
from riskloom.settings import (
    BOX_CHART_LIMITS,
    CARD_BINS,
    CARD_COMPONENTS,
    CARD_FEATURES,
    KEY,
    LABEL,
    PURCHASE_BINS,
    SIGNUP_BINS,
    SIGNUP_CHART_LIMITS,
)
from riskloom.sources.inputs import Inputs, read_input, read_raw_input

PURCHASE_NUMERIC_COLUMNS = ("purchase_value", "age", LABEL)
PURCHASE_TEXT_COLUMNS = (
    *cleaning.TIME_COLUMNS,
    "device_id",
    "ip_address",
    "source",
    "browser",
    "sex",
)
VALUE_COUNT_COLUMNS = ("source", "browser", "sex", "hour_of_day")
CROSSTAB_COLUMNS = ("source", "browser")
CARD_NUMERIC_COLUMNS = (*CARD_FEATURES, LABEL)
CARD_BOX_FEATURES = ("amount", *CARD_COMPONENTS[:8])


def preview_purchases(
    spark: SparkSession, inputs: Inputs, count: int = 10
) -> DataFrame:
    """Return the first ``count`` cleaned purchases with their time features and country."""
    first_rows = cleaning.first_distinct_rows(
        read_input(spark, inputs, "purchases"), count
    )
    parsed = with_time_features(cleaning.parse_purchases(first_rows))
    return (
        datasets.load_country_lookup(spark, inputs)
        .locate(parsed)
        .orderBy(KEY)
        .limit(count)
    )


def table_overview(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report the shape, column types and non-missing counts of the three raw inputs, as stored."""
    raw_tables = {
        n: read_raw_input(spark, inputs, n)
        for n in ("purchases", "ip_ranges", "card_payments")
    }
    return union_named_tables(
        "table_name",
        {name: profiling.profile_columns(df) for name, df in raw_tables.items()},
    )


def missing_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank the columns of both transaction tables by missing value count."""
    reports = {
        name: profiling.missing_values(
            profiling.profile_columns(read_input(spark, inputs, name))
        )
        for name in ("purchases", "card_payments")
    }
    return union_named_tables("table_name", reports)


def duplicate_rows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List every duplicated purchase with its number of extra copies."""
    return cleaning.repeated_rows(read_input(spark, inputs, "purchases"))


def describe_numeric(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarise the numeric columns of both transaction tables, with exact quartiles."""
    actions = {
        name: partial(
            profiling.numeric_summary, read_input(spark, inputs, name), columns
        )
        for name, columns in (
            ("purchases", PURCHASE_NUMERIC_COLUMNS),
            ("card_payments", CARD_NUMERIC_COLUMNS),
        )
    }
    return union_named_tables("table_name", run_concurrently(spark, actions))


def describe_categorical(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the count, distinct count and mode of each string column in purchases."""
    return profiling.text_summary(
        read_input(spark, inputs, "purchases"), PURCHASE_TEXT_COLUMNS
    )


def value_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank the values of traffic source, browser, sex and purchase hour by frequency."""
    return profiling.rank_values_by_frequency(
        datasets.load_purchases_with_duplicates(spark, inputs), VALUE_COUNT_COLUMNS
    )


def class_distribution(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return class counts and proportions for both datasets, before and after deduplication."""

    def class_balance_by_stage(name: str) -> DataFrame:
        raw = read_input(spark, inputs, name)
        stages = {"raw": raw, "distinct": cleaning.deduplicate(raw)}
        return union_named_tables(
            "stage", {stage: profiling.class_balance(stages[stage]) for stage in stages}
        )

    return union_named_tables(
        "dataset",
        {
            ECOMMERCE: class_balance_by_stage("purchases"),
            CARD: class_balance_by_stage("card_payments"),
        },
    )


def counts_by_class(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the distinct purchases of each class per hour of day and per weekday."""
    return profiling.calendar_counts(datasets.load_distinct_purchases(spark, inputs))


def crosstab_normalized(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the class proportions within each traffic source and each browser."""
    return profiling.class_shares(
        read_input(spark, inputs, "purchases"), CROSSTAB_COLUMNS
    )


def sort_rows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Assign row numbers to distinct purchases by descending value, for pagination."""
    purchases = datasets.load_distinct_purchases(spark, inputs).select(
        KEY, "purchase_value", LABEL
    )
    numbered = number_rows(purchases, [desc_nulls_last("purchase_value"), KEY], "place")
    return numbered.select("place", *purchases.columns)


def histograms(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute histograms of purchase value and age, and of card time, hour of day and amount."""
    return distributions.histogram(
        _load_chart_values(spark, inputs), PURCHASE_BINS | CARD_BINS
    )


def density_curves(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute density curves, scaled to counts, to overlay on the five histograms."""
    values = _load_chart_values(spark, inputs)
    return distributions.density_as_counts(values, PURCHASE_BINS | CARD_BINS)


def signup_histogram_by_class(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Bin distinct purchases by hours since signup (under 500), per class with shared bin edges."""
    values = _load_signup_hours(spark, inputs)
    return distributions.histogram(values, SIGNUP_BINS).drop("feature")


def signup_density_by_class(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute per-class density curves to overlay on the histogram of hours since signup."""
    values = _load_signup_hours(spark, inputs)
    return distributions.density_as_counts(values, SIGNUP_BINS).drop("feature")


def ecommerce_box_stats(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute per-class box plot statistics for five features of the distinct purchases."""
    columns = ["purchase_value", "age", *BOX_CHART_LIMITS]
    features = datasets.load_features_without_country(spark, inputs).select(
        *columns, LABEL
    )
    return box_statistics_by_class(materialize(features), columns)


def card_box_stats(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute per-class box plot statistics for the card amount and the first eight components."""
    return box_statistics_by_class(
        read_input(spark, inputs, "card_payments"), CARD_BOX_FEATURES
    )


def correlation_matrix(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute pairwise correlations among the card features and the label."""
    payments = read_input(spark, inputs, "card_payments")
    return correlation.pairwise_correlations(payments, CARD_NUMERIC_COLUMNS)


def top_correlated_features(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the ten card features most strongly correlated with fraud."""
    payments = read_input(spark, inputs, "card_payments")
    return correlation.strongest_correlations(payments, CARD_FEATURES)


def approx_quartiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the quartiles of every card feature per class in a single pass."""
    values = unpivot_numeric(
        read_input(spark, inputs, "card_payments"), CARD_FEATURES, [LABEL]
    )
    return values.named(approximate_quartiles(values.rows, values.groups))


def approx_distinct_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate distinct user, device, IP address and country counts, per class and overall."""
    purchases = datasets.load_purchases_with_duplicates(spark, inputs)
    geolocated = datasets.load_country_lookup(spark, inputs).locate(purchases)
    return profiling.estimate_distinct_counts(
        geolocated, ["user_id", "device_id", "ip_address", "country"]
    )


def approx_density_curves(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the density of all 28 card components per class, with error well below 1%."""
    values = unpivot_numeric(
        read_input(spark, inputs, "card_payments"), CARD_COMPONENTS, [LABEL]
    )
    return distributions.density(values, distributions.APPROXIMATE_TERMS)


def box_statistics_by_class(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute per-class box plot statistics for ``columns``, within their chart limits."""
    values = unpivot_numeric(rows, columns, by=[LABEL], below=BOX_CHART_LIMITS)
    return distributions.box_statistics(values)


def charted_purchase_values(purchases: DataFrame) -> FeatureValues:
    """Unpivot purchase value and buyer age for charting."""
    return unpivot_numeric(purchases, [*PURCHASE_BINS])


def charted_card_values(payments: DataFrame) -> FeatureValues:
    """Unpivot card payment time, hour of day and amount for charting."""
    return unpivot_numeric(
        payments.withColumn("hour_cycle", fractional_hour_of_day("time")), [*CARD_BINS]
    )


def charted_signup_hours(purchases: DataFrame) -> FeatureValues:
    """Return the hours since signup that are within the chart limit, by class."""
    return unpivot_numeric(
        purchases, [*SIGNUP_BINS], by=[LABEL], below=SIGNUP_CHART_LIMITS
    )


def _load_chart_values(spark: SparkSession, inputs: Inputs) -> FeatureValues:
    purchase_values = charted_purchase_values(read_input(spark, inputs, "purchases"))
    return purchase_values.followed_by(
        charted_card_values(read_input(spark, inputs, "card_payments"))
    )


def _load_signup_hours(spark: SparkSession, inputs: Inputs) -> FeatureValues:
    return charted_signup_hours(
        datasets.load_distinct_purchases(spark, inputs)
    ).stored()
