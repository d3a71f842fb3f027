"""Exploratory data analysis jobs that write reports concurrently and return summary metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    isnotnull,
    lit,
    pmod,
    try_divide,
)

from riskloom.functions.times import HOURS_PER_DAY, SECONDS_PER_HOUR
from riskloom.operators import cleaning, distributions, profiling, rates
from riskloom.operators.correlation import strongest_correlations
from riskloom.operators.features import with_time_features
from riskloom.operators.summaries import materialize_summary
from riskloom.plans import datasets, profiles
from riskloom.plans.preparation import write_ecommerce_table
from riskloom.scratch import materialize
from riskloom.session import run_concurrently
from riskloom.settings import (
    BEHAVIOUR_FEATURES,
    BOX_CHART_LIMITS,
    CARD_BINS,
    CARD_FEATURES,
    FRAUD,
    LABEL,
    LEGIT,
    PURCHASE_BINS,
    SIGNUP_BINS,
)
from riskloom.sources.inputs import Inputs, read_input
from riskloom.sources.outputs import OutputFolder

_CHARTED_COUNTRIES = 15


def explore_ecommerce(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write data quality, class balance, country and distribution reports for raw purchases.

    Returns one row of summary metrics, read from the written reports.
    """
    raw = read_input(spark, inputs, "purchases")
    geolocated_df = datasets.load_country_lookup(spark, inputs).locate(
        cleaning.parse_purchases(raw)
    )
    box_plot_columns = ("purchase_value", "age", "time_since_signup_hours")
    enriched_df = materialize(
        with_time_features(geolocated_df).select(
            "country", *profiles.VALUE_COUNT_COLUMNS, *box_plot_columns, LABEL
        )
    )
    chart_values = profiles.charted_purchase_values(raw)
    reports = OutputFolder(spark, output_dir).report(
        "ecommerce_exploration",
        box_statistics=lambda: profiles.box_statistics_by_class(
            enriched_df, box_plot_columns
        ),
        numeric_summary=lambda: profiling.numeric_summary(
            raw, profiles.PURCHASE_NUMERIC_COLUMNS
        ),
        density_curves=lambda: distributions.density_as_counts(
            chart_values, PURCHASE_BINS
        ),
        histograms=lambda: distributions.histogram(chart_values, PURCHASE_BINS),
        value_counts=lambda: profiling.rank_values_by_frequency(
            enriched_df, profiles.VALUE_COUNT_COLUMNS
        ),
        text_summary=profiling.text_summary(raw, profiles.PURCHASE_TEXT_COLUMNS),
        repeated_examples=cleaning.get_duplicate_examples(raw),
        busiest_countries=rates.busiest_countries(enriched_df),
        riskiest_countries=rates.top_countries_by_fraud_rate(
            enriched_df, _CHARTED_COUNTRIES
        ),
        class_shares=profiling.class_shares(raw, profiles.CROSSTAB_COLUMNS),
        hourly_counts=_hourly_counts(enriched_df, col("hour_of_day"), LABEL),
        **_build_quality_reports(raw),
    )
    top_volume_df = reports["busiest_countries"]
    top_fraud_rate_df = reports["riskiest_countries"]
    box_stats_df = reports["box_statistics"]
    is_top_ranked = col("place") == 1
    return _summarise_quality(reports).withColumns(
        {
            "countries": coalesce(
                _report_scalar(top_volume_df, "countries_seen", is_top_ranked), lit(0)
            ),
            "busiest_country": _report_scalar(top_volume_df, "country", is_top_ranked),
            "riskiest_country": _report_scalar(
                top_fraud_rate_df, "country", is_top_ranked
            ),
            "fraud_median_hours": _class_median(
                box_stats_df, "time_since_signup_hours", FRAUD
            ),
            "legit_median_hours": _class_median(
                box_stats_df, "time_since_signup_hours", LEGIT
            ),
        }
    )


def explore_card(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write data quality, class balance, distribution and correlation reports for raw card data.

    Returns one row of summary metrics, read from the written reports.
    """
    raw = read_input(spark, inputs, "card_payments")
    chart_values = profiles.charted_card_values(raw)
    hour = pmod(floor(col("time") / SECONDS_PER_HOUR), lit(HOURS_PER_DAY))
    reports = OutputFolder(spark, output_dir).report(
        "card_exploration",
        box_statistics=lambda: profiles.box_statistics_by_class(
            raw, profiles.CARD_BOX_FEATURES
        ),
        numeric_summary=lambda: profiling.numeric_summary(
            raw, profiles.CARD_NUMERIC_COLUMNS
        ),
        density_curves=lambda: distributions.density_as_counts(chart_values, CARD_BINS),
        histograms=lambda: distributions.histogram(chart_values, CARD_BINS),
        strongest_correlations=strongest_correlations(raw, CARD_FEATURES),
        hourly_counts=_hourly_counts(cleaning.replace_nans_with_nulls(raw), hour),
        **_build_quality_reports(raw),
    )
    peak_hour_df = (
        reports["hourly_counts"].orderBy(desc("row_count"), "hour_of_day").limit(1)
    )
    correlations_df = reports["strongest_correlations"]
    is_top_ranked = col("place") == 1
    return _summarise_quality(reports).withColumns(
        {
            "fraud_median_amount": _class_median(
                reports["box_statistics"], "amount", FRAUD
            ),
            "legit_median_amount": _class_median(
                reports["box_statistics"], "amount", LEGIT
            ),
            "busiest_hour": peak_hour_df.select("hour_of_day").scalar(),
            "strongest_feature": _report_scalar(
                correlations_df, "feature", is_top_ranked
            ),
            "strongest_correlation": _report_scalar(
                correlations_df, "correlation", is_top_ranked
            ),
        }
    )


def review_features(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Compare the five behavioural features by class, and write the model-ready table.

    Returns the summary statistics of those features.
    """
    features_df = materialize(
        datasets.load_model_features(spark, inputs, datasets.ECOMMERCE)
    )
    signup_hours = profiles.charted_signup_hours(features_df)
    output = OutputFolder(spark, output_dir)

    def write_reports() -> dict[str, DataFrame]:
        return output.report(
            "feature_review",
            summary=lambda: profiling.numeric_summary(features_df, BEHAVIOUR_FEATURES),
            countries=features_df.agg(count_distinct("country").alias("countries")),
            calendar_counts=profiling.calendar_counts(features_df),
            box_statistics=lambda: profiles.box_statistics_by_class(
                features_df, [*BOX_CHART_LIMITS]
            ),
            signup_histogram=lambda: distributions.histogram(signup_hours, SIGNUP_BINS),
            riskiest_countries=rates.top_countries_by_fraud_rate(
                features_df, _CHARTED_COUNTRIES
            ),
        )

    tasks = {
        "reports": write_reports,
        "table": lambda: write_ecommerce_table(features_df, output),
    }
    summary_df = run_concurrently(spark, tasks)["reports"]["summary"]
    return summary_df.withColumnRenamed("column_name", "feature")


def _build_quality_reports(raw: DataFrame) -> dict[str, DataFrame]:
    profile_df = materialize_summary(profiling.profile_columns(raw), "columns")
    return {
        "first_rows": profiling.first_rows(raw),
        "columns": profile_df,
        "missing_values": profiling.missing_values(profile_df),
        "repeated_rows": cleaning.summarise_duplicates(raw),
        "class_balance": profiling.class_balance(raw),
    }


def _summarise_quality(reports: dict[str, DataFrame]) -> DataFrame:
    fraud_count = _report_scalar(
        reports["class_balance"], "row_count", col(LABEL) == FRAUD
    )
    missing_cells = reports["missing_values"].select(F.sum("missing_count")).scalar()
    counts_df = reports["repeated_rows"].select(
        "row_count",
        coalesce(missing_cells, lit(0)).alias("missing_cells"),
        "repeated_rows",
        coalesce(fraud_count, lit(0)).alias("fraud_rows"),
    )
    return counts_df.withColumn(
        "fraud_percent", try_divide(100 * col("fraud_rows"), "row_count")
    )


def _hourly_counts(rows: DataFrame, hour: Column, *by: str) -> DataFrame:
    grouped = rows.groupBy(hour.cast("int").alias("hour_of_day"), *by)
    return grouped.agg(count("*").alias("row_count")).filter(isnotnull("hour_of_day"))


def _report_scalar(report_df: DataFrame, column: str, condition: Column) -> Column:
    return report_df.filter(condition).select(column).scalar()


def _class_median(box_stats_df: DataFrame, feature: str, label: int) -> Column:
    return _report_scalar(
        box_stats_df, "q2", (col("feature") == feature) & (col(LABEL) == label)
    )
