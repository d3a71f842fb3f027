"""Jobs that geolocate purchases by IP address and compute fraud statistics per country."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.addresses import parse_ipv4, parse_ipv4_lenient
from riskloom.operators import rates
from riskloom.operators.geolocation import locate_by_lower_bound
from riskloom.operators.values import unpivot_text
from riskloom.plans import datasets
from riskloom.settings import KEY, LABEL, MIN_GROUP_ROWS
from riskloom.sources.inputs import Inputs, read_input


def ipv4_to_long(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Parse each purchase's IP to an integer, both with range checks and without (legacy)."""
    return datasets.load_distinct_purchases(spark, inputs).select(
        KEY,
        "ip_address",
        parse_ipv4("ip_address").alias("checked_number"),
        parse_ipv4_lenient("ip_address").alias("unchecked_number"),
    )


def geo_range_join(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Look up each purchase's country with an IP range join, defaulting to 'Unknown'."""
    return datasets.load_geolocated_purchases(spark, inputs).select(
        KEY, "ip_address_int", "country"
    )


def geo_asof_join(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Look up each purchase's country with the legacy as-of join on the IP range's lower bound."""
    geolocated_df = _geolocate_asof(
        datasets.load_distinct_purchases(spark, inputs), inputs
    )
    return geolocated_df.select(KEY, "ip_address_int", "matched_lower_bound", "country")


def geo_mode_differences(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each country's volume and fraud rate between the range join and the as-of join."""
    range_df = datasets.load_geolocated_purchases(spark, inputs)
    combined_df = _geolocate_asof(
        range_df.withColumnRenamed("country", "range_country"), inputs
    )
    return rates.compare_lookups(
        combined_df.withColumnRenamed("country", "asof_country")
    )


def top_risky_countries(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top ten countries by fraud rate among those with at least 50 purchases."""
    return rates.top_countries_by_fraud_rate(
        datasets.load_geolocated_purchases(spark, inputs)
    )


def top_countries_by_volume(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top ten countries by row count, duplicates included, and the country count."""
    purchases_df = datasets.load_purchases_with_duplicates(spark, inputs)
    return rates.busiest_countries(
        datasets.load_country_lookup(spark, inputs).locate(purchases_df)
    )


def fraud_rate_by_group(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the fraud rate of each country, hour of day and device with at least 50 purchases."""
    geolocated_df = datasets.load_geolocated_purchases(spark, inputs)
    values = unpivot_text(
        geolocated_df, ["country", "hour_of_day", "device_id"], by=[LABEL]
    )
    rates_df = rates.fraud_rates(values.rows, ["feature", "value"], MIN_GROUP_ROWS)
    return values.named(rates_df).withColumnRenamed("value", "feature_value")


def _geolocate_asof(purchases: DataFrame, inputs: Inputs) -> DataFrame:
    parsed_df = purchases.withColumn("ip_address_int", parse_ipv4_lenient("ip_address"))
    return locate_by_lower_bound(
        parsed_df, read_input(purchases.sparkSession, inputs, "ip_ranges")
    )
