"""Time and frequency features for purchases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import hour, weekday

from riskloom.functions.times import hours_between
from riskloom.operators.cleaning import parse_purchases
from riskloom.operators.geolocation import CountryLookup
from riskloom.operators.groups import (
    GroupMeasure,
    deduplicate_with_measures,
    transaction_count,
)
from riskloom.settings import (
    BEHAVIOUR_FEATURES,
    KEY,
    LABEL,
    PURCHASE_CATEGORICAL_FEATURES,
)

FEATURE_TABLE_COLUMNS = (
    KEY,
    "user_id",
    "device_id",
    "purchase_value",
    "age",
    *PURCHASE_CATEGORICAL_FEATURES,
    *BEHAVIOUR_FEATURES,
    LABEL,
)

# Maps each frequency feature to its grouping key.
COUNT_FEATURE_KEYS = {
    "user_transaction_count": "user_id",
    "device_transaction_count": "device_id",
}


def with_time_features(purchases_df: DataFrame) -> DataFrame:
    """Add the hour, weekday (Monday is 0) and hours since signup to parsed purchases."""
    return purchases_df.withColumns(
        {
            "hour_of_day": hour("purchase_time"),
            "day_of_week": weekday("purchase_time"),
            "time_since_signup_hours": hours_between("signup_time", "purchase_time"),
        }
    )


def frequency_measures() -> dict[str, GroupMeasure]:
    """Return the per-user and per-device purchase count measures, keyed by feature name."""
    return {
        name: transaction_count(per=[key]) for name, key in COUNT_FEATURE_KEYS.items()
    }


def derive_features(
    purchases_df: DataFrame, country_lookup: CountryLookup | None = None
) -> DataFrame:
    """Build one feature row per distinct raw purchase, adding ``country`` if a lookup is given.

    Both counts cover the whole table, including later purchases. See ``operators.history`` for
    point-in-time counts.
    """
    counted_df = deduplicate_with_measures(
        parse_purchases(purchases_df), frequency_measures()
    )
    features_df = with_time_features(counted_df)
    return select_feature_columns(
        country_lookup.locate(features_df) if country_lookup else features_df
    )


def select_feature_columns(df: DataFrame) -> DataFrame:
    """Select the feature table columns present in ``df``, in schema order."""
    available_cols = set(df.columns)
    return df.select([name for name in FEATURE_TABLE_COLUMNS if name in available_cols])
