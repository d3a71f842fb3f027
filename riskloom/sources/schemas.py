"""Schema definitions for all inputs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from riskloom.settings import (
    CARD_FEATURES,
    KEY,
    LABEL,
    PURCHASE_CATEGORICAL_FEATURES,
    PURCHASE_NUMERIC_FEATURES,
)


def _build_schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_field(schema: StructType, name: str) -> StructType:
    """Return the schema without the named field."""
    return StructType([field for field in schema if field.name != name])


PURCHASES = _build_schema(
    {
        KEY: LongType(),
        "user_id": LongType(),
        "signup_time": StringType(),
        "purchase_time": StringType(),
        "purchase_value": DoubleType(),
        "device_id": StringType(),
        "ip_address": StringType(),
        "source": StringType(),
        "browser": StringType(),
        "sex": StringType(),
        "age": IntegerType(),
        LABEL: IntegerType(),
    }
)

PURCHASE_FEED = StructType(
    [
        *_build_schema({"delivery_id": LongType(), "arrival_time": TimestampNTZType()}),
        *PURCHASES,
    ]
)

# Columns required for training from the feature table written by a previous run.
PURCHASE_FEATURES = _build_schema(
    {
        KEY: LongType(),
        LABEL: IntegerType(),
        **dict.fromkeys(PURCHASE_NUMERIC_FEATURES, DoubleType()),
        **dict.fromkeys(PURCHASE_CATEGORICAL_FEATURES, StringType()),
    }
)

IP_RANGES = _build_schema(
    {
        "lower_bound_ip_address": LongType(),
        "upper_bound_ip_address": LongType(),
        "country": StringType(),
    }
)

CARD_PAYMENTS = _build_schema(
    {
        KEY: LongType(),
        **dict.fromkeys(CARD_FEATURES, DoubleType()),
        LABEL: IntegerType(),
    }
)

EXPORT_LINES = _build_schema(
    {
        "file_name": StringType(),
        "line_no": LongType(),
        "kind": StringType(),
        "line_text": StringType(),
    }
)

SCORE_LOG = _build_schema(
    {
        "case_id": LongType(),
        "dataset": StringType(),
        "model": StringType(),
        "score": DoubleType(),
        LABEL: IntegerType(),
    }
)

SAVED_TREES = _build_schema(
    {
        "node_id": LongType(),
        "model": StringType(),
        "tree_no": IntegerType(),
        "node_depth": IntegerType(),
        "is_leaf": BooleanType(),
        "feature": StringType(),
        "threshold": DoubleType(),
        "yes_id": LongType(),
        "no_id": LongType(),
        "missing_id": LongType(),
        "leaf_value": DoubleType(),
        "gain": DoubleType(),
        "cover": DoubleType(),
    }
)

INPUT_SCHEMAS = {
    "purchases": PURCHASES,
    "new_purchases": drop_field(PURCHASES, LABEL),
    "purchase_feed": PURCHASE_FEED,
    "ip_ranges": IP_RANGES,
    "card_payments": CARD_PAYMENTS,
    "export_lines": EXPORT_LINES,
    "score_log": SCORE_LOG,
    "saved_trees": SAVED_TREES,
}
