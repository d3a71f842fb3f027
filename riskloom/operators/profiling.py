"""Data-quality and summary reports. The number of scans never grows with the number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from riskloom.functions.numbers import round_half_even
from riskloom.functions.times import day_name, parse_time
from riskloom.operators.cleaning import TIME_COLUMNS, replace_nans_with_nulls
from riskloom.operators.ordering import number_rows, place
from riskloom.operators.quantiles import QUARTILES, exact_quantiles
from riskloom.operators.summaries import materialize_summary, create_small_dataframe
from riskloom.operators.values import FeatureValues, unpivot_numeric, unpivot_text
from riskloom.settings import FRAUD, KEY, LABEL, LEGIT

# 2^14 registers estimate a distinct count with a standard error of about 0.8 %.
_DISTINCT_SKETCH_BITS = 14


def first_rows(rows: DataFrame, count: int = 5) -> DataFrame:
    """Preview the rows with the smallest keys."""
    return rows.orderBy(KEY).limit(count)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's data type and non-null count, along with the table's shape."""
    columns = ", ".join(
        f"struct('{name}' AS column_name, {position} AS column_no, '{dtype}' AS data_type, "
        f"count(*) AS row_count, {len(rows.columns)} AS column_count, "
        f"count(`{name}`) AS filled_count)"
        for position, (name, dtype) in enumerate(rows.dtypes, start=1)
    )
    profile_df = replace_nans_with_nulls(rows).selectExpr(
        f"array({columns}) AS columns"
    )
    return profile_df.select(inline("columns"))


def missing_values(columns: DataFrame) -> DataFrame:
    """Rank the columns with missing values in a ``profile_columns`` result, most missing first."""
    missing_df = columns.selectExpr("*", "row_count - filled_count AS missing_count")
    return missing_df.filter("missing_count > 0").select(
        "column_name",
        "missing_count",
        round_half_even("missing_count / row_count * 100", 2).alias("missing_percent"),
        place(desc("missing_count"), "column_name").alias("place"),
    )


def profile_missing_and_invalid_times(purchases: DataFrame) -> dict[str, DataFrame]:
    """Report missing values and unparseable timestamps in raw purchases, using a single scan."""
    invalid = [when(parse_time(name).isNull(), col(name)) for name in TIME_COLUMNS]
    checked_df = purchases.select(
        "*", *[c.alias(f"_{name}") for c, name in zip(invalid, TIME_COLUMNS)]
    )
    profile_df = materialize_summary(profile_columns(checked_df), "columns")
    is_source_column = col("column_no") <= len(purchases.columns)
    invalid_counts = profile_df.filter(~is_source_column).selectExpr(
        "substr(column_name, 2) AS column_name", "filled_count AS unreadable_count"
    )
    return {
        "missing_values": missing_values(profile_df.filter(is_source_column)),
        "unreadable_times": invalid_counts,
    }


def numeric_summary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    values = unpivot_numeric(rows, columns)
    stats = values.rows.groupBy("feature").agg(
        avg("value").alias("mean"),
        stddev_samp("value").alias("std_dev"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    quartiles = exact_quantiles(values.rows, values.groups, QUARTILES)
    summary = values.named(stats.join(quartiles, "feature"))
    return _fill_missing_summaries(summary, columns, ["value_count"]).select(
        "column_name",
        "value_count",
        "mean",
        "std_dev",
        "minimum",
        *QUARTILES,
        "maximum",
    )


def text_summary(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, exact distinct count and mode (the smallest value on ties)."""
    values = unpivot_text(rows, columns)
    most_frequent = F.min(struct(-col("row_count"), "feature_value"))
    summary = (
        _count_values(values)
        .groupBy("feature")
        .agg(
            F.sum("row_count").alias("value_count"),
            F.count("*").alias("distinct_count"),
            most_frequent["feature_value"].alias("top_value"),
            F.max("row_count").alias("top_count"),
        )
    )
    return _fill_missing_summaries(
        values.named(summary), columns, ["value_count", "distinct_count"]
    )


def rank_values_by_frequency(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count every value of each column and rank the values, most frequent first."""
    values = unpivot_text(rows, columns)
    order_by = [desc("row_count"), "feature_value"]
    ranked_df = number_rows(
        _count_values(values), order_by, "place", within=["feature"]
    )
    return values.named(ranked_df).withColumn("place", col("place").cast("int"))


def class_balance(rows: DataFrame) -> DataFrame:
    """Return the row count and percentage of each class."""
    counts = rows.groupBy(LABEL).agg(F.count("*").alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.withColumn("class_percent", 100 * col("row_count") / total)


def class_shares(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the proportions of legitimate and fraudulent rows for each value of each column."""
    values = unpivot_text(rows, columns, by=[LABEL])
    proportions = _count_values(
        values,
        (count_if(col(LABEL) == LEGIT) / F.count("*")).alias("legit_share"),
        (count_if(col(LABEL) == FRAUD) / F.count("*")).alias("fraud_share"),
    )
    return values.named(proportions)


def calendar_counts(purchases: DataFrame) -> DataFrame:
    """Count the purchases of each class per hour of the day and per weekday."""
    weekday = when(col("feature") == "day_of_week", day_name("feature_value"))
    return (
        purchases.unpivot(
            LABEL, ["hour_of_day", "day_of_week"], "feature", "feature_value"
        )
        .filter(isnotnull("feature_value"))
        .groupBy("feature", "feature_value", LABEL)
        .agg(weekday.alias("day_name"), F.count("*").alias("row_count"))
    )


def estimate_distinct_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's cardinality per class and overall, from one HLL sketch per class."""
    sketches = rows.groupBy(LABEL).agg(
        *[_distinct_sketch(name).alias(name) for name in columns]
    )
    segments = {
        "all": lit(True),
        "fraud": col(LABEL) == FRAUD,
        "legit": col(LABEL) == LEGIT,
    }
    estimates = [
        struct(
            lit(segment).alias("segment"),
            lit(name).alias("column_name"),
            hll_sketch_estimate(hll_union_agg(when(condition, col(name)), True)).alias(
                "distinct_estimate"
            ),
        )
        for segment, condition in segments.items()
        for name in columns
    ]
    return sketches.agg(array(*estimates).alias("estimates")).select(
        inline("estimates")
    )


def _distinct_sketch(name: str) -> Column:
    """Build an HLL sketch of a column, hashing first because the sketch skips empty strings."""
    return hll_sketch_agg(when(isnotnull(name), xxhash64(name)), _DISTINCT_SKETCH_BITS)


def _count_values(values: FeatureValues, *extra_aggs: Column) -> DataFrame:
    grouped = values.rows.groupBy("feature", col("value").alias("feature_value"))
    return grouped.agg(F.count("*").alias("row_count"), *extra_aggs)


def _fill_missing_summaries(
    summary: DataFrame, columns: Sequence[str], count_cols: list[str]
) -> DataFrame:
    """Add a row with zero counts for each column that had no value to summarise."""
    names_df = create_small_dataframe(
        summary.sparkSession, [[name] for name in columns], "feature string"
    )
    filled_df = names_df.join(summary, "feature", "left").fillna(0, count_cols)
    return filled_df.withColumnRenamed("feature", "column_name")
