"""Ingestion of partner CSV files, which vary in column order and quoting and may have bad lines.

Files are represented as a DataFrame of ``file_name``, ``line_no`` and ``line_text``, so a single
large file can be parsed in parallel across partitions.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from riskloom.functions import csv_text
from riskloom.operators.joins import estimate_table_bytes, lookup_join
from riskloom.operators.ordering import number_rows
from riskloom.operators.skew import repartition_for_parallelism
from riskloom.scratch import materialize


@dataclass(frozen=True)
class Delivery:
    """Parsed rows, rejected lines and per-file counts of both."""

    loaded: DataFrame
    rejected: DataFrame
    tally: DataFrame


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read files as numbered lines; ``kind`` is the name of each file's parent directory."""
    lines = spark.read.text(pattern).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS slot",
        "value AS line_text",
    )
    return number_rows(
        lines, ["block", "slot"], "line_no", within=["file_name"]
    ).selectExpr(
        "file_name", "line_no", "split_part(file_name, '/', -2) AS kind", "line_text"
    )


def load_delivery(lines: DataFrame, schema: StructType) -> Delivery:
    """Map each file's fields to ``schema`` by case-insensitive header name.

    Unknown columns are ignored; missing columns and unparseable values become null.
    """
    raw_fields = _parse_records(lines, _resolve_file_layouts(lines, schema)).selectExpr(
        "file_name",
        "line_no",
        "problem",
        "IF(problem IS NULL, NULL, line_text) AS line_text",
        *[
            f"get(fields, positions[{i}]) AS `{name}`"
            for i, name in enumerate(schema.names)
        ],
    )
    casts = {f.name: csv_text.cast_field(f.name, f.dataType) for f in schema}
    parsed = materialize(raw_fields.withColumns(casts))

    is_valid = col("problem").isNull()
    return Delivery(
        loaded=parsed.filter(is_valid).drop("problem", "line_text"),
        rejected=parsed.filter(~is_valid).drop(*schema.names),
        tally=parsed.groupBy("file_name").agg(
            count_if(is_valid).alias("rows_loaded"),
            count_if(~is_valid).alias("rows_rejected"),
        ),
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, per file."""
    headers = _parse_headers(lines)
    column_stats = (
        _parse_records(lines, headers.select("file_name", "width"))
        .selectExpr(
            "file_name",
            "posexplode(IF(problem IS NULL, fields, NULL)) (position, field)",
        )
        .withColumn("type_no", csv_text.infer_field_type("field"))
        .groupBy("file_name", "position")
        .agg(
            expr("max(type_no) AS widest"),
            expr("count_if(type_no > 0) AS filled_count"),
            expr("count_if(type_no = 0) AS missing_count"),
        )
    )
    return (
        headers.select(
            "file_name", posexplode("names").alias("position", "column_name")
        )
        .join(column_stats, ["file_name", "position"], "left")
        .fillna(0)
        .select(
            "file_name",
            (col("position") + 1).alias("column_no"),
            "column_name",
            get(lit(list(csv_text.FIELD_TYPES)), "widest").alias("inferred_type"),
            "filled_count",
            "missing_count",
        )
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(col("line_no") == 1)
        .select("file_name", csv_text.split_fields("line_text").alias("names"))
        .withColumn("width", array_size("names"))
    )


def _resolve_file_layouts(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return each file's column count (``width``) and schema column ``positions``, -1 if absent."""
    # Schema names are ASCII, so use ``translate``: the first ``lower`` call takes seconds to
    # initialise on each executor.
    lowercase_names = f"transform(names, name -> translate(name, '{ascii_uppercase}', '{ascii_lowercase}'))"
    expected_names = ", ".join(f"'{name.lower()}'" for name in schema.names)
    positions = f"transform(array({expected_names}), wanted -> int(array_position({lowercase_names}, wanted)) - 1)"
    return _parse_headers(lines).selectExpr(
        "file_name", "width", f"{positions} AS positions"
    )


def _parse_records(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Split non-empty data lines into fields and record any parse error in ``problem``."""
    data_lines = lines.filter((col("line_no") > 1) & (col("line_text") != ""))
    data_lines = repartition_for_parallelism(data_lines, "file_name", "line_no")
    parse_error = (
        when(isnull("width"), "unreadable header")
        .when(isnull("fields"), "broken quoting")
        .when(array_size("fields") != col("width"), "wrong field count")
    )
    return (
        lookup_join(
            data_lines,
            layouts,
            ["file_name"],
            estimate_table_bytes(layouts),
            spread_by="line_no",
        )
        .withColumn("fields", csv_text.split_fields("line_text"))
        .withColumn("problem", parse_error)
    )
