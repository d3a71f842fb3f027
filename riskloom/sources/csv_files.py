"""Lossless CSV I/O: records are read exactly as written, or the input is rejected.

Quoted fields may span lines, so files are not splittable and each is read by a single task; supply
large inputs as multiple files. An empty unquoted field is null. All other strings are preserved, so
``""`` is an empty string and ``NA`` is a literal string. In numeric columns, ``NA`` and similar
tokens are treated as missing values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    left,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.functions.csv_text import MISSING_TOKENS, cast_field
from riskloom.scratch import materialize
from riskloom.settings import FRAUD, KEY, LABEL, LEGIT

_DIALECT = {"header": True, "escape": '"'}
# Spark reads any field matching nullValue as null, which by default includes quoted empty strings.
# Use Unicode noncharacters as the sentinel, since they should never appear in input data.
_NULL_SENTINEL = "\uffff\uffff"
_READ_OPTIONS = _DIALECT | {
    "multiLine": True,
    "enforceSchema": False,
    "nullValue": _NULL_SENTINEL,
}
_WRITE_OPTIONS = _DIALECT | {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CORRUPT_RECORD_COLUMN = "_malformed"
_MAX_PREVIEW_CHARS = 300


class MalformedRecordsError(ValueError):
    """Raised when CSV records cannot be parsed without data loss."""


def write_csv(rows: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files with headers, in a format that round-trips through ``read_csv``."""
    rows.write.options(**_WRITE_OPTIONS).csv(path)


def read_untyped_csv(
    spark: SparkSession, path: str, infer_types: bool = False
) -> DataFrame:
    """Read CSV files without an explicit schema, failing on records with the wrong field count."""
    return spark.read.options(**_READ_OPTIONS).csv(
        path, mode="FAILFAST", inferSchema=infer_types
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *extra_columns: Column
) -> DataFrame:
    """Parse and validate CSV files once, returning the schema's columns and any ``extra_columns``.

    Columns are matched by name. Fails if headers differ between files. Raises
    ``MalformedRecordsError`` if a record has the wrong field count, an unparseable number, a
    missing key, or a label other than 0 or 1.
    """
    header_schema = read_untyped_csv(spark, path).schema
    read_schema = StructType(
        [*header_schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    raw = spark.read.options(**_READ_OPTIONS).csv(
        path, read_schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )

    # Spark only validates the field count when every column is referenced, as this preview does.
    record_preview = left(
        coalesce(_CORRUPT_RECORD_COLUMN, to_json(struct("*"))), lit(_MAX_PREVIEW_CHARS)
    )
    parsed = raw.select(
        "*", "_metadata", struct(*map(_parse_field, schema)).alias("_typed")
    )
    validated = parsed.withColumn("_fault", _record_error(schema))
    error_message = concat(
        "_fault", lit(" in "), "_metadata.file_name", lit(": "), record_preview
    )
    materialized = materialize(
        validated.select(
            "_typed.*",
            *extra_columns,
            when(isnotnull("_fault"), error_message).alias("_example"),
        )
    )
    error_count, sample_error = materialized.agg(
        count("_example"), F.min("_example")
    ).first()
    if error_count:
        raise MalformedRecordsError(
            f"{error_count:,} record(s) of {path} cannot be read. One has {sample_error}"
        )
    return materialized.drop("_example")


def _parse_field(field: StructField) -> Column:
    is_string = isinstance(field.dataType, StringType)
    value = col(field.name) if is_string else cast_field(field.name, field.dataType)
    return value.alias(field.name)


def _record_error(schema: StructType) -> Column:
    error = when(
        isnotnull(_CORRUPT_RECORD_COLUMN), "more or fewer fields than its header"
    )
    for field in schema:
        value = col("_typed")[field.name]
        if field.name == KEY:
            error = error.when(isnull(value), f"no readable {KEY}")
        elif field.name == LABEL:
            error = error.when(
                isnull(value) | ~value.isin(LEGIT, FRAUD), f"no {LABEL} of 0 or 1"
            )
        elif not isinstance(field.dataType, StringType):
            is_present = ~col(field.name).isin(*MISSING_TOKENS)
            error = error.when(
                isnull(value) & is_present, f"an unreadable {field.name}"
            )
    return error
