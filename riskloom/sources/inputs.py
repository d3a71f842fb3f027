"""Read named inputs from tables or CSV files using their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from riskloom import files
from riskloom.operators.cleaning import with_surrogate_key
from riskloom.settings import KEY
from riskloom.sources import schemas
from riskloom.sources.csv_files import read_csv, read_untyped_csv

# Either a directory with one ``<name>.parquet`` or ``<name>.csv`` per input, or a mapping from
# input name to location. A location is a path, or ``table:<table_name>`` for a catalog table.
Inputs = str | Mapping[str, str]

CSV_GLOB = "*.{csv,csv.*}"

_CATALOG_PREFIX = "table:"


class InputError(ValueError):
    """Raised when an input or a required column is missing."""


def get_catalog_table_name(inputs: Inputs, name: str) -> str | None:
    """Return an input's catalog table name, or None if the input is path-based."""
    location = str(inputs.get(name, "")) if isinstance(inputs, Mapping) else ""
    return (
        location.removeprefix(_CATALOG_PREFIX)
        if location.startswith(_CATALOG_PREFIX)
        else None
    )


def locate(spark: SparkSession, inputs: Inputs, name: str) -> str:
    """Resolve an input name to an existing file or directory."""
    if isinstance(inputs, Mapping):
        candidates = [inputs[name]] if name in inputs else []
    else:
        candidates = [f"{inputs}/{name}{suffix}" for suffix in (".parquet", ".csv", "")]
    for path in candidates:
        if files.exists(spark, path):
            return path
    raise InputError(
        f"Input '{name}' is absent; looked for: {', '.join(candidates) or 'no path'}."
    )


def read_input(
    spark: SparkSession, inputs: Inputs, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read only an input's declared columns, matched by name regardless of case or order.

    ``schema`` overrides the input's default schema. Transactions without a key column get a
    surrogate key, which is the same for identical rows.
    """
    schema = schema or schemas.INPUT_SCHEMAS[name]
    source_df, csv_path = _open(spark, inputs, name)
    needs_surrogate_key = KEY in schema.names and KEY not in map(
        str.lower, source_df.columns
    )
    required_schema = schemas.drop_field(schema, KEY) if needs_surrogate_key else schema
    _require_columns(source_df, required_schema, name)
    order_columns = [_file_order().alias("_order")] if needs_surrogate_key else []
    if csv_path:
        df = read_csv(spark, csv_path, required_schema, *order_columns)
    else:
        df = source_df.to(required_schema).select("*", *order_columns)
    return with_surrogate_key(df, "_order") if needs_surrogate_key else df


def read_raw_input(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    """Read an input with its source schema, inferring column types for CSV."""
    source_df, csv_path = _open(spark, inputs, name)
    return (
        read_untyped_csv(spark, csv_path, infer_types=True) if csv_path else source_df
    )


def _open(
    spark: SparkSession, inputs: Inputs, name: str
) -> tuple[DataFrame, str | None]:
    """Return the source DataFrame and its CSV path, if any. CSV columns are read as strings."""
    if table_name := get_catalog_table_name(inputs, name):
        if not spark.catalog.tableExists(table_name):
            raise InputError(
                f"Input '{name}' is absent; the catalog has no table {table_name}."
            )
        return spark.table(table_name), None
    path = locate(spark, inputs, name)
    if _contains_csv(spark, path):
        return read_untyped_csv(spark, path), path
    return spark.read.parquet(path), None


def _contains_csv(spark: SparkSession, path: str) -> bool:
    extensions = path.rstrip("/").rsplit("/", 1)[-1].lower().split(".")[1:]
    if "parquet" in extensions:
        return False
    return "csv" in extensions or files.has_matching_paths(spark, f"{path}/{CSV_GLOB}")


def _require_columns(df: DataFrame, required_schema: StructType, name: str) -> None:
    available_columns = {column.lower() for column in df.columns}
    missing_columns = [
        column for column in required_schema.names if column not in available_columns
    ]
    if missing_columns:
        raise InputError(
            f"Input '{name}' lacks the columns: {', '.join(missing_columns)}."
        )


def _file_order() -> Column:
    return struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
