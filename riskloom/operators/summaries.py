"""Helpers for small tables whose size depends on the columns or the model, not the row count."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom import limits


class SummaryTooLargeError(ValueError):
    """A table that was expected to be small exceeds the limits for a summary."""


def collect_summary(summary: DataFrame, description: str) -> pa.Table:
    """Collect a summary to the driver, raising ``SummaryTooLargeError`` if it exceeds a limit."""
    table = summary.limit(limits.SUMMARY_ROWS + 1).toArrow()
    if table.num_rows > limits.SUMMARY_ROWS:
        raise SummaryTooLargeError(
            f"There are more than {limits.SUMMARY_ROWS:,} {description}."
        )
    if table.nbytes > limits.SUMMARY_BYTES:
        raise SummaryTooLargeError(
            f"The {description} take more than {limits.SUMMARY_BYTES:,} bytes."
        )
    return table


def materialize_summary(summary: DataFrame, description: str) -> DataFrame:
    """Compute a summary once, so that later uses see the same values without another scan."""
    table = collect_summary(summary, description)
    return summary.sparkSession.createDataFrame(table, summary.schema)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_named_tables(
    name_column: str, tables: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union tables with matching columns, adding each table's name as the first column."""
    result_df, *other_dfs = (
        table.select(lit(name).alias(name_column), "*")
        for name, table in tables.items()
    )
    for df in other_dfs:
        result_df = result_df.unionByName(df)
    return result_df
