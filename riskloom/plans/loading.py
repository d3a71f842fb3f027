"""CSV ingestion jobs.

The ``export_lines`` input is either a table of raw CSV lines or a directory with CSV files in
subdirectories named ``purchases``, ``card`` and ``ip_ranges``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from riskloom import files
from riskloom.functions.addresses import ADDRESS_COUNT
from riskloom.operators.cleaning import replace_nans_with_nulls
from riskloom.settings import KEY
from riskloom.sources import schemas
from riskloom.sources.deliveries import infer_column_types, load_delivery, read_lines
from riskloom.sources.inputs import (
    CSV_GLOB,
    Inputs,
    get_catalog_table_name,
    locate,
    read_input,
)
from riskloom.sources.outputs import OutputFolder


def load_purchase_csv(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Load purchase CSV files into typed rows, quarantining lines that cannot be tokenized."""
    return _ingest_delivery(spark, inputs, output_dir, "purchases", schemas.PURCHASES)


def load_card_csv(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Load card CSV files into typed rows, quarantining lines that cannot be tokenized."""
    return _ingest_delivery(spark, inputs, output_dir, "card", schemas.CARD_PAYMENTS)


def load_ip_range_csv(
    spark: SparkSession, inputs: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Load IP range CSV files, flagging ranges with two valid, ordered bounds as ``usable``."""
    lower = col("lower_bound_ip_address")
    upper = col("upper_bound_ip_address")
    is_usable = coalesce(lower.between(0, upper) & (upper < ADDRESS_COUNT), lit(False))
    ranges_df = _ingest_delivery(
        spark, inputs, output_dir, "ip_ranges", schemas.IP_RANGES
    )
    return ranges_df.withColumn("usable", is_usable)


def infer_csv_types(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Infer each CSV file's column types from all of its values to detect schema drift."""
    return infer_column_types(_read_export_lines(spark, inputs))


def _read_export_lines(spark: SparkSession, inputs: Inputs) -> DataFrame:
    if not get_catalog_table_name(inputs, "export_lines"):
        pattern = f"{locate(spark, inputs, 'export_lines')}/*/{CSV_GLOB}"
        if files.has_matching_paths(spark, pattern):
            return read_lines(spark, pattern)
    return read_input(spark, inputs, "export_lines")


def export_and_reload_csv(
    transactions_df: DataFrame, output: OutputFolder, name: str = "handover"
) -> DataFrame:
    """Export transactions to CSV and read them back as a downstream consumer would.

    Returns each distinct reloaded row with its ``record_count``. The round trip preserves all
    values except NaN, which becomes null.
    """
    path = output.write_csv(f"{name}.csv", replace_nans_with_nulls(transactions_df))
    reloaded_df = read_input(output.spark, {name: path}, name, transactions_df.schema)
    return reloaded_df.groupBy(reloaded_df.columns).agg(
        count("*").alias("record_count")
    )


def _ingest_delivery(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None,
    kind: str,
    schema: StructType,
) -> DataFrame:
    lines_df = _read_export_lines(spark, inputs).filter(col("kind") == kind)
    delivery = load_delivery(lines_df, schemas.drop_field(schema, KEY))
    OutputFolder(spark, output_dir).report(
        f"{kind}_delivery", quarantine=delivery.rejected, rows_per_file=delivery.tally
    )
    return delivery.loaded
