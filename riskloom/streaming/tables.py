"""Parquet sink tables that are updated on every micro-batch and readable by external tools."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from riskloom.operators.summaries import collect_summary, create_small_dataframe
from riskloom.scratch import materialize
from riskloom.sources.outputs import OutputFolder


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per non-null key. Set ``by`` to partition a growing table on a key column.

    Each batch rewrites only the affected partitions. Upserts are idempotent, so a batch can safely
    be retried after a restart.
    """

    output: OutputFolder
    name: str
    schema: StructType
    keys: Sequence[str]
    by: str | None = None

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        spark = self.output.spark
        if not self.output.has(self.name):
            return create_small_dataframe(spark, [], self.schema.toDDL())
        path = (
            self.output.path(self.name) if self.by else self.output.current(self.name)
        )
        return spark.read.schema(self.schema).parquet(path).select(self.schema.names)

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert rows with new keys and replace rows with existing keys."""
        updates_df = materialize(updates_df)
        if self.by is None:
            self.output.write(
                self.name, self._merged(self.read(), updates_df).hint("rebalance")
            )
            return
        self.output.recover_partitions(self.name)
        partition_col = col(self.by).cast("string")
        affected_partitions = collect_summary(
            updates_df.select(partition_col).distinct(), "partitions"
        )[0].to_pylist()
        merged_df = self._merged(
            self.read().filter(partition_col.isin(affected_partitions)), updates_df
        )
        self.output.write_partitions(
            self.name, merged_df.hint("rebalance", self.by), self.by
        )

    def _merged(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return updates_df.unionByName(
            existing_df.join(updates_df, list(self.keys), "left_anti")
        )


@dataclass(frozen=True)
class BatchPartitionedTable:
    """An append-only table with one ``batch_no=<n>`` partition per micro-batch."""

    output: OutputFolder
    name: str
    columns: str

    def read(self, before: int | None = None) -> DataFrame:
        """Read all rows, or only batches preceding ``before`` so that retries see the same data."""
        spark = self.output.spark
        if not self.output.has(self.name):
            return create_small_dataframe(spark, [], self.columns)
        reader = spark.read.schema(f"{self.columns}, batch_no bigint")
        df = reader.parquet(self.output.path(self.name))
        return (df if before is None else df.filter(col("batch_no") < before)).drop(
            "batch_no"
        )

    def add(self, batch_no: int, build_df: Callable[[], DataFrame]) -> None:
        """Build and write a batch's partition, unless an interrupted run already wrote it."""
        partition = f"{self.name}/batch_no={batch_no}"
        if not self.output.has(partition):
            self.output.write(
                partition, build_df().select(StructType.fromDDL(self.columns).names)
            )
