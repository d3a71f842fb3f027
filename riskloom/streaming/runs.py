"""Read an input as a stream and keep an output table in sync with it across restarts."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import DataStreamWriter

from riskloom.operators.cleaning import thin_copies
from riskloom.scratch import discarding_scratch
from riskloom.session import session_defaults
from riskloom.sources import schemas
from riskloom.sources.inputs import Inputs, locate, read_input
from riskloom.sources.outputs import OutputFolder
from riskloom.streaming.tables import UpsertTable

# A foreachBatch callback that takes the micro-batch DataFrame and its batch number.
BatchHandler = Callable[[DataFrame, int], None]

# Tracking every key indefinitely requires state that spills to disk and checkpoints incrementally.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Micro-batch size, trigger and state retention options for a stream.

    Without a trigger ``interval`` such as "30 seconds", the stream processes the available files
    and stops; the next run with the same output directory resumes from the checkpoint. A stored,
    order-sensitive feed is replayed ``days_per_batch`` days of arrivals at a time.

    A ``horizon`` such as "30 days" bounds the deduplication state: older keys may be evicted and
    are then counted again if they reappear. It cannot be changed for an existing checkpoint.
    Enable ``thin_copies`` for sources that may emit large numbers of duplicates of a single row.
    """

    files_per_batch: int = 1_000
    interval: str | None = None
    days_per_batch: int = 4
    horizon: str | None = None
    thin_copies: bool = False


class StreamRun:
    """A named stream that stores its table and checkpoint in ``<output_dir>/streams/<name>``."""

    def __init__(
        self, spark: SparkSession, name: str, output_dir: str | None, pace: Pace
    ):
        self.spark = spark
        self.pace = pace
        self.output = OutputFolder(
            spark, OutputFolder(spark, output_dir).path(f"streams/{name}")
        )

    def read(self, inputs: Inputs, name: str) -> DataFrame:
        """Read an input's Parquet files as a stream using its declared schema."""
        stream_df = self._files(inputs, name)
        return thin_copies(stream_df) if self.pace.thin_copies else stream_df

    def append(self, stream_df: DataFrame) -> DataFrame:
        """Append each streamed row to the output table exactly once and return the table."""
        path = self.output.path("table")
        self._run(stream_df.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(stream_df.schema).parquet(path)

    def upsert(
        self, stream_df: DataFrame, keys: Sequence[str], by: str | None = None
    ) -> DataFrame:
        """Upsert each micro-batch's changed rows into an ``UpsertTable`` and return its contents."""
        table = UpsertTable(self.output, "table", stream_df.schema, keys, by)
        writer = self._each_batch(
            stream_df, lambda updates_df, _: table.upsert(updates_df)
        )
        self._run(writer.outputMode("update"))
        return table.read()

    def follow(
        self, inputs: Inputs, name: str, order_by: Sequence[str], handler: BatchHandler
    ) -> None:
        """Call ``handler`` on each micro-batch of a feed, sequenced by the ``order_by`` columns.

        The first ``order_by`` column must be a timestamp. With a trigger interval, files are
        processed as they land and must arrive in that order. Otherwise, the feed is read as an
        unordered table and its unprocessed rows are replayed.
        """
        if self.pace.interval:
            self._run(self._each_batch(self._files(inputs, name), handler))
            return
        schema = schemas.INPUT_SCHEMAS[name]
        arrivals_glob = f"{self.output.path('arrivals')}/*"
        pending_df = read_input(self.spark, inputs, name)
        replayed_count = 0
        if self.output.has("arrivals"):
            replayed_df = self.spark.read.schema(schema).parquet(arrivals_glob)
            replayed_count = replayed_df.count()
            high_water_mark = replayed_df.agg(F.max(struct(*order_by))).scalar()
            pending_df = pending_df.filter(struct(*order_by) > high_water_mark)
        period_sql = f"datediff(date({order_by[0]}), DATE '0001-01-01') div {self.pace.days_per_batch}"
        partitioned_df = pending_df.withColumn(
            "portion", expr(f"printf('%07d-{replayed_count}', {period_sql})")
        )

        stream_df = self.spark.readStream.schema(schema).parquet(
            arrivals_glob, recursiveFileLookup=True
        )
        # Process each partition before publishing the next so that batches stay in order.
        process_available = partial(self._run, self._each_batch(stream_df, handler))
        if replayed_count:
            process_available()
        self.output.write_partitions(
            "arrivals", partitioned_df, "portion", process_available
        )

    def _files(self, inputs: Inputs, name: str) -> DataFrame:
        parent, separator, basename = (
            locate(self.spark, inputs, name).rstrip("/").rpartition("/")
        )
        reader = self.spark.readStream.schema(schemas.INPUT_SCHEMAS[name])
        # A glob pattern lets the file source accept a single file as well as a directory.
        pattern = f"{parent}{separator}{{{basename}}}"
        return reader.option("maxFilesPerTrigger", self.pace.files_per_batch).parquet(
            pattern
        )

    def _each_batch(
        self, stream_df: DataFrame, handler: BatchHandler
    ) -> DataStreamWriter:
        def process_with_cleanup(batch_df: DataFrame, batch_no: int) -> None:
            with discarding_scratch(self.spark):
                handler(batch_df, batch_no)

        return stream_df.writeStream.foreachBatch(process_with_cleanup)

    def _run(self, writer: DataStreamWriter) -> None:
        interval = self.pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_path = self.output.path("checkpoint")
        with _QUERY_START_LOCK, session_defaults(self.spark, _STATE_STORE_DEFAULTS):
            query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
        try:
            query.awaitTermination()
        finally:
            query.stop()
