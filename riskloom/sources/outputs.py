"""Write a job's tables, reports and models to stable paths of the form ``<root>/<name>``.

An output is written to ``_staging``, moved to ``_ready`` once complete, and then swapped in for the
previous version. As a result, external readers can use the stable path, an interrupted run leaves
a complete output available, and a job can overwrite a table it is reading.

A run deletes only data it wrote itself. Replaced outputs from previous runs are archived in
``_replaced``.
"""

import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from riskloom import files
from riskloom.scratch import fresh_folder
from riskloom.session import run_concurrently
from riskloom.sources.csv_files import write_csv

log = logging.getLogger(__name__)

Report = DataFrame | Callable[[], DataFrame]

_MAX_LOGGED_ROWS = 20


class OutputFolder:
    """Reads and writes one run's named outputs. ``root`` defaults to a new shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else fresh_folder(spark, "output")
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        """Return the stable path of an output."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a complete version of an output exists."""
        return any(
            files.exists(self.spark, path)
            for path in (self._ready(name), self.path(name))
        )

    def current(self, name: str) -> str:
        """Return an output's stable path, or its ``_ready`` path if publishing was interrupted."""
        for path in (self._ready(name), self.path(name)):
            if files.exists(self.spark, path):
                return path
        raise FileNotFoundError(
            f"No output named '{name}' has been written to {self.root}."
        )

    def superseded(self, name: str) -> list[str]:
        """List an output's archived versions, oldest first, for use by a retention job."""
        return files.list_matching_paths(self.spark, f"{self.root}/_replaced/{name}/*")

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.spark.read.parquet(self.current(name))

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table with ``df`` and read it back."""
        return self.spark.read.schema(df.schema).parquet(
            self._replace(name, df.write.parquet)
        )

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Overwrite a CSV output with ``df`` and return its directory."""
        return self._replace(name, partial(write_csv, df))

    def write_partitions(
        self,
        name: str,
        df: DataFrame,
        by: str,
        on_publish: Callable[[], None] = lambda: None,
    ) -> None:
        """Overwrite only the partitions present in ``df``, in partition name order."""
        with self._staging() as staging_path:
            df.write.partitionBy(by).parquet(staging_path)
            for partition_path in files.list_matching_paths(
                self.spark, f"{staging_path}/{by}=*"
            ):
                self._publish(
                    f"{name}/{partition_path.rpartition('/')[2]}", partition_path
                )
                on_publish()

    def recover_partitions(self, name: str) -> None:
        """Finish publishing any partitions that an interrupted run left in ``_ready``."""
        for ready_path in files.list_matching_paths(
            self.spark, f"{self._ready(name)}/*=*"
        ):
            self._move_in(f"{name}/{ready_path.rpartition('/')[2]}")

    def save_model(self, name: str, model: MLWritable) -> str:
        """Save a fitted model, replacing any previous version, and return its path."""
        return self._replace(f"models/{name}", model.save)

    def report(self, topic: str, **reports: Report) -> dict[str, DataFrame]:
        """Write small tables to ``reports/<topic>/<name>`` concurrently, then log and return them.

        Pass a callable for any report that triggers Spark jobs while it is being built.
        """
        tasks = {
            name: partial(self._report, f"reports/{topic}/{name}", report)
            for name, report in reports.items()
        }
        return run_concurrently(self.spark, tasks)

    def _report(self, name: str, report: Report) -> DataFrame:
        df = self.write(name, report if isinstance(report, DataFrame) else report())
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s\n%s",
                name,
                df.limit(_MAX_LOGGED_ROWS).toPandas().to_string(index=False),
            )
        return df

    def _ready(self, name: str) -> str:
        return f"{self.root}/_ready/{name}"

    def _replace(self, name: str, write_fn: Callable[[str], None]) -> str:
        with self._staging() as staging_path:
            write_fn(staging_path)
            self._publish(name, staging_path)
        log.info("Wrote %s", self.path(name))
        return self.path(name)

    @contextmanager
    def _staging(self) -> Iterator[str]:
        staging_path = f"{self.root}/_staging/{uuid.uuid4().hex}"
        try:
            yield staging_path
        finally:
            files.delete_directory(self.spark, staging_path)

    def _publish(self, name: str, staging_path: str) -> None:
        if files.exists(self.spark, self._ready(name)):
            self._move_in(name)
        if files.exists(self.spark, self.path(name)):
            files.move(self.spark, staging_path, self._ready(name))
            self._move_in(name)
        else:
            files.move(self.spark, staging_path, self.path(name))
        self._written.add(name)

    def _move_in(self, name: str) -> None:
        archive_path = f"{self.root}/_replaced/{name}/{datetime.now(timezone.utc):%Y%m%d-%H%M%S-%f}"
        if files.exists(self.spark, self.path(name)):
            files.move(self.spark, self.path(name), archive_path)
        files.move(self.spark, self._ready(name), self.path(name))
        if name in self._written:
            files.delete_directory(self.spark, archive_path)
