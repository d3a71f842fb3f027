"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from riskloom import files

_SCRATCH_DIR_LOCK = threading.Lock()
_scratch_tables: ContextVar[list[str] | None] = ContextVar(
    "scratch tables", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the folder named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets a temporary folder, which
    lasts as long as the process.
    """
    sc = spark.sparkContext
    with _SCRATCH_DIR_LOCK:
        scratch_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if scratch_dir is None:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            scratch_dir = tempfile.mkdtemp(prefix="riskloom-")
            atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_dir(spark)}/riskloom/{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so later passes reuse it and prune columns."""
    spark = df.sparkSession
    path = fresh_folder(spark, "scratch")
    if (tracked_paths := _scratch_tables.get()) is not None:
        tracked_paths.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitions and the row order within them."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def discarding_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables written by ``materialize`` inside the block.

    This includes tables written through ``run_concurrently``, but not by unrelated threads. A job's
    result may still read from these tables, so it must be consumed or saved inside the block.
    """
    tracked_paths: list[str] = []
    token = _scratch_tables.set(tracked_paths)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for path in tracked_paths:
            files.delete_directory(spark, path)
