"""Detection and salting of hot keys, which have more rows than one task should process.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. It
does not handle windows, co-groups or joins with an aggregate, which is where a default device
fingerprint or a guest account causes skew in this project.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from riskloom import limits
from riskloom.operators.summaries import create_small_dataframe
from riskloom.settings import SEED

SALT_COLUMN = "_lane"

_SAMPLES_PER_TASK = 200
# Fraction of limits.TASK_ROWS above which expensive per-row work justifies a shuffle.
_SLOW_ROWS_FRACTION = 0.2


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a set of key columns, including null; falsy if there are none.

    ``lanes`` maps each hot key's hash to its number of task-sized salt buckets. Salting only
    affects how work is distributed, so hash collisions and missed keys never change the results.
    """

    columns: tuple[str, ...]
    lanes: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.lanes)

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a DataFrame into rows with a hot key and all other rows."""
        tagged_df = self._with_lane_count(df)
        return tagged_df.filter("_lanes > 1").drop("_lanes"), tagged_df.filter(
            "_lanes = 1"
        ).drop("_lanes")

    def spread(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Add ``SALT_COLUMN``, salting hot keys by hashing the high-cardinality ``salt_by``."""
        salt = pmod(xxhash64(salt_by), "_lanes")
        return self._with_lane_count(df).withColumn(SALT_COLUMN, salt).drop("_lanes")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt value, to join with ``spread`` output."""
        salt = expr("explode(sequence(0L, _lanes - 1))")
        return self._with_lane_count(df).withColumn(SALT_COLUMN, salt).drop("_lanes")

    def _with_lane_count(self, df: DataFrame) -> DataFrame:
        if not self:
            return df.withColumn("_lanes", lit(1))
        hot_keys_df = create_small_dataframe(
            df.sparkSession, self.lanes.items(), "_hash bigint, _lanes bigint"
        )
        joined_df = df.join(
            broadcast(hot_keys_df), xxhash64(*self.columns) == col("_hash"), "left"
        )
        return joined_df.drop("_hash").fillna(1, ["_lanes"])


def find_hot_keys(
    df: DataFrame,
    *key_sets: Sequence[str],
    after: Callable[[DataFrame], DataFrame] = lambda sample: sample,
) -> list[HotKeys]:
    """Detect the hot keys of several sets of columns from a single small sample.

    At most ``limits.MAX_HOT_KEYS`` are kept, most frequent first, so they are safe to broadcast.
    If the keys come from an expensive transform, pass it as ``after`` to run it on the sample only.
    """
    sampled_per_task = min(_SAMPLES_PER_TASK, limits.TASK_ROWS)
    hashes = array(*[xxhash64(*keys) for keys in key_sets])
    top_keys = (
        df.sample(fraction=sampled_per_task / limits.TASK_ROWS, seed=SEED)
        .transform(after)
        .select(posexplode(hashes).alias("key_set", "key_hash"))
        .groupBy("key_set", "key_hash")
        .count()
        .filter(col("count") > sampled_per_task)
        .orderBy(desc("count"))
        .take(limits.MAX_HOT_KEYS)
    )
    salt_counts = [{} for _ in key_sets]
    for key_set, key_hash, sample_count in top_keys:
        salt_counts[key_set][key_hash] = min(
            math.ceil(sample_count / sampled_per_task), limits.MAX_TASKS
        )
    return [HotKeys(tuple(keys), counts) for keys, counts in zip(key_sets, salt_counts)]


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by unique keys when expensive per-row work would leave most cores idle.

    Spark sizes partitions by stored bytes, so compressed text can yield a few very large tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_underpartitioned = 2 * df.rdd.getNumPartitions() <= cores
    if is_underpartitioned and df.count() > limits.TASK_ROWS * _SLOW_ROWS_FRACTION:
        return df.repartition(cores, *keys)
    return df
