"""Distributed k-nearest-neighbour search without an all-pairs comparison.

If the points can be broadcast, each task searches the full set for its own queries and the shuffle
stays linear. Otherwise the points are spatially partitioned into task-sized cells. Each point is
first queried against its own cell, which gives an upper bound on the distance to its neighbours.
It is then routed only to the other cells within that radius, and Spark keeps the top k results
across cells. The search does not depend on the number of cores.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    row_number,
)
from pyspark.sql.types import StructType

from riskloom import limits
from riskloom.functions.draws import random_fraction
from riskloom.operators.proximity import ROUNDING_TOLERANCE, KdPartitioner, PointIndex
from riskloom.operators.skew import SALT_COLUMN, find_hot_keys
from riskloom.operators.summaries import collect_summary
from riskloom.operators.vectors import as_matrix
from riskloom.scratch import materialize
from riskloom.settings import KEY, NUM_NEIGHBOURS

_NEIGHBOURS_SCHEMA = "neighbour_id array<bigint>, distance array<double>"
_MIN_QUERIES_PER_TASK = 1_000
_NUMBER_BYTES = 8
_SAMPLE_PER_CELL = 32
_SMALLEST_SAMPLE = 1_000

# Extra partitions reduce the chance that two cells hash to the same task.
_PARTITIONS_PER_CELL = 4


def nearest_neighbours(
    points: DataFrame, count: int = NUM_NEIGHBOURS, reach: float = 1.0
) -> DataFrame:
    """Return rank (``place``), ``neighbour_id`` and Euclidean ``distance`` of each key's neighbours.

    ``points`` must have unique keys and a ``features`` array or vector with no missing values, and
    is read several times. Ties go to the smaller key. A ``reach`` below 1 prunes regions beyond that
    fraction of a point's search radius, which is faster but may miss a true nearest neighbour.
    """
    queries = points.select(KEY, "features", lit(math.inf).alias("radius"))
    num_points = points.count()
    first_row = points.select("features").first()
    # Tasks hold the points as a dense matrix, regardless of how they are stored.
    if (
        first_row is None
        or num_points * (len(first_row[0]) + 1) * _NUMBER_BYTES
        <= limits.BROADCAST_BYTES
    ):
        results = _search_global_index(queries, num_points, count, reach)
    else:
        results = _search_across_cells(
            queries, _build_spatial_partitions(points, num_points), count, reach
        )

    distance_window = Window.partitionBy(KEY).orderBy("distance", "neighbour_id")
    return (
        results.select(KEY, inline(arrays_zip("neighbour_id", "distance")))
        .select(
            KEY,
            row_number().over(distance_window).alias("place"),
            "neighbour_id",
            "distance",
        )
        .filter(col("place") <= count)
    )


def _search_global_index(
    queries: DataFrame, num_points: int, count: int, reach: float
) -> DataFrame:
    """Broadcast all candidates and search them with a bounded number of queries per task."""
    sc = queries.sparkSession.sparkContext
    candidates = _select_candidates(queries.withColumn("cell", lit(0)), count).drop(
        "cell"
    )
    candidates_bc = sc.broadcast(candidates.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if query_batches := list(batches):
            results = _append_neighbours(
                pa.Table.from_batches(query_batches), candidates_bc.value, count, reach
            )
            yield from results.to_batches()

    # The search is CPU-bound, so Spark's size-based partitioning would leave most cores idle.
    num_partitions = min(sc.defaultParallelism, num_points // _MIN_QUERIES_PER_TASK)
    num_partitions = max(num_partitions, math.ceil(num_points / limits.TASK_ROWS))
    partitioned_df = (
        queries.repartition(num_partitions, KEY) if num_partitions > 1 else queries
    )
    schema = StructType([*queries.schema, *StructType.fromDDL(_NEIGHBOURS_SCHEMA)])
    return partitioned_df.mapInArrow(search_partition, schema)


def _build_spatial_partitions(points: DataFrame, num_points: int) -> KdPartitioner:
    """Build a k-d partitioner with cell boundaries estimated from a sample of the points."""
    num_cells = min(math.ceil(num_points / limits.TASK_ROWS), limits.MAX_TASKS)
    fraction = max(num_cells * _SAMPLE_PER_CELL, _SMALLEST_SAMPLE) / num_points
    sample_df = points.filter(random_fraction(KEY, "cell borders") < fraction).select(
        KEY, "features"
    )
    sample = collect_summary(sample_df, "sampled points").sort_by(KEY)
    return KdPartitioner(
        as_matrix(sample["features"]), 1.25 * sample.num_rows / num_cells
    )


def _search_across_cells(
    queries: DataFrame, cells: KdPartitioner, count: int, reach: float
) -> DataFrame:
    """Search each query's own cell, then the other cells within the resulting search radius."""
    cell_udf = arrow_udf(
        lambda vectors: pa.array(cells.containing(as_matrix(vectors))), "int"
    )
    assigned_df = materialize(queries.withColumn("cell", cell_udf("features")))
    candidates = materialize(_select_candidates(assigned_df, count))
    cells.enclose(_indicator_ranges(candidates, cells))
    local_results = materialize(
        _search_routed_queries(assigned_df, candidates, len(cells), count, reach)
    )

    radius = coalesce(get("distance", count - 1), "radius").alias("radius")
    bounded_df = local_results.select(KEY, "features", radius, "cell")

    def route(df: DataFrame) -> DataFrame:
        return df.mapInArrow(partial(_route_to_nearby_cells, cells, reach), df.schema)

    return local_results.unionByName(
        _search_routed_queries(bounded_df, candidates, len(cells), count, reach, route)
    )


def _indicator_ranges(candidates: DataFrame, cells: KdPartitioner) -> list[tuple]:
    """Compute per-cell indicator feature bounds on all candidates, as sampling misses rare values."""

    def compute_batch_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, mins, maxs in cells.ranges(as_matrix(batch["point"])):
                keys = {"cell": np.full(len(mins), cell), "axis": np.arange(len(mins))}
                yield pa.record_batch(keys | {"least": mins, "greatest": maxs})

    if not cells.is_indicator.any():
        return []
    ranges = (
        candidates.mapInArrow(
            compute_batch_ranges,
            "cell bigint, axis bigint, least double, greatest double",
        )
        .groupBy("cell", "axis")
        .agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"))
        .groupBy("cell")
        .agg(expr("sort_array(collect_list(struct(axis, least, greatest))) AS axes"))
        .select("cell", "axes.least", "axes.greatest")
    )
    return [
        tuple(cell.values()) for cell in collect_summary(ranges, "cells").to_pylist()
    ]


def _select_candidates(assigned_df: DataFrame, count: int) -> DataFrame:
    """Keep the first ``count + 1`` duplicates of each point by key; the rest cannot be neighbours."""
    duplicate_rank = row_number().over(Window.partitionBy("features").orderBy(KEY))
    candidates = assigned_df.withColumn("copy_no", duplicate_rank).filter(
        col("copy_no") <= count + 1
    )
    return candidates.selectExpr("cell AS cell", f"{KEY} AS id", "features AS point")


def _search_routed_queries(
    queries: DataFrame,
    candidates: DataFrame,
    cells: int,
    count: int,
    reach: float,
    route: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add the nearest candidates from each routed query's cell, salting hot cells to reduce skew."""

    def search_cell(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _append_neighbours(query_table, candidate_table, count, reach)

    (hot_cells,) = find_hot_keys(queries, ["cell"], after=route)
    salted_dfs = hot_cells.spread(route(queries), KEY), hot_cells.replicate(candidates)
    # The search is CPU-bound, so set the partition count to stop Spark coalescing small partitions.
    num_partitions = min(
        _PARTITIONS_PER_CELL * cells + sum(hot_cells.lanes.values()), limits.MAX_TASKS
    )
    left, right = (
        df.repartition(num_partitions, "cell", SALT_COLUMN).groupBy("cell", SALT_COLUMN)
        for df in salted_dfs
    )
    schema = StructType(
        [*salted_dfs[0].schema, *StructType.fromDDL(_NEIGHBOURS_SCHEMA)]
    )
    return left.cogroup(right).applyInArrow(search_cell, schema).drop(SALT_COLUMN)


def _route_to_nearby_cells(
    cells: KdPartitioner, reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each query to every cell within its search radius, excluding its own cell."""
    for batch in batches:
        source_cells = batch["cell"].to_numpy()
        radius = batch["radius"].to_numpy() * (reach + ROUNDING_TOLERANCE)
        for cell, query_idx in cells.within_reach(
            as_matrix(batch["features"]), radius**2
        ):
            routed_batch = batch.drop_columns("cell").take(
                query_idx[source_cells[query_idx] != cell]
            )
            yield routed_batch.append_column(
                "cell", pa.repeat(np.int32(cell), routed_batch.num_rows)
            )


def _append_neighbours(
    query_table: pa.Table, candidate_table: pa.Table, count: int, reach: float
) -> pa.Table:
    query_idx, ids, distances = _find_nearest(
        query_table, candidate_table, count, reach
    )
    offsets = np.searchsorted(query_idx, np.arange(query_table.num_rows + 1)).astype(
        np.int32
    )
    for name, values in (("neighbour_id", ids), ("distance", distances)):
        query_table = query_table.append_column(
            name, pa.ListArray.from_arrays(offsets, values)
        )
    return query_table


def _find_nearest(
    query_table: pa.Table, candidate_table: pa.Table, count: int, reach: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, neighbour ids and distances, sorted by query, distance and id."""
    if query_table.num_rows == 0 or candidate_table.num_rows == 0:
        return np.empty(0, int), np.empty(0, np.int64), np.empty(0)
    candidate_table = candidate_table.sort_by("id")
    queries = as_matrix(query_table["features"])
    points = as_matrix(candidate_table["point"])
    radius = query_table["radius"].to_numpy()
    query_idx, candidate_idx, distances = PointIndex(points).close_pairs(
        queries, radius, count + 1, reach
    )
    ids = candidate_table["id"].to_numpy()[candidate_idx]
    order = np.lexsort((ids, distances, query_idx))
    order = order[(ids != query_table[KEY].to_numpy()[query_idx])[order]]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
        < count
    ]
    return query_idx[order], ids[order], distances[order]
