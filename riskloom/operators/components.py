"""Connected components of a graph given as a table of edges."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    min_by,
    when,
    xxhash64,
)

from riskloom import limits
from riskloom.functions.draws import random_long
from riskloom.operators.joins import estimate_table_bytes, lookup_join
from riskloom.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    Edges connect ``a`` and ``b``. Nodes that have only self-loops are omitted.

    Each iteration merges every node into the neighbour with the lowest random hash. This shrinks
    any graph by a constant factor, so even a long chain takes O(log n) iterations (randomised
    contraction: Bögeholz, Brand and Todor, 2020). Once at most ``limits.TASK_ROWS`` edges remain,
    a single task runs union-find and the labels are propagated back through the contractions.
    """
    contractions = []
    edges_df = _normalise_edges(edges_df)
    while edges_df.count() > limits.TASK_ROWS:
        parents_df = materialize(
            _assign_parents(edges_df, f"contraction {len(contractions)}")
        )
        edges_df = _normalise_edges(_contract_edges(edges_df, parents_df))
        contractions.append(parents_df)

    labels_df = materialize(
        edges_df.coalesce(1).mapInArrow(_union_find, "node bigint, component bigint")
    )
    for parents_df in reversed(contractions):
        labels_df = materialize(_propagate_labels(parents_df, labels_df))
    return labels_df


def _normalise_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and materialize the result."""
    canonical_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_df.filter("a <> b").distinct())


def _assign_parents(edges_df: DataFrame, salt: str) -> DataFrame:
    """Set each node's ``parent`` to whichever of itself and its neighbours has the lowest hash."""
    min_endpoint = when(
        random_long("a", salt) < random_long("b", salt), col("a")
    ).otherwise(col("b"))
    return (
        edges_df.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("parent")
        )
        .groupBy("node")
        .agg(min_by("parent", random_long("parent", salt)).alias("parent"))
    )


def _contract_edges(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    size_bytes = estimate_table_bytes(parents_df)
    contracted_df = edges_df.withColumn("edge", xxhash64("a", "b"))
    for endpoint in ("a", "b"):
        lookup_df = parents_df.withColumnRenamed("node", endpoint)
        joined_df = lookup_join(
            contracted_df,
            lookup_df,
            [endpoint],
            size_bytes,
            spread_by="edge",
            like=edges_df,
        )
        contracted_df = joined_df.withColumn(endpoint, col("parent")).drop("parent")
    return contracted_df


def _propagate_labels(parents_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Assign each node its parent's component label.

    An unlabelled parent had no remaining edges, so it is the representative of its component.
    """
    lookup_df = labels_df.withColumnRenamed("node", "parent")
    size_bytes = estimate_table_bytes(labels_df)
    labelled_df = lookup_join(
        parents_df, lookup_df, ["parent"], size_bytes, spread_by="node"
    )
    return labelled_df.select(
        "node", coalesce("component", "parent").alias("component")
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(b)] = find_root(a)
    columns = {
        "node": list(parents),
        "component": [find_root(node) for node in parents],
    }
    yield pa.record_batch(
        {name: pa.array(ids, pa.int64()) for name, ids in columns.items()}
    )
