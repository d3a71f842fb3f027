"""Verification of candidate edges within LSH buckets, without enumerating all pairs in a bucket.

1. Each shingle set is compared with one hub: the best-connected set in any of its buckets. A
   cluster of near-duplicates shares a hub, so it takes one comparison per member at any size.
2. This resolves every bucket whose members all link to the same hub. In the other buckets, a set is
   pruned if it would miss the threshold even against a set containing all its non-unique shingles.
   This removes texts that share only boilerplate.
3. The remaining sets are partitioned into blocks by hub, and blocks that share a bucket are
   compared in tiles of bounded size. Each tile returns a spanning forest of its edges.

No step drops an edge that could join two connected components. Only the last step can take
quadratic time, and only for sets that are similar to a large cluster but not linked to its hub.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    size,
    struct,
    zeroifnull,
)

from riskloom.llm.arrays import offsets_to_parent_indices
from riskloom.llm.corpus import salted_join
from riskloom.llm.sketching import SimilarityConfig
from riskloom.operators.joins import lookup_join
from riskloom.scratch import materialize

# Target shingles per block. Each set adds ``_SET_WEIGHT``, which also bounds the sets per block.
BLOCK_WEIGHT = 2**19
_SET_WEIGHT = 2**10
_MAX_MATRIX_CELLS = 2**22


def bucket_members(nodes: DataFrame) -> DataFrame:
    """Return a row per ``node`` and shared ``bucket``; ``pull`` sums those buckets' sizes."""
    members = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    total_bucket_size = F.sum("count").over(Window.partitionBy("node")).alias("pull")
    shared_members = salted_join(members, shared_buckets, ["bucket"], "node")
    return materialize(shared_members.select("node", "bucket", total_bucket_size))


def choose_hubs(members: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``hub``: the highest-``pull`` node in its buckets, possibly itself."""
    leaders = members.groupBy("bucket").agg(
        F.max(struct("pull", "node")).alias("leader")
    )
    with_leaders = salted_join(members, leaders, ["bucket"], "node")
    return with_leaders.groupBy("node").agg(F.max("leader").node.alias("hub"))


def find_verified_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges ``a``-``b`` giving the same components as all matches within buckets.

    ``shingle_sets`` holds the ``hub``, ``bands``, ``n_shingles`` and ``shingles`` of each member.
    """
    hub_comparisons = materialize(_compare_with_hubs(shingle_sets, similarity))
    hub_edges = hub_comparisons.filter("linked").selectExpr("node AS a", "hub AS b")
    unresolved = materialize(_filter_multi_hub_buckets(members, hub_comparisons))
    if unresolved.isEmpty():
        return hub_edges

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, similarity)

    candidates = materialize(
        _check_similarity_upper_bound(unresolved, shingle_sets, similarity)
    )
    tiles = _assign_tiles(candidates).join(
        shingle_sets.select("node", "bands", "shingles"), "node"
    )
    return hub_edges.unionByName(
        tiles.groupBy("host", "part").applyInArrow(compare, "a long, b long")
    )


def _compare_with_hubs(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    hubs = shingle_sets.selectExpr("node AS hub", "shingles AS hub_shingles")
    pairs = lookup_join(
        shingle_sets.filter("node <> hub"), hubs, ["hub"], spread_by="node", how="inner"
    )
    intersection_size = size(array_intersect("shingles", "hub_shingles")).cast("bigint")
    is_linked = similarity.links(
        intersection_size, col("n_shingles"), size("hub_shingles")
    )
    self_pairs = shingle_sets.filter("node = hub").selectExpr(
        "node", "hub", "n_shingles", "true AS linked"
    )
    return pairs.select(
        "node", "hub", "n_shingles", is_linked.alias("linked")
    ).unionByName(self_pairs)


def _filter_multi_hub_buckets(
    members: DataFrame, hub_comparisons: DataFrame
) -> DataFrame:
    """Keep members of buckets spanning multiple hubs, with each bucket's ``smallest`` set size."""
    compared_members = members.drop("pull").join(hub_comparisons, "node")
    representative = expr("if(linked, hub, node)")
    bucket_stats = compared_members.groupBy("bucket").agg(
        (F.min(representative) < F.max(representative)).alias("unsettled"),
        F.min("n_shingles").alias("smallest"),
    )
    return salted_join(
        compared_members,
        bucket_stats.filter("unsettled").drop("unsettled"),
        ["bucket"],
        "node",
    )


def _check_similarity_upper_bound(
    unresolved: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune members that have too many unique shingles to reach the similarity threshold."""
    unique_counts = (
        shingle_sets.join(unresolved, "node", "left_semi")
        .select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    n_shared = col("n_shingles") - zeroifnull("private")
    can_match = similarity.links(
        n_shared, col("n_shingles"), greatest(n_shared, "smallest")
    )
    return (
        unresolved.join(unique_counts, "node", "left")
        .filter(can_match)
        .drop("private", "smallest")
    )


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Assign nodes to tiles: a ``host`` block and one ``part`` of smaller blocks in its buckets."""
    blocks = materialize(_assign_blocks(candidates.drop("bucket").distinct()))
    bucket_blocks = candidates.select("node", "bucket").join(blocks, "node")
    bucket_blocks = bucket_blocks.groupBy("bucket", "block", "home", "weight").count()
    left, right = (
        bucket_blocks.select("bucket", struct("*").alias(side)) for side in ("h", "g")
    )
    block_pairs = (
        left.join(right, "bucket")
        .filter(
            "(h.weight, h.block) > (g.weight, g.block) OR h.block = g.block AND h.count > 1"
        )
        .filter("(h.home = g.home) IS NOT TRUE")
        .selectExpr("h.block AS host", "g.block AS guest", "g.weight")
        .distinct()
    )
    preceding_weight = F.sum("weight").over(
        Window.partitionBy("host").orderBy("guest")
    ) - col("weight")
    return (
        block_pairs.withColumn("part", floor(preceding_weight / BLOCK_WEIGHT))
        .select("host", "part", explode(array("host", "guest")).alias("block"))
        .distinct()
        .join(blocks, "block")
        .select("host", "part", "node")
    )


def _assign_blocks(nodes: DataFrame) -> DataFrame:
    """Partition nodes into blocks by ``hub`` and ``linked``; ``home`` is null if unlinked."""
    total_weight = F.sum(col("n_shingles") + _SET_WEIGHT)
    group_stats = nodes.groupBy("hub", "linked").agg(
        total_weight.alias("total"), ceil(total_weight / BLOCK_WEIGHT).alias("n_blocks")
    )
    return salted_join(nodes, group_stats, ["hub", "linked"], "node").selectExpr(
        "node",
        "struct(hub, linked, pmod(xxhash64(node), n_blocks) AS lane) AS block",
        "if(linked, hub, NULL) AS home",
        "total div n_blocks AS weight",
    )


def _compare_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    nodes = tile["node"].to_numpy()
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    is_candidate = np.zeros((len(nodes), len(nodes)), bool)
    for band in (
        tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1).T
    ):
        is_candidate |= band[:, None] == band
    roots = _find_component_roots(
        is_candidate
        & similarity.links(
            _count_pairwise_overlaps(shingle_sets), sizes[:, None], sizes
        )
    )
    is_non_root = roots != np.arange(len(nodes))
    return pa.table({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _count_pairwise_overlaps(shingle_sets: pa.ListArray) -> np.ndarray:
    """Compute intersection sizes between distinct sets as a product of indicator matrices."""
    shingles = shingle_sets.flatten().to_numpy()
    set_indices = offsets_to_parent_indices(shingle_sets.offsets.to_numpy())
    _, codes, frequencies = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = frequencies > 1
    keep_mask = is_shared[codes]
    columns = (np.cumsum(is_shared) - 1)[codes[keep_mask]]
    set_indices = set_indices[keep_mask]

    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    n_shared = is_shared.sum()
    chunk_size = _MAX_MATRIX_CELLS // len(shingle_sets)
    for start in range(0, n_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        indicators = np.zeros(
            (len(shingle_sets), min(chunk_size, n_shared - start)), np.float32
        )
        indicators[set_indices[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (indicators @ indicators.T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest vertex in each vertex's component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for vertex in range(len(adjacency)):
        frontier = [vertex] if roots[vertex] < 0 else []
        while len(frontier):
            roots[frontier] = vertex
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
