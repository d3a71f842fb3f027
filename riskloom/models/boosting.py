"""Gradient-boosted tree training for large datasets, using one Spark aggregation per tree level.

The algorithm and resulting model match MLlib's ``GBTClassifier``, but MLlib scans every vector
element at every level, including zeros. This implementation caches rows as blocks of bin indices,
aggregates only the lower-weight child of each split, and derives its sibling by histogram
subtraction.

Rows are sampled by key and all sums are exact, so the model is independent of partitioning.
"""

import gc
import json
import math
import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from riskloom import files
from riskloom.functions.draws import random_long, random_fraction
from riskloom.models.histograms import (
    ROOT,
    Block,
    Cuts,
    Shape,
    bin_edges,
    merge,
    pack,
    unpack,
)
from riskloom.operators.summaries import collect_summary, create_small_dataframe
from riskloom.operators.vectors import numbers_and_ones
from riskloom.scratch import fresh_folder, get_scratch_dir
from riskloom.settings import KEY, LABEL

# Matches the sample size MLlib uses to compute bin edges.
_BIN_SAMPLE_ROWS = 10_000
_BATCHES_PER_BLOCK = 10
_MIN_ROWS_PER_TASK = 250_000
_MOST_TASK_ROWS = 4_000_000
_TASKS_PER_MERGE = 32
# Up to this total histogram size, collecting from every task is faster than a shuffle.
_UNMERGED_BYTES = 800_000
# Every task is serialized with all trees added since the last checkpoint.
_TREES_PER_CHECKPOINT = 10
_MAX_RESIDUAL = 4
_EXACT_BITS = 52
_GC_FREEZE_THRESHOLD = 10_000

_TREE_METADATA_SCHEMA = "_1 int, _2 string, _3 double"
_NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double,
    impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


class _Tree(NamedTuple):
    """A tree's step size, splits, and per-node sums of weights and weighted residuals."""

    step: float
    cuts: Cuts
    sums: dict[int, list[float]]

    def mean(self, node: int) -> float:
        weight, residual = self.sums[node]
        return residual / weight if weight else 0.0


class _PickledValue:
    """Pickles a value and its code once instead of per job, and unpickles as that value."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


@dataclass(frozen=True)
class _TreeGrowthContext:
    """State shared by all passes for one tree.

    Weights and weighted residuals are rounded to multiples of ``unit`` so their sums are exact.
    """

    tree_no: int
    shape: Shape
    class_weights: np.ndarray
    unit: float
    row_share: float
    scramble: int

    def sums(
        self, splits: Cuts, target_nodes: list[int], blocks: Iterator[tuple]
    ) -> Iterator[tuple]:
        """Yield a histogram of the partition's sampled rows for each target node in one level."""
        _freeze_imports()
        depth = target_nodes[0].bit_length() - 1
        shape = self.shape._replace(slots=len(target_nodes))
        node_to_slot = np.zeros(2 ** (depth + 1), np.min_scalar_type(len(target_nodes)))
        total = None
        node_to_slot[target_nodes] = range(len(target_nodes))
        for block in map(Block._make, blocks):
            nodes = block.nodes(splits, depth)
            sample_mask = block.draws * np.uint32(self.scramble) <= int(
                self.row_share * (2**32 - 1)
            )
            row_indices = np.flatnonzero(
                sample_mask & np.any([nodes == node for node in target_nodes], axis=0)
            )
            row_stats = self._amounts(
                block.labels.take(row_indices), block.scores.take(row_indices)
            )
            histograms = block.histograms(
                row_indices,
                node_to_slot.take(nodes.take(row_indices)),
                row_stats,
                shape,
            )
            total = histograms if total is None else total + histograms
        return zip(target_nodes, [] if total is None else total)

    def _amounts(
        self, labels: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's weight and weighted residual.

        The first tree fits the labels encoded as -1 and 1; later trees fit the negative gradient.
        """
        residuals = signs = 2.0 * labels - 1
        if self.tree_no > 0:
            residuals = _MAX_RESIDUAL * signs / (1 + np.exp(2 * signs * scores))
        weights = self._rounded(self.class_weights).take(labels)
        return weights, self._rounded(weights * residuals)

    def _rounded(self, values: np.ndarray) -> np.ndarray:
        return np.rint(values / self.unit) * self.unit


def fit_boosted_trees(
    rows: DataFrame,
    settings: GBTClassifier,
    class_sizes: Sequence[int],
    class_weights: Sequence[float],
    num_indicators: int = 0,
    core_share: float = 1.0,
) -> GBTClassificationModel:
    """Fit gradient-boosted trees on a DataFrame with key, label and ``features`` columns.

    The last ``num_indicators`` features must be binary. The task count is sized for the
    ``core_share`` fraction of the cluster's cores.
    """
    if not num_indicators:
        # Dense vectors are much slower to transfer to Python than arrays.
        rows = rows.withColumn("features", vector_to_array(rows.features))
    num_numeric = len(rows.select("features").first()[0]) - num_indicators
    shape = Shape(num_numeric, settings.getMaxBins(), num_indicators)
    weights = np.array(class_weights)
    edges = _compute_bin_edges(
        rows, sum(class_sizes), weights, shape, settings.getSeed()
    )
    unit = 2.0 ** (
        math.ceil(math.log2(_MAX_RESIDUAL * weights @ class_sizes)) - _EXACT_BITS
    )
    rng = np.random.default_rng(settings.getSeed() % 2**64)
    trees = []

    get_scratch_dir(rows.sparkSession)
    num_partitions = _tasks(
        sum(class_sizes), core_share * rows.sparkSession.sparkContext.defaultParallelism
    )
    cached_rdds = [
        _build_binned_blocks(
            rows, num_partitions, edges, num_indicators, settings.getSeed()
        )
    ]
    checkpoint_paths = []
    try:
        for tree_index in range(settings.getMaxIter()):
            if trees:
                cached_rdds.append(
                    cached_rdds[-1].map(
                        partial(_update_scores, trees[-1], settings.getMaxDepth())
                    )
                )
            blocks = cached_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if tree_index % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            hash_multiplier = int(rng.integers(2**32)) | 1
            growth = _TreeGrowthContext(
                tree_index,
                shape,
                weights,
                unit,
                settings.getSubsamplingRate(),
                hash_multiplier,
            )
            trees.append(_grow(blocks, growth, settings, rng))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            if checkpoint_path := blocks.getCheckpointFile():
                checkpoint_paths.append(checkpoint_path)
            if len(checkpoint_paths) > 1:
                files.delete_directory(rows.sparkSession, checkpoint_paths.pop(0))
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
        for checkpoint_path in checkpoint_paths:
            files.delete_directory(rows.sparkSession, checkpoint_path)
    return _to_mllib_model(
        rows.sparkSession, trees, edges, num_numeric + num_indicators, settings
    )


def _compute_bin_edges(
    rows: DataFrame, count: int, class_weights: np.ndarray, shape: Shape, seed: int
) -> list[np.ndarray]:
    sample_df = rows.filter(
        random_fraction(KEY, "bin edges", seed) < _BIN_SAMPLE_ROWS / count
    )
    sample = collect_summary(sample_df, "sampled rows").sort_by(KEY)
    numeric_values, _ = numbers_and_ones(sample["features"], shape.numbers)
    weights = class_weights[sample[LABEL].to_numpy().astype(int)]
    return [bin_edges(values, weights, shape.bins) for values in numeric_values]


def _tasks(rows: int, cores: float) -> int:
    """Return the task count, targeting one task per core because each pass is short."""
    return max(
        min(rows // _MIN_ROWS_PER_TASK, math.ceil(cores)),
        math.ceil(rows / _MOST_TASK_ROWS),
    )


def _build_binned_blocks(
    rows: DataFrame, num_partitions: int, edges: list, num_indicators: int, seed: int
) -> RDD:
    """Bin the features and return an RDD of ``Block`` field tuples."""

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_BLOCK)):
            table = pa.Table.from_batches(chunk)
            numeric_values, active_indices = numbers_and_ones(
                table["features"], len(edges)
            )
            block = (
                np.array(
                    [*map(np.searchsorted, edges, numeric_values)],
                    np.min_scalar_type(max_edges),
                ),
                active_indices.astype(np.min_scalar_type(num_indicators)),
                table[LABEL].to_numpy().astype(np.uint8),
                table["draw"].to_numpy().astype(np.uint32),
                np.zeros(table.num_rows),
            )
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    max_edges = max(map(len, edges))
    input_df = rows.select(
        LABEL, "features", random_long(KEY, "boosting", seed).alias("draw")
    )
    serialized_df = input_df.coalesce(num_partitions).mapInArrow(
        bin_batches, "block binary"
    )
    return serialized_df.rdd.map(lambda row: pickle.loads(row.block))


def _grow(
    blocks: RDD,
    growth: _TreeGrowthContext,
    settings: GBTClassifier,
    chance: np.random.Generator,
) -> _Tree:
    """Grow a tree level by level."""
    shape = growth.shape
    pickled_growth = _PickledValue(growth)
    num_features = shape.numbers + shape.indicators
    feature_subset_size = math.ceil(
        float(settings.getFeatureSubsetStrategy()) * num_features
    )
    splits, node_sums, parent_histograms, target_nodes = {}, {}, {}, [ROOT]
    while target_nodes:
        histograms = _aggregate_histograms(
            blocks, pickled_growth, shape, splits, target_nodes
        )
        histograms |= {
            node ^ 1: parent_histograms[node // 2] - histograms[node]
            for node in target_nodes
            if node != ROOT
        }
        parent_histograms, target_nodes = histograms, []
        for node, histogram in sorted(histograms.items()):
            total = shape.total(histogram)
            remaining_depth = settings.getMaxDepth() - node.bit_length()
            node_sums[node] = total.tolist()
            best_split = shape.best_cut(
                histogram, chance.permutation(num_features) < feature_subset_size
            )
            if best_split is not None and remaining_depth >= 0:
                splits[node], left_sums = best_split
                node_sums[2 * node], node_sums[2 * node + 1] = (
                    left_sums.tolist(),
                    (total - left_sums).tolist(),
                )
                if remaining_depth > 0:
                    target_nodes.append(min(2 * node, 2 * node + 1, key=node_sums.get))
    return _Tree(
        settings.getStepSize() if growth.tree_no > 0 else 1.0, splits, node_sums
    )


def _aggregate_histograms(
    blocks: RDD,
    growth: _PickledValue,
    shape: Shape,
    splits: Cuts,
    target_nodes: list[int],
) -> dict[int, np.ndarray]:
    """Sum the target nodes' histograms in one pass, reducing large results before collecting."""
    split_tuples = {node: tuple(split) for node, split in splits.items()}
    num_partitions = blocks.getNumPartitions()
    partial_histograms = blocks.mapPartitions(
        lambda partition: growth.sums(split_tuples, target_nodes, partition)
    ).mapValues(pack)
    if (
        num_partitions > 1
        and num_partitions * len(target_nodes) * shape.histogram_bytes()
        > _UNMERGED_BYTES
    ):
        partial_histograms = partial_histograms.reduceByKey(
            merge, math.ceil(num_partitions / _TASKS_PER_MERGE)
        ).mapValues(pack)
    histograms = defaultdict(float)
    for node, packed in partial_histograms.collect():
        histograms[node] += unpack(packed)
    return dict(histograms)


def _freeze_imports() -> None:
    """Exclude a worker's loaded modules from the garbage collection that runs after each task.

    Scanning them takes longer than a full pass over a few blocks.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def _update_scores(tree: _Tree, depth: int, fields: tuple) -> tuple:
    """Add a tree's scaled leaf predictions to a block's running scores."""
    block = Block(*fields)
    leaf_scores = np.zeros(2 ** (depth + 1))
    for leaf in tree.sums.keys() - tree.cuts.keys():
        leaf_scores[leaf << (depth + 1 - leaf.bit_length())] = tree.step * tree.mean(
            leaf
        )
    return tuple(
        block._replace(
            scores=block.scores + leaf_scores.take(block.nodes(tree.cuts, depth))
        )
    )


def _to_mllib_model(
    spark: SparkSession,
    trees: list[_Tree],
    edges: list,
    width: int,
    settings: GBTClassifier,
) -> GBTClassificationModel:
    """Convert trees to an MLlib model by writing them to a scratch directory and loading it.

    MLlib only accepts externally built trees through a saved model.
    """

    def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": settings.uid,
            "timestamp": 0,
        }
        config = {
            "sparkVersion": spark.version,
            "paramMap": params,
            "defaultParamMap": {},
        }
        return json.dumps(header | config | sizes)

    params = {param.name: value for param, value in settings.extractParamMap().items()}
    sizes = {"numFeatures": width, "numTrees": len(trees)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", params, **sizes
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel", {})
    tree_rows = [
        (tree_id, tree_metadata, tree.step) for tree_id, tree in enumerate(trees)
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _iter_nodes(tree, edges)
    ]

    path = fresh_folder(spark, "trees")
    create_small_dataframe(spark, [[model_metadata]], "value string").coalesce(
        1
    ).write.text(f"{path}/metadata")
    create_small_dataframe(spark, tree_rows, _TREE_METADATA_SCHEMA).write.parquet(
        f"{path}/treesMetadata"
    )
    create_small_dataframe(spark, node_rows, _NODE_SCHEMA).write.parquet(f"{path}/data")
    model = GBTClassificationModel.load(path)
    files.delete_directory(spark, path)
    return model


def _iter_nodes(tree: _Tree, edges: list[np.ndarray]) -> Iterator[dict]:
    """Yield a tree's nodes in pre-order, with placeholders for impurities and row counts."""
    node_ids = {
        node: node_id for node_id, node in enumerate(sorted(tree.sums, key=bin))
    }
    for node, node_id in node_ids.items():
        feature, thresholds, gain = -1, [], -1.0
        if node in tree.cuts:
            feature, last_bin, gain = tree.cuts[node]
            thresholds = [edges[feature][last_bin] if feature < len(edges) else 0.5]
        split = {"featureIndex": feature, "leftCategoriesOrThreshold": thresholds}
        yield {
            "id": node_id,
            "prediction": tree.mean(node),
            "impurity": math.nan,
            "impurityStats": [*tree.sums[node], math.nan],
            "rawCount": -1,
            "gain": gain,
            "leftChild": node_ids.get(2 * node, -1),
            "rightChild": node_ids.get(2 * node + 1, -1),
            "split": split | {"numCategories": -1},
        }
