"""Gradient-boosted tree models stored as a node table, and transaction scoring.

Trees are evaluated with NumPy, one Arrow batch at a time. As a single SQL expression, even fifty
trees would exceed the method size limit of Spark's code generation.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit

from riskloom.models.preparation import FeatureSet
from riskloom.operators.metrics import predicted_class
from riskloom.operators.summaries import collect_summary

# A columnar batch: one array per feature index.
Columns = Sequence[np.ndarray] | Mapping[int, np.ndarray]

_SPLITS_PER_WORD = 16
# Maximum number of split results cached per batch. Each takes one byte per row.
_REMEMBERED_SPLITS = 2_000


class Leaf(NamedTuple):
    """A leaf node with its log-odds contribution and the training weight that reached it."""

    value: float
    cover: float


class Branch(NamedTuple):
    """A split node that routes values strictly below the threshold to ``yes``."""

    feature: int
    threshold: float
    missing_is_yes: bool
    yes: "Branch | Leaf"
    no: "Branch | Leaf"
    cover: float

    def answers(self, columns: Columns) -> np.ndarray:
        """Return a boolean mask of the rows in a columnar batch that take the ``yes`` branch."""
        values = columns[self.feature]
        return (
            ~(values >= self.threshold)
            if self.missing_is_yes
            else values < self.threshold
        )


class Feature(NamedTuple):
    """A model input: a numeric column or a one-hot indicator for a single category."""

    name: str
    column: str
    is_indicator: bool = False
    category: str | None = None

    def values(self) -> Column:
        """Return the feature as a double column, with null for missing values."""
        if not self.is_indicator:
            return expr(f"nanvl(double(`{self.column}`), NULL)")
        return col(self.column).eqNullSafe(self.category).cast("double")


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble and its input features. Leaf values sum to the log-odds of fraud."""

    features: tuple[Feature, ...]
    trees: tuple[Branch | Leaf, ...]

    @classmethod
    def load(
        cls,
        nodes_df: DataFrame,
        name: str,
        feature_set: FeatureSet,
        listed: Sequence[str] = (),
    ) -> "TreeModel":
        """Load a model from a node table, raising if it uses a feature not in ``feature_set``.

        Features in ``listed`` come first, even if unused, followed by the other split features.
        """
        rows = collect_summary(
            nodes_df.filter(col("model") == name), "tree nodes"
        ).to_pylist()
        if not rows:
            raise ValueError(f"There is no saved model named '{name}'.")
        nodes_by_id = {row["node_id"]: row for row in rows}
        splits = [row for row in rows if not row["is_leaf"]]
        names = dict.fromkeys([*listed, *sorted({row["feature"] for row in splits})])
        feature_indices = {feature: index for index, feature in enumerate(names)}

        def build_tree(row: dict) -> Branch | Leaf:
            if row["is_leaf"]:
                return Leaf(row["leaf_value"], row["cover"])
            return Branch(
                feature_indices[row["feature"]],
                row["threshold"],
                row["missing_id"] == row["yes_id"],
                build_tree(nodes_by_id[row["yes_id"]]),
                build_tree(nodes_by_id[row["no_id"]]),
                row["cover"],
            )

        child_ids = {row[side] for row in splits for side in ("yes_id", "no_id")}
        trees = tuple(
            build_tree(nodes_by_id[root])
            for root in sorted(nodes_by_id.keys() - child_ids)
        )
        return cls(
            tuple(_resolve_feature(feature, feature_set, name) for feature in names),
            trees,
        )

    def arguments(self) -> list[Column]:
        """Return the UDF input columns. A model without splits still needs at least one."""
        return [feature.values() for feature in self.features] or [lit(0.0)]

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``margin`` (log-odds), ``probability`` and ``prediction``. Supports streaming."""
        trees = self.trees

        def predict_margins(*features: pa.Array) -> pa.Array:
            columns = as_columns(features)
            return pa.array(sum_leaf_values(trees, columns, len(columns[0])))

        return (
            rows.withColumn(
                "margin", arrow_udf(predict_margins, "double")(*self.arguments())
            )
            .withColumn("probability", expr("1 / (1 + exp(-margin))"))
            .withColumn("prediction", predicted_class("probability"))
        )


def as_columns(features: Sequence[pa.Array]) -> list[np.ndarray]:
    """Convert a batch to one NumPy array per feature, with NaN for missing values."""
    return [feature.to_numpy(zero_copy_only=False) for feature in features]


def sum_leaf_values(
    trees: Sequence[Branch | Leaf], columns: Columns, rows: int
) -> np.ndarray:
    """Sum the leaf values across all trees for each row in a batch.

    Split results are cached because trees trained on binned features reuse the same few splits.
    """
    total, split_cache = np.zeros(rows), {}

    def evaluate_split(node: Branch) -> np.ndarray:
        cache_key = node.feature, node.threshold, node.missing_is_yes
        if (mask := split_cache.get(cache_key)) is None:
            mask = node.answers(columns).view(np.uint8)
            if len(split_cache) < _REMEMBERED_SPLITS:
                split_cache[cache_key] = mask
        return mask

    for tree in trees:
        leaf_values = []
        leaf_indices = _compute_leaf_indices(tree, evaluate_split, leaf_values)
        total += np.take(leaf_values, leaf_indices)
    return total


def distinct_routes(
    tree: Branch | Leaf, columns: Columns
) -> tuple[Columns, np.ndarray]:
    """Deduplicate a batch to one representative row per combination of a tree's split outcomes.

    Returns the representatives' columns (feature 0 and the split features only) and the index of
    each row's representative. A tree has few distinct combinations, so explaining only the
    representatives saves most of the work.
    """
    splits = list(_iter_splits(tree))
    route_ids = np.zeros(len(columns[0]), np.int64)
    for start in range(0, len(splits), _SPLITS_PER_WORD):
        bitmask = np.zeros(len(route_ids), np.uint16)
        for split in splits[start : start + _SPLITS_PER_WORD]:
            bitmask += bitmask + split.answers(columns)
        encoded = pa.array(route_ids << _SPLITS_PER_WORD | bitmask).dictionary_encode()
        route_ids = encoded.indices.to_numpy().astype(np.int64)
    representatives = np.empty(route_ids.max() + 1, np.int64)
    representatives[route_ids] = np.arange(len(route_ids))
    used_features = {0, *(split.feature for split in splits)}
    return {
        feature: columns[feature][representatives] for feature in used_features
    }, route_ids


def _iter_splits(node: Branch | Leaf) -> Iterator[Branch]:
    if isinstance(node, Branch):
        yield node
        yield from _iter_splits(node.yes)
        yield from _iter_splits(node.no)


def _resolve_feature(feature: str, feature_set: FeatureSet, model: str) -> Feature:
    if feature in feature_set.numbers:
        return Feature(feature, feature)
    for column in feature_set.categories:
        if feature.startswith(f"{column}_"):
            return Feature(feature, column, True, feature.removeprefix(f"{column}_"))
        if feature == column:
            return Feature(feature, column, True, None)
    raise ValueError(
        f"Model '{model}' tests the feature '{feature}', which the data lacks."
    )


def _compute_leaf_indices(
    node: Branch | Leaf,
    evaluate_split: Callable[[Branch], np.ndarray],
    leaf_values: list[float],
) -> np.ndarray | np.integer:
    """Append a subtree's leaves to ``leaf_values`` and return each row's index into that list.

    Indices use the smallest integer dtype that fits.
    """
    if isinstance(node, Leaf):
        leaf_index = len(leaf_values)
        leaf_values.append(node.value)
        return np.min_scalar_type(leaf_index).type(leaf_index)
    yes = _compute_leaf_indices(node.yes, evaluate_split, leaf_values)
    no = _compute_leaf_indices(node.no, evaluate_split, leaf_values)
    return no - evaluate_split(node) * (no - yes)
