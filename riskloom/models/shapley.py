"""Exact Shapley contributions (SHAP values) of a tree model's features, in log-odds.

Uses the path-dependent TreeSHAP value function of Lundberg, Erion and Lee (2018): a split on a
known feature follows the row's branch, and any other split takes the cover-weighted average of its
children. A leaf's weight is then a product with one factor per path feature, whose Shapley values
are integrals of low-degree polynomials (Owen, 1972). These depend on a row only through the set of
path features whose split conditions it fails, so each task computes them once per set and looks
them up for a whole Arrow batch.
"""

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from riskloom.models.trees import (
    Branch,
    Columns,
    Leaf,
    TreeModel,
    as_columns,
    distinct_routes,
)

# Gauss-Legendre points and weights on [-1, 1]; n points are exact for a path of 2n features.
_QUADRATURES = {
    num_points: np.polynomial.legendre.leggauss(num_points)
    for num_points in range(1, 32)
}

# Paths with more features than this have too many bitmasks to precompute in a lookup table.
_MAX_LOOKUP_FEATURES = 7


def base_value(model: TreeModel) -> float:
    """Return the expected margin when no feature values are known."""
    return float(sum(map(_expected_value, model.trees)))


def with_contributions(df: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``contributions``, one per model feature, summing to the margin minus the base value."""
    trees = model.trees
    num_features = len(model.features)
    lookup_tables = {}

    def compute_contributions(*features: pa.Array) -> pa.Array:
        columns = as_columns(features)
        totals = np.zeros((num_features, len(columns[0])))
        for tree in trees:
            route_examples, route_indices = distinct_routes(tree, columns)
            for feature, route_contributions in _tree_contributions(
                tree, route_examples, lookup_tables
            ).items():
                totals[feature] += route_contributions.take(route_indices)
        offsets = np.arange(len(columns[0]) + 1, dtype=np.int32) * num_features
        return pa.ListArray.from_arrays(offsets, totals.T.ravel())

    contributions_udf = arrow_udf(compute_contributions, "array<double>")
    return df.withColumn("contributions", contributions_udf(*model.arguments()))


def _expected_value(node: Branch | Leaf) -> float:
    if isinstance(node, Leaf):
        return node.value
    return sum(
        child.cover / node.cover * _expected_value(child)
        for child in (node.yes, node.no)
    )


def _tree_contributions(
    tree: Branch | Leaf, columns: Columns, lookup_tables: dict[tuple, np.ndarray]
) -> dict[int, np.ndarray]:
    """Sum the per-row leaf contributions for each feature the tree splits on.

    During traversal, ``cover_fractions`` holds the fraction of cover that passes each path
    feature's splits. ``mismatch_masks`` has one bit per path feature, set for rows that fail any of
    that feature's split conditions.
    """
    totals = defaultdict(float)
    stack = [(tree, {}, np.zeros(len(columns[0]), np.uint8))]
    while stack:
        node, cover_fractions, mismatch_masks = stack.pop()
        if isinstance(node, Branch):
            bit = 1 << [*cover_fractions, node.feature].index(node.feature)
            feature_mask = np.min_scalar_type(bit).type(bit)
            matches_split = node.answers(columns)
            for child, is_mismatch in (
                (node.yes, ~matches_split),
                (node.no, matches_split),
            ):
                fraction = (
                    cover_fractions.get(node.feature, 1.0) * child.cover / node.cover
                )
                stack.append(
                    (
                        child,
                        cover_fractions | {node.feature: fraction},
                        mismatch_masks | is_mismatch * feature_mask,
                    )
                )
        elif cover_fractions:
            shapley_values = _lookup_leaf_shapley(
                node.value,
                tuple(cover_fractions.values()),
                mismatch_masks.astype(np.intp),
                lookup_tables,
            )
            for feature, row_contributions in zip(cover_fractions, shapley_values):
                totals[feature] += row_contributions
    return totals


def _lookup_leaf_shapley(
    leaf_value: float,
    cover_fractions: tuple,
    mismatch_masks: np.ndarray,
    lookup_tables: dict[tuple, np.ndarray],
) -> Iterable[np.ndarray]:
    """Look up ``_leaf_shapley_values`` in a per-task cache that is reused across batches.

    The small lookup table is scaled by ``leaf_value`` before being expanded to one value per row.
    """
    if len(cover_fractions) > _MAX_LOOKUP_FEATURES:
        return leaf_value * _leaf_shapley_values(
            np.array(cover_fractions), mismatch_masks
        )
    if cover_fractions not in lookup_tables:
        lookup_tables[cover_fractions] = _leaf_shapley_values(
            np.array(cover_fractions), np.arange(2 ** len(cover_fractions))
        )
    return (
        values_by_mask[mismatch_masks]
        for values_by_mask in leaf_value * lookup_tables[cover_fractions]
    )


def _leaf_shapley_values(
    cover_fractions: np.ndarray, mismatch_masks: np.ndarray
) -> np.ndarray:
    """Return the Shapley values of a leaf with value 1, indexed by feature and mismatch mask."""
    follows_path = 1 - (mismatch_masks >> np.arange(len(cover_fractions))[:, None] & 1)
    delta = follows_path - cover_fractions[:, None]
    points, weights = _QUADRATURES[(len(cover_fractions) + 1) // 2]
    factors = cover_fractions[:, None, None] + delta[:, :, None] * (points + 1) / 2
    return delta * ((factors.prod(axis=0) / factors) @ weights) / 2
