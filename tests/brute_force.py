"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import math
from itertools import combinations

import numpy as np
import pandas as pd

from riskloom.settings import PURCHASE_CATEGORICAL_FEATURES


def standardise(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    """Standardise with the training mean and population standard deviation; fill nulls with 0."""
    stddevs = train_df.std(ddof=0).where(train_df.nunique() > 1, 1.0)
    return ((df - train_df.mean()) / stddevs).fillna(0.0)


def build_design_matrix(
    df: pd.DataFrame, train_df: pd.DataFrame, feature_spec
) -> pd.DataFrame:
    """Standardise numeric features and one-hot encode categorical ones, fitting on ``train_df``."""
    numeric_features = list(feature_spec.numbers)
    columns = [standardise(df[numeric_features], train_df[numeric_features]).to_numpy()]
    for name in feature_spec.categories:
        categories = sorted(
            set(train_df[name]), key=lambda value: (value is None, value)
        )
        columns += [
            [float(value == category) for value in df[name]]
            for category in categories[1:]
        ]
    return pd.DataFrame(np.column_stack(columns), df.index)


def find_nearest_neighbours(points: pd.DataFrame, k: int = 5) -> pd.DataFrame:
    """Return each point's ``k`` nearest neighbours by Euclidean distance, breaking ties by key."""
    keys = points.index.to_numpy()
    matrix = points.to_numpy()
    neighbours = []
    for key, point in zip(keys, matrix):
        distances = np.sqrt(((matrix - point) ** 2).sum(axis=1))
        order = np.lexsort((keys, distances))
        for rank, idx in enumerate(order[keys[order] != key][:k], start=1):
            neighbours.append((key, rank, keys[idx], distances[idx]))
    columns = ["txn_id", "place", "neighbour_id", "distance"]
    return pd.DataFrame(neighbours, columns=columns).set_index(columns[:2]).sort_index()


def fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise class-balanced, L2-regularised log loss by Newton's method; the intercept is last."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.append(np.ones(features.shape[1]), 0.0)
    coefficients = np.zeros(design.shape[1])
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (weights * (probs - labels)) + penalty * coefficients
        if np.abs(gradient).max() < 1e-8:
            return coefficients
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + np.diag(
            penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    raise AssertionError("Newton's method did not converge.")


def compute_pr_auc(labels: pd.Series, scores: pd.Series) -> float:
    cumulative_counts = (
        labels.groupby(scores)
        .agg(["sum", "count"])
        .sort_index(ascending=False)
        .cumsum()
    )
    precision = np.append(1.0, cumulative_counts["sum"] / cumulative_counts["count"])
    recall = np.append(0.0, cumulative_counts["sum"] / labels.sum())
    return float((np.diff(recall) * (precision[1:] + precision[:-1]) / 2).sum())


def get_feature_values(df: pd.DataFrame, feature: str) -> np.ndarray:
    column, _, category = feature.partition("_")
    if column in PURCHASE_CATEGORICAL_FEATURES:
        return (df[column] == category).to_numpy(float)
    return df[feature].to_numpy(float)


def compute_shapley_values(
    nodes: pd.DataFrame, df: pd.DataFrame
) -> tuple[pd.DataFrame, float]:
    """Return Shapley values and the base value by enumerating all coalitions of split features."""
    nodes_by_id = {node.node_id: node for node in nodes.itertuples()}
    feature_values = {
        name: get_feature_values(df, name) for name in sorted(set(nodes.feature) - {""})
    }

    def compute_expectation(node, coalition: tuple) -> np.ndarray:
        if node.is_leaf:
            return np.full(len(df), node.leaf_value)
        yes_child = nodes_by_id[node.yes_id]
        no_child = nodes_by_id[node.no_id]
        yes_value = compute_expectation(yes_child, coalition)
        no_value = compute_expectation(no_child, coalition)
        if node.feature not in coalition:
            return (
                yes_child.cover * yes_value + no_child.cover * no_value
            ) / node.cover
        value = feature_values[node.feature]
        yes_mask = np.where(
            np.isnan(value), node.missing_id == node.yes_id, value < node.threshold
        )
        return np.where(yes_mask, yes_value, no_value)

    roots = [node for node in nodes_by_id.values() if node.node_depth == 0]
    coalition_values = {
        frozenset(coalition): sum(
            compute_expectation(root, coalition) for root in roots
        )
        for size in range(len(feature_values) + 1)
        for coalition in combinations(feature_values, size)
    }
    contributions = {
        name: sum(
            (coalition_values[coalition | {name}] - coalition_values[coalition])
            / math.comb(len(feature_values) - 1, len(coalition))
            for coalition in coalition_values
            if name not in coalition
        )
        for name in feature_values
    }
    return (
        pd.DataFrame(contributions, df.index) / len(feature_values),
        coalition_values[frozenset()][0],
    )
