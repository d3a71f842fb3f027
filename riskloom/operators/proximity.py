"""NumPy routines for nearest-neighbour search: k-d partitioning and search within one cell."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Relative tolerance on distance bounds, so that rounding errors never exclude a neighbour.
ROUNDING_TOLERANCE = 1e-11

_SPREAD_SAMPLE_ROWS = 1_000
_POINTS_PER_MATMUL = 256
_PAIRS_PER_BATCH = 1_000

# Minimum size of each side of an indicator split, as a fraction of the maximum leaf size.
_MIN_BOX_FRACTION = 1 / 8


class Split(NamedTuple):
    """A split at threshold ``cut`` of a node that spans ``low`` to ``high`` along ``axis``."""

    axis: int
    cut: float
    low: float
    high: float
    first_child: int


class KdPartitioner:
    """A k-d tree of numbered nodes, built by median splits along the highest-variance axis.

    Indicator axes (only 0 and 1) are split first, because that leaves every point at least one
    unit from the other side. A node's bounds on those axes come from the ranges passed to
    ``enclose``.
    """

    def __init__(self, points: np.ndarray, max_leaf_size: float):
        self.is_indicator = ((points == 0) | (points == 1)).all(axis=0)
        self.splits: dict[int, Split] = {}
        stack = [(0, np.arange(len(points)), {})]
        while stack:
            node, rows, bounds = stack.pop()
            if len(rows) <= max_leaf_size:
                continue
            min_points = max_leaf_size * _MIN_BOX_FRACTION
            best_split = _find_indicator_split(
                points, rows, self.is_indicator, min_points
            ) or _find_median_split(points, rows)
            if best_split is not None:
                axis, threshold = best_split
                low, high = bounds.get(axis, (-np.inf, np.inf))
                child = 2 * len(self.splits) + 1
                self.splits[node] = Split(axis, threshold, low, high, child)
                is_left = points[rows, axis] <= threshold
                stack.append((child, rows[is_left], bounds | {axis: (low, threshold)}))
                stack.append(
                    (child + 1, rows[~is_left], bounds | {axis: (threshold, high)})
                )
        self.least = np.full((2 * len(self) - 1, self.is_indicator.sum()), np.inf)
        self.greatest = -self.least

    def __len__(self) -> int:
        return len(self.splits) + 1

    def containing(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the leaf that contains each point."""
        leaf_ids = np.empty(len(points), np.int32)
        for leaf, rows in self.grouped(points):
            leaf_ids[rows] = leaf
        return leaf_ids

    def grouped(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Group the points by leaf, yielding each leaf ID with the row indices of its points."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if node not in self.splits:
                yield node, rows
                continue
            split = self.splits[node]
            is_left = points[rows, split.axis] <= split.cut
            children = enumerate([rows[is_left], rows[~is_left]], split.first_child)
            stack += [
                (child, child_rows) for child, child_rows in children if len(child_rows)
            ]

    def ranges(
        self, points: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each leaf ID with the minimum and maximum indicator values of its points."""
        for leaf, rows in self.grouped(points):
            indicators = points[rows][:, self.is_indicator]
            yield leaf, indicators.min(axis=0), indicators.max(axis=0)

    def enclose(self, ranges: Iterable[tuple[int, np.ndarray, np.ndarray]]) -> None:
        """Expand the indicator bounds of the leaves and their ancestors to cover ``ranges``.

        The bounds must cover every point that ``within_reach`` is expected to find.
        """
        for node, mins, maxs in ranges:
            self.least[node] = np.minimum(self.least[node], mins)
            self.greatest[node] = np.maximum(self.greatest[node], maxs)
        for node, split in reversed(self.splits.items()):
            children = slice(split.first_child, split.first_child + 2)
            self.least[node] = self.least[children].min(axis=0)
            self.greatest[node] = self.greatest[children].max(axis=0)

    def within_reach(
        self, points: np.ndarray, squared_radius: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf ID with the row indices of the points whose search radius overlaps it."""
        indices, values = _padded_nonzeros(points[:, self.is_indicator])

        def compute_indicator_sq_dist(
            node: int, rows: np.ndarray
        ) -> np.ndarray | float:
            mins, maxs = self.least[node], self.greatest[node]
            zero_sq_dist = np.clip(0, mins, maxs) ** 2
            sq_dist = zero_sq_dist.sum()
            for idx, value in zip(indices[:, rows], values[:, rows]):
                sq_dist += (
                    value - np.clip(value, mins[idx], maxs[idx])
                ) ** 2 - zero_sq_dist[idx]
            return sq_dist

        stack = [(0, np.arange(len(points)), squared_radius)]
        while stack:
            node, rows, slack = stack.pop()
            if node not in self.splits:
                yield node, rows
                continue
            axis, threshold, low, high, first_child = self.splits[node]
            coords = points[rows, axis]
            axis_sq_dist = (coords - np.clip(coords, low, high)) ** 2
            for child, bounds in enumerate(
                [(low, threshold), (threshold, high)], first_child
            ):
                child_slack = slack
                if not self.is_indicator[axis]:
                    child_slack = slack - (
                        (coords - np.clip(coords, *bounds)) ** 2 - axis_sq_dist
                    )
                if (
                    overlaps := child_slack >= compute_indicator_sq_dist(child, rows)
                ).any():
                    stack.append((child, rows[overlaps], child_slack[overlaps]))


class PointIndex:
    """A k-d tree index with small leaves, built once and reused across searches."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.boxes = KdPartitioner(points, _POINTS_PER_MATMUL)
        self.boxes.enclose(self.boxes.ranges(points))
        self.members = dict(self.boxes.grouped(points))

    def close_pairs(
        self, queries: np.ndarray, radius: np.ndarray, k: int, radius_scale: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's ``k`` nearest neighbours within its radius, including ties.

        Returns query indices, neighbour indices and distances. Each leaf is scanned with a matrix
        product. Because of rounding error, the products only select candidate pairs, within a
        tolerance, and the distances of those pairs are then computed directly.
        """
        leaf_ids = self.boxes.containing(queries)
        sq_norms = np.einsum("ij,ij->i", queries, queries)
        nearest = np.repeat(radius[:, None] ** 2, k, axis=1)
        candidates = []

        def get_bound(rows: np.ndarray | slice) -> np.ndarray:
            return nearest[rows, -1] + ROUNDING_TOLERANCE * (
                nearest[rows, -1] + sq_norms[rows]
            )

        def scan_leaf(leaf: int, rows: np.ndarray) -> None:
            point_rows = self.members[leaf]
            leaf_points = self.points[point_rows]
            # Most indicators are zero throughout a leaf and contribute nothing to the product.
            axes = np.flatnonzero(leaf_points.any(axis=0))
            sq_dist = queries[np.ix_(rows, axes)] @ (-2 * leaf_points[:, axes].T)
            sq_dist += (leaf_points**2).sum(axis=1)
            in_range = sq_dist.min(axis=1, initial=np.inf) + sq_norms[
                rows
            ] <= get_bound(rows)
            rows, sq_dist = (
                rows[in_range],
                sq_dist[in_range] + sq_norms[rows[in_range], None],
            )
            nearest[rows] = np.partition(np.hstack([nearest[rows], sq_dist]), k - 1)[
                :, :k
            ]
            row, col = np.nonzero(sq_dist <= get_bound(rows)[:, None])
            candidates.append((rows[row], point_rows[col], sq_dist[row, col]))

        for leaf, rows in self.boxes.grouped(queries):
            scan_leaf(leaf, rows)
        for leaf, rows in self.boxes.within_reach(
            queries, get_bound(slice(None)) * radius_scale**2
        ):
            scan_leaf(leaf, rows[leaf_ids[rows] != leaf])

        rows, point_rows, sq_dist = map(np.concatenate, zip(*candidates))
        within_bound = sq_dist <= get_bound(rows)
        rows, point_rows = rows[within_bound], point_rows[within_bound]
        return (
            rows,
            point_rows,
            _compute_distances(queries, rows, self.points, point_rows),
        )


def _compute_distances(
    queries: np.ndarray,
    query_rows: np.ndarray,
    points: np.ndarray,
    point_rows: np.ndarray,
) -> np.ndarray:
    distances = np.empty(len(query_rows))
    for start in range(0, len(query_rows), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        distances[batch] = np.linalg.norm(
            queries[query_rows[batch]] - points[point_rows[batch]], axis=1
        )
    return distances


def _padded_nonzeros(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of non-zero entries, one zero-padded column per input row."""
    rows, columns = np.nonzero(matrix)
    offsets = np.arange(len(rows)) - np.searchsorted(rows, rows)
    indices = np.zeros((offsets.max(initial=-1) + 1, len(matrix)), np.intp)
    values = np.zeros(indices.shape)
    indices[offsets, rows], values[offsets, rows] = columns, matrix[rows, columns]
    return indices, values


def _find_indicator_split(
    points: np.ndarray, rows: np.ndarray, is_indicator: np.ndarray, min_points: float
) -> tuple[int, float] | None:
    """Return the most balanced indicator split, or None if one side would have too few points."""
    fractions = (points[rows[:: len(rows) // _SPREAD_SAMPLE_ROWS + 1]] == 1).mean(
        axis=0
    )
    minority_counts = is_indicator * np.minimum(fractions, 1 - fractions) * len(rows)
    return (
        (int(minority_counts.argmax()), 0.5)
        if minority_counts.max() >= min_points
        else None
    )


def _find_median_split(
    points: np.ndarray, rows: np.ndarray
) -> tuple[int, float] | None:
    """Return a split between the distinct values nearest the median, or None if all are equal."""
    sample = points[rows[:: len(rows) // _SPREAD_SAMPLE_ROWS + 1]]
    axis = int((sample - sample[0]).var(axis=0).argmax())
    values = np.sort(points[rows, axis])
    boundaries = np.flatnonzero(np.diff(values))
    if len(boundaries) == 0:
        return None
    split_idx = boundaries[np.abs(boundaries + 1 - len(values) / 2).argmin()]
    midpoint = (values[split_idx] + values[split_idx + 1]) / 2
    return axis, float(
        midpoint if midpoint < values[split_idx + 1] else values[split_idx]
    )
