"""Cover tree over one block of vectors, for maximum inner product search within score windows.

Each vector is augmented with an extra coordinate so that its norm equals the maximum norm. Queries have 0 in that
coordinate, so inner products are unchanged and depend only on angles. The tree covers the resulting sphere level by
level (Beygelzimer et al., 2006): a node's children are separated by more than the next level's radius, every vector
lies within that radius of its assigned child, and the first child shares its parent's centre. The angle to a node's
centre and the node's radius therefore bound all scores in that node.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from voxelmill.llm.score_windows import ScoreWindows
from voxelmill.llm.vectors import exact_scores, concat_ranges

# A node spans the rows from `start` to `end`, and the first of them is its centre. Leaves have an empty child range.
NODE_DTYPE = np.dtype(
    [
        ("start", "<i4"),
        ("end", "<i4"),
        ("first_child", "<i4"),
        ("end_child", "<i4"),
        ("radius", "<f8"),
    ]
)

LEVEL_RATIO = 1.3
LEAF_ROWS = 16

# Angular tolerance, well above floating-point rounding error. It is added to radii so that the bounds always hold.
_BOUND_TOLERANCE = 1e-5
_CENTRE_BATCH_SIZE = 64
# These batch sizes limit each matrix allocated during a search to a few megabytes.
_WINDOW_BATCH_SIZE = 2048
_NODE_BATCH_SIZE = 128
_ROW_BATCH_SIZE = 256
_FLOAT64_EXACT_LIMIT = 2.0**52

EligibilityFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]


class _Siblings(NamedTuple):
    """Priority queue entry: a node's child range, the `windows` the node overlaps and its `upper` bound for each."""

    priority: float
    first: int
    end: int
    windows: np.ndarray
    upper: np.ndarray


def project_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the norm-augmented vectors scaled to unit length, and the norm used to scale them."""
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    max_squared_norm = max(squared_norms.max(), 1.0)
    return np.column_stack(
        [vectors, np.sqrt(max_squared_norm - squared_norms)]
    ) / math.sqrt(max_squared_norm), math.sqrt(max_squared_norm)


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a cover tree and return the row indices of `vectors` in tree order and the nodes in breadth-first order."""
    points = project_to_unit_sphere(vectors)[0]
    order = np.arange(len(vectors))
    spans, nodes = [(0, len(vectors))], []
    while len(nodes) < len(spans):
        (start, end), first_child = spans[len(nodes)], len(spans)
        node_points = points[order[start:end]]
        radius = _cosines_to_angles((node_points @ node_points[0]).min())
        if end - start > LEAF_ROWS and radius > _BOUND_TOLERANCE:
            # Skip levels whose radius would still cover the whole node.
            children = list(
                _greedy_cover(
                    node_points,
                    LEVEL_RATIO ** math.floor(math.log(0.99 * radius, LEVEL_RATIO)),
                )
            )
            order[start:end] = order[start:end][np.concatenate(children)]
            ends = (start + np.cumsum([len(child) for child in children])).tolist()
            spans += zip([start, *ends], ends)
        nodes.append((start, end, first_child, len(spans), radius))
    return order, np.array(nodes, NODE_DTYPE)


class CoverTree:
    """A searchable cover tree with its rows in tree order. `verified` counts the exact scores computed by searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray):
        self.verified = 0
        self._ids, self._vectors = ids, vectors
        self._start, self._end, self._first_child, self._end_child, radii = (
            nodes[name].copy() for name in NODE_DTYPE.names
        )
        radii = np.minimum(radii + _BOUND_TOLERANCE, math.pi)
        self._radius_cosines = np.cos(radii)
        self._radius_sines = np.sin(radii)
        points, self._longest = project_to_unit_sphere(vectors)
        self._centres = points[self._start, :-1]

    def search(
        self,
        queries: np.ndarray,
        windows: ScoreWindows,
        eligibility_filter: EligibilityFilter,
    ) -> None:
        """Update `windows` with all qualifying rows. `eligibility_filter` returns a mask of allowed query/row pairs.

        Windows traverse the tree in batches, so expanding a node takes one matrix product. Each window visits only the
        nodes whose score bounds overlap it, and a full window raises its floor to its lowest-ranked hit. Traversal is
        best-first: the node with the highest mean upper bound across its windows is expanded next.
        """
        norms = np.maximum(
            np.linalg.norm(queries.astype(float), axis=1, keepdims=True), 1.0
        )
        directions = queries / norms
        scales = norms * self._longest
        for window_start in range(0, len(windows.query), _WINDOW_BATCH_SIZE):
            window_batch = np.arange(
                window_start, min(window_start + _WINDOW_BATCH_SIZE, len(windows.query))
            )
            heap = [
                _Siblings(0.0, 0, 1, window_batch, np.full(len(window_batch), math.inf))
            ]
            while heap:
                siblings = heapq.heappop(heap)
                for start in range(siblings.first, siblings.end, _NODE_BATCH_SIZE):
                    active = siblings.windows[
                        siblings.upper >= windows.floor[siblings.windows]
                    ]
                    if len(active) == 0:
                        break
                    nodes = np.arange(
                        start, min(start + _NODE_BATCH_SIZE, siblings.end)
                    )
                    query_indices, inverse = np.unique(
                        windows.query[active], return_inverse=True
                    )
                    lower, upper = (
                        (bound * scales[query_indices])[inverse]
                        for bound in self._bounds(directions[query_indices], nodes)
                    )
                    overlaps = (upper >= windows.floor[active, None]) & (
                        lower <= windows.ceiling[active, None]
                    )

                    has_overlap = overlaps.any(axis=0)
                    is_leaf = self._first_child[nodes] == self._end_child[nodes]
                    leaf_mask = has_overlap & is_leaf
                    self._verify(
                        nodes[leaf_mask],
                        active,
                        overlaps.compress(leaf_mask, axis=1),
                        queries,
                        windows,
                        eligibility_filter,
                    )
                    for i in np.flatnonzero(has_overlap & ~is_leaf):
                        child_range = (
                            self._first_child[nodes[i]],
                            self._end_child[nodes[i]],
                        )
                        node_upper = upper[overlaps[:, i], i]
                        heapq.heappush(
                            heap,
                            _Siblings(
                                -node_upper.mean(),
                                *child_range,
                                active[overlaps[:, i]],
                                node_upper
                            ),
                        )

    def _bounds(
        self, directions: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper cosine bounds per direction and node, from the angle to its centre +/- its radius."""
        cosines = np.clip(directions @ self._centres[nodes].T, -1, 1)
        radius_cosines = self._radius_cosines[nodes]
        cos_term = cosines * radius_cosines
        sin_term = np.sqrt(1 - cosines * cosines) * self._radius_sines[nodes]
        lower = np.where(cosines <= -radius_cosines, -1, cos_term - sin_term)
        upper = np.where(cosines >= radius_cosines, 1, cos_term + sin_term)
        return lower - _BOUND_TOLERANCE, upper + _BOUND_TOLERANCE

    def _verify(
        self,
        leaves: np.ndarray,
        active: np.ndarray,
        overlaps: np.ndarray,
        queries: np.ndarray,
        windows: ScoreWindows,
        eligibility_filter: EligibilityFilter,
    ) -> None:
        """Compute exact scores for the rows in `leaves` and offer them to the `active` windows marked in `overlaps`."""
        all_rows = concat_ranges(self._start[leaves], self._end[leaves])
        row_to_leaf = np.repeat(
            np.arange(len(leaves)), self._end[leaves] - self._start[leaves]
        )
        for start in range(0, len(all_rows), _ROW_BATCH_SIZE):
            rows = all_rows[start : start + _ROW_BATCH_SIZE]
            leaf_indices = row_to_leaf[start : start + _ROW_BATCH_SIZE]
            candidate_mask = overlaps.take(leaf_indices, axis=1) & eligibility_filter(
                windows.query[active], rows
            )
            window_mask = candidate_mask.any(axis=1)
            row_mask = candidate_mask.any(axis=0)
            if window_mask.any():
                query_indices, inverse = np.unique(
                    windows.query[active[window_mask]], return_inverse=True
                )
                scores = self._scores(queries[query_indices], rows[row_mask])[inverse]
                windows.offer(
                    active[window_mask],
                    self._ids[rows[row_mask]],
                    scores,
                    candidate_mask[window_mask].compress(row_mask, axis=1),
                )

    def _scores(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.verified += len(queries) * len(rows)
        float_queries = queries.astype(float)
        if (
            self._longest * np.abs(float_queries).sum(axis=1).max()
            < _FLOAT64_EXACT_LIMIT
        ):
            return (float_queries @ self._vectors[rows].astype(float).T).astype(
                np.int64
            )
        return exact_scores(self._vectors[rows], queries.T, self._longest).T


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _greedy_cover(points: np.ndarray, radius: float) -> Iterator[np.ndarray]:
    """Yield clusters of row indices, each holding the first uncovered row and all uncovered rows within `radius` of it."""
    remaining = np.arange(len(points))
    while len(remaining):
        within_radius = points[remaining[:_CENTRE_BATCH_SIZE]] @ points[
            remaining
        ].T >= math.cos(radius)
        uncovered = np.ones(len(remaining), bool)
        for centre, neighbour_mask in enumerate(within_radius):
            if uncovered[centre]:
                neighbour_mask[centre] = True
                yield remaining[neighbour_mask & uncovered]
                uncovered &= ~neighbour_mask
        remaining = remaining[uncovered]
