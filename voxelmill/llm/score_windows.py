"""State for a batch of top-k searches, each restricted to a score range (window)."""

from collections.abc import Sequence

import numpy as np


class ScoreWindows:
    """Tracks the top `k` hits within each inclusive score range. Ties are broken by the smaller id.

    Attributes:
        query: the query index of each window.
        floor: the approximate minimum score a window still accepts: its lower bound, or its k-th best score once full.
        ceiling: its approximate upper bound. Both are rounded to doubles and used only to prune candidates.
    """

    def __init__(
        self, query_indices: np.ndarray, bounds: Sequence[tuple[float, float]], k: int
    ):
        self.query, self._k = query_indices, k
        self._limits = np.array(bounds, object).reshape(-1, 2).T
        self.floor, self.ceiling = self._limits.astype(float)
        self._hits = np.zeros((2, len(query_indices), k), np.int64)
        self._counts = np.zeros(len(query_indices), np.int64)

    def hits(self) -> list[np.ndarray]:
        """Return each window's hits as a two-row array of ids and exact scores, sorted by descending score."""
        return [
            self._hits[:, window, :count] for window, count in enumerate(self._counts)
        ]

    def offer(
        self, windows: np.ndarray, ids: np.ndarray, scores: np.ndarray, mask: np.ndarray
    ) -> None:
        """Update the top-k hits from exact `scores` (one row per window, one column per id) where `mask` is true."""
        approx_scores = scores.astype(float)
        floor = self.floor[windows, None]
        ceiling = self.ceiling[windows, None]
        candidates = np.flatnonzero(
            mask & (approx_scores >= floor) & (approx_scores <= ceiling)
        )
        windows = windows[candidates // len(ids)]
        ids = ids[candidates % len(ids)]
        scores = scores.take(candidates)
        kth_ids, kth_scores = self._hits[:, windows, -1]
        qualifies = (
            (self._counts[windows] < self._k)
            | (scores > kth_scores)
            | (scores == kth_scores) & (ids < kth_ids)
        )
        (selected,) = qualifies.nonzero()
        low, high = self._limits[:, windows[selected]]
        selected = selected[(scores[selected] >= low) & (scores[selected] <= high)]
        if len(selected):
            self._merge(windows[selected], np.vstack([ids[selected], scores[selected]]))

    def _merge(self, windows: np.ndarray, new_hits: np.ndarray) -> None:
        updated_windows, added_counts = np.unique(windows, return_counts=True)
        rows, rank = (
            np.arange(self._k) < self._counts[updated_windows, None]
        ).nonzero()
        windows = np.append(windows, updated_windows[rows])
        hits = np.hstack([new_hits, self._hits[:, updated_windows[rows], rank]])
        order = np.lexsort((hits[0], ~hits[1], windows))
        windows, hits = windows[order], hits[:, order]
        rank = np.arange(len(windows)) - windows.searchsorted(windows)
        in_top_k = rank < self._k
        is_kth = rank == self._k - 1

        # Scores that exceed 64 bits arrive as Python integers, which permanently promotes the array to object dtype.
        self._hits = self._hits.astype(hits.dtype, copy=False)
        self._hits[:, windows[in_top_k], rank[in_top_k]] = hits[:, in_top_k]
        self._counts[updated_windows] = np.minimum(
            self._counts[updated_windows] + added_counts, self._k
        )
        self.floor[windows[is_kth]] = hits[1, is_kth]
