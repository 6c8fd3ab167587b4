"""Exact top-k search within score windows for a batch of anchors, with spanning tree pruning.

For anchors p and c and any candidate x, |c.x - p.x| <= |c - p| |x|. The scores for a parent anchor
therefore bound those for its child, and only candidates whose bounds overlap one of the child's
windows are rescored. The other candidates' bounds propagate down the tree, widening in proportion
to the length of each edge.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Inflate edge lengths slightly so that rounding error cannot make a bound too tight.
_EDGE_MARGIN = 1 + 1e-5


@dataclass(frozen=True)
class Points:
    """Labelled integer vectors of equal dimension, stored as the rows of `vectors`."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @cached_property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.vectors, axis=1)


@dataclass(frozen=True)
class ScoreWindows:
    """Closed score intervals. The windows of anchor i are the slice `offsets[i]:offsets[i + 1]`."""

    offsets: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


def select_exact_dtype(anchors: Points, candidates: Points) -> type:
    """Return the fastest dtype with exact inner products. The norms bound every partial sum."""
    score_bound = anchors.norms.max(initial=0) * candidates.norms.max(initial=0)
    float_dtypes = (np.float32, np.float64)
    return next(
        (dtype for dtype in float_dtypes if score_bound < 2 ** np.finfo(dtype).nmant),
        np.int64,
    )


def build_spanning_tree(vectors: np.ndarray) -> list[list[int]]:
    """Build a minimum spanning tree rooted at row 0 using Prim's algorithm.

    Return each row's children, sorted by descending subtree size.
    """
    points = vectors.astype(float)
    squared_norms = np.einsum("ij,ij->i", points, points)
    unvisited = np.ones(len(points), bool)
    min_sq_distances = np.full(len(points), np.inf)
    parents, order = np.zeros(len(points), int), [0]
    while len(order) < len(points):
        current = order[-1]
        unvisited[current], min_sq_distances[current] = False, np.inf
        sq_distances = (
            squared_norms + squared_norms[current] - 2 * (points @ points[current])
        )
        closer = unvisited & (sq_distances < min_sq_distances)
        min_sq_distances[closer], parents[closer] = sq_distances[closer], current
        order.append(int(min_sq_distances.argmin()))
    subtree_sizes = np.ones(len(points), int)
    for node in order[:0:-1]:
        subtree_sizes[parents[node]] += subtree_sizes[node]
    children: list[list[int]] = [[] for _ in order]
    for node in sorted(order[1:], key=subtree_sizes.__getitem__, reverse=True):
        children[parents[node]].append(node)
    return children


class WindowSearch:
    """Track the top `count` candidates per window, with one row of `scores` and `ids` per window.

    Candidates rank by descending score, then ascending id; empty slots hold `NO_SCORE`. If
    `same_label` is true, an anchor matches other rows with its label; otherwise it matches rows
    with different labels. `rescored` counts the inner products that could not be pruned.
    """

    def __init__(
        self,
        anchors: Points,
        windows: ScoreWindows,
        count: int,
        same_label: bool,
        tree_size: int = 4096,
    ) -> None:
        self.scores = np.full((len(windows.lows), count), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.rescored = 0
        self._anchors = anchors
        self._windows = windows
        self._same_label = same_label
        self._roots = range(0, len(anchors.ids), tree_size)
        self._children = [
            [root + child for child in children]
            for root in self._roots
            for children in build_spanning_tree(
                anchors.vectors[root : root + tree_size]
            )
        ]

    def offer(self, candidates: Points) -> None:
        """Update the results with one chunk of candidates by traversing the trees depth-first.

        The traversal tracks each candidate's last computed score and the path length since then.
        The largest subtree is visited last, so only O(log n) such arrays are in memory at once.
        """
        vectors = self._anchors.vectors
        dtype = select_exact_dtype(self._anchors, candidates)
        matrix = candidates.vectors.astype(dtype)
        zeros = np.zeros(len(candidates.ids))
        # Use the origin, where all scores are zero, as the parent of every root.
        stack = [(root, 0, zeros, zeros) for root in self._roots]
        while stack:
            anchor, parent_vector, last_scores, path_lengths = stack.pop()
            last_scores = last_scores.copy()
            path_lengths = (
                path_lengths
                + np.linalg.norm(vectors[anchor] - parent_vector) * _EDGE_MARGIN
            )
            indices = self._overlapping(
                anchor, candidates, last_scores, path_lengths * candidates.norms
            )
            if len(indices):
                scores = matrix.take(indices, axis=0) @ vectors[anchor].astype(dtype)
                self.rescored += len(indices)
                self._keep_best(
                    anchor, candidates.ids[indices], scores.astype(np.int64)
                )
                last_scores[indices], path_lengths[indices] = scores, 0
            stack += [
                (child, vectors[anchor], last_scores, path_lengths)
                for child in self._children[anchor]
            ]

    def _overlapping(
        self, anchor: int, candidates: Points, centres: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return indices of eligible candidates whose score bounds overlap an anchor's window."""
        lower_bounds = centres - radii
        upper_bounds = centres + radii
        overlaps = np.zeros(len(centres), bool)
        for _, low, high in self._open_windows(anchor):
            overlaps |= (upper_bounds >= low) & (lower_bounds <= high)
        is_eligible = (
            candidates.labels == self._anchors.labels[anchor]
        ) == self._same_label
        return np.flatnonzero(
            overlaps & is_eligible & (candidates.ids != self._anchors.ids[anchor])
        )

    def _keep_best(self, anchor: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for window, low, high in self._open_windows(anchor):
            in_window = np.flatnonzero((scores >= low) & (scores <= high))
            if not len(in_window):
                continue
            all_scores = np.concatenate([self.scores[window], scores[in_window]])
            all_ids = np.concatenate([self.ids[window], ids[in_window]])
            top_indices = np.lexsort((all_ids, ~all_scores))[: self.scores.shape[1]]
            self.scores[window], self.ids[window] = (
                all_scores[top_indices],
                all_ids[top_indices],
            )

    def _open_windows(self, anchor: int) -> list[tuple[int, int, int]]:
        """Return the anchor's windows as (index, low, high) tuples.

        Once a window is full, its lower bound is raised to the lowest retained score.
        """
        windows = self._windows
        return [
            (
                window,
                max(windows.lows[window], self.scores[window, -1]),
                windows.highs[window],
            )
            for window in range(windows.offsets[anchor], windows.offsets[anchor + 1])
        ]
