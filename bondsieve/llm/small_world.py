"""Hierarchical navigable small-world (HNSW) index for inner-product search within one shard.

Implements Malkov and Yashunin (2018), with searches batched so that NumPy can vectorize them.
Nodes arrive in random order, so layer k is simply the first n / degree**k nodes. Each layer is a
matrix with one row of neighbours per node, padded with -1.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from bondsieve.llm.batches import lengths_to_offsets, find_run_offsets

_EXPANSIONS_PER_STEP = 4
_COMPONENT_BATCH_SIZE = 1 << 14
_OWNER_BATCH_SIZE = 4


@dataclass(frozen=True)
class SmallWorldGraph:
    """An HNSW graph over `vectors`, with adjacency lists in `layers`, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam_width: int
    ) -> SmallWorldGraph:
        """Build the graph, inserting vectors in batches that are small relative to its current size."""
        shapes = _compute_layer_shapes(len(vectors), degree)
        layers = [np.full(shape, -1, np.int32) for shape in shapes]
        graph = cls(vectors, [layers[0][:, :-1], *layers[1:]])
        num_inserted = 1
        for top_level in reversed(range(len(shapes))):
            while num_inserted < shapes[top_level][0]:
                end = min(
                    shapes[top_level][0],
                    num_inserted + min(graph.wave, 1 + num_inserted // 4),
                )
                graph._insert(
                    np.arange(num_inserted, end), top_level, degree, beam_width
                )
                num_inserted = end
        # Link all nodes in a cycle so that those disconnected by pruning stay reachable.
        successors = np.roll(np.arange(len(vectors)), -1)
        layers[0][:, -1] = np.where(
            (layers[0].T == successors).any(axis=0), -1, successors
        )
        return cls(vectors, layers)

    @classmethod
    def from_flat(
        cls, vectors: np.ndarray, neighbours: np.ndarray, degree: int
    ) -> SmallWorldGraph:
        shapes = _compute_layer_shapes(len(vectors), degree)
        flat_layers = np.split(
            neighbours, lengths_to_offsets(np.prod(shapes, axis=1))[1:-1]
        )
        return cls(vectors, list(map(np.reshape, flat_layers, shapes)))

    def flat(self) -> np.ndarray:
        """Flatten all layers into a single array that `from_flat` can load."""
        return np.concatenate([layer.ravel() for layer in self.layers])

    @cached_property
    def wave(self) -> int:
        """Search batch size, chosen so that memory use doesn't grow with the vector dimension."""
        return int(np.clip(_COMPONENT_BATCH_SIZE // self.vectors.shape[1], 8, 256))

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return up to `beam_width` neighbours per query, nearest first and padded with -1.

        A beam as wide as the graph would visit every node, so that case uses brute-force search.
        """
        if beam_width >= len(self.vectors):
            return np.argsort(-(queries @ self.vectors.T), axis=1, kind="stable")
        entry_points = np.zeros(len(queries), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points = self._explore(layer, queries, entry_points, 1)[:, 0]
        return self._explore(self.layers[0], queries, entry_points, beam_width)

    def widened(
        self, beam_width: int, queries: np.ndarray, count: int, min_recall: float
    ) -> int:
        """Return `beam_width`, doubled until top-`count` recall on `queries` reaches `min_recall`.

        Falls back to the graph size (brute force) once a search would follow two edges per node.
        """
        if min_recall >= 1:
            return len(self.vectors)
        ground_truth = self.search(queries, len(self.vectors))[:, :count, None]
        while (ground_truth == self.search(queries, beam_width)[:, None, :count]).any(
            2
        ).mean() < min_recall:
            beam_width *= 2
            if beam_width * self.layers[0].shape[1] >= 2 * len(self.vectors):
                return len(self.vectors)
        return beam_width

    def _insert(
        self, new_nodes: np.ndarray, top_level: int, degree: int, beam_width: int
    ) -> None:
        entry_points = np.zeros(len(new_nodes), np.int32)
        for level, layer in reversed(list(enumerate(self.layers))):
            nearest = self._explore(
                layer,
                self.vectors[new_nodes],
                entry_points,
                beam_width if level <= top_level else 1,
            )
            entry_points = nearest[:, 0]
            if level <= top_level:
                layer[new_nodes, :degree] = self._diverse(new_nodes, nearest, degree)
                self._link_back(layer, new_nodes)

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run beam search on one layer until the best `beam_width` nodes have all been expanded."""
        rows = np.arange(len(queries))[:, None]
        nodes = entry_points[:, None]
        scores = self._scores(queries, nodes)
        is_open = np.ones(nodes.shape, bool)
        # The first column represents the -1 padding, which is treated as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, 0] = visited[rows, nodes + 1] = True
        results = np.full((len(queries), beam_width), -1, np.int32)
        query_ids = rows
        while len(query_ids):
            discovered = []
            for _ in range(min(beam_width, _EXPANSIONS_PER_STEP)):
                best_open = is_open.argmax(axis=1)[:, None]
                is_open[rows, best_open] = False
                neighbours = layer[nodes[rows, best_open][:, 0]]
                flat_indices = neighbours + (query_ids * (len(layer) + 1) + 1)
                discovered.append(np.where(visited.take(flat_indices), -1, neighbours))
                visited.put(flat_indices, True)
            candidates = np.sort(np.hstack(discovered), axis=1)
            candidates = candidates[:, (candidates >= 0).any(axis=0)]
            scores = np.hstack([scores, self._scores(queries, candidates)])
            order = (
                np.argsort(-scores, axis=1, kind="stable")[:, :beam_width]
                + rows * scores.shape[1]
            )
            scores = scores.take(order)
            nodes = np.hstack([nodes, candidates]).take(order)
            is_open = np.hstack([is_open, candidates >= 0]).take(order)
            if not (is_active := is_open.any(axis=1)).all():
                results[query_ids[~is_active, 0], : nodes.shape[1]] = nodes[~is_active]
                state = query_ids, queries, nodes, scores, is_open
                query_ids, queries, nodes, scores, is_open = (
                    array[is_active] for array in state
                )
                rows = rows[: len(query_ids)]
        return results

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the inner product of each query with each of its `nodes`, in cache-sized batches."""
        scores = np.full(nodes.shape, -np.inf)
        flat_indices = np.flatnonzero(nodes >= 0)
        for start in range(0, len(flat_indices), 2 * self.wave):
            batch = flat_indices[start : start + 2 * self.wave]
            pairs = self.vectors.take(nodes.take(batch), 0), queries.take(
                batch // nodes.shape[1], 0
            )
            scores.put(batch, np.einsum("ij,ij->i", *pairs))
        return scores

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select `count` neighbours per node, preferring those closer to it than to any already selected."""
        rows = np.arange(len(nodes))[:, None]
        scores = self._scores(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1, kind="stable")
        candidates = candidates[rows, order]
        scores = scores[rows, order]
        dominates = np.empty((*candidates.shape, candidates.shape[1]), bool)
        for start in range(0, len(nodes), _OWNER_BATCH_SIZE):
            batch = slice(start, start + _OWNER_BATCH_SIZE)
            vectors = self.vectors.take(candidates[batch], axis=0)
            dominates[batch] = (
                vectors @ vectors.transpose(0, 2, 1).copy() > scores[batch, None, :]
            )
        pruned = candidates < 0
        for rank in range(candidates.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        selected = candidates[
            rows, np.argsort(pruned, axis=1, kind="stable")[:, :count]
        ]
        return np.pad(
            selected, ((0, 0), (0, count - selected.shape[1])), constant_values=-1
        )

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges for the new nodes and prune any neighbour lists that overflow."""
        row, slot = np.nonzero(layer[new_nodes] >= 0)
        order = np.lexsort((slot, layer[new_nodes[row], slot]))
        sources = new_nodes[row[order]]
        targets = layer[new_nodes[row], slot][order]
        while len(sources):
            pending = ~self._add_links(layer, sources, targets)
            sources = sources[pending]
            targets = targets[pending]

    def _add_links(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Link sorted `targets` to the `sources` that fit one pruning pass; return a mask of those."""
        max_degree = layer.shape[1]
        offsets = find_run_offsets(targets)
        nodes = targets[offsets[:-1]]
        group_ids = np.repeat(np.arange(len(nodes)), np.diff(offsets))
        slots = (
            (layer[nodes] >= 0).sum(axis=1)[group_ids]
            + np.arange(len(group_ids))
            - offsets[group_ids]
        )
        extended = np.pad(
            layer[nodes], ((0, 0), (0, max_degree // 2)), constant_values=-1
        )
        in_bounds = slots < extended.shape[1]
        extended[group_ids[in_bounds], slots[in_bounds]] = sources[in_bounds]
        layer[nodes] = extended[:, :max_degree]
        overflow_rows = np.flatnonzero(extended[:, max_degree] >= 0)
        for start in range(0, len(overflow_rows), self.wave):
            batch = overflow_rows[start : start + self.wave]
            layer[nodes[batch]] = self._diverse(
                nodes[batch], extended[batch], max_degree
            )
        return in_bounds


def _compute_layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(num_nodes, 2 * degree + 1)]
    while (num_nodes := num_nodes // degree) > 1:
        shapes.append((num_nodes, degree))
    return shapes
