"""Connected components over 64-bit node ids, using alternating large-star and small-star steps.

The algorithm follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge count never grows, and the edges of a high-degree node are spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.llm.batches import coalesce_arrays
from bondsieve.llm.workers import prepare_workers
from bondsieve.operators.skew import SaltedJoin
from bondsieve.storage.scratch import Materialized, materialize, materialize_pass

EDGE_SCHEMA = "node long, root long"


def find_connected_components(
    edges: DataFrame, links_per_task: int = 1 << 19
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has two node columns and is undirected. Each task first reduces its own edges to stars
    in blocks of `links_per_task`, so even a high-degree node keeps at most one edge to a smaller
    node per block.
    """
    prepare_workers(edges.sparkSession)

    def build_local_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (np.column_stack(batch.columns) for batch in batches)
        for block in coalesce_arrays(pairs, links_per_task):
            nodes, endpoints = np.unique(block, return_inverse=True)
            roots = np.arange(len(nodes))
            union_sets(roots, endpoints[:, 0], endpoints[:, 1])
            yield build_star_edges(nodes, roots)

    # Materialize the edges first, so the workers that produced them are free for this step.
    stars = materialize(
        materialize(edges).frame.mapInArrow(build_local_stars, EDGE_SCHEMA)
    )
    num_changed, iteration = stars.rows, 0
    while num_changed:
        iteration += 1
        updated_edges = _run_small_star_step(_run_large_star_step(stars))
        stars = materialize_pass(updated_edges, iteration, changed="count_if(moved)")
        num_changed = stars.figures["changed"]
    return stars.lookup.select("node", "root")


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets containing `left[i]` and `right[i]` (union-find).

    `roots` maps each item to the smallest member of its set and is updated in place.
    """
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def build_star_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to the root of its set."""
    is_leaf = roots != np.arange(len(roots))
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _run_large_star_step(edges: Materialized) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = aggregate_by(edges.frame, ["node"], lowest="min(root)").toDF(
        "root", "lowest"
    )
    joined = SaltedJoin(edges.frame, ["root"]).join(min_neighbours, edges.rows, "left")
    return joined.selectExpr(
        "node", "coalesce(lowest, root) AS root", "lowest IS NOT NULL AS moved"
    )


def _run_small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    updated_edges = with_columns(
        edges, lowest="min(root) OVER (PARTITION BY node)"
    ).selectExpr(
        "if(root = lowest, node, root) AS node",
        "lowest AS root",
        "moved OR root != lowest AS moved",
    )
    return aggregate_by(updated_edges, ["node", "root"], moved="bool_or(moved)")
