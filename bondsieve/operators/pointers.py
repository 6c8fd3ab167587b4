"""Resolve pointer chains by pointer jumping, using a logarithmic number of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bondsieve.operators.joins import join_on
from bondsieve.storage.scratch import (
    Materialized,
    broadcast_if_small,
    materialize,
    materialize_pass,
)

_UNRESOLVED_COUNT = "count_if(NOT ended)"


def follow_pointers(pointers: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Follow `target` from each `node` until it is null or does not refer to a known node.

    `pointers` has one row per `group_keys` and `node`, and pointers never cross groups. The result
    has the final `target`, the path length `steps`, and `ended`, which is false if the path enters
    a cycle. Each iteration extends a path by its target's path, doubling its length.
    """
    nodes = pointers.selectExpr(*group_keys, "node AS target", "true AS is_node")
    initial_paths = join_on(
        pointers, nodes, [*group_keys, "target"], "left"
    ).selectExpr(
        *group_keys,
        "node",
        "target",
        "1L AS steps",
        "is_node IS NULL OR target IS NULL AS ended",
    )
    paths = materialize(initial_paths, open=_UNRESOLVED_COUNT)
    iteration = 0
    while paths.figures["open"]:
        iteration += 1
        previous_paths = paths
        paths = materialize_pass(
            _jump_pointers(paths, group_keys), iteration, open=_UNRESOLVED_COUNT
        )
        # The unresolved path nearest a terminal node always resolves, so no progress means that
        # only cycles remain.
        if paths.figures["open"] == previous_paths.figures["open"]:
            break
    return paths.frame


def _jump_pointers(paths: Materialized, group_keys: Sequence[str]) -> DataFrame:
    suffixes = paths.frame.selectExpr(
        *group_keys,
        "node AS via",
        "target AS goal",
        "steps AS more",
        "ended AS arrives",
    )
    # A resolved path joins to itself with a zero-length prefix, which leaves it unchanged.
    prefixes = paths.frame.selectExpr(
        *group_keys,
        "node",
        "IF(ended, node, target) AS via",
        "IF(ended, 0, steps) AS steps",
    )
    return join_on(
        prefixes, broadcast_if_small(suffixes, paths.rows), [*group_keys, "via"]
    ).selectExpr(
        *group_keys,
        "node",
        "goal AS target",
        "steps + more AS steps",
        "arrives AS ended",
    )
