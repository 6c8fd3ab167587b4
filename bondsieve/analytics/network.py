"""Graph metrics on the undirected interdealer trading network.

All metrics are computed by iteratively joining per-dealer state with the edge list. Reliable
checkpoints between iterations truncate the lineage and survive executor loss.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame

from bondsieve.analytics.dealers import IS_INTERDEALER
from bondsieve.functions.concurrency import run_concurrently
from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.operators.parties import IS_WASH
from bondsieve.operators.pointers import follow_pointers
from bondsieve.storage.scratch import (
    Materialized,
    broadcast_if_small,
    materialize,
    materialize_as_table,
    materialize_pass,
)

DAMPING = 0.85
TOLERANCE = 1e-8

_CENTRALITY_STEPS_PER_JOB = 7


def compute_centrality(
    trades: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute `degree` and PageRank `centrality` for each dealer in the network.

    On an undirected graph the iteration matrix has real eigenvalues, so Chebyshev acceleration
    applies and cuts the iteration count to less than a third. Iteration stops once no residual
    exceeds `tolerance` times the base rank, which bounds every dealer's relative error by
    `tolerance`.
    """
    links = _build_edges(trades)
    base_rank = (1 - damping) / max(links.figures["dealers"], 1)
    state = with_columns(
        _compute_degrees(links),
        centrality=f"{base_rank / (1 - damping)}D",
        previous="0D",
        weight="1D",
    )
    while True:
        for _ in range(_CENTRALITY_STEPS_PER_JOB):
            state = _run_centrality_step(state, links, base_rank, damping)
        checkpoint = materialize(state, residual="coalesce(max(residual), 0D)")
        state = checkpoint.frame
        if checkpoint.figures["residual"] <= tolerance * base_rank:
            return state.select("dealer_id", "degree", "centrality")


def compute_core_numbers(trades: DataFrame) -> DataFrame:
    """Compute `degree`, k-core number and connected component for each dealer in the network.

    A component is identified by its lowest dealer id.
    """
    links = _build_edges(trades)
    descending_edges = links.frame.filter("dealer_id > receiver").select(
        "dealer_id", "receiver"
    )
    compute_components = partial(
        components,
        links.frame.filter("own"),
        descending_edges,
        links.figures["dealers"],
    )
    cores, component_labels = run_concurrently(
        trades.sparkSession, [partial(_compute_k_cores, links), compute_components]
    )
    return cores.join(component_labels, "dealer_id")


def components(dealers: DataFrame, downward: DataFrame, at_most: int) -> DataFrame:
    """Label each `dealer_id` with its connected `component_id`, in O(log n) iterations.

    `at_most` is an upper bound on the number of `dealers`, and `downward` holds the edges as
    (higher id, lower id) pairs. In each iteration, every component points to its lowest adjacent
    component, if that has a lower id. Each pointer chain is then contracted into one component,
    and only edges between different components carry over to the next iteration.
    """
    labels = dealers.selectExpr("dealer_id", "dealer_id AS component_id")
    cross_edges = downward.toDF("high", "low")
    while (remaining_edges := materialize(cross_edges)).rows:
        pointers = aggregate_by(
            remaining_edges.frame, ["high AS node"], target="min(low)"
        )
        roots = follow_pointers(materialize_as_table(pointers).frame, []).select(
            "node", "target"
        )
        root_lookup = broadcast_if_small(roots, at_most)
        labels = _remap_column(labels, "component_id", root_lookup)
        remapped_edges = _remap_column(
            _remap_column(remaining_edges.frame, "high", root_lookup),
            "low",
            root_lookup,
        )
        endpoints = {"high": "greatest(high, low)", "low": "least(high, low)"}
        cross_edges = with_columns(
            remapped_edges.filter("high != low"), **endpoints
        ).distinct()
    return labels


def _build_edges(trades: DataFrame) -> Materialized:
    """Build edges in both directions, plus a self-loop (`own`) that carries each dealer's state."""
    pairs = trades.filter(f"{IS_INTERDEALER} AND NOT {IS_WASH}").selectExpr(
        "rptg_party_id AS a", "cntra_party_id AS b"
    )
    links = pairs.selectExpr(
        "stack(4, a, b, b, a, a, a, b, b) AS (dealer_id, receiver)"
    ).distinct()
    return materialize(
        with_columns(links, own="dealer_id = receiver"), dealers="count_if(own)"
    )


def _compute_degrees(links: Materialized) -> DataFrame:
    return aggregate_by(links.frame, ["dealer_id"], degree="count_if(NOT own)")


def _self_loop_value(column: str) -> str:
    return f"max(IF(own, {column}, NULL))"


def _run_centrality_step(
    state: DataFrame, links: Materialized, base_rank: float, damping: float
) -> DataFrame:
    updated_rank = (
        f"({base_rank}D + {damping}D * sum(IF(own, 0D, centrality / degree)))"
    )
    current = _self_loop_value("centrality")
    previous = _self_loop_value("previous")
    weight = _self_loop_value("weight")
    return aggregate_by(
        state.join(links.lookup, "dealer_id"),
        ["receiver AS dealer_id"],
        degree=_self_loop_value("degree"),
        centrality=f"{previous} + {weight} * ({updated_rank} - {previous})",
        previous=current,
        weight=f"1 / (1 - {damping**2}D * IF({weight} = 1, 2, {weight}) / 4)",
        # Allow for double-precision rounding error, which further iterations cannot reduce.
        residual=f"abs({updated_rank} - {current}) - 1e-13 * {updated_rank}",
    )


def _compute_k_cores(links: Materialized) -> DataFrame:
    """Compute the k-core decomposition, returning `dealer_id`, `degree` and `core_number`.

    Each dealer's value starts at its degree and is repeatedly replaced by the h-index of its
    neighbours' values, which converges to the core number (Lü et al., 2016). Only dealers with a
    neighbour that changed in the previous iteration are recomputed.
    """
    edges = links.frame.filter("NOT own")
    maybe_broadcast = partial(broadcast_if_small, rows=links.figures["dealers"])
    state = with_columns(_compute_degrees(links), core_number="degree", changed="true")
    for iteration in count(1):
        checkpoint = materialize_pass(state, iteration, changed="count_if(changed)")
        if not checkpoint.figures["changed"]:
            break
        changed = maybe_broadcast(checkpoint.frame.filter("changed"))
        active_dealers = (
            edges.join(changed, "dealer_id", "semi").select("receiver").distinct()
        )
        active_edges = edges.join(maybe_broadcast(active_dealers), "receiver", "semi")
        neighbour_counts = aggregate_by(
            active_edges.join(maybe_broadcast(checkpoint.frame), "dealer_id"),
            ["receiver", "core_number"],
            neighbours="count(*)",
        )
        cumulative_count = (
            "sum(neighbours) OVER (PARTITION BY receiver ORDER BY core_number DESC)"
        )
        h_indexes = aggregate_by(
            with_columns(neighbour_counts, at_least=cumulative_count),
            ["receiver AS dealer_id"],
            h_index="max(least(core_number, at_least))",
        )
        state = with_columns(
            checkpoint.frame.join(maybe_broadcast(h_indexes), "dealer_id", "left"),
            core_number="least(core_number, h_index)",
            changed="(h_index < core_number) IS TRUE",
        ).drop("h_index")
    return checkpoint.frame.selectExpr("dealer_id", "degree", "INT(core_number)")


def _remap_column(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = rows.join(mapping.toDF(column, "new_name"), column, "left")
    return with_columns(joined, **{column: f"coalesce(new_name, {column})"}).select(
        *rows.columns
    )
