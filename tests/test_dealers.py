"""Test dealer analytics against reference implementations and hand-computed cases."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest

from bondsieve.analytics import dealers, holdings, intermediation, network
from bondsieve.operators import academic_post
from tests.builders import post_reports, values


@pytest.fixture(scope="module")
def neighbours():
    """Adjacency sets for a random graph with an attached path, plus a separate star, clique and pair."""
    rng = random.Random(2)
    edges = [rng.sample([f"r{i}" for i in range(25)], 2) for _ in range(70)]
    edges += pairwise(["r0", "t1", "t2", "t3", "t4", "T5"])
    edges += [("hub", f"spoke{i}") for i in range(12)]
    edges += [*combinations("klmno", 2), ("x", "y")]
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return dict(adjacency)


@pytest.fixture(scope="module")
def network_trades(spark, neighbours):
    edges = [(a, b) for a, adjacent in neighbours.items() for b in adjacent if a < b]
    edges += [
        *edges[:5],
        ("y", "x"),
        ("x", "x"),
        ("x", "C"),
        ("A", "k"),
        ("z", ""),
        (None, "z"),
    ]
    rows = ({"rptg_party_id": a, "cntra_party_id": b} for a, b in edges)
    return academic_post.trades(post_reports(spark, *rows))


def test_centrality_matches_closed_form_solution(network_trades, neighbours):
    nodes = sorted(neighbours)
    transition = np.array(
        [[(b in neighbours[a]) / len(neighbours[b]) for b in nodes] for a in nodes]
    )
    num_nodes = len(nodes)
    expected = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition, np.full(num_nodes, 0.15 / num_nodes)
    )
    actual = values(
        network.compute_centrality(network_trades), "dealer_id", "degree", "centrality"
    )
    assert [row[:2] for row in actual] == [
        (node, len(neighbours[node])) for node in nodes
    ]
    np.testing.assert_allclose(
        [row[2] for row in actual], expected, rtol=network.TOLERANCE
    )


def test_core_numbers_match_reference_k_core_decomposition(network_trades, neighbours):
    cores, remaining, k = {}, set(neighbours), 1
    while remaining:
        low_degree = {
            dealer for dealer in remaining if len(neighbours[dealer] & remaining) <= k
        }
        cores |= dict.fromkeys(low_degree, k)
        remaining -= low_degree
        k += not low_degree

    def get_component_id(dealer):
        visited = {dealer}
        while (
            frontier := set().union(*(neighbours[node] for node in visited)) - visited
        ):
            visited |= frontier
        return min(visited)

    cores_df = network.compute_core_numbers(network_trades)
    assert values(cores_df, *cores_df.columns) == [
        (node, len(neighbours[node]), cores[node], get_component_id(node))
        for node in sorted(neighbours)
    ]


def test_network_without_edges_returns_no_rows(spark):
    customer_trades_df = academic_post.trades(post_reports(spark, {}))
    assert network.compute_centrality(customer_trades_df).isEmpty()
    assert network.compute_core_numbers(customer_trades_df).isEmpty()


def test_long_path_is_single_component_with_core_number_one(spark):
    path = [f"d{i:02}" for i in random.Random(0).sample(range(61), 61)]
    edges = ({"rptg_party_id": a, "cntra_party_id": b} for a, b in pairwise(path))
    cores_df = network.compute_core_numbers(post_reports(spark, *edges))
    assert values(cores_df, "core_number", "component_id") == [(1, "d00")] * 61


def test_lots_are_matched_in_fifo_order(spark):
    trades = [("B", 1, 10, 100), ("B", 2, 5, 80), ("S", 3, 4, 110), ("S", 11, 8, 120)]
    trades += [("S", 32, 1, 100), ("S", 12, 0.004, 100), ("S", 12, 1, 0)]
    rows = [
        {
            "rpt_side_cd": side,
            "trd_exctn_dt": 20130700 + day,
            "entrd_vol_qt": face,
            "rptd_pr": price,
        }
        for side, day, face, price in trades
    ]
    short_sale = {"cusip_id": "short", "rpt_side_cd": "S", "entrd_vol_qt": 0.125}
    reports_df = post_reports(spark, *rows, short_sale).withColumnRenamed(
        "exctn_tm", "trd_exctn_tm"
    )
    columns = "buy_no", "sell_no", "face_amount", "held_days", "price_ratio"
    assert values(holdings.match_holding_lots(reports_df), *columns) == [
        (0, 1, Decimal("0.13"), None, None),
        (1, 1, 4, 2, 1.1),
        (1, 2, 6, 10, 1.2),
        (2, 0, 3, None, None),
        (2, 2, 2, 9, 1.5),
    ]


def test_bond_coverage_is_within_tolerance_and_ignores_duplicates(spark):
    reports_df = spark.range(120_000).selectExpr(
        "IF(id < 3, 'small', IF(id < 10, '', 'large')) AS rptg_party_id",
        "STRING(id % 30000) AS cusip_id",
        "INT(20120101 + id DIV 60000 * 10000 + id DIV 30000) AS trd_exctn_dt",
    )
    columns = "dealer_id", "trade_year", "bonds", "bond_days"
    coverage = values(dealers.estimate_bond_coverage(reports_df), *columns)
    assert coverage == [
        (
            "large",
            "2012",
            pytest.approx(30_000, rel=0.04),
            pytest.approx(59_990, rel=0.04),
        ),
        (
            "large",
            "2013",
            pytest.approx(30_000, rel=0.04),
            pytest.approx(60_000, rel=0.04),
        ),
        (
            "large",
            "all",
            pytest.approx(30_000, rel=0.04),
            pytest.approx(119_990, rel=0.04),
        ),
        ("small", "2012", 3, 3),
        ("small", "all", 3, 3),
    ]
    duplicated_df = reports_df.union(reports_df).repartition(3)
    assert values(dealers.estimate_bond_coverage(duplicated_df), *columns) == coverage


def test_inventory_rounds_half_cents_up(spark):
    reports_df = post_reports(
        spark,
        {"entrd_vol_qt": 0.125},
        {"entrd_vol_qt": 1.005},
        {"entrd_vol_qt": 1e15},
        {"entrd_vol_qt": 2, "rpt_side_cd": "S", "trd_exctn_dt": 20130799},
    )
    actual = values(
        dealers.compute_daily_inventory(reports_df), "trd_exctn_dt", "net_position"
    )
    assert actual == [(20130701, Decimal("1.14")), (20130799, Decimal("-0.86"))]


def test_buy_matches_earliest_resale_with_lowest_price_as_tiebreaker(spark):
    buys = (
        {"exctn_tm": time} for time in (95959, 100000, 101500, 101500, 101501, 106100)
    )
    sells = (
        {"rpt_side_cd": "S", "exctn_tm": time, "rptd_pr": price}
        for time, price in [(101500, 102), (101500, 101), (101600, 50)]
    )
    resales_df = dealers.find_quick_resales(post_reports(spark, *buys, *sells))
    assert values(resales_df, "buy_tm", "held_seconds", "price_ratio") == [
        (100000, 900, 1.01),
        (101500, 0, 1.01),
        (101500, 0, 1.01),
        (101501, 59, 0.5),
    ]


def test_intermediation_chain_spans_multiple_dealers(spark):
    parties = ["C", *(f"d{i}" for i in range(10)), "A"]
    trades = [
        (seller, buyer, 10 + i) for i, (seller, buyer) in enumerate(pairwise(parties))
    ]
    trades += [("C", "d0", 5), ("x", "y", 1), ("y", "x", 1)]
    columns = "cntra_party_id", "rptg_party_id", "exctn_tm"
    reports_df = post_reports(
        spark, *(dict(zip(columns, trade, strict=True)) for trade in trades)
    )
    chains_df = intermediation.find_intermediation_chains(
        reports_df.withColumnRenamed("exctn_tm", "trd_exctn_tm")
    )
    assert values(chains_df, "start_tm", "last_buyer", "moves") == [
        (5, "d0", 1),
        (10, "A", 11),
    ]
