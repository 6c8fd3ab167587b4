"""Compare dealer fixed effects with a least-squares fit using dealer and cell dummy variables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from bondsieve.analytics import markups
from bondsieve.operators.ordering import GROUP_ROWS_SETTING
from bondsieve.queries import dealers, dealers_sql
from bondsieve.storage.scratch import BROADCAST_ROWS_KEY, materialize_pass
from tests.builders import table
from tests.support import run_and_list_shuffles, run_sql, settings

LINKS_SCHEMA = {
    "dealer_id": "string",
    "cusip_id": "string",
    "is_large": "boolean",
    "trades": "bigint",
    "markup": "double",
}


def assert_least_squares(actual, links: list[tuple]) -> None:
    dealer_ids = sorted({link[0] for link in links})
    cells = {link[1:3] for link in links}
    column_index = {key: i for i, key in enumerate([*dealer_ids, *cells])}
    design = np.zeros((len(links), len(column_index)))
    components = {key: {key} for key in column_index}
    for row, link in zip(design, links, strict=True):
        row[[column_index[link[0]], column_index[link[1:3]]]] = 1
        merged = components[link[0]] | components[link[1:3]]
        components.update(dict.fromkeys(merged, merged))
    counts, sums = np.array([link[3:] for link in links]).T
    coefs = np.linalg.lstsq(design * np.sqrt(counts)[:, None], sums / np.sqrt(counts))[
        0
    ]
    trade_counts = counts @ design
    markup_totals = sums @ design

    assert sorted(row.dealer_id for row in actual) == dealer_ids
    for row in actual:
        idx = column_index[row.dealer_id]
        peers = [
            i
            for i, dealer in enumerate(dealer_ids)
            if dealer in components[row.dealer_id]
        ]
        effect = coefs[idx] - np.average(coefs[peers], weights=trade_counts[peers])
        assert row[1:3] == (dealer_ids[peers[0]], trade_counts[idx])
        assert row[3:] == pytest.approx(
            np.exp([markup_totals[idx] / trade_counts[idx], effect]), rel=1e-8
        )


def test_dealer_effects_match_least_squares_on_rough_dataset(spark, rough_dir):
    links = run_sql(dealers_sql.CUSTOMER_MARKUPS, rough_dir).to_pylist()
    actual = dealers.dealer_markup_effects(spark, rough_dir).collect()
    assert_least_squares(actual, [tuple(link.values()) for link in links])


def test_dealer_effects_with_skewed_weights_and_disconnected_components(spark):
    rng = random.Random(0)
    links = [
        (f"d{bond + offset}", f"B{bond}", False, count, count * rng.gauss(0.01, 0.02))
        for bond in range(6)
        for offset, count in [(0, 10**8 if bond == 2 else 3), (1, 1)]
    ]
    links += [
        ("x", "B0", True, 1, math.log(1.03)),
        ("é", "B0", True, 1, math.log(1.01)),
    ]
    links += [("alone", "B9", True, 4, 0.4)]
    df = table(
        spark,
        LINKS_SCHEMA,
        [dict(zip(LINKS_SCHEMA, link, strict=True)) for link in links],
    )
    actual = markups.estimate_dealer_effects(df).collect()
    assert_least_squares(actual, links)
    assert {row.group_id for row in actual} == {"alone", "d0", "x"}
    assert markups.estimate_dealer_effects(df.limit(0)).isEmpty()


def test_solver_iterations_do_not_shuffle_links(spark, monkeypatch):
    links = [
        (
            f"d{(bond + offset) % 4}",
            f"B{bond}",
            False,
            1 + offset,
            0.01 * (bond % 5 - offset),
        )
        for bond in range(30)
        for offset in range(3)
    ]
    shuffled_columns = []

    def materialize_pass_spy(pass_df, pass_number, **metrics):
        shuffled_columns.extend(
            columns for columns, _ in run_and_list_shuffles(pass_df)
        )
        return materialize_pass(pass_df, pass_number, **metrics)

    monkeypatch.setattr(markups, "materialize_pass", materialize_pass_spy)
    df = table(
        spark,
        LINKS_SCHEMA,
        [dict(zip(LINKS_SCHEMA, link, strict=True)) for link in links],
    )
    with settings(spark, {GROUP_ROWS_SETTING: 25}):
        actual = markups.estimate_dealer_effects(df).collect()
    assert shuffled_columns and not any(
        "trades" in columns for columns in shuffled_columns
    )
    assert_least_squares(actual, links)
    with settings(spark, {BROADCAST_ROWS_KEY: 0}):
        assert_least_squares(markups.estimate_dealer_effects(df).collect(), links)
