"""Test URL rules on hand-written cases and propagation against a closed form. Hosts are fake."""

from __future__ import annotations

import random

import numpy as np
import pytest

from bondsieve.llm.queries import URL_RULES, classify_urls
from bondsieve.llm.url_filter import (
    Rule,
    apply_rules,
    extract_host_links,
    judge_urls,
    propagate_trust,
)
from tests.llm.corpus import sort_rows, with_conflicting_columns


def make_pages(spark, rows):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_conflicting_columns(pages_df)


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.COM/en/X?q#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, None),
        "http://net/fr/a://b\nc": ("net", "/fr/a://b\nc", "net/fr/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages_df = make_pages(
        spark, [(page_id, url, None) for page_id, url in enumerate(expected)]
    )
    actual = sorted(apply_rules(pages_df, URL_RULES).collect())
    assert [row[1:] for row in actual] == list(expected.values())


def test_host_links_are_deduplicated_and_exclude_self_links(spark):
    html = """<a href="HTTP://B.org/x"><a href='//c.org:8080'><a href=/local><a href=https://u@b.org>
        <a href="https://a.org/self"><img SRC = "//d.org/x"> beware of x@spam.biz, http://e.org"""
    links_df = extract_host_links(
        make_pages(spark, [(1, "http://A.org:81/", html), (2, None, html)])
    )
    assert sort_rows(links_df.collect()) == [("a.org", f"{name}.org") for name in "bcd"]


@pytest.mark.usefixtures("either_join")
def test_trust_propagates_forward_and_distrust_backward(spark):
    outlinks = {
        "good.org": ["friend.org", "vouched.org"],
        "friend.org": [],
        "vouched.org": ["far.org"],
        "far.org": ["near.org"],
        "near.org": ["bad.org"],
        "bad.org": ["victim.org"],
        "victim.org": [],
        "cheap-pills.org": [],
    }
    rows = [
        (
            page_id,
            f"http://{host}/",
            " ".join(f'<a href="http://{target}/">' for target in targets),
        )
        for page_id, (host, targets) in enumerate(outlinks.items())
    ]
    rules = [
        Rule("allow", "good.org"),
        Rule("block", "bad.org"),
        Rule("allow", "bad.org"),
    ]
    classified = judge_urls(
        make_pages(spark, [*rows, rows[1], (None, None, None)]), rules
    ).collect()
    blocked_hosts = sorted(row.host for row in classified if row.verdict == "block")
    assert blocked_hosts == ["bad.org", "cheap-pills.org", "far.org", "near.org"]
    assert sum(row.verdict == "allow" for row in classified) == 6


def page_ranks(adjacency: np.ndarray, seeds: list[int], damping: float) -> np.ndarray:
    restart = np.isin(np.arange(len(adjacency)), seeds) / len(seeds)
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transition = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), restart
    )
    return np.linalg.solve(
        np.eye(len(adjacency)) - damping * transition.T, (1 - damping) * restart
    )


def test_classify_urls_matches_closed_form_solution(spark, tmp_path):
    hosts = ["a.com", "b.com", "casino.xyz", "adult-education.org"]
    hosts += [f"{i}.org" for i in range(26)]
    adjacency = np.random.default_rng(3).random((30, 30)) < 0.07
    adjacency[2:4] = adjacency[np.diag_indices(30)] = False
    rows = [
        (
            page_id,
            f"http://{host}/",
            "".join(f'<a href="//{hosts[i]}">' for i in np.flatnonzero(row)),
        )
        for page_id, (host, row) in enumerate(zip(hosts, adjacency, strict=True))
        if host != "casino.xyz"
    ]
    rows[-1] = (*rows[-1][:2], "<p> " * 200_000 + rows[-1][2])
    make_pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    trust = page_ranks(adjacency, [0, 1], 0.85)
    distrust = page_ranks(adjacency.T, [2], 0.85)
    blocked_ids = {
        page_id
        for page_id, *_ in rows[2:]
        if distrust[page_id] > trust[page_id] + 1e-12
    }
    classified = classify_urls(spark, str(tmp_path)).collect()
    assert (
        {row.page_id for row in classified if row.verdict == "block"}
        == blocked_ids
        != set()
    )
    for row in classified:
        expected = trust[row.page_id], distrust[row.page_id]
        assert (row.trust, row.distrust) == pytest.approx(expected, abs=1e-3)


def test_custom_seeds_take_precedence(spark):
    rows = [
        (1, "http://anti-spam.org/", None),
        (2, "http://a.org/", '<a href="//b.org">'),
    ]
    seed_rows = [
        ("Anti-Spam.org", True),
        ("b.org", True),
        ("b.org", False),
        (None, False),
    ]
    seeds_df = spark.createDataFrame(seed_rows, "host string, trusted boolean")
    classified_df = judge_urls(make_pages(spark, rows), [], seeds=seeds_df)
    assert sorted(classified_df.select("page_id", "verdict").collect()) == [
        (1, "allow"),
        (2, "block"),
    ]


def test_scores_match_personalized_pagerank(spark):
    rng = random.Random(1)
    num_hosts = 25
    damping = 0.4
    links = {tuple(rng.sample(range(num_hosts), 2)) for _ in range(50)}
    seeds = {"trust": [0, 1, 2], "distrust": [3]}
    links_df = spark.createDataFrame(sorted(links), "source string, target string")
    seeds_df = spark.createDataFrame(
        [(n, n < 3) for n in range(4)], "host string, trusted boolean"
    )
    actual = propagate_trust(links_df, seeds_df, damping, tolerance=1e-3).collect()
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(np.array(sorted(links)).T)] = 1
    for name, matrix in (("trust", adjacency), ("distrust", adjacency.T)):
        expected = page_ranks(matrix, seeds[name], damping)
        scores = {int(row.host): row[name] for row in actual}
        assert [scores.get(host, 0) for host in range(num_hosts)] == pytest.approx(
            expected, abs=1e-3
        )


def test_unrelated_seeds_do_not_affect_distrust_propagation_depth(spark):
    chain = [("a.org", "b.org"), ("b.org", "spam.org"), ("spam.org", "")]
    unrelated = [(f"spam.n{i}.org", "") for i in range(20_000)]
    rows = [
        (None, f"http://{host}/", f'<a href="//{target}">')
        for host, target in chain + unrelated
    ]
    assert (
        judge_urls(make_pages(spark, rows), []).filter("verdict = 'allow'").collect()
        == []
    )


def test_propagation_continues_below_tolerance_while_reaching_new_hosts(spark):
    links_df = spark.createDataFrame(
        [(n + 1, n) for n in range(4)], "source string, target string"
    )
    seeds_df = spark.createDataFrame([(0, False)], "host string, trusted boolean")
    actual = sorted(propagate_trust(links_df, seeds_df, damping=0.001).collect())
    assert [row.distrust / 0.001 ** int(row.host) for row in actual] == pytest.approx(
        [0.999] * 5
    )


def test_handles_empty_input_and_empty_rules(spark):
    assert judge_urls(make_pages(spark, []), URL_RULES).collect() == []
    (row,) = judge_urls(
        make_pages(spark, [(1, "http://a.org", "x" * 500_000)]), [], []
    ).collect()
    assert tuple(row) == (1, "a.org", "", None, "allow", 0.0, 0.0)
