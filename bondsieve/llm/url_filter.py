"""Allow or block pages using URL rules and host link-graph scores, in pure Spark SQL.

Personalised PageRank propagates trust along links from trusted hosts (Gyöngyi et al., "Combating Web
Spam with TrustRank", 2004). Distrust propagates backwards from blocked hosts, penalising the
hosts that link to them (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank",
2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    when,
)

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.operators.skew import SaltedJoin
from bondsieve.storage.scratch import (
    materialize,
    materialize_as_table,
    materialize_pass,
)

# A host is a blocked seed if any dot- or hyphen-delimited token in its name is one of these words.
SUSPECT_WORDS = ("bets", "casino", "pills", "porn", "spam", "xxx")
# These are harmless inside longer names, so they must match a whole dot-delimited label.
SUSPECT_LABELS = ("ads", "adult")

_MAX_STEPS_PER_JOB = 8
# Captures the target host of a link, embedded resource or form, with or without a scheme.
_LINKED_HOST = (
    r"""(?i)\s(?:href|src|action)\s*+=\s*+["']?+(?:[a-z]++:)?//"""
    r"""(?:[^\s/?#@<>"']++@)?([\w-]++(?:\.[\w-]++)++)"""
)
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for the prefix `path` on `host` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    max_distrust_share: float = 0.5,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for each page.

    The longest matching rule applies, and block rules win ties. Pages that match no rule are
    blocked if their host's distrust exceeds `max_distrust_share` of its trust plus distrust.

    Hosts with most pages allowed, or most blocked, by rules become seeds. Any crawled or linked
    host with a suspect word is also a blocked seed. Caller-supplied `seeds` (`host` and a boolean
    `trusted`) extend and override these; a host listed with both values is blocked.

    A null URL, or one without `://`, gets an empty host and path and zero scores, and is allowed.
    Null `html` has no links, and long `html` is scanned in full. Rows with null or duplicate ids
    are processed normally. Empty input produces empty output.
    """
    rule_results = apply_rules(pages, rules)
    links = materialize_as_table(extract_host_links(pages)).frame
    all_seeds = _build_seeds(rule_results, links, suspect_words, seeds)
    scores = materialize(
        propagate_trust(links, all_seeds).withColumnRenamed("host", "server")
    )
    server_join = SaltedJoin(
        rule_results.withColumn("server", _strip_userinfo_and_port(col("host"))),
        ["server"],
    )
    scored_pages = server_join.join(scores.frame, scores.rows, "left")
    is_distrusted = col("distrust") > max_distrust_share * expr("trust + distrust")
    verdict = coalesce("verdict", when(is_distrusted, "block").otherwise("allow"))
    return (
        scored_pages.fillna(0.0, ["trust", "distrust"])
        .withColumn("verdict", verdict)
        .drop("server")
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `page_id`, `host`, `path`, and the longest matching `rule` and `verdict`, or nulls."""
    path = coalesce(regexp_extract("url", _HOST_AND_PATH, 2), lit(""))
    parsed_urls = pages.select(
        "page_id", _extract_host().alias("host"), path.alias("path")
    )
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            lit([rule.name, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
        )
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return parsed_urls.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (`source`, `target`) links between hosts, excluding self-loops."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST), 1))
    links = pages.select(
        _strip_userinfo_and_port(_extract_host()).alias("source"),
        explode(targets).alias("target"),
    )
    return (
        with_columns(links, target="lower(target)")
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return `host`, `trust` and `distrust` for each host reachable from `seeds`.

    `links` holds distinct (`source`, `target`) pairs, and `seeds` distinct hosts with a boolean
    `trusted`. Each score sums to 1 if it has a seed: the random walk restarts at a seed with
    probability 1 - `damping`, and always from a dangling node. Iteration stops once no new host is
    reached and the residual mass is below `tolerance`. The tolerance is relative to a single
    seed's initial mass, so adding seeds never shortens a walk.
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    join_keys = ["trusted", "host"]
    seeds = materialize(seeds).frame
    bidirectional_edges = materialize(
        links.selectExpr(
            "stack(2, true, source, target, false, target, source) AS (trusted, host, next)"
        )
    ).frame
    degrees = materialize(
        aggregate_by(bidirectional_edges, join_keys, degree="count(*)")
    )
    edges_with_degrees = SaltedJoin(bidirectional_edges, join_keys).join(
        degrees.frame, degrees.rows
    )
    # A self-loop with a null degree carries each host's accumulated visits to the next iteration.
    nodes = (
        bidirectional_edges.select("trusted", "next")
        .union(seeds.select(*join_keys))
        .distinct()
    )
    edges = edges_with_degrees.unionByName(
        with_columns(nodes, host="next"), allowMissingColumns=True
    )
    # Repartition by both endpoints so a hub's edges span every partition and thus every salt bucket.
    materialized_edges = materialize(
        edges.repartition("host", "next"), hosts="count_if(degree IS NULL)"
    )
    edge_join = SaltedJoin(materialized_edges.frame, join_keys)

    def propagate_once(ranks: DataFrame) -> DataFrame:
        incoming_mass = f"coalesce(sum({damping}D * moving / degree), 0)"
        return aggregate_by(
            edge_join.join(ranks, materialized_edges.figures["hosts"]),
            ["trusted", "next AS host"],
            visits=f"sum(if(degree IS NULL, visits, 0)) + {incoming_mass}",
            moving=incoming_mass,
        )

    ranks, prev_row_count = (
        seeds.selectExpr(*join_keys, "1D AS visits", "1D AS moving"),
        0,
    )
    for pass_number in count(1):
        for _ in range(min(2 ** (pass_number - 1), _MAX_STEPS_PER_JOB)):
            ranks = propagate_once(ranks)
        state = materialize_pass(
            ranks, pass_number, under_way="coalesce(sum(moving), 0)"
        )
        residual = state.figures["under_way"]
        if not residual or (residual < tolerance and state.rows == prev_row_count):
            break
        ranks, prev_row_count = state.frame, state.rows

    totals = broadcast(aggregate_by(state.frame, ["trusted"], total="sum(visits)"))
    return aggregate_by(
        state.frame.join(totals, "trusted"),
        ["host"],
        trust="sum(if(trusted, visits / total, 0))",
        distrust="sum(if(trusted, 0, visits / total))",
    )


def _build_seeds(
    rule_results: DataFrame,
    links: DataFrame,
    suspect_words: Sequence[str],
    user_seeds: DataFrame | None,
) -> DataFrame:
    crawled_pages = rule_results.filter("host != ''").select(
        _strip_userinfo_and_port(col("host")).alias("host"), "verdict"
    )
    hosts = aggregate_by(
        with_columns(crawled_pages, pages="1").union(
            links.selectExpr("target", "NULL", "0")
        ),
        ["host"],
        allowed="2 * count_if(verdict = 'allow') > sum(pages)",
        blocked="2 * count_if(verdict = 'block') > sum(pages)",
    )
    is_blocked = col("blocked")
    for separator, terms in (("[.-]", suspect_words), ("[.]", SUSPECT_LABELS)):
        suspect_terms = lit(list(terms)).cast("array<string>")
        is_blocked |= arrays_overlap(split("host", separator), suspect_terms)
    inferred_seeds = hosts.filter(is_blocked | col("allowed")).select(
        "host", (~is_blocked).alias("trusted")
    )
    if user_seeds is None:
        return inferred_seeds
    valid_user_seeds = user_seeds.filter("host != '' AND trusted IS NOT NULL")
    overrides = aggregate_by(
        valid_user_seeds, ["lower(host) AS host"], trusted="bool_and(trusted)"
    )
    return inferred_seeds.join(overrides, "host", "left_anti").unionByName(overrides)


def _extract_host() -> Column:
    raw_host = coalesce(regexp_extract("url", _HOST_AND_PATH, 1), lit(""))
    return translate(raw_host, ascii_uppercase, ascii_lowercase)


def _strip_userinfo_and_port(host: Column) -> Column:
    """Remove the userinfo and port from a host to get its node id in the link graph."""
    return regexp_replace(host, r"^.*@|:[0-9]*$", "")
