"""Tests for nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from bondsieve.llm.neighbours import build_index, plan_probes, search_index
from bondsieve.llm.small_world import SmallWorldGraph
from tests.llm import plain
from tests.llm.corpus import with_conflicting_columns


def make_embeddings(spark, ids, vectors):
    columns = [
        pa.array(ids, pa.int64()),
        pa.array(list(vectors), pa.list_(pa.float32())),
    ]
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))
    )


def collect_neighbours(df) -> dict[int, list[int]]:
    result: dict[int, list[int]] = {}
    for row in sorted(df.collect()):
        result.setdefault(row.query_id, []).append(row.vec_id)
        assert row.rank == len(result[row.query_id])
    return result


@pytest.mark.parametrize("shape", ["sphere", "unequal norms", "tight clusters"])
def test_graph_search_reaches_90_percent_recall(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2500, 48))
    if shape == "tight clusters":
        vectors = vectors[rng.integers(0, 12, 2500)] + 1e-3 * vectors
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "unequal norms":
        vectors *= rng.lognormal(size=(2500, 1))
    result = SmallWorldGraph.build(vectors, 16, 96).search(vectors[-100:], 160)[:, :20]
    exact = np.argsort(-vectors[-100:] @ vectors.T)[:, :20]
    assert (
        np.mean([np.isin(*pair).mean() for pair in zip(exact, result, strict=True)])
        >= 0.9
    )


def test_merges_shards_with_exact_scores_and_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 16)).astype(np.float32)
    vectors[::3] = vectors[0]
    ids = np.arange(1500) - 100
    df = make_embeddings(spark, ids, vectors)
    index = build_index(df, shard_size=400)
    result = search_index(index, df.filter("vec_id % 20 = 0"), block_size=30)
    assert collect_neighbours(result) == {
        query_id: plain.nearest_neighbours(ids, vectors, query_id, 20)
        for query_id in ids[::20]
    }
    for query_id, _, neighbour_id, score in result.limit(50).collect():
        exact = vectors[query_id + 100].astype(float) @ vectors[
            neighbour_id + 100
        ].astype(float)
        assert score == pytest.approx(exact, rel=1e-13)


def test_beam_width_grows_to_maintain_recall_on_full_high_dimensional_shard(spark):
    vectors = np.random.default_rng(2).normal(size=(8192, 256)).astype("f4")
    ids = np.arange(8192)
    df = make_embeddings(spark, ids, vectors)
    # A graph built with a low degree and beam width needs an even wider search beam than usual.
    index = build_index(df.filter("vec_id >= 150"), degree=8, beam=16)
    held_out_queries = df.filter("vec_id < 150")
    scores = vectors[:150].astype(float) @ vectors[150:].astype(float).T
    exact = dict(enumerate((150 + np.argsort(-scores)[:, :20]).tolist()))
    result = collect_neighbours(search_index(index, held_out_queries))
    assert (
        np.mean(
            [np.isin(exact[query_id], result[query_id]).mean() for query_id in exact]
        )
        >= 0.93
    )
    assert (
        collect_neighbours(search_index(index, held_out_queries, min_recall=1)) == exact
    )


def test_probe_volume_scales_subquadratically_on_clustered_data(spark):
    probe_volumes = []
    for size in (2000, 8000):
        rng, ids = np.random.default_rng(size), np.arange(size)
        centroids = rng.normal(size=(size // 50, 24))
        vectors = rng.choice(centroids, size) + 0.2 * rng.normal(size=(size, 24))
        vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
            "f4"
        )
        df = make_embeddings(spark, ids, vectors)
        index = build_index(df, shard_size=200)
        queries = df.filter("vec_id % 20 = 0")
        result = collect_neighbours(search_index(index, queries))
        hits = [
            np.isin(
                plain.nearest_neighbours(ids, vectors, query_id, 20), result[query_id]
            )
            for query_id in ids[::20]
        ]
        assert np.mean(hits) >= 0.95
        probes, _ = plan_probes(index, queries, 20, 0.95, 2048)
        probe_volumes.append(probes.selectExpr("sum(length(queries))").first()[0])
    assert probe_volumes[1] <= 4**1.5 * probe_volumes[0]


def test_splits_skewed_cell_and_indexes_all_rows_with_small_sample(spark):
    vectors = np.random.default_rng(3).normal(size=(1200, 8)).astype("f4")
    vectors[::2] = vectors[0]
    index = build_index(
        make_embeddings(spark, range(1200), vectors), 100, sample_components=1024
    )
    shards = index.select("cell", "vec_ids").collect()
    assert len({row.cell for row in shards}) == 4
    assert max(len(row.vec_ids) for row in shards) < 170
    assert sorted(vec_id for row in shards for vec_id in row.vec_ids) == list(
        range(1200)
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [-1, 0]),
        (2, [0, 1]),
        (2, [5, 5]),
        (3, [0, -1]),
        (4, [1, 2, 3]),
        (None, [9, 9]),
        *enumerate([None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]], 10),
    ]
    df = make_embeddings(spark, *zip(*rows, strict=True))
    result = collect_neighbours(search_index(build_index(df), df))
    assert result == {0: [2, 3, 1], 1: [2, 3, 0], 2: [0, 1, 3], 3: [0, 1, 2]}


def test_empty_input(spark):
    df = make_embeddings(spark, [], [])
    assert search_index(build_index(df), df).collect() == []
