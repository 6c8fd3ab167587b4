"""Tests for hard negative mining against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from bondsieve.llm.anchor_tree import (
    NO_SCORE,
    Points,
    ScoreWindows,
    WindowSearch,
    build_spanning_tree,
)
from bondsieve.llm.hard_negatives import mine_hard_negatives
from tests.llm import plain
from tests.llm.corpus import sort_rows
from tests.support import settings

CONFLICTING_COLUMNS = (
    "anchor_id dimension is_anchor rank score tile vector version windows".split()
)


def make_labelled_embeddings(spark, rows, label_type=pa.int32()):
    schema = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": label_type,
    }
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(schema)))
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def make_clustered_vectors(seed: int, count: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(8, 12))
    return centroids[rng.integers(0, 8, count)] + spread * rng.normal(size=(count, 12))


def test_builds_minimum_spanning_tree_over_anchors():
    points = np.array([[0], [50], [1], [49], [3], [100], [3]])
    children = build_spanning_tree(points)
    edges = [
        (parent, child)
        for parent, child_nodes in enumerate(children)
        for child in child_nodes
    ]
    assert sorted(child for _, child in edges) == [1, 2, 3, 4, 5, 6]
    assert (
        sum(abs(points[parent, 0] - points[child, 0]) for parent, child in edges) == 100
    )


# With eight tight clusters, the cluster at the top of each score window still needs rescoring.
@pytest.mark.parametrize(("spread", "most_rescored"), [(0.01, 1 / 7), (5.0, 1.0)])
def test_bounds_prune_dot_products_for_nearby_anchors_without_losing_recall(
    spread, most_rescored
):
    vectors = np.floor(256 * make_clustered_vectors(0, 3000, spread)).astype(np.int64)
    ids, labels = np.arange(3000), np.arange(3000) % 7
    self_scores = (vectors[:400] ** 2).sum(axis=1)
    windows = ScoreWindows(np.arange(401), self_scores // 4, self_scores // 2)
    anchors = Points(ids[:400], labels[:400], vectors[:400])
    search = WindowSearch(anchors, windows, 10, same_label=False, tree_size=250)
    for chunk in np.array_split(ids, 6):
        search.offer(Points(chunk, labels[chunk], vectors[chunk]))
    for anchor, scores in enumerate(vectors[:400] @ vectors.T):
        in_window = (scores >= windows.lows[anchor]) & (scores <= windows.highs[anchor])
        ranked = np.lexsort((ids, -scores))
        expected = ranked[(in_window & (labels != labels[anchor]))[ranked]][:10]
        assert (
            search.ids[anchor, search.scores[anchor] != NO_SCORE].tolist()
            == expected.tolist()
        )
    assert 0 < search.rescored < most_rescored * 400 * 3000


@pytest.mark.parametrize("bits", [10, 11, 12, 25, 26, 27, 29])
def test_scores_keep_integer_precision_across_magnitudes(bits):
    max_value, ids = 2**bits - 1, np.arange(40)
    anchor = Points(
        np.array([-1]), np.array([0]), np.array([[max_value, max_value, 1]])
    )
    full_range = ScoreWindows(np.array([0, 1]), np.array([0]), np.array([2**62]))
    search = WindowSearch(anchor, full_range, 40, same_label=True)
    search.offer(
        Points(
            ids, ids * 0, np.array([[max_value, max_value, offset] for offset in ids])
        )
    )
    assert search.scores[0].tolist() == [
        2 * max_value**2 + offset for offset in reversed(range(40))
    ]
    assert search.ids[0].tolist() == ids[::-1].tolist()


def test_merges_blocks_and_partitions_with_label_skew_and_duplicate_vectors(spark):
    vectors = make_clustered_vectors(1, 9000, 0.5).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = [(i - 50, vector, max(0, i % 10 - 4)) for i, vector in enumerate(vectors)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 700}):
        result = mine_hard_negatives(
            make_labelled_embeddings(spark, rows), "vec_id % 200 = 0", block_bytes=9000
        )
        triplets = sort_rows(result.collect())
    assert len(triplets) > 1000
    assert triplets == sort_rows(plain.hard_negatives(rows, range(0, 8950, 200)))


def test_band_is_inclusive_and_ties_break_by_smallest_id(spark):
    scores = {0: 1, 1: 100, 2: 29, 3: 30, 4: 90, 5: 91, 6: 90}
    rows = [
        (vec_id, [score / 256], "cat" if vec_id < 2 else "dog")
        for vec_id, score in scores.items()
    ]
    result = mine_hard_negatives(
        make_labelled_embeddings(spark, rows, pa.string()), col("vec_id") == 0
    )
    assert sorted(result.collect()) == [
        (0, 1, 1, 4, 100, 90),
        (0, 1, 2, 6, 100, 90),
        (0, 1, 3, 3, 100, 30),
    ]


def test_handles_edge_cases_and_ignores_invalid_rows(spark):
    valid_rows = [
        (0, [1, 0], 0),
        (1, [0.9, 0.2], 0),
        (2, [-1, 0], 0),
        (3, [0, 0], 0),
        (4, [0.5, -0.5], 1),
        (5, [0, 0], 1),
        (6, [0.4, 0.1], 1),
        *((vec_id, [], vec_id % 2) for vec_id in (7, 8, 9)),
        *(
            (vec_id, [3e6 * (vec_id - 8) / 4, 1, 1], vec_id % 2)
            for vec_id in (10, 11, 12)
        ),
        *((vec_id, [vec_id / 20] * 5000, vec_id // 15) for vec_id in (13, 15, 16)),
    ]
    invalid_vectors = [None, [1, None], [1, math.nan], [-math.inf, 1], [1e30, 0]]
    invalid_rows = [
        (None, [1, 0], 0),
        (20, [0.6, 0], None),
        (0, [1, 0], 0),
        (1, [0.5, 0], 1),
    ]
    invalid_rows += [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 21)
    ]
    result = mine_hard_negatives(
        make_labelled_embeddings(spark, valid_rows + invalid_rows),
        "true",
        band=(30, 200),
    )
    expected = plain.hard_negatives(
        valid_rows, [row[0] for row in valid_rows], (30, 200)
    )
    assert {row[0] for row in expected} >= {0, 3, 7, 10, 15}
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_empty_input_and_no_anchors(spark):
    assert (
        mine_hard_negatives(make_labelled_embeddings(spark, []), "true").collect() == []
    )
    assert (
        mine_hard_negatives(
            make_labelled_embeddings(spark, [(1, [1], 0)]), "false"
        ).collect()
        == []
    )
