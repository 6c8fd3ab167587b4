"""Tests for SimHash fingerprints, ring search and connected components against brute force."""

from __future__ import annotations

import random
from itertools import pairwise

import pyarrow as pa
import pytest

from bondsieve.llm.components import find_connected_components
from bondsieve.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_spanning_edges,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

NEAR_DUPLICATES = [
    (100 + i, f"{random_text(5, 900)} {random_text(i, i)}") for i in range(40)
]


@pytest.mark.usefixtures("either_join")
def test_clusters_near_duplicates_and_edge_cases(spark):
    rows = [
        (doc_id, plain.fingerprint(text))
        for doc_id, text in EDGE_CASE_ROWS + NEAR_DUPLICATES
    ]
    fingerprints = sorted({fp for _, fp in rows})
    roots = plain.connected_components(
        fingerprints, plain.find_hamming_pairs(fingerprints, 4)
    )
    min_id_by_root = {
        roots[fp]: doc_id for doc_id, fp in sorted(row for row in rows if row[0])[::-1]
    }
    actual_df = cluster_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + NEAR_DUPLICATES))
    )
    assert len(min_id_by_root) < len(fingerprints)
    assert sort_rows(
        (doc_id, fp % 2**64, component_id)
        for doc_id, fp, component_id in actual_df.collect()
    ) == sort_rows((doc_id, fp, min_id_by_root[roots[fp]]) for doc_id, fp in rows)


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(4, 1024), (4, 40), (2, 10), (0, 1)]
)
def test_spanning_edges_preserve_sparse_and_dense_components(
    spark, distance, bucket_size
):
    rng = random.Random(distance)

    def flip_bits(fp: int, positions: range, count: int) -> int:
        return fp ^ sum(1 << bit for bit in rng.sample(positions, count))

    base_hashes = [rng.getrandbits(64) for _ in range(400)]
    neighbours = [flip_bits(fp, range(64), rng.randint(1, 6)) for fp in base_hashes]
    dense_cluster = [
        flip_bits(base_hashes[0], range(0, 64, 2), rng.randint(3, 7))
        for _ in range(300)
    ]
    fingerprints = sorted(
        {fp - 2**63 for fp in base_hashes + neighbours + dense_cluster}
    )
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = find_spanning_edges(df, distance, bucket_size).collect()
    expected = plain.connected_components(
        fingerprints, plain.find_hamming_pairs(fingerprints, distance)
    )
    assert plain.connected_components(fingerprints, edges) == expected


def test_connected_components_of_path_and_star_graphs_across_tasks(spark):
    path = random.Random(0).sample(range(-60, 60), 120)
    edges = [*pairwise(path), *((900, leaf) for leaf in range(800, 1000)), (5000, 5000)]
    roots = find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task=50
    )
    expected = plain.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, roots.collect())) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_keeps_one_document_per_cluster(spark):
    text = random_text(1, 2000)
    rows = [
        (3, text),
        (3, text),
        (4, f"{text} more"),
        (5, random_text(2, 50)),
        (6, None),
        (7, ""),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (None, "no id")]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(
        deduplicated_df.select("doc_id", "component_id").collect()
    ) == sort_rows((doc_id, "own component_id") for doc_id in (3, 5, 6, None))


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
