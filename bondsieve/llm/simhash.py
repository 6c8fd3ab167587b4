"""Near-duplicate clustering of SimHash fingerprints using the pigeonring principle.

The bits are arranged as a ring of m segments. If two fingerprints differ in at most d bits, there
is a starting segment from which every chain of k consecutive segments has at most k * d / m
differences (Qin and Xiao, "Pigeonring", 2018). With m = d + 1, that first segment matches exactly,
so it serves as a shuffle key, and longer chains prune the candidates in a bucket before the full
Hamming distance check.

Fingerprints in an oversized bucket share a segment, so they can differ only in the remaining bits.
Those bits form a smaller ring, on which the search is repeated. This loses no edges and lets keys
grow as long as the corpus size, or a dense cluster of near-duplicates, requires.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache, partial
from itertools import accumulate, pairwise, repeat
from operator import or_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, lit

from bondsieve.functions.frames import with_columns, aggregate_by, union_all
from bondsieve.llm.batches import to_utf8
from bondsieve.llm.components import (
    EDGE_SCHEMA,
    find_connected_components,
    build_star_edges,
    union_sets,
)
from bondsieve.llm.workers import prepare_workers
from bondsieve.operators.skew import SaltedJoin
from bondsieve.storage.scratch import materialize

HASH_SEED = 42
_ALL_BITS = -1
_BUCKET_KEYS = ["ring", "start", "key"]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return the `doc_id` and 64-bit SimHash `fingerprint` of each row.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes. A text with fewer than `shingle_words` words is a
    single shingle; a text that is null or has no words has fingerprint zero.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(text, shingle_words)
            for text in to_utf8(texts).to_pylist()
        ]
        return pa.array(values, pa.int64())

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `fingerprint` and `component_id` for each row.

    Fingerprints that differ in at most `max_distance` bits share an edge, and `component_id` is the
    smallest ID in the connected component. Duplicate rows get identical results. A row with a null
    ID joins its cluster but does not determine the cluster's ID. Empty input gives empty output.
    Long texts are hashed in full, and null and empty texts have fingerprint zero.
    `max_bucket_size` does not affect the result.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words)).frame
    distinct = materialize(
        aggregate_by(fingerprints, ["fingerprint"], first_id="min(doc_id)")
    ).frame
    roots = find_connected_components(
        find_spanning_edges(distinct, max_distance, max_bucket_size)
    )
    joined = distinct.join(roots.toDF("fingerprint", "root"), "fingerprint", "left")
    with_roots = materialize(with_columns(joined, root="coalesce(root, fingerprint)"))
    component_ids = aggregate_by(
        with_roots.frame, ["root"], component_id="min(first_id)"
    )
    labeled = SaltedJoin(with_roots.frame, ["root"]).join(
        component_ids, with_roots.rows
    )
    clusters = SaltedJoin(fingerprints, ["fingerprint"]).join(labeled, with_roots.rows)
    return clusters.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one copy of the document with the smallest ID in each cluster, with all its columns.

    Rows with a null ID cannot be matched back to a cluster, so only their exact duplicates are dropped.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    id_stats = aggregate_by(
        clusters, ["doc_id"], stays="bool_or(doc_id = component_id)", uses="count(*)"
    )
    duplicates = materialize(
        id_stats.filter("NOT stays OR uses > 1"), repeated="count_if(uses > 1)"
    )
    drop_ids = duplicates.lookup.filter("NOT stays").select("doc_id")
    deduped = docs.join(drop_ids, docs["doc_id"] == drop_ids["doc_id"], "left_anti")
    # Unique IDs rule out duplicate rows, so skip dropDuplicates to avoid shuffling the text.
    return (
        deduped.dropDuplicates(["doc_id", "text"])
        if duplicates.figures["repeated"]
        else deduped
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 1024
) -> DataFrame:
    """Return edges that span each cluster of distinct `fingerprints` linked within `max_distance`."""
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be between 0 and 15")
    # A bucket larger than this has enough free bits to fill every segment of a new ring.
    size_limit = max(max_bucket_size, 1 << max_distance)
    pending = fingerprints.select(
        lit(_ALL_BITS).cast("long").alias("ring"), "fingerprint"
    )
    rings, searchable = [_ALL_BITS], []
    while rings:
        bucketed = _bucket_by_segment(pending, rings, max_distance + 1)
        bucket_sizes = aggregate_by(
            bucketed, [*_BUCKET_KEYS, "rest"], members="count(*)"
        )
        oversized = materialize(
            bucket_sizes.filter(f"members > {size_limit}"), rings="collect_set(rest)"
        )
        searchable.append(bucketed.join(oversized.lookup, _BUCKET_KEYS, "left_anti"))
        if rings := list(oversized.figures["rings"]):
            to_split = bucketed.join(oversized.lookup, _BUCKET_KEYS, "left_semi")
            pending = materialize(
                to_split.selectExpr("rest AS ring", "fingerprint")
            ).frame
    buckets = aggregate_by(
        union_all(searchable), _BUCKET_KEYS, members="collect_list(fingerprint)"
    )
    search = partial(_search_buckets, max_distance=max_distance)
    return buckets.filter("size(members) > 1").mapInArrow(search, EDGE_SCHEMA)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


@cache
def _build_prefix_masks(ring: int, start: int, segments: int) -> tuple[int, ...]:
    """Return bitmasks for the first 1, 2, ... segments of a ring, beginning at segment `start`."""
    bits = [
        1 << bit if bit < 63 else -(1 << bit) for bit in range(64) if ring >> bit & 1
    ]
    boundaries = [len(bits) * i // segments for i in range(segments + 1)]
    masks = [sum(bits[low:high]) for low, high in pairwise(boundaries)]
    return tuple(accumulate(masks[start:] + masks[:start], or_))


def _bucket_by_segment(
    fingerprints: DataFrame, rings: Sequence[int], segments: int
) -> DataFrame:
    """Emit one row per fingerprint and ring segment, keyed by the bits outside the `rest` mask.

    The ring lookup table is broadcast, since its size is bounded by the 64 bits for any corpus.
    """
    ring_segments = [
        {
            "ring": ring,
            "start": start,
            "rest": ring & ~_build_prefix_masks(ring, start, segments)[0],
        }
        for ring in rings
        for start in range(segments)
    ]
    lookup = fingerprints.sparkSession.createDataFrame(
        pa.Table.from_pylist(ring_segments)
    )
    return fingerprints.join(broadcast(lookup), "ring").withColumn(
        "key", expr("fingerprint & ~rest")
    )


def _search_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield star edges spanning each connected component within a bucket."""
    segments = max_distance + 1
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        bucket_ids = batch["members"].value_parent_indices().to_numpy()
        bucket_ends = np.searchsorted(bucket_ids, bucket_ids, "right")
        ring_starts = zip(
            batch["ring"].to_pylist(), batch["start"].to_pylist(), strict=True
        )
        masks = np.array(
            [_build_prefix_masks(*pair, segments) for pair in ring_starts], np.int64
        ).view(np.uint64)
        bits = members.view(np.uint64)
        roots = np.arange(len(members))
        active, offset = np.arange(len(members)), 1
        while len(active := active[active + offset < bucket_ends[active]]):
            left = active
            diff_bits = bits[active] ^ bits[active + offset]
            for chain_length in range(2, segments):
                distances = np.bitwise_count(
                    diff_bits & masks[bucket_ids[left], chain_length - 1]
                )
                is_candidate = distances <= chain_length * max_distance // segments
                left = left[is_candidate]
                diff_bits = diff_bits[is_candidate]
            left = left[np.bitwise_count(diff_bits) <= max_distance]
            union_sets(roots, left, left + offset)
            offset += 1
        yield build_star_edges(members, roots)
