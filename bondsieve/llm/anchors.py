"""Select the suffixes of a corpus that must be sorted to find all repeated windows.

The *anchor* of a byte window is the start of its half-length substring with the smallest hash
(a minimizer). It depends only on the window's content, so identical windows select the same
substring at the same offset. A suffix array over anchors therefore finds every repeat while
indexing only about four suffixes per window length. Anchors whose substring is unique in the
corpus can also be dropped. A hash collision only causes an unnecessary suffix to be kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, octet_length

from bondsieve.llm.batches import (
    pack_binary,
    flatten_bytes,
    coalesce_arrays,
    unpack_binary,
    find_run_offsets,
)
from bondsieve.session import get_shuffle_partitions

# `at` is the anchor's byte offset in the batch; `first` and `last` are the start offsets of the
# first and last windows that select it.
ANCHOR_DTYPE = np.dtype(
    [("hash", "u8"), ("row", "i4"), ("at", "i4"), ("first", "i4"), ("last", "i4")]
)
# Consecutive equal anchors (e.g. in periodic text) collapse into one occurrence that extends
# `span` bytes past `position`.
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("hash", "u8"),
        ("doc_id", "i8"),
        ("position", "i4"),
        ("span", "u2"),
        ("repeated", "?"),
    ]
)

SPAN_BITS = 16
"""Bit width of the span in an anchor range, which is packed as `position << SPAN_BITS | span`."""

_WINDOWS_PER_BLOCK = 1 << 15
_POSITION_MASK = np.uint64((1 << 17) - 1)
_OCCURRENCE_BATCH_SIZE = 1 << 19


def anchor_length(window: int) -> int:
    return window // 2


def find_anchors(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[np.ndarray]:
    """Yield blocks of anchors for all windows in the texts `data[offsets[i]:offsets[i + 1]]`."""
    text_bounds = np.union1d(offsets, offsets - window + 1)
    for block_start in range(0, len(data) - window + 1, _WINDOWS_PER_BLOCK):
        block = data[block_start : block_start + _WINDOWS_PER_BLOCK + window - 1]
        hashes = _hash_substrings(block, anchor_length(window))
        minimizers = _sliding_argmin(hashes, window - anchor_length(window) + 1)
        low, high = np.searchsorted(
            text_bounds, [block_start, block_start + len(minimizers)]
        )
        run_offsets = np.union1d(
            find_run_offsets(minimizers), text_bounds[low:high] - block_start
        )
        anchors = np.empty(len(run_offsets) - 1, ANCHOR_DTYPE)
        anchors["hash"] = hashes[minimizers[run_offsets[:-1]]]
        anchors["at"] = minimizers[run_offsets[:-1]] + block_start
        anchors["first"] = run_offsets[:-1] + block_start
        anchors["last"] = run_offsets[1:] + block_start - 1
        anchors["row"] = np.searchsorted(offsets, anchors["first"], "right") - 1
        yield anchors[anchors["last"] + window <= offsets[anchors["row"] + 1]]


def find_recurring_anchors(docs: DataFrame, window: int) -> DataFrame:
    """Return each `doc_id` with the `ranges` of its anchors whose substring may be repeated."""
    corpus_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_buckets = math.ceil(corpus_bytes * 4 / window / _OCCURRENCE_BATCH_SIZE)
    buckets = max(min_buckets, get_shuffle_partitions(docs.sparkSession))
    partition_fn = partial(_partition_occurrences, window=window, buckets=buckets)
    # Sort for determinism, so a retried task assigns every occurrence to the same bucket.
    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    return (
        sorted_docs.mapInArrow(partition_fn, "bucket long, sightings binary")
        .groupBy("bucket")
        .applyInArrow(_filter_recurring, "doc_id long, range long")
        .groupBy("doc_id")
        .agg(collect_set("range").alias("ranges"))
    )


def find_anchors_in_ranges(
    data: np.ndarray, offsets: np.ndarray, window: int, ranges: pa.ListArray
) -> Iterator[np.ndarray]:
    """Yield the anchors that fall within their text's `ranges` from `find_recurring_anchors`."""
    row_indices = ranges.value_parent_indices().to_numpy()
    positions, spans = np.divmod(ranges.flatten().to_numpy(), 1 << SPAN_BITS)
    starts, ends = (
        np.sort(np.minimum(offsets[row_indices] + bounds, offsets[row_indices + 1]))
        for bounds in (positions, positions + spans + 1)
    )
    for anchors in find_anchors(data, offsets, window):
        anchor_pos = anchors["at"].astype(np.int64)
        yield anchors[
            starts.searchsorted(anchor_pos, "right")
            > ends.searchsorted(anchor_pos, "right")
        ]


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every `length`-byte substring by prefix doubling, starting from eight bytes."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    width = 8
    while width < length:
        step = min(width, length - width)
        mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        hashes = mixed[:-step] * np.uint64(0xBF58476D1CE4E5B9) + mixed[step:]
        width += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, count: int) -> np.ndarray:
    """Return the leftmost argmin of each window of `count` hashes, comparing only the high bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < count:
        step = min(width, count - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & _POSITION_MASK).view(np.int64)


def _iter_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        for anchors in find_anchors(data, offsets, window):
            run_offsets = find_run_offsets(anchors[["hash", "row"]])
            first_anchors = anchors[run_offsets[:-1]]
            occurrences = np.zeros(len(first_anchors), _OCCURRENCE_DTYPE)
            occurrences["hash"] = first_anchors["hash"]
            occurrences["doc_id"] = doc_ids[first_anchors["row"]]
            occurrences["position"] = (
                first_anchors["at"] - offsets[first_anchors["row"]]
            )
            occurrences["span"] = (
                anchors["at"][run_offsets[1:] - 1] - first_anchors["at"]
            )
            occurrences["repeated"] = occurrences["span"] > 0
            yield occurrences


def _partition_occurrences(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition occurrences into buckets, salting duplicates to avoid skew.

    One occurrence per hash in each chunk goes to that hash's bucket. The rest are already marked
    as repeated, so they can go to any bucket.
    """
    for chunk in coalesce_arrays(
        _iter_occurrences(batches, window), _OCCURRENCE_BATCH_SIZE
    ):
        occurrences, is_duplicate = _mark_duplicates(chunk)
        salt = np.arange(len(occurrences), dtype=np.uint64) * is_duplicate
        bucket = ((occurrences["hash"] + salt) % np.uint64(buckets)).view(np.int64)
        order = np.lexsort((occurrences["doc_id"], bucket))
        offsets = find_run_offsets(bucket[order])
        yield pa.record_batch(
            {
                "bucket": bucket[order[offsets[:-1]]],
                "sightings": pack_binary(occurrences[order], offsets),
            }
        )


def _filter_recurring(bucket: pa.Table) -> pa.Table:
    occurrences, _ = _mark_duplicates(
        unpack_binary(bucket["sightings"], _OCCURRENCE_DTYPE)
    )
    recurring = occurrences[occurrences["repeated"]]
    ranges = recurring["position"].astype(np.int64) << SPAN_BITS | recurring["span"]
    return pa.table({"doc_id": recurring["doc_id"].copy(), "range": ranges})


def _mark_duplicates(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort occurrences by hash and set `repeated` on all that share a hash.

    Returns the sorted array and a mask of the occurrences after the first of each hash.
    """
    by_hash = occurrences[np.argsort(occurrences["hash"])]
    is_duplicate = np.append(False, by_hash["hash"][1:] == by_hash["hash"][:-1])
    by_hash["repeated"] |= is_duplicate | np.roll(is_duplicate, -1)
    return by_hash, is_duplicate
