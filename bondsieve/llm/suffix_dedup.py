"""Exact substring deduplication using a distributed merge sort of the corpus's suffixes.

1. The `anchors` module selects the suffixes at which a duplicate can be detected.
2. Tasks sort their suffixes, range-partition them by shared splitters and emit front-coded runs.
3. A loser tree merges the runs of each range and yields the longest common prefix (LCP) of
   adjacent suffixes.
4. Windows are equal if their suffixes have a long enough LCP and their preceding bytes match.
   Only the first occurrence is kept.

Duplicates within a run are resolved before the shuffle. A hot anchor, one frequent enough to skew
a range, is replaced by the suffixes at each of its windows, which spread across many tasks.
Sampling detects most hot anchors up front. Any partition that is still too large is passed through
unmerged and reprocessed in another pass, partitioned by window.

Only texts that may contain a duplicate are shuffled. Bloom filters exclude the rest.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    octet_length,
    struct,
    when,
)

from bondsieve.functions.frames import (
    with_columns,
    aggregate_by,
    union_all,
    make_unique_name,
)
from bondsieve.llm.anchors import (
    SPAN_BITS,
    anchor_length,
    find_anchors_in_ranges,
    find_recurring_anchors,
)
from bondsieve.llm.batches import (
    flatten_bytes,
    coalesce_arrays,
    lengths_to_offsets,
    find_run_offsets,
    to_utf8,
)
from bondsieve.llm.suffix_runs import (
    EXTENT,
    ORIGIN,
    RUN_SCHEMA,
    as_strings,
    decode_runs,
    encode_runs,
    build_prefix_mask,
    merge_runs,
    compute_lcp_lengths,
    build_suffix_dtype,
)
from bondsieve.llm.workers import prepare_workers
from bondsieve.operators.bloom import is_selective, might_contain
from bondsieve.session import get_shuffle_partitions
from bondsieve.storage.scratch import (
    Materialized,
    materialize_as_table,
    releasing_shuffles,
)

MAX_RANGES = 1 << 15
_SAMPLES_PER_RANGE = 16
_HOT_ANCHOR_SAMPLES = 6
_MAX_SKEW_FACTOR = 4
_SUFFIXES_PER_PARTITION = 1 << 19
_CHUNK_BYTES = 1 << 16
_SIGN_BIT = np.uint64(1 << 63)
_SPAN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
_DEDUPED_TEXT_SCHEMA = (
    "removed array<struct<start: int, end: int>>, kept_bytes binary, kept_text string"
)

_SuffixReader = Callable[[Iterator[pa.RecordBatch], int], Iterator[np.ndarray]]


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Assigns each suffix to a merge partition.

    `splitters` divide the sort order into at most `MAX_RANGES` ranges. If ranges would be too large
    for a task, each is split into `lanes` partitions by anchor hash. Windows of the hot anchors in
    `crowded` are hashed into `crowd_parts` dedicated partitions; None treats every anchor as hot.
    """

    window: int
    splitters: np.ndarray
    lanes: int
    crowded: np.ndarray | None
    crowd_parts: int

    @property
    def parts(self) -> int:
        return (len(self.splitters) + 1) * self.lanes + self.crowd_parts

    def anchors(self, suffixes: np.ndarray) -> np.ndarray:
        return as_strings(suffixes["ahead"][:, : anchor_length(self.window)])

    def is_crowded(self, suffixes: np.ndarray) -> np.ndarray | bool:
        return self.crowded is None or np.isin(self.anchors(suffixes), self.crowded)

    def anchor_parts(self, suffixes: np.ndarray) -> np.ndarray:
        anchors = self.anchors(suffixes)
        return np.searchsorted(self.splitters, anchors) * self.lanes + _hash_to_buckets(
            anchors, self.lanes
        )

    def window_parts(self, suffixes: np.ndarray) -> np.ndarray:
        return -1 - _hash_to_buckets(as_strings(suffixes["ahead"]), self.crowd_parts)


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = 100, suffixes_per_task: int = 1 << 17
) -> DataFrame:
    """Remove every byte covered by a window of `min_bytes` bytes that also occurs earlier.

    Earlier means in a document with a smaller ID, or at a lower offset in the same document. Each
    output row has `doc_id`, `n_bytes`, the maximal `removed` byte spans (end exclusive), the exact
    `kept_bytes`, and `kept_text`, which also drops any partial character at a span boundary.

    Null texts are treated as empty, and long texts are searched in full. Rows with a null ID are
    left intact and match nothing. Rows with the same ID and text count as one document and get the
    same result; different texts with the same ID are ordered by checksum. Empty input gives empty
    output. `suffixes_per_task` limits memory use and does not affect the result.
    """
    with_spans, deduped_col = _attach_duplicate_spans(
        docs.select("doc_id", "text"), min_bytes, suffixes_per_task
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes")
    return with_spans.select("doc_id", n_bytes, deduped_col.alias("left")).select(
        "doc_id", "n_bytes", "left.*"
    )


def deduplicate_text(
    docs: DataFrame, min_bytes: int = 100, suffixes_per_task: int = 1 << 17
) -> DataFrame:
    """Replace each text with its `kept_text` from `remove_duplicate_spans`, preserving nulls."""
    with_spans, deduped_col = _attach_duplicate_spans(
        docs, min_bytes, suffixes_per_task
    )
    deduped = with_spans.withColumn(
        "text", when(col("text").isNotNull(), deduped_col["kept_text"])
    )
    return deduped.drop(*with_spans.columns[len(docs.columns) :])


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int, suffixes_per_task: int
) -> Materialized:
    """Return the `starts` and `ends` of duplicate spans per `doc_id` and `version` (text checksum)."""
    if not 16 <= min_bytes < 1 << 15:
        raise ValueError("min_bytes must be at least 16 and below 32,768")
    if suffixes_per_task < 16:
        raise ValueError("suffixes_per_task must be at least 16")
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    with releasing_shuffles(spark):
        anchors = materialize_as_table(
            find_recurring_anchors(texts, min_bytes),
            suffixes="coalesce(sum(size(ranges)), 0)",
        )
        num_suffixes = anchors.figures["suffixes"]
        partitioner = _build_partitioner(
            texts, anchors.frame, num_suffixes, min_bytes, suffixes_per_task
        )
        candidate_docs = (
            texts.filter(_build_doc_id_filter(anchors))
            .join(anchors.frame.hint("merge"), "doc_id")
            .withColumn("version", crc32("text"))
            .sortWithinPartitions("doc_id", "version")
        )
        passes = [
            _sort_and_merge(
                candidate_docs, _read_suffixes, partitioner, suffixes_per_task
            )
        ]
        while num_unmerged := passes[-1].figures["unmerged"]:
            num_tasks = math.ceil(num_unmerged / suffixes_per_task)
            window_partitioner = replace(
                partitioner, crowded=None, crowd_parts=num_tasks * min_bytes // 4
            )
            runs = passes[-1].frame.filter("part IS NOT NULL").repartition(num_tasks)
            # Use a deterministic order so that a retried task resolves the same duplicates.
            sorted_runs = runs.sortWithinPartitions("extents")
            passes.append(
                _sort_and_merge(
                    sorted_runs,
                    _read_unmerged_suffixes,
                    window_partitioner,
                    suffixes_per_task,
                )
            )
        spans = union_all(merged.frame for merged in passes).filter("part IS NULL")
        aggregations = {"starts": "collect_list(start)", "ends": "collect_list(end)"}
        return materialize_as_table(
            aggregate_by(spans, ["doc_id", "version"], **aggregations)
        )


def _build_doc_id_filter(documents: Materialized) -> Column:
    """Build a predicate that matches every `doc_id` in `documents`, with possible false positives."""
    return (
        might_contain(documents, ["doc_id"]) if is_selective(documents) else lit(True)
    )


def _sort_and_merge(
    rows: DataFrame, read: _SuffixReader, partitioner: _SuffixPartitioner, size: int
) -> Materialized:
    """Run one pass, returning duplicate spans and the `unmerged` runs of oversized partitions."""

    def merge_partition(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch.drop_columns("task") for batch in runs)
        yield from _merge_or_defer(
            batches, partitioner_bc.value.window, _MAX_SKEW_FACTOR * size
        )

    spark = rows.sparkSession
    partitioner_bc = spark.sparkContext.broadcast(partitioner)
    num_tasks = max(
        get_shuffle_partitions(spark),
        partitioner.parts * size // _SUFFIXES_PER_PARTITION,
    )
    sorted_runs = rows.mapInArrow(
        partial(_build_sorted_runs, read=read, shared=partitioner_bc, size=size),
        RUN_SCHEMA,
    )
    # Assign partitions round-robin. Hashing would give some tasks several and others none.
    merged = (
        with_columns(sorted_runs, task=f"INT(pmod(part, {num_tasks}))")
        .repartitionById(num_tasks, "task")
        .groupBy("task", "part")
        .applyInArrow(
            merge_partition,
            f"doc_id long, version long, start int, end int, {RUN_SCHEMA}",
        )
    )
    return materialize_as_table(
        merged, unmerged=f"sum(length(extents)) DIV {EXTENT.itemsize}"
    )


def _build_partitioner(
    texts: DataFrame,
    anchors: DataFrame,
    count: int,
    window: int,
    suffixes_per_task: int,
) -> _SuffixPartitioner:
    """Choose range splitters and detect hot anchors from a bounded sample of the suffixes."""
    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession), math.ceil(count / suffixes_per_task)
    )
    num_ranges = min(num_partitions, MAX_RANGES)
    sample_size = num_ranges * _SAMPLES_PER_RANGE
    sampled_positions = (
        anchors.select("doc_id", explode("ranges").alias("range"))
        .sample(min(1.0, sample_size / max(count, 1)), seed=0)
        .limit(2 * sample_size)
        .selectExpr("doc_id", f"INT(shiftright(range, {SPAN_BITS})) AS position")
    )
    prefixes = texts.join(broadcast(sampled_positions), "doc_id").selectExpr(
        f"substring(CAST(text AS BINARY), position + 1, {anchor_length(window)})"
    )
    sampled_prefixes = prefixes.limit(2 * sample_size).toArrow()[0].to_pylist()
    sample = np.sort(np.array(sampled_prefixes, f"S{anchor_length(window)}"))
    distinct_anchors, counts = np.unique(sample, return_counts=True)
    is_hot = counts >= _HOT_ANCHOR_SAMPLES
    estimated_hot_windows = (
        count * counts[is_hot].sum() / max(len(sample), 1) * window / 4
    )
    return _SuffixPartitioner(
        window=window,
        splitters=np.unique(sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]),
        lanes=math.ceil(num_partitions / num_ranges),
        crowded=distinct_anchors[is_hot],
        crowd_parts=max(
            num_partitions, math.ceil(estimated_hot_windows / suffixes_per_task)
        ),
    )


def _hash_to_buckets(keys: np.ndarray, count: int) -> np.ndarray:
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, keys.tolist()), np.int64, len(keys)
    )
    return hashes % count


def _read_suffixes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[np.ndarray]:
    """Yield the suffixes at the anchors in each text's `ranges`."""
    lookback = window - anchor_length(window)
    for batch in batches:
        data, offsets = flatten_bytes(batch["text"])
        context_view = sliding_window_view(
            np.pad(data, (lookback, window)), lookback + window
        )
        doc_keys = batch["doc_id"].to_numpy().view(np.uint64) ^ _SIGN_BIT
        for anchors in find_anchors_in_ranges(data, offsets, window, batch["ranges"]):
            suffixes = np.empty(len(anchors), build_suffix_dtype(window, lookback))
            extent = suffixes["extent"]
            context = context_view[anchors["at"]]
            extent["length"] = anchors["last"] + window - anchors["at"]
            extent["before"] = anchors["at"] - anchors["first"]
            extent["origin"]["document"] = doc_keys[anchors["row"]]
            extent["origin"]["version"] = batch["version"].to_numpy()[anchors["row"]]
            extent["origin"]["position"] = anchors["at"] - offsets[anchors["row"]]
            suffixes["ahead"] = context[:, lookback:] * build_prefix_mask(
                extent["length"], window
            )
            suffixes["behind"] = context[:, lookback - 1 :: -1] * build_prefix_mask(
                extent["before"], lookback
            )
            yield suffixes


def _read_unmerged_suffixes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[np.ndarray]:
    """Decode the suffixes of runs deferred because their partition was too large to merge."""
    for batch in batches:
        yield decode_runs(pa.table(batch), window, window - anchor_length(window))


def _build_sorted_runs(
    batches: Iterator[pa.RecordBatch],
    read: _SuffixReader,
    shared: Broadcast[_SuffixPartitioner],
    size: int,
) -> Iterator[pa.RecordBatch]:
    partitioner = shared.value
    for unsorted in coalesce_arrays(read(batches, partitioner.window), size):
        suffixes, is_duplicate = _sort_suffixes(unsorted)
        should_expand = partitioner.is_crowded(suffixes) & ~is_duplicate
        yield _runs(
            suffixes, partitioner.anchor_parts(suffixes), is_duplicate, ~should_expand
        )
        hot_suffixes = suffixes[should_expand]
        batch_size = max(1, size * 2 // partitioner.window)
        for start in range(0, len(hot_suffixes), batch_size):
            windows, is_duplicate = _sort_suffixes(
                _expand_anchors(hot_suffixes[start : start + batch_size])
            )
            yield _runs(
                windows,
                partitioner.window_parts(windows),
                is_duplicate,
                np.ones_like(is_duplicate),
            )


def _sort_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct suffixes and a mask of those with the same content as an earlier one."""
    ordered = suffixes[np.unique(as_strings(suffixes), return_index=True)[1]]
    content = ordered.view(np.uint8).reshape(len(ordered), -1)[:, : -ORIGIN.itemsize]
    return ordered, compute_lcp_lengths(content) == content.shape[1]


def _runs(
    suffixes: np.ndarray,
    partition_ids: np.ndarray,
    is_duplicate: np.ndarray,
    mask: np.ndarray,
) -> pa.RecordBatch:
    """Encode the suffixes selected by `mask` as one run per partition.

    Known duplicates need no further comparison, so they can go to any run. They are assigned by
    text chunk so that adjacent spans can be merged.
    """
    unique_ids = np.unique(partition_ids)
    origin = suffixes["extent"]["origin"]
    chunk_keys = origin["version"].astype(np.int64) + origin["position"] // _CHUNK_BYTES
    chunk_keys += (origin["document"] % np.uint64(len(unique_ids))).astype(np.int64)
    partition_ids = np.where(
        is_duplicate, unique_ids[chunk_keys % len(unique_ids)], partition_ids
    )
    order = np.flatnonzero(mask)[np.argsort(partition_ids[mask], kind="stable")]
    return encode_runs(suffixes[order], partition_ids[order], is_duplicate[order])


def _expand_anchors(suffixes: np.ndarray) -> np.ndarray:
    """Expand each anchor into one suffix for each of its windows."""
    window = suffixes["ahead"].shape[1]
    lookback = suffixes["behind"].shape[1]
    before = suffixes["extent"]["before"].astype(np.int64)
    window_counts = before + suffixes["extent"]["length"] - window + 1
    anchor_idx = np.repeat(np.arange(len(suffixes)), window_counts)
    shift = before[anchor_idx] - (
        np.arange(len(anchor_idx)) - lengths_to_offsets(window_counts)[anchor_idx]
    )
    context = np.hstack([suffixes["behind"][:, ::-1], suffixes["ahead"]])
    windows = np.zeros(len(anchor_idx), suffixes.dtype)
    windows["ahead"] = sliding_window_view(context, window, axis=1)[
        anchor_idx, lookback - shift
    ]
    windows["extent"]["length"] = window
    origin = windows["extent"]["origin"]
    origin[:] = suffixes["extent"]["origin"][anchor_idx]
    origin["position"] = origin["position"] - shift
    return windows


def _merge_or_defer(
    batches: Iterator[pa.RecordBatch], window: int, max_suffixes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's duplicate spans, passing its runs through unmerged above `max_suffixes`."""
    buffered, num_suffixes = [], 0
    for batch in batches:
        schema = pa.unify_schemas([_SPAN_SCHEMA, batch.schema])
        yield _pad_to_schema(
            _extents_to_spans(flatten_bytes(batch["settled"])[0].view(EXTENT)), schema
        )
        run_sizes = np.diff(flatten_bytes(batch["extents"])[1]) // EXTENT.itemsize
        buffered.append(batch.drop_columns("settled").filter(run_sizes > 0))
        num_suffixes += run_sizes.sum()
        while buffered and num_suffixes > max_suffixes:
            yield _pad_to_schema(buffered.pop(), schema)
    if 0 < num_suffixes <= max_suffixes:
        merged = merge_runs(
            pa.Table.from_batches(buffered), window, window - anchor_length(window)
        )
        yield _pad_to_schema(
            _extents_to_spans(_find_duplicate_extents(*merged, window)), schema
        )


def _pad_to_schema(batch: pa.RecordBatch, schema: pa.Schema) -> pa.RecordBatch:
    """Add a null column for each field of `schema` that is missing from the batch."""
    null_columns = {field.name: pa.nulls(len(batch), field.type) for field in schema}
    return pa.record_batch(
        null_columns | dict(zip(batch.column_names, batch.columns, strict=True))
    )


def _extents_to_spans(extents: np.ndarray) -> pa.RecordBatch:
    """Convert extents to byte spans, merging overlapping or adjacent spans within each text."""
    origin = extents["origin"]
    doc_ids = (origin["document"] ^ _SIGN_BIT).view(np.int64)
    versions, position = origin["version"].astype(np.int64), origin["position"].astype(
        np.int32
    )
    starts, ends = position - extents["before"], position + extents["length"]
    by_start, by_end = (
        np.lexsort((bounds, versions, doc_ids)) for bounds in (starts, ends)
    )
    doc_ids, versions, starts = doc_ids[by_start], versions[by_start], starts[by_start]
    ends = ends[by_end]
    is_start = np.ones(len(extents), bool)
    is_start[1:] = (
        (np.diff(doc_ids) != 0) | (np.diff(versions) != 0) | (starts[1:] > ends[:-1])
    )
    columns = [
        doc_ids[is_start],
        versions[is_start],
        starts[is_start],
        ends[np.roll(is_start, -1)],
    ]
    return pa.record_batch(columns, schema=_SPAN_SCHEMA)


def _find_duplicate_extents(
    extents: np.ndarray, shared: np.ndarray, left_context: np.ndarray, window: int
) -> np.ndarray:
    """Trim the extents of sorted suffixes to the windows that also occur earlier."""
    origin_rank = np.unique(as_strings(extents["origin"]), return_inverse=True)[1]
    _, unique_idx, context_ids = np.unique(
        as_strings(left_context), return_index=True, return_inverse=True
    )
    left_lcp = compute_lcp_lengths(left_context[unique_idx])
    length = extents["length"].astype(np.int32)
    before = extents["before"].astype(np.int32)
    trimmed = extents.copy()
    trimmed["length"] = 0
    for shift in range(left_context.shape[1] + 1):
        active = np.flatnonzero((before >= shift) & (length >= window - shift))
        right_group = np.cumsum(shared < window - shift)[active]
        left_group = np.cumsum(left_lcp < shift)[context_ids[active]]
        window_keys = right_group * (len(unique_idx) + 1) + left_group
        order = np.argsort(window_keys, kind="stable")
        members = active[order]
        group_offsets = find_run_offsets(window_keys[order])
        min_rank = np.minimum.reduceat(origin_rank[members], group_offsets[:-1])
        duplicates = members[
            origin_rank[members] > np.repeat(min_rank, np.diff(group_offsets))
        ]
        trimmed["before"][duplicates] = shift
        trimmed["length"][duplicates] = np.maximum(
            trimmed["length"][duplicates], window - shift
        )
    return trimmed[trimmed["length"] > 0]


def _attach_duplicate_spans(
    docs: DataFrame, min_bytes: int, suffixes_per_task: int
) -> tuple[DataFrame, Column]:
    """Return `docs` with a duplicate-spans column appended, and an expression that strips them."""
    col_name = make_unique_name("repeats", docs.columns)
    spans = find_duplicate_spans(docs, min_bytes, suffixes_per_task)
    is_candidate = _build_doc_id_filter(spans)
    spans_col = col(col_name)
    join_condition = (col("doc_id") == spans_col["doc_id"]) & (
        crc32("text") == spans_col["version"]
    )
    deduped_col = arrow_udf(_strip_spans, _DEDUPED_TEXT_SCHEMA)(
        "text", spans_col["starts"], spans_col["ends"]
    )
    span_structs = spans.frame.select(struct("*").alias(col_name))
    joined = docs.filter(is_candidate).join(
        span_structs.hint("merge"), join_condition, "left"
    )
    return (
        joined.union(docs.filter(~is_candidate).withColumn(col_name, lit(None))),
        deduped_col,
    )


def _strip_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    removed, kept_bytes, kept_texts = [], [], []
    for text, row_starts, row_ends in zip(
        to_utf8(texts).to_pylist(), starts, ends, strict=True
    ):
        spans = (
            _merge_spans(row_starts.values, row_ends.values)
            if row_starts.is_valid
            else []
        )
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        segments = [
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        removed.append(spans)
        kept_bytes.append(b"".join(segments))
        kept_texts.append(
            "".join(segment.decode(errors="ignore") for segment in segments)
        )
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    return pa.StructArray.from_arrays(
        [pa.array(removed, spans_type), pa.array(kept_bytes), pa.array(kept_texts)],
        ["removed", "kept_bytes", "kept_text"],
    )


def _merge_spans(starts: pa.Array, ends: pa.Array) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. How starts and ends are paired doesn't affect the result."""
    sorted_starts = np.sort(starts.to_numpy())
    sorted_ends = np.sort(ends.to_numpy())
    has_gap = sorted_starts[1:] > sorted_ends[:-1]
    merged_starts = sorted_starts[np.append(True, has_gap)]
    merged_ends = sorted_ends[np.append(has_gap, True)]
    return list(zip(merged_starts.tolist(), merged_ends.tolist(), strict=True))
