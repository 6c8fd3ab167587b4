"""Exact hard negative mining over labelled embeddings, for contrastive training.

An anchor's *positives* are its nearest neighbours with the same label. A *hard negative* has a
different label and scores within a band below a positive: high enough to be a useful training
signal, but not so high that it is likely a mislabelled match.

Anchors are partitioned into blocks and candidates (all rows) into shards; a *tile* is one
block-shard pair. A task buffers one block and streams one shard in bounded memory, pruning with
the spanning-tree bounds of `anchor_tree`. Both sides are hash-partitioned by id, so frequent labels
or vectors do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, size, struct

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.llm.anchor_tree import NO_SCORE, Points, ScoreWindows, WindowSearch
from bondsieve.llm.batches import find_run_offsets
from bondsieve.llm.workers import prepare_workers
from bondsieve.session import get_shuffle_partitions
from bondsieve.storage.scratch import Materialized, materialize

_SCORE_LIMIT = 2**62
_ROWS_PER_LANE = 1 << 18
_ROWS_PER_CHUNK = 4096
_MATCH_SCHEMA = (
    "anchor_id long, positive_id long, positive_score long, vec_id long, score long"
)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column | str,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Find the top `negatives` for each of the top `positives` of every row matching `is_anchor`.

    The input needs `vec_id`, `embedding` and `label` columns. Each component x is quantised to
    floor(`scale` * x), so scores are integer inner products independent of summation order. Matches
    are ranked by descending score, then ascending id. A negative's score must fall within `band`
    (inclusive percentages of the positive's score), so a positive scoring below zero has none.

    Returns `anchor_id`, `positive_id`, a 1-based `rank`, `negative_id`, `positive_score` and
    `negative_score`. Each task buffers about `block_bytes` of anchors and their top matches.

    A row is dropped if its id, label or vector is null, a component is null or non-finite, or its
    score against itself would reach 2**61. Rows are deduplicated by id, keeping the smallest label
    and then vector. Any dimension is supported, but only vectors of equal dimension are compared;
    empty and zero vectors score 0. Extra columns are used only by `is_anchor`. Empty input produces
    an empty result.
    """
    if min(positives, negatives, scale) < 1 or band[0] >= band[1]:
        raise ValueError(
            "counts and the scale must be positive, and the band must rise"
        )
    prepare_workers(vectors.sparkSession)
    rows = materialize(
        _quantise_vectors(
            vectors, expr(is_anchor) if isinstance(is_anchor, str) else is_anchor, scale
        ),
        numbers=f"sum(IF(is_anchor, size(vector) + {2 * positives * negatives}, 0))",
    )
    num_blocks = max(1, math.ceil(8 * (rows.figures["numbers"] or 0) / block_bytes))
    anchors = rows.frame.filter("is_anchor")

    unbounded_window = _window_struct("0L", "0L", f"-{_SCORE_LIMIT}", f"{_SCORE_LIMIT}")
    queries = with_columns(anchors, windows=f"array({unbounded_window})")
    top_positives = _find_top_k_in_windows(
        rows, queries, num_blocks, positives, same_label=True
    )

    low, high = (f"CAST(score AS DECIMAL(19)) * {percent} / 100" for percent in band)
    band_window = _window_struct(
        "vec_id", "score", f"ceil({low}, 0)", f"floor({high}, 0)"
    )
    bands = aggregate_by(
        top_positives, ["anchor_id"], windows=f"collect_list({band_window})"
    )
    queries = anchors.join(bands.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    return _find_top_k_in_windows(
        rows, queries, num_blocks, negatives, same_label=False
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_vectors(vectors: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Drop invalid rows, quantise embeddings to an integer `vector` and deduplicate by id.

    A null or non-finite component propagates to the squared norm, so its row fails the filter.
    """
    norm_sq = (
        f"aggregate(embedding, 0D, (total, x) -> total + pow({scale} * double(x), 2))"
    )
    valid_df = vectors.dropna(subset=["vec_id", "label"]).filter(
        f"{norm_sq} < {_SCORE_LIMIT // 2}"
    )
    quantise_expr = (
        f"transform(embedding, x -> int(floor({scale} * double(x)))) AS vector"
    )
    version = struct("label", expr(quantise_expr), is_anchor.alias("is_anchor"))
    by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(version).alias("version")).select("vec_id", "version.*")


def _window_struct(positive_id: str, positive_score: str, low: str, high: str) -> str:
    def clamp(score: str) -> str:
        return f"bigint(greatest(-{_SCORE_LIMIT}, least({score}, {_SCORE_LIMIT})))"

    return f"""struct({positive_id} AS positive_id, {positive_score} AS positive_score,
        {clamp(low)} AS low, {clamp(high)} AS high)"""


def _find_top_k_in_windows(
    rows: Materialized,
    anchors: DataFrame,
    num_blocks: int,
    count: int,
    same_label: bool,
) -> DataFrame:
    """Return the top `count` of `rows` in each of the anchors' score `windows`, with a `rank`."""
    num_tasks = get_shuffle_partitions(anchors.sparkSession)
    min_shards = min(
        math.ceil(num_tasks / num_blocks), math.ceil(rows.rows / _ROWS_PER_CHUNK)
    )
    num_shards = max(1, min_shards, math.ceil(rows.rows / _ROWS_PER_LANE))
    first_tile = f"pmod(xxhash64(vec_id), {num_blocks}) * {num_shards}"
    shard = f"pmod(xxhash64(vec_id), {num_shards})"
    queries = with_columns(
        anchors,
        tile=f"explode(sequence({first_tile}, {first_tile} + {num_shards - 1}))",
    )
    candidates = with_columns(
        rows.frame,
        tile=f"explode(sequence({shard}, {num_blocks * num_shards - 1}, {num_shards}))",
    )
    num_tasks = min(num_tasks, num_blocks * num_shards)
    matches = (
        queries.unionByName(
            with_columns(candidates, is_anchor="false"), allowMissingColumns=True
        )
        .repartitionById(num_tasks, expr(f"int(tile % {num_tasks})"))
        .withColumn("dimension", size("vector"))
        .sortWithinPartitions("tile", "dimension", desc("is_anchor"))
        .mapInArrow(
            partial(_search_tiles, count=count, same_label=same_label), _MATCH_SCHEMA
        )
    )
    rank = "row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)"
    return with_columns(matches, rank=rank).filter(col("rank") <= count)


def _search_tiles(
    batches: Iterator[pa.RecordBatch], count: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    """Run the top-k search on each tile. Anchors must be sorted before their candidates."""
    for _, runs in groupby(_runs(batches), key=itemgetter(0)):
        anchors, search = [], None
        for _, batch in runs:
            if batch["is_anchor"][0].as_py():
                anchors.append(batch)
            elif anchors:
                if search is None:
                    anchors = [pa.concat_batches(anchors)]
                    search = WindowSearch(
                        _to_points(anchors[0]), _windows(anchors[0]), count, same_label
                    )
                for start in range(0, len(batch), _ROWS_PER_CHUNK):
                    search.offer(_to_points(batch.slice(start, _ROWS_PER_CHUNK)))
        if search is not None:
            yield from _iter_match_batches(anchors[0], search)


def _runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    """Split batches into anchor-only or candidate-only slices, keyed by tile and dimension."""
    for batch in batches:
        keys = [np.asarray(batch[name]) for name in ("tile", "dimension", "is_anchor")]
        for start, end in pairwise(
            np.unique(np.concatenate([find_run_offsets(key) for key in keys]))
        ):
            yield (keys[0][start], keys[1][start]), batch.slice(start, end - start)


def _to_points(rows: pa.RecordBatch) -> Points:
    shape = len(rows), rows["dimension"][0].as_py()
    vectors = rows["vector"].flatten().to_numpy().astype(np.int64).reshape(shape)
    return Points(np.asarray(rows["vec_id"]), np.asarray(rows["label"]), vectors)


def _windows(anchors: pa.RecordBatch) -> ScoreWindows:
    offsets = anchors["windows"].offsets.to_numpy()
    ranges = anchors["windows"].flatten()
    return ScoreWindows(
        offsets - offsets[0],
        *(ranges.field(bound).to_numpy() for bound in ("low", "high")),
    )


def _iter_match_batches(
    anchors: pa.RecordBatch, search: WindowSearch
) -> Iterator[pa.RecordBatch]:
    windows = anchors["windows"].flatten()
    anchor_ids = anchors["vec_id"].take(anchors["windows"].value_parent_indices())
    for start in range(0, len(windows), _ROWS_PER_CHUNK):
        window_idx, slot = np.nonzero(
            search.scores[start : start + _ROWS_PER_CHUNK] != NO_SCORE
        )
        window_idx += start
        yield pa.record_batch(
            {
                "anchor_id": anchor_ids.take(window_idx),
                "positive_id": windows.field("positive_id").take(window_idx),
                "positive_score": windows.field("positive_score").take(window_idx),
                "vec_id": search.ids[window_idx, slot],
                "score": search.scores[window_idx, slot],
            }
        )
