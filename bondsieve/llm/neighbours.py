"""Approximate nearest neighbour search by inner product, with one small-world graph per shard.

The index is a regular table with one row of flat arrays per shard, so it can be saved as Parquet
and reused. Each shard holds vectors from a single cell (see `cells`), and large cells span multiple
shards. A query probes as many cells as needed to meet the recall target, as measured on a sample,
and the per-shard results are merged. Vectors that don't have the most common dimension share one
extra cell, which has no centroid.

Input rows have a `vec_id` and an `embedding`. A row is ignored if its id is null, or its vector is
null, empty, zero, or has a null or non-finite component. Rows are deduplicated by id, keeping the
lexicographically smallest vector. Only vectors of the same dimension are compared. Empty input
produces empty output.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, xxhash64

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.llm.batches import coalesce_arrays, lengths_to_offsets
from bondsieve.llm.cells import fit_centroids, assign_cells, compute_probe_ranks
from bondsieve.llm.small_world import SmallWorldGraph
from bondsieve.llm.workers import prepare_workers
from bondsieve.session import get_shuffle_partitions
from bondsieve.storage.scratch import materialize_as_table, releasing_shuffles

INDEX_SCHEMA = """shard int, dimension int, cell int, centroid binary, degree int, vectors binary,
    neighbours array<int>, vec_ids array<long>, id_offsets array<long>"""
MAX_CELLS = 4096
_PROBE_SCHEMA = (
    "first_shard int, last_shard int, dimension int, block int, queries binary"
)
_OTHER_DIMENSIONS_CELL = -1
_SAMPLES_PER_CELL = 32
_TRIAL_QUERIES = 64
_PROBING_TRIALS = 256
# Fraction of the allowed recall loss that may come from cells a query does not probe.
_PROBING_MISS_BUDGET = 0.2
_SHARD_KEY = ("shard", "dimension")
_IS_VALID_VECTOR = f"""vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> abs(x) <= {sys.float_info.max}D)"""


@dataclass(frozen=True)
class _IndexLayout:
    """Index metadata: the `cells` with `centroids`, and each cell's inclusive range of `shards`."""

    cells: list[int]
    centroids: np.ndarray
    shards: dict[int, tuple[int, int]]

    @classmethod
    def of(cls, index_df: DataFrame) -> _IndexLayout:
        ranges_df = aggregate_by(
            index_df, ["cell", "centroid"], low="min(shard)", high="max(shard)"
        )
        rows = sorted(ranges_df.collect())
        centroids = {
            row.cell: np.frombuffer(row.centroid, "<f8") for row in rows if row.centroid
        }
        shard_ranges = {row.cell: (row.low, row.high) for row in rows}
        return cls(
            list(centroids), np.array(list(centroids.values()), ndmin=2), shard_ranges
        )

    @property
    def dimension(self) -> int:
        return self.centroids.shape[1]

    def visitors(
        self, queries: np.ndarray, num_probes: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probed cell with the subset of `queries` that probe it."""
        if queries["vector"].shape[1] == self.dimension:
            probe_mask = (
                compute_probe_ranks(queries["vector"], self.centroids) < num_probes
            )
            for cell_idx in np.flatnonzero(probe_mask.any(axis=0)):
                yield self.cells[cell_idx], queries[probe_mask[:, cell_idx]]
        elif _OTHER_DIMENSIONS_CELL in self.shards:
            yield _OTHER_DIMENSIONS_CELL, queries


def build_index(
    vectors_df: DataFrame,
    shard_size: int = 8192,
    degree: int = 16,
    beam: int = 96,
    sample_components: int = 1 << 22,
) -> DataFrame:
    """Build an index of all valid rows, in shards of about `shard_size` rows.

    Each node gets `degree` edges from a beam search of width `beam`, and up to `degree` more from
    nodes inserted later. Identical vectors share a node: node i represents
    `vec_ids[id_offsets[i]:id_offsets[i + 1]]`.

    Centroids are fitted on a sample of about `sample_components` vector components. If the sample
    size or `MAX_CELLS` allows fewer cells than shards, cells span multiple shards.
    """
    if not 2 <= degree <= beam:
        raise ValueError("degree must be at least 2 and at most the beam")

    def compute_cell_ids(embeddings: pa.Array) -> pa.Array:
        cell_ids = np.full(len(embeddings), _OTHER_DIMENSIONS_CELL, np.int32)
        matches_dim = embeddings.value_lengths().to_numpy() == centroids.value.shape[1]
        if matches_dim.any():
            cell_ids[matches_dim] = assign_cells(
                _to_matrix(embeddings.filter(matches_dim)), centroids.value
            )
        return pa.array(cell_ids)

    def index_shard(rows: pa.Table) -> pa.Table:
        records = _deduplicate_by_id(rows)
        cell = rows["cell"][0].as_py()
        unique_vectors, inverse_idx = np.unique(
            records["vector"], axis=0, return_inverse=True
        )
        insert_order = np.random.default_rng(0).permutation(len(unique_vectors))
        node_ids = np.argsort(insert_order)[inverse_idx]
        graph = SmallWorldGraph.build(unique_vectors[insert_order], degree, beam)
        return pa.table(
            {
                **{name: rows[name][:1] for name in (*_SHARD_KEY, "cell")},
                "centroid": [
                    (
                        b""
                        if cell == _OTHER_DIMENSIONS_CELL
                        else centroids.value[cell].tobytes()
                    )
                ],
                "degree": pa.array([degree], pa.int32()),
                "vectors": [graph.vectors.tobytes()],
                "neighbours": [graph.flat()],
                "vec_ids": [records["id"][np.argsort(node_ids, kind="stable")]],
                "id_offsets": [lengths_to_offsets(np.bincount(node_ids))],
            }
        )

    spark = vectors_df.sparkSession
    valid_df = _filter_valid_vectors(vectors_df)
    centroids = spark.sparkContext.broadcast(
        _train_centroids(valid_df, shard_size, sample_components)
    )
    deduped_df = aggregate_by(
        valid_df, ["vec_id", "dimension"], embedding="min(embedding)"
    )
    with releasing_shuffles(spark):
        assigned_df = deduped_df.withColumn(
            "cell", arrow_udf(compute_cell_ids, "int")("embedding")
        )
        shard_groups = _assign_shards(
            materialize_as_table(assigned_df).frame, shard_size
        ).groupBy(*_SHARD_KEY)
        return materialize_as_table(
            shard_groups.applyInArrow(index_shard, INDEX_SCHEMA)
        ).frame


def search_index(
    index_df: DataFrame,
    queries_df: DataFrame,
    count: int = 20,
    beam: int = 160,
    min_recall: float = 0.95,
    block_size: int = 2048,
) -> DataFrame:
    """Find the `count` approximate nearest neighbours of each query, excluding its own id.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the exact inner product in double
    precision. Ties are broken by ascending id.

    Sample queries are also searched by brute force: over the whole index to choose how many cells
    to probe, and per shard and block to widen the `beam`. The two are tuned to jointly achieve
    `min_recall` against this ground truth. With `min_recall=1`, the search is exact.
    """

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for (_, dimension), group in groupby(rows, _get_shard_key):
            if (shard := next(group))["block"].is_valid:
                continue
            query_arrays = (
                np.frombuffer(row["queries"].as_py(), _vector_record_dtype(dimension))
                for row in group
            )
            for block in coalesce_arrays(query_arrays, block_size):
                yield from _search_shard(
                    shard, block, count, max(beam, 2 * count), shard_recall
                )

    probes_df, shard_recall = plan_probes(
        index_df, queries_df, count, min_recall, block_size
    )
    num_shards = 1 + (index_df.agg(F.max("shard")).first()[0] or 0)
    # Each graph is sent to its task once, sorted ahead of the query blocks streamed against it.
    candidates_df = (
        _repartition_evenly(
            index_df.unionByName(probes_df, allowMissingColumns=True),
            "shard",
            num_shards,
        )
        .sortWithinPartitions(*_SHARD_KEY, "block")
        .mapInArrow(search_shards, "query_id long, vec_id long, score double")
    )
    return _select_top_k(candidates_df, count).select(
        "query_id", "rank", "vec_id", "score"
    )


def plan_probes(
    index_df: DataFrame,
    queries_df: DataFrame,
    count: int,
    min_recall: float,
    block_size: int,
) -> tuple[DataFrame, float]:
    """Return the serialized `queries` per `shard` and `block`, and the required per-shard recall."""

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        keys = [rows[name][0].as_py() for name in ("dimension", "block")]
        for cell, cell_queries in broadcast_layout.value.visitors(
            _deduplicate_by_id(rows), num_probes
        ):
            routing_keys = np.array(
                [*broadcast_layout.value.shards[cell], *keys], np.int32
            )
            column_names = [
                "first_shard",
                "last_shard",
                "dimension",
                "block",
                "queries",
            ]
            yield pa.record_batch(
                [*routing_keys[:, None], [cell_queries.tobytes()]], column_names
            )

    valid_df = _filter_valid_vectors(queries_df)
    layout = _IndexLayout.of(index_df)
    num_probes, probe_recall = _estimate_probe_count(
        index_df, valid_df, layout, count, min_recall
    )
    broadcast_layout = index_df.sparkSession.sparkContext.broadcast(layout)
    num_blocks = max(1, math.ceil(valid_df.count() / block_size))
    partitioned_df = _repartition_evenly(
        with_columns(valid_df, block=f"INT(pmod(xxhash64(vec_id), {num_blocks}))"),
        "block",
        num_blocks,
    )
    probes_df = partitioned_df.groupBy("block", "dimension").applyInArrow(
        route_queries, _PROBE_SCHEMA
    )
    shard_expr = "explode(sequence(first_shard, last_shard)) AS shard"
    return (
        probes_df.selectExpr(shard_expr, "dimension", "block", "queries"),
        min_recall / probe_recall,
    )


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    prepare_workers(vectors_df.sparkSession)
    return vectors_df.filter(_IS_VALID_VECTOR).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS dimension"
    )


def _train_centroids(
    valid_df: DataFrame, shard_size: int, sample_components: int
) -> np.ndarray:
    """Fit one centroid per shard for the most common dimension, limited by the sample size."""
    most_common = (
        valid_df.groupBy("dimension")
        .count()
        .orderBy(desc("count"), "dimension")
        .first()
    )
    if most_common is None:
        return np.empty((0, 0))
    dimension, num_rows = most_common
    num_cells = min(MAX_CELLS, math.ceil(num_rows / shard_size))
    sample_size = max(
        _SAMPLES_PER_CELL,
        min(sample_components // dimension, num_cells * shard_size // 4),
    )
    sample_filter = f"dimension = {dimension} AND pmod(xxhash64(0, vec_id), {num_rows}) < {sample_size}"
    sample = (
        valid_df.filter(sample_filter)
        .limit(2 * sample_size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    if not len(sample):
        return np.empty((0, 0))
    return fit_centroids(
        _to_matrix(sample), min(num_cells, sample_size // _SAMPLES_PER_CELL)
    )


def _assign_shards(vectors_df: DataFrame, size: int) -> DataFrame:
    """Hash-partition each cell's rows by id into consecutive shards of about `size` rows."""
    shard_counts = np.zeros(MAX_CELLS + 1, np.int64)
    for cell, num_rows in vectors_df.groupBy("cell").count().collect():
        shard_counts[cell - _OTHER_DIMENSIONS_CELL] = max(1, round(num_rows / size))
    shard_offsets = lengths_to_offsets(
        shard_counts[: max(1, len(np.trim_zeros(shard_counts, "b")))]
    )
    offsets_expr = f"array({', '.join(map(str, shard_offsets))})"
    start, end = (
        f"{offsets_expr}[cell + {step - _OTHER_DIMENSIONS_CELL}]" for step in (0, 1)
    )
    sharded_df = with_columns(
        vectors_df, shard=f"INT({start} + pmod(xxhash64(vec_id), {end} - {start}))"
    )
    return _repartition_evenly(sharded_df, "shard", max(1, int(shard_offsets[-1])))


def _estimate_probe_count(
    index_df: DataFrame,
    queries_df: DataFrame,
    layout: _IndexLayout,
    count: int,
    min_recall: float,
) -> tuple[int, float]:
    """Return the number of cells to probe per query and the recall this achieves on a sample.

    Falls back to probing all cells if fewer than half would be pruned, since the saving would not
    justify any loss of recall.
    """

    def compute_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_struct_array()):
            yield _search_brute_force(shard, sample_queries, count + 1)

    probe_all = len(layout.cells), 1.0
    if min_recall >= 1 or len(layout.cells) < 2:
        return probe_all
    dimension_filter = f"dimension = {layout.dimension}"
    sample_df = (
        queries_df.filter(dimension_filter)
        .orderBy(xxhash64("vec_id"), "embedding")
        .limit(_PROBING_TRIALS)
    )
    if not len(sample := sample_df.toArrow()):
        return probe_all
    sample_queries = _deduplicate_by_id(sample)
    shard_vectors_df = index_df.filter(dimension_filter).drop("neighbours")
    candidates_df = shard_vectors_df.mapInArrow(
        compute_exact_neighbours, "query_id long, vec_id long, score double, cell long"
    )
    ground_truth = _select_top_k(
        candidates_df.filter("vec_id != query_id"), count
    ).toArrow()
    if not len(ground_truth):
        return probe_all
    query_idx = np.searchsorted(
        sample_queries["id"], ground_truth["query_id"].to_numpy()
    )
    cell_idx = np.searchsorted(layout.cells, ground_truth["cell"].to_numpy())
    probe_ranks = compute_probe_ranks(sample_queries["vector"], layout.centroids)[
        query_idx, cell_idx
    ]
    recall_curve = np.cumsum(np.bincount(probe_ranks)) / len(probe_ranks)
    num_probes = 1 + int(
        np.argmax(recall_curve >= 1 - _PROBING_MISS_BUDGET * (1 - min_recall))
    )
    return (
        probe_all
        if 2 * num_probes > len(layout.cells)
        else (num_probes, float(recall_curve[num_probes - 1]))
    )


def _search_brute_force(
    shard: pa.StructScalar, queries: np.ndarray, count: int
) -> pa.RecordBatch:
    """Find each query's exact `count` nearest nodes in a shard, reporting each node's first id."""
    scores = queries["vector"] @ _get_shard_vectors(shard).T
    node_ids = np.argpartition(-scores, min(count, scores.shape[1]) - 1, axis=1)[
        :, :count
    ]
    vec_ids, id_offsets = (
        shard[name].values.to_numpy() for name in ("vec_ids", "id_offsets")
    )
    return pa.record_batch(
        {
            "query_id": np.repeat(queries["id"], node_ids.shape[1]),
            "vec_id": vec_ids[id_offsets[node_ids.ravel()]],
            "score": np.take_along_axis(scores, node_ids, axis=1).ravel(),
            "cell": np.full(node_ids.size, shard["cell"].as_py()),
        }
    )


def _select_top_k(candidates_df: DataFrame, count: int) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return with_columns(candidates_df, rank=rank_expr).filter(col("rank") <= count)


def _repartition_evenly(rows: DataFrame, partition_col: str, count: int) -> DataFrame:
    """Spread the `count` values of `partition_col` evenly over partitions, regardless of data size."""
    return rows.repartitionById(
        min(count, get_shuffle_partitions(rows.sparkSession)), partition_col
    )


def _get_shard_key(row: pa.StructScalar) -> list[int]:
    return [row[name].as_py() for name in _SHARD_KEY]


def _vector_record_dtype(dimension: int) -> np.dtype:
    return np.dtype([("id", "<i8"), ("vector", "<f8", (dimension,))])


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return embeddings.flatten().to_numpy().astype("<f8").reshape(len(embeddings), -1)


def _get_shard_vectors(shard: pa.StructScalar) -> np.ndarray:
    return np.frombuffer(shard["vectors"].as_py(), "<f8").reshape(
        -1, shard["dimension"].as_py()
    )


def _deduplicate_by_id(rows: pa.Table) -> np.ndarray:
    """Return one record per `id`, sorted by id, keeping the lexicographically smallest `vector`."""
    matrix = _to_matrix(rows["embedding"].combine_chunks())
    order = np.lexsort(matrix.T[::-1])
    ids, first_idx = np.unique(rows["vec_id"].to_numpy()[order], return_index=True)
    records = np.empty(len(ids), _vector_record_dtype(matrix.shape[1]))
    records["id"], records["vector"] = ids, matrix[order[first_idx]]
    return records


def _search_shard(
    shard: pa.StructScalar, block: np.ndarray, count: int, beam: int, min_recall: float
) -> Iterator[pa.RecordBatch]:
    """Yield the top `count` matches in a shard for each query in a block."""
    vectors = _get_shard_vectors(shard)
    query_ids = block["id"]
    queries = block["vector"].copy()
    neighbours, vec_ids, id_offsets = (
        shard[name].values.to_numpy()
        for name in ("neighbours", "vec_ids", "id_offsets")
    )
    graph = SmallWorldGraph.from_flat(vectors, neighbours, shard["degree"].as_py())
    sample_queries = np.random.default_rng(0).permutation(queries)[:_TRIAL_QUERIES]
    beam = graph.widened(beam, sample_queries, count + 1, min_recall)
    for start in range(0, len(queries), graph.wave):
        candidates = graph.search(queries[start : start + graph.wave], beam)
        query_idx = start + np.nonzero(candidates >= 0)[0]
        node_ids = candidates[candidates >= 0]
        # Sum in component order so identical vectors get identical scores in every shard.
        scores = np.zeros(len(node_ids))
        for query_components, node_components in zip(queries.T, vectors.T, strict=True):
            scores += query_components[query_idx] * node_components[node_ids]
        id_counts = np.minimum(np.diff(id_offsets)[node_ids], count + 1)
        hit_idx = np.repeat(np.arange(len(node_ids)), id_counts)
        hit_vec_ids = vec_ids[
            id_offsets[node_ids[hit_idx]]
            + np.arange(len(hit_idx))
            - lengths_to_offsets(id_counts)[hit_idx]
        ]
        hit_query_ids = query_ids[query_idx[hit_idx]]
        scores = scores[hit_idx]
        order = np.lexsort((hit_vec_ids, -scores, hit_query_ids))
        order = order[hit_vec_ids[order] != hit_query_ids[order]]
        top_k = order[
            np.arange(len(order))
            - np.searchsorted(hit_query_ids[order], hit_query_ids[order])
            < count
        ]
        yield pa.record_batch(
            {
                "query_id": hit_query_ids[top_k],
                "vec_id": hit_vec_ids[top_k],
                "score": scores[top_k],
            }
        )
