"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of its pieces'
squared lengths). Pieces are hash-partitioned into shards and streamed in descending order of length.
Each is assigned to the sequence that satisfies all three limits and is left with the least weighted
capacity. A task only keeps the remaining capacity of one shard's sequences in memory, not the pieces.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, pmod, xxhash64

from bondsieve.functions.frames import aggregate_by
from bondsieve.llm.batches import pack_binary, lengths_to_offsets
from bondsieve.llm.word_encoder import encoder_for
from bondsieve.llm.workers import prepare_workers
from bondsieve.session import get_shuffle_partitions

DOCUMENTS_PER_SHARD = 8192
_SEQUENCES_PER_SHARD = 1 << 32

_RemainingCapacity = tuple[int, int, int]


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits, and the `weights` of the three remaining capacities in best-fit scoring.

    `attention` is a fraction of the attention cost of a single piece that fills the sequence.
    """

    tokens: int = 2048
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self) -> None:
        if self.limits.min() < 1:
            raise ValueError("a sequence must have room for one document of one token")

    @property
    def limits(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, int(self.attention * self.tokens**2)]
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.limits[2]))


DEFAULT_CAPACITY = Capacity()


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: Capacity = DEFAULT_CAPACITY,
    eos_id: int = 0,
) -> DataFrame:
    """Split documents with `split_into_pieces` and pack the pieces with `pack_best_fit`."""
    pieces_df = split_into_pieces(
        docs_df, tokenizer_path, capacity.longest_piece, eos_id
    )
    return pack_best_fit(pieces_df, estimate_shard_count(docs_df), capacity)


def estimate_shard_count(docs_df: DataFrame) -> int:
    """Choose a shard count that balances search time against waste in each shard's last sequence."""
    return max(1, math.ceil(docs_df.count() / DOCUMENTS_PER_SHARD))


def split_into_pieces(
    docs_df: DataFrame, tokenizer_path: str, max_tokens: int, eos_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it only if it exceeds `max_tokens`.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length`, and `ids`
    as little-endian 32-bit integers. Null or empty text produces one piece containing only `eos_id`.
    Rows with null or duplicate ids are processed normally, and empty input produces empty output.
    Special token strings are encoded as plain text, so documents cannot inject special tokens.
    """
    prepare_workers(docs_df.sparkSession)
    tokenizer_definition = docs_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids, offsets = encoder_for(tokenizer_definition).encode(batch["text"])
            doc_lengths = np.diff(offsets).astype(np.int64) + 1
            piece_counts = (doc_lengths + max_tokens - 1) // max_tokens
            row_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = (
                np.arange(len(row_idx)) - lengths_to_offsets(piece_counts)[row_idx]
            )
            piece_lengths = np.minimum(
                max_tokens, doc_lengths[row_idx] - piece_idx * max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_tokens,
                    "length": piece_lengths,
                    "ids": pack_binary(
                        np.insert(token_ids, offsets[1:], eos_id),
                        lengths_to_offsets(piece_lengths),
                    ),
                }
            )

    return docs_df.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_best_fit(
    pieces_df: DataFrame, num_shards: int, capacity: Capacity = DEFAULT_CAPACITY
) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces_df` (`doc_id`, `piece`, `length`, any other columns).

    Offsets start at 0 and have no gaps. Pieces of equal length are ordered by `doc_id` and `piece`,
    and ties between sequences go to the one opened first, so the result doesn't depend on
    partitioning. A null length is treated as 0, a piece that exceeds the sequence capacity raises
    an error, and existing `sequence_id` and `offset` columns are overwritten.
    """
    prepare_workers(pieces_df.sparkSession)
    shard_expr = pmod(xxhash64("doc_id", "piece"), lit(num_shards))
    sharded_df = pieces_df.drop("sequence_id", "offset").withColumn(
        "sequence_id", shard_expr
    )
    num_partitions = min(num_shards, get_shuffle_partitions(pieces_df.sparkSession))
    partitioned_df = sharded_df.repartitionById(
        num_partitions, col("sequence_id").cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "sequence_id", desc("length"), "doc_id", "piece"
    )

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard_id = None
        sequences = _OpenSequences(capacity)
        for batch in batches:
            sequence_ids, offsets = [], []
            lengths = batch["length"].fill_null(0).to_pylist()
            for shard_id, length in zip(
                batch["sequence_id"].to_pylist(), lengths, strict=True
            ):
                if shard_id != current_shard_id:
                    current_shard_id = shard_id
                    sequences = _OpenSequences(capacity)
                sequence_idx, offset = sequences.place(length)
                sequence_ids.append(shard_id * _SEQUENCES_PER_SHARD + sequence_idx)
                offsets.append(offset)
            yield (
                batch.drop_columns("sequence_id")
                .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64()))
            )

    return sorted_df.mapInArrow(
        assign_sequences, sharded_df.withColumn("offset", col("sequence_id")).schema
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its `doc_ids`, `lengths` and concatenated `ids`, by offset."""
    sorted_pieces_expr = "array_sort(collect_list(struct(offset, doc_id, length, ids)))"
    return aggregate_by(
        packed_df, ["sequence_id"], pieces=sorted_pieces_expr
    ).selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
    )


class _OpenSequences:
    """Track the remaining capacity of one shard's sequences. Sequences are never closed.

    Sequences with the same remaining capacity share a column of the capacity matrix, and their
    indices are stored in a heap of half-open `[start, end)` ranges. Very long or heavily duplicated
    documents produce equal-length pieces, so memory and time per piece scale with the number of
    distinct documents in a shard rather than the number of sequences.
    """

    def __init__(self, capacity: Capacity) -> None:
        self._limits: _RemainingCapacity = tuple(capacity.limits.tolist())
        self._longest = capacity.longest_piece
        self._scale = np.array(capacity.weights) / capacity.limits
        self._room = np.empty((3, 1), np.int64)
        self._columns: dict[_RemainingCapacity, int] = {}
        self._runs: list[list[list[int]]] = []
        self._count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Allocate capacity for a piece and return its sequence index and token offset."""
        if not 0 <= length <= self._longest:
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        demand = np.array([[length], [1], [length * length]])
        candidate_columns = np.flatnonzero(self._room[0, : len(self._runs)] >= length)
        residuals = self._room[:, candidate_columns] - demand
        fits = (residuals >= 0).all(axis=0)
        if fits.any():
            norms = np.linalg.norm(residuals[:, fits] * self._scale[:, None], axis=0)
            best_columns = candidate_columns[fits][norms == norms.min()].tolist()
            sequence_idx, remaining = self._take(
                min(best_columns, key=lambda column: self._runs[column][0])
            )
        else:
            sequence_idx = self._count
            remaining = self._limits
            self._count += 1
        tokens, documents, attention = remaining
        self._put(
            sequence_idx, (tokens - length, documents - 1, attention - length * length)
        )
        return sequence_idx, self._limits[0] - tokens

    def _take(self, column: int) -> tuple[int, _RemainingCapacity]:
        """Pop a column's earliest sequence. If this empties the column, the last one replaces it."""
        runs = self._runs[column]
        remaining = self._room_in(column)
        sequence_idx = runs[0][0]
        runs[0][0] += 1
        if runs[0][0] == runs[0][1]:
            heapq.heappop(runs)
        if not runs:
            last_column = len(self._runs) - 1
            self._columns[self._room_in(last_column)] = column
            self._room[:, column], self._runs[column] = (
                self._room[:, last_column],
                self._runs[last_column],
            )
            del self._columns[remaining], self._runs[last_column]
        return sequence_idx, remaining

    def _put(self, sequence_idx: int, remaining: _RemainingCapacity) -> None:
        column = self._columns.setdefault(remaining, len(self._runs))
        if column == len(self._runs):
            if column == self._room.shape[1]:
                self._room = np.hstack([self._room, self._room])
            self._room[:, column] = remaining
            self._runs.append([])
        runs = self._runs[column]
        if runs and runs[-1][1] == sequence_idx:
            runs[-1][1] += 1
        else:
            heapq.heappush(runs, [sequence_idx, sequence_idx + 1])

    def _room_in(self, column: int) -> _RemainingCapacity:
        return tuple(self._room[:, column].tolist())
