"""Tests that sequence packing preserves all tokens, respects capacity limits and minimises padding."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from bondsieve.llm.packing import (
    Capacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from bondsieve.llm.queries import PACKING_TOKENIZER
from bondsieve.llm.word_encoder import get_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_conflicting_columns,
)


def make_pieces(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


def get_validated_sequences(rows, capacity: Capacity) -> list[list[int]]:
    """Return the piece lengths per sequence, asserting each is contiguous and within capacity."""
    sequences: dict[int, list[int]] = {}
    for row in sorted(rows, key=lambda row: row.offset):
        lengths = sequences.setdefault(row.sequence_id, [])
        assert row.offset == sum(lengths)
        lengths.append(row.length)
    for lengths in sequences.values():
        assert sum(lengths) <= capacity.tokens
        assert len(lengths) <= capacity.documents
        assert (
            sum(length**2 for length in lengths)
            <= capacity.attention * capacity.tokens**2
        )
    return sorted(sequences.values())


def test_packs_each_token_exactly_once_for_edge_cases(spark):
    path = get_vocabulary_path(PACKING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    rows = [*EDGE_CASE_ROWS, (20, "a " * 2047), (21, "a " * 2048)]
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append((doc_id, start // 2048, start, len(piece), piece.tobytes()))
    packed_df = pack_documents(with_conflicting_columns(documents(spark, rows)), path)
    placements = packed_df.collect()
    assert sort_rows((*row[:4], bytes(row.ids)) for row in placements) == sort_rows(
        expected
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(row.lengths for row in sequences.values()) == get_validated_sequences(
        placements, Capacity()
    )
    for row in placements:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)


@pytest.mark.parametrize(
    ("capacity", "lengths", "expected"),
    [
        (Capacity(20), [12, 9, 9, 2], [[9, 9, 2], [12]]),
        (Capacity(20, documents=2), [12, 9, 9, 2], [[9, 9], [12, 2]]),
        (Capacity(20, attention=0.4), [12, 9, 9, 5], [[9], [9, 5], [12]]),
        (Capacity(20, weights=(0, 0, 1)), [15, 9, 9, 2], [[9, 9], [15, 2]]),
    ],
)
def test_placement_respects_capacity_limits_and_weights(
    spark, capacity, lengths, expected
):
    placements = pack_best_fit(make_pieces(spark, lengths), 1, capacity).collect()
    assert get_validated_sequences(placements, capacity) == expected


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(spark):
    lengths = random.Random(0).choices(range(1, 1200), k=3000)
    pieces = make_pieces(spark, lengths)
    placements = pack_best_fit(pieces, 4).collect()
    assert (
        len(get_validated_sequences(placements, Capacity()))
        <= math.ceil(sum(lengths) / 2048) + 4
    )
    assert sort_rows(pack_best_fit(pieces.repartition(5), 4).collect()) == sort_rows(
        placements
    )


def test_packs_every_duplicate_piece(spark):
    duplicates = spark.range(70_000).selectExpr(
        "1L AS doc_id", "0 AS piece", "1500L AS length"
    )
    assert (
        pack_best_fit(duplicates, 8).select("sequence_id").distinct().count() == 70_000
    )


def test_short_pieces_fill_remaining_capacity_in_large_shard(spark):
    pieces = spark.range(140_000).selectExpr(
        "id AS doc_id", "0 AS piece", "if(id < 70000, 1500L, 500L) AS length"
    )
    assert pack_best_fit(pieces, 1).select("sequence_id").distinct().count() == 70_000


def test_treats_null_length_as_zero_and_rejects_oversized_piece(spark):
    assert {
        row.offset for row in pack_best_fit(make_pieces(spark, [None, 7]), 1).collect()
    } == {0, 7}
    with pytest.raises(PythonException, match="fits no sequence"):
        pack_best_fit(make_pieces(spark, [2049]), 1).collect()


def test_empty_input(spark):
    assert (
        pack_documents(
            documents(spark, []), get_vocabulary_path(PACKING_TOKENIZER)
        ).collect()
        == []
    )


def test_placement_matches_brute_force_best_fit(spark):
    capacity = Capacity(tokens=64, documents=5, attention=0.5, weights=(1.0, 0.5, 0.25))
    lengths = random.Random(0).choices([1, 2, 3, 5, 8, 13, 21, 30, 34, 45], k=1500)
    residuals, expected = [], {}
    for doc_id, length in sorted(
        enumerate(lengths), key=lambda piece: (-piece[1], piece[0])
    ):
        demand = np.array([length, 1, length**2])
        candidates = [
            (
                np.linalg.norm(
                    (residual - demand) * (capacity.weights / capacity.limits)
                ),
                sequence_id,
            )
            for sequence_id, residual in enumerate(residuals)
            if (residual >= demand).all()
        ]
        if not candidates:
            residuals.append(capacity.limits)
        best_id = min(candidates)[1] if candidates else len(residuals) - 1
        expected[doc_id] = best_id, capacity.tokens - residuals[best_id][0]
        residuals[best_id] = residuals[best_id] - demand
    placements = pack_best_fit(make_pieces(spark, lengths), 1, capacity).collect()
    assert {row.doc_id: (row.sequence_id, row.offset) for row in placements} == expected
