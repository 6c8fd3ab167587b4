"""Tests for token IDs, offsets and decoding against sentencepiece, using several normalisers."""

from __future__ import annotations

from functools import cache
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from bondsieve.llm import sentence_pieces
from bondsieve.llm.piece_model import PieceModel
from bondsieve.llm.queries import PIECE_MODEL
from bondsieve.llm.word_encoder import get_vocabulary_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_conflicting_columns,
)

MODEL_PATH = get_vocabulary_path(PIECE_MODEL)

# Text that normalisation shortens, expands, composes, drops or maps to spaces, plus invalid UTF-8.
FRAGMENTS = [
    *"a|B|the| |  |\n|\t|\x00|\x01|▁|ﬁ|Ａ|½|㍿|¨|e|\u0301|é".encode().split(b"|"),
    *"\u3000|\u200b|\ufeff|\u1100|\u1161|\u11a8|\uff76|\uff9e|\ufdfa".encode().split(
        b"|"
    ),
    *"🫠|<s>|<Ａ>|<".encode().split(b"|"),
    b"\xff",
    b"\xe2\x96",
]


def field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field. Append it to a model file to override settings."""
    size = len(payload)
    prefix = [field_number << 3 | 2]
    while size > 127:
        size, prefix = size >> 7, [*prefix, size & 127 | 128]
    return bytes([*prefix, size]) + payload


def serialize_normalizer_spec(name: str, **options: bool) -> bytes:
    return field(
        3,
        SentencePieceNormalizer(rule_name=name, **options).serialized_normalizer_spec(),
    )


@cache
def variant(name: str) -> tuple[PieceModel, SentencePieceProcessor]:
    """Load the model and reference processor with the named settings, without retraining."""
    base_model = Path(MODEL_PATH).read_bytes()
    defaults = {"add_dummy_prefix": True, "escape_whitespaces": True}
    collapse_spaces_spec = serialize_normalizer_spec(
        "nmt_nfkc", remove_extra_whitespaces=True, **defaults
    )
    byte_type, control_type = (
        b">\x15\0\0\0\0\x18" + piece_type for piece_type in (b"\x06", b"\x03")
    )
    model_proto = {
        "as given": base_model,
        "squeezing": base_model + collapse_spaces_spec,
        "case folding": base_model
        + serialize_normalizer_spec(
            "nfkc_cf", remove_extra_whitespaces=False, **defaults
        ),
        "bare spaces": base_model + field(3, b"\x18\x00\x28\x00"),
        "space last": base_model + collapse_spaces_spec + field(2, b"\xc0\x01\x01"),
        "own symbol": base_model
        + collapse_spaces_spec
        + field(1, field(1, "<Ａ>".encode()) + b"\x18\x04"),
        "no bytes": base_model.replace(byte_type, control_type)
        + field(2, b"\x98\x02\x00"),
    }[name]
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


@pytest.mark.parametrize(
    "name",
    "as given, squeezing, case folding, bare spaces, space last, own symbol, no bytes".split(
        ", "
    ),
)
@hypothesis_settings(max_examples=400, deadline=None, database=None)
@given(text=st.lists(st.sampled_from(FRAGMENTS), max_size=12).map(b"".join))
def test_ids_and_offsets_match_reference(name, text):
    model, reference = variant(name)
    ids, boundaries = model.encode(text)
    expected = reference.encode_as_offset_mapping(text)
    assert ids.tolist() == expected["ids"]
    assert list(pairwise(boundaries.tolist())) == expected["offsets"]


def test_offsets_map_to_original_text_after_normalisation():
    model, reference = variant("squeezing")
    text = "  Ｔｈｅ 　 ﬁrst café ".encode()
    ids, boundaries = model.encode(text)
    assert reference.id_to_piece(ids.tolist()) == ["▁The", "▁first", "▁café"]
    substrings = [text[start:end].decode() for start, end in pairwise(boundaries)]
    assert substrings == ["Ｔｈｅ", " 　 ﬁrst", " café"]


@pytest.mark.parametrize("add_end", [False, True])
def test_edge_cases_and_conflicting_columns(spark, add_end):
    reference, expected = variant("as given")[1], []
    for doc_id, text in EDGE_CASE_ROWS:
        data = (text or "").encode()
        spans = (
            reference.encode_as_offset_mapping(data)["offsets"]
            + [(len(data),) * 2] * add_end
        )
        ids = reference.encode(data, add_eos=add_end)
        starts, ends = ([span[i] for span in spans] for i in (0, 1))
        expected.append((doc_id, ids, starts, ends, reference.decode(ids)))
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    encoded_df = sentence_pieces.encode(docs, MODEL_PATH, add_end)
    assert sort_rows(
        sentence_pieces.decode(encoded_df, MODEL_PATH).collect()
    ) == sort_rows(expected)
    round_trip_rows = sentence_pieces.round_trip(docs, MODEL_PATH, add_end).collect()
    assert sort_rows(round_trip_rows) == sort_rows(expected)
    assert sorted(row.decoded_text for row in round_trip_rows) == sorted(
        t or "" for _, t in EDGE_CASE_ROWS
    )


def test_decode_handles_invalid_ids_and_empty_input(spark):
    rows = [(None, "own"), ([], "own"), ([1, 272, None, 10**6, -4, 2], "own")]
    encoded_df = spark.createDataFrame(
        rows, "token_ids array<int>, decoded_text string"
    )
    decoded = sentence_pieces.decode(encoded_df, MODEL_PATH).collect()
    assert [row.decoded_text for row in decoded] == ["", "", "the ⁇  ⁇  ⁇ "]
    assert sentence_pieces.round_trip(documents(spark, []), MODEL_PATH).collect() == []
