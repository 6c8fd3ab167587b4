"""Tests for byte-level BPE: token IDs against tiktoken, tokenizer offsets, and round trips."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bondsieve.llm import word_encoder
from bondsieve.llm.byte_bpe import decode, encode, tokenizer_from_ranks
from bondsieve.llm.queries import BYTE_RANKS
from bondsieve.llm.word_encoder import WordEncoder, get_vocabulary_path
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000aAsé'1².日🙂",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_from_ranks(get_vocabulary_path(BYTE_RANKS))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordEncoder(tokenizer.to_str())


@pytest.fixture(scope="module")
def by_ranks():
    return plain.load_tiktoken_encoder(get_vocabulary_path(BYTE_RANKS)).encode_ordinary


def encode_texts(encoder: WordEncoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder, by_ranks, texts):
    assert encode_texts(encoder, texts) == list(map(by_ranks, texts))


def test_cache_eviction_does_not_change_encoding(encoder, by_ranks, monkeypatch):
    monkeypatch.setattr(word_encoder, "_MEMORY_BYTES", 2_000)
    for seed in range(5):
        assert encode_texts(encoder, [random_text(seed, 900)]) == [
            by_ranks(random_text(seed, 900))
        ]


def test_edge_case_rows_round_trip_and_match_tokenizer_offsets(
    spark, tokenizer, by_ranks
):
    encoded = encode(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), tokenizer
    )
    rows = decode(with_conflicting_columns(encoded), tokenizer).collect()
    assert sort_rows((row.doc_id, row.decoded_text) for row in rows) == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    for row in rows:
        assert row.decoded == "own decoded"
        assert bytes(row.decoded_bytes) == row.decoded_text.encode()
        assert row.token_ids == by_ranks(row.decoded_text)
        offsets = tokenizer.encode(row.decoded_text).offsets
        assert list(zip(row.starts, row.ends, strict=True)) == offsets


def test_decode_handles_partial_characters_and_invalid_token_ids(
    spark, tokenizer, by_ranks
):
    token_ids = by_ranks("a🙂")
    rows = [
        (0, token_ids[:-1]),
        (1, token_ids[-1:]),
        (2, [token_ids[0], -1, None, 10**6]),
        (3, None),
    ]
    df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    result = decode(df, tokenizer).orderBy("doc_id").collect()
    assert result[0].decoded_bytes + result[1].decoded_bytes == "a🙂".encode()
    assert [row.decoded_text.rstrip("\ufffd") for row in result] == ["a", "", "a", ""]
    assert result[2].decoded_text == "a" + "\ufffd" * 3


def test_empty_input(spark, tokenizer):
    assert decode(encode(documents(spark, []), tokenizer), tokenizer).collect() == []
