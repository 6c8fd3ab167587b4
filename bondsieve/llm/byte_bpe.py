"""Byte-level BPE over Arrow batches, using the tokenizers library.

The library operates on characters, so every byte is mapped to a printable code point. Decoding
reverses the mapping and concatenates all of a text's bytes before decoding them as UTF-8, because
a multi-byte character may be split across tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from bondsieve.functions.frames import make_unique_name
from bondsieve.llm.batches import (
    pack_binary,
    flatten_bytes,
    lengths_to_offsets,
    to_strings,
)
from bondsieve.llm.word_encoder import encoder_for
from bondsieve.llm.workers import prepare_workers

# Splits into contractions, words, numbers, symbols and whitespace; merges never cross a split.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
# Printable Latin-1 bytes map to themselves; the rest map to code points starting at 256.
_BYTE_TO_CODE_POINT = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE)}
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()

_ENCODED_SCHEMA = "token_ids array<int>, starts array<int>, ends array<int>"
_DECODED_SCHEMA = "decoded_bytes binary, decoded_text string"

Columns = dict[str, pa.Array]


def tokenizer_from_ranks(path: str) -> Tokenizer:
    """Build a tokenizer from a file with one base64-encoded token and its rank per line.

    Ranks become token ids. Any two tokens whose concatenation is in the vocabulary can merge, and
    merges that produce a lower-ranked token take priority.
    """
    lines = filter(None, Path(path).read_bytes().splitlines())
    ranks = {
        base64.b64decode(token)
        .decode("latin-1")
        .translate(_BYTE_TO_CODE_POINT): int(rank)
        for token, rank in map(bytes.split, lines)
    }
    merges = [
        (token[:split_pos], token[split_pos:])
        for token in sorted(ranks, key=ranks.get)
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize documents into `doc_id`, `token_ids` and per-token `starts` and `ends` offsets.

    Offsets are in code points and end-exclusive. If a character is split across tokens, each of
    them spans the whole character. Special tokens in the input are treated as plain text. Null and
    empty texts produce empty arrays. Every row is encoded independently and without truncation,
    including rows with a null or duplicate id. Empty input produces an empty result.
    """
    return _map_texts(
        docs, _Codec(docs.sparkSession, tokenizer).encode, _ENCODED_SCHEMA
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids`, adding the exact `decoded_bytes` and their `decoded_text` as columns.

    A partial character at either end, e.g. from slicing a token sequence, becomes U+FFFD in the
    text, as does a null or unknown id. A null array decodes as empty. Existing columns with
    either output name are overwritten.
    """
    codec = _Codec(encoded.sparkSession, tokenizer)

    @arrow_udf(_DECODED_SCHEMA)
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return pa.record_batch(codec.decode(token_ids)).to_struct_array()

    tmp_col = make_unique_name("decoded", encoded.columns)
    outputs = {
        field: col(tmp_col)[field] for field in ("decoded_bytes", "decoded_text")
    }
    return (
        encoded.withColumn(tmp_col, decode_udf("token_ids"))
        .withColumns(outputs)
        .drop(tmp_col)
    )


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode and then decode in a single pass, using one Python worker per task instead of two."""
    codec = _Codec(docs.sparkSession, tokenizer)

    def encode_and_decode(texts: pa.Array) -> Columns:
        encoded = codec.encode(texts)
        return encoded | codec.decode(encoded["token_ids"])

    return _map_texts(docs, encode_and_decode, f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}")


class _Codec:
    """Batch encoder and decoder. The fixed-size vocabulary is broadcast to the executors."""

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer) -> None:
        prepare_workers(spark)
        vocabulary = tokenizer.get_vocab()
        # Token bytes indexed by id; the extra last entry is the replacement for unknown ids.
        token_bytes = [_REPLACEMENT_BYTES] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            token_bytes[token_id] = token.translate(_CODE_POINT_TO_BYTE).encode(
                "latin-1"
            )
        self._spellings = spark.sparkContext.broadcast(
            pa.array(token_bytes, pa.binary())
        )
        self._definition = spark.sparkContext.broadcast(tokenizer.to_str())

    def encode(self, texts: pa.Array) -> Columns:
        token_bytes, byte_offsets = flatten_bytes(self._spellings.value)
        is_continuation = token_bytes & 0xC0 == 0x80
        chars_started = np.diff(
            lengths_to_offsets(~is_continuation)[byte_offsets]
        ).astype(np.int32)
        chars_spanned = chars_started + is_continuation[byte_offsets[:-1]]
        ids, offsets = encoder_for(self._definition).encode(texts)
        char_offsets = lengths_to_offsets(chars_started[ids]).astype(np.int32)
        ends = char_offsets[1:] - np.repeat(
            char_offsets[offsets[:-1]], np.diff(offsets)
        )
        flat = {"token_ids": ids, "starts": ends - chars_spanned[ids], "ends": ends}
        return {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in flat.items()
        }

    def decode(self, token_ids: pa.Array) -> Columns:
        unknown_id = len(self._spellings.value) - 1
        ids = token_ids.flatten().fill_null(unknown_id).to_numpy()
        lookup_ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, byte_offsets = flatten_bytes(self._spellings.value.take(lookup_ids))
        token_counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        decoded = pack_binary(data, byte_offsets[lengths_to_offsets(token_counts)])
        return {
            "decoded_bytes": decoded,
            "decoded_text": pa.array(to_strings(decoded), pa.string()),
        }


def _map_texts(
    docs: DataFrame, convert: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch["doc_id"], **convert(batch["text"])})

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(convert_batches, f"doc_id long, {schema}")
