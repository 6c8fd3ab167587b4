"""SentencePiece encoding and decoding, with each piece mapped to its span in the original text.

Ids and decoded texts match the sentencepiece library exactly. Spans allow labels on the raw text,
such as personal data or answers, to be aligned with tokens even when normalisation changes the
text length. No shuffle is needed, and the fixed-size model is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from bondsieve.llm.batches import lengths_to_offsets, to_utf8
from bondsieve.llm.piece_model import PieceModel
from bondsieve.llm.workers import prepare_workers

_ENCODED_SCHEMA = (
    "doc_id long, token_ids array<int>, starts array<int>, ends array<int>"
)


def encode(docs: DataFrame, model_path: str, add_end: bool = False) -> DataFrame:
    """Return `doc_id`, `token_ids` and each piece's UTF-8 byte offsets as `starts` and `ends`.

    Spans are ordered, end-exclusive and non-overlapping. If one character or character map rule
    produces several pieces, the last gets the span and the others get empty spans. The dummy space
    added by the model and the EOS id appended by `add_end` also have empty spans.

    Null and empty texts produce no pieces other than the optional EOS id. Texts are not truncated,
    and invalid UTF-8 bytes are treated as U+FFFD. Each row is encoded independently, including rows
    with a null or duplicate id. There is no sampling, and merge ties are broken left to right.
    Other columns are dropped, and empty input returns an empty DataFrame.
    """
    return _encode(docs, model_path, add_end, and_decode=False)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode `token_ids` into a `decoded_text` column, replacing any existing column of that name.

    The result is the normalised text, which may differ from the original. Control ids produce no
    text, null or unknown ids produce the model's unknown-piece placeholder, and a null array is
    treated as empty.
    """
    model_broadcast = _share(encoded.sparkSession, Path(model_path).read_bytes())

    @arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return _decode_batch(_get_cached_model(model_broadcast), token_ids)

    return encoded.withColumn("decoded_text", decode_udf("token_ids"))


def round_trip(docs: DataFrame, model_path: str, add_end: bool = False) -> DataFrame:
    """Run `encode` and `decode` in a single pass, using one Python worker per task instead of two."""
    return _encode(docs, model_path, add_end, and_decode=True)


def _encode(
    docs: DataFrame, model_path: str, add_end: bool, and_decode: bool
) -> DataFrame:
    model_proto = Path(model_path).read_bytes()
    eos_ids = (
        [SentencePieceProcessor(model_proto=model_proto).eos_id()] if add_end else []
    )
    if eos_ids == [-1]:
        raise ValueError(f"{model_path} has no end id")
    model_broadcast = _share(docs.sparkSession, model_proto)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = _encode_batch(
                _get_cached_model(model_broadcast), batch["text"], eos_ids
            )
            if and_decode:
                columns["decoded_text"] = _decode_batch(
                    _get_cached_model(model_broadcast), columns["token_ids"]
                )
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = (
        f"{_ENCODED_SCHEMA}, decoded_text string" if and_decode else _ENCODED_SCHEMA
    )
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, schema
    )


def _share(spark: SparkSession, model_proto: bytes) -> Broadcast[bytes]:
    prepare_workers(spark)
    return spark.sparkContext.broadcast(model_proto)


@lru_cache(maxsize=1)
def _get_cached_model(shared: Broadcast[bytes]) -> PieceModel:
    """Load the broadcast model, caching it per worker for reuse across tasks."""
    return PieceModel(shared.value)


def _encode_batch(
    model: PieceModel, texts: pa.Array, eos_ids: Sequence[int]
) -> dict[str, pa.Array]:
    ids, starts, ends = [], [], []
    for text in to_utf8(texts).to_pylist():
        piece_ids, offsets = model.encode(text)
        eos_offsets = [len(text)] * len(eos_ids)
        ids.append(
            np.concatenate([piece_ids, eos_ids], dtype=np.int32, casting="unsafe")
        )
        starts.append(
            np.concatenate(
                [offsets[:-1], eos_offsets], dtype=np.int32, casting="unsafe"
            )
        )
        ends.append(
            np.concatenate([offsets[1:], eos_offsets], dtype=np.int32, casting="unsafe")
        )
    columns = {"token_ids": ids, "starts": starts, "ends": ends}
    return {
        name: pa.array(rows, pa.list_(pa.int32())) for name, rows in columns.items()
    }


def _decode_batch(model: PieceModel, token_ids: pa.Array) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    offsets = lengths_to_offsets(
        pc.list_value_length(token_ids).fill_null(0).to_numpy()
    )
    return pa.array(
        [model.decode(ids[start:end]) for start, end in pairwise(offsets)], pa.string()
    )
