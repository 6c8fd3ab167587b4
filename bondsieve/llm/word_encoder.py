"""Tokenize Arrow batches of text, using a cache to tokenize each distinct word only once."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from tokenizers import Tokenizer

from bondsieve.llm.batches import pack_binary, flatten_bytes, lengths_to_offsets

_MEMORY_BYTES = 48 << 20
_WORDS_PER_CALL = 512

_IS_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# UTF-8 lead bytes that never start whitespace. C2 and E1 to E3 can, so they are excluded.
_STARTS_WORD = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class WordEncoder:
    """Encodes word by word, giving the same ids as tokenizing whole texts without special tokens.

    Texts are split before the last whitespace character preceding each word, so this works for any
    tokenizer whose tokens never cross that boundary. Token ids are kept in a size-bounded cache.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's start offset."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = _IS_ASCII_SPACE[data[:-1]] & _STARTS_WORD[data[1:]]
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack_binary(data, word_offsets).dictionary_encode()
        id_bytes, byte_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        # The cache is copied as it grows, and Arrow's memory pool would retain every old copy.
        pa.default_memory_pool().release_unused()
        return (
            id_bytes.view("<i4"),
            byte_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's packed token ids, tokenizing and caching any cache misses."""
        while self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            # Evict the newer half, since the words seen first tend to be the most frequent.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        batch_indices = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        chunk_starts = range(0, len(new_words), _WORDS_PER_CALL)
        new_ids = [
            self._tokenize(new_words[start : start + _WORDS_PER_CALL])
            for start in chunk_starts
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self.tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pack_binary(
            np.array(encoding.ids, "<i4"), lengths_to_offsets(token_counts)
        )


@lru_cache(maxsize=1)
def encoder_for(definition: Broadcast[str]) -> WordEncoder:
    """Return the encoder for a broadcast tokenizer, cached per worker and reused across tasks."""
    return WordEncoder(definition.value)
