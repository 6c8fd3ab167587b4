"""A Bloom filter built and probed with native Spark expressions.

Each key sets four bits of one 64-bit word, so a probe is a single array lookup in generated code.
The bit array is passed to tasks as a scalar subquery. Its size scales with the key count up to a
limit. Beyond that, the false positive rate rises, but there are never false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import bitwise_not, expr, get

from bondsieve.functions.frames import aggregate_by
from bondsieve.operators.joins import key_hash
from bondsieve.storage.scratch import Materialized, materialize

FILTER_BYTES_SETTING = "spark.bondsieve.maxFilterBytes"
DEFAULT_FILTER_BYTES = 32 << 20

# Four keys per word gives a false positive rate of about 0.5%.
_KEYS_PER_WORD = 4
# Above this load, the false positive rate exceeds 50%.
_MAX_KEYS_PER_WORD = 29
_BITS_PER_KEY = 4
_WORDS_PER_PAGE = 4096


def is_selective(table: Materialized) -> bool:
    """Return whether the largest allowed filter would reject most keys absent from `table`."""
    return table.rows <= _MAX_KEYS_PER_WORD * _get_max_words(table.frame.sparkSession)


def might_contain(table: Materialized, keys: Sequence[str]) -> Column:
    """Build a predicate that tests whether a row's `keys` are in `table`, with few false positives.

    The result is never null. As in `joins.join_on`, matching is null-safe and 0.0 equals -0.0.
    """
    return might_contain_hash(table, keys, key_hash(table.frame, keys))


def might_contain_hash(
    table: Materialized, keys: Sequence[str], hash_expr: str
) -> Column:
    """Like `might_contain`, but probe with `hash_expr`, the row's `key_hash` typed for `table`."""
    spark = table.frame.sparkSession
    size = max(1, min(math.ceil(table.rows / _KEYS_PER_WORD), _get_max_words(spark)))
    hashes = table.frame.selectExpr(f"{key_hash(table.frame, keys)} AS digest")
    bit_masks = hashes.selectExpr(
        f"{_word_index_sql('digest', size)} AS word",
        f"{_bit_mask_sql('digest')} AS bits",
    )
    zero_words = spark.range(size).selectExpr("INT(id)", "0L")
    words = aggregate_by(bit_masks.union(zero_words), ["word"], bits="bit_or(bits)")
    pages = aggregate_by(
        words,
        [f"word DIV {_WORDS_PER_PAGE} AS page"],
        bits=_collect_sorted_bits_sql("word"),
    )
    bit_array = materialize(
        aggregate_by(pages, [], bits=f"flatten({_collect_sorted_bits_sql('page')})")
    ).frame
    word = get(bit_array.scalar(), expr(_word_index_sql(hash_expr, size)))
    return bitwise_not(word).bitwiseAND(expr(_bit_mask_sql(hash_expr))) == 0


def _word_index_sql(hash_expr: str, size: int) -> str:
    return f"INT(pmod(shiftright({hash_expr}, {6 * _BITS_PER_KEY}), {size}))"


def _bit_mask_sql(hash_expr: str) -> str:
    return " | ".join(
        f"shiftleft(1L, INT(shiftright({hash_expr}, {6 * bit}) & 63))"
        for bit in range(_BITS_PER_KEY)
    )


def _get_max_words(spark: SparkSession) -> int:
    return int(spark.conf.get(FILTER_BYTES_SETTING, str(DEFAULT_FILTER_BYTES))) // 8


def _collect_sorted_bits_sql(sort_column: str) -> str:
    return f"sort_array(collect_list(struct({sort_column}, bits))).bits"
