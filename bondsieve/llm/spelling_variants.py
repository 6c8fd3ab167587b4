"""Group the misspellings in a corpus under their canonical forms, without a dictionary.

Two words are *similar* if their edit distance is 1 (one insertion, deletion or substitution).
Encoded as binary vectors with a bit for "has an i-th occurrence of letter c", similar words differ
in at most two bits. PartEnum (Arasu, Ganti and Kaushik, 2006) guarantees that such vectors share a
signature, so an equi-join on signatures finds every similar pair. The candidate pairs are then
verified by edit distance.

Anagrams share all signatures and are common in small alphabets, so words are compared only within
*blocks*. Oversized blocks are split, using the fact that one edit leaves either the first or the
second half of the letters unchanged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    regexp_extract_all,
    translate,
)

from bondsieve.functions.frames import with_columns, let, aggregate_by
from bondsieve.operators.pointers import follow_pointers
from bondsieve.operators.skew import SaltedJoin
from bondsieve.storage.scratch import Materialized, materialize, releasing_shuffles

LATIN_LETTERS = r"A-Za-zÀ-ÿ"

_MAX_DIFFERING_BITS = 2
# Within a block, the shorter word of a pair has `size` letters, of which the first `head` and the
# last `tail` are unchanged by the edit.
_BLOCK_KEY = "xxhash64(size, head, tail, left(word, head), right(word, tail))"
_UNFIXED_LENGTH = "(size - head - tail)"
_SUB_BLOCKS = f"""array(struct(head, tail + {_UNFIXED_LENGTH} - int({_UNFIXED_LENGTH} DIV 2) AS tail),
                    struct(head + int({_UNFIXED_LENGTH} DIV 2) AS head, tail))"""


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme that hash-partitions bits into `groups` groups of `parts` partitions each.

    For two similar vectors, some group has at most an even share of the differing bits, which
    affect at most that many of its partitions. Each way of omitting that many partitions from a
    group therefore gives one signature. More partitions mean more signatures and fewer false
    positives.
    """

    groups: int = 1
    parts: int = 4

    def __post_init__(self) -> None:
        if self.groups < 1 or self.parts <= self._left_out:
            raise ValueError("a signature needs at least one part of one group")

    def signatures(self, word: str) -> str:
        """Return a SQL expression for the array of a word's signatures."""
        bits_sql = f"""flatten(transform(array_distinct(split({word}, '')), letter -> transform(
            sequence(1, length({word}) - length(replace({word}, letter))),
            occurrence -> xxhash64(letter, occurrence))))"""
        num_parts = self.groups * self.parts
        digests_sql = f"""transform(sequence(0, {num_parts - 1}), part -> aggregate(
            bits, 0L, (digest, bit) -> IF(pmod(bit, {num_parts}) = part, digest ^ bit, digest)))"""
        hash_args = (
            ", ".join(f"{part}, digests[{part}]" for part in subset)
            for subset in self._choices
        )
        array_sql = f"array({', '.join(f'xxhash64({args})' for args in hash_args)})"
        return let(
            "digests",
            let("bits", f"IF({word} = '', array(), {bits_sql})", digests_sql),
            array_sql,
        )

    @property
    def enough_for_one_bit(self) -> list[int]:
        """Indices of a few signatures, at least one of which is unaffected by any one-bit change."""
        indices = []
        common_parts = set(range(self.groups * self.parts))
        while common_parts:
            overlaps = [
                len(common_parts.intersection(subset)) for subset in self._choices
            ]
            indices.append(overlaps.index(min(overlaps)))
            common_parts.intersection_update(self._choices[indices[-1]])
        return indices

    @property
    def _choices(self) -> list[tuple[int, ...]]:
        """The partitions included in each signature."""
        return [
            subset
            for start in range(0, self.groups * self.parts, self.parts)
            for subset in combinations(
                range(start, start + self.parts), self.parts - self._left_out
            )
        ]

    @property
    def _left_out(self) -> int:
        return math.ceil((_MAX_DIFFERING_BITS + 1) / self.groups) - 1


DEFAULT_SCHEME = PartEnum()


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return a `doc_id`, `word` row for each maximal run of at least `min_length` letters.

    `letters` is the body of a regex character class. Only A-Z are lowercased, and texts are never
    truncated. Null and empty texts produce no words; duplicate rows produce duplicate words.
    """
    tokens = regexp_extract_all("text", lit(f"[{letters}]{{{min_length},}}"), 0)
    words = docs.select("doc_id", explode(tokens).alias("word"))
    return words.withColumn("word", translate("word", ascii_uppercase, ascii_lowercase))


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Build the vocabulary: each `word` meeting `min_length` and `min_count`, with its count `n`."""
    counts = aggregate_by(
        words.filter(length("word") >= min_length), ["word"], n="count(*)"
    )
    return counts.filter(col("n") >= min_count)


def group_variants(
    vocabulary: DataFrame,
    min_ratio: int = 10,
    scheme: PartEnum = DEFAULT_SCHEME,
    block_size: int = 128,
) -> DataFrame:
    """Map each `word` in a vocabulary with counts `n` to its canonical `form` and its `root`.

    The form is the most frequent similar word if that is at least `min_ratio` times as frequent,
    and null otherwise; ties go to the smaller word in code point order. The root is the end of the
    chain of forms, or the word itself if it has no form. `n_near` is the number of similar words,
    and `form_n` is the form's count. Neither `scheme` nor `block_size`, the maximum number of words
    compared in a block, affects the result.

    Rows with a null word or without a positive count are ignored, and counts of duplicate words are
    summed. Words may be empty or of any length. Other columns are dropped. Empty input gives empty
    output.
    """
    if min_ratio <= 1:
        raise ValueError("a form must be more frequent than its variants")
    valid_words = vocabulary.filter("word IS NOT NULL AND n > 0")
    with_signatures = with_columns(
        aggregate_by(valid_words, ["word"], n="sum(n)"),
        signatures=scheme.signatures("word"),
    )
    with releasing_shuffles(vocabulary.sparkSession):
        words = materialize(with_signatures).frame
        forms = materialize(
            _select_canonical_forms(
                words, _find_similar_pairs(words, scheme, block_size), min_ratio
            )
        ).frame
    pointers = forms.filter("form IS NOT NULL").selectExpr(
        "word AS node", "form AS target"
    )
    roots = follow_pointers(pointers, []).selectExpr("node AS word", "target")
    return forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(target, word) AS root", "n", "n_near", "form_n"
    )


def _select_canonical_forms(
    words: DataFrame, pairs: DataFrame, min_ratio: int
) -> DataFrame:
    """Return each word's `n`, `n_near`, `form` and `form_n`, given the similar `pairs`."""
    symmetric_pairs = pairs.selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
    )
    neighbours = aggregate_by(
        symmetric_pairs,
        ["word"],
        n_near="count(*)",
        best="min(struct(-other_n AS rarity, other))",
    )
    has_form = f"-best.rarity >= {min_ratio} * n"
    return words.join(neighbours, "word", "left").selectExpr(
        "word",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"IF({has_form}, best.other, NULL) AS form",
        f"IF({has_form}, -best.rarity, NULL) AS form_n",
    )


def _find_similar_pairs(
    words: DataFrame, scheme: PartEnum, block_size: int
) -> DataFrame:
    """Self-join on `signatures` to find distinct similar pairs (`word`, `n`, `other`, `other_n`)."""
    # A longer word differs from its matches in only one bit, so it needs fewer signatures.
    one_bit_signatures = ", ".join(
        f"signatures[{i}]" for i in scheme.enough_for_one_bit
    )
    keyed = with_columns(
        _assign_blocks(words, block_size),
        longer="length(word) > size",
        signature=f"explode(IF(length(word) > size, array({one_bit_signatures}), signatures))",
    ).selectExpr("block ^ signature AS key", "word", "n", "longer")
    # Both sides of the self-join reuse one shuffle, provided neither is renamed or filtered separately.
    candidates = keyed.alias("one").join(keyed.alias("two").hint("merge"), "key")
    is_ordered = (
        "IF(two.longer, NOT one.longer, NOT one.longer AND one.word < two.word)"
    )
    pairs = candidates.filter(
        f"{is_ordered} AND levenshtein(one.word, two.word, 1) = 1"
    )
    return pairs.selectExpr(
        "one.word", "one.n", "two.word AS other", "two.n AS other_n"
    ).distinct()


def _assign_blocks(words: DataFrame, block_size: int) -> DataFrame:
    """Return one row per word and `block`, such that any two similar words share a block."""
    with_sizes = words.selectExpr(
        "*", "explode(array(length(word), length(word) - 1)) AS size"
    )
    assignments = pending = with_columns(
        with_columns(with_sizes, head="0", tail="0"), block=_BLOCK_KEY
    )
    while (oversized := _find_oversized_blocks(pending, block_size)).rows:
        assignments = _split_oversized_blocks(assignments, oversized, "left")
        pending = _split_oversized_blocks(pending, oversized, "inner")
    return assignments


def _find_oversized_blocks(assignments: DataFrame, block_size: int) -> Materialized:
    sizes = aggregate_by(
        assignments.filter(f"{_UNFIXED_LENGTH} > 1"), ["block"], crowd="count(*)"
    )
    return materialize(sizes.filter(col("crowd") > block_size))


def _split_oversized_blocks(
    assignments: DataFrame, oversized: Materialized, how: str
) -> DataFrame:
    joined = SaltedJoin(assignments, ["block"]).join(
        oversized.frame, oversized.rows, how
    )
    split_sql = f"inline(IF(crowd IS NULL, array(struct(head, tail)), {_SUB_BLOCKS}))"
    return with_columns(
        joined.selectExpr("* EXCEPT (head, tail, crowd)", split_sql), block=_BLOCK_KEY
    )
