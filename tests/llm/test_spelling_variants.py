"""Tests for spelling variants against a brute-force single-edit search. Misspellings are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql.functions import lit

from bondsieve.llm import spelling_variants
from bondsieve.llm.spelling_variants import (
    PartEnum,
    count_words,
    group_variants,
    extract_words,
)
from bondsieve.storage.scratch import materialize
from tests.llm import plain
from tests.llm.corpus import documents, sort_rows, random_text, with_conflicting_columns
from tests.support import run_and_list_shuffles

CONFLICTING_COLUMNS = (
    "best block crowd form head key other root signatures size tail".split()
)
SCHEMES = [PartEnum(), PartEnum(1, 6), PartEnum(2, 3), PartEnum(3, 1)]


def make_vocabulary(spark, rows):
    df = spark.createDataFrame(list(rows), "word string, n long")
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


@pytest.mark.parametrize("scheme", SCHEMES, ids=str)
def test_signatures_match_all_single_edits_with_few_false_positives(spark, scheme):
    rng = random.Random(0)
    letters = "abcdefghijklmnopqrstuvwxyzéÜ🙂"
    rows = []
    for _ in range(1500):
        word, unrelated_word = ("".join(rng.choices(letters, k=12)) for _ in range(2))
        index = rng.randrange(13)
        replacement = rng.choice(["", *letters])
        rows.append(
            (
                word,
                word[:index] + replacement + word[index + rng.randrange(2) :],
                unrelated_word,
            )
        )
    df = spark.createDataFrame(rows, "word string, edited string, stranger string")
    overlap_exprs = (
        f"avg(int(arrays_overlap({scheme.signatures('word')}, {scheme.signatures(column)})))"
        for column in ("edited", "stranger")
    )
    recall, false_positive_rate = df.selectExpr(*overlap_exprs).first()
    assert recall == 1 and false_positive_rate < 0.1


def test_block_splitting_preserves_all_pairs_in_dense_anagram_vocabulary(
    spark, either_join
):
    rng = random.Random(1)
    words = [
        "".join(word) for length in range(8) for word in product("abé", repeat=length)
    ]
    counts = {word: 2 * 10 ** rng.randrange(4) for word in rng.sample(words, 1500)}
    counts |= {"": 2, "a": 300}
    actual = group_variants(
        make_vocabulary(spark, counts.items()), block_size=12
    ).collect()
    assert sort_rows(actual) == sort_rows(plain.spelling_variants(counts))


def test_signature_self_join_reuses_shuffle(spark):
    counts = [("".join(word), 2) for word in product("abc", repeat=5)]
    scheme = PartEnum()
    signatures = f"{scheme.signatures('word')} AS signatures"
    words = materialize(
        make_vocabulary(spark, counts).selectExpr("word", "n", signatures)
    ).frame
    pairs = spelling_variants._find_similar_pairs(words, scheme, block_size=100)
    assert sum("key" in columns for columns, _ in run_and_list_shuffles(pairs)) == 1
    # Each of a word's five letters can be replaced in two ways.
    assert pairs.count() == len(counts) * 5 * 2 // 2


def test_canonical_forms_tie_breaking_and_roots_with_edge_cases(spark):
    long_word = random_text(3, 1500)
    rows = [
        ("separate", 1000),
        ("seperate", 60),
        ("seperate", 40),
        ("seperete", 10),
        ("sepereet", 1),
        ("seperata", 11),
        ("colours", 2),
        ("colour", 20),
        ("colors", 20),
        (long_word, 50),
        (long_word[:4000] + long_word[4001:], 5),
        (None, 5),
        ("separates", None),
        ("separated", 0),
    ]
    actual = group_variants(
        make_vocabulary(spark, rows), scheme=PartEnum(2, 3)
    ).collect()
    assert {row.word: row[1:] for row in actual} == {
        "separate": (None, "separate", 1000, 1, None),
        "seperate": ("separate", "separate", 100, 3, 1000),
        "seperete": ("seperate", "separate", 10, 1, 100),
        "sepereet": (None, "sepereet", 1, 0, None),
        "seperata": (None, "seperata", 11, 1, None),
        "colours": ("colors", "colors", 2, 2, 20),
        "colour": (None, "colour", 20, 1, None),
        "colors": (None, "colors", 20, 1, None),
        long_word: (None, long_word, 50, 1, None),
        long_word[:4000] + long_word[4001:]: (long_word, long_word, 5, 1, 50),
    }


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    texts = [
        None,
        "",
        "ÉCLAIRS Éclairs, éclairs3ÉCLAIRS short short",
        *["x" * 200_000] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    counts = count_words(extract_words(docs.withColumn("word", lit("own"))))
    assert dict(counts.collect()) == {"Éclairs": 3, "x" * 200_000: 2}
    assert [row.n_near for row in group_variants(counts).collect()] == [0, 0]


def test_empty_input(spark):
    assert (
        group_variants(count_words(extract_words(documents(spark, [])))).collect() == []
    )
