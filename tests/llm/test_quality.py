"""Tests for quality counts against a Python reference and likelihood ratios on synthetic text."""

from __future__ import annotations

import math
import random

import pytest

from bondsieve.llm.quality import fit_log_ratios, score_quality, sample_trusted_texts
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)


def test_counts_match_reference_for_edge_cases_and_repetitive_text(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "A ",
        "é🙂 ",
        "\n",
        "\n",
        "\r\n",
        " ",
        "#|",
        "\xa0",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(150)]
    rows = [*EDGE_CASE_ROWS, *enumerate([*texts, "a a a", "a a a a", "a b a b"], 100)]
    scored = score_quality(
        with_conflicting_columns(documents(spark, rows)), [0.0]
    ).collect()
    assert sort_rows(row[:7] for row in scored) == sort_rows(
        (doc_id, *plain.quality_counts(text)) for doc_id, text in rows
    )
    assert all(row.kept is not row.base_failed and row.log_ratio == 0 for row in scored)


def test_score_is_mean_log_ratio_of_smoothed_probabilities(spark):
    trusted_df = documents(spark, [(1, "a a")])
    raw_df = documents(spark, [(1, "a a"), (2, "b")])
    buckets, prior = 4096, 2.0
    ratios = fit_log_ratios(trusted_df, raw_df, buckets, smoothing=prior / buckets)

    def log_ratio(trusted_count: int, raw_count: int) -> float:
        raw_prob = (raw_count + 1) / (4 + buckets)
        return math.log((trusted_count + prior * raw_prob) / (3 + prior) / raw_prob)

    scores = dict(score_quality(raw_df, ratios).select("doc_id", "log_ratio").collect())
    expected = {1: (2 * log_ratio(2, 2) + log_ratio(1, 1)) / 3, 2: log_ratio(0, 1)}
    assert scores == pytest.approx(expected)


def test_quality_filter_generalises_to_unlabelled_documents(spark):
    clean_rows = [(doc_id, random_text(doc_id, 400)) for doc_id in range(300)]
    noisy_rows = [
        (doc_id, random_text(doc_id, 400).replace(" ", "### "))
        for doc_id in range(300, 320)
    ]
    uppercase_rows = [
        (doc_id, random_text(doc_id, 400).upper().replace(" ", "!! "))
        for doc_id in range(320, 340)
    ]
    docs = documents(spark, clean_rows + noisy_rows + uppercase_rows)
    labels = [(doc_id, 1) for doc_id in range(150)] + [
        (0, 1),
        (300, 0),
        (301, None),
        (None, 1),
    ]
    trusted_df = sample_trusted_texts(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert trusted_df.count() == 150
    scored = score_quality(
        docs, fit_log_ratios(trusted_df, docs, buckets=4096)
    ).collect()
    assert not any(row.base_failed for row in scored)
    assert sorted(row.doc_id for row in scored if row.kept) == list(range(300))


def test_filtering_on_kept_does_not_repeat_tokenization(spark, capsys):
    score_quality(documents(spark, EDGE_CASE_ROWS), [0.0]).filter("kept").explain()
    # Once each for words, tokens and symbols.
    assert capsys.readouterr().out.count("regexp_extract_all") == 3


def test_empty_input_and_empty_trusted_corpus(spark):
    empty_df = documents(spark, [])
    assert (
        fit_log_ratios(empty_df, documents(spark, EDGE_CASE_ROWS), buckets=8)
        == [0.0] * 8
    )
    assert score_quality(empty_df, fit_log_ratios(empty_df, empty_df)).collect() == []
