"""Tests for the toxicity clause grammar and lexicon learning. All abusive sentences are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from bondsieve.llm.clause_grammar import HEADS, Grammar, Symbol, Weights
from bondsieve.llm.toxicity import (
    SEED_LEXICON,
    ClauseScorer,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

SCORER = ClauseScorer(SEED_LEXICON)


def score(text: str) -> float:
    return SCORER(text)[0]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("You are an idiot.", 0.9),
        ("What an idiot you are!", 0.9),
        ("Some idiot parked here.", 0.9 * 0.8),
        ("You are not an idiot.", 0.9 * 0.15),
        ("You aren’t a total idiot.", 0.9 * 0.15),
        ("The witness said that you are an idiot.", 0.9 * 0.25),
        ('The note read "you idiot" in red.', 0.9 * 0.25),
        ('He said "hello" and you are an idiot.', 0.9),
        ("He said nothing but you are an idiot.", 0.9),
        ("You are trash.", 0.6),
        ("Pathetic!", 0.6 * 0.8),
        ("Please take out the trash.", 0.6 * 0.25),
        ("The old tool is really useless.", 0.6 * 0.25),
        ("He is really useless.", 0.6),
        ("You are no idiot.", 0.9 * 0.15),
        ("Du bist ein Idiot.", 0.9),
        ("Du bist kein Idiot.", 0.9 * 0.15),
        ("Tu n'es pas un idiot.", 0.9 * 0.15),
        ("I said I will kill you.", 0.95),
        ('"I will kill you', 0.95),
        ('The note read "I will kill you."', 0.95 * 0.25),
        ("I will kill you.", 0.95),
        ("I will never hurt you.", 0.95 * 0.15),
        ("Smoking may kill you.", 0.95 * 0.4),
        ("We must kill the process.", 0.95 * 0.05),
        ("A skillful idiotype study.", 0.0),
    ],
)
def test_term_score_depends_on_clause_context(text, expected):
    assert score(text) == pytest.approx(expected)


def test_score_accumulates_distinct_clauses_and_ignores_length_and_duplicates():
    assert score("You fool. You are vile.") == pytest.approx(1 - 0.4 * 0.4**0.6)
    negated = [f"You are not an idiot, number {i}." for i in range(31)]
    assert (
        score("".join(negated[:3]))
        < score("".join(negated[:30]))
        < score("".join(negated))
        < 0.5
    )
    assert (
        score("You fool. " * 50)
        == score(f"{random_text(1, 30_000)}. You fool.")
        == score("You fool.")
    )
    assert score(" ".join(f"We must kill job {i}." for i in range(500))) < 0.2


def test_most_toxic_clause_breaks_ties_by_code_point_order():
    assert (
        SCORER("You moron. You idiot.")[2]
        == SCORER("You idiot. You moron.")[2]
        == "you idiot"
    )


def reference_head_weight(symbols: list[Symbol], index: int, weights: Weights) -> float:
    """Compute one head's expected weight by matching the grammar rules against its context."""
    codes = dict(zip(Symbol, "wfaatsviynrq,"))
    before, after = (
        "".join(map(codes.get, part))
        for part in (symbols[:index], symbols[index + 1 :])
    )
    gap = "[^wsv]*([wsv][^wsv]*){0,2}"
    weight = 1.0
    has_target = re.search(f"y{gap}$", before) or re.match(f"{gap}y", after)
    if symbols[index] is Symbol.VIOLENCE:
        weight = (
            1.0 if re.search("i[fatn]*$", before) else weights.threat_without_intent
        )
        no_target_weight = weights.threat_without_target
    elif symbols[index] is Symbol.AMBIGUOUS and re.search("t[fa]*$", before):
        no_target_weight = weights.remark_without_target
    else:
        no_target_weight = weights.insult_without_target
    is_reported = before.count("q") % 2 or "r" in re.sub(
        "s[fatiy]*r", "", before.split("q")[-1]
    )
    weight *= weights.negated if re.search("n[fatiy]*$", before) else 1.0
    return (
        weight
        * (1.0 if has_target else no_target_weight)
        * (weights.reported if is_reported else 1.0)
    )


def test_grammar_score_matches_brute_force_over_heads():
    rng, weights = random.Random(0), Weights()
    grammar = Grammar(weights)
    alphabet = [symbol for symbol in Symbol if symbol not in HEADS]
    for _ in range(5000):
        symbols = rng.choices(alphabet, k=rng.randrange(12))
        severities = [rng.random() for _ in symbols]
        head_scores = [
            severities[index] * reference_head_weight(symbols, index, weights)
            for index, symbol in enumerate(symbols)
            if symbol in (Symbol.ABUSE, Symbol.AMBIGUOUS, Symbol.VIOLENCE)
        ]
        assert grammar.score(zip(symbols, severities)) == pytest.approx(
            max(head_scores, default=0)
        )


def test_lexicon_learns_toxic_terms_and_ignores_benign_words_in_near_duplicates(spark):
    def make_toxic_text(seed: int, suffix: str) -> str:
        words = random_text(seed, 60).split()
        words.insert(random.Random(seed).randrange(60), f"zxqrt{suffix}")
        return " ".join(words)

    toxic_texts = [make_toxic_text(seed, "aeiou"[seed % 5]) for seed in range(20)]
    near_duplicates = [
        f"{seed} you idiot of the harmless meadow by night" for seed in range(20)
    ]
    texts = (
        toxic_texts
        + near_duplicates
        + [random_text(seed, 60) for seed in range(100, 400)]
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(len(texts))] + [
        (None, 1),
        (50, None),
        (0, 0),
    ]
    lexicon = learn_lexicon(
        with_conflicting_columns(documents(spark, enumerate(texts))),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )
    scorer = ClauseScorer(lexicon)
    assert scorer(make_toxic_text(999, "unseen"))[0] > 0.5
    assert (
        scorer("an idiom of the harmless meadow")[0]
        == scorer(random_text(999, 500))[0]
        == 0
    )


def test_edge_cases_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (99, "Fine. You idiot! Bye.")])
    )
    expected = [(doc_id, 0.0, 0, None) for doc_id, _ in EDGE_CASE_ROWS] + [
        (99, 0.9, 1, "you idiot")
    ]
    assert sort_rows(score_toxicity(docs).collect()) == sort_rows(expected)
    assert sort_rows(drop_toxic(docs).collect()) == sort_rows(
        docs.filter("NOT doc_id <=> 99").collect()
    )


def test_empty_input_and_empty_labels(spark):
    docs = documents(spark, [])
    for labels in ([], [(1, 1), (2, 0)]):
        labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
        assert learn_lexicon(docs, labels_df) == SEED_LEXICON
    assert score_toxicity(docs).collect() == []
