"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bondsieve.llm.identifiers import find_identifiers
from bondsieve.llm.personal_data import (
    DisclosurePolicy,
    find_disclosures,
    find_personal_data,
    sanitise,
)
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import settings as session_settings

FRAGMENTS = [
    *"@.-_+ (é٣a01",
    "256",
    "a@b.c",
    "1.2.3",
    "0007",
    "4111 1111 1111 1111",
    "+1 555 0100",
]

MENTION_DOCS = [
    (0, "Zyxby the beekeeper wrote from zb@example.org today"),
    (1, "ask ZYXBY, the beekeeper, at ZB@example.org"),
    (2, f"zb@example.org is Zyxby the beekeeper {'and so on ' * 9}says Zyxby"),
]
DUPLICATE_DOCS = [
    (doc_id, "Quorn may be reached on +1 555 010 0199") for doc_id in range(3, 8)
]
BACKGROUND_DOCS = [
    (n, f"ask at the beech: {n} is from today and so on, I wrote") for n in range(8, 99)
]
CORPUS = [
    *MENTION_DOCS,
    *DUPLICATE_DOCS,
    *BACKGROUND_DOCS,
    (99, "Zyxby is also a village"),
]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_patterns(text):
    assert [span[:3] for span in find_identifiers(text)] == plain.identifier_spans(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "@a", "@a.b ", "1.", "+1 ", "9" * 5000 + "."]
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_identifiers(unit * (300_000 // len(unit)) + " @")
    assert time.process_time() - start_time < 3


def test_disclosure_is_fraction_of_entity_information_revealed_by_term(spark):
    actual = {
        row[:2]: row.disclosure
        for row in find_disclosures(documents(spark, CORPUS)).collect()
    }
    name_score = math.log((3 - 0.9) / (4 - 0.9) / (3 / 100)) / -math.log(3 / 100)
    email_only_terms = "beekeeper says say* zb zb* example exa* org org*".split()
    email_scores = dict.fromkeys(email_only_terms, 1.0) | {
        "zyxby": name_score,
        "zyx*": name_score,
    }
    phone_terms = "quorn quo* may may* be be* reached rea* 1 1* 555 555* 010 010* 0199 019*".split()
    assert actual == pytest.approx(
        {("email:zb@example.org", term): score for term, score in email_scores.items()}
        | {("phone:15550100199", term): 1.0 for term in phone_terms}
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_generalises_or_redacts_disclosing_terms_in_documents_with_entity(
    spark, broadcast_rows
):
    docs = with_conflicting_columns(documents(spark, CORPUS))
    with session_settings(spark, {"spark.bondsieve.maxBroadcastRows": broadcast_rows}):
        masked_df = sanitise(docs)
    assert masked_df.columns == docs.columns
    assert dict(masked_df.select("doc_id", "text").collect()) == {
        **dict(CORPUS),
        **{doc_id: f"{'[REDACTED] ' * 4}on [PHONE]" for doc_id, _ in DUPLICATE_DOCS},
        0: "[REDACTED] the bee* wrote from [EMAIL] today",
        1: "ask [REDACTED], the bee*, at [EMAIL]",
        2: f"[EMAIL] is [REDACTED] the bee* {'and so on ' * 9}[REDACTED] [REDACTED]",
    }


def test_masks_name_next_to_unique_email_and_in_shared_signature(spark):
    # The names and email addresses are synthetic.
    filler = "and so on " * 4
    signature_rows = [
        (100 + n, f"{n} {filler}Vexley vx@example.net") for n in range(8, 11)
    ]
    rows = [*BACKGROUND_DOCS, (0, "ask Jorvik at jk@example.org"), *signature_rows]
    masked = dict(sanitise(documents(spark, rows)).collect())
    assert masked[0] == "ask [REDACTED] at [EMAIL]"
    assert all(
        masked[doc_id].endswith(f"{filler}[REDACTED] [EMAIL]")
        for doc_id, _ in signature_rows
    )
    assert all(masked[doc_id] == text for doc_id, text in BACKGROUND_DOCS)


def test_masks_name_regardless_of_distance_from_email(spark):
    # The byline and email address are synthetic.
    body = "and so on " * 30
    rows = [
        *BACKGROUND_DOCS,
        (0, f"Jorvik {body}jk@example.org"),
        (1, f"Jorvik wrote {body}jk@example.org"),
    ]
    masked = dict(sanitise(documents(spark, rows)).collect())
    assert masked[0] == f"[REDACTED] {body}[EMAIL]"
    assert masked[1] == f"[REDACTED] wrote {body}[EMAIL]"


@pytest.mark.usefixtures("either_join")
def test_disclosures_match_brute_force_document_cooccurrence(spark):
    # The words and email addresses are synthetic.
    rng, texts = random.Random(0), ["w1 w59 a@x.y b@x.y c@x.y"]
    words, weights = [f"w{n}" for n in range(150)], [1 / n for n in range(1, 151)]
    for _ in range(120):
        addresses = [f"w{rng.randrange(40)}@x.y" for _ in range(rng.randrange(3))]
        text = " ".join(rng.choices(words, weights, k=8) + addresses)
        texts += [text] * rng.choice([1, 1, 4])
    entity_counts = Counter()
    term_counts = Counter()
    pair_counts = Counter()
    for text in texts:
        entities = {f"email:{word}" for word in text.split() if "@" in word}
        terms = {
            term for word in re.findall(r"\w+", text) for term in (word, f"{word[:3]}*")
        }
        entity_counts.update(entities)
        term_counts.update(terms)
        pair_counts.update(product(entities, terms))
    scores = {
        (entity, term): 1
        + math.log(
            (pair_count - 0.9) / (term_counts[term] - 0.9),
            len(texts) / entity_counts[entity],
        )
        for (entity, term), pair_count in pair_counts.items()
    }
    expected = {
        pair: score
        for pair, score in scores.items()
        if score >= DisclosurePolicy().max_disclosure
    }
    assert 0 < len(expected) < len(scores)
    actual = find_disclosures(documents(spark, enumerate(texts))).collect()
    assert {row[:2]: row.disclosure for row in actual} == pytest.approx(expected)
    for doc_id, spans in find_personal_data(
        documents(spark, enumerate(texts))
    ).collect():
        words = texts[doc_id].split()
        assert [
            texts[doc_id][span.start : span.end]
            for span in spans
            if span.kind == "term"
        ] == [
            word
            for word in words
            if any((f"email:{other}", word) in expected for other in words)
        ]


def test_masks_names_and_preserves_rare_words_on_directory_page(spark):
    # The members and email addresses are synthetic. Each member also has a separate page.
    entries = [f"Name{i} m{i}@example.org" for i in range(20_000)]
    other_texts = (
        [f"Mail {entry}" for entry in entries] + ["Mail the roster"] * 3 + ["the Name7"]
    )
    docs = documents(
        spark, enumerate([f"the roster {' '.join(entries)}", *other_texts])
    )
    masked = dict(sanitise(docs).collect())
    assert masked[0] == f"the roster{' Nam* [EMAIL]' * 20_000}"
    assert set(map(masked.get, range(1, 20_001))) == {"Mail Nam* [EMAIL]"}


def test_masks_overlapping_and_adjacent_identifiers(spark):
    rows = [
        (1, "root@10.0.0.1!"),
        (2, "10.0.0.1 4111 1111 1111 1111"),
        (3, None),
        (4, ""),
    ]
    masked = dict(sanitise(documents(spark, rows)).collect())
    assert masked == {1: "[EMAIL]!", 2: "[IP] [CARD]", 3: None, 4: ""}


def test_spans_match_reference_for_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, "🙂 a@b.cc"),
        (30, "x " * 100_000 + "1.2.3.4 +49 30 123456"),
    ]
    actual = find_personal_data(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert sort_rows(
        (doc_id, [span[:3] for span in spans]) for doc_id, spans in actual
    ) == sort_rows((doc_id, plain.identifier_spans(text)) for doc_id, text in rows)


def test_empty_input_and_entity_in_every_document(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
    assert (
        find_disclosures(
            documents(spark, [(1, "x a@b.c y"), (2, "x a@b.c z")])
        ).collect()
        == []
    )
