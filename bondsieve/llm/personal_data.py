"""Mask personal identifiers (PII) and the terms that could be used to re-identify them.

Every identifier detected by `identifiers` is a protected entity c with information content
IC(c) = -log p(c), of which a term t reveals PMI(c; t) = log p(c, t) / (p(c) p(t)). A term
*discloses* c if PMI / IC reaches a threshold (Sánchez and Batet, "C-sanitized", 2016). All
probabilities are relative document frequencies; c and t co-occur if one document contains both.

In every document that mentions c, each term that discloses c is generalised to a prefix, or
redacted if the prefix still discloses c. Documents without an identifier are left unchanged.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    ln,
    try_divide,
    when,
)

from bondsieve.functions.frames import with_columns, aggregate_by, make_unique_name
from bondsieve.llm.batches import to_strings
from bondsieve.llm.identifiers import Span, normalise_identifier, find_identifiers
from bondsieve.llm.workers import prepare_workers
from bondsieve.operators.skew import SaltedJoin
from bondsieve.session import get_shuffle_partitions
from bondsieve.storage.scratch import Materialized, materialize, releasing_shuffles

_WORD_PATTERN = re.compile(r"\w+")
_UNMASKED_PREFIX_LENGTH = 3
_REDACTION_MARKER = "[REDACTED]"
_TERM_BATCH_SIZE = 400_000
_COHORTS_PER_BLOCK = 128
_BYTES_PER_LOOKUP_ROW = 64
_TEXT_KEY = "unhex(md5(text))"
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "replacement": pa.string(),
        }
    )
)


@dataclass(frozen=True)
class DisclosurePolicy:
    """Criteria for deciding whether a term discloses an entity.

    The term must reveal at least `max_disclosure` of the entity's information content. Every
    document containing both counts, at any distance, with no minimum count and including duplicates.

    Any word next to an entity co-occurs with it at least once, so `discount` (just under one
    document) is subtracted from the term's document frequency and from the co-occurrence count. A
    term that occurs only with the entity still discloses it fully, while a rare word that also
    occurs elsewhere is not masked.
    """

    max_disclosure: float = 0.8
    discount: float = 0.9

    def __post_init__(self) -> None:
        if not 0 <= self.discount < 1:
            raise ValueError("the discount must be less than one document")

    def disclosure(
        self, joint_count_col: str, entity_count_col: str, total_docs: int
    ) -> Column:
        """Compute PMI / IC from the given document count columns and `with_term`."""
        conditional_prob = (col(joint_count_col) - self.discount) / (
            col("with_term") - self.discount
        )
        inverse_prior = total_docs / col(entity_count_col)
        return try_divide(ln(conditional_prob * inverse_prior), ln(inverse_prior))

    def within_reach(self, entity_count: Column, total_docs: int) -> Column:
        """Check if `with_term` is low enough for a term in all an entity's documents to disclose it."""
        # Solve the threshold inequality for `with_term` and add a margin for rounding errors.
        factor = F.pow(total_docs / entity_count, 1 - max(self.max_disclosure, 0.0))
        return col("with_term") <= (entity_count - self.discount) * factor + 1


DEFAULT_POLICY = DisclosurePolicy()


def find_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return `doc_id` and the `spans` of personal data in each document.

    Each span has a `kind`, `start`, `end` (in code points, end exclusive) and `replacement`. Spans
    are ordered by kind (email, ip, card, phone, term), then by start. Identifiers of different
    kinds may overlap. Null and empty texts have no spans, and long texts are not truncated. Rows
    with a null or duplicate id are processed and counted like any other. Empty input returns an
    empty DataFrame.
    """
    docs_with_terms, terms_col = _with_disclosing_terms(
        docs.select("doc_id", "text"), policy
    )

    @arrow_udf("array<struct<kind: string, start: int, end: int, replacement: string>>")
    def find_spans_udf(texts: pa.Array, disclosing: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_find_spans, to_strings(texts), disclosing.to_pylist())),
            _SPANS_TYPE,
        )

    return docs_with_terms.select(
        "doc_id", find_spans_udf("text", terms_col).alias("spans")
    )


def sanitise(docs: DataFrame, policy: DisclosurePolicy = DEFAULT_POLICY) -> DataFrame:
    """Return `docs` with the spans from `find_personal_data` masked. Null texts stay null.

    Identifiers that only become detectable after an adjacent span is masked are also masked.
    """
    docs_with_terms, terms_col = _with_disclosing_terms(docs, policy)

    @arrow_udf("string")
    def sanitise_udf(texts: pa.Array, disclosing: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_sanitise_text, to_strings(texts), disclosing.to_pylist())),
            pa.string(),
        )

    sanitised_text = when(col("text").isNotNull(), sanitise_udf("text", terms_col))
    return docs_with_terms.withColumn("text", sanitised_text).drop(
        *docs_with_terms.columns[len(docs.columns) :]
    )


def find_disclosures(
    docs: DataFrame, policy: DisclosurePolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one row per `entity` and disclosing `term`, with its `disclosure` score."""
    counts = _count(docs, policy)
    disclosures = _filter_disclosing_terms(
        _build_cooccurrences(counts.terms, counts.cohorts), counts.corpus, policy
    )
    return counts.entities.frame.join(disclosures, "cohort").select(
        "entity", "term", "disclosure"
    )


@dataclass(frozen=True)
class _CorpusCounts:
    """Document counts for the corpus, each entity, and each text's cohorts and rare terms.

    For each text, `terms` also holds the document frequencies of its `rarest` and `commonest`
    entities, and the number of `blocks` that its cohorts are partitioned into.
    """

    corpus: int
    entities: Materialized
    cohorts: DataFrame
    terms: DataFrame


def _with_text_key(docs: DataFrame) -> DataFrame:
    return docs.select(expr(_TEXT_KEY).alias("text_key"), "text")


def _find_texts_with_identifiers(docs: DataFrame) -> DataFrame:
    """Return each distinct `text` with an identifier, plus `text_key`, `entities` and `copies`."""
    prepare_workers(docs.sparkSession)
    matched_texts = _with_text_key(docs).mapInArrow(
        _find_mentions, "text_key binary, text string, entities array<string>"
    )
    distinct_texts = aggregate_by(
        matched_texts,
        ["text_key"],
        text="first(text)",
        entities="first(entities)",
        copies="count(*)",
    )
    with releasing_shuffles(docs.sparkSession):
        return materialize(distinct_texts).frame


def _explode_mentions(texts: DataFrame) -> DataFrame:
    return texts.selectExpr("text_key", "copies", "explode(entities) AS entity")


def _build_entity_cohorts(texts: DataFrame) -> Materialized:
    """Return each `entity` with its document frequency (`with_entity`) and its `cohort`.

    A cohort groups entities that occur in exactly the same texts. Their scores are identical, so a
    long list of addresses is joined to its terms once rather than once per address.
    """
    entities = aggregate_by(
        _explode_mentions(texts),
        ["entity"],
        with_entity="sum(copies)",
        cohort="concat(min(text_key), unhex(hex(bit_xor(xxhash64(text_key)))))",
    )
    return materialize(entities, commonest="coalesce(max(with_entity), 1)")


def _count(docs: DataFrame, policy: DisclosurePolicy) -> _CorpusCounts:
    """Compute corpus counts, pruning only terms too common to disclose any entity in their text."""
    texts = _find_texts_with_identifiers(docs)
    entities = _build_entity_cohorts(texts)
    total_docs = docs.count()
    mentions = SaltedJoin(_explode_mentions(texts), ["entity"]).join(
        entities.frame, entities.rows
    )
    cohorts = materialize(mentions.drop("entity").distinct()).frame
    text_stats = aggregate_by(
        cohorts,
        ["text_key", "copies"],
        rarest="min(with_entity)",
        commonest="max(with_entity)",
        blocks=f"ceil(count(*) / {_COHORTS_PER_BLOCK})",
    ).hint("merge")

    partial_counts = docs.select("text").mapInArrow(
        _count_terms, "term string, documents long"
    )
    term_counts = aggregate_by(partial_counts, ["term"], with_term="sum(documents)")
    rare_terms = term_counts.filter(
        policy.within_reach(lit(entities.figures["commonest"]), total_docs)
    )
    terms = texts.select("text_key", "text").mapInArrow(
        _extract_terms, "text_key binary, term string"
    )
    # The vocabulary grows with the corpus, so it is neither materialised nor broadcast.
    terms_with_counts = (
        SaltedJoin(terms, ["term"])
        .join(rare_terms, sys.maxsize)
        .join(text_stats, "text_key")
    )
    with releasing_shuffles(docs.sparkSession):
        candidate_terms = materialize(
            terms_with_counts.filter(policy.within_reach(col("commonest"), total_docs))
        )
    cohort_blocks = with_columns(
        cohorts.join(text_stats.select("text_key", "blocks"), "text_key"),
        block="pmod(xxhash64(cohort), blocks)",
    )
    return _CorpusCounts(total_docs, entities, cohort_blocks, candidate_terms.frame)


def _build_cooccurrences(terms: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return one row per (text, cohort, term). Each block of cohorts is joined in a single task."""
    join_keys = ["text_key", "block"]
    num_partitions = get_shuffle_partitions(terms.sparkSession)
    replicated_terms = terms.selectExpr(
        "text_key", "term", "with_term", "explode(sequence(0, blocks - 1)) AS block"
    )
    # The inputs are tiny relative to the join output, so Spark would otherwise coalesce the blocks.
    left, right = (
        df.repartition(num_partitions, *join_keys) for df in (replicated_terms, cohorts)
    )
    return left.join(right.hint("merge"), join_keys)


def _filter_disclosing_terms(
    cooccurrences: DataFrame, total_docs: int, policy: DisclosurePolicy
) -> DataFrame:
    group_keys = ["cohort", "term", "with_entity", "with_term"]
    candidates = cooccurrences.filter(
        policy.within_reach(col("with_entity"), total_docs)
    )
    scored = aggregate_by(candidates, group_keys, with_both="sum(copies)").select(
        "cohort",
        "term",
        policy.disclosure("with_both", "with_entity", total_docs).alias("disclosure"),
    )
    return scored.filter(col("disclosure") >= policy.max_disclosure)


def _with_disclosing_terms(
    docs: DataFrame, policy: DisclosurePolicy
) -> tuple[DataFrame, Column]:
    """Add a column of the terms that disclose each row's entities; return the DataFrame and column.

    Most terms are resolved without the co-occurrence join: either the text's own copies are enough
    for them to disclose its rarest entity, or none of its entities occurs in another text.
    """
    counts = _count(docs, policy)
    lower_bound = policy.disclosure("copies", "rarest", counts.corpus)
    is_confirmed = coalesce(lower_bound >= policy.max_disclosure, lit(False))
    unresolved_terms = counts.terms.filter(~is_confirmed).filter("commonest > copies")
    disclosing_terms = counts.terms.filter(is_confirmed).select("text_key", "term")
    disclosing_terms = disclosing_terms.union(
        _find_cross_text_disclosures(unresolved_terms, counts, policy)
    )
    terms_by_text = aggregate_by(
        disclosing_terms, ["text_key"], terms="collect_set(term)"
    )
    key_col, terms_col = (
        make_unique_name(base_name, docs.columns)
        for base_name in ("text_key", "disclosing")
    )
    lookup, size_estimate = _materialise_with_size(
        terms_by_text, "concat_ws('', terms)"
    )
    salted_join = SaltedJoin(docs.withColumn(key_col, expr(_TEXT_KEY)), [key_col])
    return salted_join.join(
        lookup.toDF(key_col, terms_col), size_estimate, "left"
    ).drop(key_col), col(terms_col)


def _find_cross_text_disclosures(
    unresolved_terms: DataFrame, counts: _CorpusCounts, policy: DisclosurePolicy
) -> DataFrame:
    """Score `unresolved_terms` across all texts and return `text_key` and `term` per disclosure.

    Such a term must co-occur with its cohort in at least two texts. Each cohort is therefore joined
    to the terms of all its texts except the one with the most blocks, where the resulting pairs are
    only looked up. This keeps the cost linear for a directory of addresses that also occur elsewhere.

    Texts are joined to disclosures on both cohort and term. Joining on cohort alone would fan out
    all the terms of a common entity, such as one in every footer, to every text that mentions it.
    """
    pair_keys = ["cohort", "term"]
    distinct_terms, size_estimate = _materialise_with_size(
        unresolved_terms.select("term").distinct(), "term"
    )
    terms = SaltedJoin(counts.terms, ["term"]).join(
        distinct_terms, size_estimate, "left_semi"
    )
    shared_cohorts = counts.cohorts.filter("with_entity > copies")
    largest_texts = aggregate_by(
        shared_cohorts, ["cohort"], fullest="max(struct(blocks, text_key, copies))"
    )
    cohorts_with_largest = SaltedJoin(shared_cohorts, ["cohort"]).join(
        largest_texts, counts.entities.rows
    )
    pairs = _build_cooccurrences(
        terms, cohorts_with_largest.filter("text_key != fullest.text_key")
    )
    pair_cols = [*pair_keys, "with_entity", "with_term"]
    lookup_pairs = pairs.select(
        *pair_cols, "fullest.text_key", "fullest.copies"
    ).distinct()
    matched_pairs = lookup_pairs.join(counts.terms, ["text_key", "term"], "left_semi")
    with releasing_shuffles(terms.sparkSession):
        cooccurrences = materialize(
            pairs.select(*matched_pairs.columns).union(matched_pairs)
        ).frame
    disclosing_pairs, size_estimate = _materialise_with_size(
        _filter_disclosing_terms(cooccurrences, counts.corpus, policy).select(
            *pair_keys
        ),
        "term",
    )
    disclosures = SaltedJoin(
        cooccurrences.select("text_key", *pair_keys), pair_keys
    ).join(disclosing_pairs, size_estimate, "left_semi")
    return disclosures.select("text_key", "term")


def _materialise_with_size(rows: DataFrame, content_expr: str) -> tuple[DataFrame, int]:
    """Materialise `rows` and estimate its size in short rows, including `content_expr` bytes."""
    with releasing_shuffles(rows.sparkSession):
        materialised = materialize(
            rows, size=f"coalesce(sum(octet_length({content_expr})), 0)"
        )
    return (
        materialised.frame,
        materialised.rows + materialised.figures["size"] // _BYTES_PER_LOOKUP_ROW,
    )


def _generalise_term(term: str) -> str:
    return f"{term[:_UNMASKED_PREFIX_LENGTH]}*"


def _words_to_terms(words: Iterable[str]) -> set[str]:
    """Return the lowercased words and their generalised forms."""
    terms = set(map(str.lower, words))
    return terms.union(map(_generalise_term, terms))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in to_strings(batch["text"]):
            counts.update(_words_to_terms(set(_WORD_PATTERN.findall(text))))
        if len(counts) >= _TERM_BATCH_SIZE:
            yield pa.record_batch(
                {"term": list(counts), "documents": list(counts.values())}
            )
            counts.clear()
    if counts:
        yield pa.record_batch(
            {"term": list(counts), "documents": list(counts.values())}
        )


def _extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms_per_text = [
            list(_words_to_terms(_WORD_PATTERN.findall(text)))
            for text in to_strings(batch["text"])
        ]
        terms = pa.array(terms_per_text, pa.list_(pa.string()))
        keys = batch["text_key"].take(terms.value_parent_indices())
        yield pa.record_batch({"text_key": keys, "term": terms.flatten()})


def _find_words_outside_spans(text: str, spans: Iterable[Span]) -> list[re.Match[str]]:
    span_mask = bytearray(len(text))
    for span in spans:
        span_mask[span.start : span.end] = b"\1" * (span.end - span.start)
    return [
        word
        for word in _WORD_PATTERN.finditer(text)
        if span_mask.find(1, *word.span()) < 0
    ]


def _find_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entities_per_text = [
            sorted(
                {normalise_identifier(text, span) for span in find_identifiers(text)}
            )
            for text in to_strings(batch["text"])
        ]
        batch_with_entities = batch.append_column(
            "entities", pa.array(entities_per_text, pa.list_(pa.string()))
        )
        yield batch_with_entities.filter(
            pa.array(map(bool, entities_per_text), pa.bool_())
        )


def _find_spans(text: str, disclosing: Collection[str] | None) -> list[Span]:
    return _add_term_spans(text, find_identifiers(text), disclosing)


def _add_term_spans(
    text: str, spans: list[Span], disclosing: Collection[str] | None
) -> list[Span]:
    if not disclosing:
        return spans
    terms = set(disclosing)
    for word in _find_words_outside_spans(text, spans):
        if (term := word[0].lower()) in terms:
            can_generalise = (
                len(term) > _UNMASKED_PREFIX_LENGTH
                and _generalise_term(term) not in terms
            )
            spans.append(
                Span(
                    "term",
                    *word.span(),
                    _generalise_term(word[0]) if can_generalise else _REDACTION_MARKER,
                )
            )
    return spans


def _find_all_identifiers(text: str) -> list[Span]:
    """Find all identifiers, including those only detectable once an adjacent one is masked.

    This must run before term masking, which could otherwise leave part of an identifier readable.
    """
    all_spans = []
    while spans := find_identifiers(text):
        all_spans += spans
        chars = list(text)
        for span in spans:
            chars[span.start : span.end] = "]" * (span.end - span.start)
        text = "".join(chars)
    return all_spans


def _sanitise_text(text: str, disclosing: Collection[str] | None) -> str:
    spans = _add_term_spans(text, _find_all_identifiers(text), disclosing)
    while spans:
        parts, pos = [], 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.start >= pos:
                parts += [text[pos : span.start], span.replacement]
            pos = max(pos, span.end)
        text = "".join([*parts, text[pos:]])
        spans = find_identifiers(text)
    return text
