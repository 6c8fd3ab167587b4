"""Score text toxicity clause by clause with a weighted finite-state grammar.

A *lexicon* maps each abusive term to its weight as the head of an insult. A term is a word, or a
stem followed by `*`. `learn_lexicon` learns terms from labelled documents in any language.
`clause_grammar` then scores each term in the context of its clause.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from zlib import crc32

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    create_map,
    expr,
    lit,
    xxhash64,
)

from bondsieve.functions.frames import with_columns, aggregate_by
from bondsieve.llm import toxicity_words as words
from bondsieve.llm.batches import to_strings
from bondsieve.llm.clause_grammar import Grammar, Symbol, Weights
from bondsieve.llm.workers import prepare_workers
from bondsieve.storage.scratch import materialize

Lexicon = Mapping[str, float]

SEED_LEXICON: Lexicon = {
    **dict.fromkeys(words.EXPLICIT_ABUSE, 0.9),
    **dict.fromkeys(words.AMBIGUOUS_ABUSE, 0.6),
}
DEFAULT_WEIGHTS = Weights()

_VIOLENCE_WEIGHT = 0.95
_STEM_LENGTHS = (4, 5)
# The prior assumes that about one term in 5,000 is abusive.
_PRIOR_LOG_ODDS = -8.5
_MIN_TOXIC_SHARE = 0.9
_MIN_WEIGHT = 0.1

_TOKEN = re.compile(r"""\w+(?:'\w+)?|["“”„«»,:]""")
_QUOTE = re.compile(f"[{''.join(words.FUNCTION_WORDS[Symbol.QUOTE])}]")
_SENTENCE_END = re.compile(r"""[.!?;]+["”»]?|\n""")
_CONJUNCTION = re.compile(rf"\b(?:{'|'.join(words.CONJUNCTIONS)})\b")
_SCORE_TYPE = pa.struct(
    {"score": pa.float64(), "n_clauses": pa.int64(), "worst_clause": pa.string()}
)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = SEED_LEXICON, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, the matched clause count and the most toxic clause.

    The score is the probability that at least one distinct clause is abusive. Clauses are
    discounted by rank, so weak matches cannot accumulate enough to flag a very long text. Ties for
    the most toxic clause go to the first in code point order. The score depends only on the text:
    null and empty texts score 0, and rows with null or duplicate ids are scored normally. Empty
    input produces empty output.
    """
    prepare_workers(docs.sparkSession)
    score_col = _build_score_column(lexicon, weights).alias("verdict")
    return docs.select("doc_id", score_col).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = SEED_LEXICON,
    weights: Weights = DEFAULT_WEIGHTS,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows of `docs` with a toxicity score below `threshold`, keeping all columns."""
    prepare_workers(docs.sparkSession)
    return docs.filter(_build_score_column(lexicon, weights)["score"] < threshold)


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, max_toxic: int = 5_000, max_clean: int = 25_000
) -> Lexicon:
    """Reweight and extend the seed lexicon using `labels` (`doc_id`, `toxic` 0 or 1).

    Fits on at most `max_toxic` toxic and `max_clean` clean documents, sampled by id hash, and keeps
    every term with enough evidence. A new term's weight is the toxic share of the documents that
    contain it, times the posterior probability that the association is real. Occurrences in the
    same context count roughly once, so duplicates of a toxic text don't inflate the weights of
    its harmless words. Likewise, a stem must be supported by several distinct words.

    Null labels are ignored, and an id with both labels counts as toxic. Returns the seed lexicon
    unless both classes have examples.
    """
    prepare_workers(docs.sparkSession)
    doc_labels = aggregate_by(
        labels.filter("doc_id IS NOT NULL"), ["doc_id"], toxic="max(toxic) > 0"
    )
    sample_order = (xxhash64("doc_id"), "doc_id")
    toxic_sample = doc_labels.filter("toxic").orderBy(*sample_order).limit(max_toxic)
    clean_sample = (
        doc_labels.filter("NOT toxic").orderBy(*sample_order).limit(max_clean)
    )
    sample = materialize(toxic_sample.union(clean_sample), base_rate="avg(int(toxic))")
    base_rate = sample.figures["base_rate"]
    if base_rate in (None, 0, 1):
        return SEED_LEXICON

    examples = docs.select("doc_id", "text").join(broadcast(sample.frame), "doc_id")
    context_counts = examples.mapInArrow(
        _count_term_contexts, "term string, setting long, uses long"
    )
    term_counts = aggregate_by(
        aggregate_by(context_counts, ["term", "setting"], uses="sum(uses)"),
        ["term"],
        clean="sum(if(setting IS NULL, uses, 0))",
        toxic="sum(if(setting IS NULL, 0, uses))",
        squares="sum(if(setting IS NULL, 0, uses * uses))",
    )
    effective_counts = with_columns(
        term_counts, toxic="coalesce(try_divide(toxic * toxic, squares), 0)"
    )
    toxic_shares = with_columns(effective_counts, share="toxic / (toxic + clean)")
    log_likelihood_ratio = f"""toxic * ln(share / {base_rate}D)
        + if(clean = 0, 0, clean * ln((1 - share) / {1 - base_rate}D))"""
    learned_weight = expr(
        f"share / (1 + exp({-_PRIOR_LOG_ODDS} - ({log_likelihood_ratio})))"
    )
    seed_weights = create_map(
        *(lit(part) for item in SEED_LEXICON.items() for part in item)
    )
    updated_seed_weight = (col("toxic") + 2 * seed_weights[col("term")]) / expr(
        "toxic + clean + 2"
    )
    meets_thresholds = (col("share") >= _MIN_TOXIC_SHARE) & (
        learned_weight >= _MIN_WEIGHT
    )
    selected_terms = toxic_shares.filter(
        updated_seed_weight.isNotNull() | meets_thresholds
    )
    weights = selected_terms.select(
        "term", coalesce(updated_seed_weight, learned_weight)
    )
    return {**SEED_LEXICON, **dict(weights.collect())}


class ClauseScorer:
    """Scores one text at a time, parsing only sentences that contain a candidate head term."""

    def __init__(self, lexicon: Lexicon, weights: Weights = DEFAULT_WEIGHTS) -> None:
        self._lexicon = dict(lexicon)
        self._grammar = Grammar(weights)
        self._fixed = {
            word: (Symbol.VIOLENCE, _VIOLENCE_WEIGHT) for word in words.VIOLENCE
        }
        for symbol, tokens in words.FUNCTION_WORDS.items():
            self._fixed.update(dict.fromkeys(tokens, (symbol, 1.0)))
        self._heads = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in (*lexicon, *words.VIOLENCE):
            self._heads.add_word(term.removesuffix("*"))
        self._heads.make_automaton()

    def __call__(self, text: str) -> tuple[float, int, str | None]:
        """Return the text's score, matched clause count and most toxic clause."""
        text = _normalise_text(text)
        if not self._may_have_head(text):
            return 0.0, 0, None
        sentences = filter(
            self._may_have_head, _SENTENCE_END.split(_strip_unclosed_quote(text))
        )
        clauses = {
            part.strip()
            for sentence in sentences
            for part in _CONJUNCTION.split(sentence)
        }
        matches = [
            (score, clause)
            for clause in clauses
            if (
                score := self._grammar.score(
                    map(self._classify, _TOKEN.findall(clause))
                )
            )
        ]
        matches.sort(key=lambda match: (-match[0], match[1]))
        clean_probs = (
            (1.0 - score) ** _get_rank_weight(rank)
            for rank, (score, _) in enumerate(matches)
        )
        return (
            1.0 - math.prod(clean_probs),
            len(matches),
            matches[0][1] if matches else None,
        )

    def _may_have_head(self, text: str) -> bool:
        return any(self._heads.iter(text))

    def _classify(self, token: str) -> tuple[Symbol, float]:
        if token in self._fixed:
            return self._fixed[token]
        weight = max(self._lexicon.get(term, 0.0) for term in _expand_terms(token))
        if not weight:
            return Symbol.WORD, 1.0
        return (
            Symbol.AMBIGUOUS if token in words.AMBIGUOUS_ABUSE else Symbol.ABUSE
        ), weight


def _build_score_column(lexicon: Lexicon, weights: Weights) -> Column:
    @arrow_udf("score double, n_clauses long, worst_clause string")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = ClauseScorer(lexicon, weights)
        for texts in batches:
            yield pa.array([scorer(text) for text in to_strings(texts)], _SCORE_TYPE)

    return score_batches("text")


def _normalise_text(text: str) -> str:
    return text.lower().replace("\N{RIGHT SINGLE QUOTATION MARK}", "'")


def _strip_unclosed_quote(text: str) -> str:
    """Replace an unclosed quotation mark with a space so later text isn't treated as quoted."""
    positions = [match.start() for match in _QUOTE.finditer(text)]
    return (
        f"{text[: positions[-1]]} {text[positions[-1] + 1 :]}"
        if len(positions) % 2
        else text
    )


def _get_rank_weight(rank: int) -> float:
    """Return the weight for a clause's rank. Weights start at 1 and their sum converges to 4."""
    return 12 / ((rank + 3) * (rank + 4))


def _expand_terms(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}*" for length in _STEM_LENGTHS if len(word) >= length),
    ]


def _count_term_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count documents per term and context hash (`setting`), which is null for clean documents.

    A word's context is the tokens around its last occurrence; a stem's context is the full word.
    """
    for batch in batches:
        doc_counts: Counter[tuple[str, int | None]] = Counter()
        for text, is_toxic in zip(
            to_strings(batch["text"]), batch["toxic"].to_pylist(), strict=True
        ):
            tokens = _TOKEN.findall(_normalise_text(text))
            contexts = {}
            for word, index in {
                word: index for index, word in enumerate(tokens)
            }.items():
                contexts |= dict.fromkeys(
                    _expand_terms(word), crc32(word.encode()) if is_toxic else None
                )
                if is_toxic:
                    contexts[word] = crc32(
                        " ".join(tokens[max(0, index - 2) : index + 3]).encode()
                    )
            doc_counts.update(contexts.items())
        yield pa.record_batch(
            {
                "term": pa.array([term for term, _ in doc_counts], pa.string()),
                "setting": pa.array([context for _, context in doc_counts], pa.int64()),
                "uses": pa.array(doc_counts.values(), pa.int64()),
            }
        )
