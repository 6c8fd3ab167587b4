"""Score text quality using heuristics and similarity to a trusted corpus, in pure Spark SQL.

Unigrams and bigrams are hashed into a fixed number of buckets, and a multinomial over the buckets
is fitted to each of the trusted and raw corpora (Xie et al., "Data Selection for Language Models
via Importance Resampling", 2023). A document's score is the mean log-likelihood ratio of its
n-grams. Only bucket counts are shuffled, never the texts.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    broadcast,
    col,
    concat_ws,
    explode_outer,
    expr,
    from_json,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    xxhash64,
)

from bondsieve.functions.frames import with_columns

MAX_BUCKETS = 1 << 20

_WORDS_EXPR = r"regexp_extract_all(text, r'[^\x20\x09-\x0D]+', 0)"
# Treat each run of ASCII punctuation as a token so that markup and decoration are counted.
_TOKENS_EXPR = r"regexp_extract_all(text, r'\p{Punct}+|[^\s\p{Punct}]+', 0)"
_LINES_EXPR = r"filter(split(text, r'\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')"
# Pack each word trigram's hash and position into one bigint, which sorts much faster than strings.
_HASHED_WINDOWS_EXPR = """sort_array(transform(words, (word, at) ->
    shiftleft(bigint(hash(word, get(words, at + 1), get(words, at + 2))), 32) | at))"""
_DUPLICATE_HASHES_EXPR = """filter(hashed, (this, rank) ->
    shiftright(this ^ get(hashed, rank - 1), 32) = 0
    OR shiftright(this ^ get(hashed, rank + 1), 32) = 0)"""
# Build strings only for trigrams that share a hash. The last two are incomplete, so never match.
_WINDOWS_EXPR = f"""sort_array(transform(transform({_DUPLICATE_HASHES_EXPR}, this -> int(this & {2**32 - 1})),
    at -> struct(concat_ws(' ', words[at], get(words, at + 1), get(words, at + 2)) AS window,
                 at)))"""
_REPEATED_WINDOWS_EXPR = """filter(windows, (this, rank) ->
    this.window = get(windows, rank - 1).window OR this.window = get(windows, rank + 1).window)"""
_REPEATED_WORD_COUNT_EXPR = f"""size(array_distinct(flatten(
    transform({_REPEATED_WINDOWS_EXPR}, this -> array(this.at, this.at + 1, this.at + 2)))))"""


@dataclass(frozen=True)
class Thresholds:
    """Limits on word count, repeated-word percentage and score for a document to be kept."""

    min_words: int = 50
    max_repeated_percent: int = 50
    min_log_ratio: float = -0.1


DEFAULT_THRESHOLDS = Thresholds()


def sample_trusted_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int = 50_000
) -> DataFrame:
    """Return the texts for a hash-based sample of up to `max_documents` ids with `quality` = 1."""
    trusted_ids = labels.filter("quality = 1").select("doc_id").distinct()
    sampled_ids = trusted_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    return docs.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )


def fit_log_ratios(
    trusted_docs: DataFrame,
    raw_docs: DataFrame,
    buckets: int = 1 << 14,
    smoothing: float = 10.0,
) -> list[float]:
    """Return the log ratio of each bucket's probability in `trusted_docs` to that in `raw_docs`.

    The trusted counts get an average of `smoothing` pseudocounts per bucket, distributed as in the
    raw corpus. A small trusted sample thus gives log ratios near zero, and an empty one exactly zero.
    """
    if not 0 < buckets <= MAX_BUCKETS:
        raise ValueError(f"buckets must be between 1 and {MAX_BUCKETS}")
    raw_counts = _count_ngrams_by_bucket(raw_docs, buckets) + 1
    raw_probs = raw_counts / raw_counts.sum()
    trusted_counts = _count_ngrams_by_bucket(trusted_docs, buckets)
    prior_weight = smoothing * buckets
    return np.log(
        (trusted_counts / raw_probs + prior_weight)
        / (trusted_counts.sum() + prior_weight)
    ).tolist()


def score_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return `doc_id`, five counts, `base_failed`, `kept` and the `log_ratio` score for each row.

    The counts are words (split on ASCII whitespace), code points in words, the symbols #*$%&|<>,
    non-blank lines that duplicate an earlier line, and words in repeated trigrams. `base_failed`
    flags texts that are too short or too repetitive. The rest are `kept` if their score meets the
    threshold.

    Null and empty texts fail, with zero counts and score. Each row is scored independently and
    without truncation, including rows with a null or duplicate id. Empty input returns an empty
    DataFrame.
    """
    # Use a single JSON literal, which the optimizer constant-folds into an array.
    ratio_lookup = from_json(lit(json.dumps(list(log_ratios))), "array<double>")
    log_ratio_sum = aggregate(
        "ngrams", lit(0.0), lambda acc, bucket: acc + ratio_lookup[bucket]
    )
    tokenised = with_columns(
        _with_ngrams(docs, len(log_ratios), "doc_id"),
        words=_WORDS_EXPR,
        lines=_LINES_EXPR,
    )
    metrics = with_columns(
        with_columns(tokenised, hashed=_HASHED_WINDOWS_EXPR), windows=_WINDOWS_EXPR
    ).select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        length(concat_ws("", "words")).cast("long").alias("word_chars"),
        regexp_count("text", lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        expr(_REPEATED_WORD_COUNT_EXPR).cast("long").alias("n_repeat_words"),
        (log_ratio_sum / greatest(size("ngrams"), lit(1))).alias("log_ratio"),
    )
    fails_heuristics = (col("n_words") < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeated_percent * col("n_words")
    )
    should_keep = ~fails_heuristics & (col("log_ratio") >= thresholds.min_log_ratio)
    # The generator blocks predicate pushdown. If pushed down, a caller's filter would inline the
    # array expressions into the lambdas above and re-split the text once per word.
    guarded_metrics = metrics.selectExpr(
        "doc_id", "inline(array(struct(* EXCEPT (doc_id))))"
    )
    base_cols = guarded_metrics.columns[:-1]
    return guarded_metrics.select(
        *base_cols,
        fails_heuristics.alias("base_failed"),
        should_keep.alias("kept"),
        "log_ratio",
    )


def _with_ngrams(docs: DataFrame, buckets: int, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols`, `text` (empty if null) and the n-gram bucket ids as `ngrams`."""
    texts = docs.selectExpr(*passthrough_cols, "coalesce(text, '') AS text")
    hashed = with_columns(
        texts, hashes=f"transform({_TOKENS_EXPR}, token -> hash(token))"
    )
    unigrams_expr = f"transform(hashes, token -> pmod(token, {buckets}))"
    bigrams_expr = f"""transform(slice(hashes, 2, size(hashes)),
        (token, at) -> pmod(hash(hashes[at], token), {buckets}))"""
    return with_columns(hashed, ngrams=f"concat({unigrams_expr}, {bigrams_expr})").drop(
        "hashes"
    )


def _count_ngrams_by_bucket(docs: DataFrame, buckets: int) -> np.ndarray:
    # With a plain explode, Spark would infer a filter that evaluates every array a second time.
    exploded = _with_ngrams(docs, buckets).select(
        explode_outer("ngrams").alias("bucket")
    )
    counts_table = exploded.groupBy("bucket").count().toArrow().drop_null()
    counts = np.zeros(buckets)
    counts[counts_table["bucket"].to_numpy()] = counts_table["count"].to_numpy()
    return counts
