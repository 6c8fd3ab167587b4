"""Corpus operators wrapped as `(spark, data_dir)` queries, with large outputs replaced by hashes.

`data_dir` contains the `documents`, `labels`, `pages` and `embeddings` tables as `<table>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, crc32, expr, lower, lpad, sha2

from bondsieve.llm import (
    byte_bpe,
    identifiers,
    neighbours,
    packing,
    personal_data,
    quality,
    sentence_pieces,
    simhash,
    suffix_dedup,
    toxicity,
    url_filter,
)
from bondsieve.llm.url_filter import Rule
from bondsieve.llm.word_encoder import get_vocabulary_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# Selects a 20% holdout set of documents whose labels are excluded from training.
IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learnt from the training labels."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = toxicity.learn_lexicon(docs, read_training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, lexicon).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "n_clauses",
    )


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's trust and distrust scores."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def find_simhash_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count and hashes of the ids and bytes."""
    tokenizer = byte_bpe.tokenizer_from_ranks(get_vocabulary_path(BYTE_RANKS))
    return byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
    )


def compute_packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    docs = read_table(spark, data_dir, "documents")
    capacity = packing.DEFAULT_CAPACITY
    pieces = packing.split_into_pieces(
        docs, get_vocabulary_path(PACKING_TOKENIZER), capacity.longest_piece
    )
    hashed_pieces = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_best_fit(
        hashed_pieces, packing.estimate_shard_count(docs), capacity
    )


def find_personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and all spans, including disclosing terms."""

    def format_spans(spans_expr: str) -> Column:
        formatted_expr = f"transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end))"
        return array_join(expr(formatted_expr), ",")

    count_cols = [
        expr(f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in identifiers.KINDS
    ]
    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *count_cols,
        sha2(format_spans("filter(spans, span -> span.kind != 'term')"), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document to keep or drop, using those labelled high quality as the trusted corpus."""
    docs = read_table(spark, data_dir, "documents")
    trusted_docs = quality.sample_trusted_texts(
        docs, read_table(spark, data_dir, "labels")
    )
    return quality.score_quality(docs, quality.fit_log_ratios(trusted_docs, docs))


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 100+ bytes; return removal counts and a result hash per document."""
    return suffix_dedup.remove_duplicate_spans(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.search_index(index, vectors.filter("vec_id % 20 = 0"), count=20)


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document; return its token count, hashes and spanned byte count."""
    docs = read_table(spark, data_dir, "documents")
    return sentence_pieces.round_trip(
        docs, get_vocabulary_path(PIECE_MODEL), add_end=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
        "bigint(coalesce(try_element_at(ends, -2) - starts[0], 0)) AS n_spanned_bytes",
    )
