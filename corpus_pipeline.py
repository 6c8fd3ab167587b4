"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. `sf_dir`
contains `documents.parquet` and `labels.parquet`. All stages except the last preserve the columns
of `docs`, including extra columns of any name. No stage truncates long texts, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from bondsieve.llm import packing, personal_data, simhash, suffix_dedup, toxicity
from bondsieve.llm.queries import PACKING_TOKENIZER, read_table, read_training_labels
from bondsieve.llm.word_encoder import get_vocabulary_path
from bondsieve.storage.scratch import materialize_as_table, releasing_shuffles


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a clause-based toxicity score of 0.5 or higher.

    Null and empty texts are kept. IDs are ignored, so duplicate rows are kept or dropped together.
    """
    return toxicity.drop_toxic(
        docs, toxicity.learn_lexicon(docs, read_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest ID in each cluster of near duplicates.

    Identical rows count as near duplicates of each other, as do all texts with no words.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 100 bytes seen under a smaller ID or earlier in the same text.

    Keeps all rows. Rows with a null text or ID are unchanged; duplicate rows get the same result.
    """
    return _update_char_counts(suffix_dedup.deduplicate_text(docs, min_bytes=100))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that disclose them, merging overlapping spans.

    Keeps all rows. Null and empty texts are unchanged; duplicate rows count as separate documents.
    """
    return _update_char_counts(personal_data.sanitise(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a sequence.

    A null or empty text becomes one end token, and duplicate rows are packed separately. Chunks of
    equal length are placed in ID order, and best-fit ties go to the earliest sequence.
    """
    return packing.pack_documents(docs, get_vocabulary_path(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with releasing_shuffles(spark):
            docs = materialize_as_table(result).frame
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute the `n_chars` column, if present, from the current text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
