"""End-to-end tests for the corpus pipeline. The insult and email address are synthetic."""

from __future__ import annotations

from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

SHARED_PASSAGE = random_text(50, 60)
INJECTED_DOCS = [
    (100, f"{random_text(100, 200)}. You are an idiot."),
    (101, random_text(101, 3000)),
    (102, f"{random_text(101, 3000)} again"),
    (103, f"First:{SHARED_PASSAGE}"),
    (104, f"{random_text(104, 300)} {SHARED_PASSAGE}"),
    (105, "Write to someone@example.org now."),
]


def write_data_dir(spark, data_dir, rows) -> str:
    docs = with_conflicting_columns(documents(spark, rows))
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_stages_clean_documents_and_preserve_unaffected_data(spark, tmp_path):
    data_dir = write_data_dir(spark, tmp_path, EDGE_CASE_ROWS + INJECTED_DOCS)
    docs = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        assert docs.schema == source_df.schema

    dropped_ids = {2, 3, 8, 100, 102}
    # The words around the email address occur in no other document, so each is a disclosing term.
    masked = "[REDACTED] [REDACTED] [EMAIL] [REDACTED]."
    rewritten = {10: "x", 104: f"{random_text(104, 300)} ", 105: masked}
    expected = {
        (doc_id, rewritten.get(doc_id, text))
        for doc_id, text in EDGE_CASE_ROWS + INJECTED_DOCS
        if doc_id not in dropped_ids
    }
    assert sort_rows(
        docs.select("doc_id", "text", "n_chars", "score").collect()
    ) == sort_rows(
        (doc_id, text, None if text is None else len(text), "own score")
        for doc_id, text in expected
    )
    packed_df = (
        corpus_pipeline.run(spark, data_dir).filter("piece = 0").select("doc_id")
    )
    assert sort_rows(packed_df.collect()) == sort_rows(
        (doc_id,) for doc_id, _ in expected
    )


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect() == []
    )
