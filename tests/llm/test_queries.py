"""Tests for corpus queries on full sample tables, against brute-force results or held-out labels."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bondsieve.llm import queries
from bondsieve.llm.word_encoder import get_vocabulary_path
from tests.llm import plain


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def collect_by_id(df) -> dict[int, tuple]:
    return {row[0]: row[1:] for row in df.collect()}


@pytest.fixture(scope="module")
def texts(tiny_dir) -> dict[int, str]:
    return read_column_by_id(tiny_dir, "documents", "text")


def test_toxicity_precision_and_recall_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = read_column_by_id(data_dir, "labels", "toxic")
    scored = queries.compute_toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    held_out_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in held_out_rows)
    # About 1 in 15 texts labelled toxic is junk with no abusive words, which limits recall.
    assert true_positives >= 0.9 * sum(labels[row.doc_id] for row in held_out_rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in held_out_rows)


def test_url_verdict_uses_matching_rule_or_falls_back_to_host(spark, tiny_dir):
    verdicts = queries.classify_urls(spark, tiny_dir)
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    rows = verdicts.collect()
    assert sorted(row.page_id for row in rows) == sorted(
        read_column_by_id(tiny_dir, "pages", "url")
    )
    for row in rows:
        host_verdict = "block" if row.distrust > row.trust else "allow"
        assert row.verdict == verdict_by_rule.get(row.rule, host_verdict)


def test_simhash_clusters_match_brute_force(spark, tiny_dir, texts):
    fingerprints = {doc_id: plain.fingerprint(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    clusters = plain.connected_components(fingerprints, edges)
    expected = {
        doc_id: (f"{fp:016x}", clusters[doc_id]) for doc_id, fp in fingerprints.items()
    }
    assert collect_by_id(queries.find_simhash_clusters(spark, tiny_dir)) == expected


def test_byte_bpe_round_trip(spark, tiny_dir, texts):
    encoder = plain.load_tiktoken_encoder(get_vocabulary_path(queries.BYTE_RANKS))
    ids = {doc_id: encoder.encode_ordinary(text) for doc_id, text in texts.items()}
    assert collect_by_id(queries.byte_bpe_round_trip(spark, tiny_dir)) == {
        doc_id: (
            len(ids[doc_id]),
            digest(" ".join(map(str, ids[doc_id]))),
            digest(text),
        )
        for doc_id, text in texts.items()
    }


def test_packing_layout(spark, tiny_dir, texts):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.PACKING_TOKENIZER))
    ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts.items()
    }
    pieces = queries.compute_packing_layout(spark, tiny_dir).collect()
    total_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in pieces) == total_tokens
    assert len({row.sequence_id for row in pieces}) <= 1.02 * total_tokens / 2048 + 1
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )


def test_personal_data_spans(spark, tiny_dir, texts):
    actual = collect_by_id(queries.find_personal_data_spans(spark, tiny_dir))
    for doc_id, text in texts.items():
        spans = plain.identifier_spans(text)
        kinds = [kind for kind, _, _ in spans]
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = map(kinds.count, ("email", "ip", "card", "phone"))
        assert actual[doc_id][:5] == (*counts, digest(formatted_spans))
        assert actual[doc_id][5].startswith(formatted_spans)


def test_quality_predictions_match_labels(spark, small_dir):
    actual = collect_by_id(queries.classify_quality(spark, small_dir))
    for doc_id, text in read_column_by_id(small_dir, "documents", "text").items():
        assert actual[doc_id][:6] == plain.quality_counts(text)
    labels = read_column_by_id(small_dir, "labels", "quality")
    matches = [
        actual[doc_id][6] == label
        for doc_id, label in labels.items()
        if not actual[doc_id][5]
    ]
    assert np.mean(matches) >= 0.98


def test_passage_deduplication_matches_reference(spark, tiny_dir, texts):
    expected = {}
    for doc_id, mask in plain.duplicate_byte_masks(texts.items(), 100).items():
        retained_bytes = np.frombuffer(texts[doc_id].encode(), np.uint8)[
            ~mask
        ].tobytes()
        span_count = np.diff(mask, prepend=False, append=False).sum() // 2
        expected[doc_id] = (len(mask), mask.sum(), span_count, digest(retained_bytes))
    assert collect_by_id(queries.deduplicate_passages(spark, tiny_dir)) == expected


def test_nearest_embeddings_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embeddings = read_column_by_id(data_dir, "embeddings", "embedding")
    ids = np.array(list(embeddings))
    vectors = np.array(list(embeddings.values()))
    query_ids = ids[ids % 20 == 0]
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in plain.nearest_neighbours(ids, vectors, query_id, 20)
    }
    actual = (
        queries.find_nearest_embeddings(spark, data_dir)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.95 * len(expected)


def test_sentence_piece_digests_match_reference(spark, tiny_dir, texts):
    reference = SentencePieceProcessor(
        model_file=get_vocabulary_path(queries.PIECE_MODEL)
    )
    expected = {}
    for doc_id, text in texts.items():
        ids = reference.encode(text, add_eos=True)
        digests = digest(" ".join(map(str, ids))), digest(reference.decode(ids))
        expected[doc_id] = (len(ids), *digests, len(text.encode()))
    assert collect_by_id(queries.sentence_piece_round_trip(spark, tiny_dir)) == expected
