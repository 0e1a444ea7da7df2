"""Check corpus queries on the sample tables against SQL, brute force, the tokenizers library or held-out labels."""

import os
from collections import Counter, defaultdict
from hashlib import sha256
from struct import pack
from zlib import crc32

import duckdb
import pytest
from tokenizers import Tokenizer

from rooftally.llm import queries, queries_sql
from tests.llm import slow
from tests.support.compare import load


@pytest.fixture(scope="module")
def texts(sample):
    return {row["doc_id"]: row["text"] or "" for row in load(sample, "documents")}


def digest(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def result(query, spark, sample):
    return Counter(map(tuple, query(spark, sample).collect()))


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP_SQL),
        (queries.common_lines, queries_sql.COMMON_LINES_SQL),
    ],
    ids=["benchmark_overlap", "common_lines"],
)
def test_query_matches_reference_sql(spark, sample, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{sample}/{name}.parquet'")
        assert result(query, spark, sample) == Counter(connection.sql(sql).fetchall())


def test_language_accuracy_on_held_out_documents(spark, sample, texts):
    labels = {
        row["doc_id"]: row["lang"]
        for row in load(sample, "documents")
        if row["lang"] and row["text"]
    }
    rows = queries.document_languages(spark, sample).collect()
    assert len(rows) == len(texts) and all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_toxicity_error_rates_on_held_out_documents(spark, sample, texts):
    labels = {row["doc_id"]: row["toxic"] for row in load(sample, "labels")}
    rows = queries.toxicity_scores(spark, sample).collect()
    assert len(rows) == len(texts) and all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 100 * confusion_matrix[0, 1]
    )


def test_personal_data(spark, sample, texts):
    rows = queries.personal_data(spark, sample).collect()
    assert len(rows) == len(texts) and any("secret" in row.spans for row in rows)
    for doc_id, *counts, base_digest, spans in rows:
        high_confidence_spans = slow.find_high_confidence_pii(texts[doc_id])
        serialized_spans, kind_counts = [
            ":".join(map(str, span)) for span in high_confidence_spans
        ], Counter(kind for kind, *_ in high_confidence_spans)
        assert counts == [
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        ]
        assert base_digest == digest(",".join(serialized_spans)) and set(
            serialized_spans
        ) <= set(spans.split(","))


def test_token_round_trip(spark, sample, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert result(queries.token_round_trip, spark, sample) == Counter(
        (
            doc_id,
            len(ids),
            digest(pack(f"<{len(ids)}I", *ids)),
            digest(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in encoded.items()
    )


def test_near_duplicate_groups(spark, sample, texts):
    expected = slow.find_near_duplicates(list(texts.items()), 3, 85)
    assert result(queries.near_duplicate_groups, spark, sample) == Counter(expected)


def test_repeated_bytes(spark, sample, texts):
    expected = slow.remove_repeated_bytes(texts.items(), 400)
    assert result(queries.repeated_bytes, spark, sample) == Counter(
        (*counts, len(removed_spans), digest(deduplicated))
        for *counts, removed_spans, deduplicated in expected
    )


def test_removes_shared_passages_and_preserves_originals(spark, sample, texts):
    def find_docs_sharing_shingles(texts_by_id, shingle_size):
        inverted_index = defaultdict(set)
        for doc_id, text in texts_by_id.items():
            for shingle in slow.shingles(
                slow.tokenize_on_whitespace(text), shingle_size
            ):
                inverted_index[shingle].add(doc_id)
        return [
            doc_ids
            for shingle, doc_ids in inverted_index.items()
            if len(shingle) == shingle_size and len(doc_ids) > 1
        ]

    deduplicated = {
        row.doc_id: row.text or ""
        for row in queries.shared_passages(spark, sample).collect()
    }
    assert find_docs_sharing_shingles(texts, 50) and not find_docs_sharing_shingles(
        deduplicated, 50
    )
    non_canonical_ids = {
        doc_id
        for doc_ids in find_docs_sharing_shingles(texts, 13)
        for doc_id in doc_ids - {min(doc_ids)}
    }
    assert all(
        deduplicated[doc_id] == texts[doc_id]
        for doc_id in texts.keys() - non_canonical_ids
    )
