"""Tests for the built-in queries, run against the sample corpus."""

import hashlib
from collections import Counter

import duckdb
import pytest

from skyloom.llm import queries, statements
from tests.support import assert_same_rows, read_records


@pytest.fixture(scope="module")
def docs(data_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_records(data_dir, "documents")}


def collect_one_row_per_doc(result, docs) -> list:
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    return rows


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicates, statements.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.archived_pages, statements.ARCHIVED_PAGES_SQL),
    ],
    ids=["near duplicates", "archived pages"],
)
def test_queries_match_duckdb_reference_sql(spark, data_dir, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.sql(f"create view {name} as from '{data_dir}/{name}.parquet'")
    assert_same_rows(query(spark, data_dir), connection.sql(statement).fetchall())


def test_assigns_every_document_to_a_shard(spark, data_dir, docs):
    rows = collect_one_row_per_doc(queries.document_shards(spark, data_dir), docs)
    assert (
        max(Counter(row.shard for row in rows).values())
        < 5 * len(docs) / queries.N_SHARDS
    )


def test_deduplicated_lines_are_unique(spark, data_dir, docs):
    rows = collect_one_row_per_doc(queries.deduplicated_lines(spark, data_dir), docs)
    before = {
        line
        for doc in docs.values()
        for line in doc["text"].split("\n")
        if line.strip()
    }
    after = [line for row in rows for line in row.text.split("\n") if line.strip()]
    assert (
        len(after)
        == len(set(after))
        == len(before) - sum(row.n_near_lines for row in rows)
    )


def test_language_detection_accuracy_on_held_out_documents(spark, data_dir, docs):
    rows = collect_one_row_per_doc(queries.document_languages(spark, data_dir), docs)
    correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert 0.2 < len(correct) / len(docs) < 0.3 and sum(correct) > 0.98 * len(correct)


def test_quality_predictions_match_labels(spark, data_dir, docs):
    rows = collect_one_row_per_doc(queries.document_quality(spark, data_dir), docs)
    labels = {
        label["doc_id"]: label["quality"] == 1
        for label in read_records(data_dir, "labels")
    }
    correct = [
        r.kept == labels[r.doc_id]
        for r in rows
        if r.doc_id in labels and not r.base_failed
    ]
    assert sum(correct) > 0.98 * len(correct)


def test_tokenization_round_trips_every_document(spark, data_dir, docs):
    tokens_df = queries.document_tokens(spark, data_dir).drop("token_ids")
    assert all(row.round_trip for row in collect_one_row_per_doc(tokens_df, docs))


def test_secret_spans_match_digest_and_counts(spark, data_dir, docs):
    for row in collect_one_row_per_doc(queries.document_secrets(spark, data_dir), docs):
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert row.n_assign == row.spans.count("assign")
        assert row.n_assign >= docs[row.doc_id]["text"].count('token = "')


def test_flags_exactly_the_documents_containing_benchmark_items(spark, data_dir, docs):
    items = [item["text"] for item in read_records(data_dir, "benchmark")]
    for row in collect_one_row_per_doc(queries.benchmark_leaks(spark, data_dir), docs):
        assert row.contaminated == any(
            item in docs[row.doc_id]["text"] for item in items
        )
