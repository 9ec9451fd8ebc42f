"""Tests for streaming deduplication across batches, restarts and hash collisions."""

import hashlib
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from afterimage.llm import queries, sql
from afterimage.llm.exact_dedup import ExactDeduplicator
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    run_sql,
    make_dirty_documents,
)
from tests.support import assert_same_rows, stopping_before_commit_to, sorted_tuples

LONG_TEXT = "word " * 300_000
INPUT_BATCHES = [
    {
        50: "a b",
        51: "a \t\n b",
        52: "A b",
        53: " a b",
        54: "a\nb",
        55: LONG_TEXT + "x",
        56: "a c",
    },
    dict(
        enumerate([*EDGE_CASE_TEXTS, "a\vb", "A  b", LONG_TEXT + "y", LONG_TEXT + " x"])
    ),
    {50: "a b", 90: "a c", 91: "\r"},
]


def expected_groups() -> list[tuple]:
    normalized = {
        doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        for batch in INPUT_BATCHES
        for doc_id, text in batch.items()
    }
    groups = {
        doc_id: [other_id for other_id in normalized if normalized[other_id] == text]
        for doc_id, text in normalized.items()
    }
    return [
        (
            doc_id,
            hashlib.sha256(normalized[doc_id].encode()).hexdigest(),
            min(member_ids),
            len(member_ids),
            doc_id == min(member_ids),
        )
        for doc_id, member_ids in sorted(groups.items())
    ]


def test_state_and_first_seen_id_persist_across_restarts(spark, tmp_path):
    source_dir = str(tmp_path / "new documents")
    state_dir = str(tmp_path / "state")
    for batch in INPUT_BATCHES:
        make_dirty_documents(make_documents(spark, batch)).write.parquet(
            source_dir, mode="append"
        )
        if batch is INPUT_BATCHES[1]:
            with stopping_before_commit_to("ledger"), pytest.raises(
                StreamingQueryException, match="stopped before"
            ):
                ExactDeduplicator(spark, state_dir).start(source_dir).awaitTermination()
        deduplicator = ExactDeduplicator(spark, state_dir)
        (stream := deduplicator.start(source_dir)).awaitTermination()
    assert sorted_tuples(deduplicator.groups()) == expected_groups()
    ledger_entries = deduplicator.ledger.read().filter("doc_id in (10, 50)").distinct()
    assert sorted_tuples(ledger_entries, "doc_id", "first_id", "is_duplicate") == [
        (10, 50, True),
        (50, 50, False),
    ]
    [state] = stream.lastProgress.stateOperators
    assert (
        state.numRowsTotal == sum(row[-1] for row in expected_groups())
        and "rocksdbPutCount" in state.customMetrics
    )


def test_resolves_hash_collisions_by_comparing_bytes(spark, tmp_path):
    for batch in INPUT_BATCHES:
        make_documents(spark, batch).coalesce(1).write.parquet(
            str(tmp_path / "source"), mode="append"
        )
    deduplicator = ExactDeduplicator(
        spark, str(tmp_path / "state"), lambda text: (F.length(text) % 2).cast("string")
    )
    deduplicator.start(str(tmp_path / "source"), files_per_batch=1).awaitTermination()
    assert sorted_tuples(deduplicator.groups().drop("digest")) == [
        (doc_id, *rest) for doc_id, _, *rest in expected_groups()
    ]


def test_empty_table_returns_no_groups(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.exact_duplicates(spark, str(tmp_path)).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, data_dir),
        run_sql(sql.EXACT_DUPLICATES, data_dir),
    )
