"""End-to-end pipeline tests on a synthetic corpus that exercises all five stages."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from afterimage.llm.corpus import settle
from afterimage.llm.token_store import read_token_store
from tests.llm.support import DOCUMENTS_SCHEMA, make_dirty_documents
from tests.llm.test_quality import generate_prose
from tests.support import (
    make_df,
    losing_executor_state,
    run_concurrently,
    sorted_tuples,
)

JUNK, NEAR_COPY, LEAKED = 90, 92, 93


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, tokenizer_dir) -> str:
    rng = random.Random(0)
    path = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_prose(rng, 30)
    texts = [generate_prose(rng, 150) for _ in range(90)]
    texts += [
        "w1 " * 150,
        None,
        f"{texts[0]} w2.",
        f"{generate_prose(rng, 100)} {benchmark_text}",
    ]
    docs = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    labels = [*[(doc_id, 1, None) for doc_id in range(50)], (JUNK, None, 0)]
    tables = {
        "documents": make_df(spark, DOCUMENTS_SCHEMA, docs),
        "labels": make_df(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": make_df(
            spark, "item_id long, text string", [(1, benchmark_text), (2, None)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_stages_retain_expected_documents_from_dirty_input(spark, folder):
    docs, ids_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = settle(stage(spark, make_dirty_documents(docs), folder))
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        ids_by_stage.append([doc_id for (doc_id,) in sorted_tuples(docs, "doc_id")])
    assert ids_by_stage[:3] == [
        [*range(90), NEAR_COPY, LEAKED],
        [*range(90), LEAKED],
        [*range(90)],
    ]
    assert Counter(doc_id % 3 for doc_id in ids_by_stage[3]) == pytest.approx(
        {0: 90 * 5 / 8, 1: 90 * 2 / 8, 2: 90 / 8}, abs=1
    )


def test_writes_contiguous_token_store_despite_repeated_executor_loss(
    spark, folder, tmp_path
):
    with losing_executor_state(spark):
        index = sorted_tuples(
            corpus_pipeline.run(spark, folder, str(tmp_path)),
            "doc_id",
            "start",
            "n_tokens",
        )
    assert index == sorted_tuples(
        read_token_store(spark, str(tmp_path)), "doc_id", "start", "n_tokens"
    )
    assert len(index) == pytest.approx(90, abs=2) and index[-1][0] < JUNK
    assert [start for _, start, _ in index] == [
        0,
        *[start + length for _, start, length in index[:-1]],
    ]


def test_every_stage_returns_empty_result_for_empty_table(spark, folder):
    empty_docs = make_df(spark, DOCUMENTS_SCHEMA, [])
    assert (
        run_concurrently(
            lambda stage: stage[1](spark, empty_docs, folder).count(),
            corpus_pipeline.STAGES,
        )
        == [0] * 5
    )
