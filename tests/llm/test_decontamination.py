"""Tests for winnowing-based benchmark contamination detection against a brute-force reference."""

import random

import pytest

from afterimage.llm import queries, sql
from afterimage.llm.decontamination import find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
    run_sql,
    split_words,
    make_dirty_documents,
)
from tests.support import assert_same_rows, make_df, sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(
    text: str | None, items: list[tuple], window_words: int
) -> tuple[set[int], list[int]]:
    words = split_words(text, WORD_PATTERN)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text, WORD_PATTERN)
        size = min(len(item_words), window_words)
        windows = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in windows:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return matched_positions, sorted(matched_ids - {None})


@pytest.mark.parametrize(("window_words", "max_screen_bits"), [(13, 1 << 20), (6, 64)])
def test_matches_brute_force_across_item_lengths(spark, window_words, max_screen_bits):
    rng = random.Random(window_words)
    passages = [
        random_words(rng, size, vocab_size)
        for size in range(1, 30)
        for vocab_size in (10**6, 2 + 20 // size)
    ]
    passages.append(["again"] * 20)
    items = [
        *enumerate(map(" ".join, passages)),
        (None, "é É"),
        (7, "one id, two texts"),
        (8, None),
        (9, "?!"),
    ]
    texts = [*EDGE_CASE_TEXTS, "One ID; two texts.", "again " * 40]
    for _ in range(150):
        sampled_passages = rng.sample(passages, 3)
        excerpts = [
            words[rng.choice([0, 0, 1, 5]) :][: rng.choice([12, 13, 99])]
            for words in sampled_passages
        ]
        words = [
            word
            for excerpt in excerpts
            for word in excerpt + random_words(rng, rng.choice([0, 3, 90]), 3)
        ]
        texts.append(
            "".join(
                rng.choice([word, word.upper()]) + rng.choice([" ", ", ", "_"])
                for word in words
            )
        )

    docs = make_dirty_documents(make_documents(spark, texts))
    benchmark = make_df(spark, ITEMS_SCHEMA, items * 2)
    rows_by_id = collect_by_id(
        find_contamination(
            docs, benchmark, window_words, max_screen_bits=max_screen_bits
        )
    )
    assert len(rows_by_id) == len(texts)
    for doc_id, row in rows_by_id.items():
        matched_positions, item_ids = brute_force_contamination(
            texts[doc_id], items, window_words
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(split_words(texts[doc_id], WORD_PATTERN)),
            len(matched_positions),
            item_ids,
        )
        assert [position for span in row.spans for position in range(*span)] == sorted(
            matched_positions
        )


def test_applies_five_percent_threshold_and_finds_match_at_end_of_long_text(spark):
    item_text = " ".join(random_words(random.Random(0), 13))
    texts = [
        "x " * n_filler_words + item_text
        for n_filler_words in (19 * 13, 19 * 13 + 1, 500_000)
    ]
    result = find_contamination(
        make_documents(spark, texts), make_df(spark, ITEMS_SCHEMA, [(1, item_text)])
    )
    assert sorted_tuples(result, "doc_id", "n_hit", "contaminated") == [
        (0, 13, True),
        (1, 13, False),
        (2, 13, False),
    ]


def test_empty_tables(spark):
    result = find_contamination(
        make_documents(spark, ["a b"]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert sorted_tuples(result) == [(0, 2, 0, [], [], False)]
    assert (
        find_contamination(
            make_documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
        ).count()
        == 0
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.benchmark_contamination(spark, data_dir),
        run_sql(sql.BENCHMARK_CONTAMINATION, data_dir),
    )
