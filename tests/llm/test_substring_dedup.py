"""Test chaining against the quadratic recurrence, and passage removal against injected and brute-force duplicates."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterimage.llm import chaining, passage_search, queries
from afterimage.llm.anchoring import MatchTolerance
from afterimage.llm.corpus import settle
from afterimage.llm.substring_dedup import PassageRule, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    random_words,
    brute_force_duplicate_positions,
    split_words,
    make_dirty_documents,
)

SEEDS = st.lists(
    st.tuples(st.integers(0, 150), st.integers(0, 150), st.integers(1, 12)), max_size=25
)


@settings(deadline=None)
@given(SEEDS)
def test_fenwick_tree_scores_match_quadratic_recurrence(seeds):
    matches = chaining.merge_seeds(seeds)
    expected = []
    for match in matches:
        predecessor_scores = [
            score
            - chaining.GAP_COST
            * (match.start - earlier.end + match.source_start - earlier.source_end)
            for earlier, score in zip(matches, expected)
            if earlier.end <= match.start and earlier.source_end <= match.source_start
        ]
        expected.append(match.length + max([0, *predecessor_scores]))
    assert [score for score, _ in chaining.score_chains(matches)] == expected
    assert (
        sorted(match for chain in chaining.extract_chains(matches) for match in chain)
        == matches
    )


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 2), max_size=30)] * 4)
def test_alignment_is_collinear_and_matches_only_equal_words(
    prefix, suffix, source_prefix, source_suffix
):
    words = [*prefix, 9, *suffix]
    source = [*source_prefix, 9, *source_suffix]
    aligned = chaining.align_chain(
        words, source, [chaining.Match(len(prefix), len(source_prefix), 1)]
    )
    assert all(
        words[match.start : match.end] == source[match.source_start : match.source_end]
        for match in aligned
    )
    assert all(
        a.end <= b.start and a.source_end <= b.source_start
        for a, b in zip(aligned, aligned[1:])
    )


def test_removes_exact_duplicate_passages_and_keeps_first_occurrence(spark):
    rng, texts, expected = random.Random(0), [], {}
    for size in [49, *[50] * 20, 51, 400, 100_000]:
        passage = random_words(rng, size)
        for copy_index in range(3):
            prefix, suffix = (
                random_words(rng, rng.choice([0, 7, 200])) for _ in range(2)
            )
            is_removed = copy_index > 0 and size >= 50
            expected[len(texts)] = (
                size * is_removed,
                " ".join(prefix + passage * (not is_removed) + suffix),
            )
            texts.append(" ".join(prefix + passage + suffix))
    for text in EDGE_CASE_TEXTS * 2 + [" ".join(random_words(rng, 60) * 2)]:
        expected[len(texts)] = (0, text)
        texts.append(text)
    actual = collect_by_id(
        remove_repeated_passages(make_dirty_documents(make_documents(spark, texts)))
    )
    assert {
        doc_id: (row.n_removed, row.text) for doc_id, row in actual.items()
    } == expected
    assert [(passage.source_id, passage.n_edits) for passage in actual[5].passages] == [
        (3, 0)
    ]


def test_removes_lightly_edited_passages_and_keeps_heavily_edited_ones(spark):
    rng = random.Random(1)
    passages = [random_words(rng, 200) for _ in range(40)]
    edited = [
        random_words(rng, 30) + apply_random_edits(rng, passage, 10)
        for passage in passages
    ]
    rewritten = [apply_random_edits(rng, passage, 200) for passage in passages]
    actual = collect_by_id(
        remove_repeated_passages(
            make_documents(spark, map(" ".join, passages + edited + rewritten))
        )
    )
    removed = [actual[doc_id].n_removed for doc_id in range(120)]
    assert not any(removed[:40] + removed[80:]) and all(
        180 <= count <= 210 for count in removed[40:80]
    )


def test_detects_passage_when_earlier_documents_contain_all_its_fragments(spark):
    passage = random_words(random.Random(2), 50)
    fragments = [passage[start : start + 30] for start in range(0, 50, 5)]
    actual = collect_by_id(
        remove_repeated_passages(
            make_documents(spark, map(" ".join, [*fragments, passage, passage]))
        )
    )
    assert [actual[doc_id].n_removed for doc_id in sorted(actual)] == [0] * (
        len(fragments) + 1
    ) + [50]


def test_detects_edited_passage_when_earlier_documents_contain_all_its_fragments(spark):
    passage = random_words(random.Random(2), 50)
    fragments = [passage[start : start + 30] for start in range(0, 50, 5)]
    edited = [*passage[:25], "changed", *passage[26:]]
    actual = collect_by_id(
        remove_repeated_passages(
            make_documents(spark, map(" ".join, [*fragments, passage, edited]))
        )
    )
    assert [actual[doc_id].n_removed for doc_id in sorted(actual)] == [0] * 11 + [50]
    assert [tuple(passage) for passage in actual[11].passages] == [(0, 50, 10, 1)]


def test_detects_edited_passage_of_two_frequent_lines_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(passage_search, "TILE_ROWS", 16)
    rng = random.Random(3)
    lines = [random_words(rng, 35) for _ in range(2)]
    texts = [
        random_words(rng, 20) + line + random_words(rng, 20) for line in lines * 40
    ]
    texts += [lines[0] + lines[1], [*lines[0], "changed", *lines[1][1:]]]
    actual = collect_by_id(
        remove_repeated_passages(make_documents(spark, map(" ".join, texts)))
    )
    assert [actual[doc_id].n_removed for doc_id in sorted(actual)] == [0] * 81 + [70]


def test_detects_passages_with_evenly_spaced_edits(spark):
    rng = random.Random(4)
    passages = {step: random_words(rng, 60) for step in (10, 8, 5, 4)}
    copies = [
        ["x" if pos % step == 2 else word for pos, word in enumerate(words)]
        for step, words in passages.items()
    ]
    texts = [
        words + [f"end{step}"]
        for words, step in zip([*passages.values(), *copies], [*passages] * 2)
    ]
    actual = collect_by_id(
        remove_repeated_passages(make_documents(spark, map(" ".join, texts)))
    )
    assert [actual[doc_id].n_removed for doc_id in range(8)] == [0] * 4 + [
        61,
        61,
        61,
        0,
    ]


def test_removes_all_duplicates_found_by_brute_force_alignment(spark):
    rng, texts, expected = random.Random(5), [], []
    for group_id in range(20):
        passage = [
            f"{word}-{group_id}"
            for word in random_words(rng, rng.randrange(50, 80), 30)
        ]
        copies = [
            random_words(rng, 3 * n)
            + apply_random_edits(rng, passage, rng.randrange(11))
            for n in range(3)
        ]
        for index, words in enumerate(copies):
            expected.append(
                {
                    pos
                    for source in copies[:index]
                    for pos in brute_force_duplicate_positions(words, source)
                }
            )
        texts += copies
    docs_df = make_documents(spark, map(" ".join, texts)).select("doc_id", "text")
    rule = PassageRule()
    result_df = remove_repeated_passages(docs_df)
    for doc_id, row in collect_by_id(result_df).items():
        assert expected[doc_id] <= {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }

    search_only_positions = [set() for _ in texts]
    empty_passages_df = result_df.select("doc_id", "passages").limit(0)
    tolerance = MatchTolerance(rule.min_words, rule.max_edits, rule.anchor_words)
    for row in passage_search.find_remaining_passages(
        docs_df, empty_passages_df, tolerance, settle
    ).collect():
        search_only_positions[row.doc_id].update(range(row.start, row.end))
    assert search_only_positions == expected and 10 < sum(map(bool, expected)) < 40


def test_removes_periodic_text_longer_than_its_source(spark):
    phrases = [random_words(random.Random(period), period) for period in (1, 3, 10, 30)]
    texts = [
        " ".join((phrase * 3000)[:size]) for size in (60, 3000) for phrase in phrases
    ]
    actual = collect_by_id(remove_repeated_passages(make_documents(spark, texts)))
    assert [actual[doc_id].n_removed for doc_id in range(8)] == [0] * 4 + [3000] * 4


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many contexts are shuffled for comparison, using tiles small enough for a few texts to overflow."""
    counts = []
    original_compare = passage_search._compared

    def compare_spy(tiles_df, *args):
        counts.append(tiles_df.count())
        return original_compare(tiles_df, *args)

    monkeypatch.setattr(passage_search, "_compared", compare_spy)
    monkeypatch.setattr(passage_search, "TILE_ROWS", 8)
    return counts


def test_frequent_line_does_not_trigger_all_pairs_comparison(spark, compared):
    rng = random.Random(6)
    line = random_words(rng, 15)
    texts = [
        random_words(rng, 40 + index % 4) + line + random_words(rng, 40)
        for index in range(200)
    ]
    texts += [
        [
            "x" if pos % 4 == 3 and word not in line else word
            for pos, word in enumerate(words[20:70])
        ]
        for words in texts[:10]
    ]
    expected = [
        len(brute_force_duplicate_positions(edited, source))
        for edited, source in zip(texts[200:], texts)
    ]
    actual = collect_by_id(
        remove_repeated_passages(make_documents(spark, map(" ".join, texts)))
    )
    assert [actual[doc_id].n_removed for doc_id in sorted(actual)] == [
        0
    ] * 200 + expected and set(expected) == {50}
    assert sum(compared) < 8 * len(texts)


def test_search_matches_brute_force_for_repeated_words_in_oversized_tiles(
    spark, compared
):
    rng = random.Random(7)
    phrases = [rng.sample("abc", 3) for _ in range(16)]
    texts = [
        [word for word in phrase for _ in range(rng.randrange(12, 28))]
        for phrase in phrases
    ]
    expected = [
        {
            pos
            for source in texts[:index]
            for pos in brute_force_duplicate_positions(words, source)
        }
        for index, words in enumerate(texts)
    ]
    docs_df = make_documents(spark, map(" ".join, texts)).select("doc_id", "text")
    actual = [set() for _ in texts]
    passages_type = (
        "array<struct<start: long, end: long, source_id: long, n_edits: long>>"
    )
    empty_passages_df = spark.createDataFrame(
        [], f"doc_id long, passages {passages_type}"
    )
    for row in passage_search.find_remaining_passages(
        docs_df, empty_passages_df, MatchTolerance(50, 10, 4), settle
    ).collect():
        actual[row.doc_id].update(range(row.start, row.end))
    assert actual == expected and 1 < sum(map(bool, expected)) < 13
    assert sum(compared) < sum(map(len, texts)) / 2


def test_skips_comparison_for_documents_sharing_only_a_common_phrase(
    spark, compared, monkeypatch
):
    monkeypatch.setattr(passage_search, "TILE_ROWS", 1000)
    rng = random.Random(8)
    phrase = random_words(rng, 4)
    line = random_words(rng, 16)
    texts = [random_words(rng, 40) + phrase + random_words(rng, 40) for _ in range(300)]
    texts += [
        random_words(rng, 40) + line,
        random_words(rng, 32) + phrase + random_words(rng, 4) + line,
    ]
    actual = collect_by_id(
        remove_repeated_passages(make_documents(spark, map(" ".join, texts)))
    )
    assert not any(row.n_removed for row in actual.values())
    assert 0 < sum(compared) < 20


def test_detects_passage_when_each_unedited_ngram_first_occurs_elsewhere(spark):
    rng = random.Random(9)
    passage = random_words(rng, 54)
    edited = ["x" if pos % 5 == 4 else word for pos, word in enumerate(passage)]
    texts = [passage[start : start + 4] + random_words(rng, 50) for start in range(51)]
    actual = collect_by_id(
        remove_repeated_passages(
            make_documents(spark, map(" ".join, [*texts, passage, edited]))
        )
    )
    assert [actual[doc_id].n_removed for doc_id in sorted(actual)] == [0] * 52 + [54]


def test_large_corpus_shuffles_ngrams_in_multiple_passes(spark, monkeypatch):
    rng = random.Random(10)
    shuffled_counts = []
    original_later = passage_search._later

    def later_spy(occurrences_df, shards):
        shuffled_counts.append(occurrences_df.groupBy().sum("size").first()[0])
        return original_later(occurrences_df, shards)

    monkeypatch.setattr(passage_search, "_later", later_spy)
    monkeypatch.setattr(passage_search, "_LEAST_BYTES_PER_PASS", 1 << 16)
    passages = [random_words(rng, 60) for _ in range(60)]
    copies = [
        ["x" if pos % 6 == 2 else word for pos, word in enumerate(words)]
        for words in passages
    ]
    texts = {
        (index - 40) * 10**12: " ".join(words)
        for index, words in enumerate(passages + copies)
    }
    actual = collect_by_id(remove_repeated_passages(make_documents(spark, texts)))
    assert [actual[doc_id].n_removed for doc_id in sorted(actual)] == [0] * 60 + [
        60
    ] * 60
    assert sum(shuffled_counts) == 120 * 57 and max(shuffled_counts) < 0.6 * sum(
        shuffled_counts
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(make_documents(spark, [])).count() == 0


def test_query_removes_all_duplicates_found_by_exhaustive_search(spark, data_dir):
    actual = collect_by_id(queries.repeated_passages(spark, data_dir))
    seen = set()
    n_duplicates = 0
    n_missed = 0
    for doc_id, row in sorted(
        collect_by_id(queries.read_table(spark, data_dir, "documents")).items()
    ):
        words = split_words(row.text)
        windows = [
            hash(tuple(words[start : start + 50])) for start in range(len(words) - 49)
        ]
        duplicates = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(50)
        }
        removed = {
            pos
            for passage in actual[doc_id].passages
            for pos in range(passage.start, passage.end)
        }
        assert split_words(actual[doc_id].text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        n_duplicates = n_duplicates + len(duplicates)
        n_missed = n_missed + len(duplicates - removed)
        seen.update(windows)
    assert n_duplicates > 0 and n_missed == 0
