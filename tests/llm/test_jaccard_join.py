"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from afterimage.llm import prefixes, queries, sql
from afterimage.llm.jaccard_join import jaccard_join
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    apply_random_edits,
    random_words,
    run_sql,
    split_words,
    make_dirty_documents,
)
from tests.support import assert_same_rows, shuffled_rows, sorted_tuples


def brute_force_jaccard_groups(
    texts: list[str | None], shingle_words: int, threshold: float
) -> list[tuple]:
    shingle_sets = [
        {
            tuple(words[start : start + shingle_words])
            for start in range(max(len(words) - shingle_words + 1, 1))
            if words
        }
        for words in map(split_words, texts)
    ]
    component_ids, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= Fraction(str(threshold)) * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            n_links[left] += 1
            n_links[right] += 1
            min_id, max_id = sorted((component_ids[left], component_ids[right]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), component_ids, n_links)
    )


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate near-duplicate clusters around the thresholds, a chain of successive edits, and small-vocabulary texts."""
    rng, word_lists = random.Random(1), []
    for size, n_copies in [(3, 4), (8, 6), (30, 12), (60, 90), (200, 10), (3000, 4)]:
        base = random_words(rng, size)
        word_lists += [
            apply_random_edits(rng, base, rng.randrange(2 + size // 25))
            for _ in range(n_copies)
        ]
    word_lists.append(random_words(rng, 80))
    for _ in range(25):
        word_lists.append(apply_random_edits(rng, word_lists[-1], 1))
    word_lists += [
        random_words(rng, rng.randrange(1, 40), vocabulary=2) for _ in range(120)
    ]
    corpus = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS * 2
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize(
    ("shingle_words", "threshold"), [(4, 0.85), (2, 0.5), (1, 1.0)]
)
def test_components_and_link_counts_match_brute_force(
    spark, texts, shingle_words, threshold
):
    result = jaccard_join(
        make_documents(spark, texts), shingle_words, threshold, tile_tokens=8000
    )
    assert sorted_tuples(result) == brute_force_jaccard_groups(
        texts, shingle_words, threshold
    )


@pytest.mark.parametrize(("shingle_words", "threshold"), [(5, 0.8), (3, 0.7)])
def test_components_match_brute_force_on_dirty_input_without_link_counts(
    spark, texts, shingle_words, threshold
):
    result = jaccard_join(
        make_dirty_documents(make_documents(spark, texts)),
        shingle_words,
        threshold,
        count_links=False,
        tile_tokens=1500,
    )
    assert sorted_tuples(result) == [
        row[:3] for row in brute_force_jaccard_groups(texts, shingle_words, threshold)
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_similar_sets_share_a_signature_for_any_mix_of_token_classes(threshold):
    rng = np.random.default_rng(0)
    for _ in range(400):
        union_size = int(rng.integers(1, rng.choice([8, 60, 400])))
        classes = rng.choice(
            rng.choice(np.arange(1, len(prefixes.CLASS_WIDTHS)), 2), union_size
        )
        tokens = prefixes.encode_tokens(
            rng.integers(0, 2**64, union_size, np.uint64), classes
        )
        # The two sets differ either in their rarest tokens (the worst case for prefix filtering) or in random tokens.
        tokens = np.sort(tokens) if rng.random() < 0.5 else tokens
        n_unshared = union_size - prefixes.min_overlap(union_size, threshold)
        n_left_only = rng.integers(0, n_unshared + 1)
        token_sets = [
            np.sort(np.append(tokens[:n_left_only], tokens[n_unshared:])),
            np.sort(tokens[n_left_only:]),
        ]
        sizes = np.array([len(token_set) for token_set in token_sets])
        signatures, counts = prefixes.compute_signatures(
            np.concatenate(token_sets), sizes, sizes, threshold
        )
        assert set(signatures[: counts[0]]) & set(signatures[counts[0] :])


def test_frequent_tokens_are_indexed_only_in_combinations_with_linear_signature_count():
    tokens = np.sort(
        prefixes.encode_tokens(
            np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64),
            np.array([4]),
        )
    )
    size = np.array([len(tokens)])
    signatures, _ = prefixes.compute_signatures(tokens, size, size, Fraction(4, 5))
    assert len(signatures) < 3 * len(tokens) and not np.isin(signatures, tokens).any()


def test_large_near_duplicate_cluster_is_connected_with_linear_shuffle_volume(
    spark, tmp_path
):
    rng = random.Random(2)
    base = random_words(rng, 150)
    shuffle_rows_per_doc = []
    for n_docs in (1000, 4000):
        docs = make_documents(
            spark, [" ".join(apply_random_edits(rng, base, 1)) for _ in range(n_docs)]
        )
        run_dir = tmp_path / str(n_docs)
        run_dir.mkdir()
        with shuffled_rows(spark, run_dir) as shuffle_row_counts:
            assert set(
                sorted_tuples(
                    jaccard_join(docs, count_links=False, tile_tokens=50_000),
                    "component_id",
                )
            ) == {(0,)}
        shuffle_rows_per_doc.append(sum(shuffle_row_counts) / n_docs)
    assert shuffle_rows_per_doc[1] < min(1.5 * shuffle_rows_per_doc[0], 100)


def test_long_texts_are_compared_without_truncation(spark):
    words = random_words(random.Random(3), 260_000)
    rows_by_id = collect_by_id(
        jaccard_join(
            make_documents(
                spark, [" ".join(words[:size]) for size in (200_000, 200_001, 260_000)]
            )
        )
    )
    assert [
        (rows_by_id[doc_id].n_shingles, rows_by_id[doc_id].component_id)
        for doc_id in range(3)
    ] == [(199_996, 0), (199_997, 0), (259_996, 2)]


@pytest.mark.parametrize("count_links", [True, False])
def test_empty_table_returns_empty_result(spark, count_links):
    assert jaccard_join(make_documents(spark, []), count_links=count_links).count() == 0


def test_queries_match_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.document_link_counts(spark, data_dir),
        run_sql(sql.DOCUMENT_LINK_COUNTS, data_dir),
    )
    assert_same_rows(
        queries.similar_documents(spark, data_dir),
        run_sql(sql.SIMILAR_DOCUMENTS, data_dir),
    )
