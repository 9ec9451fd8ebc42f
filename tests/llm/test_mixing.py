"""Tests that source targets match a water-filling reference and that sampling is balanced and unbiased."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from afterimage.llm import mixing, queries
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    split_words,
    make_dirty_documents,
)
from tests.support import make_df, sorted_tuples

SIZES = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"


def redistribute_capped_targets(
    sizes: dict, weights: dict, max_repeats: int = 3
) -> dict:
    """Cap targets and redistribute the remaining budget by weight until no target exceeds its cap."""
    capped_targets, caps = {}, {
        source: max_repeats * size for source, size in sizes.items()
    }
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(sizes.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: caps[source]
            for source in uncapped_weights
            if targets[source] > caps[source]
        }
        if not newly_capped:
            return capped_targets | targets
        capped_targets |= newly_capped


@pytest.mark.parametrize("seed", range(3))
def test_targets_are_capped_and_redistributed_with_weights_in_code_point_order(
    spark, seed
):
    rng = random.Random(seed)
    sources = ["", "B", "a", "src10", "src2", "ｚ", "\U0001d538", None]
    sizes = {source: rng.choice([0, 3, 40, 50, 700, 9000]) for source in sources}
    df = make_df(
        spark, SIZES, [(doc_id, *entry) for doc_id, entry in enumerate(sizes.items())]
    )
    result = mixing.source_targets(
        df, mixing.cyclic_weights(df, (5, 2, 1)), share=1.0, max_repeats=3
    )
    expected = redistribute_capped_targets(sizes, dict(zip(sources, (5, 2, 1) * 3)))
    assert dict(result.select("source", "target").collect()) == pytest.approx(expected)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.uniform(0.05, 0.95, 20)
    sizes = np.array([0, 0, 0, 7, 7, 7, *rng.integers(1, 500, 14)])
    trials = np.array(
        [
            mixing.run_flight_phase(probabilities, sizes, rng, leave=2)
            for _ in range(1500)
        ]
    )
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() <= 2
    assert np.allclose(trials.sum(axis=1), probabilities.sum()) and np.allclose(
        trials @ sizes, probabilities @ sizes
    )
    assert np.abs(trials.mean(axis=0) - probabilities).max() < 0.05


def test_chunked_sampling_of_skewed_sources_is_balanced_and_partition_independent(
    spark,
):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice(["hot"] * 6 + ["b", None]), int(rng.lognormvariate(5, 1)))
        for doc_id in range(6000)
    ]
    sizes = make_df(spark, SIZES, rows)
    weights = make_df(spark, WEIGHTS, [("hot", 1.0), ("b", 2.0), (None, 0.7)])
    mix, repartitioned_mix = (
        mixing.mix_sources(df, weights, chunk_documents=48)
        for df in (sizes, sizes.repartition(5))
    )
    assert (
        sorted_tuples(mix)
        == sorted_tuples(repartitioned_mix)
        != sorted_tuples(mixing.mix_sources(sizes, weights, seed=7))
    )
    for _, group in mix.toArrow().to_pandas().groupby("source", dropna=False):
        rate = group.target.max() / group["size"].sum()
        assert abs(group.taken.sum() - group.target.max()) < group["size"].mean()
        assert abs(group.copies.sum() - rate * len(group)) <= 3 and set(
            group.copies
        ) <= {np.floor(rate), np.ceil(rate)}


def test_sources_without_weight_or_words_contribute_nothing(spark):
    sizes = make_df(
        spark,
        SIZES,
        [(1, "a", 10), (2, "unlisted", 10), (3, "zero", 80), (4, "wordless", 0)],
    )
    weights = make_df(
        spark,
        WEIGHTS,
        [("a", 1.0), ("zero", 0.0), ("wordless", 9.0), ("absent", 9.0), ("a", None)],
    )
    assert sorted_tuples(mixing.mix_sources(sizes, weights), "doc_id", "taken") == [
        (1, 30),
        (2, 0),
        (3, 0),
        (4, 0),
    ]


def test_edge_case_long_and_duplicate_documents_are_counted_once(spark):
    texts = [*EDGE_CASE_TEXTS, "word " * 300_000]
    mix = queries.weighted_mix(make_dirty_documents(make_documents(spark, texts)))
    sizes = [len(split_words(text)) for text in texts]
    assert sorted_tuples(mix, "doc_id", "size", "taken") == [
        (doc_id, size, size) for doc_id, size in enumerate(sizes)
    ]


def test_empty_table_returns_empty_mix(spark):
    assert queries.weighted_mix(make_df(spark, DOCUMENTS_SCHEMA, [])).count() == 0


def test_query_meets_source_targets_within_tolerance(spark, data_dir):
    mix = queries.source_mix(spark, data_dir)
    totals = mix.groupBy("source").agg(F.sum("taken"), F.max("target")).collect()
    assert all(
        sampled_size == pytest.approx(target, rel=0.02)
        for _, sampled_size, target in totals
    )
    assert mix.where("taken > 3 * size").isEmpty()
