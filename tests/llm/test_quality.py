"""Tests for the distributed Kneser-Ney model against the textbook formulas, and for the quality filter against labels."""

import math
import random
from collections import Counter
from collections.abc import Callable

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from afterimage.llm import kneser_ney
from afterimage.llm.corpus import settle
from afterimage.llm.quality import classify_quality, get_trusted_ids
from afterimage.llm.queries import read_table
from afterimage.llm.vocabulary import TEXT_END, TEXT_START
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_dirty_documents,
)
from tests.support import make_df, sorted_tuples


def generate_prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        f"w{int(rng.paretovariate(0.6))}" + rng.choice(["", "", "", "."])
        for _ in range(n_words)
    )


def reference_ngram_model(
    texts: list[list[int]], order: int, n_symbols: int
) -> Callable[[tuple], float]:
    """Return a function that recursively computes the Kneser-Ney probability of an n-gram's last symbol given its context."""
    counts = {
        order: Counter(
            ngram for symbols in texts for ngram in padded_ngrams(symbols, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts = {
        length: kneser_ney.estimate_discounts(
            [list(ngram_counts.values()).count(count) for count in (1, 2, 3, 4)]
        )
        for length, ngram_counts in counts.items()
    }

    def probability(ngram: tuple) -> float:
        if not ngram:
            return 1 / n_symbols
        successor_counts = {
            other: count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        }
        if not successor_counts:
            return probability(ngram[1:])
        applied_discounts = {
            other: discounts[len(ngram)][min(count, 3) - 1]
            for other, count in successor_counts.items()
        }
        discounted_count = successor_counts.get(ngram, 0) - applied_discounts.get(
            ngram, 0
        )
        return (
            discounted_count + sum(applied_discounts.values()) * probability(ngram[1:])
        ) / sum(successor_counts.values())

    return probability


def padded_ngrams(symbols: list[int], order: int) -> list[tuple]:
    padded = [TEXT_START] * (order - 1) + symbols + [TEXT_END]
    return [tuple(padded[start : start + order]) for start in range(len(symbols) + 1)]


def test_estimates_discounts_from_counts_of_counts():
    assert kneser_ney.estimate_discounts([100, 50, 20, 10]) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        kneser_ney.estimate_discounts([100, 0, 20, 10])
        == kneser_ney.estimate_discounts([100, 1, 20, 10])
        == (0.5, 1.0, 1.5)
    )


@pytest.mark.parametrize(("order", "broadcast_grams"), [(1, 10**6), (3, 40), (4, 0)])
def test_scores_match_reference_model(spark, order, broadcast_grams):
    rng = random.Random(order)
    training_texts = [generate_prose(rng, rng.randrange(1, 60)) for _ in range(40)]
    texts = [
        training_texts[0],
        *[generate_prose(rng, 20) for _ in range(6)],
        "so so so so",
        *EDGE_CASE_TEXTS,
    ]
    model = kneser_ney.train(
        make_documents(spark, training_texts), order, vocabulary_size=25, keep=settle
    )
    rows_by_id = collect_by_id(
        kneser_ney.score(model, make_documents(spark, texts), settle, broadcast_grams)
    )

    def encode_text(text: str | None) -> list[int]:
        return model.vocabulary.encode(pa.array([text], pa.string()))[0].tolist()

    output_symbols = range(TEXT_END, model.vocabulary.n_symbols)
    probability = reference_ngram_model(
        list(map(encode_text, training_texts)), order, len(output_symbols)
    )
    context = padded_ngrams(encode_text(training_texts[0]), order)[-1][:-1]
    assert sum(
        probability((*context, symbol)) for symbol in output_symbols
    ) == pytest.approx(1)
    for doc_id, symbols in enumerate(map(encode_text, texts)):
        expected = sum(
            math.log(probability(ngram)) for ngram in padded_ngrams(symbols, order)
        )
        expected += model.vocabulary.log_shares(symbols).sum()
        assert (rows_by_id[doc_id].n_tokens, rows_by_id[doc_id].log_probability) == (
            len(symbols),
            pytest.approx(expected, abs=1e-3),
        )


def test_rejects_junk_and_blank_texts_but_keeps_prose_in_dirty_input(spark):
    rng = random.Random(0)
    clean_texts = [
        *[generate_prose(rng, 150) for _ in range(80)],
        "w1.",
        generate_prose(rng, 200_000),
    ]
    # These texts are corrupted on purpose.
    junk_texts = [
        "w1 " * 150,
        clean_texts[0].upper().replace(" ", "!! "),
        clean_texts[1].replace(" ", " | "),
        None,
        "",
        " \n",
    ]
    docs = make_dirty_documents(make_documents(spark, clean_texts + junk_texts))
    trusted_ids = make_df(
        spark, "doc_id long", [(doc_id,) for doc_id in [*range(40), 3, None, 999]]
    )
    predictions = collect_by_id(classify_quality(docs, trusted_ids))
    assert [predictions[doc_id].keep for doc_id in sorted(predictions)] == [True] * len(
        clean_texts
    ) + [False] * len(junk_texts)
    assert predictions[len(predictions) - 1].perplexity is None


def test_many_trusted_near_duplicates_do_not_cause_false_rejections(spark):
    rng = random.Random(1)
    template = generate_prose(rng, 150)
    docs = make_documents(
        spark,
        [generate_prose(rng, 150) for _ in range(60)]
        + [f"{template} x{n}" for n in range(400)],
    )
    assert classify_quality(docs, docs).filter(~F.col("keep")).count() == 0


def test_returns_no_perplexity_without_trusted_text_or_documents(spark):
    empty_trusted_ids = make_df(spark, "doc_id long", [])
    predictions = classify_quality(
        make_documents(spark, ["a b", None]), empty_trusted_ids
    )
    assert sorted_tuples(predictions, "doc_id", "perplexity", "keep") == [
        (0, None, True),
        (1, None, False),
    ]
    assert classify_quality(make_documents(spark, []), empty_trusted_ids).count() == 0


def test_predictions_match_held_out_labels(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    trusted_ids = get_trusted_ids(labels.filter("doc_id % 3 > 0"))
    held_out = (
        classify_quality(docs, trusted_ids)
        .join(labels, "doc_id")
        .join(trusted_ids, "doc_id", "left_anti")
    )
    keep_rate_by_label = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.98 and keep_rate_by_label[0] < 0.2
