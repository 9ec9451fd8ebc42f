"""An interpolated modified Kneser-Ney language model with its n-grams stored in a DataFrame.

Given counts `c` (continuation counts below the highest order) and a discount `D` for
counts of one, two, and three or more (Chen and Goodman, 1998):

    P(w | context) = (c(context w) - D) / c(context *) + backoff(context) * P(w | shorter context)

An unseen n-gram has only the second term. The log probability is therefore that of the shorter context,
plus `log backoff` if the context was seen, plus a gain if the n-gram was seen. A text's log probability is
the sum of one weight per n-gram of any order, so scoring is a join and a sum. A fixed number of the most
frequent n-grams is broadcast for map-side lookup, which removes the hot keys and most rows from the join.

Each n-gram is packed into an integer of fixed-width bit fields, with the last symbol in the lowest bits.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterimage.llm.arrays import list_array, run_offsets, run_ids, concat_ranges
from afterimage.llm.corpus import CheckpointFn, scratch
from afterimage.llm.vocabulary import TEXT_END, TEXT_START, Vocabulary
from afterimage.llm.words import text_slices
from afterimage.operators.joins import lookup
from afterimage.storage import observe_counts

MAX_BROADCAST_NGRAMS = 1 << 20
JOIN_PASSES = 2

# For corpora too small or too regular to estimate discounts from.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_TEXT_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """`weights` holds each `gram`'s `weight` and frequency (`seen`). `floor` is the base log probability per symbol."""

    vocabulary: Vocabulary
    order: int
    weights: DataFrame
    floor: float


def train(
    texts: DataFrame, order: int, vocabulary_size: int, keep: CheckpointFn
) -> LanguageModel:
    """Train on the full `text` column and checkpoint the weights with `keep`. Empty input gives a uniform model."""
    with scratch(texts.sparkSession) as save:
        vocabulary = Vocabulary.learn(texts, vocabulary_size, save)
        bits = vocabulary.n_symbols.bit_length()
        uniform_prob = 1 / (vocabulary.n_symbols - TEXT_END)
        if not 0 < bits * order < 64:
            raise ValueError(
                f"{order} symbols of {bits} bits do not make an n-gram of up to 63 bits"
            )
        backoffs, ngram_dfs = [], []
        for length, (counts, discounts) in enumerate(
            _count_ngrams_by_order(texts, vocabulary, order, save), 1
        ):
            contexts, grams = _apply_discounts(
                counts.withColumn("context", F.shiftright("gram", bits)),
                discounts,
                save,
            )
            if ngram_dfs:
                suffixes = ngram_dfs[-1].select(
                    F.col("gram").alias("suffix"),
                    F.expr("own + inherited").alias("lower"),
                )
                grams = lookup(
                    grams,
                    suffixes,
                    [F.col("gram") % (1 << bits * (length - 1)) == F.col("suffix")],
                )
            backoff_prob = F.col("backoff") * (
                F.col("lower") if ngram_dfs else uniform_prob
            )
            grams = grams.select("gram", "seen", "own", backoff_prob.alias("inherited"))
            backoffs.append(contexts)
            ngram_dfs.append(save(grams) if length < order else grams)
        empty_context = backoffs[0].first()
        floor = math.log(uniform_prob * (empty_context.backoff if empty_context else 1))
        return LanguageModel(
            vocabulary, order, keep(_compute_weights(backoffs[1:], ngram_dfs)), floor
        )


def score(
    model: LanguageModel,
    docs: DataFrame,
    keep: CheckpointFn,
    broadcast_limit: int = MAX_BROADCAST_NGRAMS,
    n_passes: int = JOIN_PASSES,
) -> DataFrame:
    """Return each full text's `doc_id`, `n_tokens` and natural `log_probability`, including the end marker.

    N-grams are joined in `n_passes` hash buckets to reduce peak shuffle disk usage. `keep` checkpoints the result.
    """
    vocabulary = model.vocabulary
    order = model.order
    floor = model.floor
    is_frequent = F.col("seen") >= _frequency_cutoff(model.weights, broadcast_limit)
    columns = (
        model.weights.where(is_frequent).select("gram", "weight").toArrow().columns
    )
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in columns]
    )

    def score_frequent_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_index = pd.Index(broadcast_weights.value[0])
        weights = np.append(broadcast_weights.value[1], 0)
        for batch in text_slices(batches):
            symbols, lengths = vocabulary.encode(batch["text"])
            grams = _extract_ngrams(symbols, lengths, vocabulary, order).ravel()
            indices = gram_index.get_indexer(grams)
            starts = order * run_offsets(lengths + 2)[:-1]
            log_share_sums = np.bincount(
                run_ids(lengths), vocabulary.log_shares(symbols), len(batch)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "partial": np.add.reduceat(weights[indices], starts)
                    + log_share_sums
                    + floor * (lengths + 1),
                    "grams": list_array(
                        grams[indices < 0], np.add.reduceat(indices < 0, starts)
                    ),
                }
            )

    with scratch(docs.sparkSession) as save:
        schema = "doc_id long, n_tokens long, partial double, grams array<long>"
        partials = save(
            docs.select("doc_id", "text").mapInArrow(score_frequent_ngrams, schema)
        )
        broadcast_weights.unpersist()
        unscored = partials.select("doc_id", F.explode("grams").alias("gram"))
        rare = model.weights.where(~is_frequent)
        # Use fixed-point arithmetic so that the result does not depend on summation order.
        fixed_point_sum = F.sum((F.col("weight") * 2.0**24).cast("long")).alias("rest")
        bucket_filters = (
            F.pmod(F.xxhash64("gram"), F.lit(n_passes)) == bucket
            for bucket in range(n_passes)
        )
        joins = (
            lookup(unscored.where(in_bucket), rare.where(in_bucket), ["gram"])
            for in_bucket in bucket_filters
        )
        bucket_sums = reduce(
            DataFrame.union,
            [save(joined.groupBy("doc_id").agg(fixed_point_sum)) for joined in joins],
        )
        sums = bucket_sums.groupBy("doc_id").agg((F.sum("rest") / 2**24).alias("rest"))
        total = F.col("partial") + F.coalesce("rest", F.lit(0.0))
        return keep(
            partials.join(sums, "doc_id", "left").select(
                "doc_id", "n_tokens", total.alias("log_probability")
            )
        )


def estimate_discounts(counts_of_counts: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1 through 4."""
    n = [0, *counts_of_counts]
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    y = n[1] / (n[1] + 2 * n[2])
    discounts = tuple(
        count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _extract_ngrams(
    symbols: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary, order: int
) -> np.ndarray:
    """Return the packed n-grams ending at each position, including start and end markers, one column per order."""
    bits = vocabulary.n_symbols.bit_length()
    offsets = run_offsets(lengths + 2)
    padded = np.full(offsets[-1], TEXT_END)
    padded[offsets[:-1]] = TEXT_START
    padded[concat_ranges(offsets[:-1] + 1, lengths)] = symbols
    # Each start marker is its own predecessor, which left-pads the text with start markers.
    prev_indices = np.arange(-1, len(padded) - 1)
    prev_indices[offsets[:-1]] = offsets[:-1]
    columns = [padded]
    for _ in range(order - 1):
        columns.append(columns[-1][prev_indices] << bits | padded)
    return np.column_stack(columns)


def _count_ngrams_by_order(
    texts: DataFrame, vocabulary: Vocabulary, order: int, save: CheckpointFn
) -> list[tuple[DataFrame, tuple[float, ...]]]:
    """Return the counts (`gram`, Kneser-Ney `count`, raw frequency `seen`) and discounts per order, unigrams first."""

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _TEXT_BYTES_PER_BATCH):
            grams = _extract_ngrams(
                *vocabulary.encode(batch["text"]), vocabulary, order
            )
            unique_grams, freqs = np.unique(
                grams[grams[:, 0] != TEXT_START, -1], return_counts=True
            )
            yield pa.record_batch({"gram": unique_grams, "seen": freqs})

    total_freq = F.sum("seen").alias("seen")
    partial_counts = texts.select("text").mapInArrow(
        count_ngrams, "gram long, seen long"
    )
    counts = (
        partial_counts.groupBy("gram")
        .agg(total_freq)
        .withColumn("count", F.col("seen"))
    )
    results = []
    for length in reversed(range(order)):
        counts, metrics = observe_counts(
            counts, **{f"of_{count}": F.col("count") == count for count in (1, 2, 3, 4)}
        )
        counts = save(counts)
        results.insert(
            0,
            (
                counts,
                estimate_discounts([value for _, value in sorted(metrics.get.items())]),
            ),
        )
        suffix = F.col("gram") % (1 << vocabulary.n_symbols.bit_length() * length)
        counts = counts.groupBy(suffix.alias("gram")).agg(
            total_freq, F.count("*").alias("count")
        )
    return results


def _apply_discounts(
    counts: DataFrame, discounts: Sequence[float], save: CheckpointFn
) -> tuple[DataFrame, DataFrame]:
    """Return the contexts with their `backoff`, and the n-grams with `backoff` and discounted probability (`own`)."""
    discount = F.array(*map(F.lit, discounts))[
        F.least("count", F.lit(3)).cast("int") - 1
    ]
    total = F.sum("count").alias("total")
    backoff = (F.sum(discount) / F.sum("count")).alias("backoff")
    contexts = save(counts.groupBy("context").agg(total, backoff))
    discounted_prob = ((F.col("count") - discount) / F.col("total")).alias("own")
    return contexts, lookup(counts, contexts, ["context"]).select(
        "gram", "seen", "backoff", discounted_prob
    )


def _compute_weights(
    backoffs: Sequence[DataFrame], ngram_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Sum each n-gram's gain and log backoff. Highest-order n-grams are never contexts, so they skip the shuffle."""
    gain = F.log1p(F.col("own") / F.col("inherited")).alias("weight")
    *terms, weights = [grams.select("gram", "seen", gain) for grams in ngram_dfs]
    terms += [
        contexts.select("context", F.lit(0), F.log("backoff")) for contexts in backoffs
    ]
    if terms:
        weights = weights.union(
            reduce(DataFrame.union, terms).groupBy("gram").sum("seen", "weight")
        )
    return weights.withColumn("weight", F.col("weight").cast("float"))


def _frequency_cutoff(weights: DataFrame, limit: int) -> int:
    """Return a minimum frequency (at least 2) that selects at most `limit` n-grams."""
    bins = weights.groupBy(F.floor(4 * F.log2("seen"))).agg(
        F.max("seen").alias("seen"), F.count("*").alias("grams")
    )
    for freq_bin in sorted(bins.collect(), key=lambda row: -row.seen):
        limit -= freq_bin.grams
        if limit < 0:
            return max(freq_bin.seen + 1, 2)
    return 2
