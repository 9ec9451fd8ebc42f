"""Quality filter that rejects documents with unusually high perplexity for their language.

Models are trained on trusted text and underestimate the perplexity of their own training data. To
avoid leakage, the corpus is split into folds by text hash, which keeps exact duplicates together, and
each fold is scored by a model trained on the other folds. Coverage of a rare language can vary widely
between models, so quantiles are computed per fold.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterimage.llm import kneser_ney
from afterimage.llm.corpus import CheckpointFn, deduplicate_by_id, scratch, settle
from afterimage.llm.words import NON_SPACE, Words, slice_bounds
from afterimage.operators.joins import lookup
from afterimage.operators.matching import build_key_filter

# Histogram bins per unit of log perplexity, which sets the quantile precision.
_BINS_PER_UNIT = 256
_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class OutlierFence:
    """Parameters for the per-language perplexity outlier threshold.

    A fixed quantile would reject the same fraction of even a clean corpus. Instead, the threshold is the
    median log perplexity plus `spreads` times its distance from the lower quartile, which is robust to
    high-perplexity outliers. For a symmetric distribution, the default equals Tukey's fence.

    Attributes:
        min_ratio: Lower bound on the threshold as a multiple of the median, regardless of the spread.
        max_ratio: Upper bound on the threshold as a multiple of the median.
        prior_tokens: Number of pseudo-tokens of median perplexity added to each document for smoothing,
            so that a single rare word does not get a short text rejected.
    """

    spreads: float = 4.0
    min_ratio: float = 2.5
    max_ratio: float = 4.0
    prior_tokens: int = 20


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled as good `quality` and not labelled `toxic`."""
    return labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = 3,
    vocabulary_size: int = 4096,
    n_folds: int = 2,
    fence: OutlierFence = OutlierFence(),
) -> DataFrame:
    """Classify every document using Kneser-Ney models trained on the documents in `trusted_ids`.

    Returns `doc_id`, `lang`, `n_tokens`, `perplexity`, `max_perplexity` (the threshold for the document's
    language and length) and `keep`. Null, empty or blank texts get a null perplexity and are rejected.
    A null `lang` is treated as its own language. A fold with no trusted training data also gets null
    perplexities, and keeps all its non-blank documents. Exact and near duplicates count once in the
    quantiles. Ids are handled as in `deduplicate_by_id`, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(docs, "text", "lang").withColumn(
        "digest", F.xxhash64("text")
    )
    docs = docs.withColumn("fold", F.pmod("digest", F.lit(n_folds)))
    non_blank = docs.filter(_has_words())
    with scratch(spark) as checkpoint:
        fold_scores = [
            spark.createDataFrame(
                [], "doc_id long, n_tokens long, log_probability double"
            )
        ]
        for fold, model in _train_fold_models(
            non_blank, trusted_ids, order, vocabulary_size, n_folds, checkpoint
        ).items():
            fold_scores.append(
                kneser_ney.score(
                    model, non_blank.filter(F.col("fold") == fold), checkpoint
                )
            )
        group_key = F.struct("lang", "fold").alias("peers")
        metadata = docs.select(
            "doc_id",
            "digest",
            group_key,
            _min_shingle_hash().alias("family"),
            _has_words().alias("has_words"),
        )
        scored = metadata.join(reduce(DataFrame.union, fold_scores), "doc_id", "left")
        log_perplexity = -F.col("log_probability") / (F.col("n_tokens") + 1)
        return settle(
            _apply_outlier_fence(
                checkpoint(scored.withColumn("surprise", log_perplexity)), fence
            )
        )


def _train_fold_models(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int,
    vocabulary_size: int,
    n_folds: int,
    checkpoint_model: CheckpointFn,
) -> dict[int, kneser_ney.LanguageModel]:
    """Train one model per fold on the other folds' trusted text, skipping folds with no training data."""
    with scratch(docs.sparkSession) as checkpoint:
        trusted_texts = checkpoint(
            build_key_filter(trusted_ids, ["doc_id"])(docs).select("fold", "text")
        )
        training_sets = {
            fold: trusted_texts.filter(F.col("fold") != fold) for fold in range(n_folds)
        }
        return {
            fold: kneser_ney.train(
                training_set, order, vocabulary_size, checkpoint_model
            )
            for fold, training_set in training_sets.items()
            if training_set.count()
        }


def _has_words() -> Column:
    return F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))


def _min_shingle_hash() -> Column:
    """Return the MinHash of a text's shingles, shared by its exact duplicates and most near duplicates."""

    @F.arrow_udf("long")
    def compute_min_hashes(texts: pa.Array) -> pa.Array:
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        for start, end in slice_bounds(texts):
            doc_indices, hashes = Words.of(texts[start:end], NON_SPACE).shingles(
                _SHINGLE_WORDS
            )
            np.minimum.at(min_hashes, start + doc_indices, hashes.view(np.int64))
        return pa.array(min_hashes)

    return compute_min_hashes("text")


def _apply_outlier_fence(scored: DataFrame, fence: OutlierFence) -> DataFrame:
    spread = fence.spreads * (F.col("median") - F.col("lower_quartile"))
    margin = F.greatest(
        F.least(spread, F.lit(math.log(fence.max_ratio))),
        F.lit(math.log(fence.min_ratio)),
    )
    threshold = F.col("median") + margin * (
        1 + fence.prior_tokens / (F.col("n_tokens") + 1)
    )
    return lookup(scored, _compute_quantiles(scored), ["peers"], "left").select(
        "doc_id",
        "peers.lang",
        "n_tokens",
        F.exp("surprise").alias("perplexity"),
        F.exp(threshold).alias("max_perplexity"),
        F.coalesce(F.col("surprise") <= threshold, "has_words").alias("keep"),
    )


def _compute_quantiles(scored: DataFrame) -> DataFrame:
    """Compute the lower quartile and median log perplexity per language and fold from histograms.

    Near duplicates are deduplicated first. The model memorizes large clusters of them, so counting
    every member would make all other documents in that language look like outliers.
    """
    clusters = scored.dropna(subset="surprise").groupBy("peers", "family")
    clusters = clusters.agg(F.min_by("surprise", "digest").alias("surprise"))
    binned = F.ceil(F.col("surprise") * _BINS_PER_UNIT) / _BINS_PER_UNIT
    return clusters.groupBy("peers").agg(
        F.percentile(binned, 0.25).alias("lower_quartile"),
        F.percentile(binned, 0.5).alias("median"),
    )
