"""Language identification using rank-order n-gram profiles.

A profile ranks the most frequent byte n-grams in a text's words. Each document is assigned the
language whose profile has the smallest out-of-place distance to its own (Cavnar and Trenkle,
"N-Gram-Based Text Categorization", 1994).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterimage.llm.arrays import is_run_start, run_ids, concat_ranges, run_lengths
from afterimage.llm.corpus import scratch
from afterimage.llm.words import SPACE, concat_texts, slice_bounds, text_slices
from afterimage.operators.joins import lookup

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

_NGRAM_BITS = 8 * MAX_NGRAM_LENGTH
_TEXT_BYTES_PER_SLICE = 1 << 17
_SLICES_PER_AGGREGATION = 64
_LEVELS_PER_DOUBLING = 8


@dataclass(frozen=True)
class LanguageProfiles:
    """All language profiles as parallel arrays of n-gram, language index and rank, sorted by n-gram."""

    languages: list[str]
    grams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray
    size: int


def train_profiles(docs: DataFrame, size: int = 4000) -> LanguageProfiles:
    """Rank the `size` most frequent n-grams per `lang`, counted over the full `text` of every row.

    Rows with no language or no letters are ignored. Rows are not deduplicated. Frequency ties are
    broken by n-gram length, then by byte value, both ascending.
    """
    labelled = docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram long, count long"
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    with scratch(docs.sparkSession) as checkpoint:
        counts = checkpoint(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        )
        ranked = (
            _top_frequency_levels(counts, size)
            .withColumn("place", rank)
            .where(F.col("place") <= size)
        )
        top_ngrams = ranked.toArrow().to_pandas().sort_values("gram")
    languages = (
        top_ngrams.groupby("lang")["count"]
        .sum()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    lang_ids = languages.get_indexer(top_ngrams["lang"])
    return LanguageProfiles(
        list(languages),
        top_ngrams["gram"].to_numpy(),
        lang_ids,
        top_ngrams["place"].to_numpy() - 1,
        size,
    )


def identify_language(
    text: Column | str, profiles: LanguageProfiles, doc_profile_size: int = 400
) -> Column:
    """Return a struct of the nearest `lang` and its `score`, using the full text's top `doc_profile_size` n-grams.

    An n-gram missing from a language's profile incurs a penalty equal to the profile size. The score
    is 1 if all ranks match and 0 if no n-gram is known. Ties go to the language with the most training
    text. Returns `und` with score 0 if the text is null or has no letters, or if `profiles` is empty.
    """
    doc_profile_size = min(doc_profile_size, profiles.size)

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        run_starts = np.flatnonzero(is_run_start(profiles.grams))
        ngram_index = pd.DataFrame(
            {"first": run_starts, "count": run_lengths(profiles.grams)},
            profiles.grams[run_starts],
        )
        for texts in batches:
            slices = (
                texts[start:end]
                for start, end in slice_bounds(texts, _TEXT_BYTES_PER_SLICE)
            )
            yield pa.concat_arrays(
                [
                    _find_nearest_language(
                        chunk, profiles, ngram_index, doc_profile_size
                    )
                    for chunk in slices
                ]
            )

    return identify((F.col(text) if isinstance(text, str) else text).cast("string"))


def _top_frequency_levels(counts: DataFrame, size: int) -> DataFrame:
    """Prefilter to the log-frequency buckets containing each language's top `size` n-grams, so fewer rows are ranked."""
    bucketed = counts.withColumn(
        "level", F.floor(_LEVELS_PER_DOUBLING * F.log2("count"))
    )
    count_above = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("level"))
    ) - F.col("count")
    top_buckets = (
        bucketed.groupBy("lang", "level")
        .count()
        .withColumn("higher", count_above)
        .where(F.col("higher") < size)
    )
    return lookup(bucketed, top_buckets, ["lang", "level"], "left_semi")


def _find_nearest_language(
    texts: pa.Array,
    profiles: LanguageProfiles,
    ngram_index: pd.DataFrame,
    doc_profile_size: int,
) -> pa.StructArray:
    """Return each text's best language and score. `ngram_index` maps n-grams to their offset and count in `profiles`."""
    text_ids, ngrams, ranks = _build_document_profiles(texts, doc_profile_size)
    max_distances = (
        np.maximum(np.bincount(text_ids, minlength=len(texts)), 1) * profiles.size
    )
    index_rows = ngram_index.index.get_indexer(ngrams)
    offsets, counts = ngram_index.to_numpy()[index_rows[index_rows >= 0]].T
    doc_entries = np.repeat(np.flatnonzero(index_rows >= 0), counts)
    lang_entries = concat_ranges(offsets, counts)

    labels = pa.array([*profiles.languages, UNDETERMINED])
    similarity = profiles.size - np.abs(
        profiles.ranks[lang_entries] - ranks[doc_entries]
    )
    flat_indices = (
        text_ids[doc_entries] * len(labels) + profiles.language_numbers[lang_entries]
    )
    scores = (
        np.bincount(flat_indices, similarity, len(texts) * len(labels)).reshape(
            len(texts), -1
        )
        / max_distances[:, None]
    )
    has_letter = (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    best_ids = np.where(has_letter, scores.argmax(axis=1), len(profiles.languages))
    return pa.StructArray.from_arrays(
        [labels.take(best_ids), scores[np.arange(len(texts)), best_ids]],
        ["lang", "score"],
    )


def _build_document_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text indices, n-grams and ranks of each text's `size` most frequent n-grams."""
    text_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    max_count = counts.max(initial=0)
    # Packing (text, descending count, position) into one integer is much faster than a three-key sort.
    sorted_keys = np.sort(
        (text_ids * max_count + max_count - counts) * len(counts)
        + np.arange(len(counts))
    )
    ranks = concat_ranges(0, run_lengths(text_ids))
    in_profile = ranks < size
    return (
        text_ids[in_profile],
        ngrams[sorted_keys[in_profile] % max(len(counts), 1)],
        ranks[in_profile],
    )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted group ids, n-grams and counts. Words are lowercased letter sequences, space-padded on both sides."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    data, offsets = concat_texts(normalized, b" ")
    data = np.frombuffer(b" " + data + b" " * MAX_NGRAM_LENGTH, np.uint8)
    is_letter, n_starts = data != SPACE, offsets[-1]
    prefixes = group_ids[run_ids(np.diff(offsets))].astype(np.int64) << _NGRAM_BITS
    ngrams, keys = np.zeros(n_starts, np.int64), []
    has_letter = np.zeros(n_starts, bool)
    within_word = np.ones(n_starts, bool)
    for offset in range(MAX_NGRAM_LENGTH):
        ngrams = ngrams << 8 | data[offset : offset + n_starts]
        has_letter |= is_letter[offset : offset + n_starts]
        keys.append((prefixes | ngrams)[has_letter & within_word])
        if offset:
            within_word &= is_letter[offset : offset + n_starts]
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(is_run_start(keys))
    return (
        keys[run_starts] >> _NGRAM_BITS,
        keys[run_starts] & ((1 << _NGRAM_BITS) - 1),
        np.diff(run_starts, append=len(keys)),
    )


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        languages = batch["lang"].dictionary_encode()
        lang_ids, ngrams, counts = _count_ngrams(
            batch["text"], languages.indices.to_numpy()
        )
        return pa.table(
            {
                "lang": languages.dictionary.take(lang_ids),
                "gram": ngrams,
                "count": counts,
            }
        )

    for partial_counts in batched(
        map(count_batch, text_slices(batches, _TEXT_BYTES_PER_SLICE)),
        _SLICES_PER_AGGREGATION,
    ):
        totals = (
            pa.concat_tables(partial_counts)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()
