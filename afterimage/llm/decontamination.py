"""Detect benchmark contamination in training documents using winnowing.

Documents and benchmark items keep only the minimum n-gram hash of each sliding window. The window
size guarantees that every shared passage of the required length has a fingerprint in common. The two
sides are joined on fingerprint, and each hit is extended using the context words stored with the
fingerprint. Full texts are never shuffled for the join.

A bitset of the benchmark's fingerprints filters out nearly all corpus fingerprints before the join.
Its size is capped; a benchmark that exceeds its capacity only raises the false positive rate.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterimage.llm.arrays import list_array
from afterimage.llm.corpus import deduplicate_by_id, scratch, settle
from afterimage.llm.screen import MAX_FILTER_BITS, Screen
from afterimage.llm.words import ALPHANUMERIC, Words, text_slices
from afterimage.operators.joins import lookup

_FINGERPRINTS_SCHEMA = "n_words long, prints array<struct<fingerprint: long, place: long, around: array<long>>>"
# Padding for positions beyond either end of a text. The values differ so that no match extends past an end.
_OUTSIDE_DOCUMENT, _OUTSIDE_ITEM = 0, 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    max_screen_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """Find every run of `window_words` words that a document shares with an item of `benchmark` (`item_id`, `text`).

    Shorter items must match in full. Returns one row per document with `doc_id`, `n_words`, `n_hit`
    (matched word count), `spans` (matched words as half-open `start`, `end` ranges), the sorted
    `item_ids`, and `contaminated`: whether `n_hit` is nonzero and at least `min_percent` percent of `n_words`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased, and are
    compared by 64-bit hash. Null and empty texts have no words, so they never match. Duplicate items
    count once; an item with a null id can match but is not listed. Documents are deduplicated with
    `deduplicate_by_id`. An empty benchmark leaves all documents uncontaminated, and an empty corpus
    gives an empty result.
    """
    with scratch(docs.sparkSession) as checkpoint:
        items = checkpoint(
            _fingerprint_items(
                benchmark.select("item_id", F.col("text").cast("string")), window_words
            )
        )
        min_length = F.least("n_words", F.lit(window_words)).alias("needed")
        item_index = items.select(
            "item_id", min_length, F.inline("prints")
        ).withColumnRenamed("around", "item_around")
        tiers = sorted(
            {
                _length_tier(row.needed, window_words)
                for row in item_index.select("needed").distinct().collect()
            }
        )
        prefilter = Screen.of(item_index.select("fingerprint"), max_screen_bits)

        fingerprinted = checkpoint(
            _fingerprint_documents(
                deduplicate_by_id(docs, "text"), tiers, window_words, prefilter
            )
        )
        hits = lookup(
            fingerprinted.select("doc_id", F.inline("prints")),
            item_index.drop("place"),
            ["fingerprint"],
        )
        doc_spans = fingerprinted.select("doc_id", "n_words").join(
            _merge_document_spans(_extend_hits(hits, window_words)), "doc_id", "left"
        )
        n_hit = F.coalesce("n_hit", F.lit(0))
        return settle(
            doc_spans.select(
                "doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                F.coalesce("spans", F.array()).alias("spans"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
                    "contaminated"
                ),
            )
        )


def _length_tier(n_words: int, window_words: int) -> int:
    """Return an item's winnowing length. Short items share a few tiers, as each tier costs a pass over the words."""
    return window_words if n_words >= window_words else (1 << n_words.bit_length()) // 2


def _winnow(words: Words, tier: int) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and fingerprints such that any `tier` consecutive words contain at least one."""
    ngram_size = min(tier, tier // 2 + 2)
    return words.winnow(ngram_size, tier - ngram_size + 1)


def _fingerprint_items(items: DataFrame, window_words: int) -> DataFrame:
    def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words.of(batch["text"], ALPHANUMERIC)
            tiers = np.array(
                [_length_tier(count, window_words) for count in words.counts.tolist()]
            )
            selected = []
            for tier in np.unique(tiers[tiers > 0]).tolist():
                positions, fingerprints = _winnow(words, tier)
                in_tier = tiers[words.texts_at(positions)] == tier
                selected.append((positions[in_tier], fingerprints[in_tier]))
            yield _with_fingerprints(
                batch, words, selected, window_words, _OUTSIDE_ITEM
            )

    return items.mapInArrow(
        fingerprint, f"item_id {dict(items.dtypes)['item_id']}, {_FINGERPRINTS_SCHEMA}"
    )


def _fingerprint_documents(
    docs: DataFrame, tiers: Sequence[int], window_words: int, prefilter: Screen
) -> DataFrame:
    def fingerprint(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words.of(batch["text"], ALPHANUMERIC)
            selected = []
            for tier in tiers:
                positions, fingerprints = _winnow(words, tier)
                is_candidate = prefilter.admits(fingerprints)
                selected.append((positions[is_candidate], fingerprints[is_candidate]))
            yield _with_fingerprints(
                batch, words, selected, window_words, _OUTSIDE_DOCUMENT
            )

    return docs.mapInArrow(fingerprint, f"doc_id long, {_FINGERPRINTS_SCHEMA}")


def _with_fingerprints(
    batch: pa.RecordBatch,
    words: Words,
    selected: list[tuple[np.ndarray, np.ndarray]],
    window_words: int,
    padding: int,
) -> pa.RecordBatch:
    """Replace each text with its fingerprints, each carrying the context words of every window that overlaps it."""
    positions, fingerprints = map(
        np.concatenate, zip((np.empty(0, np.int64), np.empty(0, np.uint64)), *selected)
    )
    order = np.argsort(positions)
    positions, text_ids = positions[order], words.texts_at(positions[order])
    context_idx = positions[:, None] + np.arange(1 - window_words, window_words)
    in_bounds = (context_idx >= words.bounds[text_ids, None]) & (
        context_idx < words.bounds[text_ids + 1, None]
    )
    context = np.full(context_idx.shape, padding)
    context[in_bounds] = words.hashes[context_idx[in_bounds]].view(np.int64)
    fields = {
        "fingerprint": fingerprints[order].view(np.int64),
        "place": positions - words.bounds[text_ids],
        "around": list_array(
            context.ravel(), np.full(len(positions), context_idx.shape[1])
        ),
    }
    per_text = list_array(
        pa.record_batch(fields).to_struct_array(),
        np.bincount(text_ids, minlength=len(batch)),
    )
    return (
        batch.drop_columns("text")
        .append_column("n_words", pa.array(words.counts))
        .append_column("prints", per_text)
    )


def _extend_hits(hits: DataFrame, window_words: int) -> DataFrame:
    """Extend each hit in both directions while the words match, and keep those that reach the required length."""

    def count_leading_matches(is_match: Column) -> Column:
        return F.array_position(F.array_append(is_match, False), False) - 1

    compared = hits.withColumn(
        "same",
        F.zip_with("around", "item_around", lambda word, item_word: word == item_word),
    )
    start = F.col("place") - count_leading_matches(
        F.reverse(F.slice("same", 1, window_words - 1))
    )
    end = F.col("place") + count_leading_matches(
        F.slice("same", window_words, window_words)
    )
    matches = compared.select(
        "doc_id", "item_id", "needed", start.alias("start"), end.alias("end")
    )
    return matches.filter(F.col("end") - F.col("start") >= F.col("needed"))


def _merge_document_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping matches into spans."""
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_starts = matches.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    spans = (
        with_span_starts.withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    return spans.groupBy("doc_id").agg(
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
    )
