"""Search all earlier documents for near-duplicate passages not already covered by known passages.

1. Map every n-gram of `anchor_words` words to its first occurrence in the corpus.
2. Mark a window as a candidate if it has an uncovered word and `max_edits` edits could account for
   all of its n-grams that appear in no earlier document.
3. Use the non-overlapping n-grams of candidate windows as anchors. Compare each anchor's context (the
   query) with all source contexts containing it (`anchoring`). Anchors that first occur in the same block
   are grouped, so a shared line or periodic span is compared once rather than at every word.
4. Prune chance matches, which grow with corpus size; a true duplicate shares several n-grams. If an
   anchor has too few neighboring n-grams from its own first-occurrence document, compare it only with
   sources where a neighboring n-gram has the same first-occurrence document as one near the anchor.
5. For skewed blocks, search one tile of sources first, which resolves most true duplicates. Compare a
   window with the remaining sources only if it is still a candidate and the block's earlier sources
   also contain enough of its shorter n-grams.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from afterimage.functions.flags import is_true
from afterimage.llm.anchoring import (
    ASKER_PADDING,
    BLOCK_WORDS,
    HOLDER_PADDING,
    LEAST_CODE,
    Contexts,
    MatchTolerance,
    find_repeats,
)
from afterimage.llm.arrays import (
    binary_array,
    combine,
    is_run_start,
    list_array,
    mix64,
    run_offsets,
    run_ids,
    concat_ranges,
    run_lengths,
    window_sums,
)
from afterimage.llm.corpus import (
    CheckpointFn,
    choose_num_partitions,
    scratch,
    broadcast_model,
)
from afterimage.llm.screen import Screen
from afterimage.llm.shards import SHARD_SCHEMA, scatter_to_shards, gather_from_shard
from afterimage.llm.words import NON_SPACE, Words, text_slices
from afterimage.operators.joins import broadcast_if_small
from afterimage.operators.matching import build_key_filter

TILE_ROWS = 1 << 13

_CODE = np.dtype("<u4")
_SIGHTING = {"hash": _CODE, "doc_id": np.dtype("<i8"), "start": np.dtype("<i4")}
_REPEAT = {
    "doc_id": np.dtype("<i8"),
    "start": np.dtype("<i4"),
    "shift": np.dtype("<i8"),
}
_STRETCH = np.dtype([("start", "<i4"), ("length", "<i4"), ("shift", "<i8")])
_TEXT_BYTES_PER_SHARD = 8 << 20
_PLACE_BITS = 16
_ANCHORS = pa.list_(pa.int64())
_LEAST_BYTES_PER_PASS = 256 << 20
_TEXT_PASSES = 2
_SCREEN_BITS_PER_HASH = 32
_CONTEXTS_PER_BATCH = 1 << 12
_CONTEXTS = (
    "block long, doc_id long, start long, slack long, codes binary, open binary, "
    "anchors array<long>, company array<long>"
)
_FOUND = ["doc_id", "start", "end", "source_id", "n_edits"]


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def find_remaining_passages(
    docs: DataFrame,
    known: DataFrame,
    rule: MatchTolerance,
    checkpoint: CheckpointFn,
    text_bytes: int | None = None,
) -> DataFrame:
    """Return `doc_id`, `start`, `end`, `source_id` and `n_edits` for matches not covered by the `passages` in `known`."""
    text_bytes = total_text_bytes(docs) if text_bytes is None else text_bytes
    # A shuffle of all n-grams or all texts is as large as the corpus. Split it into passes to limit peak disk usage.
    n_passes = _TEXT_PASSES if text_bytes > _LEAST_BYTES_PER_PASS else 1
    pass_filters = [
        F.pmod(F.xxhash64("doc_id"), F.lit(n_passes)) == pass_index
        for pass_index in range(n_passes)
    ]
    seen = _find_seen_ngrams(
        docs,
        rule,
        choose_num_partitions(docs.sparkSession, text_bytes, _TEXT_BYTES_PER_SHARD),
        n_passes,
        checkpoint,
    )
    queries = _in_turn(
        (
            _build_query_contexts(docs, seen.filter(in_pass), known, rule)
            for in_pass in pass_filters
        ),
        checkpoint,
    )
    find_sources = _build_source_search(queries, rule)
    sources = _in_turn(
        (
            find_sources(docs.filter(in_pass), seen.filter(in_pass))
            for in_pass in pass_filters
        ),
        checkpoint,
    )
    large_blocks = sources.groupBy("block").count().filter(F.col("count") > TILE_ROWS)
    skewed_blocks = broadcast_if_small(
        checkpoint(
            large_blocks.join(queries.select("block").distinct(), "block", "left_semi")
        )
    )
    sized_sources = sources.join(skewed_blocks, "block", "left")
    is_deferred = is_true(
        F.pmod(F.hash("doc_id", "start"), F.ceil(F.col("count") / TILE_ROWS)) > 0
    )
    matches = _search_contexts(
        queries.union(sized_sources.filter(~is_deferred).drop("count")),
        rule,
        text_bytes,
        checkpoint,
    )
    if not skewed_blocks.isEmpty():
        skewed_queries, skewed_sources = (
            df.join(skewed_blocks, "block", "left_semi") for df in (queries, sources)
        )
        filter_query_docs = build_key_filter(
            checkpoint(skewed_queries.select("doc_id").distinct()), ["doc_id"]
        )
        nearby = checkpoint(
            filter_query_docs(seen).join(
                _find_nearby_ngrams(skewed_sources, rule), "doc_id", "left"
            )
        )
        passages = known.select("doc_id", F.inline("passages")).union(matches)
        known = passages.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "end")).alias("passages")
        )
        unresolved = checkpoint(
            _build_query_contexts(docs, nearby, known, rule).join(
                skewed_blocks, "block", "left_semi"
            )
        )
        matches = matches.union(
            _search_contexts(
                unresolved.union(sized_sources.filter(is_deferred).drop("count")),
                rule,
                text_bytes,
                checkpoint,
            )
        )
    doc_window = Window.partitionBy("doc_id").orderBy(
        "start", F.desc("end"), "n_edits", "source_id"
    )
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("reached", prev_max_end)
        .filter("reached IS NULL OR end > reached")
        .select(*_FOUND)
    )


def _search_contexts(
    contexts: DataFrame, rule: MatchTolerance, text_bytes: int, checkpoint: CheckpointFn
) -> DataFrame:
    """Find matching passages between the query and source rows of `contexts`."""
    tiles, n_rows = _assign_tiles(contexts, checkpoint)
    # Contexts overlap, so shuffle them in passes to keep disk usage close to the size of the text.
    n_passes = math.ceil(
        (n_rows + 1)
        * rule.width
        * _CODE.itemsize
        / max(text_bytes, _LEAST_BYTES_PER_PASS)
    )
    shards = choose_num_partitions(contexts.sparkSession, n_rows // n_passes, TILE_ROWS)
    parts = (
        tiles.filter(F.pmod("tile", F.lit(n_passes)) == pass_index)
        for pass_index in range(n_passes)
    )
    return _in_turn((_compared(part, rule, shards) for part in parts), checkpoint)


def _in_turn(parts: Iterable[DataFrame], checkpoint: CheckpointFn) -> DataFrame:
    """Union all parts, checkpointing each one and freeing its shuffle files before starting the next."""
    return reduce(DataFrame.union, map(checkpoint, parts))


def _min_shared_ngrams(rule: MatchTolerance) -> int:
    """Return the minimum number of anchor-length n-grams that a shortest match shares with its source."""
    return max(rule.min_words + 1 - rule.anchor_words * (rule.max_edits + 1), 1)


def _find_seen_ngrams(
    docs: DataFrame,
    rule: MatchTolerance,
    shards: int,
    n_passes: int,
    keep: CheckpointFn,
) -> DataFrame:
    """Find each document's anchor-length n-grams that occur in an earlier document, in `_merge_seen_spans` format."""
    with scratch(docs.sparkSession) as checkpoint:
        parts = (
            _later(
                _shard_ngram_occurrences(docs, rule, shards, pass_index, n_passes),
                shards,
            )
            for pass_index in range(n_passes)
        )
        return keep(_merge_seen_spans(_in_turn(parts, checkpoint)))


def _shard_ngram_occurrences(
    docs: DataFrame, rule: MatchTolerance, shards: int, pass_index: int, n_passes: int
) -> DataFrame:
    """Hash-partition the anchor-length n-grams assigned to this pass across its fraction of the shards."""

    def partition_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words.of(batch["text"], NON_SPACE)
            ngram_counts = np.maximum(words.counts - rule.anchor_words + 1, 0)
            hashes = words.grams(rule.anchor_words)[
                words.window_starts(rule.anchor_words)
            ]
            rows = np.flatnonzero(hashes.astype(_CODE) % n_passes == pass_index)
            doc_offsets = run_offsets(ngram_counts)
            pass_counts = np.diff(np.searchsorted(rows, doc_offsets))
            hashes = hashes[rows]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), pass_counts)
            starts = rows - np.repeat(doc_offsets[:-1], pass_counts)
            yield scatter_to_shards(
                hashes, math.ceil(shards / n_passes), _SIGHTING, hashes, doc_ids, starts
            )

    return docs.mapInArrow(partition_ngrams, SHARD_SCHEMA)


def _find_nearby_ngrams(sources: DataFrame, rule: MatchTolerance) -> DataFrame:
    """Find each document's n-grams shorter than an anchor that occur in an earlier source of the same block.

    The `nearby` column uses the `_merge_seen_spans` format, with positions encoded as `start * anchor_words + length`.
    """
    shards = choose_num_partitions(
        sources.sparkSession, sources.count(), _CONTEXTS_PER_BATCH
    )

    def partition_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            chunk
            for input_batch in batches
            for chunk in pa.table(input_batch).to_batches(_CONTEXTS_PER_BATCH)
        ):
            blocks, doc_ids, context_starts = (
                batch[name].to_numpy() for name in ("block", "doc_id", "start")
            )
            codes = _unpack_column(pa.chunked_array([batch["codes"]]), _CODE).reshape(
                -1, rule.width
            )
            ngrams = combine(blocks.view(np.uint64)[:, None], codes)
            is_word = codes >= LEAST_CODE
            for offset in range(1, rule.anchor_words - 1):
                ngrams = combine(ngrams[:, :-1], codes[:, offset:])
                rows, positions = np.nonzero(is_word[:, :-offset] & is_word[:, offset:])
                hashes = ngrams[rows, positions]
                slots = (
                    (context_starts[rows] + positions) * rule.anchor_words + offset + 1
                )
                dedup_keys = combine(
                    combine(hashes, doc_ids[rows].view(np.uint64)),
                    slots.view(np.uint64),
                )
                unique_idx = np.sort(np.unique(dedup_keys, return_index=True)[1])
                yield scatter_to_shards(
                    hashes[unique_idx],
                    shards,
                    _SIGHTING,
                    hashes[unique_idx],
                    doc_ids[rows[unique_idx]],
                    slots[unique_idx],
                )

    occurrences = sources.select("block", "doc_id", "start", "codes").mapInArrow(
        partition_ngrams, SHARD_SCHEMA
    )
    return _merge_seen_spans(_later(occurrences, shards)).select(
        "doc_id", F.col("seen").alias("nearby")
    )


def _later(sightings: DataFrame, shards: int) -> DataFrame:
    """Return n-grams seen in an earlier document, each with the shift to its first occurrence, sharded by document.

    Equal n-grams share a first occurrence. Hash or position collisions only add candidate windows or comparisons.
    """

    def find_repeated_ngrams(shard: pa.Table) -> pa.Table:
        hashes, doc_ids, starts = gather_from_shard(shard, _SIGHTING)
        sorted_keys = np.sort(
            hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
        )
        is_first = is_run_start(sorted_keys >> 32)
        sorted_keys = sorted_keys[~(is_first & np.roll(is_first, -1))]
        rows = sorted_keys.astype(np.uint32)
        group_sizes = run_lengths(sorted_keys >> 32)
        doc_ids = doc_ids[rows]
        starts = starts[rows]
        group_starts = run_offsets(group_sizes)[:-1]
        is_repeat = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, group_starts), group_sizes
        )
        positions = np.where(
            is_repeat, np.iinfo(np.int64).max, (doc_ids << _PLACE_BITS) + starts
        )
        shifts = (
            np.repeat(np.minimum.reduceat(positions, group_starts), group_sizes)
            - starts
        )
        repeat_idx = np.flatnonzero(is_repeat)[np.argsort(rows[is_repeat])]
        shard_keys = mix64(doc_ids[repeat_idx].view(np.uint64))
        return pa.table(
            scatter_to_shards(
                shard_keys,
                shards,
                _REPEAT,
                doc_ids[repeat_idx],
                starts[repeat_idx],
                shifts[repeat_idx],
            )
        )

    return sightings.groupBy("shard").applyInArrow(find_repeated_ngrams, SHARD_SCHEMA)


def _merge_seen_spans(repeated_ngrams: DataFrame) -> DataFrame:
    """Count each document's repeated n-grams (`n_seen`) and merge consecutive ones with equal shift into spans (`seen`)."""

    def merge_spans(shard: pa.Table) -> pa.Table:
        doc_ids, starts, shifts = gather_from_shard(shard, _REPEAT)
        encoded_ids = pc.dictionary_encode(doc_ids)
        positions = encoded_ids.indices.to_numpy().astype(np.int64) << 32 | starts
        order = np.argsort(positions)
        lengths = run_lengths(positions[order] - np.arange(len(order)), shifts[order])
        first_rows = order[run_offsets(lengths)[:-1]]
        spans = np.rec.fromarrays(
            [starts[first_rows], lengths, shifts[first_rows]], dtype=_STRETCH
        )
        seen = binary_array(
            spans.view(np.uint8), run_lengths(doc_ids[first_rows]) * _STRETCH.itemsize
        )
        return pa.table(
            {
                "doc_id": encoded_ids.dictionary,
                "n_seen": np.bincount(encoded_ids.indices),
                "seen": seen,
            }
        )

    return repeated_ngrams.groupBy("shard").applyInArrow(
        merge_spans, "doc_id long, n_seen long, seen binary"
    )


def _listed(column: pa.Array, row_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand each row's spans into n-gram positions (plus the row's offset) and shifts. Null is treated as empty."""
    column = column.fill_null(b"")
    spans = _unpack_column(pa.chunked_array([column]), _STRETCH)
    byte_lengths = pc.binary_length(column).to_numpy()
    starts = np.repeat(row_offsets, byte_lengths // _STRETCH.itemsize) + spans["start"]
    return concat_ranges(starts, spans["length"]), np.repeat(
        spans["shift"], spans["length"]
    )


def _first_occurrences(
    batch: pa.RecordBatch, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether the n-gram at each word occurs in an earlier document, and the shift to its first occurrence."""
    seen_positions, seen_shifts = _listed(batch["seen"], words.bounds[:-1])
    is_seen = np.zeros(len(words.hashes), bool)
    shifts = np.repeat(batch["doc_id"].to_numpy() << _PLACE_BITS, words.counts)
    is_seen[seen_positions], shifts[seen_positions] = True, seen_shifts
    return is_seen, shifts


def _first_occurrence_ids(words: Words, shifts: np.ndarray) -> np.ndarray:
    """Return the id of the document where each word's n-gram first occurs. Large word offsets overflow into a higher id."""
    return (concat_ranges(0, words.counts) + shifts) >> _PLACE_BITS


def _shortest_unseen_lengths(
    batch: pa.RecordBatch, words: Words, is_seen: np.ndarray, rule: MatchTolerance
) -> np.ndarray:
    """Return the length of the shortest n-gram at each word that no source contains, or `min_words + 1` if unknown."""
    lengths = np.where(is_seen, rule.min_words + 1, rule.anchor_words)
    if "nearby" in batch.column_names:
        is_nearby = np.zeros(len(lengths) * rule.anchor_words, bool)
        is_nearby[
            _listed(batch["nearby"], words.bounds[:-1] * rule.anchor_words)[0]
        ] = True
        for length in reversed(range(2, rule.anchor_words)):
            lengths[~is_nearby[length :: rule.anchor_words]] = length
    return lengths


def _filter_by_edit_bound(
    windows: np.ndarray, unseen_lengths: np.ndarray, rule: MatchTolerance
) -> np.ndarray:
    """Keep windows with at most `max_edits` non-overlapping unseen n-grams, since each requires a separate edit."""
    ends = np.append(
        np.arange(len(unseen_lengths)) + unseen_lengths, len(unseen_lengths) + 1
    )
    next_end = np.minimum.accumulate(ends[::-1])[::-1].copy()
    cursors = windows
    for _ in range(rule.max_edits + 1):
        cursors = next_end.take(cursors, mode="clip")
    return windows[cursors > windows + rule.min_words]


def _spans_near_anchors(
    words: Words,
    anchors: np.ndarray,
    first_doc_ids: np.ndarray,
    mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (anchor index, id, length) for spans near each anchor that are in `mask` and share a first-occurrence id."""
    bounds = run_offsets(run_lengths(first_doc_ids, mask))
    text_ids = words.texts_at(anchors)
    selected_spans = np.flatnonzero(mask[bounds[:-1]])
    starts = bounds[selected_spans]
    ends = bounds[selected_spans + 1]
    first_spans = np.searchsorted(
        ends, np.maximum(anchors - radius, words.bounds[text_ids]), "right"
    )
    counts = (
        np.searchsorted(
            starts, np.minimum(anchors + radius + 1, words.bounds[text_ids + 1])
        )
        - first_spans
    )
    nearby_spans = concat_ranges(first_spans, counts)
    return (
        run_ids(counts),
        first_doc_ids[starts[nearby_spans]],
        (ends - starts)[nearby_spans],
    )


def _neighbor_ids(
    words: Words,
    anchors: np.ndarray,
    first_doc_ids: np.ndarray,
    is_seen: np.ndarray,
    windows: np.ndarray,
    rule: MatchTolerance,
) -> pa.ListArray:
    """Return first-occurrence ids per anchor, such that any source matching a candidate window there has one nearby."""
    min_shared = _min_shared_ngrams(rule)
    lengths = run_lengths(first_doc_ids, is_seen)
    # Most windows cannot match without a long span, so the ids of their short spans can be omitted.
    is_short = is_seen & np.repeat(lengths < min_shared, lengths)
    fragmented_windows = _filter_by_edit_bound(
        windows, np.where(is_short, rule.min_words + 1, rule.anchor_words), rule
    )
    is_fragmented = np.isin(
        anchors,
        _covered_positions(fragmented_windows, rule.min_words - rule.anchor_words + 1),
    )
    rows, neighbor_ids, span_lengths = _spans_near_anchors(
        words, anchors, first_doc_ids, is_seen, rule.reach
    )
    is_same_doc = neighbor_ids == first_doc_ids[anchors[rows]]
    has_enough_same_doc = np.bincount(rows, span_lengths * is_same_doc) >= min_shared
    is_selected = np.where(
        has_enough_same_doc[rows],
        is_same_doc,
        ~is_same_doc & ((span_lengths >= min_shared) | is_fragmented[rows]),
    )
    return list_array(
        neighbor_ids[is_selected],
        np.bincount(rows[is_selected], minlength=len(anchors)),
    )


def _build_query_contexts(
    docs: DataFrame, seen: DataFrame, known: DataFrame, rule: MatchTolerance
) -> DataFrame:
    """Build contexts around the `anchors` of candidate windows, with a bitmask of their uncovered words in `open`.

    `company` holds a hash of each (anchor, first-occurrence id) pair from `_neighbor_ids`.
    """
    ngrams_per_window = rule.min_words - rule.anchor_words + 1

    def extract_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words.of(batch["text"], NON_SPACE)
            (is_seen, shifts), is_covered = _first_occurrences(batch, words), np.zeros(
                len(words.hashes), bool
            )
            starts, ends, *_ = (
                field.to_numpy() for field in batch["passages"].flatten().flatten()
            )
            doc_offsets = np.repeat(
                words.bounds[:-1], batch["passages"].value_lengths().fill_null(0)
            )
            for start, end in zip(doc_offsets + starts, doc_offsets + ends):
                is_covered[start:end] = True
            windows = words.window_starts(rule.min_words)
            windows = windows[
                window_sums(is_seen, ngrams_per_window)[windows]
                >= _min_shared_ngrams(rule)
            ]
            windows = windows[
                window_sums(is_covered, rule.min_words)[windows] < rule.min_words
            ]
            unseen_lengths = _shortest_unseen_lengths(batch, words, is_seen, rule)
            windows = _filter_by_edit_bound(windows, unseen_lengths, rule)
            anchors = _covered_positions(windows, ngrams_per_window)
            is_candidate = np.zeros(len(is_covered), bool)
            anchors = anchors[is_seen[anchors]]
            anchors = anchors[
                (anchors - words.bounds[words.texts_at(anchors)]) % rule.anchor_words
                == 0
            ]
            is_candidate[_covered_positions(windows, rule.min_words)] = True
            neighbor_ids = _neighbor_ids(
                words,
                anchors,
                _first_occurrence_ids(words, shifts),
                is_seen,
                windows,
                rule,
            )
            yield from _extract_contexts(
                batch,
                words,
                anchors,
                shifts,
                rule,
                is_candidate & ~is_covered,
                neighbor_ids,
            )

    seen = seen.filter(F.col("n_seen") >= _min_shared_ngrams(rule))
    candidate_docs = (
        build_key_filter(seen, ["doc_id"])(docs)
        .join(seen.hint("merge"), "doc_id")
        .join(known, "doc_id", "left")
    )
    return candidate_docs.mapInArrow(extract_queries, _CONTEXTS)


def _covered_positions(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the distinct positions in the ranges `[start, start + length)`. `starts` must be sorted ascending."""
    return concat_ranges(
        starts, np.minimum(np.diff(starts, append=starts[-1:] + length), length)
    )


def _build_hash_filter(
    queries: DataFrame, column: str
) -> Callable[[np.ndarray], np.ndarray]:
    """Build an approximate membership filter returning the indices of hashes that may be in the array column."""
    # Each false positive costs an extra context, so a second filter checks the other half of the hash.
    with scratch(queries.sparkSession) as checkpoint:
        distinct_hashes = checkpoint(
            queries.select(F.explode(column).alias("hash")).distinct()
        )
        halves = (
            distinct_hashes.select(F.shiftrightunsigned("hash", bits))
            for bits in (0, 32)
        )
        filters = broadcast_model(
            queries.sparkSession,
            [Screen.of(half, bits_per_hash=_SCREEN_BITS_PER_HASH) for half in halves],
        )

    def filter_hashes(hashes: np.ndarray) -> np.ndarray:
        low_bits_filter, high_bits_filter = filters.value
        positions = np.flatnonzero(low_bits_filter.admits(hashes))
        return positions[high_bits_filter.admits(hashes[positions] >> 32)]

    return filter_hashes


def _build_source_search(
    queries: DataFrame, rule: MatchTolerance
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Build a function of `(docs, seen)` that extracts source contexts matching the queries' anchors and neighbor ids.

    Texts that are too short to be a source are skipped.
    """
    filter_anchors = _build_hash_filter(queries, "anchors")
    filter_neighbors = _build_hash_filter(queries, "company")

    def extract_sources(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words.of(batch["text"], NON_SPACE)
            ngrams = words.grams(rule.anchor_words)
            shifts = _first_occurrences(batch, words)[1]
            starts = filter_anchors(ngrams)
            text_ids = words.texts_at(starts)
            in_bounds = starts + rule.anchor_words <= words.bounds[text_ids + 1]
            starts = starts[
                in_bounds & (words.counts[text_ids] >= rule.min_words - rule.max_edits)
            ]
            rows, neighbor_ids, _ = _spans_near_anchors(
                words,
                starts,
                _first_occurrence_ids(words, shifts),
                np.ones(len(shifts), bool),
                rule.reach,
            )
            # A very long text spans several first-occurrence ids, so equal n-grams in it may have different ids.
            is_candidate = words.counts[words.texts_at(starts)] >= 1 << _PLACE_BITS
            is_candidate[
                rows[
                    filter_neighbors(
                        combine(ngrams[starts[rows]], neighbor_ids.view(np.uint64))
                    )
                ]
            ] = True
            order, group_sizes = _group_anchors(words, starts, shifts)
            is_selected = np.repeat(
                np.logical_or.reduceat(
                    is_candidate[order], run_offsets(group_sizes)[:-1]
                ),
                group_sizes,
            )
            yield from _extract_contexts(
                batch, words, starts[order[is_selected]], shifts, rule
            )

    return lambda docs, seen: docs.join(
        seen.hint("merge"), "doc_id", "left"
    ).mapInArrow(extract_sources, _CONTEXTS)


def _group_anchors(
    words: Words, anchors: np.ndarray, shifts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group anchors by text, local block and first-occurrence block, returning the sort order and group sizes."""
    text_ids = words.texts_at(anchors)
    starts = anchors - words.bounds[text_ids]
    blocks, block_offsets = np.divmod(starts + shifts[anchors], BLOCK_WORDS)
    group_keys = (blocks, (starts - block_offsets) // BLOCK_WORDS, text_ids)
    order = np.lexsort(group_keys)
    return order, run_lengths(*(key[order] for key in group_keys))


def _extract_contexts(
    batch: pa.RecordBatch,
    words: Words,
    anchors: np.ndarray,
    shifts: np.ndarray,
    rule: MatchTolerance,
    is_uncovered: np.ndarray | None = None,
    neighbors: pa.ListArray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield the words around each anchor group, aligned to the block of its first occurrence."""
    text_ids, (order, group_sizes) = words.texts_at(anchors), _group_anchors(
        words, anchors, shifts
    )
    blocks, block_offsets = np.divmod(
        anchors - words.bounds[text_ids] + shifts[anchors], BLOCK_WORDS
    )
    group_starts = run_offsets(group_sizes)[:-1]
    (min_origins, max_origins), (first_anchors, last_anchors) = (
        (
            np.minimum.reduceat(values[order], group_starts),
            np.maximum.reduceat(values[order], group_starts),
        )
        for values in (anchors - block_offsets, anchors)
    )
    text_ids = text_ids[order[group_starts]]
    anchor_ends = last_anchors + rule.anchor_words
    context_starts = min_origins - rule.reach
    lower_bounds = np.maximum(first_anchors - rule.reach, words.bounds[text_ids])
    upper_bounds = np.minimum(anchor_ends + rule.reach, words.bounds[text_ids + 1])
    metadata = pa.record_batch(
        {
            "block": blocks[order[group_starts]],
            "doc_id": batch["doc_id"].take(text_ids),
            "start": context_starts - words.bounds[text_ids],
            "slack": max_origins - min_origins,
        }
    )

    def extract_padded(
        values: np.ndarray,
        chunk: slice,
        lower: np.ndarray,
        upper: np.ndarray,
        padding: int | bool,
    ) -> np.ndarray:
        positions = np.arange(rule.width)
        starts = context_starts[chunk]
        in_bounds = (positions >= (lower[chunk] - starts)[:, None]) & (
            positions < (upper[chunk] - starts)[:, None]
        )
        return np.where(
            in_bounds,
            sliding_window_view(np.pad(values, rule.width), rule.width)[
                starts + rule.width
            ],
            padding,
        )

    codes = np.maximum(words.hashes.astype(_CODE), LEAST_CODE)
    if is_uncovered is None:
        ngrams = neighbors = pa.nulls(len(group_starts), _ANCHORS)
    else:
        hashes = words.grams(rule.anchor_words)[anchors[order]]
        neighbor_ids = neighbors.take(order)
        counts = neighbor_ids.value_lengths().to_numpy()
        pair_hashes = combine(
            np.repeat(hashes, counts), neighbor_ids.flatten().to_numpy().view(np.uint64)
        )
        ngrams = list_array(hashes.view(np.int64), group_sizes)
        neighbors = list_array(
            pair_hashes.view(np.int64), np.add.reduceat(counts, group_starts)
        )
    for offset in range(0, len(group_starts), _CONTEXTS_PER_BATCH):
        chunk = slice(offset, offset + _CONTEXTS_PER_BATCH)
        rows = metadata[chunk]
        if is_uncovered is None:
            padding, bitmasks = HOLDER_PADDING, pa.nulls(len(rows), pa.binary())
        else:
            window_bounds = (
                np.maximum(
                    lower_bounds, first_anchors + rule.anchor_words - rule.min_words
                ),
                last_anchors + rule.min_words,
            )
            flags = extract_padded(
                is_uncovered,
                chunk,
                window_bounds[0],
                np.minimum(upper_bounds, window_bounds[1]),
                False,
            )
            padding, bitmasks = ASKER_PADDING, _pack_rows(np.packbits(flags, axis=1))
        rows = rows.append_column(
            "codes",
            _pack_rows(
                extract_padded(codes, chunk, lower_bounds, upper_bounds, padding)
            ),
        )
        rows = rows.append_column("open", bitmasks).append_column(
            "anchors", ngrams[chunk]
        )
        yield rows.append_column("company", neighbors[chunk])


def _assign_tiles(
    contexts: DataFrame, checkpoint: CheckpointFn
) -> tuple[DataFrame, int]:
    """Return contexts with a salted `tile` key, and the row count. A block's query-source pairs each share exactly one tile."""
    is_query = F.isnotnull("open")
    salt_counts = [
        F.ceil(F.count_if(side) / TILE_ROWS) for side in (is_query, ~is_query)
    ]
    block_splits = contexts.groupBy("block").agg(
        salt_counts[0].alias("asking"), salt_counts[1].alias("holding")
    )
    salted = contexts.join(
        broadcast_if_small(
            checkpoint(block_splits.filter("asking > 1 OR holding > 1"))
        ),
        "block",
        "left",
    )
    salted = salted.filter("asking IS NULL OR asking > 0")
    for name, side in (("asking", is_query), ("holding", ~is_query)):
        n_salts = F.coalesce(name, F.lit(1))
        row_salt = F.array(F.pmod(F.xxhash64("doc_id", "start"), n_salts))
        all_salts = F.sequence(F.lit(0), n_salts - 1)
        salted = salted.withColumn(
            name, F.explode(F.when(side, row_salt).otherwise(all_salts))
        )
    tile_key = F.xxhash64("block", "asking", "holding").alias("tile")
    tiles = salted.select(tile_key, "doc_id", "start", "slack", "codes", "open")
    return tiles, tiles.count()


def _compared(tiles: DataFrame, rule: MatchTolerance, shards: int) -> DataFrame:
    def decode_contexts(table: pa.Table) -> Contexts:
        codes = _unpack_column(table["codes"], _CODE).reshape(-1, rule.width)
        keys, doc_ids, slacks = (
            table[name].to_numpy() for name in ("tile", "doc_id", "slack")
        )
        return Contexts(keys.view(np.uint64), doc_ids, slacks, codes)

    def find_matches(shard: pa.Table) -> pa.Table:
        queries, sources = _split_queries_and_sources(shard)
        bitmasks = _unpack_column(queries["open"], np.dtype(np.uint8)).reshape(
            -1, math.ceil(rule.width / 8)
        )
        is_uncovered = np.unpackbits(bitmasks, axis=1, count=rule.width).view(bool)
        rows, starts, ends, *rest = find_repeats(
            decode_contexts(queries), is_uncovered, decode_contexts(sources), rule
        )
        context_starts = queries["start"].to_numpy()[rows]
        return pa.table(
            [
                queries["doc_id"].to_numpy()[rows],
                context_starts + starts,
                context_starts + ends,
                *rest,
            ],
            _FOUND,
        )

    sharded = tiles.withColumn("shard", F.pmod(F.xxhash64("tile"), F.lit(shards)))
    return sharded.groupBy("shard").applyInArrow(
        find_matches, ", ".join(f"{name} long" for name in _FOUND)
    )


def _split_queries_and_sources(shard: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the queries that have an earlier source in their tile, and the sources that have a later query."""
    is_query = pc.is_valid(shard["open"]).to_numpy()
    doc_ids = shard["doc_id"].to_numpy()
    tile_keys, tile_idx = np.unique(shard["tile"], return_inverse=True)
    min_source_ids = np.full(len(tile_keys), doc_ids.max())
    max_query_ids = np.full(len(tile_keys), doc_ids.min())
    np.minimum.at(min_source_ids, tile_idx[~is_query], doc_ids[~is_query])
    np.maximum.at(max_query_ids, tile_idx[is_query], doc_ids[is_query])
    return shard.filter(is_query & (doc_ids > min_source_ids[tile_idx])), shard.filter(
        ~is_query & (doc_ids < max_query_ids[tile_idx])
    )


def _pack_rows(rows: np.ndarray) -> pa.BinaryArray:
    return binary_array(rows.ravel(), np.full(len(rows), rows.shape[1]))


def _unpack_column(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy()), kind)
