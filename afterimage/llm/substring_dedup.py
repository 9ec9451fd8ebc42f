"""Remove passages that exactly or approximately duplicate text in an earlier document.

1. Extract the minimizers of each document's word k-mers as seeds.
2. Join each seed to its first occurrence in the corpus, which is the copy that is retained. A passage
   in a million documents therefore produces a million matches rather than one per document pair.
3. Chain the matches for each (document, source) pair (`chaining`).
4. Fetch the source excerpt for each chain and run a word-level alignment against it.
5. This finds most duplicate words cheaply, but not all: the first occurrences of a passage's seeds
   can be in fragments below the minimum length, and edits can break every seed. The remaining text is
   therefore compared with all earlier candidate documents (`passage_search`). This finds every span
   that is within `max_edits` of an earlier one and begins and ends with the same two words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterimage.llm.anchoring import MatchTolerance
from afterimage.llm.arrays import (
    binary_array,
    mix64,
    run_offsets,
    concat_ranges,
    run_lengths,
    window_sums,
)
from afterimage.llm.chaining import Match, align_chain, extract_chains, merge_seeds
from afterimage.llm.corpus import (
    CheckpointFn,
    deduplicate_by_id,
    choose_num_partitions,
    scratch,
    settle,
)
from afterimage.llm.passage_search import find_remaining_passages, total_text_bytes
from afterimage.llm.shards import SHARD_SCHEMA, scatter_to_shards, gather_from_shard
from afterimage.llm.words import NON_SPACE, Words, concat_texts, text_slices, word_spans
from afterimage.operators.joins import broadcast_if_small, lookup
from afterimage.operators.matching import build_key_filter

_CODE_DTYPE = np.dtype("<u4")
_ID, _PLACE = np.dtype("<i8"), np.dtype("<i4")
_SEED_DTYPES = {
    "seed": np.dtype("<u8"),
    "doc_id": _ID,
    "start": _PLACE,
    "times": _PLACE,
}
_MATCH_DTYPES = {
    "doc_id": _ID,
    "start": _PLACE,
    "times": _PLACE,
    "source_id": _ID,
    "source_start": _PLACE,
}
_TEXT_BYTES_PER_SHARD = 32 << 20
_PASSAGES_SCHEMA = (
    "passages array<struct<start: long, end: long, source_id: long, n_edits: long>>"
)


@dataclass(frozen=True)
class PassageRule:
    """A word is a duplicate if it is in a `min_words` window that aligns with a source at `min_identity` or higher."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    seed_window: int = 12

    def __post_init__(self) -> None:
        if self.seeded_words > self.min_words:
            raise ValueError(
                f"only passages of {self.seeded_words} words are sure to hold a seed"
            )

    @property
    def seeded_words(self) -> int:
        """Number of consecutive matching words that guarantees a shared seed."""
        return self.seed_words + self.seed_window - 1

    @property
    def max_edits(self) -> int:
        """Maximum number of word substitutions, insertions and deletions in a minimum-length passage."""
        return int(round((1 - self.min_identity) * self.min_words, 6))

    @property
    def anchor_words(self) -> int:
        """Chunk size in words such that a minimum-length passage contains more full chunks than allowed edits."""
        return max((self.min_words + 1) // (self.max_edits + 2), 1)


class _Passage(NamedTuple):
    start: int
    end: int
    source_id: int
    n_edits: int


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove from each document the passages that also occur in a document with a smaller `doc_id`.

    Returns one row per document with `doc_id`, `n_words`, `n_removed`, `passages` (possibly overlapping
    word ranges [`start`, `end`), with `source_id` and `n_edits`) and the remaining `text`. Words are
    split on ASCII whitespace, with A-Z lowercased. Duplicates within a document are retained. Null and
    empty texts, and texts with no duplicate passages, are unchanged; a full duplicate becomes empty.
    IDs are handled by `deduplicate_by_id`. Empty input produces an empty result.
    """
    docs = deduplicate_by_id(docs, "text")
    with scratch(docs.sparkSession) as checkpoint:
        text_bytes = total_text_bytes(docs)
        aligned = _find_seeded_passages(
            docs,
            rule,
            choose_num_partitions(docs.sparkSession, text_bytes, _TEXT_BYTES_PER_SHARD),
            checkpoint,
        )
        tolerance = MatchTolerance(rule.min_words, rule.max_edits, rule.anchor_words)
        remaining_passages = find_remaining_passages(
            docs, aligned, tolerance, checkpoint, text_bytes
        )
        passages = aligned.select("doc_id", F.inline("passages")).union(
            remaining_passages
        )
        passages_col = F.sort_array(F.collect_list(F.struct(*_Passage._fields))).alias(
            "passages"
        )
        passages_by_doc = settle(passages.groupBy("doc_id").agg(passages_col))
    # Shuffle only the documents that have passages to remove.
    affected_ids = broadcast_if_small(passages_by_doc.select("doc_id"))
    affected_docs = docs.join(affected_ids, "doc_id", "left_semi").join(
        passages_by_doc, "doc_id"
    )
    annotated_docs = affected_docs.union(
        docs.join(affected_ids, "doc_id", "left_anti").withColumn("passages", F.array())
    )
    return annotated_docs.mapInArrow(
        _remove_passages,
        f"doc_id long, n_words long, n_removed long, {_PASSAGES_SCHEMA}, text string",
    )


def _find_seeded_passages(
    docs: DataFrame, rule: PassageRule, n_shards: int, checkpoint_result: CheckpointFn
) -> DataFrame:
    """Return `passages` for each document with seed chains. Intermediate tables are deleted on return."""
    with scratch(docs.sparkSession) as checkpoint:
        chains = checkpoint(
            _chain_matches(_find_seed_matches(docs, rule, n_shards), rule)
        )
        return checkpoint_result(
            _align_chains(docs, checkpoint(_with_excerpts(chains, docs, rule)), rule)
        )


def _find_seed_matches(docs: DataFrame, rule: PassageRule, n_shards: int) -> DataFrame:
    """Match seeds to their first occurrence in an earlier document. Returns both positions, sharded by document."""

    def partition_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            seeds, *location_cols = _extract_seeds(batch, rule)
            # Rehash to avoid skew: minimizers are small hashes and would concentrate in the first shards.
            yield scatter_to_shards(
                mix64(seeds), n_shards, _SEED_DTYPES, seeds, *location_cols
            )

    def match_seeds(shard: pa.Table) -> pa.Table:
        seeds, *location_cols = gather_from_shard(shard, _SEED_DTYPES)
        order = np.argsort(seeds)
        sizes = run_lengths(seeds[order])
        order, sizes = order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
        (doc_ids, starts, repeat_counts), group_starts = (
            values[order] for values in location_cols
        ), run_offsets(sizes)[:-1]
        source_ids = np.repeat(np.minimum.reduceat(doc_ids, group_starts), sizes)
        is_later = doc_ids > source_ids
        source_starts = np.repeat(
            np.minimum.reduceat(
                np.where(is_later, np.iinfo(_PLACE).max, starts), group_starts
            ),
            sizes,
        )
        match_cols = [
            values[is_later]
            for values in (doc_ids, starts, repeat_counts, source_ids, source_starts)
        ]
        return pa.table(
            scatter_to_shards(
                mix64(match_cols[0].view(np.uint64)),
                n_shards,
                _MATCH_DTYPES,
                *match_cols,
            )
        )

    return (
        docs.mapInArrow(partition_seeds, SHARD_SCHEMA)
        .groupBy("shard")
        .applyInArrow(match_seeds, SHARD_SCHEMA)
    )


def _extract_seeds(batch: pa.RecordBatch, rule: PassageRule) -> tuple[np.ndarray, ...]:
    """Return seeds, document IDs, start positions and counts. Repeats at consecutive words are run-length encoded."""
    words = Words.of(batch["text"], NON_SPACE)
    positions, seeds = words.winnow(rule.seed_words, rule.seed_window)
    text_indices = words.texts_at(positions)
    repeat_counts = run_lengths(
        seeds, text_indices, positions - np.arange(len(positions))
    )
    positions, seeds, text_indices = (
        values[run_offsets(repeat_counts)[:-1]]
        for values in (positions, seeds, text_indices)
    )
    return (
        seeds,
        batch["doc_id"].to_numpy()[text_indices],
        positions - words.bounds[text_indices],
        repeat_counts,
    )


def _chain_matches(matches: DataFrame, rule: PassageRule) -> DataFrame:
    """Return chains spanning at least two seed lengths, each as a flat array of its match fields."""
    min_span = 2 * rule.seed_words

    def build_chains(shard: pa.Table) -> pa.Table:
        doc_ids, starts, repeat_counts, source_ids, source_starts = gather_from_shard(
            shard, _MATCH_DTYPES
        )
        order = np.lexsort((source_ids, doc_ids))
        bounds = run_offsets(run_lengths(doc_ids[order], source_ids[order]))
        seeds = np.column_stack((starts, repeat_counts, source_starts))[order]
        rows = []
        chains = []
        # A chain must also advance in the source, which repeats of the same seed do not.
        source_spans = np.maximum.reduceat(
            seeds[:, 2], bounds[:-1]
        ) - np.minimum.reduceat(seeds[:, 2], bounds[:-1])
        for pair in np.flatnonzero(source_spans + rule.seed_words >= min_span):
            seed_runs = seeds[bounds[pair] : bounds[pair + 1]].tolist()
            expanded_seeds = (
                (start + step, source_start, rule.seed_words)
                for start, count, source_start in seed_runs
                for step in range(count)
            )
            for chain in extract_chains(merge_seeds(expanded_seeds)):
                if chain[-1].end - chain[0].start >= min_span:
                    rows.append(order[bounds[pair]])
                    chains.append([field for match in chain for field in match])
        pairs = pa.table({"doc_id": doc_ids, "source_id": source_ids}).take(
            pa.array(rows, pa.int64())
        )
        return pairs.append_column("chain", pa.array(chains, pa.list_(pa.int32())))

    return matches.groupBy("shard").applyInArrow(
        build_chains, "doc_id long, source_id long, chain array<int>"
    )


def _with_excerpts(chains: DataFrame, docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Group `chains` by document, attaching the source word hashes each one covers plus a margin for extension."""

    def hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = Words.of(batch["text"], NON_SPACE)
            codes = binary_array(words.hashes.astype(_CODE_DTYPE), words.counts)
            yield pa.record_batch({"source_id": batch["doc_id"], "codes": codes})

    source_filter = build_key_filter(
        chains.select(F.col("source_id").alias("doc_id")).distinct(), ["doc_id"]
    )
    sources = source_filter(docs).mapInArrow(hash_words, "source_id long, codes binary")
    margin = 2 * rule.min_words
    start = F.greatest(F.col("chain")[1] - margin, F.lit(0))
    end = F.element_at("chain", -2) + F.element_at("chain", -1) + margin
    excerpt = F.substring(
        "codes", start * _CODE_DTYPE.itemsize + 1, (end - start) * _CODE_DTYPE.itemsize
    )
    chain_struct = F.struct(
        "source_id", "chain", start.alias("excerpt_start"), excerpt.alias("excerpt")
    )
    excerpts = lookup(chains, sources, ["source_id"]).select(
        "doc_id", chain_struct.alias("chain")
    )
    return excerpts.groupBy("doc_id").agg(F.collect_list("chain").alias("chains"))


def _align_chains(
    docs: DataFrame, candidates: DataFrame, rule: PassageRule
) -> DataFrame:
    """Align the chains of each candidate document and return the resulting `passages`."""

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages_type = pa.list_(pa.struct(dict.fromkeys(_Passage._fields, pa.int64())))
        for batch in text_slices(batches):
            words = Words.of(batch["text"], NON_SPACE)
            passages = []
            for start, end, doc_chains in zip(
                words.bounds, words.bounds[1:], batch["chains"].to_pylist()
            ):
                codes = words.hashes[start:end].astype(_CODE_DTYPE).tolist()
                passages.append(
                    list(
                        {
                            passage
                            for chain in doc_chains
                            for passage in _extract_passages(codes, chain, rule)
                        }
                    )
                )
            yield pa.record_batch(
                [batch["doc_id"], pa.array(passages, passages_type)],
                ["doc_id", "passages"],
            )

    candidate_docs = build_key_filter(candidates, ["doc_id"])(docs).join(
        candidates, "doc_id"
    )
    return candidate_docs.mapInArrow(align_batches, f"doc_id long, {_PASSAGES_SCHEMA}")


def _extract_passages(
    codes: list[int], candidate: dict, rule: PassageRule
) -> Iterator[_Passage]:
    """Align a chain and yield the spans covered by windows within the edit limit, trimmed to matching words."""
    fields = candidate["chain"]
    source = np.frombuffer(candidate["excerpt"], _CODE_DTYPE).tolist()
    chain = [
        Match(doc_start, source_start - candidate["excerpt_start"], length)
        for doc_start, source_start, length in batched(fields, 3)
    ]
    aligned = align_chain(codes, source, chain)
    offset = aligned[0].start
    n_words = aligned[-1].end - aligned[0].start
    if n_words < rule.min_words:
        return
    n_edits = sum(
        max(curr.start - prev.end, curr.source_start - prev.source_end)
        for prev, curr in pairwise(aligned)
    )
    if n_edits <= rule.max_edits:
        yield _Passage(offset, offset + n_words, candidate["source_id"], n_edits)
        return
    starts, source_starts, lengths = map(np.array, zip(*aligned))
    matched = concat_ranges(starts - offset, lengths)
    edits = np.ones(n_words, np.int64)
    edits[matched] = 0
    edits[starts[1:] - offset] += np.maximum(np.diff(source_starts - starts), 0)
    valid_starts = np.flatnonzero(window_sums(edits, rule.min_words) <= rule.max_edits)
    for start, end in _merge_ranges(valid_starts, valid_starts + rule.min_words):
        matched_in_span = matched[
            np.searchsorted(matched, start) : np.searchsorted(matched, end)
        ]
        if (
            len(matched_in_span)
            and matched_in_span[-1] + 1 - matched_in_span[0] >= rule.min_words
        ):
            start = matched_in_span[0]
            end = matched_in_span[-1] + 1
            yield _Passage(
                offset + start,
                offset + end,
                candidate["source_id"],
                edits[start + 1 : end].sum(),
            )


def _remove_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        texts = batch["text"].cast(pa.string())
        n_removed = np.zeros(len(batch), np.int64)
        if len(affected_rows := np.flatnonzero(batch["passages"].value_lengths())):
            texts = texts.to_pylist()
        for row in affected_rows:
            starts, ends, *_ = batch["passages"][row].values.flatten()
            word_ranges = _merge_ranges(starts.to_numpy(), ends.to_numpy())
            texts[row], n_removed[row] = _remove_word_ranges(
                texts[row], word_ranges
            ), sum(end - start for start, end in word_ranges)
        data, offsets = concat_texts(batch["text"], b" ")
        n_words = np.diff(
            np.searchsorted(word_spans(data.translate(NON_SPACE))[0], offsets)
        )
        columns = [
            batch["doc_id"],
            n_words,
            n_removed,
            batch["passages"],
            pa.array(texts, pa.string()),
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "n_words", "n_removed", "passages", "text"]
        )


def _remove_word_ranges(text: str, word_ranges: list[tuple[int, int]]) -> str:
    """Remove the given word ranges and their trailing whitespace from the text."""
    data = text.encode()
    starts = np.append(word_spans((data + b" ").translate(NON_SPACE))[0], len(data))
    split_offsets = [
        0,
        *(starts[position] for span in word_ranges for position in span),
        len(data),
    ]
    remaining = b"".join(
        data[start:end] for start, end in zip(split_offsets[::2], split_offsets[1::2])
    )
    return (
        remaining.rstrip() if split_offsets[-2] == len(data) else remaining
    ).decode()


def _merge_ranges(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return list(zip(starts[is_boundary[:-1]], max_ends[is_boundary[1:]]))
