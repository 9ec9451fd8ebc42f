"""Exact alignment around anchors: short word n-grams that a document shares with an earlier one.

A span is a repeat of an earlier span if it has at least `min_words` words, starts and ends with the
same bigrams, and is within `max_edits` edits of it. A context is a row of word codes around a block
of neighbouring anchors. An anchor has the same position in all its contexts, up to their slack.
The alignment matrices have one row per position and one column per context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np

from afterimage.llm.arrays import (
    combine,
    is_run_start,
    mix64,
    run_offsets,
    concat_ranges,
    run_lengths,
)

BLOCK_WORDS = 32

# Query (asker) and source (holder) contexts are padded with distinct codes, so padding never matches.
ASKER_PADDING, HOLDER_PADDING, LEAST_CODE = range(3)

_POSTINGS_PER_BATCH = 1 << 18
_PAIRS_PER_BATCH = 1 << 12
_CELLS_PER_BATCH = 1 << 18
_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds that define a repeat, and the context sizes derived from them."""

    min_words: int
    max_edits: int
    anchor_words: int

    @property
    def reach(self) -> int:
        """Number of words on each side of an anchor. Each edit can shift a span's final bigram by two words."""
        return self.min_words + 2 * self.max_edits - self.anchor_words

    @property
    def width(self) -> int:
        """Number of words in a context, allowing for a block of anchors and the maximum slack."""
        return 2 * self.reach + self.anchor_words + 2 * (BLOCK_WORDS - 1)


@dataclass(frozen=True)
class Contexts:
    """Occurrences of anchor blocks. Only contexts with equal `keys` are compared.

    Anchors recur in periodic text, so one context also represents the occurrences up to `slacks` words later.
    """

    keys: np.ndarray
    doc_ids: np.ndarray
    slacks: np.ndarray
    codes: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "Contexts":
        return Contexts(
            self.keys[rows], self.doc_ids[rows], self.slacks[rows], self.codes[rows]
        )

    def word_pairs(self) -> np.ndarray:
        """Hash each bigram together with its context's key."""
        bigrams = self.codes[:, :-1].astype(np.uint64)
        bigrams <<= 32
        bigrams |= self.codes[:, 1:]
        bigrams += self.keys[:, None]
        bigrams *= mix64(np.ones(1, np.uint64)) | 1
        return bigrams

    def first_copies(self) -> "Contexts":
        """Deduplicate contexts, keeping the earliest occurrence of each, and sort them by document id."""
        digests = _digests(self.codes) + self.keys + self.slacks.astype(np.uint64)
        order = np.argsort(self.doc_ids, kind="stable")
        first_rows = order[np.unique(digests[order], return_index=True)[1]]
        return self[first_rows[np.argsort(self.doc_ids[first_rows], kind="stable")]]


def find_repeats(
    queries: Contexts, uncovered: np.ndarray, sources: Contexts, tol: MatchTolerance
) -> np.ndarray:
    """Find a small set of repeats per query that covers every `uncovered` word any earlier source could cover.

    Returns one column per repeat: row in `queries`, start and end in that context, source id and edit count.
    Sources are probed in rounds of increasing size, so a common passage is resolved by its first few sources.
    """
    sources = sources[np.isin(sources.keys, queries.keys)].first_copies()
    uncovered = uncovered.copy()
    index = _BigramIndex(sources, tol)
    repeats = [np.zeros((5, 0), np.int64)]
    offsets, counts = index.postings(queries)
    rows, n_probed = np.arange(len(counts)), 0
    probes = _select_probe_bigrams(counts, uncovered, tol)
    while probes.any():
        limit = max(_GROWTH_FACTOR * n_probed, 1)
        is_updated = np.zeros(len(counts), bool)
        idx, positions = np.nonzero(probes)
        sizes = np.minimum(counts[rows[idx], positions], limit) - n_probed
        for query_rows, source_rows in index.candidates(
            queries,
            rows[idx],
            positions,
            offsets[rows[idx], positions] + n_probed,
            sizes,
        ):
            for new_repeats in _align_candidates(
                queries, uncovered, sources, query_rows, source_rows, tol
            ):
                repeats.append(new_repeats)
                is_updated[new_repeats[0]] = True
        updated_rows = rows[is_updated[rows]]
        probes[is_updated[rows]] = _select_probe_bigrams(
            counts[updated_rows], uncovered[updated_rows], tol
        )
        probes &= counts[rows] > limit
        pending = probes.any(1)
        rows = rows[pending]
        probes = probes[pending]
        n_probed = limit
    return np.hstack(repeats)


class _BigramIndex:
    """Inverted index from each bigram to its sources, earliest first, with its first and last position in each."""

    def __init__(self, sources: Contexts, tol: MatchTolerance):
        self._holders = sources
        self._max_edits = tol.max_edits
        self._row_bits = len(sources.keys).bit_length()
        self._place_bits = tol.width.bit_length()
        entries = (
            self._keys(sources) | np.arange(len(sources.keys), dtype=np.uint64)[:, None]
        )
        packed = entries << self._place_bits | np.arange(tol.width - 1, dtype=np.uint64)
        changes = np.pad(
            entries[:, 1:] != entries[:, :-1], ((0, 0), (1, 1)), constant_values=True
        )
        packed = np.sort(packed[changes[:, 1:] | changes[:, :-1]])
        entries = packed >> self._place_bits
        positions = (packed & (1 << self._place_bits) - 1).astype(np.int32)
        is_first = is_run_start(entries)
        self._entries = entries[is_first]
        self._lows = positions[is_first]
        self._highs = positions[np.roll(is_first, -1)]

    def postings(self, queries: Contexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each query bigram's posting list offset and its number of postings from earlier documents."""
        keys = self._keys(queries)
        n_earlier = np.searchsorted(self._holders.doc_ids, queries.doc_ids).astype(
            np.uint64
        )
        limits = (keys | n_earlier[:, None]).ravel()
        run_starts = np.flatnonzero(is_run_start(limits))
        order, (starts, ends) = np.argsort(limits[run_starts]), np.empty(
            (2, len(run_starts)), np.int32
        )
        sorted_limits = limits[run_starts][order]
        run_sizes = np.diff(run_starts, append=len(limits))
        starts[order] = np.searchsorted(
            self._entries, sorted_limits >> self._row_bits << self._row_bits
        )
        ends[order] = np.searchsorted(self._entries, sorted_limits)
        return np.repeat(starts, run_sizes).reshape(keys.shape), np.repeat(
            ends - starts, run_sizes
        ).reshape(keys.shape)

    def candidates(
        self,
        queries: Contexts,
        rows: np.ndarray,
        positions: np.ndarray,
        offsets: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query and source row pairs that share a bigram at nearby positions."""
        order = np.argsort(rows << 32 | offsets, kind="stable")
        is_first = is_run_start(rows[order], offsets[order])
        first = order[is_first]
        last = order[np.roll(is_first, -1)]
        rows, offsets, counts = rows[first], offsets[first], counts[first]
        lows = positions[first] - queries.slacks[rows] - self._max_edits
        highs = positions[last] + self._max_edits
        batch_ids = np.repeat(
            run_offsets(counts)[:-1][is_run_start(rows)] // _POSTINGS_PER_BATCH,
            run_lengths(rows),
        )
        for batch in starmap(slice, pairwise(run_offsets(run_lengths(batch_ids)))):
            entries = concat_ranges(offsets[batch], counts[batch])
            query_rows, low, high = (
                np.repeat(values[batch], counts[batch])
                for values in (rows, lows, highs)
            )
            source_rows = (
                self._entries[entries].view(np.int64) & (1 << self._row_bits) - 1
            )
            in_band = (self._highs[entries] >= low) & (
                self._lows[entries] - self._holders.slacks[source_rows] <= high
            )
            pairs = np.sort(
                query_rows[in_band] << self._row_bits | source_rows[in_band]
            )
            yield np.divmod(pairs[is_run_start(pairs)], 1 << self._row_bits)

    def _keys(self, contexts: Contexts) -> np.ndarray:
        return (
            contexts.word_pairs() >> self._place_bits + self._row_bits << self._row_bits
        )


def _digests(codes: np.ndarray) -> np.ndarray:
    return codes @ mix64(np.arange(1, codes.shape[1] + 1, dtype=np.uint64))


def _select_probe_bigrams(
    counts: np.ndarray, uncovered: np.ndarray, tol: MatchTolerance
) -> np.ndarray:
    """Select the bigrams that could be the rarest intact bigram of a repeat containing an uncovered word.

    A repeat's source contains all its intact bigrams, so probing the rarest is sufficient. A frequent
    bigram qualifies only if bigrams of similar or higher frequency could form a repeat on their own.
    """
    probes = np.zeros(counts.shape, bool)
    rows = np.arange(len(counts))
    level = 1
    levels = np.frexp(counts.astype(np.float32))[1].astype(np.uint8).T.copy()
    windows = _uncovered_windows(uncovered, tol)
    while len(rows):
        is_candidate = _candidate_bigrams(
            levels >= level, np.zeros(levels.shape, bool), windows, tol
        )
        probes[rows] |= (is_candidate & (levels == level)).T
        has_candidates = is_candidate.any(0)
        rows, level = rows[has_candidates], level + 1
        levels = levels.compress(has_candidates, 1)
        windows = windows.compress(has_candidates, 1)
    return probes


def _align_candidates(
    queries: Contexts,
    uncovered: np.ndarray,
    sources: Contexts,
    query_rows: np.ndarray,
    source_rows: np.ndarray,
    tol: MatchTolerance,
) -> Iterator[np.ndarray]:
    """Align the row pairs that pass a cheap prefilter, and clear the words they cover from `uncovered`."""
    slacks = np.maximum(queries.slacks[query_rows], sources.slacks[source_rows])
    repeats = [np.zeros((5, 0), np.int64)]
    for group in (np.flatnonzero(slacks == 0), np.flatnonzero(slacks)):
        band = tol.max_edits + int(slacks[group].max(initial=0))
        passed = np.zeros(len(query_rows), bool)
        for batch in _steps(group, _PAIRS_PER_BATCH):
            pair_codes = (
                queries.codes[query_rows[batch]],
                sources.codes[source_rows[batch]],
            )
            passed[batch] = _passes_overlap_filter(
                *pair_codes, uncovered[query_rows[batch]], band, tol
            )
        repeats += _align_pairs(
            queries, sources, query_rows[passed], source_rows[passed], band, tol
        )
    return _greedy_cover(np.hstack(repeats), uncovered)


def _align_pairs(
    queries: Contexts,
    sources: Contexts,
    query_rows: np.ndarray,
    source_rows: np.ndarray,
    band: int,
    tol: MatchTolerance,
) -> Iterator[np.ndarray]:
    """Yield the repeats in these row pairs. Queries with identical words, as in periodic text, share one alignment."""
    digests = combine(_digests(queries.codes[query_rows]), source_rows.view(np.uint64))
    order = np.argsort(digests)
    query_rows = query_rows[order]
    source_rows = source_rows[order]
    sizes = run_lengths(digests[order])
    offsets = run_offsets(sizes)[:-1]
    for batch in _steps(
        np.arange(len(offsets)),
        _CELLS_PER_BATCH // ((2 * band + 1) * (tol.max_edits + 1)) + 1,
    ):
        idx, *fields = _banded_local_align(
            queries.codes[query_rows[offsets[batch]]],
            sources.codes[source_rows[offsets[batch]]],
            band,
            tol,
        )
        pairs, (starts, ends, edits) = concat_ranges(
            offsets[batch[idx]], sizes[batch[idx]]
        ), np.repeat(fields, sizes[batch[idx]], 1)
        yield np.stack(
            [
                query_rows[pairs],
                starts,
                ends,
                sources.doc_ids[source_rows[pairs]],
                edits,
            ]
        )


def _greedy_cover(repeats: np.ndarray, uncovered: np.ndarray) -> Iterator[np.ndarray]:
    """Cover words from left to right, always choosing the repeat that extends furthest. Mutates `uncovered`."""
    positions = np.arange(uncovered.shape[1])
    while repeats.size:
        query_rows, idx = np.unique(repeats[0], return_inverse=True)
        gaps = np.append(
            np.flatnonzero(uncovered[query_rows]), len(query_rows) * len(positions)
        )
        first_gap = gaps[
            np.searchsorted(gaps, idx * len(positions) + repeats[1])
        ] - idx * len(positions)
        adds_coverage = first_gap < repeats[2]
        rows, starts, ends, source_ids, n_edits = repeats = repeats[:, adds_coverage]
        order = np.lexsort(
            (source_ids, n_edits, starts, -ends, first_gap[adds_coverage], rows)
        )
        selected = repeats[:, order[is_run_start(rows[order])]]
        uncovered[selected[0]] &= (positions < selected[1, :, None]) | (
            positions >= selected[2, :, None]
        )
        yield selected


def _passes_overlap_filter(
    query: np.ndarray,
    source: np.ndarray,
    uncovered: np.ndarray,
    band: int,
    tol: MatchTolerance,
) -> np.ndarray:
    """Check whether enough query words and bigrams match the source within the band, using each code's low byte."""
    query = query.astype(np.uint8).T.copy()
    source = _pad_for_band(source.astype(np.uint8), band)
    word_matches = np.zeros(query.shape, bool)
    bigram_matches = np.zeros(query[1:].shape, bool)
    for shift in range(2 * band + 1):
        equal = query == source[shift : shift + len(query)]
        word_matches |= equal
        bigram_matches |= equal[:-1] & equal[1:]
    return _candidate_bigrams(
        bigram_matches, ~word_matches[:-1], _uncovered_windows(uncovered, tol), tol
    ).any(0)


def _candidate_bigrams(
    intact: np.ndarray, missing: np.ndarray, windows: np.ndarray, tol: MatchTolerance
) -> np.ndarray:
    """Flag the bigrams that could lie in a repeat spanning one of `windows`, assuming only `intact` bigrams match.

    Each `missing` word costs one edit, as does each broken bigram whose first word has not already cost one.
    """
    edits, broken = missing.copy(), ~intact
    for previous, current, is_broken in zip(edits, edits[1:], broken):
        current |= is_broken > previous
    dtype = np.min_scalar_type(len(edits) + 2 * tol.max_edits + 2)
    cum_cost = _accumulate_in_place(np.add, edits.astype(dtype)) + (tol.max_edits + 1)
    start_cost = _accumulate_in_place(np.maximum, cum_cost * intact)[: len(windows)]
    end_cost = ~_accumulate_in_place(np.maximum, (~cum_cost * intact)[::-1])[::-1][
        len(edits) - len(windows) :
    ]
    feasible = windows & (end_cost <= start_cost + tol.max_edits)
    min_cost = ~(~end_cost * feasible).max(0) - tol.max_edits
    max_cost = (start_cost * feasible).max(0) + tol.max_edits
    return intact & (cum_cost >= min_cost) & (cum_cost <= max_cost)


def _banded_local_align(
    query: np.ndarray, source: np.ndarray, band: int, tol: MatchTolerance
) -> tuple[np.ndarray, ...]:
    """Run banded local alignment and return the row, start, end and edit count of each maximal repeated query span.

    For each edit count and diagonal, a cell stores the earliest start that reaches it. Starts are
    measured from the end of the context so that 0 means unreachable.
    """
    query, source, width = query.T.copy(), _pad_for_band(source, band), tol.width
    cells = np.zeros(
        (tol.max_edits + 1, 2 * band + 1, query.shape[1]), np.min_scalar_type(width)
    )
    starts_by_end = np.zeros((width + 1, len(cells), query.shape[1]), cells.dtype)
    matches = (
        (source[pos : pos + 2 * band + 1] == word).astype(cells.dtype)
        for pos, word in enumerate(query)
    )
    for pos, (equal, next_equal) in enumerate(pairwise(matches)):
        bigram_match = equal & next_equal
        if has_bigram_match := bigram_match.any():
            np.maximum(cells, bigram_match * (width - pos), out=cells)
        elif not cells[-1].any():
            continue
        for fewer_edits, more_edits in zip(cells[:, :-1], cells[1:, 1:]):
            np.maximum(more_edits, fewer_edits, out=more_edits)
        if has_bigram_match and pos + 2 >= tol.min_words:
            starts_by_end[pos + 2] = (cells * bigram_match).max(1)
        prev_cells, cells = cells, cells * equal
        np.maximum(cells[1:], prev_cells[:-1], out=cells[1:])
        np.maximum(cells[1:, :-1], prev_cells[:-1, 1:], out=cells[1:, :-1])
    earliest = starts_by_end[:, -1]
    suffix_max = _accumulate_in_place(
        np.maximum, np.pad(earliest[:0:-1], ((1, 0), (0, 0)))
    )[::-1]
    ends, rows = np.nonzero(earliest > suffix_max)
    starts = width - earliest[ends, rows].astype(np.int64)
    edits = starts_by_end[ends, :, rows].argmax(1)
    return tuple(
        field[ends - starts >= tol.min_words] for field in (rows, starts, ends, edits)
    )


def _uncovered_windows(uncovered: np.ndarray, tol: MatchTolerance) -> np.ndarray:
    """Flag the sliding windows of `min_words` words that contain an uncovered word."""
    totals = _accumulate_in_place(
        np.add,
        np.pad(
            uncovered.T.astype(np.min_scalar_type(tol.width), order="C"),
            ((1, 0), (0, 0)),
        ),
    )
    return totals[tol.min_words :] > totals[: -tol.min_words]


def _pad_for_band(codes: np.ndarray, band: int) -> np.ndarray:
    return np.pad(
        codes.T.copy(), ((band, band), (0, 0)), constant_values=HOLDER_PADDING
    )


def _accumulate_in_place(ufunc: np.ufunc, rows: np.ndarray) -> np.ndarray:
    """Accumulate in place. Processing whole rows at a time is several times faster than `ufunc.accumulate`."""
    for previous, current in pairwise(rows):
        ufunc(previous, current, out=current)
    return rows


def _steps(rows: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )
