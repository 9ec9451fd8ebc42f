"""Seed-chain-extend alignment of passages shared by two texts. Positions and lengths are measured in words."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

# Chain score penalty per skipped word in either text. Each matched word scores 1.
GAP_COST = 0.125
MAX_EDIT_LENGTH = 8

_SKIPS = sorted(
    product(range(MAX_EDIT_LENGTH + 1), repeat=2),
    key=lambda skip: (max(skip), abs(skip[0] - skip[1])),
)[1:]


class Match(NamedTuple):
    """An exact match of `length` words, starting at `start` in a document and `source_start` in its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class _PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries over scored entries."""

    def __init__(self, slots: int):
        self._tree = [(float("-inf"), -1)] * (slots + 1)

    def offer(self, slot: int, entry: tuple[float, int]) -> None:
        node = slot + 1
        while node < len(self._tree):
            self._tree[node] = max(self._tree[node], entry)
            node += node & -node

    def best_up_to(self, slot: int) -> tuple[float, int]:
        best, node = self._tree[0], slot + 1
        while node:
            best = max(best, self._tree[node])
            node -= node & -node
        return best


def merge_seeds(seeds: Iterable[tuple[int, int, int]]) -> list[Match]:
    """Merge adjacent or overlapping `(start, source_start, length)` seeds per diagonal, sorted in document order."""
    runs, last_diagonal = [], None
    for diagonal, start, end in sorted(
        (source - start, start, start + length) for start, source, length in seeds
    ):
        if diagonal == last_diagonal and start <= runs[-1][2]:
            runs[-1][2] = max(runs[-1][2], end)
        else:
            runs.append([start, diagonal, end])
            last_diagonal = diagonal
    return [
        Match(start, start + diagonal, end - start)
        for start, diagonal, end in sorted(runs)
    ]


def score_chains(matches: Sequence[Match]) -> list[tuple[float, int]]:
    """For each match, in document order, return the score of the best chain ending there and its predecessor or -1.

    The gap cost is linear, so it separates into one term for each side of the gap. A sweep over the
    document then only needs the best earlier match, indexed by source end position: O(n log n) overall.
    """
    positions = sorted(
        {pos for match in matches for pos in (match.source_start, match.source_end)}
    )
    slots = {pos: slot for slot, pos in enumerate(positions)}
    tree = _PrefixMaxTree(len(slots))
    pending = sorted(range(len(matches)), key=lambda idx: -matches[idx].end)
    scores = []
    for match in matches:
        while (earlier := matches[pending[-1]]).end <= match.start:
            idx = pending.pop()
            adjusted_score = scores[idx][0] + GAP_COST * (
                earlier.end + earlier.source_end
            )
            tree.offer(slots[earlier.source_end], (adjusted_score, idx))
        adjusted_score, idx = tree.best_up_to(slots[match.source_start])
        prefix_score = adjusted_score - GAP_COST * (match.start + match.source_start)
        scores.append(
            (match.length + prefix_score, idx)
            if prefix_score > 0
            else (match.length, -1)
        )
    return scores


def extract_chains(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Split matches into collinear chains, highest score first. Each chain uses only matches not yet assigned."""
    scores = score_chains(matches)
    unused = set(range(len(matches)))
    for idx in sorted(unused, key=lambda idx: -scores[idx][0]):
        chain = []
        while idx in unused:
            unused.remove(idx)
            chain.append(matches[idx])
            idx = scores[idx][1]
        if chain:
            yield chain[::-1]


def align_chain(
    words: list[int], source: list[int], chain: Sequence[Match]
) -> list[Match]:
    """Add the matches in a chain's gaps and beyond its ends by extending greedily in both directions."""
    max_extension = len(source) + MAX_EDIT_LENGTH
    start_sentinel = Match(max(chain[0].start - max_extension, 0), 0, 0)
    end_sentinel = Match(min(chain[-1].end + max_extension, len(words)), len(source), 0)
    aligned = []
    for left, right in zip([start_sentinel, *chain], [*chain, end_sentinel]):
        if left is not start_sentinel:
            forward = _extend(
                words[left.end : right.start],
                source[left.source_end : right.source_start],
            )
            aligned += [
                left,
                *(Match(left.end + i, left.source_end + j, n) for i, j, n in forward),
            ]
            left = aligned[-1]
        if right is not end_sentinel:
            gap = words[left.end : right.start]
            source_gap = source[left.source_end : right.source_start]
            backward = reversed(_extend(gap[::-1], source_gap[::-1]))
            aligned += [
                Match(right.start - i - n, right.source_start - j - n, n)
                for i, j, n in backward
            ]
    return aligned


def _extend(words: list[int], source: list[int]) -> list[Match]:
    """Match words greedily from the start. On a mismatch, apply the smallest edit that leads to a matching bigram."""
    i, j, matches = 0, 0, []
    while True:
        length = 0
        max_length = min(len(words) - i, len(source) - j)
        while length < max_length and words[i + length] == source[j + length]:
            length += 1
        if length:
            matches.append(Match(i, j, length))
        if max_length - length < 2:
            return matches
        i, j = i + length, j + length
        skip = _find_smallest_edit(
            words[i : i + MAX_EDIT_LENGTH + 2], source[j : j + MAX_EDIT_LENGTH + 2]
        )
        if skip is None:
            return matches
        i, j = i + skip[0], j + skip[1]


def _find_smallest_edit(words: list[int], source: list[int]) -> tuple[int, int] | None:
    bigrams = list(zip(words, words[1:]))
    source_bigrams = list(zip(source, source[1:]))
    if set(bigrams).isdisjoint(source_bigrams):
        return None
    return next(
        (i, j)
        for i, j in _SKIPS
        if i < len(bigrams) and bigrams[i : i + 1] == source_bigrams[j : j + 1]
    )
