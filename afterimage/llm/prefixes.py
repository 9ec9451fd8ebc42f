"""Prefix filtering with token combinations: any two similar sets share at least one signature.

Tokens are ordered by frequency class, rarest first. If a match may be missing `n` of a set's tokens,
it must contain one of the first `n + 1`. Frequent tokens make unselective join keys, so a class of
width `k` is indexed by combinations of `k` tokens. A match can then share `k - 1` tokens without
sharing a signature, so the prefix is extended to compensate (Wang et al., "Local Similarity Search
for Unstructured Text", 2016). Classes are partitioned into small groups, and tokens are only
combined within a group, which keeps the signature count linear in the set size.
"""

from fractions import Fraction

import numpy as np

from afterimage.llm.arrays import (
    combine,
    is_run_start,
    run_offsets,
    run_ids,
    concat_ranges,
    run_lengths,
)

# Minimum document frequency and number of tokens per signature for each frequency class.
CLASS_FREQUENCIES = np.array([1, 2, 8, 64, 4096, 262_144])
CLASS_WIDTHS = np.array([1, 1, 1, 2, 3, 4])

# A token packs its class into the high bits and a hash into the low bits, so numeric order is token order.
HASH_BITS = 60

_TOKENS_PER_GROUP = 3


def frequency_classes(frequencies: np.ndarray) -> np.ndarray:
    """Map document frequencies to classes. Class 0 holds tokens that occur in only one document."""
    return np.searchsorted(CLASS_FREQUENCIES, frequencies, "right") - 1


def encode_tokens(hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Pack each hash and its frequency class into a 64-bit token."""
    return classes.astype(np.uint64) << HASH_BITS | hashes >> (64 - HASH_BITS)


def min_overlap(set_sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of tokens a set of each size must share with any match."""
    return -(-set_sizes * threshold.numerator // threshold.denominator)


def compute_signatures(
    tokens: np.ndarray, lengths: np.ndarray, set_sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's distinct signatures, concatenated, and the signature count per set.

    `tokens` concatenates the sorted tokens of each set, and `lengths` gives the count per set.
    Class 0 tokens may be omitted from both, but are included in `set_sizes`.
    """
    min_overlaps = min_overlap(set_sizes, threshold)
    # Two sets match at the smaller set's group granularity, so cover every size a smaller match could have.
    min_bits = _group_bits(min_overlaps)
    max_bits = _group_bits(set_sizes)
    set_ids = run_ids(lengths)
    batches = []
    for step in range((max_bits - min_bits).max(initial=0) + 1):
        active = (min_bits + step <= max_bits)[set_ids]
        batches += _signatures_in_groups(
            tokens[active], set_ids[active], lengths - min_overlaps + 1, min_bits + step
        )
    set_ids, signatures = map(np.concatenate, zip(*batches))
    order = np.lexsort((signatures, set_ids))
    distinct_indices = order[is_run_start(set_ids[order], signatures[order])]
    return signatures[distinct_indices], np.bincount(
        set_ids[distinct_indices], minlength=len(lengths)
    )


def _group_bits(set_sizes: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(set_sizes // _TOKENS_PER_GROUP, 1)).astype(np.int64)


def _signatures_in_groups(
    tokens: np.ndarray,
    set_ids: np.ndarray,
    min_coverage: np.ndarray,
    group_bits: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (set ids, signatures) batches for one group granularity.

    A candidate that shares none of a set's signatures is missing at least `min_coverage` of its tokens.
    """
    lengths = np.bincount(set_ids, minlength=len(min_coverage))
    groups = tokens >> (HASH_BITS - group_bits[set_ids]).astype(np.uint64)
    widths = CLASS_WIDTHS[tokens >> HASH_BITS]
    coverage = run_offsets(concat_ranges(1, run_lengths(set_ids, groups)) >= widths)
    coverage_offsets = coverage[run_offsets(lengths)]
    in_prefix = coverage[:-1] - coverage_offsets[set_ids] < min_coverage[set_ids]
    # A set may have too few tokens to reach min_coverage. Combinations still match it to sets that do
    # reach it; a single-token fallback prefix matches it to the rest.
    in_fallback = (np.diff(coverage_offsets) < min_coverage)[set_ids] & (
        concat_ranges(0, lengths) < min_coverage[set_ids]
    )
    combinations = _hash_combinations(
        *(column[in_prefix] for column in (tokens, set_ids, groups, widths))
    )
    return [(set_ids[in_fallback], tokens[in_fallback]), *combinations]


def _hash_combinations(
    tokens: np.ndarray, set_ids: np.ndarray, groups: np.ndarray, widths: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (set ids, hashes) batches for all `width`-token combinations in each group, built incrementally."""
    group_sizes = run_lengths(set_ids, groups)
    remaining_in_group = np.repeat(group_sizes, group_sizes) - concat_ranges(
        1, group_sizes
    )
    last_indices = np.arange(len(tokens))
    hashes = tokens
    batches = []
    for width in range(1, CLASS_WIDTHS.max() + 1):
        is_complete = widths[last_indices] == width
        batches.append((set_ids[last_indices[is_complete]], hashes[is_complete]))
        n_extensions = np.where(is_complete, 0, remaining_in_group[last_indices])
        last_indices = concat_ranges(last_indices + 1, n_extensions)
        hashes = combine(np.repeat(hashes, n_extensions), tokens[last_indices])
    return batches
