"""Test the array helpers used by the operators against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from afterimage.llm.words import ALPHANUMERIC, NON_SPACE, Words, slice_bounds
from tests.llm.support import split_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    " ",
    " ",
    "\n",
    "\v",
    "é",
    "É",
    "\x00",
    "-",
    "7",
    " ",
    "abcdefgh",
    "ABCDEFGHi",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    max_size=6,
)
PATTERNS = {
    NON_SPACE: rb"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)), st.integers(1, 5))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, alphabet, n):
    words = Words.of(pa.array(["cut off", *texts], pa.string())[1:], alphabet)
    tokenized = [split_words(text, PATTERNS[alphabet]) for text in texts]
    ngrams = [
        tuple(doc_words[start : start + n])
        for doc_words in tokenized
        for start in range(len(doc_words) - n + 1)
    ]
    hashes = words.grams(n)[words.window_starts(n)].tolist()
    assert words.counts.tolist() == list(map(len, tokenized))
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3), st.integers(1, 6))
def test_winnowing_selects_leftmost_minimum_hash_per_window(texts, n, window):
    words = Words.of(pa.array(texts, pa.string()), NON_SPACE)
    hashes = words.grams(n)
    expected = {
        start + np.argmin(hashes[start : start + window])
        for start in words.window_starts(n + window - 1)
    }
    assert words.winnow(n, window)[0].tolist() == sorted(expected)


def test_slices_cover_all_rows_with_at_most_one_long_text_each():
    texts = pa.array(["x" * 500, "x" * 500, None, "x" * 500, ""])
    assert list(slice_bounds(texts, limit=400)) == [(0, 1), (1, 3), (3, 5)]
