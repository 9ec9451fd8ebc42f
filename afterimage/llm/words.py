"""Vectorized word and word n-gram hashing for batches of texts, computed on their UTF-8 bytes."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from afterimage.llm.arrays import (
    combine,
    is_run_start,
    mix64,
    run_offsets,
    run_ids,
    concat_ranges,
    run_lengths,
)

SPACE = 0x20
WHITE_SPACE = b" \t\n\v\f\r"

# Translation tables that normalize word bytes and map separators to a space. Both lowercase A-Z.
NON_SPACE = bytes(SPACE if byte in WHITE_SPACE else byte for byte in range(256)).lower()
ALPHANUMERIC = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

SLICE_BYTES = 1 << 20

_ROW_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LOW_32_MASK = (1 << 32) - 1


def slice_bounds(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return row ranges that each contain one text plus at most `limit` additional bytes."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    return pairwise(run_offsets(run_lengths(np.cumsum(sizes) // limit)).tolist())


def text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their `text` column to bound the size of derived arrays."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"], limit):
            yield batch[start:end]
    # Workers are reused across tasks and would otherwise carry one stage's peak memory into the next.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def concat_texts(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    joined = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), terminator, b""
    )
    offsets = run_offsets(pc.binary_length(joined).to_numpy())
    return (
        joined.buffers()[2][: offsets[-1]].to_pybytes() if offsets[-1] else b""
    ), offsets


def word_spans(data: bytes) -> np.ndarray:
    """Return word start and end offsets as a (2, n_words) array. `data` must end with a space."""
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
    )
    return boundaries.reshape(-1, 2).T.copy()


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading it in 8-byte chunks."""
    chunks = np.ndarray((len(data) + 1,), "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = combine(
        lengths.view(np.uint64),
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    span_indices = np.repeat(long_spans, n_extra_chunks)
    extra_chunks = (
        chunks[starts[span_indices] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        combine(chunk_offsets.view(np.uint64), mix64(extra_chunks)),
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts. The words of text `i` are `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Split texts into words and hash them. Null texts have no words."""
        data, offsets = concat_texts(texts, b" ")
        data = data.translate(translation_table)
        starts, ends = word_spans(data)
        return cls(hash_spans(data, starts, ends), np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start positions of all `length`-word windows that fit within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def grams(self, length: int) -> np.ndarray:
        """Return the hash of the `length`-word n-gram at each position. Valid only at `window_starts(length)`."""
        return _reduce_windows(self.hashes, length, combine)

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and hashes of all `length`-word shingles. A shorter, non-empty text is one shingle."""
        counts = self.counts
        short_indices = np.flatnonzero((counts > 0) & (counts < length))
        short_hashes = counts[short_indices].astype(np.uint64)
        for offset in range(length - 1):
            short_hashes = combine(
                short_hashes,
                self.hashes[
                    self.bounds[short_indices]
                    + np.minimum(offset, counts[short_indices] - 1)
                ],
            )
        text_indices = run_ids(np.maximum(counts - length + 1, 0))
        hashes = self.grams(length)[self.window_starts(length)]
        return np.concatenate((text_indices, short_indices)), np.concatenate(
            (hashes, short_hashes)
        )

    def winnow(self, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return positions and hashes of the n-grams with the minimum hash among `window` consecutive n-grams.

        Texts that share `length + window - 1` consecutive words select the same n-gram from that span
        (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Ties go to the leftmost n-gram.
        """
        ngram_hashes = self.grams(length)
        minimizer_positions = self.minimizers(ngram_hashes, length, window)
        positions = minimizer_positions[is_run_start(minimizer_positions)]
        return positions, ngram_hashes[positions]

    def minimizers(
        self, ngram_hashes: np.ndarray, length: int, window: int
    ) -> np.ndarray:
        """Return the minimizer's position in `grams(length)` for each window that fits within a single text."""
        sort_keys = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        min_keys = _reduce_windows(sort_keys, window, np.minimum)[
            self.window_starts(length + window - 1)
        ]
        return (min_keys & _LOW_32_MASK).view(np.int64)


def _reduce_windows(
    values: np.ndarray,
    length: int,
    reduce_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `length` values, doubling the window width on each pass."""
    width = 1
    while width < length:
        step = min(width, length - width)
        values = reduce_fn(values[:-step], values[step:])
        width += step
    return values
