"""Vocabulary for the n-gram model: frequent tokens get their own symbol, and all others map to their shape.

A token is a case-sensitive word or a run of punctuation. A word that repeats the previous one is
encoded as a run-length symbol, because a short context cannot detect degenerate repetition.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterimage.llm.arrays import run_ids, concat_ranges, run_lengths
from afterimage.llm.corpus import CheckpointFn
from afterimage.llm.words import concat_texts, hash_spans, text_slices

_BLANK, _PUNCTUATION, _LOWER, _UPPER, _DIGIT, _NOT_ASCII = range(6)
_CHAR_CLASS_PREDICATES = {
    _BLANK: bytes.isspace,
    _LOWER: bytes.islower,
    _UPPER: bytes.isupper,
    _DIGIT: bytes.isdigit,
}
_CHAR_CLASS_TABLE = bytes(
    next(
        (
            char_class
            for char_class, predicate in _CHAR_CLASS_PREDICATES.items()
            if predicate(bytes([byte]))
        ),
        _PUNCTUATION,
    )
    for byte in range(0x80)
) + bytes([_NOT_ASCII] * 0x80)

# A token's shape combines the character classes of its first and last bytes with one of these length buckets.
_SHAPE_LENGTHS = np.array([2, 3, 4, 5, 7, 9, 13, 21])
_N_SHAPES = _NOT_ASCII * _NOT_ASCII * (len(_SHAPE_LENGTHS) + 1)
_MAX_RUN_LENGTH = 8
_TEXT_BYTES_PER_BATCH = 4 << 20

# Symbol IDs start at 1 so that n-grams of different orders have distinct integer encodings.
TEXT_START, TEXT_END = 1, 2
_FIRST_SHAPE_ID = TEXT_END + _MAX_RUN_LENGTH + 1
_FIRST_TOKEN_ID = _FIRST_SHAPE_ID + _N_SHAPES


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the frequent tokens, and the number of distinct out-of-vocabulary training tokens per shape."""

    tokens: np.ndarray
    shape_sizes: np.ndarray

    @classmethod
    def learn(
        cls, texts: DataFrame, size: int, checkpoint: CheckpointFn
    ) -> "Vocabulary":
        """Select the `size` most frequent tokens in the `text` column. Singletons are reserved for training shapes."""
        partial_counts = texts.select("text").mapInArrow(
            _count_tokens, "token long, shape long, count long"
        )
        counts = checkpoint(
            partial_counts.groupBy("token", "shape").agg(F.sum("count").alias("count"))
        )
        top_tokens = (
            counts.where("count > 1")
            .orderBy(F.desc("count"), "token")
            .limit(size)
            .toArrow()
        )
        shape_sizes = -np.bincount(top_tokens["shape"].to_numpy(), minlength=_N_SHAPES)
        for shape, count in counts.groupBy("shape").count().collect():
            shape_sizes[shape] += count
        return cls(top_tokens["token"].to_numpy(), shape_sizes)

    @property
    def n_symbols(self) -> int:
        """The maximum symbol ID plus one."""
        return _FIRST_TOKEN_ID + len(self.tokens)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated symbol IDs and the symbol count per text."""
        tokens = _Tokens.of(texts)
        ranks = pd.Index(self.tokens).get_indexer(tokens.hashes)
        symbols = np.where(
            ranks < 0, _FIRST_SHAPE_ID + tokens.shapes, _FIRST_TOKEN_ID + ranks
        )
        word_indices = np.flatnonzero(tokens.is_word)
        repeats = concat_ranges(
            0,
            run_lengths(
                tokens.hashes[word_indices], run_ids(tokens.counts)[word_indices]
            ),
        )
        symbols[word_indices[repeats > 0]] = TEXT_END + np.minimum(
            repeats[repeats > 0], _MAX_RUN_LENGTH
        )
        return symbols, tokens.counts

    def log_shares(self, symbols: np.ndarray) -> np.ndarray:
        """Return log P(token | symbol). Without this term, out-of-vocabulary text would get a high likelihood."""
        log_probs = np.zeros(self.n_symbols)
        log_probs[_FIRST_SHAPE_ID:_FIRST_TOKEN_ID] = -np.log1p(self.shape_sizes)
        # Penalize repeats at the run-length cap, or one long run in the training data would make extending a run nearly free.
        log_probs[TEXT_END + _MAX_RUN_LENGTH] = -np.log(self.n_symbols)
        return log_probs[symbols]


@dataclass(frozen=True)
class _Tokens:
    hashes: np.ndarray
    shapes: np.ndarray
    is_word: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Tokens":
        data, offsets = concat_texts(texts, b" ")
        char_classes = np.frombuffer(data.translate(_CHAR_CLASS_TABLE), np.uint8)
        boundaries = np.flatnonzero(
            np.diff(np.minimum(char_classes, _LOWER), prepend=np.uint8(_BLANK)) != 0
        )
        non_blank_indices = np.flatnonzero(char_classes[boundaries] != _BLANK)
        starts = boundaries[non_blank_indices]
        ends = boundaries[non_blank_indices + 1]
        first_class = char_classes[starts]
        last_class = char_classes[ends - 1]
        length_buckets = np.searchsorted(
            _SHAPE_LENGTHS, np.arange(_SHAPE_LENGTHS[-1] + 1), "right"
        )
        shapes = (
            length_buckets.take(ends - starts, mode="clip") * _NOT_ASCII**2
            + (first_class - 1) * _NOT_ASCII
            + (last_class - 1)
        )
        hashes = hash_spans(data, starts, ends).view(np.int64)
        return cls(
            hashes,
            shapes,
            first_class != _PUNCTUATION,
            np.diff(np.searchsorted(starts, offsets)),
        )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, _TEXT_BYTES_PER_BATCH):
        tokens = _Tokens.of(batch["text"])
        codes, hashes = pd.factorize(tokens.hashes)
        shapes = np.empty(len(hashes), np.int64)
        shapes[codes] = tokens.shapes
        yield pa.record_batch(
            {"token": hashes, "shape": shapes, "count": np.bincount(codes)}
        )
