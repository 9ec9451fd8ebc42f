"""Encode text as token IDs using a `tokenizers` file, caching the result per distinct word where safe."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from afterimage.llm.arrays import binary_array, list_array, run_offsets
from afterimage.llm.words import concat_texts

MAX_REMEMBERED_PIECES = 750_000

_PIECES_PER_CALL = 512
_BREAK = bytes(byte in b" \n" for byte in range(256))
# Bytes that cannot start a Unicode whitespace character.
_STARTS_VISIBLE = bytes(
    byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)
)


class TextEncoder:
    """Encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    A plain byte-level tokenizer always starts a new token at the last whitespace before a visible
    character, so texts are split there and the token IDs of each piece are cached. All other
    tokenizers encode the full text.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _is_plain_byte_level(self._tokenizer)
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        # In a byte-level vocabulary, each character represents one byte.
        self._widths = np.array(
            [
                len(self._tokenizer.id_to_token(token_id) or "")
                for token_id in range(self.n_ids)
            ]
        )
        self._pieces = pa.array([], pa.binary())
        self._piece_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count per text. Null texts are treated as empty."""
        if not self._by_pieces:
            ids = self._encode_each(texts.to_pylist())
            return ids.values.to_numpy(), np.diff(ids.offsets.to_numpy())
        pieces, bounds = _pre_tokenize(texts)
        ids = self._ids_of(pieces)
        return ids.values.to_numpy(), np.diff(ids.offsets.to_numpy()[bounds])

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        # Frequent pieces tend to appear early, so evict the newest entries when the cache is full.
        n_cached = min(len(self._pieces), MAX_REMEMBERED_PIECES)
        dict_encoded = pa.concat_arrays(
            [self._pieces[:n_cached], pieces]
        ).dictionary_encode()
        self._pieces = dict_encoded.dictionary
        batch_starts = range(n_cached, len(self._pieces), _PIECES_PER_CALL)
        new_piece_ids = [
            self._encode_pieces(self._pieces[start : start + _PIECES_PER_CALL])
            for start in batch_starts
        ]
        self._piece_ids = pa.concat_arrays([self._piece_ids[:n_cached], *new_piece_ids])
        return self._piece_ids.take(dict_encoded.indices[n_cached:])

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces in a single call, then use byte offsets to split the token IDs by piece."""
        words = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        [encoding] = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        token_offsets = run_offsets(self._widths[ids])
        piece_offsets = run_offsets(pc.binary_length(pieces).to_numpy())
        if token_offsets[-1] != piece_offsets[-1]:
            return self._encode_each(words)
        return list_array(ids, np.diff(np.searchsorted(token_offsets, piece_offsets)))

    def _encode_each(self, texts: list[str | None]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or set(token.content) & set(string.whitespace)
            for token in added_tokens
        )
    )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces. Returns the pieces and the text boundaries as piece indices."""
    data, offsets = concat_texts(texts)
    is_break, is_visible = (
        np.frombuffer(data.translate(table), bool)
        for table in (_BREAK, _STARTS_VISIBLE)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(is_break[:-1])] = is_break[:-1] & is_visible[1:]
    is_boundary[offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    return binary_array(
        np.frombuffer(data, np.uint8), np.diff(piece_offsets)
    ), np.searchsorted(piece_offsets, offsets)
