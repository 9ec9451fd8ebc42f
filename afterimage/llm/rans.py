"""Static range asymmetric numeral system (rANS) coding of a block of token ids.

Tokens are interleaved across lanes. Each lane has a 64-bit state, and all lanes share one stream of
32-bit words, so each vectorized step codes one token per lane (Duda, 2013; Giesen,
"Interleaved Entropy Coders", 2014). Each checkpoint stores the lane states and the stream offset,
so the segment up to the next checkpoint can be decoded independently.

Block layout (little-endian):

    header       magic, token count, lane count, steps per segment (32 bits each)
    checkpoints  per segment: stream offset, CRC-32 of its tokens (32 bits each), one state per lane
    stream       32-bit words
    trailer      CRC-32 of all preceding bytes
"""

import struct
import zlib

import numpy as np

from afterimage.llm.arrays import run_offsets

PRECISION_BITS = 22
MAX_LANES = 2048
STEPS_PER_SEGMENT = 256

_MAGIC = b"rAN1"
_HEADER_FORMAT = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MIN_STATE = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to sum to `2**PRECISION_BITS`, giving every observed id a frequency of at least 1."""
    is_observed = counts > 0
    free_slots = (1 << PRECISION_BITS) - np.count_nonzero(is_observed)
    frequencies = (counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    ) + is_observed
    frequencies[np.argmax(counts)] += (1 << PRECISION_BITS) - frequencies.sum()
    return frequencies


class RansCoder:
    """Encodes and decodes blocks using a fixed frequency table from `scale_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._widths = frequencies.astype(np.int64)
        self._starts = run_offsets(frequencies)
        self._token_in_slot = np.repeat(
            np.arange(len(frequencies), dtype="<u4"), frequencies
        )

    def encode(
        self,
        tokens: np.ndarray,
        steps_per_segment: int = STEPS_PER_SEGMENT,
        max_lanes: int = MAX_LANES,
    ) -> bytes:
        """Encode a block with a checkpoint every `steps_per_segment` tokens per lane. Short blocks use fewer lanes."""
        n_lanes = min(max(-(-len(tokens) // steps_per_segment), 1), max_lanes)
        segment_size = n_lanes * steps_per_segment
        checkpoints = np.zeros(
            -(-len(tokens) // segment_size), _checkpoint_dtype(n_lanes)
        )
        states = np.full(n_lanes, _MIN_STATE)
        stream = []
        n_words = 0
        words_after = np.zeros(len(checkpoints), np.int64)
        # rANS is last-in, first-out, so encode in reverse to let the decoder read forward.
        for start in reversed(range(0, len(tokens), n_lanes)):
            step_tokens = tokens[start : start + n_lanes]
            stream.append(self._push(states[: len(step_tokens)], step_tokens))
            n_words += len(stream[-1])
            if start % segment_size == 0:
                checkpoints[start // segment_size] = (
                    0,
                    _checksum(tokens[start : start + segment_size]),
                    states,
                )
                words_after[start // segment_size] = n_words
        checkpoints["place"] = n_words - words_after
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, len(tokens), n_lanes, steps_per_segment
        )
        body = b"".join([header, checkpoints.tobytes(), *reversed(stream)])
        return body + zlib.crc32(body).to_bytes(4, "little")

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the tokens in `[start, end)`, decoding only the segments that overlap that range."""
        if block[:4] != _MAGIC or zlib.crc32(memoryview(block)[:-4]) != int.from_bytes(
            block[-4:], "little"
        ):
            raise CorruptBlockError("the block's bytes do not match their checksum")
        _, n_tokens, n_lanes, steps_per_segment = struct.unpack_from(
            _HEADER_FORMAT, block
        )
        segment_size = n_lanes * steps_per_segment
        end = n_tokens if end is None else min(end, n_tokens)
        checkpoints = np.frombuffer(
            block,
            _checkpoint_dtype(n_lanes),
            -(-n_tokens // segment_size),
            _HEADER_BYTES,
        )
        stream = np.frombuffer(block, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)[
            :-1
        ]
        tokens = np.empty(n_tokens, "<u4")
        for i in range(start // segment_size, -(-end // segment_size)):
            self._decode_segment(
                checkpoints[i],
                stream,
                tokens[i * segment_size : (i + 1) * segment_size],
            )
        return tokens[start:end]

    def _push(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Encode one token into each state in place and return the words emitted by renormalization."""
        frequencies = self._widths.take(tokens)
        if not frequencies.all():
            raise ValueError("a token is missing from the frequency table")
        overflow_lanes = np.flatnonzero(states >> (63 - PRECISION_BITS) >= frequencies)
        words = states[overflow_lanes].astype("<u4")
        states[overflow_lanes] >>= 32
        quotients, remainders = np.divmod(states, frequencies)
        states[:] = (
            (quotients << PRECISION_BITS) + remainders + self._starts.take(tokens)
        )
        return words

    def _decode_segment(
        self, checkpoint: np.void, stream: np.ndarray, out: np.ndarray
    ) -> None:
        states = checkpoint["states"]
        offset = int(checkpoint["place"])
        for start in range(0, len(out), len(states)):
            states = states[: len(out) - start]
            slots = states & ((1 << PRECISION_BITS) - 1)
            tokens = out[start : start + len(states)] = self._token_in_slot.take(slots)
            states = (
                self._widths.take(tokens) * (states >> PRECISION_BITS)
                + slots
                - self._starts.take(tokens)
            )
            underflow_lanes = np.flatnonzero(states < _MIN_STATE)
            if offset + len(underflow_lanes) > len(stream):
                raise CorruptBlockError("the block's stream ends early")
            states[underflow_lanes] = (
                states[underflow_lanes] << 32
                | stream[offset : offset + len(underflow_lanes)]
            )
            offset += len(underflow_lanes)
        if _checksum(out) != checkpoint["checksum"]:
            raise CorruptBlockError("the decoded tokens do not match their checksum")


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<u4"), ("checksum", "<u4"), ("states", "<i8", (n_lanes,))]
    )


def _checksum(tokens: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(tokens, "<u4"))
