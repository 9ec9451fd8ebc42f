"""NumPy helpers for the ragged arrays that tasks work on."""

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hashes of ordered pairs of hashes."""
    return mix64(left * _GOLDEN_RATIO + right)


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """The number of its run, for each element of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """`start, start + 1, ...` for each start and length, one after the other."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def window_sums(values: np.ndarray, length: int) -> np.ndarray:
    """The sum of each `length` consecutive values."""
    totals = run_offsets(values)
    return totals[length:] - totals[:-length]


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Whether each position differs from the one before in any of the keys."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def run_lengths(*keys: np.ndarray) -> np.ndarray:
    """The lengths of the stretches in which all keys stay the same."""
    return np.diff(np.flatnonzero(is_run_start(*keys)), append=len(keys[0]))


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of values as an Arrow list column."""
    return pa.ListArray.from_arrays(run_offsets(lengths).astype(np.int32), values)


def binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """The bytes of consecutive runs of values as an Arrow binary column."""
    offsets = pa.array(run_offsets(lengths) * values.itemsize).cast(pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(values)]
    )
