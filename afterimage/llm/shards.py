"""Pack small records into a few rows per shard for shuffling, since per-row overhead would exceed the payload."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from afterimage.llm.arrays import binary_array, is_run_start, list_array, run_lengths

SHARD_SCHEMA = "shard long, size long, planes array<binary>"

_PLANE_DTYPE = np.dtype("<u2")


def scatter_to_shards(
    hashes: np.ndarray, n_shards: int, dtypes: dict[str, np.dtype], *values: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition records into one row per non-empty `shard`.

    Values are split into 16-bit `planes` because the high bits compress well.
    """
    shard_ids = ((hashes >> 32) * n_shards >> 32).astype(np.min_scalar_type(n_shards))
    order = np.argsort(shard_ids, kind="stable")
    shard_ids = shard_ids[order]
    columns = (
        column.astype(dtype, copy=False)[order, None]
        for dtype, column in zip(dtypes.values(), values)
    )
    planes, sizes = [
        plane for column in columns for plane in column.view(_PLANE_DTYPE).T
    ], run_lengths(shard_ids)
    # All-zero planes are serialized as empty chunks.
    planes = [
        plane if plane.any() else plane[:0]
        for plane in map(np.ascontiguousarray, planes)
    ]
    chunks = binary_array(
        np.concatenate(planes),
        np.outer([plane.size > 0 for plane in planes], sizes).ravel(),
    )
    chunks_by_shard = chunks.take(
        np.arange(len(chunks)).reshape(len(planes), -1).T.ravel()
    )
    shard_planes = list_array(chunks_by_shard, np.full(len(sizes), len(planes)))
    return pa.record_batch(
        {
            "shard": shard_ids[is_run_start(shard_ids)].astype(np.int64),
            "size": sizes,
            "planes": shard_planes,
        }
    )


def gather_from_shard(
    shard: pa.Table, dtypes: dict[str, np.dtype]
) -> Iterator[np.ndarray]:
    """Unpack one shard's rows from `scatter_to_shards`, yielding one array per column."""
    chunks = pc.list_flatten(shard["planes"]).cast(pa.large_binary()).combine_chunks()
    planes = (
        chunks.take(indices)
        for indices in np.arange(len(chunks)).reshape(len(shard), -1).T
    )
    sizes = shard["size"].to_numpy()
    for dtype in dtypes.values():
        values = np.zeros(sizes.sum(), dtype)
        for target, plane in zip(values[:, None].view(_PLANE_DTYPE).T, planes):
            has_data = pc.binary_length(plane).to_numpy() > 0
            if has_data.any():
                selection = (
                    slice(None) if has_data.all() else np.repeat(has_data, sizes)
                )
                target[selection] = np.frombuffer(
                    plane.buffers()[2], _PLANE_DTYPE, sizes[has_data].sum()
                )
        yield values
