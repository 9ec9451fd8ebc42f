"""Tests for scattering records to shards and gathering them back."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from afterimage.llm.arrays import mix64
from afterimage.llm.shards import scatter_to_shards, gather_from_shard

COLUMN_DTYPES = {"value": np.dtype("<i8")}
VALUES = st.lists(st.integers(0, 3) | st.integers(-(2**63), 2**63 - 1), max_size=6)


def shard_values(values: list[int], n_shards: int) -> pa.RecordBatch:
    column = np.array(values, np.int64)
    return scatter_to_shards(
        mix64(column.view(np.uint64)), n_shards, COLUMN_DTYPES, column
    )


@settings(deadline=None)
@given(st.lists(VALUES, min_size=1, max_size=5), st.integers(1, 4))
def test_values_round_trip_when_batches_omit_different_planes(batches, n_shards):
    table = pa.Table.from_batches(
        [shard_values(values, n_shards) for values in batches]
    )
    groups = (
        table.filter(pc.equal(table["shard"], shard))
        for shard in table["shard"].unique()
    )
    gathered = [
        value
        for group in groups
        for value in next(gather_from_shard(group, COLUMN_DTYPES)).tolist()
    ]
    assert sorted(gathered) == sorted(value for values in batches for value in values)


def test_all_zero_planes_are_serialized_as_empty():
    assert [
        len(plane) for plane in shard_values(list(range(100)), 1)["planes"][0].as_py()
    ] == [200, 0, 0, 0]
