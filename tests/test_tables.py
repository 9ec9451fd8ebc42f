"""Test table operations, the quarantine and scratch storage."""

import os
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from afterimage import storage
from afterimage.schemas import LONG, TEXT, struct
from afterimage.sources import tables
from afterimage.sources.tables import Table
from tests.support import (
    SimulatedCrash,
    make_df,
    get_physical_plan,
    stopping_before_commit_to,
    sorted_tuples,
)

SCHEMA = struct(("key",), key=LONG, value=TEXT)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), SCHEMA, key=["key"])


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, list(values))


def test_patch_replaces_all_rows_for_matching_keys_without_rewriting_others(
    table, rows
):
    table.append(rows((1, "a"), (1, "a"), (2, "b"), (2, "b"), (3, "c")))
    assert table.patch(rows((1, "x"), (4, "d"))).count == 2
    snapshot_df = table.read()
    table.append(rows((1, "y")))
    table.patch(rows((4, "e"), (4, "f"), (3, None)))
    assert sorted_tuples(table.read()) == [
        (1, "x"),
        (1, "y"),
        (2, "b"),
        (2, "b"),
        (3, None),
        (4, "e"),
        (4, "f"),
    ]
    assert (
        sorted_tuples(snapshot_df)
        == sorted_tuples(table.read(version=2))
        == [(1, "x"), (2, "b"), (2, "b"), (3, "c"), (4, "d")]
    )


def test_patch_preserves_rows_outside_scope(table, rows):
    table.append(
        rows(
            (1, "open"),
            (1, "closed"),
            (1, None),
            (2, "open"),
            (2, "closed"),
            (3, "open"),
        )
    )
    for _ in range(2):
        table.patch(
            rows((1, "closed"), (1, "open"), (2, "open")), scope="value = 'open'"
        )
    table.patch(rows((2, "only")))
    assert sorted_tuples(table.read()) == [
        (1, None),
        *[(1, "closed")] * 3,
        (1, "open"),
        (2, "only"),
        (3, "open"),
    ]


def test_compaction_runs_at_patch_limit_and_preserves_metadata(table, rows):
    with mock.patch.object(tables, "MAX_PATCHES", 3):
        for step in range(3):
            table.patch(rows((0, str(step)), (step + 1, "kept")), {"step": step})
            table.compact_if_due()
    assert sorted_tuples(table.read()) == [
        (0, "2"),
        (1, "kept"),
        (2, "kept"),
        (3, "kept"),
    ]
    assert table.notes == {"step": 2} and "Join" not in get_physical_plan(table.read())
    assert [os.path.basename(path) for path in table.superseded_folders()] == [
        f"commit=0000000{n}" for n in (1, 2, 3)
    ]


def test_table_can_be_overwritten_by_query_on_itself(table, rows):
    table.append(rows((1, "a")), {"old": True})
    result = table.replace(
        table.read().withColumns({"value": F.lit("b"), "why": F.lit("test")}),
        annotations=["why"],
    )
    assert (sorted_tuples(table.read()), sorted_tuples(result.rows), table.notes) == (
        [(1, "b")],
        [(1, "b", "test")],
        {},
    )


def test_failed_writes_are_rolled_back(table, rows):
    table.append(rows((1, "a")))
    with pytest.raises(PySparkException, match="required field key is null"):
        table.append(rows((2, "b"), (None, "c")).repartition(2), rows_per_file=1)
    with pytest.raises(SimulatedCrash):
        table.replace(rows((3, "d")), check=mock.Mock(side_effect=SimulatedCrash))
    with stopping_before_commit_to("table"), pytest.raises(SimulatedCrash):
        table.patch(rows((1, "e")), {"done": True})
    assert (sorted_tuples(table.read()), table.notes, os.listdir(table.path)) == (
        [(1, "a")],
        {},
        ["commit=00000001"],
    )


def test_orphaned_staging_directory_is_ignored_and_not_deleted(spark, table, rows):
    rows((9, "half")).write.parquet(f"{table.path}/_draft-of-a-killed-run")
    table.append(rows((1, "a")))
    assert (
        sorted_tuples(table.read())
        == sorted_tuples(spark.read.parquet(table.path), "key", "value")
        == [(1, "a")]
    )
    assert "_draft-of-a-killed-run" in os.listdir(table.path)


def test_concurrent_writers_cannot_commit_same_version(spark, table, rows):
    concurrent_writer = Table(spark, table.path, SCHEMA)
    with pytest.raises(FileExistsError):
        table.replace(
            rows((1, "slow")),
            check=lambda _: concurrent_writer.append(rows((2, "quick"))),
        )
    assert sorted_tuples(table.read()) == [(2, "quick")]


def test_append_limits_rows_per_file_and_skips_empty_input(spark, table, rows):
    result = table.append(
        spark.range(10_001, numPartitions=1).select(
            F.col("id").alias("key"), F.lit("").alias("value")
        ),
        rows_per_file=5_000,
    )
    assert sorted_tuples(result.rows.groupBy(F.input_file_name()).count(), "count") == [
        (1,),
        (5_000,),
        (5_000,),
    ]
    assert (table.append(rows()).count, table.version) == (0, 1)


def test_incremental_read_returns_only_unprocessed_changes(
    spark, tmp_path, table, rows
):
    consumer = Table(spark, str(tmp_path / "follower"))
    table.append(rows((1, "a"), (2, "b")))
    initial_load = table.increment_for(consumer)
    consumer.append(initial_load.rows, initial_load.note)
    assert initial_load.is_whole and table.increment_for(consumer) is None

    table.patch(rows((2, "c")))
    table.patch(rows((2, "d"), (3, "e")))
    increment = table.increment_for(consumer)
    assert not increment.is_whole and sorted_tuples(increment.rows) == [
        (2, "d"),
        (3, "e"),
    ]
    table.compact()
    assert table.increment_for(consumer).is_whole


def test_up_to_date_consumer_keeps_offset_across_compactions(
    spark, tmp_path, table, rows
):
    consumer = Table(spark, str(tmp_path / "follower"))
    consumer.append(table.append(rows((1, "a"), (2, "b"))).rows, table.mark)
    for _ in range(2):
        table.compact()
        assert table.increment_for(consumer) is None
    table.patch(rows((2, "c")))
    increment = table.increment_for(consumer)
    assert not increment.is_whole and sorted_tuples(increment.rows) == [(2, "c")]
    table.replace(rows((3, "d")))
    assert table.increment_for(consumer).is_whole


def test_key_lookup_returns_all_current_rows_for_batch_keys(table, rows):
    assert table.rows_of(rows((1, None))).isEmpty()
    table.append(rows((1, "a"), (2, "b"), (2, "b"), (3, "c")))
    table.patch(rows((1, "x"), (4, "d")))
    assert sorted_tuples(
        table.rows_of(rows((1, None), (2, None), (2, None), (5, None)))
    ) == [(1, "x"), (2, "b"), (2, "b")]


def test_adopted_dataset_defines_schema_and_is_not_modified(spark, tmp_path, table):
    dataset_path = str(tmp_path / "dataset")
    make_df(spark, "other int, key long", [(7, 1), (8, 2)]).write.parquet(dataset_path)
    original_files = sorted(os.listdir(dataset_path))
    table.adopt(dataset_path).patch(
        make_df(spark, "key int, other int, extra int", [(2, 9, 0)])
    )
    assert (
        sorted_tuples(table.read()) == [(7, 1), (9, 2)]
        and sorted(os.listdir(dataset_path)) == original_files
    )
    with pytest.raises(FileExistsError):
        table.adopt(dataset_path)
    with pytest.raises(ValueError, match="holds files but no table"):
        Table(spark, dataset_path).append(table.read())


def test_existing_table_can_be_opened_by_path_only(spark, tmp_path, rows):
    path = str(tmp_path / "table")
    dataset_path = str(tmp_path / "dataset")
    rows((1, "a"), (2, "b")).write.parquet(dataset_path)
    Table(spark, path, SCHEMA, key=["key"], partitions={"size": "length(value)"}).adopt(
        dataset_path
    ).patch(rows((2, "cc")))
    Table(spark, path).patch(rows((3, "ddd")))
    assert sorted_tuples(Table(spark, path).read()) == [
        (1, "a", 1),
        (2, "cc", 2),
        (3, "ddd", 3),
    ]


def test_missing_table_is_distinguished_from_empty_table(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert (
        table.read_or_empty().columns == SCHEMA.names
        and table.read_or_empty().isEmpty()
    )


def test_filter_on_partition_column_prunes_partitions(spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path / "table"), SCHEMA, partitions={"size": "length(value)"}
    )
    table.append(rows((1, "a"), (2, "bb")))
    table.append(rows((3, "cc"), (4, None)))
    filtered_df = table.read().filter("size = 2")
    assert sorted_tuples(filtered_df, "key") == [
        (2,),
        (3,),
    ] and "PartitionFilters: [isnotnull(size" in get_physical_plan(filtered_df)


def test_rerun_does_not_duplicate_quarantined_rows(quarantine, rows):
    assert quarantine.add("odd", rows((1, None), (1, None))) == 2
    assert quarantine.add("odd", rows((1, None), (1, None), (2, "b"))) == 1
    assert sorted_tuples(quarantine.table("odd").read()) == [
        (1, None),
        (1, None),
        (2, "b"),
    ]


def test_materialized_results_use_shared_directory_and_are_cleaned_up(spark):
    shared_dir = storage.shared_folder(spark).absolute_path().removeprefix("file:")
    with storage.materialized(spark.range(3)) as materialized_df:
        path = materialized_df.inputFiles()[0].removeprefix("file://")
        assert path.startswith(shared_dir) and materialized_df.count() == 3
    assert not os.path.exists(path)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_directory(master):
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_folder(mock_spark)
