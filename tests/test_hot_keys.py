"""Data skew tests: a hot key with a third of all rows is split across tasks when neither side can be broadcast."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterimage.operators import changes, merges, timeline
from afterimage.operators.intervals import as_of_join, chain_versions
from afterimage.operators.timeline import HOT_KEY_ROWS_SETTING
from afterimage.spec import HistorySpec
from tests.support import get_physical_plan, settings

SPEC = HistorySpec(key=("key",), version="stamp")
NUM_ROWS = 60_000
HOT_KEY = -1

# Scale down Spark's size thresholds so these small tables behave like large ones on a cluster.
LARGE_TABLE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    HOT_KEY_ROWS_SETTING: "1000",
}


@pytest.fixture(autouse=True)
def large_tables(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


def versions(spark, copies: bool = False) -> DataFrame:
    """Build a history whose hot key has a distinct version per row, or duplicates of one version if `copies` is set."""
    is_hot_key = F.col("id") % 3 == 0
    seconds = F.when(is_hot_key & F.lit(copies), 0).otherwise(F.col("id"))
    return spark.range(NUM_ROWS, numPartitions=12).select(
        F.when(is_hot_key, HOT_KEY).otherwise(F.col("id") % 5_000).alias("key"),
        (
            F.lit("2024-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
        ).alias("stamp"),
        F.sha1(F.col("id").cast("string")).alias("text"),
        F.lit(True).alias("is_active"),
        F.lit(None).cast("timestamp_ntz").alias("valid_until"),
    )


def max_task_rows(df: DataFrame) -> int:
    tasks = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("text"))
        .collect()
    )
    return max(task.rows for task in tasks)


OPERATORS = {
    "classify_changes": lambda df, current_df: changes.classify_changes(
        df, current_df, SPEC
    ),
    "new_keys": lambda df, current_df: changes.new_keys(
        df, current_df.filter(F.col("key") != HOT_KEY), SPEC
    ),
    "rows_of_keys": lambda df, current_df: changes.rows_of_keys(df, current_df, SPEC),
    "deactivate_keys": lambda df, current_df: merges.deactivate_keys(
        df, current_df, SPEC
    ),
    "close_superseded": lambda df, current_df: merges.close_superseded(
        df, current_df, SPEC, merges.Expire.ALL_OLDER
    ),
    "chain_versions": lambda df, _: chain_versions(df, SPEC),
    "as_of_join": lambda df, _: as_of_join(
        df.select("key", "stamp", "text"), "stamp", df, SPEC, []
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_distributed_across_tasks(spark, name):
    history_df = versions(spark)
    result_df = OPERATORS[name](history_df, changes.latest_per_key(history_df, SPEC))
    # Serialize every column into the measured one so column pruning cannot skip the work.
    assert (
        max_task_rows(result_df.select(F.to_json(F.struct("*")).alias("text")))
        < NUM_ROWS / 6
    )


def test_hot_key_slices_are_not_coalesced_by_aqe(spark):
    coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
        "spark.sql.autoBroadcastJoinThreshold": "10m",
    }
    with settings(spark, coalesce_conf):
        chained_df = chain_versions(
            versions(spark).withColumn("text", F.lit("stuck")), SPEC
        )
        task_stats_df = chained_df.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.col("key") == HOT_KEY), F.max("valid_until")
        )
        assert (
            max(hot_row_count for _, hot_row_count, _ in task_stats_df.collect()) < 2000
        )


def test_slice_count_scales_with_hot_key_size(spark, monkeypatch):
    monkeypatch.setattr(timeline, "MAX_SLICE_ROWS", 500)
    assert (
        len(timeline.Timeline.fit(versions(spark), SPEC.key, SPEC.version).cuts) + 1
        == NUM_ROWS / 3 / 500
    )


def test_duplicate_versions_are_dropped_before_shuffle(spark):
    chained_df = chain_versions(versions(spark, copies=True), SPEC)
    pre_shuffle_plan = (
        get_physical_plan(chained_df).split("Range")[0].rpartition("Exchange")[2]
    )
    assert (
        "WindowGroupLimit" in pre_shuffle_plan
        and chained_df.filter(F.col("key") == HOT_KEY).count() == 1
    )
