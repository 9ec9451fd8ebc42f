"""A small batch against tables too large to broadcast: the rows that are shuffled follow the batch."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterimage.operators.changes import classify_changes
from afterimage.operators.joins import BROADCAST_ROWS_SETTING
from afterimage.operators.matching import build_key_filter
from afterimage.plans import flag_history, warehouse
from afterimage.schemas import INCIDENTS, LAKE, PULLS
from afterimage.sources.catalog import Sandbox
from afterimage.streaming import loads, monitors
from afterimage.streaming.batches import Schedule, read_file_stream
from tests.support import (
    make_df,
    get_physical_plan,
    pulled,
    settings,
    shuffled_rows,
    sorted_tuples,
)

STORED, BATCH = 20_000, 10
# Every step may pass the batch through a few shuffles, but none may take in a sizeable share of the stored rows.
SMALL_ROW_LIMIT = STORED // 20


@pytest.fixture(autouse=True)
def no_table_is_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def box(spark, tmp_path) -> Sandbox:
    return Sandbox(spark, str(tmp_path), start_empty=True)


def lake_rows(spark, count: int, night: int) -> DataFrame:
    stamp = datetime(2024, 1, 1) + timedelta(days=night)
    one = make_df(
        spark,
        LAKE,
        [
            {
                "updated_on": stamp,
                "db_updated": stamp,
                "arrest": night % 2 == 1,
                "district": "1",
            }
        ],
    )
    return one.withColumn(
        "id", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(count)))
    )


def make_landed_records(spark, night: int) -> DataFrame:
    stamp = f"2024-01-{1 + night:02d} 21:00"
    records = [{"id": str(key), "updated_on": stamp} for key in range(1, BATCH + 1)]
    return make_df(spark, PULLS, pulled(stamp, night * BATCH, *records))


def test_classifying_shuffles_only_the_stored_rows_of_the_batch(spark, tmp_path):
    with shuffled_rows(spark, tmp_path) as shuffled:
        classified = classify_changes(
            lake_rows(spark, BATCH, 1), lake_rows(spark, STORED, 0), INCIDENTS
        )
        assert sorted_tuples(classified, "change_class") == [("changed",)] * BATCH
    assert 0 < sum(shuffled) < SMALL_ROW_LIMIT


def test_a_batch_too_large_to_broadcast_is_matched_exactly_behind_a_filter(
    spark, tmp_path
):
    batch = spark.range(0, 600, 3).select(F.col("id").cast("int"))
    with settings(spark, {BROADCAST_ROWS_SETTING: "20"}), shuffled_rows(
        spark, tmp_path
    ) as shuffled:
        assert sorted_tuples(
            build_key_filter(batch, ["id"])(spark.range(STORED))
        ) == sorted_tuples(batch)
    assert 200 < sum(shuffled) < SMALL_ROW_LIMIT


def test_a_flag_refresh_costs_what_it_changes(spark, tmp_path, box):
    stored = lake_rows(spark, STORED, 0).withColumns(
        {"location": F.lit(""), "arrest_date": F.lit(None)}
    )
    box.flag_history.append(stored.withColumn("is_active", F.lit(True)))
    flag_history.refresh(
        make_landed_records(spark, 1), box.flag_history, box.quarantine
    )
    with shuffled_rows(spark, tmp_path) as shuffled:
        report = flag_history.refresh(
            make_landed_records(spark, 1).union(make_landed_records(spark, 2)),
            box.flag_history,
            box.quarantine,
        )
    assert (
        report == flag_history.RefreshReport(BATCH, STORED, BATCH, BATCH)
        and sum(shuffled) < SMALL_ROW_LIMIT
    )
    assert "PartitionFilters: [isnotnull(is_active" in get_physical_plan(
        box.flag_history.read().filter("is_active")
    )


def test_a_warehouse_load_costs_what_it_changes_in_batch_and_pull_by_pull(
    spark, tmp_path, box
):
    tables = (box.lake, box.current, box.history, box.quarantine)
    box.lake.append(lake_rows(spark, STORED, 0))
    warehouse.load(*tables)
    with shuffled_rows(spark, tmp_path) as shuffled:
        warehouse.load_pulls(make_landed_records(spark, 1), *tables)
        warehouse.load_per_pull(
            make_landed_records(spark, 2).union(make_landed_records(spark, 3)),
            *tables,
            lookback_days=3,
        )
    assert (
        box.history.read().count() == STORED + 3 * BATCH
        and sum(shuffled) < SMALL_ROW_LIMIT
    )


@pytest.mark.parametrize(
    "kind",
    [
        monitors.VersionFeed,
        monitors.ArrestAlerts,
        monitors.UpdateWindows,
        monitors.DistrictTotals,
        monitors.RevisionSessions,
        loads.upsert_current,
    ],
    ids=lambda kind: kind.__name__,
)
def test_a_micro_batch_with_stale_rows_costs_what_it_brings(spark, tmp_path, box, kind):
    def drain(rows: DataFrame) -> None:
        box.lake.append(rows)
        stream = read_file_stream(spark, box.lake.path, LAKE)
        schedule = Schedule(box.path("progress"))
        if kind is loads.upsert_current:
            kind(stream, box.current, box.quarantine, schedule).awaitTermination()
        else:
            kind(spark, box.path("monitor")).start(stream, schedule).awaitTermination()

    drain(lake_rows(spark, STORED, 0))
    with shuffled_rows(spark, tmp_path) as shuffled:
        drain(lake_rows(spark, BATCH, 1).union(lake_rows(spark, BATCH, 0)))
    assert 0 < sum(shuffled) < SMALL_ROW_LIMIT


def test_twenty_loads_and_a_compaction_never_rewrite_the_history(spark, box):
    box.lake.append(lake_rows(spark, 500, 0))
    for night in range(1, 21):
        box.lake.append(lake_rows(spark, BATCH, night))
        warehouse.load(box.lake, box.current, box.history, box.quarantine)
        if night == 10:
            box.current.compact()
    written = dict(
        spark.read.parquet(box.history.path).groupBy("commit").count().collect()
    )
    assert written == {1: 500, **dict.fromkeys(range(2, 21), 2 * BATCH)}
    assert box.history.read().count() == 500 + 19 * BATCH
