"""Tests for the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest

from afterimage.audits import queries as audits
from afterimage.incidents import get_latest_incidents
from afterimage.operators.changes import filter_versioned, latest_per_key
from afterimage.operators.intervals import chain_versions
from afterimage.operators.merges import Expire, merge_interval_history, upsert
from afterimage.operators.timeline import HOT_KEY_ROWS_SETTING
from afterimage.plans import steps
from afterimage.reports import queries as reports
from afterimage.schemas import INCIDENTS
from afterimage.sources.catalog import read_dataset
from tests.support import get_physical_plan, settings, written_plans


@pytest.fixture
def read(spark, data_dir):
    """Yield a table reader with automatic broadcast joins disabled to simulate large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: read_dataset(spark, data_dir, name)


def test_latest_incidents_deduplicates_before_shuffle_and_prunes_columns(read):
    plan = get_physical_plan(
        get_latest_incidents(read("incident_lake")).select("district")
    )
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*WindowGroupLimit .* Partial", plan
    )
    assert (
        "ReadSchema: struct<id:bigint,district:string,updated_on:timestamp_ntz,db_updated:timestamp_ntz>"
        in plan
    )
    assert "Not(EqualTo(id,0))" in plan


def test_upsert_shuffles_once_after_map_side_deduplication(read):
    plan = get_physical_plan(
        upsert(
            filter_versioned(read("incident_current"), INCIDENTS),
            filter_versioned(read("incident_lake"), INCIDENTS),
            INCIDENTS,
        )
    )
    assert plan.count("Exchange") == 1 and re.search(
        r"Exchange.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_chain_versions_shuffles_once_without_hot_keys(read):
    assert (
        get_physical_plan(chain_versions(read("incident_history"), INCIDENTS)).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("query", "table_scans"),
    [
        (reports.arrest_spells, 1),
        (reports.geocode_moves, 1),
        (reports.history_as_of_join, 2),
    ],
    ids=["runs", "scan", "as-of join"],
)
def test_hot_key_slicing_adds_no_table_scans_to_final_plan(
    spark, data_dir, query, table_scans
):
    with settings(
        spark, {HOT_KEY_ROWS_SETTING: "500"}
    ), written_plans() as captured_plans:
        plan = get_physical_plan(query(spark, data_dir))
    assert len(re.findall(r"FileScan .*/incident_\w+\.parquet", plan)) == table_scans
    assert any(
        re.search(r"PushedFilters: \[[^\]]*(?<!Not\()EqualTo\(id,\d{5}", captured_plan)
        for captured_plan in captured_plans
    )


def test_history_merge_does_not_shuffle_inactive_rows(read):
    current_df = latest_per_key(
        filter_versioned(read("incident_current"), INCIDENTS), INCIDENTS
    )
    plan = get_physical_plan(
        merge_interval_history(
            read("incident_history"), current_df, INCIDENTS, Expire.ACTIVE
        )
    )
    assert "EqualTo(is_active,true)" in plan and re.search(
        r"\n   :- Filter NOT coalesce\(is_active", plan
    )


def test_exploded_join_inputs_are_not_auto_broadcast(spark, data_dir):
    with written_plans() as captured_plans:
        reports.history_as_of_join(spark, data_dir)
    assert set(re.findall(r"(\w+Join) \[[^\]]*_level", "".join(captured_plans))) == {
        "SortMergeJoin"
    }


def test_time_and_flag_filters_are_pushed_down(spark, data_dir):
    assert "LessThanOrEqual(updated_on,2023-12-31T21:00)" in get_physical_plan(
        reports.history_as_of_snapshot(spark, data_dir)
    )
    assert "EqualTo(is_active,true)" in get_physical_plan(
        steps.active_snapshot(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        audits.pull_key_profile,
        audits.lookback_coverage,
        audits.histories_cross_check,
        reports.history_as_of_join,
        reports.monthly_count_restatement,
        reports.open_case_backlog,
        reports.district_daily_trend,
        reports.block_repeat_incidents,
        reports.duplicate_report_groups,
    ],
    ids=lambda query: query.__name__,
)
def test_grid_and_range_queries_avoid_cartesian_joins_broadcasts_and_python_udfs(
    spark, data_dir, read, query
):
    assert not re.search(
        "Cartesian|Broadcast|Python|Pandas", get_physical_plan(query(spark, data_dir))
    )
