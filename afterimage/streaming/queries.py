"""Named streaming queries. Each processes a data directory to completion in a sandbox and returns its final table."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from afterimage.schemas import LAKE
from afterimage.sources.catalog import DATASETS, Sandbox, dataset_path, maintained_table
from afterimage.storage import scratch_folder
from afterimage.streaming import loads, monitors
from afterimage.streaming.batches import Schedule, read_file_stream

Monitor = TypeVar("Monitor")


def stream_flag_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the nightly pulls in order and return the main columns of the flag history."""
    sandbox = Sandbox(spark, data_dir)
    pulls = _read_dataset_stream(spark, data_dir, "portal_pulls")
    config = Schedule(sandbox.path("progress"))
    loads.refresh_flag_history(
        pulls, sandbox.flag_history, sandbox.quarantine, config
    ).awaitTermination()
    columns = [
        "id",
        "updated_on",
        "case_number",
        "primary_type",
        "district",
        "arrest",
        "arrest_date",
        "is_active",
    ]
    return sandbox.flag_history.read().select(*columns)


def stream_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all pulled records into an empty lake and return its rows."""
    sandbox = Sandbox(spark, data_dir, start_empty=True)
    pulls = _read_dataset_stream(spark, data_dir, "portal_pulls")
    config = Schedule(sandbox.path("progress"))
    loads.ingest_lake(
        pulls, sandbox.lake, sandbox.quarantine, config
    ).awaitTermination()
    return sandbox.lake.read().select("record_no", *LAKE.names)


def stream_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lake stream into the current table and return the result."""
    sandbox = Sandbox(spark, data_dir)
    lake = _read_dataset_stream(spark, data_dir, "incident_lake")
    config = Schedule(sandbox.path("progress"))
    loads.upsert_current(
        lake, sandbox.current, sandbox.quarantine, config
    ).awaitTermination()
    return sandbox.current.read()


def stream_warehouse_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an empty warehouse one pull at a time and return its interval history."""
    sandbox = Sandbox(spark, data_dir, start_empty=True)
    pulls = _read_dataset_stream(spark, data_dir, "portal_pulls")
    config = Schedule(sandbox.path("progress"))
    loads.load_warehouse(
        pulls,
        sandbox.lake,
        sandbox.current,
        sandbox.history,
        sandbox.quarantine,
        config,
    ).awaitTermination()
    return sandbox.history.read_or_empty()


def stream_version_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-loaded row of each version in the lake."""
    return _run_monitor_to_completion(monitors.VersionFeed, spark, data_dir).read()


def stream_arrest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each time an incident's arrest flag was set or cleared."""
    return _run_monitor_to_completion(
        monitors.ArrestAlerts, spark, data_dir
    ).alerts.read()


def stream_update_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count versions per district in 24-hour windows that slide every six hours."""
    return _run_monitor_to_completion(
        monitors.UpdateWindows, spark, data_dir
    ).counts.read()


def stream_district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents and arrests per district and offence code, using each incident's latest row."""
    return _run_monitor_to_completion(monitors.DistrictTotals, spark, data_dir).read()


def stream_revision_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's revision sessions, with at most 24 hours between consecutive revisions in a session."""
    return _run_monitor_to_completion(
        monitors.RevisionSessions, spark, data_dir
    ).sessions.read()


def stream_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nightly load's row count, unusable row counts and latest `updated_on`."""
    return _run_monitor_to_completion(
        monitors.LoadHealth, spark, data_dir
    ).nights.read()


def _read_dataset_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table = maintained_table(spark, data_dir, name)
    return read_file_stream(
        spark, table.path if table else dataset_path(data_dir, name), DATASETS[name]
    )


def _run_monitor_to_completion(
    kind: type[Monitor], spark: SparkSession, data_dir: str
) -> Monitor:
    """Create a monitor in a scratch directory, run it over the entire lake and return it."""
    scratch_dir = scratch_folder(spark)
    monitor = kind(spark, scratch_dir)
    monitor.start(
        _read_dataset_stream(spark, data_dir, "incident_lake"),
        Schedule(f"{scratch_dir}/progress"),
    ).awaitTermination()
    return monitor
