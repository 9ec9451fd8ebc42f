"""Batch jobs exposed as named queries. Each runs in a sandbox and returns its output table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from afterimage.operators.merges import Expire
from afterimage.plans import (
    attempts,
    flag_history,
    history,
    lake,
    landing,
    retention,
    staging,
    summary,
    warehouse,
)
from afterimage.plans.nightly import NightlyRun
from afterimage.schemas import INCIDENT, LAKE, LINEAGE, LONG
from afterimage.sources.catalog import Sandbox
from afterimage.sources.declarations import EXACT_DECIMAL, write_declaration
from afterimage.sources.tables import Table

# Fixed run parameters for the named queries. The underlying jobs take these as arguments.
RUN_DATE = date(2024, 6, 30)
DOWNLOADED_AT = datetime(2024, 6, 30, 21)
RESTORE_POINT = datetime(2023, 12, 31, 21)


def portal_paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recently updated records from the portal's paginated responses as raw strings."""
    sandbox = Sandbox(spark, data_dir)
    return landing.scan_responses(
        sandbox.read("portal_pages"), sandbox.quarantine, RUN_DATE
    )


def flag_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag history after ingesting all landed pulls as one batch."""
    sandbox = Sandbox(spark, data_dir)
    flag_history.refresh(
        sandbox.read("portal_pulls"), sandbox.flag_history, sandbox.quarantine
    )
    return sandbox.flag_history.read()


def flag_history_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag history after catching up from the portal snapshot with the extended lookback window."""
    sandbox = Sandbox(spark, data_dir)
    flag_history.catch_up(
        sandbox.read("portal_snapshot"),
        sandbox.flag_history,
        sandbox.quarantine,
        RUN_DATE,
    )
    return sandbox.flag_history.read()


def flag_history_retire_withdrawn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag history's status columns after deactivating incidents withdrawn from the portal."""
    sandbox = Sandbox(spark, data_dir)
    result = flag_history.retire_withdrawn(
        sandbox.read("portal_snapshot"), sandbox.flag_history, max_share=1
    )
    return result.rows.select("id", "updated_on", "arrest_date", "is_active", "retired")


def flag_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and return the flag history's active flags and arrest dates."""
    result = flag_history.repair(Sandbox(spark, data_dir).flag_history)
    return result.rows.select(
        "id", "updated_on", "arrest", "arrest_date", "is_active", "repaired"
    )


def flag_to_interval_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag history migrated to the warehouse's interval history schema."""
    sandbox = Sandbox(spark, data_dir, start_empty=True)
    return flag_history.migrate_to_intervals(
        sandbox.read("flag_history"), sandbox.history
    ).rows


def lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed pulls into the lake and return the appended rows."""
    sandbox = Sandbox(spark, data_dir, start_empty=True)
    return lake.ingest(
        sandbox.read("portal_pulls"), sandbox.lake, sandbox.quarantine
    ).rows.drop(*LINEAGE.names)


def quarantine_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake, then return the versions recovered from malformed records, omitting unparseable values."""
    sandbox = Sandbox(spark, data_dir)
    lake.ingest(sandbox.read("portal_pulls"), sandbox.lake, sandbox.quarantine)
    return lake.salvage(sandbox.quarantine, sandbox.lake, RUN_DATE).rows.select(
        "record_no", *LAKE.names
    )


def nightly_fetch_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main lake and flag history columns after one nightly run over the portal's responses."""
    sandbox = Sandbox(spark, data_dir)
    NightlyRun(
        RUN_DATE, sandbox.lake, sandbox.flag_history, sandbox.quarantine
    ).from_responses(sandbox.read("portal_pages"))
    combined_df = (
        sandbox.lake.read()
        .select(
            F.lit("incident_lake").alias("target"),
            "id",
            "updated_on",
            "location_description",
            "arrest",
        )
        .unionByName(
            sandbox.flag_history.read().withColumn("target", F.lit("flag_history")),
            allowMissingColumns=True,
        )
    )
    return combined_df.select(
        "target",
        "id",
        "updated_on",
        "location_description",
        "arrest",
        "arrest_date",
        "is_active",
    )


def strict_pull_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each pull into the flag history atomically and return the attempt log."""
    sandbox = Sandbox(spark, data_dir)
    attempt_log = attempts.attempt_log(spark, sandbox.path("attempts"))
    attempts.load_strictly(
        sandbox.read("portal_pulls"),
        sandbox.flag_history,
        sandbox.quarantine,
        attempt_log,
    )
    return attempt_log.read()


def declared_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pulled records loaded with a schema file that declares all integer columns as exact decimals."""
    sandbox = Sandbox(spark, data_dir)
    fields = [
        (
            StructField(field.name, EXACT_DECIMAL, field.nullable)
            if field.dataType == LONG
            else field
        )
        for field in INCIDENT
    ]
    schema_path = sandbox.path("declaration.json")
    write_declaration(spark, schema_path, StructType(fields))
    return staging.load_with_declared_schema(
        sandbox.read("portal_pulls"),
        sandbox.path("declared"),
        schema_path,
        sandbox.quarantine,
    ).rows


def pull_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pulls with schema evolution, adding a column per JSON key, and return the non-null cells."""
    sandbox = Sandbox(spark, data_dir)
    table = staging.evolving_table(spark, sandbox.path("all_keys"))
    staging.append_with_schema_evolution(
        sandbox.read("portal_pulls"), table, sandbox.quarantine
    )
    return staging.unpivot_non_null_cells(table)


def lake_retention_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive old lake rows and return the archived, held and recent row counts per load date."""
    sandbox = Sandbox(spark, data_dir)
    archive = retention.archive_table(spark, sandbox.path("archive"))
    current_df = sandbox.read("incident_current")
    history_df = sandbox.read("incident_history")
    return retention.archive_absorbed(
        sandbox.lake, current_df, history_df, archive, RUN_DATE
    )


def bitemporal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lake version with each of its valid-time ends and the system-time range in which it applied."""
    sandbox = Sandbox(spark, data_dir)
    return history.build_bitemporal(
        sandbox.read("incident_lake"), Table(spark, sandbox.path("bitemporal"))
    ).rows


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake deduplicated to one row per distinct record."""
    sandbox = Sandbox(spark, data_dir)
    compacted_table = lake.compacted_lake_table(spark, sandbox.path("compacted_lake"))
    return lake.compact(sandbox.read("incident_lake"), compacted_table).rows.drop(
        "load_date"
    )


def warehouse_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current table after upserting the lake into it."""
    sandbox = Sandbox(spark, data_dir)
    warehouse.upsert_current(sandbox.lake, sandbox.current, sandbox.quarantine)
    return sandbox.current.read()


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval history after a warehouse load that expires all older rows of each changed incident."""
    sandbox = Sandbox(spark, data_dir)
    warehouse.load(
        sandbox.lake,
        sandbox.current,
        sandbox.history,
        sandbox.quarantine,
        Expire.ALL_OLDER,
    )
    return sandbox.history.read()


def warehouse_history_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval history after syncing it with the stored current table, expiring only active rows."""
    sandbox = Sandbox(spark, data_dir)
    warehouse.update_history(
        sandbox.current, sandbox.history, sandbox.quarantine, Expire.ACTIVE
    )
    return sandbox.history.read()


def portal_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval history after loading the landed pulls through the lake and the current table."""
    sandbox = Sandbox(spark, data_dir)
    pulls_df = sandbox.read("portal_pulls")
    warehouse.load_pulls(
        pulls_df,
        sandbox.lake,
        sandbox.current,
        sandbox.history,
        sandbox.quarantine,
        expire=Expire.ALL_OLDER,
    )
    return sandbox.history.read()


def warehouse_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval history after bootstrapping the warehouse from the portal snapshot."""
    sandbox = Sandbox(spark, data_dir, start_empty=True)
    snapshot_df = sandbox.read("portal_snapshot")
    warehouse.initial_load(
        snapshot_df,
        DOWNLOADED_AT,
        sandbox.lake,
        sandbox.current,
        sandbox.history,
        sandbox.quarantine,
    )
    return sandbox.history.read()


def checked_append_new_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current table after appending the incidents found only in the lake."""
    sandbox = Sandbox(spark, data_dir)
    warehouse.append_new_ids(sandbox.read("incident_lake"), sandbox.current)
    return sandbox.current.read()


def warehouse_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval history rebuilt by replaying the lake as one load per night."""
    sandbox = Sandbox(spark, data_dir, start_empty=True)
    return history.replay(
        sandbox.read("incident_lake"), sandbox.history, sandbox.current
    ).rows


def history_range_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval history repaired to have one active row per incident and contiguous validity intervals."""
    sandbox = Sandbox(spark, data_dir)
    return history.repair_ranges(sandbox.history, sandbox.quarantine).rows


def history_late_version_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval history after merging late-arriving versions from the lake."""
    sandbox = Sandbox(spark, data_dir)
    return history.merge_late_versions(
        sandbox.read("incident_lake"), sandbox.history, sandbox.quarantine
    ).rows


def history_collapse_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval history after collapsing versions in which only the timestamp changed."""
    return history.collapse_unchanged_versions(Sandbox(spark, data_dir).history).rows


def warehouse_close_withdrawn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's validity intervals after expiring incidents withdrawn from the portal."""
    sandbox = Sandbox(spark, data_dir)
    result = history.close_withdrawn(
        sandbox.read("portal_snapshot"), DOWNLOADED_AT, sandbox.history, sandbox.current
    )
    return result.rows.select(
        "id", "updated_on", "is_active", "record_expr_date", "withdrawn"
    )


def warehouse_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval history after rolling the warehouse back to the end of 2023."""
    sandbox = Sandbox(spark, data_dir)
    return history.roll_back(sandbox.history, sandbox.current, RESTORE_POINT).rows


def summary_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current table's monthly summary, with deltas, after applying the lake's changes."""
    sandbox = Sandbox(spark, data_dir)
    monthly_summary = summary.monthly_summary(spark, sandbox.path("monthly_summary"))
    summary.update_summary(
        sandbox.lake, sandbox.read("incident_current"), monthly_summary
    )
    return monthly_summary.totals.read()
