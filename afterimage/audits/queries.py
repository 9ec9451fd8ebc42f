"""Named queries that run the audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from afterimage.audits import lake, pulls, sketches, warehouse
from afterimage.plans.queries import RUN_DATE
from afterimage.schemas import INCIDENT
from afterimage.sources.catalog import Sandbox, read_dataset
from afterimage.sources.tables import Table


def pull_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys in each pull to detect added or dropped columns."""
    return pulls.profile_keys(read_dataset(spark, data_dir, "portal_pulls"))


def pull_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pulled records against the lake schema and return every error."""
    sandbox = Sandbox(spark, data_dir)
    return pulls.validate(sandbox.read("portal_pulls"), INCIDENT, sandbox.quarantine)


def pull_change_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each pulled record by how a flag history refresh would handle it."""
    return pulls.change_classes(
        *_read_datasets(spark, data_dir, "portal_pulls", "flag_history")
    )


def refresh_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the run log from refreshing the flag history with each pull in order."""
    return pulls.simulate_refresh_log(
        *_read_datasets(spark, data_dir, "portal_pulls", "flag_history")
    )


def pull_outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges that no pull covered and count the portal versions missed in each."""
    return pulls.find_outage_gaps(
        *_read_datasets(
            spark, data_dir, "incident_lake", "portal_pulls", "portal_snapshot"
        )
    )


def lake_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest lake row for each id, with its version and row counts."""
    return lake.latest_versions(read_dataset(spark, data_dir, "incident_lake"))


def lake_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions that the portal modified without updating their timestamp."""
    return lake.find_version_conflicts(read_dataset(spark, data_dir, "incident_lake"))


def lake_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each nightly load, including dates with no load."""
    return lake.audit_loads(read_dataset(spark, data_dir, "incident_lake"))


def lake_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each lake column per month."""
    return lake.profile_columns(read_dataset(spark, data_dir, "incident_lake"))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what lookback windows of 0 to 8 days would have loaded and missed."""
    return lake.lookback_coverage(read_dataset(spark, data_dir, "incident_lake"))


def daily_revision_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count content changes and timestamp-only updates per day."""
    return lake.summarize_revision_activity(
        read_dataset(spark, data_dir, "incident_lake")
    )


def warehouse_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inserts and updates that the next upsert would make to a change feed table and return them."""
    sandbox = Sandbox(spark, data_dir)
    feed = warehouse.build_change_feed(
        sandbox.read("incident_lake"), sandbox.read("incident_current")
    )
    return Table(spark, sandbox.path("change_feed")).replace(feed).rows


def lake_unrecorded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lake versions that are missing from the interval history."""
    return warehouse.find_unrecorded_versions(
        *_read_datasets(spark, data_dir, "incident_lake", "incident_history")
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents whose interval history fails integrity checks."""
    return warehouse.check_history_integrity(
        read_dataset(spark, data_dir, "incident_history")
    )


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that differ between the current table and the active history rows."""
    return warehouse.reconcile_history(
        *_read_datasets(spark, data_dir, "incident_current", "incident_history")
    )


def portal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that differ between the portal snapshot and the lake."""
    return warehouse.reconcile_portal(
        *_read_datasets(spark, data_dir, "portal_snapshot", "incident_lake"), RUN_DATE
    )


def histories_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions that differ between the flag history and the interval history."""
    return warehouse.cross_check_histories(
        *_read_datasets(spark, data_dir, "flag_history", "incident_history")
    )


def approx_distinct_by_load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct incidents and versions per load month, plus cumulative distinct incidents."""
    sandbox = Sandbox(spark, data_dir)
    sketch_table = Table(spark, sandbox.path("month_sketches"))
    sketches.update_month_sketches(sandbox.lake, sketch_table)
    return sketches.estimate_distinct_by_month(sketch_table.read())


def approx_load_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of the lag between a version's timestamp and its first load into the lake."""
    return sketches.compute_load_lag_quantiles(
        read_dataset(spark, data_dir, "incident_lake")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ids, blocks and timestamps that account for at least 1% of lake rows."""
    return sketches.find_heavy_hitters(read_dataset(spark, data_dir, "incident_lake"))


def seen_version_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a Bloom filter to flag pulled versions that may already be in the lake."""
    sandbox = Sandbox(spark, data_dir)
    bloom_filter = sketches.VersionBloomFilter(spark, sandbox.path("version_filter"))
    bloom_filter.update(sandbox.lake)
    return bloom_filter.screen(sandbox.read("portal_pulls"))


def _read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_dataset(spark, data_dir, name) for name in names]
