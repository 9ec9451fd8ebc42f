"""Named queries that run the reports against a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from afterimage.operators.intervals import as_of
from afterimage.reports import arrests, cases, places, revisions
from afterimage.schemas import INCIDENTS
from afterimage.sources.catalog import Sandbox, read_dataset
from afterimage.sources.tables import Table

# Date ranges for the named queries. The report functions take these as arguments.
FIRST_DAY = date(2023, 1, 1)
LAST_HISTORY_DAY = date(2024, 3, 31)
LAST_LOAD_DAY = date(2024, 6, 19)
FIRST_REPORT = date(2023, 2, 1)
LAST_REPORT = date(2024, 4, 1)
YEAR_END = datetime(2023, 12, 31, 21)
DIFF_FROM = datetime(2023, 9, 30, 21)
DIFF_TO = datetime(2024, 3, 31, 21)


def history_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a full snapshot of the published dataset as of the end of 2023."""
    return as_of(read_dataset(spark, data_dir, "incident_history"), INCIDENTS, YEAR_END)


def history_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lake row to the history version valid as of its load time."""
    lake = read_dataset(spark, data_dir, "incident_lake")
    history = read_dataset(spark, data_dir, "incident_history")
    return revisions.valid_at_load(lake, history)


def history_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the field-level audit trail to a sandbox table and return the written rows."""
    sandbox = Sandbox(spark, data_dir)
    return (
        Table(spark, sandbox.path("audit_trail"))
        .replace(revisions.field_changes(sandbox.read("incident_history")))
        .rows
    )


def history_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net changes to the published data from the end of September 2023 to the end of March 2024."""
    return revisions.snapshot_diff(
        read_dataset(spark, data_dir, "incident_history"), DIFF_FROM, DIFF_TO
    )


def monthly_count_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts as restated at the start of each later month."""
    return revisions.count_restatements(
        read_dataset(spark, data_dir, "incident_history"), FIRST_REPORT, LAST_REPORT
    )


def reclassification_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by initial and latest offence class."""
    return revisions.reclassifications(
        read_dataset(spark, data_dir, "incident_history")
    )


def reporting_delay_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting completeness by incident month and weeks of delay."""
    return revisions.reporting_delays(read_dataset(spark, data_dir, "incident_history"))


def daily_new_arrests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents with a new arrest, per day and district."""
    return arrests.daily_new_arrests(read_dataset(spark, data_dir, "flag_history"))


def arrest_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each interval during which an incident's arrest flag was set."""
    return arrests.arrest_periods(read_dataset(spark, data_dir, "incident_lake"))


def time_to_arrest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from incident to first arrest, per offence class."""
    return arrests.time_to_arrest(read_dataset(spark, data_dir, "flag_history"))


def arrest_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of incidents still without an arrest, by district and days elapsed."""
    return arrests.survival_curve(
        read_dataset(spark, data_dir, "flag_history"), LAST_LOAD_DAY
    )


def open_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published incidents without an arrest, per day and district."""
    return arrests.open_backlog(
        read_dataset(spark, data_dir, "incident_history"), FIRST_DAY, LAST_HISTORY_DAY
    )


def arrest_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrest rates by year, district and offence class, with subtotals."""
    return arrests.rate_rollup(read_dataset(spark, data_dir, "incident_current"))


def district_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily incident counts per district with rolling totals and a year-over-year comparison."""
    return places.district_trend(
        read_dataset(spark, data_dir, "incident_lake"), FIRST_DAY, LAST_LOAD_DAY
    )


def top_blocks_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten blocks with the most incidents in each district and year."""
    return places.top_blocks(read_dataset(spark, data_dir, "incident_lake"))


def block_repeat_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incident, count the incidents on the same block in the preceding 7 and 30 days."""
    return places.block_repeats(read_dataset(spark, data_dir, "incident_lake"))


def geocode_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revisions that changed an incident's coordinates."""
    return places.geocode_moves(read_dataset(spark, data_dir, "incident_lake"))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots as connected components of dense 1,000-foot grid cells."""
    return places.hotspots(read_dataset(spark, data_dir, "incident_lake"))


def linked_case_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents linked by shared or changed case numbers."""
    return cases.linked_groups(read_dataset(spark, data_dir, "incident_lake"))


def case_renumbering_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each superseded case number to its final case number."""
    return cases.renumbering_chains(read_dataset(spark, data_dir, "incident_lake"))


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents that are likely duplicate reports of the same event."""
    return cases.duplicate_reports(read_dataset(spark, data_dir, "incident_lake"))
