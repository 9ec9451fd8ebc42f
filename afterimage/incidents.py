"""Definitions of incidents, versions and offence classes shared by jobs, audits and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterimage.operators.changes import (
    filter_versioned,
    first_per_group,
    latest_per_key,
)
from afterimage.operators.intervals import version_timeline
from afterimage.operators.timeline import Timeline
from afterimage.schemas import INCIDENTS, MISSING_ID


def filter_valid_ids(df: DataFrame) -> DataFrame:
    """Keep rows with a valid id. The `MISSING_ID` placeholder is shared by unrelated records and has no history."""
    return df.filter(F.col("id") != MISSING_ID)


def filter_usable_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a valid id and an update timestamp."""
    return filter_versioned(filter_valid_ids(df), INCIDENTS)


def get_latest_incidents(lake: DataFrame) -> DataFrame:
    """Return the latest version of each incident, breaking ties by most recent load."""
    return latest_per_key(filter_usable_rows(lake), INCIDENTS, [F.desc("db_updated")])


def get_first_versions(history: DataFrame) -> DataFrame:
    """Return the earliest version of each id in a history table."""
    return first_per_group(
        filter_versioned(history, INCIDENTS), INCIDENTS.key, [F.asc("updated_on")]
    )


def get_lake_versions(lake: DataFrame) -> tuple[Timeline, DataFrame]:
    """Return the version timeline and all incident versions, keeping the most recently loaded row of each."""
    return version_timeline(filter_valid_ids(lake), INCIDENTS, [F.desc("db_updated")])


def normalize_offence_class(primary_type: Column | str = "primary_type") -> Column:
    """Trim and uppercase the offence class, since the portal's casing and padding are inconsistent."""
    return F.upper(F.trim(primary_type))


def has_coordinates() -> Column:
    """Return whether a row has valid coordinates; the lake stores missing ones as 0."""
    return (F.col("x_coordinate") > 0) & (F.col("y_coordinate") > 0)


def grid_cell_index(coordinate: str, cell_size_feet: Column | int) -> Column:
    """Return the index of the grid cell that contains a positive coordinate."""
    return F.call_function("div", F.col(coordinate), F.lit(cell_size_feet))
