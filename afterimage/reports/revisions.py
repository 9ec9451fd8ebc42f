"""Reports on revisions to the published data, built from the interval history and the lake."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterimage.functions.compare import differing_fields
from afterimage.functions.times import (
    timestamp_ntz_lit,
    month_start,
    text_to_the_second,
)
from afterimage.incidents import (
    get_first_versions,
    filter_valid_ids,
    normalize_offence_class,
    filter_usable_rows,
)
from afterimage.operators.census import count_keys_by_period
from afterimage.operators.changes import latest_per_key
from afterimage.operators.intervals import version_timeline, versions_at
from afterimage.operators.timeline import previous_row
from afterimage.schemas import CONTENT_COLUMNS, INCIDENT, INCIDENTS, TIME


def valid_at_load(lake: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each distinct lake row to the version timestamp, class and arrest flag valid at load time."""
    loads = lake.select("id", "db_updated", "updated_on")
    matched = versions_at(
        loads, "db_updated", history, INCIDENTS, ["primary_type", "arrest"]
    )
    version_cols = [
        F.col("valid")[name].alias(f"valid_{name}")
        for name in ("updated_on", "primary_type", "arrest")
    ]
    return matched.select(*loads.columns, *version_cols)


def field_changes(history: DataFrame) -> DataFrame:
    """Build an audit trail with one row per changed field per version, with old and new values as strings.

    Latitude and longitude are excluded because they only mirror the x/y coordinates in feet.
    """
    fields = [name for name in CONTENT_COLUMNS if name not in ("latitude", "longitude")]

    def diff_field(name: str) -> Column:
        old, new = F.col("before")[name], F.col(name)
        to_str = (
            text_to_the_second
            if INCIDENT[name].dataType == TIME
            else lambda value: value.cast("string")
        )
        entry = F.struct(
            F.lit(name).alias("field"),
            to_str(old).alias("old_value"),
            to_str(new).alias("new_value"),
        )
        return F.when(~old.eqNullSafe(new), entry)

    timeline, versions = version_timeline(filter_valid_ids(history), INCIDENTS)
    revisions = timeline.scan(
        versions, before=previous_row("updated_on", *fields)
    ).filter(F.isnotnull("before"))
    changes = revisions.select(
        "id",
        "updated_on",
        F.col("before.updated_on").alias("previous_updated_on"),
        F.inline(F.array_compact(F.array(*map(diff_field, fields)))),
    )
    return changes.select(
        "id", "updated_on", "field", "previous_updated_on", "old_value", "new_value"
    )


def snapshot_diff(history: DataFrame, old_ts: datetime, new_ts: datetime) -> DataFrame:
    """Return incidents `added` or `revised` between two timestamps, ignoring changes reverted in between."""
    if new_ts < old_ts:
        raise ValueError(f"the new moment {new_ts} lies before the old one, {old_ts}")
    updated_on = F.col("updated_on")

    def get_snapshot(condition: Column, name: str) -> DataFrame:
        latest = latest_per_key(
            filter_usable_rows(history).filter(condition), INCIDENTS
        )
        return latest.select(
            "id",
            updated_on.alias(f"{name}_updated_on"),
            F.struct(*CONTENT_COLUMNS).alias(name),
        )

    old = get_snapshot(updated_on <= timestamp_ntz_lit(old_ts), "old")
    new = get_snapshot(
        (updated_on > timestamp_ntz_lit(old_ts))
        & (updated_on <= timestamp_ntz_lit(new_ts)),
        "new",
    )
    return (
        new.join(old, "id", "left")
        .filter(~F.equal_null("old", "new"))
        .select(
            "id",
            F.when(F.isnull("old"), "added").otherwise("revised").alias("change"),
            "old_updated_on",
            "new_updated_on",
            F.when(
                F.isnotnull("old"), differing_fields("old", "new", CONTENT_COLUMNS)
            ).alias("changed_columns"),
        )
    )


def count_restatements(
    history: DataFrame, first_report_date: date, last_report_date: date
) -> DataFrame:
    """Return monthly incident and arrest counts as of each month start, with deltas from the previous report."""
    if (first_report_date.day, last_report_date.day) != (1, 1):
        raise ValueError("report dates are the first of a month")

    def month_offset(year: Column | int, month: Column | int) -> Column | int:
        return (year - first_report_date.year) * 12 + month - first_report_date.month

    period_counts = count_keys_by_period(
        filter_usable_rows(history).withColumn("month", month_start("date")),
        INCIDENTS,
        # A version first appears in the report at the start of the following month.
        period=month_offset(F.year("updated_on"), F.month("updated_on")) + 1,
        periods=month_offset(last_report_date.year, last_report_date.month) + 1,
        groups=["month"],
        counts={"incidents": F.lit(True), "arrests": F.col("arrest")},
    )
    window = Window.partitionBy("month").orderBy("period")
    return period_counts.filter(F.isnotnull("month")).select(
        F.add_months(F.lit(first_report_date), "period").alias("report_date"),
        "month",
        "incidents",
        "arrests",
        *[
            (F.col(name) - F.lag(name).over(window)).alias(f"{name}_change")
            for name in ("incidents", "arrests")
        ],
    )


def reclassifications(history: DataFrame) -> DataFrame:
    """Count incidents by initial and latest offence class, with each pair's share of the initial class."""
    transitions = (
        filter_usable_rows(history)
        .groupBy("id")
        .agg(
            normalize_offence_class(F.min_by("primary_type", "updated_on")).alias(
                "first_type"
            ),
            normalize_offence_class(F.max_by("primary_type", "updated_on")).alias(
                "last_type"
            ),
        )
    )
    counts = transitions.groupBy("first_type", "last_type").agg(
        F.count("*").alias("incidents")
    )
    return counts.withColumn(
        "share",
        F.col("incidents") / F.sum("incidents").over(Window.partitionBy("first_type")),
    )


def reporting_delays(history: DataFrame) -> DataFrame:
    """Count incidents by month of occurrence and weeks until publication, with cumulative completeness."""
    first_versions = get_first_versions(filter_valid_ids(history)).filter(
        F.col("date") <= F.col("updated_on")
    )
    delay_weeks = F.floor(
        F.datediff(F.to_date("updated_on"), F.to_date("date")) / 7
    ).cast("int")
    delays = first_versions.groupBy(
        month_start("date").alias("month"), delay_weeks.alias("delay_weeks")
    ).agg(F.count("*").alias("incidents"))
    window = Window.partitionBy("month")
    cumulative = F.sum("incidents").over(window.orderBy("delay_weeks"))
    return delays.withColumns(
        {
            "cumulative": cumulative,
            "completeness": cumulative / F.sum("incidents").over(window),
        }
    )
