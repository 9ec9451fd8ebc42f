"""Arrest reports: new arrests, time to arrest and the backlog of cases without an arrest.

Incidents are pre-aggregated by day or by duration in days before any window over a district or offence
class is applied, so window partition size is bounded by the date range, not the number of incidents.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterimage.functions.flags import is_true
from afterimage.incidents import (
    get_lake_versions,
    normalize_offence_class,
    filter_usable_rows,
)
from afterimage.operators.census import count_keys_by_period
from afterimage.operators.changes import latest_per_key
from afterimage.operators.timeline import preceding_sum
from afterimage.schemas import INCIDENTS


def daily_new_arrests(flag_history: DataFrame) -> DataFrame:
    """Count incidents with a new arrest per day and district: total, first-time, and still flagged as arrested."""
    arrest_status = flag_history.groupBy("id").agg(
        F.min("arrest_date").alias("first_arrest"),
        F.max_by("arrest", "updated_on").alias("stands"),
    )
    arrest_events = (
        flag_history.filter(F.isnotnull("arrest_date"))
        .select("id", "arrest_date", "district")
        .distinct()
    )
    return (
        arrest_events.join(arrest_status, "id")
        .groupBy("arrest_date", "district")
        .agg(
            F.count("*").alias("incidents"),
            F.count_if(F.col("arrest_date") == F.col("first_arrest")).alias(
                "first_arrests"
            ),
            F.count_if("stands").alias("still_standing"),
        )
    )


def arrest_periods(lake: DataFrame) -> DataFrame:
    """Return each period in which an incident's arrest flag was set, with the version that ended it, if any."""
    timeline, versions = get_lake_versions(lake)
    has_arrest = is_true("arrest")
    runs = timeline.runs(
        versions, has_arrest, earlier_spells=preceding_sum(has_arrest.cast("long"))
    )
    return runs.filter(has_arrest).select(
        "id",
        (F.col("earlier_spells") + 1).cast("int").alias("spell_no"),
        F.col("updated_on").alias("started_on"),
        F.col("next_start").alias("ended_on"),
        F.col("run_length").alias("versions"),
    )


def time_to_arrest(flag_history: DataFrame) -> DataFrame:
    """Compute the mean, exact median and 90th percentile of days from incident to first arrest, per offence class."""
    days = F.datediff("first_arrest", "day")
    duration_counts = (
        _first_arrest_per_incident(flag_history, "primary_type")
        .groupBy(
            normalize_offence_class().alias("primary_type"),
            F.when(days >= 0, days).alias("wait"),
        )
        .agg(F.count("*").alias("incidents"))
        .withColumn(
            "arrested", F.when(F.isnotnull("wait"), F.col("incidents")).otherwise(0)
        )
    )
    class_window = Window.partitionBy("primary_type")
    cumulative_counts = duration_counts.withColumns(
        {
            "up_to": F.sum("arrested").over(class_window.orderBy("wait")),
            "of": F.sum("arrested").over(class_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("up_to") * 100 >= F.col("of") * percent, F.col("wait"))
        )

    return cumulative_counts.groupBy("primary_type").agg(
        F.sum("incidents").alias("incidents"),
        F.sum("arrested").alias("arrested"),
        F.try_divide(F.sum(F.col("wait") * F.col("arrested")), F.sum("arrested")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def survival_curve(flag_history: DataFrame, observed_until: date) -> DataFrame:
    """Compute each district's Kaplan-Meier curve: the share of incidents still without an arrest, by days elapsed.

    Incidents without an arrest by `observed_until` are right-censored on that day, so that recent
    open cases are not treated as cases that are never solved.
    """
    censor_date = F.lit(observed_until)
    duration_counts = (
        _first_arrest_per_incident(flag_history, "district")
        .withColumn("days", F.datediff(F.least("first_arrest", censor_date), "day"))
        .filter(F.col("days") >= 0)
        .groupBy("district", "days")
        .agg(
            F.count("*").alias("ending"),
            F.count_if(F.col("first_arrest") <= censor_date).alias("arrests"),
        )
    )
    district_window = Window.partitionBy("district")
    at_risk = F.sum("ending").over(district_window.orderBy(F.desc("days")))
    event_times = duration_counts.withColumn("at_risk", at_risk).filter(
        F.col("arrests") > 0
    )
    survival = F.product(1 - F.col("arrests") / F.col("at_risk")).over(
        district_window.orderBy("days")
    )
    return event_times.select(
        "district", "days", "at_risk", "arrests", survival.alias("survival")
    )


def open_backlog(history: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count published incidents, and those without an arrest, per district at the end of each day."""
    versions = filter_usable_rows(history)
    daily_counts = count_keys_by_period(
        versions,
        INCIDENTS,
        period=F.datediff(F.to_date("updated_on"), F.lit(first_day)),
        periods=(last_day - first_day).days + 1,
        groups=["district"],
        counts={"known_incidents": F.lit(True), "open_incidents": ~is_true("arrest")},
        from_start=versions.select("district").distinct(),
    )
    day = F.date_add(F.lit(first_day), "period")
    return daily_counts.select(
        day.alias("day"), "district", "known_incidents", "open_incidents"
    )


def rate_rollup(current: DataFrame) -> DataFrame:
    """Count incidents, arrests and domestic cases by year, district and offence class, with subtotals.

    `level` is the number of dimensions that a row is grouped by.
    """
    dimensions = ["year", "district", "primary_type"]
    counts = {
        "incidents": F.count("*"),
        "arrests": F.count_if("arrest"),
        "domestic_cases": F.count_if("domestic"),
    }
    incidents = latest_per_key(filter_usable_rows(current), INCIDENTS).withColumn(
        "primary_type", normalize_offence_class()
    )
    group_counts = incidents.groupBy(*dimensions).agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts]
    level = (len(dimensions) - F.bit_count(F.grouping_id())).alias("level")
    subtotals = (
        group_counts.rollup(*dimensions).agg(level, *sums).filter(F.col("level") > 0)
    )
    # A rollup returns no grand total for empty input, so compute it with a global aggregate.
    totals = subtotals.unionByName(
        group_counts.agg(F.lit(0).alias("level"), *sums), allowMissingColumns=True
    )
    return totals.select(
        "level",
        *dimensions,
        *counts,
        F.try_divide("arrests", "incidents").alias("arrest_rate")
    )


def _first_arrest_per_incident(flag_history: DataFrame, attribute: str) -> DataFrame:
    """Return each id's `first_arrest` date, with `day` and `attribute` taken from its latest version."""
    return flag_history.groupBy("id").agg(
        F.to_date(F.max_by("date", "updated_on")).alias("day"),
        F.max_by(attribute, "updated_on").alias(attribute),
        F.min("arrest_date").alias("first_arrest"),
    )
