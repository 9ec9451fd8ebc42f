"""Reports on related incidents: shared case numbers, renumbered cases and duplicate reports of one event."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterimage.incidents import (
    filter_valid_ids,
    get_lake_versions,
    get_latest_incidents,
)
from afterimage.operators.changes import first_per_group
from afterimage.operators.graphs import connected_components, follow_pointers
from afterimage.operators.joins import lookup
from afterimage.operators.timeline import Timeline, previous_row
from afterimage.storage import materialize


def linked_groups(lake: DataFrame) -> DataFrame:
    """Group incidents into connected components, linked by the case numbers in any of their rows.

    Each id is linked only to the minimum id of each of its cases, so the number of edges per case
    is linear in its incident count rather than quadratic.
    """
    case_number = F.when(_has_case_number(), F.col("case_number")).alias("case_number")
    incident_cases = materialize(
        filter_valid_ids(lake).select("id", case_number).distinct()
    )
    cases = materialize(
        incident_cases.dropna()
        .groupBy("case_number")
        .agg(F.min("id").alias("least_id"))
    )
    edges = lookup(incident_cases, cases, ["case_number"]).select("id", "least_id")
    components = connected_components(edges).withColumnRenamed("node", "id")

    # Each case belongs to exactly one group, so attributing it to its minimum id counts it once.
    case_counts = incident_cases.select("id", F.lit(0).alias("cases")).union(
        cases.select("least_id", F.lit(1))
    )
    cases_per_id = case_counts.groupBy("id").agg(F.sum("cases").alias("cases"))
    members = cases_per_id.join(components, "id", "left").withColumn(
        "group_id", F.coalesce("component", "id")
    )
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("cases").alias("case_numbers")
    )
    return lookup(members, groups, ["group_id"]).select(
        "id", "group_id", "group_size", "case_numbers"
    )


def renumbering_chains(lake: DataFrame) -> DataFrame:
    """Resolve each replaced case number to its successor and its final number, which is null in a cycle.

    If a number was replaced more than once, the latest replacement is used.
    """
    timeline, versions = get_lake_versions(lake)
    with_previous = timeline.scan(
        versions.filter(_has_case_number()), before=previous_row("case_number")
    )
    changes = with_previous.filter(
        F.col("case_number") != F.col("before.case_number")
    ).select(
        F.col("before.case_number").alias("node"),
        F.col("case_number").alias("next_case_number"),
        "updated_on",
    )
    latest = first_per_group(
        changes, ["node"], [F.desc("updated_on"), F.asc("next_case_number")]
    )
    pointers = materialize(latest.drop("updated_on"))
    return pointers.join(follow_pointers(pointers), "node").select(
        F.col("node").alias("case_number"),
        "next_case_number",
        F.col("target").alias("final_case_number"),
        F.col("hops").cast("int"),
    )


def duplicate_reports(
    lake: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Find likely duplicates: incidents with the same block and offence code, each within `max_gap` of the previous.

    Groups are found by sessionizing on incident time, which avoids pairwise comparison.
    """
    match_keys = ["block", "iucr"]
    candidates = get_latest_incidents(lake).dropna(subset=[*match_keys, "date"])
    incidents = materialize(candidates.select("id", "case_number", *match_keys, "date"))
    sessions = Timeline.fit(incidents, match_keys, "date").bursts(
        incidents.select(*match_keys, "date").distinct(), max_gap
    )
    reports = materialize(lookup(incidents, sessions, [*match_keys, "date"]))

    session_keys = [*match_keys, "burst_start"]
    groups = reports.groupBy(*session_keys).agg(
        F.min("id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("case_number").alias("case_numbers"),
    )
    duplicates = lookup(reports, groups.filter(F.col("group_size") > 1), session_keys)
    return duplicates.select("id", "group_id", "group_size", "case_numbers")


def _has_case_number() -> Column:
    return F.col("case_number") != ""
