"""Integrity checks within tables, and reconciliation between tables and against the portal."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterimage.functions.compare import differing_fields, fingerprint
from afterimage.functions.flags import is_true
from afterimage.functions.times import lookback_start
from afterimage.incidents import filter_usable_rows
from afterimage.operators.changes import (
    CHANGE_CLASS,
    CHANGED,
    STORED,
    filter_versioned,
    select_new_or_changed,
    latest_per_key,
    max_version_per_key,
    deduplicate_versions,
)
from afterimage.operators.decode import decode
from afterimage.operators.intervals import version_timeline
from afterimage.operators.joins import lookup
from afterimage.operators.timeline import next_row
from afterimage.plans.lake import LOOKBACK_DAYS
from afterimage.schemas import (
    CONTENT_COLUMNS,
    COORDINATE_COLUMNS,
    INCIDENT,
    INCIDENTS,
    VERSION_KEY,
)


def build_change_feed(lake: DataFrame, current: DataFrame) -> DataFrame:
    """Return the inserts and updates the next upsert would apply, with the changed columns for each update."""
    columns = ["id", "updated_on", F.struct(*CONTENT_COLUMNS).alias("content")]
    latest = latest_per_key(
        filter_versioned(lake, INCIDENTS), INCIDENTS, [F.desc("db_updated")]
    ).select(*columns)
    is_update = F.col(CHANGE_CLASS) == CHANGED
    return select_new_or_changed(
        latest, filter_versioned(current, INCIDENTS).select(*columns), INCIDENTS
    ).select(
        "id",
        F.when(is_update, "update").otherwise("insert").alias("change"),
        F.col(STORED)["updated_on"].alias("old_updated_on"),
        F.col("updated_on").alias("new_updated_on"),
        F.when(
            is_update, differing_fields(f"{STORED}.content", "content", CONTENT_COLUMNS)
        ).alias("changed_columns"),
    )


def find_unrecorded_versions(lake: DataFrame, history: DataFrame) -> DataFrame:
    """Return lake versions missing from the history, labelled `unknown_id`, `pending` or `skipped` (between loads)."""
    version_key = INCIDENTS.version_key
    # History rows have no load time, so one aggregation both deduplicates the lake and matches it to the history.
    all_versions = lake.select(*version_key, "db_updated").unionByName(
        history.select(*version_key), allowMissingColumns=True
    )
    unrecorded = (
        filter_versioned(all_versions, INCIDENTS)
        .groupBy(*version_key)
        .agg(
            F.min("db_updated").alias("first_loaded"),
            F.bool_or(F.isnull("db_updated")).alias("in_history"),
        )
        .filter(~F.col("in_history"))
    )
    status = (
        F.when(F.isnull("recorded"), "unknown_id")
        .when(F.col("updated_on") > F.col("recorded"), "pending")
        .otherwise("skipped")
    )
    with_max_version = lookup(
        unrecorded, max_version_per_key(history, INCIDENTS, "recorded"), ["id"], "left"
    )
    return with_max_version.select(
        "id", "updated_on", "first_loaded", status.alias("status")
    )


def check_history_integrity(history: DataFrame) -> DataFrame:
    """Return ids with an invalid interval history, with a count for each type of violation."""
    timeline, versions = version_timeline(history, INCIDENTS)
    expiry = F.col(INCIDENTS.expiry)
    next_updated_on = F.col("after.updated_on")
    range_stats = (
        timeline.scan(versions, after=next_row("updated_on"))
        .groupBy("id")
        .agg(
            F.count("*").alias("versions"),
            F.count_if(INCIDENTS.active).alias("active_versions"),
            F.count_if(expiry.isNull() | (expiry < F.col("updated_on"))).alias(
                "bad_ranges"
            ),
            F.count_if(expiry >= next_updated_on).alias("overlap_count"),
            F.count_if(expiry < next_updated_on - F.lit(INCIDENTS.gap)).alias(
                "gap_count"
            ),
        )
    )
    row_counts = history.groupBy("id").agg(
        F.count("updated_on").alias("dated_rows"),
        F.count_if(F.isnull("updated_on")).alias("undated_rows"),
    )
    violation_columns = [
        "undated_rows",
        "extra_copies",
        "bad_ranges",
        "overlap_count",
        "gap_count",
    ]
    return (
        row_counts.join(range_stats, "id", "left")
        .fillna(0)
        .withColumn("extra_copies", F.col("dated_rows") - F.col("versions"))
        .filter((F.col("active_versions") != 1) | (F.greatest(*violation_columns) > 0))
        .select("id", "versions", "active_versions", *violation_columns)
    )


def reconcile_history(current: DataFrame, history: DataFrame) -> DataFrame:
    """Return ids whose active history row does not match their current row, with the type of mismatch."""

    def get_latest_digests(df: DataFrame, prefix: str) -> DataFrame:
        digests = filter_versioned(df, INCIDENTS).select(
            "id", "updated_on", fingerprint(INCIDENT).alias("digest")
        )
        return digests.groupBy("id").agg(
            F.max("updated_on").alias(f"{prefix}_updated_on"),
            F.max_by("digest", "updated_on").alias(f"{prefix}_digest"),
        )

    current_ts = F.col("current_updated_on")
    history_ts = F.col("history_updated_on")
    status = (
        F.when(history_ts.isNull(), "current_only")
        .when(current_ts.isNull(), "history_only")
        .when(history_ts < current_ts, "history_behind")
        .when(history_ts > current_ts, "history_ahead")
        .when(F.col("current_digest") != F.col("history_digest"), "content_differs")
    )
    joined = get_latest_digests(current, "current").join(
        get_latest_digests(history.filter(INCIDENTS.active), "history"), "id", "full"
    )
    return joined.select("id", status.alias("status"), current_ts, history_ts).filter(
        F.isnotnull("status")
    )


def reconcile_portal(
    download: DataFrame,
    lake: DataFrame,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return ids whose latest timestamp differs between portal and lake, flagged `recoverable` if the next pull fixes it."""
    portal_latest = max_version_per_key(
        filter_usable_rows(decode(download, VERSION_KEY)),
        INCIDENTS,
        "portal_updated_on",
    )
    lake_latest = max_version_per_key(
        filter_usable_rows(lake), INCIDENTS, "lake_updated_on"
    )
    portal_ts = F.col("portal_updated_on")
    lake_ts = F.col("lake_updated_on")
    status = (
        F.when(lake_ts.isNull(), "missing")
        .when(portal_ts.isNull(), "withdrawn")
        .when(portal_ts > lake_ts, "outdated")
        .otherwise("ahead")
    )
    is_recoverable = status.isin("missing", "outdated") & is_true(
        portal_ts >= lookback_start(run_date, lookback_days)
    )
    return (
        portal_latest.join(lake_latest, "id", "full")
        .filter(~portal_ts.eqNullSafe(lake_ts))
        .select(
            "id",
            status.alias("status"),
            portal_ts,
            lake_ts,
            is_recoverable.alias("recoverable"),
        )
    )


def cross_check_histories(
    flag_history: DataFrame, interval_history: DataFrame
) -> DataFrame:
    """Return versions that differ between the two histories, up to the earlier of their high-water marks.

    Coordinates and the location are excluded because the two tables store them differently.
    """
    compared_columns = [
        name for name in CONTENT_COLUMNS if name not in COORDINATE_COLUMNS
    ]

    def get_comparable_versions(
        df: DataFrame, other_df: DataFrame, alias: str
    ) -> DataFrame:
        high_water_mark = filter_usable_rows(other_df).agg(F.max("updated_on")).scalar()
        versions = deduplicate_versions(
            filter_usable_rows(df).filter(F.col("updated_on") <= high_water_mark),
            INCIDENTS,
        )
        return versions.select(
            *INCIDENTS.version_key, F.struct(*compared_columns).alias(alias)
        )

    joined = get_comparable_versions(flag_history, interval_history, "flagged").join(
        get_comparable_versions(interval_history, flag_history, "ranged"),
        INCIDENTS.version_key,
        "full",
    )
    status = F.when(F.isnull("ranged"), "flag_only").when(
        F.isnull("flagged"), "interval_only"
    )
    return joined.filter(~F.equal_null("flagged", "ranged")).select(
        *INCIDENTS.version_key,
        status.otherwise("content_differs").alias("status"),
        F.when(
            status.isNull(), differing_fields("flagged", "ranged", compared_columns)
        ).alias("differing_columns"),
    )
