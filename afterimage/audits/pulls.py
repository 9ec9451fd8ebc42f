"""Pre-load audits of landed pulls: schema drift, validation errors, refresh dry runs and coverage gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from afterimage.functions.times import explode_date_range, lookback_start
from afterimage.functions.wire import parse_json
from afterimage.operators.changes import (
    CHANGE_CLASS,
    STORED,
    active_snapshot,
    classify_changes,
)
from afterimage.operators.decode import (
    ERRORS_COLUMN,
    decode,
    explode_errors,
    is_valid,
    required_paths,
    spread,
)
from afterimage.operators.joins import lookup
from afterimage.plans.flag_history import NIGHTLY_LOOKBACK_DAYS
from afterimage.plans.intake import decode_landed, quarantine_invalid
from afterimage.plans.lake import LOOKBACK_DAYS
from afterimage.schemas import BUSINESS_COLUMNS, INCIDENTS, TEXT, VERSION_KEY
from afterimage.sources.quarantine import Quarantine
from afterimage.storage import materialize


def extract_pulled_versions(pulls: DataFrame) -> DataFrame:
    """Extract `id` and `updated_on` from each landed record, as null if unparseable. Other fields are not validated."""
    return decode_landed(pulls, VERSION_KEY).select(
        "record_no", "pulled_at", "id", "updated_on"
    )


def profile_keys(pulls: DataFrame) -> DataFrame:
    """For each JSON key seen in any pull, count the records per pull where it is present and where it is non-null.

    A key missing from an entire pull gets zero counts, which exposes schema drift at the source.
    """
    parsed = spread(pulls, "record_no").withColumn(
        "record", parse_json(F.col("payload"), MapType(TEXT, TEXT))
    )
    keys = F.sort_array(F.array_distinct(F.map_keys("record")))
    non_null_keys = F.sort_array(
        F.map_keys(F.map_filter("record", lambda _, value: value.isNotNull()))
    )
    # Most records share a few key sets, so aggregate by key set before exploding the keys.
    key_set_counts = materialize(
        parsed.groupBy(
            "pulled_at", keys.alias("keys"), non_null_keys.alias("filled_keys")
        ).count()
    )

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    field_counts = (
        key_set_counts.withColumn("field", F.explode("keys"))
        .groupBy("pulled_at", "field")
        .agg(
            F.sum("count").alias("present"),
            count_records_where(F.array_contains("filled_keys", F.col("field"))).alias(
                "filled"
            ),
        )
    )
    pull_sizes = key_set_counts.groupBy("pulled_at").agg(
        count_records_where(F.isnotnull("keys")).alias("records")
    )
    all_pulls = pull_sizes.agg(
        F.collect_list(F.struct("pulled_at", "records"))
    ).scalar()
    field_pull_pairs = (
        field_counts.select("field")
        .distinct()
        .withColumn("pulls", all_pulls)
        .select("field", F.inline("pulls"))
    )
    profile = field_pull_pairs.join(
        field_counts, ["pulled_at", "field"], "left"
    ).fillna(0)
    return profile.withColumn("declared", F.col("field").isin(*BUSINESS_COLUMNS))


def validate(pulls: DataFrame, schema: StructType, quarantine: Quarantine) -> DataFrame:
    """Validate records against `schema`, quarantine the invalid ones and return one row per error."""
    decoded = decode_landed(pulls, schema, set(required_paths(schema)))
    invalid_records = materialize(
        decoded.filter(~is_valid()).select(
            "record_no", "pulled_at", "payload", ERRORS_COLUMN
        )
    )
    quarantine_invalid(invalid_records, quarantine)
    return invalid_records.select("record_no", "pulled_at", explode_errors())


def change_classes(
    pulls: DataFrame,
    flag_history: DataFrame,
    lookback_days: int = NIGHTLY_LOOKBACK_DAYS,
) -> DataFrame:
    """Dry-run a refresh, classifying each record independently as rejected, outside, new, changed or ignored."""
    active_versions = active_snapshot(flag_history, INCIDENTS).select(
        *INCIDENTS.version_key
    )
    change_class = (
        F.when(F.isnull("id") | F.isnull("updated_on"), "rejected")
        .when(~_is_within_lookback(lookback_days), "outside")
        .otherwise(F.col(CHANGE_CLASS))
    )
    active_updated_on = F.col(STORED)["updated_on"].alias("active_updated_on")
    return classify_changes(
        materialize(extract_pulled_versions(pulls)), active_versions, INCIDENTS
    ).select(
        "record_no",
        "id",
        "updated_on",
        active_updated_on,
        change_class.alias(CHANGE_CLASS),
    )


def simulate_refresh_log(
    pulls: DataFrame,
    flag_history: DataFrame,
    lookback_days: int = NIGHTLY_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute, in a single pass, the counts that would be logged by refreshing with each pull in order.

    An id's active version before a pull is the latest of its stored version and those in earlier
    pulls. Each id is first aggregated to one row per pull, so the number of pulls bounds the window size.
    """
    incoming_versions = extract_pulled_versions(pulls).filter(
        F.isnotnull("id") & _is_within_lookback(lookback_days)
    )
    stored_versions = active_snapshot(flag_history, INCIDENTS).select(
        *INCIDENTS.version_key
    )
    # Stored rows have a null `pulled_at`, so they sort before all pulls.
    latest_per_pull = (
        incoming_versions.unionByName(stored_versions, allowMissingColumns=True)
        .groupBy("id", "pulled_at")
        .agg(F.max("updated_on").alias("offered"), F.count("*").alias("usable"))
    )
    prior_pulls_window = Window.orderBy("pulled_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    change_counts = (
        latest_per_pull.withColumn(
            "active", F.max("offered").over(prior_pulls_window.partitionBy("id"))
        )
        .groupBy("pulled_at")
        .agg(
            F.sum("usable").alias("usable"),
            F.count_if(F.isnull("active")).alias("activated"),
            F.count_if(F.col("offered") > F.col("active")).alias("deactivated"),
        )
    )
    pull_sizes = pulls.groupBy("pulled_at").agg(F.count("*").alias("pulled"))
    return (
        change_counts.join(pull_sizes, "pulled_at", "full")
        .fillna(0)
        .select(
            "pulled_at",
            "pulled",
            "usable",
            F.coalesce(F.sum("activated").over(prior_pulls_window), F.lit(0)).alias(
                "active_before"
            ),
            "deactivated",
            (F.col("deactivated") + F.col("activated")).alias("inserted"),
        )
        .filter(F.isnotnull("pulled_at"))
    )


def find_outage_gaps(
    lake: DataFrame,
    pulls: DataFrame,
    portal_snapshot: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Find time ranges that no pull covered because an outage lasted longer than the lookback.

    Each gap includes the lookback needed to cover it, the number of current portal versions with a
    timestamp inside it, and how many of those are missing from both the lake and the pulls.
    """
    pull_times = lake.select(F.col("db_updated").alias("at")).union(
        pulls.select("pulled_at")
    )
    # There is one row per date, so the window size is bounded by the number of days.
    last_pull_per_day = pull_times.groupBy(F.to_date("at").alias("night")).agg(
        F.max("at").alias("gap_start")
    )
    next_pull_date = F.lead("night").over(Window.orderBy("night"))
    gaps = materialize(
        last_pull_per_day.select(
            "gap_start",
            lookback_start(next_pull_date, lookback_days).alias("gap_end"),
            F.datediff(next_pull_date, "night").alias("lookback_needed"),
        ).filter(F.col("gap_start") < F.col("gap_end"))
    )

    gap_days = gaps.withColumn(
        "day",
        explode_date_range(F.to_date("gap_start"), F.date_sub(F.to_date("gap_end"), 1)),
    )
    version_key = INCIDENTS.version_key
    portal_versions = decode(portal_snapshot, VERSION_KEY).select(
        *version_key, F.lit(True).alias("in_portal")
    )
    ingested_versions = (
        lake.select(*version_key)
        .union(extract_pulled_versions(pulls).select(*version_key))
        .withColumn("in_portal", F.lit(False))
    )
    all_versions = (
        portal_versions.union(ingested_versions)
        .dropna()
        .withColumn("day", F.to_date("updated_on"))
    )
    gap_versions = (
        lookup(all_versions, gap_days, ["day"])
        .filter(F.col("updated_on") > F.col("gap_start"))
        .groupBy(*gaps.columns, *version_key)
        .agg(
            F.bool_or("in_portal").alias("in_portal"),
            F.bool_and("in_portal").alias("only_there"),
        )
    )
    return (
        gaps.unionByName(gap_versions, allowMissingColumns=True)
        .groupBy(*gaps.columns)
        .agg(
            F.count_if("in_portal").alias("portal_versions"),
            F.count_if("only_there").alias("missed_versions"),
        )
    )


def _is_within_lookback(lookback_days: int) -> Column:
    return F.col("updated_on") >= lookback_start(F.col("pulled_at"), lookback_days)
