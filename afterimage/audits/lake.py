"""Lake audits covering versions, conflicts, nightly loads, column completeness and lookback coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from afterimage.functions.compare import fingerprint
from afterimage.functions.times import explode_date_range, month_start
from afterimage.incidents import get_lake_versions, filter_usable_rows
from afterimage.operators.changes import latest_per_key
from afterimage.operators.joins import lookup
from afterimage.operators.timeline import previous_row
from afterimage.schemas import (
    BUSINESS_COLUMNS,
    CONTENT_COLUMNS,
    DOUBLE,
    INCIDENTS,
    MISSING_ID,
    LONG,
    TEXT,
    subset,
)
from afterimage.storage import materialize


def latest_versions(lake: DataFrame) -> DataFrame:
    """Return the latest row for each id, with its `versions` and `lake_rows` counts."""
    counts_by_id = lake.groupBy("id").agg(
        F.count_distinct("updated_on").alias("versions"),
        F.count("*").alias("lake_rows"),
    )
    return latest_per_key(lake, INCIDENTS, [F.desc("db_updated")]).join(
        counts_by_id, "id"
    )


def find_version_conflicts(lake: DataFrame) -> DataFrame:
    """Find versions whose rows share a timestamp but differ in content, which a latest-wins merge cannot detect.

    A row hash identifies the conflicting versions, and only their rows are compared column by column.
    Materializing the conflicting keys gives Spark their size. If there are few, it applies them as a
    filter at the scan; otherwise, duplicate rows are aggregated before the join.
    """
    usable_rows = filter_usable_rows(lake)
    version_key = INCIDENTS.version_key
    content_hash = _content_digest(lake)
    conflict_keys = (
        usable_rows.groupBy(*version_key)
        .agg((F.min(content_hash) != F.max(content_hash)).alias("differs"))
        .filter("differs")
    )
    distinct_contents = usable_rows.groupBy(*version_key, *CONTENT_COLUMNS).agg(
        F.count("*").alias("rows"),
        F.min("db_updated").alias("first"),
        F.max("db_updated").alias("last"),
    )
    variants = lookup(
        distinct_contents, materialize(conflict_keys), version_key, "left_semi"
    )
    # min and max ignore nulls, so wrap each column in a struct to compare null as a value.
    differing_columns = [
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in sorted(CONTENT_COLUMNS)
    ]
    return variants.groupBy(*version_key).agg(
        F.count("*").alias("variants"),
        F.sum("rows").alias("lake_rows"),
        F.array_compact(F.array(*differing_columns)).alias("differing_columns"),
        F.min("first").alias("first_loaded"),
        F.max("last").alias("last_loaded"),
    )


def audit_loads(lake: DataFrame) -> DataFrame:
    """Count new ids, new versions and duplicate, stale and unusable rows per date, including dates with no load."""
    loads = lake.select("id", "updated_on", F.to_date("db_updated").alias("load_date"))
    date_spine = loads.agg(
        F.min("load_date").alias("first"), F.max("load_date").alias("last")
    ).select(explode_date_range(F.col("first"), F.col("last")).alias("load_date"))
    first_load_date = F.min("load_date").alias("load_date")
    new_versions = (
        filter_usable_rows(loads).groupBy("id", "updated_on").agg(first_load_date)
    )
    unusable_rows = loads.filter((F.col("id") == MISSING_ID) | F.isnull("updated_on"))
    counts_by_metric = {
        "lake_rows": loads.groupBy("load_date").count(),
        "unusable_rows": unusable_rows.groupBy("load_date").count(),
        "new_ids": new_versions.groupBy("id")
        .agg(first_load_date)
        .groupBy("load_date")
        .count(),
        "new_versions": new_versions.groupBy("load_date").count(),
        "stale_rows": _count_stale_rows(filter_usable_rows(loads)).select(
            "load_date", "count"
        ),
    }
    all_counts = date_spine
    for metric, counts in counts_by_metric.items():
        all_counts = all_counts.unionByName(
            counts.toDF("load_date", metric), allowMissingColumns=True
        )
    daily_counts = (
        all_counts.groupBy("load_date")
        .agg(*[F.sum(metric).alias(metric) for metric in counts_by_metric])
        .fillna(0)
    )
    duplicate_count = (
        F.col("lake_rows") - F.col("unusable_rows") - F.col("new_versions")
    )
    return daily_counts.select(
        "load_date",
        "lake_rows",
        "unusable_rows",
        "new_ids",
        "new_versions",
        duplicate_count.alias("repeat_rows"),
        "stale_rows",
    )


def profile_columns(lake: DataFrame) -> DataFrame:
    """Count nulls, placeholders and exact distinct values for each scalar column per load month.

    Placeholders represent a missing value: 0, NaN and blank strings. All columns are profiled in one
    scan by unpivoting them into one value column per data type, which is cheaper than casting to string.
    """
    fields = [lake.schema[name] for name in BUSINESS_COLUMNS if name != "location"]
    value_cols = {field.dataType: field.dataType.typeName() for field in fields}
    typed_nulls = {
        data_type: F.lit(None).cast(data_type).alias(value_col)
        for data_type, value_col in value_cols.items()
    }

    def build_unpivot_struct(index: int, field: StructField) -> Column:
        values = {
            **typed_nulls,
            field.dataType: F.col(field.name).alias(value_cols[field.dataType]),
        }
        return F.struct(F.lit(index).alias("column_no"), *values.values())

    with_month = lake.withColumn("load_month", month_start("db_updated"))
    unpivoted = with_month.select(
        "load_month",
        F.inline(
            F.array(
                *[
                    build_unpivot_struct(*indexed_field)
                    for indexed_field in enumerate(fields)
                ]
            )
        ),
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).count()

    is_not_null = F.greatest(
        *[F.isnotnull(value_col) for value_col in value_cols.values()]
    )
    is_placeholder = (
        (F.col(value_cols[LONG]) == 0)
        | (F.col(value_cols[DOUBLE]) == 0)
        | F.isnan(value_cols[DOUBLE])
        | (F.trim(value_cols[TEXT]) == "")
    )
    column_name = F.get(F.lit([field.name for field in fields]), "column_no")
    return value_counts.groupBy("load_month", column_name.alias("column_name")).agg(
        F.sum("count").alias("lake_rows"),
        F.sum(F.when(is_not_null, 0).otherwise(F.col("count"))).alias("null_rows"),
        F.sum(F.when(is_placeholder, F.col("count")).otherwise(0)).alias(
            "placeholder_rows"
        ),
        F.count_if(is_not_null).alias("distinct_values"),
    )


def lookback_coverage(
    lake: DataFrame, lookbacks: Sequence[int] = range(9)
) -> DataFrame:
    """For each lookback in days, count the rows it would load, versions it would capture or miss, and outdated ids."""
    age_days = F.datediff(F.to_date("db_updated"), F.to_date("updated_on"))
    row_count_cols = {days: f"rows_within_{days}" for days in lookbacks}
    version_stats = (
        filter_usable_rows(lake)
        .groupBy("id", "updated_on")
        .agg(
            F.min(age_days).alias("age"),
            *[
                F.count_if(age_days <= days).alias(name)
                for days, name in row_count_cols.items()
            ],
        )
    )
    id_stats = version_stats.groupBy("id").agg(
        F.max_by("age", "updated_on").alias("newest_age"),
        F.count("*").alias("versions"),
        *[F.sum(name).alias(name) for name in row_count_cols.values()],
        *[
            F.count_if(F.col("age") <= days).alias(f"caught_{days}")
            for days in lookbacks
        ],
    )
    coverage_structs = [
        F.struct(
            F.lit(days).alias("lookback_days"),
            F.sum(row_count_cols[days]).alias("rows_loaded"),
            F.sum(f"caught_{days}").alias("versions_caught"),
            F.sum(F.col("versions") - F.col(f"caught_{days}")).alias("versions_missed"),
            F.count_if(F.col("newest_age") > days).alias("ids_outdated"),
        )
        for days in lookbacks
    ]
    return (
        id_stats.agg(F.array(*coverage_structs).alias("outcomes"))
        .select(F.inline("outcomes"))
        .fillna(0)
    )


def summarize_revision_activity(lake: DataFrame) -> DataFrame:
    """Report first versions, timestamp-only updates, content changes and the most common timestamp per update day."""
    timeline, versions = get_lake_versions(
        lake.withColumn("digest", _content_digest(lake))
    )
    with_previous = timeline.scan(versions, before=previous_row("updated_on", "digest"))
    update_date = F.to_date("updated_on")
    counts_by_timestamp = with_previous.groupBy("updated_on").agg(
        F.count("*").alias("stamp_ids"),
        F.count_if(F.isnull("before")).alias("first_versions"),
        F.count_if(F.col("digest") == F.col("before.digest")).alias("restamps"),
        F.count_if(F.col("digest") != F.col("before.digest")).alias("real_changes"),
        # Count only each id's first version of the day to avoid a distinct count.
        F.count_if(~update_date.eqNullSafe(F.to_date("before.updated_on"))).alias(
            "ids"
        ),
    )
    return counts_by_timestamp.groupBy(update_date.alias("day")).agg(
        *[
            F.sum(name).alias(name)
            for name in ("first_versions", "restamps", "real_changes", "ids")
        ],
        F.min_by("updated_on", F.struct(-F.col("stamp_ids"), "updated_on")).alias(
            "busiest_stamp"
        ),
        F.max("stamp_ids").alias("busiest_stamp_ids"),
    )


def _count_stale_rows(loads: DataFrame) -> DataFrame:
    """Count rows per version and load date where a newer version of the id was loaded on an earlier date."""
    # There is one row per id and load date, so window partition size is bounded by the number of days.
    prior_loads_window = (
        Window.partitionBy("id")
        .orderBy("night")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    out_of_order_loads = (
        loads.groupBy("id", F.col("load_date").alias("night"))
        .agg(F.min("updated_on").alias("oldest"), F.max("updated_on").alias("newest"))
        .withColumn("known", F.max("newest").over(prior_loads_window))
        .filter(F.col("oldest") < F.col("known"))
        .select(F.col("id").alias("set_back"), "night", "known")
    )
    is_stale = [F.expr("id = set_back AND load_date = night AND updated_on < known")]
    return lookup(
        loads.groupBy("id", "updated_on", "load_date").count(),
        materialize(out_of_order_loads),
        is_stale,
        "left_semi",
    )


def _content_digest(lake: DataFrame) -> Column:
    return fingerprint(subset(lake.schema, *CONTENT_COLUMNS))
