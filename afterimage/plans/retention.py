"""Archive old lake rows once the warehouse has recorded their version.

Rows are first appended to the archive. The rows from unprocessed archive commits are then deleted
from the lake, which checkpoints its progress. A failure between the two steps leaves the rows in
both tables until the next run, which starts by completing the delete.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterimage.operators.changes import max_version_per_key
from afterimage.operators.joins import lookup
from afterimage.plans.lake import ARCHIVES, RowLossError
from afterimage.schemas import INCIDENTS, LINEAGE
from afterimage.sources.catalog import BY_LOAD_DATE
from afterimage.sources.tables import Table
from afterimage.storage import Folder

RETENTION_DAYS = 90

# Lake rows that match on these columns are duplicates and are archived together.
_ROW_KEY = [*INCIDENTS.version_key, "db_updated", *LINEAGE.names]


def archive_table(spark: SparkSession, path: str) -> Table:
    """Return the archive table, which inherits the lake's schema and is partitioned by load date."""
    return Table(spark, path, partitions=BY_LOAD_DATE)


def archive_absorbed(
    lake: Table,
    current_df: DataFrame,
    history_df: DataFrame,
    archive: Table,
    run_date: date,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Archive rows loaded over `retention_days` ago whose version is in the history and no newer than the current table's.

    Returns counts per `load_date`: `archived_rows`, `held_rows` (past retention but not yet recorded
    in the warehouse) and `recent_rows`.
    """
    is_past_retention = F.col("load_date") < run_date - timedelta(days=retention_days)
    if archive.version:
        _drop_archived(lake, archive)
    versions_df = lookup(
        history_df.select(*INCIDENTS.version_key),
        max_version_per_key(current_df, INCIDENTS, "_newest"),
        ["id"],
    )
    loaded_keys_df = (
        versions_df.filter(F.col(INCIDENTS.version) <= F.col("_newest"))
        .select(*INCIDENTS.version_key)
        .distinct()
    )
    to_archive_df = lookup(
        lake.read().filter(is_past_retention),
        loaded_keys_df,
        INCIDENTS.version_key,
        "left_semi",
    )
    archive.append(
        to_archive_df.select(*lake.schema.names, "load_date")
        .hint("rebalance", "load_date")
        .drop("load_date")
    )
    _drop_archived(lake, archive)

    archived_df = archive.read().select("load_date", F.lit(True).alias("archived"))
    return (
        archived_df.union(lake.read().select("load_date", F.lit(False)))
        .groupBy("load_date")
        .agg(
            F.count_if("archived").alias("archived_rows"),
            F.count_if(~F.col("archived") & is_past_retention).alias("held_rows"),
            F.count_if(~F.col("archived") & ~is_past_retention).alias("recent_rows"),
        )
    )


def _drop_archived(lake: Table, archive: Table) -> None:
    increment = archive.increment_for(lake)
    if increment is None:
        return
    archived_count, max_load_date = increment.rows.agg(
        F.count("*"), F.max("load_date")
    ).first()
    if not archived_count:
        return
    lake_df = lake.read()

    def check_counts(written_df: DataFrame) -> None:
        if (actual := written_df.count() + archived_count) != (
            expected := lake_df.count()
        ):
            raise RowLossError(
                f"lake and archive would hold {actual} of the lake's {expected} rows"
            )

    is_affected = F.col("load_date") <= max_load_date
    join_conditions = [
        F.equal_null(f"kept.{name}", f"moved.{name}") for name in _ROW_KEY
    ]
    archived_keys_df = increment.rows.select(*_ROW_KEY).distinct().alias("moved")
    retained_df = lookup(
        lake_df.filter(is_affected).alias("kept"),
        archived_keys_df,
        join_conditions,
        "left_anti",
    ).hint("rebalance", "load_date")
    archive_paths = sorted(
        {
            *lake.notes.get(ARCHIVES, ()),
            Folder(lake.spark, archive.path).absolute_path(),
        }
    )
    lake.rewrite(
        lake_df.filter(~is_affected).union(retained_df),
        {**increment.note, ARCHIVES: archive_paths},
        check_counts,
    )
