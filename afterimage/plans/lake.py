"""Jobs for the lake, an append-only log with one row per record per pull."""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from afterimage.functions.times import lookback_start
from afterimage.operators.changes import (
    missing_versions,
    deduplicate_versions,
    filter_within_lookback,
)
from afterimage.operators.decode import is_valid, required_paths
from afterimage.operators.matching import build_key_filter
from afterimage.operators.normalize import (
    default_struct,
    fill_defaults,
    stamp_load_time,
)
from afterimage.plans import intake
from afterimage.schemas import (
    INCIDENT,
    INCIDENTS,
    LAKE_DEFAULTS,
    LONG,
    PULLS,
    TIME,
    extend,
    record_schema,
)
from afterimage.sources.quarantine import Quarantine
from afterimage.sources.tables import Table, WriteResult
from afterimage.storage import materialized

LOOKBACK_DAYS = 3

# Commit metadata key listing the archive tables that old lake rows were moved to.
ARCHIVES = "archives"

log = logging.getLogger(__name__)


class RowLossError(RuntimeError):
    """Raised when a replacement for the lake does not account for all of its rows."""


def ingest(
    landed_df: DataFrame,
    lake: Table,
    quarantine: Quarantine,
    lookback_days: int | None = LOOKBACK_DAYS,
    strict: bool = False,
) -> WriteResult:
    """Append new, valid records within the lookback window to the lake in a single commit.

    Ingestion is idempotent: records are keyed by source, pull time and record number, so they can be
    resubmitted in any order or batching. `lookback_days=None` accepts records of any age. A `strict` load
    raises `InvalidPullError` instead of quarantining records or accepting duplicate ids within a pull.
    """
    pulls = intake.pending_pulls(landed_df, lake, lookback_days)
    with new_records(
        landed_df, pulls, lake, quarantine, lookback_days, strict
    ) as new_df:
        result = lake.append(to_lake_rows(new_df), intake.build_pull_notes(pulls))
    log.info(
        "appended %d records of %d pulls to %s", result.count, len(pulls), lake.path
    )
    return result


def read_with_archives(lake: Table) -> DataFrame:
    """Return the union of the lake and all its archive tables."""
    archive_dfs = [
        Table(lake.spark, path).read() for path in lake.notes.get(ARCHIVES, ())
    ]
    return reduce(DataFrame.unionByName, archive_dfs, lake.read())


def new_records(
    landed_df: DataFrame,
    pulls: Sequence[intake.Pull],
    lake: Table,
    quarantine: Quarantine,
    lookback_days: int | None,
    strict: bool = False,
) -> AbstractContextManager[DataFrame]:
    """Yield the valid records of `pulls` that are not yet in the lake, scanning only those pulls' load dates."""
    incoming_df = intake.select_pull_records(landed_df, pulls)
    schema = record_schema(lake.schema)
    if lake.version and pulls:
        lake_df = read_with_archives(lake).filter(
            F.col("load_date").isin([pull.pulled_at.date() for pull in pulls])
        )
        numbered_df = lake_df.filter(F.isnotnull("record_no")).fillna(
            {"source": intake.PULL}
        )
        existing_df = intake.select_pull_records(
            numbered_df.withColumnRenamed("db_updated", "pulled_at"), pulls
        )
        incoming_df = intake.exclude_existing(incoming_df, existing_df)
    required = {INCIDENTS.version, *required_paths(schema)} - LAKE_DEFAULTS.keys()
    return intake.accepted_records(
        intake.decode_incoming(incoming_df, schema, required, lookback_days),
        quarantine,
        strict,
    )


def with_lake_defaults(df: DataFrame) -> DataFrame:
    """Fill a missing id or coordinate with 0, and a missing location with a struct of nulls."""
    filled_df = fill_defaults(
        df, {name: value for name, value in LAKE_DEFAULTS.items() if name in df.columns}
    )
    has_location = "location" in df.columns and isinstance(
        df.schema["location"].dataType, StructType
    )
    return default_struct(filled_df, "location") if has_location else filled_df


def to_lake_rows(df: DataFrame) -> DataFrame:
    """Apply the lake defaults to accepted records and use their pull time as the load timestamp."""
    return stamp_load_time(with_lake_defaults(df), "db_updated", F.col("pulled_at"))


def salvage(
    quarantine: Quarantine,
    lake: Table,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> WriteResult:
    """Append versions that only arrived as malformed records, treating unparseable values as missing.

    Otherwise one invalid character in a coordinate would drop that version from the history. However,
    a row with an equal timestamp never replaces a stored one, so a malformed copy must not be loaded
    before a valid one. A version is therefore salvaged only if it is missing from the lake and older
    than the lookback window of `run_date`. Ingest all landed pulls first.
    """
    rejected_df = quarantine.table(intake.REJECTED_RECORDS).read().select(*PULLS.names)
    decoded_df = intake.decode_landed(rejected_df, record_schema(lake.schema))
    is_before_lookback = F.col(INCIDENTS.version) < lookback_start(
        run_date, lookback_days
    )
    # Records that are valid for the lake may have been quarantined by another job.
    malformed_df = decoded_df.filter(
        ~is_valid() & F.isnotnull("id") & is_before_lookback
    ).drop("payload")
    recent_df = filter_within_lookback(
        malformed_df, INCIDENTS, F.col("pulled_at"), lookback_days
    )
    with materialized(
        deduplicate_versions(recent_df, INCIDENTS, [F.desc("record_no")])
    ) as versions_df:
        existing_df = build_key_filter(versions_df, INCIDENTS.version_key)(
            read_with_archives(lake)
        )
        missing_df = missing_versions(versions_df, existing_df, INCIDENTS)
        result = lake.append(
            to_lake_rows(missing_df).withColumn("source", F.lit(intake.SALVAGE))
        )
    log.info("salvaged %d records into %s", result.count, lake.path)
    return result


def compacted_lake_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for `compact`, partitioned by first load date."""
    schema = extend(INCIDENT, first_loaded=TIME, last_loaded=TIME, lake_rows=LONG)
    return Table(spark, path, schema, partitions={"load_date": "to_date(first_loaded)"})


def compact(lake_df: DataFrame, target: Table) -> WriteResult:
    """Deduplicate the lake into `target`, with each record's first and last load time and source row count.

    Entire records are compared, so those with the same timestamp but different content are all kept. The
    result is committed only if its counts sum to the lake's row count. The lake itself is not modified.
    """

    def check_counts(written_df: DataFrame) -> None:
        expected = lake_df.count()
        actual = written_df.agg(F.sum("lake_rows")).first()[0] or 0
        if actual != expected:
            raise RowLossError(
                f"the compacted lake stands for {actual} rows, but the lake has {expected}"
            )

    deduplicated_df = lake_df.groupBy(*INCIDENT.names).agg(
        F.min("db_updated").alias("first_loaded"),
        F.max("db_updated").alias("last_loaded"),
        F.count("*").alias("lake_rows"),
    )
    # Range partitioning writes few files per date, but still splits a date skewed by a bulk timestamp update.
    num_partitions = int(lake_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return target.replace(
        deduplicated_df.repartitionByRange(num_partitions, "first_loaded", "id"),
        check=check_counts,
    )
