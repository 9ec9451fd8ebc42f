"""Strict per-pull loading of the flag history, with an audit log of every attempt."""

import logging
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType

from afterimage.plans import intake
from afterimage.plans.flag_history import (
    NIGHTLY_LOOKBACK_DAYS,
    select_updatable_rows,
    decode_for_history,
    commit_per_pull,
)
from afterimage.schemas import BOOLEAN, INCIDENTS, LONG, TIME, struct
from afterimage.sources.quarantine import Quarantine
from afterimage.sources.tables import Table
from afterimage.storage import cached, materialized

ATTEMPT_LOG_SCHEMA = struct(
    pulled_at=TIME,
    attempt=IntegerType(),
    committed=BOOLEAN,
    offered=LONG,
    malformed=LONG,
    surplus=LONG,
    first_fault=LONG,
    history_rows=LONG,
)

log = logging.getLogger(__name__)


def attempt_log(spark: SparkSession, path: str) -> Table:
    """Return the table that logs each attempt's input count, errors and resulting history row count."""
    return Table(spark, path, ATTEMPT_LOG_SCHEMA)


def load_strictly(
    landed_df: DataFrame,
    history: Table,
    quarantine: Quarantine,
    attempts: Table,
    lookback_days: int = NIGHTLY_LOOKBACK_DAYS,
) -> None:
    """Try to load each new pull in full. If it is rejected, quarantine its invalid records and load the rest.

    Each pull's validation is independent of the others, so all are parsed and validated in one pass,
    and the history is read once for all their commits. Attempts are logged after the last commit.
    """
    pulls = intake.pending_pulls(landed_df, history, lookback_days)
    landed_df = intake.select_pull_records(landed_df, pulls)
    history_rows = history.read_or_empty().count()
    with (
        cached(decode_for_history(history, landed_df, lookback_days)) as incoming_df,
        # Populate the cache before the validation scans, which run concurrently and would each parse the records.
        materialized(select_updatable_rows(history, incoming_df)) as existing_df,
        materialized(intake.find_strict_violations(incoming_df)) as violations_df,
    ):
        pull_errors = intake.build_pull_errors(violations_df)
        intake.quarantine_invalid(
            landed_df.join(violations_df, intake.RECORD_KEY), quarantine
        )
        # With duplicates removed no id is a hot key, so all subsequent windows can reuse one shuffle by id.
        valid_df = incoming_df.join(
            violations_df, intake.RECORD_KEY, "left_anti"
        ).repartition(*INCIDENTS.key)
        insert_counts = commit_per_pull(valid_df, history, pulls, existing_df)

    log_rows = []
    for pulled_at, pull_group in groupby(pulls, attrgetter("pulled_at")):
        record_count = sum(pull.records for pull in pull_group)
        if error := pull_errors.get(pulled_at):
            log.warning("refused the pull of %s: %s", pulled_at, error)
            log_rows.append(
                (
                    pulled_at,
                    1,
                    False,
                    record_count,
                    error.malformed,
                    error.surplus,
                    error.record_no,
                    history_rows,
                )
            )
            record_count -= error.malformed + error.surplus
        history_rows += insert_counts.get(pulled_at, 0)
        log_rows.append(
            (pulled_at, 2 if error else 1, True, record_count, 0, 0, None, history_rows)
        )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(ATTEMPT_LOG_SCHEMA.names, row)) for row in log_rows],
        to_arrow_schema(ATTEMPT_LOG_SCHEMA),
    )
    attempts.append(attempts.spark.createDataFrame(arrow_table, ATTEMPT_LOG_SCHEMA))
