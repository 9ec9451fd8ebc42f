"""Incident and arrest counts per group, maintained incrementally as incidents are revised."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from afterimage.functions.flags import is_true
from afterimage.functions.times import month_start
from afterimage.incidents import get_latest_incidents, filter_usable_rows
from afterimage.operators.changes import latest_per_key
from afterimage.schemas import INCIDENTS
from afterimage.sources.tables import CommitMetadata, Table
from afterimage.storage import cached

_MEASURES = ("incidents", "arrests")
_AMOUNTS = [*_MEASURES, *[f"{name}_delta" for name in _MEASURES]]


class Summary:
    """Totals per group, backed by a ledger of each incident's contribution.

    A revision is first written to the ledger, along with the entry it replaces. That ledger commit
    is then applied to the totals and checkpointed. As a result, no change is counted twice, and a
    run interrupted between the two writes is completed by the next run.

    Args:
        path: The base directory for both tables.
        groups: A mapping from each grouping column to the expression that derives it from an incident.
        rank: The ordering columns. An incoming row replaces a ledger entry only if it ranks strictly higher.

    Attributes:
        totals: `incidents` and `arrests` for every group that has ever had an incident, with the
            effect of the latest update in `incidents_delta` and `arrests_delta`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        groups: Mapping[str, Column],
        rank: Sequence[str] = ("updated_on",),
    ):
        self._groups, self._rank = dict(groups), rank
        self.ledger = Table(spark, f"{path}/ledger", key=INCIDENTS.key)
        self.totals = Table(spark, f"{path}/totals")

    def absorb(
        self, incidents: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        """Upsert new or higher-ranked rows into the ledger and update the totals. Expects one row per incident."""
        group_columns = [expr.alias(name) for name, expr in self._groups.items()]
        entry = F.struct(*group_columns, is_true("arrest").alias("arrest"))
        incoming = incidents.select(
            "id", F.struct(*self._rank).alias("rank"), entry.alias("entry")
        )
        with cached(incoming):
            ledger = incoming.limit(0)
            if self.ledger.version:
                # Apply any pending commit from an interrupted run before this one overwrites its entries.
                self.settle()
                ledger = self.ledger.rows_of(incoming)
            existing = ledger.select(
                "id",
                F.col("rank").alias("counted_rank"),
                F.col("entry").alias("displaced"),
            )
            should_upsert = F.isnull("counted_rank") | (
                F.col("rank") > F.col("counted_rank")
            )
            self.ledger.patch(
                incoming.join(existing, "id", "left")
                .filter(should_upsert)
                .drop("counted_rank"),
                metadata,
            )
        self.settle()
        self.ledger.compact_if_due()

    def settle(self) -> None:
        """Apply pending ledger changes to the totals."""
        increment = self.ledger.increment_for(self.totals)
        if increment is None:
            return
        contributions = [self._postings(increment.rows, "entry", sign=1)]
        if self.totals.version:
            previous_totals = self.totals.read().select(*self._groups, *_MEASURES)
            contributions.append(previous_totals)
            # A full ledger read recounts everything, so in that case subtract all previous totals.
            contributions.append(
                previous_totals.select(
                    *self._groups,
                    *[(-F.col(name)).alias(f"{name}_delta") for name in _MEASURES],
                )
                if increment.is_whole
                else self._postings(increment.rows, "displaced", sign=-1)
            )
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), contributions
        ).fillna(0, _AMOUNTS)
        totals = combined.groupBy(*self._groups).agg(
            *[
                F.sum(F.col(name) + F.col(f"{name}_delta")).alias(name)
                for name in _MEASURES
            ],
            *[F.sum(f"{name}_delta").alias(f"{name}_delta") for name in _MEASURES],
        )
        self.totals.replace(totals, increment.note)

    def _postings(self, ledger: DataFrame, entry_column: str, sign: int) -> DataFrame:
        """Return the deltas that add (`sign=1`) or retract (`sign=-1`) the ledger entries in `entry_column`."""
        deltas = {
            "incidents_delta": F.lit(sign),
            "arrests_delta": F.col("arrest").cast("int") * sign,
        }
        entries = ledger.filter(F.isnotnull(entry_column)).select(f"{entry_column}.*")
        return entries.withColumns({**dict.fromkeys(_MEASURES, F.lit(0)), **deltas})


def monthly_summary(spark: SparkSession, path: str) -> Summary:
    """Return a summary grouped by incident month, district and offence class."""
    groups = {
        "month": month_start("date"),
        "district": F.col("district"),
        "primary_type": F.col("primary_type"),
    }
    return Summary(spark, path, groups)


def update_summary(lake: Table, current: DataFrame, summary: Summary) -> None:
    """Update a summary to match the state of the current table after its next upsert.

    The first run initializes the summary from `current`; later runs read only unprocessed lake commits.
    """
    if not summary.ledger.version:
        summary.absorb(latest_per_key(filter_usable_rows(current), INCIDENTS))
    if increment := lake.increment_for(summary.ledger):
        summary.absorb(get_latest_incidents(increment.rows), increment.note)
    summary.settle()
