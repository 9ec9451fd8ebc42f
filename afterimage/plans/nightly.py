"""End-to-end nightly run: fetch recent portal records and load them into the lake and the flag history.

Both tables track what they have ingested, so a run interrupted at any point can be resumed by rerunning it.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterimage.functions.times import timestamp_ntz_lit
from afterimage.plans import landing as landings
from afterimage.plans.flag_history import NIGHTLY_LOOKBACK_DAYS, RefreshReport, refresh
from afterimage.plans.lake import LOOKBACK_DAYS, ingest
from afterimage.sources.portal import Paging, Portal
from afterimage.sources.quarantine import Quarantine
from afterimage.sources.tables import Table

PULL_TIME = time(21)


class NightlyRun:
    """Pipeline run for a single date. Reads only that night's records, regardless of how many landed earlier."""

    def __init__(
        self,
        run_date: date,
        lake: Table,
        flag_history: Table,
        quarantine: Quarantine,
        lake_lookback_days: int = LOOKBACK_DAYS,
        flag_lookback_days: int = NIGHTLY_LOOKBACK_DAYS,
    ):
        self._pulled_at = datetime.combine(run_date, PULL_TIME)
        self._lake = lake
        self._flag_history = flag_history
        self._quarantine = quarantine
        self._lake_lookback = lake_lookback_days
        self._flag_lookback = flag_lookback_days

    def from_portal(
        self, portal: Portal, landing: Table, paging: Paging = Paging()
    ) -> RefreshReport:
        """Pull from a live portal. The pull is landed first, so that a rerun loads the same records."""
        landings.pull(
            portal,
            landing,
            self._pulled_at,
            max(self._lake_lookback, self._flag_lookback),
            paging,
        )
        return self._load(
            landing.read().filter(
                F.col("pulled_at") == timestamp_ntz_lit(self._pulled_at)
            )
        )

    def from_responses(self, responses_df: DataFrame) -> RefreshReport:
        """Load this night's stored responses. A rerun picks up pages that have since succeeded."""
        return self._load(
            landings.land_responses(responses_df, self._quarantine, self._pulled_at)
        )

    def _load(self, landed_df: DataFrame) -> RefreshReport:
        ingest(landed_df, self._lake, self._quarantine, self._lake_lookback)
        return refresh(
            landed_df, self._flag_history, self._quarantine, self._flag_lookback
        )
