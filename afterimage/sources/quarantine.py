"""Quarantine tables for rows that jobs reject, so that no data is dropped silently."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterimage.operators.changes import filter_unversioned
from afterimage.operators.joins import lookup
from afterimage.sources.tables import Table
from afterimage.spec import HistorySpec

log = logging.getLogger(__name__)


class Quarantine:
    """A folder with one table for each category of rejected row."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def table(self, category: str) -> Table:
        """Return the table for one category of rejected row."""
        return Table(self._spark, f"{self._path}/{category}")

    def add_undated(self, category: str, df: DataFrame, spec: HistorySpec) -> int:
        """Quarantine rows without a version. Usually there are none, which Parquet statistics make cheap to check."""
        unversioned_df = filter_unversioned(df, spec)
        return 0 if unversioned_df.isEmpty() else self.add(category, unversioned_df)

    def add(self, category: str, df: DataFrame, identity: Sequence[str] = ()) -> int:
        """Quarantine rows and return the number added.

        Rows already in quarantine are skipped, matching on the `identity` columns or, by default, all columns.
        """
        table = self.table(category)
        if table.version:
            existing_df = (
                table.read().select(*identity or df.columns).distinct().alias("held")
            )
            join_conditions = [
                F.equal_null(f"rejected.{name}", f"held.{name}")
                for name in existing_df.columns
            ]
            df = lookup(df.alias("rejected"), existing_df, join_conditions, "left_anti")
        count = table.append(df).count
        log.info("set aside %d rows in %s", count, table.path)
        return count
