"""Incident table definitions and readers for the data directories used by named queries.

A data directory stores each table either as a job-maintained `Table` in the subdirectory `<name>`, or
as a plain Parquet dataset called `<name>.parquet`.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from afterimage import schemas
from afterimage.sources.quarantine import Quarantine
from afterimage.sources.tables import Table
from afterimage.storage import scratch_folder

DATASETS = {
    "portal_pulls": schemas.PULLS,
    "portal_pages": schemas.PAGES,
    "portal_snapshot": schemas.SNAPSHOT,
    "incident_lake": schemas.LAKE,
    "incident_current": schemas.INCIDENT,
    "incident_history": schemas.INTERVAL_HISTORY,
    "flag_history": schemas.FLAG_HISTORY,
}

BY_LOAD_DATE = {"load_date": "to_date(db_updated)"}
# Nightly loads mostly read active rows, so partition them separately from the growing set of expired rows.
_BY_ACTIVE_FLAG = {"is_active": "is_active"}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a plain Parquet dataset in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def maintained_table(spark: SparkSession, data_dir: str, name: str) -> Table | None:
    """Return the named job-maintained table in `data_dir`, or None if it does not exist."""
    table = Table(spark, f"{data_dir}/{name}")
    return table if table.version else None


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from `data_dir` with its declared schema."""
    if table := maintained_table(spark, data_dir, name):
        return table.read().select(*DATASETS[name].names)
    return spark.read.schema(DATASETS[name]).parquet(dataset_path(data_dir, name))


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read the `Table` or plain Parquet dataset at `path`."""
    table = Table(spark, path)
    return table.read() if table.version else spark.read.parquet(path)


def lake_table(
    spark: SparkSession, path: str, record: StructType = schemas.INCIDENT
) -> Table:
    """Return the append-only lake table, partitioned by load date.

    Here and in the functions below, the `record` schema applies only to new tables.
    """
    schema = StructType([*schemas.lake_schema(record), *schemas.LINEAGE])
    return Table(
        spark, path, schema, partitions=BY_LOAD_DATE, optional=schemas.LINEAGE.names
    )


def current_table(
    spark: SparkSession, path: str, record: StructType = schemas.INCIDENT
) -> Table:
    """Return the warehouse table that holds the latest version of each incident."""
    return Table(spark, path, record, schemas.INCIDENTS.key)


def history_table(
    spark: SparkSession, path: str, record: StructType = schemas.INCIDENT
) -> Table:
    """Return the warehouse's SCD Type 2 history table: each recorded version with its validity interval."""
    return Table(
        spark,
        path,
        schemas.interval_history_schema(record),
        schemas.INCIDENTS.key,
        _BY_ACTIVE_FLAG,
    )


def flag_history_table(
    spark: SparkSession, path: str, record: StructType = schemas.FLAG_RECORD
) -> Table:
    """Return the standalone history table: each recorded version with an active flag and an arrest date."""
    return Table(
        spark,
        path,
        schemas.flag_history_schema(record),
        schemas.INCIDENTS.key,
        _BY_ACTIVE_FLAG,
    )


def withdrawals_table(table: Table) -> Table:
    """Return the table of withdrawal tombstones (`id`, `withdrawn_at`) for a warehouse table."""
    return Table(table.spark, f"{table.path}/_withdrawals")


class Sandbox:
    """Writable tables in shared scratch space, for running a job without modifying the data directory.

    Unless `start_empty` is set, tables are seeded from the data directory: plain datasets are referenced
    in place and maintained tables are copied. The tables last until the Spark application ends.
    """

    def __init__(self, spark: SparkSession, data_dir: str, start_empty: bool = False):
        self._spark = spark
        self._data_dir = data_dir
        self._start_empty = start_empty
        self._root = scratch_folder(spark)
        self.quarantine = Quarantine(spark, self.path("quarantine"))

    def path(self, name: str) -> str:
        """Return the sandbox path for the named output."""
        return f"{self._root}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read a dataset from the source data directory."""
        return read_dataset(self._spark, self._data_dir, name)

    @cached_property
    def lake(self) -> Table:
        """The sandbox's lake."""
        return self._started(
            lake_table(self._spark, self.path("lake")), "incident_lake"
        )

    @cached_property
    def current(self) -> Table:
        """The sandbox's current table."""
        return self._started(
            current_table(self._spark, self.path("current")), "incident_current"
        )

    @cached_property
    def history(self) -> Table:
        """The sandbox's interval history."""
        return self._started(
            history_table(self._spark, self.path("history")), "incident_history"
        )

    @cached_property
    def flag_history(self) -> Table:
        """The sandbox's flag history."""
        return self._started(
            flag_history_table(self._spark, self.path("flag_history")), "flag_history"
        )

    def _started(self, table: Table, dataset_name: str) -> Table:
        if self._start_empty:
            return table
        if source_table := maintained_table(self._spark, self._data_dir, dataset_name):
            table.replace(source_table.read(), source_table.notes)
            if (source_withdrawals := withdrawals_table(source_table)).version:
                withdrawals_table(table).append(source_withdrawals.read())
            return table
        return table.adopt(dataset_path(self._data_dir, dataset_name))
