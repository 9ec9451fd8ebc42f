"""Helpers for building small tables and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterimage import storage
from afterimage.sources.catalog import DATASETS, dataset_path
from afterimage.storage import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def ts(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[tuple] | list[dict]
) -> DataFrame:
    """Create a small DataFrame. Columns omitted from a dict row are null."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def pulled(
    pulled_at: str, first_record_no: int, *records: dict | str | None
) -> list[dict]:
    """Build the landing rows for one pull. Dicts are serialized as JSON, with `updated_on` in the wire format."""

    def to_payload(record: dict | str | None) -> str | None:
        if not isinstance(record, dict):
            return record
        return json.dumps(
            {
                **record,
                "updated_on": ts(record["updated_on"]).isoformat(
                    timespec="milliseconds"
                ),
            }
        )

    numbered = enumerate(records, first_record_no)
    return [
        {"record_no": number, "pulled_at": ts(pulled_at), "payload": to_payload(record)}
        for number, record in numbered
    ]


@contextmanager
def stopping_before_commit_to(folder_name: str, after: int = 0) -> Iterator[None]:
    """Allow `after` commits to the table in `folder_name`, then crash between the next write and its commit."""
    original_rename = Folder.rename
    allowed_commits = iter(range(after))

    def rename_or_crash(folder: Folder, name: str, new_name: str) -> None:
        if (
            folder.path.endswith(f"/{folder_name}")
            and next(allowed_commits, None) is None
        ):
            raise SimulatedCrash(f"stopped before a commit to {folder_name}")
        original_rename(folder, name, new_name)

    with mock.patch.object(Folder, "rename", rename_or_crash):
        yield


@contextmanager
def losing_executor_state(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by dropping all cached blocks and shuffle outputs after every Parquet write."""
    original_write = DataFrameWriter.parquet

    def write_and_drop_state(*args: object, **kwargs: object) -> None:
        original_write(*args, **kwargs)
        spark_env = spark.sparkContext._jsc.sc().env()
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with mock.patch.object(DataFrameWriter, "parquet", write_and_drop_state):
        yield


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the event log metrics of each task run in the block."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = folder / "events"
    metrics = []
    log_dir.mkdir()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        log_conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "log").read_text().splitlines())
    metrics += [event["Task Metrics"] for event in events if "Task Metrics" in event]


@contextmanager
def shuffled_rows(spark: SparkSession, folder: Path) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the number of shuffle records written by each task in the block."""
    record_counts = []
    with task_metrics(spark, folder) as tasks:
        yield record_counts
    record_counts += [
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    ]


def run_concurrently(func: Callable, inputs: Iterable) -> list:
    """Map `func` over `inputs` in a thread pool, since small jobs leave most cores idle."""
    with ThreadPoolExecutor(5) as pool:
        return list(pool.map(func, inputs))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with settings(
        df.sparkSession,
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "999",
        },
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every intermediate result materialized in the block."""
    original_write, plans = storage._written_to, []

    def capture_plan_and_write(df: DataFrame, folder: str) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_write(df, folder)

    with mock.patch.object(storage, "_written_to", capture_plan_and_write):
        yield plans


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for name in DATASETS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{dataset_path(data_dir, name)}')"
            )
        return connection.sql(statement).to_arrow_table()


def to_multiset(table: DataFrame | pa.Table) -> Counter:
    """Convert rows to a multiset, ignoring row and column order and rounding doubles to 12 significant digits."""
    records = (
        table.to_pylist()
        if isinstance(table, pa.Table)
        else [row.asDict(True) for row in table.collect()]
    )
    return Counter(map(_normalize_value, records))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables contain the same rows, showing a sample of extra and missing rows on failure."""
    assert sorted(actual.schema.names) == sorted(expected.schema.names)
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} lacking: {missing[:2]}"


def sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting only `columns`."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple((name, _normalize_value(value[name])) for name in sorted(value))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return value
