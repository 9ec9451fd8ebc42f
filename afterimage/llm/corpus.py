"""Shared utilities for corpus operators: id deduplication, partition sizing and checkpointing."""

import math
import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterimage.storage import scratch_folder, shared_folder

_CHECKPOINT_CONF = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches of text use off-heap memory, with several copies per task.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
}

CheckpointFn = Callable[[DataFrame], DataFrame]


def deduplicate_by_id(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `doc_id` and the given columns, keeping one row per id.

    Rows with a null id are dropped because no result could reference them. Among duplicates, the
    greatest row is kept, comparing the columns in order. Texts are shuffled only if there are duplicate ids.
    """
    rows = docs.select(F.col("doc_id").cast("long"), *columns).filter(
        F.isnotnull("doc_id")
    )
    if rows.groupBy("doc_id").count().filter(F.col("count") > 1).count() == 0:
        return rows
    return (
        rows.groupBy("doc_id")
        .agg(F.max(F.struct(*columns)).alias("row"))
        .select("doc_id", "row.*")
    )


def bounded_sample(rows: DataFrame, size: int, *columns: str) -> DataFrame:
    """Sample the `size` rows with the lowest hash of `columns`. Finding the cutoff first avoids gathering the rest."""
    row_hash = F.xxhash64(*columns)
    cutoff = (
        rows.select(row_hash.alias("place"))
        .orderBy("place")
        .limit(size)
        .agg(F.max("place"))
        .first()[0]
    )
    return rows.filter(row_hash <= cutoff).orderBy(row_hash).limit(size)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, together with its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(cloudpickle.dumps(model)))


def choose_num_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return the partition count for a target `partition_size`, but at least the default parallelism."""
    return max(
        math.ceil(total_size / partition_size), spark.sparkContext.defaultParallelism
    )


def settle(rows: DataFrame) -> DataFrame:
    """Checkpoint a result to shared storage, where it survives executor loss and lasts until the application ends."""
    return _checkpoint_to_parquet(scratch_folder(rows.sparkSession), rows)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a checkpoint function like `settle` for intermediate results. Its files are deleted on exit."""
    folder = shared_folder(spark)
    with folder.draft() as name:
        yield partial(_checkpoint_to_parquet, folder.child(name))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session settings for the duration of a `with` block."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class _CloudpickleWrapper(bytes):
    """A value pickled by `cloudpickle`. Broadcasts use plain `pickle`, which stores classes only by reference."""

    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def _checkpoint_to_parquet(folder: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    with session_settings(spark, _CHECKPOINT_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
