"""Micro-batch stream processing with exactly-once semantics.

Per-id state is kept in tables rather than in Spark's state store. No job may evict an id, so a
watermark could not bound that state. Tables also let a batch be reduced in parallel first, so a hot
id does not become a bottleneck. After a restart, Spark replays the last batch. Tables with
non-idempotent writes record the last processed batch id in the same commit as the rows and skip replays.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from afterimage.sources.tables import CARRIED_OVER, CommitMetadata, Table


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, with identifiers that are stable across restarts."""

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def note(self) -> CommitMetadata:
        """The commit metadata that marks this batch as processed."""
        return {f"stream {self.stream_id}": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to the table."""
        return all(
            table.notes.get(stream_key, -1) >= batch_id
            for stream_key, batch_id in self.note.items()
        )


@dataclass(frozen=True)
class Schedule:
    """A stream's checkpoint location and trigger interval.

    Without an `interval`, such as "10 minutes", the stream processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, process: Callable[[MicroBatch], object]
    ) -> StreamingQuery:
        """Run `process` on each micro-batch. Select the needed columns first: a batch cannot prune its scan."""
        sc = stream_df.sparkSession.sparkContext

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            process(
                MicroBatch(
                    batch_df, sc.getLocalProperty("sql.streaming.queryId"), batch_id
                )
            )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that appear at or below `path`, oldest first.

    `path` may be a landing folder or an append-only table such as the lake. A table emits every row
    ever added to it exactly once, including those of its adopted dataset but excluding copies made by
    a rewrite. Jobs that depend on arrival order need complete pulls or loads in each batch, so set
    `files_per_batch` for them only on a plain folder where each pull or load is a single file.
    """
    read_schema = StructType([*schema, StructField(CARRIED_OVER, BooleanType())])
    reader = (
        spark.readStream.schema(read_schema)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark accepts a single file as a stream source only if the path is a glob pattern.
    split_paths = [
        source.rstrip("/").rpartition("/")
        for source in (Table(spark, path).origin, path)
        if source
    ]
    df = reduce(
        DataFrame.union,
        [
            reader.parquet(f"{folder or '.'}/{{{name}}}")
            for folder, _, name in split_paths
        ],
    )
    return df.filter(F.isnull(CARRIED_OVER)).drop(CARRIED_OVER)
