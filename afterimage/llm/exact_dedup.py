"""Incremental exact deduplication of a corpus using stateful streaming.

For every digest seen, Spark's RocksDB state store holds the id, source file and row index of the
first document with that digest. There is no watermark, so state never expires, and no text is stored
in it. Each task partially aggregates its rows before the state update, so a heavily duplicated text
produces only one row per task.

A document with a known digest is a duplicate candidate. Both texts are then read from their source
files and compared byte for byte. The result for every document is appended to the `ledger` table.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from afterimage.llm.corpus import CheckpointFn, scratch, session_settings
from afterimage.operators.joins import lookup
from afterimage.operators.matching import build_key_filter
from afterimage.sources.tables import Table
from afterimage.streaming.batches import MicroBatch, Schedule, read_file_stream

_INPUT_SCHEMA = "doc_id long, text string"
_LEDGER_SCHEMA = (
    "doc_id long, digest string, first_id long, is_duplicate boolean, other_text string"
)
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse ASCII whitespace runs to one space, treating null as empty. The regex skips single spaces."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<! ))", " "
    )


def sha256(text: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of the text's UTF-8 bytes."""
    return F.sha2(text, 256)


class ExactDeduplicator:
    """Finds documents that are identical after `normalize_whitespace`. Stores state, progress and ledger in `base_dir`.

    The `ledger` has one row per document: `doc_id`, `digest`, `first_id` (the minimum id in the earliest
    batch with that digest, never updated) and `is_duplicate`. A hash collision is not marked as a
    duplicate of that document; its text is stored as `other_text` so that `groups` stays exact.

    Null text is treated as empty. Rows with a null id are dropped, and a redelivered document counts
    once. An id with several distinct texts gets one result per text. Source files must not be moved
    or deleted, because the state references them.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._folder = base_dir
        self._digest = digest
        self.ledger = Table(
            spark, f"{base_dir}/ledger", StructType.fromDDL(_LEDGER_SCHEMA)
        )

    def start(
        self,
        source: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Stream Parquet files from `source`. Without a trigger `interval`, process the available files and stop."""
        input_df = read_file_stream(
            self._spark, source, StructType.fromDDL(_INPUT_SCHEMA), files_per_batch
        )
        digest = self._digest(normalize_whitespace("text")).alias("digest")
        hashed = input_df.select(digest, "doc_id", _row_locator()).filter(
            F.isnotnull("doc_id")
        )
        first_seen = (
            hashed.withColumn("arrived", F.current_timestamp())
            .groupBy("digest")
            .agg(F.min(F.struct("arrived", "doc_id", "locator")).alias("first"))
            .select("digest", "first.doc_id", "first.locator")
        )
        tagged = hashed.withColumn("is_first", F.lit(False)).unionByName(
            first_seen.withColumn("is_first", F.lit(True))
        )
        # A single-batch run does not need the executors' local state stores after the commit.
        unload_conf = {
            "spark.sql.streaming.stateStore.unloadOnCommit": str(
                not (interval or files_per_batch)
            )
        }
        with session_settings(self._spark, _STATE_STORE_CONF | unload_conf):
            return Schedule(f"{self._folder}/progress", interval).start(
                tagged, self._record
            )

    def groups(self) -> DataFrame:
        """Return each document's `doc_id`, `digest`, `keep_id` (minimum id with its text), `group_size` and `kept`.

        The result is independent of arrival order, and is empty if no documents have been processed.
        """
        group_key = F.struct("digest", "other_text").alias("text")
        members = self.ledger.read_or_empty().select("doc_id", group_key).distinct()
        groups = members.groupBy("text").agg(
            F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        return lookup(members, groups, ["text"]).select(
            "doc_id", "text.digest", "keep_id", "group_size", is_kept
        )

    def _record(self, batch: MicroBatch) -> None:
        with scratch(batch.rows.sparkSession) as save:
            # Even a replayed batch must be evaluated once so that the state store advances.
            batch_df = save(batch.rows)
            if batch.is_in(self.ledger):
                return
            first_seen = batch_df.filter("is_first").select(
                "digest",
                F.col("doc_id").alias("first_id"),
                F.col("locator").alias("first_locator"),
            )
            joined = save(
                lookup(batch_df.filter(~F.col("is_first")), first_seen, ["digest"])
            )
            collisions = _find_hash_collisions(
                joined.filter(F.col("locator") != F.col("first_locator")), save
            )
            is_duplicate = (F.col("doc_id") != F.col("first_id")) & F.isnull(
                "other_text"
            )
            results = joined.join(collisions, "locator", "left").withColumn(
                "is_duplicate", is_duplicate
            )
            self.ledger.append(results, batch.note)


def _row_locator() -> Column:
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_path.alias("file"), row_index.alias("row")).alias("locator")


def _find_hash_collisions(candidates: DataFrame, save: CheckpointFn) -> DataFrame:
    """Return `locator` and `other_text` for candidates whose text differs from the first with the same digest."""
    locators = save(
        candidates.select(
            F.explode(F.array("locator", "first_locator")).alias("locator")
        ).distinct()
    )
    files = [
        _uri_to_glob(row.file)
        for row in locators.select("locator.file").distinct().collect()
    ]
    if not files:
        return locators.withColumn("other_text", F.lit(None).cast("string"))
    source_df = (
        candidates.sparkSession.read.schema(_INPUT_SCHEMA)
        .parquet(*files)
        .select(_row_locator(), "text")
    )
    # Hash the locator to get a compact filter key. The joins below drop any false positives.
    key = F.xxhash64("locator")
    filtered = build_key_filter(locators.withColumn("key", key), ["key"])(
        source_df.withColumn("key", key)
    )
    texts = save(
        filtered.select("locator", normalize_whitespace("text").alias("other_text"))
    )
    pairs = lookup(
        candidates.join(texts, "locator"),
        texts.toDF("first_locator", "first_text"),
        ["first_locator"],
    )
    return save(
        pairs.filter(F.col("other_text") != F.col("first_text")).select(
            "locator", "other_text"
        )
    )


def _uri_to_glob(uri: str) -> str:
    """Decode a file URI and escape glob metacharacters so that it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
