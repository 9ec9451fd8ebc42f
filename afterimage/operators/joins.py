"""Skew-tolerant joins and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum number of narrow rows to broadcast. Each takes about 50 bytes in a hash table.
BROADCAST_ROWS_SETTING = "spark.afterimage.broadcastRows"
BROADCAST_ROWS = 2_000_000

_MAX_PARTITIONS = 2**31 - 1


def lookup(
    rows: DataFrame,
    entries: DataFrame,
    on: Sequence[str] | Sequence[Column],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `entries`, which has one or two rows per key, splitting skewed keys across tasks.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. A side that was just aggregated by the join
    key needs no further shuffle, so a plain join to it leaves all rows of a skewed key in one task.
    Hiding the partitioning from the planner costs one extra shuffle of the aggregated side. Spark
    still decides, based on size, whether to broadcast that side instead.
    """
    return _with_unknown_partitioning(
        rows.join(_with_unknown_partitioning(entries), list(on), how)
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows this session may broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS)))


def broadcast_if_small(rows: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to narrow rows within the limit. Triggers a count unless `row_count` is given."""
    within_limit = (
        rows.count() if row_count is None else row_count
    ) <= broadcast_limit(rows.sparkSession)
    return F.broadcast(rows) if within_limit else rows


def _with_unknown_partitioning(rows: DataFrame) -> DataFrame:
    """Hide the output partitioning from the planner without changing the partitions."""
    return rows.coalesce(_MAX_PARTITIONS)
