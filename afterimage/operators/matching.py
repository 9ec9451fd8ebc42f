"""Filter a large table to a batch's keys at scan time, so that only matching rows are shuffled."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterimage.operators.bloom import BloomLayout
from afterimage.operators.joins import broadcast_limit, lookup

# One Bloom filter block uses about as much memory as this many keys.
_KEYS_PER_BLOCK = 2


def build_key_filter(
    batch: DataFrame, key_cols: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins a DataFrame to `batch` on `key_cols`. Counts the batch eagerly.

    By default, Spark would shuffle the whole table before discovering how small the batch is. Keys
    within the broadcast limit are broadcast. Larger batches use a shuffle join after a size-capped
    Bloom filter, which drops most non-matching rows for batches up to about 50 times the limit.
    """
    keys = batch.select(*key_cols)
    limit = broadcast_limit(batch.sparkSession)
    key_count = keys.count()
    if key_count <= limit:
        return lambda df: df.join(
            F.broadcast(keys), list(key_cols), "left_semi"
        ).select(*df.columns)

    layout = BloomLayout.for_values(key_cols, key_count)
    layout = BloomLayout(key_cols, min(layout.blocks, max(limit // _KEYS_PER_BLOCK, 1)))

    def filter_by_keys(df: DataFrame) -> DataFrame:
        # Cast to the table's types, because equal values of different types hash differently.
        typed_keys = keys.select(
            *[F.col(name).try_cast(df.schema[name].dataType) for name in key_cols]
        )
        candidates = layout.probe(
            df, F.broadcast(layout.build(typed_keys)), "_likely"
        ).filter("_likely")
        return lookup(candidates, keys.distinct(), key_cols, "left_semi").select(
            *df.columns
        )

    return filter_by_keys
