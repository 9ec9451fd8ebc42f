"""A split-block Bloom filter stored as a table, so it can scale beyond a single machine's memory.

Each row is a block of eight 64-bit words. A value hashes to one block and sets one bit in each of its
words. Building and merging use the same aggregation, and probing is an equi-join.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterimage.functions.flags import is_true
from afterimage.operators.joins import lookup

# The false positive rate is about 0.1% at the target load and under 1% at the maximum load.
TARGET_VALUES_PER_BLOCK = 32
MAX_VALUES_PER_BLOCK = 48

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]


@dataclass(frozen=True)
class BloomLayout:
    """A filter's hashed columns and block count. Building and probing must use the same layout."""

    columns: Sequence[str]
    blocks: int

    @classmethod
    def for_values(cls, columns: Sequence[str], distinct_values: int) -> "BloomLayout":
        """Create a layout sized for `distinct_values` values, with 50% headroom."""
        return cls(
            columns, max(1, math.ceil(distinct_values / TARGET_VALUES_PER_BLOCK))
        )

    @property
    def capacity(self) -> int:
        """The number of distinct values above which the filter should be rebuilt."""
        return self.blocks * MAX_VALUES_PER_BLOCK

    def build(
        self, df: DataFrame, existing_filter: DataFrame | None = None
    ) -> DataFrame:
        """Build a filter from the values in `df`, merged with `existing_filter` if provided."""
        block_masks = df.select(
            self._block().alias("block"),
            *[mask.alias(word) for word, mask in self._masks().items()],
        )
        if existing_filter is not None:
            block_masks = block_masks.unionByName(existing_filter)
        return block_masks.groupBy("block").agg(
            *[F.bit_or(word).alias(word) for word in _WORD_COLUMNS]
        )

    def probe(
        self, df: DataFrame, bloom_filter: DataFrame, output_col: str
    ) -> DataFrame:
        """Add `output_col`: false if the row's value is definitely not in the filter, otherwise true."""
        blocks = bloom_filter.select(
            F.col("block").alias("_block"), F.struct(*_WORD_COLUMNS).alias("_words")
        )
        hits = [
            F.col("_words")[word].bitwiseAND(mask) != 0
            for word, mask in self._masks().items()
        ]
        joined = lookup(
            df.withColumn("_block", self._block()), blocks, ["_block"], "left"
        )
        return joined.select(*df.columns, is_true(reduce(and_, hits)).alias(output_col))

    def _block(self) -> Column:
        return F.pmod(F.xxhash64(*self.columns), F.lit(self.blocks))

    def _masks(self) -> dict[str, Column]:
        digest = F.xxhash64(F.lit("bits"), *self.columns)
        one = F.lit(1).cast("long")
        return {
            word: F.call_function(
                "shiftleft",
                one,
                F.shiftright(digest, 6 * index).bitwiseAND(63).cast("int"),
            )
            for index, word in enumerate(_WORD_COLUMNS)
        }
