"""Approximate lake statistics from compact sketches that can be merged and updated incrementally."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from afterimage.audits.pulls import extract_pulled_versions
from afterimage.functions.times import (
    month_start,
    seconds_between,
    text_to_the_second,
    truncate_to_second,
)
from afterimage.incidents import filter_usable_rows
from afterimage.operators.bloom import BloomLayout
from afterimage.operators.changes import filter_versioned
from afterimage.schemas import INCIDENTS
from afterimage.sources.tables import CommitMetadata, Table

# 2**14 registers give a standard error of 0.8% in about 8 KB.
_HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch of this size has a count error below 0.05% of all rows.
_TRACKED_VALUES = 6_000
# Merge sketches in two stages so that no single task receives one from every input split.
_MERGE_TASKS = 256


def update_month_sketches(lake: Table, sketch_table: Table) -> None:
    """Write HyperLogLog sketches of ids and versions per load month for unprocessed lake commits."""
    if increment := lake.increment_for(sketch_table):
        monthly_sketches = (
            filter_usable_rows(increment.rows)
            .groupBy(month_start("db_updated").alias("load_month"))
            .agg(
                F.count("*").alias("lake_rows"),
                F.hll_sketch_agg("id", _HLL_LOG_REGISTERS).alias("ids"),
                F.hll_sketch_agg(
                    F.xxhash64(*INCIDENTS.version_key), _HLL_LOG_REGISTERS
                ).alias("versions"),
            )
        )
        write = sketch_table.replace if increment.is_whole else sketch_table.append
        write(monthly_sketches, increment.note)


def estimate_distinct_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids and versions per month, plus cumulative distinct ids, using only the stored sketches."""
    monthly_sketches = sketches.groupBy("load_month").agg(
        F.sum("lake_rows").alias("lake_rows"),
        F.hll_union_agg("ids").alias("ids"),
        F.hll_union_agg("versions").alias("versions"),
    )
    return monthly_sketches.select(
        "load_month",
        "lake_rows",
        _estimate_distinct_count(F.col("ids")).alias("approx_ids"),
        _estimate_distinct_count(F.col("versions")).alias("approx_versions"),
        _estimate_distinct_count(
            F.hll_union_agg("ids").over(Window.orderBy("load_month"))
        ).alias("approx_ids_to_date"),
    )


def compute_load_lag_quantiles(lake: DataFrame) -> DataFrame:
    """Estimate the monthly p50, p90 and p99 lag, in seconds, from a version's timestamp to its first load."""
    percentiles = (50, 90, 99)
    versions = (
        filter_usable_rows(lake)
        .groupBy(*INCIDENTS.version_key)
        .agg(F.min("db_updated").alias("first_loaded"))
    )
    lag_seconds = F.floor(
        seconds_between(F.col("updated_on"), F.col("first_loaded"))
    ).cast("long")
    monthly_lags = versions.groupBy(
        month_start("first_loaded").alias("load_month")
    ).agg(
        F.count("*").alias("versions"),
        F.percentile_approx(
            lag_seconds,
            [percentile / 100 for percentile in percentiles],
            _QUANTILE_ACCURACY,
        ).alias("lags"),
    )
    quantiles = [
        F.col("lags")[index].alias(f"p{percentile}_seconds")
        for index, percentile in enumerate(percentiles)
    ]
    return monthly_lags.select("load_month", "versions", *quantiles)


def find_heavy_hitters(lake: DataFrame, min_fraction: float = 0.01) -> DataFrame:
    """Find the ids, blocks and timestamps in at least `min_fraction` of rows, using one scan and bounded memory.

    To avoid false negatives, values down to 75% of that threshold are also reported.
    """
    threshold = 0.75 * min_fraction
    tracked_columns = {
        "id": F.col("id"),
        "block": F.col("block"),
        "updated_on": truncate_to_second(F.col("updated_on")),
    }
    sketch_size = F.lit(_TRACKED_VALUES)
    partial_sketches = lake.groupBy(
        F.pmod(F.spark_partition_id(), F.lit(_MERGE_TASKS))
    ).agg(
        F.count("*").alias("rows"),
        *[
            F.call_function("approx_top_k_accumulate", column, sketch_size).alias(name)
            for name, column in tracked_columns.items()
        ],
    )
    # Group by a constant so that an empty lake, whose sketches cannot be combined, produces no row.
    merged_sketches = partial_sketches.groupBy(F.lit("lake")).agg(
        F.sum("rows").alias("rows"),
        *[
            F.call_function("approx_top_k_combine", F.col(name), sketch_size).alias(
                name
            )
            for name in tracked_columns
        ],
    )

    def estimate_top_values(name: str) -> Column:
        to_string = (
            text_to_the_second
            if name == "updated_on"
            else lambda value: value.cast("string")
        )
        top_k = F.call_function(
            "approx_top_k_estimate", F.col(name), F.lit(math.ceil(1 / threshold))
        )
        return F.transform(
            top_k,
            lambda entry: F.struct(
                F.lit(name).alias("column_name"),
                to_string(entry["item"]).alias("value"),
                entry["count"].alias("approx_rows"),
            ),
        )

    candidates = merged_sketches.select(
        "rows", F.inline(F.concat(*map(estimate_top_values, tracked_columns)))
    )
    return candidates.filter(
        F.isnotnull("value") & (F.col("approx_rows") >= F.col("rows") * threshold)
    ).drop("rows")


class VersionBloomFilter:
    """A persisted Bloom filter of the lake's versions, using about two bytes per version."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def update(self, lake: Table) -> None:
        """Add versions from unprocessed lake commits, rebuilding a larger filter if they would exceed its capacity."""
        increment = lake.increment_for(self.table)
        if increment is None:
            return
        if increment.is_whole:
            self._rebuild(increment.rows, increment.note)
            return
        layout = self._layout()
        version_count = self.table.notes["versions"] + _approx_version_count(
            increment.rows
        )
        if version_count > layout.capacity:
            self._rebuild(lake.read(), increment.note)
        else:
            self._store(
                layout, increment.rows, self.table.read(), version_count, increment.note
            )

    def screen(self, pulls: DataFrame) -> DataFrame:
        """Return pulled records with a parseable version, adding `maybe_seen`, which is false only if definitely new."""
        versions = (
            extract_pulled_versions(pulls)
            .dropna(subset=INCIDENTS.version_key)
            .drop("pulled_at")
        )
        return self._layout().probe(versions, self.table.read(), "maybe_seen")

    def _layout(self) -> BloomLayout:
        return BloomLayout(INCIDENTS.version_key, self.table.notes["blocks"])

    def _rebuild(self, df: DataFrame, metadata: CommitMetadata) -> None:
        version_count = _approx_version_count(df)
        self._store(
            BloomLayout.for_values(INCIDENTS.version_key, version_count),
            df,
            None,
            version_count,
            metadata,
        )

    def _store(
        self,
        layout: BloomLayout,
        df: DataFrame,
        existing_filter: DataFrame | None,
        version_count: int,
        metadata: CommitMetadata,
    ) -> None:
        bloom_filter = layout.build(filter_versioned(df, INCIDENTS), existing_filter)
        self.table.replace(
            bloom_filter,
            {**metadata, "blocks": layout.blocks, "versions": version_count},
        )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count after a self-union, since an unmerged sketch's estimate depends on row order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def _approx_version_count(df: DataFrame) -> int:
    return df.agg(F.approx_count_distinct(F.xxhash64(*INCIDENTS.version_key))).first()[
        0
    ]
