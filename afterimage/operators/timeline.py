"""Skew-tolerant window functions over the time-ordered rows of each key.

`Window.partitionBy(key)` sorts all rows of a key in one task, and a record that is stuck at the
source can account for a third of all versions. A `Timeline` splits such hot keys into time slices,
evaluates the window within each slice, and propagates state between slices through a summary table
with one row per slice. Results are exact regardless of the slice boundaries. This requires
materializing the hot-key rows once; all other keys use a regular window.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from afterimage.functions.flags import is_true
from afterimage.functions.times import epoch_micros
from afterimage.operators.changes import first_per_group
from afterimage.storage import materialize

# Keys with more rows than this setting are hot. If it is unset, a key is hot when it exceeds half an
# average shuffle partition and is large enough to justify a second pass. The number of hot keys is
# then bounded by the shuffle partition count rather than by a constant.
HOT_KEY_ROWS_SETTING = "spark.afterimage.hotKeyRows"
MIN_SLICE_ROWS = 50_000

# Each slice is sorted by a single task, so larger tables get more slices rather than larger ones.
MAX_SLICE_ROWS = 250_000

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowMeasure:
    """A per-key window calculation that can be evaluated across time slices.

    Attributes:
        value: The input expression, evaluated for each row.
        look: The window function, applied both to rows within a slice and to the slice summaries.
        summarize: Aggregates the values of one slice, given their sort key, to a single value.
        merge: Combines the within-slice result with the value carried from other slices, if any.
    """

    value: Column
    look: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


_Scan = Callable[[DataFrame, dict[str, WindowMeasure]], DataFrame]


def previous_row(*columns: Column | str) -> WindowMeasure:
    """Return a measure for the previous row's columns as a struct; null for a key's first row."""
    return WindowMeasure(
        F.struct(*columns),
        lambda value, window: F.lag(value).over(window),
        F.max_by,
        F.coalesce,
    )


def next_row(*columns: Column | str) -> WindowMeasure:
    """Return a measure for the next row's columns as a struct; null for a key's last row."""
    return WindowMeasure(
        F.struct(*columns),
        lambda value, window: F.lead(value).over(window),
        F.min_by,
        F.coalesce,
    )


def preceding_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum over all preceding rows; 0 for a key's first row."""
    return WindowMeasure(
        value,
        look=lambda values, window: F.coalesce(
            F.sum(values).over(_before(window)), F.lit(0)
        ),
        summarize=lambda values, _: F.sum(values),
        merge=lambda slice_sum, carry: slice_sum + F.coalesce(carry, F.lit(0)),
    )


def preceding_max(value: Column) -> WindowMeasure:
    """Return a measure for the non-null maximum over preceding rows. Pass a timestamp-first struct to forward-fill."""
    return WindowMeasure(
        value,
        look=lambda values, window: F.max(values).over(_before(window)),
        summarize=lambda values, _: F.max(values),
        merge=F.greatest,
    )


def overall_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum over all rows of the key."""
    return WindowMeasure(
        value,
        look=lambda values, window: F.sum(values).over(_unbounded_frame(window)),
        summarize=lambda values, _: F.sum(values),
        merge=lambda slice_sum, carry: F.coalesce(carry, slice_sum),
    )


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Timeline:
    """The row ordering within each key, with slice boundaries for hot keys.

    Input rows must be unique and non-null on `key`, `time` and `ties`.

    Attributes:
        ties: Tiebreaker columns for rows with the same timestamp.
        hot_keys: The skewed keys that are split into slices.
        cuts: The slice boundaries, in microseconds since the Unix epoch.
        crowded: Whether a single timestamp has more rows than the target slice size.
    """

    key: tuple[str, ...]
    time: str
    ties: tuple[str, ...] = ()
    hot_keys: tuple[tuple, ...] = ()
    cuts: tuple[float, ...] = ()
    crowded: bool = False

    @classmethod
    def fit(
        cls, df: DataFrame, key: Sequence[str], time: str, ties: Sequence[str] = ()
    ) -> "Timeline":
        """Detect hot keys and compute boundaries that split their rows into evenly sized slices.

        This eagerly reads the key and time columns, so fit on the stored table rather than an expensive
        derived DataFrame; the boundaries are valid for any subset of its rows.
        """
        key_counts, rows_per_slice = _hot_key_sizes(df, key)
        timeline = cls(tuple(key), time, tuple(ties), tuple(key_counts))
        if not key_counts:
            return timeline
        num_slices = math.ceil(
            sum(key_counts.values()) / min(rows_per_slice, MAX_SLICE_ROWS)
        )
        timestamps_df = df.filter(timeline._is_hot()).select(
            epoch_micros(F.col(time)).alias("at")
        )
        cuts = timestamps_df.approxQuantile(
            "at", [i / num_slices for i in range(1, num_slices)], 0.25 / num_slices
        )
        return replace(
            timeline, cuts=tuple(sorted(set(cuts))), crowded=len(set(cuts)) < len(cuts)
        )

    def distinct(self, df: DataFrame, order_by: Sequence[Column] = ()) -> DataFrame:
        """Deduplicate on `key`, `time` and `ties` in preparation for `scan`, `runs` or `bursts`.

        Keeps the first row by `order_by`, or an arbitrary one if it is empty. With `order_by`, or when
        one timestamp is heavily skewed, each task deduplicates before the shuffle. Otherwise, the
        occasional duplicates are dropped in the shuffle that the windows already require.
        """
        sort_cols = order_by or [F.col(self.time)]
        if order_by or self.crowded:
            return first_per_group(df, [*self.key, self.time, *self.ties], sort_cols)
        partitioned_df = self._sliced(df).repartition(*self._group())
        return first_per_group(
            partitioned_df, [*self._group(), self.time, *self.ties], sort_cols
        )

    def scan(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column for each measure."""
        return self._in_parts(df, lambda part_df, scan: scan(part_df, measures))

    def runs(
        self, df: DataFrame, value: Column, **measures: WindowMeasure
    ) -> DataFrame:
        """Return the first row of each run of consecutive rows with the same `value`.

        Adds `run_length`, `next_start` (null for a key's last run) and any `measures` over the runs.
        """
        one = F.lit(1)
        row_measures = {
            "_before": previous_row(value.alias("value")),
            "_from": preceding_sum(one),
            "_all": overall_sum(one),
        }
        is_start = F.isnull("_before") | ~value.eqNullSafe(F.col("_before.value"))
        run_measures = {"_after": next_row(self.time, "_from"), **measures}
        runs_df = self._in_parts(
            df,
            lambda part_df, scan: scan(
                scan(part_df, row_measures).filter(is_start), run_measures
            ),
        )
        run_cols = {
            "run_length": F.coalesce("_after._from", "_all") - F.col("_from"),
            "next_start": F.col("_after")[self.time],
        }
        return runs_df.withColumns(run_cols).drop(*row_measures, "_after")

    def bursts(
        self, df: DataFrame, gap: timedelta, end_col: str | None = None
    ) -> DataFrame:
        """Sessionize rows by adding `burst_start`; inactivity longer than `gap` starts a new burst.

        Rows are point events, or intervals from their timestamp to `end_col` if it is given.
        """
        time = F.col(self.time)
        end_measures = {"_reach": preceding_max(F.col(end_col or self.time))}
        start_time = F.when(
            F.isnull("_reach") | (time > F.col("_reach") + F.lit(gap)), time
        )
        start_measures = {"_opened": preceding_max(start_time)}
        bursts_df = self._in_parts(
            df, lambda part_df, scan: scan(scan(part_df, end_measures), start_measures)
        )
        return bursts_df.withColumn(
            "burst_start", F.coalesce(start_time, "_opened")
        ).drop("_reach", "_opened")

    def _is_hot(self) -> Column:
        """Build a hot-key predicate per key column to allow Parquet pushdown. Matching a few extra keys is harmless."""
        return reduce(
            and_,
            [
                F.col(name).isin(*set(values))
                for name, values in zip(self.key, zip(*self.hot_keys))
            ],
        )

    def _group(self) -> list[str]:
        return [*self.key, _SLICE] if self.cuts else list(self.key)

    def _sliced(self, df: DataFrame) -> DataFrame:
        if not self.cuts or _SLICE in df.columns:
            return df
        time_micros = (
            F.when(self._is_hot(), epoch_micros(F.col(self.time)))
            .otherwise(0)
            .cast("double")
        )
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf], inputCol="_at", outputCol=_SLICE
        )
        sliced_df = bucketizer.transform(df.withColumn("_at", time_micros))
        return sliced_df.withColumn(_SLICE, F.col(_SLICE).cast("int")).drop("_at")

    def _in_parts(
        self, df: DataFrame, transform: Callable[[DataFrame, _Scan], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to hot and regular keys separately, each with its own scan, and union the results."""
        if not self.cuts:
            return transform(df, self._scan_within)
        sliced_df = self._sliced(df)
        hot_df = transform(
            materialize(sliced_df.filter(self._is_hot())), self._scan_across
        )
        return (
            transform(sliced_df.filter(~is_true(self._is_hot())), self._scan_within)
            .unionByName(hot_df)
            .drop(_SLICE)
        )

    def _scan_within(
        self, df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        window = Window.partitionBy(*self._group()).orderBy(self.time, *self.ties)
        return df.withColumns(
            {
                name: measure.look(measure.value, window)
                for name, measure in measures.items()
            }
        )

    def _scan_across(
        self, df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        group_cols = self._group()
        sort_key = F.struct(self.time, *self.ties)
        # Rows of one key compress so well that adaptive query execution would coalesce all slices into one task.
        windowed_df = self._scan_within(
            df.repartitionById(len(self.cuts) + 1, _SLICE), measures
        )
        agg_exprs = [
            measure.summarize(measure.value, sort_key).alias(name)
            for name, measure in measures.items()
        ]
        summary_df = df.groupBy(*group_cols).agg(*agg_exprs)
        summary_window = Window.partitionBy(*self.key).orderBy(_SLICE)
        carry_exprs = [
            measure.look(F.col(name), summary_window).alias(name)
            for name, measure in measures.items()
        ]
        carry_df = materialize(
            summary_df.select(*group_cols, F.struct(*carry_exprs).alias("_carried"))
        )
        merged_cols = {
            name: measure.merge(F.col(name), F.col("_carried")[name])
            for name, measure in measures.items()
        }
        return (
            windowed_df.join(carry_df, group_cols, "left")
            .withColumns(merged_cols)
            .select(*windowed_df.columns)
        )


def _hot_key_sizes(df: DataFrame, key: Sequence[str]) -> tuple[dict[tuple, int], int]:
    """Return the row count of each hot key and the target number of rows per slice."""
    conf = df.sparkSession.conf
    counts_df = df.groupBy(*key).agg(F.count("*").alias("_rows"))
    if threshold := int(conf.get(HOT_KEY_ROWS_SETTING, "0")):
        return {
            tuple(row)[:-1]: row["_rows"]
            for row in counts_df.filter(F.col("_rows") > threshold).collect()
        }, threshold
    observation = Observation()
    max_hot_keys = 2 * int(conf.get("spark.sql.shuffle.partitions"))
    counts_df = counts_df.observe(observation, F.sum("_rows").alias("rows"))
    top_keys = (
        counts_df.filter(F.col("_rows") > MIN_SLICE_ROWS)
        .orderBy(F.desc("_rows"))
        .take(max_hot_keys)
    )
    rows_per_slice = max(
        MIN_SLICE_ROWS, observation.get["rows"] // max_hot_keys if top_keys else 0
    )
    return {
        tuple(row)[:-1]: row["_rows"]
        for row in top_keys
        if row["_rows"] > rows_per_slice
    }, rows_per_slice
