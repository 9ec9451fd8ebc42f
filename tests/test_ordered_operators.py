"""Check timelines, the as-of join and the graph operators against brute-force results."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from afterimage.operators import timeline as timelines
from afterimage.operators.graphs import connected_components, follow_pointers
from afterimage.operators.intervals import as_of_join
from afterimage.operators.timeline import (
    Timeline,
    preceding_max,
    preceding_sum,
    next_row,
    overall_sum,
    previous_row,
)
from afterimage.spec import HistorySpec
from tests.support import ts, make_df, settings, sorted_tuples

EVENTS_SCHEMA = "key string, time timestamp_ntz, value long"


def timestamp_at_offset(microseconds: int) -> datetime:
    return ts("1969-12-31 23:59:59.9999") + timedelta(microseconds=microseconds)


@pytest.fixture(scope="module")
def events() -> dict[str, list[tuple]]:
    rng = random.Random(3)
    row_counts = {"hot": 300, "warm": 45, "cold": 12, "single": 1}
    return {
        key: [
            (key, timestamp_at_offset(offset), rng.choice([None, 1, 1, 1, 5]))
            for offset in sorted(rng.sample(range(900), num_rows))
        ]
        for key, num_rows in row_counts.items()
    }


@pytest.fixture(params=["20", "1000"], ids=["sliced", "whole"])
def either_path(request, spark):
    with settings(spark, {timelines.HOT_KEY_ROWS_SETTING: request.param}):
        yield


@pytest.fixture
def fitted(spark, events, either_path):
    df = make_df(
        spark, EVENTS_SCHEMA, [row for key_rows in events.values() for row in key_rows]
    )
    return Timeline.fit(df, ["key"], "time"), df


def test_scan_matches_standard_window_semantics(events, fitted):
    timeline, df = fitted
    value_col = F.col("value")
    result_df = timeline.scan(
        df,
        before=previous_row("value"),
        after=next_row("value"),
        sum_so_far=preceding_sum(value_col),
        max_so_far=preceding_max(value_col),
        size=overall_sum(F.lit(1)),
    )
    expected = []
    for key_rows in events.values():
        for i, row in enumerate(key_rows):
            preceding_values = [prev_row[2] for prev_row in key_rows[:i] if prev_row[2]]
            neighbours = [
                key_rows[j][2:] if 0 <= j < len(key_rows) else None
                for j in (i - 1, i + 1)
            ]
            expected.append(
                (
                    *row,
                    *neighbours,
                    sum(preceding_values),
                    max(preceding_values, default=None),
                    len(key_rows),
                )
            )
    assert sorted_tuples(result_df) == sorted(expected)


def test_runs_span_slice_boundaries(events, fitted):
    timeline, df = fitted
    expected = []
    for key_rows in events.values():
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[2])]
        next_starts = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (*run[0], len(run), next_start)
            for run, next_start in zip(runs, next_starts, strict=True)
        ]
    assert sorted_tuples(timeline.runs(df, F.col("value"))) == sorted(expected)


def test_bursts_span_slice_boundaries(events, fitted):
    timeline, df = fitted
    max_gap, expected = timedelta(microseconds=9), []
    for key_rows in events.values():
        burst_start = key_rows[0][1]
        for prev_row, row in zip([key_rows[0], *key_rows], key_rows):
            burst_start = row[1] if row[1] - prev_row[1] > max_gap else burst_start
            expected.append((*row, burst_start))
    assert sorted_tuples(timeline.bursts(df, max_gap)) == sorted(expected)


def test_hot_key_is_split_across_partitions(spark):
    skewed_df = spark.range(1_200_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5_000).alias("key"),
        (
            F.lit("2024-01-01").cast("timestamp_ntz")
            + F.make_dt_interval(secs=F.col("id"))
        ).alias("time"),
    )
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        result_df = Timeline.fit(skewed_df, ["key"], "time").scan(
            skewed_df, place=preceding_sum(F.lit(1))
        )
        by_partition = result_df.groupBy(F.spark_partition_id())
        partition_stats = by_partition.agg(
            F.count("*").alias("rows"), F.max("place").alias("place")
        ).collect()
    assert max(stats.place for stats in partition_stats) == 399_999
    assert max(stats.rows for stats in partition_stats) < 130_000


def test_as_of_join_selects_latest_overlapping_interval(spark, either_path):
    rng = random.Random(5)
    spec = HistorySpec(key=("key",), version="start", expiry="end")
    durations = [-2, 0, 0, 1, 2, 3, 9, 30, 100]
    intervals = [
        (
            key,
            timestamp_at_offset(start),
            timestamp_at_offset(start + rng.choice(durations)),
            rng.random(),
        )
        for key, num_rows in {"hot": 150, **dict.fromkeys("abcdefgh", 6)}.items()
        for start in rng.sample(range(num_rows * 4), num_rows)
    ]
    intervals += [
        ("open", datetime.min, None, 0.0),
        ("open", timestamp_at_offset(3), timestamp_at_offset(4), 1.0),
        ("open", timestamp_at_offset(8), None, 2.0),
    ]
    lookups = [("hot", timestamp_at_offset(offset)) for offset in range(-2, 720)]
    lookups += [
        (key, timestamp_at_offset(offset))
        for key in [*"abcdefgh", "open", "unknown"]
        for offset in range(0, 39, 3)
    ]

    def find_version_as_of(key, time):
        matches = [
            (start, value)
            for interval_key, start, end, value in intervals
            if interval_key == key and start <= time <= (end or time)
        ]
        return max(matches, default=None)

    history_df = make_df(
        spark,
        "key string, start timestamp_ntz, end timestamp_ntz, value double",
        intervals * 2,
    )
    joined_df = as_of_join(
        make_df(spark, "key string, time timestamp_ntz", lookups),
        "time",
        history_df,
        spec,
        ["value"],
    )
    assert sorted_tuples(joined_df) == [
        (key, time, find_version_as_of(key, time)) for key, time in sorted(lookups)
    ]


def test_as_of_join_preserves_rows_with_duplicate_or_null_timestamps(spark):
    price_spec = HistorySpec(key=("shop", "item"), version="changed_at")
    schema = "shop string, item int, changed_at timestamp_ntz, valid_until timestamp_ntz, price int"
    history_df = make_df(spark, schema, [("a", 1, timestamp_at_offset(0), None, 5)])
    sales_rows = [
        (1, "a", 1, timestamp_at_offset(3)),
        (2, "a", 1, timestamp_at_offset(3)),
        (3, "a", 1, None),
        (4, None, 1, timestamp_at_offset(3)),
    ]
    sales_df = make_df(
        spark, "sale int, shop string, item int, sold_at timestamp_ntz", sales_rows
    )
    joined_df = as_of_join(sales_df, "sold_at", history_df, price_spec, ["price"])
    assert sorted_tuples(joined_df, "sale", "valid.price") == [
        (1, 5),
        (2, 5),
        (3, None),
        (4, None),
    ]


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(7).sample(range(1_000), 1_000)
    cycle = list(range(5_000, 5_009))
    edges = [
        *zip(chain, chain[1:]),
        *[(3_000, leaf) for leaf in range(2_000, 2_500)],
        *zip(cycle, cycle[1:] + cycle[:1]),
        (9_000, 9_000),
    ]
    expected = [(node, 0) for node in range(1, 1_000)] + [
        (node, 2_000) for node in [*range(2_001, 2_500), 3_000]
    ]
    expected += [(node, 5_000) for node in cycle[1:]]
    assert (
        sorted_tuples(connected_components(make_df(spark, "a long, b long", edges)))
        == expected
    )


def test_follow_pointers_returns_terminal_node_or_null_for_cycles(spark):
    pointers = {node: node + 1 for node in range(300)} | {
        400: 150,
        500: 501,
        501: 502,
        502: 500,
        503: 500,
        600: 600,
    }
    expected = [(node, 300, 300 - node) for node in range(300)] + [(400, 300, 151)]
    expected += [(node, None, None) for node in (500, 501, 502, 503, 600)]
    assert (
        sorted_tuples(
            follow_pointers(make_df(spark, "a long, b long", list(pointers.items())))
        )
        == expected
    )
