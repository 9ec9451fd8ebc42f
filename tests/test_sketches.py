"""Test sketch-based estimates against exact results."""

import math
from datetime import timedelta

from pyspark.sql import functions as F

from afterimage.audits import queries, sketches
from afterimage.audits.sql import PULLED_VERSIONS
from afterimage.schemas import LAKE, PULLS
from afterimage.sources.tables import Table
from tests.support import assert_same_rows, ts, make_df, pulled, run_sql, sorted_tuples

VALID_ROWS_SQL = """(SELECT *, date_trunc('month', db_updated)::DATE AS load_month FROM incident_lake
             WHERE id <> 0 AND updated_on IS NOT NULL)"""


def make_lake_rows(spark, ids, loaded_at: str):
    return make_df(
        spark,
        LAKE,
        [
            {"id": key, "updated_on": ts("2024-01-01"), "db_updated": ts(loaded_at)}
            for key in ids
        ],
    )


def test_distinct_counts_are_within_five_percent(spark, large_data_dir):
    exact_sql = f"""
        SELECT load_month, count(*), count(DISTINCT id), count(DISTINCT (id, updated_on)),
               (SELECT count(DISTINCT id) FROM {VALID_ROWS_SQL} e WHERE e.load_month <= l.load_month)
        FROM {VALID_ROWS_SQL} l GROUP BY load_month ORDER BY load_month"""
    actual = sorted_tuples(queries.approx_distinct_by_load_month(spark, large_data_dir))
    for estimates, row in zip(
        actual, run_sql(exact_sql, large_data_dir).to_pylist(), strict=True
    ):
        expected = tuple(row.values())
        assert estimates[:2] == expected[:2]
        assert all(
            abs(estimate - exact) <= 0.05 * exact
            for estimate, exact in zip(estimates[2:], expected[2:], strict=True)
        )


def test_distinct_estimates_ignore_duplicates_and_row_order(spark, tmp_path):
    timestamp = F.lit("2024-01-01").cast("timestamp_ntz")
    df = spark.range(1, 40_000, numPartitions=1).withColumns(
        {"updated_on": timestamp, "db_updated": timestamp}
    )

    def compute_estimates(name, input_df):
        lake = Table(spark, str(tmp_path / name))
        sketch_table = Table(spark, str(tmp_path / f"{name}_sketches"))
        lake.append(input_df)
        sketches.update_month_sketches(lake, sketch_table)
        return sorted_tuples(
            sketches.estimate_distinct_by_month(sketch_table.read()).drop("lake_rows")
        )

    assert compute_estimates("plain", df) == compute_estimates(
        "repeated", df.union(df).repartition(5)
    )


def test_month_sketches_update_incrementally(spark, tmp_path):
    lake = Table(spark, str(tmp_path / "lake"))
    sketch_table = Table(spark, str(tmp_path / "sketches"))
    for ids, loaded_at in [
        (range(1, 31), "2024-01-02"),
        (range(21, 41), "2024-01-03"),
        (range(36, 46), "2024-02-01"),
    ]:
        lake.append(make_lake_rows(spark, ids, loaded_at))
        sketches.update_month_sketches(lake, sketch_table)
    sketches.update_month_sketches(lake, sketch_table)
    months = sorted_tuples(sketches.estimate_distinct_by_month(sketch_table.read()))
    assert [row[1:] for row in months] == [(50, 40, 40, 40), (10, 10, 10, 45)]


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, large_data_dir):
    exact_sql = f"""
        SELECT load_month, list(lag ORDER BY lag) AS lags
        FROM (SELECT min(load_month) AS load_month, floor(epoch(min(db_updated) - updated_on))::BIGINT AS lag
              FROM {VALID_ROWS_SQL} GROUP BY id, updated_on)
        GROUP BY load_month ORDER BY load_month"""
    actual = sorted_tuples(queries.approx_load_lag_quantiles(spark, large_data_dir))
    for (month, count, *estimates), row in zip(
        actual, run_sql(exact_sql, large_data_dir).to_pylist(), strict=True
    ):
        assert (month, count) == (row["load_month"], len(row["lags"]))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            low = math.floor((quantile - 0.005) * count)
            high = min(math.ceil((quantile + 0.005) * count), count - 1)
            assert row["lags"][low - 1] <= estimate <= row["lags"][high]


def test_negative_lag_is_floored_to_whole_seconds(spark):
    early_df = make_lake_rows(
        spark, [1], (ts("2024-01-01") - timedelta(microseconds=1)).isoformat()
    )
    assert sorted_tuples(
        sketches.compute_load_lag_quantiles(early_df), "p50_seconds"
    ) == [(-1,)]


def test_heavy_hitters_include_all_values_above_one_percent(spark, large_data_dir):
    exact_sql = """
        SELECT column_name, value, count(*) AS n, count(*) / (SELECT count(*) FROM incident_lake) AS share
        FROM (UNPIVOT (SELECT id::VARCHAR AS id, block, strftime(updated_on, '%Y-%m-%d %H:%M:%S') AS updated_on
                       FROM incident_lake) ON id, block, updated_on INTO NAME column_name VALUE value)
        GROUP BY column_name, value HAVING share >= 0.005"""
    expected = {
        (row["column_name"], row["value"]): row
        for row in run_sql(exact_sql, large_data_dir).to_pylist()
    }
    actual = {
        (name, value): count
        for name, value, count in sorted_tuples(
            queries.approx_heavy_keys(spark, large_data_dir)
        )
    }
    assert (
        {key for key, row in expected.items() if row["share"] >= 0.01}
        <= actual.keys()
        <= expected.keys()
    )
    assert {name for name, _ in actual} == {"id", "block", "updated_on"}
    assert all(
        abs(count / expected[key]["n"] - 1) * expected[key]["share"] <= 0.005
        for key, count in actual.items()
    )


def test_heavy_hitters_are_found_across_high_cardinality_partitions(spark):
    df = spark.range(400_000, numPartitions=12).select(
        F.when(F.col("id") % 100 < 50, F.col("id") % 100)
        .otherwise(F.col("id") + 100)
        .alias("id"),
        F.when(F.col("id") < 4_000, "only in the first split").alias("block"),
        (
            F.lit("2024-01-01").cast("timestamp_ntz")
            + F.make_dt_interval(secs=F.col("id") / 1_000_000)
        ).alias("updated_on"),
    )
    actual = {
        (name, value): count
        for name, value, count in sorted_tuples(sketches.find_heavy_hitters(df))
    }
    expected = {("id", str(key)): 4_000 for key in range(50)}
    expected |= {
        ("block", "only in the first split"): 4_000,
        ("updated_on", "2024-01-01 00:00:00"): 400_000,
    }
    assert actual.keys() == expected.keys() and all(
        abs(actual[key] - expected[key]) <= 400 for key in actual
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(
    spark, large_data_dir
):
    expected = run_sql(
        f"""SELECT record_no, id, updated_on,
                   EXISTS (SELECT 1 FROM incident_lake l WHERE l.id = p.id AND l.updated_on = p.updated_on) AS seen
            FROM {PULLED_VERSIONS} p WHERE id IS NOT NULL AND updated_on IS NOT NULL""",
        large_data_dir,
    )
    actual = queries.seen_version_prefilter(spark, large_data_dir).toArrow()
    assert_same_rows(actual.drop_columns("maybe_seen"), expected.drop_columns("seen"))
    maybe_seen = {
        (row["id"], row["updated_on"])
        for row in actual.to_pylist()
        if row["maybe_seen"]
    }
    seen, unseen = (
        {
            (row["id"], row["updated_on"])
            for row in expected.to_pylist()
            if row["seen"] == is_seen
        }
        for is_seen in (True, False)
    )
    assert (
        seen and seen <= maybe_seen and len(maybe_seen & unseen) <= 0.01 * len(unseen)
    )


def test_bloom_filter_resizes_only_when_capacity_is_exceeded(spark, tmp_path):
    lake = Table(spark, str(tmp_path / "lake"))
    bloom_filter = sketches.VersionBloomFilter(spark, str(tmp_path / "filter"))
    block_counts = []
    for ids in (range(600), range(600, 700), range(700, 2_000)):
        lake.append(make_lake_rows(spark, ids, "2024-01-02"))
        bloom_filter.update(lake)
        block_counts.append(bloom_filter.table.notes["blocks"])
        pulls = pulled(
            "2024-01-03",
            0,
            *[{"id": key, "updated_on": "2024-01-01"} for key in range(3_000)],
        )
        maybe_seen = {
            key
            for (key,) in sorted_tuples(
                bloom_filter.screen(make_df(spark, PULLS, pulls)).filter("maybe_seen"),
                "id",
            )
        }
        assert maybe_seen >= set(range(ids.stop)) and len(maybe_seen) <= ids.stop + 20
    assert block_counts[0] == block_counts[1] < block_counts[2]
