"""Tests for the merge operators on a non-incident table with a composite key and custom column names."""

from datetime import date, timedelta
from functools import reduce
from itertools import batched

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterimage.operators import changes, merges
from afterimage.operators.conform import SchemaMismatchError
from afterimage.operators.merges import Expire
from afterimage.spec import HistorySpec
from tests.support import ts, make_df, sorted_tuples

SPEC = HistorySpec(
    key=("shop", "item"),
    version="stamp",
    active="live",
    expiry="until",
    flag="sold",
    flag_date="sold_on",
)
RECORD = "shop string, item int, stamp timestamp_ntz, sold boolean"
INTERVAL_HISTORY_SCHEMA = f"{RECORD}, live boolean, until timestamp_ntz"
FLAG_HISTORY_SCHEMA = f"{RECORD}, sold_on date, live boolean"


def day(offset: int):
    return ts("2020-08-31 10:00") + timedelta(days=offset)


BATCHES = [
    [(1, 1, False), (2, 1, True), (3, 1, False)],
    [(1, 2, True), (2, 1, True), (3, 0, True), (4, 2, False)],
    [(1, 3, True), (2, 3, False), (4, 2, True)],
]


def make_batch(spark, rows):
    return make_df(
        spark, RECORD, [("a", item, day(offset), sold) for item, offset, sold in rows]
    )


def load_all(spark, batches, expiry_policy):
    current, history = [], []
    for rows in batches:
        current = sorted_tuples(
            merges.upsert(
                make_df(spark, RECORD, current), make_batch(spark, rows), SPEC
            )
        )
        merged_df = merges.merge_interval_history(
            make_df(spark, INTERVAL_HISTORY_SCHEMA, history),
            make_df(spark, RECORD, current),
            SPEC,
            expiry_policy,
        )
        history = sorted_tuples(merged_df)
    return current, history


@pytest.mark.parametrize(
    ("expire", "first_successor"), [(Expire.ACTIVE, 2), (Expire.ALL_OLDER, 3)]
)
def test_incremental_loads_build_interval_history(spark, expire, first_successor):
    current, history = load_all(spark, BATCHES, expire)
    assert [row[1:] for row in history] == [
        (1, day(1), False, False, day(first_successor) - SPEC.gap),
        (1, day(2), True, False, day(3) - SPEC.gap),
        (1, day(3), True, True, SPEC.open_end),
        (2, day(1), True, False, day(3) - SPEC.gap),
        (2, day(3), False, True, SPEC.open_end),
        (3, day(1), False, True, SPEC.open_end),
        (4, day(2), False, True, SPEC.open_end),
    ]
    assert current == [row[:4] for row in history if row[4]]


@pytest.mark.parametrize("pulls_at_a_time", [1, 3])
def test_flag_date_is_set_only_when_flag_becomes_true(spark, pulls_at_a_time):
    history = []
    for pulls in batched(enumerate(BATCHES), pulls_at_a_time):
        stored_df = make_df(spark, FLAG_HISTORY_SCHEMA, history)
        landed_df = reduce(
            DataFrame.union,
            [
                make_batch(spark, rows).withColumn("pull", F.lit(pull))
                for pull, rows in pulls
            ],
        )
        versions_df = merges.build_flag_versions(
            changes.select_increasing_versions(landed_df, SPEC, "pull"),
            stored_df,
            SPEC,
            "pull",
        )
        revised_rows = sorted_tuples(
            merges.revise_flag_history(stored_df, versions_df, SPEC, "pull").rows
        )
        for pull, _ in pulls:
            patch = [row[:-1] for row in revised_rows if row[-1] == pull]
            history = sorted(
                [
                    row
                    for row in history
                    if not (row[5] and row[1] in {new_row[1] for new_row in patch})
                ]
                + patch
            )
    assert [row[1:] for row in history] == [
        (1, day(1), False, None, False),
        (1, day(2), True, date(2020, 9, 2), False),
        (1, day(3), True, None, True),
        (2, day(1), True, date(2020, 9, 1), False),
        (2, day(3), False, None, True),
        (3, day(1), False, None, True),
        (4, day(2), False, None, True),
    ]


def test_incoming_rows_are_classified_by_version_only(spark):
    stored_df = make_batch(spark, BATCHES[0] * 2)
    incoming_df = make_batch(spark, BATCHES[1])
    change_classes = sorted_tuples(
        changes.classify_changes(incoming_df, stored_df, SPEC),
        "item",
        changes.CHANGE_CLASS,
    )
    assert change_classes == [
        (1, "changed"),
        (2, "ignored"),
        (3, "ignored"),
        (4, "new"),
    ]
    assert sorted_tuples(
        changes.changed_keys(incoming_df, stored_df, SPEC), "item"
    ) == [(1,)]
    assert sorted_tuples(changes.new_keys(incoming_df, stored_df, SPEC), "item") == [
        (4,)
    ]
    assert sorted_tuples(
        changes.missing_versions(incoming_df, stored_df, SPEC), "item"
    ) == [(1,), (3,), (4,)]
    assert sorted_tuples(
        changes.select_new_or_changed(incoming_df.union(incoming_df), stored_df, SPEC),
        "item",
    ) == [(1,), (1,), (4,), (4,)]


def test_lookback_window_includes_midnight_lower_bound(spark):
    timestamps = [ts("2020-08-31 23:59:59"), ts("2020-09-01"), ts("2031-01-01"), None]
    df = make_df(
        spark,
        RECORD,
        [("a", item, timestamp, None) for item, timestamp in enumerate(timestamps)],
    )
    assert sorted_tuples(
        changes.filter_within_lookback(df, SPEC, date(2020, 9, 3), 2), "item"
    ) == [(1,), (2,)]


def test_two_step_merge_and_patch_match_full_merge(spark):
    history_df = make_df(
        spark, INTERVAL_HISTORY_SCHEMA, load_all(spark, BATCHES[:1], Expire.ACTIVE)[1]
    )
    current_df = make_batch(
        spark, [(1, 2, True), (2, 1, True), (3, 0, True), (4, 2, None)]
    )
    expected = sorted_tuples(
        merges.merge_interval_history(history_df, current_df, SPEC)
    )
    intermediate_df = merges.expire_and_add_keys(history_df, current_df, SPEC)
    assert (
        sorted_tuples(merges.insert_missing_versions(intermediate_df, current_df, SPEC))
        == expected
    )
    assert (
        sorted_tuples(merges.revise_interval_history(history_df, current_df, SPEC).rows)
        == expected
    )


def test_upsert_overwrites_values_with_nulls_from_newer_row(spark):
    merged_df = merges.upsert(
        make_batch(spark, [(1, 1, True)]),
        make_batch(spark, [(1, 2, None)]).withColumn("extra", F.lit(1)),
        SPEC,
    )
    assert sorted_tuples(merged_df) == [("a", 1, day(2), None)]


def test_deactivate_keys_updates_only_matching_keys(spark):
    history_df = make_df(
        spark,
        FLAG_HISTORY_SCHEMA,
        [("a", 1, day(1), True, None, True), ("b", 1, day(1), True, None, None)],
    )
    assert sorted_tuples(
        merges.deactivate_keys(history_df, make_batch(spark, []), SPEC)
    ) == sorted_tuples(history_df)
    updated_df = merges.deactivate_keys(
        history_df, history_df.filter("shop = 'b'"), SPEC
    )
    assert sorted_tuples(updated_df, "shop", "live") == [("a", True), ("b", False)]


def test_invalid_merge_input_raises(spark):
    valid_df = make_batch(spark, [(1, 1, True)])
    with pytest.raises(SparkRuntimeException, match="null stamp"):
        merges.upsert(
            valid_df, make_df(spark, RECORD, [("a", 2, None, True)]), SPEC
        ).collect()
    with pytest.raises(SchemaMismatchError, match="sold"):
        merges.upsert(valid_df, valid_df.drop("sold"), SPEC)
    with pytest.raises(merges.DuplicateKeyError, match="2 times"):
        merges.require_unique_keys(
            make_batch(spark, [(1, 1, True), (1, 2, True)]), SPEC
        )
    assert merges.require_unique_keys(valid_df, SPEC) is valid_df


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 5), st.integers(0, 6)), min_size=4, max_size=12
        ),
        min_size=2,
        max_size=3,
    )
)
def test_history_invariants_hold_for_any_batch_sequence(spark, versions):
    batches = [
        [(item, offset, offset % 2 == 0) for item, offset in rows] for rows in versions
    ]
    current, history = load_all(spark, batches + batches[:1], Expire.ACTIVE)

    latest_offsets, expected_versions = {}, set()
    for rows in versions:
        for item, offset in rows:
            latest_offsets[item] = max(offset, latest_offsets.get(item, offset))
        expected_versions |= {
            (item, day(offset)) for item, offset in latest_offsets.items()
        }
    assert [row[1:3] for row in history] == sorted(expected_versions)
    assert [row[1:3] for row in current] == sorted(
        (item, day(offset)) for item, offset in latest_offsets.items()
    )
    assert current == [row[:4] for row in history if row[4]]
    for row, next_row in zip(history, [*history[1:], None], strict=True):
        assert row[5] == (
            next_row[2] - SPEC.gap
            if next_row and next_row[1] == row[1]
            else SPEC.open_end
        )
