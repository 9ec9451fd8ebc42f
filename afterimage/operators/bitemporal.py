"""Bitemporal history: when each version was valid (valid time) and when that was known (system time).

A newly loaded version expires at the nearest later version known at that time, and shortens the
validity of the nearest earlier one. Each version therefore produces at most two rows, and the main
task is finding those neighbours. They are usually the adjacent versions; a search is needed only
where versions arrived out of order.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterimage.functions.times import EPOCH, timestamp_ntz_lit
from afterimage.operators.changes import deduplicate_versions, rows_of_keys
from afterimage.operators.intervals import validity_columns
from afterimage.operators.timeline import (
    Timeline,
    preceding_max,
    next_row,
    previous_row,
)
from afterimage.spec import HistorySpec
from afterimage.storage import materialize

KNOWN_FROM, KNOWN_TO = "known_from", "known_to"

# Maps each neighbour column to the one in the opposite direction.
_OPPOSITE_SIDE = {"_before": "_after", "_after": "_before"}


def build_bitemporal_history(
    df: DataFrame, spec: HistorySpec, loaded_at: str
) -> DataFrame:
    """Return each version as first loaded, with one row per expiry it had, known from `known_from` to `known_to`."""
    first_loads = deduplicate_versions(df, spec, [F.asc(loaded_at)])
    versions = materialize(
        first_loads.withColumn("_known", F.to_date(loaded_at)).drop(loaded_at)
    )
    neighbours = _with_known_neighbours(
        versions.select(*spec.version_key, "_known"), spec
    )

    own_interval = F.struct(
        F.col(spec.version).alias("start"), F.col("_after.stamp").alias("successor")
    )
    predecessor_interval = F.struct(
        F.col("_before.stamp").alias("start"), F.col(spec.version).alias("successor")
    )
    intervals = F.array_compact(
        F.array(
            own_interval,
            F.when(F.col("_before.known") < F.col("_known"), predecessor_interval),
        )
    )
    expiry_updates = neighbours.select(
        *spec.key, F.col("_known").alias(KNOWN_FROM), F.inline(intervals)
    )
    # A version gets at most one new expiry per day, so the number of days bounds the window size.
    next_known_from = F.lead(KNOWN_FROM).over(
        Window.partitionBy(*spec.version_key).orderBy(KNOWN_FROM)
    )
    periods = expiry_updates.withColumnRenamed("start", spec.version).select(
        *spec.version_key,
        validity_columns(F.col("successor"), spec)[spec.expiry].alias(spec.expiry),
        KNOWN_FROM,
        F.coalesce(F.date_sub(next_known_from, 1), F.lit(spec.open_end.date())).alias(
            KNOWN_TO
        ),
    )
    contents = versions.drop("_known")
    return contents.join(periods, spec.version_key).select(
        *contents.columns, spec.expiry, KNOWN_FROM, KNOWN_TO
    )


def as_known_on(
    history: DataFrame, spec: HistorySpec, valid_at: datetime, known_on: date
) -> DataFrame:
    """Return each key's version that was valid at `valid_at`, as known on the date `known_on`."""
    is_known = F.lit(known_on).between(F.col(KNOWN_FROM), F.col(KNOWN_TO))
    is_valid = timestamp_ntz_lit(valid_at).between(
        F.col(spec.version), F.col(spec.expiry)
    )
    return history.filter(is_known & is_valid).drop(spec.expiry, KNOWN_FROM, KNOWN_TO)


def _with_known_neighbours(versions: DataFrame, spec: HistorySpec) -> DataFrame:
    """Add `_before` and `_after`: the `stamp` and `known` of the nearest versions known by each row's load date."""
    neighbour_fields = [
        F.col(spec.version).alias("stamp"),
        F.col("_known").alias("known"),
    ]
    timeline = Timeline.fit(versions, spec.key, spec.version)
    adjacent = materialize(
        timeline.scan(
            versions,
            _before=previous_row(*neighbour_fields),
            _after=next_row(*neighbour_fields),
        )
    )
    arrived_later = {
        side: F.col(side)["known"] > F.col("_known") for side in _OPPOSITE_SIDE
    }

    # A search that skips later-arriving versions ends at a version whose near-side neighbour also arrived later.
    out_of_order = rows_of_keys(
        adjacent, adjacent.filter(arrived_later["_before"]), spec
    )
    search_roles = [
        F.when(
            condition,
            F.struct(F.lit(side).alias("_side"), F.lit(is_probe).alias("_asks")),
        )
        for side, near_side in _OPPOSITE_SIDE.items()
        for is_probe, condition in (
            (True, arrived_later[side]),
            (False, arrived_later[near_side]),
        )
    ]
    search_rows = out_of_order.select(
        *spec.version_key, "_known", F.inline(F.array_compact(F.array(*search_roles)))
    )
    matches = (
        _find_neighbour_candidates(search_rows, spec, F.struct(*neighbour_fields))
        .groupBy(*spec.version_key)
        .agg(
            *[
                F.max(F.when(F.col("_side") == side, F.col("_found"))).alias(
                    f"_found{side}"
                )
                for side in _OPPOSITE_SIDE
            ]
        )
    )
    nearest = {
        side: F.when(arrived_later[side], F.col(f"_found{side}.version")).otherwise(
            F.col(side)
        )
        for side in _OPPOSITE_SIDE
    }
    return adjacent.join(matches, spec.version_key, "left").withColumns(nearest)


def _find_neighbour_candidates(
    search_rows: DataFrame, spec: HistorySpec, version: Column
) -> DataFrame:
    """Return candidate neighbours (`_found`) for each probe row (`_asks`), drawn from the non-probe rows.

    The maximum candidate is the nearest version known by the probe's load date. One day number is
    less than another if, at exactly one bit, it has a 0 where the other has a 1 and all higher bits
    match. Rows are therefore grouped by bit position and prefix, then searched with a running maximum.
    """
    first_day, last_day = search_rows.agg(F.min("_known"), F.max("_known")).first()
    num_bits = ((last_day - first_day).days + 1).bit_length() if first_day else 1
    day_number = F.datediff("_known", F.lit(first_day).cast("date")) + F.col(
        "_asks"
    ).cast("int")
    high_bits = F.call_function("shiftright", day_number, F.col("_bit"))
    # Reverse the time axis when searching for later versions, so both directions scan preceding rows.
    reversed_time = timestamp_ntz_lit(EPOCH) - (
        F.col(spec.version) - timestamp_ntz_lit(EPOCH)
    )
    sort_time = F.when(F.col("_side") == "_before", F.col(spec.version)).otherwise(
        reversed_time
    )
    rows_by_bit = (
        search_rows.withColumn(
            "_bit", F.explode(F.sequence(F.lit(0), F.lit(num_bits - 1)))
        )
        .filter(high_bits % 2 == F.col("_asks").cast("int"))
        .withColumns({"_group": F.shiftright(high_bits, 1), "_time": sort_time})
    )
    candidate = F.when(~F.col("_asks"), F.struct("_time", version.alias("version")))
    timeline = Timeline.fit(
        rows_by_bit, [*spec.key, "_side", "_bit", "_group"], "_time", ties=["_offers"]
    )
    return timeline.scan(
        rows_by_bit.withColumn("_offers", ~F.col("_asks")),
        _found=preceding_max(candidate),
    ).filter("_asks")
