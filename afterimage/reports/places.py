"""Location reports: district trends, block counts, hotspots and geocode changes."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterimage.functions.times import explode_date_range
from afterimage.incidents import (
    grid_cell_index,
    get_lake_versions,
    get_latest_incidents,
    has_coordinates,
)
from afterimage.operators.graphs import connected_components
from afterimage.operators.joins import lookup
from afterimage.operators.timeline import (
    Timeline,
    preceding_max,
    preceding_sum,
    previous_row,
)
from afterimage.storage import materialize

# 52 weeks, so that weekdays align in year-over-year comparisons.
_YEAR_DAYS = 364


def daily_counts(lake: DataFrame) -> DataFrame:
    """Count `incidents` by `district` and `day` of occurrence. Days without incidents are omitted."""
    incidents = get_latest_incidents(lake).dropna(subset=["date", "district"])
    return incidents.groupBy("district", F.to_date("date").alias("day")).agg(
        F.count("*").alias("incidents")
    )


def district_trend(lake: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return daily counts per district with rolling 7-day, 28-day and prior-year 28-day totals."""
    lookback_start = start_date - timedelta(days=_YEAR_DAYS + 27)
    # The date range bounds the size of each map. Rows outside it only keep their district in the output.
    map_entry = F.when(
        F.col("day").between(lookback_start, end_date), F.struct("day", "incidents")
    )
    counts_by_day = F.map_from_entries(F.collect_list(map_entry))
    districts = (
        daily_counts(lake).groupBy("district").agg(counts_by_day.alias("by_day"))
    )
    series = districts.select(
        "*", explode_date_range(lookback_start, end_date).alias("day")
    ).select(
        "district",
        "day",
        F.coalesce(F.try_element_at("by_day", "day"), F.lit(0)).alias("incidents"),
    )

    def rolling_sum(days: int, lag_days: int = 0) -> Column:
        window = (
            Window.partitionBy("district")
            .orderBy("day")
            .rowsBetween(1 - days - lag_days, -lag_days)
        )
        return F.sum("incidents").over(window)

    totals = {
        "last_7_days": rolling_sum(7),
        "last_28_days": rolling_sum(28),
        "year_ago_28_days": rolling_sum(28, _YEAR_DAYS),
    }
    return series.withColumns(totals).filter(F.col("day") >= start_date)


def top_blocks(lake: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` blocks by incident count per year and district, with their share of that total."""
    partition_cols = ["year", "district"]
    block_counts = (
        get_latest_incidents(lake)
        .dropna(subset=[*partition_cols, "block"])
        .groupBy(*partition_cols, "block")
        .agg(F.count("*").alias("incidents"), F.count_if("arrest").alias("arrests"))
    )
    # One row per block, so the number of blocks in the city bounds the window partition size.
    window = Window.partitionBy(*partition_cols)
    return block_counts.select(
        *partition_cols,
        F.row_number()
        .over(window.orderBy(F.desc("incidents"), "block"))
        .alias("place"),
        "block",
        "incidents",
        "arrests",
        (F.col("incidents") / F.sum("incidents").over(window)).alias("share"),
    ).filter(F.col("place") <= top_n)


def block_repeats(
    lake: DataFrame, lookback_days: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Count each incident's prior same-block incidents per lookback window, and add the previous one's timestamp.

    Incidents are added to a running sum when they occur and subtracted when the window expires.
    This is linear in the incidents per block, whereas a range frame or a self-join would be quadratic.
    """
    incidents = materialize(
        get_latest_incidents(lake).select("id", "block", "date").dropna()
    )
    count_cols = {days: f"prior_{days}_days" for days in lookback_days}
    # On timestamp ties, start events (days_after = 0) sort before expiries, making the lower bound inclusive.
    events = (
        incidents.groupBy("block", "date")
        .count()
        .withColumn("days_after", F.explode(F.lit([0, *lookback_days])))
        .withColumn("at", F.col("date") + F.make_dt_interval("days_after"))
    )
    is_start = F.col("days_after") == 0

    def count_delta(days: int) -> Column:
        return F.when(is_start, F.col("count")).when(
            F.col("days_after") == days, -F.col("count")
        )

    timeline = Timeline.fit(
        incidents.withColumnRenamed("date", "at"), ["block"], "at", ties=["days_after"]
    )
    counts = timeline.scan(
        events,
        previous_date=preceding_max(F.when(is_start, F.col("date"))),
        **{name: preceding_sum(count_delta(days)) for days, name in count_cols.items()},
    ).filter(is_start)
    return lookup(incidents, counts, ["block", "date"]).select(
        *incidents.columns, *count_cols.values(), "previous_date"
    )


def geocode_moves(lake: DataFrame) -> DataFrame:
    """Return revisions that changed coordinates, with the distance. Versions without coordinates are skipped."""
    timeline, versions = get_lake_versions(lake)
    x = F.col("x_coordinate")
    y = F.col("y_coordinate")
    geocoded = versions.filter((x != 0) & (y != 0))
    lagged = timeline.scan(
        geocoded,
        before=previous_row("updated_on", "x_coordinate", "y_coordinate", "district"),
    )
    old_x = F.col("before.x_coordinate")
    old_y = F.col("before.y_coordinate")
    return lagged.filter((x != old_x) | (y != old_y)).select(
        "id",
        "updated_on",
        F.col("before.updated_on").alias("previous_updated_on"),
        F.hypot(x.cast("double") - old_x, y.cast("double") - old_y).alias(
            "distance_feet"
        ),
        F.col("before.district").alias("old_district"),
        F.col("district").alias("new_district"),
    )


def hotspots(
    lake: DataFrame, cell_size_feet: int = 1000, density_factor: int = 2
) -> DataFrame:
    """Cluster dense grid cells that share an edge or a corner into hotspots.

    A cell is dense if it has at least `density_factor` times the mean count of the non-empty cells.
    Each hotspot is identified by its minimum (x, y) cell.
    """
    cell_cols = [
        grid_cell_index(f"{axis}_coordinate", cell_size_feet).alias(f"cell_{axis}")
        for axis in "xy"
    ]
    incidents = get_latest_incidents(lake).filter(has_coordinates())
    cells = materialize(
        incidents.groupBy(*cell_cols).agg(F.count("*").alias("incidents"))
    )
    num_cells, total = cells.agg(
        F.count("*"), F.coalesce(F.sum("incidents"), F.lit(0))
    ).first()

    def offset_cell(dx: int, dy: int) -> Column:
        return F.struct(
            (F.col("cell_x") + dx).alias("x"), (F.col("cell_y") + dy).alias("y")
        )

    dense = cells.filter(
        F.col("incidents") * num_cells >= density_factor * total
    ).withColumn("node", offset_cell(0, 0))
    neighbours = F.explode(
        F.array(
            offset_cell(0, 1), offset_cell(1, -1), offset_cell(1, 0), offset_cell(1, 1)
        )
    )
    edges = dense.select(F.col("node").alias("origin"), neighbours.alias("node")).join(
        dense, "node", "left_semi"
    )
    labelled = dense.join(connected_components(edges), "node", "left").withColumn(
        "hotspot", F.coalesce("component", "node")
    )
    hotspot_sizes = labelled.groupBy("hotspot").agg(
        F.count("*").alias("hotspot_cells"),
        F.sum("incidents").alias("hotspot_incidents"),
    )
    return lookup(labelled, hotspot_sizes, ["hotspot"]).select(
        "cell_x",
        "cell_y",
        "incidents",
        F.col("hotspot.x").alias("hotspot_x"),
        F.col("hotspot.y").alias("hotspot_y"),
        "hotspot_cells",
        "hotspot_incidents",
    )
