"""Imputation of community areas missing from the portal data, based on coordinates.

The model is a multi-resolution grid whose cell size doubles at each level. Each cell stores its most
common area, and a point is assigned the area of the finest populated cell that contains it. As a
result, boundaries are more precise where incidents are dense, model size scales with the map rather
than the incident count, and both training and prediction need only aggregations and equi-joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterimage.incidents import grid_cell_index
from afterimage.operators.joins import lookup

FINEST_CELL_FEET = 250

# At the last level, a single cell covers every possible point.
_LEVELS = (*range(10), 63)
_FINEST_CELL_KEY = ["_x", "_y"]
_CELL_KEY = ["level", "cell_x", "cell_y"]


def build_area_lookup(incidents: DataFrame) -> DataFrame:
    """Return the most common `area` per cell and level. Expects incidents with positive coordinates and an area."""
    area_counts = (
        _with_finest_grid_cells(incidents)
        .groupBy(*_FINEST_CELL_KEY, "community_area")
        .count()
    )
    totals = (
        _explode_grid_levels(area_counts)
        .groupBy(*_CELL_KEY, "community_area")
        .agg(F.sum("count").alias("votes"))
    )
    most_common_area = F.min_by(
        "community_area", F.struct(-F.col("votes"), "community_area")
    )
    return totals.groupBy(*_CELL_KEY).agg(most_common_area.alias("area"))


def predict_areas(incidents: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Add the `predicted_area` for each incident's coordinates; null only if `area_lookup` is empty."""
    with_cells = _with_finest_grid_cells(incidents)
    # Avoid broadcasting either side: Spark's size estimates ignore the rows added by exploding the levels.
    cell_predictions = (
        _explode_grid_levels(with_cells.select(*_FINEST_CELL_KEY).distinct())
        .transform(lookup, area_lookup.hint("merge"), _CELL_KEY)
        .groupBy(*_FINEST_CELL_KEY)
        .agg(F.min_by("area", "level").alias("predicted_area"))
    )
    return lookup(with_cells, cell_predictions, _FINEST_CELL_KEY, "left").select(
        *incidents.columns, "predicted_area"
    )


def _with_finest_grid_cells(incidents: DataFrame) -> DataFrame:
    return incidents.withColumns(
        {
            f"_{axis}": grid_cell_index(f"{axis}_coordinate", FINEST_CELL_FEET)
            for axis in "xy"
        }
    )


def _explode_grid_levels(cells: DataFrame) -> DataFrame:
    cell_indices = {
        f"cell_{axis}": F.call_function("shiftright", F.col(f"_{axis}"), F.col("level"))
        for axis in "xy"
    }
    return cells.withColumn("level", F.explode(F.lit(list(_LEVELS)))).withColumns(
        cell_indices
    )
