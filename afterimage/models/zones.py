"""K-means clustering of incident locations into compact zones.

Initial centres are fitted on a grid of weighted cells whose size is independent of the incident
count. They are then refined against the original points until convergence.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterimage.storage import materialized

Centre = tuple[float, float]

# Number of grid cells along the longer side of the points' bounding box.
_GRID_CELLS = 256
# Centres have converged once moving them to their zone means would reduce the error by less than this fraction.
_CONVERGENCE_TOLERANCE = 0.005
# Error reductions below this many square feet per point are floating-point noise.
_EPSILON = 1e-9


def find_centres(points: DataFrame, num_zones: int, seed: int = 0) -> list[Centre]:
    """Return `num_zones` centres of non-empty clusters of `x`, `y`; fewer only if there are too few distinct points."""
    extent = points.agg(
        F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))
    ).first()[0]
    if extent is None:
        return []
    return _refine_centres(
        points,
        _fit_grid_centres(points, max(extent / _GRID_CELLS, 1), num_zones, seed),
        num_zones,
    )


def assign_zones(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Assign each point to its nearest centre, adding `zone`, `centre_x`, `centre_y` and `squared_distance`."""

    def build_candidate(zone: int, centre: Centre) -> Column:
        dx = F.col("x") - centre[0]
        dy = F.col("y") - centre[1]
        return F.struct(
            (dx * dx + dy * dy).alias("squared_distance"),
            F.lit(zone).alias("zone"),
            F.lit(centre[0]).alias("centre_x"),
            F.lit(centre[1]).alias("centre_y"),
        )

    if not centres:
        return assign_zones(points.limit(0), [(0.0, 0.0)])
    nearest = F.array_min(
        F.array(*[build_candidate(zone, centre) for zone, centre in enumerate(centres)])
    )
    return points.withColumn("_nearest", nearest).select(*points.columns, "_nearest.*")


def _fit_grid_centres(
    points: DataFrame, cell_size: float, num_zones: int, seed: int
) -> list[Centre]:
    grid = points.groupBy(
        F.floor(F.col("x") / cell_size), F.floor(F.col("y") / cell_size)
    ).agg(
        array_to_vector(F.array(F.avg("x"), F.avg("y"))).alias("features"),
        F.count("*").alias("weight"),
    )
    with materialized(grid) as cells:
        model = KMeans(
            k=num_zones, weightCol="weight", seed=seed, tol=cell_size, maxIter=30
        ).fit(cells)
    return [(float(x), float(y)) for x, y in model.clusterCenters()]


def _refine_centres(
    points: DataFrame, centres: list[Centre], num_zones: int
) -> list[Centre]:
    """Run Lloyd's algorithm on the points, reseeding empty or missing zones at the point farthest from its centre."""
    while True:
        assigned = assign_zones(points, centres)
        zone_stats = sorted(
            assigned.groupBy("zone")
            .agg(
                F.count("*").alias("points"),
                F.sum("squared_distance").alias("error"),
                F.avg(F.col("x") - F.col("centre_x")).alias("east"),
                F.avg(F.col("y") - F.col("centre_y")).alias("north"),
                F.bool_or(F.col("squared_distance") > _EPSILON).alias("spread"),
            )
            .collect()
        )
        total_error = sum(stats.error for stats in zone_stats)
        error_reduction = sum(
            stats.points * max(stats.east**2 + stats.north**2 - _EPSILON, 0)
            for stats in zone_stats
        )
        can_split = len(zone_stats) < num_zones and any(
            stats.spread for stats in zone_stats
        )
        if error_reduction <= _CONVERGENCE_TOLERANCE * total_error and not can_split:
            return [centres[stats.zone] for stats in zone_stats]
        centres = [
            (centres[stats.zone][0] + stats.east, centres[stats.zone][1] + stats.north)
            for stats in zone_stats
        ]
        if can_split:
            farthest_point = assigned.agg(
                F.max(F.struct("squared_distance", "x", "y"))
            ).first()[0]
            centres.append((float(farthest_point.x), float(farthest_point.y)))
