"""Point-in-time counts of keys per group at the end of each period."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterimage.operators.changes import first_per_group
from afterimage.spec import HistorySpec


def count_keys_by_period(
    versions: DataFrame,
    spec: HistorySpec,
    period: Column,
    periods: int,
    groups: Sequence[str],
    counts: Mapping[str, Column],
    from_start: DataFrame | None = None,
) -> DataFrame:
    """Count the keys matching each condition in `counts`, per group and `period` from 0 to `periods - 1`.

    Each key is represented by its latest version as of that period. Keys are never exploded across
    periods: a version emits +1 when it starts and -1 when it is superseded, and the counts are running
    sums of these deltas. The number of periods bounds the size of every window.

    Args:
        period: The period in which a version starts; negative for versions that predate the first period.
        from_start: Groups to report from period 0. Other groups appear once they first contain a key.
    """
    in_range = versions.withColumn("period", F.greatest(period, F.lit(0))).filter(
        F.col("period") < periods
    )
    latest_per_period = first_per_group(
        in_range, [*spec.key, "period"], [F.desc(spec.version)]
    )
    intervals = latest_per_period.withColumn(
        "until", F.lead("period").over(Window.partitionBy(*spec.key).orderBy("period"))
    )
    boundaries = F.array(
        F.struct(F.col("period").alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")),
    )
    deltas = (
        intervals.select("*", F.inline(boundaries))
        .filter(F.isnotnull("at"))
        .select(
            *groups,
            F.col("at").alias("period"),
            *[
                F.when(condition, F.col("sign")).otherwise(0).alias(name)
                for name, condition in counts.items()
            ],
        )
    )
    if from_start is not None:
        deltas = deltas.unionByName(
            from_start.withColumns(dict.fromkeys(["period", *counts], F.lit(0)))
        )

    net_deltas = deltas.groupBy(*groups, "period").agg(
        *[F.sum(name).alias(name) for name in counts]
    )
    group_window = Window.partitionBy(*groups).orderBy("period")
    running_totals = net_deltas.withColumns(
        {
            "until": F.lead("period", default=periods).over(group_window),
            **{name: F.sum(name).over(group_window) for name in counts},
        }
    )
    return running_totals.select(
        *groups,
        F.explode(F.sequence("period", F.col("until") - 1)).alias("period"),
        *counts,
    )
