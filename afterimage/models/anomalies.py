"""Anomaly scoring and ranking of incident revisions for audit.

Each revision is described by its kind (what it changed) and a few other features, such as its age.
The model is the frequency of each kind, and of each feature value within that kind. A revision's
score is the surprisal of its kind in bits, plus each feature's surprisal in excess of the mean for
that kind. Age and distance are one-sided: only large values are anomalous.

Audits look for revisions that understate crime, so downgrades and withdrawn arrests score higher.
Repeated revisions of the same kind to one incident indicate a source fault and score lower.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afterimage.functions.compare import differing_fields
from afterimage.functions.flags import is_true
from afterimage.incidents import get_lake_versions, normalize_offence_class
from afterimage.operators.joins import lookup
from afterimage.operators.timeline import previous_row
from afterimage.schemas import CONTENT_COLUMNS
from afterimage.storage import materialize

FEATURES = ("kind", "class_change", "age", "distance", "time_of_day", "repeats")

# The city's offence classes, from most to least severe. The source tables do not define this order.
SEVERITY_ORDER = (
    "UNLAWFUL KILLING",
    "MUGGING",
    "FIRE SETTING",
    "AFFRAY",
    "BREAK-IN",
    "WEAPON CARRYING",
    "VEHICLE TAKING",
    "MENACING",
    "LARCENY",
    "SWINDLING",
    "FORGERY",
    "CONTRABAND",
    "PROPERTY DAMAGE",
    "ORDER BREACH",
    "UNLAWFUL ENTRY",
    "OBSTRUCTION",
    "DISORDER",
    "ILLEGAL DUMPING",
    "ILLICIT WAGERING",
    "UNLICENSED TRADE",
    "UNSORTED REPORT",
)
DOWNGRADE = "downgrade"
UPGRADE = "upgrade"
WITHDRAWN = "arrest withdrawn"
ADVERSE_BITS = 8.0

# Units of the features whose value is a bucket's upper bound.
_MAGNITUDE_UNITS = {"age": "days", "distance": "feet"}
_TIME_OF_DAY_LABELS = ["night", "morning", "afternoon", "evening"]


def extract_revision_features(
    lake: DataFrame, by_severity: Sequence[str] = SEVERITY_ORDER
) -> DataFrame:
    """Return every version after an incident's first, with its `changed_columns` and `FEATURES`.

    A change to or from a class missing from `by_severity` is neither a downgrade nor an upgrade.
    """
    timeline, versions = get_lake_versions(lake)
    revisions = (
        timeline.scan(versions, old=previous_row("updated_on", *CONTENT_COLUMNS))
        .filter(F.isnotnull("old"))
        .select("id", "updated_on", "old", F.struct(*CONTENT_COLUMNS).alias("new"))
        .withColumn("changed_columns", differing_fields("old", "new", CONTENT_COLUMNS))
    )
    restamp = F.when(F.size("changed_columns") == 0, "re-stamp")
    withdrawn = F.when(is_true("old.arrest") & ~is_true("new.arrest"), WITHDRAWN)
    old_class, new_class = (
        F.coalesce(normalize_offence_class(f"{side}.primary_type"), F.lit("?"))
        for side in ("old", "new")
    )
    old_rank, new_rank = (
        F.array_position(F.lit(list(by_severity)), name)
        for name in (old_class, new_class)
    )
    severity_change = F.when(old_rank < new_rank, DOWNGRADE).when(
        old_rank > new_rank, UPGRADE
    )
    has_coordinates = (
        F.least(
            "old.x_coordinate",
            "old.y_coordinate",
            "new.x_coordinate",
            "new.y_coordinate",
        )
        > 0
    )
    distance_feet = F.hypot(
        *[
            F.col(f"new.{axis}_coordinate").cast("double")
            - F.col(f"old.{axis}_coordinate")
            for axis in "xy"
        ]
    )
    features = {
        "kind": F.concat_ws(
            ", ",
            "changed_columns",
            restamp,
            withdrawn,
            F.when(old_rank * new_rank > 0, severity_change),
        ),
        "class_change": F.when(
            old_class != new_class, F.concat_ws(" to ", old_class, new_class)
        ).otherwise("none"),
        "age": _magnitude_bucket(
            F.datediff(F.to_date("updated_on"), F.to_date("new.date"))
        ),
        "distance": _magnitude_bucket(F.when(has_coordinates, distance_feet)),
        "time_of_day": F.get(
            F.lit(_TIME_OF_DAY_LABELS), (F.hour("updated_on") / 6).cast("int")
        ),
    }
    previous_updated_on = F.col("old.updated_on").alias("previous_updated_on")
    featurized = revisions.withColumns(features).select(
        "id", "updated_on", previous_updated_on, "changed_columns", *features
    )
    featurized = materialize(featurized)
    repeats = featurized.groupBy("id", "kind").agg(
        F.pow(2, F.floor(F.log2(F.count("*")))).alias("repeats")
    )
    return lookup(featurized, repeats, ["id", "kind"]).select(
        *featurized.columns, "repeats"
    )


def fit_surprisal_scores(revisions: DataFrame) -> DataFrame:
    """Compute `score`, `rank` and `reason` (kind and most anomalous feature) per observed feature combination.

    Combinations are weighted by distinct incidents rather than revisions, so a record that the source
    keeps republishing does not skew the baseline. The windows run over combinations, whose number is
    bounded by the features' low cardinality.
    """
    combinations = materialize(
        revisions.groupBy(*FEATURES).agg(
            F.count_distinct("id").alias("weight"), F.count("*").alias("revisions")
        )
    )

    def sum_weight(*features: str) -> Column:
        return F.sum("weight").over(Window.partitionBy(*features))

    def surprisal_bits(name: str) -> Column:
        if name not in _MAGNITUDE_UNITS:
            return F.log2(sum_weight("kind") / sum_weight("kind", name))
        # Rare kinds have too few revisions to estimate the tail, so also use the distribution over all revisions.
        tail_probabilities = [
            F.sum("weight").over(
                Window.partitionBy(*partition_cols).orderBy(F.desc(name))
            )
            / sum_weight(*partition_cols)
            for partition_cols in (["kind"], [])
        ]
        return -F.log2(F.least(*tail_probabilities))

    detail_features = FEATURES[1:-1]
    adverse_bits = F.when(
        F.col("kind").contains(DOWNGRADE) | F.col("kind").contains(WITHDRAWN),
        ADVERSE_BITS,
    ).otherwise(0)
    kind_bits = F.log2(sum_weight() / sum_weight("kind")) + adverse_bits
    raw_surprisal = combinations.withColumns(
        {
            "kind_bits": kind_bits,
            **{f"{name}_bits": surprisal_bits(name) for name in detail_features},
        }
    )

    def excess_over_mean(bits: Column) -> Column:
        # Subtract the kind's mean: each of the hundreds of class changes is rare, but not necessarily anomalous.
        mean_bits = F.sum(bits * F.col("weight")).over(
            Window.partitionBy("kind")
        ) / sum_weight("kind")
        return F.greatest(bits - mean_bits, F.lit(0.0))

    excess_surprisal = raw_surprisal.withColumns(
        {
            f"{name}_bits": excess_over_mean(F.col(f"{name}_bits"))
            for name in detail_features
        }
    )
    top_feature = F.greatest(
        *[
            F.struct(F.col(f"{name}_bits").alias("bits"), _describe_feature(name))
            for name in detail_features
        ]
    )
    total_bits = sum(F.col(f"{name}_bits") for name in ("kind", *detail_features))
    scored = excess_surprisal.select(
        *FEATURES,
        "revisions",
        F.round(total_bits - F.log2("repeats"), 3).alias("score"),
        F.concat_ws(
            "; ", "kind", F.when(top_feature["bits"] >= 1, top_feature["text"])
        ).alias("reason"),
    )
    score_counts = scored.groupBy("score").agg(F.sum("revisions").alias("tied"))
    higher_count = F.sum("tied").over(Window.orderBy(F.desc("score"))) - F.col("tied")
    ranks = score_counts.select("score", (higher_count + 1).alias("rank"))
    return scored.join(ranks, "score").select(*FEATURES, "score", "rank", "reason")


def score_revisions(revisions: DataFrame, surprisal_scores: DataFrame) -> DataFrame:
    """Add `score`, `rank` (1 is the most anomalous) and `reason`; all are null for unseen feature combinations."""
    return lookup(revisions, surprisal_scores, FEATURES, "left").drop(*FEATURES)


def _magnitude_bucket(amount: Column) -> Column:
    """Return the next power of four above `amount`, or 0 if it is null."""
    upper_bound = F.pow(4, F.floor(F.log2(F.greatest(amount, F.lit(1))) / 2) + 1)
    return F.when(amount.isNull(), 0.0).otherwise(upper_bound)


def _describe_feature(feature: str) -> Column:
    template = (
        f"{feature}: under %.0f {_MAGNITUDE_UNITS[feature]}"
        if feature in _MAGNITUDE_UNITS
        else f"{feature}: %s"
    )
    return F.format_string(template, feature).alias("text")
