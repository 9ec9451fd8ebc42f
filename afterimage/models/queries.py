"""Named queries that each train a model on a data directory and return its predictions."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from afterimage.functions.flags import is_true
from afterimage.functions.times import timestamp_ntz_lit
from afterimage.incidents import get_latest_incidents, has_coordinates
from afterimage.models import anomalies, areas, forecast, outcomes, zones
from afterimage.reports.places import daily_counts
from afterimage.sources.catalog import Sandbox, read_dataset
from afterimage.storage import materialize

# The gap between these cutoffs ensures that every training outcome is known before the test period starts.
OUTCOMES_LEARNED_BEFORE = datetime(2023, 10, 1)
TESTED_FROM = datetime(2024, 1, 1)
FORECAST_FROM = date(2024, 4, 1)

# The city's bounding box in feet.
CITY_X = (500_000, 590_000)
CITY_Y = (2_400_000, 2_525_000)
ZONES = 16


def arrest_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of an arrest within 90 days for incidents first published in 2024 without one."""
    return _score_holdout(spark, data_dir, outcomes.arrest_examples, "gained_arrest")


def reclassification_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of an offence class change within 90 days for incidents first published in 2024."""
    return _score_holdout(
        spark, data_dir, outcomes.reclassification_examples, "reclassified"
    )


def community_area_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the community area of each incident that lacks one or was held out from training."""
    incidents = get_latest_incidents(
        read_dataset(spark, data_dir, "incident_lake")
    ).filter(has_coordinates())
    is_training = F.isnotnull("community_area") & is_true(
        F.col("date") < timestamp_ntz_lit(TESTED_FROM)
    )
    columns = [
        "id",
        "x_coordinate",
        "y_coordinate",
        "community_area",
        is_training.alias("teaches"),
    ]
    geocoded = materialize(incidents.select(*columns))
    predictions = areas.predict_areas(
        geocoded.filter(~F.col("teaches")),
        areas.build_area_lookup(geocoded.filter("teaches")),
    )
    return predictions.select("id", "community_area", "predicted_area")


def incident_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incidents within the city into sixteen zones and return each incident's zone and its centre."""
    incidents = get_latest_incidents(read_dataset(spark, data_dir, "incident_lake"))
    points = incidents.select(
        "id", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y")
    )
    city_points = materialize(
        points.filter(F.col("x").between(*CITY_X) & F.col("y").between(*CITY_Y))
    )
    return zones.assign_zones(
        city_points, zones.find_centres(city_points, ZONES)
    ).select("id", "zone", "centre_x", "centre_y")


def district_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual incident counts per district for the first four weeks of April 2024."""
    return forecast.backtest(
        materialize(daily_counts(read_dataset(spark, data_dir, "incident_lake"))),
        FORECAST_FROM,
    )


def unusual_revision_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every revision in the lake with its anomaly score, rank and main reason."""
    revisions = anomalies.extract_revision_features(
        read_dataset(spark, data_dir, "incident_lake")
    )
    return anomalies.score_revisions(
        revisions, anomalies.fit_surprisal_scores(revisions)
    )


def _score_holdout(
    spark: SparkSession,
    data_dir: str,
    find_examples: Callable[[DataFrame], DataFrame],
    outcome: str,
) -> DataFrame:
    sandbox = Sandbox(spark, data_dir)
    examples = materialize(find_examples(sandbox.read("flag_history")))
    model = outcomes.train(
        outcomes.filter_published_before(examples, OUTCOMES_LEARNED_BEFORE),
        sandbox.path("model"),
    )
    scored = outcomes.score(
        model, outcomes.filter_published_since(examples, TESTED_FROM)
    )
    renamed = scored.withColumnsRenamed(
        {"updated_on": "first_updated_on", "outcome": outcome}
    )
    return renamed.select("id", "first_updated_on", outcome, "probability")
