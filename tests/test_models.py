"""Tests for the models on held-out data and small edge cases."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from afterimage.models import anomalies, areas, forecast, outcomes, queries, zones
from afterimage.schemas import FLAG_HISTORY, LAKE
from afterimage.sql import LATEST_INCIDENTS
from tests.support import assert_same_rows, ts, make_df, run_sql, sorted_tuples

POINTS_SCHEMA = "x long, y long"
LOCATIONS_SCHEMA = "x_coordinate long, y_coordinate long, community_area string"
DAILY_COUNTS_SCHEMA = "district string, day date, incidents long"
APRIL = date(2024, 4, 1)


def area_under_curve(labels: pd.Series, probabilities: pd.Series) -> float:
    num_positives = labels.sum()
    return (
        probabilities.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    ) / (num_positives * (~labels).sum())


def assert_converged(points: pd.DataFrame, expected_zones: int) -> float:
    """Assert that clustering converged and return the sum of squared errors.

    Zone IDs must be consecutive from zero, each point must be assigned to its nearest centroid,
    and each centroid must be close to the mean of its points.
    """
    centroids = points.groupby("zone")[["centre_x", "centre_y"]].first()
    assert list(centroids.index) == list(range(expected_zones))
    coords = points[["x", "y"]].to_numpy(float)
    squared_errors = ((coords - points[["centre_x", "centre_y"]].to_numpy()) ** 2).sum(
        axis=1
    )
    assert np.allclose(
        squared_errors,
        ((coords[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1),
    )
    recentred_sse = (
        (coords - points.groupby("zone")[["x", "y"]].transform("mean").to_numpy()) ** 2
    ).sum()
    assert recentred_sse >= 0.98 * squared_errors.sum()
    return squared_errors.sum()


@pytest.mark.parametrize(
    ("query", "outcome", "example", "shown_by", "least_area"),
    [
        (
            queries.arrest_outcome_model,
            "gained_arrest",
            "arrest IS NOT TRUE",
            "v.arrest",
            0.75,
        ),
        (
            queries.reclassification_risk_model,
            "reclassified",
            "true",
            "upper(trim(v.primary_type)) IS DISTINCT FROM upper(trim(f.primary_type))",
            0.70,
        ),
    ],
    ids=["arrest", "reclassification"],
)
def test_outcome_models_meet_auc_and_calibration_thresholds(
    spark, large_data_dir, query, outcome, example, shown_by, least_area
):
    scored = query(spark, large_data_dir).toArrow()
    labels_sql = f"""
        SELECT id, updated_on AS first_updated_on, EXISTS (
            SELECT 1 FROM flag_history v
            WHERE v.id = f.id AND v.updated_on <= f.updated_on + INTERVAL 90 DAY AND {shown_by}) AS {outcome}
        FROM (SELECT DISTINCT ON (id) * FROM flag_history ORDER BY id, updated_on) f
        WHERE updated_on >= '2024-01-01' AND {example}"""
    assert_same_rows(
        scored.drop_columns("probability"), run_sql(labels_sql, large_data_dir)
    )
    matured = scored.to_pandas().query("first_updated_on < '2024-03-21'")
    assert (
        len(matured) >= 1_000
        and area_under_curve(matured[outcome], matured.probability) >= least_area
    )
    assert abs(matured.probability.mean() - matured[outcome].mean()) <= 0.05


def test_label_horizon_upper_bound_is_inclusive(spark):
    first_updated_on = ts("2023-01-01")
    versions = [
        {
            "id": key,
            "updated_on": first_updated_on,
            "primary_type": "theft ",
            "arrest": key == 3,
        }
        for key in (1, 2, 3)
    ]
    versions += [
        {
            "id": 1,
            "updated_on": first_updated_on + outcomes.HORIZON,
            "arrest": True,
            "primary_type": "THEFT",
        },
        {
            "id": 2,
            "updated_on": first_updated_on + outcomes.HORIZON + timedelta(seconds=1),
            "arrest": True,
        },
        {"id": 3, "updated_on": first_updated_on + outcomes.HORIZON},
    ]
    history_df = make_df(spark, FLAG_HISTORY, versions * 2)
    assert sorted_tuples(outcomes.arrest_examples(history_df), "id", "outcome") == [
        (1, True),
        (2, False),
    ]
    assert sorted_tuples(
        outcomes.reclassification_examples(history_df), "id", "outcome"
    ) == [(1, False), (2, False), (3, True)]


def test_saved_model_scores_raw_records_with_unseen_and_null_values(spark, tmp_path):
    versions = [
        {"id": key, "updated_on": ts("2023-01-01"), "primary_type": "AB"[key % 2]}
        for key in range(100)
    ]
    versions += [
        {"id": key, "updated_on": ts("2023-01-02"), "arrest": True}
        for key in range(0, 100, 2)
    ]
    outcomes.train(
        outcomes.arrest_examples(make_df(spark, FLAG_HISTORY, versions)),
        str(tmp_path / "model"),
    )
    records_df = make_df(
        spark,
        LAKE,
        [
            {"id": key, "primary_type": primary_type}
            for key, primary_type in enumerate([" a", "B", "NEW", None])
        ],
    )
    scored_df = outcomes.score(PipelineModel.load(str(tmp_path / "model")), records_df)
    probabilities = [
        probability for _, probability in sorted_tuples(scored_df, "id", "probability")
    ]
    assert probabilities == pytest.approx([1, 0, 0.5, 0.5], abs=0.1)


def test_community_area_imputation_meets_accuracy_threshold(spark, large_data_dir):
    predictions = queries.community_area_imputation(spark, large_data_dir).toArrow()
    held_out_sql = f"""
        SELECT id, community_area FROM {LATEST_INCIDENTS}
        WHERE x_coordinate > 0 AND y_coordinate > 0
          AND (community_area IS NOT NULL AND date < '2024-01-01') IS NOT TRUE"""
    assert_same_rows(
        predictions.drop_columns("predicted_area"),
        run_sql(held_out_sql, large_data_dir),
    )
    labelled = predictions.to_pandas().dropna(subset="community_area")
    assert (
        predictions["predicted_area"].null_count == 0
        and (labelled.community_area == labelled.predicted_area).mean() >= 0.9
    )


def test_area_prediction_uses_nearest_neighbourhood_at_any_distance(spark):
    train_df = make_df(
        spark,
        LOCATIONS_SCHEMA,
        [(10, 10, "a"), (11, 10, "a"), (12, 10, "b"), (9_000, 9_000, "c")],
    )
    test_df = make_df(
        spark,
        LOCATIONS_SCHEMA,
        [(12, 10, "z"), (9_600, 9_600, None), (2**62, 2**62, None)],
    )
    predictions_df = areas.predict_areas(test_df, areas.build_area_lookup(train_df))
    assert [row[-1] for row in sorted_tuples(predictions_df)] == ["a", "c", "a"]
    assert (
        sorted_tuples(
            areas.predict_areas(test_df, areas.build_area_lookup(train_df.limit(0))),
            "predicted_area",
        )
        == [(None,)] * 3
    )


def test_incidents_cluster_into_sixteen_compact_zones(spark, large_data_dir):
    in_city_sql = f"""
        SELECT id, x_coordinate AS x, y_coordinate AS y FROM {LATEST_INCIDENTS}
        WHERE x_coordinate BETWEEN 500000 AND 590000 AND y_coordinate BETWEEN 2400000 AND 2525000"""
    points = run_sql(in_city_sql, large_data_dir).to_pandas()
    assignments = queries.incident_zones(spark, large_data_dir).toArrow().to_pandas()
    assert sorted(assignments.id) == sorted(points.id)
    sse = assert_converged(assignments.merge(points), expected_zones=16)
    assert sse <= 0.12 * (points[["x", "y"]].var(ddof=0).sum() * len(points))


@pytest.mark.parametrize(
    ("places", "expected_zones"),
    [
        ([(500_001, 7)] * 49 + [(500_004, 9), (3, 2_400_000)], 3),
        ([(x, 0) for x in range(6)] + [(90_000, 0)], 4),
    ],
    ids=["fewer points than zones", "points that share a grid cell"],
)
def test_clustering_returns_max_possible_non_empty_zones(spark, places, expected_zones):
    points_df = make_df(spark, POINTS_SCHEMA, places)
    assert_converged(
        zones.assign_zones(points_df, zones.find_centres(points_df, 4))
        .toArrow()
        .to_pandas(),
        expected_zones,
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_data_dir):
    daily_counts_sql = f"SELECT district, date::DATE AS day, count(*) AS n FROM {LATEST_INCIDENTS} GROUP BY ALL"
    counts = {
        (row["district"], row["day"]): row["n"]
        for row in run_sql(daily_counts_sql, large_data_dir).to_pylist()
    }
    rows = sorted_tuples(queries.district_volume_forecast(spark, large_data_dir))
    assert len(rows) == 28 * len(
        {district for district, day in counts if district and day and day < APRIL}
    )
    model_sse = baseline_sse = 0.0
    for district, day, actual, predicted in rows:
        assert actual == counts.get((district, day), 0) and predicted >= 0
        model_sse += (predicted - actual) ** 2
        baseline_sse += (
            counts.get(
                (district, APRIL + timedelta(days=(day - APRIL).days % 7 - 7)), 0
            )
            - actual
        ) ** 2
    assert model_sse < 0.75 * baseline_sse


def test_forecast_learns_weekly_and_yearly_seasonality_without_leakage(spark):
    def expected_volume(day: date) -> int:
        return int(
            10_000
            * (1 + 0.3 * np.sin(2 * np.pi * (day - APRIL).days / 365))
            * (2 if day.weekday() == 5 else 1)
        )

    train_rows = [
        ("1", day, expected_volume(day))
        for day in (APRIL - timedelta(days=days_ago) for days_ago in range(1, 450))
    ]
    predictions = sorted_tuples(
        forecast.forecast_districts(
            make_df(
                spark,
                DAILY_COUNTS_SCHEMA,
                [*train_rows, ("dormant", date(2001, 1, 1), 5)],
            ),
            APRIL,
        )
    )
    for district, day, predicted in predictions:
        assert predicted == pytest.approx(
            expected_volume(day) if district == "1" else 0, rel=0.02
        )
    with_future_df = make_df(
        spark,
        DAILY_COUNTS_SCHEMA,
        [*train_rows, ("1", APRIL, 10**9), ("later", APRIL, 1)],
    )
    assert (
        sorted_tuples(forecast.forecast_districts(with_future_df, APRIL))
        == predictions[:28]
    )


def test_withdrawn_arrest_and_late_downgrade_outrank_routine_and_hot_key_revisions(
    spark,
):
    def make_version(key: int, offset_days: float, **overrides) -> dict:
        timestamp = ts("2023-01-01 15:00") + timedelta(days=offset_days)
        return {
            "id": key,
            "date": ts("2023-01-01"),
            "updated_on": timestamp,
            "db_updated": timestamp,
            "primary_type": "A",
            **overrides,
        }

    withdrawn_id = 1_001
    downgraded_id = 1_002
    upgraded_id = 1_003
    hot_id = 1_004
    rows = [
        make_version(key, 0) for key in [*range(1, 201), downgraded_id, upgraded_id]
    ]
    rows += [make_version(key, 2, arrest=True) for key in range(1, 161)]
    rows += [
        make_version(key, 2, primary_type="GRAVE" if key % 4 else "LIGHT")
        for key in range(161, 201)
    ]
    rows += [make_version(withdrawn_id, 0, arrest=True), make_version(withdrawn_id, 2)]
    rows += [
        make_version(downgraded_id, 400, primary_type="LIGHT"),
        make_version(upgraded_id, 400, primary_type="GRAVE"),
    ]
    rows += [
        make_version(hot_id, 2 + step / 86_400, arrest=step % 2 == 0)
        for step in range(600)
    ]

    revisions_df = anomalies.extract_revision_features(
        make_df(spark, LAKE, rows), by_severity=["GRAVE", "A", "LIGHT"]
    )
    scored = (
        anomalies.score_revisions(
            revisions_df, anomalies.fit_surprisal_scores(revisions_df)
        )
        .toArrow()
        .to_pandas()
    )
    assert len(scored) == 200 + 3 + 599
    assert list(scored["rank"]) == list(
        scored.score.rank(method="min", ascending=False)
    )
    top_reasons = scored[scored["rank"] <= 2].set_index("id").reason.to_dict()
    assert top_reasons == {
        withdrawn_id: "arrest, arrest withdrawn",
        downgraded_id: "primary_type, downgrade; age: under 1024 days",
    }
