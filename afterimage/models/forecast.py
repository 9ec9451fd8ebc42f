"""Daily incident forecasts per district, modelled as level * seasonal factor * weekday factor.

- The level is the district's rate over the last four weeks, shrunk towards the rate implied by its
  long-run share of the city total. Districts with fewer incidents are shrunk more.
- The seasonal factor is the change in citywide volume over the same weeks a year earlier.
- The weekday factor is estimated citywide over the last 52 weeks.

Every ratio is smoothed with pseudocounts so that it stays near 1 when data is sparse.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RECENT_DAYS = 28
_YEAR_DAYS = 364
_SMOOTHING = 100.0


def forecast_districts(
    daily_counts: DataFrame, first_day: date, horizon_days: int = 28
) -> DataFrame:
    """Return a daily `forecast` per district for `horizon_days` days, using only counts before `first_day`.

    `daily_counts` holds `incidents` per `district` and `day`; days with no incidents may be omitted.
    """
    history = daily_counts.filter(F.col("day") < first_day).withColumn(
        "days_ago", F.datediff(F.lit(first_day), "day")
    )
    # Small enough to collect: one total per day for the last 56 weeks.
    in_lookback = history.filter(F.col("days_ago") <= _YEAR_DAYS + _RECENT_DAYS)
    city_counts = dict(in_lookback.groupBy("days_ago").sum("incidents").collect())

    def trailing_sum(days: int) -> Column:
        return F.sum(F.when(F.col("days_ago") <= days, F.col("incidents")).otherwise(0))

    expected = trailing_sum(_YEAR_DAYS) * (
        _sum_daily_counts(city_counts, 1, _RECENT_DAYS)
        / max(_sum_daily_counts(city_counts, 1, _YEAR_DAYS), 1)
    )
    level = (
        expected
        * (trailing_sum(_RECENT_DAYS) + _SMOOTHING)
        / (expected + _SMOOTHING)
        / _RECENT_DAYS
    )
    factors = [
        _seasonal_factor(city_counts, days_ahead)
        * _weekday_factor(city_counts, days_ahead)
        for days_ahead in range(horizon_days)
    ]
    return (
        history.groupBy("district")
        .agg(level.alias("level"))
        .select("*", F.posexplode(F.lit(factors)).alias("ahead", "factor"))
        .select(
            "district",
            F.date_add(F.lit(first_day), "ahead").alias("day"),
            (F.col("level") * F.col("factor")).alias("forecast"),
        )
    )


def backtest(
    daily_counts: DataFrame, first_day: date, horizon_days: int = 28
) -> DataFrame:
    """Return the forecast joined with the `actual` counts for the same days."""
    joined = forecast_districts(daily_counts, first_day, horizon_days).join(
        daily_counts, ["district", "day"], "left"
    )
    return joined.select(
        "district", "day", F.coalesce("incidents", F.lit(0)).alias("actual"), "forecast"
    )


def _sum_daily_counts(
    city_counts: Mapping[int, int], min_days_ago: int, max_days_ago: int, step: int = 1
) -> int:
    return sum(
        city_counts.get(days_ago, 0)
        for days_ago in range(min_days_ago, max_days_ago + 1, step)
    )


def _seasonal_factor(city_counts: Mapping[int, int], days_ahead: int) -> float:
    """Return last year's ratio of the four weeks around the forecast day to the four before the forecast start."""
    baseline = _sum_daily_counts(city_counts, _YEAR_DAYS + 1, _YEAR_DAYS + _RECENT_DAYS)
    if baseline < _sum_daily_counts(city_counts, 1, _RECENT_DAYS) / 2:
        # Data collection was still ramping up a year ago; do not treat that growth as seasonality.
        return 1.0
    min_days_ago = _YEAR_DAYS - days_ahead - _RECENT_DAYS // 2 + 1
    return (
        _sum_daily_counts(city_counts, min_days_ago, min_days_ago + _RECENT_DAYS - 1)
        + _SMOOTHING
    ) / (baseline + _SMOOTHING)


def _weekday_factor(city_counts: Mapping[int, int], days_ahead: int) -> float:
    weekday_total = _sum_daily_counts(
        city_counts, 7 - days_ahead % 7, _YEAR_DAYS, step=7
    )
    return (7 * weekday_total + _SMOOTHING) / (
        _sum_daily_counts(city_counts, 1, _YEAR_DAYS) + _SMOOTHING
    )
