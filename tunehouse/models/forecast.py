"""Forecast of next week's listens per hour and location, for capacity planning.

Individual locations are too noisy to fit their own weekly seasonality. The model estimates total
listens for each hour of the week, and each location's share of each hour of the day. Recent weeks
are weighted more heavily. Sparse estimates are shrunk towards simpler priors: an hour of the week towards
its weekday total times its hour-of-day share, and a location's hourly share towards its overall share.
"""

import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    floor,
    lit,
    map_from_entries,
    pmod,
    struct,
    try_divide,
    when,
)

from tunehouse.events import is_listen, get_timestamped_events
from tunehouse.functions.epoch import HOUR_MS, midnight_ms, period_index, to_timestamp
from tunehouse.functions.text import is_non_empty
from tunehouse.models import registry
from tunehouse.storage import Warehouse
from tunehouse.storage.scratch import materialize_with_metrics

MODEL = "hourly_load"

WEEK_HOURS = 7 * 24
HALF_LIFE_DAYS = 56

# Prior strengths: the listen count at which an estimate and its prior have equal weight. They are high
# because listens are correlated within sessions, so they carry less information than independent events.
_PATTERN_PRIOR_LISTENS = 2_000
_LOCATION_PRIOR_LISTENS = 2_000


def forecast_week(events: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Return 168 hourly forecast rows starting at ``cutoff`` for each location with earlier listens.

    ``forecast`` uses only events before the cutoff. ``actual`` is the count observed so far for that
    hour, and ``last_week`` is the count for the same hour seven days earlier.
    """
    # Hours are relative to the cutoff, so history is negative and the forecast horizon is 0 to 167.
    hour = period_index("ms", HOUR_MS) - midnight_ms(cutoff) // HOUR_MS
    listens = get_timestamped_events(
        events.filter(is_listen() & is_non_empty("location"))
    ).withColumn("hour", hour)
    is_past = col("hour") < 0
    day = floor(col("hour") / 24)
    counts, metrics = materialize_with_metrics(
        listens.filter(col("hour") < WEEK_HOURS).groupBy("location", "hour").count(),
        past_days=collect_set(when(is_past, day)),
    )
    past_days = np.array(metrics["past_days"], dtype=int)
    last_day = int(max(past_days, default=0))
    weight = when(
        is_past, col("count") * F.pow(2.0, (day - last_day) / HALF_LIFE_DAYS)
    ).otherwise(0.0)
    weighted = counts.withColumn("weight", weight)

    profile = np.zeros(WEEK_HOURS)
    for hour_of_week, total in (
        weighted.groupBy(pmod("hour", lit(WEEK_HOURS))).agg(F.sum("weight")).collect()
    ):
        profile[hour_of_week] = total
    profile = profile.reshape(7, 24)
    weekday_weights = np.bincount(
        past_days % 7, 2.0 ** ((past_days - last_day) / HALF_LIFE_DAYS), minlength=7
    )

    recent_entry = when(col("hour") >= -WEEK_HOURS, struct("hour", "count"))
    locations = (
        weighted.groupBy("location")
        .agg(
            array(
                *[expr(f"sum(IF(pmod(hour, 24) = {h}, weight, 0))") for h in range(24)]
            ).alias("by_hour"),
            F.sum("weight").alias("weight"),
            map_from_entries(collect_list(recent_entry)).alias("two_weeks"),
            bool_or(is_past).alias("is_known"),
        )
        .filter("is_known")
    )
    horizon = locations.withColumn(
        "hour", expr(f"explode(sequence(0L, {WEEK_HOURS - 1}L))")
    )
    return horizon.select(
        "location",
        to_timestamp(col("hour") * HOUR_MS + midnight_ms(cutoff)).alias("hour_start"),
        expr("coalesce(try_element_at(two_weeks, hour), 0) AS actual"),
        expr(
            f"coalesce(try_element_at(two_weeks, hour - {WEEK_HOURS}), 0) AS last_week"
        ),
        (
            _literal_array_element(
                _forecast_hourly_totals(profile, weekday_weights), col("hour")
            )
            * _location_share(profile)
        ).alias("forecast"),
    )


def evaluate(warehouse: Warehouse, forecast: DataFrame) -> dict:
    """Report the sum of squared errors of the forecast and the last-week baseline, per row and on hourly totals."""
    prediction_columns = ("forecast", "last_week")
    hourly_errors = forecast.groupBy("hour_start").agg(
        *[
            expr(f"sum(pow({column} - actual, 2)) AS {column}_by_row")
            for column in prediction_columns
        ],
        *[
            expr(f"pow(sum({column} - actual), 2) AS {column}_by_hour")
            for column in prediction_columns
        ],
    )
    total_errors = hourly_errors.agg(
        *[F.sum(name).alias(name) for name in hourly_errors.columns[1:]]
    )
    return registry.report_quality(warehouse, MODEL, total_errors.first().asDict())


def _forecast_hourly_totals(
    profile: np.ndarray, weekday_weights: np.ndarray
) -> np.ndarray:
    """Return the expected listens for each of the 168 hours, from weighted listens by weekday and hour."""
    if not profile.any():
        return profile.ravel()
    daily_mean = np.full(7, profile.sum() / weekday_weights.sum())
    daily_totals = np.divide(
        profile.sum(axis=1),
        weekday_weights,
        out=daily_mean,
        where=weekday_weights > 1e-6,
    )
    smoothed = (
        profile + 24 * _PATTERN_PRIOR_LISTENS * profile.sum(axis=0) / profile.sum()
    )
    return (
        daily_totals[:, None] * smoothed / smoothed.sum(axis=1, keepdims=True)
    ).ravel()


def _location_share(profile: np.ndarray) -> Column:
    hour_of_day = (col("hour") % 24).cast("int")
    overall_share = try_divide("weight", lit(float(profile.sum())))
    hourly_share = try_divide(
        col("by_hour")[hour_of_day],
        _literal_array_element(profile.sum(axis=0), hour_of_day),
    )
    hourly_weight = col("weight") / (col("weight") + _LOCATION_PRIOR_LISTENS)
    return (
        hourly_weight * coalesce(hourly_share, overall_share)
        + (1 - hourly_weight) * overall_share
    )


def _literal_array_element(values: np.ndarray, position: Column) -> Column:
    return expr(f"array({', '.join(f'{value!r}D' for value in values.tolist())})")[
        position.cast("int")
    ]
