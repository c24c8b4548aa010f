"""Forecast hourly plays for the coming weeks as weekly seasonality multiplied by a linear trend.

Plays are first aggregated by hour, and older weeks are down-weighted. Every window function below therefore
runs over one row per hour of the weeks that have plays, regardless of the size of the event log.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from playmart.functions.columns import ColumnOrName, as_column, floor_div, floor_to
from playmart.functions.epoch import HOUR_MS, midnight_ms, to_timestamp
from playmart.models.evaluation import ModelRun, mean_absolute_error
from playmart.scratch import materialize, materialize_with_metrics
from playmart.star.events import play_events

WEEK_HOURS = 168
# Exponential decay factor: the weight of a week relative to the following week.
WEEKLY_DECAY = 0.85
# A partially covered week is weighted by the fraction its plays span, raised to this power.
COVERAGE_POWER = 8
# Added to the variance of the week index to shrink the slope when there are only two or three weeks of history.
TREND_DAMPING = 0.5


def forecast_hourly_plays(
    events: DataFrame, cutoff: date, hours: int = 2 * WEEK_HOURS
) -> ModelRun:
    """Forecast hourly plays from the cutoff, alongside actuals. The seasonal naive baseline repeats the last week."""
    start_ms = midnight_ms(cutoff)
    last_week_plays = F.sum(when(col("week") == -1, col("plays"))).over(
        Window.partitionBy("hour_of_week")
    )
    predictions = (
        _hourly_series(events, start_ms, hours)
        .transform(_with_weight)
        .transform(_with_trend)
        .transform(_with_seasonality)
        .withColumn("baseline", last_week_plays)
        .filter("hour >= 0")
        .select(
            to_timestamp(col("hour") * HOUR_MS + start_ms).alias("hour_start"),
            zeroifnull(col("trend") * col("shape")).alias("forecast"),
            col("plays").alias("actual_plays"),
            "baseline",
        )
    )
    forecast, metrics = materialize_with_metrics(
        materialize,
        predictions,
        mean_absolute_error=mean_absolute_error("forecast", "actual_plays"),
        baseline_error=mean_absolute_error("baseline", "actual_plays"),
    )
    return ModelRun(forecast.drop("baseline"), metrics)


def _hourly_series(events: DataFrame, start_ms: int, hours: int) -> DataFrame:
    """Count `plays` per hour for the forecast horizon, the preceding week, and every earlier week that has plays.

    `hour` and `week` are relative to `start_ms`. Timestamps from reset clocks add only a week or two of rows,
    not the decades in between.
    """
    ts = col("ts")
    hourly_counts = materialize(
        play_events(events)
        .filter(ts < start_ms + hours * HOUR_MS)
        .groupBy(floor_div(ts - start_ms, HOUR_MS).alias("hour"))
        .agg(count("*").alias("plays"))
    )
    week_starts = (
        hourly_counts.filter(col("hour") < -WEEK_HOURS)
        .select(floor_to("hour", WEEK_HOURS).alias("first"))
        .distinct()
    )
    earlier_hours = week_starts.select(
        explode(sequence("first", col("first") + (WEEK_HOURS - 1)))
    )
    all_hours = (
        events.sparkSession.range(-WEEK_HOURS, hours).union(earlier_hours).toDF("hour")
    )
    calendar_columns = {
        "week": floor_div("hour", WEEK_HOURS),
        "hour_of_week": pmod("hour", lit(WEEK_HOURS)),
    }
    return (
        all_hours.join(hourly_counts, "hour", "left")
        .fillna(0)
        .withColumns(calendar_columns)
    )


def _with_weight(series: DataFrame) -> DataFrame:
    """Add a `weight` for each historical week, based on its age and how much of it the log covers.

    Otherwise the log's partial first week, or a week with only bad timestamps, would look like a low-traffic week.
    """
    week = col("week")
    active_hour = when(col("plays") > 0, col("hour"))
    week_window = Window.partitionBy(week)
    covered_hours = (
        zeroifnull(
            F.max(active_hour).over(week_window) - F.min(active_hour).over(week_window)
        )
        + 1
    )
    weight = (
        WEEKLY_DECAY ** (-1 - week) * (covered_hours / WEEK_HOURS) ** COVERAGE_POWER
    )
    return series.withColumn("weight", when(week < 0, weight))


def _with_trend(series: DataFrame) -> DataFrame:
    """Add `trend`: each week's volume under a linear fit, as a multiple of the average week."""
    offset = col("weeks_from_centre")
    slope = _historical_weighted_mean(offset * col("plays")) / (
        _historical_weighted_mean(offset**2) + TREND_DAMPING
    )
    trend = greatest(
        1 + offset * try_divide(slope, _historical_weighted_mean("plays")), lit(0)
    )
    return series.withColumn(
        "weeks_from_centre", col("week") - _historical_weighted_mean("week")
    ).withColumn("trend", trend)


def _with_seasonality(series: DataFrame) -> DataFrame:
    """Add `shape`: the seasonal profile, in plays per hour of the average week.

    The product of the day-of-week and hour-of-day profiles is stable but coarse; the hour-of-week mean is
    fine-grained but noisy. The latter is shrunk toward the former to the extent that noise explains their difference.
    """
    hour_of_week, coarse, fine = map(col, ("hour_of_week", "coarse", "fine"))
    profile_product = _historical_weighted_mean(
        "plays", floor_div(hour_of_week, 24)
    ) * _historical_weighted_mean("plays", hour_of_week % 24)
    estimates = {
        "coarse": try_divide(profile_product, _historical_weighted_mean("plays")),
        "fine": _historical_weighted_mean("plays", hour_of_week),
    }

    effective_weeks = F.sum("weight").over(
        Window.partitionBy(hour_of_week)
    ) / _historical_weighted_mean("weight")
    noise_variance = try_divide(
        _historical_weighted_mean((col("plays") - col("trend") * fine) ** 2),
        effective_weeks - 1,
    )
    fine_weight = greatest(
        1 - try_divide(noise_variance, _historical_weighted_mean((fine - coarse) ** 2)),
        lit(0),
    )
    return series.withColumns(estimates).withColumn(
        "shape", greatest(coarse + fine_weight * (fine - coarse), lit(0))
    )


def _historical_weighted_mean(value: ColumnOrName, *partition_cols: Column) -> Column:
    """Return the weighted mean of `value` over historical hours, partitioned by `partition_cols`."""
    window = Window.partitionBy(*partition_cols)
    weight = col("weight")
    return F.sum(weight * as_column(value)).over(window) / F.sum(weight).over(window)
