"""Forecast one week of hourly play counts for capacity planning."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when

from playmart.functions.clock import HOUR, epoch_millis, millis_to_timestamp
from playmart.functions.columns import floor_div, total
from playmart.models.evaluation import (
    EvaluationResult,
    mean_absolute_error,
    report_evaluation,
)
from playmart.scratch import checkpoint_with_metrics
from playmart.star.plays import deduplicate_events, filter_plays

_WEEK_HOURS = 7 * 24
_RECENT_HOURS = 4 * _WEEK_HOURS
_HALF_LIFE_WEEKS = 8


def forecast_hourly_plays(events: DataFrame, first_day: date) -> EvaluationResult:
    """Forecast plays for the 168 hours starting at `first_day`, using only earlier plays.

    The forecast is the recent weekly play count multiplied by the day-of-week and hour-of-day
    shares. The shares are computed over the full history, with exponential decay by week. The
    error is reported alongside that of a flat baseline, the mean of the last four weeks.
    """
    start_ms = epoch_millis(first_day)
    # With less than four weeks of history, average over only the available hours.
    slots, totals = checkpoint_with_metrics(
        _plays_by_hour_of_week(events, start_ms),
        per_week=_WEEK_HOURS * F.sum("recent_plays") / F.max("recent_hours"),
        flat=F.sum("recent_plays") / _RECENT_HOURS,
        usual=F.sum("usual"),
    )

    def seasonal_share(period: Column) -> Column:
        return F.sum("usual").over(Window.partitionBy(period)) / (
            totals["usual"] or 1.0
        )

    slot = col("slot")
    forecast = (
        totals["per_week"]
        * seasonal_share(floor_div(slot, 24))
        * seasonal_share(slot % 24)
    )
    hour_start = millis_to_timestamp(start_ms + slot * HOUR).alias("hour_start")
    predictions, metrics = checkpoint_with_metrics(
        slots.select(hour_start, "actual_plays", forecast.alias("forecast_plays")),
        mean_absolute_error=mean_absolute_error("forecast_plays", "actual_plays"),
        flat_baseline_error=mean_absolute_error(lit(totals["flat"]), "actual_plays"),
    )
    return report_evaluation("hourly plays", predictions, metrics)


def _plays_by_hour_of_week(events: DataFrame, start_ms: int) -> DataFrame:
    """Aggregate actual and historical plays per hourly `slot` of the week from `start_ms`."""
    plays = filter_plays(events).filter(col("ts") < start_ms + _WEEK_HOURS * HOUR)
    hours_from_start = floor_div("ts", HOUR) - start_ms // HOUR
    counts = (
        deduplicate_events(plays, hours_from_start.alias("hour"))
        .groupBy("hour")
        .count()
    )
    zero_counts = events.sparkSession.range(_WEEK_HOURS, numPartitions=1).select(
        "id", lit(0)
    )

    hour = col("hour")
    is_recent = hour.between(-_RECENT_HOURS, -1)
    decay_weight = F.pow(2.0, floor_div(hour, _WEEK_HOURS) / _HALF_LIFE_WEEKS)
    return (
        counts.union(zero_counts)
        .groupBy(pmod(hour, lit(_WEEK_HOURS)).alias("slot"))
        .agg(
            total("count", where=hour >= 0).alias("actual_plays"),
            total(col("count") * decay_weight, where=hour < 0).alias("usual"),
            total("count", where=is_recent).alias("recent_plays"),
            F.max(when(is_recent, -hour).otherwise(1)).alias("recent_hours"),
        )
    )
