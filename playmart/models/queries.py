"""Queries that run the models on a directory of landed tables and report held-out metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.models import (
    forecast,
    next_month,
    radio,
    recommendations,
    release_years,
    segments,
)
from playmart.sources.landed import read_landed


def artist_recommendations(
    spark: SparkSession,
    data_dir: str,
    learn_before: date = date(2019, 1, 1),
    neighbours: int = 20,
) -> DataFrame:
    """Recommend ten unheard artists per user, based on each artist's nearest `neighbours`."""
    events = read_landed(spark, data_dir, "log_events")
    result = recommendations.recommend_artists(
        events, learn_before, neighbours=neighbours
    )
    return result.predictions


def upgrade_propensity(
    spark: SparkSession, data_dir: str, month: date = date(2018, 12, 1)
) -> DataFrame:
    """Return next month's upgrade probability and actual outcome for each free user in `month`."""
    events = read_landed(spark, data_dir, "log_events")
    return next_month.upgrade_propensity(events, month).predictions


def listener_churn_risk(
    spark: SparkSession, data_dir: str, month: date = date(2018, 12, 1)
) -> DataFrame:
    """Return next month's churn probability and actual outcome for each active user in `month`."""
    return next_month.churn_risk(
        read_landed(spark, data_dir, "log_events"), month
    ).predictions


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by the times of day they listen."""
    return segments.cluster_listeners(
        read_landed(spark, data_dir, "log_events")
    ).predictions


def song_year_estimate(
    spark: SparkSession, data_dir: str, learn_before: date = date(2018, 11, 1)
) -> DataFrame:
    """Estimate the release year of each song outside the training set."""
    records = read_landed(spark, data_dir, "song_records")
    return release_years.estimate_years(records, learn_before).predictions


def hourly_plays_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2019, 1, 25)
) -> DataFrame:
    """Return forecast and actual hourly play counts for the week starting on `first_day`."""
    return forecast.forecast_hourly_plays(
        read_landed(spark, data_dir, "log_events"), first_day
    ).predictions


def song_radio_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten songs to autoplay after each song."""
    return radio.recommend_next_songs(read_landed(spark, data_dir, "log_events"))
