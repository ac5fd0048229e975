"""Query entry points that run the analytics on a directory of landed tables."""

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import (
    audience,
    catalog_listening,
    charts,
    estimates,
    star_reports,
    traffic,
)
from playmart.plans.star_load import rebuild_star
from playmart.sinks.store import Store
from playmart.sources.landed import read_landed, read_log_and_catalog
from playmart.star.tables import Star, read_star


def plays_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched plays per user, in descending order."""
    users = read_landed(spark, data_dir, "stored_users")
    return catalog_listening.plays_per_user(
        *read_log_and_catalog(spark, data_dir), users
    )


def song_plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per song title, artist name and weekday, in descending order."""
    return catalog_listening.song_plays_by_weekday(
        *read_log_and_catalog(spark, data_dir)
    )


def top_song_per_artist_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's most played song per weekday."""
    return catalog_listening.top_song_per_artist_weekday(
        *read_log_and_catalog(spark, data_dir)
    )


def _load_star_schema(spark: SparkSession, data_dir: str) -> Star:
    store = Store.scratch(spark)
    rebuild_star(store, *read_log_and_catalog(spark, data_dir))
    return read_star(store)


def star_songs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count song plays per user from the fact and users tables written by a strict load."""
    return star_reports.songs_per_user(_load_star_schema(spark, data_dir))


def star_top_songs_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top song per weekday from four tables written by a strict load."""
    return star_reports.top_songs_by_weekday(_load_star_schema(spark, data_dir))


def listening_time_user_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listening time per user and catalog artist."""
    return catalog_listening.listening_time_per_artist(
        *read_log_and_catalog(spark, data_dir)
    )


def favourite_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three most played artists."""
    return catalog_listening.favourite_artists(*read_log_and_catalog(spark, data_dir))


def release_decade_listening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listening metrics by release decade and subscription level."""
    return catalog_listening.listening_by_decade(*read_log_and_catalog(spark, data_dir))


def listening_time_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total listening time overall, by month and by day."""
    return traffic.listening_totals(read_landed(spark, data_dir, "log_events"))


def listening_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners for every hour of the week."""
    return traffic.weekly_heatmap(read_landed(spark, data_dir, "log_events"))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's user, start and end times, plays and skips."""
    return traffic.session_summaries(read_landed(spark, data_dir, "log_events"))


def peak_concurrent_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays per day."""
    return traffic.peak_concurrency(read_landed(spark, data_dir, "log_events"))


def daily_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily and rolling 7-day active listener counts."""
    return audience.daily_listeners(read_landed(spark, data_dir, "log_events"))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of listeners by the week of their first play."""
    return audience.weekly_retention(read_landed(spark, data_dir, "log_events"))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the free listeners who view the upgrade page, upgrade and play as paid users."""
    return audience.upgrade_funnel(read_landed(spark, data_dir, "log_events"))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 20 songs, with each song's rank in the previous week."""
    return charts.weekly_song_chart(read_landed(spark, data_dir, "log_events"))


def top_artists_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five artists with the most listeners in each region."""
    return charts.top_artists_by_region(read_landed(spark, data_dir, "log_events"))


def approx_rolling_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 28-day listeners per day and level from stored daily sketches."""
    store = Store.scratch(spark)
    estimates.update_daily_sketches(store, read_landed(spark, data_dir, "log_events"))
    return estimates.rolling_listeners(store)


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's distinct listeners, per month and overall."""
    return estimates.artist_reach(read_landed(spark, data_dir, "log_events"))


def approx_listening_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily listening time per user."""
    return estimates.listening_quantiles(read_landed(spark, data_dir, "log_events"))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs that account for at least 0.1% of all plays."""
    return estimates.heavy_hitter_songs(read_landed(spark, data_dir, "log_events"))
