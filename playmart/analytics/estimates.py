"""Approximate audience metrics.

Distinct user counts and quantiles come from mergeable sketches of bounded size, which avoid
shuffling every user id. Heavy-hitter songs are counted exactly, since that costs no more.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    date_add,
    date_format,
    explode,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
)

from playmart.functions.clock import utc_date
from playmart.sinks.load_modes import read_or_empty
from playmart.sinks.store import Store
from playmart.sinks.table import Table
from playmart.star.plays import (
    filter_plays_with_artist,
    deduplicate_events,
    filter_plays,
)

# A theta sketch keeps about the 2^13 smallest hashes of the user ids. It is exact up to that many
# users, has about 1% error beyond that, and is unaffected by duplicate rows.
_SKETCH_BITS = 13
_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

DAILY_LISTENER_SKETCHES = Table(
    "daily_listener_sketches",
    {"play_date": "date", "segment": "string", "users": "binary"},
    key=["play_date", "segment"],
)


def _user_sketch_agg() -> Column:
    return theta_sketch_agg("user_id", _SKETCH_BITS).alias("users")


def _estimate_distinct_users() -> Column:
    return theta_sketch_estimate(theta_union_agg("users", _SKETCH_BITS))


def update_daily_sketches(store: Store, events: DataFrame) -> None:
    """Merge `events` into the daily listener sketches for the 'all', 'free' and 'paid' segments.

    The update is incremental and idempotent: earlier events are not needed, and replays are safe.
    """
    level = when(col("level").isin("free", "paid"), col("level"))
    sketches = (
        filter_plays(events, "ts", "user_id")
        .groupBy(utc_date("ts").alias("play_date"), level.alias("level"))
        .agg(_user_sketch_agg())
        .withColumn("segment", explode(array_compact(array(lit("all"), "level"))))
        .select(*DAILY_LISTENER_SKETCHES.columns)
        .union(read_or_empty(store, DAILY_LISTENER_SKETCHES))
        .groupBy("play_date", "segment")
        .agg(theta_union_agg("users", _SKETCH_BITS).alias("users"))
    )
    store.replace(DAILY_LISTENER_SKETCHES, sketches)


def listeners_between(store: Store, start: date, end: date) -> DataFrame:
    """Estimate listeners per segment over an inclusive date range, using only stored sketches."""
    sketches = store.read(DAILY_LISTENER_SKETCHES.name).filter(
        col("play_date").between(start, end)
    )
    return sketches.groupBy("segment").agg(
        _estimate_distinct_users().alias("listeners")
    )


def rolling_listeners(store: Store, days: int = 28) -> DataFrame:
    """Estimate listeners over a trailing window of `days` days for each day with a play."""
    return (
        store.read(DAILY_LISTENER_SKETCHES.name)
        .withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("play_date", "age").alias("play_date"), "segment")
        .agg(
            _estimate_distinct_users().alias(f"listeners_{days}d"),
            F.min("age").alias("youngest"),
        )
        .filter("youngest = 0")
        .drop("youngest")
    )


def artist_reach(events: DataFrame) -> DataFrame:
    """Return each artist's exact play row count and estimated listeners, per month and overall."""
    periods = array(date_format("month", "yyyy-MM"), lit("all"))
    return (
        filter_plays_with_artist(events, "ts", "user_id")
        .groupBy("artist", trunc(utc_date("ts"), "month").alias("month"))
        .agg(count("*").alias("plays"), _user_sketch_agg())
        .withColumn("period", explode(periods))
        .groupBy("artist", "period")
        .agg(
            F.sum("plays").alias("plays"), _estimate_distinct_users().alias("listeners")
        )
    )


def listening_quantiles(events: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate the p50, p90 and p99 of daily listening time per user, by month and level.

    The rank error is at most 1 / `accuracy` of the number of user-days.
    """
    plays = filter_plays(events, "ts", "user_id", "level", "length")
    percentiles = percentile_approx("seconds", list(_QUANTILES.values()), accuracy)
    return (
        deduplicate_events(
            plays, "user_id", "level", utc_date("ts").alias("day"), "length"
        )
        .groupBy("user_id", "level", "day")
        .agg(F.sum("length").alias("seconds"))
        .groupBy(date_format("day", "yyyy-MM").alias("month"), "level")
        .agg(
            count("*").alias("user_days"),
            *(percentiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def heavy_hitter_songs(events: DataFrame, threshold_divisor: int = 1000) -> DataFrame:
    """Return the songs that account for at least 1 / `threshold_divisor` of all play rows.

    Map-side partial aggregation makes exact counts cheap enough to use in place of an estimate.
    The total reuses the same shuffle, so the log is scanned once.
    """
    plays = filter_plays(events, "artist", "song")
    counts = plays.groupBy("artist", "song").agg(count("*").alias("estimated_plays"))
    return counts.withColumn(
        "total_plays", counts.agg(F.sum("estimated_plays")).scalar()
    ).filter(col("estimated_plays") * threshold_divisor >= col("total_plays"))
