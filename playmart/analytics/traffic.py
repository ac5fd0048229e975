"""Listening traffic reports: play volume over time.

These reports do not join to the catalog. Events are deduplicated, lengths are summed as logged,
and times are UTC.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    stack,
    struct,
    try_add,
    try_multiply,
    when,
    zeroifnull,
)

from playmart.functions.clock import (
    HOUR,
    SECOND,
    millis_to_timestamp,
    utc_date,
    utc_hour,
    utc_weekday,
)
from playmart.functions.columns import all_not_null, floor_div, total
from playmart.operators.sequences import with_close_follower
from playmart.star.plays import deduplicate_events, is_play, filter_plays

SKIP_THRESHOLD_MS = 30 * SECOND


def listening_totals(events: DataFrame) -> DataFrame:
    """Aggregate plays, listeners and listening time by day, by month and overall ('all')."""
    day = col("day")
    periods = array(day.cast("string"), date_format(day, "yyyy-MM"), lit("all"))
    return (
        deduplicate_events(
            filter_plays(events, "ts"), utc_date("ts").alias("day"), "user_id", "length"
        )
        .groupBy(day, "user_id")
        .agg(count("*").alias("plays"), F.sum("length").alias("seconds"))
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("plays").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            total("seconds").alias("listening_seconds"),
        )
    )


def weekly_heatmap(events: DataFrame) -> DataFrame:
    """Return listening totals and the paid share of plays for all 168 hours of the week (Monday = 0)."""
    hour_of_week = (utc_weekday("ts") * 24 + utc_hour("ts")).alias("slot")
    is_paid = (col("level") == "paid").alias("is_paid")
    hourly_metrics = (
        deduplicate_events(
            filter_plays(events, "ts"), hour_of_week, is_paid, "user_id", "length"
        )
        .groupBy("slot")
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            F.sum("length").alias("listening_seconds"),
            (count_if("is_paid") / count("*")).alias("paid_share"),
        )
    )
    all_hours = events.sparkSession.range(7 * 24, numPartitions=1).toDF("slot")
    return all_hours.join(hourly_metrics, "slot", "left").select(
        (col("slot") / 24).cast("int").alias("weekday"),
        (col("slot") % 24).cast("int").alias("hour"),
        *(
            zeroifnull(name).alias(name)
            for name in ("plays", "listeners", "listening_seconds")
        ),
        "paid_share",
    )


def session_summaries(
    events: DataFrame, skip_threshold_ms: int = SKIP_THRESHOLD_MS
) -> DataFrame:
    """Return one row per session with its user, time range, and event, play and skip counts.

    A session is attributed to its earliest non-null user id. A play counts as a skip if a later
    play in the session starts less than `skip_threshold_ms` milliseconds after it.
    """
    session_events = events.filter(all_not_null("session_id", "ts")).withColumn(
        "is_play", is_play()
    )
    deduplicated = deduplicate_events(
        session_events, "session_id", "user_id", "ts", "length", "is_play"
    )
    is_play_event = col("is_play")
    metrics = {
        "event_count": count("*"),
        "plays": count_if(is_play_event),
        "listening_seconds": total("length", where=is_play_event),
        "skips": count_if(is_play_event & col("followed")),
    }
    first_seen = when(all_not_null("user_id"), struct("first_ts", "user_id"))
    return (
        with_close_follower(
            deduplicated, ["session_id", "is_play"], "ts", skip_threshold_ms
        )
        .groupBy("session_id", "user_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .groupBy("session_id")
        .agg(
            min_by("user_id", first_seen).alias("user_id"),
            count("user_id").alias("user_count"),
            millis_to_timestamp(F.min("first_ts")).alias("started_at"),
            millis_to_timestamp(F.max("last_ts")).alias("ended_at"),
            *(F.sum(name).alias(name) for name in metrics),
        )
    )


def peak_concurrency(events: DataFrame) -> DataFrame:
    """Return each day's peak concurrent plays, measured at play starts, and the time of the peak.

    A play lasts for its length in whole seconds, contributing +1 at its start and -1 at its end.
    The running sum is computed per hour and offset by the net change of all earlier hours, so no
    window partition holds more than an hour of timestamps.
    """
    plays = deduplicate_events(
        filter_plays(events, "ts").filter("length >= 1"), "ts", "length"
    )
    # This window is unpartitioned, but has only one row per hour regardless of traffic volume.
    initial_concurrency = F.sum("change").over(Window.orderBy("hour")) - col("change")
    return (
        _hourly_peaks(_concurrency_deltas(plays))
        .withColumn("load", initial_concurrency + col("rise"))
        .filter("starts > 0")
        .groupBy(utc_date("ts").alias("play_date"))
        .agg(
            F.sum("starts").alias("plays"),
            F.max("load").alias("peak_plays"),
            millis_to_timestamp(min_by("ts", struct(-col("load"), "ts"))).alias(
                "peak_at"
            ),
        )
    )


def _concurrency_deltas(plays: DataFrame) -> DataFrame:
    """Return the net `change` in concurrency and the number of `starts` for each timestamp `ts`."""
    # An end time that overflows becomes null, so that play is treated as never ending.
    end_ts = try_add("ts", try_multiply(floor("length"), lit(SECOND)))
    return (
        plays.select(stack(lit(2), "ts", lit(1), end_ts, lit(-1)).alias("ts", "change"))
        .filter("ts IS NOT NULL")
        .groupBy("ts")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") == 1).alias("starts"),
        )
    )


def _hourly_peaks(deltas: DataFrame) -> DataFrame:
    """Return each hour's totals, peak running sum (`rise`) and earliest start `ts` at that peak."""
    running_window = (
        Window.partitionBy("hour")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Pack `rise` and the time left in the hour into one number; max of a struct would need a sort.
    packed_key = col("rise") * HOUR + (HOUR - 1 - pmod("ts", lit(HOUR)))
    peak_at = col("hour") * HOUR + (HOUR - 1 - pmod("best", lit(HOUR)))
    return (
        deltas.withColumn("hour", floor_div("ts", HOUR))
        .withColumn("rise", F.sum("change").over(running_window))
        .groupBy("hour")
        .agg(
            F.sum("change").alias("change"),
            F.sum("starts").alias("starts"),
            F.max(when(col("starts") > 0, packed_key)).alias("best"),
        )
        .withColumns({"rise": floor_div("best", HOUR), "ts": peak_at})
    )
