"""Audience metrics: active listeners, retention and upgrade conversion.

The log is aggregated to one row per user and day or week before any window function runs, which
bounds the window partition size even for shared accounts. Days are UTC, and weeks start on Monday.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from playmart.functions.clock import HOUR, utc_date, utc_week_start
from playmart.functions.columns import total
from playmart.operators.joins import lookup_join
from playmart.scratch import checkpoint_rows
from playmart.star.plays import filter_plays

UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"


def daily_listeners(events: DataFrame) -> DataFrame:
    """Count total, paid, new and rolling 7-day listeners for each day with a play.

    The counts are exact. Each active day is carried forward for up to 7 days, stopping at the
    user's next active day, so no user is counted twice and the 7-day count is a simple sum.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    counts = (
        filter_plays(events, "ts", "user_id")
        .groupBy("user_id", utc_date("ts").alias("day"))
        .agg(bool_or(col("level") == "paid").alias("is_paid"))
        .withColumns(
            {
                "is_new": lag("day").over(user_window).isNull(),
                "lasts": least(lit(7), datediff(lead("day").over(user_window), "day")),
            }
        )
        .groupBy("day", "is_paid", "is_new", "lasts")
        .count()
    )
    is_active_day = col("age") == 0
    return (
        counts.withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .groupBy(date_add("day", "age").alias("play_date"))
        .agg(
            total("count", where=is_active_day).alias("listeners"),
            total("count", where=is_active_day & col("is_paid")).alias(
                "paid_listeners"
            ),
            total("count", where=is_active_day & col("is_new")).alias("new_listeners"),
            total("count").alias("listeners_7d"),
        )
        .filter("listeners > 0")
    )


def weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each user's first play."""
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    # Every cohort member is active in the first week, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        filter_plays(events, "ts", "user_id")
        .select("user_id", utc_week_start("ts").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_users"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Compute the funnel by start week: free play, upgrade page view, upgrade, paid play.

    A user enters the funnel at their earliest free play. Each later step is their earliest
    matching event strictly after the previous step, in any session. Steps cannot be skipped.
    """
    level = col("level")
    ts = col("ts")
    step = col("step")
    free_listeners = checkpoint_rows(
        filter_plays(events, "ts", "user_id")
        .groupBy("user_id")
        .agg(
            F.min(when(level == "free", ts)).alias("began"),
            F.max(when(level == "paid", ts)).alias("last_paid_play"),
        )
        .filter("began IS NOT NULL")
        .withColumns({"step": lit(1), "reached_at": col("began")})
    )
    viewed = _next_funnel_step(free_listeners, events, UPGRADE_PAGE)
    submitted = _next_funnel_step(viewed, events, SUBMIT_UPGRADE_PAGE)
    elapsed_hours = (col("reached_at").cast("double") - col("began")) / HOUR
    has_later_paid_play = col("last_paid_play") > col("reached_at")
    return (
        free_listeners.unionByName(viewed)
        .unionByName(submitted)
        .groupBy(utc_week_start("began").alias("start_week"))
        .agg(
            count_if(step == 1).alias("free_listeners"),
            count_if(step == 2).alias("viewed"),
            count_if(step == 3).alias("submitted"),
            count_if((step == 3) & has_later_paid_play).alias("paid_listeners"),
            avg(when(step == 3, elapsed_hours)).alias("mean_hours_to_upgrade"),
        )
    )


def _next_funnel_step(
    previous_step: DataFrame, events: DataFrame, page: str
) -> DataFrame:
    """Return each user's first visit to `page` after they reached `previous_step`."""
    visits = events.filter(col("page") == page).select("user_id", "ts")
    return (
        lookup_join(visits, previous_step, ["user_id"])
        .filter("ts > reached_at")
        .groupBy("user_id", "began", "last_paid_play", (col("step") + 1).alias("step"))
        .agg(F.min("ts").alias("reached_at"))
    )
