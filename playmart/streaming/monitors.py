"""Streaming metrics for traffic and the data quality of incoming files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.clock import HOUR, millis_to_timestamp
from playmart.functions.columns import all_not_null, total
from playmart.operators.joins import upsert_rows
from playmart.scratch import spooled
from playmart.session import session_settings
from playmart.sinks.store import Store
from playmart.sinks.table import Table
from playmart.sources.json_feeds import parse_log
from playmart.star.plays import is_play
from playmart.streaming.runner import start_stream

# State is small (a row per hour or file), and each state partition costs a commit per batch.
STATE_PARTITIONS_SETTING = "spark.playmart.statePartitions"
STATE_PARTITIONS = 8

HOURLY_ACTIVITY = Table(
    "hourly_activity",
    {
        "hour_start": "timestamp",
        "level": "string",
        "event_count": "bigint",
        "plays": "bigint",
        "errors": "bigint",
        "listening_seconds": "double",
    },
    key=["hour_start", "level"],
)

FILE_QUALITY = Table(
    "file_quality",
    {
        "source_file": "string",
        "line_count": "bigint",
        "unreadable": "bigint",
        "plays": "bigint",
        "incomplete": "bigint",
        "passed": "boolean",
    },
    key=["source_file"],
)


def start_hourly_activity(
    store: Store, events: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Aggregate traffic by event-time hour and level, updating totals as late events arrive.

    Counts every row with a timestamp, including duplicates. A status of 400 or above is an error.
    """
    metrics = (
        events.withColumn("hour_start", millis_to_timestamp("ts", cut_to=HOUR))
        .filter("hour_start IS NOT NULL")
        .groupBy("hour_start", coalesce("level", lit("unknown")).alias("level"))
        .agg(
            count("*").alias("event_count"),
            count_if(is_play()).alias("plays"),
            count_if(col("status") >= 400).alias("errors"),
            total("length", where=is_play()).alias("listening_seconds"),
        )
    )
    return _start_aggregate_upsert(store, HOURLY_ACTIVITY, metrics, trigger_interval)


def start_file_quality(
    store: Store,
    lines: DataFrame,
    lines_per_error: int = 100,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Report data quality per JSON log file, flagging failures without stopping the stream.

    A file passes if it has at least one play and at most one in `lines_per_error` lines is
    malformed or is a play missing its timestamp, session id or user id.
    """
    is_parsed_play = isnull("reason") & is_play()
    is_complete = all_not_null("ts", "session_id", "user_id")
    error_count = col("unreadable") + col("incomplete")
    passed = (col("plays") > 0) & (error_count * lines_per_error <= col("line_count"))
    metrics = (
        parse_log(lines, text_columns=["page"])
        .groupBy("source_file")
        .agg(
            count("*").alias("line_count"),
            count("reason").alias("unreadable"),
            count_if(is_parsed_play).alias("plays"),
            count_if(is_parsed_play & ~is_complete).alias("incomplete"),
        )
        .withColumn("passed", passed)
    )
    return _start_aggregate_upsert(store, FILE_QUALITY, metrics, trigger_interval)


def _start_aggregate_upsert(
    store: Store, table: Table, metrics: DataFrame, trigger_interval: str | None
) -> StreamingQuery:
    """Start a stream that upserts each micro-batch's updated aggregates into `table`."""

    def upsert(writer: Store, batch: DataFrame) -> None:
        with spooled(batch) as updates:
            writer.replace(
                table, upsert_rows(writer.read(table.name), updates, table.key)
            )

    store.create(table)
    # A streaming query retains the session config it was started with.
    num_partitions = store.spark.conf.get(
        STATE_PARTITIONS_SETTING, str(STATE_PARTITIONS)
    )
    with session_settings(
        store.spark, {"spark.sql.shuffle.partitions": num_partitions}
    ):
        return start_stream(
            store, table.name, metrics, upsert, trigger_interval, output_mode="update"
        )
