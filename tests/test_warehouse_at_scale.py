"""Row distribution across tasks in the warehouse load."""

import json

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, spark_partition_id

from playmart.operators.sizing import TASK_BYTES_CONF
from playmart.plans.staging import stage_events
from playmart.plans.warehouse_load import build_songplays_by_artist, load_warehouse
from playmart.schemas import SONG_TYPES
from playmart.session import session_settings
from tests.compare import NO_BROADCASTS, collect_sorted
from tests.feeds import make_event, make_landed_df, make_log_line, song
from tests.tasks import recorded_tasks

# Simulate very large tables, where Spark does not shrink partitions to fill idle cores.
PARALLELISM_SETTINGS = {
    **NO_BROADCASTS,
    "spark.sql.files.minPartitionNum": "1",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.mark.parametrize("plays", [200, 800])
def test_fact_partition_size_stays_bounded_as_log_grows(spark, plays):
    events = make_landed_df(
        spark,
        "log_events",
        [make_event(ts=ts, user_agent="x" * 800) for ts in range(plays)],
    )
    records = make_landed_df(
        spark, "song_records", [song(song_id=f"s{i}") for i in range(20)]
    )
    with session_settings(spark, {TASK_BYTES_CONF: "1000000"}):
        fact_df = build_songplays_by_artist(events, records)
    assert (
        max(
            count
            for _, count in fact_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2000
    )
    songplay_ids = [
        songplay_id
        for *_, songplay_id in collect_sorted(
            fact_df, "start_time", "song_id", "songplay_id"
        )
    ]
    assert songplay_ids == list(range(20 * plays))


def test_fact_files_are_bounded_in_size_and_ordered_by_time(spark, store):
    records = (song(song_id=f"s{i}") for i in range(20))
    files = [
        json.dumps({name: record[name] for name in SONG_TYPES}) for record in records
    ]
    lines = [make_log_line(ts=ts, user_agent="x" * 800) for ts in range(300)]
    with session_settings(spark, {TASK_BYTES_CONF: "1000000"}):
        load_warehouse(
            store,
            make_landed_df(spark, "song_files", files),
            make_landed_df(spark, "log_lines", lines),
        )
    fact_df = store.read_files("songplays")
    assert max(count for _, count in fact_df.groupBy("_file").count().collect()) < 2000
    songplay_ids = [
        songplay_id
        for *_, songplay_id in collect_sorted(fact_df, "_file", "_row", "songplay_id")
    ]
    assert songplay_ids == list(range(6000))


def test_staging_does_not_buffer_rows_in_memory(spark, store, tmp_path):
    # The truncated lines are synthetic test data.
    raw_lines = [make_log_line(ts=ts) if ts % 4 else '{"artist":' for ts in range(400)]
    original_settings = spark.conf.getAll
    observation = Observation()
    lines = make_landed_df(spark, "log_lines", raw_lines).observe(
        observation, F.count("*").alias("lines")
    )
    with recorded_tasks(spark, tmp_path) as tasks:
        stage_events(store, lines)
    assert max(task.memory for task in tasks) == 0
    assert store.read("staging_events").count() == 300
    assert store.read("staging_events_rejects").count() == 100
    assert spark.conf.getAll == original_settings and observation.get == {"lines": 400}


def test_load_spreads_skewed_artist_across_tasks(spark, store, tmp_path):
    num_plays = 300_000
    prefix, suffix = make_log_line(ts=123456789).split("123456789")
    lines = spark.range(num_plays, numPartitions=1).select(
        lit("log.json").alias("source_file"),
        col("id").alias("line_no"),
        concat(lit(prefix), col("id").cast("string"), lit(suffix)).alias("raw_text"),
    )
    files = make_landed_df(
        spark, "song_files", [json.dumps({name: song()[name] for name in SONG_TYPES})]
    )
    settings = {**PARALLELISM_SETTINGS, TASK_BYTES_CONF: "5000000"}
    with session_settings(spark, settings), recorded_tasks(spark, tmp_path) as tasks:
        load_warehouse(store, files, lines)
    assert max(task.rows for task in tasks if task.memory) < num_plays / 2
    assert store.read("time").count() == num_plays
    fact_df = store.read("songplays")
    assert (
        fact_df.count()
        == fact_df.filter("songplay_id = unix_millis(start_time)").count()
        == num_plays
    )
