"""Physical plan properties that the jobs rely on to scale to very large tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from playmart.analytics import queries as analytics
from playmart.operators import joins
from playmart.operators.ranking import top_per_group
from playmart.plans import serving
from playmart.session import session_settings
from playmart.sinks.load_modes import build_partition_filter
from playmart.sinks.table import Table
from playmart.sources.event_csv import parse_event_csv
from playmart.sources.folders import read_lines
from playmart.star.matching import join_song_lookup, build_song_lookup
from tests.compare import NO_BROADCASTS, collect_sorted
from tests.feeds import CSV_HEADER, make_csv_line, make_landed_df

ROWS = 300_000

# Scale down Spark's size thresholds so that a few megabytes are planned like terabytes.
LARGE_TABLE_SETTINGS = {
    **NO_BROADCASTS,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_rows(spark):
    """Yield a skewed DataFrame (a third of the rows have `key` 0) under large-table settings."""
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        df = spark.range(ROWS, numPartitions=16)
        yield df.selectExpr(
            "IF(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS value"
        )


def max_partition_fraction(df: DataFrame, total_rows: int = ROWS) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = df.groupBy(spark_partition_id()).agg(count("*"), F.max("value")).collect()
    assert sum(size for _, size, _ in sizes) == total_rows
    return max(size for _, size, _ in sizes) / total_rows


def files_read(df: DataFrame) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def test_song_lookup_join_avoids_partition_skew(spark, hot_rows):
    plays = hot_rows.selectExpr(
        "'Ada' AS artist", "string(key) AS song", "1d AS length", "value"
    )
    records = spark.range(5000).selectExpr(
        *(
            f"string(id) AS {name}"
            for name in ("song_id", "artist_id", "title", "source_file")
        ),
        "'Ada' AS artist_name",
        "1d AS duration",
    )
    assert (
        max_partition_fraction(join_song_lookup(plays, build_song_lookup(records)))
        < 0.1
    )


def test_group_aggregates_avoid_partition_skew(hot_rows):
    assert (
        max_partition_fraction(
            joins.with_group_aggregates(hot_rows, ["key"], count("*"))
        )
        < 0.1
    )


def test_skewed_sort_key_is_spread_across_partitions(hot_rows):
    clustered = Table(
        "clustered", {"key": "bigint", "value": "bigint"}, sort_by=["key"]
    )
    assert max_partition_fraction(clustered.arrange(hot_rows)) < 0.1


def test_top_per_group_applies_limit_before_shuffle(hot_rows, plan_of):
    assert ", 3, Partial" in plan_of(top_per_group(hot_rows, ["key"], ["value"], 3))


@pytest.mark.parametrize("threshold, excess", [("1", 0), ("1", 1), ("-1", 0)])
def test_size_aware_join_broadcasts_only_within_size_limit(
    spark, plan_of, threshold, excess
):
    size = joins.MAX_BROADCAST_BYTES + excess
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        plan = plan_of(
            joins.size_aware_join(spark.range(9), spark.range(3), ["id"], size)
        )
    assert ("Broadcast" in plan) == (threshold != "-1" and not excess)


def test_lookup_join_never_broadcasts_left_side(spark, plan_of):
    left_df = spark.sql("VALUES (1L), (1L), (-5L), (NULL) AS rows(id)")
    joined = joins.lookup_join(left_df, spark.range(100_000), ["id"])
    assert "BuildLeft" not in plan_of(joined) and collect_sorted(joined) == [(1,), (1,)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_root, plan_of):
    plan = plan_of(analytics.weekly_retention(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(page,NextSong)" in plan
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<page:string,ts:bigint,user_id:bigint>"
    ]


def test_approx_heavy_songs_reuses_exchange_for_total(spark, data_root, plan_of):
    heavy_hitters = analytics.approx_heavy_songs(spark, f"{data_root}/sf0.001")
    heavy_hitters.collect()
    assert "ReusedExchange" in plan_of(heavy_hitters)


def test_line_numbering_avoids_shuffle(spark, tmp_path, plan_of):
    (tmp_path / "log.json").write_text("{}\n{}\n")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "hashpartitioning" not in plan_of(read_lines(spark, str(tmp_path)))


def test_serving_lookup_reads_one_partition(spark, store):
    lines = [CSV_HEADER, *(make_csv_line(session_id=session) for session in range(50))]
    records = parse_event_csv(make_landed_df(spark, "event_csv_lines", lines))
    serving.load_serving_tables(store, records, [serving.SESSION_ITEMS])
    assert files_read(store.read("session_items")) == serving.DEFAULT_BUCKETS
    assert files_read(serving.look_up(store, serving.SESSION_ITEMS, session_id=7)) == 1


def test_merge_filter_reads_only_affected_partitions(spark, store):
    monthly = Table("monthly", {"id": "bigint", "month": "int"}, partition_by=["month"])
    df = monthly.conform(
        spark.range(12, numPartitions=1).withColumn("month", col("id"))
    )
    store.append(monthly, df)
    partition_filter = build_partition_filter(monthly, df.filter("id < 2"))
    assert files_read(store.read("monthly").filter(partition_filter)) == 2
