"""Join the play stream to the catalog stream, allowing for late-arriving song records.

The two streams may be read in any order, so no watermark can determine when a match is final.
Each play is stored with its current best match, partitioned by arrival week. A record can only
affect plays that landed no earlier than `MAX_CATALOG_DELAY_DAYS` before it, so only those
partitions are rescanned.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    make_dt_interval,
    struct,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.columns import all_not_null
from playmart.operators.joins import skew_join
from playmart.schemas import EVENT_TYPES, FILE_METADATA, FILE_ORDER, LINE_METADATA
from playmart.scratch import spooled
from playmart.sinks.store import Store
from playmart.sinks.table import Table
from playmart.star.matching import (
    MATCH_KEY,
    SONG_IDS,
    select_match_columns,
    filter_with_catalog_ids,
)
from playmart.star.plays import filter_plays
from playmart.streaming.runner import start_stream

MAX_CATALOG_DELAY_DAYS = 7

# The `record` struct sorts by arrival time first, so its minimum is the earliest record.
_KEY_AND_RECORD = {
    **{name: EVENT_TYPES[name] for name in MATCH_KEY},
    "record": "struct<landed_at:timestamp_ntz,source_file:string,song_id:string,artist_id:string>",
}
EARLIEST_RECORDS = Table("earliest_records", _KEY_AND_RECORD, key=MATCH_KEY)
PLAY_MATCHES = Table(
    "play_matches",
    {**LINE_METADATA, **_KEY_AND_RECORD, "week": "date"},
    key=FILE_ORDER,
    partition_by=["week"],
    rebalance=True,
)


def start_catalog_match(
    store: Store,
    events: DataFrame,
    records: DataFrame,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Match each play to its earliest song record, ignoring records more than a week late."""
    plays = filter_plays(events).select(*LINE_METADATA, *MATCH_KEY)
    songs = (
        select_match_columns(
            filter_with_catalog_ids(records), *FILE_METADATA, *SONG_IDS
        )
        .filter(all_not_null(*MATCH_KEY))
        .select(
            *MATCH_KEY, struct("landed_at", "source_file", *SONG_IDS).alias("record")
        )
    )
    arrivals = plays.unionByName(songs, allowMissingColumns=True)
    store.create(EARLIEST_RECORDS, PLAY_MATCHES)
    return start_stream(
        store, "catalog_match", arrivals, _apply_arrivals, trigger_interval
    )


def read_catalog_matches(store: Store) -> DataFrame:
    """Return each play's current match and its outcome: 'ready', 'waited' or 'unmatched'."""
    outcome = (
        when(isnull("record"), "unmatched")
        .when(col("record.landed_at") <= col("landed_at"), "ready")
        .otherwise("waited")
    )
    plays = store.read(PLAY_MATCHES.name)
    return plays.select(
        *FILE_ORDER, "record.song_id", "record.artist_id", outcome.alias("outcome")
    )


def _apply_arrivals(store: Store, arrivals: DataFrame) -> None:
    with spooled(
        _get_earliest_records(arrivals.filter("record IS NOT NULL"))
    ) as records:
        _add_records(store, records)
    _add_plays(store, arrivals.filter("record IS NULL"))


def _get_earliest_records(records: DataFrame) -> DataFrame:
    return records.groupBy(*MATCH_KEY).agg(F.min("record").alias("record"))


def _join_candidate_records(
    plays: DataFrame, records: DataFrame, how: str
) -> DataFrame:
    return skew_join(
        plays, records.withColumnRenamed("record", "offer"), MATCH_KEY, how
    )


def _is_candidate_on_time() -> Column:
    return col("offer.landed_at") <= col("landed_at") + make_dt_interval(
        lit(MAX_CATALOG_DELAY_DAYS)
    )


def _add_records(store: Store, records: DataFrame) -> None:
    """Upsert new catalog records and update stored plays that gain a first or earlier match."""
    (min_landed_date,) = records.agg(F.min("record.landed_at").cast("date")).first()
    if min_landed_date is None:
        return
    existing_records = store.read(EARLIEST_RECORDS.name).join(
        records, list(MATCH_KEY), "left_semi"
    )
    store.upsert(
        EARLIEST_RECORDS, _get_earliest_records(existing_records.unionByName(records))
    )
    if not store.folders(PLAY_MATCHES.name):
        return
    partition_filter = col("week") > min_landed_date - timedelta(
        days=MAX_CATALOG_DELAY_DAYS, weeks=1
    )
    updated_matches = (
        _join_candidate_records(
            store.read(PLAY_MATCHES.name).filter(partition_filter), records, "inner"
        )
        .filter(_is_candidate_on_time())
        .filter("record IS NULL OR offer < record")
        .withColumn("record", col("offer"))
    )
    store.upsert(PLAY_MATCHES, updated_matches)


def _add_plays(store: Store, plays: DataFrame) -> None:
    derived_cols = {
        "record": when(_is_candidate_on_time(), col("offer")),
        "week": trunc(col("landed_at").cast("date"), "week"),
    }
    candidates = _join_candidate_records(
        plays, store.read(EARLIEST_RECORDS.name), "left"
    )
    store.append(PLAY_MATCHES, candidates.withColumns(derived_cols))
