"""Reconciliation reports for data that loads silently drop, ignore or duplicate."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from playmart.functions.columns import all_not_null, total
from playmart.operators.ranking import first_per_key
from playmart.schemas import EVENT_FIELDS
from playmart.star.dimensions import artist_rows, song_rows
from playmart.star.matching import (
    REQUIRED_SONG_FIELDS,
    build_lookup_from_dimensions,
    join_song_lookup,
    build_song_lookup,
)
from playmart.star.plays import is_play, with_event_key
from playmart.star.tables import ARTISTS, SONGS, Star

# The fact table's foreign key column for each dimension.
_FOREIGN_KEYS = {
    "users": "user_id",
    "songs": "song_id",
    "artists": "artist_id",
    "time": "start_time",
}


def reconcile_row_counts(
    events: DataFrame, song_records: DataFrame, strict: bool = False
) -> DataFrame:
    """Count each log file's lines by load outcome, to explain an unexpectedly low fact row count.

    Every line is in exactly one of: `other_pages`, `incomplete` plays, `copies` (duplicate plays
    within the same file), `unmatched` plays, and `stored` plays.

    By default a play may match any song record, as in the resumable load. If `strict`, only the
    record that defines each id can match, as in the strict full load.
    """
    category = (
        when(~is_play().eqNullSafe(True), "other_pages")
        .when(~all_not_null(*EVENT_FIELDS), "incomplete")
        .otherwise("play")
    )
    is_complete_play = col("fate") == "play"
    classified_df = with_event_key(events).withColumn("fate", category)
    lookup = (
        _build_strict_lookup(song_records)
        if strict
        else build_song_lookup(song_records)
    )
    return (
        join_song_lookup(classified_df.filter(is_complete_play), lookup, "left")
        .unionByName(classified_df.filter(~is_complete_play), allowMissingColumns=True)
        .groupBy(
            "source_file",
            "fate",
            when(is_complete_play, col("event_key")).alias("event_key"),
            isnotnull("song_id").alias("is_matched"),
        )
        .count()
        .groupBy("source_file")
        .agg(
            total("count").alias("line_count"),
            total("count", where=col("fate") == "other_pages").alias("other_pages"),
            total("count", where=col("fate") == "incomplete").alias("incomplete"),
            total(col("count") - 1, where=is_complete_play).alias("copies"),
            count_if(is_complete_play & ~col("is_matched")).alias("unmatched"),
            count_if(is_complete_play & col("is_matched")).alias("stored"),
        )
    )


def _build_strict_lookup(song_records: DataFrame) -> DataFrame:
    complete_df = song_records.filter(all_not_null(*REQUIRED_SONG_FIELDS))
    order_by = ["source_file"]
    return build_lookup_from_dimensions(
        first_per_key(
            song_rows(complete_df, *order_by), SONGS.key, order_by, SONGS.attributes
        ),
        first_per_key(
            artist_rows(complete_df, *order_by),
            ARTISTS.key,
            order_by,
            ARTISTS.attributes,
        ),
    )


def find_ignored_song_changes(
    stored_records: DataFrame, new_records: DataFrame
) -> DataFrame:
    """Find attribute changes in a new batch for songs that are already stored.

    Loads never update a stored song, so corrections would otherwise go unnoticed. Returns one
    row per song id and `attribute` on which the first complete records of the two batches
    differ. `change` is 'filled' if the stored value is null, 'cleared' if the new one is, and
    'changed' otherwise; a year of 0 is treated as null.
    """
    stored, new = col("stored"), col("new")
    changes = (
        when(stored[name].eqNullSafe(new[name]), None)
        .when(stored[name].isNull(), "filled")
        .when(new[name].isNull(), "cleared")
        .otherwise("changed")
        .alias(name)
        for name in SONGS.attributes
    )
    return (
        _get_first_song_records(stored_records, "stored")
        .join(_get_first_song_records(new_records, "new"), "song_id")
        .select("song_id", new["source_file"].alias("source_file"), *changes)
        .unpivot(["song_id", "source_file"], SONGS.attributes, "attribute", "change")
        .filter("change IS NOT NULL")
    )


def _get_first_song_records(song_records: DataFrame, struct_name: str) -> DataFrame:
    fields = ["source_file", *SONGS.attributes]
    complete_df = song_records.filter(all_not_null(*SONGS.key, *SONGS.required))
    normalized_df = complete_df.withColumn("year", nullif("year", lit(0)))
    first_records = first_per_key(normalized_df, SONGS.key, ["source_file"], fields)
    return first_records.select(*SONGS.key, struct(*fields).alias(struct_name))


def check_foreign_keys(star: Star) -> DataFrame:
    """Check referential integrity and inner join fan-out from the fact table to each dimension.

    File storage does not enforce foreign keys. `orphans` counts the fact rows the join would drop,
    `ambiguous` those it would duplicate, and `joined_rows` is its output row count, computed
    without materializing it. The dimension is `safe_to_join` if the first two are 0.
    """
    reports = (
        _check_foreign_key(
            star.songplays, getattr(star, dimension), dimension, join_key
        )
        for dimension, join_key in _FOREIGN_KEYS.items()
    )
    return reduce(DataFrame.union, reports)


def _check_foreign_key(
    fact_df: DataFrame, dimension_df: DataFrame, name: str, join_key: str
) -> DataFrame:
    fact_counts = fact_df.groupBy(join_key).agg(count("*").alias("uses"))
    dimension_counts = dimension_df.groupBy(join_key).agg(count("*").alias("holders"))
    return (
        fact_counts.join(dimension_counts, join_key, "left")
        .select(
            lit(name).alias("dimension"),
            total("uses").alias("fact_rows"),
            total("uses", where=isnull("holders")).alias("orphans"),
            total("uses", where=col("holders") > 1).alias("ambiguous"),
            total(col("uses") * col("holders")).alias("joined_rows"),
        )
        .withColumn("safe_to_join", greatest("orphans", "ambiguous") == 0)
    )
