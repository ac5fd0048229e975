"""Reports on how well plays match the song catalog and what fuzzy matching would recover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    struct,
    when,
)

from playmart.functions.clock import utc_date
from playmart.functions.columns import all_not_null, total
from playmart.functions.keys import fingerprint, set_fingerprint
from playmart.functions.text import normalize_text
from playmart.operators.joins import lookup_join, skew_join, with_group_aggregates
from playmart.operators.ranking import first_per_key
from playmart.operators.typos import join_within_one_edit
from playmart.star.facts import FACT_FIELDS
from playmart.star.matching import (
    MATCH_KEY,
    SONG_IDS,
    LengthComparison,
    select_match_columns,
    filter_with_catalog_ids,
)
from playmart.star.plays import filter_plays, with_event_key

# Equi-join keys between plays and song records for each rule that keeps all matches.
_JOIN_KEYS_BY_RULE = {
    "exact_all": MATCH_KEY,
    "rounded_all": ("artist", "song", "rounded"),
    "floored_all": ("artist", "song", "floored"),
    "artist_all": ("artist",),
}


def compare_match_rules(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Count the fact rows that each matching rule would produce per day.

    This explains why fact table row counts differ between loads. Duplicates count on both sides.
    To avoid materializing the matched pairs, per-key counts from each side are multiplied.
    """
    plays = filter_plays(events, "ts", "user_id").withColumn(
        "play_date", utc_date("ts")
    )
    songs = select_match_columns(song_records.filter("song_id IS NOT NULL"), *SONG_IDS)
    length_columns = {
        "rounded": LengthComparison.ROUNDED.compared(),
        "floored": LengthComparison.FLOORED.compared(),
    }
    counts = plays.groupBy("play_date", *MATCH_KEY).count().withColumns(length_columns)
    for rule, join_keys in _JOIN_KEYS_BY_RULE.items():
        song_counts = (
            songs.withColumns(length_columns)
            .groupBy(*join_keys)
            .agg(count("*").alias(rule))
        )
        counts = skew_join(counts, song_counts, join_keys, "left")
    totals = counts.groupBy("play_date").agg(
        total("count").alias("plays"),
        total("count", where=col("exact_all") > 0).alias("exact_first"),
        *(total(col("count") * col(rule)).alias(rule) for rule in _JOIN_KEYS_BY_RULE),
    )
    return totals.join(
        _count_distinct_artist_matches(plays, songs), "play_date", "left"
    ).fillna(0)


def _count_distinct_artist_matches(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count the distinct fact rows per day when joining on artist name.

    Two plays that differ only in artist produce the same row for a song credited to both names.
    Songs with the same set of artist names match the same plays, so each such group is joined
    once and weighted by its size.
    """
    artist_songs = songs.filter(all_not_null("artist")).select(
        "artist", struct(*SONG_IDS).alias("ids")
    )
    song_groups = (
        with_group_aggregates(
            artist_songs.distinct(), ["ids"], set_fingerprint("artist").alias("bundle")
        )
        .groupBy("artist", "bundle")
        .count()
    )
    facts = plays.select("play_date", "artist", fingerprint(FACT_FIELDS).alias("fact"))
    return (
        lookup_join(facts, song_groups, ["artist"])
        .drop("artist")
        .distinct()
        .groupBy("play_date")
        .agg(F.sum("count").alias("artist_distinct"))
    )


def find_unmatched_songs(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Find played songs with no exact catalog match, and count the affected plays and listeners.

    `reason` is 'unknown_artist', 'unknown_title' (only the artist matches) or 'other_length'
    (the artist and title match, but the length does not).
    """
    songs = select_match_columns(filter_with_catalog_ids(song_records))
    plays = with_event_key(filter_plays(events, "artist", "song"))
    unmatched = (
        _with_match_flag(
            plays.select("event_key", "user_id", *MATCH_KEY), songs, "is_listed"
        )
        .filter("is_listed IS NULL")
        .distinct()
        .groupBy("artist", "song")
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
    )
    unmatched = _with_match_flag(unmatched, songs.select("artist"), "has_artist")
    unmatched = _with_match_flag(unmatched, songs.select("artist", "song"), "has_title")
    reason = (
        when(col("has_title"), "other_length")
        .when(col("has_artist"), "unknown_title")
        .otherwise("unknown_artist")
    )
    return unmatched.select(
        "artist", "song", reason.alias("reason"), "plays", "listeners"
    )


def _with_match_flag(df: DataFrame, lookup: DataFrame, flag_column: str) -> DataFrame:
    """Add `flag_column`, which is true for rows with a match in `lookup` and null otherwise."""
    return skew_join(
        df, lookup.distinct().withColumn(flag_column, lit(True)), lookup.columns, "left"
    )


def find_fuzzy_matches(
    events: DataFrame, song_records: DataFrame, max_length_gap: float = 2.0
) -> DataFrame:
    """Find the best fuzzy match for each played (artist, song, length) with no exact match.

    Matching ignores case, spacing and Unicode form. Titles may differ by one code point and
    lengths by `max_length_gap` seconds. Candidates are ranked by edit distance, length gap, then
    song id. Blocking on artist, approximate length and approximate title avoids an all-pairs
    comparison for artists with many songs.
    """
    songs = select_match_columns(song_records, "song_id").filter(
        all_not_null(*MATCH_KEY, "song_id")
    )
    songs = songs.groupBy(*MATCH_KEY).agg(F.min("song_id").alias("song_id"))
    played_songs = filter_plays(events, *MATCH_KEY).select(*MATCH_KEY).distinct()
    unmatched = (
        played_songs.join(songs, list(MATCH_KEY), "left")
        .filter("song_id IS NULL")
        .drop("song_id")
    )

    # Length buckets are slightly wider than twice the tolerance, so a play probes at most two.
    bucket = col("length") / (2 * max_length_gap + 1)
    probes = unmatched.withColumns(
        {"name": normalize_text("artist"), "heard_title": normalize_text("song")}
    )
    probes = probes.withColumn(
        "cell", explode(array(floor(bucket - 0.5), floor(bucket + 0.5)))
    )
    catalog = songs.select(
        "song_id",
        col("length").alias("duration"),
        normalize_text("artist").alias("name"),
        normalize_text("song").alias("title"),
        floor(bucket).alias("cell"),
    )
    candidates = (
        join_within_one_edit(probes, "heard_title", catalog, "title", ["name", "cell"])
        .withColumnRenamed("edits", "title_edits")
        .withColumn("length_gap", F.abs(col("length") - col("duration")))
        .filter(col("length_gap") <= max_length_gap)
    )
    order_by = ["title_edits", "length_gap", "song_id"]
    return first_per_key(
        candidates, MATCH_KEY, order_by, ["song_id", "title_edits", "length_gap"]
    )
