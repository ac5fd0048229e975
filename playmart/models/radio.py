"""Next-song recommendations learned from song transitions within sessions.

A song is identified by its logged artist and title. During training, songs are encoded as integers
in descending order of popularity, which reduces shuffle size and breaks ties toward popular songs.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from playmart.functions.clock import epoch_millis
from playmart.functions.keys import fingerprint
from playmart.models.evaluation import EvaluationResult, report_evaluation
from playmart.operators.graphs import remap_edges
from playmart.operators.joins import skew_join
from playmart.operators.ranking import top_per_group
from playmart.operators.serial import with_ordered_codes
from playmart.scratch import checkpoint_rows
from playmart.star.plays import filter_session_plays, get_session_transitions

_SONG_KEY = ["artist", "song"]
# The artist-level transition prior has the same weight as this many plays of the song itself.
_ARTIST_PRIOR_WEIGHT = 100
# `lack` is the negated smoothed transition count, so an ascending sort puts the best first.
_CANDIDATES_SCHEMA = "array<struct<lack:double,target:bigint,transitions:bigint>>"


def recommend_next_songs(events: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` most likely next songs for each played song, for autoplay.

    `transitions` counts how often the candidate directly followed the song, and `score` estimates
    the transition probability. Most songs have too few transitions for a reliable estimate, so the
    counts are smoothed with transitions from all songs by the same artist. If there are still too
    few candidates, the list is padded with the most played songs, with score 0.
    """
    plays = _song_plays(events)
    songs = with_ordered_codes(
        plays.groupBy(*_SONG_KEY).count(), [desc("count"), *_SONG_KEY]
    )
    seeds = songs.select(col("code").alias("source"), *_SONG_KEY)
    transitions = checkpoint_rows(_count_transitions(plays, songs))

    seed_transitions = skew_join(transitions, seeds, ["source"])
    shares = checkpoint_rows(_next_song_shares_by_artist(seed_transitions))
    # Besides observed next songs, only the artist's top candidates and popular songs can qualify.
    top_by_song = _top_candidates(
        skew_join(seed_transitions, shares, ["artist", "target"]), "source", count
    )
    top_by_artist = _top_candidates(
        shares.withColumn("transitions", lit(0)), "artist", count + 1
    )
    popular_codes = [
        code for (code,) in songs.select("code").orderBy("code").take(count + 1)
    ]
    fallbacks = transform(
        lit(popular_codes).cast("array<bigint>"),
        lambda code: struct(lit(0), code, lit(0)),
    )
    outgoing_totals = transitions.groupBy("source").agg(
        F.sum("transitions").alias("departures")
    )
    candidates = seeds.join(top_by_song.toDF("source", "own"), "source", "left")
    candidates = candidates.join(outgoing_totals, "source", "left")
    candidates = skew_join(
        candidates, top_by_artist.toDF("artist", "favourites"), ["artist"], "left"
    )
    # Merge the three short arrays within each song's row, so no task holds all their candidates.
    merged = _merge_candidates(col("own"), col("favourites"), fallbacks)
    without_seed = F.filter(
        merged, lambda candidate: candidate["target"] != col("source")
    )
    ranked = posexplode(F.slice(sort_array(without_seed), 1, count)).alias(
        "place", "offer"
    )
    top_candidates = candidates.select(*_SONG_KEY, "departures", ranked).selectExpr(
        *_SONG_KEY, "departures", "place + 1 AS position", "offer.*"
    )
    target_songs = songs.select("code", *_SONG_KEY).toDF(
        "target", "next_artist", "next_song"
    )
    score = F.abs("lack") / (zeroifnull("departures") + _ARTIST_PRIOR_WEIGHT)
    return skew_join(top_candidates, target_songs, ["target"]).select(
        *_SONG_KEY,
        "position",
        "next_artist",
        "next_song",
        "transitions",
        score.alias("score")
    )


def _top_candidates(candidates: DataFrame, key: str, count: int) -> DataFrame:
    """Collect the top `count` candidates per `key` by smoothed transition count into an array."""
    smoothed_count = col("transitions") + _ARTIST_PRIOR_WEIGHT * col("share")
    top = top_per_group(
        candidates.withColumn("lack", -smoothed_count), [key], ["lack", "target"], count
    )
    return top.groupBy(key).agg(collect_list(struct("lack", "target", "transitions")))


def _merge_candidates(*arrays: Column) -> Column:
    """Merge candidate arrays, treating null as empty and keeping the first entry per target."""
    first = coalesce(
        arrays[0].cast(_CANDIDATES_SCHEMA), array().cast(_CANDIDATES_SCHEMA)
    )
    if len(arrays) == 1:
        return first
    seen = first["target"]
    rest = F.filter(
        _merge_candidates(*arrays[1:]),
        lambda candidate: ~array_contains(seen, candidate["target"]),
    )
    return concat(first, rest)


def _song_plays(events: DataFrame) -> DataFrame:
    return filter_session_plays(events).filter("song <> ''")


def _count_transitions(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count the direct `transitions` for each pair of `source` and `target` song codes."""
    # Key plays by a hash of the song, so only the aggregated transitions need to be joined.
    transitions = get_session_transitions(
        plays.withColumn("digest", fingerprint(_SONG_KEY)), "digest"
    )
    counts = transitions.groupBy("source", "target").agg(
        F.count("*").alias("transitions")
    )
    return remap_edges(counts, songs.select(fingerprint(_SONG_KEY), "code"))


def _next_song_shares_by_artist(transitions: DataFrame) -> DataFrame:
    """Compute each target song's `share` of an artist's outgoing transitions."""
    counts = transitions.groupBy("artist", "target").agg(
        F.sum("transitions").alias("steps")
    )
    totals = counts.groupBy("artist").agg(F.sum("steps").alias("all_steps"))
    share = (col("steps") / col("all_steps")).alias("share")
    return skew_join(counts, totals, ["artist"]).select("artist", "target", share)


def evaluate_radio(
    events: DataFrame, learn_before: date, count: int = 10
) -> EvaluationResult:
    """Train on plays before `learn_before` and measure the hit rate on later transitions.

    The baseline recommends the same `count` most played songs after every song.
    """
    is_training = col("ts") < epoch_millis(learn_before)
    predictions = checkpoint_rows(
        recommend_next_songs(events.filter(is_training), count)
    )
    next_song_key = ["next_artist", "next_song"]
    play_counts = _song_plays(events.filter(is_training)).groupBy(*_SONG_KEY).count()
    popular = (
        play_counts.orderBy(desc("count"), *_SONG_KEY)
        .limit(count)
        .toDF(*next_song_key, "hit_plays")
    )

    held_out_plays = _song_plays(events.filter(~is_training)).withColumn(
        "heard", struct(*_SONG_KEY)
    )
    transitions = get_session_transitions(held_out_plays, "heard")
    held_out = transitions.select("source.*", "target.*").toDF(
        *_SONG_KEY, *next_song_key
    )
    held_out = skew_join(
        skew_join(held_out, predictions, held_out.columns, "left"),
        popular,
        next_song_key,
        "left",
    )
    metrics = held_out.agg(
        try_divide(F.count("position"), F.count("*")).alias("hit_rate"),
        try_divide(F.count("hit_plays"), F.count("*")).alias("popularity_hit_rate"),
    )
    return report_evaluation("song radio", predictions, metrics.first().asDict())
