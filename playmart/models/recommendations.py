"""Recommend artists that a user has not heard yet and is likely to play.

During training, artists are encoded by their zero-based `rank` in listener count. This reduces
shuffle size, and the first gaps in a user's ranks identify their most popular unheard artists.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    log1p,
    sequence,
    sign,
)

from playmart.analytics.artist_network import artist_affinity
from playmart.functions.clock import epoch_millis
from playmart.models.evaluation import EvaluationResult, report_evaluation
from playmart.operators.graphs import remap_edges
from playmart.operators.joins import skew_join
from playmart.operators.ranking import top_per_group
from playmart.operators.sequences import missing_ranges
from playmart.operators.serial import with_sequential_id
from playmart.scratch import checkpoint_rows, written
from playmart.star.plays import filter_plays_with_artist
from playmart.steps import run_in_parallel

_KEY = ["user_id", "rank"]
# Added to an artist's total weight to discount similarities based on only one or two sessions.
_SHRINKAGE = 5
# Votes are summed as integer millionths, so totals are order-independent and stable across reruns.
_VOTE_SCALE = 1e6


def recommend_artists(
    events: DataFrame, learn_before: date, count: int = 10, neighbours: int = 20
) -> EvaluationResult:
    """Recommend `count` unheard artists to each user, training on plays before `learn_before`.

    The model is item-based k-nearest neighbours: every artist a user has played votes for the
    `neighbours` artists most often played adjacent to it. Artists without votes follow in order
    of popularity, so a list is short only if the user has heard nearly every artist. Later plays
    are held out to compare the hit rate against a popularity baseline.
    """
    plays = filter_plays_with_artist(events, "ts", "user_id")
    is_training = col("ts") < epoch_millis(learn_before)
    play_counts = checkpoint_rows(
        plays.filter(is_training).groupBy("user_id", "artist").count()
    )
    listener_counts = play_counts.groupBy("artist").count()
    ranks = written(
        with_sequential_id(listener_counts, "rank", 0, [desc("count"), "artist"]).drop(
            "count"
        )
    )
    history = skew_join(play_counts, ranks, ["artist"]).drop("artist")
    similarities = _nearest_neighbours(
        remap_edges(artist_affinity(plays.filter(is_training)), ranks), neighbours
    )

    top_voted, popular = run_in_parallel(
        events.sparkSession,
        lambda: checkpoint_rows(_top_voted_artists(similarities, history, count)),
        lambda: checkpoint_rows(_most_popular_unheard(history, ranks.count(), count)),
    )
    candidates = top_voted.join(popular, _KEY, "full").fillna(0.0, "score")
    top_artists = checkpoint_rows(
        top_per_group(candidates, ["user_id"], [desc("score"), "rank"], count)
    )
    predictions = skew_join(top_artists, ranks, ["rank"]).select(
        "user_id", "position", "artist", "score"
    )

    held_out = plays.filter(~is_training).select("user_id", "artist").distinct()
    metrics = _hit_rates(
        skew_join(held_out, ranks, ["artist"]),
        history,
        model=top_artists,
        popular=popular,
    )
    return report_evaluation("artist recommendations", predictions, metrics)


def _nearest_neighbours(affinity: DataFrame, neighbours: int) -> DataFrame:
    """Return the top `target` artists per `source`, with the normalised weight as `strength`."""
    edges = checkpoint_rows(affinity)
    totals = edges.groupBy("source").agg(F.sum("weight").alias("total_weight"))
    nearest = top_per_group(edges, ["source"], [desc("weight"), "target"], neighbours)
    strength = col("weight") / (_SHRINKAGE + col("total_weight"))
    return nearest.join(totals, "source").select(
        "source", "target", strength.alias("strength")
    )


def _top_voted_artists(
    similarities: DataFrame, history: DataFrame, count: int
) -> DataFrame:
    """Return each user's top unheard artists, scored by weighted votes from their play history."""
    vote = ceil(_VOTE_SCALE * col("strength") * log1p("count"))
    scores = (
        skew_join(history, similarities.withColumnRenamed("source", "rank"), ["rank"])
        .groupBy("user_id", col("target").alias("rank"))
        .agg((F.sum(vote) / _VOTE_SCALE).alias("score"))
    )
    unheard = scores.join(history, _KEY, "left").filter("count IS NULL")
    top_artists = top_per_group(unheard, ["user_id"], [desc("score"), "rank"], count)
    return top_artists.select(*_KEY, "score")


def _most_popular_unheard(
    history: DataFrame, artist_count: int, count: int
) -> DataFrame:
    """Return each user's most popular unheard artists by finding the first gaps in their ranks."""
    # Add a sentinel one past the last rank so that the trailing gap is detected.
    sentinels = history.select("user_id", lit(artist_count)).distinct()
    gaps = missing_ranges(history.select(*_KEY).union(sentinels), "user_id", "rank")
    gap_start = col("first_missing")
    candidate_ranks = sequence(gap_start, least("last_missing", gap_start + count))
    first_gaps = top_per_group(gaps, ["user_id"], ["first_missing"], count)
    unheard = first_gaps.select("user_id", explode(candidate_ranks).alias("rank"))
    return top_per_group(unheard, ["user_id"], ["rank"], count).select(*_KEY)


def _hit_rates(
    held_out: DataFrame, history: DataFrame, model: DataFrame, popular: DataFrame
) -> dict:
    """Compute hit rates over known users who later play a known artist for the first time."""
    discoveries = held_out.join(history, _KEY, "left").filter("count IS NULL")
    hits_per_user = (
        discoveries.join(model, _KEY, "left")
        .join(popular.withColumn("is_popular", lit(True)), _KEY, "left")
        .groupBy("user_id")
        .agg(
            F.count("score").alias("by_model"),
            F.count("is_popular").alias("by_popularity"),
        )
        .join(model.filter("position = 1").select("user_id"), "user_id")
    )
    metrics = hits_per_user.agg(
        F.count("*").alias("test_users"),
        avg(sign("by_model")).alias("hit_rate"),
        avg(sign("by_popularity")).alias("popularity_hit_rate"),
    )
    return metrics.first().asDict()
