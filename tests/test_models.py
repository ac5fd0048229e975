"""Models must report correct observed values, beat their baselines and avoid data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, expr
from playmart.models import expected_sql, forecast, next_month, queries, radio
from playmart.models.evaluation import report_evaluation
from playmart.models.recommendations import recommend_artists
from playmart.models.release_years import estimate_years
from playmart.models.segments import cluster_listeners
from playmart.sources.landed import read_landed
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted,
    run_duckdb_query,
)
from tests.feeds import make_event, make_landed_df, to_epoch_millis

NOVEMBER = date(2018, 11, 1)
DECEMBER = date(2018, 12, 1)
JANUARY = date(2019, 1, 1)
LAST_WEEK_START = datetime(2019, 1, 25)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    """Return the path to a dataset with enough users for meaningful holdout metrics."""
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def events(spark, large_dir):
    return read_landed(spark, large_dir, "log_events")


def get_train_and_holdout_artists(data_dir: str) -> tuple[dict, dict]:
    """Return each user's training-period artists and those first played in the holdout period."""
    train_artists = defaultdict(set)
    holdout_artists = defaultdict(set)
    for user, artist, in_training in run_duckdb_query(
        expected_sql.ARTISTS_HEARD, data_dir
    ):
        (train_artists if in_training else holdout_artists)[user].add(artist)
    return train_artists, holdout_artists


def test_recommends_top_k_unseen_artists_per_user(spark, data_dir):
    train_artists, _ = get_train_and_holdout_artists(data_dir)
    known_artists = set().union(*train_artists.values())
    recommendations = defaultdict(list)
    for user, *entry in collect_sorted(queries.artist_recommendations(spark, data_dir)):
        recommendations[user].append(entry)
    assert set(recommendations) == {
        user for user in train_artists if known_artists - train_artists[user]
    }
    for user, entries in recommendations.items():
        ranks, artists, scores = zip(*entries)
        assert ranks == tuple(
            range(1, min(10, len(known_artists - train_artists[user])) + 1)
        )
        assert (
            len(set(artists)) == len(artists)
            and set(artists) <= known_artists - train_artists[user]
        )
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )


def test_recommendations_beat_popularity_baseline_without_leakage(events, large_dir):
    train_artists, holdout_artists = get_train_and_holdout_artists(large_dir)
    listener_counts = Counter(
        artist for artists in train_artists.values() for artist in artists
    )
    by_popularity = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    test_users = [
        user for user in train_artists if holdout_artists[user] & listener_counts.keys()
    ]
    baseline_hits = sum(
        not holdout_artists[user].isdisjoint(
            [a for a in by_popularity if a not in train_artists[user]][:10]
        )
        for user in test_users
    )
    result = recommend_artists(events, JANUARY)
    recommendations = collect_sorted(result.predictions)
    hits = len(
        {
            user
            for user, _, artist, _ in recommendations
            if artist in holdout_artists[user]
        }
    )
    assert hits > 1.2 * baseline_hits
    assert result.metrics == {
        "test_users": len(test_users),
        "hit_rate": pytest.approx(hits / len(test_users)),
        "popularity_hit_rate": pytest.approx(baseline_hits / len(test_users)),
    }
    train_events = events.filter(col("ts") < to_epoch_millis(str(JANUARY)))
    assert (
        collect_sorted(recommend_artists(train_events, JANUARY).predictions)
        == recommendations
    )


@pytest.mark.parametrize(
    "query, facts",
    [
        (queries.upgrade_propensity, expected_sql.FREE_USERS_OF_DECEMBER),
        (queries.listener_churn_risk, expected_sql.ACTIVE_USERS_OF_DECEMBER),
    ],
    ids=["upgrade", "churn"],
)
def test_scored_users_and_labels_match_reference_sql(spark, data_dir, query, facts):
    scored_df = query(spark, data_dir)
    assert_matches_sql(scored_df.drop("probability"), facts, data_dir)
    assert all(
        0 <= probability <= 1
        for (probability,) in collect_sorted(scored_df, "probability")
    )


@pytest.mark.parametrize(
    "model, outcome, least_area",
    [
        (next_month.upgrade_propensity, "upgraded", 0.56),
        (next_month.churn_risk, "churned", 0.62),
    ],
)
def test_next_month_models_meet_min_auc_without_leakage(
    events, model, outcome, least_area
):
    result = model(events, DECEMBER)
    labels, probabilities = map(
        np.array, zip(*collect_sorted(result.predictions, outcome, "probability"))
    )
    margins = probabilities[labels][:, None] - probabilities[~labels]
    auc = (margins > 0).mean() + (margins == 0).mean() / 2
    assert auc >= least_area and result.metrics["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )
    no_holdout_predictions = model(
        events.filter(col("ts") < to_epoch_millis(str(JANUARY))), DECEMBER
    ).predictions
    columns = "user_id", "probability"
    assert_same_rows(
        collect_sorted(no_holdout_predictions, *columns),
        collect_sorted(result.predictions, *columns),
    )


def test_segmented_users_and_day_part_shares_match_reference_sql(spark, data_dir):
    segments_df = queries.listener_segments(spark, data_dir)
    assert_matches_sql(
        segments_df.drop("segment"), expected_sql.DAY_PART_SHARES, data_dir
    )
    assert {segment for (segment,) in collect_sorted(segments_df, "segment")} <= {
        0,
        1,
        2,
        3,
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, data_root, scale):
    users = np.array(
        collect_sorted(queries.listener_segments(spark, f"{data_root}/{scale}"))
    )
    features = users[:, 1:5]
    segments = users[:, 5].astype(int)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[segments]) ** 2).sum() <= total_sum_of_squares / 2


def test_non_training_songs_get_year_estimates_within_training_range(spark, data_dir):
    songs = run_duckdb_query(expected_sql.SONG_YEARS, data_dir)
    train_years = [year for _, year, is_training in songs if is_training]
    estimated = collect_sorted(queries.song_year_estimate(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in estimated], [row[:2] for row in songs if not row[2]]
    )
    for _, _, year in estimated:
        assert (
            min(train_years) <= year <= max(train_years)
            if train_years
            else year is None
        )


def test_year_estimates_beat_median_baseline_without_leakage(spark, large_dir):
    records = read_landed(spark, large_dir, "song_records")
    result = estimate_years(records, NOVEMBER)
    median = np.median(
        [
            row[1]
            for row in run_duckdb_query(expected_sql.SONG_YEARS, large_dir)
            if row[2]
        ]
    )
    actual, estimated = np.array(
        collect_sorted(result.predictions.dropna().drop("song_id"))
    ).T
    mae = np.abs(estimated - actual).mean()
    assert mae <= 0.7 * np.abs(median - actual).mean()
    assert result.metrics["mean_absolute_error"] == pytest.approx(mae)
    masked_year = expr(f"IF(landed_at < TIMESTAMP_NTZ '{NOVEMBER}', year, 0)")
    no_holdout_predictions = estimate_years(
        records.withColumn("year", masked_year), NOVEMBER
    ).predictions
    assert collect_sorted(no_holdout_predictions.drop("known_year")) == collect_sorted(
        result.predictions.drop("known_year")
    )


def test_forecast_covers_every_hour_with_actual_plays(spark, data_dir):
    plays = dict(run_duckdb_query(expected_sql.HOURLY_PLAYS, data_dir))
    hours = [LAST_WEEK_START + timedelta(hours=hour) for hour in range(168)]
    forecast_rows = collect_sorted(queries.hourly_plays_forecast(spark, data_dir))
    assert [row[:2] for row in forecast_rows] == [
        (hour, plays.get(hour, 0)) for hour in hours
    ]
    assert all(0 <= row[2] < np.inf for row in forecast_rows)


def test_forecast_beats_flat_baseline_without_leakage(events, large_dir):
    plays = dict(run_duckdb_query(expected_sql.HOURLY_PLAYS, large_dir))
    baseline = np.mean(
        [plays.get(LAST_WEEK_START - timedelta(hours=lag), 0) for lag in range(1, 673)]
    )
    result = forecast.forecast_hourly_plays(events, LAST_WEEK_START.date())
    actual, predicted = np.array(
        collect_sorted(result.predictions.drop("hour_start"))
    ).T
    mae = np.abs(actual - predicted).mean()
    baseline_mae = np.abs(actual - baseline).mean()
    assert mae <= 0.8 * baseline_mae
    assert result.metrics == pytest.approx(
        {"mean_absolute_error": mae, "flat_baseline_error": baseline_mae}
    )
    train_events = events.filter(col("ts") < to_epoch_millis(str(LAST_WEEK_START)))
    no_holdout_predictions = forecast.forecast_hourly_plays(
        train_events, LAST_WEEK_START.date()
    ).predictions
    columns = "hour_start", "forecast_plays"
    assert_same_rows(
        collect_sorted(no_holdout_predictions, *columns),
        collect_sorted(result.predictions, *columns),
    )


def test_radio_recommendations_are_ranked_and_exclude_seed_song(spark, data_dir):
    recommendations = defaultdict(list)
    for artist, song, rank, *next_song, _, score in collect_sorted(
        queries.song_radio_neighbours(spark, data_dir)
    ):
        recommendations[artist, song].append((rank, tuple(next_song), score))
    for seed, entries in recommendations.items():
        ranks, next_songs, scores = zip(*entries)
        assert ranks == tuple(range(1, len(set(next_songs) - {seed}) + 1))
        assert len(entries) == min(10, len(recommendations) - 1)
        assert list(scores) == sorted(scores, reverse=True) and sum(scores) <= 1 + 1e-9


def test_radio_scores_match_smoothed_transition_probabilities(spark):
    play_order = [
        (f"a{n % 3}", f"s{n}") for n in np.random.default_rng(0).integers(40, size=400)
    ]
    plays = [
        make_event(artist=a, song=s, ts=ts) for ts, (a, s) in enumerate(play_order)
    ]
    transitions = Counter((a, b) for a, b in zip(play_order, play_order[1:]) if a != b)

    def compute_score(seed: tuple, next_song: tuple) -> float:
        artist_successors = [b for a, b in transitions.elements() if a[0] == seed[0]]
        pseudo_count = 100 * artist_successors.count(next_song) / len(artist_successors)
        return (transitions[seed, next_song] + pseudo_count) / (
            sum(transitions[seed, b] for b in set(play_order)) + 100
        )

    expected = [
        (seed[1], rank, score)
        for seed in set(play_order)
        for scores in [
            sorted(
                compute_score(seed, candidate) for candidate in set(play_order) - {seed}
            )
        ]
        for rank, score in enumerate(scores[:-11:-1], start=1)
    ]
    recommendations = radio.recommend_next_songs(
        make_landed_df(spark, "log_events", plays)
    )
    assert_same_rows(
        collect_sorted(recommendations, "song", "position", "score"), expected
    )


def test_metrics_are_printed_without_logging_setup(spark, capsys, caplog):
    with caplog.at_level("WARNING", "playmart"):
        report_evaluation("model", spark.range(0), {"error": 0.5})
    assert "model: error = 0.5" in capsys.readouterr().err


def test_clustering_raises_if_not_converged(events):
    with pytest.raises(RuntimeError, match="still moving"):
        cluster_listeners(events, max_iterations=1)


def test_radio_transitions_follow_play_order(spark):
    play_order = [("Ada", "Tide"), ("Bo", "Ebb"), ("Cy", "Flow")]
    plays = [
        make_event(artist=a, song=s, ts=ts) for ts, (a, s) in enumerate(play_order)
    ] * 2
    recommendations = radio.recommend_next_songs(
        make_landed_df(spark, "log_events", plays)
    )
    assert collect_sorted(
        recommendations.filter("score > 0"), "song", "next_song", "transitions"
    ) == [
        ("Ebb", "Flow", 1),
        ("Tide", "Ebb", 1),
    ]


def test_radio_beats_popularity_baseline_on_holdout_transitions(events):
    metrics = radio.evaluate_radio(events, JANUARY).metrics
    assert metrics["hit_rate"] > 1.5 * metrics["popularity_hit_rate"] > 0
