"""Per-task memory requirements for building radio recommendations."""

import re

from playmart.models.radio import recommend_next_songs
from tests.compare import collect_sorted
from tests.feeds import make_event, make_landed_df


def test_candidates_are_merged_without_aggregating_all_pairs(spark, capsys):
    play_order = [("Ada", "Tide"), ("Bo", "Ebb"), ("Ada", "Reef"), ("Cy", "Flow")]
    plays = [
        make_event(artist=artist, song=song, ts=ts)
        for ts, (artist, song) in enumerate(play_order)
    ]
    recommendations = recommend_next_songs(make_landed_df(spark, "log_events", plays))
    recommendations.explain()
    assert not re.search(
        r"Aggregate\(keys=\[source#\w+, target#", capsys.readouterr().out
    )
    assert collect_sorted(
        recommendations.filter("song = 'Tide'"), "position", "next_song", "score"
    ) == [
        (1, "Ebb", 51 / 101),
        (2, "Flow", 50 / 101),
        (3, "Reef", 0.0),
    ]
