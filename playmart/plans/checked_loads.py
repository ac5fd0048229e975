"""Loads that enforce star schema constraints and quarantine invalid rows with a reason.

A database would abort on the first invalid row. Here every row is written either to the table or,
untruncated, to its quarantine table. With `strict`, a violation aborts the load before any write.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame

from playmart.functions.clock import millis_to_timestamp
from playmart.schemas import EVENT_TYPES, LINE_METADATA
from playmart.sinks import constraints
from playmart.sinks.store import Store
from playmart.sinks.table import Table
from playmart.star.plays import filter_plays
from playmart.star.tables import SONGPLAYS, SONGS

ACCEPTED_PLAYS = Table("accepted_plays", {**LINE_METADATA, **EVENT_TYPES})
SONGS_WITH_SOURCE_FILE = SONGS.variant({"source_file": "string"})


def load_checked_plays(store: Store, events: DataFrame, strict: bool = False) -> None:
    """Load plays, quarantining violations of the fact table's not-null and length constraints."""
    rules = {
        **constraints.not_null_rules(SONGPLAYS.required),
        **constraints.length_rules(SONGPLAYS.max_chars),
    }
    plays = filter_plays(events).withColumn("start_time", millis_to_timestamp("ts"))
    validated = constraints.with_first_violation(plays, rules)
    constraints.write_with_quarantine(store, ACCEPTED_PLAYS, validated, strict)


def load_checked_songs(store: Store, records: DataFrame, strict: bool = False) -> None:
    """Load the songs table, enforcing its primary key, not-null and length constraints.

    Keeps the first valid record per song ID. Rejected records are ignored during deduplication.
    """
    rules = {
        **constraints.not_null_rules([*SONGS.key, *SONGS.required]),
        "too_long": reduce(
            operator.or_, constraints.length_rules(SONGS.max_chars).values()
        ),
    }
    validated = constraints.with_first_violation(records, rules)
    validated = constraints.flag_duplicate_keys(validated, SONGS.key, ["source_file"])
    constraints.write_with_quarantine(store, SONGS_WITH_SOURCE_FILE, validated, strict)
