"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
cumulative word count of its queue, including the document itself, divided by the source's target.
Merging the queues by finish time keeps every prefix of the mix at the target proportions, and the
mix is truncated at the word budget (Demers, Keshav and Shenker, 1989).

The implementation uses only DataFrame functions on narrow rows. Both running totals are computed
over range partitions, so no source has to fit into a single task.

A null source is treated like any other source. Null and empty texts have no words and are never
selected, nor are sources without a positive weight. Duplicate rows count as separate documents.
Ties are broken by row values, so results are deterministic. Empty input produces an empty mix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)

from playmart.functions.columns import ColumnOrName, floor_div, total
from playmart.llm.rows import (
    null_safe_lookup_join,
    name_key,
    fetch_rows_by_digest,
    row_digest,
    unpack_row,
)
from playmart.llm.texts import WHITESPACE_WORD_PATTERN
from playmart.operators.serial import with_sequential_id
from playmart.scratch import written

# `monotonically_increasing_id` stores the partition ID above the lower 33 bits.
_ROW_BITS = 33
# Copies of a document that start in the same range of this many words are shuffled as one row.
_WORDS_PER_RANGE = 2**16


@dataclass(frozen=True)
class Mix:
    """The result of `fair_mix`.

    `items` has one row per document, identified by `ticket`. `served` has one row per selected
    copy, where `mix_offset` is the position of its first word in the mix.
    """

    corpus: DataFrame
    items: DataFrame
    served: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size`, source size and `target`, words `taken` and `copies`."""
        counts_df = self.items.join(
            self.served.groupBy("ticket").count(), "ticket", "left"
        )
        copies = zeroifnull("count")
        selected_words = (copies * col("size")).alias("taken")
        return counts_df.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            selected_words,
            copies.alias("copies"),
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with all its columns, one row per selected copy, in mix order."""
        offset_bucket = floor_div("mix_offset", _WORDS_PER_RANGE).alias("stretch")
        offsets_df = self.served.groupBy("digest", offset_bucket).agg(
            collect_list("mix_offset").alias("at")
        )
        fetched_df = fetch_rows_by_digest(self.corpus, offsets_df).select(
            "row", "stretch", "at"
        )
        copies_df = fetched_df.repartitionByRange("stretch").select(
            "row", explode("at").alias("at")
        )
        return unpack_row(copies_df.sortWithinPartitions("at"))


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WHITESPACE_WORD_PATTERN))).cast("long")


def cycled_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, in code point order, nulls last."""
    sources_df = documents.select("source").distinct()
    numbered_df = with_sequential_id(
        sources_df, "place", start=0, order=[name_key("source")]
    )
    weight = lit([float(weight) for weight in cycle])[
        (col("place") % len(cycle)).cast("int")
    ]
    return numbered_df.select("source", weight.alias("weight"))


def fair_mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    size: Column | None = None,
) -> Mix:
    """Mix `volume` times the corpus word count in proportion to `weights` (`source`, `weight`).

    Each document is selected at most `max_epochs` times. Any resulting shortfall in a source is
    redistributed among the others by weight. Pass `size` to use a measure other than word count.
    """
    if volume < 0 or max_epochs < 1:
        raise ValueError("a mix takes a volume of 0 or more and at least one epoch")
    doc_sizes_df = written(
        documents.select(
            "doc_id",
            "source",
            (word_count("text") if size is None else zeroifnull(size)).alias("size"),
            row_digest(documents).alias("digest"),
            monotonically_increasing_id().alias("ticket"),
        )
    )
    sources_df = written(
        doc_sizes_df.select("source", "size")
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(total("size"), greatest(F.max("weight").cast("double"), lit(0.0)))
        .toDF("source", "source_size", "weight")
    )
    budget = volume * sources_df.agg(total("source_size")).first()[0]
    items_df = null_safe_lookup_join(
        doc_sizes_df, _with_source_targets(sources_df, budget, max_epochs), "source"
    )

    epochs = explode(sequence(lit(1), lit(max_epochs))).alias("epoch")
    queues_df = items_df.filter("size > 0 AND target > 0").select("*", epochs)
    shuffle_order = [
        "epoch",
        xxhash64(lit(seed), "epoch", "doc_id"),
        "digest",
        "ticket",
    ]
    cumulative_df = _with_running_total(queues_df, name_key("source"), shuffle_order)
    finish_times_df = cumulative_df.withColumn("finish", col("so_far") / col("target"))
    merged_df = _with_running_total(
        finish_times_df, lit(0), ["finish", "source", "digest", "ticket"]
    )
    selected_df = merged_df.filter(col("so_far") <= budget).select(
        "ticket", "digest", (col("so_far") - col("size")).alias("mix_offset")
    )
    return Mix(documents, items_df, selected_df)


def _with_source_targets(
    sources_df: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` by water-filling: split `budget` by weight, capped at capacity."""
    capacity = col("source_size") * float(max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_exhausted = weight * level >= capacity
        totals_df = sources_df.agg(
            total(capacity, where=is_exhausted), total(weight, where=~is_exhausted)
        )
        exhausted_capacity, active_weight = totals_df.first()
        if (
            not active_weight
            or (next_level := (budget - exhausted_capacity) / active_weight) <= level
        ):
            return sources_df.withColumn(
                "target", least(weight * level, capacity)
            ).drop("weight")
        level = next_level


def _with_running_total(
    df: DataFrame, group_key: Column, order: Sequence[ColumnOrName]
) -> DataFrame:
    """Set `so_far` to the running total of `size` per `group_key`. `order` must have no ties.

    Rows are range-partitioned by a global sort. Each partition computes a local running total and
    adds the totals of the preceding partitions.
    """
    sorted_df = df.withColumn("queue", group_key).orderBy("queue", *order)
    indexed_df = written(sorted_df.withColumn("stamp", monotonically_increasing_id()))
    partitioned_df = indexed_df.withColumn("range", shiftright("stamp", _ROW_BITS))
    offset_window = Window.partitionBy("queue").orderBy("range")
    totals_df = partitioned_df.groupBy("queue", "range").agg(
        F.sum("size").alias("words")
    )
    offsets_df = totals_df.withColumn(
        "before", F.sum("words").over(offset_window) - col("words")
    )
    local_window = Window.partitionBy("queue", "range").orderBy("stamp")
    return (
        partitioned_df.join(offsets_df, ["queue", "range"])
        .withColumn("so_far", col("before") + F.sum("size").over(local_window))
        .drop("queue", "range", "stamp", "words", "before")
    )
