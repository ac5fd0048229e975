"""Viterbi segmentation of words into pieces, using built-in Spark functions.

Every substring up to the maximum piece length is joined with the piece table. The matches are the
edges of the word's lattice. Each is encoded as one integer, then the edges are grouped by word and
folded with `aggregate` in order of end position, keeping one survivor (best incoming edge) per
position. A second fold backtracks through the survivors.

For a unigram model, the survivor is the edge with the highest cumulative score. BPE scores only
encode merge order, so summing them would not reproduce the model's IDs. For BPE, the survivor is
the longest edge whose merge constraint is satisfied by the preceding survivors.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    get,
    greatest,
    length,
    lit,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from playmart.llm.merges import CONSTRAINT_FIELDS
from playmart.llm.pieces import PieceModel

# An edge's `code` bit-packs its stop, start and piece ID, so sorting codes gives the fold order.
_STOP_SHIFT, _START_SHIFT = 48, 32


def best_paths(
    words_df: DataFrame, keys: Sequence[str], model: PieceModel
) -> DataFrame:
    """Return the `keys` and piece `ids` of each `word`. Every character must itself be a piece.

    If the input is already partitioned by a subset of `keys`, no edges are shuffled.
    """
    survivors = fold_edges(col("codes"), initial_survivors(model), model)
    lattices_df = build_lattices(words_df, keys, model, first_stop=lit(1))
    ids = _backtrack(col("survivors")).alias("ids")
    return lattices_df.withColumn("survivors", survivors).select(*keys, ids)


def build_lattices(
    words_df: DataFrame, keys: Sequence[str], model: PieceModel, first_stop: Column
) -> DataFrame:
    """Return each word's `keys` and the sorted `codes` of edges ending at or after `first_stop`.

    The piece table is broadcast, since a model's vocabulary is fixed.
    """
    pieces_df = words_df.sparkSession.createDataFrame(
        model.table.select(["piece", "piece_id"])
    )
    stop = col("stop")
    start = col("start")
    piece = col("piece")
    starts = sequence(greatest(stop - model.longest, lit(0)), stop - 1)
    substring = F.substring("word", start + 1, stop - start)
    # A hash is a much faster join key than a string. Checking equality with `between` stops Spark
    # from adding the string to the join key.
    join_condition = (xxhash64(substring) == xxhash64(piece)) & substring.between(
        piece, piece
    )
    span = shiftleft(stop.cast("long"), _STOP_SHIFT - _START_SHIFT) + start
    code = shiftleft(span, _START_SHIFT) + col("piece_id")
    return (
        words_df.withColumn("stop", explode(sequence(first_stop, length("word"))))
        .withColumn("start", explode(starts))
        .join(broadcast(pieces_df), join_condition)
        .groupBy(*keys)
        .agg(sort_array(collect_list(code)).alias("codes"))
    )


def decode_edge(code: Column) -> dict[str, Column]:
    """Unpack an edge code into its `stop`, `start` and `piece_id`."""
    return {
        "stop": shiftright(code, _STOP_SHIFT).cast("int"),
        "start": shiftright(code.bitwiseAND(2**_STOP_SHIFT - 1), _START_SHIFT).cast(
            "int"
        ),
        "piece_id": code.bitwiseAND(2**_START_SHIFT - 1).cast("int"),
    }


def initial_survivors(model: PieceModel) -> Column:
    """Return the empty, typed survivor array used as the fold's initial accumulator."""
    attribute_fields = ", ".join(
        f"{name}: {dtype}" for name, dtype in _piece_attribute_types(model).items()
    )
    edge_type = (
        f"struct<code: long, stop: int, start: int, piece_id: int, {attribute_fields}>"
    )
    return array().cast(f"array<{edge_type}>")


def fold_edges(codes: Column, survivors: Column, model: PieceModel) -> Column:
    """Run the forward pass over the edge `codes`, appending new survivors to `survivors`."""

    def to_edge_struct(code: Column) -> Column:
        edge = {"code": code, **decode_edge(code)}
        for name, dtype in _piece_attribute_types(model).items():
            edge[name] = get(
                _piece_attribute_array(model, name).cast(f"array<{dtype}>"),
                edge["piece_id"],
            )
        return struct(*(value.alias(name) for name, value in edge.items()))

    step = _merge_step if model.is_bpe else _unigram_step
    return aggregate(transform(codes, to_edge_struct), survivors, step)


def _piece_attribute_types(model: PieceModel) -> dict[str, str]:
    """Return the names and types of the piece table columns used to select survivors."""
    return (
        dict.fromkeys(CONSTRAINT_FIELDS, "int") if model.is_bpe else {"score": "double"}
    )


def _piece_attribute_array(model: PieceModel, name: str) -> Column:
    ids = model.table["piece_id"].to_numpy()
    piece_values = model.table[name].to_numpy()
    values_by_id = np.zeros(ids.max() + 1, piece_values.dtype)
    values_by_id[ids] = piece_values
    # Use a single string literal to avoid one JVM call per piece.
    return split(lit(",".join(map(str, values_by_id.tolist()))), ",")


def _merge_step(survivors: Column, edge: Column) -> Column:
    prev_number = element_at(survivors, -edge["back"])["number"]
    meets_constraint = (edge["back"] == 0) | (
        (prev_number >= edge["low"]) & (prev_number <= edge["high"])
    )
    is_best = (size(survivors) < edge["stop"]) & meets_constraint
    return when(is_best, concat(survivors, array(edge))).otherwise(survivors)


def _unigram_step(survivors: Column, edge: Column) -> Column:
    """Keep `edge` if it improves the cumulative path score. Ties keep the longer edge."""
    score = zeroifnull(get(survivors, edge["start"] - 1)["score"]) + edge["score"]
    is_best = coalesce(score > get(survivors, edge["stop"] - 1)["score"], lit(True))
    preceding = F.slice(survivors, 1, edge["stop"] - 1)
    scored_edge = edge.withField("score", score)
    return when(is_best, concat(preceding, array(scored_edge))).otherwise(survivors)


def _backtrack(survivors: Column) -> Column:
    def extend_path(path: Column, edge: Column) -> Column:
        is_predecessor = edge["stop"] == path[0]["start"]
        return when(is_predecessor, concat(array(edge), path)).otherwise(path)

    return aggregate(reverse(survivors), F.slice(survivors, -1, 1), extend_path)[
        "piece_id"
    ]
