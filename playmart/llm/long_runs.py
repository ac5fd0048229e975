"""Chunked lattice decoding for arbitrarily long words, such as gene sequences or separator lines.

Folding over a whole word copies the survivor array at every step, which is quadratic in the word's
length. Lookback is bounded by the maximum piece length, so long words are folded in chunks instead,
each starting from the last survivors of the previous chunk. The resulting path is identical.

A word's chunks are deduplicated and joined with the piece table in parallel. Their edges are then
regrouped by word as packed integers, and only one chunk is unpacked at a time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    posexplode,
    regexp_extract_all,
    reverse,
    right,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from playmart.llm.lattice import (
    decode_edge,
    fold_edges,
    build_lattices,
    initial_survivors,
)
from playmart.llm.pieces import PieceModel

CHUNK_CHARACTERS = 256


def best_paths_chunked(
    words_df: DataFrame,
    keys: Sequence[str],
    model: PieceModel,
    num_partitions: int,
    chunk_size: int = CHUNK_CHARACTERS,
) -> DataFrame:
    """Compute the same result as `best_paths`, folding `chunk_size` characters at a time.

    `keys` must uniquely identify each `word`. They are copied to every edge, so they should not
    include the word itself.
    """
    chunks_df = _split_into_chunks(
        words_df, keys, model.longest, max(chunk_size, model.longest), num_partitions
    )
    lattices_df = (
        build_lattices(chunks_df, chunks_df.columns, model, first_stop=col("lead") + 1)
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(collect_list(struct("turns", "codes")).alias("stretches"))
    )
    return lattices_df.select(
        *keys, _backtrack(_fold_chunks(col("stretches"), model)).alias("ids")
    )


def _split_into_chunks(
    words_df: DataFrame,
    keys: Sequence[str],
    overlap: int,
    chunk_size: int,
    num_partitions: int,
) -> DataFrame:
    """Split each word into overlapping chunks and deduplicate them.

    In the result, `word` is the chunk prefixed with `lead` characters of the previous chunk, and
    `turns` lists the positions at which the chunk occurs.
    """
    chunks = regexp_extract_all("word", lit(f"(?s).{{1,{chunk_size}}}"), 0)
    overlapping = zip_with(
        array_prepend(chunks, ""),
        chunks,
        lambda previous, current: concat(right(previous, lit(overlap)), current),
    )
    return (
        words_df.select(
            *keys, posexplode(array_compact(overlapping)).alias("turn", "word")
        )
        .repartition(num_partitions, *keys, "word")
        .groupBy(
            *keys, "word", when(col("turn") > 0, overlap).otherwise(0).alias("lead")
        )
        .agg(collect_list("turn").alias("turns"))
    )


def _fold_chunks(chunks: Column, model: PieceModel) -> Column:
    """Return the survivor codes from the end of the word to its start, as one array per chunk.

    A chunk that leaves the carried-over survivors unchanged is marked `steady`, and its consecutive
    repeats reuse the result instead of being folded again.
    """

    def expand_occurrences(chunk: Column, index: Column) -> Column:
        return transform(
            chunk["turns"], lambda position: _struct(turn=position, index=index)
        )

    def process_chunk(state: Column, occurrence: Column) -> Column:
        def update_state(_: Column, survivors: Column) -> Column:
            new_codes = F.slice(
                survivors["code"], size(state["recent"]) + 1, size(survivors)
            )
            recent = F.slice(survivors, -model.longest, model.longest)
            return _struct(
                recent=recent,
                steady=when(recent == state["recent"], occurrence["index"]).otherwise(
                    -1
                ),
                done=concat(array(reverse(new_codes)), state["done"]),
            )

        codes = get(chunks, occurrence["index"])["codes"]
        # Bind the fold to a lambda argument so it is evaluated once, not once per reference.
        next_state = aggregate(
            array(fold_edges(codes, state["recent"], model)), state, update_state
        )
        reused_state = state.withField(
            "done", concat(F.slice(state["done"], 1, 1), state["done"])
        )
        return when(occurrence["index"] == state["steady"], reused_state).otherwise(
            next_state
        )

    occurrences = sort_array(flatten(transform(chunks, expand_occurrences)))
    initial_state = _struct(
        recent=initial_survivors(model),
        steady=lit(-1),
        done=_empty_array("array<long>"),
    )
    return aggregate(occurrences, initial_state, process_chunk)["done"]


def _backtrack(survivors: Column) -> Column:
    """Recover piece IDs from the end of the word, skipping survivors that end in a chosen piece."""

    def visit_edge(path: Column, code: Column) -> Column:
        edge = decode_edge(code)
        selected = _struct(
            skip=edge["stop"] - edge["start"] - 1,
            ids=concat(array(edge["piece_id"]), path["ids"]),
        )
        skipped = _struct(skip=path["skip"] - 1, ids=path["ids"])
        return when(path["skip"] == 0, selected).otherwise(skipped)

    def backtrack_chunk(state: Column, codes: Column) -> Column:
        def update_state(path: Column) -> Column:
            return _struct(
                skip=path["skip"], ids=concat(array(path["ids"]), state["ids"])
            )

        return aggregate(
            codes,
            _struct(skip=state["skip"], ids=_empty_array("int")),
            visit_edge,
            update_state,
        )

    initial_state = _struct(skip=lit(0), ids=_empty_array("array<int>"))
    return flatten(aggregate(survivors, initial_state, backtrack_chunk)["ids"])


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _empty_array(element_type: str) -> Column:
    return array().cast(f"array<{element_type}>")
