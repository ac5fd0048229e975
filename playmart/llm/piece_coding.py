"""SentencePiece encoding and decoding of a corpus using a DataFrame-based lattice.

Most words in a corpus are duplicates, so a lattice is built per distinct word:

1. Each task normalises its texts, splits them into words and writes dictionary-encoded blocks:
   the block's distinct words, plus its texts as compressed indices into those words.
2. One shuffle deduplicates words within each region of up to `BLOCKS_PER_REGION` blocks before
   lattice encoding. The region size bounds the skew caused by frequent words.
3. The piece ids are shuffled back to their blocks, where they replace the word indices.

The ids match those of the `sentencepiece` library. Out-of-vocabulary characters fall back to byte
pieces. The lattice of a very long word is processed in chunks, which yields the same path.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    count_distinct,
    count_if,
    explode,
    get,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructType

from playmart.files import Folder, escape_glob
from playmart.functions.columns import ColumnOrName, total
from playmart.llm.arrays import (
    from_lists,
    sizes_to_offsets,
    concat_ranges,
    to_list_array,
)
from playmart.llm.lattice import best_paths
from playmart.llm.long_runs import CHUNK_CHARACTERS, best_paths_chunked
from playmart.llm.pieces import SPACE_MARK, PieceModel
from playmart.llm.rows import MATERIALIZE_CONF, clean_text, unpack_row
from playmart.llm.texts import SMALL_BATCH_CONF, iter_text_slices
from playmart.scratch import new_scratch_path, spooled, written
from playmart.session import session_settings

BLOCK_BYTES = 2**25
BLOCKS_PER_REGION = 256

# A word's `place` bit-packs its partition id, block index and word index within the block.
_BLOCK_BITS, _WORD_BITS = 12, 28
# Bytes of words per lattice task, small enough to group its edges without sort-based aggregation.
_LATTICE_BYTES = 2**19
_SETTINGS = {
    **MATERIALIZE_CONF,
    **SMALL_BATCH_CONF,
    # Concurrent writers for words and texts avoid a sort before the partitioned write.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(_LATTICE_BYTES),
}
_ROWS_PER_BATCH = 2**14
_LEXICON_FIELDS = "place long, ids binary, sizes binary"
_BLOCK_FIELDS = (
    "place long, word string, ids array<int>, counts array<long>, numbers binary"
)


def encode_pieces(
    documents: DataFrame, model: PieceModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace each row's `text` with its `piece_ids`, without BOS or EOS tokens.

    Null and empty texts produce no ids. Texts are never truncated, duplicate rows are preserved,
    and empty input returns no rows. Row order is preserved only within a block.
    """
    payload = struct("*").dropFields("text").alias("row")
    packed = documents.select(payload, clean_text("text").alias("text"))
    row_type = packed.schema["row"].dataType
    schema = StructType.fromDDL(_BLOCK_FIELDS).add("rows", ArrayType(row_type))
    build_blocks = partial(
        _build_blocks, model=model, limit=block_bytes, schema=to_arrow_schema(schema)
    )
    block = shiftright("place", _WORD_BITS).alias("block")
    with session_settings(documents.sparkSession, _SETTINGS), ExitStack() as stack:
        with _stage_words_and_texts(packed.mapInArrow(build_blocks, schema)) as (
            words,
            staged,
        ):
            encoded_words = _encode_distinct_words(
                words.select(block, "place", "word"), model
            )
            paths = stack.enter_context(spooled(encoded_words))
        in_vocab_ids = paths.select(explode("places").alias("place"), "ids")
        all_ids = in_vocab_ids.union(
            staged.where("ids IS NOT NULL").select("place", "ids")
        )
        lexicons = written(
            all_ids.groupBy(block).applyInArrow(_build_lexicon, _LEXICON_FIELDS)
        )

    texts = staged.where("numbers IS NOT NULL").select(
        "place", "rows", "counts", "numbers"
    )
    # A lexicon has the lowest `place` in its block, so it sorts just before the block's texts.
    sorted_blocks = (
        lexicons.unionByName(texts, allowMissingColumns=True)
        .repartition(block)
        .sortWithinPartitions("place")
    )
    output_schema = (
        StructType().add("row", row_type).add("piece_ids", ArrayType(IntegerType()))
    )
    return unpack_row(
        sorted_blocks.mapInArrow(_assemble_piece_ids, output_schema), "piece_ids"
    )


def decode_pieces(model: PieceModel, ids: ColumnOrName) -> Column:
    """Decode an array of piece ids to text, skipping out-of-range ids. Null input returns null.

    The result is the original text after model normalisation, with U+2581 decoded as a space.
    Byte pieces that form invalid UTF-8 decode to U+FFFD.
    """
    surfaces = split(lit(",".join(surface.hex() for surface in model.surfaces())), ",")
    hex_text = array_join(transform(ids, lambda piece_id: get(surfaces, piece_id)), "")
    text = make_valid_utf8(unhex(hex_text).cast("string"))
    adds_dummy_prefix = model.processor().normalize("a").startswith(SPACE_MARK)
    return regexp_replace(text, r"\A ", "") if adds_dummy_prefix else text


@contextmanager
def _stage_words_and_texts(rows: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Stage `rows` as Parquet and yield (word rows, other rows); delete the word rows on exit."""
    spark = rows.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "blocks"))
    flagged = rows.withColumn("is_word", isnotnull("word"))
    flagged.write.partitionBy("is_word").parquet(folder.location)

    def read_partition(partition: str) -> DataFrame:
        paths = [
            escape_glob(f"{folder.location}/{name}")
            for name in folder.matching(partition)
        ]
        return spark.read.schema(rows.schema).parquet(*paths)

    try:
        yield read_partition("is_word=true"), read_partition("is_word=false")
    finally:
        folder.remove_own("is_word=true")


def _encode_distinct_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return the piece `ids` and `places` of each distinct `word` in each region."""
    is_long = length("word") > CHUNK_CHARACTERS
    metrics = count_distinct("block"), total(octet_length("word")), count_if(is_long)
    num_blocks, num_bytes, num_long_words = words.agg(*metrics).first()
    num_tasks = (
        num_bytes // _LATTICE_BYTES + words.sparkSession.sparkContext.defaultParallelism
    )
    region = pmod(F.hash("block"), lit(num_blocks // BLOCKS_PER_REGION + 1))
    distinct = (
        words.select("place", "word", region.alias("region"))
        .repartition(num_tasks, "region", "word")
        .groupBy("region", "word")
        .agg(collect_list("place").alias("places"))
    )
    paths = best_paths(distinct.where(~is_long), distinct.columns, model).select(
        "places", "ids"
    )
    if not num_long_words:
        return paths
    # Sort `places` so that each long word's key is deterministic across task retries.
    long_words = distinct.where(is_long).select(
        sort_array("places").alias("places"), "word"
    )
    return paths.union(best_paths_chunked(long_words, ["places"], model, num_tasks))


def _build_blocks(
    batches: Iterator[pa.RecordBatch], model: PieceModel, limit: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode a partition in blocks; each output row holds a word or a slice of texts."""
    processor = model.processor()
    slices = (
        batch[part] for batch in batches for part in iter_text_slices(batch["text"])
    )
    for block_id, first_slice in enumerate(
        slices, TaskContext.get().partitionId() << _BLOCK_BITS
    ):
        if block_id >> _BLOCK_BITS != TaskContext.get().partitionId():
            raise ValueError(f"a partition may hold at most {2**_BLOCK_BITS} blocks")
        buffer, buffered_bytes = [], 0
        for rows in chain([first_slice], slices):
            texts = [
                processor.normalize(text).encode() for text in rows["text"].to_pylist()
            ]
            data = b"".join(texts)
            offsets = sizes_to_offsets(list(map(len, texts)))
            words, counts = model.splitter.split(np.frombuffer(data, np.uint8), offsets)
            buffer.append(
                (pa.concat_arrays([rows["row"]]), words.dictionary_encode(), counts)
            )
            if (buffered_bytes := buffered_bytes + rows.nbytes) >= limit:
                break
        for columns in _block_columns(buffer, block_id << _WORD_BITS, model):
            defaults = {
                field.name: pa.nulls(len(columns["place"]), field.type)
                for field in schema
            }
            yield from pa.table(defaults | columns).to_batches(_ROWS_PER_BATCH)
        # Workers are reused across tasks, and Arrow would otherwise never release this memory.
        buffer.clear()
        pa.default_memory_pool().release_unused()


def _block_columns(
    buffer: list[tuple], base_key: int, model: PieceModel
) -> Iterator[dict]:
    """Yield a block's columns, indexing words by descending frequency so texts compress well."""
    encoded = [words for _, words, _ in buffer]
    merged = pa.concat_arrays(
        [words.dictionary for words in encoded]
    ).dictionary_encode()
    frequencies = np.concatenate([np.bincount(words.indices) for words in encoded])
    by_frequency = np.argsort(-np.bincount(merged.indices, frequencies), kind="stable")
    word_indices = np.argsort(by_frequency)[merged.indices]
    starts = sizes_to_offsets([len(words.dictionary) for words in encoded])
    for slice_key, (start, (rows, words, counts)) in enumerate(
        zip(starts, buffer), base_key + 1
    ):
        yield {
            "place": [slice_key],
            "rows": to_list_array(rows, [0, len(rows)]),
            "counts": [counts],
            "numbers": [_compress_ints(word_indices[start:][words.indices])],
        }

    words, word_keys = merged.dictionary.take(by_frequency), base_key + np.arange(
        len(by_frequency)
    )
    in_vocab = model.splitter.knows(words)
    yield {"place": word_keys[in_vocab], "word": words.filter(in_vocab)}
    ids = _byte_fallback_ids(words.filter(~in_vocab).to_pylist(), model)
    yield {"place": word_keys[~in_vocab], "ids": pa.array(ids, pa.list_(pa.int32()))}


def _byte_fallback_ids(words: Iterable[str], model: PieceModel) -> Iterator[list[int]]:
    """Yield each word's byte piece ids, or a single unknown id if the model has no byte pieces."""
    processor = model.processor()
    for word in words:
        ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in word.encode()])
        yield ids[:1] if processor.is_unknown(ids[0]) else ids


def _build_lexicon(answers: pa.Table) -> pa.Table:
    word_keys, (ids, sizes) = answers["place"].to_numpy(), from_lists(answers["ids"])
    order = np.argsort(word_keys)
    ids = ids[concat_ranges(sizes_to_offsets(sizes)[order], sizes[order])]
    sizes = sizes[order]
    columns = {
        "place": word_keys.min(),
        "ids": _compress_ints(ids),
        "sizes": _compress_ints(sizes),
    }
    return pa.Table.from_pylist([columns])


def _assemble_piece_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids = sizes = starts = np.zeros(0, np.int32)
    for row in chain.from_iterable(batch.to_struct_array() for batch in batches):
        if row["ids"].is_valid:
            ids = _decompress_ints(row["ids"].as_py())
            sizes = _decompress_ints(row["sizes"].as_py())
            starts = sizes_to_offsets(sizes)
        else:
            indices = _decompress_ints(row["numbers"].as_py())
            offsets = sizes_to_offsets(sizes[indices])[
                sizes_to_offsets(row["counts"].values.to_numpy())
            ]
            piece_ids = to_list_array(
                ids[concat_ranges(starts[indices], sizes[indices])], offsets
            )
            yield pa.record_batch({"row": row["rows"].values, "piece_ids": piece_ids})


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd: one byte per value, then four byte planes for values >= 255."""
    clipped = np.minimum(values, 255).astype(np.uint8)
    planes = values[values >= 255].astype("<i4").view(np.uint8).reshape(-1, 4).T
    return b"".join(
        zstandard.compress(frame.tobytes(), 1) for frame in (clipped, *planes)
    )


def _decompress_ints(data: bytes) -> np.ndarray:
    frames = []
    while data:
        decompressor = zstandard.ZstdDecompressor().decompressobj()
        frames.append(np.frombuffer(decompressor.decompress(data), np.uint8))
        data = decompressor.unused_data
    values = frames[0].astype(np.int32)
    values[values == 255] = np.column_stack(frames[1:]).view("<i4").ravel()
    return values
