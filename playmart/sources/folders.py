"""Read directories of raw files into the same schemas as the landed tables.

`source_file` starts with the name of the input directory, as in `log_data/2018/11/a.json`,
and `landed_at` is the file's modification time.

Spark's readers skip empty files and cannot open those whose names start with '.' or '_'. To avoid
dropping either silently, an empty song file is read as an empty string, and a hidden file
produces one row with a null `raw_text`, which the parsers reject as 'hidden'.
"""

from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    count,
    current_timestamp,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    substr,
    timestamp_millis,
)

from playmart.files import Folder, escape_glob
from playmart.functions.columns import total
from playmart.functions.text import path_depth, url_to_path
from playmart.operators.joins import size_aware_join
from playmart.schemas import LINE_METADATA
from playmart.scratch import checkpoint_with_metrics
from playmart.sources.literals import create_literal_df

# The directories of the three raw feeds, relative to the input root.
SONG_ROOT = "song_data"
LOG_ROOT = "log_data"
CSV_ROOT = "event_data"

_SPLIT_KEY = ("source_file", "_split")
# Estimated size of a split's offset row, excluding the file name.
_SPLIT_ROW_BYTES = 48


def build_recursive_reader(spark: SparkSession, names: str = "*") -> DataFrameReader:
    """Return a recursive reader for files whose names match the glob pattern `names`."""
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=names)


def with_file_metadata(scan_df: DataFrame, folder: str) -> DataFrame:
    """Add `source_file` and `landed_at` to a scan of the files under `folder`."""
    source = _source_file(scan_df.sparkSession, folder, "_metadata.file_path")
    return scan_df.select(
        source, _landed_at(col("_metadata.file_modification_time")), "*"
    )


def _source_file(spark: SparkSession, folder: str, url_col: str) -> Column:
    parent, _, _ = Folder(spark, folder).absolute_path().rpartition("/")
    return substr(url_to_path(url_col), lit(len(parent) + 2)).alias("source_file")


def _landed_at(mtime: Column) -> Column:
    return convert_timezone(None, lit("UTC"), mtime.cast("timestamp_ntz")).alias(
        "landed_at"
    )


def _with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin the scan's file splits so that every job reads with the same split boundaries."""
    spark, jdf = scan_df.sparkSession, scan_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _list_skipped_files(scan_df: DataFrame, folder: str, names: str) -> DataFrame:
    """Return metadata for empty files (empty `raw_text`) and hidden files (null `raw_text`)."""
    spark = scan_df.sparkSession
    root = Folder(scan_df.sparkSession, folder)
    # Spark's file listing includes empty files, and it stays in the JVM.
    urls = explode(lit(scan_df._jdf.inputFiles())).alias("url")
    listing_df = (
        spark.range(1, numPartitions=1)
        .select(urls)
        .select(_source_file(spark, folder, "url"))
    )
    empty_files_df = listing_df.join(
        list_files(spark, folder, names), "source_file", "left_anti"
    )

    max_depth = listing_df.agg(F.max(path_depth("source_file"))).first()[0] or 1
    root_name = root.absolute_path().rpartition("/")[2]
    hidden_files = [
        (f"{root_name}/{path}", mtime)
        for depth in range(max_depth + 1)
        for path, mtime in root.filled_files("*/" * depth + "[_.]*").items()
        if fnmatchcase(path.rpartition("/")[2], names)
    ]
    hidden_files_df = create_literal_df(
        spark, hidden_files, {"source_file": "string", "modified": "bigint"}
    )
    # The listing has no modification times, so empty files use the current time as `landed_at`.
    return empty_files_df.select(
        "*", _landed_at(current_timestamp()), lit("").alias("raw_text")
    ).union(
        hidden_files_df.select(
            "source_file", _landed_at(timestamp_millis("modified")), lit(None)
        )
    )


def with_line_metadata(scan_df: DataFrame, folder: str) -> DataFrame:
    """Add file metadata and `line_no`, each record's position in its file, to a scan.

    A large file is read in many splits. Each split numbers its own records, and the row counts of
    the preceding splits give the offset to line numbers, so no task has to read a whole file.
    This costs one extra scan but does not materialize the records.
    """
    indexed_df = scan_df.withColumns(
        {
            "_split": col("_metadata.file_block_start"),
            "_row": monotonically_increasing_id(),
        }
    )
    records = _with_fixed_splits(with_file_metadata(indexed_df, folder))
    last_line = F.sum("_size").over(Window.partitionBy("source_file").orderBy("_split"))
    offsets_df, metrics = checkpoint_with_metrics(
        records.groupBy(*_SPLIT_KEY)
        .agg(count("*").alias("_size"), F.max("_row").alias("_last_row"))
        .select(*_SPLIT_KEY, (last_line - col("_last_row")).alias("_shift")),
        bytes=total(octet_length("source_file") + _SPLIT_ROW_BYTES),
    )
    return (
        size_aware_join(records, offsets_df, _SPLIT_KEY, metrics["bytes"])
        .withColumn("line_no", col("_row") + col("_shift"))
        .select(*LINE_METADATA, *scan_df.columns)
    )


def read_lines(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """Read text files as one row per line, with line metadata and `raw_text`."""
    scan_df = (
        build_recursive_reader(spark, names)
        .schema("raw_text string")
        .text(escape_glob(folder))
    )
    hidden_files_df = _list_skipped_files(scan_df, folder, names).filter(
        "raw_text IS NULL"
    )
    return with_line_metadata(scan_df, folder).unionByName(
        hidden_files_df.withColumn("line_no", lit(1))
    )


def read_whole_files(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """Read text files as one row per file, with file metadata and `raw_text`."""
    reader = build_recursive_reader(spark, names).schema("raw_text string")
    scan_df = reader.text(escape_glob(folder), wholetext=True)
    return with_file_metadata(scan_df, folder).union(
        _list_skipped_files(scan_df, folder, names)
    )


def read_at_depth(
    spark: SparkSession, folder: str, depth: int, whole: bool
) -> DataFrame:
    """Read the text files nested exactly `depth` directories under `folder`.

    Returns file metadata and `raw_text` per line, or per file if `whole` is true.
    No other file is opened, and lines are not numbered.
    """
    pattern = escape_glob(folder) + "/*" * depth
    scan_df = (
        build_recursive_reader(spark)
        .schema("raw_text string")
        .text(pattern, wholetext=whole)
    )
    # The path filter is pushed down to the file listing and prunes files at other depths.
    target_depth = Folder(spark, folder).absolute_path().count("/") + depth + 1
    filtered_df = scan_df.filter(
        path_depth(url_to_path("_metadata.file_path")) == target_depth
    )
    return with_file_metadata(filtered_df, folder)


def read_json_with_inferred_schema(
    spark: SparkSession, folder: str, names: str = "*.json"
) -> DataFrame:
    """Read JSON lines with a schema inferred from all records, for exploring a new feed.

    Inference costs an extra pass, and one unexpected value can change a column's type, so the
    loads use explicit schemas instead.
    """
    return build_recursive_reader(spark, names).json(escape_glob(folder))


def stream_lines(
    spark: SparkSession, folder: str, names: str = "*", files_per_batch: int = 1000
) -> DataFrame:
    """Stream a directory of text files. Streams cannot number lines, so `line_no` is null."""
    reader = spark.readStream.schema("raw_text string").options(
        recursiveFileLookup=True,
        pathGlobFilter=names,
        maxFilesPerTrigger=files_per_batch,
    )
    lines = with_file_metadata(reader.text(escape_glob(folder)), folder)
    return lines.withColumn("line_no", lit(None).cast("bigint"))


def list_files(spark: SparkSession, folder: str, names: str = "*") -> DataFrame:
    """List the files under `folder` with their sizes and arrival times, without opening them."""
    scan_df = (
        build_recursive_reader(spark, names)
        .format("binaryFile")
        .load(escape_glob(folder))
    )
    files = with_file_metadata(scan_df, folder)
    return files.select("source_file", col("length").alias("byte_count"), "landed_at")
