"""Readers for feeds landed by a collector, each a Parquet file or directory, `<name>.parquet`.

`log_events` and `song_records` are typed but not cleaned. `log_lines`, `event_csv_lines` and
`song_files` hold raw text. `stored_users` is a snapshot of the users table before the logs begin.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playmart.files import Folder, escape_glob
from playmart.schemas import (
    EVENT_TYPES,
    FILE_METADATA,
    LINE_METADATA,
    SONG_TYPES,
    USER_TYPES,
    to_ddl,
)

LANDED_TABLES = {
    "log_events": {**LINE_METADATA, **EVENT_TYPES},
    "log_lines": {**LINE_METADATA, "raw_text": "string"},
    "event_csv_lines": {**LINE_METADATA, "raw_text": "string"},
    "song_records": {**FILE_METADATA, **SONG_TYPES},
    "song_files": {**FILE_METADATA, "raw_text": "string"},
    "stored_users": USER_TYPES,
}


def landed_path(data_dir: str, name: str) -> str:
    """Return the path of a landed table."""
    return f"{data_dir}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    path = escape_glob(landed_path(data_dir, name))
    return spark.read.schema(to_ddl(LANDED_TABLES[name])).parquet(path)


def read_log_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the typed activity log and the typed song catalog."""
    return read_landed(spark, data_dir, "log_events"), read_landed(
        spark, data_dir, "song_records"
    )


def read_json_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the song files and the log lines as raw text."""
    return read_landed(spark, data_dir, "song_files"), read_landed(
        spark, data_dir, "log_lines"
    )


def landed_before(cutoff_date: date) -> Column:
    """Return a predicate for rows whose file arrived before the start of `cutoff_date`."""
    return col("landed_at") < lit(cutoff_date.isoformat()).cast("timestamp_ntz")


def filter_by_arrival_date(
    df: DataFrame, since: date | None = None, before: date | None = None
) -> DataFrame:
    """Filter to a load's arrival window, from `since` (inclusive) to `before` (exclusive)."""
    if since:
        df = df.filter(~landed_before(since))
    return df.filter(landed_before(before)) if before else df


def stream_landed(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a landed table as a stream of incoming files."""
    path = escape_glob(f"{data_dir}/{name}")
    # A file stream source requires a directory or a glob, so match a single file with a glob.
    suffix = (
        ".parquet"
        if Folder(spark, data_dir).is_folder(f"{name}.parquet")
        else ".{parquet}"
    )
    reader = spark.readStream.schema(to_ddl(LANDED_TABLES[name]))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path + suffix)
