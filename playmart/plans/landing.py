"""Ingest folders of raw files into the landed tables that the reports and streams read.

Landed tables save downstream jobs the cost of listing and opening millions of small files.
Ingestion appends only new records, so it is safe to interrupt and rerun. It still reads every file
under the input root, so use a separate root for each large batch.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playmart.files import Folder
from playmart.operators.joins import unseen
from playmart.schemas import FILE_ORDER
from playmart.sinks.table import Table
from playmart.sources.event_csv import to_csv_lines, read_event_csv
from playmart.sources.folders import (
    CSV_ROOT,
    LOG_ROOT,
    SONG_ROOT,
    read_lines,
    read_whole_files,
)
from playmart.sources.json_feeds import parse_log, parse_songs
from playmart.sources.landed import LANDED_TABLES, landed_path, read_landed
from playmart.sources.rejects import filter_valid
from playmart.steps import run_in_parallel


def land_feeds(spark: SparkSession, input_root: str, data_dir: str) -> None:
    """Ingest new files from the feeds found under `input_root` into the tables in `data_dir`.

    Raw tables keep every record, while typed tables keep only those that parse. All six tables
    are created, even if empty.
    """
    jobs = {SONG_ROOT: _land_songs, LOG_ROOT: _land_logs, CSV_ROOT: _land_csv}
    feed_roots = [root for root in jobs if Folder(spark, input_root).is_folder(root)]
    if not feed_roots:
        raise FileNotFoundError(
            f"{input_root} holds none of the folders {', '.join(jobs)}"
        )
    for name, columns in LANDED_TABLES.items():
        Table(name, columns).empty(spark).write.mode("ignore").parquet(
            landed_path(data_dir, name)
        )
    run_in_parallel(
        spark,
        *(
            partial(jobs[root], spark, f"{input_root}/{root}", data_dir)
            for root in feed_roots
        ),
    )


def _land_songs(spark: SparkSession, folder: str, data_dir: str) -> None:
    _append_new_records(read_whole_files(spark, folder), data_dir, "song_files")
    files = read_landed(spark, data_dir, "song_files")
    _append_new_records(files, data_dir, "song_records", parse_songs)


def _land_logs(spark: SparkSession, folder: str, data_dir: str) -> None:
    _append_new_records(read_lines(spark, folder), data_dir, "log_lines")
    lines = read_landed(spark, data_dir, "log_lines")
    _append_new_records(lines, data_dir, "log_events", parse_log)


def _land_csv(spark: SparkSession, folder: str, data_dir: str) -> None:
    records = read_event_csv(spark, folder, header_records=0)
    _append_new_records(to_csv_lines(records), data_dir, "event_csv_lines")


def _append_new_records(
    raw_records: DataFrame,
    data_dir: str,
    table_name: str,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append records not yet in the table; if `parse` is given, append only valid parsed rows.

    Records are compared per line, so a rerun completes any partially ingested file.
    """
    key = [column for column in FILE_ORDER if column in LANDED_TABLES[table_name]]
    with_text = raw_records.filter("raw_text IS NOT NULL")
    new_records = unseen(
        with_text, read_landed(raw_records.sparkSession, data_dir, table_name), key
    )
    rows = filter_valid(parse(new_records)) if parse else new_records
    rows.select(*LANDED_TABLES[table_name]).write.mode("append").parquet(
        landed_path(data_dir, table_name)
    )
