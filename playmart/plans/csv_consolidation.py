"""Consolidate the daily event CSV files into one dataset of rows with a non-null artist.

The output has the eleven fields that the serving tables need, for tools that read only CSV.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, isnotnull, isnull

from playmart.schemas import camel_case
from playmart.scratch import spooled
from playmart.sinks.exports import ExportFolder
from playmart.sinks.table import Table
from playmart.sources.event_csv import CSV_DIALECT, read_event_csv
from playmart.sources.rejects import REJECT_COLUMNS, filter_rejected, rejects_table
from playmart.steps import run_in_parallel

log = logging.getLogger(__name__)

OUTPUT_FIELDS = (
    "artist",
    "first_name",
    "gender",
    "item_in_session",
    "last_name",
    "length",
    "level",
    "location",
    "session_id",
    "song",
    "user_id",
)

CONSOLIDATED_EVENTS = Table(
    "consolidated_events",
    {camel_case(name): "string" for name in OUTPUT_FIELDS},
    format="csv",
    options={**CSV_DIALECT, "header": "true", "quoteAll": "true", "multiLine": "true"},
)


def consolidate_csv_folder(
    spark: SparkSession, csv_folder: str, location: str
) -> dict[str, int]:
    """Consolidate the CSV files under a folder into one dataset of rows with a non-null artist."""
    return consolidate_events(
        ExportFolder(spark, location), read_event_csv(spark, csv_folder)
    )


def consolidate_events(output: ExportFolder, records: DataFrame) -> dict[str, int]:
    """Overwrite the consolidated CSV dataset, with a header per part file and all fields quoted.

    Values are kept as raw strings, even if invalid. Malformed records go to the rejects table.
    Returns counts of the files containing records, the records read and the records written.
    """
    is_exportable = isnull("reason") & isnotnull("artist")
    with spooled(records.select(*REJECT_COLUMNS, *OUTPUT_FIELDS)) as parsed:
        export_df = (
            parsed.filter(is_exportable)
            .select(*OUTPUT_FIELDS)
            .toDF(*CONSOLIDATED_EVENTS.columns)
        )
        counts = parsed.agg(
            count_distinct("source_file").alias("files_read"),
            count("*").alias("records_read"),
            count_if(is_exportable).alias("records_written"),
        )
        metrics, *_ = run_in_parallel(
            output.spark,
            lambda: counts.first().asDict(),
            lambda: output.replace(CONSOLIDATED_EVENTS, export_df),
            lambda: output.replace(
                rejects_table(CONSOLIDATED_EVENTS.name), filter_rejected(parsed)
            ),
        )
    log.info(
        "kept %(records_written)d of %(records_read)d records in %(files_read)d files",
        metrics,
    )
    return metrics


def read_consolidated(output: ExportFolder) -> DataFrame:
    """Read the consolidated CSV files, restoring the snake_case event column names."""
    return output.read(CONSOLIDATED_EVENTS).toDF(*OUTPUT_FIELDS)
