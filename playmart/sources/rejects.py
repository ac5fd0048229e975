"""Helpers for handling rejected records.

Parsers never drop invalid records; they flag them with a `reason`. A record is valid if and only
if its reason is null. Loads write invalid records to a rejects table so they can be repaired.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from playmart.schemas import FILE_ORDER
from playmart.sinks.table import Table

REJECT_COLUMNS = {
    "source_file": "string",
    "line_no": "bigint",
    "reason": "string",
    "raw_text": "string",
}


def rejects_table(name: str) -> Table:
    """Return the rejects table definition for the table `name`."""
    return Table(f"{name}_rejects", REJECT_COLUMNS, key=FILE_ORDER)


def with_reject_columns(records: DataFrame) -> DataFrame:
    """Add defaults for missing reject columns. Whole-file records get `line_no` 1."""
    defaults = {"line_no": 1, "reason": None, "raw_text": None}
    missing = {
        name: lit(value).cast(REJECT_COLUMNS[name])
        for name, value in defaults.items()
        if name not in records.columns
    }
    return records.withColumns(missing) if missing else records


def reject_unless(records: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set `reason` on records that fail `condition`, preserving any existing reason."""
    reject_reason = when(condition, None).otherwise(reason)
    return with_reject_columns(records).withColumn(
        "reason", coalesce("reason", reject_reason)
    )


def filter_valid(records: DataFrame) -> DataFrame:
    """Return records with no reject reason."""
    return records.filter("reason IS NULL")


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return rejected records in the rejects table schema."""
    return (
        with_reject_columns(records)
        .filter("reason IS NOT NULL")
        .select(*REJECT_COLUMNS)
    )
