"""Parsing of the activity log's CSV export.

Parsed records contain file metadata and the 17 fields as strings, with empty fields read as null.
A record with the wrong field count gets the `reason` 'malformed' and keeps its `raw_text`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    inline,
    isnotnull,
    struct,
    to_csv,
    when,
)

from playmart.files import escape_glob
from playmart.functions.numbers import (
    parse_number,
    parse_truncated_number,
    parse_integer,
)
from playmart.schemas import CSV_FIELDS, EVENT_TYPES, LINE_METADATA, to_ddl
from playmart.sources.folders import build_recursive_reader, with_line_metadata

# RFC 4180 quoting: inner quotes are doubled and no other character is special.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

_SCHEMA = to_ddl(dict.fromkeys([*CSV_FIELDS, "_malformed"], "string"))


def _csv_options(delimiter: str) -> dict[str, str]:
    return {**CSV_DIALECT, "sep": delimiter, "columnNameOfCorruptRecord": "_malformed"}


def _with_reject_reason(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.select(
        *LINE_METADATA,
        when(isnotnull("_malformed"), "malformed").alias("reason"),
        col("_malformed").alias("raw_text"),
        *CSV_FIELDS,
    )


def parse_event_csv(
    lines: DataFrame, delimiter: str = ",", header_records: int = 1
) -> DataFrame:
    """Parse landed CSV records, skipping the first `header_records` of each file."""
    # Use a generator so that the optimizer cannot duplicate the parse in downstream filters.
    fields = inline(array(from_csv("raw_text", _SCHEMA, _csv_options(delimiter))))
    records = lines.filter(col("line_no") > header_records).select("*", fields)
    # The parser does not flag blank records as malformed, so also check for a delimiter.
    is_malformed = col("_malformed").isNotNull() | ~col("raw_text").contains(delimiter)
    return _with_reject_reason(
        records.withColumn("_malformed", when(is_malformed, col("raw_text")))
    )


def read_event_csv(
    spark: SparkSession, folder: str, delimiter: str = ",", header_records: int = 1
) -> DataFrame:
    """Parse every file under `folder`, skipping blank lines and each file's header records.

    Quoted fields may contain line breaks, so files are read in parallel but are not splittable.
    """
    reader = (
        build_recursive_reader(spark)
        .schema(_SCHEMA)
        .options(multiLine=True, **_csv_options(delimiter))
    )
    records = with_line_metadata(reader.csv(escape_glob(folder)), folder)
    return _with_reject_reason(records.filter(col("line_no") > header_records))


def to_csv_lines(records: DataFrame) -> DataFrame:
    """Serialize each parsed record to a `raw_text` that round-trips through `parse_event_csv`."""
    text = coalesce("raw_text", to_csv(struct(*CSV_FIELDS), CSV_DIALECT))
    return records.select(*LINE_METADATA, text.alias("raw_text"))


def cast_numeric_fields(records: DataFrame, length_type: str = "double") -> DataFrame:
    """Cast the numeric fields to their types. Invalid values become null; no record is dropped.

    The export rounds `ts` and `registration` to six digits: do not derive times of day from it.
    """
    integer_cols = ("item_in_session", "session_id", "status", "user_id")
    return records.withColumns(
        {
            **{name: parse_integer(name, EVENT_TYPES[name]) for name in integer_cols},
            "length": parse_number("length", length_type),
            "registration": parse_truncated_number("registration"),
            "ts": parse_truncated_number("ts"),
        }
    )
