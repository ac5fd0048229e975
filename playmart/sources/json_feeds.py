"""Strict parsing of the JSON feeds.

Parsing never drops rows. Every row keeps its file metadata and gets a reject `reason`, which is
null for valid records and otherwise one of:

* 'hidden': null text, representing a file that Spark cannot open because of its name;
* 'blank': empty or whitespace only;
* 'not_json': not exactly one well-formed JSON object;
* 'bad_type': a numeric field contains neither null nor an unquoted number that fits its type.

`raw_text` is kept only for invalid records. Missing keys are null and extra keys are ignored.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    expr,
    from_json,
    get,
    json_object_keys,
    lit,
    map_entries,
    regexp_replace,
    size,
    struct,
    substr,
    substring,
    transform_values,
    when,
)

from playmart.functions.numbers import parse_user_id
from playmart.schemas import EVENT_KEYS, EVENT_TYPES, SONG_TYPES, to_ddl

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}
_BLANK = r"\A[ \t\r\n]*\z"
_STRING_LITERAL = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+)"'

# Maps a value's first character in `with_member_types` to its JSON type; the rest are numbers.
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def _parse_wrapped_in_array(text: Column, record_type: str) -> Column:
    """Parse `text` wrapped in an array, to detect whether it is exactly one JSON value.

    On its own, `from_json` stops after the first object and ignores trailing content.
    """
    envelope = concat(lit('{"records":['), text, lit("]}"))
    # An unmatched ']' would close the array early, but inside an object it is a syntax error.
    object_envelope = concat(lit('{"record":'), text, lit("}"))
    is_safe_to_wrap = (
        ~text.contains("]") | json_object_keys(object_envelope).isNotNull()
    )
    schema = f"records array<{record_type}>, malformed string"
    return from_json(when(is_safe_to_wrap, envelope), schema, _STRICT_JSON_OPTIONS)


def _is_single_record(envelope: Column) -> Column:
    """Return whether the parsed envelope contains exactly one value of the expected type."""
    return envelope["malformed"].isNull() & (size(envelope["records"]) == 1)


def _with_parsed_record(raw_df: DataFrame, record_type: str) -> DataFrame:
    """Parse `raw_text` into `_record`, or null unless it is exactly one `record_type` value."""
    envelope = col("_envelope")
    # Use a generator so that the optimizer cannot duplicate the parse in downstream filters.
    record = explode_outer(when(_is_single_record(envelope), envelope["records"]))
    parsed_df = raw_df.withColumn(
        "_envelope", _parse_wrapped_in_array(col("raw_text"), record_type)
    )
    return parsed_df.select(*raw_df.columns, record.alias("_record"))


def _classify_parse_error(text: Column) -> Column:
    """Return an invalid record's reject reason. Only invalid records incur this second parse."""
    untyped = _parse_wrapped_in_array(text, "struct<_ string>")
    is_object = _is_single_record(untyped) & get(untyped["records"], 0).isNotNull()
    no_content_reason = when(text.isNull(), "hidden").when(text.rlike(_BLANK), "blank")
    return no_content_reason.when(is_object, "bad_type").otherwise("not_json")


def parse_objects(
    raw_df: DataFrame, field_map: Mapping[str, str], types: Mapping[str, str]
) -> DataFrame:
    """Parse `raw_text` using `field_map`, which maps top-level JSON keys to columns in `types`."""
    key_types = {key: types[column] for key, column in field_map.items()}
    # The parser silently reads a number that overflows a double as infinity.
    overflow_conditions = (
        f"abs(_record.`{key}`) = double('inf')"
        for key in field_map
        if key_types[key] == "double"
    )
    is_invalid = expr(" OR ".join(["_record IS NULL", *overflow_conditions]))
    text = col("raw_text")
    return _with_parsed_record(raw_df, f"struct<{to_ddl(key_types)}>").select(
        *(name for name in raw_df.columns if name != "raw_text"),
        when(is_invalid, _classify_parse_error(text)).alias("reason"),
        when(is_invalid, text).alias("raw_text"),
        *(expr(f"_record.`{key}` AS `{column}`") for key, column in field_map.items()),
    )


def parse_log(
    lines: DataFrame,
    field_map: Mapping[str, str] = EVENT_KEYS,
    text_columns: Collection[str] | None = None,
) -> DataFrame:
    """Parse log lines into the event fields.

    `field_map` maps JSON keys to event columns; unmapped columns are null. Pass `text_columns` to
    decode only the string columns that are needed. Numeric fields are always validated.
    """
    # The user ID is a string in the log, and an invalid one should not reject the line.
    types = {**EVENT_TYPES, "user_id": "string"}
    selected_fields = {
        key: column
        for key, column in field_map.items()
        if text_columns is None
        or column in text_columns
        or EVENT_TYPES[column] != "string"
    }
    unmapped = (name for name in types if name not in selected_fields.values())
    null_exprs = (f"CAST(NULL AS {types[name]}) AS `{name}`" for name in unmapped)
    events = parse_objects(lines, selected_fields, types).selectExpr("*", *null_exprs)
    return events.withColumn("user_id", parse_user_id("user_id"))


def parse_songs(files: DataFrame) -> DataFrame:
    """Parse song files into the song fields, matching keys to columns by name."""
    return parse_objects(files, {name: name for name in SONG_TYPES}, SONG_TYPES)


def with_member_types(raw_df: DataFrame) -> DataFrame:
    """Filter to rows that are a single JSON object and add its top-level keys and value types.

    `members` is an array of encoded (key, type code) entries; `spell_out_member` decodes them.
    Lines with the same structure have equal arrays, which makes them cheap to count.
    """
    # "1" and 1 are indistinguishable once parsed as strings, so prefix every string with 's' first.
    prefixed_df = raw_df.withColumn(
        "raw_text", regexp_replace("raw_text", _STRING_LITERAL, '"s$1"')
    )
    type_codes = transform_values("_record", lambda _, value: substring(value, 1, 1))
    return (
        _with_parsed_record(prefixed_df, "map<string, string>")
        .filter("_record IS NOT NULL")
        .withColumn("members", map_entries(type_codes))
        .drop("_record", "raw_text")
    )


def spell_out_member(member: Column) -> Column:
    """Decode a `members` entry into its `field` name and `json_type` ('string', 'null', etc.)."""
    json_type = when(member["value"].isNull(), "null")
    for type_code, type_name in _JSON_TYPES.items():
        json_type = json_type.when(member["value"] == type_code, type_name)
    key = substr(member["key"], lit(2))
    return struct(key.alias("field"), json_type.otherwise("number").alias("json_type"))
