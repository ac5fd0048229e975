"""Parse numbers from raw strings. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from playmart.functions.columns import ColumnOrName, as_column

# A plain cast would also accept ' 1', '1d', 'NaN' and 'Infinity'.
_DECIMAL_OR_EXPONENT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?0*[0-9]{1,4})?\z"
_DIGITS = r"\A[0-9]+\z"
_USER_ID_PATTERN = r"\A[0-9]{1,18}\z"


def _cast_if_matches(text: ColumnOrName, pattern: str, sql_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(pattern), text).try_cast(sql_type)


def parse_integer(text: ColumnOrName, sql_type: str) -> Column:
    """Parse a digits-only string as `sql_type`; return null if it is malformed or overflows."""
    return _cast_if_matches(text, _DIGITS, sql_type)


def parse_user_id(text: ColumnOrName) -> Column:
    """Parse a user id of 1 to 18 digits; return null for logged-out users and malformed ids."""
    return _cast_if_matches(text, _USER_ID_PATTERN, "bigint")


def parse_number(text: ColumnOrName, sql_type: str = "double") -> Column:
    """Parse a string in decimal or scientific notation."""
    return _cast_if_matches(text, _DECIMAL_OR_EXPONENT, sql_type)


def parse_truncated_number(text: ColumnOrName) -> Column:
    """Parse as an exact decimal and truncate to bigint: '1.54321E+12' becomes 1543210000000."""
    return parse_number(text, "decimal(38,18)").try_cast("bigint")


def round_to_integer(number: ColumnOrName) -> Column:
    """Round to a decimal with scale 0, with ties rounded away from zero."""
    return as_column(number).try_cast("decimal(18,0)")
