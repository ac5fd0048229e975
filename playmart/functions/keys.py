"""Hash keys computed from row contents."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, concat, expr, lit, md5, struct, xxhash64

from playmart.functions.clock import format_utc
from playmart.functions.columns import ColumnOrName, as_column

FINGERPRINT_TYPE = "struct<high:bigint,low:bigint>"


def fingerprint(column_names: Iterable[str]) -> Column:
    """Return a null-safe 128-bit hash of the named columns.

    This allows whole events to be compared while shuffling or storing only 16 bytes for each.
    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    # Spark's hash skips nulls, so without the null flags (null, 'a') and ('a', null) would collide.
    hash_args = ", ".join(f"{name} IS NULL, {name}" for name in column_names)
    return expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
    )


def set_fingerprint(member: ColumnOrName) -> Column:
    """Aggregate a group's distinct members into a 128-bit hash, without collecting them."""
    return struct(
        bit_xor(xxhash64(lit(1), member)).alias("high"),
        bit_xor(xxhash64(lit(2), member)).alias("low"),
    )


def play_key(
    session_id: ColumnOrName, millis: ColumnOrName, with_millis: bool = False
) -> Column:
    """Return the hex MD5 of the session id concatenated with the play's formatted UTC time."""
    return md5(
        concat(as_column(session_id).cast("string"), format_utc(millis, with_millis))
    )
