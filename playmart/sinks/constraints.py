"""Load-time validation of table constraints, which file storage does not enforce.

A rule maps a name to a condition that is true for violating rows. Validated rows have a `reason`
column holding the name of the first violated rule, or null if the row is valid.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from playmart.operators.joins import skew_join
from playmart.sinks.store import Store
from playmart.sinks.table import Table


class ConstraintError(ValueError):
    """Raised when rows violate a constraint during a strict load."""


def not_null_rules(columns: Iterable[str]) -> dict[str, Column]:
    """Build a 'null_<column>' rule for each column."""
    return {f"null_{name}": isnull(name) for name in columns}


def length_rules(max_chars: Mapping[str, int]) -> dict[str, Column]:
    """Build a '<column>_too_long' rule for each length limit, in code points. Nulls pass."""
    return {
        f"{name}_too_long": length(name) > limit for name, limit in max_chars.items()
    }


def with_first_violation(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add a `reason` column naming the first violated rule, or null if all `rules` pass."""
    violations = [when(condition, reason) for reason, condition in rules.items()]
    return df.withColumn("reason", coalesce(*violations, lit(None).cast("string")))


def flag_duplicate_keys(
    validated: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Set `reason` to 'duplicate_key' on valid rows after the first per key, sorted by `order`."""
    sort_key = struct(*order)
    first_valid = (
        validated.filter("reason IS NULL")
        .groupBy(*key)
        .agg(F.min(sort_key).alias("_owner"))
    )
    reason = coalesce("reason", when(sort_key > col("_owner"), "duplicate_key"))
    return (
        skew_join(validated, first_valid, key, "left")
        .withColumn("reason", reason)
        .drop("_owner")
    )


def quarantine_table(table: Table) -> Table:
    """Define the quarantine table that stores rows rejected from `table`, without truncation."""
    return Table(f"{table.name}_quarantine", {**table.columns, "reason": "string"})


def write_with_quarantine(
    store: Store, table: Table, validated: DataFrame, strict: bool = False
) -> None:
    """Write valid rows (null `reason`) to `table` and rejected rows to its quarantine table.

    In strict mode, any rejected row raises ConstraintError before anything is written.
    """
    is_rejected = isnotnull("reason")
    if strict and (
        counts := validated.filter(is_rejected).groupBy("reason").count().collect()
    ):
        raise ConstraintError(
            f"rows rejected from {table.name}: {dict(sorted(counts))}"
        )
    store.split(validated, table, quarantine_table(table), is_rejected)


def read_validation_results(store: Store, table: Table) -> DataFrame:
    """Union a validated table with its quarantine table and add an `accepted` flag."""
    rejected = store.read(quarantine_table(table).name)
    combined = store.read(table.name).unionByName(rejected, allowMissingColumns=True)
    return combined.withColumn("accepted", isnull("reason"))
