"""Count-based data quality checks that a load must pass."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

# Comparison operator for each kind of check, applied as `op(actual, expected)`.
COMPARISONS = {"greater": operator.gt, "notnull": operator.eq}


class QualityError(AssertionError):
    """Raised when one or more checks fail in strict mode."""


@dataclass(frozen=True)
class Check:
    """A SQL query that returns one count, with `{table}` placeholders, and its expectation."""

    name: str
    query: str
    kind: str
    expected: int = 0

    def __post_init__(self):
        if self.kind not in COMPARISONS:
            raise ValueError(f"check {self.name!r} has the unknown kind {self.kind!r}")


def run_checks(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    strict: bool = False,
) -> DataFrame:
    """Return one result row per check. In strict mode, raise QualityError if any check fails.

    The checks are subqueries of one statement, so those that aggregate the same rows share a scan.
    """
    schema = "check_name string, kind string, actual bigint, expected bigint"
    counts = array(*(_build_check_column(spark, tables, check) for check in checks))
    outcomes = (
        when(col("kind") == kind, compare(col("actual"), col("expected")))
        for kind, compare in COMPARISONS.items()
    )
    report = (
        spark.range(1, numPartitions=1)
        .select(inline(counts.cast(f"array<struct<{schema}>>")))
        .withColumn("passed", coalesce(*outcomes, lit(False)))
    )
    if strict and (failed := [row for row in report.collect() if not row.passed]):
        details = (
            f"{row.check_name} ({row.kind} {row.expected}: {row.actual})"
            for row in failed
        )
        raise QualityError(f"failed checks: {', '.join(details)}")
    return report


def _build_check_column(
    spark: SparkSession, tables: Mapping[str, DataFrame], check: Check
) -> Column:
    query_tables = {
        name: tables[name] for _, name, _, _ in Formatter().parse(check.query) if name
    }
    actual = spark.sql(check.query, **query_tables).scalar().cast("bigint")
    return struct(lit(check.name), lit(check.kind), actual, lit(check.expected))
