"""The definition of a stored table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import asc_nulls_last, spark_partition_id

from playmart.schemas import to_ddl


@dataclass(frozen=True)
class Table:
    """A table's schema, constraints and storage layout.

    The file format does not enforce constraints; loads and data quality checks apply them.

    Attributes:
        columns: Column names and their Spark SQL types, in order.
        key: The columns that should uniquely identify a row.
        required: Additional columns that should never be null.
        max_chars: Maximum lengths of string columns, in code points.
        partition_by: The partition columns.
        rebalance: Whether to shuffle rows by partition before writing. Useful for narrow rows
            across many partitions, where every task would otherwise write a small file to each.
        sort_by: The columns that rows are clustered by, so that filters skip most row groups.
        timed_by: An event-time column whose value is constant for a given key. Files are sorted
            by it, so that key lookups read only the relevant time ranges.
        format: The Spark data source that reads and writes the files, configured by `options`.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    required: Sequence[str] = ()
    max_chars: Mapping[str, int] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    rebalance: bool = False
    sort_by: Sequence[str] = ()
    timed_by: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def attributes(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.columns if name not in self.key]

    def variant(self, columns: Mapping[str, str] | None = None, **overrides) -> "Table":
        """Return a copy with `columns` added or retyped and other attributes overridden."""
        return replace(self, columns={**self.columns, **(columns or {})}, **overrides)

    def can_share_files_with(self, other: "Table") -> bool:
        """Return whether both definitions have the same schema, partitioning and format."""
        return (
            dict(self.columns) == dict(other.columns)
            and list(self.partition_by) == list(other.partition_by)
            and self.format == other.format
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from `df` in schema order, cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema. The optimizer can eliminate joins with it."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Distribute and sort `df` for this table's layout, avoiding skew from hot keys."""
        if self.sort_by:
            # Break ties by input partition ID, so that a hot key can span range partitions.
            salted_df = df.withColumn("_origin", spark_partition_id())
            sort_cols = [
                *self.partition_by,
                *map(asc_nulls_last, self.sort_by),
                "_origin",
            ]
            return salted_df.orderBy(*sort_cols).drop("_origin")
        df = df.hint("rebalance", *self.partition_by) if self.rebalance else df
        if self.timed_by:
            return df.sortWithinPartitions(*self.partition_by, self.timed_by)
        return df

    def write(self, df: DataFrame, path: str) -> None:
        """Write `df` with this table's schema and layout to `path`, which must not exist yet."""
        self.arrange(self.conform(df)).write.save(
            path,
            format=self.format,
            partitionBy=list(self.partition_by) or None,
            **self.options,
        )

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a reader configured with this table's format, schema and options."""
        return (
            spark.read.format(self.format)
            .schema(to_ddl(self.columns))
            .options(**self.options)
        )
