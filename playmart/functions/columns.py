"""Column helpers shared by the other column expressions and most jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, expr, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*column_names: str) -> Column:
    """Return a predicate that is true when all the named columns are non-null.

    Unlike `DataFrame.dropna`, this treats NaN as non-null and is pushed down to the scan.
    """
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in column_names) or "true")


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Floor-divide integers like Python's `//`; `floor(a / b)` would round them to doubles first."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`, returning 0 instead of null for an empty sum."""
    value = as_column(value)
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))
