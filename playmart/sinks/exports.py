"""Table exports at fixed paths, `<root>/<table>`, for use by external tools.

Each table is written to a staging directory and renamed into place on success, so a failed write
leaves the previous version intact. That version is then moved to `<root>/_replaced/` for the
operator to keep or delete. The table path briefly does not exist between the two renames.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from playmart.files import Folder, escape_glob
from playmart.scratch import new_scratch_path
from playmart.sinks.store import TableExistsError
from playmart.sinks.table import Table


class ExportFolder:
    """Reads and writes exported tables under a root directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Folder(spark, location)
        self.location = self._root.location

    @classmethod
    def scratch(cls, spark: SparkSession) -> "ExportFolder":
        """Return a new, empty export folder under the session's shared scratch root."""
        return cls(spark, new_scratch_path(spark, "export"))

    def read(self, table: Table) -> DataFrame:
        """Read all rows from the table's export path."""
        path = escape_glob(f"{self.location}/{table.name}")
        return table.reader(self.spark).load(path).select(*table.columns)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the exported table with `rows`, archiving any previous version."""
        version = f"{table.name}-{uuid.uuid4().hex[:12]}"
        table.write(rows, f"{self.location}/_drafts/{version}")
        if self._root.exists(table.name):
            self._root.move(table.name, f"_replaced/{version}")
        self._root.move(f"_drafts/{version}", table.name)

    def write_once(self, table: Table, rows: DataFrame) -> None:
        """Write a new table. If its path exists, leave it intact and raise TableExistsError."""
        if self._root.exists(table.name):
            raise TableExistsError(f"table {table.name!r} exists in {self.location}")
        self.replace(table, rows)
