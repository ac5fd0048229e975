"""Size tasks by the in-memory size of their rows.

Adaptive query execution sizes tasks by compressed input bytes. Rows that are highly repetitive, or
that fan out within a task, use many times more memory once they are sorted or grouped.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.columns import total
from playmart.session import clone_session

# Session config key and default for the target uncompressed bytes per task.
TASK_BYTES_CONF = "spark.playmart.taskBytes"
DEFAULT_TASK_BYTES = 64 * 2**20
# Smaller tasks are not worth the overhead, even if cores are idle.
_MIN_TASK_BYTES = 4 * 2**20
# In-memory size of a field, excluding string contents.
_FIELD_BYTES = 8
# Compressed-size thresholds that Spark uses to partition scans, shuffles and skewed joins.
_PARTITION_SIZE_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
# Hot keys fan out in joins, so split their partitions well below the default of 5x the median.
_SKEW_JOIN_CONF = {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}


def estimate_task_count(spark: SparkSession, uncompressed_bytes: int) -> int:
    """Estimate the number of tasks for data that occupies `uncompressed_bytes` in memory."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, uncompressed_bytes // _MIN_TASK_BYTES
    )
    return max(math.ceil(uncompressed_bytes / _task_bytes(spark)), parallelism, 1)


def create_sized_session(
    tables: Sequence[DataFrame], compressed_bytes: int
) -> SparkSession:
    """Return a session that bounds the uncompressed task size for scans and shuffles of `tables`.

    Spark's size limits are scaled by the compression ratio, derived from `compressed_bytes`.
    Re-read the tables in the returned session for its limits to apply.
    """
    spark = tables[0].sparkSession
    uncompressed_bytes = (
        reduce(DataFrame.union, map(_estimate_row_bytes, tables))
        .agg(total("bytes"))
        .first()[0]
    )
    if uncompressed_bytes <= _task_bytes(spark):
        return spark
    num_tasks = estimate_task_count(spark, uncompressed_bytes)
    size_confs = dict.fromkeys(
        _PARTITION_SIZE_CONFS, str(math.ceil(compressed_bytes / num_tasks))
    )
    num_partitions = max(num_tasks, int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF)))
    return clone_session(
        spark,
        {
            **size_confs,
            **_SKEW_JOIN_CONF,
            _SHUFFLE_PARTITIONS_CONF: str(num_partitions),
        },
    )


def _task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_CONF, str(DEFAULT_TASK_BYTES)))


def _estimate_row_bytes(rows: DataFrame) -> DataFrame:
    """Return each row's estimated in-memory size in a `bytes` column."""
    string_sizes = (
        f"nvl(octet_length(`{name}`), 0)"
        for name, dtype in rows.dtypes
        if dtype == "string"
    )
    fixed_size = f"{_FIELD_BYTES * len(rows.columns)}L"
    return rows.selectExpr(f"{' + '.join([fixed_size, *string_sizes])} AS bytes")
