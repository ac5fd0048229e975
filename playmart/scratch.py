"""Fault-tolerant materialization of intermediate results.

Results are written under the shared directory set in `spark.checkpoint.dir`, so a job that loses
an executor can reread them instead of failing or recomputing.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from playmart.files import escape_glob, temporary_subfolder

_ROOT_LOCK = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's folder below `spark.checkpoint.dir`.

    A session on one machine falls back to a temporary folder. A cluster has to name one, since
    a folder local to one machine is invisible to the others and is lost with it.
    """
    sc = spark.sparkContext
    with _ROOT_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            sc.setCheckpointDir(configured_dir or _create_temp_root(sc.master))
        return sc.getCheckpointDir()


def _create_temp_root(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="playmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage, preserving partitioning and row order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint `rows` and compute the aggregate `metrics` in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint_rows(rows.observe(observation, *aggregates)), observation.get


def written(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to Parquet and read them back.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics,
    so joins broadcast the result if and only if it is small enough.
    """
    return _round_trip_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` like `written`, but delete the files when the context exits."""
    spark = rows.sparkSession
    with temporary_subfolder(spark, get_scratch_root(spark)) as temp_dir:
        yield _round_trip_parquet(rows, f"{temp_dir}/rows")


def _round_trip_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
