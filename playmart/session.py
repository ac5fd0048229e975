"""SparkSession creation and configuration."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins rely on adaptive query execution to broadcast small tables and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default encoding, this one has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Iterative and micro-batch jobs checkpoint often; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates several hundred classes and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "playmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session and apply `settings` to the clone without affecting concurrent jobs."""
    # Unlike `newSession`, cloning preserves existing settings and the listeners used by `observe`.
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        clone.conf.set(key, value)
    return clone


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return `df` bound to a cloned session with `settings` applied. See `clone_session`."""
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    database = spark.conf.get("spark.sql.globalTempDatabase")
    df.createGlobalTempView(view_name)
    try:
        return clone_session(spark, settings).table(f"{database}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)
