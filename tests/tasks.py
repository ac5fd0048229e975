"""Collect per-task row counts and peak memory from a Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple


class Task(NamedTuple):
    """A task's rows read and peak execution memory (bytes used for sorts, aggregations and joins)."""

    rows: int
    memory: int


@contextmanager
def recorded_tasks(spark, folder: Path) -> Iterator[list[Task]]:
    """Record metrics for the Spark tasks that run inside the `with` block.

    The yielded list is populated when the block exits. The event log is written to `folder`.
    """
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    tasks = []
    log_conf = spark_context.getConf()
    log_conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), log_conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        yield tasks
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "tasks").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            input_records = metrics["Input Metrics"]["Records Read"]
            shuffle_records = metrics["Shuffle Read Metrics"]["Total Records Read"]
            tasks.append(
                Task(input_records + shuffle_records, metrics["Peak Execution Memory"])
            )
