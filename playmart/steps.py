"""Helpers for running job steps in parallel and retrying failures."""

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Step = Callable[[], Any]


def run_in_parallel(spark: SparkSession, *steps: Step) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Waits for all steps to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def with_retries(
    step: Step,
    max_retries: int,
    delay_seconds: float,
    final: tuple[type[Exception], ...] = (),
) -> Step:
    """Wrap `step` to retry up to `max_retries` times before raising the last exception.

    Exception types in `final` are non-retryable and are raised immediately.
    """

    def wrapper() -> Any:
        for retry in range(1, max_retries + 1):
            try:
                return step()
            except final:
                raise
            except Exception:
                log.warning(
                    "step failed; retry %d of %d follows",
                    retry,
                    max_retries,
                    exc_info=True,
                )
                time.sleep(delay_seconds)
        return step()

    return wrapper
