"""Simulate executor loss in a local session by dropping the shuffle output of completed tasks."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Drop shuffle output with exponential backoff, since Spark aborts a stage after four consecutive failures."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = Event()

    def drop_shuffle_output() -> None:
        delay_seconds = 0.4
        while not stop_event.wait(delay_seconds):
            tracker.removeOutputsOnExecutor("driver")
            delay_seconds *= 1.3

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
        future.result()
