"""Run and time queries without collecting their results."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from time import monotonic

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count


@dataclass
class ElapsedTime:
    """The wall-clock duration of a :func:`stopwatch` block, set when the block exits."""

    seconds: float = 0.0


@contextmanager
def stopwatch() -> Iterator[ElapsedTime]:
    """Measure the wall-clock duration of a ``with`` block."""
    elapsed, start_time = ElapsedTime(), monotonic()
    try:
        yield elapsed
    finally:
        elapsed.seconds = monotonic() - start_time


def force_evaluation(query: DataFrame) -> int:
    """Fully evaluate a query and return its row count. Uses a noop write because ``count`` would prune columns."""
    observation = Observation()
    query.observe(observation, count("*").alias("rows")).write.format("noop").mode(
        "overwrite"
    ).save()
    return observation.get["rows"]
