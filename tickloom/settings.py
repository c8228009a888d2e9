"""Performance settings, read from the Spark session so that ``--conf`` can override them.

They only affect how work is distributed across tasks or micro-batches, never the results.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting in the session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session configuration values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Rows per slice of a skewed key too large for one task; 0 derives it from input and cluster size.
SLICE_ROWS = Setting("spark.tickloom.sliceRows", 0)

# Maximum size in bytes of a broadcast lookup table.
BROADCAST_BYTES = Setting("spark.tickloom.broadcastBytes", 32 * 2**20)

# Maximum number of distinct prices per key for an iterative fit to run in a single task.
TASK_PRICES = Setting("spark.tickloom.taskPrices", 250_000)

# Minimum number of micro-batches used to replay a recorded table.
REPLAY_BATCHES = Setting("spark.tickloom.replayBatches", 1)

# Maximum bytes per core in each micro-batch when replaying a recorded table.
REPLAY_BYTES = Setting("spark.tickloom.replayBytesPerCore", 64 * 2**20)

# Number of change batches an upsert table accumulates before compacting them into a snapshot.
COMPACT_EVERY = Setting("spark.tickloom.compactEvery", 16)
