"""Streaming file sources that read new files under a path, all at once or in chunks."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# By default, Spark skips files over a week older than the newest, as backfilled files often are.
NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that picks up new files recursively, regardless of modification time."""
    return spark.readStream.options(recursiveFileLookup=True, **NO_AGE_LIMIT_OPTIONS)


def stream_file_paths(spark: SparkSession, path: str) -> DataFrame:
    """Stream the ``path`` of each new file without opening it."""
    return (
        create_file_stream_reader(spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(path)
        .select("path")
    )


@dataclass(frozen=True)
class ChunkedFileStream:
    """A stream whose pending ``paths`` are read in lexicographic order, in chunks of ``size``.

    Spark's ``maxFilesPerTrigger`` selects files by modification time. Part files of one output can
    finish in any order, so using it would change every result that depends on read order.
    """

    paths: DataFrame
    reader: Callable[[list[str]], DataFrame]
    size: int

    def __post_init__(self):
        if self.size < 1:
            raise ValueError(f"a portion needs at least one file, not {self.size}")

    def read(self, paths: Sequence[str]) -> DataFrame:
        return self.reader(
            [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> ChunkedFileStream:
        return replace(self, reader=lambda paths: func(self.reader(paths)))

    def select(self, *columns: str) -> ChunkedFileStream:
        return self.transform(lambda df: df.select(*columns))


Stream = DataFrame | ChunkedFileStream
