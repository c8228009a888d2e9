"""Console sink. Output is never truncated; jobs that also persist their rows can disable it."""

from collections.abc import Iterator
from itertools import islice
from typing import Literal

from pyspark.sql import DataFrame, Row

from tickloom.sinks.files import format_tuple_lines

# Where rows are printed: nowhere (False), on the executors (True) or on the driver ("terminal").
EchoMode = bool | Literal["terminal"]

# Buffer lines, because every write to a terminal or an unbuffered log costs a system call.
LINES_PER_WRITE = 1024

# Tasks on an executor share one pipe, where writes up to this size are atomic.
PIPE_BYTES = 4096


def print_lines(lines: DataFrame, echo: EchoMode = "terminal") -> None:
    """Print every row of a single-column DataFrame.

    With ``echo="terminal"``, the driver fetches one partition at a time. With ``echo=True``,
    nothing is collected: each task prints its own rows in order, and Spark forwards the output to
    the executor's stderr. A retried task prints its rows again.
    """
    if echo == "terminal":
        output_lines = (
            f"{line}\n" for (line,) in lines.toLocalIterator(prefetchPartitions=True)
        )
        while chunk := "".join(islice(output_lines, LINES_PER_WRITE)):
            print(chunk, end="")
    elif echo:
        _print_partitions(lines)


def print_table(df: DataFrame) -> None:
    """Print the column names followed by the rows, all formatted as tuples."""
    print(f"({','.join(df.columns)})")
    print_lines(format_tuple_lines(df))


def _print_partitions(lines: DataFrame) -> None:
    # Nested functions are serialized with the task, so executors don't need the library installed.
    def flush_buffer(buffer: bytearray) -> None:
        print(buffer.decode(), end="", flush=True)
        buffer.clear()

    def print_partition(rows: Iterator[Row]) -> None:
        buffer = bytearray()
        for (line,) in rows:
            encoded_line = f"{line}\n".encode()
            if len(buffer) + len(encoded_line) > PIPE_BYTES:
                flush_buffer(buffer)
            buffer += encoded_line
        flush_buffer(buffer)

    lines.foreachPartition(print_partition)
