"""Streaming throughput metrics derived from Spark's progress reports."""

import time
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_SCHEMA = pa.schema(
    {"batch_id": pa.int64(), "n_rows": pa.int64(), "seconds": pa.float64()}
)


def iter_batch_progress(query: StreamingQuery) -> Iterator[dict]:
    """Yield ``batch_id``, ``n_rows`` and ``seconds`` for each batch until the query terminates.

    Spark retains only recent progress reports, so they are polled while the query runs.
    """
    last_batch_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(1)
        for progress in query.recentProgress:
            if progress.batchId > last_batch_id and "addBatch" in progress.durationMs:
                last_batch_id = progress.batchId
                seconds = progress.durationMs["triggerExecution"] / 1000
                yield {
                    "batch_id": last_batch_id,
                    "n_rows": progress.numInputRows,
                    "seconds": seconds,
                }


def print_progress(query: StreamingQuery, unit: str = "rows") -> None:
    """Print one line per batch until the query terminates, then print the elapsed time."""
    start_time = time.perf_counter()
    for report in iter_batch_progress(query):
        print(
            "batch {batch_id}: {n_rows} {} read in {seconds:.3f} s".format(
                unit, **report
            )
        )
    print(f"elapsed: {time.perf_counter() - start_time:.3f} s")


def collect_run_metrics(
    spark: SparkSession, run_queries: Callable[[], Sequence[StreamingQuery]]
) -> DataFrame:
    """Call ``run_queries`` and return one row per micro-batch with throughput and run totals.

    ``total_seconds`` is wall-clock time; ``busy_seconds`` excludes startup and idle time.
    """
    start_time = time.perf_counter()
    reports = [
        report for query in run_queries() for report in iter_batch_progress(query)
    ]
    total_seconds = time.perf_counter() - start_time
    return spark.createDataFrame(
        pa.Table.from_pylist(reports, BATCH_SCHEMA)
    ).withColumns(
        {
            "rows_per_second": F.expr("try_divide(n_rows, seconds)"),
            "total_rows": F.lit(sum(report["n_rows"] for report in reports)).cast(
                "bigint"
            ),
            "total_seconds": F.lit(total_seconds),
            "busy_seconds": F.lit(float(sum(report["seconds"] for report in reports))),
        }
    )
