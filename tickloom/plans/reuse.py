"""Utilities for reusing intermediate results without recomputing them."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.storage import create_scratch_folder


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring each is evaluated only once per row.

    Catalyst's predicate pushdown inlines projected expressions into filters, which would repeat a
    parse for every reference. A filter cannot be pushed below a generator that it depends on.
    """
    struct_column = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(struct_column)))


def stored(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by materializing it as Parquet in shared scratch space.

    This avoids recomputation after executor loss. Unlike a checkpoint, the table supports column
    pruning in later passes and is removed when its micro-batch or the application ends.
    """
    spark = rows.sparkSession
    path = (create_scratch_folder(spark, "stored") / "rows").path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple outputs, and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
