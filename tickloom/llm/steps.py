"""Intermediate tables for multi-step jobs over large texts.

Each step is written to the shared ``spark.checkpoint.dir`` directory, so losing an executor only
requires recomputing its share of the current step.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.llm.corpus import unique_column_name
from tickloom.plans import grouping
from tickloom.storage import Folder, create_scratch_folder, scratch_scope

# Cap each step at one task per this many stored input bytes or one per core, whichever is more.
MIN_TASK_BYTES = 2 * 2**20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Upstream shuffle files are freed immediately."""
    spark = df.sparkSession
    path = (folder or create_scratch_folder(spark, "step") / "rows").path
    with settings.overridden(spark, _SHUFFLE_CLEANUP_CONF):
        _compact(df).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_with_temp_tables(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step job, materialize its result and delete its intermediate tables."""
    folder = create_scratch_folder(spark, "outcome") / "rows"
    with scratch_scope():
        return materialize(job(), folder)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to ``lookup_df`` (one row per key): a broadcast join if small, else a salted join."""
    temp_column = unique_column_name(df, f"own{grouping.SALT_COLUMN}")
    renamed = df.withColumnRenamed(grouping.SALT_COLUMN, temp_column)
    joined = grouping.join_lookup(renamed, _compact(lookup_df), keys, how)
    return joined.withColumnRenamed(temp_column, grouping.SALT_COLUMN)


def lookup_join_projected(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], *projections: Column | str
) -> DataFrame:
    """Join ``df`` to a materialized ``lookup_df`` and select its columns plus ``projections``.

    Full rows of ``df`` are never shuffled. A small lookup table is broadcast, and the projections
    are evaluated only for matching rows. For a large one, ``df`` is projected before the join.
    """
    if grouping.fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys)).select(
            *lookup_df.columns, *projections
        )
    return lookup_join(materialize(df.select(*keys, *projections)), lookup_df, keys)


def _compact(df: DataFrame) -> DataFrame:
    """Coalesce by input size so that small tables do not write a tiny file per corpus partition."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size()))
    n_tasks = sum(int(str(size)) for size in sizes) // MIN_TASK_BYTES
    return df.coalesce(
        min(max(n_tasks, df.sparkSession.sparkContext.defaultParallelism), 2**30)
    )
