"""Write results as text files, tables and folders partitioned by key."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tickloom.functions.text import safe_folder_name
from tickloom.plans.grouping import join_lookup
from tickloom.storage import Folder

LINES_PER_FILE = 2_000_000
LINE_KEYS = ["file_name", "line_id"]


def generate_run_name() -> str:
    """Generate a unique name for a run's output. Names sort chronologically."""
    return f"run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def new_run_folder(parent: Folder) -> Folder:
    return parent / generate_run_name()


def format_tuple_lines(df: DataFrame) -> DataFrame:
    """Format each row as ``(first,second,...)`` in a single ``line`` column."""
    fields = ", ".join(f"nvl(string({column}), 'null')" for column in df.columns)
    return df.selectExpr(f"concat('(', concat_ws(',', {fields}), ')') AS line")


def write_lines(
    lines: DataFrame, folder: Folder, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write a single text column to a new folder, rolling over after ``lines_per_file``."""
    lines.write.option("maxRecordsPerFile", lines_per_file).text(folder.path)


def write_table(df: DataFrame, folder: Folder) -> DataFrame:
    """Write Parquet to a new folder and read it back."""
    df.write.parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.path)


def append_new_lines(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append rows whose input lines are not yet in a Parquet table, and return the full table.

    The load is idempotent, so rerunning completes a partial run. Only existing rows from the same
    input files and partitions are compared, so a small load stays cheap as the table grows.
    """

    def read_target() -> DataFrame:
        return folder.spark.read.schema(df.schema).parquet(folder.path)

    new_df = df
    if folder.exists():
        join_keys = [*partition_by, "file_name"]
        existing_df = join_lookup(
            read_target(), df.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        new_df = df.join(existing_df, LINE_KEYS, "left_anti")
    if partition_by:
        new_df = new_df.hint("rebalance", *partition_by)
    new_df.write.partitionBy(*partition_by).parquet(folder.path, mode="append")
    return read_target()


def overwrite_partitions(
    df: DataFrame, folder: Folder, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Write Parquet partitioned by ``keys``, overwriting only the partitions present in ``df``.

    Partition folders are named ``<key>_folder=<value>`` with a sanitized value; the files keep the
    original. Range partitioning on the keys and ``order_by`` writes one file for a small key and
    many for a large key. Returns the rows of all partitions.
    """
    _build_partitioned_writer(df, keys, order_by, df.columns).parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(
        folder.path, recursiveFileLookup=True
    )


def overwrite_svg_partitions(
    svg_df: DataFrame, folder: Folder, keys: Sequence[str]
) -> None:
    """Like ``overwrite_partitions``, for one row per key with a full file in its ``svg`` column."""
    writer = _build_partitioned_writer(svg_df, keys, [], ["svg"])
    # Only the CSV writer accepts an extension. With no quotes or delimiters, it writes plain text.
    writer.options(extension="svg", quote="", sep="\x01").csv(folder.path)


def _build_partitioned_writer(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrameWriter:
    partition_cols = {
        f"{key}_folder": safe_folder_name(F.col(key).cast("string")) for key in keys
    }
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumns(partition_cols)
        .repartitionByRange(num_partitions, *partition_cols, *order_by)
        .sortWithinPartitions(*partition_cols, *order_by)
        .select(*partition_cols, *columns)
        .write.partitionBy(*partition_cols)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
    )
