"""Read text files as rows of ``file_name`` and ``line``, and recover their line order.

File splits are read in parallel. Read order (file by file, sorted by path) is reconstructed from
per-split line counts, so the lines themselves are not sorted or shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.plans import ordered
from tickloom.plans.grouping import join_lookup
from tickloom.plans.reuse import stored
from tickloom.sources.arriving import (
    ChunkedFileStream,
    Stream,
    create_file_stream_reader,
    stream_file_paths,
)
from tickloom.storage import Folder

RAW_LINE_COLUMNS = ["line_id", "file_name", "line"]
SPLIT_KEYS = ["file_name", "split_start"]
COLUMNS = [
    "_metadata.file_path AS file_name",
    "_metadata.file_block_start AS split_start",
    "value AS line",
]


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read lines from a file or recursively from a folder, skipping names starting with . or _."""
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(*COLUMNS)


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> Stream:
    """Stream lines like ``read_lines``. Pending files are ordered by path, regardless of limit."""
    if files_per_batch is None:
        return create_file_stream_reader(spark).text(path).selectExpr(*COLUMNS)
    paths = stream_file_paths(spark, path)
    return ChunkedFileStream(
        paths, lambda chunk: read_lines(spark, chunk), files_per_batch
    )


def with_read_order(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the lines with a ``line_id``, and the sort columns that define read order.

    Unlike ``number_lines``, this needs no extra pass, but generated IDs are only ordered within a
    split. Recorded tables keep their existing IDs.
    """
    if "line_id" in lines.columns:
        return lines, ["line_id"]
    return lines.withColumn("line_id", F.monotonically_increasing_id()), [
        *SPLIT_KEYS,
        "line_id",
    ]


def create_lines_df(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """Create a DataFrame from a small in-memory sequence of lines."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(lines))).alias("line")
    )


def number_lines(
    lines: DataFrame, base_offset: int = 0, per_file: bool = False
) -> DataFrame:
    """Add ``line_id``: the 1-based line number, global or per file, plus ``base_offset``.

    ``lines`` must come directly from ``read_lines`` or be a micro-batch of ``stream_lines``. The
    input is materialized once, because rereading the files could produce different splits.
    """
    indexed_df = stored(lines.withColumn("_row", F.monotonically_increasing_id()))
    splits = indexed_df.groupBy(*SPLIT_KEYS).agg(
        F.expr("min(_row) AS _first"), F.expr("count(*) AS _n")
    )
    keys = ["file_name"] if per_file else []
    offsets = ordered.scan(
        stored(splits), keys, SPLIT_KEYS, _earlier=ordered.before("sum", "_n")
    )
    return join_lookup(indexed_df, offsets, SPLIT_KEYS).selectExpr(
        f"{base_offset}L + nvl(_earlier, 0) + _row - _first + 1 AS line_id",
        "file_name",
        "line",
    )


def read_result_logs(
    results: Folder, modes: Sequence[str], numbered: bool = False
) -> DataFrame:
    """Read the completed ``<results>/<mode>/<bucket>/<file>`` logs for the ``modes`` that ran.

    ``line_id`` is always unique, but is a sequential line number only if ``numbered`` is set.
    """
    paths = [(results / mode).path for mode in modes if (results / mode).exists()]
    if not paths:
        raise FileNotFoundError(
            f"{results.path} holds no results of {' or '.join(modes)} runs"
        )
    lines = read_lines(results.spark, paths)
    return (number_lines(lines) if numbered else with_read_order(lines)[0]).selectExpr(
        "line_id",
        "split_part(file_name, '/', -3) AS run_mode",
        "split_part(file_name, '/', -2) AS bucket_dir",
        "split_part(file_name, '/', -1) AS file_name",
        "line",
    )
