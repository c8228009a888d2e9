"""Schemas and readers for the Parquet tables of a recorded capture. All timestamps are UTC.

``ticks``
    Decoded price changes. ``seq`` is unique and alone defines arrival order; ``ts`` is exchange
    time. ``level_size`` is the level's new total, and 0 removes it. All but ``seq`` are nullable.
``feed_messages``
    The raw feed, one frame per row, ordered by ``seq`` and timestamped by the recorder.
``book_messages``
    A feed with the same schema that carries repeated full order book snapshots and trade prices.
``topic_records``
    The tick topic as delivered to a consumer. Redelivered records appear as exact duplicates.
``tick_lines``, ``result_lines``, ``bar_lines``, ``text_lines``
    Text files, one line per row. ``line_id`` is unique and increases in read order.
``subscriptions``
    The products and channels subscribed to on the feed.
``saved_state``
    The final state of each category from a previous run.
``documents``
    Full document texts with their language.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.storage import Folder

SCHEMAS = {
    "ticks": (
        "seq bigint, msg_type string, product_id string, side string, price double, "
        "level_size double, ts timestamp_ntz"
    ),
    "feed_messages": "seq bigint, received_at timestamp_ntz, payload string",
    "book_messages": "seq bigint, received_at timestamp_ntz, payload string",
    "tick_lines": "line_id bigint, file_name string, line string",
    "topic_records": (
        "partition_id bigint, record_offset bigint, appended_at timestamp_ntz, record_value binary"
    ),
    "result_lines": (
        "line_id bigint, run_mode string, bucket_dir string, file_name string, line string"
    ),
    "bar_lines": "line_id bigint, file_name string, line string",
    "text_lines": "line_id bigint, file_name string, line string",
    "subscriptions": "product_id string, channel string",
    "saved_state": (
        "category string, last_ts timestamp_ntz, idx bigint, mean_price double, "
        "components array<double>"
    ),
    "documents": "doc_id bigint, text string, lang string",
}

# Below this many bytes per core, a table has too few row groups to use all cores.
SMALL_INPUT_BYTES_PER_CORE = 16 * 2**20


def get_table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        get_table_folder(spark, data_dir, name).path
    )


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticks")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and repartition it if small. Use when parsing costs far more than a shuffle."""
    size_bytes = get_table_folder(spark, data_dir, name).size()
    return repartition_if_small(read_table(spark, data_dir, name), size_bytes)


def repartition_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition small inputs across all cores. Large ones have enough splits to skip this."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if size_bytes < num_cores * SMALL_INPUT_BYTES_PER_CORE
        else df
    )
