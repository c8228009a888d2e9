"""Corpus table readers and helpers for building row keys.

``documents``
    ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars`` (text length in code points).
``labels``
    ``doc_id`` and ``toxic`` (0 or 1) for a subset of the documents.
``benchmark``
    ``item_id`` and ``text`` of the evaluation items that must not leak into the training data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.tables import get_table_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(get_table_folder(spark, data_dir, name).path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def digest(value: Column) -> Column:
    """Return SHA-256 truncated to 16 bytes, enough to make collisions negligible in any corpus."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not already used in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
