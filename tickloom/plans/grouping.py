"""Skew-resistant top-n per key and lookup joins, for data where one key holds most of the rows."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.plans.reuse import stored

SALT_COLUMN = "_salt"
SALT_BUCKETS = 1024


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by`` and ranked from 1 in ``rank_col``.

    For ``n`` up to the window group limit threshold, Spark keeps only ``n`` rows per key and task
    before the shuffle. Above the threshold, a salted first pass does the same job.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(SALT_BUCKETS)))
    return take_top_n(df, *keys)


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Embed a few driver-side rows, such as one per topic partition, in the plan as a literal."""
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per key.

    The lookup table's size is measured first. A small table is broadcast to avoid shuffling ``df``;
    a large one uses a salted sort-merge join. ``how`` must be ``inner`` or a left join type.
    """
    lookup_df = stored(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    df, lookup_df = salt_skewed_keys(df, lookup_df, keys)
    return df.join(lookup_df.hint("merge"), [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` and return whether it is small enough to broadcast."""
    (size_bytes,) = df.selectExpr(
        "nvl(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return size_bytes <= settings.BROADCAST_BYTES.get(df.sparkSession)


def salt_skewed_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to split the hot keys in ``df``, and replicate lookup rows to match.

    Keys are hashed into buckets, and each bucket gets salt values in proportion to its row count.
    This spreads a hot key widely while only roughly doubling the size of the lookup table.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(SALT_BUCKETS)).cast("int")
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = sum(bucket_counts.values()) // SALT_BUCKETS + 1
    salt_counts = ", ".join(
        str(bucket_counts.get(i, 0) // rows_per_salt + 1) for i in range(SALT_BUCKETS)
    )
    num_salts = F.get(F.expr(f"array({salt_counts})"), bucket)
    hashable_cols = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    row_hash = F.hash(*(f"`{name.replace('`', '``')}`" for name in hashable_cols))
    return (
        df.withColumn(SALT_COLUMN, F.pmod(row_hash, num_salts)),
        lookup_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
        ),
    )
