"""Count words without normalization, preserving case and punctuation."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.text import split_words
from tickloom.plans.grouping import get_top_n_per_key

# Partial sketches are first merged into this many groups, so no single task receives them all.
MERGE_GROUPS = 256


def explode_words(df: DataFrame, text_col: str, *keep_cols: str) -> DataFrame:
    """Explode ``text_col`` into one row per ``word``, passing through ``keep_cols``."""
    return df.select(*keep_cols, F.explode(split_words(text_col)).alias("word")).filter(
        "word != ''"
    )


def word_counts(lines: DataFrame) -> DataFrame:
    """Count occurrences of each word in ``line``. Supports batch and streaming DataFrames."""
    return explode_words(lines, "line").groupBy("word").agg(F.expr("count(*) AS n"))


def get_top_words_by_language(documents: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent words per ``lang``, breaking ties by code point order."""
    words = explode_words(documents, "text", "lang")
    counts = words.groupBy("lang", "word").agg(F.expr("count(*) AS n"))
    ranked = get_top_n_per_key(counts, ["lang"], [F.desc("n"), "word"], n, "word_rank")
    return ranked.select("lang", "word_rank", "word", "n")


def estimate_frequent_words(documents: DataFrame, support: float = 0.001) -> DataFrame:
    """Find all words with a relative frequency of at least ``support``, and none below half of it.

    Uses a frequent-items sketch. Tracking m words overestimates counts by at most 2.625 / m of the
    total for any input, and m is chosen to keep that error below a quarter of ``support``.
    """
    max_tracked = math.ceil(11 / support)
    sketch = (
        explode_words(documents, "text")
        .withColumn("merge_group", F.expr(f"spark_partition_id() % {MERGE_GROUPS}"))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_tracked}) AS part"),
            F.expr("count(*) AS n"),
        )
        # Without a grouping key, empty partitions would create empty sketches, which Spark rejects.
        .groupBy(F.lit("all"))
        .agg(F.expr("approx_top_k_combine(part) AS sketch"), F.expr("sum(n) AS total"))
    )
    return (
        sketch.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / support)}))"
        )
        .filter(f"count >= {0.8 * support} * total")
        .selectExpr("item AS word", "count AS n_estimate")
    )
