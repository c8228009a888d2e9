"""Approximate aggregations using mergeable sketches that each task builds independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.ticks import filter_valid_ticks, filter_timestamped_ticks

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 4000
# HyperLogLog with 2 ** 14 registers has a standard error of 0.8%.
REGISTER_BITS = 14


def estimate_price_quantiles(
    ticks: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Return approximate price percentiles and the exact tick count for each category.

    Each estimate is a price observed in that category.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        filter_valid_ticks(ticks)
        .groupBy("category")
        .agg(
            F.expr("count(*) AS n_ticks"),
            F.percentile_approx("price", quantiles, QUANTILE_ACCURACY).alias("price"),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
        .selectExpr("category", "n_ticks", "inline(arrays_zip(percentile, price))")
        .select("category", "percentile", "n_ticks", "price")
    )


def build_daily_level_sketches(ticks: DataFrame) -> DataFrame:
    """Count ticks and build an HLL sketch of levels (side and price) per product and day."""
    return (
        filter_timestamped_ticks(ticks)
        .groupBy("product_id", F.expr("date(ts) AS tick_date"))
        .agg(
            F.expr("count(*) AS n_ticks"),
            F.expr(f"hll_sketch_agg(xxhash64(side, price), {REGISTER_BITS}) AS levels"),
        )
    )


def estimate_distinct_levels(sketches: DataFrame) -> DataFrame:
    """Estimate distinct levels per product for each day and across all given days (``all``)."""
    daily = sketches.selectExpr(
        "product_id", "string(tick_date) AS time_span", "n_ticks", "levels"
    )
    overall = sketches.groupBy("product_id").agg(
        F.expr("'all' AS time_span"),
        F.expr("sum(n_ticks) AS n_ticks"),
        F.expr("hll_union_agg(levels) AS levels"),
    )
    return daily.unionByName(overall).selectExpr(
        "product_id", "time_span", "n_ticks", "hll_sketch_estimate(levels) AS n_levels"
    )
