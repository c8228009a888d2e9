"""Aggregate ticks by minute, hour and day.

Each operator first aggregates ticks to one row per key and period. Downstream windows and joins
process only those rows, so their input size per key depends on the time range, not on tick volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import micros_between, truncate_to_period
from tickloom.operators.ticks import (
    filter_positive_price_ticks,
    filter_timestamped_ticks,
)
from tickloom.plans.grouping import get_top_n_per_key

FIRST_PRICE = "min_by(price, struct(ts, seq))"
LAST_PRICE = "max_by(price, struct(ts, seq))"


def build_minute_bars(ticks: DataFrame) -> DataFrame:
    """Build OHLC bars with mean and size-weighted prices per category and minute."""
    weight = "IF(level_size > 0 AND level_size < double('Infinity'), level_size, NULL)"
    return (
        filter_timestamped_ticks(ticks)
        .withColumn("weight", F.expr(weight))
        .groupBy("category", truncate_to_period("ts", 1).alias("minute_start"))
        .agg(
            F.expr(f"{FIRST_PRICE} AS open_price"),
            F.expr("max(price) AS high_price"),
            F.expr("min(price) AS low_price"),
            F.expr(f"{LAST_PRICE} AS close_price"),
            F.expr("avg(price) AS mean_price"),
            F.expr("sum(price * weight) / sum(weight) AS weighted_price"),
            F.expr("count(*) AS n_ticks"),
        )
    )


def resample_prices(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """Resample each category's last price, forward-filling between a day's first and last ticks."""
    interval = f"INTERVAL {minutes} MINUTES"
    daily_window = Window.partitionBy("category", F.expr("date(occupied)")).orderBy(
        "occupied"
    )
    return (
        filter_timestamped_ticks(ticks)
        .groupBy("category", truncate_to_period("ts", minutes).alias("occupied"))
        .agg(F.expr("count(*) AS n"), F.expr(f"{LAST_PRICE} AS last_price"))
        .withColumn("next", F.lead("occupied").over(daily_window))
        .withColumn("carried_to", F.expr(f"nvl(next - {interval}, occupied)"))
        .withColumn(
            "slot_start", F.expr(f"explode(sequence(occupied, carried_to, {interval}))")
        )
        .withColumn("n_ticks", F.expr("IF(slot_start = occupied, n, 0)"))
        .select("category", "slot_start", "n_ticks", "last_price")
    )


def rollup_activity(ticks: DataFrame) -> DataFrame:
    """Count ticks, removals and distinct levels by day, product and side, with rollup subtotals.

    Ticks are pre-aggregated to one row per level and day before the rollup expands them. The grand
    total counts each level only on its first day to avoid double counting.
    """
    level_keys = ["product_id", "side", "price"]
    return (
        filter_timestamped_ticks(ticks)
        .groupBy(*level_keys, F.expr("date(ts) AS tick_date"))
        .agg(
            F.expr("count(*) AS ticks"), F.expr("count_if(level_size = 0) AS removals")
        )
        .withColumn(
            "day_no",
            F.row_number().over(Window.partitionBy(*level_keys).orderBy("tick_date")),
        )
        .rollup("tick_date", "product_id", "side")
        .agg(
            F.expr("3 - bit_count(grouping_id()) AS depth"),
            F.expr("sum(ticks) AS n_ticks"),
            F.expr("sum(removals) AS n_removals"),
            F.expr(
                "IF(grouping(tick_date) = 1, count_if(day_no = 1), count(*)) AS n_levels"
            ),
        )
        .select(
            "depth",
            "tick_date",
            "product_id",
            "side",
            "n_ticks",
            "n_removals",
            "n_levels",
        )
    )


def get_top_hourly_movers(ticks: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` products with the largest absolute open-to-close return in each hour."""
    hourly_prices = (
        filter_positive_price_ticks(ticks)
        .groupBy("product_id", truncate_to_period("ts", 60).alias("hour_start"))
        .agg(
            F.expr(f"{FIRST_PRICE} AS first_price"),
            F.expr(f"{LAST_PRICE} AS last_price"),
        )
    )
    order = [F.expr("abs(last_price / first_price - 1)").desc(), "product_id"]
    return get_top_n_per_key(
        hourly_prices, ["hour_start"], order, n, "move_rank"
    ).select("hour_start", "move_rank", "product_id", "first_price", "last_price")


def compute_implied_eur_usd_rate(ticks: DataFrame) -> DataFrame:
    """Compute the per-minute EUR/USD rate implied by each asset quoted in both currencies."""
    return (
        filter_positive_price_ticks(ticks)
        .filter("endswith(product_id, '-USD') OR endswith(product_id, '-EUR')")
        .groupBy(
            F.expr("left(product_id, length(product_id) - 4) AS base_asset"),
            truncate_to_period("ts", 1).alias("minute_start"),
        )
        .agg(
            F.expr(
                "avg(price) FILTER (WHERE endswith(product_id, '-USD')) AS usd_price"
            ),
            F.expr(
                "avg(price) FILTER (WHERE endswith(product_id, '-EUR')) AS eur_price"
            ),
        )
        .withColumn("usd_per_eur", F.expr("usd_price / eur_price"))
        .filter("usd_per_eur IS NOT NULL")
    )


def fit_daily_trends(ticks: DataFrame) -> DataFrame:
    """Fit a least-squares price trend per category and day, evaluated at the first and last ticks."""

    # Microseconds since midnight are exact as doubles, and their squares stay reasonably small.
    def micros_since_midnight(ts_column: str) -> Column:
        return micros_between(
            F.expr("CAST(tick_date AS timestamp_ntz)"), F.col(ts_column)
        )

    def predict_price(ts_column: str) -> Column:
        return F.col("mean_price") + F.col("slope") * (
            micros_since_midnight(ts_column) - F.col("mean_time")
        )

    return (
        filter_timestamped_ticks(ticks)
        .withColumn("tick_date", F.expr("date(ts)"))
        .withColumn("time", micros_since_midnight("ts"))
        .groupBy("category", "tick_date")
        .agg(
            F.expr("count(*) AS n_ticks"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
            F.expr("avg(time) AS mean_time"),
            F.expr("avg(price) AS mean_price"),
            F.expr("regr_slope(price, time) AS slope"),
        )
        .filter("first_ts < last_ts")
        .withColumns(
            {
                "start_fit": predict_price("first_ts"),
                "end_fit": predict_price("last_ts"),
            }
        )
        .drop("mean_time", "mean_price", "slope")
    )
