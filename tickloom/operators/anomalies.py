"""Detect anomalous minutes in each product's feed by scoring them against a per-product baseline.

Each signal is centered on its median and scaled using its interquartile range (IQR), both of which
are robust to outliers. Windows hold one row per product and minute, regardless of tick volume.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import truncate_to_period
from tickloom.operators.ticks import filter_timestamped_ticks
from tickloom.plans import ordered

PRODUCT_WINDOW = "OVER (PARTITION BY product_id)"
IQR_PER_STDDEV = 1.349


class Signal(NamedTuple):
    """A variance-stabilized per-minute metric and a floor for its estimated standard deviation."""

    sql: str
    least_spread: float


def _build_ratio_signal(ratio_col: str) -> Signal:
    """Build a signal comparing a ratio to the product baseline, down-weighting low tick counts."""
    baseline = f"least(1, sum(n_ticks * {ratio_col}) {PRODUCT_WINDOW} / sum(n_ticks) {PRODUCT_WINDOW})"
    return Signal(
        f"2 * sqrt(n_ticks) * (asin(sqrt({ratio_col})) - asin(sqrt({baseline})))", 1.0
    )


SIGNALS = {
    "rate": Signal("ln(n_ticks)", 0.5),
    "removals": _build_ratio_signal("removal_share"),
    "dispersion": Signal("ln(price_dispersion)", 0.5),
    "lateness": _build_ratio_signal("late_share"),
}


def compute_minute_activity(ticks: DataFrame) -> DataFrame:
    """Compute tick count, removal and late ratios, and price dispersion per product and minute."""
    return (
        ordered.scan(
            filter_timestamped_ticks(ticks),
            ["category"],
            ["seq"],
            newest=ordered.cumulative("max", "ts"),
        )
        .groupBy("product_id", truncate_to_period("ts", 1).alias("minute_start"))
        .agg(
            F.expr("count(*) AS n_ticks"),
            F.expr("count_if(level_size = 0) / count(*) AS removal_share"),
            F.expr(
                "nvl(try_divide(stddev_pop(price), avg(abs(price))), 0) AS price_dispersion"
            ),
            F.expr("count_if(ts < newest) / count(*) AS late_share"),
        )
    )


def score_minute_anomalies(ticks: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score and rank each product's active minutes by their distance from its baseline.

    ``<signal>_z`` is each signal's robust z-score, ``anomaly_score`` is the Euclidean norm of the
    z-scores, and ``main_cause`` is the signal with the largest absolute z-score.
    """
    minute_activity = compute_minute_activity(ticks)
    signal_exprs = (f"{signal.sql} AS {name}" for name, signal in SIGNALS.items())
    quartile_exprs = (
        f"percentile({name}, array(0.25, 0.5, 0.75)) {PRODUCT_WINDOW} AS {name}_quartiles"
        for name in SIGNALS
    )
    sum_of_squares = " + ".join(f"pow({name}_z, 2)" for name in SIGNALS)
    cause_structs = ", ".join(
        f"struct(abs({name}_z) AS size, '{name}' AS cause)" for name in SIGNALS
    )
    rank_window = Window.partitionBy("product_id").orderBy(
        F.desc("anomaly_score"), "minute_start"
    )
    return (
        minute_activity.selectExpr("*", *signal_exprs)
        .selectExpr("*", *quartile_exprs)
        .selectExpr(*minute_activity.columns, *map(_z_score_sql, SIGNALS))
        .withColumn("anomaly_score", F.expr(f"sqrt({sum_of_squares})"))
        .withColumn("main_cause", F.expr(f"greatest({cause_structs}).cause"))
        .withColumn("anomaly_rank", F.row_number().over(rank_window))
        .withColumn("is_anomaly", F.col("anomaly_score") >= threshold)
    )


def _z_score_sql(name: str) -> str:
    q1, median, q3 = (f"{name}_quartiles[{i}]" for i in range(3))
    robust_stddev = f"({q3} - {q1}) / {IQR_PER_STDDEV}"
    scale = f"greatest({SIGNALS[name].least_spread}, {robust_stddev})"
    return f"nvl(({name} - {median}) / {scale}, 0) AS {name}_z"
