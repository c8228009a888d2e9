"""Iterative per-key price fits: sigma-clipped means and k-means price zones.

Ticks are read once and aggregated into a histogram of distinct prices per key. Histograms known to
be small are fitted locally in a single task. The rest take one distributed pass per iteration.
"""

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom import settings
from tickloom.operators.ticks import filter_valid_ticks, filter_positive_price_ticks
from tickloom.plans import ordered
from tickloom.plans.grouping import join_lookup
from tickloom.plans.reuse import stored

# Pickle the local fit functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tolerance, relative to the mean, that keeps floating-point error from clipping equal prices.
CLIP_TOLERANCE = 1e-9
# K-means has converged when another iteration would move no centroid by more than this fraction.
CONVERGENCE_TOLERANCE = 5e-4
# A price at the midpoint of two centroids is a tie. These relative midpoint shifts, much larger
# than rounding error, break the tie towards the lower centroid first and the upper one second.
MIDPOINT_SHIFTS = (1e-12, -1e-12)

FitFunction = Callable[[DataFrame], DataFrame]


def compute_sigma_clipped_means(
    ticks: DataFrame, num_sigmas: float = 3.0, passes: int = 20
) -> DataFrame:
    """Compute each category's mean price, iteratively clipping outliers.

    Each pass drops prices more than ``num_sigmas`` standard deviations from the mean. Stops when a
    pass drops nothing, or after ``passes`` passes.
    """
    if num_sigmas < 1:
        raise ValueError(
            "clipping at less than one deviation could discard every price"
        )
    schema = (
        "key string, n_ticks bigint, n_kept bigint, mean_price double, low_price double, "
        "high_price double"
    )
    fitted = _fit_histograms(
        filter_valid_ticks(ticks).selectExpr("category AS key", "price"),
        lambda small_df: small_df.groupBy("key").applyInPandas(
            lambda histogram: _sigma_clip_local(histogram, num_sigmas, passes), schema
        ),
        lambda large_df: _sigma_clip_distributed(large_df, num_sigmas, passes),
    )
    return fitted.withColumnRenamed("key", "category")


def cluster_price_zones(ticks: DataFrame, num_zones: int = 4) -> DataFrame:
    """Find up to ``num_zones`` price ranges per product using quantile-initialized k-means."""
    schema = (
        "key string, zone_no int, low_price double, high_price double, n_ticks bigint, "
        "centre_price double"
    )
    fitted = _fit_histograms(
        filter_positive_price_ticks(ticks).selectExpr("product_id AS key", "price"),
        lambda small_df: small_df.groupBy("key").applyInPandas(
            lambda histogram: _fit_kmeans_local(histogram, num_zones), schema
        ),
        lambda large_df: _fit_kmeans_distributed(large_df, num_zones),
    )
    return fitted.withColumnRenamed("key", "product_id")


def _fit_histograms(
    prices: DataFrame, fit_small: FitFunction, fit_large: FitFunction
) -> DataFrame:
    """Count ticks by ``key`` and ``price``, then route each key to a fit by histogram size."""
    histograms = stored(prices.groupBy("key", "price").agg(F.expr("count(*) AS n")))
    max_prices = settings.TASK_PRICES.get(prices.sparkSession)
    large_keys = (
        histograms.groupBy("key").count().where(f"count > {max_prices}").select("key")
    )
    if large_keys.isEmpty():
        return fit_small(histograms)
    small_df = join_lookup(histograms, large_keys, ["key"], "left_anti")
    large_df = stored(join_lookup(histograms, large_keys, ["key"], "left_semi"))
    return fit_small(small_df).unionByName(fit_large(large_df))


def _sigma_clip_local(
    histogram: pd.DataFrame, num_sigmas: float, passes: int
) -> pd.DataFrame:
    prices = histogram["price"].to_numpy()
    counts = histogram["n"].to_numpy()
    n_ticks = counts.sum()
    for _ in range(passes):
        mean = np.average(prices, weights=counts)
        stddev = np.sqrt(np.average((prices - mean) ** 2, weights=counts))
        is_outlier = np.abs(prices - mean) > num_sigmas * stddev + CLIP_TOLERANCE * abs(
            mean
        )
        if not is_outlier.any():
            break
        prices = prices[~is_outlier]
        counts = counts[~is_outlier]
    key = histogram["key"].iat[0]
    mean = np.average(prices, weights=counts)
    return pd.DataFrame(
        [(key, n_ticks, counts.sum(), mean, prices.min(), prices.max())]
    )


def _sigma_clip_distributed(
    histograms: DataFrame, num_sigmas: float, passes: int
) -> DataFrame:
    """Run sigma clipping with one distributed pass per iteration.

    Retained prices are always contiguous, so each pass only carries their range and mean forward.
    """

    def summarize(df: DataFrame, n_ticks_sql: str) -> DataFrame:
        return stored(
            df.groupBy("key").agg(
                F.expr(f"{n_ticks_sql} AS n_ticks"),
                F.expr("sum(n) AS n_kept"),
                F.expr("sum(n * price) / sum(n) AS mean_price"),
                F.expr("min(price) AS low_price"),
                F.expr("max(price) AS high_price"),
            )
        )

    stats = summarize(histograms, "sum(n)")
    stddev_sql = "sqrt(sum(n * pow(price - mean_price, 2)) / sum(n))"
    threshold_sql = (
        f"{num_sigmas} * {stddev_sql} + {CLIP_TOLERANCE} * abs(max(mean_price))"
    )
    for _ in range(passes):
        retained = join_lookup(histograms, stats, ["key"]).where(
            "price BETWEEN low_price AND high_price"
        )
        thresholds = stored(
            retained.groupBy("key").agg(
                F.expr(f"{threshold_sql} AS limit"),
                F.expr("max(abs(price - mean_price)) AS farthest"),
            )
        )
        if thresholds.where("farthest > limit").isEmpty():
            break
        inliers = join_lookup(retained, thresholds, ["key"]).where(
            "abs(price - mean_price) <= limit"
        )
        stats = summarize(inliers, "max(n_ticks)")
    return stats


def _fit_kmeans_local(histogram: pd.DataFrame, num_zones: int) -> pd.DataFrame:
    """Run Lloyd's algorithm on sorted prices, representing each zone by its start index.

    Converges when no centroid would move, whichever way midpoint ties are broken.
    """
    histogram = histogram.sort_values("price")
    prices = histogram["price"].to_numpy()
    counts = histogram["n"].to_numpy()

    def find_zone_starts(centroids: np.ndarray, shift: float) -> np.ndarray:
        midpoints = (centroids[:-1] + centroids[1:]) / 2 * (1 + shift)
        starts = np.unique(np.append(0, np.searchsorted(prices, midpoints, "right")))
        return starts[starts < len(prices)]

    def compute_centroids(starts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(prices * counts, starts) / np.add.reduceat(
            counts, starts
        )

    def has_moved(new: np.ndarray, old: np.ndarray) -> bool:
        return (
            len(new) != len(old)
            or (np.abs(new - old) > CONVERGENCE_TOLERANCE * old).any()
        )

    cum_counts = counts.cumsum()
    bin_edges = np.unique(cum_counts[-1] * np.arange(num_zones + 1) // num_zones)
    weights = np.diff(
        np.clip(bin_edges[:, None], cum_counts - counts, cum_counts), axis=0
    )
    updates = [
        find_zone_starts(weights @ prices / np.diff(bin_edges), MIDPOINT_SHIFTS[0])
    ]
    while updates:
        starts = updates[0]
        centroids = compute_centroids(starts)
        candidates = (find_zone_starts(centroids, shift) for shift in MIDPOINT_SHIFTS)
        updates = [c for c in candidates if has_moved(compute_centroids(c), centroids)]
    return pd.DataFrame(
        {
            "key": histogram["key"].iat[0],
            "zone_no": np.arange(len(starts)) + 1,
            "low_price": prices[starts],
            "high_price": np.maximum.reduceat(prices, starts),
            "n_ticks": np.add.reduceat(counts, starts),
            "centre_price": centroids,
        }
    )


def _fit_kmeans_distributed(histograms: DataFrame, num_zones: int) -> DataFrame:
    """Run the distributed equivalent of ``_fit_kmeans_local``.

    Converged keys keep their zones and are skipped in later iterations.
    """

    def zones_if_moved_sql(column: str) -> str:
        exceeds_tol = (
            f"(new, old) -> nvl(abs(new - old) > {CONVERGENCE_TOLERANCE} * old, true)"
        )
        has_moved = f"array_contains(zip_with({column}.centre_price, zones.centre_price, {exceeds_tol}), true)"
        return f"IF({has_moved}, {column}, NULL)"

    state = _run_kmeans_step(
        histograms, _init_quantile_centroids(histograms, num_zones)
    )
    state = stored(state.selectExpr("key", "down AS zones", "false AS settled"))
    while not (unconverged := state.where("NOT settled")).isEmpty():
        state = stored(
            state.join(_run_kmeans_step(histograms, unconverged), "key", "left")
            .withColumn(
                "next",
                F.expr(
                    f"nvl({zones_if_moved_sql('down')}, {zones_if_moved_sql('up')})"
                ),
            )
            .selectExpr("key", "nvl(next, zones) AS zones", "next IS NULL AS settled")
        )
    exploded = state.selectExpr("key", "posexplode(zones) AS (place, zone)")
    return exploded.selectExpr("key", "place + 1 AS zone_no", "zone.*")


def _init_quantile_centroids(histograms: DataFrame, num_zones: int) -> DataFrame:
    """Initialize centroids from equal-frequency bins.

    A price that straddles a bin edge contributes ticks to both bins.
    """
    cum_count = ordered.cumulative("sum", "n")
    total = ordered.overall("sum", "n")
    ranked = ordered.scan(
        histograms, ["key"], ["price"], reached=cum_count, total=total
    )
    bin_start = f"total * (part - 1) DIV {num_zones}"
    bin_end = f"total * part DIV {num_zones}"
    overlap_sql = f"least(reached, {bin_end}) - greatest(reached - n, {bin_start})"
    assignments = (
        ranked.withColumn("part", F.expr(f"explode(sequence(1, {num_zones}))"))
        .withColumn("n", F.expr(overlap_sql))
        .where("n > 0")
    )
    return _aggregate_zones(assignments, ["key"])


def _run_kmeans_step(histograms: DataFrame, state: DataFrame) -> DataFrame:
    """Recompute zones by nearest centroid, once per tie-break direction (``down`` and ``up``)."""
    midpoints_sql = (
        "zip_with(centres, slice(centres, 2, size(centres)), (a, b) -> (a + b) / 2)"
    )
    midpoints = state.selectExpr("key", "zones.centre_price AS centres").selectExpr(
        "key", midpoints_sql
    )
    down_shift, up_shift = MIDPOINT_SHIFTS
    assignments = (
        join_lookup(histograms, midpoints.toDF("key", "midpoints"), ["key"])
        .selectExpr(
            "*", f"stack(2, 'down', {down_shift}D, 'up', {up_shift}D) AS (ties, shift)"
        )
        .withColumn(
            "part", F.expr("size(filter(midpoints, at -> at * (1 + shift) < price))")
        )
    )
    pivoted = (
        _aggregate_zones(assignments, ["key", "ties"])
        .groupBy("key")
        .pivot("ties", ["down", "up"])
    )
    return pivoted.agg(F.first("zones"))


def _aggregate_zones(assignments: DataFrame, keys: list[str]) -> DataFrame:
    zone_sql = (
        "struct(min(price) AS low_price, max(price) AS high_price, sum(n) AS n_ticks, "
        "sum(n * price) / sum(n) AS centre_price) AS zone"
    )
    return (
        assignments.groupBy(*keys, "part")
        .agg(F.expr(zone_sql))
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(zone)) AS zones"))
    )
