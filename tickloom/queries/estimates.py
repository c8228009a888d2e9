"""Sketches, iterative fits and models over tick data. These queries have no reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.reports import write_level_sketches
from tickloom.operators import anomalies, models, price_fits, sketches
from tickloom.sources.tables import read_ticks
from tickloom.storage import create_scratch_folder


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tail percentiles of each category's prices.

    Unlike the mean, these are robust to outliers. Each ``price`` is an observed value in its
    category, with a rank error well below 0.1% of the tick count.
    """
    return sketches.estimate_price_quantiles(read_ticks(spark, data_dir))


def approx_distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's distinct level count, per day and overall, from stored sketches.

    A level is a (side, price) pair. ``time_span`` is a date or ``all``; ``n_ticks`` is exact, and
    ``n_levels`` has a standard error below 1%.
    """
    daily_sketches_df = write_level_sketches(
        read_ticks(spark, data_dir), create_scratch_folder(spark, "sketches")
    )
    return sketches.estimate_distinct_levels(daily_sketches_df)


def clipped_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-resistant mean price per category using sigma clipping.

    Prices beyond three standard deviations are discarded, for up to twenty iterations. Each output
    row summarizes the remaining prices.
    """
    return price_fits.compute_sigma_clipped_means(read_ticks(spark, data_dir))


def price_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each product's prices into up to four activity zones.

    Zones are disjoint price ranges, numbered in ascending order, that cover every tick with a
    positive price.
    """
    return price_fits.cluster_price_zones(read_ticks(spark, data_dir))


def next_move_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for whether a category's next price rises, and score the held-out ticks.

    The last 20% of each category is held out. ``p_up`` uses only the current and preceding ticks,
    and is returned alongside the actual label, ``went_up``.
    """
    return models.predict_next_move(read_ticks(spark, data_dir))


def activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-minute activity baseline for each product, and rank its minutes by deviation.

    Returns one row per product and active minute, scored on rate, removals, price dispersion and
    lateness. ``anomaly_rank`` 1 is the product's most anomalous minute, and ``main_cause`` names
    the top contributing feature.
    """
    return anomalies.score_minute_anomalies(read_ticks(spark, data_dir))
