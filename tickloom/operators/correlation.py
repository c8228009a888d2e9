"""Compute the correlation matrix of hourly product returns in tiles.

The result has one row per product pair, so cost and output size are quadratic in the number of
products. Each task computes pairwise moments for two bounded bands of products over a bounded
block of hours, and Spark aggregates the moments across blocks.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import EPOCH, truncate_to_period
from tickloom.operators.ticks import filter_positive_price_ticks
from tickloom.plans.grouping import join_lookup
from tickloom.plans.reuse import stored

# Pickle the tile UDF by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per pair and block, over n overlapping hours: means, co-moments, minimums and maximums.
_MOMENTS_SCHEMA = (
    "product_a string, product_b string, n bigint, a double, b double, aa double, ab double, "
    "bb double, low_a double, low_b double, high_a double, high_b double"
)


def compute_return_correlations(
    ticks: DataFrame, min_hours: int = 10, band_size: int = 256, block_hours: int = 1024
) -> DataFrame:
    """Compute the Pearson correlation of log returns for pairs sharing at least ``min_hours``.

    Products with too few returns are filtered out first. The rest are hashed into bands of about
    ``band_size`` products, and each tile covers two bands over ``block_hours`` hours.
    """
    returns = stored(compute_hourly_returns(ticks))
    eligible_products = (
        returns.groupBy("product_id").count().where(f"count >= {min_hours}")
    )
    n_bands = eligible_products.count() // band_size + 1

    def comoment_sql(x: str, y: str) -> str:
        """Build SQL for the pooled co-moment: the within-block plus between-block terms."""
        between_blocks = f"sum(n * {x} * {y}) - sum(n * {x}) * sum(n * {y}) / sum(n)"
        return f"(sum({x}{y}) + IF(count(*) > 1, {between_blocks}, 0))"

    pearson_sql = f"try_divide({comoment_sql('a', 'b')}, sqrt(abs({comoment_sql('a', 'a')} * {comoment_sql('b', 'b')})))"
    has_variance = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    return (
        join_lookup(returns, eligible_products, ["product_id"], "left_semi")
        .withColumn("band", F.expr(f"pmod(hash(product_id), {n_bands})"))
        .withColumn("partner", F.expr(f"explode(sequence(0, {n_bands - 1}))"))
        .withColumn("tile_row", F.least("band", "partner"))
        .withColumn("tile_column", F.greatest("band", "partner"))
        .withColumn("block", F.expr(f"hour DIV {block_hours}"))
        .groupBy("tile_row", "tile_column", "block")
        .applyInPandas(_compute_tile_moments, _MOMENTS_SCHEMA)
        .groupBy("product_a", "product_b")
        .agg(
            F.expr("sum(n) AS n_hours"),
            F.expr(f"IF({has_variance}, {pearson_sql}, NULL) AS r"),
        )
        .where(f"n_hours >= {min_hours}")
        .selectExpr("* EXCEPT (r)", "IF(abs(r) > 1, sign(r), r) AS correlation")
    )


def compute_hourly_returns(ticks: DataFrame) -> DataFrame:
    """Compute the log return of each product's mean price between consecutive hours."""
    product_window = Window.partitionBy("product_id").orderBy("hour")
    return (
        filter_positive_price_ticks(ticks)
        .groupBy("product_id", truncate_to_period("ts", 60).alias("hour_start"))
        # Clamp the mean to [min, max] so constant prices give an exact mean and a zero return.
        .agg(F.expr("least(max(price), greatest(min(price), avg(price))) AS level"))
        .withColumn("hour", F.expr(f"(hour_start - {EPOCH}) DIV INTERVAL 1 HOUR"))
        .withColumn("previous", F.lag(F.struct("hour", "level")).over(product_window))
        .where("previous.hour = hour - 1")
        .selectExpr("product_id", "hour", "ln(level / previous.level) AS log_return")
    )


def _compute_tile_moments(tile: pd.DataFrame) -> pd.DataFrame:
    """Compute moments for each pair across the tile's two bands, with ``product_a < product_b``."""
    pivoted = tile.pivot(
        index=["product_id", "band", "partner"], columns="hour", values="log_return"
    )
    products, bands, partner_bands = (
        pivoted.index.get_level_values(n).to_numpy() for n in range(3)
    )
    returns = pivoted.to_numpy()
    has_return = ~np.isnan(returns)

    def compute_pair_moments(a: int) -> tuple[np.ndarray, ...]:
        is_candidate = (products > products[a]) & (bands == partner_bands[a])
        b = np.flatnonzero(is_candidate & (has_return & has_return[a]).any(axis=1))
        overlap = has_return[b] & has_return[a]
        paired_returns = np.where(overlap, [returns[[a] * len(b)], returns[b]], np.nan)
        means = np.nanmean(paired_returns, axis=2)
        x, y = np.nan_to_num(paired_returns - means[:, :, None])
        comoments = ((u * v).sum(axis=1) for u, v in ((x, x), (x, y), (y, y)))
        extrema = *np.nanmin(paired_returns, axis=2), *np.nanmax(paired_returns, axis=2)
        return (
            products[[a] * len(b)],
            products[b],
            overlap.sum(axis=1),
            *means,
            *comoments,
            *extrema,
        )

    pair_moments = map(compute_pair_moments, range(len(pivoted)))
    return pd.DataFrame(dict(enumerate(map(np.concatenate, zip(*pair_moments)))))
