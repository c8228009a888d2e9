"""Check smoothing, sketches and iterative fits against brute-force results or error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.captures import (
    group_by,
    read_priced_ticks,
    read_rows,
    make_tick,
    make_ticks_df,
    read_ticks_by_category,
)
from tickloom import settings
from tickloom.operators import price_fits
from tickloom.operators.indicators import compute_ema
from tickloom.queries import estimates, indicators, words


def test_ema_matches_recurrence(spark, capture):
    expected = {}
    for ticks in read_ticks_by_category(capture).values():
        values = brute_force.exponential_moving_average(
            [t.price for t in ticks], 2 / 11
        )
        expected |= {
            (t.seq, idx): value for idx, (t, value) in enumerate(zip(ticks, values), 1)
        }
    rows = indicators.exponential_moving_average(spark, capture).collect()
    assert {(r.seq, r.idx): r.smoothed_price for r in rows} == pytest.approx(
        expected, rel=1e-11
    )


@pytest.mark.parametrize(
    "span, slice_rows", [(1, 16), (10, 16), (10, 3000), (10, 10**6), (99, 50)]
)
def test_ema_preserves_contribution_of_extreme_outlier(
    spark, configure, span, slice_rows
):
    configure(settings.SLICE_ROWS, slice_rows)
    prices = [1e250 if seq == 3990 else 1.0 + seq % 7 for seq in range(13_000)]
    ticks_df = make_ticks_df(
        spark, [make_tick(seq, price) for seq, price in enumerate(prices)]
    )
    actual = [
        r.smoothed_price for r in compute_ema(ticks_df, span).orderBy("seq").collect()
    ]
    assert actual == pytest.approx(
        list(brute_force.exponential_moving_average(prices, 2 / (span + 1))), rel=1e-11
    )


def test_approx_quantiles_are_observed_prices_within_rank_error(spark, capture):
    actual = group_by(
        estimates.approx_price_quantiles(spark, capture).collect(), lambda r: r[0]
    )
    ticks_by_category = read_ticks_by_category(capture)
    assert actual.keys() == ticks_by_category.keys()
    for category, ticks in ticks_by_category.items():
        prices = sorted(t.price for t in ticks)
        n = len(ticks)
        assert sorted(row.percentile for row in actual[category]) == [1, 25, 50, 75, 99]
        for row in actual[category]:
            min_rank = bisect_left(prices, row.price) + 1
            max_rank = bisect_right(prices, row.price)
            assert row.n_ticks == n and min_rank <= max_rank
            assert (
                min_rank - 1 - n / 1000
                <= n * row.percentile / 100
                <= max_rank + 1 + n / 1000
            )


def test_approx_distinct_levels_are_within_five_percent(spark, capture):
    ticks = [t for t in read_priced_ticks(capture) if t.side is not None and t.ts]
    ticks_by_span = group_by(ticks, lambda t: (t.product_id, str(t.ts.date())))
    ticks_by_span |= group_by(ticks, lambda t: (t.product_id, "all"))
    rows = estimates.approx_distinct_levels(spark, capture).collect()
    assert sorted(row[:2] for row in rows) == sorted(ticks_by_span)
    for row in rows:
        levels = {(t.side, t.price) for t in ticks_by_span[row[:2]]}
        assert row.n_ticks == len(ticks_by_span[row[:2]])
        assert row.n_levels == pytest.approx(len(levels), rel=0.05, abs=2)


def test_frequent_words_include_all_common_words_and_exclude_rare_words(spark, capture):
    texts = (row["text"] or "" for row in read_rows(capture, "documents"))
    counts = Counter(word for text in texts for word in text.split())
    total = counts.total()
    estimated_counts = dict(words.approx_frequent_words(spark, capture).collect())
    assert {
        word for word, n in counts.items() if n >= 0.001 * total
    } <= estimated_counts.keys()
    for word, estimate in estimated_counts.items():
        assert counts[word] >= 0.0005 * total >= abs(estimate - counts[word])


def assert_clipped(df, prices_by_category, passes=20):
    expected = {}
    for category, prices in prices_by_category.items():
        inliers = brute_force.remove_outliers(prices, passes)
        mean = pytest.approx(fmean(inliers), rel=1e-9)
        expected[category] = (
            len(prices),
            len(inliers),
            mean,
            min(inliers),
            max(inliers),
        )
    assert {row[0]: row[1:] for row in df.collect()} == expected


@pytest.fixture(params=[("recorded", 10**6), ("odd", 10**6), ("odd", 30)], ids=str)
def fitted_capture(request, configure) -> str:
    """Return each capture, repeating the edge-case one with most keys over the per-task limit."""
    name, task_prices = request.param
    configure(settings.TASK_PRICES, task_prices)
    return request.getfixturevalue(f"{name}_capture")


def test_clipped_mean_matches_brute_force(spark, fitted_capture):
    ticks_by_category = read_ticks_by_category(fitted_capture)
    prices = {
        category: [t.price for t in ticks]
        for category, ticks in ticks_by_category.items()
    }
    assert_clipped(estimates.clipped_mean(spark, fitted_capture), prices)


@pytest.mark.parametrize("task_prices", [1, 1000])
def test_sigma_clipping_stops_at_max_passes(spark, configure, task_prices):
    configure(settings.TASK_PRICES, task_prices)
    prices = [1.0] * 30 + [100.0**power for power in range(1, 6)]
    ticks_df = make_ticks_df(
        spark, [make_tick(seq, price) for seq, price in enumerate(prices)]
    )
    assert_clipped(
        price_fits.compute_sigma_clipped_means(ticks_df, passes=2),
        {"AAA-USD-buy": prices},
        passes=2,
    )


def test_price_zones_cover_all_ticks_converge_and_fit_no_worse_than_quartiles(
    spark, fitted_capture
):
    zones_by_product = group_by(
        estimates.price_zones(spark, fitted_capture).collect(), lambda row: row[0]
    )
    positive_price_ticks = (t for t in read_priced_ticks(fitted_capture) if t.price > 0)
    ticks_by_product = group_by(positive_price_ticks, lambda t: t.product_id)
    assert zones_by_product.keys() == ticks_by_product.keys()
    for product, ticks in ticks_by_product.items():
        prices, zones = sorted(t.price for t in ticks), sorted(
            zones_by_product[product]
        )
        clusters = [
            [p for p in prices if z.low_price <= p <= z.high_price] for z in zones
        ]
        centroids = [zone.centre_price for zone in zones]
        assert [zone.zone_no for zone in zones] == [1, 2, 3, 4][: len(zones)]
        assert [price for cluster in clusters for price in cluster] == prices
        assert [zone.n_ticks for zone in zones] == list(map(len, clusters))
        assert centroids == pytest.approx(list(map(fmean, clusters)))

        assignments = np.abs(np.subtract.outer(prices, centroids)).argmin(axis=1)
        updated_centroids = pd.Series(prices).groupby(assignments).mean().to_list()
        assert updated_centroids == pytest.approx(centroids, rel=1e-3)
        quartile_groups = [
            prices[a:b] for a, b in pairwise(len(prices) * n // 4 for n in range(5))
        ]
        max_inertia = brute_force.within_group_sum_of_squares(quartile_groups) * (
            1 + 1e-9
        )
        assert brute_force.within_group_sum_of_squares(clusters) <= max_inertia


def test_single_task_and_distributed_price_zones_match_including_ties(spark, configure):
    rng = np.random.default_rng(3)
    product_prices = [
        [2, 3, 3, 4, 8],
        *(rng.integers(1, 10, 7).tolist() for _ in range(300)),
    ]
    ticks = [
        make_tick(0, price, product=str(n))
        for n, prices in enumerate(product_prices)
        for price in prices
    ]
    zones = []
    for task_prices in (0, 1000):
        configure(settings.TASK_PRICES, task_prices)
        zones.append(
            sorted(
                price_fits.cluster_price_zones(make_ticks_df(spark, ticks)).collect()
            )
        )
    assert zones[0] == zones[1]
