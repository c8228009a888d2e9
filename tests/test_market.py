"""Test edge cases of the market and order book operators that random data rarely covers."""

from datetime import timedelta

import pytest

from tests.captures import NOON, make_tick, make_ticks_df
from tests.comparison import assert_matches_sql
from tickloom.operators import book, indicators
from tickloom.operators.correlation import compute_return_correlations
from tickloom.queries.market import PRODUCT_CORRELATION_SQL
from tickloom.sources.tables import read_ticks


def test_correlations_are_independent_of_tile_size(spark, recorded_capture):
    correlations_df = compute_return_correlations(
        read_ticks(spark, recorded_capture), band_size=32, block_hours=7
    )
    assert_matches_sql(correlations_df, PRODUCT_CORRELATION_SQL, recorded_capture)


def test_constant_price_has_null_correlation(spark):
    ticks = []
    for hour in range(12):
        ticks += [make_tick(0, 0.1, second=3600 * hour, product="FLAT")] * (hour + 1)
        ticks += [
            make_tick(0, 1 + hour % 3, second=3600 * hour, product=name)
            for name in ("A", "B")
        ]
    rows = compute_return_correlations(make_ticks_df(spark, ticks)).collect()
    assert sorted(rows) == [
        ("A", "B", 11, pytest.approx(1)),
        ("A", "FLAT", 11, None),
        ("B", "FLAT", 11, None),
    ]


def test_best_quote_falls_back_to_older_level_when_top_level_is_removed(spark):
    gap_seconds = 3 * 365 * 86_400
    ticks = [
        make_tick(1, 10, size=5),
        make_tick(2, 11, second=60),
        make_tick(3, 11, second=gap_seconds, size=0),
        make_tick(4, 10, second=gap_seconds + 60, size=0),
    ]
    quotes = (
        book.get_best_quotes(make_ticks_df(spark, ticks))
        .orderBy("minute_start")
        .collect()
    )
    assert [row[2:4] for row in quotes] == [(10, 5), (11, 1), (10, 5), (None, None)]
    assert quotes[2].minute_start == NOON + timedelta(seconds=gap_seconds)


def test_constant_prices_give_flat_bands_and_select_smallest_window(spark):
    ticks_df = make_ticks_df(spark, [make_tick(seq, 0.1) for seq in range(70)])
    bands_df = (
        indicators.compute_volatility_bands(ticks_df).drop("seq", "category").distinct()
    )
    assert bands_df.collect() == [(0.1,) * 5]
    assert [
        row.ma_width
        for row in indicators.score_window_sizes(ticks_df).collect()
        if row.is_best
    ] == [2]


def test_time_window_excludes_start_and_includes_tied_timestamps(spark):
    ticks = [
        make_tick(1, 100),
        make_tick(2, 1, second=1e-6),
        make_tick(3, 2, second=300),
        make_tick(4, 6, second=300),
    ]
    means_df = indicators.compute_time_window_mean(make_ticks_df(spark, ticks))
    assert dict(means_df.select("seq", "mean_price").collect()) == {
        1: 100,
        2: 50.5,
        3: 3,
        4: 3,
    }
