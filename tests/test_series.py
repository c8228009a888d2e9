"""Test the logged series: warm-up, the -1 sentinel, window widths, and resuming from state."""

from random import Random

import pytest

from tests import brute_force
from tests.captures import make_tick, make_ticks_df
from tickloom.jobs.series import SeriesStateTable, compute_series_with_quarantine
from tickloom.operators import charts
from tickloom.operators.series import (
    SERIES_COLUMNS,
    get_final_state,
    compute_running_series,
    compute_series_snapshot,
)
from tickloom.operators.ticks import filter_valid_ticks
from tickloom.plans.reuse import stored
from tickloom.storage import Folder


def make_ticks_from_prices(spark, prices, first_seq=0):
    return make_ticks_df(
        spark, [make_tick(seq, price) for seq, price in enumerate(prices, first_seq)]
    )


def collect_series_rows(series_df):
    return [
        tuple(row) for row in series_df.select(*SERIES_COLUMNS).orderBy("idx").collect()
    ]


def test_moving_average_excludes_first_price(spark):
    series_df = compute_running_series(
        filter_valid_ticks(make_ticks_from_prices(spark, [10, 20, 30, 40, 50])), width=3
    )
    assert collect_series_rows(series_df) == [
        (1, 10, [-1, -1, -1], None),
        (2, 15, [-1, -1, 20], None),
        (3, 20, [-1, 20, 30], None),
        (4, 25, [20, 30, 40], 30),
        (5, 30, [30, 40, 50], 40),
    ]


def test_sentinel_price_nulls_logged_average_but_not_chart_average(spark):
    ticks_df = filter_valid_ticks(make_ticks_from_prices(spark, [5, -1, 7, 9, 3]))

    def collect_averages(series_df):
        return [row.moving_average for row in series_df.orderBy("idx").collect()]

    assert collect_averages(compute_running_series(ticks_df, width=2)) == [
        None,
        None,
        None,
        8,
        6,
    ]
    assert collect_averages(charts.with_price_averages(ticks_df, width=2)) == [
        None,
        None,
        3,
        8,
        6,
    ]


@pytest.mark.parametrize("width, cut", [(1, 1), (4, 2), (25, 90)])
def test_series_and_snapshot_resume_from_state(spark, as_if_large, width, cut):
    prices = Random(width).choices([-1.0, *range(1, 60)], k=200)
    expected = list(brute_force.expected_series_rows(prices, width))
    earlier_df = filter_valid_ticks(make_ticks_from_prices(spark, prices[:cut]))
    later_df = filter_valid_ticks(make_ticks_from_prices(spark, prices[cut:], cut))

    initial_series_df = compute_running_series(earlier_df, width=width)
    state_df = stored(get_final_state(initial_series_df))
    assert (
        collect_series_rows(initial_series_df)
        + collect_series_rows(
            compute_running_series(later_df, width=width, state=state_df)
        )
        == expected
    )
    assert collect_series_rows(
        compute_series_snapshot(earlier_df, ["seq"], "ts", width)
    ) == [expected[cut - 1]]
    assert collect_series_rows(
        compute_series_snapshot(later_df, ["seq"], "ts", width, state_df)
    ) == [expected[-1]]


def test_rejects_width_below_one(spark):
    with pytest.raises(ValueError, match="at least 1"):
        compute_running_series(
            filter_valid_ticks(make_ticks_from_prices(spark, [1])), width=0
        )


def test_invalid_ticks_are_quarantined(spark, folder):
    ticks = [
        make_tick(1, 5),
        make_tick(2, float("nan")),
        make_tick(3, None),
        make_tick(4, 5, side=None),
    ]
    assert (
        compute_series_with_quarantine(make_ticks_df(spark, ticks), folder).count() == 1
    )
    rejected_df = spark.read.parquet(folder.path, recursiveFileLookup=True)
    reasons = dict(rejected_df.select("seq", "reason").collect())
    assert reasons == {2: "bad_price", 3: "bad_price", 4: "no_category"}


def test_category_filter_matches_product_and_side_split_at_any_hyphen(spark):
    product_sides = [("A-B", "buy"), ("A", "B-buy"), ("A-B", "sell")]
    ticks = [
        make_tick(n, 2 * n, product=product, side=side)
        for n, (product, side) in enumerate(product_sides)
    ]
    series_df = charts.build_category_series(make_ticks_df(spark, ticks), "A-B-buy")
    assert dict(series_df.select("idx", "mean_price").collect()) == {1: 0, 2: 1}


def test_state_merge_is_idempotent_and_recovers_from_failed_commit(
    spark, folder, monkeypatch
):
    prices = [float(price) for price in range(1, 31)]
    expected = list(brute_force.expected_series_rows(prices, 10))
    loads = [
        make_ticks_from_prices(spark, prices[start:end], start)
        for start, end in [(0, 4), (4, 17), (17, 30)]
    ]
    for load_id in (0, 1, 1, 0):
        SeriesStateTable(folder).merge(load_id, loads[load_id])

    def fail_commit(*_):
        raise OSError("stopped before the load took effect")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", fail_commit)
        SeriesStateTable(folder).merge(2, loads[2])
    assert collect_series_rows(SeriesStateTable(folder).read()) == [expected[16]]

    SeriesStateTable(folder).merge(2, loads[2])
    assert collect_series_rows(SeriesStateTable(folder).read()) == [expected[29]]


def test_state_merge_rejects_out_of_order_load(spark, folder):
    for load_id in (0, 2, 0, 2):
        SeriesStateTable(folder).merge(
            load_id, make_ticks_from_prices(spark, [5], load_id)
        )
    with pytest.raises(ValueError, match="load 1 was never applied"):
        SeriesStateTable(folder).merge(1, make_ticks_from_prices(spark, [5], 1))
    assert SeriesStateTable(folder).read().first().idx == 2
