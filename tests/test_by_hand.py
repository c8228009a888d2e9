"""Test queries on small synthetic captures against hand-computed results."""

import json
from datetime import timedelta

import pytest

from tests.captures import NOON, make_tick, write_capture
from tickloom.queries.catalog import get_all_queries

BUY, SELL = "AAA-USD-buy", "AAA-USD-sell"


@pytest.fixture
def result(spark, tmp_path):
    """Provide a function that runs a query and returns the selected columns as sorted rows.

    Omitted input tables are empty.
    """

    def run_query(query_name: str, columns: str, **tables) -> list[tuple]:
        result_df = get_all_queries()[query_name](
            spark, write_capture(tmp_path, **tables)
        )
        rows = result_df.selectExpr(*columns.split()).collect()
        return sorted(
            map(tuple, rows), key=lambda row: [(v is not None, v) for v in row]
        )

    return run_query


def at(seconds: float):
    return NOON + timedelta(seconds=seconds)


def make_update(*changes: str) -> dict:
    """Build an l2update message timestamped at noon from "side price size" strings."""
    header = {"type": "l2update", "product_id": "P", "time": "2024-03-09T12:00:00Z"}
    return header | {"changes": [change.split() for change in changes]}


def make_snapshot(bids: dict[str, str], asks: dict[str, str]) -> dict:
    return {
        "type": "snapshot",
        "product_id": "P",
        "bids": [*bids.items()],
        "asks": [*asks.items()],
    }


def make_ticker(price: object, product: str = "P") -> dict:
    return {"type": "ticker", "product_id": product, "price": price}


def make_feed_rows(*messages: object, seconds=None) -> list[tuple]:
    times = map(at, seconds or range(len(messages)))
    return [
        (seq, time, json.dumps(message))
        for seq, (time, message) in enumerate(zip(times, messages))
    ]


def make_log_lines(*records: tuple) -> list[tuple]:
    """Build log rows from (run mode, mean, idx, average, clock), with trailing prices 1 and 3."""
    return [
        (
            line_id,
            mode,
            "hour",
            "part",
            f"(C,{mean},2024-03-09 12:00:00,{idx},(1,3),{average},{clock})",
        )
        for line_id, (mode, mean, idx, average, clock) in enumerate(records)
    ]


def make_rising_ticks(count: int) -> list:
    """Build ticks whose seq, price and second all increase from 1 to ``count``."""
    return [make_tick(n, n, second=n) for n in range(1, count + 1)]


def test_book_rebuild_starts_from_latest_snapshot_and_compares_prices_numerically(
    result,
):
    messages = make_feed_rows(
        make_update("buy 1 9"),
        make_snapshot({"5.1": "1", "4": "2"}, {"6": "3"}),
        make_update("buy 5.10 7", "sell 6.00 0", "BUY 3 1"),
    )
    actual = result(
        "feed_book_rebuild", "side price level_size", feed_messages=messages
    )
    assert actual == [("buy", 4, 2), ("buy", 5.1, 7)]


def test_reconciliation_counts_resized_missed_and_stale_levels(result):
    # Updates lost between snapshots: bid at 2 resized to 5, bid at 3 added, ask at 9 removed.
    messages = make_feed_rows(
        make_update("buy 0.5 1"),
        make_snapshot({"1": "1", "2": "1"}, {"8": "1", "9": "1"}),
        make_update("sell 7.0 4", "buy 1 0"),
        make_snapshot({"2": "5", "3": "1"}, {"7": "4", "8": "1"}),
    )
    columns = "snapshot_seq previous_snapshot_seq n_agreed n_resized n_missed n_stale"
    actual = result("snapshot_reconciliation", columns, book_messages=messages)
    assert actual == [(1, None, None, None, None, None), (3, 1, 2, 1, 1, 1)]


def test_trades_join_to_best_quotes_as_of_arrival(result):
    messages = make_feed_rows(
        *(
            make_ticker("1"),
            make_update("buy 4 1", "buy 5 1", "sell 7 1"),
            make_ticker("2"),
            make_ticker("3", "Q"),
        ),
        *(
            make_update("buy 5.0 0", "sell 3 1"),
            make_ticker("4"),
            make_ticker(4),
            make_update("buy 6 1"),
        ),
        *(make_snapshot({"2": "1"}, {}), make_ticker("5")),
    )
    actual = result(
        "trades_with_quotes", "trade_price best_bid best_ask", book_messages=messages
    )
    assert actual == [
        (1, None, None),
        (2, 5, 7),
        (3, None, None),
        (4, 4, 3),
        (5, 2, None),
    ]


def test_spreads_exclude_one_sided_and_crossed_minutes(result):
    ticks = [
        make_tick(1, 99),
        make_tick(2, 101, second=60, side="sell"),
        make_tick(3, 101, second=120),
    ]
    columns = "n_minutes n_one_sided n_crossed mean_spread_bps widest_spread_bps"
    assert result("hourly_spreads", columns, ticks=ticks) == [(3, 1, 1, 200, 200)]


def test_book_depth_promotes_eleventh_level_when_best_is_removed_at_hour_boundary(
    result,
):
    ticks = [*make_rising_ticks(11), make_tick(12, 11, second=3600, size=0)]
    actual = result(
        "book_depth", "hour_start level_rank price cumulative_size", ticks=ticks
    )
    ranks = range(1, 11)
    assert actual == [
        (at(3600 * hour), n, 12 - hour - n, n) for hour in (0, 1) for n in ranks
    ]


def test_level_lifetimes_and_book_flow_use_event_time(result):
    sizes_by_second = {0: 0, 10: 2, 30: 0, 20: 5, 25: 5, 40: 0, 60: 1}
    ticks = [
        make_tick(n, 7, second=s, size=size)
        for n, (s, size) in enumerate(sizes_by_second.items())
    ]
    lifetimes = result(
        "level_lifetimes", "open_seq opened_at closed_at n_sizes", ticks=ticks
    )
    assert lifetimes == [(1, at(10), at(30), 3), (6, at(60), None, 1)]
    flow = result("book_flow", "minute_start added_size withdrawn_size", ticks=ticks)
    assert flow == [(NOON, 5, 5), (at(60), 1, 0)]


def test_latency_percentiles_round_rank_up(result):
    messages = make_feed_rows(*101 * [make_update()], seconds=range(-1, 100))
    columns = "n_messages median_micros p99_micros max_micros"
    messages.append((101, at(500), json.dumps(make_update())))
    actual = result("feed_latency", columns, feed_messages=messages)
    assert actual == [(1, -1e6, -1e6, -1e6), (101, 50e6, 99e6, 500e6)]


def test_feed_gap_of_exactly_one_minute_is_not_reported(result):
    messages = make_feed_rows(1, 2, 3, 4, seconds=[120.000001, 0, 60, 60])
    actual = result("feed_silences", "silent_from gap_micros", feed_messages=messages)
    assert actual == [(at(60), 60_000_001)]


def test_resends_count_only_updates_with_identical_payloads(result):
    repeated_update = make_update("buy 1 1")
    distinct_update = make_update("buy 1.0 1")
    messages = make_feed_rows(
        make_ticker("1"),
        repeated_update,
        distinct_update,
        repeated_update,
        make_ticker("1"),
        repeated_update,
    )
    actual = result(
        "feed_resends", "first_seq n_resent span_micros", feed_messages=messages
    )
    assert actual == [(1, 2, 4e6)]


def test_message_type_stats_separate_untyped_from_invalid_and_count_bytes(result):
    payloads = ['{"type":"É"}', '{"type":1}', "{}", "[]", ""]
    messages = [(seq, NOON, payload) for seq, payload in enumerate(payloads)]
    columns = "msg_type n_messages n_bytes max_bytes"
    actual = result("feed_type_census", columns, feed_messages=messages)
    assert actual == [
        ("(invalid)", 2, 2, 2),
        ("(untyped)", 2, 12, 10),
        ("É", 1, 13, 13),
    ]


def test_offset_audit_counts_gaps_and_missing_offsets_separately(result):
    records = [
        (0, offset, NOON, None if offset == 4 else b"") for offset in (3, 4, 4, 4, 7, 9)
    ]
    columns = "n_records n_redelivered first_offset last_offset n_missing n_gaps n_null_values"
    assert result("topic_offset_audit", columns, topic_records=records) == [
        (4, 2, 3, 9, 3, 2, 1)
    ]


def test_log_audit_reports_first_failed_check_per_line(result):
    records = [
        (1, 5, 2),
        (1, 5, 9),
        (1, 7, 9),
        ("nan", 8, 9),
        (1, 8, 2.001),
        (1, 9, 2.0001),
    ]
    lines = make_log_lines(*(("file", *record, 0) for record in records))
    actual = result("result_log_audit", "line_id fault", result_lines=lines)
    assert actual == [
        (1, "idx_repeat"),
        (2, "idx_gap"),
        (3, "malformed"),
        (4, "bad_average"),
    ]


def test_run_modes_are_compared_by_value_and_throughput_is_bucketed_by_minute(result):
    lines = make_log_lines(
        *(
            ("file", "1.0", 1, 2, -0.5),
            ("file", "1.0", 1, 2, 59.9),
            ("file", 2, 2, 2, 120),
        ),
        *(("kafka", "1e0", 1, 2, 60), ("kafka", 3, 2, 2, 61), ("kafka", 3, 3, 2, 62)),
        ("batch", 9, 1, 2, 0),
    )
    columns = "n_both n_file_only n_topic_only first_differing_idx"
    assert result("result_mode_compare", columns, result_lines=lines) == [(1, 1, 2, 2)]
    columns = "run_mode clock_minute records_so_far"
    assert result("result_log_throughput", columns, result_lines=lines) == [
        ("batch", 0, 1),
        *(("file", -1, 1), ("file", 0, 2), ("file", 2, 3)),
        ("kafka", 1, 3),
    ]


def test_history_paginates_after_1000_ticks_without_resetting_means(result):
    columns = "page size(prices) mean_prices[0] moving_averages[0]"
    actual = result("category_history", columns, ticks=make_rising_ticks(1001))
    assert actual == [(0, 1000, 1, None), (1, 1, 501, 996.5)]


def test_category_ordinals_are_ordered_by_first_valid_tick_and_scale_running_count(
    result,
):
    ticks = [
        make_tick(1, None),
        make_tick(2, 5, side="sell"),
        make_tick(3, 1),
        make_tick(4, 3),
    ]
    actual = result(
        "category_ordinal", "category ordinal first_seq n_ticks", ticks=ticks
    )
    assert actual == [(BUY, 2, 3, 2), (SELL, 1, 2, 1)]
    actual = result("scaled_running_mean", "seq scaled_count mean_price", ticks=ticks)
    assert actual == [(2, 1, 5), (3, 2, 1), (4, 4, 2)]


def test_sampled_series_computes_means_over_all_ticks(result):
    actual = result(
        "sampled_series", "idx mean_price moving_average", ticks=make_rising_ticks(149)
    )
    assert actual == [(50, 25.5, 45.5), (100, 50.5, 95.5)]


def test_downsampling_assigns_last_tick_to_slot_499(result):
    ticks = [
        make_tick(1, 2),
        make_tick(2, 4, second=1),
        make_tick(3, 6, second=1.5),
        make_tick(4, 8, second=500),
    ]
    actual = result(
        "chart_downsample", "slot n_ticks low_mean high_mean high_average", ticks=ticks
    )
    assert actual == [(0, 2, 2, 3, None), (1, 1, 4, 4, None), (499, 1, 5, 5, None)]


def test_initial_direction_is_not_a_crossover(result):
    # From tick 11, moving averages are 11, 10, 1 and 12; running means are 10, 9.25, 2.46 and 10.9.
    prices = [0, *10 * [11], 1, -79, 121]
    ticks = [make_tick(seq, price) for seq, price in enumerate(prices)]
    actual = result("mean_crossovers", "idx direction moving_average", ticks=ticks)
    assert actual == [(13, "below", 1), (14, "above", 12)]


def test_late_ticks_are_reordered_by_event_time_and_ties_keep_arrival_order(result):
    ticks = [
        make_tick(1, 2, second=5),
        make_tick(2, 4, second=5),
        make_tick(3, 6, second=4),
    ]
    ticks.append(make_tick(4, 1, side="sell"))
    actual = result("event_time_series", "seq idx arrival_idx mean_price", ticks=ticks)
    assert actual == [(1, 2, 1, 4), (2, 3, 2, 4), (3, 1, 3, 6), (4, 1, 1, 1)]
    assert result("late_ticks", "seq late_micros", ticks=ticks) == [(3, 1e6)]


def test_asof_join_matches_each_buy_to_latest_preceding_sell(result):
    ticks = [make_tick(2 * n, n, side="sell") for n in range(1, 13)]
    ticks += [make_tick(seq, 50) for seq in (1, 21, 23)]
    actual = result(
        "side_average_asof", "seq buy_average sell_seq sell_average", ticks=ticks
    )
    assert actual == [(1, None, None, None), (21, None, 20, None), (23, None, 22, 6.5)]


def test_bars_use_event_time_and_weight_prices_by_positive_sizes_only(result):
    ticks = [
        make_tick(1, 4, second=59, size=3),
        make_tick(2, 8),
        make_tick(3, 3, second=59, size=0),
    ]
    ticks.append(make_tick(4, 9, second=60, size=0))
    columns = (
        "open_price high_price low_price close_price mean_price weighted_price n_ticks"
    )
    actual = result("tick_bars", columns, ticks=ticks)
    assert actual == [(8, 8, 3, 3, 5, 5, 3), (9, 9, 9, 9, 9, None, 1)]


def test_price_grid_forward_fills_only_within_each_day(result):
    ticks = [
        make_tick(1, 1, second=299),
        make_tick(2, 2),
        make_tick(3, 3, second=600),
        make_tick(4, 4, second=86_400),
    ]
    actual = result("filled_price_grid", "slot_start n_ticks last_price", ticks=ticks)
    assert actual == [
        (NOON, 2, 1),
        (at(300), 0, 1),
        (at(600), 1, 3),
        (at(86_400), 1, 4),
    ]


def test_rollup_counts_distinct_levels_across_days(result):
    ticks = [
        make_tick(1, 5),
        make_tick(2, 5, side="sell", size=0),
        make_tick(3, 5, second=86_400),
    ]
    assert result(
        "activity_rollup", "depth n_ticks n_removals n_levels", ticks=ticks
    ) == [
        (0, 3, 1, 2),
        *((depth, *counts) for depth in (1, 2) for counts in ((1, 0, 1), (2, 1, 2))),
        *((3, 1, 0, 1), (3, 1, 0, 1), (3, 1, 1, 1)),
    ]


def test_top_movers_rank_by_absolute_change_and_break_ties_by_product_id(result):
    last_prices = {"F": 8, "E": 9, "D": 6, "C": 12, "B": 4, "A": 10}
    ticks = [
        make_tick(seq, 8, product=product) for seq, product in enumerate(last_prices)
    ]
    ticks += [
        make_tick(seq, price, product=product)
        for seq, (product, price) in enumerate(last_prices.items(), 9)
    ]
    actual = result("top_movers", "move_rank product_id", ticks=ticks)
    assert actual == list(enumerate("BCADE", 1))


def test_cross_rate_requires_both_currencies_in_same_minute(result):
    ticks = [
        make_tick(1, 10),
        make_tick(2, 14, side=None),
        make_tick(3, 8, second=59, product="AAA-EUR"),
    ]
    ticks.append(make_tick(4, 9, second=60, product="AAA-EUR"))
    actual = result(
        "implied_cross_rate", "base_asset minute_start usd_per_eur", ticks=ticks
    )
    assert actual == [("AAA", NOON, 1.5)]


def test_trend_fit_requires_two_distinct_timestamps(result):
    ticks = [make_tick(1, 1), make_tick(2, 5, second=10), make_tick(3, 3, second=20)]
    ticks += [make_tick(4, 1, side="sell"), make_tick(5, 2, side="sell")]
    actual = result("price_trend_fit", "category start_fit end_fit", ticks=ticks)
    assert actual == [(BUY, pytest.approx(2), pytest.approx(4))]


def test_bar_series_and_gaps_are_computed_per_file(result):
    bars = ["09 12:00:00,2", "09 12:01:00, 4", "09 12:03:00,4e0", "10 12:00:00,6"]
    lines = [(line_id, "a", f"2024-03-{bar}") for line_id, bar in enumerate(bars)]
    lines += [(4, "b", "date,close"), (5, "b", "2024-03-09 12:02:00,9")]
    actual = result("bar_series_by_file", "line_id idx mean_close", bar_lines=lines)
    assert actual == [(0, 1, 2), (2, 2, 3), (3, 3, 4), (5, 1, 9)]
    gaps = result("bar_file_gaps", "file_name first_missing n_missing", bar_lines=lines)
    assert gaps == [("a", at(60), 2)]


def test_top_words_are_case_sensitive_and_break_ties_by_code_point(result):
    documents = [(1, "vu Vu vu,\x1cvu", "fr"), (2, None, "fr"), (3, "x", None)]
    actual = result("top_words", "lang word_rank word n", documents=documents)
    assert actual == [
        (None, 1, "x", 1),
        ("fr", 1, "vu", 2),
        ("fr", 2, "Vu", 1),
        ("fr", 3, "vu,", 1),
    ]
