"""Test physical plans for predicate pushdown, column pruning, shuffles and broadcasts."""

import io
import re
from contextlib import redirect_stdout
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from tests.captures import make_tick, make_ticks_df
from tests.comparison import assert_same_rows
from tickloom import settings
from tickloom.operators import charts
from tickloom.operators.indicators import compute_ema
from tickloom.plans import decay
from tickloom.plans.grouping import (
    SALT_COLUMN,
    join_lookup,
    salt_skewed_keys,
    get_top_n_per_key,
)
from tickloom.queries import feed, series
from tickloom.queries.catalog import get_all_queries


def get_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "category_series",
        "sampled_series",
        "moving_average_widths",
        "exponential_moving_average",
        "rolling_bands",
        "mean_crossovers",
        "event_time_series",
        "trailing_time_mean",
        "window_width_search",
        "level_lifetimes",
        "tick_bars",
        "implied_cross_rate",
        "price_trend_fit",
    ],
)
def test_unsliced_query_uses_one_scan_and_one_shuffle_after_key_count(
    spark, recorded_capture, configure, name
):
    configure(settings.SLICE_ROWS, 10**6)
    operators = get_plan_operators(get_all_queries()[name](spark, recorded_capture))
    assert operators.count("Scan") == operators.count("Exchange") == 1
    assert not re.search("Join|Cartesian|Python|Pandas", " ".join(operators))


def test_skewed_category_is_sliced_without_join(spark, odd_capture, as_if_large):
    plan = get_plan(series.category_series(spark, odd_capture))
    assert re.search(r"hashpartitioning\(category#\d+, _slice#\d+", plan)
    assert not re.search("Join|SinglePartition", plan)


def test_ema_sorts_only_twice(spark):
    ticks_df = make_ticks_df(spark, [make_tick(seq, 1.0 + seq) for seq in range(20)])
    assert get_plan_operators(compute_ema(ticks_df)).count("Sort") == 2


@pytest.mark.parametrize("slice_rows", [100, 10**6])
def test_ema_partition_count_scales_with_input_size(
    spark, configure, monkeypatch, slice_rows
):
    configure(settings.SLICE_ROWS, slice_rows)
    monkeypatch.setattr(decay, "TASK_ROWS", 100, raising=False)
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    ticks_df = make_ticks_df(
        spark, [make_tick(seq, 1.0 + seq) for seq in range(100 * n_tasks)]
    )
    for partitions, expected in ((2, n_tasks), (2 * n_tasks, 2 * n_tasks)):
        configure("spark.sql.shuffle.partitions", partitions)
        assert compute_ema(ticks_df).rdd.getNumPartitions() == expected


def test_category_filter_is_pushed_down_to_single_scan(
    spark, recorded_capture, monkeypatch
):
    monkeypatch.setattr(charts, "stored", Mock(wraps=charts.stored))
    result_df = series.chosen_category_series(spark, recorded_capture)
    assert not any("ticks.parquet" in path for path in result_df.inputFiles())
    plan = get_plan(*charts.stored.call_args.args)
    assert re.search(r"PushedFilters: .*EqualTo\(product_id,ETH-USD\)", plan)
    assert not re.search("ReadSchema: .*(level_size|msg_type)", plan)


def test_snapshot_shuffles_only_latest_ticks_of_each_partition(spark, recorded_capture):
    plan = get_plan(series.category_snapshot(spark, recorded_capture))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize("query", [feed.feed_changes, feed.subscription_filter])
def test_each_message_is_parsed_once(spark, recorded_capture, query):
    plan = get_plan(query(spark, recorded_capture))
    guards = re.findall(
        r"WHEN ((?:NOT )?is_plain)#\d+ THEN (?:\w+\()*from_json\(", plan
    )
    assert guards == ["is_plain", "NOT is_plain"]
    assert plan.count("from_json(StructField") == len(guards)


@pytest.mark.parametrize(
    "limit, join", [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(spark, configure, limit, join):
    configure(settings.BROADCAST_BYTES, limit)
    joined_df = join_lookup(spark.range(1000), spark.range(50), ["id"])
    assert join in get_plan_operators(joined_df)
    assert joined_df.count() == 50


def test_salting_distributes_skewed_key_without_replicating_entire_lookup(spark):
    df = spark.range(90_000).selectExpr("IF(id % 3 = 0, 0, id % 20000) AS key", "id")
    df, lookup_df = salt_skewed_keys(df, spark.range(20_000).toDF("key"), ["key"])
    assert df.groupBy("key", SALT_COLUMN).count().where("count > 200").isEmpty()
    assert lookup_df.count() < 2 * 20_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, configure, how):
    configure(settings.BROADCAST_BYTES, 0)
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 40, 1)) AS key", "id"
    )
    lookup_df = spark.range(30).selectExpr("id AS key", "-id AS value")
    expected_df = df.join(lookup_df, "key", how)
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how).toArrow(), expected_df.toArrow()
    )


@pytest.mark.parametrize("n", [3, 1500])
def test_top_n_per_key_is_exact_for_small_and_large_n(spark, n):
    df = spark.range(9000).selectExpr("id % 2 AS key", "id")
    ranked_df = get_top_n_per_key(df, ["key"], ["id"], n, "rank")
    assert (
        ranked_df.count()
        == ranked_df.where("id = 2 * (rank - 1) + key").count()
        == 2 * n
    )
