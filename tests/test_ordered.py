"""Check that sliced windows match native windows without sending a skewed key to a single task."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tickloom import settings
from tickloom.plans import ordered
from tickloom.plans.slicing import MAX_SLICE_ROWS, SLICE_COLUMN, Slicing

WINDOW = "PARTITION BY key ORDER BY place"

MEASURES = {
    "idx": (ordered.row_number(), f"bigint(row_number() OVER ({WINDOW}))"),
    "total": (ordered.cumulative("sum", "value"), f"sum(value) OVER ({WINDOW})"),
    "peak": (
        ordered.before("max", "value"),
        f"max(value) OVER ({WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    ),
    "trough": (
        ordered.after("min", "value"),
        f"min(value) OVER ({WINDOW} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    ),
    "whole": (ordered.overall("sum", "value"), "sum(value) OVER (PARTITION BY key)"),
    "third_last": (ordered.lag("value", 3), f"lag(value, 3) OVER ({WINDOW})"),
    "low": (
        ordered.rolling("min", "value", 5, skip=1),
        f"min(value) OVER ({WINDOW} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)",
    ),
    "wide": (
        ordered.rolling_sum("value", 123),
        f"nvl(sum(value) OVER ({WINDOW} ROWS 122 PRECEDING), 0)",
    ),
}


def make_skewed_df(spark, n_rows):
    """Build rows in descending order, a third with the same hot key and a sixth with a null key."""
    return spark.range(n_rows).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'busy' WHEN id % 6 != 1 THEN string(id % 101) END AS key",
        "1000 - 7 * id AS place",
        "IF(id % 17 = 0, NULL, double(hash(id) % 1000)) AS value",
    )


@pytest.mark.parametrize("slice_rows", [1, 150, 10**6])
def test_measures_match_native_windows(spark, configure, slice_rows):
    configure(settings.SLICE_ROWS, slice_rows)
    df = make_skewed_df(spark, 6000)
    measures = {name: measure for name, (measure, _) in MEASURES.items()}
    expected_df = df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, (_, sql) in MEASURES.items())
    )
    assert_same_rows(
        ordered.scan(df, ["key"], ["place"], **measures).toArrow(),
        expected_df.toArrow(),
    )


def test_scan_without_keys_uses_global_ordering(spark):
    df = spark.range(20_000).repartition(5)
    assert Slicing.measure(df, [], ["id"]).cuts
    numbered_df = ordered.scan(df, [], ["id"], idx=ordered.row_number())
    assert numbered_df.filter("idx = id + 1").count() == numbered_df.count() == 20_000


def test_skewed_key_is_split_into_small_slices(spark, configure):
    configure(settings.SLICE_ROWS, 3000)
    df = make_skewed_df(spark, 300_000)
    sliced_df = Slicing.measure(df, ["key"], ["place"]).assign(df)
    sizes_df = sliced_df.groupBy("key", SLICE_COLUMN).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 2 * 3000
    assert sizes_df.filter("key = '5'").count() == 1


def test_uniformly_distributed_keys_are_not_sliced(spark):
    df = spark.range(50_000).selectExpr("id % 500 AS key", "id AS place")
    assert not Slicing.measure(df, ["key"], ["place"]).cuts


def test_large_input_gets_more_partitions_than_session_default(spark):
    df = spark.range(10)
    assert Slicing([], ["id"], 0, n_rows=10).spread(df, ["id"]) is df
    repartitioned_df = Slicing([], ["id"], 0, n_rows=40 * MAX_SLICE_ROWS).spread(
        df, ["id"]
    )
    assert repartitioned_df.rdd.getNumPartitions() == 40


@pytest.mark.parametrize("keys, lookback", [(["key"], 1), ([], 5)])
def test_scan_rejects_slicing_with_wrong_keys_or_insufficient_lookback(
    spark, keys, lookback
):
    slicing = Slicing(keys, ["place"], lookback, n_rows=10)
    with pytest.raises(ValueError, match="look 2 rows back"):
        ordered.scan(
            make_skewed_df(spark, 10),
            ["key"],
            ["place"],
            slicing,
            x=ordered.lag("value", 2),
        )


def test_outlier_does_not_affect_rolling_sum_after_leaving_window(spark):
    df = spark.range(300).selectExpr("id", "IF(id = 5, 1e30, 0.5D) AS value")
    totals_df = ordered.scan(df, [], ["id"], total=ordered.rolling_sum("value", 100))
    assert {row.total for row in totals_df.filter("id >= 105").collect()} == {50.0}


def test_slices_cover_lookback_without_increasing_sample_fraction(
    spark, configure, monkeypatch
):
    configure(settings.SLICE_ROWS, 1000)
    df, fractions = spark.range(30_000), []
    original_sample = type(df).sample
    monkeypatch.setattr(
        type(df),
        "sample",
        lambda *args, seed: fractions.append(args[1])
        or original_sample(*args, seed=seed),
    )
    for lookback in (1, 3999):
        sliced_df = Slicing.measure(df, [], ["id"], lookback).assign(df)
        *full_slices, _ = sorted(sliced_df.groupBy(SLICE_COLUMN).count().collect())
        assert len(full_slices) > 3 and min(size for _, size in full_slices) >= lookback
    assert fractions == [0.032, 0.032]
