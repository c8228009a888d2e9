"""Check trained models against reference fits, held-out rows and injected anomalies."""

from datetime import timedelta
from itertools import pairwise
from random import Random
from statistics import fmean, pstdev

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.captures import (
    NOON,
    group_by,
    read_priced_ticks,
    read_rows,
    make_tick,
    make_ticks_df,
    read_ticks_by_category,
)
from tickloom.operators import anomalies, models
from tickloom.queries import bars, estimates


def price_move_examples(capture) -> pd.DataFrame:
    examples = []
    for ticks in read_ticks_by_category(capture).values():
        for idx in range(11, len(ticks)):
            tick = ticks[idx - 1]
            moving_average = fmean(t.price for t in ticks[idx - 10 : idx])
            baseline = moving_average / tick.price if tick.price else 1
            held_out = 5 * idx > 4 * len(ticks)
            examples.append(
                (tick.seq, ticks[idx].price > tick.price, baseline, held_out)
            )
    return pd.DataFrame(
        sorted(examples), columns=["seq", "went_up", "baseline", "held_out"]
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def test_next_move_classifier_performs_at_least_as_well_as_baselines(spark, capture):
    examples = price_move_examples(capture)
    held_out = examples[examples.held_out].reset_index()
    predictions = (
        estimates.next_move_classifier(spark, capture).orderBy("seq").toPandas()
    )
    assert predictions[["seq", "went_up"]].equals(held_out[["seq", "went_up"]])
    assert predictions.p_up.between(0, 1).all()

    labels = held_out.went_up
    base_rate = examples.went_up[~examples.held_out].mean()
    baseline_auc = area_under_curve(held_out.baseline, labels)
    assert area_under_curve(predictions.p_up, labels) >= baseline_auc - 0.02
    assert ((predictions.p_up - labels) ** 2).mean() <= (
        (base_rate - labels) ** 2
    ).mean()


def test_next_move_classifier_has_no_lookahead_bias(spark):
    prices = Random(3).choices(range(90, 110), k=100)

    def predict(future_prices):
        ticks = [
            make_tick(seq, price) for seq, price in enumerate(prices + future_prices)
        ]
        predictions_df = models.predict_next_move(make_ticks_df(spark, ticks))
        return dict(predictions_df.where("seq < 100").select("seq", "p_up").collect())

    assert predict([500] * 5) == pytest.approx(predict([1] * 5))


def parse_bar_values(line: str) -> list[float] | None:
    """Return a bar's close price and three indicators, or None if the bar is invalid."""
    fields = line.split(",")
    numbers = [brute_force.parse_number(text) for text in fields[1:2] + fields[6:9]]
    is_valid = len(numbers) == 4 and None not in numbers and numbers[0] > 0
    return numbers if is_valid else None


def test_bar_forecasts_match_reference_least_squares_fit(spark, capture):
    lines = sorted(read_rows(capture, "bar_lines"), key=lambda row: row["line_id"])
    valid_bars = (row for row in lines if parse_bar_values(row["line"]))
    inputs, targets, held_out = [], [], {}
    for file_bars in group_by(valid_bars, lambda row: row["file_name"]).values():
        for idx, (bar, next_bar) in enumerate(pairwise(file_bars), 1):
            close, *features = parse_bar_values(bar["line"])
            next_close = parse_bar_values(next_bar["line"])[0]
            if 5 * idx > 4 * len(file_bars):
                held_out[bar["line_id"]] = (close, [1, *features], next_close)
            else:
                inputs.append([1, *features])
                targets.append(next_close / close - 1)
    weights = np.linalg.lstsq(inputs, targets)[0]
    expected = {
        line_id: (next_close, pytest.approx(close * (1 + weights @ features), rel=1e-9))
        for line_id, (close, features, next_close) in held_out.items()
    }
    forecasts = bars.bar_indicator_model(spark, capture).collect()
    assert {
        row.line_id: (row.next_close, row.predicted_close) for row in forecasts
    } == expected


def test_linear_regression_handles_collinear_and_constant_features(spark):
    df = spark.range(50).selectExpr(
        "id AS a", "2 * id AS b", "1 AS c", "3 * id + 7 AS y"
    )
    fitted = df.select(
        "y", models.fit_linear_regression(df, ["a", "b", "c"], "y")
    ).collect()
    assert [y_pred for _, y_pred in fitted] == pytest.approx([y for y, _ in fitted])


def minute_anomaly_scores(ticks: pd.DataFrame) -> pd.DataFrame:
    """Return the robust z-score of each signal per minute for a single product."""
    ticks = ticks.assign(
        removed=ticks.level_size == 0,
        minute=[t.replace(second=0, microsecond=0) for t in ticks.ts],
    )
    by_minute = ticks.groupby("minute")

    def compute_proportion_signal(flag: str) -> pd.Series:
        observed, baseline = (
            np.arcsin(np.sqrt(rows[flag].mean())) for rows in (by_minute, ticks)
        )
        return 2 * np.sqrt(by_minute.size()) * (observed - baseline)

    stddev = by_minute.price.agg(pstdev).replace(0, np.nan)
    signals = pd.DataFrame(
        {
            "rate": np.log(by_minute.size()),
            "removals": compute_proportion_signal("removed"),
            "dispersion": np.log(
                stddev / ticks.price.abs().groupby(ticks.minute).mean()
            ),
            "lateness": compute_proportion_signal("late"),
        }
    )
    scale = np.fmax(
        (signals.quantile(0.75) - signals.quantile(0.25)) / 1.349, [0.5, 1, 0.5, 1]
    )
    return ((signals - signals.quantile(0.5)) / scale).fillna(0)


def test_anomaly_scores_match_brute_force_and_rank_every_active_minute(spark, capture):
    ticks = pd.DataFrame(
        [t for t in read_priced_ticks(capture) if t.side is not None and t.ts]
    )
    ticks["late"] = (
        ticks.ts < ticks.groupby(ticks.product_id + "-" + ticks.side).ts.cummax()
    )
    expected = {
        (product, minute.to_pydatetime()): score
        for product, product_ticks in ticks.groupby("product_id")
        for minute, score in np.sqrt(
            (minute_anomaly_scores(product_ticks) ** 2).sum(axis=1)
        ).items()
    }
    rows = (
        estimates.activity_anomalies(spark, capture).orderBy("anomaly_rank").collect()
    )
    assert {row[:2]: row.anomaly_score for row in rows} == pytest.approx(
        expected, abs=1e-6
    )
    for ranked in group_by(rows, lambda row: row.product_id).values():
        scores = [row.anomaly_score for row in ranked]
        assert [row.anomaly_rank for row in ranked] == list(range(1, len(ranked) + 1))
        assert scores == sorted(scores, reverse=True)


def test_detects_injected_anomalies_and_their_causes(spark):
    rng, ticks = Random(1), []
    injected = {20: "rate", 40: "removals", 60: "dispersion", 80: "lateness"}
    for minute in range(120):
        cause = injected.get(minute)
        for idx in range(900 if cause == "rate" else rng.randrange(25, 35)):
            seq = 1000 * (500 if cause == "lateness" else minute) + idx
            price = rng.gauss(100, 9 if cause == "dispersion" else 0.1)
            size = 0.0 if cause == "removals" or rng.random() < 0.2 else 1.0
            ticks.append(
                make_tick(seq, price, second=60 * minute + idx / 20, size=size)
            )
    detected = (
        anomalies.score_minute_anomalies(make_ticks_df(spark, ticks))
        .where("is_anomaly")
        .collect()
    )
    expected = {
        NOON + timedelta(minutes=minute): cause for minute, cause in injected.items()
    }
    assert {row.minute_start: row.main_cause for row in detected} == expected
