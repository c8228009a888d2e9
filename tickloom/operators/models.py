"""Predictive models for the direction of a category's next price and for a bar's next close.

Both are linear, so they can be fitted with a single aggregation over the training set. They train
on the first 80% of each series and predict on the remaining 20%.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.bar_files import materialize_valid_bars
from tickloom.operators.series import DEFAULT_WIDTH, validate_width
from tickloom.operators.ticks import filter_valid_ticks
from tickloom.plans import ordered
from tickloom.plans.reuse import stored

HOLDOUT_CONDITION = "5 * idx > 4 * length"
INDICATORS = ("ind_a", "ind_b", "ind_c")

# All features are bounded so that a single price outlier cannot dominate the fit.
MOVE_FEATURES = {
    "below_mean": "IF(tick.price = 0, 0, tanh(100 * (recent_mean / tick.price - 1)))",
    "deviations_below_mean": "IF(deviation > 0, tanh((recent_mean - tick.price) / deviation), 0)",
    "place_in_range": "IF(high > low, (tick.price - low) / (high - low), 0.5)",
    "last_move": "sign(tick.price - one_back)",
    "last_two_moves": "nvl(sign(tick.price - two_back), 0)",
    "is_buy": "double(side = 'buy')",
    "is_removal": "double(tick.level_size <=> 0)",
}


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[str], target: str
) -> Column:
    """Fit ``target`` by least squares with an intercept, and return the prediction as a column.

    Only means and covariances are collected to the driver. Collinear features share their weight,
    and the prediction is 0 if the training set is empty.
    """
    columns = [*features, target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    moments = train_df.selectExpr(
        *(f"nvl(avg({column}), 0)" for column in columns),
        *(f"nvl(covar_pop({columns[i]}, {columns[j]}), 0)" for i, j in pairs),
    ).first()
    means = moments[: len(columns)]
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, moments[len(columns) :]):
        covariance[i, j] = covariance[j, i] = value

    scale = np.sqrt(covariance.diagonal()[:-1])
    scale[scale == 0] = 1
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    weights = (
        np.linalg.lstsq(correlation, covariance[:-1, -1] / scale, rcond=1e-12)[0]
        / scale
    )

    prediction = F.lit(means[-1])
    for feature, weight, mean in zip(features, weights.tolist(), means):
        prediction += weight * (F.col(feature) - mean)
    return prediction


def predict_next_move(ticks: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Return the label ``went_up`` and probability ``p_up`` of a price rise after each holdout tick.

    Each example is built on the next tick's row, whose price is used only for the label.
    """
    validate_width(width)
    with_history = ordered.scan(
        filter_valid_ticks(ticks),
        ["category"],
        ["seq"],
        idx=ordered.before("sum", "1L"),
        length=ordered.overall("sum", "1L"),
        tick=ordered.lag("struct(seq, price, level_size)"),
        one_back=ordered.lag("price", 2),
        two_back=ordered.lag("price", 3),
        recent_mean=ordered.rolling("avg", "price", width, skip=1),
        deviation=ordered.rolling("stddev_pop", "price", width, skip=1),
        low=ordered.rolling("min", "price", width, skip=1),
        high=ordered.rolling("max", "price", width, skip=1),
    )
    examples = stored(
        with_history.filter(f"idx > {width}").selectExpr(
            "tick.seq AS seq",
            "category",
            "price > tick.price AS went_up",
            f"{HOLDOUT_CONDITION} AS held_out",
            *(
                f"float(nanvl({sql}, 0)) AS {name}"
                for name, sql in MOVE_FEATURES.items()
            ),
        )
    )
    raw_prediction = fit_linear_regression(
        examples.filter("NOT held_out"), list(MOVE_FEATURES), "double(went_up)"
    )
    p_up = F.least(F.lit(0.999), F.greatest(F.lit(0.001), raw_prediction))
    return examples.filter("held_out").select(
        "seq", "category", "went_up", p_up.alias("p_up")
    )


def forecast_next_close(lines: DataFrame) -> DataFrame:
    """Return each holdout bar's actual next close and the close predicted from its indicators."""
    with_history = ordered.scan(
        materialize_valid_bars(lines, *INDICATORS).filter("close > 0"),
        ["file_name"],
        ["line_id"],
        idx=ordered.before("sum", "1L"),
        length=ordered.overall("sum", "1L"),
        bar=ordered.lag(f"struct(line_id, close, {', '.join(INDICATORS)})"),
    )
    examples = stored(
        with_history.filter("idx >= 1").selectExpr(
            "bar.*",
            "file_name",
            "close AS next_close",
            f"{HOLDOUT_CONDITION} AS held_out",
        )
    )
    predicted_return = fit_linear_regression(
        examples.filter("NOT held_out"), INDICATORS, "next_close / close - 1"
    )
    predicted_close = (F.col("close") * (1 + predicted_return)).alias("predicted_close")
    return examples.filter("held_out").select(
        "line_id", "file_name", "next_close", predicted_close
    )
