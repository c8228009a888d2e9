"""Pure-Python reference implementations of the operators, used to compute expected results."""

import math
import re
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import suppress
from datetime import datetime
from statistics import fmean, pstdev

import pytest


def parse_number(text: str) -> float | None:
    match = re.fullmatch(r"[-+]?\d+(\.\d+)?([eE][-+]?\d+)?", text, re.ASCII)
    return float(text) if match and math.isfinite(float(text)) else None


def parse_timestamp(text: str) -> datetime | None:
    if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII):
        with suppress(ValueError):
            return datetime.strptime(
                text, "%Y-%m-%d %H:%M:%S" + (".%f" if "." in text else "")
            )
    return None


def expected_series_rows(prices: Sequence[float], window_size: int) -> Iterator[tuple]:
    """Yield ``idx``, running mean, trailing prices and moving average per price in a category."""
    window = deque([-1.0] * window_size, maxlen=window_size)
    for idx, price in enumerate(prices, 1):
        if idx > 1:
            window.append(price)
        moving_avg = None if -1 in window else pytest.approx(fmean(window))
        yield idx, pytest.approx(fmean(prices[:idx])), list(window), moving_avg


def exponential_moving_average(
    prices: Sequence[float], alpha: float
) -> Iterator[float]:
    ema = prices[0]
    for price in prices:
        ema = alpha * price + (1 - alpha) * ema
        yield ema


def remove_outliers(
    prices: Sequence[float], max_iterations: int = 20
) -> Sequence[float]:
    for _ in range(max_iterations):
        mean = fmean(prices)
        threshold = 3 * pstdev(prices) + 1e-9 * abs(mean)
        inliers = [price for price in prices if abs(price - mean) <= threshold]
        if len(inliers) == len(prices):
            break
        prices = inliers
    return prices


def within_group_sum_of_squares(groups: Sequence[Sequence[float]]) -> float:
    """Return the sum of squared deviations of each value from its group mean."""
    return sum(len(group) * pstdev(group) ** 2 for group in groups if group)
