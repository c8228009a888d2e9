"""Row-level expression helpers built on Spark's native array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. Bind ``values`` with ``let`` first.

    Each pass doubles the stride. A fold that appends to an array would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return F.aggregate(_powers_of_two(F.size(values)), values, scan_step)


def count_below(sorted_values: Column, value: Column, steps: Column) -> Column:
    """Count the elements less than ``value`` using binary search; see ``search_steps``."""
    return F.aggregate(
        steps,
        F.lit(0),
        lambda n, step: F.when(
            F.get(sorted_values, n + step - 1) < value, n + step
        ).otherwise(n),
    )


def search_steps(values: Column) -> Column:
    """Return the descending step sizes for a binary search over ``values``."""
    return F.reverse(_powers_of_two(F.size(values)))


def _powers_of_two(limit: Column) -> Column:
    """Return the powers of two from 1 up to ``limit``."""
    powers = F.expr(f"array({', '.join(str(2**n) for n in range(31))})")
    return F.slice(powers, 1, F.length(F.bin(limit)))
