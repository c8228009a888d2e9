"""Validate and filter ticks, and derive their category key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite
from tickloom.operators.screening import rejected

CATEGORY_EXPR = "concat(product_id, '-', side)"


def with_category(ticks: DataFrame) -> DataFrame:
    """Add the key of every series: product and side, such as ``ETH-USD-sell``."""
    return ticks.withColumn("category", F.expr(CATEGORY_EXPR))


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a product, side and finite price, including level removals and duplicates."""
    keyed_ticks = ticks.filter("product_id IS NOT NULL AND side IS NOT NULL")
    return with_category(keyed_ticks.filter(_has_finite_price()))


def get_rejected_ticks(ticks: DataFrame) -> DataFrame:
    """Return the ticks that ``filter_valid_ticks`` drops, each with its rejection ``reason``."""
    no_category = F.expr("product_id IS NULL OR side IS NULL")
    reason = (
        F.when(no_category, "no_category")
        .when(_has_finite_price(), None)
        .otherwise("bad_price")
    )
    return rejected(ticks.withColumn("reason", reason))


def filter_timestamped_ticks(ticks: DataFrame) -> DataFrame:
    """Keep valid ticks that have an exchange timestamp."""
    return filter_valid_ticks(ticks).filter("ts IS NOT NULL")


def filter_positive_price_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a product and a finite positive price. The side may be any value or null."""
    return ticks.filter("product_id IS NOT NULL AND price > 0").filter(
        _has_finite_price()
    )


def filter_book_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks that can be applied to an order book."""
    is_book_update = "ts IS NOT NULL AND side IN ('buy', 'sell') AND level_size >= 0"
    return (
        filter_positive_price_ticks(ticks)
        .filter(is_book_update)
        .filter(is_finite(F.col("level_size")))
    )


def filter_by_category(ticks: DataFrame, category: str) -> DataFrame:
    """Keep one category's ticks, filtering on product and side to allow predicate pushdown.

    Product IDs contain hyphens too, so every hyphen in the category is tried as the separator.
    """
    predicate = F.lit(False)
    for pos in (pos for pos, char in enumerate(category) if char == "-"):
        predicate |= (F.col("product_id") == category[:pos]) & (
            F.col("side") == category[pos + 1 :]
        )
    return ticks.filter(predicate)


def _has_finite_price() -> Column:
    return is_finite(F.col("price"))
