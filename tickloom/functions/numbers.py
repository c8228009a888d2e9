"""Column expressions for validating and parsing finite doubles."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"[-+]?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"


def is_finite(number: Column) -> Column:
    """Return true for a finite double, false for NaN or infinity, and null for null."""
    return number.between(-sys.float_info.max, sys.float_info.max)


def finite_number(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null if it is invalid.

    A plain cast is too permissive: it also accepts surrounding whitespace, ``NaN``, ``1e999``,
    ``1d`` and hexadecimal.
    """
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z") & (F.abs(number) < float("inf")), number
    )
