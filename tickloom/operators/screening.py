"""Split decoded rows into valid and rejected rows.

Decoders keep every input row and flag invalid ones with a rejection ``reason`` column.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tickloom.plans.reuse import cached


def reject_reason_sql(checks: dict[str, str]) -> str:
    """Build SQL that returns the first reason whose condition is true, or null if none is."""
    return f"CASE {' '.join(f'WHEN {condition} THEN {reason!r}' for reason, condition in checks.items())} END"


def filter_valid_rows(decoded: DataFrame) -> DataFrame:
    return decoded.filter("reason IS NULL").drop("reason")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return the rejected rows, rebalanced to avoid writing one small file per task."""
    return decoded.filter("reason IS NOT NULL").hint("rebalance")


@contextmanager
def screened(
    decoded: DataFrame, keep: Sequence[str], evidence: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid and rejected rows from a shared cache, so decoding runs only once.

    Valid rows have the ``keep`` columns; rejected rows have the ``evidence`` columns and
    ``reason``. Raw text is cached for rejected rows only, so the cache is far smaller than the
    input.
    """
    rejection_sql = (
        f"IF(reason IS NULL, NULL, struct({', '.join(evidence)}, reason)) AS _rejection"
    )
    with cached(decoded.selectExpr(*keep, rejection_sql)) as cached_df:
        yield (
            cached_df.filter("_rejection IS NULL").drop("_rejection"),
            rejected(cached_df.select("_rejection.*")),
        )
