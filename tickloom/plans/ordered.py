"""Skew-resistant window functions over ordered keys of any size.

``Window.partitionBy(key)`` sends all rows of a key to one task, and a feed has a few very large
keys. ``scan`` computes the same results with windows partitioned by (key, slice). Each slice of a
skewed key is padded with temporary context rows from the other slices:

* one seed row, which sorts first and holds their partial aggregates (sum, min or max);
* copies of the rows immediately before the slice, for lags and rolling windows.

The input is shuffled once. Keys that fit in one task need no context rows and add no overhead::

    ordered.scan(
        ticks, ["category"], ["seq"],
        idx=ordered.row_number(),
        total=ordered.cumulative("sum", "price"),
        low=ordered.rolling("min", "price", 10),
    )
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.plans.slicing import SLICE_COLUMN, Slicing

# Aggregates that can be applied to their own partial results.
MergeOp = Literal["sum", "min", "max"]

_CONTEXT_COLUMN = "_context"
_CUMULATIVE_FRAME = "({forward} ROWS UNBOUNDED PRECEDING)"
_PRECEDING_FRAME = "({forward} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_FOLLOWING_FRAME = "({backward} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_UNBOUNDED_FRAME = (
    "({forward} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)


@dataclass(frozen=True)
class Carry:
    """The aggregate in a slice's seed row: ``merge`` of ``value`` over the slices in ``frame``."""

    merge: MergeOp
    value: str
    frame: str


@dataclass(frozen=True)
class Measure:
    """A SQL window expression and the context it requires from other slices.

    ``{forward}`` and ``{backward}`` are placeholders for the window spec. ``{carried}`` is the
    column that holds the carried aggregate in the seed row and ``carry.value`` in input rows.
    ``helpers`` are intermediate columns to compute first, in order.
    """

    sql: str
    carry: Carry | None = None
    lookback: int = 0
    helpers: Mapping[str, str] = field(default_factory=dict)


def cumulative(merge_op: MergeOp, expr: str) -> Measure:
    """Aggregate the SQL expression ``expr`` over the key's current and preceding rows."""
    return Measure(
        f"{merge_op}({{carried}}) OVER {_CUMULATIVE_FRAME}",
        Carry(merge_op, expr, _PRECEDING_FRAME),
    )


def before(merge_op: MergeOp, expr: str) -> Measure:
    """Aggregate ``expr`` over the key's preceding rows; null for the first row."""
    return Measure(
        f"{merge_op}({{carried}}) OVER {_PRECEDING_FRAME}",
        Carry(merge_op, expr, _PRECEDING_FRAME),
    )


def after(merge_op: MergeOp, expr: str) -> Measure:
    """Aggregate ``expr`` over the key's following rows; null for the last row."""
    return Measure(
        f"{merge_op}({{carried}}) OVER {_FOLLOWING_FRAME}",
        Carry(merge_op, expr, _FOLLOWING_FRAME),
    )


def overall(merge_op: MergeOp, expr: str) -> Measure:
    """Aggregate ``expr`` over all rows of the key."""
    seed_agg_sql = (
        f"max(IF({_CONTEXT_COLUMN}, {{carried}}, NULL)) OVER {_UNBOUNDED_FRAME}"
    )
    slice_agg_sql = f"{merge_op}({{carried}}) OVER {_UNBOUNDED_FRAME}"
    return Measure(
        f"coalesce({seed_agg_sql}, {slice_agg_sql})",
        Carry(merge_op, expr, _UNBOUNDED_FRAME),
    )


def row_number() -> Measure:
    """Return the 1-based row number within the key, as a bigint."""
    return cumulative("sum", "1L")


def lag(expr: str, offset: int = 1) -> Measure:
    """Return ``expr`` from ``offset`` rows earlier in the key, or null if there is no such row."""
    return Measure(f"lag({expr}, {offset}) OVER ({{forward}})", lookback=offset)


def rolling(agg_func: str, expr: str, window_size: int, skip: int = 0) -> Measure:
    """Apply any aggregate to ``expr`` over ``window_size`` rows, ending ``skip`` rows back."""
    lookback = window_size + skip - 1
    frame = f"ROWS BETWEEN {lookback} PRECEDING AND {skip} PRECEDING"
    return Measure(f"{agg_func}({expr}) OVER ({{forward}} {frame})", lookback=lookback)


def rolling_sum(column: str, window_size: int, skip: int = 0) -> Measure:
    """Compute a rolling sum like ``rolling("sum", ...)``, efficiently for any window size.

    Spark recomputes a sliding frame for every row. Here a 1,000-row sum is built from ten partial
    sums of 100, each from ten sums of 10, so the cost is logarithmic in ``window_size``. Unlike a
    difference of cumulative sums, this keeps an outlier from affecting precision after it leaves
    the window.
    """
    helpers: dict[str, str] = {}

    def build_sum_sql(size: int, offset: int) -> str:
        if size <= 10:
            return rolling("sum", column, size, offset).sql
        block_size = 10 ** (len(str(size - 1)) - 1)
        terms = []
        for block_offset in range(0, size, block_size):
            partial_sum = lag(
                register_block_sum(min(block_size, size - block_offset)),
                offset + block_offset,
            )
            terms.append(f"nvl({partial_sum.sql}, 0)")
        return " + ".join(terms)

    def register_block_sum(size: int) -> str:
        name = f"_{column}_last_{size}" if size > 1 else column
        if size > 1 and name not in helpers:
            helpers[name] = build_sum_sql(size, 0)
        return name

    return Measure(
        build_sum_sql(window_size, skip),
        lookback=window_size + skip - 1,
        helpers=helpers,
    )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slicing: Slicing | None = None,
    /,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, computed over the rows of each key in ascending ``order``.

    The ``order`` columns must uniquely identify a row within its key and must not all be null.
    With no keys, the whole input is treated as one sequence.

    The input is profiled eagerly unless ``slicing`` is given. To chain scans, pass a slicing
    computed on a cheaper DataFrame upstream of ``df``, using all or some of ``keys``. If a measure
    has a lookback, the slicing must use all of ``keys`` and ``df`` must retain every upstream row.
    """
    return scan_in_slices(df, keys, order, slicing, **measures).drop(SLICE_COLUMN)


def scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slicing: Slicing | None = None,
    /,
    **measures: Measure,
) -> DataFrame:
    """Like ``scan``, but keep ``SLICE_COLUMN`` so later windows over slices avoid a shuffle."""
    lookback = max(measure.lookback for measure in measures.values())
    slicing = slicing or Slicing.measure(df, keys, order, lookback)
    if lookback and (slicing.lookback < lookback or set(slicing.keys) != set(keys)):
        raise ValueError(
            f"the slices were not measured to look {lookback} rows back in these keys"
        )

    carries = {f"_carried_{name}": m.carry for name, m in measures.items() if m.carry}
    carry_columns = {name: F.expr(carry.value) for name, carry in carries.items()}
    sliced_df = slicing.assign(df)
    padded_df = sliced_df.withColumns({**carry_columns, _CONTEXT_COLUMN: F.lit(False)})
    if slicing.cuts:
        skewed_df = slicing.of_cut_keys(sliced_df).withColumn(
            _CONTEXT_COLUMN, F.lit(True)
        )
        if carries:
            padded_df = padded_df.unionByName(
                _build_seed_rows(skewed_df, keys, carries), allowMissingColumns=True
            )
        if lookback:
            lookback_df = _build_lookback_rows(skewed_df, keys, order, lookback)
            padded_df = padded_df.unionByName(lookback_df, allowMissingColumns=True)

    # Omit a constant slice column: Spark drops it from the window keys and would shuffle again.
    padded_df = slicing.spread(
        padded_df, keys if keys and not slicing.cuts else [*keys, SLICE_COLUMN]
    )
    window_specs = _build_window_specs([*keys, SLICE_COLUMN], order)
    helpers = {name: sql for m in measures.values() for name, sql in m.helpers.items()}
    for name, sql in helpers.items():
        padded_df = padded_df.withColumn(name, F.expr(sql.format(**window_specs)))
    measure_columns = {
        name: F.expr(measure.sql.format(carried=f"_carried_{name}", **window_specs))
        for name, measure in measures.items()
    }
    result_df = padded_df.withColumns(measure_columns).filter(f"NOT {_CONTEXT_COLUMN}")
    return result_df.drop(_CONTEXT_COLUMN, *carries, *helpers)


def _build_window_specs(keys: Sequence[str], order: Sequence[str]) -> dict[str, str]:
    """Build ascending and descending window specs. Context rows sort first in both."""
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return {
        "forward": f"{partition_clause}ORDER BY {', '.join(order)}",
        "backward": f"{partition_clause}ORDER BY {' DESC, '.join([_CONTEXT_COLUMN, *order])} DESC",
    }


def _build_seed_rows(
    skewed_df: DataFrame, keys: Sequence[str], carries: Mapping[str, Carry]
) -> DataFrame:
    """Build one seed row per slice. The window runs over a bounded number of slice aggregates."""
    window_specs = _build_window_specs(keys, [SLICE_COLUMN])
    slice_aggs_df = skewed_df.groupBy(*keys, SLICE_COLUMN, _CONTEXT_COLUMN).agg(
        *(
            F.expr(f"{carry.merge}({carry.value}) AS {name}")
            for name, carry in carries.items()
        )
    )
    seed_exprs = (
        f"{carry.merge}({name}) OVER {carry.frame.format(**window_specs)} AS {name}"
        for name, carry in carries.items()
    )
    return slice_aggs_df.selectExpr(*keys, SLICE_COLUMN, _CONTEXT_COLUMN, *seed_exprs)


def _build_lookback_rows(
    skewed_df: DataFrame, keys: Sequence[str], order: Sequence[str], lookback: int
) -> DataFrame:
    """Return the last ``lookback`` rows of each slice, reassigned to the next slice."""
    descending_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(
        *map(F.desc, order)
    )
    return (
        skewed_df.withColumn("_age", F.row_number().over(descending_window))
        .filter(f"_age <= {lookback}")
        .withColumn(SLICE_COLUMN, F.expr(f"{SLICE_COLUMN} + 1"))
        .drop("_age")
    )
