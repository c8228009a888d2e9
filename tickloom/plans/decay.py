"""Exponentially decayed running sums, where each row has ``decay`` times the weight of the next.

The recurrence cannot be expressed directly as a window function. Within a block of rows, however,
it is a running sum of values weighted by their distance from the end of the block. Blocks are as
large as possible while keeping those weights well clear of underflow, so only the two preceding
blocks contribute measurably. The slices of a large key are linked by carrying one decayed sum into
each, so no rows are duplicated, however slow the decay.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.plans import ordered
from tickloom.plans.grouping import create_literal_df
from tickloom.plans.slicing import SLICE_COLUMN, Slicing

LEAST_WEIGHT = 1e-165

# Use fewer rows per task, since each task holds two sorts and several window buffers at once.
TASK_ROWS = 250_000


def scan_with_decay(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    decay: float,
    **measures: ordered.Measure,
) -> DataFrame:
    """Compute ``measures`` like ``ordered.scan``, plus the ``decayed`` sum of ``value_col``."""
    slicing = Slicing.measure(df, keys, order_by, task_rows=TASK_ROWS)
    scanned = ordered.scan_in_slices(df, keys, order_by, slicing, **measures)
    summed = _compute_slice_decayed_sums(
        scanned, [*keys, SLICE_COLUMN], order_by, value_col, decay
    )
    if slicing.cuts:
        carries = F.broadcast(_compute_slice_carries(df, slicing, value_col, decay))
        sum_with_carry = F.expr(
            f"decayed + nvl(_carry, 0) * pow({decay!r}D, _place + 1)"
        )
        keyed = summed.withColumn("_key", F.xxhash64(*keys))
        summed = keyed.join(carries, ["_key", SLICE_COLUMN], "left").withColumn(
            "decayed", sum_with_carry
        )
    return summed.select(*df.columns, *measures, "decayed")


def _compute_slice_decayed_sums(
    df: DataFrame,
    slice_keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    decay: float,
) -> DataFrame:
    """Add the zero-based row index (``_place``) and running ``decayed`` sum within each slice."""
    block_size = int(math.log(LEAST_WEIGHT, decay)) if decay else 1
    row_index = (
        F.row_number().over(Window.partitionBy(*slice_keys).orderBy(*order_by)) - 1
    )
    block_window = Window.partitionBy(*slice_keys, "_block").orderBy(*order_by)
    # _block increases with the sort order. Ordering by it lets both windows share one sort.
    slice_window = Window.partitionBy(*slice_keys).orderBy("_block", *order_by)
    offset = F.col("_place") % block_size
    weight = F.pow(decay, block_size - 1 - offset)
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    summed = (
        df.withColumn("_place", row_index)
        .withColumn("_block", F.expr(f"_place DIV {block_size}"))
        .withColumn(
            "_own", F.sum(F.col(value_col) * weight).over(cumulative_window) / weight
        )
        .withColumn("decayed", F.col("_own"))
    )
    block_end_sum = F.last(
        F.when(offset == block_size - 1, F.col("decayed")), ignorenulls=True
    )
    carry = F.zeroifnull(
        block_end_sum.over(slice_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    for _ in range(2):
        summed = summed.withColumn(
            "decayed", F.col("_own") + carry * F.pow(decay, offset + 1)
        )
    return summed


def _compute_slice_carries(
    df: DataFrame, slicing: Slicing, value_col: str, decay: float
) -> DataFrame:
    """Compute the decayed sum carried into each slice of the large keys.

    The number of slices is bounded, so their totals are safe to collect to the driver.
    """
    large_df = slicing.assign(slicing.of_cut_keys(df)).withColumn(
        "_key", F.xxhash64(*slicing.keys)
    )
    slice_keys = ["_key", SLICE_COLUMN]
    summed = _compute_slice_decayed_sums(
        slicing.spread(large_df, slice_keys),
        slice_keys,
        slicing.order,
        value_col,
        decay,
    )
    slice_totals = summed.groupBy(*slice_keys).agg(
        F.count("*"), F.max_by("decayed", "_place")
    )
    carries, carry_by_key = [], {}
    for key, slice_id, n_rows, slice_sum in sorted(slice_totals.collect()):
        carry = carry_by_key.get(key, 0.0)
        carries.append({"_key": key, SLICE_COLUMN: slice_id, "_carry": carry})
        carry_by_key[key] = slice_sum + carry * decay**n_rows
    return create_literal_df(
        df.sparkSession, carries, f"_key bigint, {SLICE_COLUMN} int, _carry double"
    )
