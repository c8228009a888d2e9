"""Reconstruct order books from price level updates.

A *level* is keyed by product, side and price. Its latest tick by ``ts``, then ``seq``, sets its
size, and size 0 removes it. Levels are independent and processed in parallel, so no operator
replays a book tick by tick or holds one in memory.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import EPOCH, truncate_to_period
from tickloom.operators.ticks import filter_book_ticks
from tickloom.plans import ordered
from tickloom.plans.grouping import get_top_n_per_key
from tickloom.plans.reuse import stored

LEVEL_KEYS = ["product_id", "side", "price"]
TICK_ORDER = ["ts", "seq"]


def compute_level_lifetimes(ticks: DataFrame) -> DataFrame:
    """Return one row per level lifetime, from its first positive size to the next zero."""
    # Key on the price as a string: a double window key would add a shuffle for the groupBy.
    partition_keys = ["product_id", "side", "price_text"]
    keyed_ticks = filter_book_ticks(ticks).withColumn(
        "price_text", F.expr("string(price)")
    )
    prior_removals = ordered.before("sum", "int(level_size = 0)")
    return (
        ordered.scan(keyed_ticks, partition_keys, TICK_ORDER, removals=prior_removals)
        .groupBy(*partition_keys, F.expr("nvl(removals, 0)"))
        .agg(
            F.expr("any_value(price) AS price"),
            F.expr("min_by(seq, struct(ts, seq)) AS open_seq"),
            F.expr("min(ts) AS opened_at"),
            F.expr("max(ts) FILTER (WHERE level_size = 0) AS closed_at"),
            F.expr("count_if(level_size > 0) AS n_sizes"),
        )
        .filter("n_sizes > 0")
        .select("open_seq", *LEVEL_KEYS, "opened_at", "closed_at", "n_sizes")
    )


def compute_size_flow(ticks: DataFrame) -> DataFrame:
    """Compute the size added and withdrawn per product, side and minute."""
    return (
        ordered.scan(
            filter_book_ticks(ticks),
            LEVEL_KEYS,
            TICK_ORDER,
            previous=ordered.lag("level_size"),
        )
        .withColumn("change", F.expr("level_size - nvl(previous, 0)"))
        .groupBy(
            "product_id", "side", truncate_to_period("ts", 1).alias("minute_start")
        )
        .agg(
            F.expr("sum(IF(change > 0, change, 0)) AS added_size"),
            F.expr("sum(IF(change < 0, -change, 0)) AS withdrawn_size"),
        )
    )


def get_best_quotes(ticks: DataFrame) -> DataFrame:
    """Return each product's best bid and ask, with sizes, at the end of each active minute."""
    return (
        get_top_levels(ticks, minutes=1, depth=1)
        .groupBy("product_id", F.expr("period AS minute_start"))
        .agg(
            F.expr("max(price) FILTER (WHERE side = 'buy') AS best_bid"),
            F.expr("max(level_size) FILTER (WHERE side = 'buy') AS bid_size"),
            F.expr("max(price) FILTER (WHERE side = 'sell') AS best_ask"),
            F.expr("max(level_size) FILTER (WHERE side = 'sell') AS ask_size"),
        )
    )


def compute_quoted_spreads(ticks: DataFrame) -> DataFrame:
    """Compute hourly bid-ask spread statistics over each product's active minutes.

    Spreads are in basis points of the mid price. Minutes that end with an empty side, or with a
    locked or crossed book (bid >= ask), are counted but excluded from the spread statistics.
    """
    spread_sql = "IF(best_bid < best_ask, 20000 * (best_ask - best_bid) / (best_ask + best_bid), NULL)"
    return (
        get_best_quotes(ticks)
        .withColumn("spread", F.expr(spread_sql))
        .groupBy(
            "product_id", truncate_to_period("minute_start", 60).alias("hour_start")
        )
        .agg(
            F.expr("count(*) AS n_minutes"),
            F.expr("count_if(best_bid IS NULL OR best_ask IS NULL) AS n_one_sided"),
            F.expr("count_if(best_bid >= best_ask) AS n_crossed"),
            F.expr("avg(spread) AS mean_spread_bps"),
            F.expr("max(spread) AS widest_spread_bps"),
        )
    )


def compute_hourly_depth(ticks: DataFrame, depth: int = 10) -> DataFrame:
    """Return the top ``depth`` levels per side, with cumulative size, at each active hour's end."""
    depth_window = Window.partitionBy("product_id", "period", "side").orderBy(
        "level_rank"
    )
    return (
        get_top_levels(ticks, minutes=60, depth=depth)
        .filter("side IS NOT NULL")
        .withColumn("cumulative_size", F.sum("level_size").over(depth_window))
        .withColumnRenamed("period", "hour_start")
    )


def get_top_levels(ticks: DataFrame, minutes: int, depth: int) -> DataFrame:
    """Return each product's top ``depth`` levels per side at the end of each period with ticks.

    An empty book produces one row with a null side.
    """
    closing_sizes = stored(
        filter_book_ticks(ticks)
        .groupBy(*LEVEL_KEYS, truncate_to_period("ts", minutes).alias("period"))
        .agg(F.expr("max_by(level_size, struct(ts, seq)) AS level_size"))
        .withColumn(
            "step", F.expr(f"(period - {EPOCH}) DIV INTERVAL {minutes} MINUTES")
        )
    )
    min_step, max_step = closing_sizes.selectExpr(
        "nvl(min(step), 0)", "nvl(max(step), 0)"
    ).first()
    closing_sizes = closing_sizes.withColumn("step", F.col("step") - min_step)
    next_step = F.lead("step").over(Window.partitionBy(*LEVEL_KEYS).orderBy("step"))
    intervals = closing_sizes.withColumn("until", next_step).filter("level_size > 0")
    periods = closing_sizes.select("product_id", "period", "step").distinct()
    return get_top_levels_as_of(intervals, periods, max_step - min_step, depth)


def get_top_levels_as_of(
    intervals: DataFrame, snapshot_times: DataFrame, last_step: int, depth: int
) -> DataFrame:
    """Return the top ``depth`` levels per side for each product and step in ``snapshot_times``.

    A level is valid over ``[step, until)``, or indefinitely if ``until`` is null. Steps range from
    0 to ``last_step``. Every snapshot has at least one row, with a null side if necessary.

    Exploding each interval into individual steps would cost O(levels * steps). Instead, time is
    split into aligned spans of 1, 2, 4, ... steps, as in a segment tree. Each interval is covered
    by at most two spans of each length, and each span retains only its top levels. The top levels
    at a step are then selected from the spans that contain it, one of each length.
    """
    max_height = last_step.bit_length()
    spans = _split_into_aligned_spans(
        intervals.fillna({"until": 2**max_height}).filter("step < until")
    )
    price_priority = [F.expr("IF(side = 'buy', -price, price)")]
    span_keys = ["product_id", "height", "span"]
    candidates = (
        snapshot_times.withColumn(
            "height", F.expr(f"explode(sequence(0, {max_height}))")
        )
        .withColumn("span", F.expr("shiftright(step, height)"))
        .join(
            get_top_n_per_key(
                spans, [*span_keys, "side"], price_priority, depth, "level_rank"
            ),
            span_keys,
            "left",
        )
        .filter("side IS NOT NULL OR height = 0")
    )
    top_levels = get_top_n_per_key(
        candidates, ["product_id", "step", "side"], price_priority, depth, "level_rank"
    )
    return top_levels.select(
        *snapshot_times.drop("step").columns,
        "side",
        "level_rank",
        "price",
        "level_size",
    )


def _split_into_aligned_spans(intervals: DataFrame) -> DataFrame:
    """Split each ``[step, until)`` interval into maximal aligned power-of-two spans.

    Among the spans of a given length within an interval, only the first and last can lack the
    sibling needed to merge into a parent span.
    """
    unpaired_spans_sql = (
        "array(IF(first % 2 = 1, first, -1), IF(last % 2 = 0, last, -1))"
    )
    return (
        intervals.withColumn(
            "height", F.expr("explode(sequence(0, int(ceil(log2(until - step)))))")
        )
        .withColumn("first", F.expr("-shiftright(-step, height)"))
        .withColumn("last", F.expr("shiftright(until, height) - 1"))
        .filter("first <= last")
        .withColumn("span", F.expr(f"explode({unpaired_spans_sql})"))
        .filter("span >= 0")
        .select(*LEVEL_KEYS, "level_size", "height", "span")
    )
