"""Stateful micro-batch operators that turn new ticks and prior state into output and new state.

These are plain batch transformations, so a skewed category is distributed across the cluster within
each micro-batch. With no prior state, they compute the same result over a whole table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import truncate_to_period
from tickloom.operators.series import DEFAULT_WIDTH, validate_width
from tickloom.operators.ticks import filter_valid_ticks, filter_timestamped_ticks
from tickloom.plans import ordered
from tickloom.plans.grouping import get_top_n_per_key
from tickloom.plans.slicing import Slicing

CATEGORY_KEYS = ["category"]
# Rows restored from state have ``place`` set and a null ``seq``, so they sort before new ticks.
STATE_FIRST_ORDER = ["seq", "place"]
TICK_VALUE_COLUMNS = ["product_id", "side", "price", "level_size", "ts"]


def flag_late_ticks(
    ticks: DataFrame, open_minutes: DataFrame | None, lateness_minutes: int
) -> DataFrame:
    """Return timestamped ticks, setting ``reason`` if an earlier tick closed their minute window."""
    timestamped = filter_timestamped_ticks(ticks)
    with_prior_ts = ordered.scan(
        timestamped, [], ["seq"], prior_ts=ordered.before("max", "ts")
    )
    is_late = _is_minute_closed(
        F.greatest("prior_ts", _get_max_event_time(open_minutes)),
        truncate_to_period("ts", 1),
        lateness_minutes,
    )
    return with_prior_ts.withColumn("reason", F.when(is_late, "minute_closed"))


def update_minute_aggregates(
    ticks: DataFrame, open_minutes: DataFrame | None
) -> DataFrame:
    """Merge ticks into ``open_minutes``: count, price range and latest time per category and minute."""
    partial_aggregates = ticks.select(
        "category",
        truncate_to_period("ts", 1).alias("minute_start"),
        *map(
            F.expr,
            ("1L n_ticks", "price low_price", "price high_price", "ts newest_ts"),
        ),
    )
    if open_minutes is not None:
        partial_aggregates = partial_aggregates.unionByName(open_minutes)
    return partial_aggregates.groupBy("category", "minute_start").agg(
        F.expr("sum(n_ticks) AS n_ticks"),
        F.expr("min(low_price) AS low_price"),
        F.expr("max(high_price) AS high_price"),
        F.expr("max(newest_ts) AS newest_ts"),
    )


def split_closed_minutes(
    aggregates: DataFrame, lateness_minutes: int
) -> tuple[DataFrame, DataFrame]:
    """Split minutes into closed and open at the watermark. The latest tick's minute stays open."""
    is_closed = _is_minute_closed(
        _get_max_event_time(aggregates), F.col("minute_start"), lateness_minutes
    )
    return aggregates.filter(is_closed).drop("newest_ts"), aggregates.filter(~is_closed)


def _is_minute_closed(
    max_event_time: Column, minute_start: Column, lateness_minutes: int
) -> Column:
    return max_event_time >= minute_start + F.expr(
        f"INTERVAL {lateness_minutes + 1} MINUTES"
    )


def _get_max_event_time(aggregates: DataFrame | None) -> Column:
    max_event_time = (
        None
        if aggregates is None
        else aggregates.selectExpr("string(max(newest_ts))").first()[0]
    )
    return F.lit(max_event_time).cast("timestamp_ntz")


def detect_price_spikes(
    ticks: DataFrame,
    state: DataFrame | None = None,
    width: int = DEFAULT_WIDTH,
    threshold: float = 0.05,
) -> tuple[DataFrame, DataFrame]:
    """Find ticks whose relative deviation from the prior ``width``-tick mean exceeds ``threshold``.

    Returns those ticks and the new state: each updated category's latest ``prices``, oldest first.
    """
    validate_width(width)
    input_df = filter_valid_ticks(ticks).selectExpr(
        "seq", "category", "ts", "price", "int(NULL) AS place"
    )
    if state is not None:
        state_rows = state.selectExpr(
            "category", "posexplode(prices) AS (place, price)"
        )
        input_df = input_df.unionByName(state_rows, allowMissingColumns=True)
    spikes = (
        ordered.scan(
            input_df,
            CATEGORY_KEYS,
            STATE_FIRST_ORDER,
            n_prior=ordered.rolling("count", "price", width, skip=1),
            prior_average=ordered.rolling("avg", "price", width, skip=1),
        )
        .filter(f"place IS NULL AND n_prior = {width}")
        .filter(f"abs(price - prior_average) > {threshold} * abs(prior_average)")
        .drop("place", "n_prior")
    )
    new_state = (
        get_top_n_per_key(
            input_df,
            CATEGORY_KEYS,
            [F.desc(column) for column in STATE_FIRST_ORDER],
            width,
            "age",
        )
        .groupBy("category")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(age, price)), false).price AS prices"
            ),
            F.expr("count(seq) AS n_new"),
        )
        .filter("n_new > 0")
        .drop("n_new")
    )
    return spikes, new_state


def compute_means_with_ttl(
    ticks: DataFrame, state: DataFrame | None = None, minutes: int = 30
) -> DataFrame:
    """Compute a running mean that resets when the max event time jumps by more than ``minutes``.

    Each row includes ``newest_ts`` so that a category's last row can serve as its new state.
    """
    input_df = filter_timestamped_ticks(ticks).selectExpr(
        "seq", "category", "ts", "1L AS n", "price AS total"
    )
    input_df = input_df.selectExpr("*", "int(NULL) AS place", "bigint(NULL) AS opens")
    if state is not None:
        state_rows = state.selectExpr(
            "category",
            "newest_ts AS ts",
            "idx AS n",
            "idx * mean_price AS total",
            "0 AS place",
            "run_start_seq AS opens",
        )
        input_df = input_df.unionByName(state_rows, allowMissingColumns=True)
    slicing = Slicing.measure(input_df, CATEGORY_KEYS, STATE_FIRST_ORDER)

    def scan(df: DataFrame, keys: list[str], **measures: ordered.Measure) -> DataFrame:
        return ordered.scan(df, keys, STATE_FIRST_ORDER, slicing, **measures)

    is_expired = f"nvl(ts > prior_ts + INTERVAL {minutes} MINUTES, true)"
    with_run_starts = scan(
        input_df, CATEGORY_KEYS, prior_ts=ordered.before("max", "ts")
    ).withColumn("opens", F.expr(f"nvl(opens, IF({is_expired}, seq, NULL))"))
    with_run_ids = scan(
        slicing.ready(with_run_starts),
        CATEGORY_KEYS,
        run_start_seq=ordered.cumulative("max", "opens"),
    )
    with_totals = scan(
        slicing.ready(with_run_ids),
        [*CATEGORY_KEYS, "run_start_seq"],
        idx=ordered.cumulative("sum", "n"),
        run_total=ordered.cumulative("sum", "total"),
    )
    return with_totals.filter("place IS NULL").selectExpr(
        "seq",
        "category",
        "run_start_seq",
        "idx",
        "run_total / idx AS mean_price",
        "greatest(ts, prior_ts) AS newest_ts",
    )


def build_partial_sessions(ticks: DataFrame, minutes: int = 1) -> DataFrame:
    """Pre-aggregate ticks per category and period of ``minutes``, too short to hold a session gap."""
    return (
        filter_timestamped_ticks(ticks)
        .groupBy("category", truncate_to_period("ts", minutes).alias("period"))
        .agg(
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
            F.expr("count(*) AS n_ticks"),
            F.expr("avg(price) AS mean_price"),
        )
        .drop("period")
    )


def merge_sessions(
    partial_sessions: DataFrame,
    existing_sessions: DataFrame | None = None,
    minutes: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Merge partial and existing sessions that are at most ``minutes`` apart.

    Returns the merged sessions and the existing sessions superseded by one that starts earlier.
    Each window partition holds at most one partial and one existing session per period.
    """
    input_df = partial_sessions.withColumn("known", F.lit(False))
    if existing_sessions is not None:
        input_df = input_df.unionByName(
            existing_sessions.withColumn("known", F.lit(True))
        )
    window = Window.partitionBy("category").orderBy("first_ts")
    session_start = F.expr(
        f"IF(first_ts <= reach + INTERVAL {minutes} MINUTES, NULL, first_ts)"
    )
    sessionized = input_df.withColumn(
        "reach",
        F.max("last_ts").over(window.rowsBetween(Window.unboundedPreceding, -1)),
    ).withColumn("session", F.max(session_start).over(window))
    sessions = sessionized.groupBy("category", F.expr("session AS first_ts")).agg(
        F.expr("max(last_ts) AS last_ts"),
        F.expr("sum(n_ticks) AS n_ticks"),
        F.expr("sum(n_ticks * mean_price) / sum(n_ticks) AS mean_price"),
    )
    return sessions, sessionized.filter("known AND first_ts != session").select(
        *partial_sessions.columns
    )
