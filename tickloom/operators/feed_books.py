"""Rebuild order books from the raw feed, where each snapshot replaces a product's entire book."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_number
from tickloom.functions.strict_json import parse_json_object, json_string
from tickloom.operators import feed
from tickloom.operators.book import LEVEL_KEYS, get_top_levels_as_of
from tickloom.plans import ordered
from tickloom.plans.grouping import join_lookup
from tickloom.plans.reuse import stored, with_columns_once

LATEST_SIZE = "max_by(size, struct(seq, pos))"


def build_current_books(messages: DataFrame) -> DataFrame:
    """Build each product's order book from its latest snapshot and subsequent updates.

    Takes the latest entry for each price level, then drops levels missing from a later snapshot.
    """
    latest_levels = (
        _entries(_extract_book_messages(messages))
        .groupBy(*LEVEL_KEYS)
        .agg(F.expr("max(seq) AS seq"), F.expr(f"{LATEST_SIZE} AS level_size"))
        .filter("level_size > 0")
    )
    latest_snapshots = (
        _extract_snapshots(messages)
        .groupBy("product_id")
        .agg(F.expr("max(seq) AS reset_seq"))
    )
    return (
        join_lookup(latest_levels, latest_snapshots, ["product_id"], "left")
        .filter("reset_seq IS NULL OR seq >= reset_seq")
        .select(*LEVEL_KEYS, "level_size")
    )


def reconcile_snapshots(messages: DataFrame) -> DataFrame:
    """Compare each snapshot with the order book rebuilt from the preceding messages.

    A mismatch indicates lost updates. Each level is counted as ``agreed`` (same size), ``resized``
    (different size), ``missed`` (only in the snapshot) or ``stale`` (only in the rebuilt book). A
    product's first snapshot has no book to compare with, so its ``previous_snapshot_seq`` and
    counts are null.
    """
    book_messages = stored(_extract_book_messages(messages))
    snapshot_seq_sql = "IF(is_snapshot, seq, NULL)"
    previous_snapshot = ordered.before("max", snapshot_seq_sql)
    next_snapshot = ordered.after("min", snapshot_seq_sql)
    with_bounds = stored(
        ordered.scan(
            book_messages,
            ["product_id"],
            ["seq"],
            before=previous_snapshot,
            after=next_snapshot,
        )
    )
    with_snapshot_seq = with_bounds.withColumn(
        "snapshot_seq", F.expr(f"explode(array({snapshot_seq_sql}, after))")
    )
    levels = (
        _entries(with_snapshot_seq.filter("snapshot_seq IS NOT NULL"))
        .groupBy("snapshot_seq", *LEVEL_KEYS)
        .agg(
            F.expr(
                f"nvl({LATEST_SIZE} FILTER (WHERE seq = snapshot_seq), 0) AS listed"
            ),
            F.expr(f"nvl({LATEST_SIZE} FILTER (WHERE seq < snapshot_seq), 0) AS built"),
        )
    )
    outcomes = {
        "n_agreed": "listed > 0 AND built = listed",
        "n_resized": "listed > 0 AND built > 0 AND built != listed",
        "n_missed": "listed > 0 AND built <= 0",
        "n_stale": "listed <= 0 AND built > 0",
    }
    counts = levels.groupBy("snapshot_seq").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in outcomes.items()
        )
    )
    return (
        with_bounds.filter("is_snapshot")
        .join(counts, F.expr("seq = snapshot_seq"), "left")
        .selectExpr(
            "seq AS snapshot_seq",
            "product_id",
            "before AS previous_snapshot_seq",
            *(
                f"IF(before IS NULL, NULL, nvl({name}, 0)) AS {name}"
                for name in outcomes
            ),
        )
    )


def join_trades_to_quotes(messages: DataFrame) -> DataFrame:
    """Join each trade to the ``best_bid`` and ``best_ask`` as of its arrival.

    ``step`` is a logical clock: the number of the product's trades that precede a message. A level
    is valid until its next entry or the next snapshot, and ``get_top_levels_as_of`` finds the best
    levels at each step.
    """
    events = _extract_book_messages(messages).unionByName(
        _extract_trades(messages), allowMissingColumns=True
    )
    by_product = ["product_id"], ["seq"]
    prior_trade_count = ordered.before("sum", "int(trade_price IS NOT NULL)")
    with_trade_counts = ordered.scan(
        stored(events), *by_product, step=prior_trade_count
    )
    with_steps = stored(with_trade_counts.fillna({"step": 0}))
    next_reset = ordered.after("min", "IF(is_snapshot, step, NULL)")
    latest_sizes = stored(
        _entries(
            ordered.scan(
                with_steps.filter("trade_price IS NULL"), *by_product, reset=next_reset
            )
        )
        .groupBy(*LEVEL_KEYS, "step")
        .agg(
            F.expr(
                "max_by(struct(size AS level_size, reset), struct(seq, pos)) AS last"
            )
        )
        .select(*LEVEL_KEYS, "step", "last.*")
    )
    level_intervals = (
        ordered.scan(
            latest_sizes, LEVEL_KEYS, ["step"], next_entry=ordered.after("min", "step")
        )
        .withColumn("until", F.least("next_entry", "reset"))
        .filter("level_size > 0")
    )
    trades = with_steps.filter("trade_price IS NOT NULL").drop("changes", "is_snapshot")
    (last_step,) = with_steps.selectExpr("nvl(max(step), 0)").first()
    return (
        get_top_levels_as_of(level_intervals, trades, last_step, depth=1)
        .groupBy("seq", "product_id", "trade_price")
        .agg(
            F.expr("max(price) FILTER (WHERE side = 'buy') AS best_bid"),
            F.expr("min(price) FILTER (WHERE side = 'sell') AS best_ask"),
        )
    )


def _extract_trades(messages: DataFrame) -> DataFrame:
    """Extract trades from ticker messages that have a product ID and a finite price."""
    fields = parse_json_object(F.col("payload"), ["type", "product_id", "price"])
    return (
        with_columns_once(_prefilter_by_type(messages, feed.TICKER_TYPE), fields=fields)
        .filter(json_string(F.col("fields.type")) == feed.TICKER_TYPE)
        .select(
            "seq",
            json_string(F.col("fields.product_id")).alias("product_id"),
            finite_number(json_string(F.col("fields.price"))).alias("trade_price"),
        )
        .dropna()
    )


def _prefilter_by_type(messages: DataFrame, msg_type: str) -> DataFrame:
    """Keep candidates for a rare ``msg_type``, which may be literal or Unicode-escaped in JSON."""
    return messages.filter(
        rf"contains(payload, '{msg_type}') OR contains(payload, r'\u')"
    )


def _extract_book_messages(messages: DataFrame) -> DataFrame:
    updates = feed.filter_valid_updates(feed.decode_messages(messages))
    columns = ["seq", "product_id", "changes", "false AS is_snapshot"]
    return updates.selectExpr(*columns).unionByName(_extract_snapshots(messages))


def _extract_snapshots(messages: DataFrame) -> DataFrame:
    """Extract snapshots, converting their bids and asks to the ``changes`` format of an update."""

    def to_changes_sql(quotes_column: str, side: str) -> str:
        return f"transform({quotes_column}, quote -> array('{side}', get(quote, 0), get(quote, 1)))"

    changes = f"concat({to_changes_sql('bids', 'buy')}, {to_changes_sql('asks', 'sell')}) AS changes"
    return (
        feed.parse_messages(
            _prefilter_by_type(messages, feed.SNAPSHOT_TYPE), "bids", "asks"
        )
        .filter(f"msg_type = '{feed.SNAPSHOT_TYPE}' AND product_id IS NOT NULL")
        .filter("bids IS NOT NULL AND asks IS NOT NULL")
        .selectExpr("seq", "product_id", changes, "true AS is_snapshot")
    )


def _entries(book_messages: DataFrame) -> DataFrame:
    """Return one row per change that has a valid ``side`` and a finite ``price`` and ``size``."""
    changes = book_messages.selectExpr(
        "* EXCEPT (changes)", "posexplode(changes) AS (pos, change)"
    )
    side, price, size = (F.get("change", index) for index in range(3))
    return with_columns_once(
        changes, side=side, price=finite_number(price), size=finite_number(size)
    ).filter("side IN ('buy', 'sell') AND price IS NOT NULL AND size IS NOT NULL")
