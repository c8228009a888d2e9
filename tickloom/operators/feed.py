"""Decode the raw order-book feed and flatten its updates into price changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.strict_json import (
    parse_json_object,
    json_string,
    parse_json_string_lists,
)
from tickloom.functions.times import normalize_iso_timestamp
from tickloom.operators.screening import reject_reason_sql
from tickloom.plans import ordered
from tickloom.plans.reuse import with_columns_once

# Feed message types, and the default products and row cap for a capture.
UPDATE_TYPE = "l2update"
SNAPSHOT_TYPE = "snapshot"
TICKER_TYPE = "ticker"
DEFAULT_PRODUCTS = ("ETH-USD", "ETH-EUR")
DEFAULT_CAP = 741_023

# Maps each header column to its source JSON field.
HEADER_FIELDS = {"msg_type": "type", "product_id": "product_id", "time": "time"}

# Tick lines are unquoted, so their fields must not contain a comma or line break.
SEPARATOR_PATTERN = r"[,\r\n]"

# Matches a valid update in the exchange's exact format: only strings, with no separators or escapes.
_STRING_PATTERN = r'"[^"\\,\x00-\x1f]*+"'
_CHANGE_PATTERN = rf"\[{_STRING_PATTERN},{_STRING_PATTERN},{_STRING_PATTERN}\]"
SIMPLE_UPDATE_PATTERN = (
    rf'\A\{{"type":"{UPDATE_TYPE}","product_id":{_STRING_PATTERN},'
    rf'"changes":\[{_CHANGE_PATTERN}(?:,{_CHANGE_PATTERN})*+\],"time":{_STRING_PATTERN}\}}\z'
)


def parse_messages(messages: DataFrame, *array_fields: str) -> DataFrame:
    """Add ``is_object``, ``msg_type``, ``product_id`` and ``time`` from the JSON in ``payload``.

    Each header column is null unless its field is a top-level string. ``array_fields`` are added as
    ``array<array<string>>`` columns; all other fields are skipped without being materialized.

    ``from_json`` coerces numbers and arrays into string fields, so it is used directly only on the
    fast path (``is_plain``). The few remaining messages need strict parsing, which is much slower.
    """
    is_plain = F.col("is_plain")
    fast_parsed = F.col("_strings")
    strict_parsed = F.col("_marked")
    schema_fields = [
        *(f"{name} string" for name in HEADER_FIELDS.values()),
        *(f"{name} array<array<string>>" for name in array_fields),
    ]
    parsed = with_columns_once(
        with_columns_once(
            messages, is_plain=F.col("payload").rlike(SIMPLE_UPDATE_PATTERN)
        ),
        _strings=F.when(is_plain, F.from_json("payload", ", ".join(schema_fields))),
        _marked=F.when(
            ~is_plain,
            parse_json_object(
                F.col("payload"), [*HEADER_FIELDS.values(), *array_fields]
            ),
        ),
    )
    return parsed.select(
        *messages.columns,
        is_plain,
        (is_plain | strict_parsed.isNotNull()).alias("is_object"),
        *(
            F.coalesce(fast_parsed[name], json_string(strict_parsed[name])).alias(
                column
            )
            for column, name in HEADER_FIELDS.items()
        ),
        *(
            F.coalesce(
                fast_parsed[name], parse_json_string_lists(strict_parsed[name])
            ).alias(name)
            for name in array_fields
        ),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse messages, including ``changes``, and add a rejection ``reason`` to invalid ones.

    One invalid change rejects the whole update. Objects of other types are unused but not rejected.
    """

    def has_null_or_separator_sql(*exprs: str) -> str:
        return f"nvl(concat({', '.join(exprs)}) RLIKE r'{SEPARATOR_PATTERN}', true)"

    is_invalid_change = f"change -> {has_null_or_separator_sql('get(change, 0)', 'get(change, 1)', 'get(change, 2)')}"
    reason = reject_reason_sql(
        {
            "not_object": "NOT is_object",
            "bad_header": f"msg_type = '{UPDATE_TYPE}' AND {has_null_or_separator_sql('product_id', 'time')}",
            "bad_changes": f"msg_type = '{UPDATE_TYPE}' AND nvl(exists(changes, {is_invalid_change}), true)",
        }
    )
    parsed = parse_messages(messages, "changes")
    return with_columns_once(parsed, reason=F.expr(f"IF(is_plain, NULL, {reason})"))


def filter_valid_updates(decoded: DataFrame) -> DataFrame:
    return decoded.filter(f"reason IS NULL AND msg_type = '{UPDATE_TYPE}'")


def flatten_updates(updates: DataFrame) -> DataFrame:
    """Return one row per change: ``seq``, ``pos`` in the message and six tick fields as strings."""
    change_columns = ("change[0] AS side", "change[1] AS price", "change[2] AS size")
    return (
        updates.withColumn("tick_time", normalize_iso_timestamp(F.col("time")))
        .selectExpr("*", "posexplode(changes) AS (pos, change)")
        .selectExpr(
            "seq", "pos", "msg_type", "product_id", *change_columns, "tick_time"
        )
    )


def format_tick_lines(updates: DataFrame) -> DataFrame:
    """Return one row per change with ``seq``, ``pos`` and an unquoted CSV ``line``."""
    line = "concat_ws(',', msg_type, product_id, side, price, size, tick_time) AS line"
    return flatten_updates(updates).selectExpr("seq", "pos", line)


def with_change_count(updates: DataFrame) -> DataFrame:
    return updates.withColumn("n_changes", F.expr("bigint(size(changes))"))


def with_cap_status(
    updates: DataFrame, cap: int = DEFAULT_CAP, prior_row_count: int = 0
) -> DataFrame:
    """Add the running count ``rows_before`` and an ``admitted`` flag for a capture of ``cap`` rows.

    ``updates`` must have ``seq`` and ``n_changes``. The cap is checked before each message, so the
    last admitted message is emitted in full and may take the total past the cap.
    """
    return (
        ordered.scan(
            updates, [], ["seq"], rows_before=ordered.before("sum", "n_changes")
        )
        .withColumn("rows_before", F.expr(f"nvl(rows_before, 0) + {prior_row_count}L"))
        .withColumn("admitted", F.expr(f"rows_before < {cap}L"))
    )


def filter_subscribed_messages(
    parsed: DataFrame, products: Sequence[str] = DEFAULT_PRODUCTS
) -> DataFrame:
    """Return the parsed messages that a level-2 subscription to ``products`` would receive."""
    level2 = parsed.filter(F.col("msg_type").isin(UPDATE_TYPE, SNAPSHOT_TYPE))
    return level2.filter(F.col("product_id").isin(*products))
