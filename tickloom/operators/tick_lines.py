"""Decode tick lines, ``type,product_id,side,price,size,time``, from files and Kafka.

Fields are neither quoted nor trimmed. The three decoders differ in how strictly they validate a
line; all add ``category``, the typed fields they validate, and a ``reason`` for invalid lines.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_number
from tickloom.functions.text import decode_utf8
from tickloom.functions.times import valid_time
from tickloom.operators.screening import reject_reason_sql
from tickloom.operators.ticks import with_category
from tickloom.plans.reuse import with_columns_once

SERIES_INPUT_COLUMNS = ["category", "price", "tick_time"]

TEXT_FIELDS = {"msg_type": 0, "product_id": 1, "side": 2, "tick_time": 5}
TYPED_FIELDS = {
    "price": (3, finite_number),
    "level_size": (4, finite_number),
    "ts": (5, valid_time),
}

PRICE_CHECKS = {
    "blank": "line = ''",
    "too_few_fields": "size(_fields) < 6",
    "no_category": "product_id = '' OR side = ''",
    "bad_price": "price IS NULL",
}
SCHEMA_CHECKS = {
    **PRICE_CHECKS,
    "too_many_fields": "size(_fields) > 6",
    "bad_size": "level_size IS NULL",
}


def decode_lines(lines: DataFrame) -> DataFrame:
    """Decode the series inputs from ``line``; extra fields, size and time are not validated."""
    return _decode(lines, ["price"], PRICE_CHECKS)


def decode_records(records: DataFrame) -> DataFrame:
    """Decode ``record_value``, requiring UTF-8, exactly six fields, and numeric price and size."""
    checks = {
        "null_value": "record_value IS NULL",
        "not_utf8": "line IS NULL",
        **SCHEMA_CHECKS,
    }
    lines = records.withColumn("line", decode_utf8(F.col("record_value")))
    return _decode(lines, ["price", "level_size"], checks).drop("line")


def decode_typed_lines(lines: DataFrame) -> DataFrame:
    """Decode ``line`` for a table, requiring exactly six fields and valid price, size and ``ts``."""
    return _decode(
        lines, list(TYPED_FIELDS), {**SCHEMA_CHECKS, "bad_time": "ts IS NULL"}
    )


def count_lines_by_status(lines: DataFrame) -> DataFrame:
    """Count each file's lines by ``status``, which is ``ok`` or the rejection reason."""
    return (
        decode_lines(lines)
        .groupBy("file_name", F.expr("nvl(reason, 'ok') AS status"))
        .agg(F.expr("count(*) AS n_lines"))
    )


def _decode(
    lines: DataFrame, fields_to_parse: list[str], checks: dict[str, str]
) -> DataFrame:
    split_df = lines.withColumn("_fields", F.split("line", ","))
    typed_cols = {
        name: parse(F.get("_fields", index))
        for name, (index, parse) in TYPED_FIELDS.items()
        if name in fields_to_parse
    }
    text_cols = (
        f"get(_fields, {index}) AS {name}" for name, index in TEXT_FIELDS.items()
    )
    decoded = with_columns_once(split_df, **typed_cols).selectExpr("*", *text_cols)
    return (
        with_category(decoded)
        .withColumn("reason", F.expr(reject_reason_sql(checks)))
        .drop("_fields")
    )
