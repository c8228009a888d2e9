"""Check the line decoders and tokenizer against plain Python. The corrupted lines are synthetic."""

import re
import sys
from collections import Counter

from tests.brute_force import parse_number, parse_timestamp
from tests.odd_rows import generate_corrupted_texts
from tickloom.operators.result_log import decode_log
from tickloom.operators.screening import filter_valid_rows
from tickloom.operators.tick_lines import decode_typed_lines
from tickloom.operators.words import word_counts

TICK_LINE = "l2update,ETH-USD,buy,1201.1,0.5,2024-02-29 23:59:50.123456"
LOG_LINE = (
    "(ETH-USD-sell,1202.5,2024-02-29 23:59:50.12,3,(-1.0,1201.0,1204.0),-1.0,12.5)"
)
NOISE = [*"(),.-+:eEdfTZ \n\t0346\u0663", "", "e999", "NaN", "0x1", "9" * 18]


def tick_fields(line: str) -> tuple | None:
    fields = line.split(",")
    if len(fields) != 6 or "" in fields[1:3]:
        return None
    parsed = (
        *fields[:3],
        parse_number(fields[3]),
        parse_number(fields[4]),
        parse_timestamp(fields[5]),
    )
    return None if None in parsed else parsed


def log_fields(line: str) -> tuple | None:
    match = re.fullmatch(
        r"\(([^,()]+),(.*),(.*),([0-9]{1,18}),\((.*)\),(.*),(.*)\)", line
    )
    if not match:
        return None
    category, mean, timestamp, idx, prices, average, clock = match.groups()
    components = [parse_number(price) for price in prices.split(",")]
    parsed = (
        category,
        parse_number(mean),
        parse_timestamp(timestamp),
        int(idx),
        parse_number(average),
        parse_number(clock),
    )
    return None if None in (*parsed, *components) else (*parsed, components)


def make_lines_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "line string")


def assert_decoded(decoded_df, columns, lines, reference_parser):
    expected = {line: fields for line in lines if (fields := reference_parser(line))}
    assert 1000 < len(expected) < len(lines) / 2
    actual = filter_valid_rows(decoded_df).select("line", *columns).collect()
    assert {row.line: row[1:] for row in actual} == expected


def test_corrupted_tick_lines_are_accepted_only_if_all_fields_are_valid(spark):
    lines = generate_corrupted_texts(TICK_LINE, NOISE)
    columns = ["msg_type", "product_id", "side", "price", "level_size", "ts"]
    assert_decoded(
        decode_typed_lines(make_lines_df(spark, lines)), columns, lines, tick_fields
    )


def test_corrupted_log_lines_are_accepted_only_if_all_fields_are_valid(spark):
    lines = generate_corrupted_texts(LOG_LINE, NOISE)
    columns = [
        "category",
        "mean_price",
        "time_stamp",
        "idx",
        "moving_average",
        "clock_seconds",
    ]
    assert_decoded(
        decode_log(make_lines_df(spark, lines)),
        [*columns, "components"],
        lines,
        log_fields,
    )


def test_tokenization_matches_python_split_for_all_unicode_characters(spark):
    chars = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    lines = [
        "x".join(chars[start : start + 4096]) for start in range(0, len(chars), 4096)
    ]
    expected = Counter(word for line in lines for word in line.split())
    assert dict(word_counts(make_lines_df(spark, lines)).collect()) == expected
