"""Check the feed decoder against Python's JSON parser. The corrupted messages are synthetic."""

import json

from tests.odd_rows import EDGE_CASE_PAYLOADS, generate_corrupted_texts
from tickloom.operators import feed

VALID_PAYLOAD = (
    '{"type":"l2update","product_id":"ETH-USD","changes":[["buy","1201.1","0.5"],'
    '["sell","1202.2","0.0"]],"time":"2022-12-29T10:00:00.123456Z"}'
)
NOISE = [
    *'"\\,:[]{} \t\n1-',
    "",
    "null",
    "NaN",
    '","',
    "],[",
    r"\n",
    r"\u002c",
    '"type":"x",',
]
ADVERSARIAL_PAYLOADS = [
    *(VALID_PAYLOAD + f',{{"{name}":1}}]}}' for name in ("_closing", "closing")),
    VALID_PAYLOAD.replace('"0.5"', '"0.5",{"a":1,"a":2}'),
    VALID_PAYLOAD.replace('"0.5"', "1e999"),
    VALID_PAYLOAD.replace("{", '{"type":"first of two",'),
    VALID_PAYLOAD.replace(
        '["buy","1201.1","0.5"]', json.dumps('["buy","1201.1","0.5"]')
    ),
    VALID_PAYLOAD.replace("ETH-USD", "s"),
    VALID_PAYLOAD.replace("ETH-USD", r"\"quoted\\"),
]


def reference_decode(payload: str) -> tuple[str | None, list[str]]:
    """Return a message's rejection reason, if any, and its tick lines."""

    def are_valid_fields(*values) -> bool:
        return all(
            isinstance(value, str) and not set(value) & set(",\r\n") for value in values
        )

    try:
        message = json.loads(payload, parse_constant=int)
    except ValueError:
        message = None
    if not isinstance(message, dict):
        return "not_object", []
    if message.get("type") != "l2update":
        return None, []
    product, time, changes = map(message.get, ("product_id", "time", "changes"))
    if not are_valid_fields(product, time):
        return "bad_header", []
    if not isinstance(changes, list) or not all(
        isinstance(change, list) and len(change) >= 3 and are_valid_fields(*change[:3])
        for change in changes
    ):
        return "bad_changes", []
    time = time.translate({ord("T"): " ", ord("Z"): None})
    return None, [
        ",".join(["l2update", product, *change[:3], time]) for change in changes
    ]


def decode_payloads(spark, payloads):
    messages_df = spark.createDataFrame(
        enumerate(payloads), "seq bigint, payload string"
    )
    return feed.decode_messages(messages_df)


def test_update_produces_one_line_per_change(spark):
    assert feed.format_tick_lines(
        decode_payloads(spark, [VALID_PAYLOAD])
    ).collect() == [
        (0, 0, "l2update,ETH-USD,buy,1201.1,0.5,2022-12-29 10:00:00.123456"),
        (0, 1, "l2update,ETH-USD,sell,1202.2,0.0,2022-12-29 10:00:00.123456"),
    ]


def test_decoder_matches_strict_parser_on_corrupted_messages(spark):
    payloads = [
        *EDGE_CASE_PAYLOADS,
        *ADVERSARIAL_PAYLOADS,
        *generate_corrupted_texts(VALID_PAYLOAD, NOISE),
    ]
    messages_df = decode_payloads(spark, payloads)
    assert messages_df.select("is_plain", "reason").distinct().count() == 5

    actual = {row.seq: (row.reason, []) for row in messages_df.collect()}
    for seq, _, line in sorted(
        feed.format_tick_lines(feed.filter_valid_updates(messages_df)).collect()
    ):
        actual[seq][1].append(line)
    assert [
        payload
        for seq, payload in enumerate(payloads)
        if actual[seq] != reference_decode(payload)
    ] == []
