"""Generate a small capture of edge cases. All rows, including the corrupted text, are synthetic.

The data is skewed, with a third of the rows in one category. It has many exact duplicates, ids
that are negative or exceed 32 bits, out-of-order rows and a daylight saving time transition.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

START = datetime(2024, 3, 9, 20)
HOURS = 15
HOT_KEY = ("ETH-USD", "sell")

# The last two sort differently by code point and by UTF-16 code unit.
PRODUCTS = [
    "ETH-USD",
    "ETH-EUR",
    "A",
    "A-B",
    "P ",
    "a/b=%<&",
    "c,(d)",
    "Ａ-USD",
    "\U0001f600",
]
EDGE_CASE_SIDES = ["B-buy", "BUY", ""]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 1e6]
EDGE_CASE_NUMBER_STRINGS = [
    "",
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "-1",
    "+2.5E1",
    " 7",
    "7.",
    ".5",
    "1d",
]
EDGE_CASE_TIME_STRINGS = [
    "",
    "soon",
    "2024-02-30 10:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10 10:00:60",
    "2024-03-10 10:00",
    "2024-03-10 10:00:00.1234567",
]

HEADER = '"type":"l2update","product_id":"ETH-USD","time":"2024-03-10T02:30:00Z"'
VALID_UPDATE = f'{{{HEADER},"changes":[["buy","5.10","2"]]}}'
EDGE_CASE_CHANGES = [
    "[]",
    "null",
    '"none"',
    '{"buy":1}',
    "[null]",
    '["buy","1","1"]',
    '[["buy","1"]]',
    '[["buy",1.5,"1"]]',
    '[["buy","1",true]]',
    '[["buy","1",["1"]]]',
    '[["buy","1","1"],["buy","1,5","1"]]',
    r'[["buy","1\n","1"]]',
    '[["buy","5.1","3",7,{"extra":null}]]',
]
EDGE_CASE_PAYLOADS = [
    *("", " ", "null", "17", '"text"', "[]", "{}", "connection closed"),
    *(f'{{{HEADER},"changes":{changes}}}' for changes in EDGE_CASE_CHANGES),
    f"{{{HEADER}}}",
    f"[{VALID_UPDATE}]",
    f" {VALID_UPDATE} ",
    VALID_UPDATE[:-1],
    VALID_UPDATE * 2,
    f"{VALID_UPDATE},{VALID_UPDATE}",
    f"{VALID_UPDATE}] and more",
    VALID_UPDATE.replace('"', "'"),
    VALID_UPDATE.replace("l2update", "L2UPDATE"),
    VALID_UPDATE.replace('"l2update"', "5"),
    VALID_UPDATE.replace('"ETH-USD"', "12"),
    VALID_UPDATE.replace("ETH-USD", r"ETH-USD"),
    VALID_UPDATE.replace("ETH-USD", "ETH,USD"),
    VALID_UPDATE.replace("{", '{"meta":{"type":"snapshot"},'),
    r'{"type":"snapshot","product_id":"A","bids":[["5.1","1"],["5.10","4"]],"asks":[]}',
    '{"type":"snapshot","product_id":"ETH-USD","bids":[["x","1"]],"asks":[["9","0"],["8","1"]]}',
    '{"type":"snapshot","product_id":"ETH-EUR","bids":[],"asks":[]}',
    '{"type":"snapshot","product_id":"A-B","bids":[["1","1"]]}',
]

WORDS = ["the", "the", "The", "the,", "a--b", "(x)", "a​b", "\xe9", "é", "\U0001f600"]
SPACES = " \t\x0b\x0c\x1c\x1f\x85\xa0    　"


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(7)
    tables = {
        "ticks": _make_ticks(rng, 3300),
        "feed_messages": _make_feed_messages(rng, 400),
        "tick_lines": _make_tick_lines(rng, 500),
        "topic_records": _make_records(rng, 500),
        "result_lines": _make_result_lines(rng, 500),
        "bar_lines": _make_bar_lines(rng, 400),
        "text_lines": [(n, f"{n % 3}.txt", _make_text(rng)) for n in range(100)],
        "documents": [
            (n, _make_text(rng) or None, rng.choice(["en", None])) for n in range(300)
        ],
        "subscriptions": [
            *[("ETH-USD", "level2")] * 2,
            ("A", "ticker"),
            ("OLD-USD", "level2"),
        ],
        "saved_state": [
            ("ETH-USD-sell", START, 2**40, 99.5, [100.0] * 10),
            ("A-BUY", None, 2, 7.0, [-1.0] * 9 + [8.0]),
            ("OLD-USD-buy", None, 11, 3.0, [float(n) for n in range(10)]),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"book_messages": _make_book_messages(rng, tables["feed_messages"])}


def generate_corrupted_texts(
    text: str, noise: list[str], count: int = 20_000
) -> list[str]:
    """Return copies of ``text``, each with one or two random spans replaced by ``noise`` items."""
    rng = Random(5)

    def corrupt(value: str) -> str:
        for _ in range(rng.randrange(1, 3)):
            pos = rng.randrange(len(value) + 1)
            value = (
                value[:pos]
                + rng.choice(noise)
                + value[pos + rng.choice([0, 1, 5, 8]) :]
            )
        return value

    return [corrupt(text) for _ in range(count)]


def _maybe_edge_case(rng: Random, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < 0.06 else default


def _make_price_change(rng: Random, index: int, count: int) -> tuple:
    """Return a valid, occasionally late price change as (product, side, price, size, time)."""
    other_key = rng.choice(PRODUCTS), _maybe_edge_case(
        rng, EDGE_CASE_SIDES, rng.choice(["buy", "sell"])
    )
    product, side = HOT_KEY if rng.random() < 0.35 else other_key
    seconds = index * HOURS * 120 // count * 30 - _maybe_edge_case(
        rng, [0.000001, 60, 600, 7200], 0
    )
    price = 100 + rng.randrange(-40, 40) / 4
    size = rng.choice([0.0, 0.0, 0.5, 1.0, 2.25])
    return product, side, price, size, START + timedelta(seconds=seconds)


def _make_ticks(rng: Random, count: int) -> list[tuple]:
    rows = []
    for index in range(count):
        product, side, price, size, time = _make_price_change(rng, index, count)
        fields = (
            _maybe_edge_case(rng, [None, "two\nlines", f"NEW{index % 5}"], product),
            _maybe_edge_case(rng, [None], side),
            _maybe_edge_case(rng, EDGE_CASE_NUMBERS, price),
            _maybe_edge_case(rng, EDGE_CASE_NUMBERS, size),
            _maybe_edge_case(rng, [None], time),
        )
        if index % 10 == 0:
            fields = (*HOT_KEY, 100.0, 1.0, START)
        elif index % 10 == 5:
            fields = rng.choice(rows)[2:]
        rows.append(((index - 100) * 2**21, "l2update", *fields))
    return rows


def _make_tick_fields(rng: Random, index: int, count: int) -> list[str]:
    product, side, price, size, time = _make_price_change(rng, index, count)
    numeric_fields = (
        _maybe_edge_case(rng, EDGE_CASE_NUMBER_STRINGS, str(value))
        for value in (price, size)
    )
    time_text = _maybe_edge_case(rng, EDGE_CASE_TIME_STRINGS, str(time))
    return [
        "l2update",
        _maybe_edge_case(rng, [""], product),
        side,
        *numeric_fields,
        time_text,
    ]


def _maybe_corrupt(rng: Random, line: str) -> str:
    return _maybe_edge_case(
        rng, ["", line[: len(line) // 2], line * 2, f"{line},", f" {line}"], line
    )


def _make_feed_messages(rng: Random, count: int) -> list[tuple]:
    payloads = []
    for index in range(count):
        msg_type, product, *change, time = _make_tick_fields(rng, index, count)
        extra_changes = [
            _make_tick_fields(rng, index, count)[2:5] for _ in range(rng.randrange(3))
        ]
        header = {
            "type": msg_type,
            "product_id": product,
            "time": f"{time.replace(' ', 'T')}Z",
        }
        payloads.append(json.dumps({"changes": [change, *extra_changes], **header}))
    for payload in EDGE_CASE_PAYLOADS:
        payloads.insert(rng.randrange(count), payload)
    received_at, rows = START + timedelta(hours=5), []
    for index, payload in enumerate(payloads):
        received_at += timedelta(seconds=rng.choice([-5, 0, 1, 1, 60, 60.000001]))
        rows.append((index * 2**25, received_at, payload))
    return rows


def _make_book_messages(rng: Random, messages: list[tuple]) -> list[tuple]:
    """Return the feed messages plus tickers and snapshots with interleaved sequence numbers."""

    def make_levels() -> list[list[str]]:
        return [_make_tick_fields(rng, 0, 1)[3:5] for _ in range(rng.randrange(4))]

    rows = list(messages)
    for seq, received_at, _ in messages:
        _, product, _, price, *_ = _make_tick_fields(rng, 0, 1)
        if rng.random() < 0.1:
            fields = {"type": "snapshot", "bids": make_levels(), "asks": make_levels()}
        else:
            fields = {
                "type": "ticker",
                "price": _maybe_edge_case(rng, [None, 7], price),
            }
        rows.append(
            (seq + 1, received_at, json.dumps({"product_id": product, **fields}))
        )
    return rows


def _make_tick_lines(rng: Random, count: int) -> list[tuple]:
    return [
        (
            3 * n - 50,
            f"{n // 200}.data",
            _maybe_corrupt(rng, ",".join(_make_tick_fields(rng, n, count))),
        )
        for n in range(count)
    ]


def _make_records(rng: Random, count: int) -> list[tuple]:
    offsets, rows = {0: 0, 1: 2**35 - 40, 7: 60}, []
    for index, (_, _, line) in enumerate(_make_tick_lines(rng, count)):
        partition = rng.choice([0, 0, 1, 7])
        offsets[partition] += _maybe_edge_case(rng, [2, 64, 1000], 1)
        value = _maybe_edge_case(
            rng, [None, b"\xff" + line.encode(), b"\xed\xa0\x80"], line.encode()
        )
        time = START + timedelta(milliseconds=index // 4)
        rows += [(partition, offsets[partition], time, value)] * _maybe_edge_case(
            rng, [2, 30], 1
        )
    return rows


def _make_result_lines(rng: Random, count: int) -> list[tuple]:
    rows, counters = [], {}
    for line_number in range(count):
        _, product, side, mean, _, time = _make_tick_fields(rng, line_number, count)
        category = f"{product}-{side}"
        counters[category] = counters.get(category, 0) + _maybe_edge_case(
            rng, [0, 3], 1
        )
        idx = _maybe_edge_case(rng, ["-1", "1.0", "9" * 19], counters[category])
        prices = _maybe_edge_case(
            rng, ["", "-1.0,3", "1e999,1", ",".join(["2"] * 5000)], "1.5,2.5E0"
        )
        average = _maybe_edge_case(rng, ["-1.0", "2.0001", "2.001", "nan"], "2.0")
        line = f"({category},{mean},{time},{idx},({prices}),{average},{line_number * 15.5 - 100})"
        for mode in _maybe_edge_case(
            rng, [["file"], ["kafka"], ["batch"]], ["file", "kafka"]
        ):
            file_name = _maybe_edge_case(
                rng, [".unfinished", "_meta", "part-1"], "part-0"
            )
            rows.append(
                (len(rows), mode, "hour-0", file_name, _maybe_corrupt(rng, line))
            )
    return rows


def _make_bar_lines(rng: Random, count: int) -> list[tuple]:
    rows = [(-1, "big.csv", "date,close,high,low,open,volume,ind_a,ind_b,ind_c")]
    for index in range(count):
        numeric_fields = [
            _maybe_edge_case(rng, EDGE_CASE_NUMBER_STRINGS, f"{rng.uniform(9, 11):.2f}")
            for _ in "1234"
        ]
        time = START + timedelta(minutes=index + index // 50 * 7)
        line = ",".join(
            [str(time), numeric_fields[0], "11,9,10,500", *numeric_fields[1:]]
        )
        file_name = "big.csv" if index < count / 2 else f"{index // 23}.csv"
        rows.append((index, file_name, _maybe_corrupt(rng, line)))
    return rows


def _make_text(rng: Random) -> str:
    rare_words = [f"w{rng.randrange(40)}", ""]
    words = [
        _maybe_edge_case(rng, rare_words, word) for word in rng.choices(WORDS, k=9)
    ]
    return "".join(rng.choice(SPACES) + word for word in words)[: rng.randrange(60)]
