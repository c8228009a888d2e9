"""Tests for credential and PII detection. All secrets, numbers and addresses are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import to_multiset, documents, edge_case_rows, generate_text
from tickloom.llm.credentials import find_credentials
from tickloom.llm.pii import PiiModel
from tickloom.llm.pii_examples import generate_synthetic_examples


def digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def passes_luhn(match: re.Match) -> bool:
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(match)))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


STRONG_SECRET_PATTERNS = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
}

RULE_BASED_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda m: 14 <= len(digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(digits(match)) <= 15,
    ),
}


def find_reference_spans(text: str | None, patterns: dict) -> tuple:
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(patterns.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    return tuple((kind, start, end) for start, _, kind, end in spans)


def make_fuzz_rows(fragments: list[str]) -> list[tuple]:
    rng = random.Random(2)
    texts = ("".join(rng.choices(fragments, k=40)) for _ in range(400))
    return [*enumerate(texts), *edge_case_rows()]


def extract_span_texts(text: str, spans) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in spans]


@pytest.fixture(scope="module")
def model(spark) -> PiiModel:
    return PiiModel.fit(generate_synthetic_examples(spark))


def test_strong_secrets_match_reference_regexes(spark):
    keywords = "password PassWd secret TOKEN api_key apikey toKen AKIA token=".split()
    values = ["abc", "0123456789abcdef", "ABCD1234", "ABCD1234"]
    rows = make_fuzz_rows([*keywords, *"=:\"' \n😀é", " = ", *values])
    results = find_credentials(documents(spark, rows)).collect()
    actual = [
        (n, tuple(tuple(span[:3]) for span in spans if span.strong))
        for n, spans in results
    ]
    assert to_multiset(actual) == to_multiset(
        (n, find_reference_spans(text, STRONG_SECRET_PATTERNS)) for n, text in rows
    )


def test_weak_credentials_require_nearby_complementary_match(spark):
    access_key = "AKIA" + "MADEUP00" * 2
    opaque_token = "made/Up0" * 5
    cases = {
        "user: kim": [],
        "pwd: swordfish": [],
        f"checksum {opaque_token}": [],
        "user: kim host: db.example.com": [],
        "user: kim\npwd: ${PASSWORD}": [],
        "user: kim\n\npwd: swordfish": [],
        "user: kim\n[other]\npwd: swordfish": [],
        f"user: kim {generate_text(1, 60)} pwd: swordfish": [],
        "user: kim" + " " * 201 + "pwd: fish": [],
        f"user: kim{' ' * 200}pwd: fish": [
            ("account", "user: kim"),
            ("passphrase", "pwd: fish"),
        ],
        f"😀 {access_key}\n{opaque_token}": [
            ("access", access_key),
            ("opaque", opaque_token),
        ],
        "host=db.example.com password=swordfish": [
            ("host", "host=db.example.com"),
            ("assign", "password=swordfish"),
        ],
        "postgres://kim:swordfish@db.example.com/shop": [
            ("url_user", "kim"),
            ("url_password", "swordfish"),
            ("url_host", "db.example.com"),
        ],
        f"https://example.com/watch?v={opaque_token}": [],
    }
    texts = list(cases)
    results = find_credentials(documents(spark, list(enumerate(texts)))).collect()
    assert {
        texts[n]: extract_span_texts(texts[n], spans) for n, spans in results
    } == cases


def test_rule_based_pii_matches_reference_regexes(spark, model):
    numbers = [
        "4111 1111 1111 1111",
        "1.2.3.4",
        "255",
        "256",
        "007",
        "+1 (555) 010-9999",
        "12345",
    ]
    rows = make_fuzz_rows([*numbers, "a@b.c", "kim", "example.com", *"@..  -+_0😀\n"])
    results = model.find(documents(spark, rows)).collect()
    actual = [
        (n, tuple(tuple(span[:3]) for span in spans if span.certain))
        for n, spans in results
    ]
    assert to_multiset(actual) == to_multiset(
        (n, find_reference_spans(text, RULE_BASED_PII_PATTERNS)) for n, text in rows
    )


def test_pii_candidates_are_classified_by_format_and_context(spark, model):
    cases = {
        "Please call 5550109999 today": "Please call <PHONE> today",
        "Your order 5550109999 has left": None,
        "We counted 5550109999 views": None,
        "Our desk, (555) 010-9999, is open": "Our desk, <PHONE>, is open",
        "She was born on 1984-03-12 in town": "She was born on <BIRTH_DATE> in town",
        "It was published 1984-03-12 at 12:30:45, version 2.0": None,
        "SSN: 900-12-3456": "SSN: <NATIONAL_ID>",
        "😀 kim@example.com﻿ or kim [at] example [dot] org": "😀 <EMAIL>﻿ or <EMAIL>",
        "+1 (555) 010-9999 4111111111111111 end": "<PHONE> <CARD> end",
        "so 4111111111111111 10.1.2.3 end": "so <CARD> <IP> end",
        "a@1.2.3.4 x": "<EMAIL> x",
        None: None,
    }
    docs = documents(spark, list(enumerate(cases)))
    redacted_df = model.redact(docs)
    assert redacted_df.columns == docs.columns
    actual = [
        text for _, text in sorted(redacted_df.select("doc_id", "text").collect())
    ]
    assert actual == [redacted_text or text for text, redacted_text in cases.items()]


def test_pii_model_is_accurate_on_holdout_examples(spark, model):
    holdout_df = generate_synthetic_examples(spark, 9500).subtract(
        generate_synthetic_examples(spark)
    )
    rows = holdout_df.select("spans", model.spans(F.col("text"))).collect()
    is_correct = [
        [tuple(s) for s in expected] == [tuple(s[:3]) for s in predicted]
        for expected, predicted in rows
    ]
    assert len(is_correct) > 1000 and sum(is_correct) / len(is_correct) > 0.95


def test_untrained_model_redacts_only_rule_based_matches(spark):
    untrained_model = PiiModel.fit(generate_synthetic_examples(spark, 0))
    redacted_df = untrained_model.redact(
        documents(spark, [(1, "call 5550109999, kim@example.com")])
    )
    assert redacted_df.first().text == "call 5550109999, <EMAIL>"


def test_long_runs_and_many_spans_are_scanned_without_truncation(spark, model):
    texts = ["7" * 300_000, "x" * 300_000 + "@", "1 " * 50_000, "a@b" + ".c" * 50_000]
    texts += ["user=kim pwd=fish é a@b.org\n" * 3000]
    docs = documents(spark, list(enumerate(texts)))
    count_columns = ("doc_id", F.size("spans"))
    assert to_multiset(find_credentials(docs).select(*count_columns)) == to_multiset(
        enumerate([1, 0, 0, 0, 6000])
    )
    assert dict(model.find(docs).select(*count_columns).collect()) == {
        0: 0,
        1: 0,
        2: 0,
        3: 1,
        4: 3000,
    }


def test_empty_input_returns_no_spans(spark, model):
    assert find_credentials(documents(spark, [])).collect() == []
    assert model.find(documents(spark, [])).collect() == []
