"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba ko mi tu ren sha lo vé dü ni os ar ez ch th ing".split()

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "digest",
        "_salt",
        "row_key",
        "size",
        "score",
        "threshold",
        "language",
        "spans",
    ),
    *(
        "start",
        "hash",
        "data",
        "count",
        "n_bytes",
        "ids",
        "token_ids",
        "toxic",
        "draw",
        "a.b",
    ),
)

# Tokenizer edge cases: contractions, accents, non-Latin scripts, unusual whitespace and long runs.
EDGE_CASE_TEXTS = (
    "I'm sure they'll say it's 'really' fine, don't you? ''s 'r 'l 'v x'RE we'VE 'lly 're'd",
    "é Å Å İstanbul ΟΔΟΣ ß ẞ ǅ 한 ́x",
    "漢字かな混じり文。 Привет, мир! مرحبا ١٢٣ ½ Ⅷ 😀👩‍👩‍👧 \U0001d400",
    "a b c\u0085d\x1ce\x1ff​g﻿h\x00i\r\n\r\n\t\v\f  j   ",
    "<|endoftext|>x<|startoftext|>'s <|ENDOFTEXT|> <|endoftext| !<|endoftext|>!",
    "3.14159 1,000,000 2024-03-09 #$%&*** --- ...",
    " " * 300,
    "b" + "a" * 3001,
    "xy" + "abc" * 1500,
    "!" + "-" * 2500 + "=",
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null ids, null, blank and long texts, a duplicate id and a duplicate row."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \n\t "),
        (None, generate_text(9003, 60)),
        (None, None),
        (9004, generate_text(9004, 30_000)),
        (9005, generate_text(9005, 70)),
        (9005, generate_text(9005, 70)),
        (9006, generate_text(9006, 50)),
        (9006, generate_text(9007, 50)),
        (-(2**62), "one"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition DataFrame with a null ``lang`` and conflicting extra columns."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    base_df = spark.createDataFrame(table).repartition(3)
    return base_df.select("*", F.lit(None).cast("string").alias("lang"), *extra_columns)


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
