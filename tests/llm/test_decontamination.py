"""Tests for benchmark decontamination: sliding SimHash, index recall and leak detection."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import to_multiset, documents, edge_case_rows, generate_text
from tickloom.llm.decontamination import (
    HammingIndex,
    LeakSearchConfig,
    SlidingSimHash,
    drop_leaks,
    find_leaks,
)
from tickloom.llm.steps import materialize

BENCHMARK_ITEMS = [
    (n_words, generate_text(-n_words - 77_000, n_words))
    for n_words in (5, 13, 14, 31, 60, 300)
]
EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "ba ko"),
    BENCHMARK_ITEMS[1],
    (None, generate_text(70_000, 20)),
]


def make_benchmark_df(spark, items=(*BENCHMARK_ITEMS, *EDGE_CASE_ITEMS)):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def embed_passage(seed: int, passage: str, before: int = 40) -> str:
    return f"{generate_text(seed, before)} {passage} {generate_text(seed + 500, 30)}"


@pytest.mark.parametrize("size", [1, 6, 255, 300])
def test_sliding_simhash_matches_bitwise_majority(size):
    hashes = np.random.default_rng(size).integers(0, 2**64, 900, np.uint64)
    hashes[300:700] = 2**64 - 1
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    majority_bits = [
        2 * bits[i : i + size].sum(axis=0) > size for i in range(901 - size)
    ]
    expected = [
        sum(2 ** int(bit) for bit in np.flatnonzero(row)) for row in majority_bits
    ]
    assert SlidingSimHash(hashes, size).fingerprints(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_finds_all_neighbours_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    noise = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 5).view(
        np.uint64
    )
    queries = rng.choice(fingerprints, 3000) ^ noise
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    actual = np.column_stack(HammingIndex(fingerprints, radius).neighbours(queries))
    assert np.unique(actual, axis=0).tolist() == expected.tolist()


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(shard_bytes=1500)]
)
def test_finds_injected_passages_without_false_positives(spark, search):
    item_words = dict(BENCHMARK_ITEMS)[60].split()
    contaminated = [
        (n, embed_passage(n, text, before=8185)) for n, text in BENCHMARK_ITEMS
    ]
    contaminated += [
        (100, embed_passage(1, ",\n“".join(item_words).upper())),
        (102, " ".join(item_words[2:])),
        *2
        * [
            (
                None,
                f"{BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[1][1]} {EDGE_CASE_ITEMS[-1][1]}",
            )
        ],
    ]
    clean = [
        (200, embed_passage(3, " ".join(item_words[:20]))),
        (201, " ".join(sorted(item_words))),
    ]
    leaks_df = find_leaks(
        documents(spark, contaminated + clean + edge_case_rows()),
        make_benchmark_df(spark),
        search,
    )
    assert to_multiset(
        leaks_df.selectExpr("doc_id", "inline(matches)").drop("similarity")
    ) == to_multiset(
        [
            *((n, n, 8185, n) for n, _ in BENCHMARK_ITEMS),
            *[(100, 60, 40, 60), (102, 60, 0, 58)],
            *2 * [(None, 13, 0, 13), (None, None, 26, 20)],
        ]
    )


def test_edited_passage_is_flagged_iff_weighted_jaccard_meets_threshold(spark):
    def compute_shingle_weights(words: list[str]) -> Counter:
        shingles = (tuple(words[i : i + 5]) for i in range(len(words) - 4))
        return Counter(shingle for shingle in shingles for _ in "".join(shingle))

    def compute_max_similarity(text: str) -> float:
        words = text.split()
        target = compute_shingle_weights(item_words)
        windows = (
            compute_shingle_weights(words[i : i + 60]) for i in range(len(words) - 59)
        )
        return max(
            (target & window).total() / (target | window).total() for window in windows
        )

    item_words = dict(BENCHMARK_ITEMS)[60].split()
    texts = [
        embed_passage(i, " ".join([*item_words[:i], "changed", *item_words[i + 1 :]]))
        for i in range(60)
    ]
    similarities = map(compute_max_similarity, texts)
    docs = documents(spark, list(enumerate(texts)))
    actual = dict(
        find_leaks(docs, make_benchmark_df(spark))
        .select("doc_id", "similarity")
        .collect()
    )
    assert actual == {n: score for n, score in enumerate(similarities) if score >= 0.8}
    assert 50 < len(actual) < 60


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(shard_bytes=1500)]
)
def test_drop_leaks_preserves_clean_rows_and_columns(spark, search):
    docs = documents(
        spark,
        [
            *((9005, embed_passage(1, text)) for _, text in BENCHMARK_ITEMS),
            *edge_case_rows(),
        ],
    )
    clean_df = drop_leaks(docs, make_benchmark_df(spark), search)
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        edge_case_rows()
    )


def test_drop_leaks_does_not_shuffle_corpus(spark, as_if_large, capsys):
    drop_leaks(
        materialize(documents(spark, edge_case_rows())), make_benchmark_df(spark)
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_empty_input_returns_no_leaks(spark):
    assert find_leaks(documents(spark, []), make_benchmark_df(spark)).collect() == []
    assert (
        find_leaks(
            documents(spark, edge_case_rows()), make_benchmark_df(spark, [])
        ).collect()
        == []
    )
