"""Test the Jaccard join and connected components against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pytest

from tests.llm.corpora import (
    to_multiset,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tickloom.llm import jaccard_join
from tickloom.llm.components import connected_components
from tickloom.llm.jaccard_join import JaccardJoin
from tickloom.llm.tasks import map_groups


def shingle_set(text: str | None, size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_edges(rows, join: JaccardJoin) -> list[tuple[int, int]]:
    shingle_sets = [shingle_set(text, join.shingle_words) for _, text in rows]
    return [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and Fraction(overlap, len(a) + len(b) - overlap)
        >= Fraction(str(join.similarity))
    ]


def brute_force_components(rows, join: JaccardJoin) -> list[tuple]:
    components = [{n} for n in range(len(rows))]
    for m, n in brute_force_edges(rows, join):
        merged = components[m] | components[n]
        for member in merged:
            components[member] = merged
    member_ids = [
        [rows[n][0] for n in component if rows[n][0] is not None]
        for component in components
    ]
    return [
        (
            doc_id,
            len(shingle_set(text, join.shingle_words)),
            min(ids, default=None),
            len(component),
        )
        for (doc_id, text), ids, component in zip(rows, member_ids, components)
    ]


def near_duplicate_texts() -> list[str]:
    """Build a chain of edits, loose and tight near-duplicate clusters, and borderline pairs."""
    chain = [generate_text(1, 120)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 1))
    distinct_words = [f"w{n}" for n in range(22)]
    return [
        *chain,
        *(
            replace_random_words(generate_text(2, 100), 100 + n, n % 3)
            for n in range(60)
        ),
        *(replace_random_words(generate_text(3, 60), 200 + n, 2) for n in range(30)),
        *(f"{generate_text(4, 80)} {generate_text(300 + n, n)}" for n in range(25)),
        *(" ".join(distinct_words[:size]) for size in (22, 20, 17)),
        *(
            "Hello World",
            "hello\tworld\n",
            "hello",
            "ÉCOLE x",
            "école x",
            "a a a a a",
            "a a a",
        ),
    ]


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(3, 0.9, block_texts=3),
        JaccardJoin(block_bytes=2000),
    ],
)
def test_components_match_brute_force(spark, join):
    rows = [*enumerate(near_duplicate_texts()), *edge_case_rows()]
    assert to_multiset(join.components(documents(spark, rows))) == to_multiset(
        brute_force_components(rows, join)
    )


def test_finds_all_edges_with_small_vocabulary(spark):
    rng = random.Random(7)
    join = JaccardJoin(1, 0.7, block_texts=8)
    texts = {
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 12))) for _ in range(250)
    }
    rows = list(enumerate(sorted(texts)))
    edges_df, membership_df = join.links(documents(spark, [*rows, (999, rows[5][1])]))
    assert to_multiset(edges_df.select("text_id", "other_id")) == to_multiset(
        brute_force_edges(rows, join)
    )
    assert to_multiset(membership_df) == to_multiset(
        [*((n, n) for n, _ in rows), (999, 5)]
    )


@pytest.fixture
def shuffled_texts(monkeypatch) -> list[int]:
    """Record the number of texts in each shuffle that co-locates candidate pairs."""
    counts = []

    def map_groups_spy(tiles_df, *args):
        counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "map_groups", map_groups_spy)
    return counts


def test_variants_are_not_shuffled_once_per_shared_shingle(spark, shuffled_texts):
    rows = [
        (n, replace_random_words(generate_text(1, 600), n, 9 + n % 8))
        for n in range(100)
    ]
    join = JaccardJoin()
    assert to_multiset(join.components(documents(spark, rows))) == to_multiset(
        brute_force_components(rows, join)
    )
    assert sum(shuffled_texts) <= 2 * len(rows)


def test_shuffle_size_is_bounded_for_variants_below_threshold(spark, shuffled_texts):
    rows = [
        (n, replace_random_words(generate_text(1, 200), n, 1 + n % 6))
        for n in range(200)
    ]
    join = JaccardJoin(block_texts=16)
    with patch.object(jaccard_join, "LEAST_PASS_BLOCKS", 0, create=True):
        components_df = join.components(documents(spark, rows))
    assert to_multiset(components_df) == to_multiset(brute_force_components(rows, join))
    assert max(shuffled_texts) <= 1.5 * len(rows)
    assert sum(shuffled_texts) > 3 * len(rows)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (7, text),
        (None, text),
        (3, replace_random_words(text, 1, 1)),
        (3, replace_random_words(text, 1, 1)),
    ]
    rows += [(4, ""), (5, ""), (6, None), (None, generate_text(2, 30))]
    docs = documents(spark, rows)
    deduplicated_df = JaccardJoin().keep_one(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        rows[3:]
    )


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).collect() == []


def test_connected_components_maps_path_and_star_nodes_to_min_id(spark):
    path_edges = spark.range(1, 60).selectExpr("id", "id + 1")
    star_edges = spark.range(100, 400).selectExpr("id", "250")
    expected = [(n, 1) for n in range(2, 61)] + [(n, 100) for n in range(101, 400)]
    assert to_multiset(
        connected_components(path_edges.union(star_edges))
    ) == to_multiset(expected)
