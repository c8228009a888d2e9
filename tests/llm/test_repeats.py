"""Test substring deduplication and maximal repeats against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    to_multiset,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tickloom.llm.arrays import flat_bytes
from tickloom.llm.interval_tree import covered_spans, maximal_repeats
from tickloom.llm.repeats import SubstringDeduplicator


def brute_force_removal(rows, min_len: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[i : i + min_len] for data in texts for i in range(len(data) - min_len + 1)
    )
    results = []
    for (doc_id, _), data in zip(rows, texts):
        keep_mask = [True] * len(data)
        for i in range(len(data) - min_len + 1):
            if counts[data[i : i + min_len]] > 1:
                keep_mask[i : i + min_len] = [False] * min_len
        n_removed_spans = sum(not is_kept for is_kept, _ in groupby(keep_mask))
        results.append(
            (doc_id, len(data), n_removed_spans, bytes(compress(data, keep_mask)))
        )
    return results


def assert_removal_matches_brute_force(
    spark, rows, deduplicator: SubstringDeduplicator
) -> None:
    results = deduplicator.remove(documents(spark, rows)).collect()
    actual = [
        (row.doc_id, row.n_bytes, len(row.removed), bytes(row.kept)) for row in results
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force_removal(rows, deduplicator.least)
    )


def test_removes_duplicate_texts_passages_and_periodic_runs(spark):
    passage = generate_text(1, 60)
    original = generate_text(2, 300)
    digits = "".join(random.Random(3).choices("0123456789", k=400))
    texts = [
        *(
            f"{generate_text(10 + n, 30)} {passage} {generate_text(20 + n, 30)}"
            for n in range(4)
        ),
        *(
            original,
            original,
            replace_random_words(original, 1, 3),
            replace_random_words(original, 2, 9),
        ),
        *(
            f"a{digits[:200]}b",
            f"c{digits[:200]}d",
            f"a{digits[201:]}b",
            f"c{digits[201:]}d",
        ),
        *(
            "x" * 200,
            "y" * 201,
            "z" * 5000,
            "ab" * 40_000,
            f"{generate_text(4, 50)}|{generate_text(4, 50)}",
        ),
        *(
            f"<{(generate_text(30 + n, 40)[:n] * 200)[: 200 + n]}>"
            for n in range(2, 60, 3)
        ),
        *("é" + generate_text(5, 50) + "é", "ĩ" + generate_text(5, 50) + "è"),
    ]
    assert_removal_matches_brute_force(
        spark, [*enumerate(texts), *edge_case_rows()], SubstringDeduplicator()
    )


def test_skewed_buckets_are_split_without_losing_matches(spark):
    rng = random.Random(5)
    shared_text = generate_text(6, 8)
    texts = [
        f"{generate_text(n, 4)} {shared_text} {generate_text(-n - 500, 4)}"
        for n in range(150)
    ]
    texts += ["".join(rng.choices("ab", weights=(6, 1), k=300)) for _ in range(20)]
    assert_removal_matches_brute_force(
        spark, list(enumerate(texts)), SubstringDeduplicator(least=25, bucket_tiles=3)
    )


def test_groups_list_all_occurrences_of_each_maximal_repeat(spark):
    passage = generate_text(1, 400).encode()
    other = generate_text(2, 90).encode()
    texts = [b"A%sB" % passage, b"CC%sD%sE" % (passage, passage), b"F%s" % other, other]
    rows = [(n, text.decode()) for n, text in enumerate(texts)] + 2 * [
        (4, generate_text(3, 100))
    ]
    groups = defaultdict(list)
    for group_id, *occurrence in (
        SubstringDeduplicator().groups(documents(spark, rows)).collect()
    ):
        groups[group_id].append(tuple(occurrence))
    size = len(passage)
    assert sorted(map(sorted, groups.values())) == [
        [(0, 1, 1 + size), (1, 2, 2 + size), (1, 3 + size, 3 + 2 * size)],
        [(2, 1, 1 + len(other)), (3, 0, len(other))],
        2 * [(4, 0, len(generate_text(3, 100).encode()))],
    ]


@pytest.mark.parametrize("seed", range(20))
def test_maximal_repeats_match_brute_force(seed):
    rng = random.Random(seed)
    min_len = rng.choice([1, 3, 9])
    strings = [bytes(rng.choices(b"ab", k=rng.randint(min_len, 60))) for _ in range(4)]
    data, offsets = flat_bytes(pa.array(strings))
    occurrences_by_substring = defaultdict(list)
    for n, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + min_len, len(string) + 1):
                left = string[:start][-1:] or n
                right = string[end : end + 1] or n
                occurrences_by_substring[string[start:end]].append(
                    (offsets[n] + start, left, right)
                )
    expected = []
    for substring, occurrences in occurrences_by_substring.items():
        starts, left_contexts, right_contexts = zip(*occurrences)
        if len(set(left_contexts)) > 1 and len(set(right_contexts)) > 1:
            expected.append((len(substring), sorted(starts)))
    occurrences = maximal_repeats(data, offsets, np.zeros(4, bool), min_len)
    assert sorted((length, sorted(starts)) for length, starts in occurrences) == sorted(
        expected
    )


@pytest.mark.parametrize("least", [1, 9, 63, 64, 65, 130])
def test_covered_spans_match_union_of_repeated_windows(least):
    rng = random.Random(least)
    sizes = [rng.randint(least, 300) for _ in range(12)]
    strings = [bytes(rng.choices(b"\0a", (least, 3), k=size)) for size in sizes]
    duplicate_mask = np.arange(len(strings)) == 5
    data, offsets = flat_bytes(pa.array(strings))
    starts_by_window = defaultdict(list)
    for string, offset, is_duplicate in zip(strings, offsets, duplicate_mask.tolist()):
        for i in range(len(string) - least + 1):
            starts_by_window[string[i : i + least]] += (1 + is_duplicate) * [offset + i]
    repeat_starts = (
        i for starts in starts_by_window.values() if len(starts) > 1 for i in starts
    )
    expected = sorted({pos for i in repeat_starts for pos in range(i, i + least)})
    spans = map(range, *covered_spans(data, offsets, duplicate_mask, least))
    assert [pos for span in spans for pos in span] == expected


def test_empty_input_returns_no_repeats(spark):
    assert SubstringDeduplicator().remove(documents(spark, [])).collect() == []
