"""Tests for Order MinHash correctness and sensitivity to edits."""

import random
from bisect import bisect_left
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tickloom.llm.fingerprints import (
    signature_to_hex,
    fingerprint_documents,
    signature_similarity,
    order_minhash,
)


def spark_hashes(spark, rows: list[tuple], schema: str) -> list[int]:
    df = spark.createDataFrame(rows, schema)
    return [row[0] for row in df.select(F.hash(*df.columns)).collect()]


def similarities_to(spark, text: str, candidates: list[str], **options) -> list[float]:
    query_sig, candidate_sig = (
        order_minhash(column, **options) for column in (F.lit(text), F.col("text"))
    )
    scores_df = documents(spark, list(enumerate(candidates))).select(
        "doc_id", signature_similarity(query_sig, candidate_sig)
    )
    return [score for _, score in sorted(scores_df.collect())]


def test_signature_matches_reference_implementation(spark):
    words = random.Random(1).choices("abcde", k=300)
    kmer_counts, ring = Counter(), []
    for kmer in spark_hashes(spark, list(zip(words, words[1:])), "a string, b string"):
        ring.append((kmer << 32, kmer_counts[kmer]))
        kmer_counts[kmer] += 1
    rehashes = spark_hashes(spark, ring, "kmer bigint, occurrence int")
    ids = [
        rehash if occurrence else kmer >> 32
        for (kmer, occurrence), rehash in zip(ring, rehashes)
    ]
    ring = sorted(zip(ids, range(len(ids))))
    tuples = []
    for entry in range(16):
        start = bisect_left(ring, ((2 * entry + 1) * 2**31 // 16 - 2**31, 0))
        positions = sorted(position for _, position in (ring + ring)[start : start + 3])
        tuples.append(([ids[position] for position in positions],))

    docs = documents(spark, [(1, " ".join(words))])
    signatures_df = fingerprint_documents(docs, tuple_size=3, entries=16)
    assert signatures_df.first().signature == spark_hashes(
        spark, tuples, "ids array<bigint>"
    )


def test_similarity_decreases_with_edit_distance(spark):
    text = generate_text(1, 1000)
    candidates = [
        text,
        *(replace_random_words(text, 1, n_edits) for n_edits in (20, 100, 300)),
        generate_text(2, 1000),
    ]
    scores = similarities_to(spark, text, candidates, entries=256)
    assert scores == sorted(set(scores), reverse=True) and (scores[0], scores[-1]) == (
        1,
        0,
    )


def test_similarity_is_sensitive_to_order_and_repetition(spark):
    first = generate_text(1, 500)
    second = generate_text(2, 500)
    candidates = [f"{second} {first}", f"{first} {second} {first} {second}"]
    swapped, doubled = similarities_to(
        spark, f"{first} {second}", candidates, entries=256
    )
    assert 0.35 < swapped < 0.65 and 0.1 < doubled < 0.4


def test_edge_case_rows_have_signatures(spark):
    rows = [*edge_case_rows(), (1, "la " * 50_000)]
    signatures_df = fingerprint_documents(documents(spark, rows))
    hex_df = signatures_df.select("doc_id", signature_to_hex(F.col("signature")))
    results = hex_df.collect()
    signature_by_id = dict(results)
    assert len(results) == len(rows) and {len(sig) for _, sig in results} == {8 * 64}
    assert signature_by_id[9000] == signature_by_id[9001] == signature_by_id[9002]
    assert len({sig for _, sig in results}) == len(
        {(text or "").strip() for _, text in rows}
    )
    assert fingerprint_documents(documents(spark, [])).collect() == []
