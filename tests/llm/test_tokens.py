"""Test token counts, byte-level BPE and token files against the reference tokenizer libraries."""

import base64
import random
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
)
from tickloom.llm import token_counts, transducer, vocabularies
from tickloom.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, MergeTable
from tickloom.llm.token_counts import TokenCounter, count_tokens
from tickloom.llm.token_files import TokenFile, read_token_documents, write_token_files
from tickloom.llm.vocabularies import (
    BYTE_BPE,
    WORD_BPE,
    read_vocabulary,
    resolve_tokenizer_path,
)

ROWS = [*enumerate(EDGE_CASE_TEXTS), *edge_case_rows()]
UNICODE_SAMPLE = "".join(map(chr, [*range(0, 0xD800, 7), *range(0xE000, 0x40000, 61)]))


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = WORD_BPE) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def rank_encoding(name: str) -> tiktoken.Encoding:
    lines = map(str.split, read_vocabulary(resolve_tokenizer_path(name)).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    alphabets = (
        "ab",
        "'srelvmtd !",
        "etaoinshr",
        "-=*. ",
        "".join(EDGE_CASE_TEXTS[:6]),
    )
    return [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(200)))
        for _ in range(count)
    ]


def test_token_counts_match_reference_tokenizer(spark):
    counts_df = count_tokens(documents(spark, ROWS), resolve_tokenizer_path(WORD_BPE))
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(text)))
        for doc_id, text in ROWS
    ]
    assert to_multiset(counts_df) == to_multiset(expected)


def test_token_counts_are_correct_with_multiple_scans_and_full_transition_table(
    monkeypatch,
):
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 257)
    monkeypatch.setattr(transducer, "MOST_TRANSITIONS", 5000)
    texts = [
        *random_texts(1500),
        UNICODE_SAMPLE,
        "c" + "a" * 100_000,
        "x" + "hello" * 9000,
    ]
    counts = TokenCounter(read_vocabulary(resolve_tokenizer_path(WORD_BPE))).count(
        pa.array(texts)
    )
    assert counts.to_pylist() == [len(reference_token_ids(text)) for text in texts]


def test_unsupported_tokenizer_type_is_rejected(spark):
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json"))


def test_bpe_matches_tiktoken_and_round_trips(spark):
    bpe = ByteBpe(spark, resolve_tokenizer_path(BYTE_BPE))
    encoded_df = documents(spark, ROWS).select(
        "text", bpe.encode(F.col("text")).alias("ids")
    )
    actual = encoded_df.withColumn("back", bpe.decode(F.col("ids"))).collect()
    assert len(actual) == len(ROWS)
    for text, ids, decoded_bytes in actual:
        assert ids == rank_encoding(BYTE_BPE).encode_ordinary(text or "")
        assert decoded_bytes == (text or "").encode()

    ids_df = spark.sql(
        "VALUES array(64), NULL, array(64, NULL), array(-1), array(99999), array()"
    )
    decoded = [row[0] for row in ids_df.select(bpe.decode(F.col("col1"))).collect()]
    assert decoded == [b"a", None, None, None, None, b""]
    assert documents(spark, []).select(bpe.encode(F.col("text"))).collect() == []


@pytest.mark.parametrize("name", [BYTE_BPE, "byte_bpe_multi_50k.tiktoken"])
def test_merge_table_matches_tiktoken_when_word_cache_overflows(monkeypatch, name):
    monkeypatch.setattr(vocabularies, "MOST_TABLE_BYTES", 20_000)
    merge_table = MergeTable.parse(
        read_vocabulary(resolve_tokenizer_path(name)), SPLIT_PATTERN
    )
    texts = [*random_texts(900), UNICODE_SAMPLE]
    for batch in (texts[:300], texts[200:600], texts):
        expected = [rank_encoding(name).encode_ordinary(text) for text in batch]
        assert merge_table.encode(pa.array(batch)).to_pylist() == expected


@pytest.mark.parametrize("name, end_id", [(WORD_BPE, 2), ("byte_bpe_50k.json", 70_000)])
def test_token_files_contain_all_documents_in_order(spark, tmp_path, name, end_id):
    rows = [*ROWS, (50, "# 7 " * 300_000 if name == WORD_BPE else "#")]
    path = str(tmp_path / "token files")
    write_token_files(
        documents(spark, rows), path, resolve_tokenizer_path(name), end_id, 64
    )
    actual = read_token_documents(spark, path).orderBy("start").collect()

    stored = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in actual
    ]
    assert to_multiset(stored) == to_multiset(
        (doc_id, (*reference_token_ids(text, name), end_id)) for doc_id, text in rows
    )
    non_null_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [None, None, *non_null_ids]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]


def test_sequences_support_zero_copy_random_access(spark, tmp_path):
    rows = [(n, generate_text(n, 40)) for n in range(30)]
    path = str(tmp_path)
    tokenizer_path = resolve_tokenizer_path(WORD_BPE)
    manifest_df = write_token_files(documents(spark, rows), path, tokenizer_path, 2, 16)
    token_stream = []
    for entry in manifest_df.orderBy("start").collect():
        with TokenFile(f"{path}/{entry.file}") as file:
            assert len(file) == entry.n_sequences
            for ids, mask in map(file.__getitem__, range(-len(file), 0)):
                assert len(ids) == len(mask) == 16 and not ids.flags.owndata
                token_stream += ids[mask.to_pylist()].tolist()
    assert token_stream == [
        token for _, text in rows for token in (*reference_token_ids(text), 2)
    ]

    Path(path, "tokens-000000-999.arrow").write_bytes(b"what a lost task left behind")
    assert read_token_documents(spark, path).count() == len(rows)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), path, tokenizer_path, 2)


def test_empty_input_produces_no_tokens(spark, tmp_path):
    empty_df = documents(spark, [])
    tokenizer_path = resolve_tokenizer_path(WORD_BPE)
    assert count_tokens(empty_df, tokenizer_path).collect() == []
    assert write_token_files(empty_df, str(tmp_path), tokenizer_path, 2).collect() == []
    assert read_token_documents(spark, str(tmp_path)).collect() == []
