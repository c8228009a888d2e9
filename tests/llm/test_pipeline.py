"""End-to-end tests of the pipeline and named queries on a synthetic corpus with injected cases."""

import hashlib
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    to_multiset,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
)
from tests.llm.test_tokens import reference_token_ids, rank_encoding
from tests.llm.test_toxicity import labelled_text
from tickloom import settings
from tickloom.llm import queries
from tickloom.llm.__main__ import main
from tickloom.llm.steps import materialize
from tickloom.llm.vocabularies import BYTE_BPE

BENCHMARK_ITEM = generate_text(70_001, 30)
ORIGINAL = generate_text(70_002, 200)
INJECTED_TEXTS = {
    1000: ORIGINAL,
    1001: ORIGINAL,
    1002: replace_random_words(ORIGINAL, 1, 2),
    1003: f"{generate_text(70_003, 50)} {BENCHMARK_ITEM} {generate_text(70_004, 50)}",
    1004: f"{generate_text(70_005, 50)} kim@example.com token=0123456789abcdef01234567",
    1005: None,
}
TEXTS = {n: labelled_text(n) for n in range(400)} | INJECTED_TEXTS


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    tables = {
        "documents": [
            {
                "doc_id": n,
                "text": text,
                "lang": "en",
                "source": "web",
                "n_chars": len(text or ""),
            }
            for n, text in TEXTS.items()
        ],
        "labels": [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in range(400)],
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_encodes_only_clean_documents(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    expected = {n: TEXTS[n] for n in range(400) if n % 4}
    expected |= {
        1000: ORIGINAL,
        1004: TEXTS[1004].replace("kim@example.com", "<EMAIL>"),
        1005: "",
    }
    decoded = [
        (row.doc_id, rank_encoding(BYTE_BPE).decode(row.token_ids)) for row in rows
    ]
    assert to_multiset(decoded) == to_multiset(expected.items())


def test_stages_handle_edge_cases_and_extra_columns_without_broadcast(
    spark, corpus, configure
):
    configure(settings.BROADCAST_BYTES, 0)
    docs = documents(spark, [*edge_case_rows(), *INJECTED_TEXTS.items()]).withColumns(
        {"n_chars": F.lit(None).cast("bigint"), "notes": F.expr("map('a', 1)")}
    )
    input_columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, corpus))
    expected = [*(n for n, _ in set(edge_case_rows())), 1000, 1004, 1005]
    assert to_multiset(docs.select("doc_id")) == to_multiset(zip(expected))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, corpus, name, stage):
    assert stage(spark, documents(spark, []), corpus).collect() == []


def test_toxicity_scores_ignore_holdout_labels_and_language(spark, corpus, tmp_path):
    def is_holdout(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    docs = pq.read_table(f"{corpus}/documents.parquet")
    languages = pa.array(f"lang{n % 3}" for n in range(len(docs)))
    flipped_labels = [
        {"doc_id": n, "toxic": int((n % 4 == 0) != is_holdout(n))} for n in range(400)
    ]
    pq.write_table(
        docs.set_column(2, "lang", languages), tmp_path / "documents.parquet"
    )
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")

    baseline, modified = (
        to_multiset(
            queries.toxicity_scores(spark, data_dir).drop("threshold", "rejected")
        )
        for data_dir in (corpus, str(tmp_path))
    )
    assert baseline == modified
    assert {row[:2] for row in baseline} == {(n, is_holdout(n)) for n in TEXTS}
    assert {n for n, _, _, predicted in baseline if predicted} == set(range(0, 400, 4))


def test_token_query_digests_match_reference(spark, corpus):
    def summarize_encoding(text: str) -> tuple:
        ids = rank_encoding(BYTE_BPE).encode_ordinary(text)
        return len(ids), sha256(" ".join(map(str, ids))), sha256(text)

    expected = [(n, *summarize_encoding(text or "")) for n, text in TEXTS.items()]
    assert to_multiset(queries.bpe_round_trip(spark, corpus)) == to_multiset(expected)

    offset, expected = 0, []
    for n, text in TEXTS.items():
        ids = [*reference_token_ids(text), 2]
        expected.append(
            (n, offset, len(ids), zlib.crc32(pa.array(ids, pa.uint32()).to_numpy()))
        )
        offset += len(ids)
    assert to_multiset(queries.token_file_round_trip(spark, corpus)) == to_multiset(
        expected
    )


def test_secret_and_pii_queries_report_expected_spans(spark, corpus):
    pos = TEXTS[1004].index("kim@")
    secrets = f"assign:{pos + 16}:{pos + 46},hex:{pos + 22}:{pos + 46}"
    email = f"email:{pos}:{pos + 15}"
    assert to_multiset(
        queries.secret_scan(spark, corpus).filter("doc_id >= 1004")
    ) == to_multiset(
        [(1004, 1, 0, 1, sha256(secrets), secrets), (1005, 0, 0, 0, sha256(""), "")]
    )
    assert to_multiset(
        queries.personal_data(spark, corpus).filter("doc_id >= 1004")
    ) == to_multiset(
        [(1004, 1, 0, 0, 0, sha256(email), email), (1005, 0, 0, 0, 0, sha256(""), "")]
    )


def test_cli_prints_or_writes_query_results(spark, corpus, tmp_path, capsys):
    main(["token_counts", "--data", corpus])
    assert "(1005,0,0,false)" in capsys.readouterr().out.splitlines()
    main(
        [
            "document_fingerprints",
            "--data",
            corpus,
            "--output",
            str(tmp_path / "signed"),
        ]
    )
    assert pq.read_table(tmp_path / "signed").num_rows == len(TEXTS)
