"""One ``(spark, data_dir)`` query per operator, over the tables in ``tickloom.llm.corpus``.

Each query runs its operator on all documents and summarizes large outputs as counts and digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import credentials, spans
from tickloom.llm.byte_bpe import ByteBpe
from tickloom.llm.corpus import read_documents, read_table
from tickloom.llm.decontamination import find_leaks
from tickloom.llm.fingerprints import signature_to_hex, fingerprint_documents
from tickloom.llm.jaccard_join import JaccardJoin
from tickloom.llm.pii import PiiModel
from tickloom.llm.pii_candidates import RULE_BASED_KINDS
from tickloom.llm.pii_examples import generate_synthetic_examples
from tickloom.llm.repeats import SubstringDeduplicator
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.token_files import read_token_documents, write_token_files
from tickloom.llm.toxicity import ToxicityFilter
from tickloom.llm.vocabularies import BYTE_BPE, WORD_BPE, resolve_tokenizer_path
from tickloom.storage import create_scratch_folder

CONTEXT_TOKENS = 2048
EOS_TOKEN_ID = 2


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% of documents held out for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityFilter:
    """Fit a toxicity filter, excluding the labels of held-out documents."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return ToxicityFilter.fit(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and classify it at 0.5 and at its language's threshold."""
    scored = fit_toxicity(spark, data_dir).judge(read_documents(spark, data_dir))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing benchmark passages, with the matched items and positions."""
    return find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the model's context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(WORD_BPE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Order MinHash signature as a hex string."""
    signatures = fingerprint_documents(read_documents(spark, data_dir))
    return signatures.select(
        "doc_id", signature_to_hex(F.col("signature")).alias("fingerprint")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credential spans per document, with counts and a digest of the strong matches."""
    detections = credentials.find_credentials(read_documents(spark, data_dir))
    strong_spans = F.filter("spans", lambda span: span["strong"])
    return _span_report(detections, strong_spans, credentials.STRONG_KINDS)


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate substrings of at least 200 bytes and return per-document statistics."""
    cleaned = SubstringDeduplicator(least=200).remove(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    bpe = ByteBpe(spark, resolve_tokenizer_path(BYTE_BPE))
    docs = read_documents(spark, data_dir)
    encoded = docs.select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components by 3-word shingle Jaccard similarity >= 0.9."""
    join = JaccardJoin(shingle_words=3, similarity=0.9)
    return join.components(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PII spans per document, with counts and a digest of the rule-based matches."""
    detections = PiiModel.fit(generate_synthetic_examples(spark)).find(
        read_documents(spark, data_dir)
    )
    return _span_report(
        detections, F.filter("spans", lambda span: span["certain"]), RULE_BASED_KINDS
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back and return one row per document."""
    path = create_scratch_folder(spark, "tokens").path
    docs = read_documents(spark, data_dir)
    write_token_files(
        docs, path, resolve_tokenizer_path(WORD_BPE), EOS_TOKEN_ID, CONTEXT_TOKENS
    )
    return read_token_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _span_report(
    detections: DataFrame, rule_based_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    """Return per-kind counts and a digest of ``rule_based_spans``, plus all spans as a string."""
    return detections.select(
        "doc_id",
        *(
            spans.count_spans(rule_based_spans, kind).alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.format_spans(rule_based_spans), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )
