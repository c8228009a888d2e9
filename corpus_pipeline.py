"""Clean raw documents and tokenize them into a training corpus.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables described
in ``tickloom.llm.corpus``. Every stage except the last preserves its input columns, including any
extra ones. All stages process text without truncation, treat null text as empty, and return an
empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.byte_bpe import ByteBpe
from tickloom.llm.corpus import read_documents, read_table
from tickloom.llm.decontamination import drop_leaks
from tickloom.llm.jaccard_join import JaccardJoin
from tickloom.llm.pii import PiiModel
from tickloom.llm.pii_examples import generate_synthetic_examples
from tickloom.llm.queries import fit_toxicity
from tickloom.llm.steps import materialize
from tickloom.llm.vocabularies import BYTE_BPE, resolve_tokenizer_path
from tickloom.session import get_or_create_session
from tickloom.storage import create_scratch_folder, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the rows it rejects."""
    return fit_toxicity(spark, sf_dir).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ``doc_id``, per cluster of exact or near duplicates.

    Null ids sort last. Documents with no words are never treated as duplicates and are all kept.
    """
    return JaccardJoin(shingle_words=5, similarity=0.8).keep_one(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark passage, regardless of its id."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, keeping every row.

    Null text stays null and yields a null ``n_chars``.
    """
    redacted_df = PiiModel.fit(generate_synthetic_examples(spark)).redact(docs)
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE and return ``doc_id``, ``token_ids`` and ``n_tokens``."""
    bpe = ByteBpe(spark, resolve_tokenizer_path(BYTE_BPE))
    encoded_df = docs.select("doc_id", bpe.encode(F.col("text")).alias("token_ids"))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and deleted once the
    next stage has consumed it, so at most two copies of the corpus are stored at a time.
    """
    docs = read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), stage_dir / "rows")
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = ArgumentParser(description="Clean a corpus and encode it for training.")
    parser.add_argument(
        "--data", required=True, help="the folder of the corpus's tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the token ids"
    )
    args = parser.parse_args()
    run(get_or_create_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
