"""Score documents for toxicity and filter them with thresholds calibrated per language.

The ``text_cnn`` classifier is trained on a bounded sample of the labelled documents. Spark then
scores the held-out labelled documents and aggregates the scores into per-language histograms, which
are used to select the thresholds. The score itself depends only on the text.

Labels are joined to lengths and scores rather than texts, so only sampled texts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.corpus import unique_column_name, text_or_empty
from tickloom.llm.steps import lookup_join, lookup_join_projected, materialize
from tickloom.llm.tasks import prepare_session, make_text_udf
from tickloom.llm.text_cnn import TextCnn

DEFAULT_THRESHOLD = 0.5
SCORE_BINS = 100

# One in this many labelled documents is always held out from training for calibration.
CALIBRATION_MODULUS = 8

# Penalty, in misclassifications, for moving a threshold to 0 or 1. Smaller shifts scale linearly.
THRESHOLD_SHIFT_PENALTY = 4


@dataclass(frozen=True)
class ToxicityFilter:
    """Filters documents using a ``score`` UDF and a table of ``thresholds`` keyed by ``lang``.

    Null texts are scored as empty strings, and long texts are not truncated. A null language is
    treated as a separate language, and languages without labelled documents use a threshold of 0.5.
    Rows are evaluated independently, so null and duplicate ids are preserved and empty input gives
    empty output.
    """

    score: Callable[[Column], Column]
    thresholds: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 12_000,
        sample_bytes: int = 24 * 2**20,
        steps: int = 600,
        seed: int = 0,
    ) -> ToxicityFilter:
        """Fit on ``text`` and ``lang`` from ``docs``, joined by id to ``toxic`` from ``labels``.

        The training sample is capped at ``sample_rows`` whole texts and ``sample_bytes`` in total.
        Labels with a null id or value are ignored, rows are deduplicated, and conflicting labels
        resolve to toxic. If either class has no labels, nothing is rejected.
        """
        spark = docs.sparkSession
        deduped_labels = materialize(
            labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.max(F.col("toxic").cast("boolean")).cast("int").alias("toxic"))
        )
        texts = docs.select(
            "doc_id", _language_or_empty().alias("lang"), text_or_empty().alias("text")
        )
        texts = texts.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))

        def join_labels(df: DataFrame, *columns: Column | str) -> DataFrame:
            return lookup_join_projected(
                df, deduped_labels, ["doc_id"], "draw", *columns
            )

        sizes = join_labels(texts, F.octet_length("text").alias("n_bytes"))
        sample_keys = F.broadcast(_draw_sample(sizes, sample_rows, sample_bytes))
        model = spark.sparkContext.broadcast(
            _train(texts.join(sample_keys, "draw"), steps, seed)
        )
        score_udf = make_text_udf(
            spark, lambda block: pa.array(model.value.score(block)), "double", 2**18
        )
        holdout = texts.join(sample_keys, "draw", "left_anti")
        scored = join_labels(holdout, "lang", score_udf(F.col("text")).alias("score"))
        return cls(
            score_udf, materialize(calibrate(scored.dropDuplicates(["draw", "lang"])))
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``threshold`` and ``rejected`` (score >= threshold)."""
        scored = docs.select(
            "doc_id",
            _language_or_empty().alias("lang"),
            self.score(F.col("text")).alias("score"),
        )
        threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
        return lookup_join(scored, self.thresholds, ["lang"], "left").select(
            "doc_id",
            "score",
            threshold.alias("threshold"),
            (F.col("score") >= threshold).alias("rejected"),
        )

    def keep_clean(self, docs: DataFrame) -> DataFrame:
        """Return the rows that score below their language's threshold, preserving all columns."""
        lang_col = unique_column_name(docs, "language")
        threshold_col = unique_column_name(docs, "threshold")
        lookup = self.thresholds.select("lang", "threshold").toDF(
            lang_col, threshold_col
        )
        return (
            lookup_join(
                docs.withColumn(lang_col, _language_or_empty()),
                lookup,
                [lang_col],
                "left",
            )
            .filter(
                self.score(F.col("text"))
                < F.coalesce(threshold_col, F.lit(DEFAULT_THRESHOLD))
            )
            .drop(lang_col, threshold_col)
        )


def calibrate(scored: DataFrame) -> DataFrame:
    """Select the ``threshold`` on ``score`` that minimises ``toxic`` prediction errors by ``lang``.

    Deviations from the default threshold are penalised, so languages with few labels stay near it.
    """
    score_bin = F.least(F.floor(F.col("score") * SCORE_BINS), F.lit(SCORE_BINS - 1))
    histogram = scored.groupBy("lang", "toxic", score_bin.alias("bin")).count()
    is_misclassified = (F.col("bin") >= F.col("cut")) != (F.col("toxic") == 1)
    threshold = F.col("cut") / SCORE_BINS
    cost = F.col("errors") + 2 * THRESHOLD_SHIFT_PENALTY * F.abs(
        threshold - DEFAULT_THRESHOLD
    )
    return (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(SCORE_BINS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            F.sum(F.when(is_misclassified, F.col("count")).otherwise(0)).alias("errors")
        )
        .groupBy("lang")
        .agg(F.min_by(threshold, F.struct(cost, "cut")).alias("threshold"))
    )


def _language_or_empty() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit(""))


def _draw_sample(labelled: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Return ``draw`` and ``toxic`` for the lowest-hash rows within the row and byte limits."""
    candidates = (
        labelled.select("draw", "toxic", "n_bytes")
        .filter(f"pmod(draw, {CALIBRATION_MODULUS}) > 0 AND n_bytes <= {max_bytes}")
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .toArrow()
    )
    n_rows = sum(
        total <= max_bytes for total in accumulate(candidates["n_bytes"].to_pylist())
    )
    sample = candidates.select(["draw", "toxic"])[:n_rows]
    return labelled.sparkSession.createDataFrame(sample, "draw bigint, toxic int")


def _train(sample: DataFrame, steps: int, seed: int) -> TextCnn:
    """Train in a single task, since the sample size is bounded, and collect only the weights."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := [batch.select(["text", "toxic"]) for batch in batches]:
            rows = pa.concat_batches(rows)
            model = TextCnn.fit(rows["text"], rows["toxic"].to_numpy(), steps, seed)
            yield pa.record_batch({"weights": [model.to_bytes()]})

    prepare_session(sample.sparkSession)
    train_df = sample.select("draw", "text", "toxic").distinct().repartition(1)
    model_rows = (
        train_df.sortWithinPartitions("draw")
        .mapInArrow(fit, "weights binary")
        .collect()
    )
    if not model_rows:
        return TextCnn.fit(pa.array([], pa.string()), np.zeros(0, int), steps, seed)
    return TextCnn.from_bytes(model_rows[0].weights)
