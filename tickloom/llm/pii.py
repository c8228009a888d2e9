"""Detect and redact personally identifiable information (PII).

Rule-based matches, such as a card number with a valid checksum, are always accepted. In addition,
high-recall generators produce overlapping candidates. Boosted trees score each candidate on format
and context features, and a threshold calibrated per PII kind selects the ones to redact.

The trees are fitted once, on a bounded sample of annotated texts. Inference is then a single Spark
expression per row, with no Python UDFs and no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import spans
from tickloom.llm.boosting import BoostedTrees
from tickloom.llm.corpus import text_or_empty
from tickloom.llm.expressions import let, prefix_scan
from tickloom.llm.pii_candidates import (
    RULE_BASED_GENERATORS,
    MODEL_SCORED_GENERATORS,
    KINDS,
    features,
    generate_candidates,
)
from tickloom.llm.steps import materialize
from tickloom.storage import scratch_scope

N_TREES = 50
TREE_DEPTH = 5
SCORE_BINS = 100
DEFAULT_THRESHOLD = 0.5

# One in every N annotated texts is held out from training for calibration.
CALIBRATION_MODULUS = 4


@dataclass(frozen=True)
class PiiModel:
    """PII detector that scores candidates with ``trees`` and applies per-kind ``thresholds``.

    Null or empty texts have no spans, and long texts are not truncated. Rows are processed
    independently, so null and duplicate ids pass through and empty input gives empty output.
    """

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        target_precision: float = 0.98,
        sample_size: int = 50_000,
    ) -> PiiModel:
        """Train on ``text`` and its ground-truth ``spans``; see ``pii_examples`` for starter data.

        The trees are fitted on at most ``sample_size`` candidates. Each kind's threshold is the
        lowest score of at least 0.5 that reaches ``target_precision`` on all candidates in the
        calibration set. If there is no such score, for example when ``examples`` is empty,
        candidates of that kind are never accepted.
        """
        with scratch_scope():
            candidates = materialize(_label_candidates(examples))
            sample = (
                candidates.filter("NOT calibrates")
                .orderBy("draw")
                .limit(sample_size)
                .collect()
            )
            if not sample:
                return cls(BoostedTrees(TREE_DEPTH, ()), {})
            feature_matrix = np.array([row.features for row in sample])
            labels = np.array([row.label for row in sample])
            trees = BoostedTrees.fit(feature_matrix, labels, N_TREES, TREE_DEPTH)
            score = trees.probability(F.col("features"))
            calibration_df = candidates.filter("calibrates").withColumn("score", score)
            return cls(
                trees, dict(calibrate(calibration_df, target_precision).collect())
            )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the detected ``spans`` for each row. Other columns are ignored."""
        return docs.select("doc_id", self.spans(text_or_empty()).alias("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span with a placeholder such as ``<EMAIL>``. Null ``text`` stays null."""
        return docs.withColumn(
            "text", spans.redact_spans(F.col("text"), self.spans(text_or_empty()))
        )

    def spans(self, text: Column) -> Column:
        """Return spans sorted by start and kind, with ``score`` and ``certain`` (rule-based match).

        Candidates contained in another span are dropped. Among candidates with the same range, the
        highest-scoring one is kept.
        """

        def to_span(match: Column, score: Column, is_certain: bool) -> Column:
            return F.struct(
                *(match[name].alias(name) for name in ("kind", "start", "end")),
                score.alias("score"),
                F.lit(is_certain).alias("certain"),
            )

        def score_candidate(candidate: Column) -> Column:
            return to_span(
                candidate, let(features(candidate), self.trees.probability), False
            )

        thresholds = {kind: self.thresholds.get(kind, float("inf")) for kind in KINDS}
        threshold_map = F.create_map(
            *map(F.lit, chain.from_iterable(thresholds.items()))
        )
        candidates = F.transform(
            generate_candidates(text, MODEL_SCORED_GENERATORS), score_candidate
        )
        accepted = F.concat(
            F.transform(
                generate_candidates(text, RULE_BASED_GENERATORS),
                lambda match: to_span(match, F.lit(1.0), True),
            ),
            F.filter(
                candidates, lambda span: span["score"] >= threshold_map[span["kind"]]
            ),
        )
        return spans.sort_spans(_drop_covered_candidates(accepted), KINDS)


def calibrate(candidates: DataFrame, target_precision: float) -> DataFrame:
    """Return the lowest score ``threshold`` that reaches ``target_precision`` for each ``kind``."""
    score_bin = F.least(F.floor(F.col("score") * SCORE_BINS), F.lit(SCORE_BINS - 1))
    min_bin = F.lit(int(DEFAULT_THRESHOLD * SCORE_BINS))
    return (
        candidates.groupBy("kind", score_bin.alias("bin"))
        .agg(F.sum("label").alias("right"), F.count("*").alias("taken"))
        .filter(F.col("bin") >= min_bin)
        .withColumn("cut", F.explode(F.sequence(min_bin, "bin")))
        .groupBy("kind", "cut")
        .agg((F.sum("right") / F.sum("taken")).alias("precision"))
        .filter(F.col("precision") >= target_precision)
        .groupBy("kind")
        .agg((F.min("cut") / SCORE_BINS).alias("threshold"))
    )


def _label_candidates(examples: DataFrame) -> DataFrame:
    candidate = F.col("guess")
    matches_annotation = F.exists(
        "spans",
        lambda span: (span["kind"] == candidate["kind"])
        & (span["start"] == candidate["start"])
        & (span["end"] == candidate["end"]),
    )
    exploded = F.explode(
        generate_candidates(text_or_empty(), MODEL_SCORED_GENERATORS)
    ).alias("guess")
    candidates = examples.select("text", "spans", exploded)
    return candidates.select(
        "guess.kind",
        features(candidate).alias("features"),
        F.coalesce(matches_annotation, F.lit(False)).cast("int").alias("label"),
        (F.pmod(F.hash("text"), F.lit(CALIBRATION_MODULUS)) == 0).alias("calibrates"),
        F.xxhash64("text", "guess").alias("draw"),
    )


def _drop_covered_candidates(candidates: Column) -> Column:
    """Drop model-scored candidates that are contained in another span.

    Outer spans sort before the spans they contain, so a running maximum of end offsets detects
    containment.
    """

    def with_sort_key(span: Column) -> Column:
        sort_key = span["start"], -span["end"], ~span["certain"], -span["score"]
        return F.struct(*sort_key, span.alias("span"))

    def drop_covered(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span["certain"]
            | (i == 0)
            | (span["end"] > F.get(max_ends, i - 1)),
        )

    return let(
        F.sort_array(F.transform(candidates, with_sort_key))["span"],
        lambda ordered: let(
            prefix_scan(ordered["end"], F.greatest),
            lambda max_ends: drop_covered(ordered, max_ends),
        ),
    )
