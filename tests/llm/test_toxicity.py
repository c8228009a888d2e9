"""Tests for toxicity classification on held-out documents and for threshold calibration."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import to_multiset, documents, edge_case_rows, generate_text
from tickloom.llm import text_cnn
from tickloom.llm.text_cnn import TextCnn
from tickloom.llm.toxicity import ToxicityFilter, calibrate

# Made-up insults.
INSULTS = ("grumwit", "zorblat", "fnargle")


def labelled_text(doc_id: int) -> str:
    """Generate a text, with an insult at a random position if ``doc_id`` is divisible by 4."""
    rng = random.Random(doc_id)
    words = generate_text(doc_id, 60).split()
    if doc_id % 4 == 0:
        words[rng.randrange(60)] = rng.choice(INSULTS)
    return " ".join(words)


def fit(spark) -> ToxicityFilter:
    docs_df = documents(
        spark, [*((n, labelled_text(n)) for n in range(400)), *edge_case_rows()]
    )
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (9000, 0),
        (9005, 0),
        (9006, 0),
        (12345, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    return ToxicityFilter.fit(docs_df, labels_df, steps=200)


@pytest.fixture(scope="module")
def fitted(spark) -> ToxicityFilter:
    return fit(spark)


def test_predictions_match_when_labels_exceed_broadcast_threshold(
    spark, fitted, as_if_large
):
    docs_df = documents(spark, [(n, labelled_text(n)) for n in range(400, 440)])
    assert to_multiset(fit(spark).judge(docs_df)) == to_multiset(fitted.judge(docs_df))


def test_classifies_held_out_documents_accurately(spark, fitted):
    held_out_df = documents(spark, [(n, labelled_text(n)) for n in range(400, 600)])
    predictions = fitted.judge(held_out_df).collect()
    assert sum(row.rejected == (row.doc_id % 4 == 0) for row in predictions) >= 196


def test_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, fitted):
    docs_df = documents(
        spark, [(1, generate_text(1, 40_000) + " GRUMWITS!"), *edge_case_rows()]
    )
    clean_df = fitted.keep_clean(docs_df)
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(
        edge_case_rows()
    )
    assert fitted.judge(documents(spark, [])).collect() == []


def test_filter_fitted_without_labels_rejects_nothing(spark):
    docs_df = documents(spark, edge_case_rows())
    untrained_filter = ToxicityFilter.fit(
        docs_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert untrained_filter.keep_clean(docs_df).count() == len(edge_case_rows())


def test_cnn_learns_word_order_and_scores_are_independent_of_batching(monkeypatch):
    phrases = ("silly you", "you silly")
    texts = [
        f"{generate_text(n, 4)} {phrases[n % 2]} {generate_text(n + 5000, 4)}"
        for n in range(2200)
    ]
    texts = pa.array(texts)
    labels = np.arange(2200) % 2
    model = TextCnn.fit(texts[:2000], labels[:2000], steps=600, seed=0)
    scores = model.score(texts[2000:])
    assert np.mean((scores >= 0.5) == labels[2000:]) > 0.95

    monkeypatch.setattr(text_cnn, "SLAB_WORDS", 5)
    np.testing.assert_allclose(model.score(texts[:1999:-1])[::-1], scores, atol=1e-5)


def test_calibrates_threshold_per_language(spark):
    rows = [
        *50
        * [
            ("harsh", 0, 0.705),
            ("harsh", 1, 0.9),
            ("mild", 0, 0.1),
            ("mild", 1, 0.305),
        ],
        *[("rare", 1, 0.05), ("rare", 0, 0.01), ("rare", 1, 1.0)],
    ]
    scored_df = spark.createDataFrame(rows, "lang string, toxic int, score double")
    assert dict(calibrate(scored_df).collect()) == {
        "harsh": 0.71,
        "mild": 0.3,
        "rare": 0.5,
    }
