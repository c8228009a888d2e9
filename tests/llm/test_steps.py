"""Tests for lookup joins that avoid shuffling the text column."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import to_multiset, documents, edge_case_rows
from tickloom import settings
from tickloom.llm.steps import lookup_join_projected, materialize


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_lookup_join_does_not_shuffle_text_column(
    spark, configure, capsys, broadcast_bytes
):
    configure(settings.BROADCAST_BYTES, broadcast_bytes)
    marks = {9000: "a", 9005: "b", 9006: "c", 1: "unused"}
    lookup_df = materialize(
        spark.createDataFrame(list(marks.items()), "doc_id long, mark string")
    )
    docs_df = materialize(documents(spark, edge_case_rows()))
    joined_df = lookup_join_projected(
        docs_df, lookup_df, ["doc_id"], F.length("text").alias("n_chars")
    )
    assert to_multiset(joined_df.select("doc_id", "mark", "n_chars")) == to_multiset(
        (doc_id, marks[doc_id], text and len(text))
        for doc_id, text in edge_case_rows()
        if doc_id in marks
    )

    joined_df.explain()
    plan = capsys.readouterr().out
    has_shuffle, reads_text = "Exchange hashpartitioning" in plan, "text#" in plan
    assert has_shuffle == (broadcast_bytes == 0) and reads_text != has_shuffle
