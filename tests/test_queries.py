"""Test each named query against its reference SQL and on an empty capture."""

import pytest

from tests.captures import write_capture
from tests.comparison import assert_matches_sql
from tickloom.queries.catalog import get_all_queries, get_reference_sql

QUERIES = get_all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def empty_capture(tmp_path_factory) -> str:
    return write_capture(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, capture, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, capture), get_reference_sql(query), capture)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name != "stream_run_metrics"]
)
def test_empty_input_returns_no_rows(spark, empty_capture, name):
    assert QUERIES[name](spark, empty_capture).collect() == []
