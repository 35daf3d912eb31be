"""Tests that every exact query matches its reference SQL."""

import pytest

from tests.exact_queries import EXACT_QUERIES
from tests.support import assert_matches_sql

# test_restarts covers the streaming jobs on the edge-case rows, split across several micro-batches.
BATCH_QUERIES = [
    query for query in EXACT_QUERIES if not query.__name__.endswith("_stream")
]


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_matches_reference_sql_on_stored_tables(spark, small_shop, query):
    assert_matches_sql(query(spark, small_shop), small_shop, EXACT_QUERIES[query])


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_matches_reference_sql_on_edge_case_rows(spark, odd_shop, query):
    assert_matches_sql(query(spark, odd_shop), odd_shop, EXACT_QUERIES[query])
