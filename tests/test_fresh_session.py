"""Tests that jobs with a sliced event-time clock work as an application's first query.

Spark assigns expression IDs from 0 in each process, and its optimizer can confuse the lowest column
IDs with those of lambda variables. Each test therefore runs in its own process.
"""

import subprocess
import sys
from pathlib import Path

import pytest

from shoptide.plans import ads, items, visitors
from tests.exact_queries import EXACT_QUERIES
from tests.support import assert_matches_sql

APPLICATION_SCRIPT = """
import sys
from importlib import import_module

from shoptide.operators.skew import MIN_BUSY_ROWS_SETTING
from shoptide.session import build_session

module, query, data_dir, output = sys.argv[1:]
spark = build_session({"spark.master": "local[2]", MIN_BUSY_ROWS_SETTING: "1"})
getattr(import_module(module), query)(spark, data_dir).write.parquet(output)
"""

QUERIES = [
    items.hot_items_on_time_stream,
    items.hot_items_report_stream,
    ads.ad_clicks_bounded_stream,
    visitors.unique_visitors_running_stream,
]


@pytest.mark.parametrize("query", QUERIES)
def test_first_query_in_fresh_session_matches_reference_sql(
    spark, odd_shop, output, query
):
    command = [
        sys.executable,
        "-c",
        APPLICATION_SCRIPT,
        query.__module__,
        query.__name__,
    ]
    project_root = Path(__file__).parents[1]
    subprocess.run(
        [*command, odd_shop, output], cwd=project_root, check=True, timeout=300
    )
    assert_matches_sql(spark.read.parquet(output), odd_shop, EXACT_QUERIES[query])
