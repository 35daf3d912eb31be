"""Tests that approximate results match exact results within their documented error bounds."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shoptide.plans import items, orders, visitors
from shoptide.plans.orders.check_sql import ORDER_WAITS
from shoptide.plans.traffic.check_sql import VIEWS_BY_PERIOD
from shoptide.plans.visitors.check_sql import SLIDING_VISITORS
from shoptide.sources.check_sql import ITEM_VIEWS, LOCAL_DAY, USER_VIEWS
from tests.support import MIDNIGHT, add_sequence_numbers, fetch_sql_rows, write_tables


@pytest.fixture(scope="module")
def crowded_shop(tmp_path_factory):
    """Write one skewed and one uniform day with more users and items than any sketch can hold."""
    skewed_rows = [
        (i, i if i % 2 else -(i % 60), i % 3, "pv", MIDNIGHT + i % 7200)
        for i in range(90_000)
    ]
    uniform_rows = [
        (i + 60_000, i, i % 4, "pv", MIDNIGHT + 86400) for i in range(60_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        behavior_log=add_sequence_numbers(*skewed_rows, *uniform_rows),
    )


@pytest.fixture(params=["odd_shop", "crowded_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_close_visitors(df, exact_rows):
    """Assert that the last column is within 5% or 2 and all other columns match exactly."""
    estimates = {tuple(row[:-1]): row[-1] for row in df.collect()}
    assert estimates == pytest.approx(
        {row[:-1]: row[-1] for row in exact_rows}, rel=0.05, abs=2
    )


def test_sketch_rollup(spark, shop, tmp_path):
    exact_sql = f"""
        SELECT grain, period_end_ms, count(*), count(DISTINCT user_id)
        FROM {VIEWS_BY_PERIOD} WHERE user_id IS NOT NULL GROUP BY ALL
    """
    estimates = visitors.unique_visitors_sketch_rollup(spark, shop, str(tmp_path))
    assert_close_visitors(estimates, fetch_sql_rows(shop, exact_sql))
    sketches = spark.read.parquet(str(tmp_path / "hourly_sketches"))
    assert sketches.where("length(sketch) > 17000").isEmpty()


def test_sliding_visitors(spark, shop):
    estimates = visitors.unique_visitors_sliding_approx_stream(spark, shop)
    assert_close_visitors(estimates, fetch_sql_rows(shop, SLIDING_VISITORS))


def test_returning_visitors_have_no_false_negatives_and_few_false_positives(
    spark, shop
):
    exact_sql = f"""
        SELECT day, user_id, day > min(day) OVER (PARTITION BY user_id)
        FROM (SELECT DISTINCT {LOCAL_DAY} AS day, user_id FROM {USER_VIEWS})
    """
    expected = {
        (day, user): flag for day, user, flag in fetch_sql_rows(shop, exact_sql)
    }
    rows = visitors.returning_visitors_approx(spark, shop).collect()
    actual = {(day, user): flag for day, user, flag in rows}
    assert len(rows) == len(expected) and actual.keys() == expected.keys()
    assert all(actual[visit] for visit, flag in expected.items() if flag)
    first_visits = [visit for visit, flag in expected.items() if not flag]
    assert sum(actual[visit] for visit in first_visits) <= 0.01 * len(first_visits) + 3
    first_day = min(day for day, _ in actual)
    assert not any(flag for (day, _), flag in actual.items() if day == first_day)


def test_heavy_hitters(spark, shop):
    counts_by_day = defaultdict(Counter)
    top_items_by_day = defaultdict(list)
    for day, item in fetch_sql_rows(
        shop, f"SELECT {LOCAL_DAY}, item_id FROM {ITEM_VIEWS}"
    ):
        counts_by_day[day][item] += 1
    for row in items.item_heavy_hitters(spark, shop).orderBy("rank_no").collect():
        top_items_by_day[row.local_day].append(row)
    assert top_items_by_day.keys() == counts_by_day.keys()
    for day, rows in top_items_by_day.items():
        exact_counts, tolerance = counts_by_day[day], 0.001 * counts_by_day[day].total()
        assert [row.rank_no for row in rows] == list(
            range(1, min(20, len(exact_counts)) + 1)
        )
        assert [row.views for row in rows] == sorted(
            (row.views for row in rows), reverse=True
        )
        assert all(row.day_views == exact_counts.total() for row in rows)
        assert all(
            abs(row.views - exact_counts[row.item_id]) <= tolerance for row in rows
        )
        min_top_count = min(exact_counts.pop(row.item_id) for row in rows)
        assert max(exact_counts.values(), default=0) <= min_top_count + 2 * tolerance


def test_audience_overlap(spark, shop):
    audiences = defaultdict(set)
    views_sql = "SELECT category_id, user_id FROM behavior_log WHERE behavior = 'pv'"
    for category, user in fetch_sql_rows(shop, views_sql):
        if category is not None and user is not None:
            audiences[category].add(user)
    rows = sorted(visitors.category_audience_overlap(spark, shop).collect())
    assert [tuple(row[:2]) for row in rows] == list(combinations(sorted(audiences), 2))
    for a, b, approx_union, approx_overlap in rows:
        union = len(audiences[a] | audiences[b])
        overlap = len(audiences[a] & audiences[b])
        assert (approx_union, approx_overlap) == pytest.approx(
            (union, overlap), abs=max(2, 0.05 * union)
        )


@pytest.mark.parametrize("tables", ["odd_shop", "medium_shop"])
def test_payment_delay_quantiles(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    delays_sql = f"""
        SELECT {LOCAL_DAY}, list(wait_seconds)
        FROM (SELECT *, created_ts AS ts FROM ({ORDER_WAITS}))
        WHERE wait_seconds IS NOT NULL GROUP BY ALL
    """
    delays = dict(fetch_sql_rows(data_dir, delays_sql))
    rows = orders.payment_delay_quantiles(spark, data_dir).collect()
    assert len(rows) == 4 * len(delays)
    for day, pct, delay, paid_orders in rows:
        assert paid_orders == len(delays[day]) and delay in delays[day]
        assert (
            100 * sum(value < delay for value in delays[day]) <= (pct + 1) * paid_orders
        )
        assert (
            100 * sum(value <= delay for value in delays[day])
            >= (pct - 1) * paid_orders
        )
