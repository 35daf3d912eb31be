"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from unittest import mock

import pytest

from shoptide import workspace
from shoptide.plans import ads, items, orders, payments, promotion, shopping, visitors
from shoptide.sources.access_log import read_page_views


@pytest.fixture
def plan_of(spark, odd_shop, capsys):
    def explain(query):
        query(spark, odd_shop).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(items.hot_items_backfill)
    assert plan.count("ReadSchema") == 1
    assert "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan


@pytest.mark.parametrize(
    ("query", "limits"),
    [
        (items.trending_items, ["Partial", "Final"]),
        (items.hot_items_backfill, ["Partial", "Final", "Final", "Final"]),
        (ads.top_ads_by_province, ["Partial", "Final", "Partial", "Final"]),
    ],
)
def test_top_n_applies_partial_limit_before_shuffle(plan_of, query, limits):
    limits_bottom_up = re.findall(r"row_number\(\), \d+, (\w+)", plan_of(query))
    assert limits_bottom_up == limits


def test_events_are_not_expanded_per_window(plan_of):
    assert "Expand" not in plan_of(promotion.channel_promotion_backfill)


def test_log_line_is_split_once(plan_of):
    assert plan_of(read_page_views).count("split(") == 1


@pytest.mark.parametrize(
    "query",
    [
        ads.ad_purchase_attribution,
        orders.order_timeout_backfill,
        orders.open_orders_backlog,
        payments.order_settlement,
        payments.payment_reconciliation_backfill,
        shopping.items_bought_together,
        visitors.category_audience_overlap,
        visitors.unique_visitors_running,
        visitors.visitor_sessions,
    ],
)
def test_plan_has_no_cartesian_product_single_partition_or_python_udf(plan_of, query):
    """Also checks the plans of materialized intermediate results."""

    def explain_and_store(df, path):
        df.explain("formatted")
        return original_store(df, path)

    original_store = workspace._store
    with mock.patch.object(workspace, "_store", explain_and_store):
        plan = plan_of(query)
    assert not re.search(
        r"windowspecdefinition\((_w\d+|slice_no)#\d+L?, \S+ (ASC|DESC)", plan
    )
    for forbidden in (
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "Python",
        "collect_",
    ):
        assert forbidden not in plan
