"""Tests that queries with data-dependent control flow handle empty input tables."""

import pytest

from shoptide.plans import (
    ads,
    ingest,
    items,
    logins,
    operations,
    orders,
    pages,
    shopping,
    traffic,
    visitors,
)


@pytest.mark.parametrize(
    "query",
    [
        ads.ad_clicks_by_province_stream,
        ads.click_fraud_model,
        ingest.load_behavior_csv,
        ingest.order_state_upsert,
        items.hot_items_stream,
        logins.blacklist_proximity,
        logins.login_attack_rings,
        orders.order_timeout_stream,
        pages.page_importance,
        shopping.item_recommendations,
        shopping.purchase_propensity,
        traffic.traffic_forecast,
        visitors.returning_visitors_approx,
        visitors.visitor_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_shop, query):
    assert query(spark, empty_shop).collect() == []


def test_audit_includes_empty_feeds(spark, empty_shop):
    audit = operations.feed_disorder_audit(spark, empty_shop).collect()
    assert [tuple(row[2:]) for row in audit] == [(0, 0, 0)] * 30
