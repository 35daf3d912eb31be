"""Site-wide traffic: page views, dashboards, rollups and forecasts."""

from shoptide.plans.traffic.forecast import traffic_forecast
from shoptide.plans.traffic.live import (
    behavior_dashboard_job,
    behavior_dashboard_stream,
    page_views_hourly_stream,
    page_views_job,
)
from shoptide.plans.traffic.reports import page_views_hourly_backfill, traffic_rollup

__all__ = [
    "behavior_dashboard_job",
    "behavior_dashboard_stream",
    "page_views_hourly_backfill",
    "page_views_hourly_stream",
    "page_views_job",
    "traffic_forecast",
    "traffic_rollup",
]
