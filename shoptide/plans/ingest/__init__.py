"""Ingestion of raw files into typed tables: loading, quarantining and merging."""

from shoptide.plans.ingest.dedup import behavior_dedup_job, behavior_dedup_stream
from shoptide.plans.ingest.loads import (
    load_access_log,
    load_ad_click_csv,
    load_behavior_csv,
    load_csv_files,
    load_login_csv,
    load_order_csv,
    load_receipt_csv,
)
from shoptide.plans.ingest.merges import (
    behavior_merge_new_files,
    order_state_upsert,
    page_views_hourly_upsert,
)
from shoptide.plans.ingest.routing import (
    feed_load_job,
    feed_load_restart_stream,
    feed_quarantine,
)
from shoptide.plans.ingest.strict import feed_strict_load

__all__ = [
    "behavior_dedup_job",
    "behavior_dedup_stream",
    "behavior_merge_new_files",
    "feed_load_job",
    "feed_load_restart_stream",
    "feed_quarantine",
    "feed_strict_load",
    "load_access_log",
    "load_ad_click_csv",
    "load_behavior_csv",
    "load_csv_files",
    "load_login_csv",
    "load_order_csv",
    "load_receipt_csv",
    "order_state_upsert",
    "page_views_hourly_upsert",
]
