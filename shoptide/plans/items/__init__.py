"""The most viewed items: live rankings, backfills, reports and trends."""

from shoptide.plans.items.heavy_hitters import item_heavy_hitters
from shoptide.plans.items.live import (
    hot_items_changelog_job,
    hot_items_job,
    hot_items_on_time_job,
    hot_items_on_time_stream,
    hot_items_report_job,
    hot_items_report_stream,
    hot_items_sql_changelog_stream,
    hot_items_stream,
)
from shoptide.plans.items.rankings import (
    hot_item_streaks,
    hot_items_backfill,
    hot_items_per_category,
    hot_items_rank_changes,
    hot_items_sql_backfill,
    hot_items_without_blacklisted,
    trending_items,
)
from shoptide.plans.items.report import (
    hot_items_report_from_csv,
    write_hot_items_report,
)

__all__ = [
    "hot_item_streaks",
    "hot_items_backfill",
    "hot_items_changelog_job",
    "hot_items_job",
    "hot_items_on_time_job",
    "hot_items_on_time_stream",
    "hot_items_per_category",
    "hot_items_rank_changes",
    "hot_items_report_from_csv",
    "hot_items_report_job",
    "hot_items_report_stream",
    "hot_items_sql_backfill",
    "hot_items_sql_changelog_stream",
    "hot_items_stream",
    "hot_items_without_blacklisted",
    "item_heavy_hitters",
    "trending_items",
    "write_hot_items_report",
]
