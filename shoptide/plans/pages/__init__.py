"""Page analytics: hot page rankings, late views, sessions and navigation."""

from shoptide.plans.pages.live import (
    hot_pages_job,
    hot_pages_ranking_revisions_stream,
    hot_pages_revisions_job,
    hot_pages_stream,
    late_page_views_job,
    late_page_views_stream,
    web_sessions_job,
    web_sessions_stream,
)
from shoptide.plans.pages.navigation import page_importance, page_transitions
from shoptide.plans.pages.rankings import hot_pages_backfill, hot_pages_late_corrections

__all__ = [
    "hot_pages_backfill",
    "hot_pages_job",
    "hot_pages_late_corrections",
    "hot_pages_ranking_revisions_stream",
    "hot_pages_revisions_job",
    "hot_pages_stream",
    "late_page_views_job",
    "late_page_views_stream",
    "page_importance",
    "page_transitions",
    "web_sessions_job",
    "web_sessions_stream",
]
