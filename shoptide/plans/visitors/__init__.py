"""Visitor analytics: unique counts, retention, segmentation and sessions."""

from shoptide.plans.visitors.live import (
    running_visitors_job,
    sliding_visitors_job,
    unique_visitors_bitmap_job,
    unique_visitors_bitmap_stream,
    unique_visitors_exact_stream,
    unique_visitors_job,
    unique_visitors_running_stream,
    unique_visitors_sliding_approx_stream,
)
from shoptide.plans.visitors.reports import (
    rolling_active_visitors,
    unique_visitors_bitmap_backfill,
    unique_visitors_bitmap_error,
    unique_visitors_running,
    visitor_retention,
    visitor_sessions,
)
from shoptide.plans.visitors.segments import visitor_segments
from shoptide.plans.visitors.sketches import (
    category_audience_overlap,
    returning_visitors_approx,
    unique_visitors_sketch_rollup,
)

__all__ = [
    "category_audience_overlap",
    "returning_visitors_approx",
    "rolling_active_visitors",
    "running_visitors_job",
    "sliding_visitors_job",
    "unique_visitors_bitmap_backfill",
    "unique_visitors_bitmap_error",
    "unique_visitors_bitmap_job",
    "unique_visitors_bitmap_stream",
    "unique_visitors_exact_stream",
    "unique_visitors_job",
    "unique_visitors_running",
    "unique_visitors_running_stream",
    "unique_visitors_sketch_rollup",
    "unique_visitors_sliding_approx_stream",
    "visitor_retention",
    "visitor_segments",
    "visitor_sessions",
]
