"""DuckDB reference queries that give the exact results for testing the Spark traffic jobs."""

from shoptide.sources.check_sql import HOUR_END_MS, ITEM_VIEWS, VIEWS

HOURLY_PAGE_VIEWS = f"""
SELECT {HOUR_END_MS} AS window_end_ms, count(*) AS views FROM {VIEWS} GROUP BY ALL
"""

HOURLY_DASHBOARD = f"""
SELECT * FROM (
    SELECT {HOUR_END_MS} AS window_end_ms, count(*) AS views, count(DISTINCT user_id) AS visitors
    FROM {VIEWS} GROUP BY ALL
) LEFT JOIN (
    SELECT DISTINCT ON (window_end_ms)
           {HOUR_END_MS} AS window_end_ms, item_id AS top_item_id, count(*) AS top_item_views
    FROM {ITEM_VIEWS} GROUP BY ALL ORDER BY window_end_ms, top_item_views DESC, top_item_id
) USING (window_end_ms)
"""

# Expand each view to one row per grain: hour, local day and grand total.
VIEWS_BY_PERIOD = f"""(
    SELECT *, unnest(['hour', 'day', 'all']) AS grain,
           unnest([{HOUR_END_MS}, (floor((ts + 28800) / 86400)::BIGINT * 86400 + 57600) * 1000,
                   NULL]) AS period_end_ms
    FROM {VIEWS}
)"""

TRAFFIC_ROLLUP = f"""
SELECT grain, period_end_ms, count(*) AS views, count(DISTINCT user_id) AS visitors,
       count(*) - count(user_id) AS anonymous_views
FROM {VIEWS_BY_PERIOD} GROUP BY ALL
"""
