"""Exact DuckDB reference queries that the tests use to verify the Spark item jobs."""

from shoptide.sources.check_sql import (
    CLICKS,
    HOUR_END_MS,
    ITEM_VIEWS,
    LANDED_BEHAVIOR,
    LOCAL_DAY,
    assign_windows_sql,
    top_five_sql,
)

HOT_ITEMS = top_five_sql(assign_windows_sql(ITEM_VIEWS, 3600, 300), "item_id")

_VIEWS_WITH_CLOCK = f"""(
    SELECT *, max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS clock_ts
    FROM {ITEM_VIEWS}
)"""
HOT_ITEMS_ON_TIME = top_five_sql(
    f"""(SELECT * FROM {assign_windows_sql(_VIEWS_WITH_CLOCK, 3600, 300)}
         WHERE clock_ts IS NULL OR clock_ts * 1000 < window_end_ms)""",
    "item_id",
)

NET_CHANGELOG_ROWS = f"SELECT *, 1::BIGINT AS net FROM ({HOT_ITEMS})"

RANK_CHANGES = f"""
WITH listed AS ({HOT_ITEMS})
SELECT window_end_ms, item_id, previous_rank_no, rank_no,
       CASE WHEN previous_rank_no IS NULL THEN 'entered' WHEN rank_no IS NULL THEN 'left'
            WHEN rank_no < previous_rank_no THEN 'up' ELSE 'down' END AS movement
FROM listed FULL JOIN (
    SELECT window_end_ms + 300000 AS window_end_ms, item_id, rank_no AS previous_rank_no FROM listed
) USING (window_end_ms, item_id)
WHERE rank_no IS DISTINCT FROM previous_rank_no
"""

STREAKS = f"""
WITH marked AS (
    SELECT *, window_end_ms - 300000 IS DISTINCT FROM
              lag(window_end_ms) OVER (PARTITION BY item_id ORDER BY window_end_ms) AS enters
    FROM ({HOT_ITEMS})
), numbered AS (
    SELECT *, count_if(enters) OVER (PARTITION BY item_id ORDER BY window_end_ms) AS streak
    FROM marked
)
SELECT item_id, min(window_end_ms) AS first_end_ms, max(window_end_ms) AS last_end_ms,
       count(*) AS window_count, min(rank_no) AS best_rank_no, max(views) AS peak_views
FROM numbered GROUP BY item_id, streak
"""

HOT_ITEMS_PER_CATEGORY = f"""
SELECT window_end_ms, category_id,
       row_number() OVER (list ORDER BY views DESC, item_id)::INT AS rank_no,
       item_id, views, views / sum(views) OVER list AS share
FROM (
    SELECT {HOUR_END_MS} AS window_end_ms, category_id, item_id, count(*) AS views
    FROM {ITEM_VIEWS} GROUP BY ALL
)
WINDOW list AS (PARTITION BY window_end_ms, category_id)
QUALIFY rank_no <= 5
"""

TRENDING_ITEMS = f"""
WITH counts AS (
    SELECT {HOUR_END_MS} AS window_end_ms, item_id, count(*) AS views FROM {ITEM_VIEWS} GROUP BY ALL
), gains AS (
    SELECT later.*, coalesce(earlier.views, 0) AS previous_views,
           later.views - previous_views AS gain
    FROM counts later LEFT JOIN counts earlier
      ON earlier.item_id = later.item_id AND earlier.window_end_ms = later.window_end_ms - 3600000
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY gain DESC, item_id)::INT AS rank_no,
       item_id, views, previous_views, gain
FROM gains WHERE gain > 0 QUALIFY rank_no <= 5
"""

_FLAGGED_VIEWS = f"""(
    SELECT *, EXISTS (
        SELECT 1 FROM {CLICKS} click
        WHERE day_clicks > 2 AND click.user_id = seen.user_id::VARCHAR AND local_day = view_day
    ) AS is_removed
    FROM (SELECT *, {LOCAL_DAY} AS view_day FROM {ITEM_VIEWS}) seen
)"""
HOT_ITEMS_WITHOUT_BLACKLISTED = f"""
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY views DESC, item_id)::INT AS rank_no,
       item_id, views, removed_views
FROM (
    SELECT window_end_ms, item_id, count(*) FILTER (NOT is_removed) AS views,
           count(*) FILTER (is_removed) AS removed_views
    FROM {assign_windows_sql(_FLAGGED_VIEWS, 3600, 300)} GROUP BY ALL
)
WHERE views > 0 QUALIFY rank_no <= 5
"""

_REPORT_TEMPLATE = """
SELECT window_end_ms,
       repeat('=', 35) || chr(10)
       || '窗口结束时间：' || strftime(epoch_ms(window_end_ms), '%Y-%m-%d %H:%M:%S.0') || chr(10)
       || string_agg(printf('NO %d: 商品ID = %d 热门度 = %d', rank_no, item_id, views) || chr(10),
                     '' ORDER BY rank_no)
       || repeat('=', 31) || chr(10) || chr(10) AS report
FROM ({rankings})
GROUP BY window_end_ms
"""

_LANDED_VIEWS = f"(SELECT * FROM {LANDED_BEHAVIOR} WHERE behavior = 'pv')"
HOT_ITEMS_REPORT = _REPORT_TEMPLATE.format(
    rankings=top_five_sql(assign_windows_sql(_LANDED_VIEWS, 3600, 300), "item_id")
)
HOT_ITEMS_ON_TIME_REPORT = _REPORT_TEMPLATE.format(rankings=HOT_ITEMS_ON_TIME)
