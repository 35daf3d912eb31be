"""DuckDB reference queries that give the exact results for testing the Spark visitor jobs."""

from shoptide.sources.check_sql import (
    HOUR_END_MS,
    LOCAL_DAY,
    USER_VIEWS,
    assign_windows_sql,
    over,
    with_lag,
)

_HASHED_VIEWS = f"""(
    SELECT *, {HOUR_END_MS} AS window_end_ms,
           list_reduce([ascii(digit)::BIGINT FOR digit IN string_split(user_id::VARCHAR, '')],
                       lambda hash, code: (hash * 61 + code) % 536870912) AS bit_no
    FROM {USER_VIEWS}
)"""

HOURLY_VISITORS = f"""
SELECT {HOUR_END_MS} AS window_end_ms, count(DISTINCT user_id) AS visitors
FROM {USER_VIEWS} GROUP BY ALL
"""

HOURLY_BITMAP_VISITORS = f"""
SELECT window_end_ms, count(DISTINCT bit_no) AS visitors FROM {_HASHED_VIEWS} GROUP BY ALL
"""

SLIDING_VISITORS = f"""
SELECT window_end_ms, count(*) AS views, count(DISTINCT user_id) AS visitors
FROM {assign_windows_sql(USER_VIEWS, 3600, 300)} GROUP BY ALL
"""

RUNNING_VISITORS = f"""
SELECT window_end_ms, row_number() OVER (PARTITION BY window_end_ms ORDER BY seq) AS visitors,
       seq, user_id, bit_no
FROM (SELECT DISTINCT ON (window_end_ms, bit_no) * FROM {_HASHED_VIEWS} ORDER BY seq)
"""

OPEN_HOUR_RUNNING_VISITORS = "SELECT * FROM " + over(
    RUNNING_VISITORS,
    behavior_log=f"FROM {with_lag('behavior_log')} WHERE (ts + lag) * 1000 < {HOUR_END_MS}",
)

BITMAP_ERROR = f"""
SELECT window_end_ms, size_log2, count(DISTINCT user_id) AS exact_visitors,
       count(DISTINCT bit_no % (1 << size_log2)) AS bitmap_visitors,
       exact_visitors - bitmap_visitors AS lost_visitors
FROM (SELECT *, unnest([16, 20, 24, 29]) AS size_log2 FROM {_HASHED_VIEWS})
GROUP BY window_end_ms, size_log2
"""

_DATED_VIEWS = f"""(
    SELECT *, {LOCAL_DAY} AS local_day, ts = min(ts) OVER visitor AS is_first,
           min({LOCAL_DAY}) OVER visitor AS cohort_day
    FROM {USER_VIEWS} WINDOW visitor AS (PARTITION BY user_id)
)"""

ROLLING_ACTIVE_VISITORS = f"""
SELECT window_end_ms, count(DISTINCT user_id) AS visitors,
       count(DISTINCT user_id) FILTER (is_first) AS new_visitors
FROM {assign_windows_sql(_DATED_VIEWS, 86400, 3600)} GROUP BY ALL
"""

RETENTION = f"""
WITH dated AS {_DATED_VIEWS}
SELECT cohort_day, (local_day - cohort_day)::INT AS day_offset, cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_users AS retention
FROM dated JOIN (
    SELECT cohort_day, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY ALL
) USING (cohort_day)
GROUP BY cohort_day, day_offset, cohort_users
"""

VISITOR_SESSIONS = """
WITH paused AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) AS pause
    FROM behavior_log WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit
    FROM paused
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS event_count,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys,
       count(DISTINCT item_id) AS distinct_items
FROM numbered GROUP BY user_id, visit
"""
