"""DuckDB reference queries that give the exact expected results for the Spark page job tests."""

from shoptide.sources.check_sql import PAGE_VIEWS, assign_windows_sql, top_five_sql

# `overdue` is how many seconds the event-time clock was past the window end when the view arrived.
_WINDOWED_VIEWS = f"""(
    SELECT *, coalesce(clock_ts - window_end_ms // 1000, 0) AS overdue
    FROM {assign_windows_sql(PAGE_VIEWS, 600, 5)}
)"""

HOT_PAGES = top_five_sql(_WINDOWED_VIEWS, "url")

HOT_PAGES_WITHIN_LATENESS = top_five_sql(
    f"(SELECT * FROM {_WINDOWED_VIEWS} WHERE overdue <= 60)", "url"
)

LATE_VIEWS = f"""
SELECT seq, url, ts, clock_ts, count(*)::INT AS missed_windows,
       if(count(*) = 120, 'late', 'partly_late') AS kind
FROM {_WINDOWED_VIEWS} WHERE overdue >= 61 GROUP BY seq, url, ts, clock_ts
"""

LATE_CORRECTIONS = f"""
SELECT seq, window_end_ms, url,
       count(*) OVER (PARTITION BY window_end_ms, url ORDER BY seq) AS views
FROM {_WINDOWED_VIEWS} QUALIFY overdue BETWEEN 1 AND 60
"""

RANKING_REVISIONS = f"""
WITH counted AS (
    SELECT window_end_ms, url, window_end_ms // 1000 + greatest(overdue, 0) AS clock_ts,
           count(*) AS added
    FROM {_WINDOWED_VIEWS} WHERE overdue <= 60 GROUP BY ALL
), ranked AS (
    SELECT window_end_ms, reading.clock_ts, url, sum(added)::BIGINT AS views,
           row_number() OVER (
               PARTITION BY window_end_ms, reading.clock_ts ORDER BY sum(added) DESC, url
           ) AS rank_no
    FROM (SELECT DISTINCT window_end_ms, clock_ts FROM counted) reading
    JOIN counted USING (window_end_ms)
    WHERE counted.clock_ts <= reading.clock_ts
    GROUP BY window_end_ms, reading.clock_ts, url QUALIFY rank_no <= 5
), printed AS (
    SELECT window_end_ms, clock_ts,
           repeat('=', 35) || chr(10) || '窗口结束时间：'
           || strftime(epoch_ms(window_end_ms), '%Y-%m-%d %H:%M:%S.0') || chr(10)
           || string_agg(printf('NO %d: 页面URL = %s 热门度 = %d', rank_no, url, views) || chr(10),
                         '' ORDER BY rank_no)
           || repeat('=', 31) || chr(10) || chr(10) AS report
    FROM ranked GROUP BY window_end_ms, clock_ts
), changed AS (
    SELECT * FROM printed
    QUALIFY report IS DISTINCT FROM lag(report) OVER (PARTITION BY window_end_ms ORDER BY clock_ts)
)
SELECT window_end_ms,
       (row_number() OVER (PARTITION BY window_end_ms ORDER BY clock_ts) - 1)::INT AS revision,
       clock_ts, report
FROM changed
"""

_NAVIGATION_STEPS = f"""(
    SELECT *, ts - lag(ts) OVER path AS pause, lag(url) OVER path AS from_url
    FROM {PAGE_VIEWS} WINDOW path AS (PARTITION BY ip ORDER BY ts, seq)
)"""

WEB_SESSIONS = f"""
SELECT ip, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS views,
       first(url ORDER BY ts, seq) AS entry_url, last(url ORDER BY ts, seq) AS exit_url
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY ip ORDER BY ts, seq) AS visit
    FROM {_NAVIGATION_STEPS}
)
GROUP BY ip, visit
"""

PAGE_TRANSITIONS = f"""
SELECT from_url, url AS to_url, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
FROM {_NAVIGATION_STEPS} WHERE pause <= 1800 GROUP BY from_url, url
"""
