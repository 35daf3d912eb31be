"""DuckDB reference queries that give the expected results for the cross-feed job tests."""

from shoptide.plans.logins.check_sql import FAILURE_ALERTS, ON_TIME_FAILURE_ALERTS
from shoptide.plans.orders.check_sql import (
    ORDER_OUTCOMES,
    ORDER_WAITS,
    ON_TIME_OUTCOMES,
)
from shoptide.sources.check_sql import CLICKS, HOUR_END_MS, VIEWS
from shoptide.sources.feeds import CSV_FEEDS

HOURLY_OVERVIEW = f"""
SELECT {HOUR_END_MS} AS window_end_ms,
       count(*) FILTER (kind = 'view') AS views,
       count(DISTINCT visitor) AS visitors,
       count(*) FILTER (kind = 'click') AS accepted_clicks,
       count(*) FILTER (kind = 'fail') AS failed_logins,
       count(*) FILTER (kind IN ('pay', 'timeout')) AS created_orders,
       count(*) FILTER (kind = 'timeout') AS timed_out_orders
FROM (
    SELECT ts, 'view' AS kind, user_id AS visitor FROM {VIEWS}
    UNION ALL BY NAME SELECT ts, 'click' AS kind FROM {CLICKS} WHERE by_time <= 2
    UNION ALL BY NAME SELECT created_ts AS ts, outcome AS kind FROM ({ORDER_WAITS})
    UNION ALL BY NAME SELECT ts, if(status = 'fail', status, NULL) AS kind FROM login_log
    UNION ALL BY NAME SELECT ts FROM behavior_log
    UNION ALL BY NAME SELECT ts FROM ad_click_log
    UNION ALL BY NAME SELECT ts FROM order_log
)
WHERE ts IS NOT NULL GROUP BY ALL
"""

LATE_DATA_LOSS = f"""
SELECT window_end_ms, count(*) AS views,
       count(*) - count(*) FILTER (view_clock * 1000 >= window_end_ms) AS on_time_by_views,
       count(*) - count(*) FILTER (row_clock * 1000 >= window_end_ms) AS on_time_by_all_rows
FROM (
    SELECT behavior, {HOUR_END_MS} AS window_end_ms, max(ts) OVER earlier AS row_clock,
           max(ts) FILTER (behavior = 'pv') OVER earlier AS view_clock
    FROM behavior_log WHERE ts IS NOT NULL
    WINDOW earlier AS (ORDER BY seq ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
)
WHERE behavior = 'pv' GROUP BY ALL
"""

FEED_OUT_OF_ORDER_STATS = " UNION ALL ".join(f"""
    SELECT '{feed.table}' AS feed, {allowed_lateness} AS allowed_seconds, count(*) AS row_count,
           count(*) FILTER (behind > {allowed_lateness}) AS late_rows,
           coalesce(max(behind), 0) AS max_lag_seconds
    FROM (SELECT max(ts) OVER (ORDER BY seq) - ts AS behind FROM {feed.table} WHERE ts IS NOT NULL)
    """ for feed in CSV_FEEDS.values() for allowed_lateness in (0, 1, 3, 61, 900, 3600))

ALERT_MESSAGES = f"""
SELECT 'login_failures' AS kind, last_seq AS seq, user_id AS subject, last_ts AS alert_ts,
       '3 failed logins in a row from ' || epoch_ms(first_ts * 1000) || ' to '
       || epoch_ms(last_ts * 1000) || ' UTC' AS message
FROM ({FAILURE_ALERTS}) WHERE n_fail = 3
UNION ALL
SELECT 'click_fraud', seq, user_id, ts, 'clicked ad ' || ad_id || ' 3 times in one day'
FROM {CLICKS} WHERE by_time = 3
UNION ALL
SELECT 'order_timeout', create_seq, order_id, timeout_ts,
       'not paid by ' || epoch_ms(timeout_ts * 1000) || ' UTC'
FROM ({ORDER_OUTCOMES}) WHERE outcome = 'timeout'
"""

LIVE_ALERTS = f"""
SELECT 'login_failure' AS kind, last_seq AS seq, last_ts AS ts, user_id, NULL AS ad_id,
       NULL AS order_id, '连续3登陆失败' AS message
FROM ({ON_TIME_FAILURE_ALERTS})
UNION ALL
SELECT 'click_fraud', seq, ts, user_id, ad_id, NULL, 'click over 2times.'
FROM {CLICKS} WHERE by_arrival = 3
UNION ALL
SELECT 'order_timeout', create_seq, created_ts, NULL, NULL, order_id, 'timeout' || timeout_ts * 1000
FROM {ON_TIME_OUTCOMES} WHERE outcome = 'timeout'
"""
