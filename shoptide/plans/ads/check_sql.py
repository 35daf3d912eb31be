"""DuckDB reference queries that give the exact expected results for testing the Spark ad jobs."""

from shoptide.sources.check_sql import (
    CLICKS,
    HOUR_END_MS,
    assign_windows_sql,
    over,
    with_lag,
)

FILTERED_CLICKS = f"""
SELECT seq, if(by_arrival <= 2, 'accepted', 'blacklist') AS kind, user_id, ad_id, province, ts,
       local_day
FROM {CLICKS} WHERE by_arrival <= 3
"""

ACCEPTED_CLICKS_BY_PROVINCE = f"""
SELECT window_end_ms, province, count(*) AS cnt
FROM {assign_windows_sql(CLICKS, 3600, 300)} WHERE by_arrival <= 2 GROUP BY ALL
"""

_ON_TIME_CLICKS = f"""
SELECT seq, user_id, ad_id, province, ts FROM {with_lag(CLICKS)} WHERE lag <= 60
"""
BOUNDED_CLICKS = f"""
SELECT 'late' AS kind, seq, user_id, ad_id, province, ts FROM {with_lag(CLICKS)} WHERE lag > 60
UNION ALL BY NAME
SELECT * EXCLUDE (local_day) FROM {over(FILTERED_CLICKS, ad_click_log=_ON_TIME_CLICKS)}
WHERE kind = 'blacklist'
UNION ALL BY NAME
SELECT 'count' AS kind, * FROM {over(ACCEPTED_CLICKS_BY_PROVINCE, ad_click_log=_ON_TIME_CLICKS)}
"""

ALL_CLICKS_BY_PROVINCE = f"""
SELECT window_end_ms, province, count(*) AS all_clicks,
       count(*) FILTER (by_time <= 2) AS accepted_clicks
FROM {assign_windows_sql(CLICKS, 3600, 300)} GROUP BY ALL
"""

BLACKLIST = f"""
SELECT local_day, user_id, ad_id, seq AS alert_seq, ts AS alert_ts, day_clicks AS all_clicks,
       day_clicks - 2 AS dropped_clicks
FROM {CLICKS} WHERE by_time = 3
"""

TOP_ADS_BY_PROVINCE = f"""
SELECT window_end_ms, province,
       row_number() OVER (
           PARTITION BY window_end_ms, province ORDER BY accepted_clicks DESC, ad_id
       )::INT AS rank_no,
       ad_id, accepted_clicks, clickers
FROM (
    SELECT {HOUR_END_MS} AS window_end_ms, province, ad_id, count(*) AS accepted_clicks,
           count(DISTINCT user_id) AS clickers
    FROM {CLICKS} WHERE by_time <= 2 GROUP BY ALL
)
QUALIFY rank_no <= 5
"""

FRAUD_BOUND_IMPACT = f"""
SELECT local_day, ad_id, click_bound, count(*) AS all_clicks,
       count(*) FILTER (by_time <= click_bound) AS accepted_clicks,
       count(DISTINCT user_id) AS clickers,
       count(DISTINCT user_id) FILTER (by_time > click_bound) AS blacklisted_users,
       count(*) FILTER (by_time > click_bound) / count(*) AS dropped_share
FROM (SELECT *, unnest([2, 5, 10, 100]) AS click_bound FROM {CLICKS})
GROUP BY ALL
"""

PURCHASE_ATTRIBUTION = f"""
SELECT buy.seq AS buy_seq, buy.user_id, buy.item_id, buy.ts AS buy_ts,
       click.seq AS click_seq, click.ad_id, click.ts AS click_ts
FROM behavior_log buy LEFT JOIN (SELECT * FROM {CLICKS} WHERE by_time <= 2) click
  ON click.user_id = buy.user_id::VARCHAR AND click.ts BETWEEN buy.ts - 3600 AND buy.ts
WHERE buy.behavior = 'buy' AND buy.user_id IS NOT NULL AND buy.ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY buy.seq ORDER BY click.ts DESC, click.seq DESC) = 1
"""
