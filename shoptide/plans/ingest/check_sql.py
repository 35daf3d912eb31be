"""DuckDB reference queries that the tests use to verify the Spark ingestion jobs."""

from shoptide.sources.check_sql import (
    VALIDATED_LINES,
    HOUR_END_MS,
    LANDED_BEHAVIOR,
    LOCAL_DAY,
    ORDER_EVENTS,
    REQUESTS,
)

_VALID_LINES = f"(SELECT * FROM {VALIDATED_LINES} WHERE reason IS NULL)"

LOADED_REQUESTS = f"SELECT * FROM {REQUESTS}"

LOADED_BEHAVIOR = f"SELECT * FROM {LANDED_BEHAVIOR}"

LOADED_AD_CLICKS = f"""
SELECT field[1] AS user_id, field[2] AS ad_id, field[3] AS province, ts
FROM {_VALID_LINES} WHERE feed = 'ad_click'
"""

LOADED_LOGINS = f"""
SELECT field[1] AS user_id, field[3] AS status, ts FROM {_VALID_LINES} WHERE feed = 'login'
"""

LOADED_ORDERS = f"""
SELECT field[1] AS order_id, field[2] AS status, nullif(field[3], '') AS pay_id, ts
FROM {_VALID_LINES} WHERE feed = 'order'
"""

LOADED_RECEIPTS = f"""
SELECT field[1] AS pay_id, field[2] AS pay_channel, ts FROM {_VALID_LINES} WHERE feed = 'receipt'
"""

REJECTED_LINES = f"""
SELECT file_name, line_no, feed, reason, if(reason = 'bad_number', bad_number, NULL) AS bad_field,
       line
FROM {VALIDATED_LINES} WHERE reason IS NOT NULL
"""

STRICT_LOAD_MANIFEST = f"""
SELECT feed, file_name, count(*) AS line_count, count(reason) AS bad_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line_no, bad_lines = 0 AS accepted,
       if(accepted, line_count, 0) AS loaded_rows
FROM {VALIDATED_LINES} GROUP BY feed, file_name
"""

LOAD_COUNTS_PER_FILE = f"""
SELECT feed, file_name, count(*) - count(reason) AS loaded_rows, count(reason) AS rejected_rows,
       min(ts) FILTER (reason IS NULL) AS min_ts, max(ts) FILTER (reason IS NULL) AS max_ts
FROM {VALIDATED_LINES} GROUP BY ALL
"""

DISTINCT_BEHAVIOR = (
    "SELECT DISTINCT * EXCLUDE (seq) FROM behavior_log WHERE ts IS NOT NULL"
)

MERGED_ROWS_PER_DAY = f"""
SELECT {LOCAL_DAY} AS local_day, count(seq) AS old_rows, count(*) - count(seq) AS inserted_rows,
       count(*) AS total_rows
FROM (
    SELECT * FROM behavior_log UNION ALL BY NAME
    (SELECT * FROM {LANDED_BEHAVIOR} EXCEPT SELECT * EXCLUDE (seq) FROM behavior_log)
)
GROUP BY ALL
"""

ORDER_STATES = f"""
WITH events AS (
    SELECT * FROM {ORDER_EVENTS}
    UNION ALL BY NAME SELECT * FROM ({LOADED_ORDERS}) WHERE order_id <> ''
)
SELECT order_id, min(ts) FILTER (status = 'create') AS created_ts,
       min(ts) FILTER (status = 'pay') AS paid_ts, max(ts) AS last_ts,
       CASE WHEN count(seq) = 0 THEN 'inserted'
            WHEN created_ts IS DISTINCT FROM min(ts) FILTER (status = 'create' AND seq IS NOT NULL)
              OR paid_ts IS DISTINCT FROM min(ts) FILTER (status = 'pay' AND seq IS NOT NULL)
              OR last_ts <> max(ts) FILTER (seq IS NOT NULL) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM events GROUP BY order_id
"""

RESTATED_HOURLY_VIEWS = f"""
SELECT {HOUR_END_MS} AS window_end_ms, count(seq) AS old_views,
       count(*) - count(seq) AS added_views, count(*) AS views
FROM (SELECT * FROM behavior_log UNION ALL BY NAME SELECT * FROM {LANDED_BEHAVIOR})
WHERE behavior = 'pv' AND ts IS NOT NULL GROUP BY ALL
"""
