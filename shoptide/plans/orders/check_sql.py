"""DuckDB reference queries that give the exact expected results for the Spark order job tests."""

from shoptide.sources.check_sql import ORDER_EVENTS, over, with_lag

CREATES_WITH_PAY = f"""(
    SELECT created.seq AS create_seq, created.order_id, created.ts AS created_ts,
           pay.ts AS next_pay_ts, pay.ts - created.ts AS wait_seconds, pay.pay_id
    FROM {ORDER_EVENTS} created LEFT JOIN (SELECT * FROM {ORDER_EVENTS} WHERE status = 'pay') pay
      ON pay.order_id = created.order_id AND (pay.ts, pay.seq) > (created.ts, created.seq)
    WHERE created.status = 'create'
    QUALIFY row_number() OVER (PARTITION BY created.seq ORDER BY pay.ts, pay.seq) = 1
)"""

ORDER_WAITS = f"""
SELECT * EXCLUDE (pay_id), if(wait_seconds < 900, 'pay', 'timeout') AS outcome
FROM {CREATES_WITH_PAY}
"""

ORDER_OUTCOMES = f"""
SELECT create_seq, order_id, outcome, created_ts, if(outcome = 'pay', next_pay_ts, NULL) AS paid_ts,
       if(outcome = 'pay', NULL, created_ts + 900) AS timeout_ts
FROM ({ORDER_WAITS})
"""

_EVENTS_WITH_LAG = with_lag(ORDER_EVENTS)
ON_TIME_OUTCOMES = over(
    ORDER_OUTCOMES, order_log=f"FROM {_EVENTS_WITH_LAG} WHERE lag <= 60"
)

BOUNDED_OUTCOMES = f"""
SELECT create_seq AS seq, order_id, 'create' AS status, created_ts AS ts, outcome, paid_ts,
       timeout_ts
FROM {ON_TIME_OUTCOMES}
UNION ALL
SELECT seq, order_id, status, ts, 'late', NULL, NULL FROM {_EVENTS_WITH_LAG} WHERE lag > 60
"""

LATE_REPAIRS = f"""
SELECT create_seq, repaired.order_id, repaired.created_ts,
       if(published.outcome IS NULL, 'added', 'corrected') AS action,
       published.outcome AS old_outcome, published.paid_ts AS old_paid_ts, repaired.outcome,
       repaired.paid_ts
FROM ({ORDER_OUTCOMES}) repaired LEFT JOIN {ON_TIME_OUTCOMES} published USING (create_seq)
WHERE published.outcome IS DISTINCT FROM repaired.outcome
   OR published.paid_ts IS DISTINCT FROM repaired.paid_ts
"""

BACKLOG = f"""
SELECT *, sum(opened - paid - timed_out) OVER (ORDER BY window_end_ms)::BIGINT AS waiting
FROM (
    SELECT (floor(ts / 60)::BIGINT + 1) * 60000 AS window_end_ms,
           count(*) FILTER (kind = 'open') AS opened, count(*) FILTER (kind = 'pay') AS paid,
           count(*) FILTER (kind = 'timeout') AS timed_out
    FROM (
        SELECT unnest([created_ts, coalesce(paid_ts, timeout_ts)]) AS ts,
               unnest(['open', outcome]) AS kind
        FROM ({ORDER_OUTCOMES})
    )
    GROUP BY ALL
)
"""

ANOMALIES = f"""
WITH events AS {ORDER_EVENTS}, payments AS (
    SELECT *, count(*) OVER (PARTITION BY pay_id) AS orders
    FROM (SELECT DISTINCT order_id, pay_id FROM events WHERE status = 'pay' AND pay_id <> '')
)
SELECT order_id, 'pay_without_create' AS anomaly, count(DISTINCT ts) AS cnt FROM events
WHERE status = 'pay' AND order_id NOT IN (SELECT order_id FROM events WHERE status = 'create')
GROUP BY order_id
UNION ALL
SELECT order_id, 'created_again', count(DISTINCT ts) AS cnt FROM events WHERE status = 'create'
GROUP BY order_id HAVING cnt > 1
UNION ALL
SELECT order_id, 'paid_again', count(*) AS cnt FROM payments GROUP BY order_id HAVING cnt > 1
UNION ALL
SELECT order_id, 'shared_pay_id', count(*) FROM payments WHERE orders > 1 GROUP BY order_id
"""
