"""DuckDB reference queries that the tests use to validate Spark's exact shopping results."""

_EVENTS = """(
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts, seq) AS place
    FROM behavior_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
)"""

ABANDONED_CARTS = f"""
WITH events AS {_EVENTS}
SELECT seq AS cart_seq, user_id, item_id, ts AS cart_ts, ts + 900 AS timeout_ts
FROM events cart
WHERE behavior = 'cart' AND NOT EXISTS (
    SELECT 1 FROM events buy
    WHERE buy.behavior = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
      AND buy.place > cart.place AND buy.ts < cart.ts + 900
)
"""

PURCHASE_FUNNEL = f"""
WITH events AS {_EVENTS}, viewed AS (
    SELECT user_id, item_id, min(place) AS reached, min(ts) + 86400 AS deadline
    FROM events WHERE behavior = 'pv' GROUP BY ALL
), saved AS (
    SELECT user_id, item_id, deadline, min(place) AS reached
    FROM events JOIN viewed USING (user_id, item_id)
    WHERE behavior IN ('cart', 'fav') AND place > viewed.reached AND ts < deadline GROUP BY ALL
), bought AS (
    SELECT user_id, item_id, min(place) AS reached
    FROM events JOIN saved USING (user_id, item_id)
    WHERE behavior = 'buy' AND place > saved.reached AND ts < deadline GROUP BY ALL
)
SELECT item_id, count(*) AS viewers, count(saved.reached) AS savers, count(bought.reached) AS buyers
FROM viewed LEFT JOIN saved USING (user_id, item_id) LEFT JOIN bought USING (user_id, item_id)
GROUP BY ALL
"""

BOUGHT_TOGETHER = """
WITH purchases AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS buyers
    FROM (
        SELECT DISTINCT user_id, item_id FROM behavior_log
        WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
    )
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS both_buyers,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) * (SELECT count(DISTINCT user_id) FROM purchases) / (a.buyers * b.buyers) AS lift
FROM purchases a JOIN purchases b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY item_a, item_b, buyers_a, buyers_b HAVING count(*) >= 2
"""
