"""DuckDB reference queries that the tests use to validate the Spark payment jobs."""

from shoptide.plans.orders.check_sql import CREATES_WITH_PAY
from shoptide.sources.check_sql import LOCAL_DAY, over, with_lag

_PAYS = (
    "(SELECT * FROM order_log WHERE status = 'pay' AND ts IS NOT NULL AND pay_id <> '')"
)
_RECEIPTS = "(SELECT * FROM receipt_log WHERE ts IS NOT NULL AND pay_id <> '')"
_RECORDS = f"""(
    SELECT 'pay' AS side, seq, pay_id, ts FROM {_PAYS}
    UNION ALL SELECT 'receipt', seq, pay_id, ts FROM {_RECEIPTS}
)"""
_PAIR_COLUMNS = """
    coalesce(pay.pay_id, receipt.pay_id) AS pay_id, pay.seq AS pay_seq, order_id, pay.ts AS pay_ts,
    receipt.seq AS receipt_seq, pay_channel, receipt.ts AS receipt_ts
"""

ALL_PAIRS = f"""
SELECT CASE WHEN pay.seq IS NULL THEN 'unmatched_receipt'
            WHEN receipt.seq IS NULL THEN 'unmatched_pay' ELSE 'matched' END AS kind, {_PAIR_COLUMNS}
FROM {_PAYS} pay FULL JOIN {_RECEIPTS} receipt
  ON pay.pay_id = receipt.pay_id AND receipt.ts BETWEEN pay.ts - 5 AND pay.ts + 5
"""

# The recursive CTE processes the records of each payment ID sequentially.
ONE_TO_ONE_AUDIT = f"""
WITH RECURSIVE records AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY pay_id ORDER BY ts, side, seq) AS place
    FROM {_RECORDS}
), walk AS (
    SELECT *, NULL::BIGINT AS partner FROM records WHERE place = 1
    UNION ALL
    SELECT records.*,
           if(partner IS NULL AND walk.side <> records.side AND records.ts <= walk.ts + 5,
              walk.seq, NULL)
    FROM walk JOIN records ON records.pay_id = walk.pay_id AND records.place = walk.place + 1
), fates AS (
    SELECT CASE WHEN partner IS NOT NULL THEN 'matched'
                WHEN lead(ts) OVER in_order <= ts + 5 THEN 'replaced_' || side
                ELSE 'unmatched_' || side END AS kind,
           if(side = 'pay', seq, partner) AS of_pay, if(side = 'pay', partner, seq) AS of_receipt
    FROM walk WINDOW in_order AS (PARTITION BY pay_id ORDER BY place)
    QUALIFY lead(partner) OVER in_order IS NULL
)
SELECT kind, {_PAIR_COLUMNS}
FROM fates LEFT JOIN {_PAYS} pay ON pay.seq = of_pay
LEFT JOIN {_RECEIPTS} receipt ON receipt.seq = of_receipt
"""

ONE_TO_ONE_PAIRS = f"SELECT * FROM ({ONE_TO_ONE_AUDIT}) WHERE kind NOT LIKE 'replaced%'"

ON_TIME_PAIRS = over(
    ONE_TO_ONE_PAIRS,
    order_log=f"FROM {with_lag(_PAYS)} WHERE lag <= 60",
    receipt_log=f"FROM {with_lag(_RECEIPTS)} WHERE lag <= 60",
)
BOUNDED_PAIRS = f"""
SELECT * FROM {ON_TIME_PAIRS}
UNION ALL
SELECT 'late_pay', pay_id, seq, order_id, ts, NULL, NULL, NULL FROM {with_lag(_PAYS)} WHERE lag > 60
UNION ALL
SELECT 'late_receipt', pay_id, NULL, NULL, NULL, seq, pay_channel, ts
FROM {with_lag(_RECEIPTS)} WHERE lag > 60
"""

CHANNEL_HEALTH = f"""
SELECT {LOCAL_DAY} AS local_day, pay_channel, count(*) AS receipts,
       count(*) FILTER (kind = 'matched') AS matched,
       count(*) FILTER (kind = 'replaced_receipt') AS replaced,
       avg((kind = 'matched')::INT) AS matched_share, avg(ts - pay_ts) AS mean_lag_seconds
FROM (SELECT *, receipt_ts AS ts FROM ({ONE_TO_ONE_AUDIT}))
WHERE kind NOT LIKE '%pay' GROUP BY ALL
"""

BREAKS = f"""
SELECT *, CASE WHEN gap_seconds IS NULL THEN 'missing' WHEN gap_seconds < 0
               THEN 'counterpart_earlier' ELSE 'counterpart_later' END AS reason
FROM (
    SELECT own.*, other.ts - own.ts AS gap_seconds
    FROM {_RECORDS} own LEFT JOIN {_RECORDS} other
      ON other.pay_id = own.pay_id AND other.side <> own.side
    QUALIFY row_number() OVER (
        PARTITION BY own.side, own.seq ORDER BY abs(gap_seconds), gap_seconds
    ) = 1
)
WHERE gap_seconds IS NULL OR abs(gap_seconds) > 5
"""

SETTLEMENT = f"""
SELECT paid.*, pay_channel, receipt.ts AS receipt_ts,
       CASE WHEN paid_ts IS NULL THEN 'timeout' WHEN receipt.ts IS NULL THEN 'no_receipt'
            ELSE 'settled' END AS state
FROM (
    SELECT create_seq, order_id, created_ts, if(wait_seconds < 900, pay_id, NULL) AS pay_id,
           if(wait_seconds < 900, next_pay_ts, NULL) AS paid_ts
    FROM {CREATES_WITH_PAY}
) paid LEFT JOIN {_RECEIPTS} receipt
  ON receipt.pay_id = paid.pay_id AND receipt.ts BETWEEN paid_ts - 5 AND paid_ts + 5
QUALIFY row_number() OVER (
    PARTITION BY create_seq ORDER BY abs(receipt.ts - paid_ts), receipt.seq
) = 1
"""
