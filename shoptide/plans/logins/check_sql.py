"""DuckDB reference queries that give the exact expected results for the login job tests."""

from shoptide.sources.check_sql import CLICKS, LOCAL_DAY, LOGINS, assign_windows_sql


def _build_alerts_sql(logins: str, n_fail: int, limit: int) -> str:
    return f"""(
        SELECT {n_fail} AS n_fail, user_id, first(seq) OVER burst AS first_seq, seq AS last_seq,
               first(ts) OVER burst AS first_ts, ts AS last_ts
        FROM {logins}
        WINDOW burst AS (PARTITION BY user_id ORDER BY ts, seq ROWS {n_fail - 1} PRECEDING)
        QUALIFY count(*) FILTER (status = 'fail') OVER burst = {n_fail}
            AND last_ts - first_ts < {limit}
    )"""


def _build_prior_count_sql(partition_by: str) -> str:
    return f"rank() OVER (PARTITION BY {partition_by} ORDER BY local_day) - 1"


_ON_TIME_LOGINS = (
    f"(SELECT * FROM {LOGINS} QUALIFY max(ts) OVER (ORDER BY seq) - ts < 3)"
)

ON_TIME_FAILURE_ALERTS = f"""
SELECT * EXCLUDE (n_fail), n_fail FROM {_build_alerts_sql(_ON_TIME_LOGINS, 3, 5)}
"""

FAILURE_ALERTS = (
    f"{_build_alerts_sql(LOGINS, 3, 5)} UNION ALL {_build_alerts_sql(LOGINS, 2, 2)}"
)

FAILURE_EPISODES = f"""
WITH logins AS {LOGINS}, alerts AS (
    SELECT logins.user_id, place, first_seq,
           place - lag(place) OVER (PARTITION BY logins.user_id ORDER BY place) AS distance
    FROM {_build_alerts_sql("logins", 3, 5)} JOIN logins ON seq = last_seq
), members AS (
    SELECT user_id, first_seq AS alert, unnest([place - 2, place - 1, place]) AS place, episode
    FROM (
        SELECT *, count(*) FILTER (distance > 2) OVER (PARTITION BY user_id ORDER BY place)
                  AS episode
        FROM alerts
    )
)
SELECT user_id, arg_min(seq, place) AS first_seq, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT alert) AS alerts, count(DISTINCT seq) AS failures,
       count(DISTINCT ip) FILTER (ip <> '') AS distinct_ips
FROM members JOIN logins USING (user_id, place) GROUP BY user_id, episode
"""

TAKEOVERS = f"""
WITH logins AS {LOGINS}, counted AS (
    SELECT *, lag(ts) OVER account AS previous_ts,
           place - 1 - coalesce(max(place) FILTER (status IS DISTINCT FROM 'fail') OVER (
               account ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
           ), 0) AS failures
    FROM logins WINDOW account AS (PARTITION BY user_id ORDER BY place)
)
SELECT counted.seq AS success_seq, counted.user_id, counted.ip, counted.ts AS success_ts, failures,
       opening.ts AS first_fail_ts
FROM counted JOIN logins opening
  ON opening.user_id = counted.user_id AND opening.place = counted.place - failures
WHERE counted.status = 'success' AND failures >= 3 AND counted.ts - previous_ts < 60
"""

IP_SPRAYING = f"""
SELECT window_end_ms, ip, count(DISTINCT user_id) FILTER (status = 'fail') AS failed_users,
       count(*) FILTER (status = 'fail') AS failures, count(*) AS attempts
FROM {assign_windows_sql(LOGINS, 600, 60)} WHERE ip <> '' GROUP BY ALL HAVING failed_users >= 5
"""

DAILY_USER_RISK = f"""
SELECT user_id, local_day, count(ad_id) AS blacklisted_ads, count(*) - count(ad_id) AS login_alerts,
       row_number() OVER (PARTITION BY user_id ORDER BY local_day) - 1 AS earlier_flagged_days
FROM (
    SELECT user_id, local_day, ad_id FROM {CLICKS} WHERE by_time = 3
    UNION ALL
    SELECT user_id, {LOCAL_DAY}, NULL FROM (SELECT *, last_ts AS ts FROM {_build_alerts_sql(LOGINS, 3, 5)})
)
GROUP BY user_id, local_day
"""

_PRIOR_DAYS_FRAME = "ORDER BY local_day RANGE UNBOUNDED PRECEDING EXCLUDE GROUP"
ANOMALY_SCORES = f"""
WITH traits AS (
    SELECT *, {LOCAL_DAY} AS local_day, hour(epoch_ms((ts + 28800) * 1000)) // 4 AS band,
           coalesce(ip, '') AS address, status IS NOT DISTINCT FROM 'fail' AS failed
    FROM {LOGINS}
), counted AS (
    SELECT *, {_build_prior_count_sql("user_id")} AS earlier_logins, {_build_prior_count_sql("user_id, band")} AS same_band,
           {_build_prior_count_sql("user_id, address")} AS same_address,
           rank() OVER (PARTITION BY band ORDER BY local_day)
               / (rank() OVER (ORDER BY local_day) + 5) AS site_band_share,
           count(*) FILTER (failed) OVER (PARTITION BY user_id {_PRIOR_DAYS_FRAME}) AS failures,
           (count(*) FILTER (failed) OVER ({_PRIOR_DAYS_FRAME}) + 1)
               / (rank() OVER (ORDER BY local_day) + 1) AS site_failure_share,
           (count(*) FILTER (failed) OVER today + 0.2::DOUBLE) / (count(*) OVER today + 2)
               AS day_failure_share
    FROM traits WINDOW today AS (PARTITION BY address, local_day)
)
SELECT seq, user_id, ts, ip, status, earlier_logins,
       ln((earlier_logins + 2) / (same_band + 2 * site_band_share)) AS hour_surprise,
       ln((earlier_logins + 2) / (same_address + 1)) AS address_surprise,
       2 * ln(day_failure_share * (earlier_logins + 2) / (failures + 2 * site_failure_share))
           AS outcome_surprise,
       hour_surprise + address_surprise + outcome_surprise AS score
FROM counted
"""
