"""Batch reports on account attacks over historical data, including late-arriving logins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from shoptide.functions.time import MINUTE, local_day
from shoptide.operators.patterns import find_burst_events
from shoptide.operators.windows import (
    SPAN_COLUMNS,
    SlidingWindows,
    distinct_key_spans,
    sliding_totals,
    with_window_span,
)
from shoptide.plans.ads.clicks import blacklisted_ads, read_clicks
from shoptide.plans.logins.patterns import (
    FAILURE_WINDOW_SECONDS,
    FAILURE_THRESHOLD,
    IS_FAILURE,
    TAKEOVER_WINDOW_SECONDS,
    to_attempts,
    detect_failure_bursts,
    find_failure_runs,
    read_logins,
    detect_takeovers,
)
from shoptide.sources.tables import drop_incomplete_rows


def login_failure_alerts_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    failures: Sequence[int] = (FAILURE_THRESHOLD, 2),
    limits: Sequence[int] = (FAILURE_WINDOW_SECONDS, 2),
) -> DataFrame:
    """Detect consecutive failed logins per rule (default: 3 in 5 seconds and 2 in 2 seconds)."""
    rules = list(zip(failures, limits, strict=True))
    alerts = detect_failure_bursts(read_logins(spark, data_dir), rules)
    return alerts.select(
        "n_fail", "user_id", "first_seq", "last_seq", "first_ts", "last_ts"
    )


def login_takeover_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    failures: int = FAILURE_THRESHOLD,
    limit: int = TAKEOVER_WINDOW_SECONDS,
) -> DataFrame:
    """Return logins that succeed right after a run of failures, a sign of brute-force takeover."""
    return detect_takeovers(
        find_failure_runs(to_attempts(read_logins(spark, data_dir))), failures, limit
    )


def login_failure_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    failures: int = FAILURE_THRESHOLD,
    limit: int = FAILURE_WINDOW_SECONDS,
) -> DataFrame:
    """Merge failed-login alerts that share a login event into a single incident."""
    logins = read_logins(spark, data_dir)
    return (
        find_burst_events(logins, ["user_id"], expr(IS_FAILURE), failures, limit)
        .groupBy("user_id", "first_seq")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_if("ends_burst").alias("alerts"),
            count("*").alias("failures"),
            expr("count(DISTINCT nullif(ip, '')) AS distinct_ips"),
        )
    )


def login_ip_spraying(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = 10 * MINUTE,
    slide: int = MINUTE,
    accounts: int = 5,
) -> DataFrame:
    """Detect IPs with failed logins on many accounts in one window, which per-user alerts miss."""
    windows = SlidingWindows(length, slide)
    logins = drop_incomplete_rows(read_logins(spark, data_dir), "ip")
    failed_user_spans = distinct_key_spans(
        logins.where(IS_FAILURE), windows, ["ip", "user_id"]
    )
    spans = failed_user_spans.selectExpr(
        "ip", *SPAN_COLUMNS, "1 AS failed_users", "0 AS failures", "0 AS attempts"
    )
    spans = spans.union(
        with_window_span(logins, windows).selectExpr(
            "ip", *SPAN_COLUMNS, "0", f"if({IS_FAILURE}, 1, 0)", "1"
        )
    )
    totals = sliding_totals(
        spans, windows, ["ip"], ["failed_users", "failures", "attempts"]
    )
    return totals.where(col("failed_users") >= accounts)


def user_risk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily watchlist of users with click-fraud or failed-login alerts."""
    fraud = blacklisted_ads(read_clicks(spark, data_dir)).selectExpr(
        "user_id", "local_day", "true AS is_fraud"
    )
    alerts = detect_failure_bursts(read_logins(spark, data_dir)).withColumnRenamed(
        "last_ts", "ts"
    )
    flags = fraud.union(alerts.select("user_id", local_day(), lit(False)))
    earlier_flagged_days = (
        count("*").over(Window.partitionBy("user_id").orderBy("local_day")) - 1
    )
    return (
        flags.groupBy("user_id", "local_day")
        .agg(
            count_if("is_fraud").alias("blacklisted_ads"),
            count_if(~col("is_fraud")).alias("login_alerts"),
        )
        .withColumn("earlier_flagged_days", earlier_flagged_days)
    )
