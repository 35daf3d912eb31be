"""Hourly metrics and alerts across all feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from shoptide.frames import union_by_name
from shoptide.functions.time import hour_end_ms, format_utc
from shoptide.operators.patterns import followed_within
from shoptide.plans.ads.clicks import (
    DAILY_CLICK_LIMIT,
    get_accepted_clicks,
    read_clicks,
)
from shoptide.plans.logins.patterns import detect_failure_bursts, read_logins
from shoptide.plans.orders.events import (
    PAYMENT_TIMEOUT,
    match_creates_to_payments,
    read_order_events,
)
from shoptide.sinks.tables import replace_table
from shoptide.sources.feeds import AD_CLICK, BEHAVIOR, LOGIN, ORDER
from shoptide.sources.tables import IS_VIEW, read_log
from shoptide.workspace import new_folder


def operations_hourly_overview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate traffic, accepted ad clicks, failed logins, orders and timeouts by hour.

    Overwrites the `overview` table with one row for each hour in which any feed has a record.
    Timeouts are attributed to the hour in which the order was created.
    """

    def aggregate_hourly(df: DataFrame, **metric_exprs: str) -> DataFrame:
        agg_cols = [F.expr(expr).alias(name) for name, expr in metric_exprs.items()]
        return df.groupBy(hour_end_ms()).agg(*agg_cols)

    behavior, clicks, logins, orders = (
        read_log(spark, data_dir, feed, "ts")
        for feed in (BEHAVIOR, AD_CLICK, LOGIN, ORDER)
    )
    creates = match_creates_to_payments(read_order_events(spark, data_dir))
    hourly_dfs = [
        aggregate_hourly(
            behavior,
            views=f"count_if({IS_VIEW})",
            visitors=f"count(DISTINCT if({IS_VIEW}, user_id, NULL))",
        ),
        aggregate_hourly(
            get_accepted_clicks(read_clicks(spark, data_dir)),
            accepted_clicks="count(*)",
        ),
        aggregate_hourly(logins, failed_logins="count_if(status = 'fail')"),
        aggregate_hourly(
            creates.withColumn("is_paid", followed_within(PAYMENT_TIMEOUT)),
            created_orders="count(*)",
            timed_out_orders="count_if(NOT is_paid)",
        ),
        clicks.select(hour_end_ms()).union(orders.select(hour_end_ms())),
    ]
    metrics = union_by_name(hourly_dfs)
    sum_cols = [
        F.sum(name).alias(name) for name in metrics.columns if name != "window_end_ms"
    ]
    overview = metrics.groupBy("window_end_ms").agg(*sum_cols).fillna(0)
    return replace_table(
        overview, f"{output or new_folder(spark, 'operations')}/overview"
    )


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return login-failure, click-fraud and order-timeout alert messages for the on-call team.

    `subject` is the user or order ID, `seq` identifies the triggering record, and `alert_ts` is
    the event time at which the alert fired.
    """

    def select_alert_columns(
        df: DataFrame, kind: str, subject_col: str, message: Column
    ) -> DataFrame:
        return df.select(
            lit(kind).alias("kind"),
            "seq",
            col(subject_col).alias("subject"),
            col("ts").alias("alert_ts"),
            message.alias("message"),
        )

    failure_bursts = detect_failure_bursts(
        read_logins(spark, data_dir)
    ).withColumnsRenamed({"last_seq": "seq", "last_ts": "ts"})
    fraud_clicks = get_accepted_clicks(
        read_clicks(spark, data_dir), DAILY_CLICK_LIMIT + 1
    ).where(col("rank_no") > DAILY_CLICK_LIMIT)
    timeouts = (
        match_creates_to_payments(read_order_events(spark, data_dir))
        .where(~followed_within(PAYMENT_TIMEOUT))
        .withColumn("ts", col("ts") + PAYMENT_TIMEOUT)
    )
    start_time = format_utc(col("first_ts"))
    alert_time = format_utc(col("ts"))
    login_message = format_string(
        "%s failed logins in a row from %s to %s UTC", "n_fail", start_time, alert_time
    )
    fraud_message = format_string(
        "clicked ad %s %s times in one day", "ad_id", "rank_no"
    )
    timeout_message = format_string("not paid by %s UTC", alert_time)
    return (
        select_alert_columns(failure_bursts, "login_failures", "user_id", login_message)
        .union(
            select_alert_columns(fraud_clicks, "click_fraud", "user_id", fraud_message)
        )
        .union(
            select_alert_columns(timeouts, "order_timeout", "order_id", timeout_message)
        )
    )
