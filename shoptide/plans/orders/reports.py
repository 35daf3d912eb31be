"""Batch reports on historical orders and payments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
)

from shoptide.functions.time import MINUTE, local_day
from shoptide.operators.patterns import followed_within
from shoptide.operators.skew import salted_join
from shoptide.operators.windows import SlidingWindows
from shoptide.plans.orders.events import (
    IS_CREATE,
    IS_PAY,
    PAYMENT_TIMEOUT,
    match_creates_to_payments,
    read_order_events,
)
from shoptide.sources.tables import drop_incomplete_rows

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def order_timeout_backfill(
    spark: SparkSession, data_dir: str, *, limit: int = PAYMENT_TIMEOUT
) -> DataFrame:
    """Classify each created order as paid or timed out, and report payments past the timeout."""
    return match_creates_to_payments(read_order_events(spark, data_dir)).select(
        col("seq").alias("create_seq"),
        "order_id",
        col("ts").alias("created_ts"),
        col("follower.ts").alias("next_pay_ts"),
        expr("follower.ts - ts AS wait_seconds"),
        when(followed_within(limit), "pay").otherwise("timeout").alias("outcome"),
    )


def open_orders_backlog(
    spark: SparkSession, data_dir: str, *, limit: int = PAYMENT_TIMEOUT
) -> DataFrame:
    """Count orders awaiting payment for each minute in which an order opens or closes.

    An order stays open for at most `limit` seconds, so identical intervals are aggregated and
    exploded into the few minutes they cover. This avoids a running total over the whole history.
    """
    minute_windows = SlidingWindows(MINUTE, MINUTE)
    is_paid = followed_within(limit)
    closed_ts = when(is_paid, col("follower.ts")).otherwise(col("ts") + limit)
    interval_counts = (
        match_creates_to_payments(read_order_events(spark, data_dir))
        .groupBy(
            minute_windows.first_end(col("ts")).alias("opens"),
            minute_windows.first_end(closed_ts).alias("closes"),
            is_paid.alias("is_paid"),
        )
        .agg(count("*").alias("orders"))
    )
    return (
        interval_counts.withColumn(
            "minute", explode(sequence("opens", "closes", lit(MINUTE)))
        )
        .groupBy(expr("minute * 1000 AS window_end_ms"))
        .agg(
            expr("sum(if(minute = opens, orders, 0)) AS opened"),
            expr("sum(if(minute = closes AND is_paid, orders, 0)) AS paid"),
            expr("sum(if(minute = closes AND NOT is_paid, orders, 0)) AS timed_out"),
            expr("sum(if(minute < closes, orders, 0)) AS waiting"),
        )
        .where("opened + paid + timed_out > 0")
    )


def payment_delay_quantiles(
    spark: SparkSession, data_dir: str, *, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute approximate daily percentiles of order-to-payment delay, to tune the timeout."""
    delays = percentile_approx(
        expr("follower.ts - ts"),
        [pct / 100 for pct in percentiles],
        _PERCENTILE_ACCURACY,
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)), "delays"))
    return (
        match_creates_to_payments(read_order_events(spark, data_dir))
        .where("follower IS NOT NULL")
        .groupBy(local_day())
        .agg(delays.alias("delays"), count("*").alias("paid_orders"))
        .select("local_day", quantiles.alias("pct", "delay_seconds"), "paid_orders")
    )


def order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders paid without a create, created or paid repeatedly, or sharing a payment ID.

    Timestamps and payment IDs are deduplicated, so redelivered records are not flagged.
    """
    events = read_order_events(spark, data_dir)
    payments = drop_incomplete_rows(events.where(IS_PAY), "pay_id").select(
        "order_id", "pay_id", "seq"
    )
    shared_pay_ids = (
        payments.groupBy("pay_id")
        .agg((F.min("order_id") < F.max("order_id")).alias("is_shared"))
        .where("is_shared")
    )
    flagged_payments = salted_join(payments, shared_pay_ids, ["pay_id"], "left").drop(
        "seq"
    )
    event_times = events.where(f"{IS_CREATE} OR {IS_PAY}").select(
        "order_id", "status", "ts"
    )
    counts_per_order = (
        event_times.unionByName(flagged_payments, allowMissingColumns=True)
        .distinct()
        .groupBy("order_id")
        .agg(
            expr(f"count_if({IS_CREATE}) AS creates"),
            expr(f"count_if({IS_PAY}) AS pays"),
            count("pay_id").alias("pay_ids"),
            count_if("is_shared").alias("shared_ids"),
        )
    )
    anomaly_counts = counts_per_order.selectExpr(
        "order_id",
        "if(creates = 0, pays, 0) AS pay_without_create",
        "if(creates > 1, creates, 0) AS created_again",
        "if(pay_ids > 1, pay_ids, 0) AS paid_again",
        "shared_ids AS shared_pay_id",
    )
    return anomaly_counts.unpivot("order_id", None, "anomaly", "cnt").where("cnt > 0")
