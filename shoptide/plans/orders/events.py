"""Helpers for reading order events and matching orders to payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from shoptide.functions.time import MINUTE
from shoptide.operators.patterns import match_followed_by, followed_within
from shoptide.sources.feeds import ORDER
from shoptide.sources.tables import read_log

PAYMENT_TIMEOUT = 15 * MINUTE
MAX_DELAY = MINUTE

IS_CREATE = "status = 'create'"
IS_PAY = "status = 'pay'"


def read_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored order events, dropping rows without an order ID or timestamp."""
    return read_log(spark, data_dir, ORDER, "order_id", "ts")


def match_creates_to_payments(events: DataFrame, *extra_cols: str) -> DataFrame:
    """Match each 'create' to its order's next 'pay' event (`follower`), with no time limit."""
    return match_followed_by(
        events, ["order_id"], expr(IS_CREATE), expr(IS_PAY), extra_cols
    )


def with_outcomes(events: DataFrame, timeout_seconds: int) -> DataFrame:
    """Return each 'create' with its outcome: paid in under `timeout_seconds`, or timed out."""
    is_paid = followed_within(timeout_seconds)
    return match_creates_to_payments(events).select(
        *events.columns,
        col("seq").alias("create_seq"),
        col("ts").alias("created_ts"),
        when(is_paid, "pay").otherwise("timeout").alias("outcome"),
        when(is_paid, col("follower.ts")).alias("paid_ts"),
        when(~is_paid, col("ts") + timeout_seconds).alias("timeout_ts"),
    )
