"""Batch reconciliation reports over historical payments and receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, least, when

from shoptide.functions.time import local_day
from shoptide.operators.matching import as_of_join, pair_one_to_one, with_nearest_gap
from shoptide.operators.patterns import followed_within
from shoptide.operators.ranking import top_n
from shoptide.plans.orders.events import (
    PAYMENT_TIMEOUT,
    match_creates_to_payments,
    read_order_events,
)
from shoptide.plans.payments.records import (
    PAY_SIDE,
    MATCH_WAIT_SECONDS,
    read_records,
    to_match_rows,
)
from shoptide.sources.feeds import RECEIPT
from shoptide.sources.tables import has_value, read_log
from shoptide.workspace import materialize


def payment_reconciliation_backfill(
    spark: SparkSession, data_dir: str, *, wait: int = MATCH_WAIT_SECONDS
) -> DataFrame:
    """Match payments and receipts one-to-one, so that every record appears in exactly one row.

    In addition to the matched and unmatched kinds, 'replaced_pay' and 'replaced_receipt' mark
    pending records superseded by a newer record from the same side.
    """
    return to_match_rows(
        pair_one_to_one(read_records(spark, data_dir), ["pay_id"], wait)
    )


def payment_channel_health(
    spark: SparkSession, data_dir: str, *, wait: int = MATCH_WAIT_SECONDS
) -> DataFrame:
    """Compute the receipt match rate and mean lag per local day and provider.

    `replaced` counts receipts that were resent before a payment arrived. `mean_lag_seconds` is the
    mean time from a payment to its matched receipt, which exposes provider clock drift.
    """
    match_rows = payment_reconciliation_backfill(spark, data_dir, wait=wait)
    receipts = match_rows.where("receipt_seq IS NOT NULL").withColumnRenamed(
        "receipt_ts", "ts"
    )
    return receipts.groupBy(local_day(), "pay_channel").agg(
        count("*").alias("receipts"),
        count("pay_seq").alias("matched"),
        expr("count_if(kind = 'replaced_receipt') AS replaced"),
        expr("count(pay_seq) / count(*) AS matched_share"),
        expr("avg(ts - pay_ts) AS mean_lag_seconds"),
    )


def reconciliation_breaks(
    spark: SparkSession, data_dir: str, *, wait: int = MATCH_WAIT_SECONDS
) -> DataFrame:
    """Return records whose counterpart is missing or over `wait` seconds away, with the reason."""
    reason = (
        when(col("gap_seconds").isNull(), "missing")
        .when(col("gap_seconds") < 0, "counterpart_earlier")
        .otherwise("counterpart_later")
    )
    side = when(col("side") == PAY_SIDE, "pay").otherwise("receipt")
    return (
        with_nearest_gap(read_records(spark, data_dir), ["pay_id"])
        .where(f"gap_seconds IS NULL OR abs(gap_seconds) > {wait}")
        .select(
            side.alias("side"),
            "seq",
            "pay_id",
            "ts",
            "gap_seconds",
            reason.alias("reason"),
        )
    )


def order_settlement(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = PAYMENT_TIMEOUT,
    wait: int = MATCH_WAIT_SECONDS,
) -> DataFrame:
    """Join each created order to its payment and that payment's nearest receipt.

    `state` is the settlement status: 'timeout', 'no_receipt' or 'settled'. Ties between equally
    near receipts are broken by earliest arrival.
    """
    orders = materialize(
        match_creates_to_payments(read_order_events(spark, data_dir), "pay_id")
        .withColumn("payment", when(followed_within(limit), col("follower")))
        .selectExpr(
            "seq", "order_id", "ts AS created_ts", "payment.pay_id", "payment.ts"
        )
    )
    receipts = read_log(spark, data_dir, RECEIPT, "pay_id", "ts")
    deduped_receipts = top_n(receipts, ["pay_id", "ts"], ["seq"], 1).drop("rank_no")

    has_pay_id = has_value(orders, "pay_id")
    joined = as_of_join(
        orders.where(has_pay_id), deduped_receipts, ["pay_id"], look_ahead=True
    )
    candidates = [
        when(
            expr(f"abs({receipt_col}.ts - ts) <= {wait}"),
            expr(
                f"struct(abs({receipt_col}.ts - ts) AS gap, {receipt_col}.seq, {receipt_col} AS receipt)"
            ),
        )
        for receipt_col in ("earlier", "later")
    ]
    paid_orders = joined.select(
        *orders.columns, least(*candidates)["receipt"].alias("receipt")
    )
    return paid_orders.unionByName(
        orders.where(~has_pay_id), allowMissingColumns=True
    ).selectExpr(
        "seq AS create_seq",
        "order_id",
        "created_ts",
        "pay_id",
        "ts AS paid_ts",
        "receipt.pay_channel",
        "receipt.ts AS receipt_ts",
        """CASE WHEN ts IS NULL THEN 'timeout' WHEN receipt IS NULL THEN 'no_receipt'
                ELSE 'settled' END AS state""",
    )
