"""Common record schema and matching helpers for shop payments and provider receipts.

Each record has `pay_id`, `side`, `seq`, `ts` and `detail`. `detail` holds the order ID for a
payment, or the payment channel for a receipt.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from shoptide.operators.matching import interval_join
from shoptide.plans.orders.events import IS_PAY
from shoptide.sources.feeds import ORDER, RECEIPT
from shoptide.sources.tables import read_log

MATCH_WAIT_SECONDS = 5
PAY_SIDE, RECEIPT_SIDE = 0, 1

MATCH_SCHEMA = (
    "kind string, pay_id string, pay_seq bigint, order_id string, pay_ts bigint, "
    "receipt_seq bigint, pay_channel string, receipt_ts bigint"
)


def to_pay_records(payments: DataFrame) -> DataFrame:
    """Convert payments to the common record schema."""
    return payments.withColumnRenamed("order_id", "detail").withColumn(
        "side", lit(PAY_SIDE)
    )


def to_receipt_records(receipts: DataFrame) -> DataFrame:
    """Convert receipts to the common record schema."""
    renamed = receipts.withColumnRenamed("pay_channel", "detail")
    return renamed.withColumn("side", lit(RECEIPT_SIDE))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored payments and receipts that have a payment ID and a timestamp."""
    payments = (
        read_log(spark, data_dir, ORDER, "pay_id", "ts").where(IS_PAY).drop("status")
    )
    receipts = read_log(spark, data_dir, RECEIPT, "pay_id", "ts")
    return to_pay_records(payments).unionByName(to_receipt_records(receipts))


def match_all_pairs(records: DataFrame, tolerance: int) -> DataFrame:
    """Join each payment on `pay_id` to every receipt within `tolerance` seconds, as `partner`."""
    receipts = records.where(col("side") == RECEIPT_SIDE).select(
        "pay_id", struct("seq", "detail", "ts").alias("partner")
    )
    payments = records.where(col("side") == PAY_SIDE)
    return interval_join(
        payments, receipts, ["pay_id"], ("ts", "partner.ts"), tolerance
    )


def to_match_rows(match_results: DataFrame) -> DataFrame:
    """Convert records with a match status (`fate`) and a `partner` to `MATCH_SCHEMA`."""
    record_struct = "struct(seq, detail, ts)"
    partner_struct = "struct(partner.seq, partner.detail, partner.ts)"
    is_payment = f"side = {PAY_SIDE}"
    return match_results.selectExpr(
        f"if(fate = 'matched', fate, fate || if({is_payment}, '_pay', '_receipt')) AS kind",
        "pay_id",
        f"if({is_payment}, {record_struct}, {partner_struct}) AS pay",
        f"if({is_payment}, {partner_struct}, {record_struct}) AS receipt",
    ).selectExpr(
        "kind",
        "pay_id",
        "pay.seq AS pay_seq",
        "pay.detail AS order_id",
        "pay.ts AS pay_ts",
        "receipt.seq AS receipt_seq",
        "receipt.detail AS pay_channel",
        "receipt.ts AS receipt_ts",
    )
