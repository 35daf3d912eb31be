"""Streaming reconciliation of payments and receipts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from shoptide.functions.time import DAY, MAX_EPOCH_SECONDS
from shoptide.operators.matching import pair_one_to_one, with_nearest_gap
from shoptide.plans.orders.events import IS_PAY, MAX_DELAY
from shoptide.plans.payments.records import (
    MATCH_SCHEMA,
    PAY_SIDE,
    RECEIPT_SIDE,
    MATCH_WAIT_SECONDS,
    match_all_pairs,
    to_match_rows,
)
from shoptide.sources.feeds import ORDER, RECEIPT
from shoptide.streaming import Source, StreamJob
from shoptide.streaming.event_order import Patience, process_in_event_order
from shoptide.streaming.replay import Replay
from shoptide.streaming.steps import Step
from shoptide.workspace import new_folder

MATCH_KINDS = ("matched", "unmatched_pay", "unmatched_receipt")


def payment_reconciliation_job(
    spark: SparkSession,
    orders: Source,
    receipts: Source,
    output: str,
    *,
    wait: int = MATCH_WAIT_SECONDS,
    max_delay: int | None = None,
    max_jump: int = DAY,
    max_idle: int = DAY,
) -> StreamJob:
    """Match payments one-to-one with receipts within `wait` seconds.

    Appends to the `matched`, `unmatched_pay` and `unmatched_receipt` tables. A pending record
    superseded by a newer one from the same side is treated as a duplicate and not emitted. Records
    are finalized once both feeds are `max_delay` seconds past them, or at end of input if
    `max_delay` is None. This watermark ignores records more than `max_jump` seconds ahead and
    feeds more than `max_idle` seconds behind.
    """
    watermark_policy = Patience(max_delay, max_jump, max_idle)
    return _reconcile(
        StreamJob(spark, output), orders, receipts, wait, watermark_policy
    )


def payment_reconciliation_bounded_job(
    spark: SparkSession,
    orders: Source,
    receipts: Source,
    output: str,
    *,
    wait: int = MATCH_WAIT_SECONDS,
    max_delay: int = MAX_DELAY,
) -> StreamJob:
    """Reconcile unbounded streams, with results independent of batching, restarts and feed rates.

    A record more than `max_delay` seconds behind an earlier record in the same feed is written
    unchanged to the `late` table. The rest are matched as in `payment_reconciliation_job` once
    both feeds are `max_delay` seconds past them. Only pending records are kept in state.
    """
    return _reconcile(
        StreamJob(spark, output), orders, receipts, wait, Patience.strict(max_delay)
    )


def _reconcile(
    job: StreamJob,
    orders: Source,
    receipts: Source,
    wait: int,
    watermark_policy: Patience,
) -> StreamJob:
    publish = _make_publisher_by_kind(job)

    def process_step(step: Step) -> None:
        records = step.with_carried(_to_records(step.rows))
        is_pending = expr(f"fate = 'unmatched' AND ts + {wait} >= {step.until}")
        match_results = step.cache(pair_one_to_one(records, ["pay_id"], wait))
        publish(step, to_match_rows(match_results.where(~is_pending)))
        step.carry(match_results.where(is_pending).select(records.columns))

    return process_in_event_order(
        job, _read_payment_feeds(job, orders, receipts), process_step, watermark_policy
    )


def payment_receipt_join_job(
    spark: SparkSession,
    orders: Source,
    receipts: Source,
    output: str,
    *,
    wait: int = MATCH_WAIT_SECONDS,
    max_delay: int | None = None,
    max_jump: int = DAY,
    max_idle: int = DAY,
) -> StreamJob:
    """Interval join payments to all receipts with the same `pay_id` at most `wait` seconds apart.

    Appends joined pairs to the `matched` table, and unmatched records to `unmatched_pay` and
    `unmatched_receipt`. Records are buffered as in `payment_reconciliation_job`.
    """
    job = StreamJob(spark, output)
    publish = _make_publisher_by_kind(job)

    def process_step(step: Step) -> None:
        records = step.with_carried(_to_records(step.rows))
        matched = match_all_pairs(records, wait).withColumn("fate", lit("matched"))
        unmatched = (
            with_nearest_gap(records, ["pay_id"])
            .where(f"gap_seconds IS NULL OR abs(gap_seconds) > {wait}")
            .withColumn("fate", lit("unmatched"))
        )
        should_emit = col("ts").between(step.since - wait, step.until - wait - 1)
        match_results = matched.unionByName(unmatched, allowMissingColumns=True).where(
            should_emit
        )
        publish(step, step.cache(to_match_rows(match_results)))
        step.carry(records.where(col("ts") >= step.until - 2 * wait))

    watermark_policy = Patience(max_delay, max_jump, max_idle)
    return process_in_event_order(
        job, _read_payment_feeds(job, orders, receipts), process_step, watermark_policy
    )


def _read_payment_feeds(
    job: StreamJob, orders: Source, receipts: Source
) -> dict[str, DataFrame]:
    read_feed = partial(job.intake, needs=["pay_id", "ts"], furthest=MAX_EPOCH_SECONDS)
    return {
        "pays": read_feed(orders, ORDER, keeps=["order_id", "status"], wanted=IS_PAY),
        "receipts": read_feed(receipts, RECEIPT, keeps=["pay_channel"]),
    }


def _to_records(events: DataFrame) -> DataFrame:
    side_sql = f"if(feed = 'pays', {PAY_SIDE}, {RECEIPT_SIDE}) AS side"
    return events.selectExpr(
        "pay_id", side_sql, "seq", "ts", "coalesce(order_id, pay_channel) AS detail"
    )


def _make_publisher_by_kind(job: StreamJob) -> Callable[[Step, DataFrame], None]:
    tables = {kind: job.log_table(kind, MATCH_SCHEMA) for kind in MATCH_KINDS}

    def publish(step: Step, match_rows: DataFrame) -> None:
        for kind, table in tables.items():
            step.append(table, match_rows.where(col("kind") == kind))

    return publish


def payment_reconciliation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay order and receipt logs through `payment_reconciliation_job` and return all outputs."""
    replay = Replay(spark, data_dir, ORDER, RECEIPT)
    job = payment_reconciliation_job(
        spark, *replay.sources, new_folder(spark, "reconciliation")
    )
    return replay.through(job).read(*MATCH_KINDS)


def payment_reconciliation_bounded_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return all replay outputs of `payment_reconciliation_bounded_job`, including late records."""
    replay = Replay(spark, data_dir, ORDER, RECEIPT)
    output = new_folder(spark, "reconciliation")
    job = replay.through(
        payment_reconciliation_bounded_job(spark, *replay.sources, output)
    )
    null_partner = lit(None).cast("struct<seq: bigint, detail: string, ts: bigint>")
    late_records = _to_records(job.read("late")).withColumns(
        {"fate": lit("late"), "partner": null_partner}
    )
    return job.read(*MATCH_KINDS).unionByName(to_match_rows(late_records))


def payment_receipt_interval_join_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Replay order and receipt logs through `payment_receipt_join_job` and return all outputs."""
    replay = Replay(spark, data_dir, ORDER, RECEIPT)
    job = payment_receipt_join_job(
        spark, *replay.sources, new_folder(spark, "payment-join")
    )
    return replay.through(job).read(*MATCH_KINDS)
