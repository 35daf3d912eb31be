"""Streaming jobs that match orders to payments and detect timeouts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptide.functions.time import DAY, MAX_EPOCH_SECONDS
from shoptide.plans.orders.events import (
    IS_CREATE,
    IS_PAY,
    MAX_DELAY,
    PAYMENT_TIMEOUT,
    with_outcomes,
)
from shoptide.sources.feeds import ORDER
from shoptide.streaming import Source, StreamJob
from shoptide.streaming.event_order import Patience, process_in_event_order
from shoptide.streaming.replay import Replay
from shoptide.streaming.steps import Step
from shoptide.workspace import new_folder

OUTCOME_SCHEMA = (
    "create_seq bigint, order_id string, outcome string, created_ts bigint, paid_ts bigint, "
    "timeout_ts bigint"
)


def order_timeout_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    limit: int = PAYMENT_TIMEOUT,
    max_delay: int | None = None,
    max_jump: int = DAY,
) -> StreamJob:
    """Append each created order once, to either the `paid` or the `timed_out` table.

    An order is paid if a payment follows in less than `limit` seconds. Events are buffered for
    `max_delay` seconds for reordering, or until the end of the stream if it is None. An event more
    than `max_jump` seconds ahead of the others stays buffered and does not advance the watermark.
    """
    job = StreamJob(spark, output)
    events = read_order_feed(job, source, ["status"], wanted=f"{IS_CREATE} OR {IS_PAY}")
    return _publish_outcomes(job, events, limit, Patience(max_delay, max_jump))


def order_timeout_bounded_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    limit: int = PAYMENT_TIMEOUT,
    max_delay: int = MAX_DELAY,
) -> StreamJob:
    """Resolve orders on an unbounded stream, with results independent of batching and restarts.

    Events more than `max_delay` seconds behind any earlier arrival go unchanged to the `late`
    table. Orders are appended to `paid` or `timed_out` once no on-time event can change them, and
    only pending orders are kept in state. Use `repair_late_orders` to reconcile late events.
    """
    job = StreamJob(spark, output)
    return _publish_outcomes(
        job, read_order_feed(job, source), limit, Patience.strict(max_delay)
    )


def read_order_feed(
    job: StreamJob,
    source: Source,
    extra_cols: Sequence[str] = ("status", "pay_id"),
    wanted: str = "true",
) -> dict[str, DataFrame]:
    """Read the stream of order events that have an order ID and a timestamp."""
    required_cols = ["order_id", "ts"]
    events = job.intake(
        source,
        ORDER,
        required_cols,
        keeps=extra_cols,
        wanted=wanted,
        furthest=MAX_EPOCH_SECONDS,
    )
    return {"orders": events}


def resolve_order_outcomes(step: Step, limit: int) -> DataFrame:
    """Return the orders resolved in this step with their outcomes, and keep the rest in state."""
    orders = step.cache(with_outcomes(step.with_carried(step.rows), limit))
    step.carry(orders.where(f"timeout_ts > {step.until}").select(step.rows.columns))
    return orders.where(f"outcome = 'pay' OR timeout_ts <= {step.until}")


def _publish_outcomes(
    job: StreamJob, events: dict[str, DataFrame], limit: int, watermark_policy: Patience
) -> StreamJob:
    paid_table = job.log_table("paid", OUTCOME_SCHEMA)
    timed_out_table = job.log_table("timed_out", OUTCOME_SCHEMA)

    def process_step(step: Step) -> None:
        outcomes = resolve_order_outcomes(step, limit)
        step.append(paid_table, outcomes.where("outcome = 'pay'"))
        step.append(timed_out_table, outcomes.where("outcome = 'timeout'"))

    return process_in_event_order(job, events, process_step, watermark_policy)


def order_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order log through `order_timeout_job` and return paid and timed-out orders."""
    replay = Replay(spark, data_dir, ORDER)
    job = order_timeout_job(spark, *replay.sources, new_folder(spark, "order-timeouts"))
    return replay.through(job).read("paid", "timed_out")


def order_timeout_bounded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order log through `order_timeout_bounded_job`; return outcomes and late events."""
    replay = Replay(spark, data_dir, ORDER)
    job = order_timeout_bounded_job(
        spark, *replay.sources, new_folder(spark, "order-timeouts")
    )
    outcomes = replay.through(job).read("paid", "timed_out")
    creates = outcomes.selectExpr(
        "create_seq AS seq",
        "order_id",
        "'create' AS status",
        "created_ts AS ts",
        "outcome",
        "paid_ts",
        "timeout_ts",
    )
    late_events = job.read("late").selectExpr(
        "seq", "order_id", "status", "ts", "'late' AS outcome"
    )
    return creates.unionByName(late_events, allowMissingColumns=True)
