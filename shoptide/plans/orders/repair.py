"""Reconciliation of published order outcomes with late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from shoptide.operators.skew import salted_join
from shoptide.operators.timeline import with_event_time_clock
from shoptide.plans.orders.events import (
    MAX_DELAY,
    PAYMENT_TIMEOUT,
    read_order_events,
    with_outcomes,
)
from shoptide.sinks.tables import append_new, rebalance
from shoptide.workspace import materialize, new_folder, scratch_space

_OUTCOME_COLUMNS = (
    "create_seq",
    "order_id",
    "outcome",
    "created_ts",
    "paid_ts",
    "timeout_ts",
)


def repair_late_orders(
    events: DataFrame,
    published: DataFrame,
    late_events: DataFrame,
    path: str,
    limit: int = PAYMENT_TIMEOUT,
) -> DataFrame:
    """Recompute the outcomes of orders with late events from their full history in `events`.

    `published` and `late_events` are outputs of `order_timeout_bounded_job` and are not modified.
    Appends a row to the table at `path` for each create that arrived late ('added') or whose
    result changed ('corrected'), skipping existing corrections, and returns that table.
    """
    affected_ids = materialize(late_events.select("order_id").distinct())
    affected_events = materialize(
        salted_join(events, affected_ids, ["order_id"], "left_semi")
    )
    old_outcomes = published.selectExpr(
        "create_seq", "outcome AS old_outcome", "paid_ts AS old_paid_ts"
    )
    late_flags = late_events.selectExpr("seq AS create_seq", "true AS was_late")
    has_changed = expr(
        "old_outcome IS NOT NULL AND old_paid_ts IS DISTINCT FROM paid_ts"
    )
    action = (
        when(col("was_late"), "added").when(has_changed, "corrected").alias("action")
    )
    corrections = (
        with_outcomes(affected_events, limit)
        .join(old_outcomes, "create_seq", "left")
        .join(late_flags, "create_seq", "left")
        .select(
            "create_seq",
            "order_id",
            "created_ts",
            action,
            "old_outcome",
            "old_paid_ts",
            "outcome",
            "paid_ts",
        )
        .where("action IS NOT NULL")
    )
    return append_new(rebalance(corrections), path, ["create_seq", "paid_ts"])


def order_timeout_late_repair(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    limit: int = PAYMENT_TIMEOUT,
    max_delay: int = MAX_DELAY,
) -> DataFrame:
    """Publish outcomes from on-time order events and return the corrections for late ones.

    Writes outcomes to the `decisions` table, events more than `max_delay` seconds late to `late`,
    and the result to `corrections`. Reruns are idempotent.
    """
    output = output or new_folder(spark, "order-repairs")
    with scratch_space(spark):
        events = read_order_events(spark, data_dir)
        is_late = coalesce(col("ts") < col("clock_ts") - max_delay, lit(False))
        flagged_events = materialize(
            with_event_time_clock(events).select(
                *events.columns, is_late.alias("is_late")
            )
        )
        late_events = append_new(
            flagged_events.where("is_late").drop("is_late"), f"{output}/late", ["seq"]
        )
        outcomes = with_outcomes(flagged_events.where("NOT is_late"), limit).select(
            *_OUTCOME_COLUMNS
        )
        published = append_new(outcomes, f"{output}/decisions", ["create_seq"])
        return repair_late_orders(
            events, published, late_events, f"{output}/corrections", limit
        )
