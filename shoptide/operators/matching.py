"""Temporal joins that match records from two feeds by key and time proximity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from shoptide.functions.time import floor_to
from shoptide.operators.skew import salted_join
from shoptide.operators.timeline import Timeline, max_aggregate, min_aggregate
from shoptide.workspace import materialize

_BY_TIME_AND_SIDE = ("ts", "side", "seq")


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, look_ahead: bool = False
) -> DataFrame:
    """Join each left row to the latest right row at or before its `ts`, as the struct `earlier`.

    With `look_ahead`, also add `later`, the first right row after its `ts`. Both sides must have
    the `keys`, `ts` and `seq`. They are unioned into one ordered timeline to avoid join fan-out.
    """
    value_cols = [name for name in right.columns if name not in (*keys, "ts", "seq")]
    candidates = right.select(
        *keys,
        "ts",
        "seq",
        lit(0).alias("side"),
        struct("ts", "seq", *value_cols).alias("other"),
    )
    merged = left.withColumn("side", lit(1)).unionByName(
        candidates, allowMissingColumns=True
    )
    timeline = Timeline.of(materialize(merged), keys, _BY_TIME_AND_SIDE)
    timeline = timeline.before(earlier=max_aggregate(col("other")))
    if look_ahead:
        timeline = timeline.after(later=min_aggregate(col("other")))
    return timeline.rows.where("side = 1").drop("side", "other")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    tolerance: int,
) -> DataFrame:
    """Join rows with equal `keys` whose `time_cols` differ by at most `tolerance` seconds.

    The join key includes a time bucket, sized so that each left row maps to at most two buckets.
    Records with a hot key are therefore compared only with records that are close in time.
    """
    left_time, right_time = map(col, time_cols)
    width = 2 * tolerance + 1
    left_buckets = sequence(
        floor_to(left_time - tolerance, width),
        floor_to(left_time + tolerance, width),
        lit(width),
    )
    candidates = salted_join(
        left.withColumn("bucket", explode(left_buckets)),
        right.withColumn("bucket", floor_to(right_time, width)),
        [*keys, "bucket"],
    )
    return candidates.where(F.abs(left_time - right_time) <= tolerance).drop("bucket")


def with_nearest_gap(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `gap_seconds`, the signed offset to the nearest same-key record on the other `side`.

    `side` is 0 or 1. Ties resolve to the earlier record, and the gap is null if there is no match.
    """
    ts_by_side = [when(col("side") == side, col("ts")) for side in (0, 1)]
    timeline = (
        Timeline.of(records, keys, _BY_TIME_AND_SIDE)
        .before(
            last_0=max_aggregate(ts_by_side[0]), last_1=max_aggregate(ts_by_side[1])
        )
        .after(next_0=min_aggregate(ts_by_side[0]), next_1=min_aggregate(ts_by_side[1]))
    )
    previous_gap = expr("if(side = 0, last_1, last_0) - ts")
    next_gap = expr("if(side = 0, next_1, next_0) - ts")
    gap = when(next_gap < -previous_gap, next_gap).otherwise(
        coalesce(previous_gap, next_gap)
    )
    return timeline.rows.select(*records.columns, gap.alias("gap_seconds"))


def pair_one_to_one(records: DataFrame, keys: Sequence[str], timeout: int) -> DataFrame:
    """Match records from `side` 0 and 1 so that each is used at most once.

    Each key's records are ordered by `ts`, `side` and `seq`. A record matches the pending record
    from the other side, if any. Otherwise it stays pending for `timeout` seconds (inclusive),
    replacing any pending record from its own side. Each output row is a record with its status in
    `fate`: 'replaced', 'unmatched', or 'matched' with the pending record as the struct `partner`.

    No sequential scan is needed, because only the immediately preceding record can be pending.
    In a chain of alternating-side records, each within `timeout` of the last, the first matches
    the second, the third matches the fourth, and so on. A record therefore completes a pair when
    its side differs from that of the chain's first record.
    """
    value_cols = [name for name in records.columns if name not in keys]
    is_linked = expr(
        f"coalesce(previous_1.side != side AND ts - previous_1.ts <= {timeout}, false)"
    )
    timeline = (
        Timeline.of(records, keys, _BY_TIME_AND_SIDE)
        .neighbours(value_cols, back=1, ahead=1)
        .before(chain_start=max_aggregate(when(~is_linked, struct(*_BY_TIME_AND_SIDE))))
    )
    completes_pair = is_linked & expr("chain_start.side != side")
    status = (
        when(completes_pair, "matched")
        .when(expr(f"next_1 IS NULL OR next_1.ts - ts > {timeout}"), "unmatched")
        .when(expr("next_1.side = side"), "replaced")
    )
    partner = when(completes_pair, col("previous_1"))
    result = timeline.rows.select(
        *records.columns, status.alias("fate"), partner.alias("partner")
    )
    return result.where("fate IS NOT NULL")
