"""Pattern matching over per-key event sequences, ordered by `ts` and then `seq`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from shoptide.operators.skew import salted_join
from shoptide.operators.timeline import Timeline, max_aggregate, min_aggregate


def match_followed_by(
    events: DataFrame,
    keys: Sequence[str],
    is_start: Column,
    is_end: Column,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Match each `is_start` event to the next `is_end` event with the same key.

    The match is added as `follower`, a struct of `ts`, `seq` and `extra_cols`, or null if there is
    none. Several start events can match the same end event, and intervening events are ignored.
    """
    follower = min_aggregate(when(is_end, struct("ts", "seq", *extra_cols)))
    timeline = Timeline.of(events.where(is_start | is_end), keys)
    return timeline.after(follower=follower).rows.where(is_start)


def followed_within(window_seconds: int) -> Column:
    """Check whether a `match_followed_by` row has a `follower` less than `window_seconds` later."""
    return coalesce(col("follower.ts") - col("ts") < window_seconds, lit(False))


def find_bursts(
    events: DataFrame,
    keys: Sequence[str],
    condition: Column,
    rules: Sequence[tuple[int, int]],
) -> DataFrame:
    """Find all bursts for each `(size, window_seconds)` rule.

    A burst is `size` consecutive events that satisfy `condition` and span less than
    `window_seconds`. Any non-matching event for the key breaks a burst, and overlapping bursts are
    all returned. The result has the `keys`, `size`, `first_seq`, `last_seq`, `first_ts` and
    `last_ts`.
    """
    if min(size for size, _ in rules) < 1:
        raise ValueError("A burst needs at least one event.")
    max_offset = max(size for size, _ in rules) - 1
    burst_structs = [
        when(
            _is_burst(1 - size, 0, window_seconds),
            struct(
                lit(size).alias("size"),
                col(_neighbour_column_name(1 - size)).alias("first"),
            ),
        )
        for size, window_seconds in rules
    ]
    return (
        _with_neighbours(events, keys, condition, max_offset, 0)
        .rows.select(*keys, "seq", "ts", inline(array(*burst_structs)))
        .where("size IS NOT NULL")
        .selectExpr(
            *keys,
            "size",
            "first.seq AS first_seq",
            "seq AS last_seq",
            "first.ts AS first_ts",
            "ts AS last_ts",
        )
    )


def find_burst_events(
    events: DataFrame,
    keys: Sequence[str],
    condition: Column,
    size: int,
    window_seconds: int,
) -> DataFrame:
    """Return the events that belong to a burst, each with the `first_seq` of its episode.

    An episode is a chain of overlapping bursts; adjacent bursts that share no event stay separate.
    `ends_burst` indicates whether the event is the last of any burst.
    """
    max_offset = size - 1
    burst_flags = [
        _is_burst(offset - max_offset, offset, window_seconds) for offset in range(size)
    ]
    in_burst = array_contains(array(*burst_flags), True)
    continues_episode = array_contains(array(lit(False), *burst_flags[:-1]), True)
    burst_events = (
        _with_neighbours(events, keys, condition, max_offset, max_offset)
        .where(in_burst)
        .with_columns(
            opening=when(~continues_episode, struct("ts", "seq")),
            ends_burst=burst_flags[0],
        )
        .before(opened=max_aggregate(col("opening")))
    )
    first_seq = coalesce("opening.seq", "opened.seq").alias("first_seq")
    return burst_events.rows.select(*events.columns, first_seq, "ends_burst")


def label_runs(events: DataFrame, keys: Sequence[str], condition: Column) -> DataFrame:
    """Add `run`, a per-key ID shared by consecutive matching events and the event that ends them.

    The ID is the `seq` of the latest preceding non-matching event, or null if there is none.
    """
    run_boundary = when(~coalesce(condition, lit(False)), struct("ts", "seq"))
    labelled = Timeline.of(events, keys).before(run=max_aggregate(run_boundary)).rows
    return labelled.withColumn("run", col("run.seq"))


def compute_funnel(
    events: DataFrame, keys: Sequence[str], steps: Sequence[Column], window_seconds: int
) -> DataFrame:
    """Return one row per key and funnel step reached, with `step_no` starting at 1.

    Step 1 is the key's first event that satisfies the first condition. Each later step is the
    first event after the previous step that satisfies its own condition and occurs less than
    `window_seconds` after step 1.
    """
    with_position = events.withColumn("place", struct("ts", "seq"))
    reached = (
        with_position.where(steps[0])
        .groupBy(*keys)
        .agg(F.min("place").alias("reached_at"))
    )
    reached = reached.withColumn("deadline", col("reached_at.ts") + window_seconds)
    funnel = reached.select(*keys, lit(1).alias("step_no"))
    for step_no, step in enumerate(steps[1:], start=2):
        reached = (
            salted_join(with_position.where(step).select(*keys, "place"), reached, keys)
            .where("place > reached_at AND place.ts < deadline")
            .groupBy(*keys, "deadline")
            .agg(F.min("place").alias("reached_at"))
        )
        funnel = funnel.union(reached.select(*keys, lit(step_no)))
    return funnel


def _with_neighbours(
    events: DataFrame,
    keys: Sequence[str],
    condition: Column,
    preceding: int,
    following: int,
) -> Timeline:
    columns = ["ts", "seq", "is_match"]
    timeline = Timeline.of(events.withColumn("is_match", condition), keys)
    matched = timeline.neighbours(columns, preceding, following).where(col("is_match"))
    return matched.with_columns(itself=struct(*columns))


def _neighbour_column_name(offset: int) -> str:
    if offset == 0:
        return "itself"
    return f"previous_{-offset}" if offset < 0 else f"next_{offset}"


def _is_burst(start: int, end: int, window_seconds: int) -> Column:
    """Check whether the events at row offsets `start` to `end` (inclusive) form a burst."""
    conditions = [
        f"{_neighbour_column_name(offset)}.is_match" for offset in range(start, end + 1)
    ]
    conditions.append(
        f"{_neighbour_column_name(end)}.ts - {_neighbour_column_name(start)}.ts < {window_seconds}"
    )
    return expr(f"coalesce({' AND '.join(conditions)}, false)")
