"""Watermark-based buffering that delivers rows to a job's steps in event-time order."""

import json
import math
import time
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from shoptide import files
from shoptide.concurrency import run_concurrently
from shoptide.frames import union_by_name
from shoptide.functions.time import DAY
from shoptide.operators.skew import compute_range_bounds, range_partition_id
from shoptide.operators.timeline import with_event_time_clock
from shoptide.session import get_rows_per_commit
from shoptide.sinks.tables import LogTable, read_table
from shoptide.streaming.job import StreamJob
from shoptide.streaming.steps import (
    BEGINNING,
    END,
    Advance,
    FeedBatchStats,
    ArrivalStepRunner,
    Progress,
)
from shoptide.workspace import precomputed


@dataclass(frozen=True)
class Patience:
    """Watermark policy for out-of-order data. Durations are in seconds of event time.

    Attributes:
        max_delay: Watermark delay. Rows are buffered until all feeds are this far past them or,
            if None, until the end of input.
        max_jump: A row more than this far ahead of its feed, or of wall-clock time, does not
            advance the feed's event-time clock. A real jump is accepted after two micro-batches.
        max_idle: A feed that lags another by more than this no longer holds back the watermark.
        per_record: If true, a row is late when it is more than `max_delay` behind an earlier row
            of its feed. Otherwise it is late only if it is behind the job's watermark.
    """

    max_delay: int | None
    max_jump: int | None = DAY
    max_idle: int | None = DAY
    per_record: bool = False

    @classmethod
    def strict(cls, max_delay: int) -> "Patience":
        """Return a policy whose results do not depend on batch boundaries or feed arrival rates."""
        return cls(max_delay, max_jump=None, max_idle=None, per_record=True)


def process_in_event_order(
    job: StreamJob, feeds: Mapping[str, DataFrame], step_fn: Advance, policy: Patience
) -> StreamJob:
    """Call `step_fn` on consecutive event-time intervals: all rows with since <= ts < until.

    Late rows are written unchanged to the `late` table. When the job finishes, any buffered rows
    are flushed in bounded-size intervals, with a commit after each.
    """
    job.decides_only_at_end = policy.max_delay is None
    return _EventTimeStepRunner(job, feeds, step_fn, policy).attach()


class _EventTimeStepRunner(ArrivalStepRunner):
    def __init__(
        self,
        job: StreamJob,
        feeds: Mapping[str, DataFrame],
        step_fn: Advance,
        policy: Patience,
    ) -> None:
        super().__init__(job, feeds, step_fn)
        self._patience = policy
        self._late = job.log_table(job.own("late"), self._schema)
        self._held = LogTable(job.spark, f"{self._folder}/held", self._schema)

    def _take_in(
        self,
        batch_df: DataFrame,
        feed_stats: Mapping[str, FeedBatchStats],
        progress: Progress,
    ) -> Progress:
        if not feed_stats:
            return progress
        clocks = {
            feed: self._clock(batch_df, feed, stats, progress)
            for feed, stats in feed_stats.items()
        }
        typical_ts = {feed: stats.typical for feed, stats in feed_stats.items()}
        max_ts = max(stats.latest for stats in feed_stats.values())
        new_progress = replace(
            progress,
            clocks=progress.clocks | clocks,
            typical=progress.typical | typical_ts,
        )
        if not self._patience.per_record:
            flagged_df = batch_df.withColumn("is_late", col("ts") < progress.until)
            return self._sort_in(flagged_df, max_ts, new_progress)
        with_clock_df = union_by_name(
            with_event_time_clock(
                batch_df.where(col("feed") == feed),
                progress.clocks.get(feed),
                stats.seq_cuts,
            )
            for feed, stats in feed_stats.items()
        )
        row_watermark = greatest(
            col("clock_ts") - self._patience.max_delay, lit(progress.until)
        )
        flagged_df = with_clock_df.withColumn(
            "is_late", col("ts") < row_watermark
        ).drop("clock_ts")
        with precomputed(flagged_df):
            return self._sort_in(flagged_df, max_ts, new_progress)

    def _sort_in(
        self, flagged_df: DataFrame, max_ts: int, progress: Progress
    ) -> Progress:
        """Route rows to the buffer, the late table or the step function.

        A buffered row is written once, to a slot whose previous rows have all been processed.
        """
        prev_watermark = progress.until
        watermark = self._until(progress)
        ts = col("ts")
        on_time_df = flagged_df.where("NOT is_late").drop("is_late")
        free_slot = min(set(range(len(progress.held) + 1)) - self._in_use(progress))
        writes = [
            partial(self._held.append, on_time_df.where(ts >= watermark), free_slot)
        ]
        if prev_watermark != BEGINNING or self._patience.per_record:
            writes.append(
                partial(
                    self._late.append, flagged_df.where("is_late"), progress.commit + 1
                )
            )
        if watermark > prev_watermark:
            ready_df = on_time_df.unionByName(self._waiting(progress)).where(
                ts < watermark
            )
            writes.append(partial(self._step, ready_df, progress, watermark))
        new_progress = run_concurrently(on_time_df.sparkSession, writes)[-1] or progress
        return replace(
            new_progress,
            held=[*progress.held[:free_slot], max_ts, *progress.held[free_slot + 1 :]],
        )

    def _close(self, progress: Progress) -> Iterator[Progress]:
        bounds = self._closing_cuts(progress)
        if not bounds:
            yield self._step(self._waiting(progress), progress, END)
            return
        for interval_id, interval_end in enumerate([*bounds, END]):
            if interval_end > progress.until:
                path = f"{self._folder}/closing/stretch={interval_id}"
                progress = self._step(
                    read_table(self._job.spark, path, self._schema),
                    progress,
                    interval_end,
                )
                yield progress

    def _closing_cuts(self, progress: Progress) -> list[int]:
        """Return the event-time bounds that split the buffered rows for the final flush.

        If there are any bounds, the rows are also staged with one partition per interval.
        """
        spark = self._job.spark
        bounds_path = f"{self._folder}/closing.json"
        if not files.read_text_file(spark, bounds_path):
            buffered_df = self._waiting(progress)
            bounds = compute_range_bounds(
                buffered_df,
                "ts",
                math.ceil(buffered_df.count() / get_rows_per_commit(spark)),
            )
            if bounds:
                writer = buffered_df.withColumn(
                    "stretch", range_partition_id(bounds, "ts")
                ).write
                writer.parquet(
                    f"{self._folder}/closing", mode="overwrite", partitionBy="stretch"
                )
            files.write_text_file(spark, bounds_path, json.dumps(bounds))
        return json.loads(files.read_text_file(spark, bounds_path))

    def _clock(
        self, batch_df: DataFrame, feed: str, stats: FeedBatchStats, progress: Progress
    ) -> int:
        clock = progress.clocks.get(feed, BEGINNING)
        policy = self._patience
        if policy.max_jump is None or policy.max_delay is None:
            return max(clock, stats.latest)
        baseline_ts = max(
            clock, min(stats.typical, progress.typical.get(feed, stats.typical))
        )
        max_allowed_ts = min(baseline_ts, int(time.time())) + policy.max_jump
        if stats.latest <= max_allowed_ts:
            return max(clock, stats.latest)
        in_range_df = batch_df.where(
            (col("feed") == feed) & (col("ts") <= max_allowed_ts)
        )
        return in_range_df.agg(greatest(F.max("ts"), lit(clock))).first()[0]

    def _until(self, progress: Progress) -> int:
        if self._patience.max_delay is None:
            return progress.until
        clocks = [progress.clocks.get(feed, BEGINNING) for feed in self._feeds]
        min_clock = min(clocks)
        if self._patience.max_idle is not None:
            min_clock = max(min_clock, max(clocks) - self._patience.max_idle)
        return max(progress.until, min_clock - self._patience.max_delay)

    def _in_use(self, progress: Progress) -> set[int]:
        return {
            slot
            for slot, max_ts in enumerate(progress.held)
            if max_ts >= progress.until
        }

    def _waiting(self, progress: Progress) -> DataFrame:
        return self._held.read_batches(self._in_use(progress)).where(
            col("ts") >= progress.until
        )
