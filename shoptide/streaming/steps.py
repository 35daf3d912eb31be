"""Run the batch operators over a stream, one micro-batch at a time, using `foreachBatch`.

Sequence patterns and per-record lateness do not fit Spark's keyed state: it sends all rows of a
hot key to one task, its watermark advances only between micro-batches, and it has no end-of-input
signal. These jobs are therefore functions of a `Step`. A step receives the new rows and the state
carried over from the previous step, writes finalized results, and carries over pending state.

A step's output is final. Once a job is finished, any further input is stored unprocessed in the
`after_finish` table.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.types import LongType, StructField, StructType

from shoptide import files
from shoptide.concurrency import run_concurrently
from shoptide.frames import create_empty_df, union_by_name
from shoptide.operators.skew import MAX_SPLIT_POINTS, get_hot_key_threshold
from shoptide.operators.timeline import with_event_time_clock
from shoptide.session import get_parallelism
from shoptide.sinks.tables import LogTable, rebalance
from shoptide.sinks.upsert import UpsertTable
from shoptide.streaming.intake import get_arrival_columns, with_seq
from shoptide.streaming.job import StreamJob
from shoptide.workspace import precomputed, scratch_space

# Sentinel event times for before the first row and after the last.
BEGINNING, END = -(2**62), 2**62

# A running maximum is cheap, so splitting pays off only above this many times the hot-key threshold.
_CLOCK_SLICING_FACTOR = 16


@dataclass
class Step:
    """One micro-batch, or a finalization step after the last micro-batch.

    A job only registers the step's writes; they are then run concurrently.

    Attributes:
        rows: The input rows, with `seq` and the name of their `feed`.
        since: The job's event time before this step, in epoch seconds.
        until: The job's event time after this step; the next step's `since`.
        number: The zero-based step index, which is stable across retries.
    """

    rows: DataFrame
    since: int
    until: int
    number: int
    _folder: str
    _seq_cuts: list[int] | None = None
    _caches: ExitStack = field(default_factory=ExitStack)
    _writes: list[Callable[[], None]] = field(default_factory=list)

    @property
    def is_last(self) -> bool:
        """Whether this is the final step, which has no input rows and flushes all pending state."""
        return self.until == END

    def clocked(self) -> DataFrame:
        """Return `rows` with `clock_ts`, the maximum `ts` seen before each row arrived."""
        return with_event_time_clock(self.rows, self.since, self._seq_cuts)

    def with_carried(self, df: DataFrame, name: str = "carried") -> DataFrame:
        """Union `df` with the rows of the same schema carried over from the previous step."""
        return df.unionByName(self.carried(df.schema, name)) if self.number else df

    def carried(self, schema: StructType | str, name: str = "carried") -> DataFrame:
        """Read the rows that the previous step carried over under `name`."""
        spark = self.rows.sparkSession
        if self.number == 0:
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(
            f"{_get_slot_path(self._folder, self.number - 1)}/{name}"
        )

    def cache(self, df: DataFrame) -> DataFrame:
        """Eagerly cache `df` for reuse by all of this step's writes."""
        return self._caches.enter_context(precomputed(df))

    def append(self, table: LogTable, df: DataFrame) -> None:
        """Register an append of `df` to `table`."""
        self.write(partial(table.append, df, self.number))

    def divert(self, table: LogTable, df: DataFrame, condition: Column) -> DataFrame:
        """Route the newly arrived rows that match `condition` to `table` and return the rest."""
        if not self.is_last:
            self.append(table, df.where(condition))
        return df.where(~condition)

    def upsert(self, table: UpsertTable, df: DataFrame) -> None:
        """Register an upsert of `df` into `table`."""
        self.write(partial(table.upsert, df, self.number))

    def carry(self, df: DataFrame, name: str = "carried") -> None:
        """Save `df` as state for the next step, if there is one. The state survives restarts."""
        if not self.is_last:
            path = f"{_get_slot_path(self._folder, self.number)}/{name}"
            self.write(partial(rebalance(df).write.parquet, path, mode="overwrite"))

    def write(self, action: Callable[[], None]) -> None:
        """Register a custom write, which must be idempotent."""
        self._writes.append(action)

    def run(self, step_fn: "Advance") -> None:
        """Call `step_fn` to register the writes, then run them concurrently."""
        with scratch_space(self.rows.sparkSession), self._caches:
            step_fn(self)
            run_concurrently(self.rows.sparkSession, self._writes)


Advance = Callable[[Step], None]


def process_in_arrival_order(
    job: StreamJob, feeds: Mapping[str, DataFrame], step_fn: Advance
) -> StreamJob:
    """Pass one feed's rows to `step_fn` as they arrive. Event time is the maximum `ts` so far."""
    return ArrivalStepRunner(job, feeds, step_fn).attach()


class FeedBatchStats(NamedTuple):
    """Statistics for one feed's rows in a micro-batch.

    Attributes:
        latest: The maximum `ts`.
        typical: The approximate median `ts`.
        seq_cuts: The `seq` bounds that split the rows evenly, unless `seq` is not yet assigned.
    """

    latest: int
    typical: int
    seq_cuts: list[int] | None


@dataclass(frozen=True)
class Progress:
    """A job's progress after a micro-batch or a finalization step.

    Attributes:
        commit: The micro-batch ID; finalization steps continue the numbering.
        steps: The number of completed steps.
        until: The event time that the job has reached.
        clocks: Each feed's event time.
        typical: Each feed's approximate median `ts` in its last micro-batch.
        held: The maximum `ts` in each numbered directory of buffered rows.
    """

    commit: int = -1
    steps: int = 0
    until: int = BEGINNING
    clocks: dict[str, int] = field(default_factory=dict)
    typical: dict[str, int] = field(default_factory=dict)
    held: list[int] = field(default_factory=list)


class ArrivalStepRunner:
    """Runs one step per micro-batch plus a final step, committing progress after each."""

    def __init__(
        self, job: StreamJob, feeds: Mapping[str, DataFrame], step_fn: Advance
    ) -> None:
        self._job = job
        self._feeds = list(feeds)
        self._advance = step_fn
        self._folder = f"{job.output}/{job.own('_state')}"
        self._stream = union_by_name(
            df.withColumn("feed", lit(name)) for name, df in feeds.items()
        )
        fields = (
            job.usable(self._stream).drop(*get_arrival_columns(self._stream)).schema
        )
        self._schema = StructType([StructField("seq", LongType()), *fields])
        self._after_finish = job.log_table(job.own("after_finish"), self._schema)

    def attach(self) -> StreamJob:
        """Register this runner as one of the job's queries."""
        self._job.at_end.append(self._on_end)
        metric_exprs = [self._arrivals_of(feed) for feed in self._feeds]
        return self._job.each_measured_batch(self._stream, metric_exprs, self._on_batch)

    def _take_in(
        self,
        df: DataFrame,
        feed_stats: Mapping[str, FeedBatchStats],
        previous: Progress,
    ) -> Progress:
        stats = feed_stats.get(self._feeds[0], FeedBatchStats(BEGINNING, BEGINNING, []))
        return self._step(
            df, previous, max(previous.until, stats.latest), stats.seq_cuts
        )

    def _close(self, previous: Progress) -> Iterator[Progress]:
        yield self._step(
            create_empty_df(self._job.spark, self._schema), previous, END, []
        )

    def _step(
        self,
        df: DataFrame,
        previous: Progress,
        until: int,
        seq_cuts: list[int] | None = None,
    ) -> Progress:
        Step(df, previous.until, until, previous.steps, self._folder, seq_cuts).run(
            self._advance
        )
        return replace(previous, steps=previous.steps + 1, until=until)

    def _arrivals_of(self, feed: str) -> Column:
        valid_conditions = (
            f"{name} IS NULL" for name in self._job.side_columns(self._stream)
        )
        feed_filter = (
            f"FILTER (WHERE {' AND '.join([f'feed = {feed!r}', *valid_conditions])})"
        )
        num_splits = min(get_parallelism(self._job.spark), MAX_SPLIT_POINTS)
        quantiles = ", ".join(f"{i / num_splits}D" for i in range(num_splits))
        seq = "seq" if "seq" in self._stream.columns else "bigint(NULL)"
        split_threshold = _CLOCK_SLICING_FACTOR * get_hot_key_threshold(self._job.spark)
        split_points = f"percentile_approx({seq}, array({quantiles}), {10 * num_splits}) {feed_filter}"
        metric_exprs = [
            f"max(ts) {feed_filter}",
            f"percentile_approx(ts, 0.5, 100) {feed_filter}",
            f"if(count(*) {feed_filter} > {split_threshold}, {split_points}, array())",
        ]
        return struct(*map(expr, metric_exprs)).alias(feed)

    def _on_batch(self, batch_df: DataFrame, batch_id: int, metrics: Row) -> None:
        df = with_seq(batch_df, batch_id)
        if files.exists(self._job.spark, f"{self._folder}/finished"):
            self._after_finish.append(df, batch_id)
            return
        previous = self._progress(batch_id - 1) if batch_id else Progress()
        if previous.commit != batch_id - 1:
            raise RuntimeError(
                f"{self._folder} does not belong to the job's checkpoint."
            )
        feed_stats = {feed: FeedBatchStats(*metrics[feed]) for feed in self._feeds}
        nonempty_stats = {
            feed: stats
            for feed, stats in feed_stats.items()
            if stats.latest is not None
        }
        self._commit(self._take_in(df, nonempty_stats, previous), batch_id)

    def _on_end(self) -> None:
        files.write_text_file(self._job.spark, f"{self._folder}/finished", "")
        previous = max(
            self._progress(0), self._progress(1), key=lambda progress: progress.commit
        )
        if previous.until != END:
            for commit, progress in enumerate(
                self._close(previous), start=previous.commit + 1
            ):
                self._commit(progress, commit)

    def _commit(self, progress: Progress, commit: int) -> None:
        progress_json = json.dumps(asdict(replace(progress, commit=commit)))
        files.write_text_file(self._job.spark, self._note(commit), progress_json)

    def _progress(self, commit: int) -> Progress:
        progress_json = files.read_text_file(self._job.spark, self._note(commit))
        return Progress(**json.loads(progress_json)) if progress_json else Progress()

    def _note(self, commit: int) -> str:
        return f"{_get_slot_path(self._folder, commit)}/progress.json"


def _get_slot_path(state_dir: str, index: int) -> str:
    """Return one of two alternating state paths, so a retried step's input is never overwritten."""
    return f"{state_dir}/slot-{index % 2}"
