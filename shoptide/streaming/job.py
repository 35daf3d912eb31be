"""A streaming application: its queries, its output tables and its checkpoints."""

from __future__ import annotations

import copy
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, expr, struct, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shoptide import files
from shoptide.functions.time import MAX_WINDOW_SECONDS, floor_to
from shoptide.session import fallback_settings, get_parallelism
from shoptide.sinks.console import print_batch_updates
from shoptide.sinks.tables import AppendOnlyTable, LogTable, PartitionedTable
from shoptide.sinks.upsert import UpsertTable, MergeFunction
from shoptide.sources.feeds import Feed
from shoptide.streaming.intake import (
    Source,
    get_arrival_columns,
    open_feed,
    filter_and_validate,
)
from shoptide.workspace import cached, scratch_space

BatchHandler = Callable[[DataFrame, int], None]

_MAIN = "main"
_WINDOWS_PER_PARTITION = 512
_POLL_SECONDS = 1

# On a mounted filesystem, Spark's default manager spawns several processes per file rename.
_MOUNTED_FOLDER_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}


class StreamJob:
    """A group of streaming queries that start and stop together and share an output directory.

    Tables are stored at `<output>/<name>` and checkpoints in `<output>/_checkpoints`. A job
    recreated on the same directory resumes where it stopped. All writes are idempotent, so no
    data is lost or duplicated if it stopped in the middle of a micro-batch.

    Attributes:
        before_start: Hooks to run before each start of the queries.
        at_end: Hooks to run once the input is complete.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output.rstrip("/")
        self.tables: dict[str, LogTable | PartitionedTable] = {}
        self.queries: dict[str, StreamingQuery] = {}
        self.decides_only_at_end = False
        self.before_start: list[Callable[[], None]] = []
        self.at_end: list[Callable[[], None]] = []
        self._strand = _MAIN
        self._side_tables: dict[str, LogTable] = {}
        self._writers: dict[str, DataStreamWriter] = {}
        self._after_batch: list[Callable[[int], None]] = []

    def strand(self, name: str) -> StreamJob:
        """Return a view of this job for defining another query with its own progress and state."""
        scoped_job = copy.copy(self)
        scoped_job._strand = name
        return scoped_job

    def own(self, name: str) -> str:
        """Return a table or directory name scoped to the current query."""
        return name if self._strand == _MAIN else f"{name}_{self._strand}"

    def intake(
        self,
        source: Source,
        feed: Feed,
        needs: Sequence[str],
        *,
        keeps: Sequence[str] = (),
        wanted: str = "true",
        furthest: int | None = MAX_WINDOW_SECONDS,
    ) -> DataFrame:
        """Stream the records of `feed` that match the SQL predicate `wanted`.

        The stream has the required columns (`needs`), pass-through columns (`keeps`) and arrival
        order columns. A record that is malformed, lacks a required field or has a timestamp outside
        the output's range (+/- `furthest`) is marked for the side table `rejected_<feed>`.
        """
        records = filter_and_validate(
            open_feed(self.spark, source, feed), needs, wanted, furthest
        )
        rejected_col = self.side_table(
            f"rejected_{feed.name}", records, expr("reason IS NOT NULL")
        )
        return records.select(
            *get_arrival_columns(records), *needs, *keeps, rejected_col
        )

    def side_table(self, name: str, df: DataFrame, condition: Column) -> Column:
        """Register a side table and return the column that routes rows matching `condition` to it.

        These rows stay in the job's own stream, so they do not need a separate query.
        """
        self._side_tables[name] = self.log_table(name, df.schema)
        return when(condition, struct(*df.columns)).alias(name)

    def side_columns(self, df: DataFrame) -> list[str]:
        """Return the columns of `df` that route rows to side tables."""
        return [name for name in df.columns if name in self._side_tables]

    def usable(self, df: DataFrame) -> DataFrame:
        """Return the rows that are not routed to a side table, without the routing columns."""
        for name in self.side_columns(df):
            df = df.where(col(name).isNull()).drop(name)
        return df

    def log_table(
        self, name: str, schema: StructType | str, order: Sequence[str] = ()
    ) -> LogTable:
        """Register an append-only output table."""
        table = LogTable(
            self.spark, f"{self.output}/{name}", _to_struct_type(schema), order
        )
        self.tables[name] = table
        return table

    def growing_table(
        self, name: str, schema: StructType | str, partition: Column
    ) -> AppendOnlyTable:
        """Register an append-only output table that supports lookups by `partition`."""
        table = AppendOnlyTable(
            self.spark, f"{self.output}/{name}", _to_struct_type(schema), partition
        )
        self.tables[name] = table
        return table

    def window_table(
        self, name: str, schema: str, slide: int, merge_fn: MergeFunction
    ) -> UpsertTable:
        """Register a time-partitioned upsert table with the current rows per `window_end_ms`."""
        partition = floor_to(
            col("window_end_ms"), slide * 1000 * _WINDOWS_PER_PARTITION
        )
        table = UpsertTable(
            self.spark,
            f"{self.output}/{name}",
            _to_struct_type(schema),
            partition,
            merge_fn,
        )
        self.tables[name] = table
        return table

    def each_batch(self, stream: DataFrame, handler: BatchHandler) -> StreamJob:
        """Register `handler` to write each micro-batch's new or updated rows."""
        return self.each_measured_batch(
            stream, [], lambda df, batch_id, _: handler(df, batch_id)
        )

    def each_measured_batch(
        self,
        stream: DataFrame,
        metric_exprs: Sequence[Column],
        handler: Callable[[DataFrame, int, Row], None],
    ) -> StreamJob:
        """Like `each_batch`, but also pass metrics computed while loading the micro-batch."""
        side_cols = self.side_columns(stream)
        count_exprs = [count("*"), *(count(name).alias(name) for name in side_cols)]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space(self.spark), cached(batch_df):
                # Force a full scan: Spark commits a partition's state only once the partition is
                # fully consumed, and a handler that skips an already written batch never reads it.
                metrics = batch_df.agg(*count_exprs, *metric_exprs).collect()[0]
                for name in filter(metrics.__getitem__, side_cols):
                    side_df = batch_df.where(col(name).isNotNull()).select(f"{name}.*")
                    self._side_tables[name].append(side_df, batch_id)
                handler(self.usable(batch_df), batch_id, metrics)
            for callback in self._after_batch:
                callback(batch_id)

        writer = stream.writeStream.outputMode("update")
        self._writers[self._strand] = writer.foreachBatch(process_batch)
        return self

    def printing(self, max_rows: int) -> StreamJob:
        """Print up to `max_rows` of each output table's latest rows after every micro-batch."""
        if max_rows:
            self._after_batch.append(
                lambda batch_id: print_batch_updates(self.tables, batch_id, max_rows)
            )
        return self

    def start(self, interval: str | None = None) -> StreamJob:
        """Start the queries with a trigger `interval` ('5 seconds'), or `availableNow` if unset."""
        if interval and self.decides_only_at_end:
            raise ValueError("To run without an end, this job needs a max_delay.")
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        self._run_all(self.before_start)
        with fallback_settings(self.spark, self._settings()):
            try:
                for name, writer in self._writers.items():
                    self.queries[name] = writer.trigger(**trigger).start(
                        checkpointLocation=f"{self.output}/_checkpoints/{name}"
                    )
            except Exception:
                self.stop()
                raise
        return self

    def wait(self) -> StreamJob:
        """Block until all queries have ended. If one fails, stop the others and raise its error."""
        running = list(self.queries.values())
        try:
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop all queries; a later start resumes them."""
        for query in self.queries.values():
            query.stop()

    def catch_up(self) -> StreamJob:
        """Process all available input and stop, without finalizing pending results."""
        return self.start().wait()

    def finish(self) -> StreamJob:
        """Process the input and treat it as complete, finalizing all windows and pending state."""
        self.catch_up()
        self._run_all(self.at_end)
        return self

    def read(self, *names: str) -> DataFrame:
        """Read an output table, or the union of several that have the same columns."""
        return reduce(
            DataFrame.unionByName, (self.tables[name].read() for name in names)
        )

    def _run_all(self, hooks: Sequence[Callable[[], None]]) -> None:
        for hook in hooks:
            with fallback_settings(self.spark, self._settings()), scratch_space(
                self.spark
            ):
                hook()

    def _settings(self) -> dict[str, str]:
        """Return settings for one off-heap state store per core; stateful shuffles never resize."""
        is_mounted = files.qualify_path(self.spark, self.output).startswith("file:")
        return {
            **(_MOUNTED_FOLDER_SETTINGS if is_mounted else {}),
            "spark.sql.streaming.stateStore.providerClass": (
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
            ),
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark)),
        }


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
