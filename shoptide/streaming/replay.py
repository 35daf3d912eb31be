"""Replay historical data through a streaming job to rebuild its tables or try new settings."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptide import files
from shoptide.concurrency import run_concurrently
from shoptide.operators.skew import compute_range_bounds, range_partition_id
from shoptide.session import get_rows_per_commit, get_parallelism
from shoptide.sources.feeds import LINES, Feed
from shoptide.sources.tables import read_log, table_path
from shoptide.streaming.intake import Source
from shoptide.streaming.job import StreamJob
from shoptide.workspace import new_folder

_BATCH_BYTES_PER_TASK = 128 * 2**20
_MIN_DELIVERIES = 2


def get_stored_source(spark: SparkSession, data_dir: str, feed: Feed) -> Source:
    """Return a source that reads a stored log in place, for jobs that ignore arrival order."""
    path = table_path(data_dir, feed.table)
    if files.is_file(spark, path):
        # A file stream accepts a directory or a glob pattern, but not a single file path.
        path = f"{path[:-1]}[{path[-1]}]"
    return Source(path, max_batch_bytes=_get_batch_bytes(spark))


class Replay:
    """Replays stored logs through a job in arrival order.

    A table's files have no guaranteed order, so each log is copied once, range-partitioned by its
    arrival column. These partitions (deliveries) have similar row counts, sized to what the cluster
    can process at once, and land one at a time. The job processes each, stops, and restarts from
    its checkpoint for the next. A delivery is not visible to the job until it lands.

    Attributes:
        sources: The streaming source for each log.
    """

    def __init__(self, spark: SparkSession, data_dir: str, *feeds: Feed) -> None:
        self._spark = spark
        self._logs = [
            (read_log(spark, data_dir, feed), feed.arrival, new_folder(spark, "replay"))
            for feed in feeds
        ]
        # Any number of files can share a line number, so LINES deliveries are also split by size.
        max_batch_bytes = _get_batch_bytes(spark) if LINES in feeds else None
        self.sources = [
            Source(f"{folder}/inbox/*", False, max_batch_bytes)
            for _, _, folder in self._logs
        ]

    def through(self, job: StreamJob) -> StreamJob:
        """Replay the logs through `job`, which reads `sources`, finish it and delete the copies."""
        total_rows = sum(log.count() for log, _, _ in self._logs)
        num_deliveries = max(
            _MIN_DELIVERIES, math.ceil(total_rows / get_rows_per_commit(self._spark))
        )
        run_concurrently(
            self._spark,
            (
                partial(_split_into_deliveries, *log, num_deliveries)
                for log in self._logs
            ),
        )
        self._deliver(0)
        for delivery_id in range(1, num_deliveries):
            job.catch_up()
            self._deliver(delivery_id)
        job.finish()
        for _, _, folder in self._logs:
            files.remove(self._spark, folder)
        return job

    def _deliver(self, delivery_id: int) -> None:
        for _, _, folder in self._logs:
            pending_path = f"{folder}/pending/delivery={delivery_id}"
            if files.exists(self._spark, pending_path):
                files.move(self._spark, pending_path, f"{folder}/inbox/{delivery_id}")


def _split_into_deliveries(
    log: DataFrame, order: str, folder: str, deliveries: int
) -> None:
    delivery_id = range_partition_id(
        compute_range_bounds(log, order, deliveries), order
    )
    log.withColumn("delivery", delivery_id).write.parquet(
        f"{folder}/pending", partitionBy="delivery"
    )


def _get_batch_bytes(spark: SparkSession) -> int:
    return get_parallelism(spark) * _BATCH_BYTES_PER_TASK
