"""Validate lines from all five CSV feeds together and route them to their tables."""

import math
from collections.abc import Callable
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    substring_index,
    when,
    xxhash64,
)

from shoptide import files
from shoptide.concurrency import run_concurrently
from shoptide.frames import create_literal_df, union_by_name
from shoptide.functions.time import DAY
from shoptide.sinks.tables import rebalance, replace_table
from shoptide.sources.csv_lines import validate_lines, parse_valid_rows
from shoptide.sources.feeds import CSV_FEEDS, LINES
from shoptide.sources.landing import (
    LANDING_SCHEMA,
    resolve_line_keys,
    list_landed_files,
    scan_lines,
)
from shoptide.sources.tables import LINE_KEY, read_feed_lines
from shoptide.streaming import Source, StreamJob
from shoptide.streaming.replay import Replay
from shoptide.workspace import new_folder, scratch_space

QUARANTINE_SCHEMA = "file_name string, line_no bigint, feed string, reason string, bad_field int, line string"

FILE_KEY = ["feed", "file_name"]

_NUM_FILE_GROUPS = 8
_MAX_FILES_PER_READ = 1000


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw `lines` that fail their feed's validation, with the rejection reason."""
    rejected = validate_lines(lines).where("reason IS NOT NULL")
    return rejected.select(*LINE_KEY, "feed", "reason", "bad_field", "line")


def feed_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the `rejected_lines` table with every rejected line and its reason.

    The table has one partition per known feed and a single partition for all unknown feeds.
    """
    known_feed = when(col("feed").isin(*CSV_FEEDS), col("feed")).otherwise("unknown")
    rejected = rejected_lines(read_feed_lines(spark, data_dir)).withColumn(
        "known_feed", known_feed
    )
    path = f"{output or new_folder(spark, 'loads')}/rejected_lines"
    return replace_table(rebalance(rejected), path, "known_feed").drop("known_feed")


def feed_load_job(spark: SparkSession, source: Source, output: str) -> StreamJob:
    """Watch a landing directory and append each line once to its feed's table or `quarantine`.

    A raw source contains CSV files in one subdirectory per feed. Other sources contain numbered
    lines in the `feed_lines` format. In both cases lines are keyed by file name and line number,
    so redelivering a file, in full or in part, appends only its new lines.
    """
    job = StreamJob(spark, output)
    file_group = pmod(xxhash64("file_name"), _NUM_FILE_GROUPS)
    quarantine = job.growing_table("quarantine", QUARANTINE_SCHEMA, file_group)
    tables = {
        name: job.growing_table(name, feed.loaded_schema, file_group)
        for name, feed in CSV_FEEDS.items()
    }

    def route_lines(lines: DataFrame) -> None:
        writes = [
            (table, parse_feed_rows(lines, name)) for name, table in tables.items()
        ]
        writes.append((quarantine, rejected_lines(lines)))
        run_concurrently(
            spark, (partial(table.append_new, df, LINE_KEY) for table, df in writes)
        )

    if source.raw:
        return _ingest_new_files(job, source, route_lines)
    numbered_lines = source.reader(spark).schema(LINES.schema).parquet(source.path)
    return job.each_batch(
        numbered_lines, lambda batch_df, batch_id: route_lines(batch_df)
    )


def _ingest_new_files(
    job: StreamJob, source: Source, route_lines: Callable[[DataFrame], None]
) -> StreamJob:
    """Ingest every file whose (path, size, timestamp) is not yet in the `landings` table.

    Spark's file stream reports each path only once, so it is used only as a trigger. The landing
    directory is compared with the table on every micro-batch and whenever the job starts.
    """
    spark = job.spark
    landing_dir = source.path
    max_bytes = source.max_batch_bytes or math.inf
    trigger_stream = list_landed_files(source.reader(spark), landing_dir)
    processed_files = job.growing_table(
        "landings", LANDING_SCHEMA, expr(f"landed_ms div {DAY * 1000}")
    )

    def get_next_file_batch() -> list[Row]:
        pending_files = list_landed_files(spark.read, landing_dir).subtract(
            processed_files.read()
        )
        oldest_files = pending_files.orderBy("landed_ms", "file_path").take(
            _MAX_FILES_PER_READ
        )
        byte_offsets = accumulate((file.file_size for file in oldest_files), initial=0)
        return [
            file
            for file, offset in zip(oldest_files, byte_offsets)
            if offset < max_bytes
        ]

    def ingest_pending_files() -> None:
        while files.exists(spark, landing_dir) and (
            file_batch := get_next_file_batch()
        ):
            is_in_batch = col("file_path").isin([file.file_path for file in file_batch])
            with scratch_space(spark):
                lines = resolve_line_keys(
                    scan_lines(spark.read, landing_dir).where(is_in_batch), landing_dir
                )
                route_lines(
                    lines.withColumn("feed", substring_index("file_name", "/", 1))
                )
            processed_files.append(
                create_literal_df(
                    spark, [file.asDict() for file in file_batch], LANDING_SCHEMA
                )
            )

    job.before_start.append(ingest_pending_files)
    return job.each_batch(
        trigger_stream, lambda batch_df, batch_id: ingest_pending_files()
    )


def feed_load_restart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `feed_load_job` with a mid-stream restart and count loaded and rejected rows per file."""
    replay = Replay(spark, data_dir, LINES)
    job = replay.through(
        feed_load_job(spark, *replay.sources, new_folder(spark, "loads"))
    )
    loaded = loaded_rows({name: job.read(name) for name in CSV_FEEDS})
    return (
        union_by_name([loaded, job.read("quarantine").select(FILE_KEY)])
        .groupBy(FILE_KEY)
        .agg(
            count("ts").alias("loaded_rows"),
            count_if(col("ts").isNull()).alias("rejected_rows"),
            F.min("ts").alias("min_ts"),
            F.max("ts").alias("max_ts"),
        )
    )


def parse_feed_rows(lines: DataFrame, feed_name: str) -> DataFrame:
    return parse_valid_rows(lines.where(col("feed") == feed_name), CSV_FEEDS[feed_name])


def loaded_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the `feed`, `file_name` and `ts` of all rows in the typed tables."""
    return union_by_name(
        df.select(lit(name).alias("feed"), "file_name", "ts")
        for name, df in tables.items()
    )
