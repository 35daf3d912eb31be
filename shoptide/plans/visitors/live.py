"""Streaming jobs that count unique visitors from behaviour events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
    when,
)

from shoptide.frames import union_by_name
from shoptide.functions.hashing import BITMAP_SIZE_LOG2, visitor_bit_index
from shoptide.functions.time import HOUR, MINUTE
from shoptide.operators.skew import find_split_points
from shoptide.operators.timeline import Timeline, total
from shoptide.operators.windows import (
    SPAN_COLUMNS,
    SlidingWindows,
    explode_windows,
    with_window_span,
)
from shoptide.sinks.upsert import merge_by_summing, merge_by_replacing
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.tables import IS_VIEW
from shoptide.streaming import Source, StreamJob
from shoptide.streaming.replay import Replay, get_stored_source
from shoptide.streaming.state import (
    PackedWindows,
    count_in_state,
    sightings,
    window_end_ms,
)
from shoptide.streaming.steps import Step, process_in_arrival_order
from shoptide.workspace import materialize, new_folder

COUNT_SCHEMA = "window_end_ms bigint, visitors bigint"

_BIT_SCHEMA = f"{COUNT_SCHEMA}, seq bigint, user_id bigint, bit_no bigint"

# 2^13 registers take 4 KB per window and give a standard error of 1.15%.
_SKETCH_SIZE_LOG2 = 13


def unique_visitors_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    length: int = HOUR,
    max_delay: int | None = None,
) -> StreamJob:
    """Maintain the exact number of distinct visitors per hour in the `visitors` table."""
    return _count_distinct(
        StreamJob(spark, output), source, col("user_id"), length, max_delay
    )


def unique_visitors_bitmap_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    length: int = HOUR,
    size_log2: int = BITMAP_SIZE_LOG2,
    max_delay: int | None = None,
) -> StreamJob:
    """Maintain the cardinality of each hour's visitor bitmap in the `visitors` table.

    An hour's running count is upserted with every micro-batch. Only the set bits are stored,
    distributed across all state partitions. Users whose hashes collide are counted once.
    """
    bit_index = visitor_bit_index(size_log2)
    return _count_distinct(
        StreamJob(spark, output), source, bit_index, length, max_delay
    )


def _count_distinct(
    job: StreamJob,
    source: Source,
    visitor_key: Column,
    length: int,
    max_delay: int | None,
) -> StreamJob:
    views = job.intake(source, BEHAVIOR, ["user_id", "ts"], wanted=IS_VIEW)
    counts_table = job.window_table(
        "visitors", COUNT_SCHEMA, length, merge_by_summing("window_end_ms")
    )

    def count_views(windowed_views: DataFrame) -> DataFrame:
        return sightings(windowed_views.withColumn("visitor", visitor_key), "visitor")

    def upsert_batch(updated_counts: DataFrame, batch_id: int) -> None:
        new_visitors = updated_counts.where("is_new").groupBy(window_end_ms())
        counts_table.upsert(new_visitors.agg(count("*").alias("visitors")), batch_id)

    return count_in_state(
        job, views, PackedWindows.tumbling(length), count_views, upsert_batch, max_delay
    )


def running_visitors_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    length: int = HOUR,
    size_log2: int = BITMAP_SIZE_LOG2,
) -> StreamJob:
    """Append the hour's running visitor count to `feed` for every view that sets a new bit.

    The `visitors` table holds each hour's latest count. A window closes when any record timestamped
    at or after its end arrives, and only the open window's bits are kept in state. Views for closed
    windows go to the `late` table, and those without a user ID to `anonymous`.
    """
    window_end = SlidingWindows(length, length).first_end(col("ts"))
    job = StreamJob(spark, output)
    records = job.intake(source, BEHAVIOR, ["ts"], keeps=["user_id", "behavior"])
    feed_table = job.log_table("feed", _BIT_SCHEMA)
    counts_table = job.window_table(
        "visitors", COUNT_SCHEMA, length, merge_by_replacing("window_end_ms")
    )
    late_table = job.log_table(
        "late", "seq bigint, user_id bigint, ts bigint, clock_ts bigint"
    )
    anonymous_table = job.log_table("anonymous", "seq bigint, ts bigint")

    def process_step(step: Step) -> None:
        if step.is_last:
            return
        is_rejected = col("user_id").isNull() | (col("clock_ts") >= window_end)
        views = step.clocked().where(IS_VIEW)
        hashed_views = views.select(
            (window_end * 1000).alias("window_end_ms"),
            visitor_bit_index(size_log2),
            "seq",
            "user_id",
            when(is_rejected, struct(*late_table.schema.names)).alias("aside"),
        )
        previous_bits = step.carried(_BIT_SCHEMA)
        deduplicated = materialize(
            _deduplicate_bits(union_by_name([hashed_views, previous_bits]))
        )
        rejected_views = deduplicated.where("aside IS NOT NULL").selectExpr(
            "inline(array_repeat(aside, copies))"
        )
        step.append(
            late_table,
            step.divert(anonymous_table, rejected_views, col("user_id").isNull()),
        )

        bits = materialize(
            _with_running_count(
                deduplicated.where("aside IS NULL").drop("aside", "copies")
            )
        )
        new_bits = bits.where("is_new")
        step.append(feed_table, new_bits)
        step.upsert(
            counts_table,
            new_bits.groupBy("window_end_ms").agg(F.max("visitors").alias("visitors")),
        )
        step.carry(
            bits.where(f"window_end_ms div 1000 > {step.until}").select(
                previous_bits.columns
            )
        )

    return process_in_arrival_order(job, {"behavior": records}, process_step)


def _deduplicate_bits(hashed_views: DataFrame) -> DataFrame:
    """Keep the first view per window and bit, flagged `is_new` if no earlier step counted it.

    Rejected views (non-null `aside`) are grouped separately, with a duplicate count in `copies`.
    This lets a single pass serve all outputs without caching the raw views.
    """
    return hashed_views.groupBy("window_end_ms", "bit_no", "aside").agg(
        F.min("seq").alias("seq"),
        min_by("user_id", "seq").alias("user_id"),
        F.max("visitors").isNull().alias("is_new"),
        count("aside").cast("int").alias("copies"),
    )


def _with_running_count(first_views: DataFrame) -> DataFrame:
    """Add `visitors`, the running count per window in `seq` order, to materialized first views."""
    partition_keys, order = ["window_end_ms"], ["seq"]
    timeline = Timeline.cut_at(
        find_split_points(first_views, partition_keys, order),
        first_views,
        partition_keys,
        order,
    )
    counted = timeline.before(earlier=total(lit(1))).rows
    return counted.withColumn("visitors", expr("coalesce(earlier, 0) + 1"))


def sliding_visitors_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    length: int = HOUR,
    slide: int = 5 * MINUTE,
) -> StreamJob:
    """Maintain views and estimated unique visitors per sliding window in the `visitors` table.

    The table is also the job's only state: one fixed-size HyperLogLog sketch per window. Each
    micro-batch is aggregated into one sketch per pane, and those are merged into their windows.
    """
    windows = SlidingWindows(length, slide)
    job = StreamJob(spark, output)
    views = job.intake(source, BEHAVIOR, ["user_id", "ts"], wanted=IS_VIEW)
    estimates_table = job.window_table(
        "visitors",
        "window_end_ms bigint, views bigint, visitors bigint, sketch binary",
        slide,
        _merge_sketches,
    )

    def upsert_sketches(batch: DataFrame, batch_id: int) -> None:
        panes = (
            with_window_span(batch, windows)
            .groupBy(*SPAN_COLUMNS)
            .agg(
                count("*").alias("views"),
                hll_sketch_agg("user_id", _SKETCH_SIZE_LOG2).alias("sketch"),
            )
        )
        estimates_table.upsert(explode_windows(panes, windows), batch_id)

    return job.each_batch(views, upsert_sketches)


def _merge_sketches(stored: DataFrame, panes: DataFrame) -> DataFrame:
    return (
        stored.drop("visitors")
        .unionByName(panes)
        .groupBy("window_end_ms")
        .agg(F.sum("views").alias("views"), hll_union_agg("sketch").alias("sketch"))
        .withColumn("visitors", hll_sketch_estimate("sketch"))
    )


def unique_visitors_exact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `unique_visitors_job` over the stored behaviour log and return its counts."""
    source = get_stored_source(spark, data_dir, BEHAVIOR)
    job = unique_visitors_job(spark, source, new_folder(spark, "visitors"))
    return job.finish().read("visitors")


def unique_visitors_bitmap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `unique_visitors_bitmap_job` over the stored behaviour log and return its counts."""
    source = get_stored_source(spark, data_dir, BEHAVIOR)
    job = unique_visitors_bitmap_job(spark, source, new_folder(spark, "visitors"))
    return job.finish().read("visitors")


def unique_visitors_sliding_approx_stream(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run `sliding_visitors_job` over the stored behaviour log and return its estimates."""
    source = get_stored_source(spark, data_dir, BEHAVIOR)
    job = sliding_visitors_job(spark, source, new_folder(spark, "visitors"))
    return job.finish().read("visitors").drop("sketch")


def unique_visitors_running_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the behaviour log through `running_visitors_job` and return its `feed` table."""
    replay = Replay(spark, data_dir, BEHAVIOR)
    job = running_visitors_job(spark, *replay.sources, new_folder(spark, "visitors"))
    return replay.through(job).read("feed")
