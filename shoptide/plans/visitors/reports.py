"""Batch reports on historical visitors and sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    min_by,
)

from shoptide.functions.hashing import BITMAP_SIZE_LOG2, visitor_bit_index
from shoptide.functions.time import DAY, HOUR, hour_end_ms, local_day
from shoptide.operators.sessions import (
    SESSION_GAP,
    sessionize,
    aggregate_partial_sessions,
    stretch,
)
from shoptide.operators.skew import salted_join
from shoptide.operators.timeline import Timeline, total
from shoptide.operators.windows import (
    SlidingWindows,
    distinct_key_spans,
    sliding_totals,
)
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.tables import IS_VIEW, read_log, read_views
from shoptide.workspace import materialize


def unique_visitors_bitmap_backfill(
    spark: SparkSession, data_dir: str, *, size_log2: int = BITMAP_SIZE_LOG2
) -> DataFrame:
    """Backfill the cardinality of each hour's visitor bitmap from historical data.

    The bitmap is sparse, with one row per non-zero 64-bit word.
    """
    return (
        read_views(spark, data_dir, "user_id", "ts")
        .select(hour_end_ms(), visitor_bit_index(size_log2))
        .groupBy("window_end_ms", expr("bit_no div 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit_no % 64))) AS word"))
        .groupBy("window_end_ms")
        .agg(F.sum(bit_count("word")).alias("visitors"))
    )


def unique_visitors_running(
    spark: SparkSession, data_dir: str, *, size_log2: int = BITMAP_SIZE_LOG2
) -> DataFrame:
    """Return the running hourly visitor count, with one row per view that sets a new bitmap bit."""
    first_views = (
        read_views(spark, data_dir, "user_id", "ts")
        .groupBy(hour_end_ms(), visitor_bit_index(size_log2))
        .agg(F.min("seq").alias("seq"), min_by("user_id", "seq").alias("user_id"))
    )
    timeline = Timeline.of(materialize(first_views), ["window_end_ms"], ["seq"])
    return timeline.before(earlier=total(lit(1))).rows.selectExpr(
        "window_end_ms",
        "coalesce(earlier, 0) + 1 AS visitors",
        "seq",
        "user_id",
        "bit_no",
    )


def unique_visitors_bitmap_error(
    spark: SparkSession, data_dir: str, *, sizes_log2: Sequence[int] = (16, 20, 24, 29)
) -> DataFrame:
    """Measure the hourly visitor undercount caused by hash collisions at several bitmap sizes."""
    visitors = read_views(spark, data_dir, "user_id", "ts").select(
        hour_end_ms(), "user_id"
    )
    return (
        visitors.distinct()
        .select("window_end_ms", visitor_bit_index(max(sizes_log2)))
        .withColumn("size_log2", explode(lit(list(sizes_log2))))
        .groupBy("window_end_ms", "size_log2")
        .agg(
            count("*").alias("exact_visitors"),
            expr(
                "count(DISTINCT bit_no % shiftleft(1L, size_log2)) AS bitmap_visitors"
            ),
        )
        .withColumn("lost_visitors", expr("exact_visitors - bitmap_visitors"))
    )


def rolling_active_visitors(
    spark: SparkSession, data_dir: str, *, length: int = DAY, slide: int = HOUR
) -> DataFrame:
    """Count exact distinct and new visitors per sliding window (by default 24 hours, hourly)."""
    windows = SlidingWindows(length, slide)
    user_spans = distinct_key_spans(
        read_views(spark, data_dir, "user_id", "ts"), windows, ["user_id"]
    )
    span_counts = user_spans.selectExpr(
        "*", "1 AS visitors", "int(is_first) AS new_visitors"
    )
    return sliding_totals(span_counts, windows, [], ["visitors", "new_visitors"])


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for cohorts of visitors first seen on the same local day."""
    user_days = (
        read_views(spark, data_dir, "user_id", "ts")
        .select("user_id", local_day())
        .distinct()
    )
    cohort_activity = (
        user_days.withColumn(
            "cohort_day", F.min("local_day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_day", datediff("local_day", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_day"))
    return cohort_activity.withColumn("cohort_users", cohort_size).selectExpr(
        "cohort_day",
        "day_offset",
        "cohort_users",
        "active_users",
        "active_users / cohort_users AS retention",
    )


def visitor_sessions(
    spark: SparkSession, data_dir: str, *, gap: int = SESSION_GAP
) -> DataFrame:
    """Return activity counts per user session, split on inactivity of over `gap` seconds."""
    events = read_log(spark, data_dir, BEHAVIOR, "user_id", "ts")
    count_conditions = {
        "event_count": "true",
        "views": IS_VIEW,
        "buys": "behavior = 'buy'",
    }
    aggregates = [
        expr(f"count_if({condition})").alias(name)
        for name, condition in count_conditions.items()
    ]
    partial_sessions = sessionize(
        aggregate_partial_sessions(events, ["user_id"], gap, *aggregates),
        ["user_id"],
        gap,
    )
    partial_sessions = materialize(partial_sessions)

    # Keep items as rows rather than collecting a set, which is unbounded for a crawler.
    item_events = events.where("item_id IS NOT NULL").select(
        "user_id", stretch(gap), "item_id", "seq"
    )
    session_items = salted_join(
        item_events,
        partial_sessions.select("user_id", "stretch", "session_start"),
        ["user_id", "stretch"],
    )
    distinct_items = session_items.select(
        "user_id", "session_start", "item_id"
    ).distinct()
    return (
        partial_sessions.unionByName(distinct_items, allowMissingColumns=True)
        .groupBy("user_id", col("session_start").alias("start_ts"))
        .agg(
            F.max("end_ts").alias("end_ts"),
            *(F.sum(name).alias(name) for name in count_conditions),
            count("item_id").alias("distinct_items"),
        )
    )
