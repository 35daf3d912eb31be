"""Audits of out-of-order events and the data lost by dropping late records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, expr, inline, lit

from shoptide.frames import create_literal_df, union_by_name
from shoptide.functions.time import hour_end_ms
from shoptide.operators.timeline import Timeline, max_aggregate
from shoptide.sources.feeds import BEHAVIOR, CSV_FEEDS
from shoptide.sources.tables import IS_VIEW, read_log


def page_views_late_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total and on-time hourly page views under a zero-delay watermark.

    The watermark is advanced either by views only or by all behaviour records, which corresponds
    to declaring it after or before the view filter.
    """
    events = read_log(spark, data_dir, BEHAVIOR, "ts").withColumn(
        "is_view", expr(IS_VIEW)
    )
    watermarked = Timeline.of(events, [], ["seq"]).before(
        by_views=max_aggregate(expr("if(is_view, ts, NULL)")),
        by_all_rows=max_aggregate(col("ts")),
    )
    on_time_counts = [
        expr(
            f"count_if({watermark} IS NULL OR {watermark} * 1000 < window_end_ms) AS on_time_{watermark}"
        )
        for watermark in ("by_views", "by_all_rows")
    ]
    views = watermarked.rows.where("is_view").select("*", hour_end_ms())
    return views.groupBy("window_end_ms").agg(
        count("*").alias("views"), *on_time_counts
    )


def feed_disorder_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    waits: Sequence[int] = (0, 1, 3, 61, 900, 3600),
) -> DataFrame:
    """Count late rows per feed for each watermark delay in `waits`, to tune a job's `max_delay`.

    A row's lag is how far it is behind the maximum event time seen before it arrived. Empty
    feeds are included in the result.
    """
    feeds = CSV_FEEDS.values()
    logs = [
        read_log(spark, data_dir, feed, "ts").select(
            lit(feed.table).alias("feed"), "seq", "ts"
        )
        for feed in feeds
    ]
    timeline = Timeline.of(union_by_name(logs), ["feed"], ["seq"])
    lags = timeline.before(clock_ts=max_aggregate(col("ts"))).rows.selectExpr(
        "feed", "greatest(clock_ts - ts, 0) AS lag"
    )
    feed_names_df = create_literal_df(
        spark, [{"feed": feed.table} for feed in feeds], "feed string"
    )
    late_counts = [
        expr(
            f"struct({delay} AS allowed_seconds, count_if(lag > {delay}) AS late_rows)"
        )
        for delay in waits
    ]
    return (
        union_by_name([lags, feed_names_df])
        .groupBy("feed")
        .agg(
            count("lag").alias("row_count"),
            array(*late_counts).alias("late"),
            expr("coalesce(max(lag), 0) AS max_lag_seconds"),
        )
        .select("*", inline("late"))
        .select("feed", "allowed_seconds", "row_count", "late_rows", "max_lag_seconds")
    )
