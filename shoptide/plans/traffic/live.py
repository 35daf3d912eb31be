"""Streaming jobs that compute page views and the hourly dashboard from behaviour events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by

from shoptide.functions.time import HOUR
from shoptide.sinks.upsert import merge_by_replacing
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.tables import IS_VIEW
from shoptide.streaming import Source, StreamJob
from shoptide.streaming.replay import get_stored_source
from shoptide.streaming.state import (
    PERIOD_KEYS,
    PackedWindows,
    count_in_state,
    sightings,
    window_end_ms,
)
from shoptide.workspace import new_folder

DASHBOARD_SCHEMA = "window_end_ms bigint, views bigint, visitors bigint, top_item_id bigint, top_item_views bigint"


def page_views_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    length: int = HOUR,
    max_delay: int | None = None,
) -> StreamJob:
    """Maintain the site's total page views per hour in the `page_views` table.

    Rows are pre-aggregated map-side, so each hour's reducer sums one partial count per task
    instead of receiving the raw views. No salting is needed.
    """
    job = StreamJob(spark, output)
    views = job.intake(source, BEHAVIOR, ["ts"], wanted=IS_VIEW)
    totals_table = job.window_table(
        "page_views",
        "window_end_ms bigint, views bigint",
        length,
        merge_by_replacing("window_end_ms"),
    )

    def count_views(windowed_views: DataFrame) -> DataFrame:
        return windowed_views.groupBy(*PERIOD_KEYS).agg(count("*").alias("views"))

    def upsert_batch(updated_counts: DataFrame, batch_id: int) -> None:
        totals_table.upsert(updated_counts.select(window_end_ms(), "views"), batch_id)

    return count_in_state(
        job, views, PackedWindows.tumbling(length), count_views, upsert_batch, max_delay
    )


def behavior_dashboard_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    length: int = HOUR,
    max_delay: int | None = None,
) -> StreamJob:
    """Maintain each hour's views, exact unique visitors and top item in the `dashboard` table.

    The three metrics share one source read, one state store and one write, so they stay
    consistent no matter when the job is stopped.
    """
    job = StreamJob(spark, output)
    views = job.intake(
        source, BEHAVIOR, ["ts"], keeps=["user_id", "item_id"], wanted=IS_VIEW
    )
    dashboard_table = job.window_table(
        "dashboard",
        DASHBOARD_SCHEMA,
        length,
        lambda stored, updates: _merge_metrics(stored.unionByName(updates)),
    )

    def count_views(windowed_views: DataFrame) -> DataFrame:
        unpivot_expr = (
            "stack(3, 'site', 0L, 'user', user_id, 'item', item_id) AS (subject, id)"
        )
        return sightings(
            windowed_views.selectExpr(*PERIOD_KEYS, unpivot_expr).where(
                "id IS NOT NULL"
            ),
            "subject",
            "id",
        )

    def upsert_batch(updated_counts: DataFrame, batch_id: int) -> None:
        updates = updated_counts.select(
            window_end_ms(),
            expr("if(subject = 'site', sightings, NULL) AS views"),
            expr("bigint(subject = 'user' AND is_new) AS visitors"),
            expr("if(subject = 'item', id, NULL) AS top_item_id"),
            expr("if(subject = 'item', sightings, NULL) AS top_item_views"),
        )
        dashboard_table.upsert(_merge_metrics(updates), batch_id)

    return count_in_state(
        job, views, PackedWindows.tumbling(length), count_views, upsert_batch, max_delay
    )


def _merge_metrics(metrics: DataFrame) -> DataFrame:
    """Merge metrics per window, taking the max of cumulative views and summing visitor deltas."""
    item_sort_key = expr(
        "if(top_item_id IS NULL, NULL, struct(-top_item_views, top_item_id))"
    )
    return metrics.groupBy("window_end_ms").agg(
        F.max("views").alias("views"),
        F.sum("visitors").alias("visitors"),
        min_by("top_item_id", item_sort_key).alias("top_item_id"),
        F.max("top_item_views").alias("top_item_views"),
    )


def page_views_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `page_views_job` over the stored behaviour log and return its totals."""
    source = get_stored_source(spark, data_dir, BEHAVIOR)
    job = page_views_job(spark, source, new_folder(spark, "page-views"))
    return job.finish().read("page_views")


def behavior_dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `behavior_dashboard_job` over the stored behaviour log and return its metrics."""
    source = get_stored_source(spark, data_dir, BEHAVIOR)
    job = behavior_dashboard_job(spark, source, new_folder(spark, "dashboard"))
    return job.finish().read("dashboard")
