"""Streaming jobs that derive hot pages, late views and sessions from raw access-log lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, when

from shoptide.functions.time import DAY, floor_to
from shoptide.operators.sessions import (
    SESSION_GAP,
    sessionize,
    aggregate_partial_sessions,
)
from shoptide.operators.windows import SlidingWindows, sliding_top_n, sum_spans
from shoptide.plans.pages.rankings import (
    MAX_OUT_OF_ORDERNESS,
    ALLOWED_LATENESS,
    WINDOW_LENGTH,
    WINDOW_SLIDE,
    TOP_N,
    LatenessPolicy,
    build_count_history,
    build_ranking_versions,
)
from shoptide.sinks.upsert import merge_by_replacing
from shoptide.sources.feeds import ACCESS
from shoptide.streaming import Source, StreamJob
from shoptide.streaming.event_order import Patience, process_in_event_order
from shoptide.streaming.replay import Replay
from shoptide.streaming.steps import Step, process_in_arrival_order
from shoptide.workspace import new_folder

LATE_VIEW_SCHEMA = "seq bigint, url string, ts bigint, clock_ts bigint, missed_windows int, kind string"
SESSION_SCHEMA = "ip string, start_ts bigint, end_ts bigint, views bigint, entry_url string, exit_url string"


def hot_pages_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    disorder: int = MAX_OUT_OF_ORDERNESS,
    lateness: int = ALLOWED_LATENESS,
    top: int = TOP_N,
) -> StreamJob:
    """Upsert the most requested pages of each closed window into the `rankings` table.

    Views up to `lateness` seconds late update the affected rankings. Views that miss all of their
    windows go to the `late_views` table. Only counts that can still change are kept in state.
    """
    policy = LatenessPolicy(SlidingWindows(length, slide), disorder, lateness)
    job = StreamJob(spark, output)
    late_views_table = job.log_table("late_views", LATE_VIEW_SCHEMA)
    rankings_table = job.window_table(
        "rankings",
        "window_end_ms bigint, rank_no int, url string, views bigint",
        slide,
        merge_by_replacing("window_end_ms", "rank_no"),
    )

    def process_step(step: Step) -> None:
        views = step.cache(policy.counted(step.clocked()))
        step.divert(
            late_views_table, _find_late_views(views, policy), col("kind") == "late"
        )
        spans = step.with_carried(
            views.selectExpr("url", "first_end", "last_end", "1L AS views")
        )
        window_end_range = (step.since - policy.patience, step.until - policy.disorder)
        step.upsert(
            rankings_table,
            sliding_top_n(spans, policy.windows, "url", top, ending=window_end_range),
        )
        active_spans = spans.where(col("last_end") > step.until - policy.patience)
        step.carry(sum_spans(active_spans, ["url"], ["views"]))

    return process_in_arrival_order(
        job, _read_page_view_feed(job, source, "url"), process_step
    )


def late_page_views_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    disorder: int = MAX_OUT_OF_ORDERNESS,
    lateness: int = ALLOWED_LATENESS,
) -> StreamJob:
    """Append views that miss some or all of their windows to the `late_views` table."""
    policy = LatenessPolicy(SlidingWindows(length, slide), disorder, lateness)
    job = StreamJob(spark, output)
    late_views_table = job.log_table("late_views", LATE_VIEW_SCHEMA)

    def process_step(step: Step) -> None:
        step.append(
            late_views_table, _find_late_views(policy.counted(step.clocked()), policy)
        )

    return process_in_arrival_order(
        job, _read_page_view_feed(job, source, "url"), process_step
    )


def hot_pages_revisions_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    disorder: int = MAX_OUT_OF_ORDERNESS,
    lateness: int = ALLOWED_LATENESS,
    top: int = TOP_N,
) -> StreamJob:
    """Append every revision of each window's formatted top-N report to the `reports` table.

    The first revision is emitted when the window closes. Another is emitted whenever event time
    advances past a second (`clock_ts`) in which late views changed the ranking. The output is
    independent of micro-batch boundaries.
    """
    policy = LatenessPolicy(SlidingWindows(length, slide), disorder, lateness)
    job = StreamJob(spark, output)
    reports_table = job.log_table(
        "reports", "window_end_ms bigint, revision int, clock_ts bigint, report string"
    )

    def process_step(step: Step) -> None:
        # Null out `clock_ts` for on-time views (all windows still open) so they aggregate together.
        is_late = col("clock_ts") - disorder >= policy.windows.first_end(col("ts"))
        grouped_views = step.clocked().groupBy(
            "url",
            floor_to(col("ts"), slide).alias("ts"),
            when(is_late, col("clock_ts")).alias("clock_ts"),
        )
        window_end_range = (step.since - policy.patience, step.until - policy.disorder)
        view_counts = step.cache(
            step.with_carried(grouped_views.agg(count("*").alias("views")))
        )
        versions = build_ranking_versions(
            step.cache(build_count_history(view_counts, policy, top, window_end_range)),
            top,
        )
        step.append(
            reports_table,
            versions.where(col("clock_ts").between(step.since, step.until - 1)),
        )
        step.carry(view_counts.where(col("ts") + length > step.until - policy.patience))

    return process_in_arrival_order(
        job, _read_page_view_feed(job, source, "url"), process_step
    )


def web_sessions_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    gap: int = SESSION_GAP,
    max_delay: int | None = None,
    max_jump: int = DAY,
) -> StreamJob:
    """Append each client IP's sessions, with entry and exit pages, to the `sessions` table.

    A session is emitted once no view up to `max_delay` seconds late can extend it or merge it with
    another. An open session takes one row of state regardless of its length. A view more than
    `max_jump` seconds ahead of the others does not advance the watermark.
    """
    job = StreamJob(spark, output)
    sessions_table = job.log_table("sessions", SESSION_SCHEMA)

    def process_step(step: Step) -> None:
        view = struct("ts", "seq", "url")
        entry_exit_aggs = [F.min(view).alias("entry"), F.max(view).alias("exit")]
        partial_sessions = aggregate_partial_sessions(
            step.rows, ["ip"], gap, count("*").alias("views"), *entry_exit_aggs
        )
        merged_sessions = step.cache(
            sessionize(step.with_carried(partial_sessions.drop("stretch")), ["ip"], gap)
            .groupBy("ip", col("session_start").alias("start_ts"))
            .agg(
                F.max("end_ts").alias("end_ts"),
                F.sum("views").alias("views"),
                F.min("entry").alias("entry"),
                F.max("exit").alias("exit"),
            )
        )
        is_closed = col("end_ts") + gap < step.until
        url_cols = {"entry_url": col("entry.url"), "exit_url": col("exit.url")}
        step.append(
            sessions_table, merged_sessions.where(is_closed).withColumns(url_cols)
        )
        step.carry(merged_sessions.where(~is_closed))

    views = _read_page_view_feed(job, source, "ip", "url")
    return process_in_event_order(
        job, views, process_step, Patience(max_delay, max_jump)
    )


def _read_page_view_feed(
    job: StreamJob, source: Source, *extra_cols: str
) -> dict[str, DataFrame]:
    return {
        "views": job.intake(
            source, ACCESS, ["ts"], keeps=extra_cols, wanted="is_page_view"
        )
    }


def _find_late_views(views: DataFrame, policy: LatenessPolicy) -> DataFrame:
    windows = policy.windows
    skipped_windows = (col("first_end") - windows.first_end(col("ts"))) / windows.slide
    return views.where(skipped_windows > 0).withColumns(
        {
            "missed_windows": least(skipped_windows, lit(windows.per_row)).cast("int"),
            "kind": when(skipped_windows >= windows.per_row, "late").otherwise(
                "partly_late"
            ),
        }
    )


def hot_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access log through `hot_pages_job` and return the final rankings."""
    replay = Replay(spark, data_dir, ACCESS)
    job = hot_pages_job(spark, *replay.sources, new_folder(spark, "hot-pages"))
    return replay.through(job).read("rankings")


def late_page_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access log through `late_page_views_job` and return the late views."""
    replay = Replay(spark, data_dir, ACCESS)
    job = late_page_views_job(spark, *replay.sources, new_folder(spark, "late-views"))
    return replay.through(job).read("late_views")


def hot_pages_ranking_revisions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access log through `hot_pages_revisions_job` and return the reports."""
    replay = Replay(spark, data_dir, ACCESS)
    job = hot_pages_revisions_job(
        spark, *replay.sources, new_folder(spark, "hot-pages")
    )
    return replay.through(job).read("reports")


def web_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the access log through `web_sessions_job` and return the sessions."""
    replay = Replay(spark, data_dir, ACCESS)
    job = web_sessions_job(spark, *replay.sources, new_folder(spark, "web-sessions"))
    return replay.through(job).read("sessions")
