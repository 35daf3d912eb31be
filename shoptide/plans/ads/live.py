"""Streaming jobs that filter click fraud and count ad clicks per province."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from shoptide.concurrency import run_concurrently
from shoptide.frames import union_by_name
from shoptide.functions.time import (
    DAY,
    MAX_WINDOW_SECONDS,
    MINUTE,
    SHOP_ZONE,
    day_number,
    local_day,
)
from shoptide.operators.ranking import top_n
from shoptide.operators.windows import (
    SlidingWindows,
    clip_spans,
    sliding_totals,
    sum_spans,
    with_window_span,
)
from shoptide.plans.ads.clicks import DAILY_CLICK_LIMIT, CLICK_FIELDS
from shoptide.plans.ads.reports import WINDOW_LENGTH, WINDOW_SLIDE
from shoptide.sinks.upsert import merge_by_summing
from shoptide.sources.feeds import AD_CLICK
from shoptide.streaming import Source, StreamJob
from shoptide.streaming.horizon import foreach_on_time_batch
from shoptide.streaming.intake import with_seq
from shoptide.streaming.job import BatchHandler
from shoptide.streaming.replay import Replay
from shoptide.streaming.steps import Step, process_in_arrival_order
from shoptide.workspace import materialize, new_folder

CLICK_SCHEMA = (
    "seq bigint, kind string, user_id string, ad_id string, province string, ts bigint, "
    "local_day date"
)
COUNT_SCHEMA = "window_end_ms bigint, province string, cnt bigint"

_QUOTA_KEY = ["day_no", "user_id", "ad_id"]
_QUOTA_SCHEMA = "day_no bigint, user_id string, ad_id string, arrival_no int"


def ad_click_filter_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    bound: int = DAILY_CLICK_LIMIT,
    zone: str = SHOP_ZONE,
    max_delay: int | None = None,
) -> StreamJob:
    """Write the first `bound` clicks per user, ad and day to the `accepted` table.

    The next click goes to `blacklist` as that day's only alert, and the rest are dropped. Clicks
    are counted in arrival order, each toward its event date in time zone `zone`. If `max_delay` is
    set, clicks delayed beyond it go to the `late` table, and expired days are never read again.
    """
    job = StreamJob(spark, output)
    handlers = {
        kind: job.log_table(kind, CLICK_SCHEMA).append
        for kind in ("accepted", "blacklist")
    }
    return filter_clicks(job, source, handlers, bound, zone, max_delay)


def ad_clicks_by_province_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    bound: int = DAILY_CLICK_LIMIT,
    zone: str = SHOP_ZONE,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    max_delay: int | None = None,
) -> StreamJob:
    """Upsert sliding window counts of accepted clicks into the `province_clicks` table.

    Users who exceed the daily limit `bound` are written to `blacklist`, once per ad and day.
    """
    windows = SlidingWindows(length, slide)
    job = StreamJob(spark, output)
    merge_counts = merge_by_summing("window_end_ms", "province")
    counts_table = job.window_table(
        "province_clicks", COUNT_SCHEMA, slide, merge_counts
    )

    def upsert_counts(accepted_clicks: DataFrame, batch_id: int) -> None:
        spans = _to_count_spans(accepted_clicks, windows)
        counts_table.upsert(
            sliding_totals(spans, windows, ["province"], ["cnt"]), batch_id
        )

    handlers = {
        "accepted": upsert_counts,
        "blacklist": job.log_table("blacklist", CLICK_SCHEMA).append,
    }
    return filter_clicks(
        job, source, handlers, bound, zone, max_delay, MAX_WINDOW_SECONDS
    )


def ad_clicks_bounded_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    bound: int = DAILY_CLICK_LIMIT,
    zone: str = SHOP_ZONE,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    max_delay: int = MINUTE,
) -> StreamJob:
    """Filter fraud and count clicks per province with bounded state, emitting each count once.

    A click more than `max_delay` seconds behind any earlier arrival is written unchanged to `late`.
    A window is appended to `province_clicks` once no on-time click can change it, and alerts go to
    `blacklist`. State holds only the quotas of open days and the counts of open windows.
    """
    windows = SlidingWindows(length, slide)
    job = StreamJob(spark, output)
    late_table = job.log_table("late", AD_CLICK.schema)
    blacklist_table = job.log_table("blacklist", CLICK_SCHEMA)
    counts_table = job.log_table("province_clicks", COUNT_SCHEMA)

    def process_step(step: Step) -> None:
        previous_watermark = step.since - max_delay
        watermark = step.until - max_delay
        is_late = col("ts") < col("clock_ts") - max_delay
        clicks = step.divert(late_table, step.cache(step.clocked()), is_late)
        quota_state = step.carried(_QUOTA_SCHEMA, "quotas")
        classified_clicks = materialize(
            _apply_click_quota(
                clicks.select("*", day_number(zone)), quota_state, bound, zone
            )
        )
        step.append(blacklist_table, classified_clicks.where("kind = 'blacklist'"))
        # No time zone is a full day behind UTC, so older days have ended and can be evicted.
        quota_usage = _aggregate_quota_usage(
            quota_state.unionByName(classified_clicks.select(quota_state.columns))
        )
        step.carry(quota_usage.where(col("day_no") >= watermark // DAY - 1), "quotas")

        spans = step.with_carried(
            _to_count_spans(classified_clicks.where("kind = 'accepted'"), windows)
        )
        finalized_spans = clip_spans(spans, windows, previous_watermark, watermark)
        step.append(
            counts_table,
            sliding_totals(finalized_spans, windows, ["province"], ["cnt"]),
        )
        step.carry(
            sum_spans(spans.where(col("last_end") > watermark), ["province"], ["cnt"])
        )

    return process_in_arrival_order(
        job,
        {"clicks": _read_click_stream(job, source, MAX_WINDOW_SECONDS)},
        process_step,
    )


def filter_clicks(
    job: StreamJob,
    source: Source,
    handlers: dict[str, BatchHandler],
    bound: int,
    zone: str,
    max_delay: int | None = None,
    furthest: int | None = None,
) -> StreamJob:
    """Route each micro-batch's 'accepted' and 'blacklist' clicks to the matching `handlers`.

    The `daily_clicks` table tracks quota usage in a few rows per key, however often a bot clicks.
    Each micro-batch reads state only for the days it contains.
    """
    quota_table = job.growing_table(
        "daily_clicks", f"{_QUOTA_SCHEMA}, batch_id bigint", col("day_no")
    )

    def filter_batch(batch: DataFrame, batch_id: int) -> None:
        clicks = with_seq(batch, batch_id).select("*", day_number(zone))
        quota_state = quota_table.read_around(clicks).where(col("batch_id") < batch_id)
        classified_clicks = materialize(
            _apply_click_quota(clicks, quota_state, bound, zone)
        )
        write_tasks = [
            partial(handler, classified_clicks.where(col("kind") == kind), batch_id)
            for kind, handler in handlers.items()
        ]
        quota_updates = classified_clicks.withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )
        run_concurrently(
            job.spark, [*write_tasks, partial(quota_table.append, quota_updates)]
        )

    return foreach_on_time_batch(
        job, _read_click_stream(job, source, furthest), filter_batch, max_delay
    )


def _read_click_stream(
    job: StreamJob, source: Source, furthest: int | None
) -> DataFrame:
    return job.intake(
        source, AD_CLICK, CLICK_FIELDS, keeps=["province", "city"], furthest=furthest
    )


def _apply_click_quota(
    clicks: DataFrame, quota_state: DataFrame, bound: int, zone: str
) -> DataFrame:
    """Return accepted and alert-triggering clicks, continuing `arrival_no` from `quota_state`."""
    quota_usage = _aggregate_quota_usage(quota_state).withColumnRenamed(
        "arrival_no", "used"
    )
    kind = when(col("arrival_no") <= bound, "accepted").otherwise("blacklist")
    return (
        top_n(clicks, _QUOTA_KEY, ["seq"], bound + 1)
        .join(quota_usage, _QUOTA_KEY, "left")
        .withColumn("arrival_no", expr("coalesce(used, 0) + rank_no"))
        .where(col("arrival_no") <= bound + 1)
        .select(*_QUOTA_KEY, "arrival_no", "seq", kind.alias("kind"), "province", "ts")
        .select("*", local_day(zone))
    )


def _aggregate_quota_usage(quotas: DataFrame) -> DataFrame:
    return quotas.groupBy(_QUOTA_KEY).agg(F.max("arrival_no").alias("arrival_no"))


def _to_count_spans(accepted_clicks: DataFrame, windows: SlidingWindows) -> DataFrame:
    return with_window_span(accepted_clicks, windows).selectExpr(
        "province", "first_end", "last_end", "1L AS cnt"
    )


def ad_click_filter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the click log through `ad_click_filter_job` and return accepted clicks and alerts."""
    replay = Replay(spark, data_dir, AD_CLICK)
    job = ad_click_filter_job(spark, *replay.sources, new_folder(spark, "ad-clicks"))
    return replay.through(job).read("accepted", "blacklist")


def ad_clicks_by_province_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the click log through `ad_clicks_by_province_job` and return the counts."""
    replay = Replay(spark, data_dir, AD_CLICK)
    job = ad_clicks_by_province_job(
        spark, *replay.sources, new_folder(spark, "ad-clicks")
    )
    return replay.through(job).read("province_clicks")


def ad_clicks_bounded_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through `ad_clicks_bounded_job` and return late clicks, alerts and counts."""
    replay = Replay(spark, data_dir, AD_CLICK)
    job = ad_clicks_bounded_job(spark, *replay.sources, new_folder(spark, "ad-clicks"))
    replay.through(job)
    click_cols = ["seq", "user_id", "ad_id", "province", "ts"]
    return union_by_name(
        [
            job.read("late").selectExpr("'late' AS kind", *click_cols),
            job.read("blacklist").select("kind", *click_cols),
            job.read("province_clicks").withColumn("kind", lit("count")),
        ]
    )
