"""Streaming and batch aggregations of app-promotion events by channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from shoptide.functions.time import HOUR, hour_end_ms
from shoptide.operators.windows import (
    SlidingWindows,
    compute_span_totals,
    sliding_totals,
    with_window_span,
)
from shoptide.sinks.upsert import merge_by_summing
from shoptide.sources.feeds import PROMOTION
from shoptide.sources.tables import read_log
from shoptide.streaming import Source, StreamJob
from shoptide.streaming.replay import get_stored_source
from shoptide.workspace import new_folder

WINDOW_LENGTH = HOUR
WINDOW_SLIDE = 3

_GROUP_KEYS = ("channel", "behavior")
_IS_NOT_UNINSTALL = "behavior IS DISTINCT FROM 'UNINSTALL'"
_FUNNEL = {
    "click_count": "CLICK",
    "installs": "INSTALL",
    "registrations": "REGISTER",
    "uninstalls": "UNINSTALL",
}


def channel_promotion_job(
    spark: SparkSession,
    source: Source,
    output: str,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
) -> StreamJob:
    """Maintain sliding window counts per channel and behaviour, excluding uninstalls.

    Each micro-batch's counts are added to the totals in the `counts` table. That table is the
    job's only state, so late events are always counted.
    """
    windows = SlidingWindows(length, slide)
    job = StreamJob(spark, output)
    events = job.intake(
        source, PROMOTION, ["ts_ms"], keeps=_GROUP_KEYS, wanted=_IS_NOT_UNINSTALL
    )
    counts_table = job.window_table(
        "counts",
        "window_end_ms bigint, channel string, behavior string, cnt bigint",
        slide,
        merge_by_summing("window_end_ms", *_GROUP_KEYS),
    )

    def upsert_counts(batch: DataFrame, batch_id: int) -> None:
        counts_table.upsert(
            sliding_totals(
                _with_window_spans(batch, windows), windows, _GROUP_KEYS, ["cnt"]
            ),
            batch_id,
        )

    return job.each_batch(events, upsert_counts)


def channel_promotion_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `channel_promotion_job` over the stored log and return its counts."""
    source = get_stored_source(spark, data_dir, PROMOTION)
    job = channel_promotion_job(spark, source, new_folder(spark, "promotion"))
    return job.finish().read("counts")


def channel_promotion_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
) -> DataFrame:
    """Backfill sliding window counts per channel and behaviour, excluding uninstalls."""
    windows = SlidingWindows(length, slide)
    events = read_log(spark, data_dir, PROMOTION, "ts_ms").where(_IS_NOT_UNINSTALL)
    return sliding_totals(
        _with_window_spans(events, windows), windows, _GROUP_KEYS, ["cnt"]
    )


def channel_promotion_peaks(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
) -> DataFrame:
    """Return the earliest peak sliding window per channel and behaviour, excluding uninstalls."""
    windows = SlidingWindows(length, slide)
    events = read_log(spark, data_dir, PROMOTION, "ts_ms").where(_IS_NOT_UNINSTALL)
    # Each event counts for exactly one window length, so total events = time-weighted sum / length.
    time_weighted_sum = f"sum(cnt * (last_end - first_end + {slide}))"
    return (
        compute_span_totals(
            _with_window_spans(events, windows), windows, _GROUP_KEYS, ["cnt"]
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            expr(f"{time_weighted_sum} div {length} AS total_events"),
            F.max("cnt").alias("peak_events"),
            expr("min_by(first_end, struct(-cnt, first_end)) * 1000 AS peak_end_ms"),
        )
    )


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly installs per click, registrations per install and uninstalls by channel."""
    stage_counts = [
        count_if(col("behavior") == stage).alias(name)
        for name, stage in _FUNNEL.items()
    ]
    return (
        _with_epoch_seconds(read_log(spark, data_dir, PROMOTION, "ts_ms"))
        .groupBy(hour_end_ms(), "channel")
        .agg(*stage_counts, count("*").alias("events"))
        .selectExpr(
            "* EXCEPT (events)",
            f"events - ({' + '.join(_FUNNEL)}) AS other_events",
            "try_divide(installs, click_count) AS install_rate",
            "try_divide(registrations, installs) AS register_rate",
        )
    )


def _with_epoch_seconds(events: DataFrame) -> DataFrame:
    return events.withColumn("ts", expr("(ts_ms - pmod(ts_ms, 1000)) div 1000"))


def _with_window_spans(events: DataFrame, windows: SlidingWindows) -> DataFrame:
    return with_window_span(_with_epoch_seconds(events), windows).withColumn(
        "cnt", lit(1)
    )
