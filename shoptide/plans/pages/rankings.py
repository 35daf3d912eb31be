"""Top pages by view count, and the corrections that late events cause.

A view's event-time clock (`clock_ts`) is the maximum timestamp of the views that arrived before it.
A window closes when the clock is `disorder` seconds past its end, and accepts late updates for
another `lateness` seconds.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    expr,
    lag,
    lead,
    least,
    lit,
    row_number,
)

from shoptide.functions.time import MINUTE, floor_to
from shoptide.operators.ranking import render_reports, top_n
from shoptide.operators.timeline import Timeline, total, with_event_time_clock
from shoptide.operators.windows import (
    SlidingWindows,
    explode_windows,
    clip_spans,
    compute_span_totals,
    sliding_top_n,
    lookup_window_totals,
    with_window_span,
)
from shoptide.sinks.tables import replace_table
from shoptide.sources.access_log import read_page_views
from shoptide.workspace import materialize, new_folder

WINDOW_LENGTH = 10 * MINUTE
WINDOW_SLIDE = 5
MAX_OUT_OF_ORDERNESS = 1
ALLOWED_LATENESS = MINUTE
TOP_N = 5


@dataclass(frozen=True)
class LatenessPolicy:
    """Uses `clock_ts` to determine the windows in which a view is on time, late or dropped."""

    windows: SlidingWindows
    disorder: int = MAX_OUT_OF_ORDERNESS
    lateness: int = ALLOWED_LATENESS

    @property
    def patience(self) -> int:
        """Seconds from the end of a window until it is finalized."""
        return self.disorder + self.lateness

    def counted(self, views: DataFrame) -> DataFrame:
        """Add the span of windows in which each view is counted, whether on time or late."""
        return with_window_span(views, self.windows, col("clock_ts") - self.patience)

    def in_time(self, views: DataFrame) -> DataFrame:
        """Add the span of windows that are still open when each view arrives."""
        return with_window_span(views, self.windows, col("clock_ts") - self.disorder)

    def correcting(self, views: DataFrame) -> DataFrame:
        """Add the span of closed windows that each view can update within the allowed lateness."""
        last_closed_end = floor_to(col("clock_ts") - self.disorder, self.windows.slide)
        spans = self.counted(views.where("clock_ts IS NOT NULL"))
        return spans.withColumn("last_end", least("last_end", last_closed_end))


def hot_pages_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    top: int = TOP_N,
) -> DataFrame:
    """Overwrite the `rankings` table with the top pages per window, including all late events."""
    windows = SlidingWindows(length, slide)
    spans = with_window_span(read_page_views(spark, data_dir), windows).withColumn(
        "views", lit(1)
    )
    rankings = sliding_top_n(spans, windows, "url", top)
    return replace_table(
        rankings, f"{output or new_folder(spark, 'hot-pages')}/rankings"
    )


def hot_pages_late_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    lateness: int = ALLOWED_LATENESS,
) -> DataFrame:
    """Return the corrected count for each late view and each closed window it updates.

    The event-time clock is monotonic, so a window's on-time views all precede its late views. A
    corrected count is therefore the count at window close plus the view's rank among the late ones.
    """
    policy = LatenessPolicy(SlidingWindows(length, slide), lateness=lateness)
    parsed = materialize(read_page_views(spark, data_dir).drop("ip"))
    views = materialize(with_event_time_clock(parsed)).withColumn(
        "views", lit(1).cast("bigint")
    )
    late_views = explode_windows(policy.correcting(views), policy.windows)
    counts_at_close = _count_at_window_close(views, late_views, policy)
    increments = counts_at_close.selectExpr(
        "window_end_ms", "url", "0 AS is_late", "0L AS seq", "views"
    )
    increments = increments.union(
        late_views.selectExpr("window_end_ms", "url", "1", "seq", "views")
    )
    timeline = Timeline.of(
        materialize(increments), ["window_end_ms", "url"], ["is_late", "seq"]
    )
    return (
        timeline.before(earlier=total(col("views")))
        .rows.where("is_late = 1")
        .selectExpr("seq", "window_end_ms", "url", "coalesce(earlier, 0) + 1 AS views")
    )


def build_count_history(
    views: DataFrame, policy: LatenessPolicy, top: int, end_range: tuple[int, int]
) -> DataFrame:
    """Return the count increments of all top-N candidate pages for windows ending in `end_range`.

    Each row adds `views` to the count for a window and URL when the clock reaches `clock_ts`.
    Counts at window close use the last clock value at which the window was open.
    """
    columns = ["window_end_ms", "url", "views"]
    late_views = explode_windows(
        clip_spans(policy.correcting(views), policy.windows, *end_range), policy.windows
    )
    top_pages = sliding_top_n(
        policy.in_time(views), policy.windows, "url", top, ending=end_range
    )
    counts_at_close = (
        top_pages.select(columns)
        .unionByName(_count_at_window_close(views, late_views, policy))
        .distinct()
        .withColumn("clock_ts", expr("window_end_ms div 1000") + (policy.disorder - 1))
    )
    late_increments = late_views.groupBy("window_end_ms", "url", "clock_ts").agg(
        F.sum("views").alias("views")
    )
    return counts_at_close.unionByName(late_increments)


def build_ranking_versions(history: DataFrame, top: int) -> DataFrame:
    """Render each version of a window's ranking from the output of `build_count_history`.

    A window has at most one version per second of allowed lateness, which bounds the fan-out from
    exploding `readings`. `revision` is the zero-based version number within a window.
    """
    per_url = Window.partitionBy("window_end_ms", "url").orderBy("clock_ts")
    clock_values = history.groupBy("window_end_ms").agg(
        collect_set("clock_ts").alias("readings")
    )
    running_totals = history.withColumns(
        {
            "views": F.sum("views").over(per_url),
            "outdated": lead("clock_ts").over(per_url),
        }
    )
    valid_times_sql = (
        "filter(readings, at -> at >= clock_ts AND (at < outdated OR outdated IS NULL))"
    )
    counts = running_totals.join(clock_values, "window_end_ms").selectExpr(
        "window_end_ms", "url", "views", f"explode({valid_times_sql}) AS clock_ts"
    )
    ranked = top_n(counts, ["window_end_ms", "clock_ts"], [desc("views"), "url"], top)
    per_window = Window.partitionBy("window_end_ms").orderBy("clock_ts")
    return (
        render_reports(ranked, "url", "clock_ts")
        .withColumn("last_report", lag("report").over(per_window))
        .where("report IS DISTINCT FROM last_report")
        .withColumn("revision", row_number().over(per_window) - 1)
        .select("window_end_ms", "revision", "clock_ts", "report")
    )


def _count_at_window_close(
    views: DataFrame, lookup_keys: DataFrame, policy: LatenessPolicy
) -> DataFrame:
    on_time_totals = compute_span_totals(
        policy.in_time(views), policy.windows, ["url"], ["views"]
    )
    return lookup_window_totals(on_time_totals, lookup_keys, policy.windows, "url")
