"""Build the hot items text report from raw behaviour files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptide.functions.time import MAX_WINDOW_SECONDS
from shoptide.operators.ranking import render_reports
from shoptide.operators.windows import SlidingWindows
from shoptide.plans.items.rankings import WINDOW_LENGTH, WINDOW_SLIDE, TOP_N, rank_items
from shoptide.sinks.tables import rebalance, replace_table
from shoptide.sources.csv_lines import get_invalid_lines, parse_valid_rows
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.landing import (
    export_lines,
    read_exported_lines,
    read_landed_lines,
)
from shoptide.sources.tables import IS_VIEW, read_feed_lines
from shoptide.workspace import new_folder, scratch_space


def write_hot_items_report(
    spark: SparkSession,
    landing: str,
    output: str,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    top: int = TOP_N,
) -> DataFrame:
    """Write a hot items report for each window from the behaviour CSV files under `landing`.

    Writes and returns the `reports` table, exports it in time order as UTF-8 files in
    `reports_text`, and writes invalid lines to `quarantine`. A rerun overwrites all three. A line
    is also invalid if its window ends would overflow a 64-bit millisecond timestamp.
    """
    return _build_report(
        read_landed_lines(spark, landing), output, SlidingWindows(length, slide), top
    )


def hot_items_report_from_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the hot items report for each window from the archived behaviour files."""
    output = output or new_folder(spark, "hot-items-report")
    with scratch_space(spark):
        lines = read_exported_lines(
            spark, export_lines(read_feed_lines(spark, data_dir, BEHAVIOR))
        )
        return _build_report(
            lines, output, SlidingWindows(WINDOW_LENGTH, WINDOW_SLIDE), TOP_N
        )


def write_report_text(reports: DataFrame, folder: str) -> None:
    """Overwrite `folder` with text reports, sorted by window end within and across files."""
    # Strip the trailing newline, since the text writer appends one to each row.
    report_text = reports.orderBy("window_end_ms").selectExpr(
        "left(report, length(report) - 1)"
    )
    report_text.write.mode("overwrite").text(folder)


def _build_report(
    lines: DataFrame, output: str, windows: SlidingWindows, top: int
) -> DataFrame:
    is_ts_in_range = col("ts").between(-MAX_WINDOW_SECONDS, MAX_WINDOW_SECONDS)
    replace_table(
        rebalance(get_invalid_lines(lines, BEHAVIOR, is_ts_in_range)),
        f"{output}/quarantine",
    )
    views = parse_valid_rows(lines, BEHAVIOR).where(is_ts_in_range).where(IS_VIEW)
    reports = render_reports(rank_items(views, windows, top), "item_id")
    reports = replace_table(reports, f"{output}/reports")
    write_report_text(reports, f"{output}/reports_text")
    return reports
