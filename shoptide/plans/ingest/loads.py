"""Load raw files and log lines into typed tables, quarantining invalid lines.

Typed rows and quarantined lines keep the key of their source line. A load appends only the lines
missing from a table, so it is idempotent and can complete a partially delivered file.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptide.sinks.tables import append_new, rebalance
from shoptide.sources.access_log import parse_requests
from shoptide.sources.csv_lines import get_invalid_lines, parse_valid_rows
from shoptide.sources.feeds import (
    ACCESS,
    AD_CLICK,
    BEHAVIOR,
    CSV_FEEDS,
    LOGIN,
    ORDER,
    RECEIPT,
    Feed,
)
from shoptide.sources.landing import (
    export_lines,
    read_exported_lines,
    read_landed_lines,
)
from shoptide.sources.tables import LINE_KEY, read_feed_lines, read_log
from shoptide.workspace import new_folder, scratch_space


def load_csv_files(
    spark: SparkSession, landing_dir: str, output: str, *, feed: str
) -> DataFrame:
    """Load the headerless CSV files of a `feed` from `landing_dir` and return its typed table.

    Valid lines go to the table named after the feed. Invalid lines go to `quarantine` unchanged.
    """
    with scratch_space(spark):
        return _append_new_lines(
            read_landed_lines(spark, landing_dir), output, CSV_FEEDS[feed]
        )


def load_behavior_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load archived behaviour files into a typed table and quarantine invalid lines."""
    return _load_archived_feed(spark, data_dir, output, BEHAVIOR)


def load_ad_click_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load archived ad-click files, dropping the city field, and quarantine invalid lines."""
    return _load_archived_feed(spark, data_dir, output, AD_CLICK)


def load_login_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load archived login files, dropping the address field, and quarantine invalid lines."""
    return _load_archived_feed(spark, data_dir, output, LOGIN)


def load_order_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load archived order files, with empty payment IDs as null, and quarantine invalid lines."""
    return _load_archived_feed(spark, data_dir, output, ORDER)


def load_receipt_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load archived receipt files into a typed table and quarantine invalid lines."""
    return _load_archived_feed(spark, data_dir, output, RECEIPT)


def _load_archived_feed(
    spark: SparkSession, data_dir: str, output: str | None, feed: Feed
) -> DataFrame:
    with scratch_space(spark):
        lines = read_exported_lines(
            spark, export_lines(read_feed_lines(spark, data_dir, feed))
        )
        return _append_new_lines(
            lines, output or new_folder(spark, "loads"), feed
        ).drop(*LINE_KEY)


def _append_new_lines(lines: DataFrame, output: str, feed: Feed) -> DataFrame:
    invalid = rebalance(get_invalid_lines(lines, feed))
    append_new(invalid, f"{output}/quarantine/feed={feed.name}", LINE_KEY)
    return append_new(parse_valid_rows(lines, feed), f"{output}/{feed.name}", LINE_KEY)


def load_access_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the access log into the `requests` table and write invalid lines to `bad_requests`."""
    output = output or new_folder(spark, "loads")
    parsed = parse_requests(read_log(spark, data_dir, ACCESS))
    invalid = parsed.where("reason IS NOT NULL").select("seq", "line", "reason")
    append_new(rebalance(invalid), f"{output}/bad_requests", ["seq"])
    valid = parsed.where("reason IS NULL").drop("line", "reason")
    return append_new(valid, f"{output}/requests", ["seq"])
