"""Batch reports on ad clicks and click fraud."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    when,
)

from shoptide.functions.time import HOUR, MINUTE, SHOP_ZONE, hour_end_ms
from shoptide.operators.matching import as_of_join
from shoptide.operators.ranking import top_n
from shoptide.operators.windows import SlidingWindows, sliding_totals, with_window_span
from shoptide.plans.ads.clicks import (
    DAILY_CLICK_LIMIT,
    QUOTA_KEY,
    blacklisted_ads,
    daily_click_counts,
    get_accepted_clicks,
    read_clicks,
)
from shoptide.sinks.tables import rebalance, replace_table
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.tables import read_log
from shoptide.workspace import new_folder

WINDOW_LENGTH = HOUR
WINDOW_SLIDE = 5 * MINUTE


def ad_clicks_by_province_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    bound: int = DAILY_CLICK_LIMIT,
    zone: str = SHOP_ZONE,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
) -> DataFrame:
    """Count clicks per sliding window and province, before and after the fraud filter.

    Overwrites the `province_clicks` table. Clicks with a null province form their own group.
    """
    windows = SlidingWindows(length, slide)
    clicks = read_clicks(spark, data_dir, zone)
    click_flags = clicks.selectExpr(
        "province", "ts", "1 AS all_clicks", "0 AS accepted_clicks"
    ).union(get_accepted_clicks(clicks, bound).selectExpr("province", "ts", "0", "1"))
    counts = sliding_totals(
        with_window_span(click_flags, windows),
        windows,
        ["province"],
        ["all_clicks", "accepted_clicks"],
    )
    return replace_table(
        counts, f"{output or new_folder(spark, 'ad-clicks')}/province_clicks"
    )


def ad_click_blacklist(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    bound: int = DAILY_CLICK_LIMIT,
    zone: str = SHOP_ZONE,
) -> DataFrame:
    """List users over the daily click limit for an ad, with the click that triggered the alert.

    Overwrites the `blacklist` table, which is partitioned by day.
    """
    clicks = read_clicks(spark, data_dir, zone)
    alerts = get_accepted_clicks(clicks, bound + 1).where(col("rank_no") > bound)
    blacklist = alerts.join(blacklisted_ads(clicks, bound), list(QUOTA_KEY)).selectExpr(
        *QUOTA_KEY,
        "seq AS alert_seq",
        "ts AS alert_ts",
        "all_clicks",
        f"all_clicks - {bound} AS dropped_clicks",
    )
    path = f"{output or new_folder(spark, 'ad-clicks')}/blacklist"
    return replace_table(rebalance(blacklist, "local_day"), path, "local_day")


def top_ads_by_province(
    spark: SparkSession, data_dir: str, *, bound: int = DAILY_CLICK_LIMIT, top: int = 5
) -> DataFrame:
    """Return the most clicked ads per hour and province after the fraud filter."""
    counts = (
        get_accepted_clicks(read_clicks(spark, data_dir), bound)
        .groupBy(hour_end_ms(), "province", "ad_id")
        .agg(
            count("*").alias("accepted_clicks"),
            count_distinct("user_id").alias("clickers"),
        )
    )
    ranked = top_n(
        counts, ["window_end_ms", "province"], [desc("accepted_clicks"), "ad_id"], top
    )
    return ranked.select(
        "window_end_ms", "province", "rank_no", "ad_id", "accepted_clicks", "clickers"
    )


def ad_fraud_bound_impact(
    spark: SparkSession, data_dir: str, *, bounds: Sequence[int] = (2, 5, 10, 100)
) -> DataFrame:
    """Report the clicks and users that each limit in `bounds` would filter out, per day and ad."""
    click_histogram = (
        daily_click_counts(read_clicks(spark, data_dir))
        .groupBy("local_day", "ad_id", col("all_clicks").alias("clicks"))
        .agg(count("*").alias("users"))
    )
    return (
        click_histogram.withColumn("click_bound", explode(lit(list(bounds))))
        .groupBy("local_day", "ad_id", "click_bound")
        .agg(
            expr("sum(users * clicks) AS all_clicks"),
            expr("sum(users * least(clicks, click_bound)) AS accepted_clicks"),
            expr("sum(users) AS clickers"),
            expr("sum(if(clicks > click_bound, users, 0)) AS blacklisted_users"),
        )
        .withColumn(
            "dropped_share", expr("(all_clicks - accepted_clicks) / all_clicks")
        )
    )


def ad_purchase_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    bound: int = DAILY_CLICK_LIMIT,
    lookback: int = HOUR,
) -> DataFrame:
    """Attribute each purchase to the buyer's last accepted ad click within `lookback`, if any."""
    purchases = (
        read_log(spark, data_dir, BEHAVIOR, "user_id", "ts")
        .where("behavior = 'buy'")
        .selectExpr("string(user_id) AS user_id", "seq", "ts", "item_id")
    )
    clicks = get_accepted_clicks(read_clicks(spark, data_dir), bound)
    matched = as_of_join(
        purchases, clicks.select("user_id", "seq", "ts", "ad_id"), ["user_id"]
    )
    attributed_click = when(expr("ts - earlier.ts") <= lookback, col("earlier"))
    return matched.withColumn("click", attributed_click).selectExpr(
        "seq AS buy_seq",
        "bigint(user_id) AS user_id",
        "item_id",
        "ts AS buy_ts",
        "click.seq AS click_seq",
        "click.ad_id",
        "click.ts AS click_ts",
    )
