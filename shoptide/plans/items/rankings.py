"""Batch hot item rankings and derived metrics over historical data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from shoptide.functions.time import HOUR, MINUTE, hour_end_ms, local_day
from shoptide.operators.ranking import top_n
from shoptide.operators.skew import salted_join
from shoptide.operators.windows import (
    SPAN_COLUMNS,
    SlidingWindows,
    sliding_top_n,
    with_window_span,
)
from shoptide.plans.ads.clicks import blacklisted_ads, read_clicks
from shoptide.sinks.tables import replace_table
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.tables import read_log, read_views
from shoptide.workspace import materialize, new_folder

WINDOW_LENGTH = HOUR
WINDOW_SLIDE = 5 * MINUTE
TOP_N = 5

# An item's count changes only when one of its panes enters or leaves the window, so a running
# sum over those deltas avoids shuffling one row per pane and window.
HOT_ITEMS_STATEMENT = """
WITH panes AS (
    SELECT item_id, ts - pmod(ts, :slide) + :slide AS pane_end, count(*) AS views
    FROM behavior_history
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT item_id, stack(2, pane_end, views, pane_end + :length, -views) AS (window_end, change)
    FROM panes
), levels AS (
    SELECT item_id, window_end, sum(change) OVER in_time AS views,
           lead(window_end) OVER in_time AS next_change
    FROM changes
    WINDOW in_time AS (PARTITION BY item_id ORDER BY window_end)
), counts AS (
    SELECT explode(sequence(window_end, next_change - :slide, :slide)) AS window_end, item_id, views
    FROM levels
    WHERE views > 0 AND next_change > window_end
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY views DESC, item_id) AS rank_no
    FROM counts
)
SELECT window_end * 1000 AS window_end_ms, rank_no, item_id, views
FROM ranked
WHERE rank_no <= :top
"""


def rank_items(views: DataFrame, windows: SlidingWindows, top: int) -> DataFrame:
    """Return the `top` items per window by view count, breaking ties by ascending item id."""
    spans = with_window_span(views, windows).withColumn("views", lit(1))
    return sliding_top_n(spans, windows, "item_id", top)


def hot_items_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    top: int = TOP_N,
) -> DataFrame:
    """Backfill the most viewed items per window (default: one hour, sliding every five minutes)."""
    return rank_items(
        read_views(spark, data_dir, "item_id", "ts"), SlidingWindows(length, slide), top
    )


def hot_items_sql_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    top: int = TOP_N,
) -> DataFrame:
    """Recompute hot item rankings with one SQL statement and overwrite the `rankings` table."""
    windows = SlidingWindows(length, slide)
    read_log(spark, data_dir, BEHAVIOR).createOrReplaceTempView("behavior_history")
    sql_params = {"length": windows.length, "slide": windows.slide, "top": top}
    rankings = spark.sql(HOT_ITEMS_STATEMENT, sql_params)
    return replace_table(
        rankings, f"{output or new_folder(spark, 'hot-items')}/rankings"
    )


def hot_items_rank_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    top: int = TOP_N,
) -> DataFrame:
    """Return items that enter, leave or change rank in the top N between consecutive windows.

    Empty windows are included, so every entry has a matching exit.
    """
    rankings = hot_items_backfill(spark, data_dir, length=length, slide=slide, top=top)
    stacked_ranks = rankings.selectExpr(
        "item_id",
        f"""stack(2, window_end_ms, rank_no, NULL, window_end_ms + {slide * 1000}, NULL, rank_no)
            AS (window_end_ms, rank_no, previous_rank_no)""",
    )
    movement = (
        when(col("previous_rank_no").isNull(), "entered")
        .when(col("rank_no").isNull(), "left")
        .when(col("rank_no") < col("previous_rank_no"), "up")
        .otherwise("down")
    )
    return (
        stacked_ranks.groupBy("window_end_ms", "item_id")
        .agg(
            F.max("previous_rank_no").alias("previous_rank_no"),
            F.max("rank_no").alias("rank_no"),
        )
        .where("rank_no IS DISTINCT FROM previous_rank_no")
        .withColumn("movement", movement)
    )


def hot_item_streaks(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    top: int = TOP_N,
) -> DataFrame:
    """Return each item's streaks of consecutive top-N windows, with best rank and peak views."""
    rankings = hot_items_backfill(spark, data_dir, length=length, slide=slide, top=top)
    row_num = row_number().over(Window.partitionBy("item_id").orderBy("window_end_ms"))
    return (
        rankings.withColumn(
            "streak", expr(f"window_end_ms div {slide * 1000}") - row_num
        )
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end_ms").alias("first_end_ms"),
            F.max("window_end_ms").alias("last_end_ms"),
            count("*").alias("window_count"),
            F.min("rank_no").alias("best_rank_no"),
            F.max("views").alias("peak_views"),
        )
        .drop("streak")
    )


def hot_items_per_category(
    spark: SparkSession, data_dir: str, *, top: int = TOP_N
) -> DataFrame:
    """Return the most viewed items per category and hour, with their share of that group's views.

    Each view uses the category on its own row; views with a null category form their own group.
    """
    counts = (
        read_views(spark, data_dir, "item_id", "ts")
        .groupBy(hour_end_ms(), "category_id", "item_id")
        .agg(count("*").alias("views"))
        .withColumn("list", struct("window_end_ms", "category_id"))
    )
    totals = counts.groupBy("list").agg(F.sum("views").alias("all_views"))
    top_items = top_n(
        counts, ["window_end_ms", "category_id"], [desc("views"), "item_id"], top
    )
    return top_items.join(totals, "list").selectExpr(
        "window_end_ms",
        "category_id",
        "rank_no",
        "item_id",
        "views",
        "views / all_views AS share",
    )


def trending_items(
    spark: SparkSession, data_dir: str, *, top: int = TOP_N
) -> DataFrame:
    """Return the items with the largest hour-over-hour increase in views for each hour."""
    counts = (
        read_views(spark, data_dir, "item_id", "ts")
        .groupBy(hour_end_ms(), "item_id")
        .agg(count("*").alias("views"))
    )
    item_window = Window.partitionBy("item_id").orderBy("window_end_ms")
    is_adjacent = (
        lag("window_end_ms").over(item_window) == col("window_end_ms") - HOUR * 1000
    )
    previous_views = when(is_adjacent, lag("views").over(item_window)).otherwise(0)
    gains = (
        counts.withColumn("previous_views", previous_views)
        .withColumn("gain", expr("views - previous_views"))
        .where("gain > 0")
    )
    return top_n(gains, ["window_end_ms"], [desc("gain"), "item_id"], top).select(
        "window_end_ms", "rank_no", "item_id", "views", "previous_views", "gain"
    )


def hot_items_without_blacklisted(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = WINDOW_LENGTH,
    slide: int = WINDOW_SLIDE,
    top: int = TOP_N,
) -> DataFrame:
    """Rank hot items, excluding views from users blacklisted for click fraud on the same day."""
    windows = SlidingWindows(length, slide)
    blacklist = blacklisted_ads(read_clicks(spark, data_dir)).select(
        "user_id", "local_day"
    )
    blacklist = materialize(blacklist.distinct().withColumn("is_removed", lit(True)))
    views = with_window_span(
        read_views(spark, data_dir, "item_id", "ts"), windows
    ).select(
        "seq", col("user_id").cast("string"), local_day(), "item_id", *SPAN_COLUMNS
    )
    flagged_views = salted_join(
        views, blacklist, ["user_id", "local_day"], "left"
    ).selectExpr(
        "item_id",
        *SPAN_COLUMNS,
        "int(is_removed IS NULL) AS views",
        "1 - views AS removed_views",
    )
    return sliding_top_n(flagged_views, windows, "item_id", top, also=["removed_views"])
