"""Approximate daily top items, using a frequent-items sketch instead of exact per-item counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, inline, pmod, xxhash64

from shoptide.functions.time import local_day
from shoptide.operators.ranking import top_n
from shoptide.sources.tables import read_views
from shoptide.workspace import materialize

# At this size, the frequent-items sketch's error is below 0.03% of the total view count.
_MAX_TRACKED_ITEMS = 10_000
_CANDIDATES_PER_RANK = 10


def item_heavy_hitters(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Return the most viewed items per local day, with `views` accurate to 0.1% of the daily total.

    Tasks shuffle one fixed-size sketch per day. Items that the sketch cannot confirm as frequent
    have fewer views than the error bound, so they are interchangeable. Short rankings are padded
    from a fixed-size sample of the day's items, each assigned a lower bound of one view.
    """
    views = read_views(spark, data_dir, "item_id", "ts").select(local_day(), "item_id")
    daily_stats = materialize(
        views.groupBy("local_day").agg(
            expr(f"approx_top_k(item_id, {top}, {_MAX_TRACKED_ITEMS})").alias(
                "hitters"
            ),
            count("*").alias("day_views"),
        )
    )
    fallback_items = (
        views.groupBy(
            "local_day", pmod(xxhash64("item_id"), top * _CANDIDATES_PER_RANK)
        )
        .agg(F.min("item_id").alias("item_id"))
        .selectExpr("local_day", "item_id", "1L AS views")
    )
    counts = (
        daily_stats.select("local_day", inline("hitters").alias("item_id", "views"))
        .unionByName(fallback_items)
        .groupBy("local_day", "item_id")
        .agg(F.max("views").alias("views"))
    )
    ranked = top_n(counts, ["local_day"], [desc("views"), "item_id"], top).join(
        daily_stats, "local_day"
    )
    return ranked.select("local_day", "rank_no", "item_id", "views", "day_views")
