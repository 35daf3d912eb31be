"""Batch reports on historical site traffic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_distinct,
    date_add,
    element_at,
    expr,
    grouping_id,
    lit,
    pmod,
    xxhash64,
)

from shoptide.functions.time import HOUR, day_start, hour_end_ms, local_day
from shoptide.operators.windows import SlidingWindows
from shoptide.sources.tables import read_views


def roll_up_hours(hourly: DataFrame, *aggregates: Column) -> DataFrame:
    """Roll up rows keyed by an hourly `window_end_ms` per hour, per local day and in total.

    `grain` is 'hour', 'day' or 'all'. `period_end_ms` is the period's end, or null for 'all'.
    """
    day_end_ms = day_start(date_add(local_day(), 1)) * 1000
    grain = element_at(lit(["hour", "day", "all"]), bit_count(grouping_id()) + 1)
    period_end_ms = coalesce("window_end_ms", "day_end_ms")
    return (
        hourly.withColumn("ts", expr("window_end_ms div 1000 - 1"))
        .withColumn("day_end_ms", day_end_ms)
        .rollup("day_end_ms", "window_end_ms")
        .agg(grain.alias("grain"), period_end_ms.alias("period_end_ms"), *aggregates)
        .drop("day_end_ms", "window_end_ms")
    )


def page_views_hourly_backfill(
    spark: SparkSession, data_dir: str, *, length: int = HOUR, salts: int = 10
) -> DataFrame:
    """Backfill the site's total page views per hour from historical data.

    Each view is assigned to one of `salts` buckets. Views are counted per hour and salt, then the
    partial counts are summed, so that a busy hour does not cause task skew.
    """
    partial_counts = count_salted_views(
        read_views(spark, data_dir, "ts"), length, salts
    )
    return partial_counts.groupBy("window_end_ms").agg(F.sum("count").alias("views"))


def count_salted_views(views: DataFrame, length: int, salts: int) -> DataFrame:
    """Count `views` per window of `length` seconds and `salt`, a hash bucket of `seq`."""
    end_ms = (SlidingWindows(length, length).first_end(col("ts")) * 1000).alias(
        "window_end_ms"
    )
    return views.groupBy(end_ms, pmod(xxhash64("seq"), salts).alias("salt")).count()


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact unique visitors per hour, per local day and in total."""
    hourly_user_views = (
        read_views(spark, data_dir, "ts").groupBy(hour_end_ms(), "user_id").count()
    )
    return roll_up_hours(
        hourly_user_views,
        F.sum("count").alias("views"),
        count_distinct("user_id").alias("visitors"),
        expr("sum(if(user_id IS NULL, count, 0)) AS anonymous_views"),
    )
