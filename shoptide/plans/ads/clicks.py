"""The click fraud rule: a limit on clicks per user, ad and local day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shoptide.functions.time import SHOP_ZONE, local_day
from shoptide.operators.ranking import top_n
from shoptide.sources.feeds import AD_CLICK
from shoptide.sources.tables import read_log

DAILY_CLICK_LIMIT = 2
CLICK_FIELDS = ("user_id", "ad_id", "ts")
QUOTA_KEY = ("local_day", "user_id", "ad_id")


def read_clicks(spark: SparkSession, data_dir: str, zone: str = SHOP_ZONE) -> DataFrame:
    """Read stored clicks with a non-null user, ad and timestamp, and add `local_day`."""
    return read_log(spark, data_dir, AD_CLICK, *CLICK_FIELDS).select(
        "*", local_day(zone)
    )


def get_accepted_clicks(
    clicks: DataFrame, daily_limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Return the first `daily_limit` clicks per user, ad and day, ordered by event time."""
    return top_n(clicks, QUOTA_KEY, ["ts", "seq"], daily_limit)


def daily_click_counts(clicks: DataFrame) -> DataFrame:
    """Count clicks per day, user and ad as `all_clicks`."""
    return clicks.groupBy(*QUOTA_KEY).agg(count("*").alias("all_clicks"))


def blacklisted_ads(
    clicks: DataFrame, daily_limit: int = DAILY_CLICK_LIMIT
) -> DataFrame:
    """Return the (day, user, ad) groups with more than `daily_limit` clicks."""
    return daily_click_counts(clicks).where(col("all_clicks") > daily_limit)
