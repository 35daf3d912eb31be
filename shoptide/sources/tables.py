"""Readers for the source tables, which are stored in one directory as `<table>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptide.sources.feeds import BEHAVIOR, LINES, Feed

CLICK_LABELS_SCHEMA = "user_id string, is_fraud boolean"

LINE_KEY = ("file_name", "line_no")
IS_VIEW = "behavior = 'pv'"

# Maps the name of each user action's count column to its `behavior` value.
ACTIONS = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of `table`, which may be a Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def has_value(df: DataFrame, field: str) -> Column:
    """Return a predicate that `field` is non-null and, for strings, non-empty."""
    is_not_null = col(field).isNotNull()
    return (
        is_not_null & (col(field) != "")
        if dict(df.dtypes)[field] == "string"
        else is_not_null
    )


def drop_incomplete_rows(df: DataFrame, *fields: str) -> DataFrame:
    """Drop rows in which any of `fields` is null or an empty string."""
    for field in fields:
        df = df.where(has_value(df, field))
    return df


def read_log(
    spark: SparkSession, data_dir: str, feed: Feed, *required_fields: str
) -> DataFrame:
    """Read the stored records of `feed` that have values for all `required_fields`."""
    log_df = spark.read.schema(feed.schema).parquet(table_path(data_dir, feed.table))
    return drop_incomplete_rows(log_df, *required_fields)


def read_views(spark: SparkSession, data_dir: str, *required_fields: str) -> DataFrame:
    """Read the stored item views that have values for all `required_fields`."""
    return read_log(spark, data_dir, BEHAVIOR, *required_fields).where(IS_VIEW)


def read_feed_lines(
    spark: SparkSession, data_dir: str, feed: Feed | None = None
) -> DataFrame:
    """Read the archived raw lines of one feed or all feeds, deduplicating redelivered lines."""
    lines_df = read_log(spark, data_dir, LINES)
    if feed is not None:
        lines_df = lines_df.where(col("feed") == feed.name)
    return lines_df.distinct()


def read_click_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fraud team's labels, one per reviewed user."""
    return spark.read.schema(CLICK_LABELS_SCHEMA).parquet(
        table_path(data_dir, "click_reviews")
    )
