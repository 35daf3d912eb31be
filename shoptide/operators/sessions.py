"""Sessionization of each key's events by inactivity gap.

Events in the same time bucket (`stretch`), which is one gap long, always share a session. They are
pre-aggregated into a partial session before the shuffle, so a continuously active crawler sends
48 rows a day to its task, whereas Spark's `session_window` would send all of its events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from shoptide.functions.time import MINUTE, floor_to

SESSION_GAP = 30 * MINUTE


def stretch(gap: int) -> Column:
    """Return the start of the `gap`-second time bucket containing `ts`, aliased as `stretch`."""
    return floor_to(col("ts"), gap).alias("stretch")


def aggregate_partial_sessions(
    events: DataFrame, keys: Sequence[str], gap: int, *aggregates: Column
) -> DataFrame:
    """Return one row per key and time bucket, with `start_ts`, `end_ts` and the `aggregates`."""
    bounds = [F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts")]
    return events.groupBy(*keys, stretch(gap)).agg(*bounds, *aggregates)


def sessionize(partial_sessions: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Add `session_start` to disjoint partial sessions; inactivity over `gap` starts a session."""
    key_window = Window.partitionBy(*keys).orderBy("start_ts")
    idle_time = col("start_ts") - lag("end_ts").over(key_window)
    new_session_start = when(idle_time.isNull() | (idle_time > gap), col("start_ts"))
    marked_df = partial_sessions.withColumn("session_start", new_session_start)
    return marked_df.withColumn(
        "session_start", F.max("session_start").over(key_window)
    )
