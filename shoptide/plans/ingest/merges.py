"""Incrementally merge newly landed files into tables built from historical records.

Each table is bootstrapped from its stored log on the first run. Merges are idempotent: rerunning
one, or resuming it after a failure, produces the same table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shoptide.functions.time import DAY, floor_to, hour_end_ms, local_day
from shoptide.plans.orders.events import IS_CREATE, IS_PAY, read_order_events
from shoptide.sinks.tables import (
    append_new,
    rebalance,
    is_write_complete,
    replace_table,
)
from shoptide.sinks.upsert import UpsertTable
from shoptide.sources.csv_lines import get_invalid_lines, parse_valid_rows
from shoptide.sources.feeds import BEHAVIOR, ORDER
from shoptide.sources.tables import (
    IS_VIEW,
    LINE_KEY,
    drop_incomplete_rows,
    read_feed_lines,
    read_log,
    read_views,
)
from shoptide.workspace import materialize, new_folder, scratch_space

ORDER_SCHEMA = (
    "order_id string, created_ts bigint, paid_ts bigint, last_ts bigint, action string, "
    "filed_day bigint"
)

_ORDER_TIMES = ("created_ts", "paid_ts", "last_ts")


def write_behavior_history(records: DataFrame, path: str) -> DataFrame:
    """Write behaviour records to a history table partitioned by `local_day`."""
    return replace_table(_to_history_rows(records, is_merged=False), path, "local_day")


def merge_behavior_lines(lines: DataFrame, path: str) -> DataFrame:
    """Insert new, deduplicated records from `lines` into the history at `path` and return it.

    Only the day partitions of the incoming records are read, and no existing file is rewritten.
    Records with a missing or out-of-range timestamp go to the null partition.
    """
    records = parse_valid_rows(lines, BEHAVIOR).drop(*LINE_KEY).distinct()
    with scratch_space(lines.sparkSession):
        incoming = materialize(_to_history_rows(records, is_merged=True))
        return append_new(
            incoming, path, list(BEHAVIOR.fields), partition_by="local_day"
        )


def behavior_merge_new_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the landed behaviour files into the `history` table and return daily row counts."""
    path = f"{output or new_folder(spark, 'behavior')}/history"
    if not is_write_complete(spark, path):
        write_behavior_history(read_log(spark, data_dir, BEHAVIOR), path)
    history = merge_behavior_lines(read_feed_lines(spark, data_dir, BEHAVIOR), path)
    return history.groupBy("local_day").agg(
        count_if(~col("is_merged")).alias("old_rows"),
        count_if("is_merged").alias("inserted_rows"),
        count("*").alias("total_rows"),
    )


def _to_history_rows(records: DataFrame, is_merged: bool) -> DataFrame:
    return records.select(
        *BEHAVIOR.fields, lit(is_merged).alias("is_merged"), local_day()
    )


def get_order_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the `orders` table of first creation, first payment and latest event times.

    `action` is the outcome of the last upsert that included the order. An order stays in its
    `filed_day` partition, the UTC day number of its earliest event at the time of insertion.
    """
    schema = StructType.fromDDL(ORDER_SCHEMA)
    return UpsertTable(
        spark, f"{output}/orders", schema, col("filed_day"), _merge_orders
    )


def upsert_order_lines(lines: DataFrame, orders: UpsertTable) -> DataFrame:
    """Upsert the order events in `lines`, quarantine invalid lines and return the table.

    Only the partitions containing the affected orders are rewritten.
    """
    append_new(
        rebalance(get_invalid_lines(lines, ORDER)),
        f"{orders.path}_quarantine",
        LINE_KEY,
    )
    orders.recover()
    existing_partitions = orders.read().selectExpr("order_id", "filed_day AS known_day")
    changes = _aggregate_order_times(
        drop_incomplete_rows(parse_valid_rows(lines, ORDER), "order_id")
    )
    joined = changes.join(existing_partitions, "order_id", "left")
    orders.upsert(joined.withColumn("filed_day", coalesce("known_day", "filed_day")))
    return orders.read().drop("filed_day")


def order_state_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bootstrap the `orders` table from the order log and upsert the landed order files."""
    orders = get_order_table(spark, output or new_folder(spark, "orders"))
    if not is_write_complete(spark, orders.path):
        initial_state = _aggregate_order_times(read_order_events(spark, data_dir))
        orders.replace(initial_state.withColumn("action", lit("unchanged")))
    return upsert_order_lines(read_feed_lines(spark, data_dir, ORDER), orders)


def _aggregate_order_times(events: DataFrame) -> DataFrame:
    return events.groupBy("order_id").agg(
        expr(f"min(ts) FILTER (WHERE {IS_CREATE}) AS created_ts"),
        expr(f"min(ts) FILTER (WHERE {IS_PAY}) AS paid_ts"),
        F.max("ts").alias("last_ts"),
        expr(f"min(ts) div {DAY} AS filed_day"),
    )


def _merge_orders(stored: DataFrame, changes: DataFrame) -> DataFrame:
    join_keys = ["order_id", "filed_day"]
    existing = stored.select(*join_keys, struct(*_ORDER_TIMES).alias("old"), "action")
    incoming = changes.select(*join_keys, struct(*_ORDER_TIMES).alias("new"))
    merged = existing.join(incoming, join_keys, "full").selectExpr(
        "*",
        "least(old.created_ts, new.created_ts) AS created_ts",
        "least(old.paid_ts, new.paid_ts) AS paid_ts",
        "greatest(old.last_ts, new.last_ts) AS last_ts",
    )
    action = (
        when(col("new").isNull(), col("action"))
        .when(col("old").isNull(), "inserted")
        .when(col("old") == struct(*_ORDER_TIMES), "unchanged")
        .otherwise("updated")
    )
    return merged.withColumn("action", action)


def get_hourly_views_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the `page_views` table of hourly counts from historical records and landed files."""
    schema = "window_end_ms bigint, old_views bigint, added_views bigint, views bigint"
    partition_expr = floor_to(col("window_end_ms"), 365 * DAY * 1000)
    path = f"{output}/page_views"
    return UpsertTable(
        spark, path, StructType.fromDDL(schema), partition_expr, _merge_hourly_views
    )


def upsert_view_lines(lines: DataFrame, totals: UpsertTable) -> DataFrame:
    """Add the views in behaviour `lines` to the hourly `totals` exactly once and return the table.

    A separate ledger table records view counts per file and hour, and the affected hours are
    recomputed from it. Each file is therefore counted once, even if it is reprocessed. If a file
    was partially delivered at first, its longest version is used.
    """
    views = parse_valid_rows(lines, BEHAVIOR).where(IS_VIEW)
    view_counts = materialize(views.groupBy(hour_end_ms(), "file_name").count())
    ledger = append_new(view_counts, f"{totals.path}_ledger", view_counts.columns)
    added_views = (
        ledger.join(
            view_counts.select("window_end_ms").distinct(), "window_end_ms", "left_semi"
        )
        .groupBy("window_end_ms", "file_name")
        .agg(F.max("count").alias("count"))
        .groupBy("window_end_ms")
        .agg(F.sum("count").alias("added_views"))
    )
    totals.upsert(added_views)
    return totals.read()


def page_views_hourly_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bootstrap the `page_views` table from the behaviour log and add views from landed files."""
    totals = get_hourly_views_table(spark, output or new_folder(spark, "page-views"))
    if not is_write_complete(spark, totals.path):
        views = read_views(spark, data_dir, "ts")
        initial_counts = views.groupBy(hour_end_ms()).agg(count("*").alias("views"))
        totals.replace(
            initial_counts.selectExpr("*", "views AS old_views", "0L AS added_views")
        )
    return upsert_view_lines(read_feed_lines(spark, data_dir, BEHAVIOR), totals)


def _merge_hourly_views(stored: DataFrame, added: DataFrame) -> DataFrame:
    return (
        stored.unionByName(added, allowMissingColumns=True)
        .groupBy("window_end_ms")
        .agg(
            expr("coalesce(max(old_views), 0) AS old_views"),
            F.max("added_views").alias("added_views"),
        )
        .withColumn("views", expr("old_views + added_views"))
    )
