"""Batch purchase funnel and market basket reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from shoptide.functions.time import DAY
from shoptide.operators.baskets import find_frequent_pairs
from shoptide.operators.patterns import compute_funnel
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.tables import IS_VIEW, read_log
from shoptide.workspace import materialize

_FUNNEL_STEPS = {
    "viewers": IS_VIEW,
    "savers": "behavior IN ('cart', 'fav')",
    "buyers": "behavior = 'buy'",
}


def purchase_funnel(
    spark: SparkSession, data_dir: str, *, limit: int = DAY
) -> DataFrame:
    """Count the users who view, then save, then buy each item, all within `limit` seconds."""
    events = read_log(spark, data_dir, BEHAVIOR, "user_id", "item_id", "ts")
    steps = [expr(step) for step in _FUNNEL_STEPS.values()]
    step_counts = [
        count_if(col("step_no") == step_no).alias(name)
        for step_no, name in enumerate(_FUNNEL_STEPS, start=1)
    ]
    return (
        compute_funnel(events, ["user_id", "item_id"], steps, limit)
        .groupBy("item_id")
        .agg(*step_counts)
    )


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item pairs co-purchased by at least two users, with their lift."""
    purchases = materialize(
        read_log(spark, data_dir, BEHAVIOR, "user_id", "item_id")
        .where("behavior = 'buy'")
        .selectExpr("user_id AS basket", "item_id AS item")
        .distinct()
    )
    customer_count = purchases.select("basket").distinct().count()
    return find_frequent_pairs(purchases).selectExpr(
        "item_a",
        "item_b",
        "baskets AS both_buyers",
        "baskets_a AS buyers_a",
        "baskets_b AS buyers_b",
        f"baskets * {customer_count}D / (double(baskets_a) * baskets_b) AS lift",
    )
