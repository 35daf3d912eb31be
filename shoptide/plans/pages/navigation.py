"""Page navigation analysis: transition counts and PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shoptide.operators.graphs import page_rank
from shoptide.operators.sessions import SESSION_GAP
from shoptide.operators.skew import salted_join
from shoptide.operators.timeline import Timeline
from shoptide.sources.access_log import read_page_views
from shoptide.workspace import materialize


def count_transitions(views: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Count transitions per (`from_url`, `to_url`) and their `share` of the total for `from_url`.

    A transition is two consecutive views from one IP at most `gap` seconds apart, reloads included.
    """
    transitions = materialize(
        Timeline.of(views, ["ip"])
        .neighbours(["ts", "url"], back=1)
        .rows.where(expr("ts - previous_1.ts") <= gap)
        .groupBy(col("previous_1.url").alias("from_url"), col("url").alias("to_url"))
        .agg(count("*").alias("moves"))
    )
    outgoing_totals = transitions.groupBy("from_url").agg(
        F.sum("moves").alias("all_moves")
    )
    return salted_join(transitions, outgoing_totals, ["from_url"]).selectExpr(
        "from_url", "to_url", "moves", "moves / all_moves AS share"
    )


def page_transitions(
    spark: SparkSession, data_dir: str, *, gap: int = SESSION_GAP
) -> DataFrame:
    """Return page-to-page transition counts and shares from the access log."""
    return count_transitions(materialize(read_page_views(spark, data_dir)), gap)


def page_importance(
    spark: SparkSession, data_dir: str, *, gap: int = SESSION_GAP, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank scores over the page transition graph, to within 0.1%."""
    views = materialize(read_page_views(spark, data_dir))
    nodes = views.selectExpr("url AS node").distinct()
    edges = count_transitions(views, gap).selectExpr(
        "from_url AS src", "to_url AS dst", "share"
    )
    return page_rank(nodes, edges, damping, tolerance=0.001).withColumnRenamed(
        "node", "url"
    )
