"""Graph analysis of accounts linked by shared login IP addresses.

The graph is bipartite, with users and IP addresses as nodes. A gateway with a million accounts
then needs a million edges, compared with half a trillion if accounts were linked pairwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shoptide.operators.graphs import connected_components, nearest_sources
from shoptide.operators.skew import salted_join
from shoptide.plans.ads.clicks import blacklisted_ads, read_clicks
from shoptide.plans.logins.patterns import IS_FAILURE
from shoptide.sources.feeds import LOGIN
from shoptide.sources.tables import read_log


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into attack rings: connected components of failed logins from shared IPs.

    The ring id is the smallest user id in the component.
    """
    failures = read_log(spark, data_dir, LOGIN, "user_id", "ip").where(IS_FAILURE)
    edges = failures.selectExpr("'u' || user_id AS src", "'a' || ip AS dst")
    members = connected_components(edges).selectExpr(
        "component", "if(startswith(node, 'u'), substr(node, 2), NULL) AS user_id"
    )
    rings = members.groupBy("component").agg(
        F.min("user_id").alias("ring_id"),
        count("user_id").alias("ring_users"),
        count_if(col("user_id").isNull()).alias("ring_ips"),
    )
    return salted_join(members.where("user_id IS NOT NULL"), rings, ["component"]).drop(
        "component"
    )


def blacklist_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's distance, in shared-IP hops, to the nearest click-fraud user."""
    fraud_users = blacklisted_ads(read_clicks(spark, data_dir)).selectExpr(
        "user_id AS node"
    )
    successes = read_log(spark, data_dir, LOGIN, "user_id", "ip").where(
        "status = 'success'"
    )
    distances = nearest_sources(
        successes.selectExpr("user_id AS node", "ip AS hub"), fraud_users
    )
    return distances.selectExpr("node AS user_id", "hops", "source AS nearest_source")
