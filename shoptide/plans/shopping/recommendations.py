"""Personalized recommendations of unseen items, based on each user's category affinity.

Every item appears in two popularity rankings, keyed by `shelf`: its primary category's ranking and
the global one. An item's score for a user is the user's interest weight times the item's popularity
share, in whichever ranking scores higher. A ranking's top N unseen items lie within its first
N + (items seen there) ranks, so the results are exact without scoring every user-item pair.

They almost always lie in the ranking's head, its first 64 ranks. A bitmask records which of those a
user has seen, so candidate generation needs no item-level join with the rankings or the seen items.
A ranking is scanned further only for users with too few unseen items left in its head.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from shoptide.functions.time import local_day
from shoptide.operators.ranking import top_n
from shoptide.operators.skew import salted_join
from shoptide.operators.timeline import Timeline, total
from shoptide.sinks.tables import replace_table
from shoptide.sources.tables import read_views
from shoptide.workspace import materialize_with_cleanup, materialize, new_folder

_GLOBAL_SCOPE = "shop"
# A category's interest weight is the number of its items that a user has seen; the global ranking
# uses this fixed weight instead.
_GLOBAL_INTEREST_WEIGHT = 3
_HEAD_SIZE = 64
_RANKS_PER_ROW = 1000


def item_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None, *, top: int = 5
) -> DataFrame:
    """Recommend unseen items for each user, holding out the latest day for evaluation.

    Overwrites the `lists` table. The `quality` table records how many users viewed a recommended
    item on the holdout day, for these lists and for a baseline of the most viewed unseen items.
    """
    output = output or new_folder(spark, "recommendations")
    views = read_views(spark, data_dir, "user_id", "item_id", "ts").select(
        "*", local_day()
    )
    is_training = col("local_day") < lit(views.agg(F.max("local_day")).first()[0])
    ranked = materialize_with_cleanup(
        spark,
        lambda: _select_top_candidates(
            generate_unseen_candidates(views.where(is_training), top), top
        ),
    )

    recommendations = ranked.where(col("rank_no") <= top).select(
        "user_id", "rank_no", "item_id", "score"
    )
    recommendations = replace_table(recommendations, f"{output}/lists")
    most_viewed = ranked.where("is_most_viewed")
    replace_table(
        _count_hits(recommendations, most_viewed, views.where(~is_training)),
        f"{output}/quality",
    )
    return recommendations


def generate_unseen_candidates(views: DataFrame, top: int) -> DataFrame:
    """Return scored candidates that include the `top` best unseen items per user and ranking."""
    seen_items = materialize(views.select("user_id", "item_id").distinct())
    rankings = materialize(_build_popularity_rankings(views))
    profiles = materialize(_build_user_profiles(seen_items, rankings))
    head_has_enough_unseen = bit_count("seen_in_front") + top <= _HEAD_SIZE
    head_candidates = _get_head_candidates(
        profiles.where(head_has_enough_unseen), rankings, top
    )
    return head_candidates.unionByName(
        _scan_for_candidates(
            profiles.where(~head_has_enough_unseen), rankings, seen_items, top
        )
    )


def _build_user_profiles(seen_items: DataFrame, rankings: DataFrame) -> DataFrame:
    """Compute the seen-item `count`, `interest` and `seen_in_front` mask per user and ranking."""
    is_global = col("shelf") == _GLOBAL_SCOPE
    rank_bit = expr(f"if(place <= {_HEAD_SIZE}, shiftleft(1L, int(place - 1)), 0L)")
    item_bits = rankings.groupBy("item_id").agg(
        F.max(when(~is_global, col("shelf"))).alias("shelf"),
        F.max(when(~is_global, rank_bit)).alias("bit"),
        F.max(when(is_global, rank_bit)).alias("shop_bit"),
    )
    category_profiles = materialize(
        salted_join(seen_items, item_bits, ["item_id"])
        .groupBy("user_id", "shelf")
        .agg(
            count("*").alias("count"),
            bit_or("bit").alias("seen_in_front"),
            bit_or("shop_bit").alias("shop_bits"),
        )
    )
    global_profiles = category_profiles.groupBy("user_id").agg(
        lit(_GLOBAL_SCOPE).alias("shelf"),
        F.sum("count").alias("count"),
        bit_or("shop_bits").alias("seen_in_front"),
        lit(_GLOBAL_INTEREST_WEIGHT).alias("interest"),
    )
    return (
        category_profiles.drop("shop_bits")
        .withColumn("interest", col("count"))
        .unionByName(global_profiles)
    )


def _get_head_candidates(
    profiles: DataFrame, rankings: DataFrame, top: int
) -> DataFrame:
    """Return each user's first `top` unseen items from the head of each ranking."""
    heads = (
        rankings.where(col("place") <= _HEAD_SIZE)
        .groupBy("shelf")
        .agg(
            sort_array(collect_list(struct("place", "item_id", "share"))).alias("front")
        )
    )
    preceding_unseen_count = "ahead - bit_count(seen_in_front & ~shiftleft(-1L, ahead))"
    return (
        salted_join(profiles, materialize(heads), ["shelf"])
        .selectExpr("*", "posexplode(front) AS (ahead, item)")
        .where(
            f"bit_get(seen_in_front, ahead) = 0 AND {preceding_unseen_count} < {top}"
        )
        .select("user_id", "shelf", "interest", "item.*")
        .select("user_id", "item_id", "shelf", _candidate_score())
    )


def _scan_for_candidates(
    profiles: DataFrame, rankings: DataFrame, seen_items: DataFrame, top: int
) -> DataFrame:
    """Return unseen items, scanning each ranking deep enough to include the first `top` of them."""
    # Split deep scans, such as a crawler's, into rank ranges to distribute them across tasks.
    scan_ranges = materialize(
        profiles.selectExpr("user_id", "shelf", "interest", f"count + {top} AS reach")
        .withColumn("start", expr(f"explode(sequence(1L, reach, {_RANKS_PER_ROW}L))"))
        .repartition("user_id", "shelf", "start")
    )
    scan_users = materialize(scan_ranges.select("user_id").distinct())
    excluded_items = salted_join(seen_items, scan_users, ["user_id"], "left_semi")
    ranks_expr = (
        f"explode(sequence(start, least(reach, start + {_RANKS_PER_ROW - 1}))) AS place"
    )
    user_ranks = scan_ranges.selectExpr("user_id", "shelf", "interest", ranks_expr)
    return (
        salted_join(user_ranks, rankings, ["shelf", "place"])
        .join(excluded_items, ["user_id", "item_id"], "left_anti")
        .select("user_id", "item_id", "shelf", _candidate_score())
    )


def _candidate_score() -> Column:
    return expr("interest * share AS score")


def _select_top_candidates(candidates: DataFrame, top: int) -> DataFrame:
    """Select each user's personalized (`rank_no` <= `top`) and baseline (`is_most_viewed`) items.

    Only the `top` global candidates and the `top` candidates across all categories can qualify for
    either list, since an item appears at most once in each group.
    """
    order = [desc("score"), "item_id"]
    flagged = candidates.withColumn("in_shop", col("shelf") == _GLOBAL_SCOPE).drop(
        "shelf"
    )
    return (
        top_n(flagged, ["user_id", "in_shop"], order, top)
        .repartition("user_id")
        .groupBy("user_id", "item_id")
        .agg(F.max("score").alias("score"), F.max("in_shop").alias("is_most_viewed"))
        .withColumn(
            "rank_no", row_number().over(Window.partitionBy("user_id").orderBy(*order))
        )
        .where(f"rank_no <= {top} OR is_most_viewed")
    )


def _build_popularity_rankings(views: DataFrame) -> DataFrame:
    """Compute each item's 1-based rank (`place`) and `share`, globally and in its primary category.

    Categories rank by distinct viewers, so that one user's reloads do not make an item popular.
    """
    item_stats = (
        views.groupBy("item_id", "category_id")
        .agg(count("*").alias("views"), count_distinct("user_id").alias("viewers"))
        .groupBy("item_id")
        .agg(
            F.sum("views").alias("views"),
            F.max(struct("viewers", "category_id")).alias("home"),
        )
    )
    item_popularity = materialize(
        item_stats.selectExpr(
            "item_id",
            f"""stack(2, '{_GLOBAL_SCOPE}', views, coalesce(string(home.category_id), 'none'),
                      home.viewers) AS (shelf, popularity)""",
        ).withColumn("unpopularity", -col("popularity"))
    )
    totals = item_popularity.groupBy("shelf").agg(
        F.sum("popularity").alias("shelf_popularity")
    )
    with_totals = materialize(salted_join(item_popularity, totals, ["shelf"]))
    return (
        Timeline.of(with_totals, ["shelf"], ["unpopularity", "item_id"])
        .before(ahead=total(lit(1)))
        .rows.selectExpr(
            "shelf",
            "item_id",
            "coalesce(ahead, 0) + 1 AS place",
            "popularity / shelf_popularity AS share",
        )
    )


def _count_hits(
    personalized: DataFrame, most_viewed: DataFrame, holdout_views: DataFrame
) -> DataFrame:
    recommended = personalized.selectExpr(
        "user_id", "item_id", "true AS is_personal"
    ).union(most_viewed.selectExpr("user_id", "item_id", "false"))
    viewed = holdout_views.select("user_id", "item_id").distinct()
    return recommended.join(viewed, ["user_id", "item_id"]).selectExpr(
        "count(DISTINCT user_id) FILTER (WHERE is_personal) AS personal_hits",
        "count(DISTINCT user_id) FILTER (WHERE NOT is_personal) AS most_viewed_hits",
    )
