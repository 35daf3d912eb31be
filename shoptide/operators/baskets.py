"""Mine frequent item pairs without enumerating every pair in very large baskets.

Each basket-item edge is expanded from its lower-degree endpoint, as in the four-cycle listing
algorithm of Chiba and Nishizeki (1985). An item whose basket count is at least the size of the
current basket is paired directly with that basket's items; a very large basket can have only a few
such items. Any other item is joined to the other baskets containing it (the `witness` column) and
is paired only with items that also occur in one of them. The result is exact: no basket is
truncated, and any pruned pair occurs in no other basket.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from shoptide.operators.skew import Salting, salted_join
from shoptide.workspace import materialize


def find_frequent_pairs(basket_items: DataFrame) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that co-occur in at least two `baskets`.

    `basket_items` must have distinct (`basket`, `item`) rows. The result also includes `baskets_a`
    and `baskets_b`, the number of baskets containing each item.
    """
    popularity = materialize(
        basket_items.groupBy("item").agg(count("*").alias("popularity"))
    )
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    # Prune single-item baskets and single-basket items, which cannot form a frequent pair.
    with_sizes = salted_join(basket_items, basket_sizes.where("size > 1"), ["basket"])
    item_salting = Salting.of(basket_items, ["item"])
    edges = materialize(
        item_salting.applied_to(with_sizes).join(popularity.where("popularity > 1"))
    )

    pair_counts = materialize(
        generate_candidate_pairs(edges)
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("baskets"))
        .where("baskets > 1")
    )
    pairs = pair_counts
    for side in ("a", "b"):
        item_counts = popularity.selectExpr(
            f"item AS item_{side}", f"popularity AS baskets_{side}"
        )
        pairs = (
            Salting.of(pair_counts, [f"item_{side}"])
            .applied_to(pairs)
            .join(item_counts)
        )
    return pairs


def generate_candidate_pairs(edges: DataFrame) -> DataFrame:
    """Return, once per `basket`, each pair `item_a` < `item_b` that may occur in another basket.

    `edges` has one row per `basket` and `item`, with the item's `popularity` and the basket's
    `size`.
    """
    pairs = _pairs_with_popular_items(edges).union(_cooccurring_pairs(edges))
    return pairs.selectExpr(
        "basket", "least(item, other) AS item_a", "greatest(item, other) AS item_b"
    )


def _pairs_with_popular_items(edges: DataFrame) -> DataFrame:
    popular_items = edges.where("popularity >= size").selectExpr(
        "basket", "item AS other"
    )
    pairs = salted_join(edges, popular_items, ["basket"]).where(
        "popularity < size OR item < other"
    )
    return pairs.select("basket", "item", "other")


def _cooccurring_pairs(edges: DataFrame) -> DataFrame:
    rare_items = edges.where("popularity < size").select("basket", "size", "item")
    item_baskets = edges.selectExpr("item", "basket AS witness")
    overlaps = materialize(
        salted_join(item_baskets, rare_items, ["item"]).where("witness != basket")
    )
    # When many other baskets overlap on the same items, merging their groups yields fewer pairs.
    high_overlap_baskets = (
        overlaps.groupBy("basket", "size", "witness")
        .count()
        .groupBy("basket", "size")
        .agg(expr("sum(pow(count, 2)) > pow(size, 2) AS is_crowded"))
        .where("is_crowded")
        .drop("size")
    )
    groups = materialize(
        salted_join(overlaps, high_overlap_baskets, ["basket"], "left")
        .selectExpr("basket", "if(is_crowded, basket, witness) AS witness", "item")
        .distinct()
    )
    pairs = salted_join(
        groups, groups.withColumnRenamed("item", "other"), ["basket", "witness"]
    )
    return pairs.where("item < other").select("basket", "item", "other").distinct()
