"""Compare recommendations with brute-force scoring of every user-item pair on synthetic data."""

import random
from collections import Counter, defaultdict

import pytest

from shoptide.plans.shopping.recommendations import (
    item_recommendations,
    generate_unseen_candidates,
)
from shoptide.sources.tables import read_views
from tests.support import MIDNIGHT, assert_rows, add_sequence_numbers, write_tables

NUM_ITEMS = 243


def category_of(item):
    return None if item >= 240 else item % 2


def get_item_popularity_by_shelf(views):
    """Return item popularity per shelf: views shop-wide, distinct viewers within a category."""
    popularity = defaultdict(Counter, shop=Counter(item for _, item in views))
    for _, item in set(views):
        popularity[category_of(item)][item] += 1
    return popularity


def reference_recommendations(views, top):
    popularity = get_item_popularity_by_shelf(views)
    for user in {user for user, _ in views}:
        seen = {item for viewer, item in views if viewer == user}
        scores = defaultdict(float)
        for shelf, weight in Counter(map(category_of, seen), shop=3).items():
            for item in popularity[shelf].keys() - seen:
                share = popularity[shelf][item] / popularity[shelf].total()
                scores[item] = max(scores[item], weight * share)
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[:top]
        yield from (
            (user, rank, item, scores[item])
            for rank, item in enumerate(top_items, start=1)
        )


def write_view_events(data_dir, views):
    rows = [(user, item, category_of(item), "pv", MIDNIGHT) for user, item in views]
    return write_tables(
        data_dir,
        behavior_log=add_sequence_numbers(*rows, (0, 0, 0, "pv", MIDNIGHT + 86400)),
    )


@pytest.mark.parametrize("top", [5, 70])
def test_recommendations_match_reference_regardless_of_items_seen(spark, tmp_path, top):
    rng = random.Random(0)
    views = [
        (user, rng.randrange(NUM_ITEMS))
        for user in range(30)
        for _ in range(user % 9 + 1)
    ]
    seen_counts = (58, 59, 60, 63, 64, 65, 118, 120, 200, NUM_ITEMS - 2, NUM_ITEMS)
    views += [
        (1000 + num_seen, item) for num_seen in seen_counts for item in range(num_seen)
    ]
    views += [(2000, item) for item in range(70) for _ in range(4 * (70 - item))]
    recommendations_df = item_recommendations(
        spark, write_view_events(tmp_path, views), top=top
    )
    assert_rows(recommendations_df, reference_recommendations(views, top))


def test_viewing_unpopular_items_adds_no_candidates(spark, tmp_path):
    views = [
        (user, item) for user in range(3) for item in range(80 * user, 80 * user + 80)
    ]
    candidates_df = generate_unseen_candidates(
        read_views(spark, write_view_events(tmp_path, views)), 5
    )
    shelf_counts_df = candidates_df.where("user_id = 2").groupBy("shelf").count()
    assert_rows(shelf_counts_df, [("shop", 5), ("0", 5), ("1", 5)])
