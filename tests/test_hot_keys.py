"""Test that jobs avoid skewed join keys, whether or not Spark would use a broadcast join.

The dataset is synthetic: one item, one viewer and one IP each account for a third of their log.
"""

from collections import Counter
from unittest import mock

import pytest

from shoptide.operators.baskets import generate_candidate_pairs
from shoptide.operators.graphs import connected_components
from shoptide.plans import items, logins, shopping
from tests.support import MIDNIGHT, add_sequence_numbers, scratch_folders, write_tables

NUM_USERS = 600


@pytest.fixture(scope="module")
def lopsided_shop(tmp_path_factory):
    user_items = [
        (user, item)
        for user in range(NUM_USERS)
        for item in (0, 1 + user % 200, 300 + user % 150)
    ]
    behavior_events = [
        (*pair, 1, behavior, MIDNIGHT)
        for pair in user_items
        for behavior in ("pv", "buy")
    ]
    behavior_events += [
        (None, 1 + i, 1, "pv", MIDNIGHT) for i in range(len(user_items) // 2)
    ]
    login_attempts = [
        (str(user), ip, status, MIDNIGHT)
        for user in range(NUM_USERS)
        for ip in ("gateway", f"home{user // 2}", f"phone{user}")
        for status in ("fail", "success")
    ]
    return write_tables(
        tmp_path_factory.mktemp("lopsided_shop"),
        behavior_log=add_sequence_numbers(
            *behavior_events, (1, 1, 1, "pv", MIDNIGHT + 86400)
        ),
        login_log=add_sequence_numbers(*login_attempts),
        ad_click_log=add_sequence_numbers(*[("1", "7", "", "", MIDNIGHT)] * 3),
    )


@pytest.mark.parametrize(
    "query",
    [
        items.hot_items_without_blacklisted,
        logins.blacklist_proximity,
        logins.login_attack_rings,
        shopping.item_recommendations,
        shopping.items_bought_together,
    ],
)
def test_join_keys_are_not_skewed(spark, lopsided_shop, query):
    dataframe_cls = type(spark.range(1))
    max_rows_per_key = {}
    original_join = dataframe_cls.join

    def measure_skew_and_join(left_df, right_df, on, how=None):
        for df in (left_df, right_df):
            max_rows = max(Counter(df.select(on).collect()).values(), default=0)
            max_rows_per_key[str(on)] = max(max_rows, max_rows_per_key.get(str(on), 0))
        return original_join(left_df, right_df, on, how)

    with mock.patch.object(dataframe_cls, "join", measure_skew_and_join):
        query(spark, lopsided_shop)
    # A hot key has NUM_USERS rows. Each split targets 1/64 of a join input, up to 150 rows here.
    assert max(max_rows_per_key.values()) < NUM_USERS / 2, max_rows_per_key


def test_generates_each_candidate_pair_once_per_basket(spark):
    popularity = {1: 9, 2: 9, 3: 3, 4: 3}
    rows = [
        (basket, item, popularity[item], 4)
        for basket in range(3)
        for item in popularity
    ]
    edges_df = spark.createDataFrame(
        rows, "basket int, item int, popularity int, size int"
    )
    assert (
        list(Counter(generate_candidate_pairs(edges_df).collect()).values())
        == [1] * 3 * 6
    )


def test_connected_components_cleans_up_intermediate_results(spark):
    scratch_dirs_before = scratch_folders(spark)
    connected_components(spark.range(20).selectExpr("id AS src", "id + 1 AS dst"))
    assert len(scratch_folders(spark) - scratch_dirs_before) == 1
