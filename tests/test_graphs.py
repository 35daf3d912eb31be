"""Test graph and market basket algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from shoptide.operators.baskets import find_frequent_pairs
from shoptide.operators.graphs import connected_components, page_rank
from shoptide.plans import logins, pages
from shoptide.plans.ads.check_sql import BLACKLIST
from shoptide.plans.pages.check_sql import PAGE_TRANSITIONS
from shoptide.sources.check_sql import PAGE_VIEWS
from tests.support import (
    MIDNIGHT,
    assert_rows,
    add_sequence_numbers,
    fetch_sql_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def chained_shop(tmp_path_factory):
    """Synthetic accounts linked in a chain by shared IPs, with a click-fraud user at each end."""
    edges = [(f"u{i}", f"u{i + offset}") for i in range(9) for offset in (0, 1)]
    edges += [("loner", "10.0.0.9"), ("", "u1"), ("u1", ""), (None, "u1")]
    return write_tables(
        tmp_path_factory.mktemp("chained_shop"),
        login_log=add_sequence_numbers(
            *((*edge, status, None) for edge in edges for status in ("fail", "success"))
        ),
        ad_click_log=add_sequence_numbers(
            *[(user, "7", "", "", MIDNIGHT) for user in ("u0", "u8", "x")] * 3
        ),
    )


def addresses_by_user(data_dir, status):
    addresses = defaultdict(set)
    for user, ip, login_status in fetch_sql_rows(
        data_dir, "SELECT user_id, ip, status FROM login_log"
    ):
        if user and ip and login_status == status:
            addresses[user].add(ip)
    return dict(addresses)


def compute_hop_distances(source, addresses):
    distances, queue = {source: 0}, [source]
    for user in queue:
        for other_user, ips in addresses.items():
            if other_user not in distances and ips & addresses.get(user, set()):
                distances[other_user] = distances[user] + 1
                queue.append(other_user)
    return distances


def compute_stationary_distribution(nodes, edges):
    node_index = {node: i for i, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[node_index[target], node_index[source]] = 0.85 * weight
    scores = np.linalg.solve(
        np.eye(len(nodes)) - transition_matrix, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


@pytest.mark.parametrize("shop", ["small_shop", "chained_shop"])
def test_attack_rings(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    addresses = addresses_by_user(data_dir, "fail")
    rings = {user: compute_hop_distances(user, addresses) for user in addresses}
    expected = [
        (user, min(ring), len(ring), len(set().union(*map(addresses.get, ring))))
        for user, ring in rings.items()
    ]
    assert_rows(logins.login_attack_rings(spark, data_dir), expected)


@pytest.mark.parametrize("shop", ["small_shop", "chained_shop"])
def test_blacklist_proximity(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    addresses = addresses_by_user(data_dir, "success")
    distances_by_user = defaultdict(list)
    for (source,) in fetch_sql_rows(
        data_dir, f"SELECT DISTINCT user_id FROM ({BLACKLIST})"
    ):
        for user, hops in compute_hop_distances(source, addresses).items():
            distances_by_user[user].append((hops, source))
    expected = [
        (user, *min(distances)) for user, distances in distances_by_user.items()
    ]
    assert_rows(logins.blacklist_proximity(spark, data_dir), expected)


def test_long_path_and_star_each_form_one_component(spark):
    edges_df = spark.range(2000).selectExpr(
        "id AS src", "if(id < 999, id + 1, 5000) AS dst"
    )
    sizes_df = (
        connected_components(edges_df.where("src != 999")).groupBy("component").count()
    )
    assert_rows(sizes_df.select("count"), [(1000,), (1001,)])


@pytest.mark.parametrize("shop", ["small_shop", "odd_shop"])
def test_page_importance(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    urls = [
        url
        for (url,) in fetch_sql_rows(data_dir, f"SELECT DISTINCT url FROM {PAGE_VIEWS}")
    ]
    edges = fetch_sql_rows(
        data_dir, f"SELECT from_url, to_url, share FROM ({PAGE_TRANSITIONS})"
    )
    scores = dict(pages.page_importance(spark, data_dir).collect())
    assert scores == pytest.approx(
        compute_stationary_distribution(urls, edges), rel=0.001
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_handles_absorbing_dangling_and_isolated_nodes(spark):
    edges = [(0, 1, 0.5), (0, 2, 0.25), (0, 0, 0.25), (1, 1, 1.0), (3, 0, 1.0)]
    edges_df = spark.createDataFrame(edges, "src bigint, dst bigint, share double")
    scores_df = page_rank(spark.range(5).toDF("node"), edges_df, 0.85, 0.001)
    assert dict(scores_df.collect()) == pytest.approx(
        compute_stationary_distribution(range(5), edges), rel=0.001
    )


def test_frequent_pairs_in_small_large_and_identical_baskets(spark):
    rng = random.Random(3)
    baskets = [{0, *rng.sample(range(60), rng.randint(0, 3))} for _ in range(50)]
    baskets += [set(rng.sample(range(400), 120)) for _ in range(2)]
    baskets += [set(range(500, 512))] * 5
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        spark.createDataFrame(basket_items, "basket bigint, item bigint")
    )
    assert_rows(
        pairs_df.select("item_a", "item_b", "baskets", "baskets_a", "baskets_b"),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count > 1
        ],
    )


def test_frequent_pairs_avoids_pair_explosion_on_large_basket(spark):
    items_df = spark.range(50_000)
    basket_items_df = items_df.selectExpr("-1L AS basket", "id AS item").union(
        items_df.selectExpr("id div 2", "id")
    )
    assert find_frequent_pairs(basket_items_df).count() == 25_000
