"""Test model quality on held-out data and check for label leakage."""

from collections import Counter, defaultdict
from itertools import filterfalse, islice

import numpy as np
import pytest

from shoptide.plans import ads, logins, shopping, traffic, visitors
from shoptide.plans.ads.clicks import read_clicks
from shoptide.plans.ads.fraud_model import build_user_click_features, score_users
from shoptide.sources.check_sql import ITEM_VIEWS, LOCAL_DAY
from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    MIDNIGHT,
    assert_rows,
    add_sequence_numbers,
    fetch_sql_rows,
    write_tables,
)


def area_under_roc(rows, score_col, label_col):
    scores = {
        label: np.array(
            [row[score_col] for row in rows if row[label_col] is label], dtype=float
        )
        for label in (True, False)
    }
    return (np.sign(scores[True][:, None] - scores[False]).mean() + 1) / 2


@pytest.fixture(scope="module")
def shop_with_another_last_day(tmp_path_factory):
    """The edge-case behavior log with altered behaviors and items, plus extra views, on the last day."""
    behavior_map = {"buy": "fav", "cart": "buy"}
    rows = [
        (
            (
                seq,
                user,
                item and item + 1,
                category,
                behavior_map.get(behavior, behavior),
                ts,
            )
            if (ts or 0) >= MIDNIGHT + 86400
            else (seq, user, item, category, behavior, ts)
        )
        for seq, user, item, category, behavior, ts in generate_edge_case_tables()[
            "behavior_log"
        ]
    ]
    extra_views = [(10**6 + i, 1, 10, 1, "pv", MIDNIGHT + 90000) for i in range(50)]
    return write_tables(
        tmp_path_factory.mktemp("another_day"), behavior_log=rows + extra_views
    )


def test_fraud_scores_outperform_daily_rule_and_are_reproducible(
    spark, medium_shop, tmp_path
):
    rows = ads.click_fraud_model(spark, medium_shop, str(tmp_path)).collect()
    aucs = {
        score_col: area_under_roc(rows, score_col, "is_fraud")
        for score_col in ("score", "blacklisted")
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert aucs["score"] >= 0.8 and aucs["score"] > aucs["blacklisted"]

    metrics_df = spark.read.parquet(str(tmp_path / "quality")).select(
        "ranked_by", "area_under_roc"
    )
    assert dict(metrics_df.collect()) == pytest.approx(aucs, abs=0.005)
    model_df = spark.read.parquet(str(tmp_path / "model"))
    rescored_df = score_users(
        build_user_click_features(read_clicks(spark, medium_shop)), model_df
    )
    assert_rows(
        rescored_df.select("user_id", "score"),
        [(row.user_id, row.score) for row in rows],
    )


def test_fraud_score_is_independent_of_own_label(spark, tmp_path):
    clicks = add_sequence_numbers(
        *(
            (f"u{user}", "7", None, None, MIDNIGHT)
            for user in range(20)
            for _ in range(user + 1)
        )
    )

    def compute_scores(u0_label):
        labels = [("u0", u0_label), *((f"u{user}", user > 9) for user in range(1, 20))]
        run_dir = tmp_path / str(u0_label)
        data_dir = write_tables(run_dir, ad_click_log=clicks, click_reviews=labels)
        return dict(
            ads.click_fraud_model(spark, data_dir).select("user_id", "score").collect()
        )

    scores_if_legitimate = compute_scores(False)
    scores_if_fraud = compute_scores(True)
    assert scores_if_legitimate["u0"] == pytest.approx(scores_if_fraud["u0"])
    assert scores_if_legitimate != pytest.approx(scores_if_fraud)


def test_purchase_propensity_ranks_buyers_higher(spark, medium_shop, tmp_path):
    rows = shopping.purchase_propensity(spark, medium_shop, str(tmp_path)).collect()
    expected_sql = f"""
        SELECT user_id, count(*) FILTER (behavior = 'buy' AND NOT is_last),
               count(*) FILTER (behavior = 'buy' AND is_last) > 0
        FROM (
            SELECT *, {LOCAL_DAY} = max({LOCAL_DAY}) OVER () AS is_last
            FROM behavior_log WHERE user_id IS NOT NULL AND ts IS NOT NULL
        )
        GROUP BY user_id HAVING NOT bool_and(is_last)
    """
    assert sorted(tuple(row[:3]) for row in rows) == sorted(
        fetch_sql_rows(medium_shop, expected_sql)
    )
    assert area_under_roc(rows, "score", "bought") >= 0.65
    assert spark.read.parquet(str(tmp_path / "quality")).count() == 2


@pytest.mark.parametrize("shop", ["odd_shop", "medium_shop"])
def test_recommends_top_k_unseen_items_per_user(spark, request, shop, tmp_path):
    data_dir = request.getfixturevalue(shop)
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recs = defaultdict(list)
    views_sql = f"""
        SELECT user_id, item_id, {LOCAL_DAY} = max({LOCAL_DAY}) OVER ()
        FROM {ITEM_VIEWS} WHERE user_id IS NOT NULL
    """
    for user, item, is_last_day in fetch_sql_rows(data_dir, views_sql):
        (holdout_items if is_last_day else train_items)[user].add(item)
    recs_df = shopping.item_recommendations(spark, data_dir, str(tmp_path))
    for row in recs_df.orderBy("rank_no").collect():
        recs[row.user_id].append(row)

    catalog = set().union(*train_items.values())
    assert recs.keys() <= train_items.keys()
    for user, seen in train_items.items():
        recommended = {row.item_id for row in recs[user]}
        scores = [row.score for row in recs[user]]
        assert recommended <= catalog - seen and len(recommended) == len(scores) == min(
            5, len(catalog - seen)
        )
        assert scores == sorted(scores, reverse=True)
    metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    hits = sum(
        any(row.item_id in holdout_items[user] for row in rows)
        for user, rows in recs.items()
    )
    assert metrics.personal_hits == hits
    if shop == "medium_shop":
        view_counts = Counter(
            item
            for _, item, is_last in fetch_sql_rows(data_dir, views_sql)
            if not is_last
        )
        popular_items = sorted(view_counts, key=lambda item: (-view_counts[item], item))
        baseline_recs = {
            user: islice(filterfalse(train_items[user].__contains__, popular_items), 5)
            for user in train_items
        }
        assert hits > sum(
            not holdout_items[user].isdisjoint(baseline_recs[user])
            for user in train_items
        )


def test_forecast_outperforms_flat_baseline(spark, medium_shop, tmp_path):
    forecast_df = traffic.traffic_forecast(spark, medium_shop, str(tmp_path))
    expected_sql = f"""
        WITH aged AS (
            SELECT *, max({LOCAL_DAY}) OVER () AS last_day, last_day - {LOCAL_DAY} AS age
            FROM behavior_log WHERE behavior = 'pv' AND category_id IS NOT NULL AND ts IS NOT NULL
        ), hours AS (
            SELECT category_id, epoch(any_value(last_day)) + 3600 * unnest(range(-7, 17)) AS ending,
                   count(*) FILTER (age <= 7) / 168 AS flat
            FROM aged WHERE age > 0 GROUP BY category_id
        )
        SELECT hours.category_id, ending::BIGINT * 1000, count(ts), flat
        FROM hours LEFT JOIN aged
          ON aged.category_id = hours.category_id AND ts >= ending - 3600 AND ts < ending
        GROUP BY ALL
    """
    assert_rows(forecast_df.drop("forecast"), fetch_sql_rows(medium_shop, expected_sql))
    assert forecast_df.where("NOT forecast >= 0").isEmpty()
    metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert (metrics.forecast_error, metrics.flat_forecast_error) == pytest.approx(
        compute_absolute_errors(forecast_df)
    )
    assert metrics.forecast_error < metrics.flat_forecast_error


def compute_absolute_errors(forecast_df):
    actual, *predictions = np.array(
        forecast_df.select("views", "forecast", "flat_forecast").collect()
    ).T
    return tuple(np.abs(predicted - actual).sum() for predicted in predictions)


def test_forecast_and_propensity_meet_stricter_thresholds_on_large_dataset(
    spark, large_shop
):
    model_error, baseline_error = compute_absolute_errors(
        traffic.traffic_forecast(spark, large_shop)
    )
    assert model_error <= 0.8 * baseline_error
    scored_rows = shopping.purchase_propensity(spark, large_shop).collect()
    assert area_under_roc(scored_rows, "score", "bought") >= 0.73


def test_forecast_uses_history_older_than_one_week(spark, tmp_path):
    views = [
        (1, 1, 1, "pv", MIDNIGHT - days_ago * 86400) for days_ago in [0] + [10] * 50
    ]
    data_dir = write_tables(tmp_path, behavior_log=add_sequence_numbers(*views))
    forecast_df = traffic.traffic_forecast(spark, data_dir)
    assert forecast_df.groupBy().sum(
        "forecast", "flat_forecast"
    ).first() == pytest.approx((50, 0))


def test_synthetic_account_takeovers_score_above_all_normal_logins(spark, tmp_path):
    normal_logins = [
        (
            f"u{user}",
            f"home{user}",
            "fail" if user == day else "success",
            MIDNIGHT + day * 86400,
        )
        for user in range(8)
        for day in range(5)
    ]
    attack_ts = MIDNIGHT + 4 * 86400 + 50_000
    attacks = [
        (user, "elsewhere", status, attack_ts)
        for user in ("u0", "never seen")
        for status in ("fail", "fail", "success")
    ]
    data_dir = write_tables(
        tmp_path, login_log=add_sequence_numbers(*normal_logins, *attacks)
    )
    ranked_rows = (
        logins.login_anomaly_scores(spark, data_dir).orderBy("score").collect()
    )
    assert {row.ip for row in ranked_rows[-len(attacks) :]} == {"elsewhere"}


def test_anomaly_scores_agree_with_security_review_labels(spark, medium_shop):
    labels_df = spark.read.parquet(f"{medium_shop}/login_reviews.parquet")
    rows = (
        logins.login_anomaly_scores(spark, medium_shop).join(labels_df, "seq").collect()
    )
    assert area_under_roc(rows, "score", "is_takeover") >= 0.85


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (shopping.purchase_propensity, ["bought"]),
        (shopping.item_recommendations, []),
        (traffic.traffic_forecast, ["views"]),
    ],
)
def test_holdout_day_does_not_leak_into_training(
    spark, odd_shop, shop_with_another_last_day, query, outcome
):
    expected = query(spark, odd_shop).drop(*outcome).collect()
    assert_rows(query(spark, shop_with_another_last_day).drop(*outcome), expected)


def test_segmentation_cost_is_close_to_best_kmeans_restart(
    spark, medium_shop, tmp_path
):
    users = np.array(
        visitors.visitor_segments(spark, medium_shop, str(tmp_path)).collect()
    )
    features = np.log1p(users[:, 1:5])
    segments = users[:, 5]

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(rng):
        initial_centroids = features[rng.choice(len(features), 4)]
        labels = (
            ((features[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(40):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    assert set(segments) == {0, 1, 2, 3}
    assert (
        compute_squared_distances(segments).argmin(axis=1) == segments
    ).mean() >= 0.97
    cost = compute_squared_distances(segments)[np.arange(len(features)), segments].sum()
    assert cost <= 1.2 * min(
        compute_kmeans_cost(np.random.default_rng(seed)) for seed in range(30)
    )
    sizes_df = spark.read.parquet(str(tmp_path / "segments")).select("segment", "users")
    assert_rows(sizes_df, enumerate(np.bincount(segments)))


def test_users_with_identical_features_share_one_segment(spark, tmp_path):
    rows = add_sequence_numbers(
        (1, 1, 1, "pv", None), (2, 1, 1, "pv", 5), (None, 1, 1, "buy", 5)
    )
    segments_df = visitors.visitor_segments(
        spark, write_tables(tmp_path, behavior_log=rows)
    )
    assert_rows(segments_df, [(1, 1, 0, 0, 0, 0), (2, 1, 0, 0, 0, 0)])
