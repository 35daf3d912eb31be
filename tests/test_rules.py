"""Boundary tests for business rules, using synthetic rows and hand-computed expected results."""

from datetime import date

import pytest

from shoptide.plans import (
    ads,
    items,
    logins,
    operations,
    orders,
    pages,
    payments,
    promotion,
    shopping,
    traffic,
    visitors,
)
from tests.support import MIDNIGHT, assert_rows, add_sequence_numbers, write_tables


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on log records given in arrival order."""

    def run_query(query, **logs):
        tables = {
            table: add_sequence_numbers(*records) for table, records in logs.items()
        }
        return query(spark, write_tables(tmp_path, **tables))

    return run_query


def test_view_counts_in_twelve_windows_and_ties_break_by_lowest_item_id(ask):
    views = [(1, item_id, 1, "pv", 300) for item_id in (9, 9, 6, 5, 4, 3, 2)]
    ranked = enumerate([(9, 2), (2, 1), (3, 1), (4, 1), (5, 1)], start=1)
    assert_rows(
        ask(items.hot_items_backfill, behavior_log=views),
        [
            (end * 1000, rank_no, *row)
            for rank_no, row in ranked
            for end in range(600, 3901, 300)
        ],
    )


def test_click_counts_reset_at_local_midnight(ask):
    clicks = [
        ("night owl", "7", "", "", MIDNIGHT + offset) for offset in (-2, -1, 0, 1)
    ]
    clicks += [("cheat", "7", "", "", MIDNIGHT + offset) for offset in (3, 2, 1, 0)]
    assert_rows(
        ask(ads.ad_click_blacklist, ad_click_log=clicks),
        [(date(2025, 3, 4), "cheat", "7", 6, MIDNIGHT + 2, 4, 2)],
    )


def test_purchase_is_attributed_to_last_accepted_click_within_one_hour(ask):
    clicks = [("1", "7", "", "", ts) for ts in (100, 200, 300)]
    purchases = [(1, 5, 1, "buy", ts) for ts in (99, 100, 3800, 3801)]
    attributed_df = ask(
        ads.ad_purchase_attribution, ad_click_log=clicks, behavior_log=purchases
    )
    assert_rows(
        attributed_df.select("buy_ts", "click_ts"),
        [(99, None), (100, 100), (3800, 200), (3801, None)],
    )


def test_login_alert_requires_consecutive_failures_spanning_less_than_limit(ask):
    attempts = [("quick", "", "fail", ts) for ts in (0, 2, 4, 6)]
    attempts += [("slow", "", "fail", ts) for ts in (0, 2, 5)]
    attempts += [
        ("broken", "", status, 0)
        for status in ("fail", None, "fail", "success", "fail")
    ]
    alerts_df = ask(logins.login_failure_alerts_backfill, login_log=attempts)
    assert_rows(alerts_df, [(3, "quick", 1, 3, 0, 4), (3, "quick", 2, 4, 2, 6)])


def test_alerts_merge_into_one_episode_only_if_they_share_a_login(ask):
    attempts = [("touching", "", "fail", ts) for ts in (0, 0, 4, 5, 9, 9)]
    attempts += [("sharing", f"::{ts}", "fail", ts) for ts in (0, 0, 4, 8, 8)]
    assert_rows(
        ask(logins.login_failure_episodes, login_log=attempts).drop("first_seq"),
        [
            ("touching", 0, 4, 1, 3, 0),
            ("touching", 5, 9, 1, 3, 0),
            ("sharing", 0, 8, 2, 5, 3),
        ],
    )


def test_payment_must_follow_order_creation_and_precede_timeout(ask):
    events = [
        ("twice", "create", "", 0),
        ("twice", "create", "", 1),
        ("twice", "pay", "p", 900),
    ]
    events += [
        ("at once", "create", "", 5),
        ("at once", "pay", "q", 5),
        ("at once", "pay", "r", 6),
    ]
    events += [
        ("early", "pay", "s", 5),
        ("early", "create", "", 5),
        ("orphan", "pay", "t", 5),
    ]
    outcomes_df = ask(orders.order_timeout_backfill, order_log=events)
    assert_rows(
        outcomes_df.select("order_id", "wait_seconds", "outcome"),
        [
            ("twice", 900, "timeout"),
            ("twice", 899, "pay"),
            ("at once", 0, "pay"),
            ("early", None, "timeout"),
        ],
    )


def test_payments_and_receipts_match_one_to_one(ask):
    pay_events = [("o", "pay", "p", ts) for ts in (0, 1, 7, 20, 40)]
    receipts = [("p", "card", ts) for ts in (6, 8, 9, 26, 35)]
    audit_df = ask(
        payments.payment_reconciliation_backfill,
        order_log=pay_events,
        receipt_log=receipts,
    )
    assert_rows(
        audit_df.select("kind", "pay_ts", "receipt_ts"),
        [
            ("replaced_pay", 0, None),
            ("matched", 1, 6),
            ("matched", 7, 8),
            ("unmatched_receipt", None, 9),
            ("unmatched_pay", 20, None),
            ("unmatched_receipt", None, 26),
            ("matched", 40, 35),
        ],
    )


def test_inactivity_equal_to_session_gap_does_not_end_session(ask):
    events = [(1, 5, 1, "pv", ts) for ts in (1799, 3599, 5400)]
    assert_rows(
        ask(visitors.visitor_sessions, behavior_log=events),
        [(1, 1799, 3599, 2, 2, 0, 1), (1, 5400, 5400, 1, 1, 0, 1)],
    )


def test_funnel_steps_count_only_in_order_and_within_a_day(ask):
    user_paths = {
        1: [("pv", 0), ("fav", 0), ("buy", 86399)],
        2: [("pv", 0), ("pv", 50), ("cart", 60), ("buy", 86400)],
        3: [("cart", 0), ("pv", 0), ("buy", 1)],
    }
    events = [
        (user, 5, 1, *event) for user, path in user_paths.items() for event in path
    ]
    assert_rows(ask(shopping.purchase_funnel, behavior_log=events), [(5, 3, 2, 1)])


def test_promotion_counts_exclude_only_exact_uninstall_matches(spark, tmp_path):
    events = [
        ("store", 2999, behavior) for behavior in ("UNINSTALL", "uninstall", None)
    ]
    peaks_df = promotion.channel_promotion_peaks(
        spark, write_tables(tmp_path, promotion_log=events)
    )
    assert_rows(
        peaks_df, [("store", "uninstall", 1, 1, 3000), ("store", None, 1, 1, 3000)]
    )


@pytest.mark.parametrize(
    "query", [traffic.page_views_hourly_stream, traffic.page_views_hourly_backfill]
)
def test_view_with_microsecond_timestamp_is_counted(ask, query):
    views = [(1, 1, 1, "pv", 0), (1, 1, 1, "pv", MIDNIGHT * 10**6)]
    expected = [(3_600_000, 1), ((MIDNIGHT * 10**6 + 3600) * 1000, 1)]
    assert_rows(ask(query, behavior_log=views), expected)


def test_payment_arriving_a_month_late_is_counted(ask):
    events = [("old", "create", "", 0), ("new", "create", "", 30 * 86400)]
    events += [("nanoseconds", "create", "", MIDNIGHT * 10**9), ("old", "pay", "p", 5)]
    outcomes_df = ask(orders.order_timeout_stream, order_log=events).select(
        "order_id", "outcome"
    )
    assert_rows(
        outcomes_df, [("old", "pay"), ("new", "timeout"), ("nanoseconds", "timeout")]
    )


def test_late_event_repair_is_idempotent(spark, tmp_path, output):
    events = [(order_id, "create", "", 0) for order_id in ("unpaid", "paid", "same")]
    events += [
        ("paid", "pay", "p", 50),
        ("same", "pay", "q", 50),
        ("clock", "cancel", "", 1000),
    ]
    events += [
        ("unpaid", "pay", "r", 899),
        ("paid", "pay", "s", 40),
        ("same", "pay", "t", 60),
    ]
    events.append(("new", "create", "", 9))
    data_dir = write_tables(tmp_path / "shop", order_log=add_sequence_numbers(*events))
    for _ in range(2):
        assert_rows(
            orders.order_timeout_late_repair(spark, data_dir, output),
            [
                (1, "unpaid", 0, "corrected", "timeout", None, "pay", 899),
                (2, "paid", 0, "corrected", "pay", 50, "pay", 40),
                (10, "new", 9, "added", None, None, "timeout", None),
            ],
        )


# Order a is settled, b is paid but its receipt is six seconds off, and c is never paid.
THREE_ORDERS = {
    "order_log": [(order_id, "create", "", 0) for order_id in "abc"]
    + [("a", "pay", "p", 30), ("b", "pay", "q", 60)],
    "receipt_log": [("p", "card", 32), ("q", "card", 54), ("stray", "wallet", 70)],
}


def test_settlement_reports_final_state_of_each_order(ask):
    settlement_df = ask(payments.order_settlement, **THREE_ORDERS)
    states_df = settlement_df.select("order_id", "receipt_ts", "state")
    assert_rows(
        states_df,
        [("a", 32, "settled"), ("b", None, "no_receipt"), ("c", None, "timeout")],
    )


def test_reconciliation_breaks_distinguish_missing_from_out_of_tolerance(ask):
    breaks_df = ask(payments.reconciliation_breaks, **THREE_ORDERS)
    assert_rows(
        breaks_df.select("side", "pay_id", "gap_seconds", "reason"),
        [
            ("pay", "q", -6, "counterpart_earlier"),
            ("receipt", "q", 6, "counterpart_later"),
            ("receipt", "stray", None, "missing"),
        ],
    )


def test_payment_channel_health_reports_match_rate_and_lag(ask):
    health_df = ask(payments.payment_channel_health, **THREE_ORDERS).drop("local_day")
    assert_rows(
        health_df, [("card", 2, 1, 0, 0.5, 2.0), ("wallet", 1, 0, 0, 0.0, None)]
    )


def test_backlog_decreases_with_each_payment_and_timeout(ask):
    backlog_df = ask(orders.open_orders_backlog, **THREE_ORDERS)
    assert_rows(
        backlog_df, [(60_000, 3, 1, 0, 2), (120_000, 0, 1, 0, 1), (960_000, 0, 0, 1, 0)]
    )


def test_duplicate_event_is_not_flagged_as_anomaly(ask):
    events = [("resent", "create", "", 0), ("resent", "pay", "p", 1)] * 2
    events += [
        ("twice", "create", "", 0),
        ("twice", "create", "", 1),
        ("twice", "pay", "q", 2),
    ]
    events += [("twice", "pay", "r", 3), ("orphan", "pay", "r", 4)]
    assert_rows(
        ask(orders.order_anomalies, order_log=events),
        [
            ("twice", "created_again", 2),
            ("twice", "paid_again", 2),
            ("twice", "shared_pay_id", 1),
        ]
        + [("orphan", "pay_without_create", 1), ("orphan", "shared_pay_id", 1)],
    )


def test_ip_spraying_requires_five_accounts_in_one_window(ask):
    attempts = [(f"u{user}", "wide", "fail", user * 135) for user in range(5)]
    attempts += [(f"u{user % 4}", "narrow", "fail", 0) for user in range(9)]
    flagged_df = ask(
        logins.login_ip_spraying, login_log=[*attempts, ("u9", "wide", "success", 7)]
    )
    assert_rows(flagged_df, [(600_000, "wide", 5, 5, 6)])


def test_formats_message_for_each_alert_type(ask):
    attempts = [("ann", "::1", "fail", ts) for ts in (0, 1, 4)]
    clicks = [("bob", "7", "", "", ts) for ts in (5, 6, 7, 8)]
    alerts_df = ask(
        operations.alert_messages,
        login_log=attempts,
        ad_click_log=clicks,
        **THREE_ORDERS,
    )
    assert dict(alerts_df.select("subject", "message").collect()) == {
        "ann": "3 failed logins in a row from 1970-01-01 00:00:00 to 1970-01-01 00:00:04 UTC",
        "bob": "clicked ad 7 3 times in one day",
        "c": "not paid by 1970-01-01 00:15:00 UTC",
    }


def test_late_view_corrects_windows_closed_within_last_minute(ask):
    requests = [
        ("00:01", "/a"),
        ("00:11", "/"),
        ("00:02", "/a"),
        ("11:01", "/"),
        ("00:03", "/a"),
    ]
    lines = [
        (f"::1 - - 01/01/1970:00:{time} +0000 GET {url}",) for time, url in requests
    ]
    corrections_df = ask(pages.hot_pages_late_corrections, access_log=lines)
    assert_rows(corrections_df, [(3, 5_000, "/a", 2), (3, 10_000, "/a", 2)])
