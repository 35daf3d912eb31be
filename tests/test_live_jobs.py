"""Test incremental output and raw file ingestion in streaming jobs.

All users, IP addresses and corrupted lines are synthetic.
"""

import os
from unittest import mock

import pytest

from shoptide import workspace
from shoptide.plans import (
    ads,
    ingest,
    items,
    logins,
    operations,
    orders,
    pages,
    payments,
    shopping,
    traffic,
    visitors,
)
from shoptide.sources.feeds import ORDER
from shoptide.streaming import Source, steps
from tests.support import (
    MIDNIGHT,
    LandingZone,
    assert_rows,
    crashing_before_commit,
    get_parquet_mtimes,
    add_sequence_numbers,
    scratch_folders,
    write_rows,
)

HOUR_END_MS = (MIDNIGHT + 3600) * 1000


def view(user_id, item_id, offset_seconds):
    return f"{user_id},{item_id},1,pv,{MIDNIGHT + offset_seconds}"


def request(url, time_of_day):
    return f"10.0.0.1 - - 03/03/2025:{time_of_day} +0000 GET {url}"


def test_running_job_emits_open_window_and_quarantines_malformed_lines(
    spark, landing, output
):
    job = visitors.unique_visitors_bitmap_job(spark, landing.source, output).start(
        "1 second"
    )
    try:
        for users, expected in (((1, 17001730, "x"), 2), ((1, 90090009, 2), 3)):
            landing.add(*(view(user, 1, 5) for user in users))
            for query in job.queries.values():
                query.processAllAvailable()
            assert_rows(job.read("visitors"), [(HOUR_END_MS, expected)])
    finally:
        job.stop()
    rejected_df = job.read("rejected_behavior").select("line", "reason")
    assert_rows(rejected_df, [(view("x", 1, 5), "bad_number")])
    assert not spark.streams.active


def test_quarantines_only_potentially_relevant_records(spark, tmp_path, output):
    records = [(1, 1, 1, 1, "pv", MIDNIGHT), (2, None, None, None, "pv", MIDNIGHT)]
    records += [
        (3, 1, 1, 1, "pv", None),
        (4, 1, 1, 1, "buy", None),
        (5, 1, 1, 1, None, MIDNIGHT),
    ]
    records += [(6, 1, 1, 1, "pv", 2**63 - 1)]
    write_rows(tmp_path / "log" / "0.parquet", "behavior_log", records)
    job = traffic.page_views_job(spark, Source(str(tmp_path / "log")), output).finish()
    assert_rows(job.read("page_views"), [(HOUR_END_MS, 2)])
    rejected_df = job.read("rejected_behavior").select("seq", "reason")
    assert_rows(rejected_df, [(3, "no_ts"), (5, "no_kind"), (6, "impossible_ts")])


def test_closed_window_ranking_is_immutable(spark, landing, output):
    job = items.hot_items_on_time_job(
        spark, landing.source, output, length=20, slide=10, top=1
    )
    landing.add(view(1, 7, 5), view(1, 8, 10))
    job.catch_up()
    assert_rows(job.read("rankings").drop("window_end_ms"), [(1, 7, 1)])
    published_mtimes = get_parquet_mtimes(f"{output}/rankings")

    landing.add(view(1, 9, 5), view(1, 9, 6))
    assert_rows(
        job.finish().read("rankings").select("item_id", "views"),
        [(7, 1), (9, 2), (8, 1)],
    )
    assert published_mtimes.items() <= get_parquet_mtimes(f"{output}/rankings").items()


def test_late_views_update_ranking_within_allowed_lateness(spark, landing, output):
    job = pages.hot_pages_job(spark, landing.source, output, length=5, slide=5, top=1)
    first_window_filter = f"window_end_ms = {(MIDNIGHT + 5) * 1000}"

    def get_top_page():
        return (
            job.catch_up()
            .read("rankings")
            .where(first_window_filter)
            .select("url", "views")
        )

    landing.add(request("/b", "16:00:01"), "cut off", request("/", "16:01:05"))
    assert_rows(get_top_page(), [("/b", 1)])
    late_request = request("/c", "16:00:04")
    landing.add(late_request, late_request, request("/", "16:01:06"), late_request)
    assert_rows(get_top_page(), [("/c", 2)])
    assert_rows(
        job.read("late_views").select("url", "clock_ts"), [("/c", MIDNIGHT + 66)]
    )
    assert_rows(job.read("rejected_access").select("line"), [("cut off",)])


def test_counts_clicks_in_file_arrival_order(spark, landing, output):
    job = ads.ad_click_filter_job(spark, landing.source, output, bound=3, zone="UTC")
    landing.add(f"u,7,first,,{MIDNIGHT + 9}")
    job.catch_up()
    landing.add(f"u,7,second,,{MIDNIGHT + 8}", f"u,7,third,,{MIDNIGHT - 1}")
    landing.add(f"u,7,fourth,,{MIDNIGHT - 2}", f"u,7,fifth,,{MIDNIGHT - 3}")
    job.catch_up()
    assert_rows(
        job.read("accepted").select("province"), [("first",), ("second",), ("third",)]
    )
    assert_rows(job.read("blacklist").select("province"), [("fourth",)])


def test_clicks_for_expired_day_do_not_restart_count(spark, landing, output):
    job = ads.ad_click_filter_job(spark, landing.source, output, bound=1, max_delay=60)
    landing.add(f"u,7,old,,{MIDNIGHT}", f"u,7,new,,{MIDNIGHT + 2 * 86400}")
    job.catch_up()
    landing.add(f"u,7,too late,,{MIDNIGHT}")
    assert_rows(job.finish().read("accepted").select("province"), [("old",), ("new",)])
    assert_rows(job.read("late").select("province"), [("too late",)])


def test_bounded_click_job_evicts_expired_day_and_window_state(spark, landing, output):
    job = ads.ad_clicks_bounded_job(
        spark, landing.source, output, bound=1, length=10, slide=10
    )
    landing.add(*(f"u,7,north,port,{ts}" for ts in (5, 6, 300_000, 299_939)))
    assert_rows(job.catch_up().read("province_clicks"), [(10_000, "north", 1)])
    assert_rows(job.read("blacklist").select("ts"), [(6,)])
    assert_rows(job.read("late").drop("seq"), [("u", "7", "north", "port", 299_939)])
    for state_name in ("quotas", "carried"):
        assert spark.read.parquet(f"{output}/_state/slot-0/{state_name}").count() == 1


def test_routes_views_for_expired_window_to_late_output(spark, landing, output):
    job = traffic.page_views_job(spark, landing.source, output, max_delay=60)
    landing.add(view(1, 1, 0), view(2, 1, 7200))
    job.catch_up()
    landing.add(view(3, 1, 1), view(4, 1, 7140))
    window_ends = [HOUR_END_MS + hour * 3_600_000 for hour in range(3)]
    assert_rows(
        job.finish().read("page_views"), [(window_end, 1) for window_end in window_ends]
    )
    assert_rows(job.read("late").select("ts"), [(MIDNIGHT + 1,)])


def test_emits_each_new_visitor_while_window_is_open(spark, landing, output):
    job = visitors.running_visitors_job(spark, landing.source, output)
    landing.add(view(17001730, 1, 5), view(1, 1, 6))
    assert_rows(job.catch_up().read("visitors"), [(HOUR_END_MS, 2)])
    landing.add(
        view(90090009, 1, 7),
        view(2, 1, 8),
        f"9,1,1,buy,{MIDNIGHT + 3600}",
        view(3, 1, 9),
    )
    feed_df = job.catch_up().read("feed").select("visitors", "user_id")
    assert_rows(feed_df, [(1, 17001730), (2, 1), (3, 2)])
    assert_rows(job.read("visitors"), [(HOUR_END_MS, 3)])
    assert_rows(job.read("late").select("user_id"), [(3,)])


def test_deduplicates_before_materializing_but_reports_every_excluded_view(
    spark, tmp_path, output
):
    duplicate_views = [(user_id, 1, 1, "pv", MIDNIGHT + 5) for user_id in (1, 2)] * 200
    late = (500, 1, 1, 1, "pv", MIDNIGHT - 1)
    anonymous = (501, None, 1, 1, "pv", MIDNIGHT - 1)
    events = [
        *add_sequence_numbers(*duplicate_views),
        late,
        late,
        anonymous,
        anonymous,
        (502, *late[1:]),
    ]
    write_rows(tmp_path / "views" / "0.parquet", "behavior_log", events)
    job = visitors.running_visitors_job(spark, Source(str(tmp_path / "views")), output)
    row_counts = []

    def track_row_counts(module, func_name):
        materialize = getattr(module, func_name)

        def count_and_materialize(df, *args):
            row_counts.append(df.count())
            return materialize(df, *args)

        return mock.patch.object(module, func_name, count_and_materialize)

    with track_row_counts(steps, "precomputed"), track_row_counts(workspace, "_store"):
        job.finish()
    assert_rows(
        job.read("feed").select("visitors", "seq", "user_id"), [(1, 1, 1), (2, 2, 2)]
    )
    assert_rows(
        job.read("late"),
        [(seq, 1, MIDNIGHT - 1, MIDNIGHT + 5) for seq in (500, 500, 502)],
    )
    assert_rows(job.read("anonymous"), [(501, MIDNIGHT - 1)] * 2)
    assert max(row_counts) == 5


def test_writes_text_report_when_window_closes(spark, landing, tmp_path, output):
    landing.add(view(1, 7, 5), view(1, 8, 10))
    items.hot_items_report_job(
        spark, landing.source, output, length=10, slide=10
    ).catch_up()
    part_files = sorted(tmp_path.glob("output/reports_text/*/part-*"))
    assert b"".join(file.read_bytes() for file in part_files).decode().split("\n") == [
        *(
            "=" * 35,
            "窗口结束时间：2025-03-03 16:00:10.0",
            "NO 1: 商品ID = 7 热门度 = 1",
        ),
        *("=" * 31, "", ""),
    ]


def test_late_view_that_changes_ranking_emits_new_revision(spark, landing, output):
    job = pages.hot_pages_revisions_job(
        spark, landing.source, output, length=5, slide=5, top=1
    )
    landing.add(
        request("/b", "16:00:01"), request("/", "16:00:07"), request("/a", "16:00:02")
    )
    revisions_df = (
        job.finish().read("reports").where(f"window_end_ms = {(MIDNIGHT + 5) * 1000}")
    )
    top_urls_df = revisions_df.orderBy("revision").selectExpr(
        "regexp_extract(report, 'URL = (/.)', 1)"
    )
    assert top_urls_df.collect() == [("/b",), ("/a",)]


def test_alerts_include_thresholds_and_do_not_block_on_other_feeds(
    spark, tmp_path, output
):
    feeds = [LandingZone(tmp_path / name) for name in ("logins", "clicks", "orders")]
    feeds[0].add(
        "ann,::1,fail,100", "ann,::1,fail,101", "bob,::2,success,200", "eve,::3,fail,9"
    )
    feeds[1].add("ann,7,,,5", "ann,7,,,6")
    sources = (feed.source for feed in feeds)
    job = operations.alert_messages_job(
        spark, *sources, output, failures=2, click_bound=1
    )
    alerts_df = job.catch_up().read("alerts").select("ts", "message")
    assert_rows(alerts_df, [(101, "连续2登陆失败"), (6, "click over 1times.")])
    assert_rows(job.read("late_logins").select("user_id"), [("eve",)])


def test_login_alerts_can_be_keyed_by_ip(spark, landing, output):
    job = logins.login_failure_alerts_job(
        spark, landing.source, output, keys=["ip"], failures=2, limit=2
    )
    landing.add("ann,::1,fail,100", "bob,::2,fail,100")
    job.catch_up()
    landing.add("bob,::1,fail,101", "bob,::2,fail,102", "eve,::1,fail,99")
    alerts_df = job.finish().read("alerts")
    assert_rows(
        alerts_df.select("ip", "first_ts", "last_ts", "n_fail"), [("::1", 100, 101, 2)]
    )
    assert_rows(job.read("late").select("ts", "clock_ts"), [(99, 102)])


def test_resolves_orders_as_watermark_advances_and_retains_only_pending(
    spark, landing, output
):
    job = orders.order_timeout_job(
        spark, landing.source, output, limit=100, max_delay=10
    )
    landing.add(
        "a,create,,0", "b,create,,0", "a,pay,p,99", "b,pay,q,100", "c,create,,150"
    )
    landing.add("d,create,,200")
    resolved_df = job.catch_up().read("paid", "timed_out").select("order_id", "outcome")
    assert_rows(resolved_df, [("a", "pay"), ("b", "timeout")])
    assert_rows(
        spark.read.parquet(f"{output}/_state/slot-0/carried").select("order_id"),
        [("c",)],
    )

    landing.add("c,pay,r,190", "e,create,,189")
    job.finish().finish()
    assert_rows(job.read("paid").select("order_id"), [("a",), ("c",)])
    assert_rows(job.read("timed_out").select("order_id"), [("b",), ("d",)])
    assert_rows(job.read("late").select("order_id"), [("e",)])

    landing.add("d,pay,s,250")
    assert_rows(job.finish().read("timed_out").select("order_id"), [("b",), ("d",)])
    assert_rows(job.read("after_finish").select("order_id", "status"), [("d", "pay")])


def test_future_timestamp_does_not_mark_other_orders_late(spark, landing, output):
    job = orders.order_timeout_job(spark, landing.source, output, max_delay=3600)
    landing.add(f"in milliseconds,create,,{MIDNIGHT * 1000}")
    job.catch_up()
    landing.add(f"a,create,,{MIDNIGHT}", f"next month,create,,{MIDNIGHT + 30 * 86400}")
    job.catch_up()
    landing.add(f"a,pay,p,{MIDNIGHT + 5}", f"b,create,,{MIDNIGHT + 7200}")
    assert_rows(job.catch_up().read("paid").select("order_id"), [("a",)])
    assert job.finish().read("timed_out").count() == 3 and job.read("late").isEmpty()


def test_bounded_job_determines_lateness_from_preceding_events(spark, landing, output):
    job = orders.order_timeout_bounded_job(spark, landing.source, output)
    landing.add(
        "a,create,,0", "b,create,,0", "x,cancel,,161", "a,pay,p,101", "b,pay,q,100"
    )
    landing.add("x,cancel,,960")
    resolved_df = job.catch_up().read("paid", "timed_out").select("order_id", "outcome")
    assert_rows(resolved_df, [("a", "pay"), ("b", "timeout")])
    assert_rows(job.read("late").select(*ORDER.fields), [("b", "pay", "q", 100)])


def test_idle_feed_blocks_reconciliation_only_until_max_idle(
    spark, tmp_path, landing, output
):
    idle_feed = LandingZone(tmp_path / "receipts")
    job = payments.payment_reconciliation_job(
        spark, landing.source, idle_feed.source, output, max_delay=0, max_idle=1000
    )
    landing.add("o,pay,p,100", "later,pay,q,1106")
    assert_rows(job.catch_up().read("unmatched_pay").select("pay_id"), [("p",)])


def test_reuses_state_directories_for_buffered_rows(spark, landing, output):
    job = shopping.cart_abandonment_job(spark, landing.source, output, max_delay=10)
    scratch_dirs_before = scratch_folders(spark)
    for hour in range(4):
        landing.add(f"1,{hour},1,cart,{hour * 3600}")
        job.catch_up()
    assert len(os.listdir(f"{output}/_state/held")) == 2
    assert scratch_folders(spark) == scratch_dirs_before
    assert_rows(
        job.finish().read("abandoned").select("item_id"), [(0,), (1,), (2,), (3,)]
    )


def test_order_timeout_job_requires_max_delay_to_run_continuously(
    spark, landing, output
):
    with pytest.raises(ValueError, match="max_delay"):
        orders.order_timeout_job(spark, landing.source, output).start("1 second")


def test_payments_wait_for_receipt_feed_to_start(spark, tmp_path, landing, output):
    payment_rows = [(1, "o", "pay", "p", 100), (2, "later", "pay", "q", 9000)]
    write_rows(tmp_path / "log" / "0.parquet", "order_log", payment_rows)
    order_source = Source(str(tmp_path / "log"))
    job = payments.payment_reconciliation_job(
        spark, order_source, landing.source, output, max_delay=0
    )
    assert job.catch_up().read("unmatched_pay").isEmpty()
    landing.add("p,card,105", "q,card,9006")
    job.finish()
    assert_rows(job.read("matched").select("order_id", "receipt_ts"), [("o", 105)])
    assert_rows(
        job.read("unmatched_pay", "unmatched_receipt").select("pay_id"),
        [("q",), ("q",)],
    )


def test_dedup_expires_records_older_than_max_delay(spark, landing, output):
    job = ingest.behavior_dedup_job(spark, landing.source, output, max_delay=10)
    landing.add(view(1, 1, 0), view(2, 1, 100))
    job.catch_up()
    landing.add(view(1, 1, 0), view(2, 1, 100), view(3, 1, 90), view(4, 1, 89))
    assert_rows(job.finish().read("records").select("user_id"), [(1,), (2,), (3,)])
    assert_rows(job.read("late").select("user_id"), [(1,), (4,)])


def test_loader_ingests_new_lines_from_file_redelivered_under_same_name(
    spark, landing, output
):
    lines = [f"p,card,{ts}" for ts in (1, 2, 3)]
    for delivered_lines in (lines[:2], lines):
        landing.add(*delivered_lines, name="receipt/a [1].csv")
        job = ingest.feed_load_job(spark, landing.source, output).finish()
    assert_rows(job.read("receipt").select("line_no", "ts"), [(1, 1), (2, 2), (3, 3)])


def test_loader_routes_files_by_directory(spark, landing, output):
    landing.add("p,card,5", "p,card,soon", name="receipt/a.csv")
    landing.add("sunny", name="weather/a.csv")
    job = ingest.feed_load_job(spark, landing.source, output).finish()
    assert_rows(job.read("receipt"), [("receipt/a.csv", 1, "p", "card", 5)])
    rejected_df = job.read("quarantine").select("feed", "line_no", "reason")
    assert_rows(
        rejected_df, [("receipt", 2, "bad_number"), ("weather", 1, "unknown_feed")]
    )


def test_loader_deduplicates_redelivered_lines_after_crash(spark, tmp_path, output):
    lines = [
        (line_no, "a.csv", "receipt", f"p,card,{line_no}") for line_no in (1, 2, 3)
    ]
    source = Source(str(tmp_path / "lines"))
    write_rows(tmp_path / "lines" / "0.parquet", "feed_lines", lines[:2])
    with crashing_before_commit():
        ingest.feed_load_job(spark, source, output).catch_up()
    write_rows(tmp_path / "lines" / "1.parquet", "feed_lines", lines)
    job = ingest.feed_load_job(spark, source, output).finish()
    assert_rows(job.read("receipt").select("ts"), [(1,), (2,), (3,)])


def test_job_can_print_output_to_console(spark, landing, output, capsys):
    landing.add(*[f"u,7,north,,{MIDNIGHT}"] * 3)
    ads.ad_clicks_by_province_job(spark, landing.source, output).printing(1).finish()
    stdout = capsys.readouterr().out
    assert "blacklist:" in stdout and f"|{HOUR_END_MS}|north" in stdout
