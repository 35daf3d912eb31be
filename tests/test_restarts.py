"""Test that streaming jobs match their reference SQL across batching, restarts and crashes."""

from unittest import mock

import pytest
from pyspark.sql.functions import col

from shoptide.plans import (
    ads,
    ingest,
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
from shoptide.plans.ads.check_sql import (
    ACCEPTED_CLICKS_BY_PROVINCE,
    BOUNDED_CLICKS,
    FILTERED_CLICKS,
)
from shoptide.plans.ingest.check_sql import DISTINCT_BEHAVIOR
from shoptide.plans.items.check_sql import (
    HOT_ITEMS,
    HOT_ITEMS_ON_TIME,
    HOT_ITEMS_ON_TIME_REPORT,
)
from shoptide.plans.logins.check_sql import ON_TIME_FAILURE_ALERTS, TAKEOVERS
from shoptide.plans.operations.check_sql import LIVE_ALERTS
from shoptide.plans.orders.check_sql import ORDER_OUTCOMES, ON_TIME_OUTCOMES
from shoptide.plans.pages.check_sql import (
    HOT_PAGES_WITHIN_LATENESS,
    LATE_VIEWS,
    RANKING_REVISIONS,
    WEB_SESSIONS,
)
from shoptide.plans.payments.check_sql import ALL_PAIRS, ONE_TO_ONE_PAIRS, ON_TIME_PAIRS
from shoptide.plans.payments.live import MATCH_KINDS
from shoptide.plans.promotion.check_sql import SLIDING_CHANNEL_COUNTS
from shoptide.plans.shopping.check_sql import ABANDONED_CARTS
from shoptide.plans.traffic.check_sql import HOURLY_DASHBOARD, HOURLY_PAGE_VIEWS
from shoptide.plans.visitors.check_sql import (
    HOURLY_BITMAP_VISITORS,
    HOURLY_VISITORS,
    OPEN_HOUR_RUNNING_VISITORS,
    SLIDING_VISITORS,
)
from shoptide.session import ROWS_PER_TASK_SETTING
from shoptide.sources.feeds import ORDER, RECEIPT
from shoptide.streaming import Source, StreamJob
from shoptide.streaming.replay import Replay, get_stored_source
from shoptide.streaming.steps import Step
from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    crashing_before_commit,
    get_parquet_mtimes,
    settings,
    write_rows,
    write_tables,
)

# No record in the edge-case dataset exceeds this delay, so state expires without data loss.
LONG_DELAY_SETTINGS = {"max_delay": 900}

BEHAVIOR = ["behavior_log"]
ACCESS = ["access_log"]
CLICKS = ["ad_click_log"]
LOGINS = ["login_log"]
ORDERS = ["order_log"]
PAYMENTS = ["order_log", "receipt_log"]

# Job builder -> (input tables, job settings, output tables, reference SQL).
JOBS = {
    items.hot_items_job: (BEHAVIOR, LONG_DELAY_SETTINGS, ["rankings"], HOT_ITEMS),
    items.hot_items_on_time_job: (BEHAVIOR, {}, ["rankings"], HOT_ITEMS_ON_TIME),
    pages.hot_pages_job: (ACCESS, {}, ["rankings"], HOT_PAGES_WITHIN_LATENESS),
    pages.late_page_views_job: (ACCESS, {}, ["late_views"], LATE_VIEWS),
    pages.hot_pages_revisions_job: (ACCESS, {}, ["reports"], RANKING_REVISIONS),
    pages.web_sessions_job: (ACCESS, LONG_DELAY_SETTINGS, ["sessions"], WEB_SESSIONS),
    traffic.page_views_job: (BEHAVIOR, {}, ["page_views"], HOURLY_PAGE_VIEWS),
    traffic.behavior_dashboard_job: (BEHAVIOR, {}, ["dashboard"], HOURLY_DASHBOARD),
    visitors.unique_visitors_job: (BEHAVIOR, {}, ["visitors"], HOURLY_VISITORS),
    visitors.unique_visitors_bitmap_job: (
        BEHAVIOR,
        LONG_DELAY_SETTINGS,
        ["visitors"],
        HOURLY_BITMAP_VISITORS,
    ),
    ads.ad_click_filter_job: (CLICKS, {}, ["accepted", "blacklist"], FILTERED_CLICKS),
    ads.ad_clicks_by_province_job: (
        CLICKS,
        LONG_DELAY_SETTINGS,
        ["province_clicks"],
        ACCEPTED_CLICKS_BY_PROVINCE,
    ),
    promotion.channel_promotion_job: (
        ["promotion_log"],
        {},
        ["counts"],
        SLIDING_CHANNEL_COUNTS,
    ),
    logins.login_failure_alerts_job: (LOGINS, {}, ["alerts"], ON_TIME_FAILURE_ALERTS),
    logins.login_takeover_job: (LOGINS, LONG_DELAY_SETTINGS, ["alerts"], TAKEOVERS),
    orders.order_timeout_job: (
        ORDERS,
        LONG_DELAY_SETTINGS,
        ["paid", "timed_out"],
        ORDER_OUTCOMES,
    ),
    payments.payment_reconciliation_job: (
        PAYMENTS,
        LONG_DELAY_SETTINGS,
        MATCH_KINDS,
        ONE_TO_ONE_PAIRS,
    ),
    payments.payment_receipt_join_job: (
        PAYMENTS,
        LONG_DELAY_SETTINGS,
        MATCH_KINDS,
        ALL_PAIRS,
    ),
    shopping.cart_abandonment_job: (
        BEHAVIOR,
        LONG_DELAY_SETTINGS,
        ["abandoned"],
        ABANDONED_CARTS,
    ),
    ingest.behavior_dedup_job: (BEHAVIOR, {}, ["records"], DISTINCT_BEHAVIOR),
    items.hot_items_report_job: (BEHAVIOR, {}, ["reports"], HOT_ITEMS_ON_TIME_REPORT),
    visitors.running_visitors_job: (BEHAVIOR, {}, ["feed"], OPEN_HOUR_RUNNING_VISITORS),
    ads.ad_clicks_bounded_job: (
        CLICKS,
        {},
        ["province_clicks"],
        f"SELECT window_end_ms, province, cnt FROM ({BOUNDED_CLICKS}) WHERE kind = 'count'",
    ),
    orders.order_timeout_bounded_job: (
        ORDERS,
        {},
        ["paid", "timed_out"],
        ON_TIME_OUTCOMES,
    ),
    payments.payment_reconciliation_bounded_job: (
        PAYMENTS,
        {},
        MATCH_KINDS,
        ON_TIME_PAIRS,
    ),
    operations.alert_messages_job: (
        LOGINS + CLICKS + ORDERS,
        {},
        ["alerts"],
        LIVE_ALERTS,
    ),
}


def run_with_restarts(spark, base_dir, build_job, tables, job_settings):
    """Run a job on the edge-case dataset in three batches, rebuilding the job for each one.

    The job crashes after writing the second batch but before committing it. A second source
    is split at different points than the first so that it runs ahead.
    """
    dataset = generate_edge_case_tables()
    sources = [Source(str(base_dir / table)) for table in tables]
    output = base_dir / "output"

    def stage_batch_and_build_job(batch_no):
        for table, splits in zip(
            tables, ((0, 0.5, 0.71, 1), (0, 0.7, 0.79, 1), (0, 0.3, 0.6, 1))
        ):
            rows = (
                dataset[table] if table == "promotion_log" else sorted(dataset[table])
            )
            start, stop = (
                int(split * len(rows)) for split in splits[batch_no : batch_no + 2]
            )
            write_rows(
                base_dir / table / f"{batch_no}.parquet", table, rows[start:stop]
            )
        return build_job(spark, *sources, str(output), **job_settings)

    stage_batch_and_build_job(0).catch_up()
    with crashing_before_commit():
        stage_batch_and_build_job(1).catch_up()
    return stage_batch_and_build_job(2).finish()


@pytest.mark.parametrize("build_job", JOBS)
def test_result_survives_restarts(spark, odd_shop, tmp_path, build_job):
    tables, job_settings, outputs, reference_sql = JOBS[build_job]
    job = run_with_restarts(spark, tmp_path, build_job, tables, job_settings)
    assert_matches_sql(job.read(*outputs), odd_shop, reference_sql)
    if "after_finish" in job.tables:
        mtimes_before = [get_parquet_mtimes(job.tables[name].path) for name in outputs]
        write_rows(
            tmp_path / tables[0] / "again.parquet",
            tables[0],
            generate_edge_case_tables()[tables[0]],
        )
        assert not job.finish().read("after_finish").isEmpty()
        assert [
            get_parquet_mtimes(job.tables[name].path) for name in outputs
        ] == mtimes_before


def test_backlog_is_processed_in_bounded_steps_and_resumes_after_crash(
    spark, odd_shop, output
):
    def build_job():
        return orders.order_timeout_job(
            spark, get_stored_source(spark, odd_shop, ORDER), output
        )

    def run_or_crash(step, advance):
        executed_steps.append((step.number, step.rows.count()))
        original_run(step, advance)
        if len(executed_steps) == 2:
            raise OSError("simulated crash")

    original_run, executed_steps = Step.run, []
    crash_patch = mock.patch.object(Step, "run", run_or_crash)
    with settings(spark, {ROWS_PER_TASK_SETTING: "40"}), crash_patch:
        with pytest.raises(OSError, match="simulated crash"):
            build_job().finish()
        job = build_job().finish()
    assert [step_no for step_no, _ in executed_steps] == [0, 1, 1, 2]
    assert max(row_count for _, row_count in executed_steps) <= 40 * 4
    assert_matches_sql(job.read("paid", "timed_out"), odd_shop, ORDER_OUTCOMES)


def test_replay_batches_are_evenly_sized_despite_seq_gaps(spark, tmp_path, output):
    rows = [(i**8, "p", "card", i) for i in range(120)]
    replay = Replay(spark, write_tables(tmp_path / "shop", receipt_log=rows), RECEIPT)
    job, batch_sizes = StreamJob(spark, output), []
    receipts = job.intake(*replay.sources, RECEIPT, ["ts"])
    with settings(spark, {ROWS_PER_TASK_SETTING: "10"}):
        replay.through(
            job.each_batch(receipts, lambda df, _: batch_sizes.append(df.count()))
        )
    assert sum(batch_sizes) == 120 and batch_sizes == pytest.approx([40] * 3, abs=2)


def test_changelog_retracts_only_current_rows(spark, odd_shop, tmp_path):
    job = run_with_restarts(
        spark, tmp_path, items.hot_items_changelog_job, BEHAVIOR, LONG_DELAY_SETTINGS
    )
    changelog_df = job.read("changelog")
    current_rows = {}
    for _, change, *row in changelog_df.orderBy("batch_id", "change").collect():
        key = tuple(row[:2])
        if change == -1:
            assert current_rows.pop(key) == row
        else:
            assert current_rows.setdefault(key, row) is row
    assert not changelog_df.where(col("change") == -1).isEmpty()
    assert_rows(job.read("rankings"), current_rows.values())
    assert_matches_sql(job.read("rankings"), odd_shop, HOT_ITEMS)


def test_low_cardinality_visitor_sketches_are_exact_after_restarts(
    spark, odd_shop, tmp_path
):
    job = run_with_restarts(
        spark, tmp_path, visitors.sliding_visitors_job, BEHAVIOR, {}
    )
    assert_matches_sql(job.read("visitors").drop("sketch"), odd_shop, SLIDING_VISITORS)
