"""Test that the hot item streaming jobs avoid recomputation without losing edge-case records.

All records and corrupted lines are synthetic.
"""

from unittest import mock

import pytest

from shoptide.plans import items
from shoptide.plans.items.check_sql import HOT_ITEMS
from shoptide.sinks.tables import LogTable
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.tables import IS_VIEW
from shoptide.streaming import Source, StreamJob
from tests.odd_shop import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    crashing_before_commit,
    write_rows,
)

COUNTING_JOBS = [items.hot_items_job, items.hot_items_changelog_job]


@pytest.mark.parametrize("build_job", COUNTING_JOBS)
def test_reads_source_once(spark, odd_shop, tmp_path, output, build_job):
    events = [
        row
        for row in generate_edge_case_tables()["behavior_log"]
        if row[4] in ("pv", None)
    ]
    write_rows(tmp_path / "log" / "0.parquet", "behavior_log", events)
    job = build_job(spark, Source(str(tmp_path / "log")), output).finish()
    (query,) = job.queries.values()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        events
    )
    assert_matches_sql(job.read("rankings"), odd_shop, HOT_ITEMS)


@pytest.mark.parametrize("max_delay", [None, 60])
@pytest.mark.parametrize("build_job", COUNTING_JOBS)
def test_quarantines_invalid_views_including_duplicates(
    spark, tmp_path, output, build_job, max_delay
):
    reasons_by_row = {
        (1, 1, None, 1, "pv", 5): "no_item_id",
        (2, None, 7, None, "pv", None): "no_ts",
        (3, 1, 7, 1, None, 5): "no_kind",
        (4, -(2**63), 7, 1, "pv", 2**63 - 1): "impossible_ts",
        (None,) * 6: "no_item_id",
    }
    events = [
        *reasons_by_row,
        (5, None, 7, None, "pv", 5),
        (6, 1, None, 1, "buy", 5),
    ] * 2

    def ingest_batch(file_index, rows):
        write_rows(tmp_path / "log" / f"{file_index}.parquet", "behavior_log", rows)
        source = Source(str(tmp_path / "log"))
        return build_job(
            spark, source, output, length=20, slide=10, max_delay=max_delay
        ).catch_up()

    ingest_batch(0, reasons_by_row)
    ingest_batch(1, events)
    with crashing_before_commit():
        ingest_batch(2, events)
    job = ingest_batch(3, [])
    assert_rows(job.read("rankings"), [(10_000, 1, 7, 4), (20_000, 1, 7, 4)])
    assert_rows(
        job.read("rejected_behavior"),
        [(*row, reason) for row, reason in reasons_by_row.items()] * 5,
    )


@pytest.mark.parametrize("build_job", COUNTING_JOBS)
def test_quarantine_preserves_raw_bytes_of_malformed_lines(
    spark, landing, output, build_job
):
    lines = [
        b"1,7,1,pv,5",
        b"",
        b"",
        b"1,\xff\xc3,1,pv,5",
        b'{"line": "\\\x00',
        "七,pv".encode(),
    ]
    (landing.folder / "damaged.csv").write_bytes(b"\n".join(lines))
    baseline_job = StreamJob(spark, f"{output}-plain")
    views_df = baseline_job.intake(
        landing.source, BEHAVIOR, ["item_id", "ts"], wanted=IS_VIEW
    )
    baseline_job.each_batch(views_df, lambda batch_df, batch_id: None)
    actual_df, expected_df = (
        job.finish().read("rejected_behavior").selectExpr("*", "hex(line)").drop("line")
        for job in (build_job(spark, landing.source, output), baseline_job)
    )
    assert actual_df.schema == expected_df.schema and expected_df.count() == 5
    assert_rows(actual_df, expected_df.collect())


@pytest.fixture
def uncached_plans():
    """Capture the optimized plan of each table append, up to the first cached relation."""
    original_append, plans = LogTable.append, []

    def capture_plan_and_append(table, df, batch_id):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        plans.append(plan.partition("InMemoryRelation")[0])
        original_append(table, df, batch_id)

    with mock.patch.object(LogTable, "append", capture_plan_and_append):
        yield plans


def test_changelog_ranks_counts_once_per_batch(spark, landing, output, uncached_plans):
    job = items.hot_items_changelog_job(
        spark, landing.source, output, length=10, slide=10, top=1
    )
    for lines in (["1,7,1,pv,5"], ["1,8,1,pv,5"] * 2):
        landing.add(*lines)
        job.catch_up()
    changes_df = job.read("changelog").select("batch_id", "change", "item_id", "views")
    assert_rows(changes_df, [(0, 1, 7, 1), (1, -1, 7, 1), (1, 1, 8, 2)])
    assert [plan.count("posexplode") for plan in uncached_plans] == [0, 0]


def test_ranks_closing_windows_without_reaggregating(
    spark, landing, output, uncached_plans
):
    landing.add("1,7,1,pv,5", "1,8,1,pv,10", "2,8,1,pv,10")
    job = items.hot_items_on_time_job(
        spark, landing.source, output, length=20, slide=10, top=1
    )
    assert_rows(
        job.finish().read("rankings").select("item_id", "views"),
        [(7, 1), (8, 2), (8, 2)],
    )
    assert [plan.count("Aggregate") for plan in uncached_plans] == [0, 0]
    assert "parquet" in uncached_plans[-1]


def test_closing_windows_count_duplicates_and_skip_invalid_views(
    spark, tmp_path, output
):
    first_batch = [
        (1, None, 7, None, "pv", 5),
        (2, 1, None, 1, "pv", 99),
        (3, 1, 7, 1, "pv", 12),
    ] * 2
    second_batch = [
        (4, 1, 7, 1, "pv", 5),
        (5, 1, 7, 1, "pv", None),
        (6, 1, 7, 1, "pv", 12),
    ]
    (tmp_path / "log").mkdir()
    source = Source(str(tmp_path / "log"))
    job = items.hot_items_on_time_job(spark, source, output, length=20, slide=10)
    for file_index, rows in enumerate([first_batch, [], second_batch]):
        write_rows(tmp_path / "log" / f"{file_index}.parquet", "behavior_log", rows)
        job.catch_up()
    rankings_df = job.finish().read("rankings")
    assert_rows(rankings_df, [(10_000, 1, 7, 2), (20_000, 1, 7, 6), (30_000, 1, 7, 3)])
    assert_rows(job.read("rejected_behavior").select("seq"), [(2,), (2,), (5,)])
