"""Test reruns of loads and merges. All input lines, valid and corrupted, are synthetic."""

from unittest import mock

import pytest

from shoptide.plans import ads, ingest, items
from shoptide.plans.ingest import check_sql
from shoptide.sinks.upsert import UpsertTable
from tests.support import (
    MIDNIGHT,
    assert_matches_sql,
    assert_rows,
    get_parquet_mtimes,
    write_tables,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(ingest.load_order_csv, check_sql.LOADED_ORDERS, id="csv"),
        pytest.param(
            ingest.load_access_log, check_sql.LOADED_REQUESTS, id="access_log"
        ),
        pytest.param(
            ingest.feed_strict_load, check_sql.STRICT_LOAD_MANIFEST, id="strict"
        ),
        pytest.param(ingest.feed_quarantine, check_sql.REJECTED_LINES, id="quarantine"),
        pytest.param(
            ingest.behavior_merge_new_files, check_sql.MERGED_ROWS_PER_DAY, id="merge"
        ),
        pytest.param(
            ingest.page_views_hourly_upsert, check_sql.RESTATED_HOURLY_VIEWS, id="views"
        ),
    ],
)
def test_load_is_idempotent(spark, odd_shop, tmp_path, query, statement):
    query(spark, odd_shop, str(tmp_path))
    assert_matches_sql(query(spark, odd_shop, str(tmp_path)), odd_shop, statement)


def test_order_upsert_rerun_preserves_timestamps(spark, odd_shop, tmp_path):
    initial_rows = ingest.order_state_upsert(spark, odd_shop, str(tmp_path)).collect()
    rerun_df = ingest.order_state_upsert(spark, odd_shop, str(tmp_path))
    assert_rows(rerun_df, [(*row[:-1], "unchanged") for row in initial_rows])


def test_order_upsert_recovers_failed_partition_without_rewriting_others(
    spark, tmp_path
):
    events = [
        (day, order_id, "create", "", day * 86400) for day, order_id in enumerate("ab")
    ]
    events.append((2, "c", "create", "", 86401))
    output = str(tmp_path / "output")
    ingest.order_state_upsert(
        spark, write_tables(tmp_path / "before", order_log=events), output
    )
    first_day_mtimes = get_parquet_mtimes(f"{output}/orders/part=0")

    updates_dir = write_tables(
        tmp_path / "after", feed_lines=[(1, "new", "order", "b,pay,p,200000")]
    )
    with mock.patch.object(UpsertTable, "_publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        ingest.order_state_upsert(spark, updates_dir, output)
    for file in get_parquet_mtimes(f"{output}/orders/part=1"):
        file.unlink()
    orders_df = ingest.order_state_upsert(spark, updates_dir, output)
    assert_rows(
        orders_df.select("order_id", "paid_ts"),
        [("a", None), ("b", 200000), ("c", None)],
    )
    assert (
        first_day_mtimes
        and get_parquet_mtimes(f"{output}/orders/part=0") == first_day_mtimes
    )


def test_loads_remaining_lines_of_partially_delivered_file(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output = tmp_path / "output"
    landing_dir.mkdir()
    lines = ["p,card,1\r", "", "p,card,1", "q,card,1.0"]
    for delivered_lines in (lines[:2], lines):
        (landing_dir / "a.csv").write_bytes(
            "".join(f"{line}\n" for line in delivered_lines).encode()
        )
        receipts_df = ingest.load_csv_files(
            spark, str(landing_dir), str(output), feed="receipt"
        )
    assert_rows(
        receipts_df, [("a.csv", 1, "p", "card", 1), ("a.csv", 3, "p", "card", 1)]
    )
    quarantine_df = spark.read.parquet(str(output / "quarantine")).select(
        "feed", "line_no", "line"
    )
    assert_rows(quarantine_df, [("receipt", 2, ""), ("receipt", 4, "q,card,1.0")])


def test_strict_load_rolls_back_file_when_later_lines_are_invalid(
    spark, tmp_path, output
):
    def make_receipt_rows(file_name, *lines):
        return [
            (line_no, file_name, "receipt", line)
            for line_no, line in enumerate(lines, 1)
        ]

    batches = [
        make_receipt_rows("a", "p,card,1") + make_receipt_rows("b", "q,card,2"),
        make_receipt_rows("a", "p,card,1", "p,card,soon"),
        make_receipt_rows("a", "p,card,1") + make_receipt_rows("c", "r,card,3"),
    ]
    for batch_index, lines in enumerate(batches):
        data_dir = write_tables(tmp_path / str(batch_index), feed_lines=lines)
        manifest_df = ingest.feed_strict_load(spark, data_dir, output)
    assert_rows(
        manifest_df.drop("feed"),
        [
            ("a", 2, 1, 2, False, 0),
            ("b", 1, 0, None, True, 1),
            ("c", 1, 0, None, True, 1),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{output}/receipt").select("pay_id"), [("q",), ("r",)]
    )


def test_lines_with_extreme_timestamps_are_loaded_or_quarantined(
    spark, tmp_path, output
):
    timestamps = [MIDNIGHT * 10**6, 2**63 - 1, -(2**63)]
    lines = [
        (line_no, "a", "behavior", f"1,7,1,pv,{ts}")
        for line_no, ts in enumerate(timestamps)
    ]
    data_dir = write_tables(tmp_path / "shop", feed_lines=lines)
    assert items.hot_items_report_from_csv(spark, data_dir, output).count() == 12
    quarantine_df = spark.read.parquet(f"{output}/quarantine").select(
        "line_no", "reason"
    )
    assert_rows(quarantine_df, [(1, "impossible_ts"), (2, "impossible_ts")])
    assert_rows(ingest.behavior_merge_new_files(spark, data_dir), [(None, 0, 3, 3)])


def make_raw_view_rows(file_name, count):
    return [
        (line_no, file_name, "behavior", f"{line_no},1,1,pv,{MIDNIGHT}")
        for line_no in range(count)
    ]


def test_merge_preserves_existing_files_and_unaffected_partitions(spark, tmp_path):
    existing_rows = [(1, 0, 1, 1, "pv", MIDNIGHT), (2, 0, 1, 1, "pv", MIDNIGHT - 1)]
    output = tmp_path / "output"
    initial_dir = write_tables(tmp_path / "before", behavior_log=existing_rows)
    ingest.behavior_merge_new_files(spark, initial_dir, str(output))
    initial_mtimes = get_parquet_mtimes(output)

    updates_dir = write_tables(
        tmp_path / "after", feed_lines=make_raw_view_rows("a", 3)
    )
    merged_df = ingest.behavior_merge_new_files(spark, updates_dir, str(output))
    assert_rows(merged_df.drop("local_day"), [(1, 2, 3), (1, 0, 1)])
    assert initial_mtimes.items() <= get_parquet_mtimes(output).items()
    assert {
        file.parent.name
        for file in get_parquet_mtimes(output).keys() - initial_mtimes.keys()
    } == {"local_day=2025-03-04"}


def test_hourly_totals_use_longest_version_of_each_file(spark, tmp_path):
    batches = [
        {
            "behavior_log": [(1, 1, 1, 1, "pv", MIDNIGHT)],
            "feed_lines": make_raw_view_rows("a", 2),
        },
        {"feed_lines": make_raw_view_rows("a", 5)},
        {"feed_lines": make_raw_view_rows("a", 3) + make_raw_view_rows("b", 10)},
    ]
    for batch_index, (tables, added_views) in enumerate(zip(batches, (2, 5, 15))):
        data_dir = write_tables(tmp_path / str(batch_index), **tables)
        totals_df = ingest.page_views_hourly_upsert(
            spark, data_dir, str(tmp_path / "output")
        )
        assert_rows(
            totals_df.drop("window_end_ms"), [(1, added_views, 1 + added_views)]
        )


def test_text_output_concatenates_reports_in_time_order(spark, odd_shop, tmp_path):
    reports = items.hot_items_report_from_csv(spark, odd_shop, str(tmp_path)).collect()
    part_files = sorted((tmp_path / "reports_text").glob("part-*"))
    text = b"".join(file.read_bytes() for file in part_files).decode()
    assert text == "".join(report for _, report in sorted(reports))
    assert not spark.read.parquet(str(tmp_path / "quarantine")).isEmpty()


def test_blacklist_is_partitioned_by_day(spark, odd_shop, tmp_path):
    days = (
        ads.ad_click_blacklist(spark, odd_shop, str(tmp_path))
        .select("local_day")
        .collect()
    )
    partition_dirs = {
        file.parent.name for file in get_parquet_mtimes(tmp_path / "blacklist")
    }
    assert partition_dirs == {f"local_day={day}" for (day,) in days}
