"""Compare sliding-window totals and top-N rankings with brute-force per-window counts."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import expr, lit

from shoptide.operators.ranking import render_reports
from shoptide.operators.windows import (
    SlidingWindows,
    distinct_key_spans,
    sliding_top_n,
    sliding_totals,
    with_window_span,
)
from shoptide.streaming.state import PackedWindows
from tests.support import assert_rows

WINDOW_SPECS = [
    SlidingWindows(60, 60),
    SlidingWindows(12, 1),
    SlidingWindows(34, 2),
    SlidingWindows(600, 5),
]


@pytest.fixture(scope="module")
def views(spark):
    """Return views on both sides of the Unix epoch, a boundary where every running sum resets."""
    return spark.range(1500).selectExpr(
        "bigint(pmod(hash(id), 900) - 450) AS ts",
        "bigint(pow(pmod(hash(id, 1), 100) / 100, 3) * 200) AS item_id",
        "1 AS views",
    )


def brute_force_window_counts(views_df, windows):
    """Return sorted (window_end_ms, item_id, views) tuples."""
    rows = views_df.collect()
    counts = Counter(
        (end * 1000, row.item_id)
        for end in range(-600, 1200, windows.slide)
        for row in rows
        if end - windows.length <= row[0] < end
    )
    return sorted((*key, count) for key, count in counts.items())


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_sliding_totals_and_top_n_match_brute_force(views, windows):
    counts = brute_force_window_counts(views, windows)
    spans_df = with_window_span(views, windows)
    assert_rows(sliding_totals(spans_df, windows, ["item_id"], ["views"]), counts)
    expected_rankings = [
        (end, rank_no, *row[1:])
        for end, rows in groupby(counts, key=lambda row: row[0])
        for rank_no, row in enumerate(
            sorted(rows, key=lambda row: -row[2])[:3], start=1
        )
    ]
    assert_rows(sliding_top_n(spans_df, windows, "item_id", 3), expected_rankings)


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_distinct_key_spans_count_each_key_once_per_window(views, windows):
    spans_df = distinct_key_spans(views, windows, ["item_id"]).withColumn(
        "items", lit(1)
    )
    expected = Counter(end for end, _, _ in brute_force_window_counts(views, windows))
    assert_rows(sliding_totals(spans_df, windows, [], ["items"]), expected.items())


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_unpacked_counters_match_brute_force(views, windows):
    packed = PackedWindows(windows)
    unpacked_df = (
        views.withColumn("period_end", expr(packed.period_ends))
        .groupBy("period_end", "item_id")
        .agg(expr(packed.counters).alias("counters"))
        .selectExpr("*", "posexplode(counters) AS (place, views)")
        .where("views > 0")
        .selectExpr(packed.end_ms, "item_id", "views")
    )
    assert_rows(unpacked_df, brute_force_window_counts(views, windows))


@pytest.mark.parametrize("shape", [(10, 3), (5, 10), (10, 0)])
def test_window_length_must_be_multiple_of_slide(shape):
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindows(*shape)


def test_report_lists_items_in_rank_order(spark):
    rankings_df = spark.createDataFrame(
        [(300_000, 2, 8, 1), (300_000, 1, 1234567, 27)],
        "window_end_ms bigint, rank_no int, item_id bigint, views bigint",
    )
    assert render_reports(rankings_df, "item_id").first().report.split("\n") == [
        "=" * 35,
        "窗口结束时间：1970-01-01 00:05:00.0",
        "NO 1: 商品ID = 1234567 热门度 = 27",
        "NO 2: 商品ID = 8 热门度 = 1",
        "=" * 31,
        "",
        "",
    ]
