"""Test that skew handling splits hot keys without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from shoptide.operators.ranking import top_n
from shoptide.operators.skew import Salting, salted_join
from shoptide.operators.timeline import (
    Timeline,
    max_aggregate,
    min_aggregate,
    total,
    with_event_time_clock,
)
from shoptide.plans.traffic.reports import count_salted_views
from shoptide.session import get_parallelism
from shoptide.sources.tables import read_views
from tests.support import assert_rows, settings

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: key 0 has half the rows, two thirds of which share one timestamp."""
    return spark.range(NUM_ROWS).selectExpr(
        "id * 3 - 500 AS seq",
        "if(id % 2 = 0, 0, id % 401) AS key",
        "if(id % 6 IN (0, 2), 50, pmod(hash(id), 100)) AS ts",
        "nullif(pmod(hash(id, 1), 50), 7) AS amount",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_timeline_matches_native_window_functions(events, keys):
    timeline = (
        Timeline.of(events, keys)
        .before(high=max_aggregate(col("amount")), so_far=total(col("amount")))
        .after(low=min_aggregate(col("high") - col("amount")))
        .neighbours(["amount"], back=2, ahead=1)
    )
    window_spec = Window.partitionBy(*keys).orderBy("ts", "seq")
    preceding = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    following = window_spec.rowsBetween(1, Window.unboundedFollowing)
    expected_df = events.withColumn("high", F.max("amount").over(preceding)).select(
        "*",
        F.sum("amount").over(preceding),
        F.min(col("high") - col("amount")).over(following),
        *(lag(struct("amount"), offset).over(window_spec) for offset in (1, 2, -1)),
    )
    assert_rows(timeline.rows, expected_df.collect())


def test_neighbours_span_slices_smaller_than_lag_offset(events):
    is_rare = col("amount") < 2
    result_df = Timeline.of(events, []).where(is_rare).neighbours(["seq"], back=4).rows
    lagged_seq = lag("seq", 4).over(Window.orderBy("ts", "seq"))
    expected = events.where(is_rare).select("seq", lagged_seq).collect()
    assert_rows(result_df.select("seq", "previous_4.seq"), expected)


def test_rows_with_same_timestamp_are_split_across_slices(events):
    slice_counts_df = (
        Timeline.of(events, ["key"]).sliced.groupBy("key", "slice_no").count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < NUM_ROWS / 20


def test_event_time_clock_starts_from_initial_value_and_is_monotonic(spark):
    df = spark.createDataFrame(
        [(1, 3), (2, 9), (3, 4), (4, 5)], "seq bigint, ts bigint"
    )
    assert_rows(
        with_event_time_clock(df).select("seq", "clock_ts"),
        [(1, None), (2, 3), (3, 9), (4, 9)],
    )
    assert_rows(
        with_event_time_clock(df, 7).select("seq", "clock_ts"),
        [(1, 7), (2, 7), (3, 9), (4, 9)],
    )


def test_event_time_clock_assigns_one_equal_slice_per_task(spark):
    num_tasks = get_parallelism(spark)
    slice_size = 100
    df = spark.range(num_tasks * slice_size).selectExpr(
        "id AS seq", "id + pmod(hash(id), 150) AS ts"
    )
    preceding = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        result_df = with_event_time_clock(
            df, seq_cuts=range(0, num_tasks * slice_size, slice_size)
        )
        rows = result_df.withColumn("task", spark_partition_id()).collect()
        assert sorted(row.task for row in rows) == sorted(
            [*range(num_tasks)] * slice_size
        )
        assert_rows(result_df, df.select("*", F.max("ts").over(preceding)).collect())


def test_only_hot_keys_get_multiple_salts(events):
    salt_counts_df = Salting.of(events, ["key"]).salted.groupBy("key", "salt").count()
    assert salt_counts_df.agg(F.max("count")).first()[0] < NUM_ROWS / 20
    assert salt_counts_df.where("key != 0 AND salt != 0").isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    tags = [(0, "a"), (0, "b"), (1, "c"), (None, "d")]
    tags_df = spark.createDataFrame(tags, "key bigint, tag string")
    expected = events.join(tags_df, "key", how).collect()
    assert_rows(salted_join(events, tags_df, ["key"], how), expected)


def test_sliced_timeline_reads_only_materialized_input(spark, odd_shop):
    views_df = read_views(spark, odd_shop, "item_id", "ts")
    timeline = (
        Timeline.of(views_df, ["item_id"]).neighbours(["ts"], 1).before(n=total(lit(1)))
    )
    assert len({file.rsplit("/", 1)[0] for file in timeline.rows.inputFiles()}) == 1
    assert set(timeline.rows.inputFiles()).isdisjoint(views_df.inputFiles())


def test_views_from_single_file_are_spread_across_all_salts(spark, odd_shop):
    salted_df = count_salted_views(read_views(spark, odd_shop, "ts"), 3600, salts=10)
    assert_rows(salted_df.select("salt").distinct(), zip(range(10)))


def test_large_top_n_ranks_hot_keys_in_two_stages(events):
    order_by, limit = [desc("ts"), "seq"], 1200
    rank = row_number().over(Window.partitionBy("key").orderBy(*order_by))
    expected_df = events.withColumn("rank_no", rank).where(col("rank_no") <= limit)
    ranked_df = top_n(events, ["key"], order_by, limit)
    plan = ranked_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert_rows(ranked_df, expected_df.collect())
