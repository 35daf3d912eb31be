"""Tests that skewed groups are distributed across tasks without changing the results."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from shoptide.llm.documents import filter_by_decisions, text_key
from shoptide.llm.spreading import (
    assign_tiles,
    extract_matching_pairs,
    split_tile_sides,
    with_group_size,
)
from shoptide.llm.tasks import map_groups, map_texts
from shoptide.operators.skew import MAX_BROADCAST_ROWS_SETTING
from tests.llm.corpus import documents, get_physical_plan, with_conflicting_columns
from tests.support import assert_rows, settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "20",
}


def test_skewed_group_join_is_balanced_across_tasks(spark):
    df = spark.range(9000).selectExpr(
        "id AS node", "if(id < 3000, -1, id div 2) AS key"
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        rows = (
            with_group_size(df, "key")
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert (
        all(row.size == (3000 if row.key < 0 else 2) for row in rows)
        and len(rows) == 9000
    )
    assert np.bincount([row.task for row in rows]).max() < 1.5 * 9000 / 20


def test_each_pair_in_group_is_compared_in_exactly_one_bounded_tile(spark):
    def generate_tile_pairs(tile):
        left, right = split_tile_sides(tile["side"])
        for pair in zip(
            *extract_matching_pairs(
                np.ones((len(left), len(right)), bool), tile["side"]
            )
        ):
            yield *sorted(tile["node"][list(pair)]), len(tile["node"])

    df = spark.range(103).selectExpr("id AS node", "id div 100 AS key")
    tiles = assign_tiles(with_group_size(df, "key"), "key", 10)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        pairs = map_groups(
            tiles, "tile", generate_tile_pairs, "one bigint, other bigint, size int"
        ).collect()
    expected_by_group = (
        itertools.combinations(nodes, 2) for nodes in (range(100), range(100, 103))
    )
    assert sorted(pair[:2] for pair in pairs) == list(
        itertools.chain(*expected_by_group)
    )
    assert max(pair.size for pair in pairs) <= 40


@pytest.mark.parametrize(
    ("limit", "join"), [("100", "BroadcastHashJoin"), ("1", "SortMergeJoin")]
)
def test_filter_by_decisions_with_and_without_broadcast(spark, limit, join):
    rows = [(1, "a"), (2, "b"), (3, None), (3, None), (None, "a"), (None, "b")]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "text_key", "row", "listed_id"
    )
    keep_expr = expr("NOT text <=> 'b' AS kept")
    decisions = docs.select("doc_id", text_key().alias("text_key"), keep_expr)
    with settings(spark, SHUFFLE_JOIN_CONF | {MAX_BROADCAST_ROWS_SETTING: limit}):
        filtered_df = filter_by_decisions(docs, decisions)
        assert (
            get_physical_plan(filtered_df).count(join) == 2
            and filtered_df.columns == docs.columns
        )
        assert_rows(
            filtered_df.select("doc_id", "text"), [(1, "a"), (3, None), (None, "a")]
        )


def test_invalid_utf8_bytes_are_replaced(spark):
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert_rows(map_texts(malformed_df, zip, "seen string"), [("a\ufffdb",)])
