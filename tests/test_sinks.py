"""Tests for sink idempotency and recovery from interrupted writes."""

from unittest import mock

import pytest
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shoptide.sinks.tables import LogTable, append_new, replace_table
from shoptide.sinks.upsert import UpsertTable, merge_by_summing, merge_by_replacing
from shoptide.workspace import materialize, get_shared_folder
from tests.support import assert_rows, get_parquet_mtimes

SCHEMA = "id bigint, amount bigint"


def make_df(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def make_keyed_table(spark, base_dir, merge_fn):
    schema = StructType.fromDDL(SCHEMA)
    return UpsertTable(
        spark, str(base_dir / "table"), schema, expr("id div 10"), merge_fn
    )


def test_replace_table_removes_stale_partitions(spark, tmp_path):
    replace_table(make_df(spark, (1, 1), (2, 2)), str(tmp_path), "id")
    assert_rows(replace_table(make_df(spark, (2, 3)), str(tmp_path), "id"), [(2, 3)])


@pytest.mark.parametrize("partition_by", [None, "id"])
def test_append_new_adds_only_missing_keys(spark, tmp_path, partition_by):
    path = str(tmp_path / "table")
    append_new(make_df(spark, (1, 1), (5, 5), (None, 0)), path, ["id"], partition_by)
    result_df = append_new(
        make_df(spark, (5, 9), (6, 6), (None, 9)), path, ["id"], partition_by
    )
    assert_rows(result_df, [(1, 1), (5, 5), (6, 6), (None, 0)])


def test_log_table_append_is_idempotent_per_micro_batch(spark, tmp_path):
    table = LogTable(spark, str(tmp_path / "log"), StructType.fromDDL(SCHEMA))
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(make_df(spark, (batch_id, 1)), batch_id)
    assert_rows(table.read(), [(0, 1), (1, 1)])


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = make_keyed_table(spark, tmp_path, merge_by_replacing("id"))
    table.upsert(make_df(spark, (1, 1), (11, 1), (12, 1)), 0)
    mtimes_before = get_parquet_mtimes(tmp_path / "table" / "part=0")
    table.upsert(make_df(spark, (12, 2), (25, 2)), 1)
    assert_rows(table.read(), [(1, 1), (11, 1), (12, 2), (25, 2)])
    assert get_parquet_mtimes(tmp_path / "table" / "part=0") == mtimes_before


def test_increment_is_applied_exactly_once_after_partition_is_lost_in_crash(
    spark, tmp_path
):
    table = make_keyed_table(spark, tmp_path, merge_by_summing("id"))
    table.upsert(make_df(spark, (1, 1), (2, 1)), 0)
    with mock.patch.object(UpsertTable, "_publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.upsert(make_df(spark, (1, 10)), 1)
    for file in get_parquet_mtimes(tmp_path / "table"):
        file.unlink()
    for _ in range(2):
        table.upsert(make_df(spark, (1, 10)), 1)
        assert_rows(table.read(), [(1, 11), (2, 1)])


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(make_df(spark, (1, 1)))
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert materialized_df.inputFiles() and all(
        shared_dir in file for file in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
