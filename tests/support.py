"""Test helpers for writing small tables and comparing results against reference SQL."""

import os
import time
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptide import files
from shoptide.sources.feeds import ACCESS, CSV_FEEDS, LINES, PROMOTION
from shoptide.sources.tables import CLICK_LABELS_SCHEMA
from shoptide.streaming import Source, StreamJob
from shoptide.workspace import new_folder

# 2025-03-04 00:00 in the shop's time zone, which is 2025-03-03 16:00 UTC.
MIDNIGHT = 1_741_017_600

SCHEMAS = {
    feed.table: feed.schema for feed in (*CSV_FEEDS.values(), ACCESS, PROMOTION, LINES)
}
SCHEMAS["click_reviews"] = CLICK_LABELS_SCHEMA

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}


def write_rows(path, table, rows):
    """Write tuples, given in the table's column order, to a single Parquet file."""
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **rows_by_table):
    """Write all tables to `data_dir`; those missing from `rows_by_table` are written empty."""
    for table in SCHEMAS:
        write_rows(
            Path(data_dir) / f"{table}.parquet", table, rows_by_table.get(table, [])
        )
    return str(data_dir)


class LandingZone:
    """A source directory that simulates raw files arriving in sequence."""

    def __init__(self, directory):
        directory.mkdir()
        self.folder = directory
        self.source = Source(str(directory), raw=True)
        self.landed = 0

    def add(self, *lines, name=None):
        self.landed += 1
        path = self.folder / (name or f"{1000 - self.landed}.csv")
        path.parent.mkdir(exist_ok=True)
        staging_path = path.with_name(".arriving")
        staging_path.write_text("".join(f"{line}\n" for line in lines))
        os.utime(staging_path, (time.time(), time.time() + self.landed))
        staging_path.rename(path)


def add_sequence_numbers(*rows):
    """Prepend a 1-based `seq` to each row, in input order."""
    return [(seq, *row) for seq, row in enumerate(rows, start=1)]


def get_parquet_mtimes(directory):
    """Map each Parquet file under `directory` to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@contextmanager
def crashing_before_commit():
    """Fail a job built and run in this block after a micro-batch writes but before it commits."""
    original_each_batch = StreamJob.each_measured_batch

    def each_batch_then_crash(job, stream, metric_exprs, handler):
        def handle_and_crash(batch_df, batch_id, metrics):
            handler(batch_df, batch_id, metrics)
            raise OSError("simulated crash")

        return original_each_batch(job, stream, metric_exprs, handle_and_crash)

    with mock.patch.object(StreamJob, "each_measured_batch", each_batch_then_crash):
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            yield


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scratch_folders(spark):
    """Return the names of this session's intermediate results in the shared scratch directory."""
    return set(files.list_dir(spark, new_folder(spark, "any").rsplit("/", 1)[0]))


def connect_duckdb(data_dir):
    """Open a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def fetch_sql_rows(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def to_multiset(rows):
    """Convert rows to a multiset, rounding floats so Spark and DuckDB results are comparable."""
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_rows(df, expected):
    actual_rows = to_multiset(df.collect())
    expected_rows = to_multiset(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert not extra and not missing, f"extra: {extra[:5]}, missing: {missing[:5]}"


def assert_matches_sql(df, data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())
