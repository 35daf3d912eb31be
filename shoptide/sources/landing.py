"""Parallel readers that preserve line order for raw text files in a landing directory."""

import re
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    split,
    url_decode,
    url_encode,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from shoptide import files
from shoptide.operators.skew import broadcast_if_small
from shoptide.sources.tables import LINE_KEY
from shoptide.workspace import materialize, scratch_folder

# Columns that identify a line's source file and split. Sorting by them gives arrival order.
ORIGIN_COLUMNS = ("landed_at", "file_path", "split_start")

LANDING_SCHEMA = "file_path string, file_size bigint, landed_ms bigint"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def list_landed_files(
    reader: DataFrameReader | DataStreamReader, landing_dir: str
) -> DataFrame:
    """List the files under `landing_dir` as rows of `LANDING_SCHEMA` without opening them."""
    files_df = reader.load(
        landing_dir, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "_metadata.file_path",
        "length AS file_size",
        "unix_millis(modificationTime) AS landed_ms",
    )


def scan_lines(
    reader: DataFrameReader | DataStreamReader, landing_dir: str
) -> DataFrame:
    """Read every `line` under `landing_dir` with its `ORIGIN_COLUMNS`, as a batch or a stream."""
    text_df = reader.text(landing_dir, lineSep="\n", recursiveFileLookup=True)
    return text_df.selectExpr(
        "value AS line",
        "_metadata.file_modification_time AS landed_at",
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split_start",
    )


def read_landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every `line` under `landing_dir` with its relative `file_name` and 1-based `line_no`."""
    return resolve_line_keys(scan_lines(spark.read, landing_dir), landing_dir)


def resolve_line_keys(lines_df: DataFrame, landing_dir: str) -> DataFrame:
    """Derive `file_name` and `line_no` from `ORIGIN_COLUMNS`. The input must hold whole files."""
    numbered_df = number_lines(
        lines_df,
        _relative_file_name(lines_df.sparkSession, landing_dir),
        ORIGIN_COLUMNS[1:],
    )
    return numbered_df.select(*LINE_KEY, "line")


def number_lines(
    lines_df: DataFrame, file_name: Column, order: Sequence[str]
) -> DataFrame:
    """Add `file_name` and a 1-based `line_no` per file. The input must not have been shuffled.

    Each task numbers the lines of its own splits. Only the list of splits is sorted, by `order`,
    to compute their offsets, so a large file is never shuffled into a single task.
    """
    indexed_df = materialize(
        lines_df.withColumn("position", monotonically_increasing_id())
    )
    keyed_df = indexed_df.withColumns(
        {"file_name": file_name, "split": xxhash64(*ORIGIN_COLUMNS)}
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy(*order)
    )
    offsets_df = (
        keyed_df.groupBy(*ORIGIN_COLUMNS, "split")
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .withColumn("file_name", file_name)
        .select("split", (cumulative_lines - col("last_position")).alias("shift"))
    )
    return (
        keyed_df.join(broadcast_if_small(offsets_df), "split")
        .withColumn("line_no", col("position") + col("shift"))
        .drop("split", "position", "shift")
    )


def export_lines(lines_df: DataFrame) -> str:
    """Write archived lines as headerless CSV files to a scratch directory and return its path.

    Each line is prefixed with its URL-encoded file name and line number, so file names can be
    arbitrary, line numbers can have gaps, and the lines need not be sorted.
    """
    export_dir = scratch_folder(lines_df.sparkSession, "exported")
    lines_df.select(
        concat_ws(",", url_encode("file_name"), "line_no", "line")
    ).write.text(export_dir)
    return export_dir


def read_exported_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the lines written by `export_lines`, restoring their `file_name` and `line_no`."""
    fields_df = spark.read.text(export_dir, lineSep="\n").select(
        split("value", ",", 3).alias("field")
    )
    return fields_df.selectExpr(
        "url_decode(field[0]) AS file_name",
        "bigint(field[1]) AS line_no",
        "field[2] AS line",
    )


def _relative_file_name(spark: SparkSession, landing_dir: str) -> Column:
    root_pattern = re.escape(
        urlsplit(files.to_uri(spark, landing_dir)).path.rstrip("/")
    )
    relative_path = regexp_replace(
        "file_path", rf"\A[^/]*(//[^/]*)?{root_pattern}/", ""
    )
    return url_decode(replace(relative_path, lit("+"), lit("%2B")))
