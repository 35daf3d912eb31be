"""Strict ingestion that accepts or rejects each file as a whole."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from shoptide.concurrency import run_concurrently
from shoptide.frames import create_empty_df
from shoptide.operators.skew import salted_join
from shoptide.plans.ingest.routing import FILE_KEY, loaded_rows, parse_feed_rows
from shoptide.sinks.tables import LogTable
from shoptide.sinks.upsert import UpsertTable, merge_by_replacing
from shoptide.sources.csv_lines import validate_lines
from shoptide.sources.feeds import CSV_FEEDS
from shoptide.sources.tables import LINE_KEY, read_feed_lines
from shoptide.workspace import materialize, new_folder, scratch_space

MANIFEST_SCHEMA = (
    "feed string, file_name string, line_count bigint, bad_lines bigint, "
    "first_bad_line_no bigint, accepted boolean, loaded_rows bigint"
)


def feed_strict_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load feed files, rejecting an entire file if any of its lines is invalid.

    Every file is validated before any row is written to its feed's table. The result is based on
    the longest version of the file seen in any run; if that version is rejected, rows loaded from
    earlier partial deliveries are deleted. Updates and returns the `manifest` table, with
    `loaded_rows` counted from the target tables.
    """
    output = output or new_folder(spark, "loads")
    schema = StructType.fromDDL(MANIFEST_SCHEMA)
    manifest = UpsertTable(
        spark, f"{output}/manifest", schema, lit(0), merge_by_replacing(*FILE_KEY)
    )
    manifest.recover()
    tables = {
        name: LogTable(
            spark, f"{output}/{name}", StructType.fromDDL(feed.loaded_schema)
        )
        for name, feed in CSV_FEEDS.items()
    }
    with scratch_space(spark):
        lines = materialize(validate_lines(read_feed_lines(spark, data_dir)))
        validation_results = materialize(_validate_files(lines, manifest.read()))
        accepted_lines = salted_join(
            lines, validation_results.where("accepted"), FILE_KEY, "left_semi"
        )
        rejected_files = validation_results.where("NOT accepted").select("file_name")
        tasks = (
            partial(
                _write_batch,
                tables[name],
                parse_feed_rows(accepted_lines, name),
                rejected_files,
            )
            for name in tables
        )
        run_concurrently(spark, tasks)
        loaded = loaded_rows({name: table.read() for name, table in tables.items()})
        counts = loaded.groupBy(FILE_KEY).agg(count("*").alias("loaded_rows"))
        manifest.upsert(
            validation_results.join(counts, FILE_KEY, "left").fillna({"loaded_rows": 0})
        )
    return manifest.read()


def _validate_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Accept or reject each file, assuming its shorter versions are prefixes of the longest."""
    bad_line_no = when(col("reason").isNotNull(), col("line_no"))
    incoming_stats = lines.groupBy(FILE_KEY).agg(
        count("*").alias("line_count"),
        count(bad_line_no).alias("bad_lines"),
        F.min(bad_line_no).alias("first_bad_line_no"),
    )
    versions = incoming_stats.unionByName(manifest.select(incoming_stats.columns))
    return versions.groupBy(FILE_KEY).agg(
        F.max("line_count").alias("line_count"),
        F.max("bad_lines").alias("bad_lines"),
        F.min("first_bad_line_no").alias("first_bad_line_no"),
        (F.max("bad_lines") == 0).alias("accepted"),
    )


def _write_batch(table: LogTable, rows: DataFrame, refused: DataFrame) -> None:
    """Append new `rows` as a batch and truncate earlier batches containing a file in `refused`.

    Rows from other files in those batches are copied to the new batch first, so an interrupted
    load does not lose data.
    """
    batch_ids = table.batches()
    file_batches = table.read_numbered().select("file_name", "batch").distinct()
    affected_batches = (
        file_batches.join(refused, "file_name").select("batch").distinct()
    )
    affected_ids = (
        {batch_id for (batch_id,) in affected_batches.collect()} if batch_ids else set()
    )
    if affected_ids:
        retained_rows = salted_join(
            table.read_batches(affected_ids), refused, ["file_name"], "left_anti"
        )
        rows = rows.unionByName(retained_rows).distinct()
    new_rows = rows.join(
        table.read_batches(set(batch_ids) - affected_ids), list(LINE_KEY), "left_anti"
    )
    table.append(new_rows, max(batch_ids, default=-1) + 1)
    for batch_id in affected_ids:
        table.append(create_empty_df(table.spark, table.schema), batch_id)
