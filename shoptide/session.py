"""Helpers for creating a Spark session and adapting to a caller-provided one."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROWS_PER_TASK_SETTING = "spark.shoptide.rowsPerTask"

_ROWS_PER_TASK = 5_000_000
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression dominates short micro-batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch needs more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each stream clones the session, and an isolated clone would recompile all its classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. These settings do not affect results, so any session works."""
    merged = {**_DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("shoptide").config(map=merged).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count, allowing for a cluster that is still scaling up."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_rows_per_commit(spark: SparkSession) -> int:
    """Return the number of backlog rows a streaming job processes per commit."""
    return get_parallelism(spark) * int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK))
    )


@contextmanager
def fallback_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
