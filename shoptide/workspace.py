"""Storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shoptide import files
from shoptide.session import is_local

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptide-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/shoptide/{app_id}/{purpose}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, purpose: str = "intermediate") -> str:
    """Return a unique path that is deleted when the enclosing `scratch_space`, if any, exits."""
    path = new_folder(spark, purpose)
    _scratch_folders.get([]).append(path)
    return path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Track the intermediate results written inside the block and delete them on exit."""
    paths: list[str] = []
    token = _scratch_folders.set(paths)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in paths:
            files.remove(spark, path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics, so a join broadcasts the result only if it really is small.
    """
    return (
        rows
        if rows in _materialized_folders
        else _store(rows, scratch_folder(rows.sparkSession))
    )


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate results."""
    path = scratch_folder(spark)
    with scratch_space(spark):
        return _store(compute(), path)


def discard(materialized_df: DataFrame) -> None:
    """Delete the files backing a result of `materialize`, which must not be read again."""
    files.remove(
        materialized_df.sparkSession, _materialized_folders.pop(materialized_df)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def precomputed(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but populate the cache eagerly so that multiple threads can read `rows`.

    Spark deadlocks if threads populate interdependent caches and one of them fails.
    """
    with cached(rows):
        rows.select().write.format("noop").mode("overwrite").save()
        yield rows


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_folders[materialized_df] = path
    return materialized_df
