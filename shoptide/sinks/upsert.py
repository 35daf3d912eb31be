"""Upserts into a Parquet table that holds one current row per key."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptide import files
from shoptide.frames import create_empty_df
from shoptide.sinks.tables import PartitionedTable, read_table
from shoptide.workspace import cached

# Takes the existing rows and the updates, and returns the rows that replace the existing ones.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def merge_by_replacing(*keys: str) -> MergeFunction:
    """Return a merge function that replaces rows matching on `keys`, which must be non-null."""

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(updates_df, list(keys), "left_anti").unionByName(
            updates_df
        )

    return merge


def merge_by_summing(*keys: str) -> MergeFunction:
    """Return a merge function that applies updates as increments to every non-key column."""

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in existing_df.columns if name not in keys
        ]
        return existing_df.unionByName(updates_df).groupBy(*keys).agg(*sums)

    return merge


@dataclass(frozen=True)
class UpsertTable(PartitionedTable):
    """A table that applies upserts by rewriting only the affected partitions.

    Attributes:
        merge: Function that combines existing rows with updates.
    """

    merge: MergeFunction

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._publish(df, "static")

    def upsert(self, updates_df: DataFrame, change_id: int | str | None = None) -> None:
        """Merge `updates_df` into the table, skipping a retry of the latest `change_id`.

        The merged partitions are fully written to a staging directory before being published, so
        a failure can neither apply an increment twice nor lose a partially overwritten partition.
        The initial load has no existing data to lose and is written directly.
        """
        self.recover()
        change_marker = f"{uuid.uuid4() if change_id is None else change_id}\n"
        if files.read_text_file(self.spark, f"{self._staging}/copied") == change_marker:
            return
        if not files.exists(self.spark, self.path):
            files.write_text_file(self.spark, f"{self._staging}/first", change_marker)
        if files.read_text_file(self.spark, f"{self._staging}/first") == change_marker:
            self.replace(
                self.merge(
                    create_empty_df(updates_df.sparkSession, self.schema), updates_df
                )
            )
            files.write_text_file(self.spark, f"{self._staging}/copied", change_marker)
            files.write_text_file(self.spark, f"{self._staging}/first", "")
            return
        with cached(updates_df):
            merged_df = self.merge(self.read_around(updates_df), updates_df).select(
                *self.schema.names
            )
            merged_df.write.parquet(f"{self._staging}/rows", mode="overwrite")
        files.write_text_file(
            self.spark, f"{self._staging}/rows/_CHANGE", change_marker
        )
        self.recover()

    def recover(self) -> None:
        """Publish the last change if it was fully staged but not fully published."""
        staged_marker = (
            files.read_text_file(self.spark, f"{self._staging}/rows/_CHANGE") or ""
        )
        published_marker = files.read_text_file(self.spark, f"{self._staging}/copied")
        if staged_marker.endswith("\n") and staged_marker != published_marker:
            self._publish(
                read_table(self.spark, f"{self._staging}/rows", self.schema), "dynamic"
            )
            files.write_text_file(self.spark, f"{self._staging}/copied", staged_marker)

    @property
    def _staging(self) -> str:
        return f"{self.path}.staging"

    def _publish(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self.path, mode="overwrite")
