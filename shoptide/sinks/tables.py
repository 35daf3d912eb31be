"""Table overwrites and idempotent appends.

Every table is a plain directory of Parquet files and supports one writer at a time.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import LongType, StructField, StructType

from shoptide import files
from shoptide.frames import create_empty_df

PARTITION_COLUMN = "part"


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker of a completed write."""
    return files.exists(spark, f"{path}/_SUCCESS")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if it does not exist."""
    if not files.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def rebalance(df: DataFrame, *partition_by: str) -> DataFrame:
    """Add a rebalance hint to avoid writing many small files.

    Spark splits any partition that is too large for one task.
    """
    return df.hint("rebalance", *partition_by)


def replace_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the entire table at `path` with `df` and return the table."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return read_table(df.sparkSession, path, df.schema)


def append_new(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: str | None = None
) -> DataFrame:
    """Append the rows of `df` whose `keys` are not yet in the table, and return the table.

    `df` must be unique on `keys`; key comparison is null-safe. The call is idempotent, and
    retrying an interrupted call appends only the missing rows. The scan of existing rows is
    pruned to the matching partitions or, if unpartitioned, to the range of the first key.
    """
    spark = df.sparkSession
    if files.exists(spark, path):
        pruning_filter = (
            build_partition_filter(df, partition_by)
            if partition_by
            else _build_key_range_filter(df, keys[0])
        )
        df = _exclude_existing_keys(
            df, read_table(spark, path, df.schema).where(pruning_filter), keys
        )
    df.write.parquet(path, mode="append", partitionBy=partition_by)
    return read_table(spark, path, df.schema)


def build_partition_filter(df: DataFrame, partition_col: str) -> Column:
    """Build a partition pruning filter for the values of `partition_col` present in `df`."""
    values = [value for (value,) in df.select(partition_col).distinct().collect()]
    predicate = col(partition_col).isin(
        [value for value in values if value is not None]
    )
    return predicate | col(partition_col).isNull() if None in values else predicate


def _exclude_existing_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    existing_keys_df = existing_df.select(struct(*keys).alias("taken")).distinct()
    return df.join(existing_keys_df, struct(*keys) == col("taken"), "left_anti")


def _build_key_range_filter(df: DataFrame, key: str) -> Column:
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return col(key).between(min_key, max_key) | col(key).isNull()


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned so that an update only has to read the affected partitions.

    Attributes:
        partition: Integer expression that derives a row's partition value from its key.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: Column

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        return read_table(self.spark, self.path, self.schema)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of `df` map to, without listing files in the others."""
        spark = df.sparkSession
        existing_dirs = set(files.list_dir(spark, self.path))
        affected_partitions = (
            df.select(self.partition).distinct().collect() if existing_dirs else []
        )
        dirs = sorted(
            existing_dirs.intersection(
                f"{PARTITION_COLUMN}={value}" for (value,) in affected_partitions
            )
        )
        if not dirs:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{name}" for name in dirs)
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        output_df = df.select(
            *self.schema.names, self.partition.alias(PARTITION_COLUMN)
        )
        return rebalance(output_df, PARTITION_COLUMN).write.partitionBy(
            PARTITION_COLUMN
        )


class AppendOnlyTable(PartitionedTable):
    """An append-only partitioned table that a job can use to persist state."""

    def append(self, df: DataFrame) -> None:
        """Append `df`. Not idempotent: repeating the call writes duplicates."""
        self._writer(df).parquet(self.path, mode="append")

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose `keys` are not in the table. Rows with equal keys must be identical."""
        self.append(_exclude_existing_keys(df.distinct(), self.read_around(df), keys))


@dataclass(frozen=True)
class LogTable:
    """A table that a stream appends to, with one directory per micro-batch.

    A micro-batch that is retried after a failure overwrites its own directory, which gives
    exactly-once output.

    Attributes:
        order: Columns to sort each micro-batch by, if row order matters.
    """

    spark: SparkSession
    path: str
    schema: StructType
    order: Sequence[str] = ()

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write `df`, projected to the table schema, as the output of one micro-batch."""
        df = df.select(*self.schema.names)
        output_df = df.orderBy(*self.order) if self.order else rebalance(df)
        output_df.write.parquet(self._folder(batch_id), mode="overwrite")

    def section(self, writer_id: str) -> "LogTable":
        """Return one writer's partition of a table that several streams append to."""
        return replace(self, path=f"{self.path}/writer={writer_id}")

    def batches(self) -> list[int]:
        """Return the sorted IDs of all started micro-batches, including incomplete ones."""
        batch_ids = (
            name.partition("batch=")[2]
            for name in files.list_dir(self.spark, self.path)
        )
        return sorted(int(batch_id) for batch_id in batch_ids if batch_id)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch has been fully written."""
        return is_write_complete(self.spark, self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read all rows written so far."""
        return read_table(self.spark, self.path, self.schema)

    def read_numbered(self) -> DataFrame:
        """Read all rows written so far, with the micro-batch ID in a `batch` column."""
        schema_with_batch = StructType([*self.schema, StructField("batch", LongType())])
        return read_table(self.spark, self.path, schema_with_batch)

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given micro-batches without listing the other batch directories."""
        paths = [self._folder(batch_id) for batch_id in batch_ids]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"
