"""Hot key detection and salted joins for skewed data.

Sampling is bounded and only affects partitioning. Every row is processed regardless of the sample.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    explode,
    from_json,
    get,
    lit,
    percentile_approx,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from shoptide.session import get_parallelism
from shoptide.workspace import cached, materialize

MAX_SPLIT_POINTS = 20_000
MIN_BUSY_ROWS_SETTING = "spark.shoptide.minBusyRows"
MAX_BROADCAST_ROWS_SETTING = "spark.shoptide.maxBroadcastKeys"

_MIN_HOT_KEY_ROWS = 4000
_MAX_BROADCAST_ROWS = 2_000_000
_SPLITS_PER_TASK = 16
_SAMPLED_ROWS_PER_SPLIT = 10


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is not worth splitting."""
    return int(spark.conf.get(MIN_BUSY_ROWS_SETTING, str(_MIN_HOT_KEY_ROWS)))


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. Without key columns, all rows get the same value."""
    return xxhash64(*keys) if keys else lit(0).cast("bigint")


def find_split_points(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str] = ()
) -> list[list[int]]:
    """Return sorted split points `[key hash, *order_cols]` that divide hot keys into even slices.

    A slice is a fraction of one task's input in a balanced shuffle. A key is hot if it fills a
    slice and exceeds the hot key threshold. At most `MAX_SPLIT_POINTS` points are returned,
    regardless of the input size.
    """
    spark, row_count = df.sparkSession, df.count()
    hot_key_threshold = get_hot_key_threshold(spark)
    if row_count <= hot_key_threshold:
        return []
    target_splits = min(get_parallelism(spark) * _SPLITS_PER_TASK, MAX_SPLIT_POINTS)
    fraction = min(1.0, target_splits * _SAMPLED_ROWS_PER_SPLIT / row_count)
    sample = sorted(
        df.select(key_hash(keys), *order_cols).sample(fraction, seed=0).collect()
    )
    stride = max(_SAMPLED_ROWS_PER_SPLIT, len(sample) // MAX_SPLIT_POINTS + 1)
    sample_counts = Counter(row[0] for row in sample)
    sample_threshold = max(stride, hot_key_threshold * fraction)
    return [
        list(row)
        for row in sample[::stride]
        if sample_counts[row[0]] > sample_threshold
    ]


def is_hot_key(keys: Sequence[str], split_points: Sequence[Sequence[int]]) -> Column:
    """Return whether a row's key hash appears in `split_points`."""
    return key_hash(keys).isin(sorted({point[0] for point in split_points}))


def count_preceding_split_points(
    split_points: Sequence[Sequence[int]], position: Column
) -> Column:
    """Count the sorted `split_points` at or before `position` using binary search."""
    points_array = from_json(lit(json.dumps(split_points)), "array<array<bigint>>")
    strides = [2**power for power in reversed(range(len(split_points).bit_length()))]

    def binary_search(target: Column) -> Column:
        def advance(acc: Column, stride: Column) -> Column:
            candidate = acc + stride
            return when(
                get(points_array, candidate - 1) <= target, candidate
            ).otherwise(acc)

        return aggregate(lit(strides), lit(0), advance)

    # Pass `position` as an argument. Inside a lambda, Spark can mistake one of a session's first
    # columns for a lambda variable, then infer filters for the join side that lacks the column.
    return transform(array(position), binary_search)[0]


def compute_range_bounds(df: DataFrame, column: str, num_partitions: int) -> list[int]:
    """Return sorted bounds on the integer `column` that split `df` into roughly equal ranges."""
    if num_partitions < 2:
        return []
    quantiles = [i / num_partitions for i in range(1, num_partitions)]
    return sorted(
        set(
            df.agg(percentile_approx(column, quantiles, 100 * num_partitions)).first()[
                0
            ]
            or []
        )
    )


def range_partition_id(bounds: Sequence[int], column: str) -> Column:
    """Return a row's 0-based range partition ID, treating `bounds` as inclusive lower bounds."""
    return (
        count_preceding_split_points([[bound] for bound in bounds], array(column))
        if bounds
        else lit(0)
    )


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Materialize the fixed-width `keys_df` and add a broadcast hint if it is within the row limit.

    Broadcasting avoids shuffling the wide side of the join. Larger inputs use a shuffle join.
    """
    materialized_df = materialize(keys_df)
    max_rows = int(
        keys_df.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_SETTING, str(_MAX_BROADCAST_ROWS)
        )
    )
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


@dataclass(frozen=True)
class Salting:
    """One side of a join, salted to distribute its hot keys across tasks.

    Each hot key gets salt buckets in proportion to its row count, and only its matching rows on
    the other side are replicated. Unlike Spark's adaptive skew join, this also works when the
    other side has just been aggregated by the join keys, and it can be reused across joins.
    """

    salted: DataFrame
    keys: Sequence[str]
    salts_of_key: Column

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Salting:
        """Salt `df` by a hash of the whole row, so rows should be distinct or have an ID."""
        split_points = find_split_points(df, keys)
        split_counts_json = json.dumps(Counter(point[0] for point in split_points))
        split_count = from_json(lit(split_counts_json), "map<string, bigint>")[
            key_hash(keys).cast("string")
        ]
        num_salts = when(is_hot_key(keys, split_points), split_count).otherwise(1)
        return cls(df, keys, num_salts).applied_to(df)

    def applied_to(self, df: DataFrame) -> Salting:
        """Salt another DataFrame with the same hot keys, without sampling it."""
        salt = pmod(xxhash64(*df.columns), self.salts_of_key)
        return replace(self, salted=df.withColumn("salt", salt))

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join with `other` on the join keys. Supports inner, left, semi and anti joins."""
        replicated_df = other.withColumn(
            "salt", explode(sequence(lit(0), self.salts_of_key - 1))
        )
        return self.salted.join(replicated_df, [*self.keys, "salt"], how).drop("salt")

    @contextmanager
    def pinned(self) -> Iterator[Salting]:
        """Repartition, sort and cache once, so joins in the block shuffle only the other side."""
        join_keys = [*self.keys, "salt"]
        num_partitions = get_parallelism(self.salted.sparkSession)
        with cached(
            self.salted.repartition(num_partitions, *join_keys).sortWithinPartitions(
                *join_keys
            )
        ) as cached_df:
            yield replace(self, salted=cached_df)


def salted_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `df` with `other`, spreading the hot keys of `df` across tasks; see `Salting`."""
    return Salting.of(df, keys).join(other, how)
