"""Skew-resistant joins and groupings that stay balanced in the presence of hot keys."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

_NUM_SALTS = 1024


def collect_salts(member_col: str) -> Column:
    """Build the `salts` aggregate required by `join_groups`: at most 1,024 values per group."""
    return collect_set(_salt(member_col)).alias("salts")


def join_groups(
    df: DataFrame, groups: DataFrame, key: str, member_col: str, how: str = "inner"
) -> DataFrame:
    """Join each row to its group's aggregates, which must include `collect_salts(member_col)`.

    Each group row is replicated once per salt used by its members, so a large group is joined
    across many tasks and a single-row group adds no overhead.
    """
    replicas = groups.withColumn("salt", explode("salts")).drop("salts")
    return (
        df.withColumn("salt", _salt(member_col))
        .join(replicas, [key, "salt"], how)
        .drop("salt")
    )


def with_group_size(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add the group `size` and `aggregates` to each `node`, dropping single-row groups."""
    groups = df.groupBy(key).agg(
        count("*").alias("size"), *aggregates, collect_salts("node")
    )
    return join_groups(df, groups.where("size > 1"), key, "node")


def assign_tiles(df: DataFrame, key: str, block_size: int) -> DataFrame:
    """Assign each group's `node`s to `tile`s so that every pair is compared in exactly one tile.

    A group whose `size` is at most `block_size` forms one tile. A larger group is hashed into
    blocks of about `block_size` rows, and each pair of blocks forms a tile, one block per `side`.
    """
    num_blocks = ceil(col("size") / block_size)
    exploded = df.withColumn("other_part", explode(sequence(lit(0), num_blocks - 1)))
    block = pmod(xxhash64("node", key), num_blocks)
    other_block = col("other_part")
    tile = xxhash64(key, least(block, other_block), greatest(block, other_block))
    tiled = exploded.withColumns(
        {"tile": tile, "side": signum(block - other_block).cast("byte")}
    )
    return tiled.drop(key, "size", "other_part")


def split_tile_sides(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices; both cover all rows if `side` is 0."""
    return np.flatnonzero(side <= 0), np.flatnonzero(side >= 0)


def extract_matching_pairs(
    matches: np.ndarray, side: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a match matrix over `split_tile_sides(side)` to unique pairs of distinct rows."""
    left, right = split_tile_sides(side)
    left_indices, right_indices = np.nonzero(
        matches if side.any() else np.triu(matches, 1)
    )
    return left[left_indices], right[right_indices]


def _salt(member_col: str) -> Column:
    return pmod(xxhash64(member_col), _NUM_SALTS).cast("short")
