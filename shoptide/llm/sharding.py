"""Shard records using fixed virtual slots and a versioned slot-to-shard map.

A record's slot depends only on its id and never changes. A small map assigns each slot to a shard.
Rebalancing, adding or removing shards updates the map and reassigns whole slots, moving only as
much data as needed. About one row per slot is collected to the driver, regardless of record count.
"""

import json
import math
from collections import Counter
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from shoptide import files
from shoptide.frames import create_literal_df
from shoptide.llm.documents import unique_column_name, text_or_empty
from shoptide.workspace import materialize

_ADDED_COLUMNS = ("virtual_slot", "shard", "position", "map_version")
# Part size when splitting a slot for row numbering: a multiple of the mean slot size, with a floor.
_PART_FACTOR, _MIN_PART_ROWS = 4, 1000


@dataclass(frozen=True)
class SlotMap:
    """A single `version` of the slot-to-shard map."""

    version: int
    shards: int
    owners: list[int]

    @classmethod
    def striped(cls, slots: int, shards: int) -> "SlotMap":
        """Create the initial version, assigning slots to shards round-robin."""
        return cls(1, shards, [slot % shards for slot in range(slots)])

    def rebalanced(
        self, slot_bytes: np.ndarray, shards: int, tolerance: float
    ) -> "SlotMap":
        """Return the next version, rebalanced for `slot_bytes`, or this map if nothing changes.

        Slots of removed shards go to the least-loaded shards. Slots then move to the least-loaded
        shard until no two loads differ by more than `tolerance` times the mean, or no move helps.
        """
        owners = np.array(self.owners)
        loads = np.bincount(owners, slot_bytes, shards)[:shards]
        for slot in sorted(
            np.flatnonzero(owners >= shards), key=lambda slot: -slot_bytes[slot]
        ):
            owners[slot] = loads.argmin() if slot_bytes[slot] else slot % shards
            loads[owners[slot]] += slot_bytes[slot]
        while np.ptp(loads) > tolerance * loads.mean():
            # A move's gain is half the resulting reduction in the sum of squared loads.
            gains = slot_bytes * (loads[owners] - loads.min() - slot_bytes)
            slot, target_shard = gains.argmax(), loads.argmin()
            if gains[slot] <= 0:
                break
            loads[owners[slot]] -= slot_bytes[slot]
            loads[target_shard] += slot_bytes[slot]
            owners[slot] = target_shard
        if (shards, owners.tolist()) == (self.shards, self.owners):
            return self
        return SlotMap(self.version + 1, shards, owners.tolist())


@dataclass(frozen=True)
class SlotMapStore:
    """Stores each slot map version as a file in `folder`. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    def versions(self) -> list[int]:
        """List the stored versions, oldest first."""
        names = files.list_dir(self.spark, self.folder)
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def load(self, version: int) -> SlotMap:
        """Load the given `version` of the slot map."""
        return SlotMap(
            **json.loads(files.read_text_file(self.spark, self._path(version)))
        )

    def save(self, slot_map: SlotMap) -> SlotMap:
        """Publish a version by renaming a temporary file, so readers never see a partial write."""
        path = self._path(slot_map.version)
        if not files.exists(self.spark, path):
            files.write_text_file(
                self.spark, f"{path}.draft", json.dumps(asdict(slot_map))
            )
            files.move(self.spark, f"{path}.draft", path)
        elif self.load(slot_map.version) != slot_map:
            raise FileExistsError(f"Another map has been published as {path}.")
        return slot_map

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version}.json"


def text_size() -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text plus one separator."""
    return octet_length(text_or_empty()).cast("bigint") + 1


def assign_shards(
    records: DataFrame,
    store: SlotMapStore,
    shards: int = 8,
    slots: int = 4096,
    tolerance: float = 0.001,
) -> DataFrame:
    """Balance records (`doc_id`, `size`) across `shards` by updating the store's latest slot map.

    Adds `virtual_slot`, `shard`, `position` within the shard (contiguous from 0, ordered by slot)
    and `map_version`. Existing columns with these names are replaced; others pass through.
    `slots` only applies to an empty store, and should be a few hundred times the shard count.

    A null size counts as 0. Records with the same id, or a null id, share a slot but get distinct
    positions; row numbering for a skewed slot is split across tasks. Empty input produces no rows
    and leaves a balanced map unchanged.
    """
    versions = store.versions()
    current = (
        store.load(versions[-1])
        if versions
        else store.save(SlotMap.striped(slots, shards))
    )
    slot_expr = pmod(xxhash64("doc_id"), len(current.owners)).cast("int")
    slotted = records.drop(*_ADDED_COLUMNS).withColumn("virtual_slot", slot_expr)
    totals = slotted.groupBy("virtual_slot").agg(F.count("*"), F.sum("size")).collect()

    slot_bytes = np.zeros(len(current.owners))
    for slot, _, size in totals:
        slot_bytes[slot] = size or 0
    updated = store.save(current.rebalanced(slot_bytes, shards, tolerance))

    assigned = _with_positions(
        slotted, {slot: count for slot, count, _ in totals}, updated.owners
    )
    return assigned.withColumn("map_version", lit(updated.version))


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` as a new Parquet table partitioned by shard.

    Each shard is written by many tasks, and every file is sorted by position.
    """
    assigned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _with_positions(
    df: DataFrame, slot_counts: dict[int, int], owners: list[int]
) -> DataFrame:
    """Add `shard` and `position`, offsetting each part by the rows that precede it in its shard."""
    part_col = unique_column_name(df, "part")
    max_rows = max(
        _PART_FACTOR * sum(slot_counts.values()) // len(owners), _MIN_PART_ROWS
    )
    salted, part_counts = _split_slots(df, slot_counts, part_col, max_rows)
    next_position, offsets = Counter(), []
    for slot, part_id, count in sorted(part_counts):
        shard = owners[slot]
        row = {
            "virtual_slot": slot,
            part_col: part_id,
            "shard": shard,
            "position": next_position[shard],
        }
        offsets.append(row)
        next_position[shard] += count
    schema = f"virtual_slot int, {part_col} int, shard int, position bigint"
    offsets_df = broadcast(create_literal_df(df.sparkSession, offsets, schema))
    window = Window.partitionBy("virtual_slot", part_col).orderBy("doc_id", "size")
    position = col("position") + row_number().over(window) - 1
    return (
        salted.join(offsets_df, ["virtual_slot", part_col])
        .withColumn("position", position)
        .drop(part_col)
    )


def _split_slots(
    df: DataFrame, slot_counts: dict[int, int], part_col: str, max_rows: int
) -> tuple[DataFrame, list[tuple[int, int, int]]]:
    """Return the records with `part_col` added, and each part's slot, id and row count.

    Slots with more than `max_rows` rows are split by salting. Duplicate records have no key to
    derive a deterministic salt from, so the salted result is materialized.
    """
    skewed = {
        slot: math.ceil(count / max_rows)
        for slot, count in slot_counts.items()
        if count > max_rows
    }
    if not skewed:
        part_counts = [(slot, 0, count) for slot, count in slot_counts.items()]
        return df.withColumn(part_col, lit(0)), part_counts
    num_parts_by_slot = from_json(lit(json.dumps(skewed)), "map<string, int>")
    num_parts = coalesce(num_parts_by_slot[col("virtual_slot").cast("string")], lit(1))
    salt = pmod(xxhash64(monotonically_increasing_id()), num_parts).cast("int")
    salted = materialize(df.withColumn(part_col, salt))
    return salted, salted.groupBy("virtual_slot", part_col).count().collect()
