"""Tests for virtual slots, slot map rebalancing and shard assignment."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from shoptide.llm import queries
from shoptide.llm.documents import read_table
from shoptide.llm.sharding import (
    SlotMap,
    SlotMapStore,
    assign_shards,
    text_size,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import assert_rows

SLOT_BYTES = np.random.default_rng(0).lognormal(8, 1, 4096).round()


@pytest.fixture
def store(spark, tmp_path):
    return SlotMapStore(spark, str(tmp_path / "maps"))


@pytest.fixture(scope="module")
def balanced():
    return SlotMap.striped(4096, 8).rebalanced(SLOT_BYTES, 8, 0.001)


def compute_shard_loads(slot_map, slot_bytes=SLOT_BYTES):
    return np.bincount(slot_map.owners, slot_bytes)


def shard_bytes(rows):
    """Sum bytes per shard from `(shard, position, size)` rows, asserting contiguous positions."""
    sizes_by_shard = defaultdict(list)
    for shard, position, size in sorted(rows):
        assert position == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size or 0)
    return {shard: sum(sizes) for shard, sizes in sizes_by_shard.items()}


def test_rebalancing_balanced_map_is_noop(balanced):
    assert (
        balanced.version == 2
        and np.ptp(compute_shard_loads(balanced))
        <= 0.001 * compute_shard_loads(balanced).mean()
    )
    assert balanced.rebalanced(SLOT_BYTES, 8, 0.001) is balanced


@pytest.mark.parametrize(("shards", "least_share"), [(9, 1 / 9), (6, 2 / 8)])
def test_resizing_keeps_data_movement_near_minimum(balanced, shards, least_share):
    resized = balanced.rebalanced(SLOT_BYTES, shards, 0.001)
    moved_bytes = SLOT_BYTES[np.not_equal(balanced.owners, resized.owners)].sum()
    assert moved_bytes <= 1.05 * least_share * SLOT_BYTES.sum()
    assert len(compute_shard_loads(resized)) == shards
    assert (
        np.ptp(compute_shard_loads(resized))
        <= 0.001 * compute_shard_loads(resized).mean()
    )


def test_oversized_slot_gets_dedicated_shard():
    slot_bytes = np.array([1000.0] + [1.0] * 63)
    rebalanced = SlotMap.striped(64, 4).rebalanced(slot_bytes, 4, 0.001)
    assert compute_shard_loads(rebalanced, slot_bytes).tolist() == [1000, 21, 21, 21]


def test_slot_assignment_is_stable_across_map_versions(spark, store):
    def collect_assignments(num_rows, num_shards):
        records = spark.range(num_rows).selectExpr(
            "id AS doc_id", "1 + id * id % 500 AS size"
        )
        return {
            row.doc_id: row
            for row in assign_shards(records, store, num_shards, 512).collect()
        }

    initial = collect_assignments(3000, 4)
    rerun = collect_assignments(3000, 4)
    resized = collect_assignments(4000, 5)
    assert initial == rerun and store.versions() == [1, 2, 3]
    assert all(
        resized[doc_id].virtual_slot == row.virtual_slot
        for doc_id, row in initial.items()
    )
    assert (
        np.mean([resized[doc_id].shard != row.shard for doc_id, row in initial.items()])
        < 0.25
    )
    for assignments in (initial, resized):
        slot_to_shard = store.load(assignments[0].map_version).owners
        assert all(
            slot_to_shard[row.virtual_slot] == row.shard for row in assignments.values()
        )


def test_published_version_cannot_be_overwritten(store):
    store.save(SlotMap.striped(8, 2))
    with pytest.raises(FileExistsError):
        store.save(SlotMap.striped(8, 4))


def test_all_edge_case_rows_are_written_to_shards(spark, store, tmp_path):
    rows = [*EDGE_CASE_ROWS, (20, "é" * 2_000_000)]
    sized_df = documents(spark, rows).withColumn("size", text_size())
    records = with_conflicting_columns(
        sized_df.union(spark.sql("SELECT 21L, 'x', NULL")), "shard", "position"
    )
    write_shards(assign_shards(records, store, shards=3), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.select("doc_id", "text"), [*rows, (21, "x")])
    sizes = shard_bytes(written_df.select("shard", "position", "size").collect())
    assert max(sizes.values()) == 4_000_001


@pytest.mark.parametrize("hot_id", ["NULL", "7"])
def test_hot_slot_is_split_into_chunks_for_row_numbering(spark, store, hot_id):
    records = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id", "1 + id AS size", "id AS part"
    )
    assigned_df = assign_shards(records, store, shards=2, slots=512)
    rows = assigned_df.orderBy("position").collect()
    assert sorted(row.part for row in rows) == list(range(30_000))
    sizes = shard_bytes((row.shard, row.position, row.size) for row in rows)
    assert max(sizes.values()) <= 1.005 * min(sizes.values())

    # Sizes increase within a chunk, so each decrease marks the start of a new chunk.
    hot_sizes = [row.size for row in rows if row.part % 3 == 0]
    chunks = np.split(hot_sizes, np.flatnonzero(np.diff(hot_sizes) < 0) + 1)
    assert max(map(len, chunks)) <= 1200


def test_empty_input_returns_no_rows(spark, store):
    assert assign_shards(
        documents(spark, [], "doc_id bigint, size bigint"), store
    ).isEmpty()
    assert store.versions() == [1]


def test_stored_corpus_is_split_into_balanced_shards(spark, medium_shop):
    layout = queries.shard_layout(spark, medium_shop)
    texts = [
        (row.doc_id, row.text.encode())
        for row in read_table(spark, medium_shop).collect()
    ]
    assert_rows(
        layout.select("doc_id", "size", "text_crc32"),
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts],
    )
    sizes = shard_bytes(layout.select("shard", "slot", "size").collect())
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) <= 1.005 * min(
        sizes.values()
    )
