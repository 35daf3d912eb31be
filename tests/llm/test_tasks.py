"""Tests for per-task counting and grouping across batch and slice boundaries."""

from collections import Counter

import numpy as np

from shoptide.llm.tasks import count_keys, map_groups
from tests.support import assert_rows

EXAMPLES_SCHEMA = "label string, text string"


def test_key_counts_are_exact_across_slices(spark):
    rows = [("even" if n % 2 else None, "ab" * 150_000 + "c" * n) for n in range(12)]
    rows += [("blank", None), ("blank", "")]
    counts = count_keys(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA).coalesce(1),
        lambda text: np.frombuffer(text.encode(), np.uint8),
    )
    expected = Counter(
        (label, byte) for label, text in rows for byte in (text or "").encode()
    )
    assert_rows(counts, [(*key, count) for key, count in expected.items()])


def test_counts_all_keys_when_cardinality_exceeds_task_buffer(spark):
    examples = spark.createDataFrame(
        [("one", "x" * 1_100_000)] * 3, EXAMPLES_SCHEMA
    ).coalesce(1)
    counts = count_keys(examples, lambda text: np.arange(300_000))
    assert_rows(
        counts.groupBy("label", "count").agg({"key": "count"}), [("one", 3, 300_000)]
    )


def test_group_spanning_multiple_batches_is_not_split(spark):
    df = spark.range(45_000).selectExpr("if(id < 30000, -1, id % 3) AS tile", "id")
    sizes = map_groups(
        df,
        "tile",
        lambda group: [(group["tile"][0], len(group["id"]))],
        "tile bigint, size int",
    )
    assert_rows(sizes, [(-1, 30_000), (0, 5000), (1, 5000), (2, 5000)])
