"""Test exact deduplication backed by a persistent digest index."""

import pytest
from duckdb import connect

from shoptide.llm import queries
from shoptide.llm.digest_index import DigestIndex, deduplicate, compute_digests
from tests.llm.corpus import documents, get_physical_plan, with_conflicting_columns
from tests.support import assert_rows, get_parquet_mtimes

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "it's an index"), buckets=5)


@pytest.mark.parametrize("loads", [1, 3])
def test_keeps_largest_id_among_duplicates(spark, index, loads):
    long_text = "x" * 3_000_000
    rows = [(1, None), (2, ""), (3, "a"), (9, "a"), (None, "a"), (4, "A"), (5, "a ")]
    rows += [
        (None, "b"),
        (6, "c"),
        (6, "c"),
        (7, f"{long_text}1"),
        (2**63 - 1, f"{long_text}2"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "digest", "keep_id", "kept", "salt"
    )
    assert_rows(
        deduplicate(docs, index, loads).select(RESULT_COLUMNS),
        [
            (1, 2, 2, False),
            (2, 2, 2, True),
            (3, 9, 3, False),
            (9, 9, 3, True),
            (None, 9, 3, False),
        ]
        + [(doc_id, doc_id, 1, True) for doc_id in (4, 5, None, 7, 2**63 - 1)]
        + [(6, 6, 2, True)] * 2,
    )


def test_incremental_load_appends_and_deduplicates_against_existing_index(
    spark, index, tmp_path
):
    deduplicate(documents(spark, [(1, "a"), (2, "b")]), index)
    initial_mtimes = get_parquet_mtimes(tmp_path)
    for table in spark.catalog.listTables(pattern="digests_*"):
        spark.sql(f"DROP TABLE {table.name}")

    reopened = DigestIndex(spark, str(tmp_path / "it's an index"), buckets=64)
    for _ in range(2):
        result = deduplicate(documents(spark, [(3, "b"), (4, "c"), (5, "c")]), reopened)
        assert_rows(
            result.select(RESULT_COLUMNS),
            [(3, 2, 1, False), (4, 5, 2, False), (5, 5, 2, True)],
        )
    assert_rows(reopened.entries().select("keep_id"), [(1,), (2,), (5,)])
    assert (
        reopened.buckets == 5
        and initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    )


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, index, tmp_path):
    index.append(
        compute_digests(
            documents(spark, [(number, str(number)) for number in range(50)])
        )
    )
    plan = get_physical_plan(
        index.unseen(compute_digests(documents(spark, [(99, "new")])))
    )
    incoming_plan, index_plan = plan.rsplit(
        "+- Sort" if "+- Sort" in plan else ") Sort ", 1
    )
    assert (
        "SortMergeJoin" in incoming_plan
        and "LeftAnti" in incoming_plan
        and "partial_max" in incoming_plan
    )
    assert "Bucketed: true" in index_plan and "Exchange" not in index_plan
    assert "Python" not in plan and "Arrow" not in plan
    for file in get_parquet_mtimes(tmp_path):
        digests = connect().read_parquet(str(file)).select("digest").fetchall()
        assert digests == sorted(digests)


def test_empty_input_returns_no_rows(spark, index):
    assert deduplicate(documents(spark, []), index, loads=2).isEmpty()


def test_stored_corpus_matches_reference_sql(spark, medium_shop):
    with connect() as connection:
        connection.read_parquet(f"{medium_shop}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert_rows(queries.exact_duplicates(spark, medium_shop), expected)


def test_compaction_writes_one_file_per_bucket_and_preserves_entries(spark, tmp_path):
    old_index = DigestIndex(spark, str(tmp_path / "old"), buckets=2)
    deduplicate(
        documents(spark, [(n, f"text {n}") for n in range(100)]), old_index, loads=3
    )
    old_index.rewritten(str(tmp_path / "new"), buckets=5)
    new_index = old_index.rewritten(str(tmp_path / "new"), buckets=5)
    assert len(list((tmp_path / "new" / "entries").glob("*.parquet"))) == 5
    assert_rows(new_index.entries(), old_index.entries().collect())
    result = deduplicate(documents(spark, [(200, "text 7"), (201, "fresh")]), new_index)
    assert_rows(result.select("doc_id", "keep_id"), [(200, 7), (201, 201)])
