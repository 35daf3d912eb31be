"""Test document chunking and sequence packing, using the `tokenizers` library as a reference."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoptide.llm import queries
from shoptide.llm.documents import read_table
from shoptide.llm.packing import (
    TOKEN_ID_DTYPE,
    Resources,
    assemble_sequences,
    best_fit,
    tokenize_and_chunk,
    pack_chunks,
)
from shoptide.llm.vocabulary import BYTE_TOKENIZER, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

RULES = ["dot_product", "residual_norm"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path(BYTE_TOKENIZER)


def expected_chunks(rows, tokenizer_file, max_length):
    reference_tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -max_length))):
            start = max(end - max_length, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], TOKEN_ID_DTYPE
            ).tobytes()


def sequence_lengths(packed_rows):
    length_by_sequence = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == length_by_sequence[row.sequence_id]
        length_by_sequence[row.sequence_id] += row.length
    return list(length_by_sequence.values())


def test_chunks_edge_case_and_long_texts_with_partial_chunk_first(
    spark, tokenizer_file
):
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(1, 30_000)),
        (21, " a" * 15),
        (22, " a" * 16),
        (23, " a" * 31),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "piece", "length")
    expected = expected_chunks(rows, tokenizer_file, 16)
    assert_rows(tokenize_and_chunk(docs, tokenizer_file, 16), expected)


def test_tokenizes_very_long_whitespace_run(spark, tokenizer_file):
    chunks = tokenize_and_chunk(
        documents(spark, [(1, " " * 1_100_000 + "x")]), tokenizer_file
    )
    assert chunks.groupBy().sum("length").first()[0] == 1_100_001


def test_assembled_sequences_preserve_every_chunk(spark, tokenizer_file):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + seed, generate_text(seed, seed % 40)) for seed in range(200)),
    ]
    chunks = tokenize_and_chunk(documents(spark, rows), tokenizer_file, 64)
    packed_df = pack_chunks(
        with_conflicting_columns(chunks, "pool", "offset"),
        Resources(64, 3, 64**2),
        pool_size=100,
    )
    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE)
        assert len(ids) <= 64 and len(sequence.doc_ids) <= 3
        chunk_bytes = map(np.ndarray.tobytes, np.split(ids, sequence.offsets[1:]))
        actual += zip(sequence.doc_ids, chunk_bytes, strict=True)
    expected = [(row[0], row[-1]) for row in expected_chunks(rows, tokenizer_file, 64)]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_packing_equal_length_chunks_is_independent_of_input_partitioning(spark):
    chunks = spark.range(300).selectExpr(
        "id AS doc_id", "0 AS piece", "100 + id % 3 AS length"
    )
    expected = pack_chunks(chunks, pool_size=100).collect()
    assert_rows(pack_chunks(chunks.repartition(7), pool_size=100), expected)


@pytest.mark.parametrize("hot_id", ["NULL", "7"])
def test_hot_key_does_not_skew_pool_sizes(spark, hot_id):
    chunks = spark.range(3000).selectExpr(
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id",
        "0 AS piece",
        "100L AS length",
        "id AS place",
    )
    packed_rows = pack_chunks(
        with_conflicting_columns(chunks, "is_crowded"), pool_size=100
    ).collect()
    assert sorted(row.place for row in packed_rows) == list(range(3000))
    assert max(sequence_lengths(packed_rows)) <= 2048
    assert max(Counter(row.sequence_id % 30 for row in packed_rows).values()) <= 150


@pytest.mark.parametrize("rule", RULES)
def test_best_fit_selects_tightest_bin_meeting_all_constraints(rule):
    capacity = Resources(64, 4, 2048)
    weights = Resources(1, 0.5, 2)
    lengths = random.Random(3).choices(range(1, 46), k=300)
    residuals, expected = [], []
    for length in lengths:
        demand = (length, 1, length**2)

        def score_bin(residual, demand=demand):
            terms = zip(weights, residual, demand, capacity, strict=True)
            if rule == "dot_product":
                return sum(
                    weight * free * required / limit**2
                    for weight, free, required, limit in terms
                )
            return sum(
                weight * ((free - required) / limit) ** 2
                for weight, free, required, limit in terms
            )

        feasible_bins = [
            i
            for i, residual in enumerate(residuals)
            if min(np.subtract(residual, demand)) >= 0
        ]
        best_bin = min(
            feasible_bins, key=lambda i: score_bin(residuals[i]), default=len(residuals)
        )
        residuals += [capacity] * (not feasible_bins)
        expected.append((best_bin, capacity.tokens - residuals[best_bin][0]))
        residuals[best_bin] = np.subtract(residuals[best_bin], demand)
    assert (
        list(zip(*best_fit(np.array(lengths), capacity, weights, rule), strict=True))
        == expected
    )


@pytest.mark.parametrize(
    ("capacity", "bins"),
    [
        (Resources(40, 9, 9999), 2),
        (Resources(80, 3, 9999), 3),
        (Resources(80, 9, 200), 4),
    ],
)
def test_best_fit_enforces_each_capacity_constraint(capacity, bins):
    assert (
        best_fit(np.full(8, 10), capacity, Resources(1, 1, 1), RULES[0])[0].max() + 1
        == bins
    )


def test_best_fit_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="does not fit"):
        best_fit(np.array([11]), Resources(20, 2, 100), Resources(1, 1, 1), RULES[0])


def test_empty_input_returns_no_chunks(spark, tokenizer_file):
    assert (
        pack_chunks(tokenize_and_chunk(documents(spark, []), tokenizer_file)).collect()
        == []
    )


def test_stored_corpus_packing_is_near_optimal(spark, medium_shop, tokenizer_file):
    plan = queries.packing_plan(spark, medium_shop).collect()
    rows = read_table(spark, medium_shop).select("doc_id", "text").collect()
    chunks = [
        (*row[:4], zlib.crc32(row[4]))
        for row in expected_chunks(rows, tokenizer_file, 2048)
    ]
    assert sorted(tuple(row[:5]) for row in plan) == sorted(chunks)
    lengths = sequence_lengths(plan)
    assert max(lengths) <= 2048 and len(lengths) <= 1.01 * math.ceil(
        sum(lengths) / 2048
    )
