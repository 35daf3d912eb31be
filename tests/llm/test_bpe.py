"""Test byte-pair encoding and decoding against brute force and the `tokenizers` library."""

import hashlib
import itertools
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from shoptide.llm import bpe, queries
from shoptide.llm.documents import read_table
from shoptide.llm.vocabulary import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

deterministic_settings = hypothesis_settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def tokenizer_file(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def own(tokenizer_file):
    return bpe.Tokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return tokenizers.Tokenizer.from_file(tokenizer_file)


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@deterministic_settings
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.permutations(list(itertools.product(range(5), repeat=2))),
)
def test_merge_symbols_matches_leftmost_lowest_rank_scan(symbols, pairs):
    pairs, merged_ids = pairs[:15], [rank % 5 for rank in range(15)]
    ranks = [
        {b: rank for rank, (a, b) in enumerate(pairs) if a == left} for left in range(5)
    ]
    expected = list(symbols)
    rank_by_pair = {pair: rank for rank, pair in enumerate(pairs)}
    while rank_by_pair.keys() & set(
        adjacent_pairs := list(itertools.pairwise(expected))
    ):
        rank, i = min(
            (rank_by_pair[pair], i)
            for i, pair in enumerate(adjacent_pairs)
            if pair in rank_by_pair
        )
        expected[i : i + 2] = [merged_ids[rank]]
    assert bpe.merge_symbols(symbols, ranks, merged_ids) == expected


@deterministic_settings
@given(text=st.text() | st.text(" \n'sdaΣσİ1!\u0301\x1c\xa0"))
def test_encode_matches_library_for_arbitrary_text(own, library, text):
    assert own.encode(text).tolist() == round_trip(library, text)[0]


def test_encode_matches_library_for_first_two_unicode_planes(own, library):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"a{character}'s {character}\u0316!" for character in characters]
    expected = library.encode_batch(texts, add_special_tokens=False)
    pairs = zip(texts, expected, strict=True)
    assert [
        text for text, encoding in pairs if own.encode(text).tolist() != encoding.ids
    ] == []


def test_encodes_and_decodes_edge_case_and_long_texts(spark, tokenizer_file, library):
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(1, 200_000)),
        (21, "ab" * 50_000),
        (22, "a" * 50_001),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "decoded")
    actual = bpe.decode(bpe.encode(docs, tokenizer_file), tokenizer_file).collect()
    assert [tuple(row) for row in actual] == [
        (row[0], *round_trip(library, row[1])) for row in rows
    ]


def test_byte_level_decoding_restores_the_text(spark):
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_ROWS), tokenizer_file), tokenizer_file
    )
    assert_rows(
        decoded_df.drop("ids"),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )


def test_decode_skips_null_and_out_of_vocabulary_ids(spark):
    id_lists = [(None,), ([],), ([64, None, -1, 10**6, 65, 127],)]
    ids_df = spark.createDataFrame(id_lists, "ids array<int>")
    decoded_df = bpe.decode(ids_df, tokenizer_path(BYTE_TOKENIZER)).select("decoded")
    assert_rows(decoded_df, [("",), ("",), ("ab\ufffd",)])


def test_empty_input_returns_no_rows(spark):
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    assert bpe.decode(
        bpe.encode(documents(spark, []), tokenizer_file), tokenizer_file
    ).isEmpty()


def test_stored_corpus_checksums_match_library(spark, small_shop):
    reference_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    expected = []
    for row in read_table(spark, small_shop).collect():
        ids, decoded = round_trip(reference_tokenizer, row.text)
        texts = " ".join(map(str, ids)), decoded
        checksums = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row.doc_id, len(ids), *checksums))
    assert_rows(queries.bpe_round_trip(spark, small_shop), expected)
