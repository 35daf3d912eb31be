"""Test each stage of the corpus pipeline. The credential in this file is fake."""

from unittest import mock

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shoptide.llm import chosen_path
from shoptide.llm.packing import TOKEN_ID_DTYPE
from shoptide.llm.vocabulary import BYTE_TOKENIZER, tokenizer_path
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "digest",
    "node",
    "redacted",
    "ids",
    "length",
    "text_key",
)
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (None, generate_text(1, 30)),
    (4, generate_text(2, 100_000)),
]
EDGE_CASE_TEXTS += [(5, generate_text(3, 30))] * 2

# Document ids that each stage should retain from EDGE_CASE_TEXTS.
EXPECTED_RETAINED_IDS = {
    "language_id": [None, 4, 5, 5],
    "exact_dedup": [2, None, 4, 5],
    "ngram_jaccard_join": [1, 2, None, 4, 5],
    "secret_scan": [1, 2, None, 4, 5, 5],
    "best_fit_packing": [1, 2, None, 4, 5, 5],
}


def make_corpus(spark, texts):
    rows = [
        (doc_id, text, "north" if doc_id else None, None, len(text or "") or None)
        for doc_id, text in texts
    ]
    return documents(spark, rows, SCHEMA)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, name, stage):
    docs = with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_TEXTS), *CONFLICTING_COLUMNS
    )
    result = stage(spark, docs, "unused")
    if name == "best_fit_packing":
        result = result.where("piece = 0")
    else:
        assert result.dtypes == docs.dtypes
        assert_rows(
            result.select(*CONFLICTING_COLUMNS).distinct(),
            [("extra",) * len(CONFLICTING_COLUMNS)],
        )
    assert_rows(result.select("doc_id"), zip(EXPECTED_RETAINED_IDS[name]))


def test_packed_output_is_filtered_deduplicated_and_redacted(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 100 * doc_id) for doc_id in range(1, 12)}
    texts = [
        *clean.items(),
        (20, "1234 ----"),
        (21, None),
        (0, clean[3]),
        (22, f"{clean[4]} more"),
    ]
    texts.append((23, f"{generate_text(23, 50)} password = hunter2hunter2"))
    make_corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    tokens_by_doc = {}
    for chunk in corpus_pipeline.run(spark, str(tmp_path)).orderBy("piece").collect():
        assert chunk.offset + chunk.length <= 2048
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, TOKEN_ID_DTYPE).tolist()
        )
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    decoded = {
        doc_id: reference_tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }
    assert decoded == clean | {23: f"{generate_text(23, 50)} password = [SECRET]"}


def test_large_near_duplicate_cluster_keeps_one_text_without_splitting(spark):
    page = generate_text(0, 100)
    near_duplicates = [(doc_id, f"{page} visit{doc_id}") for doc_id in range(1, 1301)]
    stage = dict(corpus_pipeline.STAGES)["ngram_jaccard_join"]
    with mock.patch.object(
        chosen_path, "_split", wraps=chosen_path._split
    ) as split_spy:
        result = stage(
            spark,
            make_corpus(spark, [*near_duplicates, (2000, generate_text(1, 100))]),
            "unused",
        )
    split_spy.assert_not_called()
    assert_rows(result.select("doc_id"), [(1,), (2000,)])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_corpus(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
