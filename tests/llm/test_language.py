"""Test language identification against a reference PPM coder and on held-out texts."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoptide.llm import queries
from shoptide.llm.documents import read_table
from shoptide.llm.language import (
    byte_ngrams,
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
EXAMPLES = [
    (seed, generate_text(seed, 60, name), name)
    for seed in range(10)
    for name in SYLLABLES
]
ORDER = 4


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [
        (None, None, "north"),
        (50, "12 ?", "digits"),
        (51, "unlabelled words", None),
    ]
    docs = with_conflicting_columns(
        documents(spark, EXAMPLES + unusable_rows, LABELLED_SCHEMA), "label", "count"
    )
    return train_language_model(docs, ORDER)


def extract_contexts(text):
    padded = b" " * ORDER + text.encode() + b" "
    return [(padded[i - ORDER : i], padded[i]) for i in range(ORDER, len(padded))]


def reference_code_length(examples, text):
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""
    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for example in examples for pair in extract_contexts(example)
    ):
        for start in range(ORDER + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in extract_contexts(text):
        excluded = set()
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(ORDER + 1))
        ):
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize(
    "text", [generate_text(77, 50), generate_text(77, 50, "south"), "q 日本 skq", "ø"]
)
def test_code_lengths_match_reference_coder(model, text):
    examples = [example for _, example, name in EXAMPLES if name == "north"]
    bits = model.trees["north"].code_lengths(byte_ngrams(text, ORDER)).sum()
    assert bits == pytest.approx(reference_code_length(examples, text))


def test_pruned_trees_respect_size_limit_and_probabilities_sum_to_one(spark):
    trees = train_language_model(
        documents(spark, EXAMPLES, LABELLED_SCHEMA), ORDER, max_grams=600
    ).trees
    assert 300 < sum(len(tree.grams) for tree in trees.values()) <= 600
    for ngram in byte_ngrams(f"{generate_text(5, 5)} xyz", ORDER):
        bits = trees["north"].code_lengths((ngram >> 8 << 8) + np.arange(256))
        assert np.exp2(-bits).sum() == pytest.approx(1)


def test_classifies_edge_case_and_long_texts_without_truncation(spark, model):
    mostly_south = f"{generate_text(1, 50_000)} {generate_text(2, 200_000, 'south')}"
    noisy_uppercase = generate_text(3, 20, "east").upper().replace(" ", "!!! 42 | ")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 \u0301?"),
        (None, noisy_uppercase),
        (5, mostly_south),
        (6, "skja"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[-1]]), "score", "lang_pred"
    )
    assert_rows(
        identify_languages(docs, model).selectExpr(
            "doc_id", "lang_pred", "round(score, 2)"
        ),
        [(doc_id, "und", 0.0) for doc_id in (1, 2, 3)]
        + [
            (None, "east", 1.0),
            (5, "south", 1.0),
            (6, "north", 1.0),
            (6, "north", 1.0),
        ],
    )


def test_filters_out_texts_in_unknown_languages(spark, model):
    known_rows = [
        (1, generate_text(90, 30)),
        (2, f"{generate_text(91, 30, 'east')} www.example.org"),
    ]
    unknown_rows = [
        (3, None),
        (4, "12345"),
        (5, "これは日本語の文章です"),
        (6, "qwxzy hgpd xqwy dqpgh"),
    ]
    docs = with_conflicting_columns(
        documents(spark, known_rows + unknown_rows), "score", "lang_pred"
    )
    assert_rows(
        filter_known_languages(docs, model),
        [(*row, "extra", "extra") for row in known_rows],
    )


def test_ties_break_alphabetically_and_drop_no_rows(spark):
    docs = documents(
        spark, [(1, generate_text(1, 50), name) for name in "cab"], LABELLED_SCHEMA
    )
    tied_model = train_language_model(docs)
    assert_rows(
        identify_languages(docs, tied_model).select("lang_pred", "score"),
        [("a", 1 / 3)] * 3,
    )
    assert filter_known_languages(docs, tied_model).count() == 3


def test_untrained_model_predicts_undetermined_language(spark):
    untrained_model = train_language_model(documents(spark, [], LABELLED_SCHEMA))
    assert_rows(
        identify_languages(documents(spark, [(1, "skja")]), untrained_model),
        [(1, "und", 0.0)],
    )
    assert identify_languages(documents(spark, []), untrained_model).isEmpty()


def test_accuracy_on_held_out_documents(spark, medium_shop):
    labels_df = read_table(spark, medium_shop).select("doc_id", "lang")
    rows = (
        queries.language_predictions(spark, medium_shop)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.99


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    folds = {doc_id: zlib.crc32(b"%d" % doc_id) % 4 for doc_id in range(40)}
    rows = [
        (n, generate_text(n, 20), "leak" if fold == 2 else "north")
        for n, fold in folds.items()
    ]
    documents(spark, rows, LABELLED_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = queries.language_predictions(spark, str(tmp_path))
    assert_rows(predictions.select("lang_pred").distinct(), [("north",)])
