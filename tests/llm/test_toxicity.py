"""Tests for the toxicity classifier on held-out texts. All insults here are made up."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shoptide.llm import queries
from shoptide.llm.documents import fold, read_table
from shoptide.llm.toxicity import (
    hash_char_ngrams,
    fit_weights,
    train_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("grobbly", "snarfwit", "plonkish")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, f"{generate_text(n, 40)} {INSULTS[n % 3] * (n % 4 == 0)}")
        for n in range(100, 400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows]
    labels += [(1, 0), (2, None), (None, 1), (5, 7), (8, 0), (8, 0), (999, 1)]
    docs = with_conflicting_columns(
        documents(spark, rows + EDGE_CASE_ROWS), "label", "toxic", "text_key"
    )
    return docs, with_conflicting_columns(
        spark.createDataFrame(labels, LABELS_SCHEMA), "text", "label"
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_toxicity_model(*examples)


def test_ngrams_respect_word_boundaries_and_ignore_case_and_punctuation():
    assert len(hash_char_ngrams("abcd")) == len(
        [" abc", "abcd", "bcd ", " abcd", "abcd ", " abcd "]
    )
    assert sorted(hash_char_ngrams("ABCD, éf!!")) == sorted(
        [*hash_char_ngrams("abcd"), *hash_char_ngrams("éf")]
    )
    assert len(hash_char_ngrams("")) == len(hash_char_ngrams("a 12 ?")) == 0


def test_weights_minimize_regularized_loss():
    feature_indices = [
        np.array(features, np.int32) for features in ([0], [0, 1], [1], [], [], [0])
    ]
    labels = np.array([1, 1, 0, 0, 0, 0])
    ratios = np.array([2.0, -1.5])

    def loss(params):
        *weights, bias = params
        margins = np.array(
            [bias + (weights * ratios)[row].sum() for row in feature_indices]
            + [bias] * 3
        )
        log_losses = np.logaddexp(0, margins) - [*labels, 1, 0, 0] * margins
        return log_losses.sum() + np.dot(weights, weights)

    fitted_params = np.append(*fit_weights(feature_indices, labels, ratios))
    assert all(
        loss(fitted_params) < loss(fitted_params + step)
        for step in 0.01 * np.vstack([np.eye(3), -np.eye(3)])
    )


def test_insult_ngrams_have_high_ratios_and_variants_are_detected(model):
    assert model.features.ratios[model.features.present_in("snarfwit")].min() > 3
    assert (
        model.score(f"{generate_text(1, 30)} You SNARFWITS!")
        > 0.5
        > model.score(generate_text(1, 3000))
    )


def test_edge_case_and_long_texts_are_scored_without_truncation(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_text(2, 300_000)),
        (21, f"{generate_text(2, 300_000)} grobbly"),
    ]
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert [row.predicted for row in scored] == [0] * (len(rows) - 1) + [1]
    assert (
        scored[0].score
        == scored[1].score
        == pytest.approx(1 / (1 + math.exp(-model.bias)))
    )


def test_training_respects_max_examples_and_max_features(examples):
    assert (
        len(
            train_toxicity_model(
                *examples, max_examples=150, max_features=7
            ).features.grams
        )
        == 7
    )
    assert len(train_toxicity_model(*examples, max_examples=1).features.grams) == 0


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_model = train_toxicity_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert empty_model.score("grobbly") == pytest.approx(1 / 3, abs=0.001)
    assert score_toxicity(documents(spark, []), empty_model).isEmpty()


def test_held_out_scores_meet_auc_recall_and_false_positive_targets(spark, large_shop):
    labels = read_table(spark, large_shop, "labels")
    rows = queries.toxicity_scores(spark, large_shop).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    toxic_scores, clean_scores = (
        np.array([row.score for row in rows if row.held_out and row.toxic == label])
        for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.95
    assert (toxic_scores >= 0.5).mean() >= 0.75 and (clean_scores >= 0.5).mean() <= 0.01


def test_held_out_labels_do_not_leak_into_scores(spark, small_shop, tmp_path):
    read_table(spark, small_shop).write.parquet(str(tmp_path / "documents.parquet"))
    flipped_label = when(fold(5) == 0, 1 - col("toxic")).otherwise(col("toxic"))
    labels = read_table(spark, small_shop, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    expected = queries.toxicity_scores(spark, small_shop).collect()
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), expected)
