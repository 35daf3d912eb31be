"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and bigrams" (2012). Spark computes each n-gram's document
frequency in toxic and in clean texts. The log ratio of the two normalized frequencies is the
feature value for any text containing the n-gram, and a logistic regression is fitted on these
features. Character n-grams also generalize to inflected, misspelled and compound forms of the
words seen in training.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    first,
    greatest,
    lit,
    log,
    xxhash64,
)

from shoptide.llm.documents import SPACE, normalized_code_points, text_key
from shoptide.llm.tasks import count_keys, map_texts
from shoptide.workspace import materialize, scratch_space

_SHORTEST_GRAM, _LONGEST_GRAM = 4, 7
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREFILTER_SHIFT = 12
_SMOOTHING = 1.0
_MIN_RATIO = 1.0
_MIN_G_SCORE = 8.0
_L2_PENALTY = 2.0
_TRAINING_STEPS = 400


def hash_char_ngrams(text: str) -> np.ndarray:
    """Return 32-bit hashes of the 4- to 7-grams of each space-padded word, including duplicates."""
    code_points = normalized_code_points(text)
    is_letter = code_points != SPACE
    hashes = code_points * _HASH_MULTIPLIER
    in_word = np.ones(len(code_points), bool)
    ngrams = []
    for length in range(2, _LONGEST_GRAM + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * _HASH_MULTIPLIER
        in_word = in_word[:-1]
        if length > 2:
            in_word = in_word & is_letter[length - 2 : -1]
        if length >= _SHORTEST_GRAM:
            ngrams.append(hashes[in_word])
    return np.concatenate(ngrams)


@dataclass(frozen=True)
class Features:
    """The sorted hashes of the selected n-grams (`grams`) and their log-count `ratios`."""

    grams: np.ndarray
    ratios: np.ndarray

    def present_in(self, text: str) -> np.ndarray:
        """Return the indices of the features present in `text`."""
        ngrams = hash_char_ngrams(text)
        ngrams = ngrams[self._sieve.take(ngrams >> _PREFILTER_SHIFT)]
        indices = np.searchsorted(self.grams, ngrams).clip(max=len(self.grams) - 1)
        return _distinct(indices[self.grams[indices] == ngrams]).astype(np.int32)

    @cached_property
    def _sieve(self) -> np.ndarray:
        """A prefilter on the high bits of the hash, since very few n-grams are features."""
        prefilter = np.zeros(1 << (32 - _PREFILTER_SHIFT), bool)
        prefilter[self.grams >> _PREFILTER_SHIFT] = True
        return prefilter


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: the `weights` of the scaled `features`, and a `bias`."""

    features: Features
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Return the probability that `text` is toxic."""
        indices = self.features.present_in(text)
        return _sigmoid(
            self.bias + self.weights[indices] @ self.features.ratios[indices]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 16_384,
) -> ToxicityModel:
    """Train a model on the full text of the `docs` that appear in `labels` (`doc_id`, `toxic`).

    Samples at most `max_examples` documents by ID hash and selects at most `max_features` n-grams.
    Null IDs and labels other than 0 and 1 are ignored, conflicting labels resolve to toxic, and
    identical texts are deduplicated. With no training examples, every text scores 1/3.
    """
    spark = docs.sparkSession
    with scratch_space(spark):
        examples = materialize(_sample_training_examples(docs, labels, max_examples))
        counts = materialize(
            count_keys(examples, lambda text: _distinct(hash_char_ngrams(text)))
        )
        features = _select_features(counts, max_features)
        features_bc = spark.sparkContext.broadcast(features)
        table = map_texts(
            examples,
            lambda texts: zip(map(features_bc.value.present_in, texts)),
            "present array<int>",
        ).toArrow()
    table = table.sort_by("text_key")
    feature_indices = table["present"].to_numpy(zero_copy_only=False)
    weights, bias = fit_weights(
        feature_indices, table["label"].to_numpy(), features.ratios
    )
    return ToxicityModel(features, weights, bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Replace `text` with a `score` in [0, 1] and `predicted`, which is 1 if score >= `threshold`.

    The full text is scored. A text without letters, including a null or empty one, is scored on
    the bias alone. Rows are scored independently and are not deduplicated. Other columns pass
    through unless their name collides with a result column.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: list[str]) -> Iterator[tuple[float, int]]:
        return (
            (score, int(score >= threshold))
            for score in map(model_bc.value.score, texts)
        )

    return map_texts(docs, predict_batch, "score double, predicted int")


def fit_weights(
    feature_indices: Sequence[np.ndarray], labels: np.ndarray, ratios: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression with Rprop and return its weights and bias.

    Each parameter moves against the sign of its gradient, with a step size that grows while the
    sign stays the same. This suits features whose frequencies vary widely, such as n-grams.
    """
    rows = np.repeat(
        np.arange(len(labels)), [len(indices) for indices in feature_indices]
    )
    columns = np.concatenate([*feature_indices, np.empty(0, np.int32)])
    parameters = np.zeros(len(ratios) + 1)
    step_sizes = np.full_like(parameters, 0.01)
    last_signs = np.zeros_like(parameters)
    for _ in range(_TRAINING_STEPS):
        weights, bias = parameters[:-1], parameters[-1]
        margins = bias + np.bincount(rows, (weights * ratios)[columns], len(labels))
        errors = _sigmoid(margins) - labels
        gradients = (
            ratios * np.bincount(columns, errors[rows], len(ratios))
            + _L2_PENALTY * weights
        )
        # Pseudo-counts (two clean, one toxic) keep the bias finite if a class is missing.
        signs = np.sign(np.append(gradients, errors.sum() + 3 * _sigmoid(bias) - 1))
        agreement = signs * last_signs
        step_sizes = (
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1.0)
        ).clip(max=0.5)
        last_signs = np.where(agreement < 0, 0, signs)
        parameters = parameters - step_sizes * last_signs
    return parameters[:-1], float(parameters[-1])


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.selectExpr("doc_id", "int(toxic) AS label")
        .where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(materialize(sampled_labels)), "doc_id")
        .groupBy(text_key().alias("text_key"))
        .agg(F.max("label").alias("label"), first("text").alias("text"))
    )


def _select_features(counts: DataFrame, max_features: int) -> Features:
    """Select the n-grams whose counts differ most significantly between classes (G-test)."""
    class_counts = [
        expr(f"coalesce(sum(count) FILTER (WHERE label = {label}), 0) AS {name}")
        for label, name in enumerate(["clean", "toxic"])
    ]
    total_clean, total_toxic = counts.agg(*class_counts).first()
    prior = (total_toxic + 1) / (total_clean + total_toxic + 2)
    clean, toxic = col("clean"), col("toxic")
    ratio = log(
        (toxic / prior + 2 * _SMOOTHING) / (clean / (1 - prior) + 2 * _SMOOTHING)
    )
    g_score = sum(
        2
        * observed
        * log(greatest(observed, lit(1)) / ((clean + toxic) * expected_rate))
        for observed, expected_rate in ((toxic, prior), (clean, 1 - prior))
    )
    top_features = (
        counts.groupBy("key")
        .agg(*class_counts)
        .select("key", ratio.alias("ratio"), g_score.alias("evidence"))
        .where((F.abs("ratio") >= _MIN_RATIO) & (col("evidence") >= _MIN_G_SCORE))
        .orderBy(desc("evidence"), "key")
        .limit(max_features)
    )
    table = materialize(top_features).toArrow().sort_by("key")
    return Features(
        table["key"].to_numpy().astype(np.uint32), table["ratio"].to_numpy()
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
