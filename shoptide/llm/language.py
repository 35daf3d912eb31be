"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts seen in its texts. A byte is encoded in the longest
matching context. If it was never observed after that context, an escape is encoded and the model
backs off to the next shorter context, excluding bytes already ruled out (method C with exclusion).
The model is static, so a text's code length is an exact sum; the shortest gives the prediction.

Spark counts the contexts of all labelled texts. Only a bounded-size tree is collected to the driver.
"""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, from_json, lit, log2

from shoptide.llm.documents import normalized_code_points, unique_column_name
from shoptide.llm.tasks import count_keys, map_texts
from shoptide.workspace import materialize, scratch_space

UNDETERMINED = "und"

_MAX_ORDER = 6
_BITS_PER_RAW_BYTE = 8
_LEVELS_PER_DOUBLING = 8


def byte_ngrams(text: str, order: int) -> np.ndarray:
    """Pack each byte of the normalized text and its `order` preceding bytes into an integer.

    A leading sentinel 1 bit marks the length of each n-gram, and `ngram >> 8` is its context.
    The text is normalized with `normalized_code_points` and left-padded with spaces.
    """
    encoded = normalized_code_points(text).tobytes().decode("utf-32-le").encode()
    padded = b" " * 6 + encoded + b" "
    windows = np.ndarray(len(encoded) - 1, ">i8", padded, strides=(1,))
    return _ngram_suffixes(windows.astype(np.int64), order + 1)


@dataclass(frozen=True)
class ContextTree:
    """A PPM model for one language: `bits` per known n-gram and `escape_bits` per known context.

    The escape cost includes the saving from excluding the context's bytes at lower orders.
    """

    order: int
    grams: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(
        cls, order: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> "ContextTree":
        """Build a tree from `ngrams` of all lengths, which must include every n-gram's suffixes."""
        sort_indices = np.argsort(ngrams)
        ngrams = ngrams[sort_indices]
        counts = counts[sort_indices]
        contexts, context_indices, distinct_counts = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        context_totals = np.bincount(context_indices, counts) + distinct_counts
        probs = counts / context_totals[context_indices]

        backoff_probs = np.full(len(ngrams), 1 / 256)
        for length in range(1, order + 1):
            order_mask = ngrams >> 8 * (length + 1) == 1
            suffix_indices = np.searchsorted(
                ngrams, _ngram_suffixes(ngrams[order_mask], length)
            )
            backoff_probs[order_mask] = probs[suffix_indices]
        escape_weights = (
            distinct_counts
            / context_totals
            / (1 - np.bincount(context_indices, backoff_probs))
        )
        return cls(order, ngrams, -np.log2(probs), contexts, -np.log2(escape_weights))

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram from `byte_ngrams`."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(self.order + 1, 0, -1):
            suffixes = _ngram_suffixes(ngrams[pending], length)
            is_known, indices = _lookup_sorted(self.grams, suffixes)
            bits[pending[is_known]] += self.bits[indices]
            pending = pending[~is_known]
            suffixes = suffixes[~is_known]
            has_context, indices = _lookup_sorted(self.contexts, suffixes >> 8)
            bits[pending[has_context]] += self.escape_bits[indices]
        bits[pending] += _BITS_PER_RAW_BYTE
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """The context trees of all trained languages, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def identify(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        """Yield each text's language and its probability among all languages and a raw-byte baseline."""
        ngrams = [byte_ngrams(text, self.order) for text in texts]
        encoded = pa.array(np.concatenate(ngrams)).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        sort_indices = np.argsort(unique_ngrams)
        bits = np.empty((len(unique_ngrams), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            bits[sort_indices, column] = tree.code_lengths(unique_ngrams[sort_indices])

        languages = list(self.trees)
        for ngram_ids in np.split(
            encoded.indices.to_numpy(), np.cumsum(list(map(len, ngrams)))[:-1]
        ):
            if not len(ngram_ids) or not languages:
                yield UNDETERMINED, 0.0
                continue
            code_lengths = np.ones(len(ngram_ids)) @ bits.take(ngram_ids, axis=0)
            lengths_with_baseline = np.append(
                code_lengths, _BITS_PER_RAW_BYTE * len(ngram_ids)
            )
            likelihoods = np.exp2(lengths_with_baseline.min() - lengths_with_baseline)
            yield languages[code_lengths.argmin()], likelihoods[
                code_lengths.argmin()
            ] / likelihoods.sum()


def train_language_model(
    docs: DataFrame, order: int = 4, max_grams: int = 2_000_000
) -> LanguageModel:
    """Train a tree for each non-null `lang` on all of its texts, with contexts of `order` bytes.

    The model has at most `max_grams` entries. A language that exceeds its quota is pruned to its
    most frequent n-grams. Languages whose texts contain no letters are skipped.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be 0 to {_MAX_ORDER}.")
    labelled_docs = docs.where("lang IS NOT NULL").selectExpr(
        "string(lang) AS label", "text"
    )
    max_order_counts = count_keys(labelled_docs, lambda text: byte_ngrams(text, order))
    suffixes = (
        col("key") % 256**length + 256**length for length in range(1, order + 2)
    )
    with scratch_space(docs.sparkSession):
        counts = materialize(
            max_order_counts.select(
                "label", "count", explode(F.array(*suffixes)).alias("gram")
            )
            .groupBy("label", "gram")
            .agg(F.sum("count").alias("count"))
        )
        top_ngrams = _select_top_ngrams(counts, max_grams).toArrow()
    by_language = top_ngrams.group_by("label").aggregate(
        [("gram", "list"), ("count", "list")]
    )
    columns = (
        by_language.sort_by("label")
        .select(["label", "gram_list", "count_list"])
        .columns
    )
    trees = {
        language.as_py(): ContextTree.from_counts(
            order, *(array.values.to_numpy() for array in arrays)
        )
        for language, *arrays in zip(*columns, strict=True)
    }
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace `text` with `lang_pred` and its probability `score`, computed from the full text.

    The result is `und` with a score of 0 if the text is null or has no letters, or if the model has
    no languages. The score is also near 0 if no language compresses the text better than raw bytes.
    Ties resolve to the first language by name. Rows are classified independently, including
    duplicates. Other columns pass through unless their names collide with an output column.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    output_schema = "lang_pred string, score double"
    return map_texts(
        docs, lambda texts: broadcast_model.value.identify(texts), output_schema
    )


def filter_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the `docs` written in one of the model's languages, with all columns unchanged.

    A text is dropped if it has no letters or if raw bytes encode it more compactly, as with
    gibberish or an unseen script. Texts that are ambiguous between known languages are kept.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    lang_col = unique_column_name(docs, "lang_pred")
    score_col = unique_column_name(docs, "score")
    output_schema = f"{lang_col} string, {score_col} double"
    predictions = map_texts(
        docs,
        lambda texts: broadcast_model.value.identify(texts),
        output_schema,
        keep_text=True,
    )
    return predictions.where(col(score_col) >= 1 / (len(model.trees) + 1)).drop(
        lang_col, score_col
    )


def _select_top_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Keep each language's most frequent n-grams, using the lowest count cutoff within its quota.

    The cutoff comes from a log-scale histogram, which has a few hundred rows per language.
    """
    count_bin = floor(log2("count") * _LEVELS_PER_DOUBLING)
    histogram = sorted(
        counts.groupBy("label", count_bin).count().collect(), reverse=True
    )
    quota = max_grams // max(len({row.label for row in histogram}), 1)
    cumulative_counts = Counter()
    min_bin_by_label = {}
    for label, bin_index, num_ngrams in histogram:
        cumulative_counts[label] += num_ngrams
        if cumulative_counts[label] <= quota:
            min_bin_by_label[label] = bin_index
    min_bin = from_json(lit(json.dumps(min_bin_by_label)), "map<string, bigint>")[
        col("label")
    ]
    return counts.where(count_bin >= min_bin)


def _ngram_suffixes(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & (256**length - 1) | 256**length


def _lookup_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `queries` found in `sorted_keys`, and the indices of the matching keys."""
    indices = np.searchsorted(sorted_keys, queries).clip(max=len(sorted_keys) - 1)
    is_match = sorted_keys[indices] == queries
    return is_match, indices[is_match]
