"""A bidirectional LSTM in NumPy that predicts the probability that each page block is content."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby
from typing import NamedTuple
from zlib import crc32

import numpy as np

from shoptide.llm.html.blocks import Block, Element

Weights = dict[str, np.ndarray]

_PATH_BUCKETS, _PATH_WIDTH = 1 << 16, 12
_WORD_BUCKETS, _WORD_WIDTH = 1 << 12, 4
_NUM_NUMERIC_FEATURES = 6
_INPUT_SIZE = _PATH_WIDTH + _WORD_WIDTH + _NUM_NUMERIC_FEATURES
_HIDDEN_SIZE = 16


class TokenBags(NamedTuple):
    """The hashed tokens of consecutive blocks, with the token count of each block."""

    tokens: np.ndarray
    sizes: np.ndarray

    def sums(self, embeddings: np.ndarray) -> np.ndarray:
        """Sum the token embeddings of each block."""
        return np.add.reduceat(
            embeddings.take(self.tokens, axis=0), self.sizes.cumsum() - self.sizes
        )

    def gradient(self, grad_sums: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient of the per-block sums to the token embeddings."""
        grad_tokens = np.repeat(grad_sums, self.sizes, axis=0).T
        return np.stack(
            [np.bincount(self.tokens, grad, len(embeddings)) for grad in grad_tokens],
            axis=1,
        )


class Page(NamedTuple):
    """The per-block input features of a page."""

    paths: TokenBags
    words: TokenBags
    measures: np.ndarray

    @classmethod
    def of(cls, blocks: Sequence[Block]) -> "Page":
        """Hash each block's tag path and words, and compute length, link and position features."""
        words = [block.text.encode().lower().split() for block in blocks]
        paths = [
            _hash_path_tokens(block.element.path, block.element.tag) for block in blocks
        ]
        non_link_chars: Counter[Element | None] = Counter()
        for block in blocks:
            non_link_chars[block.element.parent] += len(block.text) - block.linked
        normalizer = max(non_link_chars.values()) + 1
        previous = blocks[0].element
        features = []
        for (text, element, link_chars), block_words in zip(blocks, words, strict=True):
            log_length = math.log(len(block_words)) / 4
            depth_delta = math.tanh(element.depth - previous.depth)
            is_sibling = element.parent is previous.parent
            text_ratio = non_link_chars[element.parent] / normalizer
            features.append(
                (
                    log_length,
                    link_chars / len(text),
                    text[-1] in ".!?",
                    is_sibling,
                    depth_delta,
                    text_ratio,
                )
            )
            previous = element
        hashed_words = (
            np.fromiter(map(crc32, chain.from_iterable(words)), np.int64)
            % _WORD_BUCKETS
        )
        hashed_paths = np.fromiter(chain.from_iterable(paths), np.int64)
        return cls(
            TokenBags(hashed_paths, np.array(list(map(len, paths)))),
            TokenBags(hashed_words, np.array(list(map(len, words)))),
            np.array(features, np.float32),
        )


@dataclass(frozen=True)
class BlockLabeller:
    """The trained network. Tags and names not seen during training have no effect."""

    weights: Weights

    def probabilities(self, pages: Sequence[Page]) -> list[np.ndarray]:
        """Return, for each page, the probability that each of its blocks is main content."""

        def length_bucket(index: int) -> int:
            return len(pages[index].measures).bit_length()

        probs_by_page = {}
        for _, bucket in groupby(
            sorted(range(len(pages)), key=length_bucket), length_bucket
        ):
            indices = list(bucket)
            batch = _Batch([pages[index] for index in indices])
            probs = _sigmoid(batch.logits(self.weights))
            probs_by_page.update(
                zip(indices, np.split(probs, batch.lengths.cumsum()[:-1]), strict=True)
            )
        return [probs_by_page[index] for index in range(len(pages))]


def initialize_weights(num_path_tokens: int, rng: np.random.Generator) -> Weights:
    """Return initial weights. The first axis of `cell` and `cell_bias` is the LSTM direction."""
    cell_bias = np.zeros((2, 1, 4 * _HIDDEN_SIZE))
    cell_bias[..., _HIDDEN_SIZE : 2 * _HIDDEN_SIZE] = 1
    weights = {
        "paths": np.zeros((num_path_tokens, _PATH_WIDTH)),
        "words": np.zeros((_WORD_BUCKETS, _WORD_WIDTH)),
        "cell": rng.normal(
            0,
            (_INPUT_SIZE + _HIDDEN_SIZE) ** -0.5,
            (2, _INPUT_SIZE + _HIDDEN_SIZE, 4 * _HIDDEN_SIZE),
        ),
        "cell_bias": cell_bias,
        "output": rng.normal(0, 0.3, (2, _HIDDEN_SIZE)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def loss_and_gradients(
    weights: Weights, examples: Iterable[tuple[Page, np.ndarray]]
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss over the blocks of labelled pages, and its gradients."""
    pages, labels = zip(*examples, strict=True)
    batch = _Batch(pages)
    targets = np.concatenate(labels)
    logits = batch.logits(weights, remember=True)
    loss = np.mean(np.logaddexp(0, logits) - targets * logits)
    return float(loss), batch.gradients(
        weights, (_sigmoid(logits) - targets) / len(targets)
    )


def train(
    examples: Sequence[tuple[Page, np.ndarray]],
    steps: int,
    seed: int,
    batch_size: int = 24,
) -> BlockLabeller:
    """Fit the network with Adam, using mini-batches of pages of similar length."""
    rng = np.random.default_rng(seed)
    path_vocab = np.unique(np.concatenate([page.paths.tokens for page, _ in examples]))
    examples = [
        (
            page._replace(
                paths=TokenBags(
                    path_vocab.searchsorted(page.paths.tokens), page.paths.sizes
                )
            ),
            labels,
        )
        for page, labels in sorted(examples, key=lambda example: len(example[1]))
    ]
    weights = initialize_weights(len(path_vocab), rng)
    first_moment, second_moment = (
        {name: np.zeros_like(weights[name]) for name in weights} for _ in range(2)
    )
    for step in range(1, steps + 1):
        midpoint = rng.integers(len(examples))
        batch = examples[
            max(midpoint - batch_size // 2, 0) : midpoint + batch_size // 2
        ]
        learning_rate = (
            0.03 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in loss_and_gradients(weights, batch)[1].items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
            weights[name] -= (
                learning_rate
                * first_moment[name]
                / (np.sqrt(second_moment[name]) + 1e-6)
            )
        # Apply weight decay to the word embeddings to avoid overfitting to the sample's topics.
        weights["words"] *= 1 - learning_rate
    path_embeddings = np.zeros((_PATH_BUCKETS, _PATH_WIDTH), np.float32)
    path_embeddings[path_vocab] = weights["paths"]
    return BlockLabeller(weights | {"paths": path_embeddings})


class _Batch:
    """A padded batch of pages with axes (step, direction, page); direction 1 runs in reverse."""

    def __init__(self, pages: Sequence[Page]) -> None:
        paths, words, features = zip(*pages, strict=True)
        self._paths = TokenBags(*map(np.concatenate, zip(*paths, strict=True)))
        self._words = TokenBags(*map(np.concatenate, zip(*words, strict=True)))
        self._measures = np.concatenate(features)
        self.lengths = np.array(list(map(len, features)))
        page_idx = np.repeat(np.arange(len(pages)), self.lengths)
        step_idx = np.concatenate([np.arange(length) for length in self.lengths])
        self._places = (
            np.stack([step_idx, self.lengths[page_idx] - 1 - step_idx]),
            [[0], [1]],
            page_idx,
        )
        self._shape = (self.lengths.max(), 2, len(pages))
        self._history: list[tuple[np.ndarray, ...]] = []
        self._states = np.empty(0)

    def logits(self, weights: Weights, remember: bool = False) -> np.ndarray:
        pooled_words = self._words.sums(weights["words"]) / self._words.sizes[:, None]
        features = np.hstack(
            [self._paths.sums(weights["paths"]), pooled_words, self._measures]
        )
        inputs = self._laid_out(features.astype(weights["cell"].dtype))
        hidden_states = np.empty((*self._shape, _HIDDEN_SIZE), inputs.dtype)
        hidden = cell = np.zeros_like(hidden_states[0])
        for step, step_input in enumerate(inputs):
            concat_input = np.concatenate([step_input, hidden], axis=2)
            preactivations = concat_input @ weights["cell"] + weights["cell_bias"]
            gates = _sigmoid(preactivations[..., :-_HIDDEN_SIZE])
            candidate = np.tanh(preactivations[..., -_HIDDEN_SIZE:])
            input_gate, forget_gate, output_gate = _split_gates(gates)
            prev_cell = cell
            cell = forget_gate * cell + input_gate * candidate
            cell_tanh = np.tanh(cell)
            hidden = hidden_states[step] = output_gate * cell_tanh
            if remember:
                self._history.append(
                    (concat_input, gates, candidate, prev_cell, cell_tanh)
                )
        self._states = hidden_states[self._places]
        return (
            np.einsum("dbh,dh->b", self._states, weights["output"])
            + weights["output_bias"]
        )

    def gradients(self, weights: Weights, grad_logits: np.ndarray) -> Weights:
        """Backpropagate through time. Requires a prior call to `logits` with `remember=True`."""
        grad_hidden_states = self._laid_out(
            grad_logits[:, None] * weights["output"][:, None]
        )
        grad_preactivations = np.empty(
            (*self._shape, 4 * _HIDDEN_SIZE), grad_hidden_states.dtype
        )
        cell_weights_t = weights["cell"].swapaxes(1, 2)
        grad_hidden = grad_cell = 0
        for step, (_, gates, candidate, prev_cell, cell_tanh) in reversed(
            [*enumerate(self._history)]
        ):
            input_gate, forget_gate, output_gate = _split_gates(gates)
            grad_hidden = grad_hidden + grad_hidden_states[step]
            grad_cell = grad_cell + grad_hidden * output_gate * (1 - cell_tanh**2)
            grad_gates = np.dstack(
                [grad_cell * candidate, grad_cell * prev_cell, grad_hidden * cell_tanh]
            )
            grad_preactivations[step, ..., :-_HIDDEN_SIZE] = (
                grad_gates * gates * (1 - gates)
            )
            grad_preactivations[step, ..., -_HIDDEN_SIZE:] = (
                grad_cell * input_gate * (1 - candidate**2)
            )
            grad_hidden = grad_preactivations[step] @ cell_weights_t[..., _INPUT_SIZE:]
            grad_cell = grad_cell * forget_gate

        concat_inputs = np.stack([step_cache[0] for step_cache in self._history])[
            self._places
        ]
        grad_preactivations = grad_preactivations[self._places]
        grad_inputs = (grad_preactivations @ cell_weights_t).sum(axis=0)
        grad_paths, grad_words, _ = np.hsplit(
            grad_inputs, [_PATH_WIDTH, _PATH_WIDTH + _WORD_WIDTH]
        )
        return {
            "paths": self._paths.gradient(grad_paths, weights["paths"]),
            "words": self._words.gradient(
                grad_words / self._words.sizes[:, None], weights["words"]
            ),
            "cell": concat_inputs.swapaxes(1, 2) @ grad_preactivations,
            "cell_bias": grad_preactivations.sum(axis=1, keepdims=True),
            "output": grad_logits @ self._states,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def _laid_out(self, block_values: np.ndarray) -> np.ndarray:
        padded = np.zeros((*self._shape, block_values.shape[-1]), block_values.dtype)
        padded[self._places] = block_values
        return padded


@lru_cache(maxsize=4096)
def _hash_path_tokens(path: tuple[str, ...], leaf: str) -> list[int]:
    return [crc32(token.encode()) % _PATH_BUCKETS for token in (*path, f"={leaf}")]


def _split_gates(gates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        gates[..., :_HIDDEN_SIZE],
        gates[..., _HIDDEN_SIZE:-_HIDDEN_SIZE],
        gates[..., -_HIDDEN_SIZE:],
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
