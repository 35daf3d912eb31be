"""Byte-pair encoding (BPE) and decoding, using a segment tree to select the next merge.

Encoding and decoding each take a single pass with no shuffle. Encoding an n-byte word is
O(n log n), so text without whitespace costs only slightly more per byte than prose.
"""

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shoptide.llm.tasks import Batches, map_batches, map_texts
from shoptide.llm.vocabulary import (
    BYTE_LEVEL_PATTERN,
    byte_level_alphabet,
    token_to_bytes,
    broadcast_tokenizer,
)

_NO_MERGE_RANK = 1 << 62
_DECODE_BATCH_SIZE = 256
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace `text` with token `ids`, matching the `tokenizers` library's output for the same file.

    Special tokens are not added, but any that appear in the text are mapped to their ids. There is
    no truncation or padding. Null or empty text yields an empty array. Rows, including duplicates,
    are encoded independently. An existing `ids` column is overwritten; other columns pass through.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_texts(texts: list[str]) -> Iterator[tuple[np.ndarray]]:
        tokenizer = _load_tokenizer(definition.value)
        return ((tokenizer.encode(text),) for text in texts)

    return map_texts(docs, encode_texts, "ids array<int>")


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode `ids` into a `decoded` text column, keeping special tokens.

    Null and out-of-vocabulary ids are skipped. A row with no ids decodes to an empty string.
    """
    definition = broadcast_tokenizer(df.sparkSession, tokenizer_file)
    df = df.drop("decoded").withColumn("ids", col("ids").cast("array<int>"))

    def decode_batches(batches: Batches) -> Batches:
        tokenizer = _load_tokenizer(definition.value)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                chunk = batch.slice(start, _DECODE_BATCH_SIZE)
                yield chunk.append_column(
                    "decoded", pa.array(tokenizer.decode(chunk["ids"]))
                )

    schema = StructType([*df.schema, *StructType.fromDDL("decoded string")])
    return map_batches(df, decode_batches, schema)


def merge_symbols(
    symbols: list[int], ranks: Sequence[dict[int, int]], merged_ids: Sequence[int]
) -> list[int]:
    """Merge adjacent symbols until no merge applies, lowest rank first and leftmost on ties.

    `ranks[a][b]` is the rank of the pair (a, b), and `merged_ids[rank]` is the resulting symbol.
    Leaf i of the segment tree stores `rank * size + i` for the pair starting at position i, and
    each internal node stores the minimum of its children. The root therefore identifies the next
    merge, and each merge updates three leaves.
    """
    size = len(symbols)
    if size < 2:
        return symbols
    tree = [_NO_MERGE_RANK] * (2 * size)
    for pos in range(size - 1):
        rank = ranks[symbols[pos]].get(symbols[pos + 1])
        if rank is not None:
            tree[size + pos] = rank * size + pos
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update(pos: int, rank: int | None) -> None:
        node = size + pos
        min_key = _NO_MERGE_RANK if rank is None else rank * size + pos
        while node and tree[node] != min_key:
            tree[node] = min_key
            sibling_key = tree[node ^ 1]
            if sibling_key < min_key:
                min_key = sibling_key
            node >>= 1

    current_symbols: list[int | None] = [*symbols, None]
    predecessors = list(range(-1, size))
    successors = list(range(1, size + 1))
    while tree[1] != _NO_MERGE_RANK:
        rank, pos = divmod(tree[1], size)
        prev_pos = predecessors[pos]
        removed_pos = successors[pos]
        next_pos = successors[pos] = successors[removed_pos]
        predecessors[next_pos] = pos
        merged_id = current_symbols[pos] = merged_ids[rank]
        current_symbols[removed_pos] = None
        update(removed_pos, None)
        if prev_pos >= 0:
            update(prev_pos, ranks[current_symbols[prev_pos]].get(merged_id))
        update(pos, ranks[merged_id].get(current_symbols[next_pos]))
    return [symbol for symbol in current_symbols if symbol is not None]


class Tokenizer:
    """Byte-level BPE tokenizer built from a JSON definition, with an optional end-of-word suffix."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        vocabulary = config["model"]["vocab"]
        if (
            model["type"] != "BPE"
            or model["dropout"]
            or model["continuing_subword_prefix"]
        ):
            raise ValueError(
                "Only BPE models without dropout or subword prefixes are supported."
            )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._at_special = regex.compile(r"(\L<tokens>)", tokens=list(self._special))
        self._words = _PreTokenizer(config)

        word_suffix = model["end_of_word_suffix"] or ""
        self._inner = [vocabulary[char] for char in byte_level_alphabet()]
        self._final = [vocabulary[char + word_suffix] for char in byte_level_alphabet()]
        self._products = [vocabulary[left + right] for left, right in model["merges"]]
        self._ranks: list[dict[int, int]] = [{} for _ in vocabulary]
        for rank, (left, right) in enumerate(model["merges"]):
            self._ranks[vocabulary[left]][vocabulary[right]] = rank
        self._known_words = _WordCache(self._encode_word)

        self._joint, bytes_to_id = _spellings(config["decoder"], vocabulary)
        bytes_to_id |= {
            token.encode(): token_id for token, token_id in self._special.items()
        }
        self._spellings = pa.array(
            sorted(bytes_to_id, key=bytes_to_id.get), pa.binary()
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode `text` as token ids."""
        parts = []
        has_special = any(token in text for token in self._special)
        for segment in self._at_special.split(text) if has_special else [text]:
            if segment in self._special:
                parts.append(array("i", [self._special[segment]]).tobytes())
            else:
                parts.extend(map(self._known_words.__getitem__, self._words(segment)))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text. Invalid UTF-8 becomes replacement characters."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        valid_indices = np.flatnonzero((ids >= 0) & (ids < len(self._spellings)))
        list_ends = np.cumsum(id_lists.value_lengths().fill_null(0))
        offsets = np.searchsorted(valid_indices, np.append(0, list_ends))
        tokens = pa.ListArray.from_arrays(
            offsets, self._spellings.take(ids[valid_indices])
        )
        texts = pc.binary_join(tokens, self._joint).to_pylist()
        return [text.decode(errors="replace") for text in texts]

    def _encode_word(self, word: str) -> bytes:
        word_bytes = word.encode()
        symbols = list(map(self._inner.__getitem__, word_bytes))
        symbols[-1] = self._final[word_bytes[-1]]
        return array("i", merge_symbols(symbols, self._ranks, self._products)).tobytes()


class _PreTokenizer:
    """Normalizes text and splits it into words; BPE merges never cross word boundaries.

    Python and `tokenizers` use different Unicode versions. Text containing a character they might
    handle differently falls back to `tokenizers`, which is ten times slower.
    """

    def __init__(self, config: dict) -> None:
        self._pattern = _build_word_pattern(_get_steps(config["pre_tokenizer"]))
        redundant_steps = [] if self._pattern.search(" ") else [_COLLAPSE_WHITESPACE]
        steps = (
            step
            for step in _get_steps(config["normalizer"])
            if step not in redundant_steps
        )
        self._normalizers = [_build_normalizer(step) for step in steps]
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._library = tokenizers.Tokenizer.from_str(json.dumps(config | empty_model))

    def __call__(self, text: str) -> list[str]:
        if not text.isascii() and any(map(_is_unicode_version_dependent, set(text))):
            if self._library.normalizer is not None:
                text = self._library.normalizer.normalize_str(text)
            words = self._library.pre_tokenizer.pre_tokenize_str(text)
            return [token_to_bytes(word).decode() for word, _ in words]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._pattern.findall(text)


class _WordCache(dict[str, bytes]):
    """Bounded per-worker cache of token ids by word.

    Entries are never evicted, since the first words a worker sees include the frequent ones.
    """

    def __init__(self, encode_word: Callable[[str], bytes]) -> None:
        self._compute = encode_word

    def __missing__(self, word: str) -> bytes:
        ids = self._compute(word)
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def _is_unicode_version_dependent(character: str) -> bool:
    """Return whether a character was unassigned in Unicode 3.2 and is not a symbol (category So).

    Symbols are exempt because all Unicode versions treat them the same way.
    """
    was_unassigned = unicodedata.ucd_3_2_0.category(character) == "Cn"
    return was_unassigned and unicodedata.category(character) != "So"


def _get_steps(component: dict | None) -> list[dict]:
    """List the steps of a normalizer or pre-tokenizer, which may be None, one step or a sequence."""
    if component is None:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Vocabularies are lowercased per character, without the Greek final-sigma rule.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", r"\\"))
    raise ValueError(f"The normalizer {step} is not supported.")


def _build_word_pattern(steps: list[dict]) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return regex.compile(pattern)
    raise ValueError(f"The pre-tokenizer {steps} is not supported.")


def _spellings(
    decoder: dict | None, vocabulary: dict[str, int]
) -> tuple[bytes, dict[bytes, int]]:
    """Return the decoder's token separator and a mapping from decoded bytes to token id."""
    if decoder is None:
        return b" ", {
            token.encode(): token_id for token, token_id in vocabulary.items()
        }
    if decoder["type"] == "ByteLevel":
        return b"", {
            token_to_bytes(token): token_id for token, token_id in vocabulary.items()
        }
    raise ValueError(f"The decoder {decoder} is not supported.")
