"""Pack documents into training sequences with best-fit vector bin packing.

A sequence is a bin with three capacities: tokens, documents and attention cost (the sum of squared
chunk lengths, assuming no attention across chunks). Chunks are hash-partitioned into fixed-size
pools, and each pool is packed independently, longest chunk first. All pools have the same length
distribution, so pooling costs about one partly filled sequence in several thousand.
"""

import json
import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shoptide.llm.documents import unique_column_name
from shoptide.llm.tasks import map_texts, ship_package
from shoptide.llm.vocabulary import (
    BYTE_LEVEL_PATTERN,
    token_to_bytes,
    broadcast_tokenizer,
)
from shoptide.operators.skew import broadcast_if_small
from shoptide.workspace import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")

# Duplicate chunks stay in one pool unless they exceed this fraction of the pool size.
_POOL_SKEW_FRACTION = 1 / 16


class Resources(NamedTuple):
    """One value for each capacity dimension of a sequence."""

    tokens: float
    documents: float
    attention: float


CAPACITY = Resources(tokens=2048, documents=512, attention=2048**2)
WEIGHTS = Resources(tokens=1.0, documents=0.1, attention=0.1)


def _residual_norm(
    room: np.ndarray, demand: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    return scale @ (room - demand) ** 2


def _dot_product(room: np.ndarray, demand: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return scale @ (room * demand)


_SCORING_RULES = {"residual_norm": _residual_norm, "dot_product": _dot_product}


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text with byte-level BPE, append `eos_id` and chunk to at most `max_length`.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset), `length` and `ids`
    (little-endian uint32). Only a document's first chunk can be short. A null or empty text yields
    one chunk containing `eos_id`. Every row is chunked, including those with null or duplicate ids.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    eos = np.array([eos_id], TOKEN_ID_DTYPE).tobytes()

    def encode_batch(texts: list[str]) -> Iterator[tuple[bytes]]:
        encode = _build_encoder(definition.value)
        return (
            (encode(text).astype(TOKEN_ID_DTYPE, copy=False).tobytes() + eos,)
            for text in texts
        )

    num_tokens = (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint")
    last_index = ((num_tokens - 1) / max_length).cast("int")

    def build_chunk(index: Column) -> Column:
        end = num_tokens - (last_index - index) * max_length
        start = greatest(end - max_length, lit(0))
        ids = substring(
            "ids",
            start * TOKEN_ID_DTYPE.itemsize + 1,
            (end - start) * TOKEN_ID_DTYPE.itemsize,
        )
        fields = {"piece": index, "start": start, "length": end - start, "ids": ids}
        return struct(*(value.alias(name) for name, value in fields.items()))

    encoded = map_texts(docs.select("doc_id", "text"), encode_batch, "ids binary")
    return encoded.select(
        "doc_id", inline(transform(sequence(lit(0), last_index), build_chunk))
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: Resources = CAPACITY,
    weights: Resources = WEIGHTS,
    rule: str = "dot_product",
    pool_size: int = 8192,
) -> DataFrame:
    """Assign each chunk (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` within it.

    No sequence exceeds any dimension of `capacity`; see `best_fit` for `rule` and `weights`. A task
    holds about `pool_size` chunks, even with many duplicate or null ids. Other columns pass
    through, so omit `ids` to plan without shuffling tokens. Chunks of equal length are placed in
    id order; if the ids are unique, the result is independent of the input partitioning. Empty
    input produces no sequences.
    """
    if rule not in _SCORING_RULES:
        raise ValueError(f"The rule must be one of {sorted(_SCORING_RULES)}.")
    pooled, num_pools = _assign_pools(
        chunks.drop("pool", "sequence_id", "offset"), pool_size
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        order = pc.sort_indices(pool, sort_keys).to_numpy()
        lengths = pool["length"].to_numpy()[order]
        bins, offsets = np.empty((2, len(pool)), np.int64)
        bins[order], offsets[order] = best_fit(lengths, capacity, weights, rule)
        packed = pool.append_column(
            "sequence_id", [bins * num_pools + pool["pool"].to_numpy()]
        )
        return packed.append_column("offset", [offsets]).drop_columns("pool")

    ship_package(chunks.sparkSession)
    added_fields = StructType.fromDDL("sequence_id bigint, offset bigint")
    schema = StructType([*pooled.drop("pool").schema, *added_fields])
    return pooled.groupBy("pool").applyInArrow(pack_pool, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token `ids` and its chunks' `doc_ids` and `offsets`."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(
    lengths: np.ndarray, capacity: Resources, weights: Resources, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order and return each chunk's bin and offset within it.

    Each chunk goes to the lowest-scoring bin with enough capacity in every dimension, with ties
    going to the oldest bin. With all amounts normalized by `capacity`, the score is either the
    weighted `dot_product` of remaining capacity and demand, or the weighted `residual_norm` of the
    capacity left after placement.
    """
    limits = np.array(capacity, float)
    scale = np.array(weights) / limits**2
    demands = np.column_stack(
        [lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)]
    )
    if (demands > limits).any():
        raise ValueError(
            f"A piece of {lengths.max()} tokens does not fit into {capacity}."
        )
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    num_bins = 0
    for index, demand in enumerate(demands[:, :, None]):
        feasible = np.flatnonzero((remaining[:, :num_bins] >= demand).all(axis=0))
        if len(feasible):
            bin_id = feasible[
                _SCORING_RULES[rule](
                    remaining.take(feasible, axis=1), demand, scale
                ).argmin()
            ]
        else:
            bin_id, num_bins = num_bins, num_bins + 1
        bins[index], offsets[index] = bin_id, capacity.tokens - remaining[0, bin_id]
        remaining[:, bin_id] -= demand[:, 0]
    return bins, offsets


def _assign_pools(chunks: DataFrame, pool_size: int) -> tuple[DataFrame, int]:
    """Return the materialized `chunks` with a `pool` column, and the number of pools.

    Chunks with the same id, index and length have the same hash. Keys that would skew a pool are
    distributed by row id instead, which is materialized so that it is stable across task retries.
    """
    row_id_col = unique_column_name(chunks, "place")
    skew_col = unique_column_name(chunks, "is_crowded")
    materialized = materialize(
        chunks.withColumn(row_id_col, monotonically_increasing_id())
    )
    num_pools = max(1, math.ceil(materialized.count() / pool_size))
    hashed = materialized.withColumn("pool", xxhash64("doc_id", "piece", "length"))
    is_skewed = count("*") > math.ceil(pool_size * _POOL_SKEW_FRACTION)
    skewed_keys = hashed.groupBy("pool").agg(is_skewed.alias(skew_col)).where(skew_col)
    pool_hash = when(col(skew_col), xxhash64(row_id_col)).otherwise(col("pool"))
    flagged = hashed.join(broadcast_if_small(skewed_keys), "pool", "left")
    return (
        flagged.withColumn("pool", pmod(pool_hash, num_pools)).drop(
            row_id_col, skew_col
        ),
        num_pools,
    )


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> Callable[[str], np.ndarray]:
    """Build a `tiktoken` encoder, which produces the tokenizer's ids several times faster."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"]
    vocabulary = config["model"]["vocab"]
    if (
        config["normalizer"]
        or pre_tokenizer["type"] != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
    ):
        raise ValueError("Packing needs a plain byte-level BPE tokenizer.")
    encoding = tiktoken.Encoding(
        "packing",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks={
            token_to_bytes(token): rank for token, rank in vocabulary.items()
        },
        special_tokens={
            token["content"]: token["id"] for token in config["added_tokens"]
        },
    )

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine overflows its stack on a million consecutive spaces.
            fallback = tokenizers.Tokenizer.from_str(definition)
            return np.array(fallback.encode(text, add_special_tokens=False).ids)

    return encode
