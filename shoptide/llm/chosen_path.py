"""Jaccard similarity self-join of documents over word n-grams, using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018):

1. Each run buckets all shingle sets by a MinHash value. Singleton buckets are dropped.
2. Large buckets are split recursively on an average of 1 / threshold MinHash values, so a similar
   pair is expected to collide in one child bucket. The recursion runs as a loop of aggregations.
3. A bucket is a leaf if it is small, or so dense that splitting would cost more than it saves.
   Leaves are searched by brute force, first on sketches and then on full sets. Large leaves are
   divided into tiles.
4. Runs are repeated until a pair at the threshold is found with the target probability.

Most documents have no MinHash collisions. Only the sketches of those that do enter the recursion,
and only sets in a candidate pair are shuffled, once per block of candidates.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shoptide.llm.chance import binomial_pmf, binomial_lower_bound
from shoptide.llm.documents import text_key
from shoptide.llm.links import Links, Matches, group_exact_duplicates
from shoptide.llm.shingles import (
    count_shared_shingles,
    generate_hash_multipliers,
    compute_minhash,
    shingle_set,
)
from shoptide.llm.spreading import (
    assign_tiles,
    extract_matching_pairs,
    split_tile_sides,
    with_group_size,
)
from shoptide.llm.tasks import Group, map_groups, map_texts
from shoptide.operators.skew import broadcast_if_small
from shoptide.workspace import materialize

_SKETCH_SIZE = 128
_TOKEN_DTYPE = np.dtype("<u2")
_NUM_SIGN_BITS = 32
_TYPICAL_DEPTH = 6
_MAX_DEPTH = 24
# Stop splitting a bucket once its mean similarity reaches this fraction of the threshold.
_DENSE_FRACTION = 0.9
# Target block size and fixed overhead per set, both measured in shingles.
_BLOCK_WEIGHT, _SET_WEIGHT = 1 << 19, 512
_ROWS_PER_BATCH = 32
_PATH_COLUMNS = ("bucket", "size", "node", "block", "sketch", "signs")


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity and recall settings for the Chosen Path join.

    `recall` applies to the worst case: a pair exactly at the `threshold` whose buckets are all
    large. A bucket is large if it contains more than `bucket_limit` sets.
    """

    threshold: float = 0.8
    words: int = 5
    recall: float = 0.999
    bucket_limit: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall <= 0.999999):
            raise ValueError(
                "The threshold must be 0.2 to 1, and the recall at most 0.999999."
            )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum number of matching sketch positions for two sets to be a candidate pair."""
        return binomial_lower_bound(
            _SKETCH_SIZE, self.threshold, (1 - self.recall) / 20
        )

    @cached_property
    def runs(self) -> int:
        """Number of runs needed for the target recall if no path exceeds the typical depth."""
        depths = [_TYPICAL_DEPTH]
        return next(n for n in count(1) if self.recall_of(n, depths) >= self.recall)

    def recall_of(self, num_runs: int, depths: Sequence[int]) -> float:
        """Return the worst-case recall when each run recurses once to each depth in `depths`."""
        match_fraction = np.arange(_SKETCH_SIZE + 1) / _SKETCH_SIZE
        extra_branch_prob, num_branches = math.modf(1 / self.threshold)
        miss_prob = np.ones_like(match_fraction)
        for depth in depths:
            collision_prob = np.ones_like(match_fraction)
            for _ in range(depth):
                branch_miss = 1 - match_fraction * collision_prob
                collision_prob = 1 - branch_miss**num_branches * (
                    1 - extra_branch_prob + extra_branch_prob * branch_miss
                )
            miss_prob *= 1 - collision_prob
        hit_prob = 1 - (1 - self.threshold * (1 - miss_prob)) ** num_runs
        return (binomial_pmf(_SKETCH_SIZE, self.threshold) * hit_prob)[
            self.min_agreement :
        ].sum()


def jaccard_join(
    docs: DataFrame, config: ChosenPathConfig = ChosenPathConfig()
) -> Links:
    """Link documents whose word n-gram Jaccard similarity meets the threshold.

    Every link is verified exactly. Texts are lowercased, split on whitespace and compared in full.
    A text shorter than one n-gram matches only texts with the same words; null, empty and blank
    texts match nothing. Identical sets, including duplicate rows, form one equivalence class and
    link to each other. Rows with a null id are included but never supply a group's id. Only
    `doc_id` and `text` are read; the members include the `text_key` that `filter_by_decisions`
    requires. Empty input produces empty output.
    """
    docs = docs.select("doc_id", text_key().alias("text_key"), "text")
    sketches = materialize(_compute_sketches(docs, config))
    sketch_aggs = (
        F.first(name).alias(name) for name in ("weight", "roots", "sketch", "signs")
    )
    classes = group_exact_duplicates(
        sketches, "doc_id", F.min(_row_key()).alias("row_key"), *sketch_aggs
    )
    leaves = _split_into_leaves(_build_initial_buckets(classes), config)
    candidates = materialize(_find_candidates(leaves, config))
    tiles = _assign_block_tiles(candidates).join(
        _build_shingle_sets(docs, classes, candidates, config.words), "node"
    )
    members = sketches.select("doc_id", "text_key", "digest")
    return Links(
        "doc_id",
        members,
        classes,
        tiles,
        partial(_verify_candidates, threshold=config.threshold),
    )


def _row_key() -> Column:
    return xxhash64("doc_id", "text_key")


def _compute_sketches(docs: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Replace each text with one MinHash value per run (`roots`) and a `sketch` for later splits."""
    root_multipliers = generate_hash_multipliers(config.runs, np.uint64, config.seed)
    sketch_multipliers = generate_hash_multipliers(
        _SKETCH_SIZE, np.uint32, config.seed + 1
    )

    def sketch_text(text: str) -> tuple:
        shingles = shingle_set(text, config.words)
        if not len(shingles):
            return None, None, None, None, None
        roots = compute_minhash(shingles, root_multipliers).view(np.int64)
        sketch = compute_minhash(shingles, sketch_multipliers).astype(_TOKEN_DTYPE)
        signs = int.from_bytes(np.packbits(sketch[:_NUM_SIGN_BITS] >> 15), "big")
        weight = len(shingles) + _SET_WEIGHT
        return xxh3_128_digest(shingles), weight, roots, sketch.tobytes(), signs

    sketch_schema = (
        "digest binary, weight bigint, roots array<bigint>, sketch binary, signs bigint"
    )
    return map_texts(docs, lambda texts: map(sketch_text, texts), sketch_schema)


def _build_initial_buckets(classes: DataFrame) -> DataFrame:
    """Build the first-level buckets for all runs.

    Each set is also assigned a `block`, a bounded-weight partition of its largest bucket. Similar
    sets tend to share that bucket, so a set's candidates span only a few blocks.
    """
    assignments = classes.select("node", "weight", explode("roots").alias("bucket"))
    collisions = with_group_size(assignments, "bucket", F.sum("weight").alias("total"))
    buckets_by_node = collisions.groupBy("node").agg(
        collect_list(struct("size", "bucket", "total")).alias("buckets")
    )
    largest_bucket = array_max("buckets")
    salt = pmod(xxhash64("sketch"), ceil(largest_bucket["total"] / _BLOCK_WEIGHT))
    with_sketches = buckets_by_node.join(
        classes.select("node", "sketch", "signs"), "node"
    )
    with_blocks = materialize(
        with_sketches.withColumn("block", xxhash64(largest_bucket["bucket"], salt))
    )
    return with_blocks.select("*", inline("buckets")).select(*_PATH_COLUMNS)


def _split_into_leaves(buckets: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Recursively split `buckets` into leaves, repeating until the target recall is reached."""
    is_small = col("size") <= config.bucket_limit
    is_leaf = _is_leaf(config)
    large_buckets = materialize(_with_bucket_stats(buckets.where(~is_small)))
    leaves = [
        buckets.where(is_small),
        large_buckets.where(is_leaf).select(*_PATH_COLUMNS),
    ]
    depths = []
    while config.recall_of(config.runs, depths) < config.recall:
        frontier, depth = large_buckets.where(~is_leaf), 0
        while not frontier.isEmpty():
            depth += 1
            children = materialize(
                _split(frontier, config.threshold, repeat=len(depths))
            )
            is_terminal = is_leaf | lit(depth == _MAX_DEPTH)
            leaves.append(children.where(is_terminal).select(*_PATH_COLUMNS))
            frontier = children.where(~is_terminal)
        depths.append(depth)
    return reduce(DataFrame.union, leaves)


def _is_leaf(config: ChosenPathConfig) -> Column:
    """Return whether a bucket is dense, or tiling would replicate its sets no more than splitting.

    After a split, each set retains roughly a `similarity` fraction of its neighbours, which gives
    the number of levels needed to make the bucket small. Each level, plus the final search, holds
    at least 1 / threshold copies of a set. Tiling needs one copy per partition of the bucket and
    misses no pairs.
    """
    dense_threshold = _DENSE_FRACTION * config.threshold
    num_partitions = col("size") / config.bucket_limit
    retention_rate = least(
        greatest("similarity", 1 / col("size")), lit(dense_threshold)
    )
    num_levels = greatest(ceil(log(num_partitions) / -log(retention_rate)), lit(0))
    return (col("similarity") >= dense_threshold) | (
        ceil(num_partitions) <= (num_levels + 1) / config.threshold
    )


def _split(buckets: DataFrame, threshold: float, repeat: int) -> DataFrame:
    """Split `buckets` into child buckets and compute their statistics.

    Each bucket's hash determines which sketch positions it is split on.
    """

    def hash_to_range(salt: Column, num_values: int) -> Column:
        return pmod(xxhash64("bucket", lit(repeat), salt), num_values)

    num_branches = floor(1 / threshold + hash_to_range(lit(0), 1 << 20) / (1 << 20))
    byte_offset = hash_to_range(col("branch"), _SKETCH_SIZE) * _TOKEN_DTYPE.itemsize
    token = substring("sketch", byte_offset + 1, _TOKEN_DTYPE.itemsize)
    return _with_bucket_stats(
        buckets.withColumn("branch", explode(sequence(lit(1), num_branches)))
        .withColumn("bucket", xxhash64("bucket", lit(repeat), "branch", token))
        .drop("branch")
    )


def _with_bucket_stats(buckets: DataFrame) -> DataFrame:
    """Add each bucket's `size` and the estimated mean `similarity` of its sets.

    Each bit of `signs` comes from one MinHash value. With bits mapped to -1 and +1, the squared
    mean estimates how often two sets share that value.
    """
    squared_means = (
        f"pow(avg(2 * bit_get(signs, {bit}) - 1), 2)" for bit in range(_NUM_SIGN_BITS)
    )
    similarity = expr(f"({' + '.join(squared_means)}) / {_NUM_SIGN_BITS} AS similarity")
    return with_group_size(buckets.drop("size", "similarity"), "bucket", similarity)


def _find_candidates(leaves: DataFrame, config: ChosenPathConfig) -> DataFrame:
    """Compare sketches to find the `nodes` in each `block` with a candidate in block `other`."""

    def compare_sketches(tile: Group) -> Iterator[tuple]:
        sketches = np.frombuffer(b"".join(tile["sketch"]), _TOKEN_DTYPE).reshape(
            -1, _SKETCH_SIZE
        )
        left, right = (sketches[indices] for indices in split_tile_sides(tile["side"]))
        match_counts = np.empty((len(left), len(right)), np.uint8)
        for start in range(0, len(left), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            (left[batch, None] == right).view(np.uint8).sum(
                axis=2, out=match_counts[batch]
            )
        first, second = extract_matching_pairs(
            match_counts >= config.min_agreement, tile["side"]
        )
        if not len(first):
            return
        blocks, block_indices = np.unique(tile["block"], return_inverse=True)
        has_candidate = np.zeros((len(sketches), len(blocks)), bool)
        has_candidate[first, block_indices[second]] = has_candidate[
            second, block_indices[first]
        ] = True
        nodes_by_block_pair = defaultdict(list)
        for row, other in np.argwhere(has_candidate).tolist():
            nodes_by_block_pair[tile["block"][row], blocks[other]].append(
                tile["node"][row]
            )
        yield from (
            (block, other, nodes)
            for (block, other), nodes in nodes_by_block_pair.items()
        )

    tiles = assign_tiles(leaves.drop("signs"), "bucket", config.bucket_limit)
    candidates = map_groups(
        tiles,
        "tile",
        compare_sketches,
        "block bigint, other bigint, nodes array<bigint>",
    )
    nodes = array_distinct(flatten(collect_list("nodes")))
    return candidates.groupBy("block", "other").agg(nodes.alias("nodes"))


def _build_shingle_sets(
    docs: DataFrame, classes: DataFrame, candidates: DataFrame, words: int
) -> DataFrame:
    """Return each candidate `node` with its `copies` and `shingles` recomputed from one of its texts."""
    candidate_nodes = candidates.select(explode("nodes").alias("node")).distinct()
    representatives = broadcast_if_small(
        classes.select("node", "copies", "row_key").join(candidate_nodes, "node")
    )
    candidate_docs = docs.withColumn("row_key", _row_key()).join(
        representatives, "row_key"
    )
    shingle_sets = map_texts(
        candidate_docs.select("node", "copies", "text"),
        lambda texts: ((shingle_set(text, words).tobytes(),) for text in texts),
        "shingles binary",
    )
    return shingle_sets.dropDuplicates(["node"])


def _assign_block_tiles(candidates: DataFrame) -> DataFrame:
    """Assign each candidate `node` to tiles. A pair is compared only in its two blocks' `tile`."""
    return candidates.selectExpr(
        "xxhash64(least(block, other), greatest(block, other)) AS tile",
        "int(block > other) - int(block < other) AS side",
        "explode(nodes) AS node",
    )


def _verify_candidates(tile: Group, threshold: float) -> Matches:
    """Return the pairs in `tile` whose exact Jaccard similarity meets `threshold`."""
    shingle_sets = [np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"]]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    left, right = split_tile_sides(tile["side"])
    intersection_sizes = count_shared_shingles(shingle_sets, left, right)
    jaccard = intersection_sizes / (
        sizes[left, None] + sizes[right] - intersection_sizes
    )
    first, second = extract_matching_pairs(jaccard >= threshold, tile["side"])
    similarities = jaccard[np.searchsorted(left, first), np.searchsorted(right, second)]
    return Matches(first, second, similarities)
