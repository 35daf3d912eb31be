"""Find near-duplicate embeddings by counting collisions on sorted random projections.

Based on Huang et al., "Query-aware locality-sensitive hashing" (2015). Unit vectors are projected
onto many random lines and sorted along each one. Two vectors collide on a line if one falls within
the window centred on the other. The exact cosine similarity is only computed for pairs that reach a
minimum collision count, which a pair at the threshold does with high probability.

Over the whole table, each window would contain a fixed fraction of the rows, making the work
quadratic. Collisions are therefore counted within cells (LSH buckets) of bounded expected size,
using as many independent hash tables as the target recall requires. Cells are assigned by
cross-polytope LSH, which picks the signed random axes with the largest projections, as in Andoni
et al., "Practical and optimal LSH for angular distance" (2015). This separates similar vectors far
less often than hyperplane LSH, and each hash table saved avoids a shuffle of all vectors.
"""

import math
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, posexplode, size, when, xxhash64

from shoptide.llm.chance import (
    binomial_lower_bound,
    cross_polytope_collision_probability,
)
from shoptide.llm.links import Links, Matches, group_exact_duplicates
from shoptide.llm.spreading import (
    assign_tiles,
    extract_matching_pairs,
    split_tile_sides,
    with_group_size,
)
from shoptide.llm.tasks import Batches, Group, map_batches

# Window half-width, in standard deviations of the projected distance of a pair at the threshold.
_HALF_WINDOW_FACTOR = 1.4
# With more axes per hash function, the projection cost outweighs the savings in hash tables.
_MAX_AXES = 128


@dataclass(frozen=True)
class Calibration:
    """LSH parameters (cells, window width and collision count) that achieve a target recall.

    There are `cuttings` hash tables, each with `bundles` hash functions of `axes` random axes.
    A cell is identified by one signed axis per hash function.
    """

    threshold: float
    lines: int
    half_window: float
    min_collisions: int
    cuttings: int
    bundles: int
    axes: int
    seed: int

    @classmethod
    def of(
        cls,
        num_vectors: int,
        threshold: float,
        recall: float,
        lines: int,
        cell_size: int,
        seed: int,
    ) -> "Calibration":
        """Calibrate with the false-negative budget split evenly between cells and collisions."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1.")
        miss_rate = (1 - recall) / 2
        half_window = _HALF_WINDOW_FACTOR * math.sqrt(2 - 2 * threshold)
        min_collisions = binomial_lower_bound(
            lines, math.erf(_HALF_WINDOW_FACTOR / math.sqrt(2)), miss_rate
        )
        num_cells = max(num_vectors / cell_size, 1)
        num_hashes = math.ceil(math.log(num_cells, 2 * _MAX_AXES))
        num_axes = math.ceil(num_cells ** (1 / max(num_hashes, 1)) / 2)
        same_cell_prob = (
            cross_polytope_collision_probability(num_axes, threshold) ** num_hashes
        )
        num_tables = (
            math.ceil(math.log(miss_rate, 1 - same_cell_prob)) if num_hashes else 1
        )
        return cls(
            threshold,
            lines,
            half_window,
            min_collisions,
            num_tables,
            num_hashes,
            num_axes,
            seed,
        )

    def cells(self, vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return each vector's cell id in the given hash table."""
        width = self.bundles * self.axes
        all_axes = _random_directions(
            vectors.shape[1], self.cuttings * width, self.seed + 1
        )
        projections = (
            vectors @ all_axes[:, table_index * width : (table_index + 1) * width]
        )
        projections = projections.reshape(len(vectors), self.bundles, self.axes)
        hashes = np.concatenate([projections, -projections], axis=2).argmax(axis=2)
        return hashes @ (2 * self.axes) ** np.arange(self.bundles)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Project the normalized vectors onto the random lines, returning one row per line."""
        projections = vectors @ _random_directions(
            vectors.shape[1], self.lines, self.seed
        )
        return projections.T / np.linalg.norm(vectors, axis=1)


def cosine_join(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    lines: int = 48,
    cell_size: int = 512,
    seed: int = 0,
) -> Links:
    """Link rows (`vec_id`, `embedding`) whose float64 cosine similarity is at least `threshold`.

    There are no false positives. A pair exactly at the threshold is found with probability
    `recall`, and a more similar pair with higher probability. Cells with more than twice
    `cell_size` vectors are split into tiles and searched by multiple tasks.

    Vectors that are null, empty or zero, or have a null or non-finite component, never match, nor
    do vectors of different dimensions. Identical vectors, including duplicate rows, form one class
    and match each other. A row with a null id is matched but never provides a group's id. Other
    columns are ignored, and empty input produces empty output.
    """
    is_valid = expr(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    digest = array(*(xxhash64(lit(salt), "embedding") for salt in range(2)))
    members = embeddings.select(
        "vec_id", "embedding", when(is_valid, digest).alias("digest")
    )
    classes = group_exact_duplicates(
        members, "vec_id", F.first("embedding").alias("embedding")
    )
    calibration = Calibration.of(
        classes.count(), threshold, recall, lines, cell_size, seed
    )

    cell_assignments = with_group_size(_assign_cells(classes, calibration), "cell")
    tiles = assign_tiles(cell_assignments, "cell", 2 * cell_size)
    tiles_with_vectors = tiles.join(
        classes.select("node", "copies", "embedding"), "node"
    )
    find_matches = partial(_find_tile_matches, calibration=calibration)
    return Links(
        "vec_id", members.drop("embedding"), classes, tiles_with_vectors, find_matches
    )


def count_collisions(
    queries: np.ndarray, points: np.ndarray, half_window: float
) -> np.ndarray:
    """Count the lines on which each query-point pair collides. Inputs have one row per line."""
    counts = np.zeros(
        (queries.shape[1], points.shape[1]), np.min_scalar_type(len(points))
    )
    rank_dtype = np.min_scalar_type(2 * points.shape[1])
    ranks = np.empty(points.shape[1], rank_dtype)
    for centres, line in zip(queries, points, strict=True):
        order = np.argsort(line)
        ranks[order] = np.arange(len(order))
        starts = np.searchsorted(line[order], centres - half_window, "left").astype(
            rank_dtype
        )
        ends = np.searchsorted(line[order], centres + half_window, "right").astype(
            rank_dtype
        )
        # Ranks are unsigned, so a rank below the window wraps around and fails the comparison.
        counts += ranks - starts[:, None] < (ends - starts)[:, None]
    return counts


def _assign_cells(classes: DataFrame, calibration: Calibration) -> DataFrame:
    def hash_batches(batches: Batches) -> Batches:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                subset = batch.filter(lengths == length)
                vectors = _rescale_vectors(
                    subset["embedding"].flatten().to_numpy().reshape(-1, length)
                )
                table_cells = [
                    calibration.cells(vectors, i) for i in range(calibration.cuttings)
                ]
                cells = pa.array(
                    list(np.column_stack(table_cells)), pa.list_(pa.int64())
                )
                yield subset.select(["node", "length"]).append_column("cells", cells)

    vectors = classes.select("node", size("embedding").alias("length"), "embedding")
    return (
        map_batches(
            vectors, hash_batches, "node bigint, length int, cells array<bigint>"
        )
        .select("node", "length", posexplode("cells").alias("cutting", "cell"))
        .select("node", "cutting", xxhash64("length", "cutting", "cell").alias("cell"))
    )


def _find_tile_matches(tile: Group, calibration: Calibration) -> Matches:
    """Find the matches in a tile, skipping pairs that share a cell in an earlier hash table."""
    vectors = _rescale_vectors(np.stack(tile["embedding"]))
    projected = calibration.project(vectors)
    left, right = split_tile_sides(tile["side"])
    collisions = count_collisions(
        projected[:, left], projected[:, right], calibration.half_window
    )
    first, second = extract_matching_pairs(
        collisions >= calibration.min_collisions, tile["side"]
    )
    cells = np.zeros(len(vectors), np.int64)
    for earlier_table in range(tile["cutting"][0]):
        candidate_rows = np.flatnonzero(np.bincount(np.append(first, second)))
        cells[candidate_rows] = calibration.cells(
            vectors[candidate_rows], earlier_table
        )
        is_new_pair = cells[first] != cells[second]
        first = first[is_new_pair]
        second = second[is_new_pair]

    dot_products = np.empty(len(first))
    offsets = np.searchsorted(first, np.arange(len(vectors) + 1))
    for query in np.flatnonzero(np.diff(offsets)):
        pair_slice = slice(offsets[query], offsets[query + 1])
        dot_products[pair_slice] = vectors[second[pair_slice]] @ vectors[query]
    squared_norms = np.square(vectors).sum(axis=1)
    similarities = dot_products / np.sqrt(squared_norms[first] * squared_norms[second])
    is_match = similarities >= calibration.threshold
    return Matches(first[is_match], second[is_match], similarities[is_match])


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast vectors to float64 and rescale them without rounding so squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@lru_cache(maxsize=8)
def _random_directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((dimensions, count))
