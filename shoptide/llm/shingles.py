"""Build, MinHash and intersect sets of word n-grams, stored as arrays of 64-bit hashes."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 2048
_COLUMNS_PER_BATCH = 2048


def shingle_set(text: str, ngram_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of all word n-grams, ignoring case and spacing.

    A text shorter than `ngram_size` words yields one shingle; a text with no words yields none.
    """
    hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, text.lower().split())), np.uint64
    )
    width = min(ngram_size, len(hashes))
    shingles = np.zeros(len(hashes) - max(width - 1, 0), np.uint64)
    for offset in range(width):
        shingles *= _HASH_MULTIPLIER
        shingles += hashes[offset : offset + len(shingles)]
    shingles.sort()
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def generate_hash_multipliers(
    count: int, dtype: type[np.unsignedinteger], seed: int
) -> np.ndarray:
    """Generate random odd multipliers, each defining a permutation of the `dtype` hash space."""
    return (
        np.random.default_rng(seed).integers(
            np.iinfo(dtype).max, size=count, dtype=dtype
        )
        | 1
    )


def compute_minhash(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a shingle set, with one value per multiplier.

    The probability that two sets agree on a value equals their Jaccard similarity.
    """
    values = shingles.astype(multipliers.dtype, copy=False)
    starts = range(0, len(values), _SHINGLES_PER_BATCH)
    batches = (
        np.multiply.outer(multipliers, values[i : i + _SHINGLES_PER_BATCH])
        for i in starts
    )
    return np.minimum.reduce([batch.min(axis=1) for batch in batches])


def count_shared_shingles(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each `left` set with each `right` set.

    Multiplies the set-by-shingle incidence matrix by its transpose. To keep the matrix narrow,
    shingles that occur in exactly the same sets (e.g. from a shared passage) are collapsed into
    one weighted column.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    unique_shingles, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    set_hashes = np.array(
        [xxh3_64_intdigest(b"%d" % i) for i in range(len(sets))], np.uint64
    )
    fingerprints = np.zeros(len(unique_shingles), np.uint64)
    np.add.at(fingerprints, shingle_ids, set_hashes[set_ids])
    _, shingle_to_column, weights = np.unique(
        fingerprints, return_inverse=True, return_counts=True
    )
    column_ids = shingle_to_column[shingle_ids]

    shared_counts = np.zeros((len(left), len(right)))
    for start in range(0, len(weights), _COLUMNS_PER_BATCH):
        batch_weights = weights[start : start + _COLUMNS_PER_BATCH]
        in_batch = (column_ids >= start) & (column_ids < start + len(batch_weights))
        incidence = np.zeros((len(sets), len(batch_weights)))
        incidence[set_ids[in_batch], column_ids[in_batch] - start] = 1
        shared_counts += (incidence[left] * batch_weights) @ incidence[right].T
    return shared_counts
