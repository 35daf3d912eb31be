"""Test the chosen-path similarity join against a brute-force reference."""

import itertools
import random

import numpy as np
import pytest

from shoptide.llm import chosen_path, queries
from shoptide.llm.chosen_path import ChosenPathConfig, jaccard_join
from shoptide.llm.documents import read_table
from shoptide.llm.shingles import (
    count_shared_shingles,
    generate_hash_multipliers,
    compute_minhash,
    shingle_set,
)
from tests.llm.corpus import (
    documents,
    reference_components,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows


def reference_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def jaccard(left, right):
    shared = len(left & right)
    return shared and shared / (len(left) + len(right) - shared)


def expected_groups(rows):
    shingles = {doc_id: reference_shingles(text) for doc_id, text in rows}
    return reference_components(
        shingles, lambda left, right: jaccard(shingles[left], shingles[right]) >= 0.8
    )


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def counted(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def test_shared_shingle_counts_are_exact():
    texts = [
        apply_random_edits(generate_text(seed % 3, 60), seed, seed % 5)
        for seed in range(30)
    ] + ["a b", "a b c"]
    left, right = np.arange(20), np.arange(10, 32)
    shared = count_shared_shingles(
        [shingle_set(text, 5) for text in texts], left, right
    )
    reference_sets = [reference_shingles(text) for text in texts]
    assert shared.tolist() == [
        [len(reference_sets[i] & reference_sets[j]) for j in right] for i in left
    ]


@pytest.mark.parametrize("kind", [np.uint32, np.uint64])
def test_minhash_collision_rate_approximates_jaccard_similarity(kind):
    multipliers = generate_hash_multipliers(2000, kind, seed=1)
    texts = counted(0, 4504), counted(500, 5004)
    left, right = (compute_minhash(shingle_set(text, 5), multipliers) for text in texts)
    assert (left == right).mean() == pytest.approx(0.8, abs=0.03)


def test_deep_paths_need_multiple_repeats_to_reach_target_recall():
    config = ChosenPathConfig()
    recalls = [config.recall_of(config.runs, [15] * repeats) for repeats in range(1, 6)]
    assert recalls == sorted(recalls) and recalls[0] < config.recall <= recalls[-1]


def test_threshold_is_inclusive_and_groups_are_transitive(spark):
    rows = [
        (n, counted(start, start + 94))
        for n, start in enumerate((0, 10, 20, 31), start=1)
    ]
    links = jaccard_join(documents(spark, [*rows, (5, counted(0, 94).upper())]))
    assert_rows(links.pairs(), [(1, 2, 0.8), (2, 3, 0.8)])
    assert_rows(
        links.membership().drop("text_key"), [(1, 1), (2, 2), (3, 3), (4, 4), (5, 1)]
    )
    assert_rows(
        links.groups().drop("text_key"),
        [
            (1, 2, 1, True),
            (2, 3, 1, False),
            (3, 1, 1, False),
            (4, 0, 4, True),
            (5, 2, 1, False),
        ],
    )


def test_large_buckets_are_split_and_dense_ones_tiled_without_losing_links(
    spark, monkeypatch
):
    """A third of the texts are near-duplicates of one text; another third share a long passage."""
    monkeypatch.setattr(chosen_path, "_BLOCK_WEIGHT", 10_000)
    texts = [
        apply_random_edits(generate_text(0, 200), seed, 1 + seed % 3)
        for seed in range(60)
    ]
    texts += [
        apply_random_edits(
            f"{generate_text(1, 80)} {generate_text(seed // 2 + 9, 120)}", seed, 2
        )
        for seed in range(60)
    ]
    texts += [generate_text(seed, 50) for seed in range(100, 140)] + [
        generate_text(0, 200)
    ] * 20
    rows = list(enumerate(texts))
    groups = jaccard_join(
        documents(spark, rows), ChosenPathConfig(bucket_limit=24)
    ).groups()
    assert_rows(groups.drop("text_key"), expected_groups(rows))


@pytest.fixture
def split_rows(monkeypatch):
    """Record the input row count at each level of bucket splitting."""
    original_split, counts = chosen_path._split, []

    def counting_split(buckets, threshold, repeat):
        counts.append(buckets.count())
        return original_split(buckets, threshold, repeat)

    monkeypatch.setattr(chosen_path, "_split", counting_split)
    return counts


def test_near_duplicates_spanning_few_tiles_are_not_split(spark, split_rows):
    rows = [
        (seed, apply_random_edits(generate_text(0, 200), seed, 1 + seed % 8))
        for seed in range(90)
    ]
    groups = jaccard_join(
        documents(spark, rows), ChosenPathConfig(bucket_limit=32)
    ).groups()
    assert not split_rows
    assert_rows(groups.drop("text_key"), expected_groups(rows))


def test_large_bucket_sharing_only_a_passage_is_split(spark, split_rows):
    texts = [
        f"{generate_text(1, 50)} {apply_random_edits(generate_text(n // 2 + 9, 150), n, 1)}"
        for n in range(600)
    ]
    rows = list(enumerate(texts))
    groups = jaccard_join(
        documents(spark, rows), ChosenPathConfig(bucket_limit=16)
    ).groups()
    assert len(split_rows) > 1
    assert_rows(groups.drop("text_key"), expected_groups(rows))


def test_groups_edge_case_and_long_texts(spark):
    long_text = counted(0, 200_000)
    rows = [(1, None), (2, ""), (3, " \n")]
    rows += [(4, "Too short"), (5, "too  SHORT"), (6, "too short too")]
    rows += [
        (7, counted(0, 9)),
        (7, counted(0, 9)),
        (None, counted(0, 10)),
        (None, "alone"),
    ]
    rows += [
        (8, long_text),
        (9, apply_random_edits(long_text, 1, 100)),
        (10, counted(0, 100_000) + generate_text(1, 100_000)),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "node", "digest", "text_key", "sketch", "kept"
    )
    assert_rows(
        jaccard_join(docs).groups().drop("text_key"),
        [(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 6, None, 10)]
        + [(4, 1, 4, True), (5, 1, 4, False), (8, 1, 8, True), (9, 1, 8, False)]
        + [(7, 2, 7, True), (7, 2, 7, True), (None, 2, 7, False)],
    )


def test_custom_threshold_and_shingle_length(spark):
    texts = [apply_random_edits(counted(0, 40), seed, seed % 14) for seed in range(30)]
    links = jaccard_join(
        documents(spark, list(enumerate(texts))), ChosenPathConfig(0.5, words=1)
    )
    pairs = itertools.combinations(enumerate(set(text.split()) for text in texts), 2)
    scored = [
        (left_id, right_id, jaccard(left, right))
        for (left_id, left), (right_id, right) in pairs
    ]
    duplicate_ids = {right_id for _, right_id, score in scored if score == 1}
    assert_rows(
        links.pairs(),
        [row for row in scored if row[2] >= 0.5 and not duplicate_ids & {*row[:2]}],
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).groups().isEmpty()


def test_stored_corpus_matches_brute_force(spark, small_shop):
    expected = expected_groups(
        read_table(spark, small_shop).select("doc_id", "text").collect()
    )
    assert any(n_links for _, n_links, _, _ in expected)
    assert_rows(queries.near_duplicate_texts(spark, small_shop), expected)
