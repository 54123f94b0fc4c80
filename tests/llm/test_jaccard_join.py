"""Test the similarity join against a brute-force all-pairs comparison on synthetic near-duplicate clusters."""

from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    prose,
)
from tests.support import values
from tickyard.llm import jaccard_join, signature_tree
from tickyard.llm.jaccard_join import (
    SHINGLES_PER_TREE,
    SimilarityConfig,
    drop_near_duplicates,
    compute_similarity_classes,
    compute_similarity_components,
)
from tickyard.llm.signature_tree import Level, build_shared_bitmaps, similar_pairs


def make_near_duplicate_rows() -> list[tuple]:
    """Build borderline near duplicates, a large cluster, a chain, a shared passage, exact duplicates and short texts."""
    texts = [
        apply_random_edits(prose(seed, 20 + 40 * seed), variant, 1 + seed * variant)
        for seed in range(12)
        for variant in range(5)
    ]
    texts += [
        apply_random_edits(prose(50, 120), variant, variant % 7)
        for variant in range(90)
    ]
    texts += [
        " ".join(prose(51, 400).split()[start : start + 150])
        for start in range(0, 200, 8)
    ]
    texts += [f"{prose(52, 90)} {prose(100 + seed, seed)}" for seed in range(40)]
    texts += [
        prose(53),
        prose(53).upper(),
        prose(53).replace(" ", "\n "),
        "a b",
        "A  b",
        "b a",
        "É",
        "é",
    ]
    return [
        *enumerate(reversed(texts)),
        *(row[:2] for row in EDGE_CASE_ROWS),
        (None, prose(53)),
        (3, prose(50, 120)),
    ]


def brute_force_similarity_classes(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return set(
            zip(*(words[start:] for start in range(min(similarity.width, len(words)))))
        )

    shingles = [get_shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= similarity.percent * len(shingles[a] | shingles[b]):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    min_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingle_set), *rest)
        for row, shingle_set, *rest in zip(rows, shingles, min_ids, degrees)
    ]


@pytest.mark.parametrize(
    ("similarity", "tree_shingles"),
    [
        (SimilarityConfig(4, 85), SHINGLES_PER_TREE),
        (SimilarityConfig(), 8192),
        (SimilarityConfig(1, 50), 20_000),
    ],
)
def test_similarity_classes_and_degrees_match_brute_force(
    spark, similarity, tree_shingles
):
    rows = make_near_duplicate_rows()
    actual = compute_similarity_classes(
        create_documents_df(spark, rows), similarity, tree_shingles
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        brute_force_similarity_classes(rows, similarity), key=str
    )


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(1, 50)])
def test_components_match_brute_force_with_many_trees_per_cell(spark, similarity):
    rows = make_near_duplicate_rows()
    actual = compute_similarity_components(
        create_documents_df(spark, rows), similarity, tree_shingles=1024
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(
        (row[:3] for row in brute_force_similarity_classes(rows, similarity)), key=str
    )


def test_connects_large_cluster_without_comparing_all_tree_pairs(spark, monkeypatch):
    num_docs = 400
    num_trees = 50
    traversals = spark.sparkContext.accumulator(0)

    def similar_pairs_spy(*args):
        traversals.add(1)
        return similar_pairs(*args)

    monkeypatch.setattr(jaccard_join, "similar_pairs", similar_pairs_spy)
    cluster_df = create_documents_df(
        spark, [(doc_id, f"{prose(1, 200)} copy{doc_id}") for doc_id in range(num_docs)]
    )
    assert (
        values(
            compute_similarity_components(
                cluster_df, tree_shingles=512 * num_docs // num_trees
            ),
            "component_id",
        )
        == [0] * num_docs
    )
    assert num_trees <= traversals.value <= 2 * num_trees


def test_deduplication_uses_inclusive_threshold_and_keeps_one_row_per_cluster(spark):
    words = [f"w{i}" for i in range(24)]
    full_text, at_threshold, below_threshold = (
        " ".join(words[:count]) for count in (24, 20, 16)
    )
    rows = [
        (5, full_text),
        (3, at_threshold),
        (4, below_threshold),
        (None, full_text),
        (7, None),
        (8, None),
        (9, "twice"),
        (9, "twice"),
    ]
    assert values(drop_near_duplicates(create_documents_df(spark, rows)), "doc_id") == [
        3,
        4,
        7,
        8,
        9,
    ]


def test_traversal_prunes_most_dissimilar_pairs(monkeypatch):
    num_sets = 512
    comparison_counts = []
    original_filter = signature_tree._promising

    def filter_spy(left, right, a, b, percent):
        comparison_counts.append(len(a))
        return original_filter(left, right, a, b, percent)

    monkeypatch.setattr(signature_tree, "_promising", filter_spy)
    tokens = np.tile(np.random.default_rng(0).permutation(num_sets // 2 * 30), 2)
    bitmaps = build_shared_bitmaps(num_sets, np.repeat(np.arange(num_sets), 30), tokens)
    leaves = Level.of_sets(
        np.full(num_sets, 30), bitmaps, np.zeros((num_sets, 1), np.uint64)
    )
    a, b = similar_pairs(leaves, np.arange(num_sets), None, 80)
    assert abs(a - b).tolist() == [num_sets // 2] * (num_sets // 2)
    assert sum(comparison_counts) < 10 * num_sets
