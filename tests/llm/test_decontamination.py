"""Test SimHash and the Hamming index against brute force, and benchmark contamination detection on synthetic data."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, prose
from tests.support import values
from tickyard.llm.decontamination import drop_contaminated, find_contamination
from tickyard.llm.simhash import HammingIndex, SlidingSimHash

BENCHMARK_ITEMS = {
    length: prose(length, length, "bb") for length in (3, 8, 14, 23, 40, 59, 130, 700)
}


@pytest.fixture
def items(spark):
    return create_documents_df(
        spark, [*BENCHMARK_ITEMS.items(), (1, None), (2, "?!")]
    ).withColumnRenamed("doc_id", "item_id")


def around(passage: str, before: int = 30, after: int = 30) -> str:
    return f"{prose(1, before)} {passage} {prose(2, after)}"


def compute_containment(item_words: list[str], doc_words: list[str]) -> float:
    item_ngrams, doc_ngrams = (
        Counter(zip(*(words[start:] for start in range(5))))
        for words in (item_words, doc_words)
    )
    shared_bytes, total_bytes = (
        sum(len("".join(ngram).encode()) for ngram in counts.elements())
        for counts in (item_ngrams & doc_ngrams, item_ngrams)
    )
    return shared_bytes / total_bytes


@pytest.mark.parametrize("size", [1, 2, 15, 121, 255])
def test_window_simhash_is_bitwise_majority_of_feature_hashes(size):
    hashes = np.random.default_rng(0).integers(2**64, size=900, dtype=np.uint64)
    hashes[300:600] = 2**64 - 1
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    majority_bits = (
        np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
        > size / 2
    )
    expected = (
        np.packbits(majority_bits, axis=1, bitorder="little").view(np.uint64).ravel()
    )
    assert np.array_equal(SlidingSimHash(hashes).windows(size), expected)


@pytest.mark.parametrize("radius", [0, 2, 7, 9])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=200, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, rng.integers(12), replace=False))
        for _ in range(3000)
    ]
    queries = rng.choice(fingerprints, len(flip_masks)) ^ np.array(
        flip_masks, np.uint64
    )
    query_idx, entry_idx, _ = HammingIndex(fingerprints, radius).within_radius(queries)
    assert np.array_equal(
        [query_idx, entry_idx],
        np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius),
    )


@pytest.mark.parametrize("block_bytes", [10**6, 3000])
def test_detects_exact_matches_at_any_position(spark, items, block_bytes):
    paddings = [(0, 0), (0, 50), (50, 0), (60_000, 7)]
    cases = [
        (item_id, before, after)
        for item_id in BENCHMARK_ITEMS
        for before, after in paddings
    ]
    rows = [
        (doc_id, around(BENCHMARK_ITEMS[item_id], *padding))
        for doc_id, (item_id, *padding) in enumerate(cases)
    ]
    clean_rows = [(1000 + seed, prose(1000 + seed, 300)) for seed in range(50)]
    matches_df = find_contamination(
        create_documents_df(spark, rows + clean_rows + EDGE_CASE_ROWS),
        items,
        block_bytes=block_bytes,
    )
    expected = [
        (doc_id, item_id, 1.0, 0) for doc_id, (item_id, _, _) in enumerate(cases)
    ]
    assert (
        values(matches_df, "doc_id", "item_id", "similarity", "hamming_distance")
        == expected
    )
    assert values(matches_df, "doc_id", "start_word") == [
        (doc_id, case[1]) for doc_id, case in enumerate(cases)
    ]


def test_detects_reformatted_and_lightly_edited_items_but_not_fragments_or_reordered_words(
    spark, items
):
    words = BENCHMARK_ITEMS[59].replace(".", "").split()
    edited_words = [*words[:30], "other", *words[31:]]
    passages = [
        ",\n".join(words).upper(),
        " ".join(edited_words),
        " ".join(words[:20]),
        " ".join(words[::-1]),
    ]
    rows = [
        *enumerate(map(around, passages)),
        (4, " ".join(words[:30])),
        (5, " ".join(words[30:])),
    ]

    shingles, edited_shingles = (
        list(zip(*(text[start:] for start in range(5))))
        for text in (words, edited_words)
    )
    weights = {shingle: len("".join(shingle)) for shingle in shingles}
    containment = sum(
        weights[shingle] for shingle in edited_shingles if shingle in weights
    ) / sum(weights.values())
    assert values(
        find_contamination(create_documents_df(spark, rows), items),
        "doc_id",
        "similarity",
    ) == [(0, 1.0), (1, containment)]


def test_only_contaminated_documents_are_dropped(spark, items):
    clean_df = create_documents_df(spark, EDGE_CASE_ROWS)
    docs = create_documents_df(
        spark,
        [
            (1, around(BENCHMARK_ITEMS[14])),
            (None, around(BENCHMARK_ITEMS[40])),
            *EDGE_CASE_ROWS,
        ],
    )
    assert values(drop_contaminated(docs, items), *docs.columns) == values(
        clean_df, *docs.columns
    )
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_detects_standalone_truncated_items_at_or_above_threshold(spark, items):
    cases = []
    for item_id in (14, 23, 40, 59, 130):
        words = BENCHMARK_ITEMS[item_id].replace(".", "").split()
        spans = [
            words[start : item_id - end]
            for start in range(item_id // 4)
            for end in range(item_id // 4)
        ]
        cases += [
            (" ".join(span), item_id, compute_containment(words, span))
            for span in spans
        ]
    matches_df = find_contamination(
        create_documents_df(
            spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
        ),
        items,
    )
    expected = [
        (doc_id, item_id, score)
        for doc_id, (_, item_id, score) in enumerate(cases)
        if score >= 0.8
    ]
    assert values(matches_df, "doc_id", "item_id", "similarity") == expected


@pytest.mark.parametrize("margin", [0, 30])
def test_detects_items_with_inserted_replaced_or_deleted_phrases(spark, items, margin):
    cases = []
    for item_id in (23, 40, 59, 130):
        words = BENCHMARK_ITEMS[item_id].replace(".", "").split()
        for pos in range(1, item_id, 2):
            # Synthetic edits, given as word counts.
            for num_inserted, num_deleted in (
                (4, 0),
                (6, 0),
                (item_id, 0),
                (5, 5),
                (0, 4),
            ):
                edited = [
                    *words[:pos],
                    *prose(pos, num_inserted).split(),
                    *words[pos + num_deleted :],
                ]
                cases.append(
                    (
                        around(" ".join(edited), margin, margin),
                        item_id,
                        compute_containment(words, edited),
                    )
                )
    matches_df = find_contamination(
        create_documents_df(
            spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)]
        ),
        items,
    )
    expected = [
        (doc_id, item_id, score)
        for doc_id, (_, item_id, score) in enumerate(cases)
        if score >= 0.8
    ]
    assert values(matches_df, "doc_id", "item_id", "similarity") == expected
