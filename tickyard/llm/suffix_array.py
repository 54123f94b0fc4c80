"""Find long token n-grams shared by multiple pages, using a suffix array."""

import numpy as np

from tickyard.llm.words import distinct


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` tokens using prefix doubling; return their offsets and dense ranks.

    Suffixes with the same first ``depth`` tokens share a rank. Sorting on longer prefixes would find no further
    repeats of that length.
    """
    order, sorted_ranks = _sort_and_rank(tokens)
    prefix_length = 1
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[order] = sorted_ranks + 1
        order, sorted_ranks = _sort_and_rank(
            ranks[:-step] * (len(tokens) + 1) + ranks[step:]
        )
        prefix_length += step
    return order, sorted_ranks


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    ordered = keys[order]
    return (
        order,
        np.cumulative_sum(
            ordered[1:] != ordered[:-1], dtype=np.int64, include_initial=True
        )[: len(keys)],
    )


def count_pages_sharing_ngrams(
    tokens: np.ndarray, page_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return, for each token, the maximum number of distinct pages that share an n-gram covering it."""
    order, ranks = build_suffix_array(tokens, ngram_size)
    num_pages = page_ids.max(initial=0) + 1
    ngram_counts = np.empty(len(tokens), np.int64)
    ngram_counts[order] = np.bincount(
        distinct(ranks * num_pages + page_ids[order]) // num_pages
    )[ranks]
    return max_covering_counts(ngram_counts, ngram_size)


def max_covering_counts(ngram_counts: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the maximum count among the n-grams covering each token, given counts indexed by n-gram start."""
    max_counts = ngram_counts.copy()
    for offset in range(1, ngram_size):
        np.maximum(max_counts[offset:], ngram_counts[:-offset], out=max_counts[offset:])
    return max_counts
