"""Jaccard similarity join over a bounded number of sets, using dual traversal of signature trees."""

from dataclasses import dataclass

import numpy as np

_WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class Level:
    """The nodes at one depth of a binary tree; node ``i`` has children ``2i`` and ``2i + 1``.

    Each node summarises the sets in its subtree: ``tokens`` is the OR of their token bitmaps, ``smallest`` is the
    minimum set size, ``largest`` is the maximum number of shared tokens in any one set, and ``met`` is the AND of
    the bitmaps that record where the sets have already been compared.
    """

    tokens: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    met: np.ndarray

    @classmethod
    def of_sets(
        cls, sizes: np.ndarray, tokens: np.ndarray, compared: np.ndarray
    ) -> "Level":
        """Build the leaf level, with one node per set."""
        return cls(
            tokens,
            sizes,
            np.bitwise_count(tokens).sum(axis=1, dtype=np.int64),
            compared,
        )

    def __len__(self) -> int:
        return len(self.smallest)

    def take(self, indices: np.ndarray) -> "Level":
        return Level(
            self.tokens[indices],
            self.smallest[indices],
            self.largest[indices],
            self.met[indices],
        )

    def parents(self) -> "Level":
        left_idx = np.arange(0, len(self), 2)
        left = self.take(left_idx)
        right = self.take(np.minimum(left_idx + 1, len(self) - 1))
        min_size = np.minimum(left.smallest, right.smallest)
        max_shared = np.maximum(left.largest, right.largest)
        return Level(
            left.tokens | right.tokens, min_size, max_shared, left.met & right.met
        )


def build_shared_bitmaps(
    num_sets: int, set_ids: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Build one bitmap per set, with a bit for each value that occurs in at least two sets."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts[inverse] > 1
    bits = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
    width = np.count_nonzero(counts > 1) // 64 + 1
    bitmaps = np.zeros(num_sets * width, np.uint64)
    np.add.at(
        bitmaps,
        set_ids[is_shared] * width + (bits >> 6),
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    return bitmaps.reshape(num_sets, width)


def similar_pairs(
    leaves: Level, left: np.ndarray, right: np.ndarray | None, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of ``left`` and ``right`` leaves with a Jaccard similarity of at least ``percent`` percent.

    Previously compared pairs are skipped. If ``right`` is None, ``left`` is self-joined. Both trees are traversed
    together, and a node pair is pruned as soon as the upper bound on its overlap is too small. The bound is exact
    at the leaves.
    """
    is_self_join = right is None
    left = _sort_by_minhash(leaves, left)
    right = left if is_self_join else _sort_by_minhash(leaves, right)
    height = max(len(left), len(right)).bit_length()
    left_tree = _build_tree(leaves.take(left), height)
    right_tree = left_tree if is_self_join else _build_tree(leaves.take(right), height)
    a = b = np.zeros(1, np.int64)
    for first, second in zip(left_tree, right_tree):
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        is_valid = (
            (a < len(first)) & (b < len(second)) & ((a <= b) | (not is_self_join))
        )
        a, b = _promising(first, second, a[is_valid], b[is_valid], percent)
    is_distinct = left[a] != right[b]
    return left[a][is_distinct], right[b][is_distinct]


def _sort_by_minhash(leaves: Level, set_ids: np.ndarray) -> np.ndarray:
    """Sort sets by their lowest set bit. This acts as a MinHash, so similar sets tend to share a subtree."""
    word_idx = (leaves.tokens[set_ids] != 0).argmax(axis=1)
    bits = leaves.tokens[set_ids, word_idx]
    return set_ids[np.lexsort((leaves.smallest[set_ids], bits & -bits, word_idx))]


def _build_tree(leaves: Level, height: int) -> list[Level]:
    levels = [leaves]
    for _ in range(height):
        levels.append(levels[-1].parents())
    return levels[::-1]


def _promising(first: Level, second: Level, a: np.ndarray, b: np.ndarray, percent: int):
    def meets_threshold(overlap: np.ndarray) -> np.ndarray:
        min_union = (
            np.maximum(first.smallest[a], overlap)
            + np.maximum(second.smallest[b], overlap)
            - overlap
        )
        return 100 * overlap >= percent * min_union

    size_bound = np.minimum(first.largest[a], second.largest[b])
    mask = meets_threshold(size_bound) & (
        _count_common_bits(first.met, second.met, a, b) == 0
    )
    a, b = a[mask], b[mask]
    mask = meets_threshold(
        np.minimum(
            size_bound[mask], _count_common_bits(first.tokens, second.tokens, a, b)
        )
    )
    return a[mask], b[mask]


def _count_common_bits(
    first: np.ndarray, second: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    counts = np.empty(len(a), np.int64)
    batch_size = max(_WORDS_PER_BATCH // first.shape[1], 1)
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        counts[batch] = np.bitwise_count(first[a[batch]] & second[b[batch]]).sum(axis=1)
    return counts


def label_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component, given edges ``(a[i], b[i])``."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots
