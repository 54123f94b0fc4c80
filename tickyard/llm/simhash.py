"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius."""

import numpy as np

from tickyard.llm.words import concat_ranges

_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
_LANES = np.arange(8, dtype=np.uint64)[:, None]
_NUM_BLOCKS = 4
_BLOCK_VALUES = np.arange(1 << 16, dtype=np.uint16)


class SlidingSimHash:
    """Computes the 64-bit SimHash of every window of feature hashes, at a cost independent of the window size.

    The prefix sum for each of the 64 bits is stored in one byte, packed eight to a machine word. Carries between
    bytes cancel when two prefix sums are subtracted, so windows may have up to 255 features.
    """

    def __init__(self, hashes: np.ndarray):
        self._running = np.cumulative_sum(
            (hashes >> _LANES) & _BYTE_LSB_MASK, axis=1, include_initial=True
        )

    def windows(self, size: int) -> np.ndarray:
        """Return a fingerprint per window of ``size`` features: the bits set in more than half of them."""
        votes = self._running[:, size:] - self._running[:, :-size]
        votes += _BYTE_LSB_MASK * np.uint64(127 - size // 2)
        votes &= _BYTE_LSB_MASK * np.uint64(128)
        votes >>= _LANES
        return np.bitwise_or.reduce(votes, axis=0)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012) over four 16-bit blocks.

    If two fingerprints differ in at most ``radius`` bits, then some block ``k`` differs in at most
    ``(radius - k) // 4``. Each block's table indexes a fingerprint under every value within that distance, so
    there are no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for block, values in enumerate(_split_blocks(fingerprints)[: radius + 1]):
            flip_masks = _BLOCK_VALUES[
                np.bitwise_count(_BLOCK_VALUES) <= (radius - block) // _NUM_BLOCKS
            ]
            buckets = (values[:, None] ^ flip_masks).ravel()
            counts = np.bincount(buckets, minlength=len(_BLOCK_VALUES))
            entries = (np.argsort(buckets, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (
                    counts > 0,
                    np.cumulative_sum(counts, dtype=np.int32, include_initial=True),
                    entries,
                )
            )

    def within_radius(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, fingerprint index and Hamming distance of each distinct pair within the radius."""
        matches = []
        for values, (is_occupied, offsets, entries) in zip(
            _split_blocks(queries), self._tables
        ):
            hit_idx = np.flatnonzero(is_occupied.take(values))
            buckets = values[hit_idx].astype(np.intp)
            counts = offsets[buckets + 1] - offsets[buckets]
            query_idx = np.repeat(hit_idx, counts)
            entry_idx = entries[concat_ranges(offsets[buckets], counts)]
            is_match = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
                <= self._radius
            )
            matches.append(
                query_idx[is_match] * len(self._fingerprints) + entry_idx[is_match]
            )
        query_idx, entry_idx = np.divmod(
            np.unique(np.concatenate(matches)), len(self._fingerprints)
        )
        return (
            query_idx,
            entry_idx,
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx]),
        )


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints).view(np.uint16).reshape(-1, _NUM_BLOCKS).T
