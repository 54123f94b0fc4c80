"""Vectorised tokenization and 64-bit hashing of words and shingles, for batches of texts within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# UTF-8 lead byte, second-byte range and byte length of Latin-1 symbols, general punctuation and CJK punctuation.
_MULTIBYTE_PUNCTUATION = (
    (0xC2, 0x80, 0xBF, 2),
    (0xE2, 0x80, 0x81, 3),
    (0xE3, 0x80, 0x80, 3),
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def distinct(values: np.ndarray, max_count: int = 1) -> np.ndarray:
    """Sort the values, keeping at most ``max_count`` copies of each. Faster than ``np.unique`` for integers."""
    sorted_values = np.sort(values)
    mask = np.ones(len(sorted_values), bool)
    mask[max_count:] = sorted_values[max_count:] != sorted_values[:-max_count]
    return sorted_values[mask]


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every shingle of ``width`` consecutive words."""
    num_shingles = max(len(hashes) - width + 1, 0)
    shingle_hashes = hashes[:num_shingles].copy()
    for offset in range(1, width):
        shingle_hashes *= _GOLDEN_RATIO
        shingle_hashes += hashes[offset : offset + num_shingles]
    return mix64(shingle_hashes)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, preserving case and punctuation."""
        data, offsets = _concat_text_bytes(texts)
        return cls._of_runs(data, offsets, (data != 0x20) & (data - np.uint8(0x09) > 4))

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Case-fold texts and split them on whitespace and punctuation."""
        data, offsets = _concat_text_bytes(
            pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        )
        in_word = (
            (data - np.uint8(ord("a")) < 26)
            | (data - np.uint8(ord("0")) < 10)
            | (data >= 0x80)
        )
        for lead_byte, low, high, length in _MULTIBYTE_PUNCTUATION:
            positions = np.flatnonzero(data == lead_byte)
            positions = positions[
                (data[positions + 1] >= low) & (data[positions + 1] <= high)
            ]
            in_word[positions[:, None] + np.arange(length)] = False
        return cls._of_runs(data, offsets, in_word)

    @classmethod
    def _of_runs(
        cls, data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[::2].copy()
        return cls(
            data, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the text index of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Hash each whole word."""
        hashes = self.stems(8)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        num_chunks = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, num_chunks)
        offsets = 8 * concat_ranges(np.ones_like(num_chunks), num_chunks)
        chunks = self._load(
            self.starts[word_idx] + offsets,
            np.minimum(self.lengths[word_idx] - offsets, 8),
        )
        np.add.at(
            hashes, word_idx, mix64(chunks + offsets.astype(np.uint64) * _GOLDEN_RATIO)
        )
        return mix64(hashes + self.lengths.astype(np.uint64))

    def stems(self, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes (at most 8) of each word."""
        return mix64(self._load(self.starts, np.minimum(self.lengths, size)))

    def spans(self) -> Iterator[slice]:
        """Return the slice of word indices for each text."""
        bounds = self.bounds.tolist()
        return map(slice, bounds, bounds[1:])

    def spelled(self) -> list[bytes]:
        """Rebuild each text from its words, with a single space after each word."""
        word_bytes = self.data[concat_ranges(self.starts, self.lengths + 1)]
        ends = np.cumsum(self.lengths + 1)
        word_bytes[ends - 1] = 0x20
        offsets = np.concatenate([[0], ends])[self.bounds].tolist()
        return [
            word_bytes[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
        ]

    def _load(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[positions] & _LOW_BYTE_MASKS[sizes]


def _concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one space-separated byte buffer, padded for 8-byte loads, and their offsets."""
    parts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    offsets = np.cumsum([0, *(len(part) + 1 for part in parts)])
    return np.frombuffer(b" ".join([*parts, b" " * 8]), np.uint8), offsets
