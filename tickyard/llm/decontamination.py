"""Benchmark decontamination: detect benchmark items in documents to keep test data out of the training set.

A word-level SimHash is computed for every item-sized window of every document. A multi-index over the item
fingerprints returns all candidates within a Hamming radius, which are then verified by exact weighted shingle overlap.
An edit can push all of an item's windows outside any radius, so some shingle-sized windows (anchors) are also indexed:
enough that any passage reaching the threshold contains at least one. Case and punctuation are ignored. Items are sent
to the executors in size-bounded blocks, so documents are never shuffled.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from tickyard.llm.documents import (
    doc_id,
    sanitize_text,
    with_keys_as_ids,
    anti_join_keys,
)
from tickyard.llm.simhash import HammingIndex, SlidingSimHash
from tickyard.llm.tasks import map_texts
from tickyard.llm.words import Words, concat_ranges, run_hashes
from tickyard.session import materialize_as_parquet
from tickyard.sources.tables import union_all

BLOCK_BYTES = 2 << 20
# Items of similar length share a window size. Sizes are odd to avoid ties in the SimHash majority vote.
_WINDOW_SIZES = (1, 3, 5, 7, 9, 11, 15, 19, 25, 31, 39, 49, 61, 77, 97, 121)
_WINDOWS_PER_ITEM = 5
_WORDS_PER_BATCH = 1 << 18
_MATCHES_SCHEMA = "doc_id long, item_id long, similarity double, start_word long, hamming_distance int"


@dataclass(frozen=True)
class MatchConfig:
    """Matching parameters. A passage matches an item if it contains at least ``threshold`` of its shingle weight.

    A shingle is ``width`` words, weighted by their length in bytes, so sequences of short, common words count less.
    Candidate passages are taken wherever a window is within ``radius`` bits of an item window or an anchor occurs.
    They are padded to allow for as many inserted words as the item has.
    """

    width: int = 5
    threshold: float = 0.8
    radius: int = 7


def _shingle_weights(word_lengths: np.ndarray, width: int) -> np.ndarray:
    return np.convolve(word_lengths, np.ones(width), "valid")


def _min_passage_length(weights: np.ndarray, width: int, threshold: float) -> int:
    """Return the minimum word count needed to reach the threshold, assuming the item's highest-weight shingles."""
    cumulative_fractions = np.cumsum(np.sort(weights)[::-1]) / weights.sum()
    return np.count_nonzero(cumulative_fractions[:-1] < threshold) + width


def _window_size(weights: np.ndarray, width: int, threshold: float) -> int:
    """Return the largest window size that fits in every text that can reach the threshold."""
    return _WINDOW_SIZES[
        bisect_right(_WINDOW_SIZES, _min_passage_length(weights, width, threshold)) - 1
    ]


def _anchors(weights: np.ndarray, threshold: float) -> np.ndarray:
    """Return the offsets of an item's highest-weight shingles, enough that the rest cannot reach the threshold."""
    order = np.argsort(-weights, kind="stable")
    remaining_fractions = (weights.sum() - np.cumsum(weights[order])) / weights.sum()
    return order[: np.count_nonzero(remaining_fractions >= threshold) + 1]


class _WindowSizeIndex:
    """Window index, anchor index and weighted shingles for the items that share a window size."""

    def __init__(
        self,
        words: Words,
        hashes: np.ndarray,
        items: list[int],
        size: int,
        width: int,
        config: MatchConfig,
    ):
        self.items = np.array(items)
        self._lengths = words.counts[items]
        self._size = size
        self._width = width
        windows, anchors, keys, weights = [], [], [], []
        for item_idx, item in enumerate(items):
            span = slice(*words.bounds[item : item + 2])
            weights.append(_shingle_weights(words.lengths[span], width))
            # Keep the stride small enough that the shortest truncated copy still contains a complete window.
            stride = (
                _min_passage_length(weights[-1], width, config.threshold) - size + 1
            )
            num_windows = max(
                _WINDOWS_PER_ITEM,
                2 * len(hashes[span]) // size,
                (len(hashes[span]) - size) // stride + 2,
            )
            starts = np.unique(
                np.linspace(0, len(hashes[span]) - size, num_windows).astype(np.int64)
            )
            simhash = SlidingSimHash(hashes[span])
            window_hashes = simhash.windows(size)
            shingle_hashes = simhash.windows(width)
            windows.append(
                (window_hashes[starts], np.full(len(starts), item_idx), starts)
            )
            offsets = _anchors(weights[-1], config.threshold)
            context_hashes = window_hashes[np.minimum(offsets, len(window_hashes) - 1)]
            anchors.append(
                (
                    shingle_hashes[offsets],
                    np.full(len(offsets), item_idx),
                    offsets,
                    context_hashes,
                )
            )
            keys.append(run_hashes(hashes[span], width) + np.uint64(item_idx))
        fingerprints, self._owners, self._offsets = map(np.concatenate, zip(*windows))
        self._index = HammingIndex(fingerprints, config.radius)
        fingerprints, *self._anchors = map(np.concatenate, zip(*anchors))
        self._anchor_index = HammingIndex(fingerprints, 0)
        self._totals = np.array([item_weights.sum() for item_weights in weights])
        self._keys, first_idx, self._counts = np.unique(
            np.concatenate(keys), return_index=True, return_counts=True
        )
        self._weights = np.concatenate(weights)[first_idx]

    def _near_windows(
        self, bounds: np.ndarray, hash_windows: Callable[[int], np.ndarray]
    ) -> np.ndarray:
        """Return text index, item index, implied item start and distance for each window match within the radius."""
        position, entry, distance = self._index.within_radius(hash_windows(self._size))
        text_idx = np.searchsorted(bounds, position, side="right") - 1
        candidates = np.array(
            [text_idx, self._owners[entry], position - self._offsets[entry], distance]
        )
        return candidates[:, position + self._size <= bounds[text_idx + 1]]

    def _anchored_windows(
        self, bounds: np.ndarray, hash_windows: Callable[[int], np.ndarray]
    ) -> np.ndarray:
        """Return the same fields as ``_near_windows`` for the window around each anchor, regardless of distance."""
        position, entry, _ = self._anchor_index.within_radius(hash_windows(self._width))
        text_idx = np.searchsorted(bounds, position, side="right") - 1
        in_bounds = (position + self._width <= bounds[text_idx + 1]) & (
            bounds[text_idx] + self._size <= bounds[text_idx + 1]
        )
        item_idx, offset, context_hashes = (
            column[entry[in_bounds]] for column in self._anchors
        )
        text_idx = text_idx[in_bounds]
        start = position[in_bounds] - offset
        window = start + np.minimum(offset, self._lengths[item_idx] - self._size)
        window = np.clip(window, bounds[text_idx], bounds[text_idx + 1] - self._size)
        return np.array(
            [
                text_idx,
                item_idx,
                start,
                np.bitwise_count(hash_windows(self._size)[window] ^ context_hashes),
            ]
        )

    def passages(
        self,
        words: Words,
        hashes: np.ndarray,
        hash_windows: Callable[[int], np.ndarray],
    ) -> tuple:
        """Score window and anchor candidates, returning text index, item, similarity, start word and distance."""
        candidates = np.hstack(
            [
                self._near_windows(words.bounds, hash_windows),
                self._anchored_windows(words.bounds, hash_windows),
            ]
        )
        candidates = candidates[:, np.lexsort(candidates[::-1])]
        text_idx, item_idx, start, distance = candidates[
            :, np.diff(candidates[:3], prepend=-1).any(axis=0)
        ]
        insertion_padding = self._lengths[item_idx]
        passage_starts = np.maximum(start - insertion_padding, words.bounds[text_idx])
        lengths = (
            np.minimum(
                start + self._lengths[item_idx] + insertion_padding,
                words.bounds[text_idx + 1],
            )
            - passage_starts
        )
        batches = np.array_split(
            np.arange(len(passage_starts)), lengths.sum() // _WORDS_PER_BATCH + 1
        )
        overlaps = (
            self._overlaps(
                hashes, item_idx[batch], passage_starts[batch], lengths[batch]
            )
            for batch in batches
        )
        similarity, first_match = map(np.concatenate, zip(*overlaps))
        return (
            text_idx,
            self.items[item_idx],
            similarity,
            first_match - words.bounds[text_idx],
            distance,
        )

    def _overlaps(
        self,
        hashes: np.ndarray,
        item_idx: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple:
        """Return the fraction of each item's weight found in its passage and the start of the first matching shingle.

        Each shingle's count is capped at its count in the item.
        """
        positions = concat_ranges(starts, lengths)
        shingles = run_hashes(hashes[positions], self._width)
        word_to_passage = np.repeat(np.arange(len(starts)), lengths)
        passage_idx = word_to_passage[: len(shingles)]
        keys = shingles + item_idx[passage_idx].astype(np.uint64)
        key_idx = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        is_match = (self._keys[key_idx] == keys) & (
            passage_idx == word_to_passage[self._width - 1 :]
        )
        first_match = starts + lengths
        np.minimum.at(
            first_match, passage_idx[is_match], positions[: len(shingles)][is_match]
        )
        pairs, counts = np.unique(
            passage_idx[is_match] * len(self._keys) + key_idx[is_match],
            return_counts=True,
        )
        passage_idx, key_idx = np.divmod(pairs, len(self._keys))
        weights = np.minimum(counts, self._counts[key_idx]) * self._weights[key_idx]
        return (
            np.bincount(passage_idx, weights, len(starts)) / self._totals[item_idx],
            first_match,
        )


class ItemIndex:
    """Index over one block of benchmark items, grouped by window size."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        words = Words.folded(items["text"].combine_chunks())
        self._threshold = config.threshold
        self._ids = items["item_id"].combine_chunks()
        hashes = words.hashes()
        items_by_size = defaultdict(list)
        for item, span in enumerate(words.spans()):
            if width := min(config.width, span.stop - span.start):
                size = _window_size(
                    _shingle_weights(words.lengths[span], width),
                    width,
                    config.threshold,
                )
                items_by_size[size, width].append(item)
        self._classes = [
            _WindowSizeIndex(words, hashes, group, *sizes, config)
            for sizes, group in items_by_size.items()
        ]

    def matches(self, batch: pa.RecordBatch) -> list:
        """Return the best passage for each matching (document, item) pair, as a list of columns."""
        if not self._classes:
            return [[]] * 5
        words = Words.folded(batch["text"])
        hashes = words.hashes()
        hash_windows = cache(SlidingSimHash(hashes).windows)
        candidates = (
            index.passages(words, hashes, hash_windows) for index in self._classes
        )
        text_idx, item, similarity, start, distance = map(
            np.concatenate, zip(*candidates)
        )
        ranking = np.lexsort((start, distance, -similarity))
        ranking = ranking[similarity[ranking] >= self._threshold]
        best = ranking[
            np.unique((text_idx * len(self._ids) + item)[ranking], return_index=True)[1]
        ]
        ids = batch["doc_id"].take(text_idx[best]), self._ids.take(item[best])
        return [*ids, similarity[best], start[best], distance[best].astype(np.int32)]


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    ``similarity`` is the fraction of the item's shingle weight in the best passage, whose first matching shingle is at
    ``start_word``. Ties are broken by smallest Hamming distance, then earliest position. Items shorter than a shingle
    must match in full. Null texts and texts without words never match, null ids are passed through, and duplicate rows
    are each reported. The documents are scanned once per ``block_bytes`` of items.
    """
    texts_df = docs_df.select(doc_id(), sanitize_text())
    items_df = items_df.select(col("item_id").cast("long"), sanitize_text())
    num_blocks = (
        items_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1

    def find_block_matches(block_id: int) -> DataFrame:
        block_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        return materialize_as_parquet(
            map_texts(
                texts_df, ItemIndex(block_df.toArrow(), config).matches, _MATCHES_SCHEMA
            ),
            "leaks",
        )

    return union_all(map(find_block_matches, range(num_blocks)))


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns.

    Rows that share an id are all dropped if any of them is contaminated. Rows with a null id are keyed by their text.
    """
    return anti_join_keys(
        docs_df,
        find_contamination(with_keys_as_ids(docs_df), items_df, config).select(
            "doc_id"
        ),
    )
