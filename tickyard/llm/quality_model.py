"""A quality classifier based on random-indexing word vectors (Kanerva, Kristoferson and Holst, 2000).

Each word has a sparse random index vector, and its word vector is the sum of its neighbours' index vectors over the
whole corpus. Documents are embedded by mean pooling their word vectors. Mean pooling does not capture repetition, so
a few repetition metrics are appended. A two-layer network maps these features to a calibrated probability.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickyard.llm.documents import (
    doc_id,
    deduplicate_labels,
    sample_training_data,
    sanitize_text,
)
from tickyard.llm.learning import Network
from tickyard.llm.tasks import (
    flatten_lists,
    build_list_array,
    map_batches,
    map_texts,
    slice_text_batches,
)
from tickyard.llm.words import Words, distinct, run_hashes

VECTOR_ROWS = 1 << 20
_WORDS_PER_BATCH = 1 << 21
_CHUNK_ROWS = 2048
_MIN_WORD_COUNT = 10
_INDEX_NONZEROS = 4
_NUM_REPETITION_METRICS = 4
# Byte classes used to compute word shapes. All remaining bytes, including non-ASCII, form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    string.punctuation,
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (index for index, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars),
            _NUM_BYTE_CLASSES - 1,
        )
        for byte in range(256)
    ]
)
_NUM_LENGTH_CLASSES = 4
_NUM_WORD_SHAPES = _NUM_BYTE_CLASSES**3 * _NUM_LENGTH_CLASSES


@dataclass(frozen=True)
class Vocabulary:
    """A word-to-id mapping. Frequent words get one of ``rows`` ids; rare words fall back to their word shape's id."""

    frequent: np.ndarray
    rows: int

    def __len__(self) -> int:
        return _NUM_WORD_SHAPES + min(len(self.frequent), self.rows)

    def of(self, words: Words) -> np.ndarray:
        shapes = np.minimum(words.lengths // 4, _NUM_LENGTH_CLASSES - 1)
        for offset in (0, words.lengths // 3, words.lengths - 1):
            shapes = (
                shapes * _NUM_BYTE_CLASSES
                + _BYTE_TO_CLASS[words.data[words.starts + offset]]
            )
        if not len(self.frequent):
            return shapes
        hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        index = np.searchsorted(self.frequent[:-1], hashes)
        return np.maximum(
            np.where(
                self.frequent[index] == hashes, _NUM_WORD_SHAPES + index % self.rows, 0
            )[inverse],
            shapes,
        )


@dataclass(frozen=True)
class WordVectors:
    """An int8 vector per vocabulary entry. ``scales`` normalises each to unit length, unless it had no neighbours."""

    entries: Vocabulary
    vectors: np.ndarray
    scales: np.ndarray

    @property
    def width(self) -> int:
        return self.vectors.shape[1] + _NUM_REPETITION_METRICS

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return a row of ``width`` features per text, or zeros for a text without words."""
        words = Words.between_spaces(texts)
        hashes = words.hashes()
        word_ids = self.entries.of(words)
        trigrams = run_hashes(hashes, 3)
        features = np.zeros((len(texts), self.width))
        for row, span in zip(features, words.spans()):
            if num_words := span.stop - span.start:
                doc_hashes = hashes[span]
                doc_trigrams = trigrams[span][: max(num_words - 2, 0)]
                scaled = (
                    self.vectors.take(word_ids[span], axis=0)
                    * self.scales[word_ids[span], None]
                )
                row[:-_NUM_REPETITION_METRICS] = scaled.sum(axis=0) / num_words
                row[-_NUM_REPETITION_METRICS:] = (
                    np.log(num_words),
                    1 - len(distinct(doc_hashes)) / num_words,
                    (len(doc_trigrams) - len(distinct(doc_trigrams))) / num_words,
                    np.count_nonzero(doc_hashes[1:] == doc_hashes[:-1]) / num_words,
                )
        return features


def _build_vocabulary(texts: DataFrame, max_rows: int) -> Vocabulary:
    def count_hashes(hashes: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(hashes), return_counts=True)
        return pa.record_batch({"word": words.view(np.int64), "times": counts})

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_text_batches(batches):
            buffer.append(Words.between_spaces(batch["text"]).hashes())
            if sum(map(len, buffer)) >= _WORDS_PER_BATCH:
                yield count_hashes(buffer)
                buffer = []
        if buffer:
            yield count_hashes(buffer)

    counts = (
        map_batches(texts, count_words, "word long, times long")
        .groupBy("word")
        .agg(F.sum("times").alias("times"))
    )
    frequent = counts.filter(col("times") >= _MIN_WORD_COUNT).select("word").toArrow()
    return Vocabulary(np.sort(frequent["word"].to_numpy().view(np.uint64)), max_rows)


def learn_word_vectors(
    docs: DataFrame, dimensions: int = 64, vocabulary: int = VECTOR_ROWS, seed: int = 0
) -> WordVectors:
    """Learn word vectors from all texts, using separate index vectors for left and right neighbours.

    Each word form with at least ten occurrences gets a vector. If more than ``vocabulary`` forms qualify, they share
    that many vectors.
    """
    texts = docs.select(sanitize_text())
    word_index = _build_vocabulary(texts, vocabulary)
    rng = np.random.default_rng(seed)
    nonzero_dims = rng.integers(dimensions, size=(2, _INDEX_NONZEROS, len(word_index)))

    def accumulate_context(table: np.ndarray, batch: pa.Array) -> None:
        words = Words.between_spaces(batch)
        word_ids = word_index.of(words)
        same_doc = np.diff(words.owners()) == 0
        left = word_ids[:-1][same_doc]
        right = word_ids[1:][same_doc]
        for side_dims, row_offsets, neighbours in zip(
            nonzero_dims, (right * dimensions, left * dimensions), (left, right)
        ):
            for i, dims in enumerate(side_dims):
                np.add.at(table, row_offsets + dims[neighbours], np.int32((-1) ** i))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = np.zeros(len(word_index) * dimensions, np.int32)
        chunk_size = _CHUNK_ROWS * dimensions
        for batch in slice_text_batches(batches):
            accumulate_context(table, batch["text"])
        for chunk_id, start in enumerate(range(0, len(table), chunk_size)):
            # Nearly all sums fit in int8. The few that overflow are sent separately as indices and residuals.
            chunk = table[start : start + chunk_size]
            low_bytes = chunk.astype(np.int8)
            overflow_idx = np.flatnonzero(chunk != low_bytes)
            residuals = np.array(
                [overflow_idx, chunk[overflow_idx] - low_bytes[overflow_idx]], np.int32
            ).tobytes()
            yield pa.record_batch(
                {
                    "slab": [chunk_id],
                    "low": [zstandard.compress(low_bytes, 1)],
                    "rest": [residuals],
                }
            )

    def merge_and_quantise(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.int64(0)
        for row in (row for batch in batches for row in batch.to_pylist()):
            overflow_idx, residuals = np.frombuffer(row["rest"], np.int32).reshape(
                2, -1
            )
            sums += np.frombuffer(zstandard.decompress(row["low"]), np.int8)
            sums[overflow_idx] += residuals
        sums = sums.reshape(-1, dimensions)
        quantised = np.rint(
            127 * sums / np.maximum(np.abs(sums).max(axis=1, keepdims=True), 1)
        ).astype(np.int8)
        yield pa.record_batch({"slab": [row["slab"]], "cells": [quantised.tobytes()]})

    partial_sums = map_batches(
        texts, compute_partial_sums, "slab long, low binary, rest binary"
    )
    chunks = (
        partial_sums.groupBy("slab")
        .applyInArrow(merge_and_quantise, "slab long, cells binary")
        .toArrow()
        .sort_by("slab")
    )
    vectors = np.frombuffer(b"".join(chunks["cells"].to_pylist()), np.int8).reshape(
        -1, dimensions
    )
    if not len(vectors):
        vectors = np.zeros((len(word_index), dimensions), np.int8)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float32))
    return WordVectors(word_index, vectors, 1 / np.maximum(norms, 1))


@dataclass(frozen=True)
class QualityModel:
    """A document quality classifier consisting of word vectors and a neural network."""

    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled_rows: int = 30_000,
        hidden: int = 32,
        seed: int = 0,
        vocabulary: int = VECTOR_ROWS,
    ) -> "QualityModel":
        """Train word vectors on all documents and the network on at most ``max_labelled_rows`` labelled documents.

        ``labels`` has ``doc_id`` and ``label`` (1 = good). Null labels and labels for unknown ids are ignored. With
        no labels, every score is 0.5. ``vocabulary`` limits memory usage, as in ``learn_word_vectors``.
        """
        vectors = learn_word_vectors(docs, vocabulary=vocabulary, seed=seed)

        def extract_features(batch: pa.RecordBatch):
            pooled = vectors.pooled(batch["text"])
            return (
                batch["doc_id"],
                batch["label"],
                build_list_array(pooled.ravel(), np.full(len(batch), vectors.width)),
            )

        sample = sample_training_data(
            docs, deduplicate_labels(labels), max_labelled_rows, seed
        )
        rows = (
            map_texts(
                sample,
                extract_features,
                "doc_id long, label int, features array<double>",
            )
            .toArrow()
            .sort_by("doc_id")
        )
        features = flatten_lists(rows["features"])[1].reshape(-1, vectors.width)
        return cls(
            vectors, Network.fit(features, rows["label"].to_numpy(), hidden, seed)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` per input row: the probability of label 1, based only on the full text.

        Null texts and texts without words all get the same score. Null and duplicate ids are preserved.
        """
        vectors, network = self.vectors, self.network

        def score_batch(batch: pa.RecordBatch):
            return batch["doc_id"], network.probabilities(vectors.pooled(batch["text"]))

        return map_texts(
            docs.select(doc_id(), sanitize_text()),
            score_batch,
            "doc_id long, score double",
        )
