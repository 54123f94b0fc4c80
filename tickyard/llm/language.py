"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from sample text. A text is compressed once with every
dictionary and assigned the language with the smallest output, unless the margin over the runner-up is too small.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    length,
    lit,
    row_number,
    substring,
    when,
)

from tickyard.llm.documents import doc_id, hash_to_unit_interval, sanitize_text
from tickyard.llm.tasks import arrow_schema, map_batches, slice_text_batches
from tickyard.llm.words import Words
from tickyard.session import materialize_as_parquet

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_EXCERPT_CHARS = 1024
# Compress long texts in chunks. Otherwise back-references would soon point to the text instead of the dictionary.
_CHUNK_BYTES = 8192
# zstandard stores a chunk uncompressed unless it saves a few bytes, so short texts would tie. Padding ensures a saving.
_TAIL_PADDING = bytes(64)
_COMPRESSION_LEVEL = 5
# The margin, as a fraction of the runner-up's compressed size, at which the score is 0.5.
_EVEN_ODDS_MARGIN = 0.02
_RESULT_SCHEMA = "doc_id long, best_language string, margin double"


@dataclass(frozen=True)
class LanguageModel:
    """Compression dictionary content for each language, ordered from most to least common language."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls, docs: DataFrame, docs_per_language: int = 300, seed: int = 0
    ) -> "LanguageModel":
        """Fit on rows with a non-null ``lang`` and at least one letter in ``text``.

        Each dictionary holds up to 1,024 characters from a random offset in each of at most ``docs_per_language``
        distinct texts, so duplicates count once. Raises ValueError if there are more than MAX_LANGUAGES languages.
        """
        labelled = docs.select(col("lang").cast("string"), sanitize_text())
        valid_docs = labelled.filter(
            col("lang").isNotNull() & col("text").rlike(r"\p{L}")
        )
        valid_docs = valid_docs.withColumn(
            "draw", hash_to_unit_interval("text", lit(seed))
        )
        language_counts = materialize_as_parquet(
            valid_docs.groupBy("lang").agg(
                approx_count_distinct("draw").alias("texts")
            ),
            "languages",
        )
        if language_counts.count() > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
        downsampled = valid_docs.join(broadcast(language_counts), "lang").filter(
            col("draw") * col("texts") < 2 * docs_per_language + 100
        )
        start = 1 + hash_to_unit_interval("draw") * greatest(
            length("text") - _EXCERPT_CHARS, lit(0)
        )
        excerpts = downsampled.withColumn(
            "text", substring("text", start.cast("int"), _EXCERPT_CHARS)
        ).distinct()
        ranked = excerpts.withColumn(
            "rank",
            row_number().over(Window.partitionBy("lang").orderBy("draw", "text")),
        )
        sample = ranked.filter(col("rank") <= docs_per_language).toArrow()
        sample = sample.sort_by(
            [("texts", "descending"), ("lang", "ascending"), ("rank", "ascending")]
        )
        excerpts_by_language = {}
        for language, text in zip(
            sample["lang"].to_pylist(),
            Words.folded(sample["text"].combine_chunks()).spelled(),
        ):
            excerpts_by_language.setdefault(language, []).append(text)
        return cls(
            {
                language: b"".join(excerpts)
                for language, excerpts in excerpts_by_language.items()
            }
        )

    def identify(self, docs: DataFrame, min_margin: float = 0.01) -> DataFrame:
        """Return ``doc_id``, ``best_language``, ``margin``, ``score``, ``rejected`` and ``language`` for each row.

        ``margin`` is the fraction of the runner-up's bytes that the best dictionary saves, and ``score`` increases
        with it from 0 to 1. Below ``min_margin`` the prediction is rejected and ``language`` is 'und'. Ties go to the
        more common language. If the text is null or has no letters, or the model has no languages, ``best_language``
        is also 'und', with a margin of 0. A single-language model gives a margin of 1.
        """
        schema = arrow_schema(_RESULT_SCHEMA)
        languages = list(self.dictionaries)
        dictionaries = list(self.dictionaries.values())

        def predict_batches(batches):
            compressors = list(map(_build_compressor, dictionaries))
            for batch in slice_text_batches(batches):
                has_letter = pc.match_substring_regex(
                    batch["text"], r"\p{L}"
                ).to_pylist()
                predictions = [
                    (
                        _predict_language(text, languages, compressors)
                        if is_valid and languages
                        else (UNDETERMINED, 0.0)
                    )
                    for text, is_valid in zip(
                        Words.folded(batch["text"]).spelled(), has_letter
                    )
                ]
                yield pa.record_batch(
                    [batch["doc_id"], *map(list, zip(*predictions))], schema=schema
                )

        is_rejected = col("margin") < min_margin
        predictions_df = map_batches(
            docs.select(doc_id(), sanitize_text()), predict_batches, _RESULT_SCHEMA
        )
        return predictions_df.withColumns(
            {
                "score": col("margin") / (col("margin") + _EVEN_ODDS_MARGIN),
                "rejected": is_rejected,
                "language": when(is_rejected, UNDETERMINED).otherwise(
                    col("best_language")
                ),
            }
        )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_CHUNK_BYTES,
        dict_size=len(content),
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _predict_language(
    text: bytes, languages: list[str], compressors: list[zstandard.ZstdCompressor]
) -> tuple[str, float]:
    chunks = [
        text[start : start + _CHUNK_BYTES] + _TAIL_PADDING
        for start in range(0, len(text) or 1, _CHUNK_BYTES)
    ]
    sizes = [
        sum(len(compressor.compress(chunk)) for chunk in chunks)
        for compressor in compressors
    ]
    best, runner_up = sorted([*sizes, np.inf])[:2]
    return languages[sizes.index(best)], 1 - best / runner_up
