"""Cached token counting: each distinct text is encoded once per tokenizer, and its count is reused across runs."""

import hashlib
import re
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, sha2, unhex

from tickyard.llm.documents import doc_id, document_key, sanitize_text, semi_join_keys
from tickyard.llm.tasks import arrow_schema, map_batches, slice_text_batches
from tickyard.session import unique_subfolder, materialize_as_parquet
from tickyard.sources.files import Folder

_COUNTS_SCHEMA = "digest binary, n_tokens long"
_WORD_CACHE_SIZE = 1 << 20
# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
_FIRST_SPACE_PATTERN = re.compile(f"(?<=[^ {_SPACE_MARK}]) (?=.)", re.DOTALL)


@dataclass(frozen=True)
class Vocabulary:
    """A serialised tokenizer: a SentencePiece ``.model`` file or a Hugging Face tokenizers ``.json`` file."""

    suffix: str
    content: bytes

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a local tokenizer file. Its contents are shipped to the executors in the task closure."""
        if Path(path).suffix not in (".model", ".json"):
            raise ValueError(f"{path} is neither a .model nor a .json file.")
        return cls(Path(path).suffix, Path(path).read_bytes())

    def version(self) -> str:
        """Return a digest of the file contents and the tokenizer library's name and version."""
        library = sentencepiece if self.suffix == ".model" else tokenizers
        return hashlib.sha256(
            f"{library.__name__} {library.__version__} ".encode() + self.content
        ).hexdigest()

    def counter(self):
        """Return a callable that counts tokens per text, without added special tokens, truncation or padding."""
        if self.suffix == ".model":
            return _PieceCounter(self.content)
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]


class _PieceCounter:
    """Counts SentencePiece tokens, using a per-word cache when that is equivalent to encoding the whole text.

    This holds if normalisation only escapes spaces and prepends one, and no piece spans a word and the spaces
    after it. Most words are then cache hits, which is many times faster.
    """

    def __init__(self, content: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._known: dict[str, int] = {}
        probe = " a  ﬁ\t\n"
        pieces = model.id_to_piece(list(range(len(model))))
        self._by_word = model.normalize(probe) == f" {probe}".replace(
            " ", _SPACE_MARK
        ) and not any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)

    def __call__(self, texts: list[str]) -> list[int]:
        if not self._by_word:
            return self._encode(texts)
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        words_per_text = list(map(_split_at_first_spaces, texts))
        uncached_words = list(
            set(chain.from_iterable(words_per_text)).difference(self._known)
        )
        self._known.update(zip(uncached_words, self._encode(uncached_words)))
        return [sum(map(self._known.__getitem__, words)) for words in words_per_text]

    def _encode(self, texts: list[str]) -> list[int]:
        return list(map(len, self._model.encode(texts, num_threads=1))) if texts else []


def _split_at_first_spaces(text: str) -> list[str]:
    """Split on the first space after each word, unless it ends the text. The model restores it as a prefix."""
    if (
        "  " in text
        or _SPACE_MARK in text
        or text.startswith(" ")
        or text.endswith(" ")
    ):
        return _FIRST_SPACE_PATTERN.split(text)
    return text.split(" ")


class CountCache:
    """Token count cache for one tokenizer version. Each append uses its own subfolder to avoid write conflicts."""

    def __init__(self, spark: SparkSession, folder: str, vocabulary: Vocabulary):
        self._spark = spark
        self._folder = f"{folder}/{vocabulary.version()}"

    def read(self) -> DataFrame:
        """Read ``digest`` and ``n_tokens``. Concurrent runs may have written duplicate rows for a digest."""
        Folder(self._spark, self._folder).create()
        return (
            self._spark.read.schema(_COUNTS_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self._folder)
        )

    def append(self, counts_df: DataFrame) -> None:
        counts_df.write.parquet(unique_subfolder(self._folder, "counts"))


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, cache_folder: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each input row.

    Texts are normalised only in ways that can't change a count: null becomes empty (0 bytes, 0 tokens) and invalid
    UTF-8 becomes U+FFFD. Their SHA-256 digests are looked up in the cache under ``cache_folder``. One text per
    missing digest is encoded, and its count is appended to the cache. Null and duplicate ids are preserved.
    """
    vocabulary = Vocabulary.load(tokenizer_path)
    cache = CountCache(docs_df.sparkSession, cache_folder, vocabulary)
    texts_df = docs_df.select(doc_id(), sanitize_text())
    digest = unhex(sha2("text", 256)).alias("digest")
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    hashed_df = materialize_as_parquet(
        texts_df.select("doc_id", document_key(), n_bytes, digest), "digests"
    )
    unique_df = hashed_df.groupBy("digest").agg(F.min("key").alias("key"))
    misses_df = materialize_as_parquet(
        unique_df.join(cache.read(), "digest", "left_anti").select("key"), "misses"
    )
    if not misses_df.isEmpty():
        cache.append(
            _tokenize_and_count(
                semi_join_keys(texts_df, misses_df).select(digest, "text"), vocabulary
            )
        )
    counts_df = (
        cache.read().join(unique_df, "digest", "left_semi").dropDuplicates(["digest"])
    )
    return hashed_df.join(materialize_as_parquet(counts_df, "counts"), "digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _tokenize_and_count(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    output_schema = arrow_schema(_COUNTS_SCHEMA)

    def count_partition(batches):
        counter = vocabulary.counter()
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                [batch["digest"], counter(batch["text"].to_pylist())],
                schema=output_schema,
            )

    return map_batches(texts, count_partition, _COUNTS_SCHEMA)
