"""Test token counts against the tokenizer libraries, and the count cache. All texts are synthetic."""

import os
import random

import sentencepiece
import tokenizers

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, prose
from tests.support import list_data_files, values
from tickyard.llm.token_counts import CountCache, Vocabulary, count_tokens

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def compute_reference_token_counts(filename: str, texts: list[str]) -> list[int]:
    if filename == PIECES:
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(
                    model_file=get_tokenizer_path(filename)
                ).encode(texts),
            )
        )
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(filename))
    return [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]


def test_per_word_counting_matches_full_text_encoding():
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "   ",
        "▁",
        "\n",
        "\t",
        "the",
        "ing",
        "é",
        "😀",
        "<s>",
        "\x00",
        "12",
        ".",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert Vocabulary.load(get_tokenizer_path(PIECES)).counter()(
        texts
    ) == compute_reference_token_counts(PIECES, texts)


def test_shared_cache_isolates_counts_by_tokenizer(spark, tmp_path):
    rows = [(1, prose(1, 20_000)), (2, "a <|endoftext|> </s> b"), *EDGE_CASE_ROWS]
    texts = [row[1] or "" for row in rows]
    for filename in (PIECES, BYTES):
        actual = count_tokens(
            create_documents_df(spark, rows),
            get_tokenizer_path(filename),
            str(tmp_path),
        ).collect()
        expected = zip(
            (row[0] for row in rows),
            (len(text.encode()) for text in texts),
            compute_reference_token_counts(filename, texts),
        )
        assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_encodes_only_distinct_uncached_texts(spark, tmp_path):
    def get_token_counts(*texts: str) -> list[int]:
        docs_df = create_documents_df(spark, list(enumerate(texts)))
        return values(
            count_tokens(docs_df, get_tokenizer_path(PIECES), str(tmp_path)), "n_tokens"
        )

    cache = CountCache(
        spark, str(tmp_path), Vocabulary.load(get_tokenizer_path(PIECES))
    )
    assert (
        get_token_counts("a", "a", "a b", "", None) == [0, 0, 1, 1, 2]
        and cache.read().count() == 3
    )
    assert get_token_counts("a b c", "a b") == [2, 3] and cache.read().count() == 4
    cache_files = list_data_files(tmp_path)
    assert (
        get_token_counts("a b c", "a") == [1, 3]
        and list_data_files(tmp_path) == cache_files
    )
