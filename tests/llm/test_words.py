"""Test word splitting and hashing against a Python reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tickyard.llm.words import Words, run_hashes

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "abcdefgh", "é", "😀", "\x00", " ", "\n", "\x0b", " "]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_word_and_ngram_hashes_match_iff_inputs_are_equal(texts):
    words = Words.between_spaces(pa.array(texts, pa.string()))
    expected_words = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    for items, hashes in (
        (expected_words, words.hashes()),
        (list(zip(expected_words, expected_words[1:])), run_hashes(words.hashes(), 2)),
    ):
        assert (
            len(set(items))
            == len(set(hashes))
            == len(set(zip(items, hashes, strict=True)))
        )


def test_word_normalization_ignores_case_and_punctuation():
    texts = pa.array(["“Große” ÉTÉ—it's 12,5!", "GROSSE", None, "…"])
    assert Words.folded(texts).spelled() == [
        "grosse été it s 12 5 ".encode(),
        b"grosse ",
        b"",
        b"",
    ]
