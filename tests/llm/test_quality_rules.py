"""Test text metrics against a Python reference, and per-group quality thresholds. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, prose, split_words
from tests.support import get_physical_plan, values
from tickyard.llm.quality_rules import (
    apply_rules,
    drop_low_quality,
    compute_text_metrics,
    build_sketch,
    compute_thresholds,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_code_like_text(seed: int) -> str:
    return " ".join(
        f"<{word}>" if i % (2 + seed % 3) else word
        for i, word in enumerate(prose(seed).split())
    )


def test_text_metrics_match_python_reference(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        "é#\t",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(150)]
    texts += [
        "a " * 8,
        "a " * 9,
        prose(1, 15_000) * 2,
        *(row[1] for row in EDGE_CASE_ROWS),
    ]
    actual = values(
        compute_text_metrics(create_documents_df(spark, list(enumerate(texts)))),
        "doc_id",
        *COUNT_COLUMNS,
    )
    assert actual == [
        (doc_id, *compute_reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_base_rule_thresholds_are_inclusive(spark):
    def make_text(num_unique: int, num_repeated: int = 0) -> str:
        return " ".join(
            [f"u{i}" for i in range(num_unique)]
            + [f"r{i}" for i in range(num_repeated)] * 2
        )

    rows = list(
        enumerate(
            [make_text(19), make_text(20), make_text(70, 15), make_text(69, 15), None]
        )
    )
    actual = values(
        apply_rules(create_documents_df(spark, rows)), "doc_id", "base_failed", "kept"
    )
    assert actual == [
        (doc_id, failed, not failed)
        for doc_id, failed in enumerate([True, False, False, True, True])
    ]


def test_uses_group_thresholds_with_language_fallback(spark):
    rows = [(seed, prose(seed), "aa", None) for seed in range(100)]
    rows += [
        (100 + seed, make_code_like_text(seed), "bb", "code") for seed in range(100)
    ]
    groups = [("aa", None), ("aa", "small"), ("bb", "code"), ("bb", "small")]
    rows += [
        (200 + i, make_code_like_text(7), *group) for i, group in enumerate(groups)
    ]
    rows += [(None, prose(300).upper(), "aa", None), (None, prose(301), "aa", None)]
    docs_df = create_documents_df(spark, rows)
    result_df = apply_rules(docs_df)
    expected_rejections = [(None, ["capitals"]), (200, ["symbols"]), (201, ["symbols"])]
    assert (
        values(result_df.filter("NOT kept"), "doc_id", "failed_signals")
        == expected_rejections
    )
    assert values(drop_low_quality(docs_df), "doc_id") == [None, *range(200), 202, 203]
    assert "Python" not in get_physical_plan(result_df)


def test_merged_sketches_match_full_dataset_quartiles(spark):
    lengths = [2 + i % 30 for i in range(200)]
    metrics_df = compute_text_metrics(
        create_documents_df(
            spark, [(doc_id, "x" * length) for doc_id, length in enumerate(lengths)]
        )
    )
    partial_sketches_df = build_sketch(metrics_df.filter("doc_id < 70")).union(
        build_sketch(metrics_df.filter("doc_id >= 70"))
    )
    [merged_thresholds], [full_thresholds] = (
        compute_thresholds(partial_sketches_df, reach=0).collect(),
        compute_thresholds(build_sketch(metrics_df), reach=0).collect(),
    )
    assert merged_thresholds == full_thresholds
    assert tuple(full_thresholds.limits.word_length) == pytest.approx(
        np.quantile(lengths, [0.25, 0.75]), rel=0.02
    )


def test_thresholds_adapt_to_group_when_iqr_is_zero(spark):
    def make_multiline_text(seed: int, repeats: int) -> str:
        return "\n".join(
            prose(100 * seed + line_index, 8) + "\nmore" * (line_index <= repeats)
            for line_index in range(12)
        )

    rows = [(seed, make_multiline_text(seed, 0), "aa", "plain") for seed in range(200)]
    rows += [
        (seed, make_multiline_text(seed, 8 * (seed % 10 == 0)), "aa", "songs")
        for seed in range(200, 400)
    ]
    low_quality_rows = [
        (seed, prose(seed) + "\nmore" * 6, "aa", "plain") for seed in range(400, 420)
    ]
    cases = [(11, "plain"), (11, "songs"), (1, "plain")]
    rows += [
        (500 + i, make_multiline_text(500, repeats), "aa", source)
        for i, (repeats, source) in enumerate(cases)
    ]
    rejections = values(
        apply_rules(create_documents_df(spark, rows + low_quality_rows)).filter(
            "NOT kept"
        ),
        "doc_id",
        "failed_signals",
    )
    assert rejections == [
        (doc_id, ["repeated_lines"]) for doc_id in (*range(400, 420), 500)
    ]
