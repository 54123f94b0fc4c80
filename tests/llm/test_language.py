"""Test language identification on three synthetic languages."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, create_documents_df, prose
from tests.support import values
from tickyard.llm.language import LanguageModel

TRAINING_ROWS = [
    (seed, prose(seed, 80, lang), lang)
    for seed, lang in enumerate(list(SYLLABLES) * 30)
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(create_documents_df(spark, TRAINING_ROWS + EDGE_CASE_ROWS))


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    cases = list(
        enumerate((lang, length) for lang in SYLLABLES for length in (15, 100, 30_000))
    )
    docs = create_documents_df(
        spark,
        [(seed, prose(500 + seed, length, lang)) for seed, (lang, length) in cases],
    )
    assert values(model.identify(docs), "doc_id", "language") == [
        (seed, lang) for seed, (lang, _) in cases
    ]


def test_identifies_language_from_full_text_not_prefix(spark, model):
    text = f"{prose(1, 3000, 'aa')} {prose(2, 20_000, 'bb')}"
    assert values(
        model.identify(create_documents_df(spark, [(1, text)])), "language"
    ) == ["bb"]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions_df = model.identify(create_documents_df(spark, EDGE_CASE_ROWS[:4]))
    assert (
        values(predictions_df, "best_language", "score", "rejected")
        == [("und", 0.0, True)] * 4
    )


def test_tie_is_rejected_and_reports_more_frequent_language(spark, model):
    skewed_model = LanguageModel.fit(
        create_documents_df(spark, TRAINING_ROWS[:3] + TRAINING_ROWS[2::3])
    )
    assert list(skewed_model.dictionaries) == ["cc", "aa", "bb"]
    tied_model = LanguageModel(dict.fromkeys(["x", "y"], model.dictionaries["aa"]))
    predictions_df = tied_model.identify(create_documents_df(spark, [(1, prose(999))]))
    assert values(
        predictions_df, "best_language", "margin", "rejected", "language"
    ) == [("x", 0.0, True, "und")]


def test_dictionaries_are_invariant_to_duplicates_and_row_order(spark):
    baseline_df, duplicated_df = (
        create_documents_df(spark, rows)
        for rows in (TRAINING_ROWS, TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 500)
    )
    assert LanguageModel.fit(baseline_df, docs_per_language=5) == LanguageModel.fit(
        duplicated_df, docs_per_language=5
    )
