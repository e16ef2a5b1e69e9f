"""Tests for language identification, using three synthetic languages."""

import random

import numpy as np
import pytest

from ratemill.llm.language import TrainingConfig, fit_language_model, identify_languages
from tests.llm.corpus import to_ragged_bytes, make_documents_df, with_edge_case_rows

SYLLABLES = {
    "aa": "ka to mi ra su ne lo",
    "bb": "ka to mi ra sch en ung",
    "cc": "ка то ми ра жи ну",
}


def generate_language_text(language, seed, num_words):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(language, n, 80), language)
        for n, language in enumerate(["aa"] * 300 + ["bb", "cc"] * 30)
    ]
    invalid_rows = [(-1, None, "xx"), (-2, "123", "yy"), (-3, "no label", None)]
    return fit_language_model(
        make_documents_df(spark, rows + invalid_rows),
        TrainingConfig(documents_per_language=50),
        label="source",
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        (n, generate_language_text(language, 1000 + n, 30), language)
        for n, language in enumerate(list(SYLLABLES) * 50)
    ]
    rows.append(
        (
            150,
            generate_language_text("aa", 1, 300)
            + " "
            + generate_language_text("bb", 2, 100_000),
            "bb",
        )
    )
    predictions = sorted(
        identify_languages(make_documents_df(spark, rows), model).collect()
    )
    assert model.languages.tolist() == list(SYLLABLES)
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (language, False) for _, _, language in rows
    ]


def test_scores_are_calibrated_and_low_confidence_predictions_are_rejected(model):
    languages = list(SYLLABLES) * 1000
    texts = [
        generate_language_text(language, 5000 + n, 2 + n % 2)
        for n, language in enumerate(languages)
    ]
    predicted, scores, rejected = model.predict(to_ragged_bytes(texts))
    is_correct = np.array(predicted.to_pylist()) == languages
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.03)
    assert (
        is_correct[~rejected].mean() > is_correct.mean() > is_correct[rejected].mean()
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = with_edge_case_rows([(1, "kato")])
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    non_alpha_ids = {
        doc_id for doc_id, text, _ in rows if not any(map(str.isalpha, text or ""))
    }
    assert {
        row.doc_id for row in predictions if row.lang_pred == "und"
    } == non_alpha_ids


@pytest.mark.parametrize(("rows", "expected"), [([], "und"), ([(1, "a", "aa")], "aa")])
def test_handles_empty_or_minimal_training_data(spark, rows, expected):
    model = fit_language_model(make_documents_df(spark, rows), label="source")
    assert model.predict(to_ragged_bytes(["kato mira"]))[0].to_pylist() == [expected]
