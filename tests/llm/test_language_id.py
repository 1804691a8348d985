"""Tests for language identification on synthetic languages and held-out documents."""

import numpy as np
import pytest

from ledger_risk.llm.ftrl import fit_temperature, softmax
from ledger_risk.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    preserves_extra_columns,
    random_text,
)

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"
ALPHABETS = {"north": "aeiklmnst", "south": "aeioudlrs", "east": "аеикмнст"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (None, random_text((lang, n), 5 + n % 40, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(150)
    ]
    edge_cases = [
        (1, None, "north"),
        (2, "123", "numbers"),
        (3, random_text(0, 50), None),
        *[rows[0]] * 100,
    ]
    return fit_language_model(
        make_documents_df(spark, rows + edge_cases, LABELLED_SCHEMA), per_language=120
    )


def test_identifies_unseen_texts_of_any_length(spark, model):
    cases = [(lang, count) for lang in ALPHABETS for count in (6, 40, 300_000)]
    rows = [
        (n, random_text(n, count, ALPHABETS[lang]), "wrong")
        for n, (lang, count) in enumerate(cases)
    ]
    result_df = identify_languages(
        make_documents_df(spark, rows, LABELLED_SCHEMA), model
    )
    assert [
        lang for _, lang in collect_sorted_rows(result_df, "doc_id", "lang_pred")
    ] == [c[0] for c in cases]
    assert all(0.8 < score <= 1 for (score,) in collect_sorted_rows(result_df, "score"))


def test_prediction_uses_full_text(spark, model):
    text = f"{random_text(1, 300, ALPHABETS['north'][:3])} {random_text(2, 30_000, ALPHABETS['east'])}"
    result_df = identify_languages(make_documents_df(spark, [(1, text)]), model)
    assert collect_sorted_rows(result_df, "lang_pred") == [("east",)]


def test_regularization_produces_sparse_weights(model):
    assert model.languages == ("east", "north", "south")
    assert 0 < np.count_nonzero(model.weights) < 3 * (model.idf < model.idf.max()).sum()


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    valid_text = random_text(1, 30, ALPHABETS["south"])
    docs_df = make_documents_df(
        spark,
        [(None, valid_text), (None, valid_text), (1, None), (2, ""), (3, "12 ²½ 😀!")],
    )
    result_df = identify_languages(docs_df, model)
    assert (
        collect_sorted_rows(result_df.filter("doc_id > 0"), "lang_pred", "score")
        == [("und", 0)] * 3
    )
    filtered_df = filter_by_language(docs_df, model)
    assert collect_sorted_rows(filtered_df, "text") == [(valid_text,)] * 2
    assert (
        filtered_df.columns == docs_df.columns
        and preserves_extra_columns(filtered_df)
        and preserves_extra_columns(result_df)
    )
    assert filter_by_language(docs_df, model, languages=["east"]).isEmpty()


def test_predicts_undetermined_without_usable_training_data(spark):
    docs_df = make_documents_df(
        spark, [(1, "some text", None), (2, "42", "en")], LABELLED_SCHEMA
    )
    model = fit_language_model(docs_df)
    assert (
        collect_sorted_rows(identify_languages(docs_df, model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted_rows(filter_by_language(docs_df, model), "doc_id") == [(1,)]


def test_fits_model_on_single_example(spark):
    docs_df = make_documents_df(spark, [(1, "x", "en")], LABELLED_SCHEMA)
    result_df = identify_languages(docs_df, fit_language_model(docs_df))
    assert collect_sorted_rows(result_df, "lang_pred", "score") == [("en", 1)]


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(1)
    logits = rng.normal(scale=6, size=(20_000, 3))
    labels = (softmax(logits / 3).cumsum(axis=1) < rng.random((20_000, 1))).sum(axis=1)
    assert fit_temperature(logits, labels) == pytest.approx(3, rel=0.05)
