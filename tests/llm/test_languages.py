"""Tests for language identification and mixture proportions on held-out texts."""

import random

import numpy as np
import pytest

from tallyweir.llm import jobs
from tallyweir.llm.corpus import read_corpus
from tallyweir.llm.languages import fit_language_model, identify_languages
from tallyweir.llm.mixtures import run_em
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ta ne mi ro su",
    "bb": "schö kritz pfal ung ta",
    "cc": "жи ло ва шу ке",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS, None).union(
        make_documents_df(spark, {0: None, 1: "12"}, "silent")
    )
    for lang, syllables in SYLLABLES.items():
        texts = [generate_text(rng, 80, syllables=syllables) for _ in range(20)]
        docs_df = docs_df.union(make_documents_df(spark, enumerate(texts), lang))
    return fit_language_model(docs_df)


def test_em_matches_grid_search_optimum():
    rng = np.random.default_rng(0)
    likelihoods = rng.random((300, 2)) ** 6 * [1, 2]
    counts = rng.integers(1, 5, 300)
    proportions, log_likelihood = run_em(
        likelihoods, counts, np.array([0, 300]), np.array([[0.9, 0.1]])
    )
    grid = np.linspace(0.001, 0.999, 999)
    grid_log_likelihoods = counts @ np.log(likelihoods @ [grid, 1 - grid])
    assert proportions[0, 0] == pytest.approx(
        grid[grid_log_likelihoods.argmax()], abs=0.005
    )
    assert log_likelihood[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.05)


def test_identifies_languages_and_proportions(spark, model):
    rng = random.Random(1)
    mixtures = [
        {"aa": 300},
        {"bb": 210, "aa": 90},
        {"cc": 150, "aa": 100, "bb": 50},
        {"cc": 2},
    ]
    texts = [
        " ".join(generate_text(rng, n, syllables=SYLLABLES[k]) for k, n in m.items())
        for m in mixtures
    ]
    texts += [f"{texts[0]} жило", texts[1].upper()]
    mixtures += mixtures[:2]
    for row in identify_languages(
        make_documents_df(spark, enumerate(texts)), model
    ).collect():
        mixture = mixtures[row.doc_id]
        assert list(dict(row.languages)) == list(mixture)
        assert (row.lang_pred, row.score) == row.languages[0]
        expected = {
            lang: count / sum(mixture.values()) for lang, count in mixture.items()
        }
        assert dict(row.languages) == pytest.approx(expected, abs=0.04)


def test_held_out_accuracy_on_sample_corpus(spark, given_dir):
    docs_df = read_corpus(spark, given_dir, "documents")
    predictions = (
        jobs.document_languages(spark, given_dir).join(docs_df, "doc_id").toPandas()
    )
    assert (
        len(predictions) == docs_df.count() and 0.2 < predictions.held_out.mean() < 0.3
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.99
    assert predictions.score.between(0, 1).all()


def test_handles_edge_case_rows(spark, model):
    rows = [*EDGE_CASE_ROWS, (7, "12 + 3.5 → ½ 😀"), (8, "ª"), (9, "ℓ")]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert model.languages == list(SYLLABLES)
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for row in predictions:
        if row.doc_id in (1, 2, 3, 7):
            assert row[1:] == ("und", 0, [])
        else:
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1


def test_handles_empty_training_or_inference_data(spark, model):
    empty_df = make_documents_df(spark, [])
    assert identify_languages(empty_df, model).isEmpty()
    predictions_df = identify_languages(
        make_documents_df(spark, {1: "text"}), fit_language_model(empty_df)
    )
    assert predictions_df.first().lang_pred == "und"
