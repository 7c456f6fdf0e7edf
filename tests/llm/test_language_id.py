"""Test language identification and proportion estimates on held-out and mixed-language texts."""

import math
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import queries
from barloom.llm.language_id import (
    estimate_shares,
    fit_language_models,
    load_language_models,
    save_language_models,
    select_languages,
    with_languages,
)
from barloom.sources.folders import Folder
from tests.llm.support import (
    SYLLABLES,
    column,
    documents,
    read_input_table,
    generate_prose,
    table,
)


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (0, generate_prose(n, 200, lang), lang)
        for lang in SYLLABLES
        for n in range(100, 110)
    ]
    return fit_language_models(
        table(spark, "documents", [*rows, (0, "123", "dd"), (0, "x", None)])
    )


def test_training_ignores_unlabelled_and_non_alphabetic_text(models):
    assert models.languages == ("aa", "bb", "cc")


def test_save_load_round_trip_including_empty_models(spark, models, no_docs, tmp_path):
    for name, saved in {"some": models, "none": fit_language_models(no_docs)}.items():
        save_language_models(saved, Folder(spark, tmp_path / name))
        loaded = load_language_models(Folder(spark, tmp_path / name))
        assert loaded.languages == saved.languages and np.array_equal(
            loaded.counts, saved.counts
        )


def test_estimates_language_proportions_in_mixed_text(spark, models):
    text = " ".join(
        [
            generate_prose(1, 100, "aa"),
            generate_prose(1, 600, "bb"),
            generate_prose(1, 300, "cc").upper(),
        ]
    )
    (row,) = with_languages(documents(spark, [text]), models).collect()
    assert (row.lang_pred, row.score) == row.languages[0]
    assert dict(row.languages) == pytest.approx(
        {"bb": 0.6, "cc": 0.3, "aa": 0.1}, abs=0.02
    )


def test_long_text_without_spaces_counts_as_multiple_words(spark, models):
    text = f"{generate_prose(3, 20)} {generate_prose(3, 2000, 'cc').replace(' ', '')}"
    assert column(with_languages(documents(spark, [text]), models), "lang_pred") == [
        "cc"
    ]


def test_penalty_suppresses_languages_with_few_words(spark, models):
    docs = documents(spark, [f"{generate_prose(2, 60)} {generate_prose(2, 2, 'cc')}"])
    assert column(with_languages(docs, models), "languages") == [[("aa", 1.0)]]
    (unpenalised,) = column(with_languages(docs, models, penalty=0), "languages")
    assert [entry.lang for entry in unpenalised] == ["aa", "cc"]


def test_estimated_shares_match_grid_search():
    likelihoods = np.random.default_rng(0).dirichlet([0.3, 0.15], 500)
    grid = np.linspace(0, 1, 1001)[1:-1]
    best_share = grid[
        np.log(likelihoods @ np.stack([grid, 1 - grid])).sum(axis=0).argmax()
    ]
    assert estimate_shares(likelihoods)[0] == pytest.approx(best_share, abs=0.005)


def test_likelihood_ties_resolve_to_first_language():
    assert select_languages(np.ones((9, 3)), penalty=1) == [(0, 1.0)]


def test_texts_without_letters_are_undetermined(spark, models):
    texts = [None, "", " \n", "12 3.4 $% ½", "\u0301", "語", "(ka)"]
    rows = with_languages(documents(spark, texts), models).orderBy("doc_id").collect()
    assert [(row.lang_pred, row.score) for row in rows[:5]] == [("und", 0.0)] * 5
    assert rows[5].lang_pred in models.languages and rows[6].lang_pred == "aa"


def test_fits_and_predicts_on_edge_case_rows(odd_docs):
    predictions = with_languages(odd_docs, fit_language_models(odd_docs)).orderBy(
        "doc_id", "text"
    )
    expected = ["und", "cc", "aa", "aa", "aa", "und", "und", "und", "bb", "aa", "aa"]
    assert [row.lang_pred for row in predictions.collect()] == expected


def test_empty_training_set_predicts_undetermined(spark, no_docs, models):
    predictions = with_languages(
        documents(spark, ["ka lo"]), fit_language_models(no_docs)
    )
    assert column(predictions, "lang_pred") == ["und"]
    assert with_languages(no_docs, models).collect() == []


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_language_models(spark.range(300).selectExpr("id AS lang", "'a' AS text"))


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    predictions = (
        queries.document_languages(spark, medium_dir).orderBy("doc_id").toPandas()
    )
    is_correct = predictions.lang_pred == read_input_table(medium_dir, "documents").lang
    assert (
        0.2 < predictions.held_out.mean() < 0.3
        and is_correct[predictions.held_out].mean() > 0.98
    )
    assert predictions.score.between(0, 1).all()


def test_likelihoods_match_reference_ngram_model(spark):
    texts = {"aa": "kalo mika kalo ten", "bb": "zügr öst ich", "cc": "дано ви"}
    models = fit_language_models(
        table(spark, "lang string, text string", texts.items())
    )

    def get_byte_windows(word: str) -> list[bytes]:
        padded = f"   {word} ".encode()
        return [padded[end - 4 : end] for end in range(4, len(padded) + 1)]

    def compute_likelihood(word: str, text: str) -> float:
        ngrams = [
            window[-size:]
            for w in text.split()
            for window in get_byte_windows(w)
            for size in range(1, 5)
        ]
        ngram_counts = Counter(ngrams)
        context_counts = Counter(gram[:-1] for gram in ngrams)
        probs = []
        for window in get_byte_windows(word):
            prob = 1 / 256
            for ngram in (window[-size:] for size in range(1, 5)):
                prob = (ngram_counts[ngram] + 4 * prob) / (
                    context_counts[ngram[:-1]] + 4
                )
            probs.append(prob)
        return math.prod(probs)

    words = ["kaich", "t", "вист", "q"]
    expected = np.array(
        [[compute_likelihood(word, text) for text in texts.values()] for word in words]
    )
    expected /= expected.max(axis=1, keepdims=True)
    expected = 0.98 * expected + 0.02 * expected.mean(axis=1, keepdims=True)
    np.testing.assert_allclose(models.likelihoods(pa.array(words)), expected, rtol=1e-4)


@pytest.mark.parametrize(
    "words", [(90, 0, 0), (60, 30, 0), (0, 89, 1), (40, 25, 25), (3, 80, 7)]
)
def test_selected_languages_match_brute_force_search(models, words):
    text = " ".join(
        generate_prose(1, count, lang) for count, lang in zip(words, SYLLABLES)
    )
    likelihoods = models.likelihoods(pa.array(text.replace(".", "").split()))

    def score_subset(subset: tuple) -> float:
        grid = np.array(list(product(range(1, 40), repeat=len(subset))))
        log_likelihoods = np.log(
            likelihoods[:, subset] @ (grid.T / grid.sum(axis=1))
        ).sum(axis=0)
        return log_likelihoods.max() - 2 * math.log1p(len(likelihoods)) * len(subset)

    best_subset = max(
        (subset for size in (1, 2, 3) for subset in combinations(range(3), size)),
        key=score_subset,
    )
    assert sorted(language for language, _ in select_languages(likelihoods, 2)) == list(
        best_subset
    )
