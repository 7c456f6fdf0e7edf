"""The factorisation machine models pairwise interactions and classifies held-out text quality."""

import math
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from barloom.llm import quality, queries
from barloom.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from barloom.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    with_quality,
)
from barloom.sources.folders import Folder
from tests.llm.support import (
    collect_sorted,
    column,
    documents,
    read_input_table,
    generate_prose,
    table,
)

ROWS = SparseRows(
    np.array([3, 1, 4]), np.array([0, 2, 5, 1, 0, 1, 3, 4]), np.linspace(-1, 2, 8)
)
FM_MODEL = FactorisationMachine(0.3, np.random.default_rng(0).normal(size=(4, 6)))


def generate_low_quality_text(seed: int) -> str:
    """Generate synthetic low-quality text that is all caps, symbol-heavy or repetitive."""
    words = generate_prose(seed, 20 + seed % 80).split()
    return ["!! ".join(words).upper(), "### ".join(words), f"{words[0]} " * len(words)][
        seed % 3
    ]


def test_linear_time_score_matches_pairwise_sum():
    weights = FM_MODEL.parameters[0]
    factors = FM_MODEL.parameters[1:].T
    for row_index, actual in enumerate(FM_MODEL.log_odds(ROWS)):
        row = ROWS.take(np.array([row_index]))
        pairs = combinations(zip(row.features, row.values), 2)
        interactions = sum(factors[i] @ factors[j] * x * y for (i, x), (j, y) in pairs)
        assert actual == pytest.approx(
            0.3 + weights[row.features] @ row.values + interactions
        )


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 1])

    def loss(parameters):
        log_odds = FactorisationMachine(0.3, parameters).log_odds(ROWS)
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    perturbations = 1e-6 * np.eye(24).reshape(24, 4, 6)
    expected = [
        (loss(FM_MODEL.parameters + h) - loss(FM_MODEL.parameters - h)) / 2e-6
        for h in perturbations
    ]
    np.testing.assert_allclose(
        FM_MODEL.gradient(ROWS, labels)[1].ravel(), expected, atol=1e-7
    )


def test_feature_interactions_learn_xor():
    rows = SparseRows(np.full(4, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8))
    labels = np.array([0, 1, 1, 0])
    assert (
        np.abs(
            fit_factorisation_machine(rows, labels, width=4).probabilities(rows)
            - labels
        ).max()
        < 0.2
    )


def test_model_fit_on_capped_sample_generalises_and_is_independent_of_partitioning(
    spark,
):
    docs = documents(
        spark,
        [
            generate_prose(n, 20 + n % 80) if n % 4 else generate_low_quality_text(n)
            for n in range(600)
        ],
    )
    labels = table(
        spark, "labels", [(n, int(n % 4 > 0)) for n in [*range(400), *range(900, 9000)]]
    )
    model, repartitioned_model = (
        fit_quality_model(docs.repartition(num_partitions), labels, max_examples=200)
        for num_partitions in (1, 5)
    )
    assert np.array_equal(
        model.machine.parameters, repartitioned_model.machine.parameters
    )
    assert column(drop_low_quality(docs, model), "doc_id") == [
        n for n in range(600) if n % 4
    ]


def test_metadata_features_distinguish_identical_texts(spark):
    rows = [(n, generate_prose(n // 2, 30), None, "ab"[n % 2]) for n in range(200)]
    docs = table(spark, "documents", rows)
    labels = [(n, n % 2) for n in range(100)]
    model = fit_quality_model(docs, table(spark, "labels", labels), metadata=["source"])
    assert column(drop_low_quality(docs, model), "doc_id") == list(range(1, 200, 2))


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs = documents(
        spark,
        [
            generate_prose(n, 30) if n % 2 else generate_low_quality_text(n)
            for n in range(40)
        ],
    )
    labels = table(spark, "labels", [(n, n % 2) for n in range(20)])
    model = fit_quality_model(docs, labels, metadata=["source"])
    save_quality_model(model, Folder(spark, tmp_path))
    scores = column(
        with_quality(docs, load_quality_model(Folder(spark, tmp_path))), "score"
    )
    assert scores == pytest.approx(column(with_quality(docs, model), "score"), abs=1e-6)


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = table(
        spark, "labels", [(1, 1), (2, None), (3, 1), (6, 0), (6, 1), (7, 1), (None, 0)]
    )
    model = fit_quality_model(odd_docs, labels, metadata=["n_chars"])
    assert all(
        0 <= score <= 1 for score in column(with_quality(odd_docs, model), "score")
    )
    filtered_docs = drop_low_quality(odd_docs, model).where("doc_id IS NOT NULL")
    assert collect_sorted(filtered_docs) == collect_sorted(
        odd_docs.where("doc_id IN (1, 2, 7)")
    )


def test_model_without_training_data_rejects_only_blank_texts(spark, no_docs):
    model = fit_quality_model(no_docs, table(spark, "labels", [(1, 0)]))
    assert column(with_quality(documents(spark, ["a", " ", None]), model), "score") == [
        1,
        0,
        0,
    ]
    assert with_quality(no_docs, model).collect() == []


def test_predicts_held_out_labels(spark, medium_dir):
    rows = queries.quality_scores(spark, medium_dir).toPandas()
    assert rows.predicted.tolist() == (rows.score >= 0.7).tolist()
    held_out = rows[rows.held_out].merge(read_input_table(medium_dir, "labels"))
    assert (held_out.predicted == held_out.quality).mean() > 0.93
    assert held_out.predicted[held_out.quality == 1].mean() > 0.98


def compute_reference_features(text: str) -> dict[int, float]:
    data = text.encode()
    words = text.encode().lower().split()
    class_counts = [
        sum(byte in byte_class for byte in data) for byte_class in quality.BYTE_KINDS
    ]
    word_counts = Counter(words)
    bigrams = list(pairwise(words))
    n = len(words)
    statistics = [
        *(
            math.sqrt(count / len(data))
            for count in (len(data) - sum(class_counts), *class_counts)
        ),
        math.log(n) / 10,
        math.log1p(sum(len(word.decode()) for word in words) / n) / 2,
        (n - len(word_counts)) / n,
        (len(bigrams) - len(set(bigrams))) / n,
        sum(first == second for first, second in bigrams) / n,
        (max(word_counts.values()) - 1) / n,
    ]
    buckets = Counter(
        (xxh3_64_intdigest(word) >> 1) % quality.WORD_BUCKETS for word in words
    )
    offset = quality.FEATURES - quality.WORD_BUCKETS
    hashed_features = {
        offset + bucket: math.sqrt(count / n) for bucket, count in buckets.items()
    }
    return dict(enumerate(statistics)) | hashed_features


def test_scores_match_reference_features_and_pairwise_interactions(spark):
    texts = [
        generate_prose(n, 30, "bb") if n % 2 else generate_low_quality_text(n)
        for n in range(12)
    ]
    docs = documents(spark, texts)
    labels = table(spark, "labels", [(n, n % 2) for n in range(6)])
    model = fit_quality_model(docs, labels)
    for text, score in zip(texts, column(with_quality(docs, model), "score")):
        features = compute_reference_features(text)
        values = np.array(list(features.values()))
        stats_slice = slice(quality.STATISTICS)
        values[stats_slice] = (values[stats_slice] - model.centre) / model.spread
        weights, *factors = model.machine.parameters[:, list(features)] * values
        interactions = sum(
            left @ right for left, right in combinations(np.transpose(factors), 2)
        )
        log_odds = model.machine.bias + weights.sum() + interactions
        assert score == pytest.approx(1 / (1 + math.exp(-log_odds)), abs=1e-5)
