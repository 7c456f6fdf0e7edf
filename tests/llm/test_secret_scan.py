"""Known secret patterns match exactly, and the models distinguish unseen keys from identifiers.

All keys and passwords in this file are synthetic test data, not real credentials.
"""

import hashlib
import math
import random
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from barloom.llm import queries, secret_scan
from barloom.llm.secret_samples import KEY_ALPHABETS, bootstrap_samples
from barloom.llm.secret_scan import (
    ScanConfig,
    find_secrets,
    fit_secret_model,
    with_secrets,
)
from barloom.llm.tables import read_table
from barloom.sources.folders import Folder
from tests.llm import by_hand
from tests.llm.support import collect_sorted, column, documents, read_input_table, table

FAKE_SECRET = "".join(
    random.Random(0).choices(string.ascii_letters + string.digits, k=30)
)
IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean internationalization addEventListenerOptions
    MAXIMUM_RETRY_ATTEMPTS django/contrib/staticfiles/finders webkit-transition-duration
    calculateMonthlyInterestRate 4111111111111111 2021-03-04_quarterly_report
    Donaudampfschifffahrtsgesellschaft test_empty_tables_give_no_rows NSMutableAttributedString
""".split()
FRAGMENTS = [
    "ToKen",
    "api_key",
    "apikey",
    "ſecret",
    "passwd",
    "AKIA",
    "0A" * 4,
    "0f" * 6,
    "é😀",
]


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return fit_secret_model(
        bootstrap_samples(read_table(spark, medium_dir, "documents"))
    )


@settings(max_examples=500, deadline=None)
@for_all(
    st.lists(st.sampled_from([*FRAGMENTS, *" =:\"'x\n"]), max_size=25).map("".join)
)
def test_known_secret_patterns_match_reference(model, text):
    (spans,) = find_secrets(pa.array([text]), model, ScanConfig())
    assert [span[:3] for span in spans if span[0] != "random"] == by_hand.known_secrets(
        text
    )


def test_scores_match_log_likelihood_ratio_of_smoothed_markov_chains(spark):
    samples = [
        ("x9Qz", True),
        ("x9Qz", True),
        ("9xx", True),
        ("user_id", False),
        ("user", False),
    ]
    edge_cases = [(None, True), ("", False), ("ignored", None)]
    model = fit_secret_model(
        table(spark, "value string, is_secret boolean", samples + edge_cases)
    )

    def get_char_class(character: str) -> str:
        return next(
            (
                members
                for members in secret_scan.CHARACTER_CLASSES
                if character in members
            ),
            "^",
        )

    def log_likelihood(value: str, label: bool) -> float:
        padded = [f"^^{sample}" for sample, is_secret in samples if is_secret == label]
        positions = [
            (sample, end) for sample in padded for end in range(2, len(sample))
        ]
        ngrams = Counter(
            sample[end - order : end + 1]
            for sample, end in positions
            for order in range(3)
        )
        contexts = Counter(
            sample[end - order : end] for sample, end in positions for order in range(3)
        )
        transitions = [
            (get_char_class(sample[end - 1]), get_char_class(sample[end]))
            for sample, end in positions
        ]
        total, value = 0.0, f"^^{value}"
        for end in range(2, len(value)):
            char_prob = 1 / 67
            for context in (value[end - order : end] for order in range(3)):
                char_prob = (ngrams[context + value[end]] + 32 * char_prob) / (
                    contexts[context] + 32
                )
            prev_class, curr_class = map(get_char_class, value[end - 1 : end + 1])
            class_prob = (transitions.count((prev_class, curr_class)) + 1) / (
                sum(t[0] == prev_class for t in transitions) + 5
            )
            total += math.log(0.8 * char_prob + 0.2 * class_prob / len(curr_class))
        return total

    values = ["x9Qx9", "users_9", "q"]
    expected = [
        log_likelihood(value, True) - log_likelihood(value, False) for value in values
    ]
    assert model.scores(pa.array(values), window=99) == pytest.approx(
        expected, abs=1e-4
    )
    with pytest.raises(ValueError, match="secrets and ordinary"):
        fit_secret_model(table(spark, "value string, is_secret boolean", samples[:2]))


@pytest.mark.parametrize("alphabet", KEY_ALPHABETS)
def test_detects_unseen_keys_without_keywords(model, alphabet):
    rng = random.Random(alphabet)
    texts = [
        f"use {''.join(rng.choices(alphabet, k=rng.randint(24, 60)))}."
        for _ in range(300)
    ]
    assert (
        sum(map(bool, find_secrets(pa.array(texts), model, ScanConfig(forms=()))))
        >= 0.95 * 300
    )


def test_does_not_flag_unseen_identifiers(model):
    detections = find_secrets(pa.array(IDENTIFIERS), model, ScanConfig())
    assert [word for word, spans in zip(IDENTIFIERS, detections) if spans] == []


def test_spans_use_code_point_offsets_and_are_redacted(spark, model):
    path = f"com/hooks/services/notifications/incoming/channel/{FAKE_SECRET}/messages/latest"
    texts = [
        f"😀é {FAKE_SECRET} and TOKEN: '{'a1' * 12}'",
        f"see {path}",
        "plain",
        "",
        None,
    ]
    docs = documents(spark, texts)
    first, second, *clean = column(with_secrets(docs, model), "secrets")
    assert [span[:3] for span in first] == [
        ("random", 3, 33),
        ("assign", 46, 70),
        ("hex", 46, 70),
    ]
    assert [span.kind for span in second] == ["random"] and clean == [[], [], []]
    redacted = column(secret_scan.redact_secrets(docs, model, mask="*"), "text")
    assert redacted == ["😀é * and TOKEN: '*'", "see *", *texts[2:]]


def test_preserves_edge_case_rows_and_detects_key_at_end_of_long_text(
    spark, odd_docs, no_docs
):
    model = fit_secret_model(bootstrap_samples(odd_docs))
    assert collect_sorted(
        secret_scan.redact_secrets(odd_docs, model)
    ) == collect_sorted(odd_docs)
    assert with_secrets(odd_docs, model).columns == odd_docs.columns
    ((span,),) = column(
        with_secrets(documents(spark, ["ab " * 10**6 + FAKE_SECRET]), model), "secrets"
    )
    assert span.start == 3 * 10**6
    assert (
        with_secrets(no_docs, fit_secret_model(bootstrap_samples(no_docs))).collect()
        == []
    )


def test_save_and_load_preserves_log_ratios(spark, model, tmp_path):
    secret_scan.save_secret_model(model, Folder(spark, tmp_path))
    loaded = secret_scan.load_secret_model(Folder(spark, tmp_path))
    assert (loaded.log_ratios == model.log_ratios).all()


def test_secret_spans_query_detects_known_patterns_with_few_false_positives(
    spark, medium_dir
):
    rows = queries.secret_spans(spark, medium_dir).orderBy("doc_id").toPandas()
    expected = read_input_table(medium_dir, "documents").text.apply(
        by_hand.known_secrets, whole=True
    )
    spans = expected.map(
        lambda matches: ",".join("%s:%d:%d" % span for span in matches)
    )
    assert (rows.spans == spans)[rows.n_random == 0].all() and (
        rows.n_random > 0
    ).mean() < 0.003
    assert (rows.n_assign + rows.n_access + rows.n_hex).equals(
        expected.map(len)
    ) and expected.any()


def test_secret_spans_query_includes_variable_name_in_assignment_span(spark, tmp_path):
    texts = [
        f"😀 Token = '{'a1' * 12}'",
        "my_password: short",
        f"apikey=AKIA{'Z' * 16}",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    spans = ["assign:2:35,hex:11:35", "", "assign:0:27,access:7:27", ""]
    assert list(rows.spans) == spans and list(rows.n_assign) == [1, 0, 1, 0]
    assert list(rows.base_sha256) == [
        hashlib.sha256(doc_spans.encode()).hexdigest() for doc_spans in spans
    ]
