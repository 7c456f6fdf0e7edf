"""Test the partitioned Katz model against an in-memory reference whose probabilities sum to one."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barloom.llm import packed_tables, queries
from barloom.llm.katz import (
    FIXED_POINT_SCALE,
    fit_katz,
    good_turing_discounts,
    load_katz,
    save_katz,
    score_corpus,
    score_documents,
)
from barloom.llm.packed_tables import Aggregation, TableLayout
from barloom.llm.token_blocks import encode_corpus
from barloom.llm.varints import pack, unpack
from barloom.sources.folders import Folder
from tests.llm.support import column, documents, read_input_table, generate_prose


def tokens_of(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKatz:
    """Reference Katz backoff model that evaluates the definition one n-gram at a time."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for history, word in (ngram for text in texts for ngram in self.steps(text)):
            for offset in range(order):
                self.after[history[offset:]][word] += 1
        count_of_counts = np.zeros((order, 8), int)
        for history, counts in self.after.items():
            np.add.at(
                count_of_counts[len(history)], np.minimum(list(counts.values()), 7), 1
            )
        self.discounts = [
            good_turing_discounts(n) / FIXED_POINT_SCALE for n in count_of_counts
        ]
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def steps(self, text):
        padded = ["start"] * (self.order - 1) + tokens_of(text)
        ngrams = zip(*(padded[offset:] for offset in range(self.order)))
        return [(ngram[:-1], ngram[-1]) for ngram in ngrams]

    def seen(self, history):
        counts = self.after[history]
        discounted = {
            word: n - self.discounts[len(history)][min(n, 7)]
            for word, n in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: n / total for word, n in discounted.items()}

    def weight(self, history):
        unseen_mass = 1 - math.fsum(self.seen(history).values())
        backoff_probs = (
            self.probability(history[1:], word) for word in self.seen(history)
        )
        return unseen_mass / (1 - math.fsum(backoff_probs)) if history else unseen_mass

    def probability(self, history, word, unseen_words=None):
        if word in self.seen(history):
            return self.seen(history)[word]
        backoff_prob = (
            self.probability(history[1:], word, unseen_words)
            if history
            else 1 / unseen_words
        )
        return self.weight(history) * backoff_prob

    def score(self, text, unseen_words):
        return sum(
            math.log10(self.probability(*ngram, unseen_words))
            for ngram in self.steps(text)
        )


TEXTS = (
    [generate_prose(n, 5 + n % 60) for n in range(150)]
    + ["Ka LO ka lo"] * 60
    + ["only here"] * 9
)


@pytest.fixture(scope="module")
def trigrams(split_spark):
    corpus = encode_corpus(
        documents(split_spark, TEXTS), col("doc_id") % 5 > 0, block_tokens=700
    )
    return corpus, fit_katz(corpus, order=3)


def test_partitioned_model_scores_match_reference(trigrams):
    corpus, model = trigrams
    reference = ReferenceKatz(
        [text for doc_id, text in enumerate(TEXTS) if doc_id % 5], order=3
    )
    expected = [reference.score(text, model.estimates.unseen_words) for text in TEXTS]
    assert model.vocabulary.layout.parts > 4
    assert column(score_corpus(model, corpus), "score") == pytest.approx(
        expected, rel=1e-9
    )


def test_multi_hop_routing_and_small_head_table_preserve_scores(
    split_spark, trigrams, monkeypatch
):
    expected = column(score_corpus(trigrams[1], trigrams[0]), "score")
    monkeypatch.setattr(packed_tables, "FAN_OUT", 4)
    monkeypatch.setattr(packed_tables, "HEAD_ENTRIES", 50)
    corpus = encode_corpus(
        documents(split_spark, TEXTS), col("doc_id") % 5 > 0, block_tokens=700
    )
    assert len(packed_tables.routing_strides(corpus.vocabulary.layout.parts)) > 1
    assert column(score_corpus(fit_katz(corpus, order=3), corpus), "score") == expected


@pytest.mark.parametrize("history", ["", "ka lo", "only", "lo unknown", "unknown ka"])
def test_reference_probabilities_sum_to_one(history):
    reference = ReferenceKatz(TEXTS, order=3)
    context, _ = reference.steps(history)[-1]
    words = [*reference.after[()], *[b"never seen"] * 3]
    assert math.fsum(
        reference.probability(context, w, 3) for w in words
    ) == pytest.approx(1, abs=1e-12)


def test_saved_model_scores_corpus_with_more_blocks_than_partitions(
    split_spark, trigrams, tmp_path
):
    save_katz(trigrams[1], Folder(split_spark, tmp_path))
    model = load_katz(Folder(split_spark, tmp_path))
    texts = [generate_prose(n, 30, "aa" if n % 4 else "bb") for n in range(1000, 1100)]
    reference = ReferenceKatz(
        [text for doc_id, text in enumerate(TEXTS) if doc_id % 5], order=3
    )
    scored = score_documents(model, documents(split_spark, texts), block_tokens=100)
    scores = column(scored, "score")
    assert scores == pytest.approx(
        [reference.score(t, model.estimates.unseen_words) for t in texts]
    )
    assert max(scores[::4]) < np.median(scores)


def test_total_discount_equals_singleton_count():
    count_of_counts = np.array([0, 1000, 300, 140, 80, 50, 35, 400])
    assert count_of_counts @ good_turing_discounts(
        count_of_counts
    ) / FIXED_POINT_SCALE == pytest.approx(1000, rel=1e-5)
    assert (
        good_turing_discounts([0, 3, 0, 0, 9, 0, 0, 1]).tolist()
        == [0, FIXED_POINT_SCALE // 2] + [0] * 6
    )


def test_scores_all_edge_case_rows(odd_docs):
    corpus = encode_corpus(odd_docs)
    rows = score_corpus(fit_katz(corpus), corpus).collect()
    expected = Counter(
        (doc.doc_id, len(tokens_of(doc.text))) for doc in odd_docs.collect()
    )
    assert Counter((row.doc_id, row.n_known) for row in rows) == expected
    assert all(-math.inf < row.score < 0 for row in rows)


def test_empty_model_treats_all_tokens_as_out_of_vocabulary(spark, no_docs):
    corpus = encode_corpus(no_docs)
    model = fit_katz(corpus)
    assert score_corpus(model, corpus).count() == 0
    (row,) = score_documents(model, documents(spark, ["a b"])).collect()
    assert (row.n_tokens, row.n_known) == (3, 0) and math.isfinite(row.score)


def test_query_trains_on_ninety_percent_split(spark, small_dir):
    docs = read_input_table(small_dir, "documents")
    held_out = docs.doc_id.map(lambda n: zlib.crc32(str(n).encode()) % 10 == 0)
    reference = ReferenceKatz(docs.text[~held_out], order=2)
    counts = reference.after[()]
    total = counts.total() + 0.1 * (len(counts) + 1)
    n_unseen = math.ceil(
        2 * reference.weight(()) * counts.total() / (1 - reference.discounts[0][1])
    )
    result = (
        queries.language_model_scores(spark, small_dir).orderBy("doc_id").toPandas()
    )
    doc_tokens = docs.text.map(tokens_of)
    assert result.held_out.equals(held_out) and set(result.train_tokens) == {
        counts.total()
    }
    assert result.n_tokens.tolist() == [len(tokens) for tokens in doc_tokens]
    assert result.n_known.tolist() == [
        sum(word in counts for word in tokens) for tokens in doc_tokens
    ]
    base_scores = [
        sum(math.log10((counts[word] + 0.1) / total) for word in tokens)
        for tokens in doc_tokens
    ]
    np.testing.assert_allclose(result.base_score, base_scores)
    np.testing.assert_allclose(
        result.score, [reference.score(text, n_unseen) for text in docs.text]
    )


@for_all(
    st.lists(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2)), min_size=1)
)
def test_varint_pack_unpack_round_trip(runs):
    rows = np.array([row for run in runs for row in run], np.int64).reshape(-1, 2)
    sizes = np.array([len(run) for run in runs])
    for ascending in (False, True):
        unpacked, counts = unpack(pack(rows, sizes, ascending), 2, ascending)
        assert unpacked.tolist() == rows.tolist() and counts.tolist() == sizes.tolist()


@for_all(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**40, 2**63 - 1])] * 3)))
def test_counts_are_exact_for_small_and_large_keys(keys):
    matrix = np.array(keys, np.int64).reshape(-1, 3)
    packets = Aggregation(5, 3).packets(matrix, np.ones((len(keys), 1), np.int64))
    unique_keys, counts = TableLayout(5, 3, 1).entries(packets)
    assert dict(zip(map(tuple, unique_keys.tolist()), counts.ravel())) == Counter(keys)
