"""Clustering recovers ground-truth topics per language. All words are synthetic test data."""

import random
import re

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, explode, expr, lower, split

from barloom.llm.topics import BUCKETS, UNIT, fit_topics, hashed_terms, with_topic
from barloom.sources.folders import materialize
from tests.llm.support import (
    column,
    documents,
    get_physical_plan,
    generate_prose,
    table,
)


def test_term_vector_is_scaled_sqrt_of_bucket_frequencies(spark):
    docs = documents(spark, [generate_prose(1, 500), "One one\tONE two", " ", None])
    bucket = expr(f"pmod(shiftright(hash(word), 1), {BUCKETS})").alias("bucket")
    words = docs.select("doc_id", explode(split(lower("text"), r"\s+")).alias("word"))
    buckets = words.where("word != ''").select("doc_id", bucket).toPandas()
    for doc_id, terms in docs.select("doc_id", hashed_terms()).collect():
        counts = np.bincount(
            buckets.bucket[buckets.doc_id == doc_id], minlength=BUCKETS
        )
        assert terms.words == counts.sum()
        assert terms.vector == list(
            np.rint(UNIT * np.sqrt(counts / max(counts.sum(), 1)))
        )


def test_recovers_true_topics_numbered_by_size_without_python_udfs(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(1200):
        lang, (true_topic,) = "aa" if doc_id % 3 else "bb", rng.choices(
            range(4), [10, 6, 3, 1]
        )
        topic_words = [
            f"{lang}{true_topic}x{rng.randrange(25)}"
            for _ in range(rng.randint(40, 80))
        ]
        rows.append(
            (
                doc_id,
                " ".join([generate_prose(doc_id, 60, lang), *topic_words]),
                lang,
                str(true_topic),
            )
        )
    docs = materialize(
        table(spark, "documents", rows).withColumn("terms", hashed_terms())
    )

    result = with_topic(docs, fit_topics(docs, col("terms"), topics=4))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))
    is_correct = pd.Series(column(result, "topic")) == [
        int(true_topic) for *_, true_topic in rows
    ]
    assert is_correct.mean() > 0.98


def test_assigns_topics_only_to_non_blank_texts(odd_docs, no_docs):
    result = with_topic(odd_docs, fit_topics(odd_docs, hashed_terms())).toPandas()
    assert list(result) == odd_docs.columns
    assert result.topic.isna().equals(result.text.fillna("").str.strip() == "")
    empty_model_result = with_topic(odd_docs, fit_topics(no_docs, hashed_terms()))
    assert set(column(empty_model_result, "topic")) == {None}
