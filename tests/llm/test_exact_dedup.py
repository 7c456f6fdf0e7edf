"""Test that exact deduplication groups by content regardless of hashing, salts and partitions."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length, unhex, xxhash64

from barloom.llm import frames, queries
from barloom.llm.definitions import EXACT_DUPLICATES
from barloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.llm.support import collect_sorted, documents, run_reference_sql
from tests.support import assert_same_rows

WHITESPACE_VARIANTS = [
    "a b",
    "a  b",
    "a\tb",
    "a \x0b\x0c\r\nb",
    "a\n b",
    " a b",
    "\na b",
    "a b ",
    "A b",
]
TEXTS = [*WHITESPACE_VARIANTS, "a\u00a0b", "a\x1cb", None, "", " ", "\t\t"] + [
    "hot text" if i % 2 else f"text {i % 140}" for i in range(600)
]


def expected_groups(texts) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    return sorted(
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("hot_keys", [0, 1, 100])
@pytest.mark.parametrize("digest", [xxhash64, length], ids=["strong", "colliding"])
def test_duplicate_groups_match_reference(split_spark, monkeypatch, digest, hot_keys):
    monkeypatch.setattr(frames, "HOT_KEYS", hot_keys)
    groups = exact_duplicate_groups(
        documents(split_spark, TEXTS).repartition(9), salts=4, digest=digest
    )
    assert sorted(groups.drop("row_key").collect()) == expected_groups(TEXTS)


def test_keeps_one_row_per_edge_case_group(odd_docs):
    retained = (
        exact_duplicate_groups(odd_docs)
        .where("kept")
        .select("doc_id", "keep_id", "group_size")
    )
    singletons = [(doc_id, doc_id, 1) for doc_id in (5, 6, 7, 7, None)]
    assert collect_sorted(retained) == [(1, 1, 3), (3, 3, 3), *singletons]


def test_deduplication_preserves_columns(odd_docs):
    deduplicated = collect_sorted(drop_exact_duplicates(odd_docs))
    assert [row[0] for row in deduplicated] == [1, 3, 5, 6, 7, 7, None]
    assert set(deduplicated) < set(collect_sorted(odd_docs))


def test_empty_input_returns_no_rows(no_docs):
    assert drop_exact_duplicates(no_docs).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_reference_sql(medium_dir, EXACT_DUPLICATES)
    assert_same_rows(queries.exact_duplicates(spark, medium_dir), expected)


def test_invalid_utf8_is_compared_byte_by_byte(spark):
    # Synthetic input with deliberately invalid UTF-8 bytes.
    contents = [b"a\xff b", b"a\xfe b", b"a\xff\t\nb", "a\ufffd b".encode()]
    docs = documents(spark, [content.hex() for content in contents])
    rows = sorted(
        exact_duplicate_groups(
            docs.withColumn("text", unhex("text").cast("string"))
        ).collect()
    )
    assert [row.keep_id for row in rows] == [0, 1, 0, 3]
    assert rows[2].text_sha256 == hashlib.sha256(contents[0]).hexdigest()
