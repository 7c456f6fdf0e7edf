"""Spelling variants match a brute-force pairwise comparison. All words are synthetic test data."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from barloom.llm import spelling
from barloom.llm.position_index import PositionIndex
from barloom.llm.spelling import (
    VariantConfig,
    group_variants,
    normalise_spelling,
    word_occurrences,
)
from tests.llm import by_hand
from tests.llm.support import (
    collect_sorted,
    column,
    documents,
    make_edge_case_documents,
    table,
)


def make_words_df(spark, counts: dict):
    word_counts = table(spark, "word string, n int", counts.items())
    return word_counts.selectExpr("explode(array_repeat(word, n)) AS word")


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@settings(deadline=None)
@for_all(
    st.lists(
        st.text("a\0😀", min_size=4, max_size=5), min_size=1, max_size=200, unique=True
    ),
    st.integers(0, 4),
    st.integers(1, 5),
)
def test_position_index_counts_neighbours_with_first_mismatch_in_range(
    words, start, width
):
    counts, first_neighbours = PositionIndex(words, 5).neighbours(start, start + width)
    for word, count, first_neighbour in zip(words, counts, first_neighbours):
        expected = [
            index
            for index, other in enumerate(words)
            if by_hand.are_spelling_neighbours(word, other)
            and max(len(word), len(other)) == 5
            and start <= len(commonprefix([word, other])) < start + width
        ]
        assert count == len(expected) and (
            not expected or first_neighbour == expected[0]
        )


@pytest.mark.parametrize("block_limit", [None, 4])
def test_dense_vocabulary_groups_match_reference(split_spark, monkeypatch, block_limit):
    if block_limit:
        monkeypatch.setattr(spelling, "BLOCK_WORDS", block_limit)
        monkeypatch.setattr(spelling, "BLOCK_LETTERS", block_limit)
    rng = random.Random(1)
    words = ["".join(rng.choices("abÿ", k=rng.randint(1, 7))) for _ in range(3000)]
    words += [f"samestem{chr(0x4E00 + n)}" for n in range(150)]
    counts = {word: rng.choice([1, 2, 2, 3, 4, 9, 30]) for word in words}
    actual = group_variants(make_words_df(split_spark, counts), VariantConfig(1, 2, 2))
    assert collect_sorted_tuples(actual) == by_hand.find_spelling_variants(
        counts, 1, 2, 2
    )


def test_resolves_variants_to_root_and_breaks_ties_lexicographically(spark):
    chain = {"x" * length: 5 ** (length - 5) for length in range(6, 12)}
    tied = {
        "colour": 5,
        "colouré": 25,
        "colourz": 25,
        "colours": 24,
        "colou": 999,
        "colous": 4,
    }
    long_words = {"z" * 9000: 5, "z" * 4000 + "y" + "z" * 5000: 30}
    rows = group_variants(make_words_df(spark, chain | tied | long_words | {None: 9}))
    rows = {word: rest for word, *rest in rows.collect()}
    assert rows["xxxxxx"] == ["xxxxxxx", "x" * 11, 5, 1, 25]
    assert rows["colour"] == ["colourz", "colourz", 5, 3, 25]
    assert rows["colours"] == [None, "colours", 24, 3, None]
    assert rows["z" * 9000][2:] == [5, 1, 30] and len(rows) == 12


def test_lowercases_only_ascii_letters(spark):
    words = word_occurrences(
        documents(spark, ["ÉCOLE d'Été, naïve×Þ 9lives Āb", None, ""]), 2
    )
    assert sorted(column(words, "word")) == ["lives", "naïve×Þ", "École", "Été"]


def test_grouping_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    texts = " ".join(text or "" for _, text, *_ in make_edge_case_documents())
    expected = by_hand.find_spelling_variants(
        Counter(re.findall("[A-Za-zÀ-ÿ]+", texts))
    )
    assert (
        collect_sorted_tuples(group_variants(word_occurrences(odd_docs)))
        == expected
        != []
    )
    assert group_variants(word_occurrences(no_docs)).collect() == []


def test_normalisation_replaces_whole_words_and_preserves_case(spark):
    counts = {"garden": 700, "gardn": 130, "gardnn": 5, "écoles": 50, "écolles": 5}
    groups = group_variants(make_words_df(spark, counts), VariantConfig(min_length=5))
    texts = [
        "Gardnn, GARDN:\ngardn9 gardns GarDen",
        "😀 écolles Écolles",
        "none",
        "",
        None,
    ]
    expected = [
        "Garden, GARDEN:\ngarden9 gardns GarDen",
        "😀 écoles Écolles",
        *texts[2:],
    ]
    assert (
        column(normalise_spelling(documents(spark, texts), groups), "text") == expected
    )


def test_normalisation_of_edge_case_rows_matches_reference_and_preserves_other_columns(
    odd_docs, no_docs
):
    groups = group_variants(word_occurrences(odd_docs), VariantConfig(2, 1, 1.2))
    roots = {row.word: row.root for row in groups.collect()}

    def normalise(text: str | None) -> str | None:
        return text and re.sub(
            "[A-Za-zÀ-ÿ]+", lambda match: roots.get(match[0], match[0]), text
        )

    expected = [
        (doc_id, normalise(text), *rest)
        for doc_id, text, *rest in collect_sorted(odd_docs)
    ]
    assert (
        collect_sorted(normalise_spelling(odd_docs, groups))
        == sorted(expected, key=repr)
        != collect_sorted(odd_docs)
    )
    assert collect_sorted(
        normalise_spelling(odd_docs, groups.limit(0))
    ) == collect_sorted(odd_docs)
    assert normalise_spelling(no_docs, groups).collect() == []
