"""The transducer's token counts exactly match those of the `tokenizers` library."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm import queries
from barloom.llm.token_counts import ByteLevelBpe, TokenCounter, with_token_counts
from barloom.llm.transducer import CountingTransducer
from tests.llm.support import read_input_table, get_physical_plan

FRAGMENTS = (
    *(
        "'",
        "s",
        "t",
        "re",
        "ve",
        "m",
        "ll",
        "d",
        "'S",
        "a",
        "the",
        "ing",
        "é",
        "語",
        "😀",
        "\u0301",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2003",
        "\u180e",
        "\u200b",
    ),
    *("0", "19", "½", "٣", "!", "--", ".", "<|endoftext|>", "<|endof"),
)


@pytest.fixture(scope="module")
def tokenizer():
    return ByteLevelBpe.load(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def count(tokenizer):
    counter = TokenCounter(tokenizer)
    return lambda texts: counter(pa.array(texts, pa.string())).to_pylist()


@pytest.fixture(scope="module")
def library_count():
    reference = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    return lambda texts: [
        len(reference.encode(t or "", add_special_tokens=False)) for t in texts
    ]


def test_counts_match_library_for_edge_case_fragments(count, library_count):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(30_000)
    ]
    assert count(texts) == library_count(texts)


@settings(deadline=None)
@for_all(texts=st.lists(st.text(max_size=300), min_size=1))
def test_counts_match_library_for_arbitrary_unicode(count, library_count, texts):
    assert count(texts) == library_count(texts)


def test_counts_match_library_for_pretokens_spanning_many_chunks(count, library_count):
    rng = random.Random(1)
    runs = [
        unit * n
        for unit in ("a", "-", " ", "\n", "abc", "é", "0", "ÃÂ")
        for n in (127, 3001)
    ]
    texts = [
        *runs,
        *(f"x{run}y" for run in runs),
        "".join(rng.choices("etaoinshr", k=50_000)),
    ]
    assert count(texts) == library_count(texts)


@pytest.mark.parametrize("chunk_bytes", [1, 2, 7, 1000])
def test_counts_are_independent_of_chunk_size_and_state_eviction(chunk_bytes):
    merges = [
        tuple(pair.split(b"+")) for pair in b"a+a b+a aa+b a+b aa+aa ab+ba".split()
    ]
    transducer = CountingTransducer(merges, max_states=2)
    rng = random.Random(chunk_bytes)
    for _ in range(60):
        text = bytes(rng.choices(b"aab", k=rng.randint(1, 60)))
        tokens = b"".join(b"<%c>" % byte for byte in text)
        for left, right in merges:
            tokens = tokens.replace(
                b"<%s><%s>" % (left, right), b"<%s>" % (left + right)
            )
        data = np.frombuffer(text, np.uint8)
        lengths = np.array([len(text)])
        counts = transducer.count(data, np.zeros(len(text), bool), lengths, chunk_bytes)
        assert counts.tolist() == [tokens.count(b"<")]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteLevelBpe.load("word_bpe_49k.json")
    with pytest.raises(ValueError, match="earlier"):
        ByteLevelBpe(((b"ab", b"c"), (b"a", b"b")))


def test_handles_edge_case_rows_and_empty_input(
    odd_docs, no_docs, tokenizer, library_count
):
    result = with_token_counts(odd_docs, tokenizer)
    texts, counts = zip(*result.select("text", "n_tokens").collect())
    assert len(texts) == odd_docs.count() and list(counts) == library_count(texts)
    assert with_token_counts(no_docs, tokenizer).collect() == []


def test_token_counts_query_counts_full_texts_without_shuffle(
    spark, medium_dir, library_count
):
    result = queries.token_counts(spark, medium_dir)
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
    rows = result.orderBy("doc_id").toPandas()
    texts = read_input_table(medium_dir, "documents").text
    assert rows.n_tokens.tolist() == library_count(texts)
    assert rows.n_bytes.tolist() == [len(text.encode()) for text in texts]
    assert rows.over_limit.equals(rows.n_tokens > 1024)
