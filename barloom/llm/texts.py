"""Process whole texts as NumPy arrays within a task, in size-bounded slices of each batch."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from barloom.llm.frames import text_or_empty

SLICE_BYTES = 1 << 21


def valid_utf8_text() -> Column:
    """Return the text as valid UTF-8, which Arrow requires. Nulls become empty strings."""
    return make_valid_utf8(text_or_empty())


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield balanced slices with a total size of up to roughly `limit`. Items are never split."""
    if len(sizes):
        ends = np.cumsum(np.maximum(sizes, 1), dtype=np.int64)
        boundaries = np.linspace(0, ends[-1], math.ceil(ends[-1] / limit) + 1)
        for start, stop in pairwise(
            np.unique(np.searchsorted(ends, boundaries, side="right"))
        ):
            yield slice(int(start), int(stop))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def map_text_batches(
    func: Callable[..., pa.Array],
    result_type: str,
    *extra_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to slices of the texts and the same rows of `extra_cols`."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns)).cast(arrow_type)
            for row_slice in slice_by_size(byte_lengths(columns[0]), slice_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # The UDF is deterministic; the flag only stops Spark from duplicating the call into a filter.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(
        valid_utf8_text(), *extra_cols
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Given run lengths, return each run's start offset, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Given run lengths, return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Given run lengths, return the position of each element within its run."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace.

    `tokens` holds an index into `distinct` for each word, concatenated across texts, and `lengths`
    holds each text's word count. String operations therefore run only once per distinct word.
    """

    distinct: pa.Array
    tokens: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        has_words = byte_lengths(trimmed) > 0
        word_lists = pc.ascii_split_whitespace(trimmed.filter(has_words))
        lengths = np.zeros(len(texts), np.int64)
        lengths[has_words] = word_lists.value_lengths().to_numpy()
        words = word_lists.flatten().dictionary_encode()
        return cls(words.dictionary, words.indices.to_numpy(), lengths)

    def hashes(self) -> np.ndarray:
        """Return a 63-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return (hashes >> 1).view(np.int64)
