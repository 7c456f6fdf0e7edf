"""Encode a corpus as blocks of word ids for counting and scoring n-grams.

The vocabulary is an ordinary partitioned table and is never collected to a single node. Frequent
words get small ids, which reduces the size of downstream shuffles.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit

from barloom.llm.packed_tables import (
    PACKET_SCHEMA,
    Aggregation,
    PackedTable,
    lookup_join,
    map_blocks,
    store_table,
)
from barloom.llm.texts import (
    Words,
    byte_lengths,
    run_offsets,
    valid_utf8_text,
    slice_by_size,
)
from barloom.llm.varints import pack, unpack
from barloom.settings import is_positive_int, require
from barloom.sources.folders import materialize, temporary_table

# Reserved word ids. The end-of-text token gets its id like an ordinary word.
UNKNOWN, BEFORE_START, FIRST_WORD = 0, 1, 2
END_HASH = 0
BLOCK_TOKENS = 1 << 20
BYTES_PER_TOKEN = 6
BLOCK_SCHEMA = """
    block long, doc_ids array<long>, learn array<boolean>, lengths array<long>, tokens binary,
    words binary"""


@dataclass(frozen=True)
class Corpus:
    """Materialized `blocks` encoded with `vocabulary`. `size` is the token count in full blocks."""

    blocks: DataFrame
    vocabulary: PackedTable
    size: int


@dataclass(frozen=True)
class Block:
    """The `tokens` of a batch of whole documents, with their lengths and `learn` training flags.

    Each token is an index into the block-local dictionary `words`, so each distinct word is counted
    and looked up only once. `words` initially holds hashes. Once `numbered`, it holds ascending
    word ids starting with `UNKNOWN` and `BEFORE_START`.
    """

    doc_ids: pa.Array
    learn: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch, numbered: bool = True) -> "Block":
        doc_ids, learn, lengths = (
            row[name].flatten() for name in ("doc_ids", "learn", "lengths")
        )
        tokens = unpack(row["tokens"], 1)[0].ravel()
        words = unpack(row["words"], 1, ascending=numbered)[0].ravel()
        return cls(
            doc_ids,
            learn.to_numpy(zero_copy_only=False),
            lengths.to_numpy(),
            tokens,
            words,
        )

    def earlier(self, lag: int) -> np.ndarray:
        """Return the token `lag` positions before each token in the same document."""
        tokens = self.tokens
        for _ in range(lag):
            tokens = np.roll(tokens, 1)
            tokens[run_offsets(self.lengths)[:-1]] = BEFORE_START
        return tokens

    def keys(self, width: int, lag: int = 0) -> np.ndarray:
        """Return the n-gram ending `lag` positions before each token. Unigrams are deduplicated."""
        if width == 1:
            return self.words[:, None]
        shifts = reversed(range(lag, lag + width))
        return self.words.take(
            np.column_stack([self.earlier(shift) for shift in shifts])
        )

    def per_token(self, values: np.ndarray, width: int, lag: int = 0) -> np.ndarray:
        """Expand `values` aligned with `keys` to one row per token."""
        return values.take(self.earlier(lag), axis=0) if width == 1 else values

    def training_counts(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the training documents' n-grams with partial counts that still need summing."""
        is_training = np.repeat(self.learn, self.lengths)
        if order == 1:
            counts = np.bincount(self.tokens[is_training], minlength=len(self.words))
            return self.words[counts > 0, None], counts[counts > 0, None]
        ngrams = self.keys(order).compress(is_training, axis=0)
        return ngrams, np.ones((len(ngrams), 1), np.int64)


def encode_corpus(
    docs: DataFrame,
    learn: Column | None = None,
    vocabulary: PackedTable | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> Corpus:
    """Encode all documents as word ids and materialize the result.

    Uses `vocabulary` if given, and otherwise builds one from the documents selected by `learn`.
    Texts are ASCII-lowercased, split on ASCII whitespace and given an end-of-text token. Words are
    identified by 63-bit hashes. `block_tokens` is roughly how many tokens or table entries a task
    holds at once; a longer document gets its own block.
    """
    require(is_positive_int(block_tokens), "block_tokens must be at least 1")
    learn = lit(True) if learn is None else coalesce(learn, lit(False))
    df = docs.select(col("doc_id").cast("long"), learn, valid_utf8_text())
    spark = docs.sparkSession
    tokenized = _tokenize_into_blocks(
        df.toDF("doc_id", "learn", "text"), block_tokens * BYTES_PER_TOKEN
    )
    with temporary_table(tokenized) as blocks:
        num_tokens = (
            blocks.select(explode("lengths").alias("n")).agg(F.sum("n")).first()[0] or 1
        )
        num_blocks = math.ceil(num_tokens / block_tokens)
        if vocabulary is None:
            vocabulary = _build_vocabulary(
                blocks, max(num_blocks, spark.sparkContext.defaultParallelism)
            )
        num_lanes = math.ceil(num_blocks / vocabulary.layout.parts)
        encoded = lookup_join(
            blocks, [vocabulary], _word_hashes, _encode_block, BLOCK_SCHEMA, num_lanes
        )
        return Corpus(materialize(encoded), vocabulary, num_blocks)


def _tokenize_into_blocks(df: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize documents into blocks whose tokens index a block-local list of hashed `words`."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for row_slice in slice_by_size(byte_lengths(batch["text"]), block_bytes):
                docs = batch[row_slice]
                words = Words.of(pc.ascii_lower(docs["text"]))
                tokens = np.insert(words.tokens + 1, np.cumsum(words.lengths), 0)
                hashes = np.concatenate([[END_HASH], words.hashes()])
                list_offsets = [0, docs.num_rows]
                columns = {
                    "block": [next(block_ids)],
                    "doc_ids": pa.ListArray.from_arrays(list_offsets, docs["doc_id"]),
                    "learn": pa.ListArray.from_arrays(list_offsets, docs["learn"]),
                    "lengths": pa.ListArray.from_arrays(
                        list_offsets, words.lengths + 1
                    ),
                    "tokens": pack(tokens[:, None]),
                    "words": pack(hashes[:, None]),
                }
                yield pa.record_batch(columns)

    return df.mapInArrow(tokenize_batches, BLOCK_SCHEMA)


def _word_hashes(row: pa.RecordBatch) -> list[np.ndarray]:
    return [unpack(row["words"], 1)[0]]


def _build_vocabulary(blocks: DataFrame, num_partitions: int) -> PackedTable:
    """Assign ids to training words by per-partition frequency rank, interleaving the partitions."""
    aggregation = Aggregation(num_partitions, key_width=1)

    def count_words(row: pa.RecordBatch) -> pa.Table:
        return aggregation.packets(*Block.of(row, numbered=False).training_counts(1))

    def assign_word_ids(partition_id: int, counts: np.ndarray) -> np.ndarray:
        ranks = np.argsort(np.argsort(-counts, axis=0, kind="stable"), axis=0)
        return FIRST_WORD + ranks * num_partitions + partition_id

    return store_table(
        map_blocks(blocks, count_words, PACKET_SCHEMA), aggregation, assign_word_ids
    )


def _encode_block(row: pa.RecordBatch, found: list[np.ndarray]) -> pa.Table:
    word_ids = np.append([UNKNOWN, BEFORE_START], found[0])
    unique_ids, inverse = np.unique(word_ids, return_inverse=True)
    tokens = inverse[FIRST_WORD:].take(unpack(row["tokens"], 1)[0])
    row = row.drop_columns(["tokens", "words"]).append_column("tokens", pack(tokens))
    return pa.table(
        row.append_column("words", pack(unique_ids[:, None], ascending=True))
    )
