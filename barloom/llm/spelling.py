"""Group the spelling variants in a vocabulary under their most frequent forms.

Two words are *neighbours* if their edit distance is 1: a single code point is inserted, deleted or
substituted. They share the prefix before the first mismatch and the suffix after it, so candidates
are found by *blocking*. A block is defined by a range of positions for the first mismatch, plus the
prefix and suffix around that range. Every pair of neighbours is matched in exactly one block.
Oversized blocks are split by bisecting their range. This loses no pairs and stops at a single
position, where a block has one word per letter of the alphabet.

A `PositionIndex` returns neighbour counts and the best neighbour for a few blocks at a time. Pairs
are never enumerated, so the cost scales with the vocabulary size rather than quadratically.
"""

import math
import re
import string
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
    zeroifnull,
)

from barloom.functions.blocks import get_task_count
from barloom.llm.frames import row_key, make_temp_names, text_or_empty, with_lookup
from barloom.llm.position_index import PositionIndex
from barloom.llm.texts import map_text_batches
from barloom.operators.skew import possible_matches
from barloom.settings import is_positive_int, require, segment_rows
from barloom.sources.folders import materialize

# ASCII letters and the upper quarter of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
SHAPE_COLUMNS = ["size", "start", "stop"]
# A block is oversized if it exceeds both the word limit and the letter limit.
BLOCK_WORDS, BLOCK_LETTERS = 64, 1 << 16
# Target size, in letters, of an index shared by small blocks of the same shape.
INDEX_LETTERS = 1 << 13


@dataclass(frozen=True)
class VariantConfig:
    """Thresholds for word length, word count and the frequency ratio of a form to its variant."""

    min_length: int = 6
    min_count: int = 5
    min_ratio: float = 5

    def __post_init__(self):
        require(is_positive_int(self.min_length), "min_length must be at least 1")
        require(is_positive_int(self.min_count), "min_count must be at least 1")
        require(
            self.min_ratio > 1,
            "min_ratio must be above 1, or forms could go in circles",
        )


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return one (`doc_id`, `word`) row per maximal run of `letters`, lowercasing ASCII only.

    Null and empty texts yield no rows. Long texts are not truncated, and duplicate rows all count.
    """
    matches = regexp_extract_all(
        text_or_empty(), lit(f"[{letters}]{{{min_length},}}"), 0
    )
    word = col("word")
    # `translate` is slow, so skip it for words that are already lowercase, as most are.
    lowered = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select("doc_id", explode(matches).alias("word"))
    return words.withColumn("word", when(lower(word) == word, word).otherwise(lowered))


def group_variants(
    occurrences: DataFrame, config: VariantConfig = VariantConfig()
) -> DataFrame:
    """Aggregate occurrences into one row per `word` that meets the length and count thresholds.

    `n` is the word's count and `n_near` is its number of neighbours. `form` is the most frequent
    neighbour (ties broken by code point order), provided it is at least `min_ratio` times as
    frequent as the word, and `form_n` is that form's count. `root` is the end of the chain of
    forms, which may be the word itself.

    Null words and other columns are ignored. Empty input gives an empty result.
    """
    words = occurrences.select(make_valid_utf8("word").alias("word"))
    word_counts = words.groupBy("word").agg(count("*").alias("n"))
    is_eligible = (length("word") >= config.min_length) & (col("n") >= config.min_count)
    vocabulary = materialize(word_counts.where(is_eligible))

    form = when(col("best.n") >= config.min_ratio * col("n"), col("best"))
    forms = materialize(
        vocabulary.join(find_near_words(vocabulary), "word", "left").select(
            "word",
            form["word"].alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            form["n"].alias("form_n"),
        )
    )
    joined = forms.join(_resolve_roots(forms, config), "word", "left")
    return joined.selectExpr(
        "word", "form", "coalesce(root, word) root", "n", "n_near", "form_n"
    )


def normalise_spelling(
    docs: DataFrame, groups: DataFrame, letters: str = LETTERS
) -> DataFrame:
    """Replace each `word` from `group_variants` with its `root` in the document texts.

    Uppercase and capitalised words keep their casing. A rare word can be one edit from a common one
    without being a misspelling, so filter `groups` first if that matters. `groups` can be any size,
    because each text is joined only to the variants it contains.

    Texts without variants (including null and empty texts) and all other columns are unchanged.
    Long texts are rewritten in full, rows and ids may be duplicated, and either input may be empty.
    """
    variants = groups.where("word != root").selectExpr(
        "word AS key", "root", "n AS rows"
    )
    variants = materialize(variants)
    word = col("key")
    words = word_occurrences(
        docs.select(row_key().alias("doc_id"), "text"), letters=letters
    )
    candidates = possible_matches(words.toDF("owner", "key"), variants, ["key"])
    matches = with_lookup(candidates, "variant", word, variants, col("owner"))
    replacements = collect_set(struct(word, "variant.root")).alias("changes")
    by_text = materialize(
        matches.where("variant IS NOT NULL").groupBy("owner").agg(replacements)
    )
    key_col, changes_col = make_temp_names(docs, *by_text.columns)
    rewritten = map_text_batches(
        partial(_apply_replacements, re.compile(f"[{letters}]+")),
        "string",
        col(changes_col),
    )
    joined = docs.join(
        by_text.toDF(key_col, changes_col), row_key() == col(key_col), "left"
    )
    return joined.withColumn("text", coalesce(rewritten, "text")).drop(
        key_col, changes_col
    )


def find_near_words(vocabulary: DataFrame) -> DataFrame:
    """Return each `word` that has neighbours, their count `n_near` and the most frequent `best`."""
    entries = _build_candidate_blocks(vocabulary)
    num_groups = max(math.ceil(entries.count() / segment_rows(entries.sparkSession)), 1)
    bucketed = entries.withColumn("group", pmod("key", lit(num_groups)))
    matches = (
        bucketed.repartition(get_task_count(bucketed), "group")
        .groupBy("group")
        .applyInArrow(
            _search_blocks, "word string, n_near long, near_word string, near_n long"
        )
    )
    best = F.min(struct((-col("near_n")).alias("rarity"), "near_word"))
    return matches.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        struct(best["near_word"].alias("word"), (-best["rarity"]).alias("n")).alias(
            "best"
        ),
    )


def _apply_replacements(
    runs: re.Pattern, texts: pa.Array, changes: pa.Array
) -> pa.Array:
    """Apply each text's replacements, returning null for texts that have none."""

    def replace_match(roots: dict[bytes, bytes], match: re.Match) -> str:
        # Case conversion on bytes is ASCII-only, matching how words were lowercased for counting.
        word = match[0].encode()
        if (root := roots.get(word.lower())) is None:
            return match[0]
        if word.isupper():
            return root.upper().decode()
        return (root.capitalize() if word[:1].isupper() else root).decode()

    def rewrite_text(text: pa.Scalar, pairs: list[dict]) -> str:
        roots = {pair["key"].encode(): pair["root"].encode() for pair in pairs}
        return runs.sub(partial(replace_match, roots), text.as_py())

    rows = zip(texts, changes.to_pylist())
    return pa.array(
        [pairs and rewrite_text(text, pairs) for text, pairs in rows], pa.string()
    )


def _build_candidate_blocks(vocabulary: DataFrame) -> DataFrame:
    """Assign words to blocks identified by `SHAPE_COLUMNS` and `key`, dropping singleton blocks.

    `size` is the length of the longer word in a pair, so each word appears under two sizes.
    """
    size_expr = "explode(array(length(word), length(word) + 1)) AS size"
    pending = vocabulary.selectExpr("word", "n", size_expr).selectExpr(
        "*", "0 start", "size stop"
    )
    is_oversized = (col("rows") > BLOCK_WORDS) & (col("letters") > BLOCK_LETTERS)
    completed = []
    while True:
        entries = _bisect_ranges(pending)
        blocks = entries.groupBy("key").agg(
            count("*").alias("rows"),
            F.sum("size").alias("letters"),
            expr("max(stop - start) > 1 AS is_divisible"),
        )
        needs_split = (is_oversized & col("is_divisible")).alias("is_crowded")
        blocks = materialize(
            blocks.where("rows > 1").select("key", "rows", needs_split)
        )
        joined = with_lookup(entries, "block", col("key"), blocks, col("word"))
        joined = materialize(
            joined.select(*entries.columns, "block.is_crowded").dropna()
        )
        completed.append(joined.where("NOT is_crowded"))
        if blocks.where("is_crowded").isEmpty():
            return reduce(DataFrame.union, completed).drop("is_crowded")
        pending = joined.where("is_crowded")


def _bisect_ranges(entries: DataFrame) -> DataFrame:
    """Emit each entry for both halves of its range. `key` only partitions, so it may collide."""
    midpoint = "shiftright(start + stop, 1)"
    halves = f"stack(2, start, {midpoint}, {midpoint}, stop) AS (start, stop)"
    key = expr(
        "xxhash64(size, start, stop, left(word, start), right(word, size - stop))"
    )
    bisected = entries.selectExpr("word", "n", "size", halves)
    return bisected.where("start < stop").withColumn("key", key)


def _search_blocks(blocks: pa.Table) -> pa.Table:
    blocks = blocks.sort_by([(name, "ascending") for name in (*SHAPE_COLUMNS, "key")])
    index_ids = _assign_index_ids(blocks)
    # Sort by descending frequency so that the lowest set bit in a bitset is the best match.
    sort_keys = [("index", "ascending"), ("n", "descending"), ("word", "ascending")]
    blocks = blocks.append_column("index", pa.array(index_ids)).sort_by(sort_keys)
    words = blocks["word"].to_pylist()
    shapes = np.column_stack([blocks[name] for name in SHAPE_COLUMNS])
    counts, best = np.zeros((2, len(words)), np.int64)
    for begin, end in pairwise(
        [*np.flatnonzero(np.diff(index_ids, prepend=-1)), len(words)]
    ):
        size, start, stop = shapes[begin].tolist()
        counts[begin:end], offsets = PositionIndex(words[begin:end], size).neighbours(
            start, stop
        )
        best[begin:end] = begin + offsets
    matched_rows = np.flatnonzero(counts)
    neighbours = blocks.take(best[counts > 0])
    columns = {
        "word": blocks["word"].take(matched_rows),
        "n_near": counts[matched_rows],
    }
    return pa.table(
        columns | {"near_word": neighbours["word"], "near_n": neighbours["n"]}
    )


def _assign_index_ids(blocks: pa.Table) -> np.ndarray:
    """Return an index id per row of sorted `blocks`. Each index holds whole blocks of one shape."""

    def is_run_start(values: np.ndarray) -> np.ndarray:
        return np.append(True, values[1:] != values[:-1])

    is_new_shape = np.any(
        [is_run_start(blocks[name].to_numpy()) for name in SHAPE_COLUMNS], axis=0
    )
    row_buckets = np.cumsum(blocks["size"].to_numpy(), dtype=np.int64) // INDEX_LETTERS
    block_buckets = np.maximum.accumulate(
        row_buckets * is_run_start(blocks["key"].to_numpy())
    )
    return np.cumsum(is_new_shape | is_run_start(block_buckets))


def _resolve_roots(forms: DataFrame, config: VariantConfig) -> DataFrame:
    """Resolve the `root` of each word that has a form, using pointer doubling.

    Counts grow by a factor of at least `min_ratio` per link, so a few joins suffice. The join
    inputs are materialized so that adaptive query execution can split a skewed root's rows.
    """
    links = forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    max_count = forms.agg(F.max("form_n")).first()[0] or 0
    hops = 1
    while config.min_count * config.min_ratio ** (hops + 1) <= max_count * (1 + 1e-9):
        joined = links.join(links.toDF("root", "further"), "root", "left")
        links = materialize(
            joined.selectExpr("word", "coalesce(further, root) AS root")
        )
        hops *= 2
    return links
