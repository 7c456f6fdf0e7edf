"""Detect and remove documents that contain exact or fuzzy matches of benchmark items."""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    length,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from barloom.llm.edit_matching import EditMatcher, Normaliser
from barloom.llm.frames import row_key, make_temp_names
from barloom.llm.texts import SLICE_BYTES, map_text_batches, valid_utf8_text
from barloom.settings import is_positive_int, require
from barloom.sources.folders import materialize

# Memory overhead per item on top of its text, measured in characters.
ITEM_OVERHEAD = 32
MATCH_FIELDS = ("distance", "item_id", "start", "end")
MATCHES_TYPE = "array<struct<distance: int, item_id: long, start: int, end: int>>"


@dataclass(frozen=True)
class SearchConfig:
    """Match thresholds and the per-task memory budget for a contamination search.

    A passage matches an item if their edit distance is at most `error_rate` times the item's
    length, ignoring case, punctuation and spacing. Short items must therefore match exactly, and
    items with no letters or digits never match. Raise `min_chars` to skip short items.

    Items are broadcast in shards (slabs) of about `slab_chars` characters to bound task memory.
    Each additional shard requires another pass over the corpus.
    """

    error_rate: float = 0.1
    min_chars: int = 1
    slab_chars: int = 32_000_000

    def __post_init__(self):
        require(
            0 <= self.error_rate < 0.5, "error_rate must be at least 0 and below 0.5"
        )
        require(is_positive_int(self.min_chars), "min_chars must be at least 1")
        require(is_positive_int(self.slab_chars), "slab_chars must be at least 1")


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    search: SearchConfig = SearchConfig(),
    output_col: str = "matches",
) -> DataFrame:
    """Add `output_col` with one match per `benchmark` item found in the text, closest first.

    Each match has the edit `distance`, the `item_id`, and zero-based `start` and exclusive `end`
    character offsets into the original text. Ties on distance go to the earliest passage.

    Null or empty texts and items never match, and long ones are searched in full. Items are
    deduplicated, and ids in either table may be null or repeated. An empty benchmark gives no
    matches, and an empty corpus gives an empty result. With one shard, the corpus is not shuffled.
    """
    items = benchmark.select(
        col("item_id").cast("long"), valid_utf8_text().alias("text")
    )
    items = materialize(items.distinct())
    total_chars = items.agg(F.sum(length("text") + ITEM_OVERHEAD)).first()[0] or 1
    num_shards = math.ceil(total_chars / search.slab_chars)

    def match_shard(slab: int) -> Column:
        shard = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == slab
        ).toArrow()
        broadcast_items = docs.sparkSession.sparkContext.broadcast(shard.to_pydict())
        match_batch = partial(_find_matches, broadcast_items, search)
        return map_text_batches(match_batch, MATCHES_TYPE, slice_bytes=SLICE_BYTES // 2)

    if num_shards == 1:
        return docs.withColumn(output_col, sort_array(match_shard(0)))

    # Materialize each shard's matches before collecting the next, to hold one shard at a time.
    key_col, match_col = make_temp_names(docs, "matched_key", "found")
    match_dfs = [
        materialize(
            docs.select(
                row_key().alias(key_col),
                explode(match_shard(shard_id)).alias(match_col),
            )
        )
        for shard_id in range(num_shards)
    ]
    grouped_df = (
        reduce(DataFrame.union, match_dfs)
        .groupBy(key_col)
        .agg(collect_set(match_col).alias(match_col))
    )
    matches = sort_array(coalesce(match_col, array().cast(MATCHES_TYPE)))
    joined_df = docs.join(grouped_df, row_key() == col(key_col), "left")
    return joined_df.withColumn(output_col, matches).drop(key_col, match_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop documents in which `with_benchmark_matches` finds a match. Columns are unchanged."""
    (matches_col,) = make_temp_names(docs, "matches")
    annotated_df = with_benchmark_matches(docs, benchmark, search, matches_col)
    return annotated_df.where(size(matches_col) == 0).drop(matches_col)


def _find_matches(slab: Broadcast, search: SearchConfig, texts: pa.Array) -> pa.Array:
    # Workers cache broadcast values across tasks, so each worker builds the index only once.
    items = slab.value
    if "index" not in items:
        items["index"] = _indexed(items["item_id"], items["text"], search)
    (matcher, ids), results = items["index"], [set() for _ in range(len(texts))]
    for text_idx, item_idx, distance, start, end in (
        matcher.matches(texts.to_pylist()) if ids else ()
    ):
        results[text_idx].update(
            (distance, item_id, start, end) for item_id in ids[item_idx]
        )
    match_type = pa.struct((field, pa.int64()) for field in MATCH_FIELDS)
    return pa.array([list(matches) for matches in results], pa.list_(match_type))


def _indexed(
    item_ids: list, texts: list[str], search: SearchConfig
) -> tuple[EditMatcher | None, list]:
    """Return a matcher over the distinct normalised items, and the list of ids for each item."""
    normaliser, ids = Normaliser(), defaultdict(list)
    for item_id, text in zip(item_ids, texts):
        if len(item := normaliser.item(text)) >= search.min_chars:
            ids[item].append(item_id)
    return EditMatcher(list(ids), search.error_rate) if ids else None, list(
        ids.values()
    )
