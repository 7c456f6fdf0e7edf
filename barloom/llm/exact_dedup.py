"""Exact deduplication with three-stage aggregation to avoid skew from heavily duplicated texts.

Duplicates are combined within each batch, then by digest and salt, and finally across salts. The
digest is used only for partitioning: every stage compares the full content, so a hash collision
cannot merge different texts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    decode,
    dense_rank,
    encode,
    expr,
    is_valid_utf8,
    posexplode,
    rank,
    regexp_replace,
    row_number,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from barloom.llm.frames import hottest, filter_by_decisions, row_key, text_or_empty
from barloom.llm.texts import run_offsets
from barloom.settings import is_positive_int, require
from barloom.sources.folders import materialize

# Matches any run of ASCII whitespace except a single space, which is already normalised.
IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def exact_duplicate_groups(
    docs: DataFrame, salts: int = 1024, digest: Callable[[Column], Column] = xxhash64
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `row_key` per document.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space. Each group keeps the row with the smallest `doc_id` (nulls last), and keeps exactly one
    even if that id is repeated. Null text is treated as empty. Texts are compared in full, byte by
    byte, even if they are not valid UTF-8. Other columns are ignored, and empty input gives an
    empty result.
    """
    require(is_positive_int(salts), "salts must be at least 1")
    df = docs.select(_normalised_content().alias("content"), row_key().alias("row_key"))
    counts = df.groupBy(digest(col("content")).alias("key")).agg(
        count("*").alias("rows")
    )
    hot_keys = materialize(hottest(counts, least_rows=2)).withColumnRenamed(
        "key", "digest"
    )

    # Digests that are not hot keys get a null salt and are fully resolved in stage two. The salt
    # derives from the partition id, so it is stable even if a retried task batches differently.
    salt = when(col("rows").isNotNull(), spark_partition_id() % salts)
    combined_df = _combine_batches(df).withColumn("digest", digest(col("content")))
    salted_df = combined_df.join(broadcast(hot_keys), "digest", "left").withColumn(
        "salt", salt
    )
    merged_df = materialize(_merge_salted(salted_df))

    groups = merged_df.join(
        _combine_salts(merged_df), ["digest", "salt", "variant"], "left"
    )
    return groups.select("*", posexplode("members").alias("place", "row_key")).select(
        col("row_key.doc_id"),
        coalesce("overall_first", "salt_first")["doc_id"].alias("keep_id"),
        coalesce("overall_size", "salt_size").alias("group_size"),
        expr("place = 0 AND wins_salt AND wins_overall IS NOT FALSE").alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the rows kept by `exact_duplicate_groups`, with all columns and texts unchanged."""
    return filter_by_decisions(docs, exact_duplicate_groups(docs, **options))


def _normalised_content() -> Column:
    """Return the text as bytes, with each run of ASCII whitespace collapsed to one space."""
    text, latin1 = text_or_empty(), "ISO-8859-1"
    # regexp_replace would alter invalid UTF-8, so use Latin-1, where every byte is a character.
    bytewise = regexp_replace(
        decode(text.cast("binary"), latin1), IRREGULAR_WHITESPACE_PATTERN, " "
    )
    utf8_bytes = regexp_replace(text, IRREGULAR_WHITESPACE_PATTERN, " ").cast("binary")
    return when(is_valid_utf8(text), utf8_bytes).otherwise(encode(bytewise, latin1))


def _combine_batches(df: DataFrame) -> DataFrame:
    """Group each Arrow batch by content without a shuffle, adding `members` and `first` row keys."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch["content"].dictionary_encode()
            group_ids = contents.indices.to_numpy()
            keys = batch["row_key"].take(np.argsort(group_ids))
            members = pa.ListArray.from_arrays(
                run_offsets(np.bincount(group_ids)), keys
            )
            yield pa.record_batch({"content": contents.dictionary, "members": members})

    members_type = ArrayType(df.schema["row_key"].dataType)
    schema = StructType().add("content", "binary").add("members", members_type)
    combined_df = df.mapInArrow(combine, schema).withColumn(
        "members", sort_array("members")
    )
    return combined_df.withColumn("first", col("members")[0])


def _merge_salted(salted_df: DataFrame) -> DataFrame:
    """Assign a `variant` id to each distinct content per digest and salt, and aggregate each one.

    This is the only shuffle of all texts. Afterwards, only the representative rows of hot digests
    retain their content.
    """
    content_window = Window.partitionBy("digest", "salt").orderBy("content")
    group_window = content_window.rangeBetween(Window.currentRow, Window.currentRow)
    rank_window = Window.partitionBy("digest", "salt").orderBy("content", "first")
    ranked_df = salted_df.withColumn("position", row_number().over(rank_window))
    merged_df = ranked_df.select(
        "digest",
        "salt",
        "content",
        "members",
        dense_rank().over(content_window).alias("variant"),
        (rank().over(content_window) == col("position")).alias("wins_salt"),
        F.min("first").over(group_window).alias("salt_first"),
        F.sum(size("members")).over(group_window).alias("salt_size"),
    )
    needs_merge = col("wins_salt") & col("salt").isNotNull()
    return merged_df.withColumns(
        {
            "text_sha256": sha2("content", 256),
            "content": when(needs_merge, col("content")),
        }
    )


def _combine_salts(merged_df: DataFrame) -> DataFrame:
    """Aggregate representative rows across salts. Each content has at most one per salt."""
    group_window = Window.partitionBy("digest", "content")
    return merged_df.where(col("content").isNotNull()).select(
        "digest",
        "salt",
        "variant",
        (row_number().over(group_window.orderBy("salt_first", "salt")) == 1).alias(
            "wins_overall"
        ),
        F.min("salt_first").over(group_window).alias("overall_first"),
        F.sum("salt_size").over(group_window).alias("overall_size"),
    )
